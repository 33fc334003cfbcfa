"""The corpus queries and the pipeline on whole small tables made up for the
test, with missing, empty, repeated and very long texts."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import byte_bpe, queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, root, texts, items=()):
    rows = [(key, text, "en", "web", len(text or "")) for key, text in texts]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (1, 1, 0), (None, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")


def _words(draw, count, most=9999):
    return [f"word{draw.randrange(most)}" for _ in range(count)]


def _sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_token_digests_equal_a_reference_tokenizer(spark, tmp_path):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.read_ranks(queries.vocabulary(queries.BPE_RANKS))
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks=ranks)
    draw = random.Random(1)
    texts = [None, "", " \n ", "naïve 漢字 🙂", "same", "same", " ".join(_words(draw, 150_000)), "<|endoftext|>"]
    _write(spark, tmp_path, enumerate(texts))
    found = {row.doc_id: row for row in queries.token_digests(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for key, text in enumerate(texts):
        ids = encoding.encode_ordinary(text or "")
        packed = b"".join(token.to_bytes(4, "little") for token in ids)
        assert tuple(found[key]) == (key, len(ids), _sha256(packed), _sha256((text or "").encode()))


def test_benchmark_hits_equal_brute_force(spark, tmp_path):
    draw = random.Random(2)
    items = [(key, " ".join(_words(draw, draw.choice([3, 10, 25])))) for key in range(8, 20)] + [(30, None), (31, "?!"), (9, "Short-one")]
    texts = [None, "", "short ONE", *(" ".join(_words(draw, 60)) for _ in range(5))]
    for _, question in items[:12]:
        words, asked = _words(draw, 80), (question or "").upper().split()
        start = draw.randrange(len(asked) // 2 + 1)
        texts.append(", ".join([*words[:40], *asked[start:start + 14], *words[40:]]))
    texts += [texts[-1], " ".join(_words(draw, 200_000)) + " " + items[4][1]]
    _write(spark, tmp_path, enumerate(texts), items)

    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    windows = {}
    for item, question in items:
        asked = words_of(question)
        for k in range(max(1, len(asked) - 9)) if asked else ():
            windows.setdefault(tuple(asked[k:k + 10]), set()).add(str(item))
    found = {row.doc_id: tuple(row)[1:] for row in queries.benchmark_hits(spark, str(tmp_path)).collect()}
    for key, text in enumerate(texts):
        words, hit, named = words_of(text), set(), set()
        for width in {len(window) for window in windows}:
            for k in range(len(words) - width + 1):
                if own := windows.get(tuple(words[k:k + width])):
                    named |= own
                    hit.update(range(k, k + width))
        assert found[key] == (len(words), len(hit), len(named), _sha256(",".join(sorted(named)).encode()), bool(hit))
    assert len(found) == len(texts) and sum(row[-1] for row in found.values()) > 8


def test_pipeline_drops_only_what_its_stages_reject(spark, tmp_path):
    draw = random.Random(3)
    texts = {key: _words(draw, 120) for key in range(20)}
    question = _words(draw, 30)
    texts[20] = texts[4]  # a copy
    texts[21] = [*texts[5][:60], "changed", *texts[5][61:]]  # a near copy
    texts[22] = [*texts[6][:10], *_words(draw, 110), *question]  # a benchmark passage
    texts[23] = ["buy", "now"] * 40  # repeats itself
    texts[24] = ["Mail", "Bo.Li@mail.example.com", "now:", *_words(draw, 100)]  # made-up address
    texts[25] = _words(draw, 150_000, 10 ** 9)
    rows = [(key, " ".join(words)) for key, words in texts.items()] + [(26, None), (27, "")]
    _write(spark, tmp_path, rows, [(1, " ".join(question))])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids", "n_tokens"]
    decoded = byte_bpe.decode(F.col("token_ids"), queries.vocabulary(queries.BPE_RANKS))
    kept = {row.doc_id: row for row in result.withColumn("decoded", decoded).collect()}
    assert set(kept) == {*range(20), 24, 25}
    for key, row in kept.items():
        assert row.decoded.decode() == row.text and row.n_tokens == len(row.token_ids) and row.n_chars == len(row.text)
        assert (row.text == " ".join(texts[key])) == (key != 24)
    assert "Bo.Li" not in kept[24].text


def test_stages_keep_columns_with_the_names_of_their_own(spark, tmp_path):
    _write(spark, tmp_path, [(1, "a")], [(1, "asked and answered")])
    names = ["n_words", "passages", "n_private", "kept", "size", "item", "document"]
    text = " ".join(_words(random.Random(4), 50))
    docs = spark.createDataFrame([(1, text, "en", "web", len(text))], DOCUMENTS).withColumns({name: F.lit(name) for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and out.collect() == docs.collect()
