"""Similarity join, sharding, quality rules, URL verdicts and revisits on
small tables made up for the test, against brute force where it can be stated."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import quality, revisits, sharding, similar_sets, url_filter


def _components(texts, width, percent):
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    links = [(a, b) for a in texts for b in texts
             if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    heads, before = {key: key for key in texts}, None
    while heads != before:
        before = dict(heads)
        for a, b in links:
            heads[a] = heads[b] = min(heads[a], heads[b])
    return {key: (len(sets[key]), heads[key]) for key in texts}


@pytest.mark.parametrize("percent", [30, 85])
@pytest.mark.parametrize("small_tiles", [False, True])
def test_similar_documents_equal_brute_force(spark, monkeypatch, small_tiles, percent):
    if small_tiles:  # groups are cut into bands and slices
        monkeypatch.setattr(similar_sets, "TILE_MEMBERS", 4)
        monkeypatch.setattr(similar_sets, "TILE_SHINGLES", 200)
    draw = random.Random(7)
    base = [f"w{draw.randrange(500)}" for _ in range(60)]
    texts = {}
    for key in range(60):
        words = list(base) if key % 3 else [f"v{draw.randrange(500)}" for _ in range(40)]
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = f"x{key}"
        texts[key] = " ".join(words[:draw.randint(52, 60)])
    texts |= {100: None, 101: "", 102: "A b", 103: "a  B", 104: "a", 105: texts[1]}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = similar_sets.link_similar(rows, width=4, percent=percent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == _components(texts, 4, percent)
    assert similar_sets.link_similar(rows.limit(0)).isEmpty()


def test_many_near_copies_enter_few_tiles(spark, monkeypatch):
    """Each slice of a crowded tile must not meet each other one: that would be 38 tiles for every member and key."""
    monkeypatch.setattr(similar_sets, "TILE_MEMBERS", 16)
    entered, connected = [], similar_sets._connected
    monkeypatch.setattr(similar_sets, "_connected", lambda tiled, percent: entered.append(tiled.count()) or connected(tiled, percent))
    words = [f"w{k}" for k in range(400)]
    copies = [(key, " ".join([*words[:key], f"x{key}", *words[key + 1:]])) for key in range(300)]
    found = similar_sets.link_similar(spark.createDataFrame(copies, "doc_id long, text string"), width=4, percent=85)
    assert {row.component_id for row in found.collect()} == {0}
    assert sum(entered) < 4 * len(copies) * similar_sets.key_shape(85)[0]


def test_smallest_capacity_equals_trying_all():
    draw = random.Random(8)
    for _ in range(200):
        sizes, shards = [draw.randrange(20) for _ in range(draw.randint(1, 12))], draw.randint(1, 5)

        def fits(capacity):
            filled, used = 0, 1
            for size in sizes:
                filled, used = (filled + size, used) if filled + size <= capacity else (size, used + 1)
            return used <= shards

        capacity = next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))
        assert sharding.smallest_capacity(sizes, shards) == capacity
        cuts = [0, *sharding.cut(sizes, shards), len(sizes)]
        assert len(cuts) == shards + 1 and max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) <= capacity


def test_shards_keep_equal_texts_together_without_gaps(spark):
    rows = spark.createDataFrame([(k, f"text {k % 50}" if k % 7 else None) for k in range(300)] + [(1, "text 1")], "doc_id int, text string")
    shards, slots = defaultdict(set), defaultdict(list)
    dealt = sharding.assign_shards(rows, 5).collect()
    for row in dealt:
        shards[row.text_crc32].add(row.shard)
        slots[row.shard].append(row.slot)
    assert len(dealt) == 301 and all(len(own) == 1 for own in shards.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sharding.assign_shards(rows.limit(0), 5).isEmpty()


def test_thousands_of_shards_and_columns_of_the_same_names(spark):
    rows = spark.range(30_000).selectExpr("id AS doc_id", "repeat(cast(id AS string), 9) AS text", "'x' AS size", "'y' AS shard")
    dealt = sharding.assign_shards(rows, 10_000)
    assert dealt.columns == ["doc_id", "size", "text_crc32", "shard", "slot"]
    figures = dealt.agg(F.count("*"), F.count_distinct("shard"), F.min("shard"), F.max("shard")).first()
    assert figures[0] == 30_000 and figures[1] > 8_000 and 0 <= figures[2] <= figures[3] < 10_000


def test_binomial_test_is_exact(spark):
    cases = [(k, n, p) for n in (1, 20, 300) for k in (0, 1, n // 10) for p in (0.02, 0.3)]
    rows = spark.createDataFrame(cases, "k long, n long, p double").withColumn("found", quality.at_most(F.col("k"), F.col("n"), F.col("p")))
    for row in rows.collect():
        assert row.found == pytest.approx(sum(math.comb(row.n, i) * row.p ** i * (1 - row.p) ** (row.n - i) for i in range(row.k + 1)))


def test_cutoffs_reject_junk_and_spare_good_documents(spark):
    good = [(k, "en", " ".join(f"w{k}x{i}" for i in range(20)), True) for k in range(600)]
    junk = [(1000 + k, "en", " ".join(f"w{k}x{i}$$" for i in range(20)), False) for k in range(100)]
    odd = [(2000, "en", None, None), (2001, None, "a b a b a b a b a b a b", None), (2002, "fr", junk[0][2], False)]
    rows = quality.measure(spark.createDataFrame(good + junk + odd, "doc_id int, lang string, text string, good boolean"))
    kept = {row.doc_id: row.kept for row in quality.judge(rows, quality.choose_cutoffs(rows, "lang", "good"), "lang").collect()}
    assert all(kept[row[0]] for row in good) and not any(kept[row[0]] for row in junk)
    assert (kept[2000], kept[2001], kept[2002]) == (False, False, True)  # French has too few labels to prove a cutoff


def test_copies_of_a_labelled_text_prove_nothing(spark):
    """Made-up labels: a few texts, each many times over, are too few."""
    good = [(k, "en", " ".join(f"w{k % 50}x{i}" for i in range(20)), True) for k in range(2000)]
    junk = [(9000 + k, "en", " ".join(f"w{k}x{i}$$" for i in range(20)), False) for k in range(100)]
    rows = quality.measure(spark.createDataFrame(good + junk, "n_words int, lang string, text string, good boolean"))
    assert rows.columns.count("n_words") == 1 and {row.n_words for row in rows.collect()} == {20}
    assert quality.judge(rows, quality.choose_cutoffs(rows, "lang", "good"), "lang").where("not kept").isEmpty()


def test_measures_equal_brute_force(spark):
    draw = random.Random(12)
    texts = ["".join(draw.choices(["a", "b", "É", "#", "<", " ", " ", "\n", "\t", "\u00a0"], k=draw.randint(0, 90))) for _ in range(150)] + ["ab " * 30_000]
    for row in quality.measure(spark.createDataFrame(list(enumerate(texts)), "k int, text string")).collect():
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", texts[row.k]), [line for line in texts[row.k].split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k + i for k, window in enumerate(windows) if times[window] > 1 for i in range(5)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in texts[row.k]), len(lines) - len(set(lines)), len(repeated))


def test_listed_urls_and_rules(spark):
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "a.org", "/x")]
    urls = ["http://A.org/xy?q", "http://b.a.org/y", "https://www.bad.com/p/?utm_source=s#t", "http://bad.com/p", "http://good.com", "bad.com/p", None, ""]
    listed = spark.createDataFrame([("http://bad.com/p/",), (None,)], "url string")
    pages = spark.createDataFrame([(k, url) for k, url in enumerate(urls)], "host_id int, url string")
    verdicts = {row.host_id: (row.rule, row.verdict) for row in url_filter.judge_urls(pages, listed, rules).collect()}
    assert verdicts == {0: ("a.org/x", "block"), 1: ("org/", "allow"), 2: (None, "block"), 3: (None, "block"),
                        4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow")}


def test_urls_without_rules_and_with_columns_of_the_same_names(spark):
    pages = spark.createDataFrame([("http://a.com/x", "h", 1), ("http://b.com", "h", 2)], "url string, host string, verdict int")
    judged = url_filter.judge_urls(pages, pages.where("verdict = 1").select("url"))
    assert judged.columns == ["url", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, judged.collect())) == [("http://a.com/x", "a.com", "/x", None, "block"), ("http://b.com", "b.com", "", None, "allow")]
    assert url_filter.judge_urls(pages.limit(0), pages.limit(0)).isEmpty()


def test_url_verdicts_equal_brute_force(spark):
    draw = random.Random(11)
    hosts, paths = ["a.org", "b.a.org", "ba.org", "x.com", "org"], ["", "/", "/en/1", "/en/12?q", "/es/#t"]
    urls = [f"http://{draw.choice(hosts)}{draw.choice(paths)}" for _ in range(200)]
    rules = [url_filter.Rule(draw.choice(["allow", "block"]), host, path) for host, path in {(draw.choice(hosts), draw.choice(["/", "/en/1", "/es/"])) for _ in range(6)}]
    blocked = set(urls[:40:3])
    rows = spark.createDataFrame([(k, url) for k, url in enumerate(urls)], "k int, url string")
    listed = spark.createDataFrame([(url,) for url in blocked], "url string")
    for row in url_filter.judge_urls(rows, listed, rules).collect():
        host, path = re.match("http://([^/]*)([^?#]*)", row.url).groups()
        fitting = [rule for rule in rules if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)]
        if fitting:
            longest = max(len(rule.host + rule.path) for rule in fitting)
            assert (row.rule, row.verdict) in {(rule.host + rule.path, rule.verdict) for rule in fitting if len(rule.host + rule.path) == longest}
        else:
            same = {re.sub("/?(#.*)?$", "", url) for url in blocked}
            assert (row.rule, row.verdict) == (None, "block" if re.sub("/?(#.*)?$", "", row.url) in same else "allow")


def test_revisits_of_no_captures_and_of_a_response_loaded_twice(spark):
    rows = [(1, "http://a.com", dt.datetime(2024, 1, 1), 200, {"etag": "1"}, "text")] * 2 + [(2, "http://a.com", dt.datetime(2024, 1, 2), 304, {"etag": "1"}, None)]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string")
    assert [row.body for row in revisits.resolve_revisits(captures).collect()] == ["text"]
    assert revisits.resolve_revisits(captures.limit(0)).isEmpty()


def test_revisits_take_the_latest_earlier_response(spark):
    def at(day, hour=0):
        return dt.datetime(2024, 1, day, hour)

    rows = [(1, "http://a.com/p", at(1), 200, {"etag": "1", "vary": "x", "content-type": "text/html"}, "old"),
            (2, "http://a.com/p/", at(2), 200, {"etag": "2", "content-type": "text/html"}, "new"),
            (3, "http://a.com/p", at(1, 5), 304, {"etag": "W/1", "vary": "y", "content-type": "text/plain"}, None),
            (4, "http://a.com/p", at(9), 304, {"etag": "2"}, None), (5, "http://a.com/p", at(9), 304, {"etag": "1"}, None),
            (6, "http://a.com/p", at(1), 304, {"etag": "1"}, None), (7, None, at(3), 304, None, None), (8, "http://a.com/p", None, 304, None, None)]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string")
    found = {row.record_id: row for row in revisits.resolve_revisits(captures).collect()}
    assert Counter(row.resolution for row in found.values()) == {"resolved": 2, "other validators": 1, "no earlier response": 3}
    assert (found[3].refers_to, found[3].body, found[4].refers_to, found[4].body) == (1, "old", 2, "new")
    assert found[3].headers == {"etag": "W/1", "vary": "y", "content-type": "text/html"}
