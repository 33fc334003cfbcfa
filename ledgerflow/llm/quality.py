"""Quality rules whose cutoffs are chosen with a bounded risk.

Each rule rejects documents in which a signal exceeds a cutoff.  Labelled
documents, equal texts counted once, are dealt to two parts by a hash of the
text.  The first part, a quarter, chooses one cutoff for each stratum and
signal: the one that rejects the most bad documents beyond good ones, among
those that reject no more good ones than allowed.  The second part, which had
no say in it, tests that cutoff: it is used if the exact binomial test shows, at the corrected level,
that it rejects at most the allowed share of good documents.  The level is
split over all strata and signals, and the allowed share over the signals, so
both hold for all rules together.  A stratum with too few labels to prove
anything gets no cutoff, and its documents stay.

A null or empty text has no words; it counts as failing the base rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that mark markup, code and table debris.
SYMBOLS = "#*$%&|<>"

#: Candidate cutoffs of each signal, loosest first.
CUTOFFS = {
    "symbols_per_word": (2.0, 1.5, 1.0, 0.75, 0.5, 0.3, 0.2, 0.1),
    "capitals_per_character": (0.6, 0.5, 0.4, 0.3, 0.2, 0.15),
    "repeated_line_share": (0.8, 0.6, 0.4, 0.3, 0.2),
}

#: The other columns that ``measure`` adds.
MEASURES = ("text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "base_failed")

#: Share of good documents that the rules together may reject, and the chance that they reject more.
RISK, LEVEL = 0.05, 0.05

_SPACE = r"[\x20\x09-\x0D]+"


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, and only where it is needed."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count(text: Column, characters: str) -> Column:
    return sum((F.length(text) - F.length(F.replace(text, F.lit(c))) for c in characters), F.lit(0)).cast("long")


def repeated_words(windows: Column, size: int) -> Column:
    """Number of words inside the windows (hashes of ``size`` consecutive words) that occur more than once."""
    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda w, i: (w.hash == F.get(ordered, i - 1).hash) | (w.hash == F.get(ordered, i + 1).hash))
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("until"))
        return F.aggregate(F.sort_array(F.transform(again, lambda w: w.at)), start, lambda seen, at: F.struct(
            (seen.words + at + size - F.greatest(at, seen.until)).alias("words"), (at + size).alias("until")),
            lambda seen: seen.words)

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_bind(ordered, covered)).cast("long")


def measure(documents: DataFrame, text: str = "text", window: int = 5) -> DataFrame:
    """``documents`` without the text, with its ``text_hash``, counts and
    signals.  Input columns of these names are replaced."""
    whole, others = F.coalesce(F.col(text), F.lit("")), [c for c in documents.columns if c not in (text, *MEASURES, *CUTOFFS)]
    words = documents.select(*others, whole.alias("_text"), F.array_remove(F.split(whole, _SPACE), "").alias("_words"))
    hashed = words.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    hashes = F.col("_hashes")
    windows = F.when(F.size(hashes) >= window, F.transform(
        F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - window + 1, F.lit(0))),
        lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, window))))).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = hashed.withColumns({"_windows": windows, "_lines": lines}).select(
        *others,
        F.xxhash64("_text").alias("text_hash"),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _count(F.col("_text"), SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_windows"), window).alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.length("_text") - F.length(F.regexp_replace("_text", r"\p{Lu}+", ""))).cast("long").alias("n_capitals"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counted.withColumns({
        "symbols_per_word": share("n_symbols", "n_words"),
        "capitals_per_character": share("n_capitals", "word_chars"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    })


def at_most(successes: Column, trials: Column, chance: Column) -> Column:
    """Exact probability of at most ``successes`` in ``trials`` of a binomial with that ``chance``."""
    first = trials * F.log(1 - chance)
    start = F.struct(first.alias("log"), F.exp(first).alias("sum"))

    def add(seen: Column, i: Column) -> Column:
        log = seen.log + F.log((trials - i + 1) / i) + F.log(chance / (1 - chance))
        return F.struct(log.alias("log"), (seen.sum + F.exp(log)).alias("sum"))

    terms = F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(terms, start, add, lambda seen: seen.sum)


def choose_cutoffs(labelled: DataFrame, stratum: str, good: str, risk: float = RISK, level: float = LEVEL) -> DataFrame:
    """One row per stratum with a cutoff for each signal, null where none is
    admitted.  ``labelled`` holds measured documents; ``good`` is a boolean
    column.  A text with several labels is good if all say so."""
    once = labelled.where(~F.col("base_failed") & F.col(good).isNotNull()).groupBy(stratum, "text_hash").agg(
        F.min(good).alias("_good"), *(F.max(signal).alias(signal) for signal in CUTOFFS))
    tests = F.array(*(F.struct(F.lit(signal).alias("signal"), F.lit(cutoff).alias("cutoff"), (F.col(signal) > cutoff).alias("rejects"))
                      for signal, cutoffs in CUTOFFS.items() for cutoff in cutoffs))
    proving = (F.pmod(F.xxhash64("text_hash", F.lit("part")), F.lit(4)) > 0).alias("_proving")
    counts = once.select(stratum, "_good", proving, F.inline(tests)).groupBy(stratum, "signal", "cutoff", "_proving").agg(
        F.count_if("_good").alias("n_good"), F.count_if(F.col("_good") & F.col("rejects")).alias("lost"),
        F.count_if(~F.col("_good") & F.col("rejects")).alias("caught"))
    strata = labelled.agg(F.greatest(F.count_distinct(F.coalesce(F.col(stratum), F.lit(""))), F.lit(1)).alias("strata"))
    allowed, limit = F.lit(risk / len(CUTOFFS)), level / len(CUTOFFS) / strata.first().strata
    # Beyond the mean the probability is no small one, whatever it is exactly.
    chance = F.when(F.col("lost") >= F.col("n_good") * allowed, 1.0).otherwise(at_most(F.col("lost"), F.col("n_good"), allowed))
    fair = F.struct((F.col("lost") <= F.col("n_good") * allowed).alias("fair"), (F.col("caught") - F.col("lost")).alias("gain"))
    parts = counts.groupBy(stratum, "signal", "cutoff").agg(F.max(F.when(~F.col("_proving"), fair)).alias("_chosen"),
                                                            F.max(F.when(F.col("_proving"), chance <= limit)).alias("_proven"))
    chosen = parts.where("_chosen.fair and _chosen.gain > 0").groupBy(stratum, "signal").agg(
        F.max(F.struct("_chosen.gain", "cutoff", F.col("_proven").alias("proven"))).alias("_best"))
    return chosen.groupBy(stratum).agg(*(F.max(F.when((F.col("signal") == signal) & F.col("_best.proven"), F.col("_best.cutoff")))
                                         .alias(f"{signal}_cutoff") for signal in CUTOFFS))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """``measured`` with ``kept``: neither the base rules nor a cutoff of its stratum rejects the document."""
    joined = measured.join(cutoffs.withColumnRenamed(stratum, "_stratum"), F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    exceeded = [F.coalesce(F.col(signal) > F.col(f"{signal}_cutoff"), F.lit(False)) for signal in CUTOFFS]
    rejected = F.col("base_failed")
    for rule in exceeded:
        rejected = rejected | rule
    return joined.withColumn("kept", ~rejected).drop("_stratum")
