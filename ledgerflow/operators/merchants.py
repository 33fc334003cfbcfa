"""Merchants behind printed texts, which carry store numbers, towns and prefixes.

Texts are reduced to lower-case words of letters.  A name that is frequent as a
whole text is known, and is then looked up in every text as whole consecutive
words.  Each different text is looked up once, however many lines print it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import unicode_trim
from ledgerflow.functions.money import TOTAL_TYPE, parse_money
from ledgerflow.schemas import CREDIT, WITHDRAW
from ledgerflow.session import stored


def reduced(text: Column | str) -> Column:
    """The lower-case words of letters in ``text``, with single spaces; null counts as empty."""
    return F.coalesce(F.array_join(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)")), " "), F.lit(""))


def names_within(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Every place where one of the ``name``s stands in a reduced ``text`` as
    whole words: ``text``, the columns of ``names``, and the place as ``at``
    and ``length`` in words."""
    longest = names.agg(F.max(F.size(F.split("name", " ")))).first()[0] or 0
    words = texts.where("text <> ''").select("text", F.split("text", " ").alias("_words"))
    starts = words.select("text", "_words", F.explode(F.sequence(F.lit(1), F.size("_words"))).alias("at"))
    lengths = F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.lit(longest), F.size("_words") - F.col("at") + 1)))
    parts = starts.select("text", "at", "_words", F.explode(lengths).alias("length"))
    return parts.select("text", "at", "length", F.array_join(F.slice("_words", F.col("at"), F.col("length")), " ").alias("name")).join(names, "name")


def merchant_categories(card_raw: DataFrame, least: int = 10, percent: int = 90) -> DataFrame:
    """``name`` and ``Category`` of merchants on at least ``least`` card lines
    with a category, of which ``percent`` hundredths or more have that one."""
    printed = card_raw.where((unicode_trim("Merchant") != "") & (unicode_trim("Category") != "")).dropDuplicates(["file_id", "line_no"])
    counts = printed.groupBy(reduced("Merchant").alias("name"), "Category").agg(F.count("*").alias("_lines")).where("name <> ''")
    best = counts.groupBy("name").agg(F.sum("_lines").alias("_all"), F.max(F.struct("_lines", "Category")).alias("_best"))
    return best.where((F.col("_all") >= least) & (100 * F.col("_best._lines") >= percent * F.col("_all"))).select("name", "_best.Category")


def categorize_withdrawals(bank_raw: DataFrame, card_raw: DataFrame) -> DataFrame:
    """``file_id, line_no, Description, Category`` of every bank line with a
    withdrawal.  The category is that of the merchants named in the
    description; it is null if there is none or they have several."""
    lines = bank_raw.where(parse_money("Withdrawals") != 0).dropDuplicates(["file_id", "line_no"]).select(
        "file_id", "line_no", "Description", reduced("Description").alias("text"))
    lines = stored(lines, "withdrawals")
    named = names_within(lines.select("text").distinct(), stored(merchant_categories(card_raw), "merchant_categories"))
    agreed = named.groupBy("text").agg(F.min("Category").alias("Category"), F.max("Category").alias("_other")).where("Category = _other")
    return lines.join(agreed, "text", "left").select("file_id", "line_no", "Description", "Category")


def merchant_spending(transactions: DataFrame, least: int = 10) -> DataFrame:
    """Per holder and merchant: the number and total of purchases, by bank or
    card, and their first and last date.  A name is known if it is the whole
    text of ``least`` card purchases or more.  The merchant of a text is the
    known name that starts first in it, the shortest if several do, or else
    the whole text."""
    bought = transactions.where((F.col("Type") == WITHDRAW) | ((F.col("Type") == CREDIT) & (F.col("Amount") > 0)))
    totals = bought.groupBy("owner_id", reduced("Description").alias("text"), "Type").agg(
        F.count("*").alias("purchases"), F.sum(F.abs("Amount")).alias("spent"), F.min("Date").alias("first_date"), F.max("Date").alias("last_date"))
    totals = stored(totals, "text_spending")
    known = totals.where((F.col("Type") == CREDIT) & (F.col("text") != "")).groupBy(F.col("text").alias("name")).agg(F.sum("purchases").alias("_lines"))
    found = names_within(totals.select("text").distinct(), stored(known.where(F.col("_lines") >= least).select("name"), "merchant_names"))
    first = found.groupBy("text").agg(F.min(F.struct("at", "length", "name")).alias("_first"))
    return totals.join(first, "text", "left").groupBy("owner_id", F.coalesce("_first.name", "text").alias("merchant")).agg(
        F.sum("purchases").alias("purchases"), F.sum("spent").cast(TOTAL_TYPE).alias("spent"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
