"""Jobs over saved statement and summary pages.

Each job filters the pages to one layout before the HTML stage (the filter
reaches the Parquet scan), parses every page once, and derives rows, counts,
stitched statements and manifests from the parsed arrays.  Whole-statement
jobs persist the extracted rows once, then write one CSV folder per saved
statement from that copy, so the HTML is never parsed twice.  They write to the folder
``out``, or to a new one of the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import key_all, parse_statement_date
from ledgerflow.operators import extract
from ledgerflow.plans.ledger import stage_statements, written_ledger
from ledgerflow.plans.profiles import period_label
from ledgerflow.session import run_folder
from ledgerflow.sources import tables
from ledgerflow.sources.statements import CSV_WRITE

_PAGE_META = ["page_id", "capture_id", "owner_id", "account_id", "account", "layout", "page_no", "html"]
_ROW_KEYS = ["page_id", "capture_id", "owner_id", "account_id", "row_no"]

BANK_VALUES = ["Date", "Description", "Withdrawals", "Deposits", "Balance"]
CARD_VALUES = ["Date", "Category", "Merchant", "Amount"]


def parsed_pages(spark: SparkSession, root: str, layout: str) -> DataFrame:
    """Statement pages of one layout with their candidate rows."""
    pages = tables.statement_pages(spark, root).filter(F.col("layout") == layout).select(*_PAGE_META)
    return extract.page_rows(pages)


def _rows(spark: SparkSession, root: str, layout: str, values: list[str]) -> DataFrame:
    rows = extract.LAYOUT_ROWS[layout](parsed_pages(spark, root, layout))
    return rows.select(*_ROW_KEYS, *values)


def positional_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bank rows read from positional-layout pages."""
    return _rows(spark, root, "positional", BANK_VALUES)


def tagged_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bank rows read from tagged-layout pages."""
    return _rows(spark, root, "tagged", BANK_VALUES)


def card_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """Card rows read from card-layout pages."""
    return _rows(spark, root, "card", CARD_VALUES)


def extraction_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per statement page: rows kept and candidate rows skipped."""
    pages = tables.statement_pages(spark, root).select("page_id", "layout", "html")
    return extract.row_counts(extract.page_rows(pages))


def extract_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts listed on saved summary pages."""
    return extract.summary_accounts(tables.summary_pages(spark, root))


_STITCHED = ["capture_id", "seq", "page_id", "owner_id", "account_id", "account"]


def stitched(spark: SparkSession, root: str, layout: str) -> DataFrame:
    """Each saved statement of a layout as one ordered table."""
    values = CARD_VALUES if layout == "card" else BANK_VALUES
    rows = extract.stitch_pages(parsed_pages(spark, root, layout), layout, extract.LAYOUT_ROWS[layout])
    return rows.select(*_STITCHED, *values)


def stitch_pages(spark: SparkSession, root: str) -> DataFrame:
    """Card statements stitched across their pages, repeats kept."""
    return stitched(spark, root, "card")


def statement_periods(stitched_rows: DataFrame) -> DataFrame:
    """Per saved statement: dates of its first and last rows (by position, so
    a newest-first statement gives a reversed period), label and row count."""
    per = (stitched_rows.groupBy("capture_id")
                        .agg(F.min("owner_id").alias("owner_id"), F.min("account_id").alias("account_id"),
                             F.min("account").alias("account"), F.min_by("Date", "seq").alias("_first"),
                             F.max_by("Date", "seq").alias("_last"), F.count(F.lit(1)).alias("rows")))
    dated = per.select("capture_id", "owner_id", "account_id", "account",
                       parse_statement_date("_first").alias("first_date"),
                       parse_statement_date("_last").alias("last_date"), "rows")
    return dated.select("capture_id", "owner_id", "account_id", "account", "first_date", "last_date",
                        period_label(F.col("account"), F.col("first_date"), F.col("last_date")).alias("label"),
                        "rows")


def card_statement_periods(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of saved card statements."""
    return statement_periods(stitched(spark, root, "card"))


def _persist_stitched(spark: SparkSession, root: str, layout: str, out: str) -> DataFrame:
    stitched(spark, root, layout).write.mode("overwrite").parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def _write_captures(rows: DataFrame, path: str, values: list[str], partition_by: list[str]) -> None:
    """One folder per saved statement, its rows in ``seq`` order with a header.
    Each statement goes to one writer task, sorted by position."""
    (rows.repartition(*[F.col(c) for c in partition_by])
         .sortWithinPartitions(*partition_by, "seq")
         .select(*values, *partition_by)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_WRITE)
         .partitionBy(*partition_by).csv(path))


def positional_statements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Positional pages to ordered statements, one CSV folder per saved
    statement under the banking folder of its account."""
    out = out or run_folder(spark, "positional-statements")
    rows = _persist_stitched(spark, root, "positional", out)
    keyed = rows.withColumn("account_key", key_all("account"))
    _write_captures(keyed, f"{out}/banking", BANK_VALUES, ["account_key", "capture_id"])
    return rows


def tagged_statements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tagged pages to ordered statements, written under their account key;
    the account name stays in the file, since keys can collide."""
    out = out or run_folder(spark, "tagged-statements")
    rows = _persist_stitched(spark, root, "tagged", out)
    keyed = rows.withColumn("account_key", key_all("account"))
    _write_captures(keyed, f"{out}/banking", [*BANK_VALUES, "account"], ["account_key", "capture_id"])
    return rows


def card_statements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Card pages to stitched statements, each written as a CSV folder named
    by its statement period label and capture, as labels can be shared, with
    the manifest beside them.  Statements whose label is null are still
    returned, and written under the null label."""
    out = out or run_folder(spark, "card-statements")
    rows = _persist_stitched(spark, root, "card", out)
    manifest = statement_periods(rows)
    manifest.write.mode("overwrite").parquet(f"{out}/manifest")
    labelled = rows.join(spark.read.parquet(f"{out}/manifest").select("capture_id", "label"), "capture_id")
    _write_captures(labelled, f"{out}/credit", CARD_VALUES, ["label", "capture_id"])
    return rows


# The full path: pages to the per-holder ledger -----------------------------------


def page_statements(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Bank and card statement rows extracted from all saved pages, shaped
    like the statement exports (capture as file, position as line).
    Positional money is already read (blank is 0.00); it is carried as text
    that reads back to the same value."""
    positional = stitched(spark, root, "positional").select(
        "capture_id", "seq", "owner_id", "account_id", "Date", "Description",
        *[F.col(c).cast("string").alias(c) for c in ("Withdrawals", "Deposits", "Balance")])
    tagged = stitched(spark, root, "tagged").select("capture_id", "seq", "owner_id", "account_id", *BANK_VALUES)
    bank = positional.unionByName(tagged)
    card = stitched(spark, root, "card").select("capture_id", "seq", "owner_id", "account_id", *CARD_VALUES)
    bank.write.mode("overwrite").parquet(f"{out}/bank_rows")
    card.write.mode("overwrite").parquet(f"{out}/card_rows")

    def as_export(path: str) -> DataFrame:
        return (spark.read.parquet(path).withColumnRenamed("capture_id", "file_id")
                     .withColumn("line_no", F.col("seq").cast("int")).drop("seq"))

    return as_export(f"{out}/bank_rows"), as_export(f"{out}/card_rows")


def ledger_from_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Statements extracted from saved pages feed the per-holder ledger:
    rows left out are quarantined, and the ledger is written partitioned by
    Year and Month and returned as written."""
    out = out or run_folder(spark, "ledger-from-pages")
    bank, card = page_statements(spark, root, out)
    typed = stage_statements(bank, card, out)
    return written_ledger(*typed, tables.accounts(spark, root), out)
