"""A ledger store that takes in statement rows batch by batch.

Layout under the store's folder (all Parquet):

    bank/batch=K/Year=/Month=   typed bank rows, account rules applied, first
                                seen in batch K (deduplicated against all
                                earlier batches), by the month of their Date
    card/batch=K/Year=/Month=   card transactions of batch K (repeats kept)
    bounds/batch=K              per holder, first and last transaction date
                                among the transactions batch K added
    quarantine/batch=K          cells that kept rows of batch K out, with reasons
    months/batch=K              the months that batch K rebuilt
    ledger/batch=K/Year=/Month= those months of the ledger
    report/batch=K/Year=/Month= those months of the cash-flow report
    files/batch=K               the export files taken in by batch K

A batch writes its own folder of each table, rebuilds only the months it
touches, and records its files last.  The file record is the commit: readers
take each month from the latest recorded batch that rebuilt it, so a batch
stopped part-way is never seen.  The next run takes the same number and
replaces the whole folders that the stopped run left, also where it has no
rows of its own.  A run with no new files changes nothing.

A batch costs in proportion to the batch and the months it touches, not to
the store.  Repeated bank rows share their Date, so deduplication against
earlier batches reads only the state partitions of the batch's own months.
Holders' spans come from the bounds table (holders times batches, a few
numbers each).  ``compacted`` starts a new store without the months that later
batches rebuilt, so that neither old months nor bounds pile up.  Months touched are the months of the batch's new
transactions plus, for each holder in it, the months its span grew into
(those days get filler rows); only those months of the state are read to
rebuild the ledger and the report.  Month lists are bounded by the calendar
span of the data (twelve a year), so they are handled as plain lists and
become partition filters.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerflow.functions.money import MONEY_TYPE
from ledgerflow.operators.clean import listed_rejects, type_with_rejects
from ledgerflow.operators.gaps import fill_date_gaps_in_months
from ledgerflow.operators.ledger import (
    add_year_month,
    conform_card_rows,
    dedupe_statements,
    default_category,
    fill_ledger_defaults,
    unpivot_bank_rows,
)
from ledgerflow.operators.reports import monthly_cash_flow, sign_amounts
from ledgerflow.plans.ledger import ruled_bank_rows
from ledgerflow.schemas import BANK_MONEY

KEYS = ("owner_id",)
_BANK_STATE = ["owner_id", "Date", "Description", *BANK_MONEY]
_STATEMENT_SCHEMA = ", ".join(["owner_id bigint, Date date, Description string", *(f"{c} {MONEY_TYPE}" for c in BANK_MONEY)])
_STATE_SCHEMAS = {"bank": _STATEMENT_SCHEMA,
                  "card": f"owner_id bigint, Date date, Description string, Amount {MONEY_TYPE}, Type string, Category string"}
_LEDGER = ["owner_id", "Date", "Description", "Amount", "Type", "Category", "Year", "Month", "is_gap"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _same(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _write_partition(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


class LedgerStore:
    """A ledger table kept current from statement rows, batch by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _replace(self, df: DataFrame, name: str, batch: int, partition_by: Sequence[str] = ()) -> None:
        """Write the batch's folder of a table in place of what a stopped run left there.
        The rows of a folder below it are brought together first, so that the number of
        files follows the data and not the number of tasks times months."""
        self._schemas[name] = df.schema
        if partition_by:
            df = df.hint("rebalance", *(F.col(c) for c in partition_by))
        (df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by)
           .parquet(f"{self.path(name)}/batch={batch}"))

    def _rows(self, name: str) -> DataFrame:
        """A table with its ``batch``, read with the schema of this run, as a batch may have no files in it."""
        return self.spark.read.schema(StructType([*self._schemas[name].fields, StructField("batch", IntegerType())])).parquet(self.path(name))

    # State ---------------------------------------------------------------

    def committed_files(self) -> DataFrame | None:
        if not _exists(self.spark, self.path("files")):
            return None
        # The first run may have stopped while it wrote this table: then the folder holds no file to take columns from.
        return self.spark.read.schema("source string, file_id bigint, batch int").parquet(self.path("files"))

    def next_batch(self) -> int:
        files = self.committed_files()
        if files is None:
            return 0
        last = files.agg(F.max("batch")).first()[0]
        return 0 if last is None else last + 1

    def _state(self, name: str, upto: int, months: Sequence[int | None] | None = None) -> DataFrame | None:
        """State rows of batches up to ``upto``, optionally only of the given
        months (``Year * 100 + Month``; None for undated rows), pruned at the
        partition level."""
        if not _exists(self.spark, self.path(name)):
            return None
        rows = self._rows(name).filter(F.col("batch") <= upto)
        if months is not None:
            rows = rows.filter(_in_months(months))
        return rows.drop("batch", "Year", "Month")

    def _current(self, name: str) -> DataFrame:
        """Each month from the latest recorded batch that rebuilt it."""
        recorded = self.committed_files().select("batch").distinct()
        latest = (self.spark.read.parquet(self.path("months")).join(recorded, "batch", "left_semi")
                      .groupBy("Year", "Month").agg(F.max("batch").alias("batch")))
        return self.spark.read.parquet(self.path(name)).join(latest, ["batch", "Year", "Month"], "left_semi").drop("batch")

    def ledger(self) -> DataFrame:
        return self._current("ledger").select(*_LEDGER)

    def report(self) -> DataFrame:
        return self._current("report")

    def statements(self) -> DataFrame:
        """The distinct bank rows taken in by ``ingest_statements``."""
        return self.spark.read.schema(_STATEMENT_SCHEMA).parquet(self.path("bank")).select(*_BANK_STATE)

    def compacted(self, root: str) -> LedgerStore:
        """Write what the recorded batches hold to a new store in ``root``, and
        return that store.  It has each month and each holder's bounds once,
        as one batch with the number of the last one here, and takes in later
        batches as this store would.  A compaction that stopped can be run
        again; a folder that holds a store is an error.  This store stays as
        it is, for its owner to remove.  Let streams that feed it end first."""
        target, last = LedgerStore(self.spark, root), self.next_batch() - 1
        if target.next_batch() > 0:
            raise FileExistsError(f"{root} holds a ledger store")
        if last < 0:
            return target

        def recorded(name: str, columns: str | None = None) -> DataFrame:
            reader = self.spark.read.schema(f"{columns}, Year int, Month int, batch int") if columns else self.spark.read
            return reader.parquet(self.path(name)).filter(F.col("batch") <= last).drop("batch")

        months = {name: recorded(name, columns) for name, columns in _STATE_SCHEMAS.items()} | {"ledger": self.ledger()}
        for name, rows in months.items():
            target._replace(rows, name, last, ["Year", "Month"])
        target._replace(self.report(), "report", last, ["Year", "Month"])
        target._replace(self._spans(last), "bounds", last)
        target._replace(recorded("months").distinct(), "months", last)
        target._replace(recorded("quarantine"), "quarantine", last)
        target._commit(self.committed_files().select("source", "file_id").distinct().withColumn("batch", F.lit(last)))
        return target

    # Taking in a batch -------------------------------------------------------

    def new_rows(self, rows: DataFrame, source: str) -> DataFrame:
        """Rows of export files not yet recorded for ``source``."""
        files = self.committed_files()
        if files is None:
            return rows
        taken = files.filter(F.col("source") == source).select("file_id")
        return rows.join(taken, "file_id", "left_anti")

    def ingest(self, bank: DataFrame, card: DataFrame, accounts: DataFrame, batch: int) -> bool:
        """Take in new raw bank and card rows as batch ``batch``.  Returns
        False, and changes nothing, when there are no rows.  The batch's rows
        are parsed once and cached while it is taken in, as several steps read
        them; a lost cache block is recomputed from the source."""
        bank, card = _typed_bank(bank).persist(), type_with_rejects(card, ["Amount"], ["Category", "Merchant"]).persist()
        try:
            return self._ingest(bank, card, accounts, batch)
        finally:
            bank.unpersist()
            card.unpersist()

    def _ingest(self, bank: DataFrame, card: DataFrame, accounts: DataFrame, batch: int) -> bool:
        spark = self.spark
        new_files = (bank.select(F.lit("bank").alias("source"), "file_id")
                         .unionByName(card.select(F.lit("card").alias("source"), "file_id")).distinct())
        self._replace(new_files, "pending_files", batch)
        pending = spark.read.parquet(f"{self.path('pending_files')}/batch={batch}").withColumn("batch", F.lit(batch))
        if pending.limit(1).count() == 0:
            return False

        self._replace(listed_rejects(bank, "bank").unionByName(listed_rejects(card, "card")), "quarantine", batch)
        self._add_statements(bank, accounts, batch)

        card_tx = conform_card_rows(card.filter("_ok"), KEYS)
        self._replace(_by_month(card_tx), "card", batch, ["Year", "Month"])

        added = self._transactions(batch, only=batch).filter(F.col("Date").isNotNull())
        bounds = added.groupBy(*KEYS).agg(F.min("Date").alias("lo"), F.max("Date").alias("hi"))
        self._replace(bounds, "bounds", batch)

        self._rebuild_months(batch)
        self._commit(pending)
        return True

    def _add_statements(self, bank: DataFrame, accounts: DataFrame, batch: int) -> None:
        """Keep the batch's readable bank rows that no earlier batch has."""
        readable = bank.filter("_ok")
        fresh = dedupe_statements(ruled_bank_rows(readable, accounts), KEYS)
        self._schemas["bank"] = _by_month(fresh).schema
        seen = self._state("bank", batch - 1, _months_of(readable)) if batch else None
        if seen is not None:
            fresh = fresh.join(seen, _same(fresh, seen, _BANK_STATE), "left_anti")
        self._replace(_by_month(fresh), "bank", batch, ["Year", "Month"])

    def ingest_statements(self, bank: DataFrame, accounts: DataFrame, batch: int) -> None:
        """Take in raw bank rows for ``statements`` and the quarantine alone,
        without a ledger.  Taking in a batch again replaces what it left; use
        a store of its own, as no files are recorded."""
        bank = _typed_bank(bank).persist()
        try:
            self._replace(listed_rejects(bank, "bank"), "quarantine", batch)
            self._add_statements(bank, accounts, batch)
        finally:
            bank.unpersist()

    def _commit(self, pending: DataFrame) -> None:
        """Record the batch's files; until then the batch does not count."""
        _write_partition(pending, self.path("files"), ["batch"])

    def _transactions(self, upto: int, only: int | None = None,
                      months: Sequence[int | None] | None = None) -> DataFrame:
        if only is not None:
            bank = self._rows("bank").filter(F.col("batch") == only)
            card = self._rows("card").filter(F.col("batch") == only)
            bank, card = bank.drop("batch", "Year", "Month"), card.drop("batch", "Year", "Month")
        else:
            bank = self._state("bank", upto, months)
            card = self._state("card", upto, months)
        bank_tx = unpivot_bank_rows(bank, [*KEYS, "Date", "Description"])
        return default_category(bank_tx.unionByName(card, allowMissingColumns=True))

    def _spans(self, upto: int) -> DataFrame:
        """Each holder's first and last transaction date over batches up to
        ``upto``, from the bounds table."""
        bounds = self.spark.read.parquet(self.path("bounds")).filter(F.col("batch") <= upto)
        return bounds.groupBy(*KEYS).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))

    def _touched_months(self, batch: int) -> list[int]:
        new_tx = self._transactions(batch, only=batch).filter(F.col("Date").isNotNull())
        months = new_tx.select(F.year("Date").alias("Year"), F.month("Date").alias("Month"))
        now = self._spans(batch).join(
            self.spark.read.parquet(self.path("bounds")).filter(F.col("batch") == batch).select(*KEYS),
            list(KEYS), "left_semi")
        if batch > 0:
            before = self._spans(batch - 1).withColumnsRenamed({"lo": "old_lo", "hi": "old_hi"})
            spans = now.join(before, list(KEYS), "left")
        else:
            spans = now.withColumn("old_lo", F.lit(None).cast("date")).withColumn("old_hi", F.lit(None).cast("date"))

        def month_range(lo, hi):
            return F.when(lo <= hi, F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("interval 1 month")))

        grown = F.when(F.col("old_lo").isNull(), month_range(F.col("lo"), F.col("hi"))).otherwise(
            F.concat(F.coalesce(month_range(F.col("lo"), F.date_sub("old_lo", 1)), F.array().cast("array<date>")),
                     F.coalesce(month_range(F.date_add("old_hi", 1), F.col("hi")), F.array().cast("array<date>"))))
        extra = spans.select(F.explode(grown).alias("m")).select(F.year("m").alias("Year"), F.month("m").alias("Month"))
        touched = months.unionByName(extra).distinct().select((F.col("Year") * 100 + F.col("Month")).alias("k"))
        return sorted(r.k for r in touched.collect())

    def _rebuild_months(self, batch: int) -> None:
        touched = self._touched_months(batch)
        wanted = self.spark.createDataFrame([(k // 100, k % 100) for k in touched], "Year int, Month int")
        self._replace(wanted, "months", batch)
        tx = self._transactions(batch, months=touched)
        spans = self._spans(batch).withColumnsRenamed({"lo": "_lo", "hi": "_hi"})
        filled = fill_ledger_defaults(fill_date_gaps_in_months(tx, wanted, KEYS, spans=spans))
        rebuilt = add_year_month(filled).select(*_LEDGER)
        self._replace(rebuilt, "ledger", batch, ["Year", "Month"])
        months = self._rows("ledger").filter(F.col("batch") == batch).drop("batch")
        self._replace(monthly_cash_flow(sign_amounts(months), KEYS), "report", batch, ["Year", "Month"])


def _typed_bank(rows: DataFrame) -> DataFrame:
    return type_with_rejects(rows, BANK_MONEY, ["Description"])


def _by_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"Year": F.year("Date"), "Month": F.month("Date")})


def _months_of(df: DataFrame) -> list[int | None]:
    """Distinct ``Year * 100 + Month`` of the rows' dates (None for undated
    rows); at most one entry per calendar month of the data's span."""
    keys = df.select((F.year("Date") * 100 + F.month("Date")).alias("k")).distinct().collect()
    return [r.k for r in keys]


def _in_months(months: Sequence[int | None]):
    """Partition filter on ``Year``/``Month`` for the given month keys."""
    known = [k for k in months if k is not None]
    cond = (F.col("Year") * 100 + F.col("Month")).isin(known) if known else F.lit(False)
    if any(k is None for k in months):
        cond = cond | F.col("Year").isNull()
    return cond
