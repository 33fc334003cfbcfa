"""Jobs that write: what they leave in the folder that the caller names."""

from pyspark.sql import functions as F

from ledgerflow.operators.clean import validate_statements
from ledgerflow.plans import ledger, pages
from ledgerflow.sources import tables


def _bag(df):
    return sorted(map(repr, df.collect()))


def test_ledger_job_writes_ledger_and_quarantine(spark, odd_dir, tmp_path):
    out = str(tmp_path / "books")
    returned = ledger.owner_ledgers(spark, odd_dir, out)
    bank, card = tables.bank_rows(spark, odd_dir), tables.card_rows(spark, odd_dir)
    assert _bag(spark.read.parquet(f"{out}/quarantine")) == _bag(validate_statements(bank, card))
    lazy = ledger.build_ledger(bank, card, tables.accounts(spark, odd_dir))
    assert _bag(returned) == _bag(lazy.select(returned.columns))


def test_ledger_without_balance(spark, sf_small):
    bank, card, accounts = (read(spark, sf_small) for read in (tables.bank_rows, tables.card_rows, tables.accounts))
    days = ledger.build_ledger(bank.drop("Balance"), card, accounts).agg(F.count_distinct("owner_id", "Date")).first()
    assert days == ledger.build_ledger(bank.where("true"), card, accounts).agg(F.count_distinct("owner_id", "Date")).first()


def test_page_jobs_write_each_statement_in_order(spark, data_dir, tmp_path):
    for job, folder, first in ((pages.positional_statements, "banking", "Description"),
                               (pages.tagged_statements, "banking", "Description"),
                               (pages.card_statements, "credit", "Merchant")):
        out = tmp_path / job.__name__
        rows = job(spark, f"{data_dir}/sf0.01", str(out)).select("capture_id", "seq", first).collect()
        files = list((out / folder).rglob("part-*.csv"))
        captures = {r.capture_id for r in rows}
        assert captures and len(files) == len(captures)
        written = spark.read.option("header", True).option("escape", '"').option("multiLine", True).option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(str(out / folder))
        by_file = {}
        for r in written.select("capture_id", first).collect():
            by_file.setdefault(r.capture_id, []).append(r[first] or None)
        expected = {}
        for r in sorted(rows, key=lambda r: (r.capture_id, r.seq)):
            expected.setdefault(r.capture_id, []).append(r[first] or None)
        assert by_file == expected


def test_ledger_from_pages_writes_what_it_returns(spark, sf_small, tmp_path):
    out = str(tmp_path / "pages")
    returned = pages.ledger_from_pages(spark, sf_small, out)
    assert returned.where("NOT is_gap").count() > 0
    bank, card = (spark.read.parquet(f"{out}/{name}").withColumnRenamed("capture_id", "file_id").withColumn(
        "line_no", F.col("seq").cast("int")) for name in ("bank_rows", "card_rows"))
    assert _bag(spark.read.parquet(f"{out}/quarantine")) == _bag(validate_statements(bank, card))
