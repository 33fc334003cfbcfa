"""Statement CSV files and ledger tables survive writing and reading back."""

import os

from ledgerflow.schemas import BANK_EXPORT_SCHEMA
from ledgerflow.sources.ledger_io import read_ledger_csv, typed_stored_ledger, write_ledger
from ledgerflow.sources.statements import (
    CSV_READ,
    as_statement_text,
    read_statement_csv,
    with_account_key,
    write_statement_csv,
)

# Made-up statement lines with the awkward text real exports hold.
AWKWARD = [
    (1, 1, 11, 7, "Jul 2, 2024", 'GROCER, "MAIN" ST', "$45.10", None, "$2,454.90"),
    (1, 2, 11, 7, "  Jul 3, 2024\n", "line one\nline two", "", "None", "nan"),
    (1, 3, 11, 7, "Jul 4, 2024", "  padded  ", "−$1,200.00", "$0.00", None),
    (2, 1, 12, 7, "Jul 5, 2024", "Café Lumière, 東京ストア", None, "$5", "$5"),
]


def _rows(spark):
    return spark.createDataFrame(AWKWARD, BANK_EXPORT_SCHEMA)


def test_statement_csv_round_trip(spark, tmp_path):
    text = as_statement_text(_rows(spark))
    path = str(tmp_path / "bank")
    write_statement_csv(text, path)
    back = spark.read.schema(BANK_EXPORT_SCHEMA).options(**CSV_READ).csv(path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, text.collect()))
    got = {r.line_no: r for r in back.filter("file_id = 1").collect()}
    assert got[2].Description == "line one\nline two" and got[2].Date == "  Jul 3, 2024\n"
    assert got[2].Withdrawals is None and got[2].Deposits == "None" and got[2].Balance == "nan"
    assert got[1].Description == 'GROCER, "MAIN" ST' and got[3].Description == "  padded  "


def test_read_statement_csv_quotes_and_lineage(spark, tmp_path):
    path = tmp_path / "chequing.csv"
    path.write_text('Date,Description,Withdrawals,Deposits,Balance\n'
                    '"Jun 29, 2024","GROCER, ""MAIN"" ST",$45.10,,"$2,454.90"\n'
                    '"Jul 2, 2024","TWO\nLINES",$1.00,,\n', encoding="utf-8")
    rows = read_statement_csv(spark, str(path)).collect()
    assert [(r.Date, r.Description, r.Deposits) for r in rows] == [
        ("Jun 29, 2024", 'GROCER, "MAIN" ST', None), ("Jul 2, 2024", "TWO\nLINES", None)]
    assert all(r.source_file.endswith("chequing.csv") for r in rows)


def test_statement_columns_are_found_by_header_name(spark, tmp_path):
    # Made-up exports: one in the usual order, one reordered, one without Balance and with a column of its own.
    (tmp_path / "a.csv").write_text("Date,Description,Withdrawals,Deposits,Balance\na,b,1,2,3\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text('\ufeff"Date",Deposits,Withdrawals,Balance,Description\r\na,2,1,3,"b"\r\n', encoding="utf-8")
    (tmp_path / "c.csv").write_text("Branch,Description,Date,Withdrawals,Deposits\nx,b,a,1,2\n", encoding="utf-8")
    (tmp_path / "d.csv").write_text("", encoding="utf-8")
    rows = read_statement_csv(spark, str(tmp_path)).orderBy("source_file").collect()
    assert [tuple(r)[:5] for r in rows] == [("a", "b", "1", "2", "3"), ("a", "b", "1", "2", "3"), ("a", "b", "1", "2", None)]


def test_header_names_count_exactly_and_may_be_quoted(spark, tmp_path):
    # Made-up exports: names with commas, line breaks, other case and outer spaces, a name twice, and files without lines or Date.
    (tmp_path / "a.csv").write_text('\r\n"Note, long","Da""te", Date,date,"Two\nlines",Date,Description,Date,Balance\r\n'
                                    'x,y,z,w,v,"Jul 2, 2024","say ""hi"", ""you""\r\nthere",no,""\r\n\r\nshort\r\n', encoding="utf-8", newline="")
    (tmp_path / "b.csv").write_text("Date,Description\n", encoding="utf-8")
    (tmp_path / "c.csv").write_text("date,Description\nJul 2,x\n", encoding="utf-8")
    rows = read_statement_csv(spark, str(tmp_path)).collect()
    assert [(r.Date, r.Description, r.Balance) for r in rows] == [("Jul 2, 2024", 'say "hi", "you"\r\nthere', None), (None, None, None)]


def test_statement_folders_have_one_file_each_and_keep_text_keys(spark, tmp_path):
    rows = spark.range(400).selectExpr("cast(id as string) AS Date", "'banking' AS kind", "concat('00', id % 4) AS account_key")
    root = tmp_path / "statements"
    write_statement_csv(rows.repartition(8), str(root), partition_by=("kind", "account_key"))
    assert len(list(root.rglob("part-*.csv"))) == 4
    assert {r.account_key for r in read_statement_csv(spark, str(root)).collect()} == {"000", "001", "002", "003"}


def test_statement_folders_keep_colliding_names(spark, tmp_path):
    accounts = spark.createDataFrame(
        [(11, "banking", "A-1"), (12, "banking", "A 1")], "account_id bigint, kind string, account_name string")
    keyed = with_account_key(as_statement_text(_rows(spark)), accounts)
    root = str(tmp_path / "statements")
    write_statement_csv(keyed, root, partition_by=("kind", "account_key"))
    assert os.listdir(os.path.join(root, "kind=banking")) == ["account_key=A_1"]
    back = spark.read.options(**CSV_READ).csv(root)
    assert {r.account_name for r in back.select("account_name").distinct().collect()} == {"A-1", "A 1"}


LEDGER = "owner_id bigint, Date date, Description string, Amount decimal(18,2), Year int, Month int"


def test_ledger_rewrite_replaces_only_present_months(spark, tmp_path):
    path = str(tmp_path / "ledger")
    first = spark.createDataFrame([(1, None, "a", None, 2024, 6), (1, None, "b", None, 2024, 7)], LEDGER)
    write_ledger(first, path)
    write_ledger(spark.createDataFrame([(1, None, "c", None, 2024, 7)], LEDGER), path)
    got = sorted((r.Description, r.Year, r.Month) for r in spark.read.parquet(path).collect())
    assert got == [("a", 2024, 6), ("c", 2024, 7)]


def test_stored_ledger_csv_reads_text_none_and_drops_headers(spark, tmp_path):
    path = tmp_path / "ledger.csv"
    path.write_text("owner_id,Date,Description,Amount,Type,Category,Year,Month\n"
                    "7,2024-07-02,No Transaction,0.0,None,None,2024,7\n"
                    ",Date,Description,Amount,Type,Category,,\n"
                    '7,2024-07-03,"GROCER, ""MAIN"" ST",45.105,withdraw,Debit_Card,2024,7\n', encoding="utf-8")
    rows = typed_stored_ledger(read_ledger_csv(spark, str(path))).orderBy("Date").collect()
    assert [(str(r.Date), r.Description, str(r.Amount), r.Type, r.Category) for r in rows] == [
        ("2024-07-02", "No Transaction", "0.00", "None", "None"),
        ("2024-07-03", 'GROCER, "MAIN" ST', "45.11", "withdraw", "Debit_Card")]
