"""Whole statement files to rows and ledgers, compared with Python's csv module.  The small files are made up for the test."""

import csv
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import files as jobs
from ledgerflow.plans.ledger import build_ledger
from ledgerflow.schemas import BANK_COLUMNS, CARD_COLUMNS
from ledgerflow.sources import tables
from ledgerflow.sources.statements import file_records

COLUMNS = {"banking": BANK_COLUMNS, "credit": CARD_COLUMNS}
ALL = [*BANK_COLUMNS, "Category", "Merchant", "Amount"]


def _records(content, kind):
    names, *lines = [row for row in csv.reader(io.StringIO(content.removeprefix("﻿"), newline="")) if row]
    for number, line in enumerate(lines if "Date" in names else [], 1):
        cells = dict(reversed(list(zip(names, line))))
        yield number, *((cells.get(name) or None) if name in COLUMNS[kind] else None for name in ALL)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_imported_files_equal_the_csv_module(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    found = jobs.import_statement_files(spark, root, str(tmp_path)).select("file_id", "kind", "line_no", *ALL).collect()
    expected = [(row.file_id, row.kind, *record) for row in tables.statement_files(spark, root).collect()
                for record in _records(row.content, row.kind)]
    assert Counter(map(tuple, found)) == Counter(expected) and expected


def _files(spark, contents):
    rows = [(k, 1, 7, kind, content) for k, (kind, content) in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id bigint, account_id bigint, owner_id bigint, kind string, content string")


def test_absent_columns_are_reported_and_undated_files_quarantined(spark, tmp_path):
    files = _files(spark, [("banking", "Date,Description,Withdrawals\na,b,1\n"), ("credit", "Amount,date\n1,x\n"), ("credit", ",".join(CARD_COLUMNS)),
                           ("banking", "")])
    undated = jobs.file_checks(files, str(tmp_path)).collect()
    assert sorted((row.source, row.file_id, row.reason) for row in undated) == [("bank", 3, "missing_column"), ("card", 1, "missing_column")]
    absent = {row.file_id: row.absent for row in spark.read.parquet(f"{tmp_path}/absent_columns").collect()}
    assert absent == {0: ["Deposits", "Balance"], 1: ["Date", "Category", "Merchant"], 3: BANK_COLUMNS}


def test_the_order_of_columns_changes_nothing(spark):
    table = [["Date", "Description", "Balance"], ["Jul 2, 2024", 'a "b", c\nd', "$1,000.00"], ["", " x ", "nan"], ["e", "f", ""]]
    texts = []
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 0]):
        text = io.StringIO(newline="")
        csv.writer(text).writerows([[row[k] for k in order] for row in table])
        texts.append(("banking", text.getvalue()))
    rows = file_records(_files(spark, texts), BANK_COLUMNS).drop("file_id").groupBy("line_no", *BANK_COLUMNS).count().collect()
    assert len(rows) == 3 and all(row["count"] == 3 for row in rows)


def test_a_field_with_very_many_quotes(spark):
    text = 'say ""hi"", ' * 50_000
    row = file_records(_files(spark, [("banking", f'Date,Description\n1,"{text}"\n')]), BANK_COLUMNS).first()
    assert row.Description == text.replace('""', '"')


def test_ledger_of_files_and_a_second_build_into_the_same_folder(spark, sf_small, tmp_path):
    out = str(tmp_path)
    found = Counter(map(tuple, jobs.ledger_from_files(spark, sf_small, out).collect()))
    rows = jobs.import_statement_files(spark, sf_small, f"{out}/import")
    expected = build_ledger(rows.where("kind = 'banking'"), rows.where("kind = 'credit'"), tables.accounts(spark, sf_small))
    assert found == Counter(map(tuple, expected.collect())) and found
    again = jobs.written_ledger(*_typed(spark, "Jul 2, 2024"), tables.accounts(spark, sf_small), out)
    assert [(str(row.Date), row.is_gap) for row in again.collect()] == [("2024-07-02", False)]


def _typed(spark, day):
    from ledgerflow.operators.clean import normalize_bank_statement, normalize_card_statement

    bank = spark.createDataFrame([(1, 1, 1, 7, day, "x", "1", "", "")], "file_id bigint, line_no int, account_id bigint, owner_id bigint, "
                                 "Date string, Description string, Withdrawals string, Deposits string, Balance string")
    card = bank.limit(0).select("file_id", "line_no", "account_id", "owner_id", "Date", *(F.lit("").alias(c) for c in CARD_COLUMNS[1:]))
    return normalize_bank_statement(bank), normalize_card_statement(card)
