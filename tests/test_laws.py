"""Laws the ledger steps obey, checked on the small scale and the odd-rows copy."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import clean, gaps, ledger as ops
from ledgerflow.plans.ledger import build_ledger, cash_flow_report, ledger_transactions
from ledgerflow.sources import tables


@pytest.fixture(params=["small", "odd"])
def root(request, sf_small, data_dir):
    import os
    if request.param == "small":
        return sf_small
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy")
    return path


def _inputs(spark, root):
    return tables.bank_rows(spark, root), tables.card_rows(spark, root), tables.accounts(spark, root)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_dedupe_is_idempotent(spark, root):
    bank, _, accounts = _inputs(spark, root)
    typed = ops.zero_fill_amounts(ops.fix_withdrawal_sign(ops.with_account_rules(
        clean.normalize_bank_statement(bank), accounts)))
    once = ops.dedupe_statements(typed)
    assert _bag(ops.dedupe_statements(once)) == _bag(once)


def test_gap_filling_keeps_sums_and_covers_every_day(spark, root):
    tx = ledger_transactions(*_inputs(spark, root))
    filled = gaps.fill_date_gaps(tx)
    before = {r.owner_id: r.s for r in tx.groupBy("owner_id").agg(F.sum("Amount").alias("s")).collect()}
    after = {r.owner_id: r.s for r in filled.groupBy("owner_id").agg(F.sum("Amount").alias("s")).collect()}
    assert before == after
    spans = filled.groupBy("owner_id").agg(
        F.countDistinct("Date").alias("days"), F.min("Date").alias("lo"), F.max("Date").alias("hi")).collect()
    assert all(r.days == (r.hi - r.lo).days + 1 for r in spans)
    # A filler row appears only on a day without transactions, and only once.
    per_day = filled.groupBy("owner_id", "Date").agg(F.count_if("is_gap").alias("g"), F.count("*").alias("n"))
    assert per_day.filter("g > 0 AND (g <> 1 OR n <> 1)").count() == 0


def test_unpivot_conserves_totals(spark, root):
    typed = clean.normalize_bank_statement(tables.bank_rows(spark, root))
    tx = ops.unpivot_bank_rows(typed, ["file_id", "line_no", "Date"])
    sums = {r.Type: r.s for r in tx.groupBy("Type").agg(F.sum("Amount").alias("s")).collect()}
    src = typed.agg(F.sum("Withdrawals").alias("w"), F.sum("Deposits").alias("d")).first()
    assert sums.get("withdraw") == src.w and sums.get("deposits") == src.d


def test_report_net_is_income_plus_spending(spark, root):
    report = cash_flow_report(*_inputs(spark, root))
    assert report.filter(F.col("Net_Cash_Flow") != F.col("Total_Income") + F.col("Total_Spending")).count() == 0
    assert report.filter((F.col("Total_Income") < 0) | (F.col("Total_Spending") > 0)).count() == 0


def test_ledger_does_not_depend_on_partitioning(spark, root):
    bank, card, accounts = _inputs(spark, root)
    base = _bag(build_ledger(bank, card, accounts))
    for parts in (1, 17):
        assert _bag(build_ledger(bank.repartition(parts), card.repartition(parts), accounts)) == base


def test_month_restricted_gap_filling_equals_full_filling(spark, sf_small):
    from ledgerflow.operators.gaps import fill_date_gaps_in_months

    tx = ledger_transactions(*_inputs(spark, sf_small))
    months = spark.createDataFrame([(2022, 1), (2023, 7), (2024, 12), (2021, 5)], "Year int, Month int")
    full = gaps.fill_date_gaps(tx, defaults=True).withColumns({"Year": F.year("Date"), "Month": F.month("Date")})
    expected = full.join(months, ["Year", "Month"], "left_semi").drop("Year", "Month")
    assert _bag(fill_date_gaps_in_months(tx, months)) == _bag(expected)
