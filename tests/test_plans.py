"""Plan checks: outside page extraction, jobs are native Spark plans with no
Python stage, and building a plan starts no Spark job (work happens only when
the result is written or collected).  Jobs that persist tables or cut lineage
are expected to run while they are built and are left out of the second
check."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.operators.clean import type_bank_rows
from test_oracles import CASES

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")

# Jobs that write tables (the quarantine, the ledger, reports) or checkpoint
# while they are built; their results are read back from what they wrote.
PERSISTING = {"write_ledger", "write_statements", "statement_csv_round_trip", "sort_ledger", "ledger_head",
              "cash_flow_report", "owner_ledgers", "combined_ledger", "signed_ledger", "validate_statements",
              "normalize_bank_statement", "normalize_card_statement", "cash_flow_without_gaps", "cash_flow_combined",
              "signed_cash_flow", "ledger_gap_days", "fill_date_gaps", "fill_ledger_defaults", "add_year_month"}


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CASES))
def test_no_python_stage(spark, sf_small, name):
    job, _ = CASES[name]
    plan = _plan_text(job(spark, sf_small))
    assert not [n for n in PYTHON_NODES if n in plan], plan


@pytest.mark.parametrize("name", sorted(set(CASES) - PERSISTING))
def test_building_a_plan_starts_no_job(spark, sf_small, name):
    job, _ = CASES[name]
    sc = spark.sparkContext
    group = f"build-{name}"
    sc.setJobGroup(group, "plan only")
    try:
        job(spark, sf_small)
        started = list(sc.statusTracker().getJobIdsForGroup(group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert started == []


def test_a_cell_is_parsed_once(spark):
    """The value of a cell and the check of its row come from one parse."""
    rows = spark.createDataFrame(
        [("Jul 4, 2023", "a", "\u2212$1,234.50", " NaN ", ""), ("Jul 5, 2023", "b", "$", None, "7"), ("Feb 30, 2023", "c", None, "1", None)],
        "Date string, Description string, Withdrawals string, Deposits string, Balance string")
    typed = type_bank_rows(rows)
    assert [tuple(r) for r in typed.collect()] == [
        (dt.date(2023, 7, 4), "a", Decimal("-1234.50"), None, None, True),
        (dt.date(2023, 7, 5), "b", None, None, Decimal("7.00"), False),
        (None, "c", None, Decimal("1.00"), None, False)]
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("gettimestamp("), plan.count("try_cast("), plan.count("translate(")) == (1, 3, 3), plan
