"""Every job with a DuckDB twin returns the same multiset of rows, on the
smallest scale and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from ledgerflow.plans import duckdb_sql as sql
from ledgerflow.plans import io_jobs, ledger, listing, profiles, steps, stored

from oracle import assert_same

CASES = {
    "cash_flow_report": (ledger.cash_flow_report_job, sql.CASH_FLOW_REPORT_SQL),
    "owner_ledgers": (ledger.owner_ledgers, sql.OWNER_LEDGERS_SQL),
    "combined_ledger": (ledger.combined_ledger, sql.COMBINED_LEDGER_SQL),
    "signed_ledger": (ledger.signed_ledger, sql.SIGNED_LEDGER_SQL),
    "signed_cash_flow": (ledger.signed_cash_flow, sql.SIGNED_CASH_FLOW_SQL),
    "cash_flow_combined": (ledger.cash_flow_combined, sql.CASH_FLOW_COMBINED_SQL),
    "cash_flow_without_gaps": (ledger.cash_flow_without_gaps, sql.CASH_FLOW_WITHOUT_GAPS_SQL),
    "ledger_gap_days": (ledger.ledger_gap_days, sql.LEDGER_GAP_DAYS_SQL),
    "normalize_dates": (steps.normalize_dates, sql.NORMALIZE_DATES_SQL),
    "normalize_mixed_dates": (steps.normalize_mixed_dates, sql.NORMALIZE_MIXED_DATES_SQL),
    "normalize_money": (steps.normalize_money, sql.NORMALIZE_MONEY_SQL),
    "normalize_money_or_zero": (steps.normalize_money_or_zero, sql.NORMALIZE_MONEY_OR_ZERO_SQL),
    "clean_descriptions": (steps.clean_descriptions, sql.CLEAN_DESCRIPTIONS_SQL),
    "normalize_bank_statement": (steps.normalize_bank_statement, sql.NORMALIZE_BANK_SQL),
    "normalize_card_statement": (steps.normalize_card_statement, sql.NORMALIZE_CARD_SQL),
    "validate_statements": (steps.validate_statements, sql.VALIDATE_STATEMENTS_SQL),
    "fix_withdrawal_sign": (steps.fix_withdrawal_sign, sql.FIX_WITHDRAWAL_SIGN_SQL),
    "zero_fill_amounts": (steps.zero_fill_amounts, sql.ZERO_FILL_AMOUNTS_SQL),
    "dedupe_statements": (steps.dedupe_statements, sql.DEDUPE_STATEMENTS_SQL),
    "drop_empty_amounts": (steps.drop_empty_amounts, sql.DROP_EMPTY_AMOUNTS_SQL),
    "unpivot_bank_rows": (steps.unpivot_bank_rows, sql.UNPIVOT_BANK_ROWS_SQL),
    "conform_card_rows": (steps.conform_card_rows, sql.CONFORM_CARD_ROWS_SQL),
    "union_transactions": (steps.union_transactions, sql.UNION_TRANSACTIONS_SQL),
    "default_category": (steps.default_category, sql.DEFAULT_CATEGORY_SQL),
    "distinct_types": (steps.distinct_types, sql.DISTINCT_TYPES_SQL),
    "date_bounds": (steps.date_bounds, sql.DATE_BOUNDS_SQL),
    "date_spine": (steps.date_spine, sql.DATE_SPINE_SQL),
    "fill_date_gaps": (steps.fill_date_gaps, sql.FILL_DATE_GAPS_SQL),
    "fill_ledger_defaults": (steps.fill_ledger_defaults, sql.FILL_LEDGER_DEFAULTS_SQL),
    "add_year_month": (steps.add_year_month, sql.ADD_YEAR_MONTH_SQL),
    "read_statements": (steps.read_statements, sql.READ_STATEMENTS_SQL),
    "union_statements": (steps.union_statements, sql.READ_STATEMENTS_SQL),
    "null_profile": (profiles.null_profile, sql.NULL_PROFILE_SQL),
    "column_counts": (profiles.column_counts, sql.COLUMN_COUNTS_SQL),
    "summary_stats": (profiles.summary_stats, sql.SUMMARY_STATS_SQL),
    "dedupe_audit": (profiles.dedupe_audit, sql.DEDUPE_AUDIT_SQL),
    "statement_quality_report": (profiles.statement_quality_report, sql.STATEMENT_QUALITY_SQL),
    "export_file_periods": (profiles.export_file_periods, sql.EXPORT_FILE_PERIODS_SQL),
    "account_keys": (profiles.account_keys, sql.ACCOUNT_KEYS_SQL),
    "account_key_collisions": (profiles.account_key_collisions, sql.ACCOUNT_KEY_COLLISIONS_SQL),
    "read_stored_ledger": (stored.read_stored_ledger, sql.READ_STORED_LEDGER_SQL),
    "sign_amounts": (stored.signed_stored_ledger, sql.SIGN_AMOUNTS_SQL),
    "stored_cash_flow": (stored.stored_cash_flow, sql.STORED_CASH_FLOW_SQL),
    "category_spending": (stored.category_spending, sql.CATEGORY_SPENDING_SQL),
    "top_spending_categories": (stored.top_spending_categories, sql.CATEGORY_RANK_SQL),
    "type_stats": (stored.type_stats, sql.TYPE_STATS_SQL),
    "unusual_transactions": (stored.unusual_transactions, sql.LARGE_TRANSACTIONS_SQL),
    "spending_mix": (stored.spending_mix, sql.SPENDING_MIX_SQL),
    "sort_ledger": (listing.sort_ledger, sql.SORTED_LEDGER_SQL),
    "ledger_head": (listing.ledger_head, sql.LEDGER_HEAD_SQL),
    "write_ledger": (io_jobs.write_ledger, sql.LEDGER_PARTITION_COUNTS_SQL),
    "write_statements": (io_jobs.write_statements, sql.WRITE_STATEMENTS_SQL),
    "statement_csv_round_trip": (io_jobs.statement_csv_round_trip, sql.READ_STATEMENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_small(spark, sf_small, name):
    job, query = CASES[name]
    assert_same(job(spark, sf_small), sf_small, query)


ODD_CASES = ["cash_flow_report", "owner_ledgers", "signed_ledger", "validate_statements", "dedupe_statements",
             "statement_quality_report", "export_file_periods", "null_profile", "stored_cash_flow",
             "account_key_collisions", "statement_csv_round_trip", "sort_ledger", "category_spending",
             "top_spending_categories", "type_stats", "unusual_transactions", "spending_mix"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_duckdb_odd_rows(spark, odd_dir, name):
    job, query = CASES[name]
    assert_same(job(spark, odd_dir), odd_dir, query)
