"""The Spark page extraction equals a plain-Python restatement of each
layout's rules (``brute_pages``) over every saved page, on the two smaller
scales and on the copy with odd rows (the smallest scale has no card pages)."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerflow.plans import pages

import brute_pages

LAYOUTS = {
    "positional": (pages.positional_page_rows, brute_pages.positional_rows,
                   ["Date", "Description", "Withdrawals", "Deposits", "Balance"]),
    "tagged": (pages.tagged_page_rows, brute_pages.tagged_rows,
               ["Date", "Description", "Withdrawals", "Deposits", "Balance"]),
    "card": (pages.card_page_rows, brute_pages.card_rows, ["Date", "Category", "Merchant", "Amount"]),
}


def _expected(root, layout, rule):
    table = pq.read_table(f"{root}/statement_pages.parquet",
                          columns=["page_id", "capture_id", "owner_id", "account_id", "layout", "html"])
    rows = []
    for page in table.to_pylist():
        if page["layout"] != layout:
            continue
        for n, values in enumerate(rule(page["html"]), start=1):
            rows.append((page["page_id"], page["capture_id"], page["owner_id"], page["account_id"], n, *values))
    return rows


@pytest.mark.parametrize("layout", sorted(LAYOUTS))
@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_extraction_equals_brute_force(spark, data_dir, which, layout):
    root = f"{data_dir}/{which}"
    job, rule, values = LAYOUTS[layout]
    got = job(spark, root).select("page_id", "capture_id", "owner_id", "account_id", "row_no", *values)
    expected = _expected(root, layout, rule)
    a, b = Counter(tuple(r) for r in got.collect()), Counter(expected)
    if which == "odd":
        assert len(expected) > 0
    assert a == b, f"only spark: {list((a - b).elements())[:3]}; only brute force: {list((b - a).elements())[:3]}"


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_account_lists_equal_brute_force(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    table = pq.read_table(f"{root}/summary_pages.parquet", columns=["page_id", "owner_id", "layout", "html"])
    expected = []
    for page in table.to_pylist():
        for n, (name, kind) in enumerate(brute_pages.summary_accounts(page["html"], page["layout"]), start=1):
            expected.append((page["page_id"], page["owner_id"], page["layout"], n, name, kind))
    got = pages.extract_accounts(spark, root).select("page_id", "owner_id", "layout", "position", "account", "kind")
    a, b = Counter(tuple(r) for r in got.collect()), Counter(expected)
    assert len(expected) > 0
    assert a == b, f"only spark: {list((a - b).elements())[:3]}; only brute force: {list((b - a).elements())[:3]}"
