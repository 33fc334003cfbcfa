"""The analyses of statements equal their plain-Python restatements, on the
smallest scale and on the copy with nulls, repeated rows and repeated keys."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

import brute_statements as brute
from ledgerflow.operators import merchants, transfers
from ledgerflow.plans import analyses

from oracle import norm


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def _same(frame, expected):
    def plain(value):
        return round(value, 6) if isinstance(value, Decimal) else norm(value)

    def rows(found):
        return Counter(tuple(f"{v:.2f}" if isinstance(v, Decimal) else plain(v) for v in row) for row in found)

    found, expected = rows(frame.collect()), rows(expected)
    assert found == expected, (list((found - expected).elements())[:3], list((expected - found).elements())[:3])
    assert expected


def _linked(root):
    return brute.rows(root, "linked_bank_rows"), brute.rows(root, "linked_card_rows"), brute.rows(root, "accounts")


def _landed(root):
    return brute.rows(root, "bank_rows"), brute.rows(root, "card_rows"), brute.rows(root, "accounts")


def test_daily_balances(spark, root):
    _same(analyses.daily_balances(spark, root), brute.daily_balances(_linked(root)[0]))


def test_balance_check(spark, root):
    bank, _, accounts = _linked(root)
    _same(analyses.ledger_balance_check(spark, root), brute.check_balances(bank, accounts))


def test_transfer_pairs_and_double_counted_totals(spark, root, tmp_path):
    expected = list(brute.transfer_pairs(*_linked(root)))
    _same(analyses.transfer_pairs(spark, root, str(tmp_path)), expected)
    totals = spark.read.parquet(f"{tmp_path}/double_counted").collect()
    assert sum(row.double_counted for row in totals) == sum(row[-1] for row in expected)


def test_pairs_of_one_size_choose_in_order(spark):
    """Made-up lines: many withdrawals and payments of one size, closer and further apart than they may be."""
    first = dt.date(2024, 1, 1)
    days = [0, 0, 3, 4, 9, 20, 21, 22, 40], [5, 6, 6, 8, 15, 16, 27, 27, 46]
    bank = [(7, k, 1, 1, first + dt.timedelta(day), f"a{k}", Decimal("5.00"), None, None) for k, day in enumerate(days[0])]
    card = [(7, k, 1, 2, first + dt.timedelta(day), None, f"b{k}", Decimal("-5.00")) for k, day in enumerate(days[1])]
    lineage = "owner_id bigint, file_id bigint, line_no int, account_id bigint, Date date, "
    money = "decimal(18,2)"
    found = transfers.transfer_pairs(
        spark.createDataFrame(bank, f"{lineage} Description string, Withdrawals {money}, Deposits {money}, Balance {money}"),
        spark.createDataFrame(card, f"{lineage} Category string, Merchant string, Amount {money}")).collect()
    assert sorted((row.bank_file_id, row.card_file_id) for row in found) == [(0, 0), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 6)]


def test_recurring_payments(spark, root):
    _same(analyses.recurring_payments(spark, root), brute.recurring_payments(*_linked(root)))


def test_budget_variance(spark, root):
    _same(analyses.budget_variance(spark, root), brute.budget_variance(brute.rows(root, "ledger_exports"), brute.rows(root, "budgets")))


def test_missing_statements(spark, root):
    bank, card, _ = _landed(root)
    _same(analyses.missing_statements(spark, root), [(source, *hole) for source, lines in (("bank", bank), ("card", card))
                                                     for hole in brute.missing_months(lines)])


def test_merged_transactions(spark, root):
    _same(analyses.merged_transactions(spark, root), brute.merged(*_landed(root)[:2]).elements())


def test_card_debt(spark, root):
    _same(analyses.card_debt(spark, root), brute.card_debt(brute.merged(*_linked(root)[:2])))


def test_merchant_spending(spark, root):
    _same(analyses.merchant_spending(spark, root), brute.merchant_spending(brute.merged(*_linked(root)[:2])))


def test_report_revisions(spark, root):
    _same(analyses.report_revisions(spark, root), brute.report_revisions(*_landed(root)))


def test_seasonal_patterns(spark, root):
    _same(analyses.seasonal_patterns(spark, root), brute.seasonal_patterns(brute.report(*_linked(root))))


def test_forecasts_beat_the_month_before_and_know_no_later_month(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    totals = {key: -spending for key, (_, spending) in brute.report(*_linked(root)).items()}
    rows = {(row.owner_id, row.Year * 12 + row.Month - 1): row for row in analyses.spending_forecast(spark, root).collect()}
    past = {key: row for key, row in rows.items() if row.spent is not None}
    assert past and {key: row.spent for key, row in past.items()} == {
        key: spent for key, spent in totals.items() if (key[0], key[1] - 3) in totals}
    assert {owner for owner, _ in rows.keys() - past.keys()} == {owner for owner, _ in past}
    missed = sum(abs(row.forecast - row.spent) for row in past.values())
    assert missed <= Decimal("0.8") * sum(abs(totals[owner, at - 1] - row.spent) for (owner, at), row in past.items())
    owner, at = max(past)
    earlier = sorted(totals[owner, m] for m in range(at - 12, at) if (owner, m - 1) in totals)
    assert rows[owner, at].forecast == ((earlier[(len(earlier) - 1) // 2] + earlier[len(earlier) // 2]) / 2).quantize(Decimal("0.01"), "ROUND_HALF_UP")


def test_categories_follow_the_merchants_named(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    bank, card, _ = _linked(root)
    printed = {(r["file_id"], r["line_no"]): (brute.reduced(r["Merchant"]), r["Category"]) for r in card
               if (r["Merchant"] or "").strip() and (r["Category"] or "").strip()}
    names, pairs = Counter(name for name, _ in printed.values()), Counter(printed.values())
    known = {name: category for (name, category), n in pairs.items() if name and names[name] >= 10 and 10 * n >= 9 * names[name]}
    expected = {}
    for line in bank:
        if brute.readable(line["Withdrawals"]):
            text = f" {brute.reduced(line['Description'])} "
            fitting = {category for name, category in known.items() if f" {name} " in text}
            expected[line["file_id"], line["line_no"]] = line["Description"], fitting.pop() if len(fitting) == 1 else None
    found = {(r.file_id, r.line_no): (r.Description, r.Category) for r in analyses.categorize_transactions(spark, root).collect()}
    assert found == expected and any(category for _, category in found.values())


def test_the_first_and_shortest_known_name_counts(spark):
    """Made-up names, one inside another."""
    texts = spark.createDataFrame([("pos blue kettle york",), ("kettle blue",), ("",), ("kettles",)], "text string")
    names = spark.createDataFrame([("blue",), ("blue kettle",), ("kettle",)], "name string")
    found = sorted((row.text, row["at"], row.length, row.name) for row in merchants.names_within(texts, names).collect())
    assert found == [("kettle blue", 1, 1, "kettle"), ("kettle blue", 2, 1, "blue"), ("pos blue kettle york", 2, 1, "blue"),
                     ("pos blue kettle york", 2, 2, "blue kettle"), ("pos blue kettle york", 3, 1, "kettle")]
    assert merchants.names_within(texts, names.limit(0)).isEmpty()
