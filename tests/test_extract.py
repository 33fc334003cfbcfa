"""Row extraction from saved pages.  The pages are made up for the test, one
per layout, with the awkward cases such pages hold: entities, empty cells,
an unclosed <img>, short rows, hidden detail rows, nested and unrelated
tables, and a statement spanning two pages."""

import gc
from decimal import Decimal

import pyarrow as pa
import pytest

from ledgerflow.operators import extract, html

POSITIONAL_PAGE_1 = """<html><body>
<table class="td-table"><tr><td>Balance summary</td><td>&nbsp;</td><td>a</td><td>b</td><td>c</td></tr></table>
<table class="td-table td-table-border-row td-table-border-column td-margin-bottom-medium">
<tr><th>Date</th><th>Description</th><th>Withdrawals</th><th>Deposits</th><th>Balance</th></tr>
<tr class="td-row"><td>Aug 27, 2024</td><td></td><td>$616.32</td><td></td><td>$3,056.30</td></tr>
<tr class="td-row"><td> Aug 27,
 2024 </td><td><div class="td-forscreenreader">View more SERVICE  CHARGE</div><span>SERV</span></td>
  <td>$14.63</td><td>&nbsp;</td><td>−$621.73</td></tr>
<tr class="td-JShide td-details3"><td>Ref</td><td>Details &amp; notes</td><td></td><td></td><td>x</td></tr>
<tr class="td-row"><td>Aug 25, 2024</td><td><a href="#">View more</a> FISH &amp; CHIPS</td><td></td><td>$42.61</td><td>bad</td></tr>
<tr class="td-row"><td>Aug 24, 2024</td><td>SHORT</td><td>$1.00</td></tr>
<tr><td><table class="inner"><tr><td>Pending</td><td>$0.00</td></tr></table></td></tr>
</table><p>Page 1</p></body></html>"""

TAGGED_PAGE = """<html><body><table role="presentation"><tbody><tr><td><rbc-frame class="rbc-frame">
<table class="rbc-transaction-list-table"><thead><tr><th>Date</th></tr></thead><tbody>
<tr data-role="transaction-list-table-date" class="ng-star-inserted"><td class="ng-star-inserted">Nov 16, 2024</td></tr>
<tr data-role="transaction-list-table-transaction" class="ng-star-inserted">
 <td class="ng-star-inserted rbc-transaction-list-date">Nov 16, 2024</td>
 <td class="ng-star-inserted rbc-transaction-list-desc"><div class="ng-star-inserted">GROCER,</div><div class="ng-star-inserted">"MAIN"&nbsp; ST</div><div class="ng-star-inserted"></div><div class="other">HIDDEN</div></td>
 <td class="ng-star-inserted rbc-transaction-list-withdraw">−$6.84</td>
 <td class="ng-star-inserted rbc-transaction-list-deposit"></td>
 <td class="ng-star-inserted rbc-transaction-list-balance">$1,186.91</td></tr>
<tr data-role="transaction-list-table-transaction" class="ng-star-inserted">
 <td class="ng-star-inserted">Nov 15, 2024</td><td class="ng-star-inserted"><div class="ng-star-inserted">COFFEE</div></td>
 <td class="ng-star-inserted">$3.00</td></tr>
<tr data-role="transaction-list-table-transaction" class="ng-star-inserted">
 <td class="ng-star-inserted">Nov 14, 2024</td><td class="ng-star-inserted"><div class="ng-star-inserted">RENT</div></td>
 <td class="unmarked">skip me</td><td class="ng-star-inserted rbc-transaction-list-withdraw">$9.00</td>
 <td class="ng-star-inserted rbc-transaction-list-deposit">$352.54</td><td class="ng-star-inserted">$2,055.54</td></tr>
</tbody></table></rbc-frame></td></tr></tbody></table>
<table class="rbc-footer"><tr data-role="transaction-list-table-transaction"><td class="ng-star-inserted">Need help?</td></tr></table>
</body></html>"""

CARD_PAGE_1 = """<html><body><table class="spend-manager-transaction-table"><thead><tr><th>Date</th></tr></thead><tbody>
<tr><td class="date">Feb 13, 2024</td><td class="desc"><img src="/c0.svg" title="Retail &amp; Grocery"><span class="merchant">CORNER&nbsp;SHOP</span></td><td>**** 1000</td><td class="amount">$23.72</td></tr>
<tr><td class="date">Feb 10, 2024</td><td class="desc"><span class="merchant">PAYMENT RECEIVED</span></td><td>x</td><td class="amount">−$103.60</td></tr>
<tr><td class="date">Jan 4, 2024</td><td class="desc"><img src="/c3.svg" title="Transportation"></td><td>x</td><td class="amount">$119.74</td></tr>
<tr><td class="date">Jan 3, 2024</td><td class="desc"><span>SHORT</span></td><td>x</td></tr>
</tbody></table><table class="other"><tbody><tr><td>a</td><td><span>b</span></td><td>c</td><td>d</td></tr></tbody></table></body></html>"""

CARD_PAGE_2 = """<html><body><table class="spend-manager-transaction-table"><tbody>
<tr><td>Jan 1, 2024</td><td><span>BOOKNOOK</span></td><td>x</td><td>$4.67</td></tr>
<tr><td>Jan 1, 2024</td><td><span>BOOKNOOK</span></td><td>x</td><td>$4.67</td></tr>
</tbody></table></body></html>"""

PAGE_SCHEMA = ("page_id bigint, capture_id bigint, owner_id bigint, account_id bigint, account string, "
               "layout string, page_no int, html string")


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_positional_rows(spark):
    parsed = extract.page_rows(_pages(spark, [(1, 10, 7, 101, "CHQ", "positional", 1, POSITIONAL_PAGE_1)]))
    rows = extract.positional_rows(parsed).orderBy("row_no").collect()
    got = [(r.row_no, r.Date, r.Description, r.Withdrawals, r.Deposits, r.Balance) for r in rows]
    assert got == [
        (1, "Aug 27, 2024", "", Decimal("616.32"), Decimal("0.00"), Decimal("3056.30")),
        (2, "Aug 27,\n 2024", "SERVICE  CHARGE", Decimal("14.63"), Decimal("0.00"), Decimal("-621.73")),
        (3, "Aug 25, 2024", "FISH & CHIPS", Decimal("0.00"), Decimal("42.61"), Decimal("0.00")),
    ]
    (counts,) = extract.row_counts(parsed).collect()
    # The short row, the nested table's outer row (three cells) and its inner row (two).
    assert (counts.rows_kept, counts.rows_skipped) == (3, 3)


def test_tagged_rows(spark):
    parsed = extract.page_rows(_pages(spark, [(2, 20, 7, 103, "DAY", "tagged", 1, TAGGED_PAGE)]))
    rows = extract.tagged_rows(parsed).orderBy("row_no").collect()
    got = [(r.row_no, r.Date, r.Description, r.Withdrawals, r.Deposits, r.Balance) for r in rows]
    assert got == [
        (1, "Nov 16, 2024", 'GROCER, "MAIN" ST', "−$6.84", "", "$1,186.91"),
        (2, "Nov 15, 2024", "COFFEE", "", None, None),
        (3, "Nov 14, 2024", "RENT", "$9.00", "$352.54", "$2,055.54"),
    ]
    assert [tuple(r)[2:] for r in extract.row_counts(parsed).collect()] == [(3, 0)]


def test_card_rows_and_stitching(spark):
    pages = _pages(spark, [(4, 30, 7, 102, "Travel Card", "card", 2, CARD_PAGE_2),
                           (3, 30, 7, 102, "Travel Card", "card", 1, CARD_PAGE_1)])
    parsed = extract.page_rows(pages)
    stitched = extract.stitch_pages(parsed, "card", extract.card_rows).orderBy("seq").collect()
    got = [(r.seq, r.page_id, r.row_no, r.Date, r.Category, r.Merchant, r.Amount) for r in stitched]
    assert got == [
        (1, 3, 1, "Feb 13, 2024", "Retail & Grocery", "CORNER SHOP", "$23.72"),
        (2, 3, 2, "Feb 10, 2024", None, "PAYMENT RECEIVED", "−$103.60"),
        (3, 4, 1, "Jan 1, 2024", None, "BOOKNOOK", "$4.67"),
        (4, 4, 2, "Jan 1, 2024", None, "BOOKNOOK", "$4.67"),
    ]
    counts = {r.page_id: (r.rows_kept, r.rows_skipped) for r in extract.row_counts(parsed).collect()}
    assert counts == {3: (2, 2), 4: (2, 0)}


SUMMARIES = [
    (1, 7, "positional", """<div id="pfsTableCA_BANKBanking">
      <tduf-balance-summary-account-row-content class="ng-star-inserted"><a class="uf-account-name-and-link">EVERY&nbsp;DAY  CHEQUING</a></tduf-balance-summary-account-row-content>
      <tduf-balance-summary-account-row-content class="ng-star-inserted"><span>no name</span></tduf-balance-summary-account-row-content>
      <tduf-balance-summary-account-row-content class="ng-star-inserted"><a class="uf-account-name-and-link">Épargne (12)</a></tduf-balance-summary-account-row-content>
      </div><div id="pfsTableCA_INVESTInvesting"><tduf-balance-summary-account-row-content class="ng-star-inserted"><a class="uf-account-name-and-link">TFSA</a></tduf-balance-summary-account-row-content></div>"""),
    (2, 7, "tagged", """<rbc-frame class="rbc-frame"><ul class="accounts-list"><li class="accounts-table__row"><span class="accounts-table__account-name">Day to Day</span></li>
      <li class="accounts-table__row"><span class="accounts-table__account-name">A-1</span></li></ul>
      <ul class="accounts-list credit"><li class="accounts-table__row"><span class="accounts-table__account-name">Line of Credit</span></li></ul></rbc-frame>"""),
    (3, 7, "card", """<div class="account-groups-container credit-accounts"><div class="card-container"><div class="account-name">Travel Card</div><img src="x"></div>
      <div class="card-container"><div class="account-name">Cashback &amp; More</div></div></div>
      <div class="account-groups-container deposit-accounts"><div class="card-container"><div class="account-name">RRSP</div></div></div>"""),
]


def test_summary_accounts(spark):
    pages = spark.createDataFrame([(p, o, lay, "2024-01-01 00:00:00", html) for p, o, lay, html in SUMMARIES],
                                  "page_id bigint, owner_id bigint, layout string, saved_at string, html string")
    got = sorted(tuple(r) for r in extract.summary_accounts(pages).collect())
    assert got == [
        (1, 7, "positional", 1, "EVERY DAY CHEQUING", "banking"),
        (1, 7, "positional", 2, "Épargne (12)", "banking"),
        (2, 7, "tagged", 1, "Day to Day", "banking"),
        (2, 7, "tagged", 2, "A-1", "banking"),
        (3, 7, "card", 1, "Travel Card", "credit"),
        (3, 7, "card", 2, "Cashback & More", "credit"),
    ]


def test_page_without_table_gives_no_rows(spark):
    parsed = extract.page_rows(_pages(spark, [(9, 90, 7, 101, "CHQ", "positional", 1, "<html><p>none</p></html>")]))
    assert extract.positional_rows(parsed).count() == 0
    assert [tuple(r)[2:] for r in extract.row_counts(parsed).collect()] == [(0, 0)]


@pytest.mark.parametrize("layout", ["positional", "tagged", "card"])
def test_layouts_on_landed_pages_are_consistent(spark, sf_small, layout):
    """Rows kept per page equal the rows each extractor returns."""
    from ledgerflow.sources import tables
    pages = tables.statement_pages(spark, sf_small).filter(f"layout = '{layout}'")
    parsed = extract.page_rows(pages.select("page_id", "capture_id", "owner_id", "account_id", "account", "layout",
                                            "page_no", "html"))
    kept = {r.page_id: r.rows_kept for r in extract.row_counts(parsed).collect()}
    rows = extract.LAYOUT_ROWS[layout](parsed).groupBy("page_id").count().collect()
    assert {r.page_id: r["count"] for r in rows} == {p: n for p, n in kept.items() if n}


@pytest.mark.parametrize("cell, text", [("A < B", "A < B"), ("PAY </i>CO", "PAY CO"), ("TOM &amp; CO", "TOM & CO"), ("a <b> b </b> c", "abc"),
                                        ("a <!-- note --> b", "ab")])
def test_text_nodes_stay_whole(cell, text):
    """A lone '<' or a stray end tag doesn't divide a text; elements and comments do."""
    assert html.joined_text(html.parse_html(f"<td>{cell}</td>")) == text


def test_rows_of_a_large_batch_are_handed_on_in_parts():
    """One Arrow batch can hold thousands of pages, more than their rows could take up in memory at once."""
    pages = [CARD_PAGE_1, None, CARD_PAGE_2 + " " * html.CHARS_AT_ONCE, CARD_PAGE_1, CARD_PAGE_2]
    batch = pa.RecordBatch.from_pydict({"page_id": [*range(5)], "layout": ["card"] * 5, "html": pages})
    parts = list(html.page_rows_batches(iter([batch, batch.slice(0, 0)])))
    assert [part.column("page_id").to_pylist() for part in parts] == [[0, 1, 2], [3, 4]]
    assert [rows for part in parts for rows in part.column("rows").to_pylist()] == [html.statement_rows(page, "card") for page in pages]


def test_a_page_read_leaves_no_reference_cycles():
    gc.collect()
    gc.disable()
    try:
        assert len(html.statement_rows(TAGGED_PAGE, "tagged")) == 5
        assert gc.collect() == 0
    finally:
        gc.enable()
