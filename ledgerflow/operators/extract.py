"""Statement rows and account lists from saved pages.

``page_rows`` runs the HTML stage once per page; everything after it is native
Spark expressions over the per-page arrays: higher-order ``filter`` picks the
rows a layout keeps, ``posexplode`` numbers them within the page, and cells are
read by position.  Nothing here shuffles; only ``stitch_pages`` does, to number
a statement's rows across its pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import clean_description, parse_money_or_zero
from ledgerflow.session import ship_package
from ledgerflow.operators.html import ENTRIES_TYPE, ROWS_TYPE, page_rows_batches, summary_entries_batches

HIDDEN_ROW = "td-JShide td-details3"
TRANSACTION_ROLE = "transaction-list-table-transaction"
MARKED = "ng-star-inserted"
WITHDRAW_CELL = "rbc-transaction-list-withdraw"
DEPOSIT_CELL = "rbc-transaction-list-deposit"

PAGE_COLUMNS = ["page_id", "capture_id", "owner_id", "account_id", "account", "page_no"]


def page_rows(pages: DataFrame) -> DataFrame:
    """Pages with their candidate rows: the page columns with ``html``
    replaced by ``rows``.  Filters placed on ``pages`` (such as the layout)
    are applied before the HTML stage; select only the columns needed
    before calling, as every column crosses into Python and back."""
    ship_package(pages.sparkSession)
    return pages.mapInArrow(page_rows_batches, _without_html(pages, "rows", ROWS_TYPE))


def _without_html(pages: DataFrame, name: str, type_ddl: str) -> str:
    """DDL schema: the page columns other than ``html``, then ``name``."""
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema.fields if f.name != "html"]
    return ", ".join([*fields, f"`{name}` {type_ddl}"])


def _contains(c: Column, text: str) -> Column:
    return F.coalesce(c.contains(text), F.lit(False))


def _cell(cells: Column, i: int) -> Column:
    return F.get(cells, i)


# Row rules per layout, as predicates on one candidate row and its index.

def _positional_keep(r: Column, i: Column) -> Column:
    return (i > 0) & ~_contains(r["cls"], HIDDEN_ROW) & (F.size(r["cells"]) == 5)


def _positional_skipped(r: Column, i: Column) -> Column:
    return (i > 0) & ~_contains(r["cls"], HIDDEN_ROW) & (F.size(r["cells"]) != 5)


def _tagged_keep(r: Column) -> Column:
    return F.coalesce(r["role"] == TRANSACTION_ROLE, F.lit(False))


def _card_keep(r: Column) -> Column:
    return (F.size(r["cells"]) >= 4) & _cell(r["cells"], 1)["span"].isNotNull()


def kept_rows(layout: str) -> Column:
    """The page's rows its layout keeps, in document order."""
    rows = F.col("rows")
    if layout == "positional":
        return F.filter(rows, _positional_keep)
    if layout == "tagged":
        return F.filter(rows, _tagged_keep)
    return F.filter(rows, _card_keep)


def skipped_rows(layout: str) -> Column:
    """Candidate rows the layout skips for lacking cells (tagged rows are
    padded, never skipped)."""
    rows = F.col("rows")
    if layout == "positional":
        return F.size(F.filter(rows, _positional_skipped))
    if layout == "tagged":
        return F.lit(0)
    return F.size(F.filter(rows, lambda r: ~_card_keep(r)))


def _explode_kept(df: DataFrame, layout: str, keep_cols: Sequence[str]) -> DataFrame:
    return df.select(*keep_cols, F.posexplode(kept_rows(layout)).alias("_pos", "row")) \
             .withColumn("row_no", (F.col("_pos") + 1).cast("int")).drop("_pos")


def positional_rows(parsed: DataFrame, keep_cols: Sequence[str] = PAGE_COLUMNS) -> DataFrame:
    """Positional layout: rows after the first, not hidden detail rows, with
    exactly five cells.  Text is stripped text nodes joined with nothing; the
    description prefers the screen-reader ``div`` and keeps what follows the
    last 'View more'; money reads leniently (blank or unreadable is 0.00)."""
    rows = _explode_kept(parsed, "positional", keep_cols)
    cells = F.col("row")["cells"]
    return rows.select(
        *keep_cols, "row_no",
        _cell(cells, 0)["joined"].alias("Date"),
        clean_description(F.coalesce(_cell(cells, 1)["reader"], _cell(cells, 1)["joined"])).alias("Description"),
        parse_money_or_zero(_cell(cells, 2)["joined"]).alias("Withdrawals"),
        parse_money_or_zero(_cell(cells, 3)["joined"]).alias("Deposits"),
        parse_money_or_zero(_cell(cells, 4)["joined"]).alias("Balance"))


def tagged_rows(parsed: DataFrame, keep_cols: Sequence[str] = PAGE_COLUMNS) -> DataFrame:
    """Tagged layout: transaction rows by role; cells count only when marked.
    The description joins the non-empty marked ``div`` texts with a space;
    an amount cell counts only with its withdrawal or deposit class (else
    ''); a cell absent from a short row gives null."""
    rows = _explode_kept(parsed, "tagged", keep_cols)
    marked = F.filter(F.col("row")["cells"], lambda c: _contains(c["cls"], MARKED))
    desc_cell = _cell(marked, 1)
    texts = F.transform(F.filter(desc_cell["divs"], lambda d: _contains(d["cls"], MARKED)), lambda d: d["text"])
    description = F.when(desc_cell.isNotNull(), F.array_join(F.filter(texts, lambda t: t != ""), " "))

    def amount(i: int, marker: str) -> Column:
        cell = _cell(marked, i)
        return F.when(cell.isNotNull(), F.when(_contains(cell["cls"], marker), cell["text"]).otherwise(F.lit("")))

    return rows.select(
        *keep_cols, "row_no",
        _cell(marked, 0)["text"].alias("Date"), description.alias("Description"),
        amount(2, WITHDRAW_CELL).alias("Withdrawals"), amount(3, DEPOSIT_CELL).alias("Deposits"),
        _cell(marked, 4)["text"].alias("Balance"))


def card_rows(parsed: DataFrame, keep_cols: Sequence[str] = PAGE_COLUMNS) -> DataFrame:
    """Card layout: date from cell 1; category from the title of the first
    ``img`` in cell 2 (null without one); merchant from its first ``span``;
    amount from cell 4.  Rows lacking one of these cells or the span are
    skipped."""
    rows = _explode_kept(parsed, "card", keep_cols)
    cells = F.col("row")["cells"]
    return rows.select(
        *keep_cols, "row_no",
        _cell(cells, 0)["text"].alias("Date"), _cell(cells, 1)["img_title"].alias("Category"),
        _cell(cells, 1)["span"].alias("Merchant"), _cell(cells, 3)["text"].alias("Amount"))


LAYOUT_ROWS = {"positional": positional_rows, "tagged": tagged_rows, "card": card_rows}


def row_counts(parsed: DataFrame) -> DataFrame:
    """Per page: rows its layout keeps and candidate rows it skips."""
    kept = F.when(F.col("layout") == "positional", F.size(kept_rows("positional"))) \
            .when(F.col("layout") == "tagged", F.size(kept_rows("tagged"))) \
            .when(F.col("layout") == "card", F.size(kept_rows("card"))).otherwise(F.lit(0))
    skipped = F.when(F.col("layout") == "positional", skipped_rows("positional")) \
               .when(F.col("layout") == "tagged", skipped_rows("tagged")) \
               .when(F.col("layout") == "card", skipped_rows("card")).otherwise(F.lit(0))
    return parsed.select("page_id", "layout", kept.cast("bigint").alias("rows_kept"),
                         skipped.cast("bigint").alias("rows_skipped"))


def stitch_pages(parsed: DataFrame, layout: str, read_rows) -> DataFrame:
    """Number each saved statement's rows from 1 across its pages, in page
    then row order, repeats kept.  The running count is a window over pages
    (one row per page, carrying its kept rows), not over transaction rows;
    rows are then exploded with ``seq = rows on earlier pages + row_no``."""
    counted = parsed.withColumn("_n", F.size(kept_rows(layout)))
    earlier = Window.partitionBy("capture_id").orderBy("page_no", "page_id") \
                    .rowsBetween(Window.unboundedPreceding, -1)
    with_offset = counted.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    rows = read_rows(with_offset, [*PAGE_COLUMNS, "_offset"])
    return rows.withColumn("seq", (F.col("_offset") + F.col("row_no")).cast("bigint")).drop("_offset")


def summary_accounts(pages: DataFrame) -> DataFrame:
    """Accounts listed on summary pages: ``page_id, owner_id, layout,
    position, account, kind``; kind is 'credit' for the card layout."""
    ship_package(pages.sparkSession)
    named = pages.select("page_id", "owner_id", "layout", "html").mapInArrow(
        summary_entries_batches, _without_html(pages.select("page_id", "owner_id", "layout", "html"), "entries",
                                               ENTRIES_TYPE))
    listed = named.select("page_id", "owner_id", "layout",
                          F.posexplode(F.filter("entries", lambda e: e.isNotNull())).alias("_pos", "account"))
    return listed.select("page_id", "owner_id", "layout", (F.col("_pos") + 1).cast("int").alias("position"),
                         "account",
                         F.when(F.col("layout") == "card", F.lit("credit")).otherwise(F.lit("banking")).alias("kind"))
