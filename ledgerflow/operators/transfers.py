"""Bank withdrawals that pay a card, matched to the card's payment lines.

Withdrawals and payments of one holder and size pair up in order of time.  The
lines are shuffled by holder and size, so a busy holder is spread over many
tasks, and each task reads its lines in order and remembers only those of the
last few days.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY_TYPE, TOTAL_TYPE

#: Days between a withdrawal and the payment it makes, either way.
MOST_DAYS = 5

_LINE = ["file_id", "line_no", "account_id"]
_PAIR = "owner_id bigint, cents bigint, " + ", ".join(
    f"{side}_file_id bigint, {side}_line_no int, {side}_account_id bigint, {side}_date date" for side in ("bank", "card"))
_PAIR_TYPES = [pa.int64(), pa.int64(), *[pa.int64(), pa.int32(), pa.int64(), pa.date32()] * 2]


def pair_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs among lines ``owner_id, cents, day, file_id, line_no, account_id,
    side`` that are ordered by holder, size and time.  A line takes the first
    line of the other side that still waits; lines too old to be taken are
    forgotten."""
    key, waiting = None, (deque(), deque())
    for batch in batches:
        pairs = []
        for owner, cents, day, *line, side in zip(*(column.to_pylist() for column in batch.columns)):
            if key != (owner, cents):
                key, waiting = (owner, cents), (deque(), deque())
            others = waiting[1 - side]
            while others and others[0][-1] < day - MOST_DAYS:
                others.popleft()
            if others:
                bank, card = ((*line, day), others.popleft())[::1 if side == 0 else -1]
                pairs.append((owner, cents, *bank, *card))
            else:
                waiting[side].append((*line, day))
        columns = zip(*pairs) if pairs else [()] * len(_PAIR_TYPES)
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, _PAIR_TYPES)],
                                         [name.split()[0] for name in _PAIR.split(", ")])


def _once(rows: DataFrame, equal: list[str], other: str) -> DataFrame:
    """Rows equal in ``equal`` as the one of the smallest file and line."""
    return rows.groupBy(*equal).agg(F.min(F.struct("file_id", "line_no", other)).alias("_line")).select(*equal, "_line.*")


def transfer_pairs(bank: DataFrame, card: DataFrame) -> DataFrame:
    """One row per withdrawal and the card payment of the same holder and size
    that it is matched to, at most ``MOST_DAYS`` apart.  ``bank`` and ``card``
    are typed rows with their lineage, ``bank`` after the account rules.
    Repeated lines count once.  Withdrawals choose in order of date, file and
    line, and each takes the first free payment in that order, which leaves no
    more pairs to be found."""
    bank = _once(bank, ["owner_id", "Date", "Description", "Withdrawals", "Deposits", "Balance"], "account_id")
    card = _once(card, ["account_id", "Date", "Category", "Merchant", "Amount"], "owner_id")
    sides = [rows.where(size > 0).select("owner_id", (size * 100).cast("bigint").alias("cents"), F.unix_date("Date").alias("day"),
                                         *_LINE, F.lit(side).alias("side"))
             for side, (rows, size) in enumerate([(bank, F.col("Withdrawals")), (card, -F.col("Amount"))])]
    lines = sides[0].union(sides[1]).repartition("owner_id", "cents").sortWithinPartitions("owner_id", "cents", "day", "file_id", "line_no")
    pairs = lines.mapInArrow(pair_lines, _PAIR)
    return pairs.select("owner_id", *(f"{side}_{name}" for side in ("bank", "card") for name in ("file_id", "line_no", "account_id", "date")),
                        (F.col("cents") / 100).cast(MONEY_TYPE).alias("amount"))


def double_counted(pairs: DataFrame) -> DataFrame:
    """Per holder and month of the withdrawal: the total that counts both as
    card purchases and as the withdrawals that paid for them."""
    return pairs.groupBy("owner_id", F.year("bank_date").alias("Year"), F.month("bank_date").alias("Month")).agg(
        F.count("*").alias("pairs"), F.sum("amount").cast(TOTAL_TYPE).alias("double_counted"))
