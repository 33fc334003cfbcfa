"""The ledger store: batch refreshes equal a full build, a repeated run with
no new files changes nothing, and a run stopped before its commit is redone
without double counting."""

import datetime as dt
import os
from collections import Counter

import pytest

from ledgerflow.operators.clean import normalize_bank_statement
from ledgerflow.operators.ledger import dedupe_statements
from ledgerflow.plans.ledger import build_ledger, cash_flow_report, ruled_bank_rows
from ledgerflow.sources import tables
from ledgerflow.streaming.jobs import refresh_ledger, statement_stream
from ledgerflow.streaming.store import LedgerStore

CUT = dt.datetime(2023, 7, 1)


class _Stopped(Exception):
    pass


class StopsBeforeCommit(LedgerStore):
    """A store whose next commit fails, as if the job were stopped there."""

    def _commit(self, pending):
        raise _Stopped()


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def inputs(spark, sf_small):
    return tables.bank_rows(spark, sf_small), tables.card_rows(spark, sf_small), tables.accounts(spark, sf_small)


def test_refreshes_equal_full_build_and_resume(spark, inputs, tmp_path):
    bank, card, accounts = inputs
    root = str(tmp_path / "store")
    store = LedgerStore(spark, root)
    assert refresh_ledger(store, bank, card, accounts, CUT)
    early = _bag(store.ledger())
    expected_early = _bag(build_ledger(bank.filter(f"exported_at < '{CUT}'"), card.filter(f"exported_at < '{CUT}'"),
                                       accounts).select(*store.ledger().columns))
    assert early == expected_early

    with pytest.raises(_Stopped):
        refresh_ledger(StopsBeforeCommit(spark, root), bank, card, accounts)
    assert LedgerStore(spark, root).next_batch() == 1

    assert refresh_ledger(LedgerStore(spark, root), bank, card, accounts)
    full = _bag(build_ledger(bank, card, accounts).select(*store.ledger().columns))
    assert _bag(LedgerStore(spark, root).ledger()) == full
    report = _bag(LedgerStore(spark, root).report().select(
        "owner_id", "Year", "Month", "Transaction_Count", "Total_Income", "Total_Spending", "Net_Cash_Flow"))
    assert report == _bag(cash_flow_report(bank, card, accounts))

    assert not refresh_ledger(LedgerStore(spark, root), bank, card, accounts)
    assert _bag(LedgerStore(spark, root).ledger()) == full


class StopsBeforeReport(LedgerStore):
    """A store that stops after it has written a batch's ledger months."""

    def _replace(self, df, name, batch, partition_by=()):
        if name == "report":
            raise _Stopped()
        super()._replace(df, name, batch, partition_by)


def test_stopped_run_is_forgotten_by_a_run_with_an_earlier_cut_off(spark, inputs, tmp_path):
    bank, card, accounts = inputs
    root = str(tmp_path / "store")
    with pytest.raises(_Stopped):
        refresh_ledger(StopsBeforeReport(spark, root), bank, card, accounts)
    assert not refresh_ledger(LedgerStore(spark, root), bank, card, accounts, dt.datetime(2000, 1, 1))
    assert refresh_ledger(LedgerStore(spark, root), bank, card, accounts, CUT)
    store = LedgerStore(spark, root)
    early = build_ledger(bank.filter(f"exported_at < '{CUT}'"), card.filter(f"exported_at < '{CUT}'"), accounts)
    assert _bag(store.ledger()) == _bag(early.select(*store.ledger().columns))
    assert refresh_ledger(LedgerStore(spark, root), bank, card, accounts)
    assert _bag(store.ledger()) == _bag(build_ledger(bank, card, accounts).select(*store.ledger().columns))


def test_first_batch_of_cards_only(spark, inputs, tmp_path):
    bank, card, accounts = inputs
    store = LedgerStore(spark, str(tmp_path / "store"))
    assert refresh_ledger(store, bank.limit(0), card, accounts)
    assert _bag(store.ledger()) == _bag(build_ledger(bank.limit(0), card, accounts).select(*store.ledger().columns))


class StopsInsideCommit(LedgerStore):
    """A store that stops while Spark writes the record of a batch's files: only the staging folder is there."""

    def _commit(self, pending):
        os.makedirs(f"{self.path('files')}/_temporary/0/_temporary")
        raise _Stopped()


def test_first_run_stopped_inside_its_commit(spark, inputs, tmp_path):
    bank, card, accounts = inputs
    root = str(tmp_path / "store")
    with pytest.raises(_Stopped):
        refresh_ledger(StopsInsideCommit(spark, root), bank, card, accounts, CUT)
    assert refresh_ledger(LedgerStore(spark, root), bank, card, accounts)
    ledger = LedgerStore(spark, root).ledger()
    assert _bag(ledger) == _bag(build_ledger(bank, card, accounts).select(*ledger.columns))


def test_compacted_store_holds_each_month_once_and_goes_on(spark, inputs, tmp_path):
    bank, card, accounts = inputs
    first = LedgerStore(spark, str(tmp_path / "first"))
    empty = first.compacted(str(tmp_path / "empty"))
    assert empty.next_batch() == 0

    for cut in (dt.datetime(2023, 1, 1), CUT):
        assert refresh_ledger(first, bank, card, accounts, cut)
    with pytest.raises(_Stopped):  # what an unrecorded batch left stays behind
        refresh_ledger(StopsBeforeCommit(spark, first.root), bank, card, accounts)
    root = str(tmp_path / "compacted")
    store = LedgerStore(spark, first.root).compacted(root)
    assert store.next_batch() == 2
    for name in ("ledger", "report"):
        kept = spark.read.parquet(store.path(name)).drop("batch")
        current = getattr(first, name)()
        assert _bag(kept.select(current.columns)) == _bag(current)
    assert _bag(store.statements()) == _bag(spark.read.parquet(first.path("bank")).where("batch < 2").select(store.statements().columns))
    with pytest.raises(FileExistsError):
        first.compacted(root)

    assert not refresh_ledger(LedgerStore(spark, root), bank, card, accounts, CUT)
    assert refresh_ledger(LedgerStore(spark, root), bank, card, accounts)
    assert _bag(store.ledger()) == _bag(build_ledger(bank, card, accounts).select(*store.ledger().columns))


def test_stream_takes_in_all_arrived_files_at_once(spark, inputs, tmp_path):
    """The number of micro-batches doesn't follow the number of files that the same rows are written in."""
    bank, _, accounts = inputs
    landing, store, progress = (str(tmp_path / name) for name in ("landing", "store", "progress"))
    for number, rows in enumerate([bank.filter(f"exported_at < '{CUT}'"), bank.filter(f"exported_at >= '{CUT}'")]):
        rows.repartition(3).write.parquet(f"{landing}/arrival={number}")
        statement_stream(spark, landing, accounts, store, progress).awaitTermination()
        assert len([name for name in os.listdir(f"{progress}/commits") if name.isdigit()]) == number + 1
    ruled = ruled_bank_rows(normalize_bank_statement(bank), accounts)
    assert _bag(LedgerStore(spark, store).statements()) == _bag(dedupe_statements(ruled))


def test_months_are_not_scattered_over_files(spark, inputs, tmp_path):
    bank, card, accounts = inputs
    store = LedgerStore(spark, str(tmp_path / "store"))
    assert refresh_ledger(store, bank.repartition(8), card.repartition(8), accounts)
    for name in ("bank", "card", "ledger"):
        months = [folder for folder, _, _ in os.walk(store.path(name)) if "Month=" in folder]
        files = [name for folder in months for name in os.listdir(folder) if name.endswith(".parquet")]
        assert months and len(files) == len(months)
