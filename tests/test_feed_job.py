from datetime import date

import pytest

from bricktape.jobs.feed import load_feed, read_live_sales
from bricktape.jobs.options import LoadOptions
from bricktape.quality.guardrails import GuardrailError
from bricktape.schemas import SALES_FEED
from bricktape.storage.snapshots import Snapshot
from tests.made_up import make_feed_record

ON_TIME_RECORDS = [make_feed_record(5, "2017-09-10", neighborhood=None)]
LATE_RECORDS = [
    make_feed_record(1, "2017-09-10", neighborhood=None, year_built="2001"),
    make_feed_record(6, " 2017-09-10"),
    make_feed_record(7, "2017-09-08"),
    make_feed_record(8, "2017-09-01"),
]


@pytest.fixture
def load(spark, tmp_path):
    def load_records(records, **kwargs):
        return load_feed(SALES_FEED.of_rows(spark, records), str(tmp_path), **kwargs)

    return load_records


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that reads stored sales as sorted (day of month, year built) pairs."""

    def read_stored_sales():
        sales = read_live_sales(spark, str(tmp_path)).collect()
        return sorted((sale.sale_date.day, sale.year_built) for sale in sales)

    return read_stored_sales


def test_load_refetches_watermark_date_and_keeps_existing_rows(load, stored):
    assert load(ON_TIME_RECORDS).since is None
    second_load = load(ON_TIME_RECORDS + LATE_RECORDS)
    assert (second_load.since, second_load.rows_written) == (date(2017, 9, 10), 1)
    assert load(ON_TIME_RECORDS + LATE_RECORDS).rows_written == 0
    assert stored() == [(10, 1960), (10, 1960)]


def test_lookback_or_start_date_loads_late_sales_without_duplicates(load, stored):
    load(ON_TIME_RECORDS)
    assert load(LATE_RECORDS, lookback_days=2).rows_written == 2
    assert load(LATE_RECORDS, since=date(2017, 9, 1)).rows_written == 1
    assert load(LATE_RECORDS, since=date(2017, 9, 1)).rows_written == 0
    assert [day for day, _ in stored()] == [1, 8, 10, 10]


def test_full_reload_ignores_start_date_and_is_noop_on_empty_feed(load, stored):
    load(ON_TIME_RECORDS)
    load(LATE_RECORDS[3:] * 2, full=True, since=date(2017, 9, 5))
    load([], full=True)
    assert stored() == [(1, 1960), (1, 1960)]


def test_empty_fetch_writes_nothing(load, stored, tmp_path):
    load([make_feed_record(1, "2017-09-10", sale_price="0")])
    assert stored() == []
    assert list(tmp_path.iterdir()) == []


def test_interrupted_load_leaves_table_readable_and_can_be_retried(
    load, stored, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    load(ON_TIME_RECORDS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Snapshot, "publish", interrupt)
        load(LATE_RECORDS)
    assert len(stored()) == 1
    load(LATE_RECORDS)
    assert len(stored()) == 2


def test_strict_mode_fails_on_market_sale_with_unknown_borough(load):
    with pytest.raises(GuardrailError, match="known borough and date"):
        load(
            [make_feed_record(1, "2017-09-10", borough="QN")],
            options=LoadOptions(strict=True),
        )


@pytest.mark.parametrize("unreadable", ["2017-09-31", "1999-13-01", ""])
def test_incremental_load_counts_unparseable_dates(load, unreadable):
    load(ON_TIME_RECORDS)
    records = [make_feed_record(9, unreadable), make_feed_record(10, "2017-09-11")]
    with pytest.raises(GuardrailError, match="known borough and date"):
        load(records, options=LoadOptions(strict=True))
    assert load(records).rows_written == 1


def test_backfill_leaves_watermark_unchanged(load):
    load(ON_TIME_RECORDS)
    load(LATE_RECORDS[3:], since=date(2017, 9, 1))
    assert load([]).since == date(2017, 9, 10)
