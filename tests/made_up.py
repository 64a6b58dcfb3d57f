"""Source tables for tests. All names, prices and malformed values are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bricktape import schemas
from bricktape.quality.framework import WARNING, Findings, TableCheck, Tables

SOURCES = (
    schemas.PRICE_FILES,
    schemas.COMPANY_EXPORT,
    schemas.WATCHLIST,
    schemas.ROLLING_SALES,
    schemas.SALES_FEED,
    schemas.MARKET_EVENTS,
    schemas.STUDY_PERIODS,
    schemas.LOAD_META,
    schemas.DQ_RUNS,
    schemas.DQ_RESULTS,
    schemas.DQ_EXCEPTIONS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

NAN, INF = float("nan"), float("inf")
UNPARSEABLE_NUMBERS = [
    "",
    " -  ",
    "NaN",
    "Infinity",
    "5d",
    "1e6",
    "$20000",
    "20000\n",
    "\t20000",
]
UNPARSEABLE_NUMBERS += ["20000.", ".5", "1" * 16, "２００００", "20 000", "0x7530"]
UNPARSEABLE_DATES = [
    "",
    "pending",
    "2017-02-30",
    "2017-3-9",
    "0000-01-01",
    "17-03-09",
    "2017-03",
]
UNPARSEABLE_DATES += ["2017-13-01", "\t2017-03-09", "+2017-03-09", "2017/03/09"]


def write_table(path: Path, spec: schemas.TableSpec, rows: list[dict]) -> str:
    """Write rows to a single Parquet file, filling missing fields with null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in spec.columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_sources(data_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to a directory. Omitted tables are written with no rows."""
    for spec in SOURCES:
        write_table(data_dir / f"{spec.name}.parquet", spec, tables.get(spec.name, []))
    return str(data_dir)


def make_rows(spec: schemas.TableSpec, *values: tuple) -> list[dict]:
    return [dict(zip(spec.columns, row)) for row in values]


def add_row_numbers(rows: list[dict], column: str) -> list[dict]:
    return [{**row, column: row_number} for row_number, row in enumerate(rows, start=1)]


def make_price_line(
    ticker: str, trade_date: date | None, close: float | None, **overrides
) -> dict:
    prices = dict.fromkeys(
        ["open_price", "high_price", "low_price", "close_price"], close
    )
    line = {
        "file_name": f"{ticker.lower()}.us.txt",
        "trade_date": trade_date,
        "volume": 100,
    }
    return line | prices | {"open_int": 0} | overrides


def make_export_row(**overrides) -> dict:
    return {
        "borough": 3,
        "block": 10,
        "lot": 1,
        "neighborhood": "ELMVALE",
        "building_class_category": "01 HOMES",
        "sale_price": "500000",
        "sale_date": "2017-03-09 00:00:00",
        "gross_square_feet": "1000",
        "land_square_feet": "2000",
        "year_built": 1960,
    } | overrides


def make_feed_record(record_id: int, sale_date: str, **overrides) -> dict:
    return {
        "record_id": record_id,
        "arrived_at": datetime(2017, 10, 1, tzinfo=UTC),
        "borough": "3",
        "neighborhood": "ELMVALE",
        "building_class_category": "01 HOMES",
        "sale_price": "500,000",
        "sale_date": f"{sale_date}T00:00:00.000",
        "gross_square_feet": "1,000",
        "year_built": "1960",
    } | overrides


def make_valid_sources() -> dict[str, list[dict]]:
    """Build source tables that pass every check, with two tickers and 40 sales in March 2017."""
    lines = [
        make_price_line(ticker, date(2017, 3, day), base_price + price_offset)
        for ticker, base_price in (("AAA", 50.0), ("BBB", 80.0))
        for day, price_offset in enumerate([1, 2, 0, 3, 1, 0, 1, 4, 2, 3], start=1)
    ]
    sales = [
        make_export_row(lot=lot, sale_price=str(500_000 + 1000 * lot))
        for lot in range(40)
    ]
    return {
        "price_files": add_row_numbers(lines, "line_id"),
        "company_export": make_rows(
            schemas.COMPANY_EXPORT,
            (1, "AAA", "Alder Estates", "Real Estate", 2e9),
            (2, "BBB", "Birch Bank", "Financials", 3e9),
        ),
        "watchlist": make_rows(schemas.WATCHLIST, ("AAA", 1), ("BBB", 0)),
        "rolling_sales": add_row_numbers(sales, "row_id"),
    }


def make_edge_case_sources(seed: int = 11) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sales = _make_edge_case_sales(rng)
    return {
        "price_files": _make_edge_case_price_lines(rng),
        "rolling_sales": sales,
        "sales_feed": _make_edge_case_feed(rng, sales),
        **_make_edge_case_reference_tables(),
        **_make_edge_case_dq_history(rng),
    }


def _maybe_edge_case(rng: random.Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_edge_case_price_lines(rng: random.Random) -> list[dict]:
    boundary_dates = [
        date(2016, 8, 31),
        date(2016, 9, 1),
        date(2017, 8, 31),
        date(2017, 9, 1),
    ]
    days = sorted(
        boundary_dates + [date(2017, 2, 1) + timedelta(offset) for offset in range(75)]
    )
    market_event_date = date(2017, 2, 20)
    lines = []
    for ticker in [
        "AAA",
        "BBB",
        "CCC",
        "DDD",
        "EEE",
        "FFF",
        "GGG-B",
        "HHH",
        "UNLISTED",
    ]:
        close = rng.uniform(5, 200)
        for day in days if ticker != "HHH" else days[:50]:
            jump = (
                0.2
                if day == market_event_date
                else _maybe_edge_case(rng, 0.03, [-0.15, 0.18], 0)
            )
            close *= 1 + rng.gauss(0, 0.01) + jump
            reported_close = round(close * _maybe_edge_case(rng, 0.02, [1.5], 1), 2)
            line = make_price_line(
                ticker, day, reported_close, volume=rng.randrange(50, 400)
            )
            for column in ("open_price", "high_price", "low_price", "close_price"):
                line[column] = _maybe_edge_case(
                    rng, 0.05, [None, NAN, INF, -INF, 0.0, -1.0], line[column]
                )
            line["volume"] = _maybe_edge_case(
                rng, 0.1, [None, 0, -5, 2**40], line["volume"]
            )
            line["open_int"] = _maybe_edge_case(rng, 0.05, [None, 3, -3], 0)
            line["trade_date"] = _maybe_edge_case(rng, 0.01, [None, date(1, 1, 1)], day)
            lines.append(line)
    lines += [
        make_price_line(name, day, 7.0, volume=0)
        for name in ("FLAT", "FLAT2")
        for day in days
    ]
    lines += [
        make_price_line("ONCE", boundary_dates[2], 3.0),
        make_price_line("EARLY", boundary_dates[0], 3.0),
    ]
    lines += [
        make_price_line("", day, 9.0 + day.day, file_name="Bare") for day in days[:5]
    ]
    lines += [
        make_price_line("", boundary_dates[1], 9.0, file_name=name)
        for name in ("a.us.txt.us.txt", "")
    ]
    lines += [
        make_price_line("AAA", days[9], 1.0 + i, file_name="AAA.US.TXT")
        for i in range(400)
    ]
    lines += [line | {"close_price": 55.5} for line in rng.sample(lines[:600], 15)]
    rng.shuffle(lines)
    return add_row_numbers(lines, "line_id")


def _make_edge_case_sales(rng: random.Random) -> list[dict]:
    building_classes = [
        "01 HOMES",
        "02 TWO HOMES  ",
        " 21 Office Blocks",
        "01 homes",
        "21 Oﬃce",
        "",
        None,
    ]
    neighborhoods = ["ELMVALE", " ELMVALE ", "Elmvale", "ÉLMVALE", "", None]
    rows = []
    for _ in range(3000):
        square_feet = rng.randrange(400, 4000)
        price_per_sqft = rng.lognormvariate(6, 0.2) * _maybe_edge_case(
            rng, 0.06, [0.1, 0.36, 2.8, 20], 1
        )
        sale_date = date(2017, 1, 1) + timedelta(rng.randrange(240))
        row = make_export_row(
            borough=_maybe_edge_case(rng, 0.05, [None, 0, 9, 1, 5], rng.choice([2, 3])),
            block=_maybe_edge_case(rng, 0.05, [None, 0], rng.randrange(1, 9)),
            lot=_maybe_edge_case(rng, 0.05, [None, 0], rng.randrange(1, 9)),
            neighborhood=rng.choice(neighborhoods),
            building_class_category=rng.choice(building_classes),
            sale_price=_maybe_edge_case(
                rng,
                0.15,
                [None, "0", "-0", "-5", "9999.99", "10000", " +250000.0 ", "25,000"]
                + UNPARSEABLE_NUMBERS,
                str(round(price_per_sqft * square_feet)),
            ),
            gross_square_feet=_maybe_edge_case(
                rng,
                0.1,
                [None, "0", "-10", "0.5", *UNPARSEABLE_NUMBERS],
                str(square_feet),
            ),
            land_square_feet=rng.choice([None, "2000", " -  "]),
            sale_date=_maybe_edge_case(
                rng,
                0.04,
                [None, "0001-01-01", "9999-12-31x", "1582-10-10", *UNPARSEABLE_DATES],
                rng.choice([f"{sale_date} 00:00:00", f" {sale_date}"]),
            ),
            year_built=rng.choice(
                [None, 0, 1799, 1800, 1801, 1949, 1950, 2000, 2017, 2018]
            ),
        )
        if rng.random() < 1 / 3:
            row |= {
                "borough": 4,
                "block": 7,
                "lot": 1,
                "building_class_category": "17 FLATS",
            }
        rows.append(row)
    rows += [row | {"gross_square_feet": "777"} for row in rng.sample(rows, 100)]
    rows += [row | {"lot": 99} for row in rng.sample(rows, 200)]
    rows += [make_export_row()] * 300 + [
        make_export_row(block=555, sale_date="2019-05-05")
    ]
    rng.shuffle(rows)
    return add_row_numbers(rows, "row_id")


def _make_edge_case_feed(rng: random.Random, sales: list[dict]) -> list[dict]:
    records = []
    for record_id in range(1500):
        sale = sales[rng.randrange(900)]
        arrived_at = datetime(2017, 8, 20, tzinfo=UTC) + timedelta(
            minutes=97 * record_id
        )
        recent_date = (
            (arrived_at - timedelta(days=rng.randrange(-1, 30))).date().isoformat()
        )
        original_date = (
            sale["sale_date"] if sale["sale_date"] != "9999-12-31x" else None
        )
        record = {column: sale.get(column) for column in schemas.SALES_FEED.columns} | {
            "record_id": record_id * 10**9,
            "arrived_at": arrived_at,
            "borough": _maybe_edge_case(
                rng, 0.05, [None, " 3", "03", "QN"], str(sale["borough"])
            ),
            "sale_price": _maybe_edge_case(
                rng, 0.1, ["1,250,000", ",5,0000,"], sale["sale_price"]
            ),
            "sale_date": _maybe_edge_case(rng, 0.4, [original_date], recent_date),
            "year_built": rng.choice(
                [None, "1960", " 2001 ", "0", "19600", "-5", "1960.0"]
            ),
        }
        records += [record] * _maybe_edge_case(rng, 0.1, [2, 3], 1)
    rng.shuffle(records)
    return records


def _make_edge_case_reference_tables() -> dict[str, list[dict]]:
    market_event_date = date(2017, 2, 20)
    tickers = [
        "AAA",
        "BBB",
        "CCC",
        "FFF",
        "GGG-B",
        "FLAT",
        "FLAT2",
        "ONCE",
        "EARLY",
        "BARE",
        "aaa",
    ]
    return {
        "watchlist": [{"ticker": ticker, "is_city_hq": 1} for ticker in tickers]
        + make_rows(
            schemas.WATCHLIST,
            ("DDD", 2, "Ignored Ltd", "Energy", 1.0),
            ("EEE", None, "Elm Trust", "Real Estate", INF),
            ("HHH", 0, None, "Financials", 5.0),
            ("NOFILE", 1, "Nameless Sector", None, None),
        ),
        "company_export": make_rows(
            schemas.COMPANY_EXPORT,
            (1, "AAA", None, "Energy", 9e9),
            (2, "AAA", 'Alder, "Sons" & Cie', "Real Estate", 2e9),
            (3, "AAA", "Alder Again", "Financials", 1e9),
            (4, "BBB", "Birch", "Real Estate", NAN),
            (5, "CCC", "Birch", "Financials", -1.0),
            (6, "DDD", "Dogwood", "Real Estate", 2e9),
            (7, "fff", "Fir", "Energy", None),
            (8, None, "No Symbol", "Energy", INF),
            (9, None, None, None, None),
            (10, "FLAT", "Flat Fields", "Real Estate", 8e9),
            (11, "ONCE", "", "real estate", 0.0),
        ),
        "market_events": make_rows(
            schemas.MARKET_EVENTS,
            *[(market_event_date, None, None, "market", "rates")] * 2,
            (market_event_date, "AAA", "Real Estate", "earnings", "both scopes"),
            (market_event_date, "CCC", "Real Estate", None, "another sector's stock"),
            (market_event_date, None, "Financials", "sector", None),
            (market_event_date, "aaa", None, "analyst", "two\nlines"),
            (None, "AAA", None, "earnings", "undated"),
        ),
        "study_periods": make_rows(
            schemas.STUDY_PERIODS,
            ("whole", date(2016, 9, 1), date(2017, 8, 31)),
            ("one day", market_event_date, market_event_date),
            ("backwards", date(2017, 3, 1), date(2017, 2, 2)),
            ("closed start", date(2017, 1, 1), date(2017, 3, 1)),
        ),
        "load_meta": make_rows(
            schemas.LOAD_META,
            ("source_rows", " 12 "),
            ("dropped_rows", "-3"),
            ("kept_rows", None),
            ("Kept_Rows", "4"),
            ("data_source", "real"),
        ),
    }


def _make_edge_case_dq_history(rng: random.Random) -> dict[str, list[dict]]:
    completed_run_ids = [2, 3, 7, 10, 11]
    incomplete_run_ids = [1, 8, 14]
    results, exceptions = [], []
    for run_id in completed_run_ids + incomplete_run_ids:
        for check_id in rng.sample(["a.one", "a.two", "B.one", "é.one", "c.one"], 4):
            status = rng.choice(["PASS", "WARN", "FAIL", "pass"])
            dimension = rng.choice(["validity", "Validity", "accuracy"])
            outcome = (9, rng.randrange(9), rng.choice([0.0, 0.5, 1.0]), 0.9, status)
            if run_id != incomplete_run_ids[0]:
                results.append(
                    (run_id, check_id, "t", dimension, "warning", "a | b", *outcome)
                )
            for _ in range(rng.randrange(12)):
                key = rng.choice(["9", "10", "a", "A", "é", "", "\U0001f3e0", "～"])
                exceptions.append(
                    (run_id, check_id, key, rng.choice([None, "", "x", "y\nz"]))
                )
    runs = [
        (run, f"2017-10-{30 - run}T00:00:00+00:00", None, 4, 2, 1, 1)
        for run in completed_run_ids
    ]
    return {
        "dq_runs": make_rows(schemas.DQ_RUNS, *runs),
        "dq_results": make_rows(schemas.DQ_RESULTS, *results),
        "dq_exceptions": make_rows(schemas.DQ_EXCEPTIONS, *exceptions),
    }


def make_task_id_check(table: str, *key: str) -> TableCheck:
    """Build a check that flags every distinct key in a table and reports its Spark partition ID."""

    def inspect(tables: Tables) -> Findings:
        distinct_keys = tables[table].select(*key).distinct()
        return Findings(distinct_keys, F.concat_ws(" ", *key), F.spark_partition_id())

    return TableCheck(
        check_id=".".join([table, *key]),
        table=table,
        dimension="uniqueness",
        severity=WARNING,
        description="names the task of every key",
        inspect=inspect,
    )
