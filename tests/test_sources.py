"""Test the raw source file readers. All file contents, including malformed ones, are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bricktape import schemas
from bricktape.quality.guardrails import GuardrailError
from bricktape.sources import delivered
from bricktape.sources.tables import find_source, read_source
from tests.compare import assert_same_rows

PRICE_HEADER = "Date,Open,High,Low,Close,Volume,OpenInt\n"
SALES_HEADER = (
    ",BOROUGH, Neighborhood ,BUILDING CLASS CATEGORY,BLOCK,LOT,EASE-MENT,"
    "LAND SQUARE FEET,GROSS-SQUARE-FEET,YEAR BUILT, SALE PRICE ,SALE DATE\n"
)


def test_price_rows_are_read_in_order_with_source_file_name(spark, tmp_path):
    (tmp_path / "aaa.us.txt").write_text(
        PRICE_HEADER + "2017-01-04,1,2,0.5,1.5,5000000000,0\n2017-02-30,1,x,,1.5,7,0\n"
    )
    (tmp_path / "b^+c.us.txt").write_text(PRICE_HEADER + "2017-01-03,3,3,3,3,3,0\n")
    (tmp_path / "empty.us.txt").write_text("")
    (tmp_path / "notes.txt").write_text("not a price file")

    prices = delivered.read_price_files(spark, str(tmp_path))
    assert_same_rows(
        prices.withColumn("line_id", F.dense_rank().over(Window.orderBy("line_id"))),
        [
            (1, "aaa.us.txt", date(2017, 1, 4), 1.0, 2.0, 0.5, 1.5, 5_000_000_000, 0),
            (2, "aaa.us.txt", None, 1.0, None, None, 1.5, 7, 0),
            (3, "b^+c.us.txt", date(2017, 1, 3), 3.0, 3.0, 3.0, 3.0, 3, 0),
        ],
    )


def test_price_line_order_is_preserved_across_file_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "1500")
    lines = (f"2017-01-04,1,1,1,1,{volume},0\n" for volume in range(600))
    (tmp_path / "aaa.us.txt").write_text(PRICE_HEADER + "".join(lines))
    actual = sorted(delivered.read_price_files(spark, str(tmp_path)).collect())
    assert [row.volume for row in actual] == list(range(600))
    assert len({row.line_id for row in actual}) == 600


def test_price_file_with_swapped_columns_raises(spark, tmp_path):
    (tmp_path / "aaa.us.txt").write_text(
        "Date,Close,High,Low,Open,Volume,OpenInt\n,1,1,1,1,1,0\n"
    )
    with pytest.raises(Exception, match="aaa.us.txt"):
        delivered.read_price_files(spark, str(tmp_path)).collect()


def test_company_export_selects_four_source_columns(spark, tmp_path):
    path = tmp_path / "companies.csv"
    path.write_text(
        'Symbol,Name,Price,Sector,Market Cap\nAAA,"Alder, ""Sons""",1,"",2E9\nBBB,,2,Energy,n/a\n'
    )
    assert_same_rows(
        read_source(spark, str(path), schemas.COMPANY_EXPORT),
        [(1, "AAA", 'Alder, "Sons"', "", 2e9), (2, "BBB", None, "Energy", None)],
    )


def test_sales_export_normalises_headers_and_preserves_raw_strings(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text(
        SALES_HEADER + "4,3,ELMVALE  ,01 HOMES,10,x, , -  ,900,1960,5d,2017-03-09\n"
    )
    assert_same_rows(
        read_source(spark, str(path), schemas.ROLLING_SALES),
        [
            (
                1,
                3,
                10,
                None,
                "ELMVALE  ",
                "01 HOMES",
                "5d",
                "2017-03-09",
                "900",
                " -  ",
                1960,
            )
        ],
    )


@pytest.mark.parametrize("split_bytes", ["1500", "128m"])
def test_row_ids_do_not_depend_on_file_splits(spark, tmp_path, set_conf, split_bytes):
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    for name, lots in (("a.csv", range(1, 121)), ("b.csv", range(121, 601))):
        lines = (
            f"0,3,ELMVALE,01 HOMES,10,{lot},,1,1,1960,1,2017-03-09\n" for lot in lots
        )
        (tmp_path / name).write_text(SALES_HEADER + "".join(lines))
    export = delivered.read_sales_export(spark, str(tmp_path))
    assert_same_rows(export.select("row_id", "lot"), [(n, n) for n in range(1, 601)])


def test_export_files_with_mismatched_headers_raise(spark, tmp_path):
    line = "0,3,ELMVALE,01 HOMES,10,1,,1,1,1960,1,2017-03-09\n"
    (tmp_path / "a.csv").write_text(SALES_HEADER + line)
    (tmp_path / "b.csv").write_text(
        SALES_HEADER.replace("BLOCK,LOT", "LOT,BLOCK") + line
    )
    with pytest.raises(GuardrailError, match="header differs"):
        delivered.read_sales_export(spark, str(tmp_path))


def test_error_message_names_missing_column_or_source(spark, tmp_path):
    (tmp_path / "study_periods.csv").write_text("period_label,start_day\n")
    path = find_source(spark, str(tmp_path), schemas.STUDY_PERIODS)
    with pytest.raises(ValueError, match="lacks the columns end_day"):
        read_source(spark, path, schemas.STUDY_PERIODS)
    with pytest.raises(FileNotFoundError, match="watchlist"):
        find_source(spark, str(tmp_path), schemas.WATCHLIST)


@pytest.mark.parametrize("indent", [None, 2])
def test_feed_payload_is_read_as_strings_and_missing_fields_are_null(
    spark, tmp_path, indent
):
    page = [
        {
            "record_id": 1,
            "arrived_at": "2017-10-01T00:00:00Z",
            "borough": 3,
            "other": "ignored",
        },
        {"record_id": "2", "arrived_at": "2017-10-01T00:00:00Z", "sale_price": "1,000"},
    ]
    (tmp_path / "page.json").write_text(json.dumps(page, indent=indent))
    feed = delivered.read_feed_pages(spark, str(tmp_path), multiline=indent is not None)
    assert dict(feed.dtypes) == schemas.SALES_FEED.columns
    actual = feed.select("record_id", "borough", "sale_price")
    assert_same_rows(actual, [(1, "3", None), (2, None, "1,000")])


def test_truncated_feed_page_raises(spark, tmp_path):
    (tmp_path / "page.json").write_text('[{"record_id": 1, "boro')
    with pytest.raises(Exception, match="page.json"):
        delivered.read_feed_pages(spark, str(tmp_path)).collect()


def test_feed_record_without_record_id_raises(spark, tmp_path):
    (tmp_path / "page.json").write_text(
        '{"arrived_at": "2017-10-01T00:00:00Z", "borough": "3"}'
    )
    with pytest.raises(Exception, match="lacks its record_id"):
        delivered.read_feed_pages(spark, str(tmp_path)).collect()
