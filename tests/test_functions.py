"""Edge cases of the column expressions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courtline.functions import (
    date_from_parts, format_dates, home_code, lenient_boolean, lenient_decimal, lenient_int,
    matchup_from_gamecode, minutes_played, publish_key, season_label, season_of_date,
    visitor_code,
)


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_minutes(spark):
    got = one_col(spark, ["34:59", "0:45", "12", "34.000000:12", None, "", "DNP", "12 "], minutes_played)
    assert got == ["34", "0", "12", "34", None, None, None, "12"]


def test_lenient_int(spark):
    got = one_col(spark, ["12.0", "12.7", "-3.9", ".5", " 7 ", "Undrafted", "", "1e3",
                          "3000000000", "-", None, "+4"], lenient_int)
    assert got == [12, 12, -3, 0, 7, None, None, None, None, None, None, 4]


def test_lenient_decimal(spark):
    got = one_col(spark, ["0.123455", "1.0e-4", "123456.7", "9.6e-02", "x", None], lenient_decimal)
    assert got == [Decimal("0.12346"), Decimal("0.00010"), None, Decimal("0.09600"), None, None]


def test_lenient_boolean(spark):
    got = one_col(spark, ["true", " FALSE ", "t", "yes", "", None], lenient_boolean)
    assert got == [True, False, None, None, None, None]


def test_teams_from_path(spark):
    df = spark.createDataFrame([("a-b/001-AAABBB.json",), ("box_score/2000/2001/01/05/x-WSTEST.json",)], "p string")
    got = [(r[0], r[1]) for r in df.select(home_code("p"), visitor_code("p")).collect()]
    assert got == [("AAA", "BBB"), ("WST", "EST")]
    swapped = [(r[0], r[1]) for r in df.select(home_code("p", False), visitor_code("p", False)).collect()]
    assert swapped == [("BBB", "AAA"), ("EST", "WST")]


def test_season_label(spark):
    got = one_col(spark, ["1996", "1999", "2008", "x", None], season_label)
    assert got == ["1996-97", "1999-00", "2008-09", None, None]
    assert one_col(spark, [1999], season_label, "int") == ["1999-00"]


def test_matchup_from_gamecode(spark):
    got = one_col(spark, ["20190105/AAABBB", "AAABBB", "a/b/c", None], matchup_from_gamecode)
    assert got == ["AAABBB", None, None, None]


def test_publish_key(spark):
    assert one_col(spark, ["spark/parquet/box_score/1996/part-0"], publish_key) == ["parquet/box_score/1996/part-0"]


def test_format_dates(spark):
    df = spark.createDataFrame([(dt.date(2019, 1, 5),)], "d date")
    forms = format_dates(F.col("d"))
    row = df.select(forms["request_date"], forms["folder_date"], forms["year"]).first()
    assert tuple(row) == ("1/5/2019", "2019/01/05", 2019)


def test_season_of_date(spark):
    got = one_col(spark, [dt.date(2019, 1, 5), dt.date(2018, 10, 30), dt.date(2019, 9, 30)], season_of_date, "date")
    assert got == [2018, 2018, 2018]


@pytest.mark.parametrize("parts,expected", [
    (("2000", "02", "29"), dt.date(2000, 2, 29)),
    (("1999", "2", "29"), None),
    (("2000", "13", "01"), None),
    (("20x0", "01", "01"), None),
    ((None, "01", "01"), None),
])
def test_date_from_parts(spark, parts, expected):
    df = spark.createDataFrame([parts], "y string, m string, d string")
    assert df.select(date_from_parts("y", "m", "d")).first()[0] == expected
