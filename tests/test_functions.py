"""The malformed strings in this module are synthetic test data."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from oddsmith.functions import draws, sql, text
from oddsmith.functions.evidence import ClassTotals, compute_woe_iv
from tests.helpers import collect_sorted_rows, within_binomial_tolerance

CASES = {
    text.strip_tokens: {
        " A11%;": "A11",
        "A11/ t": "A11",
        "A11/$t": "A11/t",
        "a\t@": "a\t",
        "": "",
        None: None,
    },
    text.parse_integer: {
        "+07": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        "1\n": None,
        "٣": None,
    },
    text.parse_percent: {
        "45.3%": 45.3,
        " 62 % ": 62.0,
        "%": None,
        "7,5%": None,
        "NaN": None,
        "1d": None,
        None: None,
    },
    text.parse_date: {
        "2021-6-7": date(2021, 6, 7),
        "2015/01/16 01:16:00": date(2015, 1, 16),
        "0001-01-01": date(1, 1, 1),
        "0000/01/01": None,
        "2021-02-29": None,
        "21-06-07": None,
        " 2021-06-07": None,
        "2021-06-07T10": None,
    },
    text.parse_month: {
        "Mar-2019": date(2019, 3, 1),
        "nOV-1998": date(1998, 11, 1),
        "Mar-19": None,
        "Foo-2019": None,
    },
    text.split_on_blanks: {" a \t b\t": ["a", "b"], "\t ": [], "a b": ["a b"]},
    text.split_on_commas: {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",, c,""': ["a,b", 'say "hi"', "", " c", ""],
        '"' + 'x"",' * 20_000 + '",1': ['x",' * 20_000, "1"],
    },
}


@pytest.mark.parametrize("parse", CASES, ids=lambda parse: parse.__name__)
def test_text_parsing(table, parse):
    df = table("raw string", zip(CASES[parse]))
    assert dict(df.select("raw", parse(F.col("raw"))).collect()) == CASES[parse]


def test_utc_date_ignores_session_time_zone(table):
    timestamps = [
        datetime(2024, 3, 31, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    dates_df = table("at timestamp", zip(timestamps)).select(text.utc_date(F.col("at")))
    assert collect_sorted_rows(dates_df) == [
        (date(1969, 12, 31),),
        (date(2024, 3, 31),),
    ]


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "a\\b\\",
        "50% \\%",
        "${env:HOME}",
        "`\n\u0000𠮷",
        "",
        0.1,
        -5e-324,
        1e22,
        -math.inf,
        -(2**63),
        True,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(sql.literal, values)).first()) == values


def test_random_draws_are_uniform_and_independent(spark):
    df = spark.range(20_000).select(
        draws.uniform(1, "a", "id").alias("u"),
        draws.uniform_int(4, 1, "b", "id").alias("p"),
    )
    cells = df.groupBy(F.floor(F.col("u") * 5), "p").count().collect()
    assert len(cells) == 20 and all(
        within_binomial_tolerance(cell["count"], 20_000, 1 / 20) for cell in cells
    )


def test_woe_applies_floor_to_zero_class_proportion():
    assert compute_woe_iv(
        good=25, bad=0, totals=ClassTotals(100, 30)
    ).woe == pytest.approx(-10.126631)
