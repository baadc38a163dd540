"""Test the column functions on synthetic and deliberately malformed input."""

import math
import re
from datetime import date, timedelta
from itertools import combinations, product

from pyspark.sql import functions as F

from shelfcast.functions.dates import (
    month_index,
    month_number,
    month_start,
    parse_day,
    sale_year,
)
from shelfcast.functions.frames import create_local_dataframe
from shelfcast.functions.numbers import correlation, is_finite, truncate_to_long
from shelfcast.functions.shops import extract_city, has_name, canonical_shop_id
from tests.compare import collect_sorted_rows


def _parse_date_strict(text: str) -> date | None:
    try:
        day, month, year = map(
            int, re.fullmatch(r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})", text).groups()
        )
        return date(year, month, day)
    except (AttributeError, ValueError):
        return None


def _evaluate(spark, data_type: str, values: list, *columns) -> list[tuple]:
    df = create_local_dataframe(
        spark, [[value] for value in values], f"x {data_type}"
    ).select(*columns)
    return [tuple(row) for row in df.collect()]


def test_parse_day_accepts_only_valid_dates_in_exact_format(spark):
    date_strings = {
        f"{date(2012, 1, 1) + timedelta(days):%d.%m.%Y}" for days in range(800)
    }
    date_strings |= {
        "",
        "29.02.2013",
        "31.04.2014",
        "01.01.0000",
        "5.3.2014",
        "05.03.14",
        "2014-03-05",
        "05.03.2014 10:00",
    }
    for (i, j), (char_i, char_j) in product(
        combinations(range(10), 2), product("01 .-+T\n\0я", repeat=2)
    ):
        chars = list("15.11.2014")
        chars[i], chars[j] = char_i, char_j
        date_strings |= {"".join(chars), "".join(chars[:-1])}

    parsed = _evaluate(
        spark, "string", sorted(date_strings), "x", parse_day(F.col("x"))
    )

    assert dict(parsed) == {text: _parse_date_strict(text) for text in date_strings}


def test_month_numbers_are_signed_offsets_from_january_2013(spark):
    assert _evaluate(
        spark, "int", [-1, 0, 33], month_start("x"), sale_year("x"), month_index("x")
    ) == [
        (date(2012, 12, 1), 2012, 11),
        (date(2013, 1, 1), 2013, 0),
        (date(2015, 10, 1), 2015, 9),
    ]
    assert _evaluate(
        spark, "date", [date(2012, 12, 31), date(2015, 10, 31)], month_number("x")
    ) == [(-1,), (33,)]


def test_counts_are_truncated_toward_zero_without_overflow(spark):
    values = [2.9, -2.9, 1e30, math.nan, -math.inf]
    expected = [(2, True), (-2, True), (None, True), (None, False), (None, False)]
    assert (
        _evaluate(spark, "double", values, truncate_to_long("x"), is_finite("x"))
        == expected
    )


def test_correlation_returns_null_for_constant_column(spark):
    points = [
        ("rising", 1.0, 1.0),
        ("rising", 3.0, 5.0),
        ("flat", 1.0, 0.1),
        ("flat", 2.0, 0.1),
        ("single", 1.0, 1.0),
    ]
    groups = create_local_dataframe(
        spark, points, "name string, x double, y double"
    ).groupBy("name")
    assert collect_sorted_rows(groups.agg(correlation("x", "y").alias("r"))) == [
        ("flat", None),
        ("rising", 1.0),
        ("single", None),
    ]


def test_extract_city_returns_first_word_ignoring_case_and_whitespace(spark):
    names = [
        "!!Ясногорье ТЦ",
        " \tЯСНОГОРЬЕ\u00a0ТЦ",
        "\u3000ясногорье",
        "Н.Верх-Град! 5",
    ]
    assert _evaluate(spark, "string", names, extract_city("x")) == [
        ("ясногорье",)
    ] * 3 + [("н.верх-град!",)]
    assert _evaluate(spark, "string", [None, "", " \u00a0\n", "!"], has_name("x")) == [
        (False,)
    ] * 3 + [(True,)]


def test_canonical_shop_id_preserves_unmapped_ids(spark):
    assert _evaluate(
        spark,
        "bigint",
        [0, 57, None, 2**62 + 1],
        canonical_shop_id("x"),
        canonical_shop_id("x", {}),
    ) == [
        (57, 0),
        (57, 57),
        (None, None),
        (2**62 + 1, 2**62 + 1),
    ]
