"""Synthetic source tables for tests, including deliberately invalid values and malformed CSV lines."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.schemas import TABLE_COLUMNS

HOT_ITEM, BIG_ITEM, BIG_SHOP = 7, 2**40 + 1, 2**33

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Three months of sales for two shops, small enough to compute expected results by hand.
TINY_TABLES = {
    "daily_sales": [
        ("02.01.2013", 0, 5, 100, 10.0, 2.0),
        ("02.01.2013", 0, 5, 100, 14.0, 1.0),
        ("05.01.2013", 0, 5, 101, 20.0, 1.0),
        ("09.01.2013", 0, 6, 100, 12.0, 3.0),
        ("03.02.2013", 1, 5, 100, 11.0, 1.0),
        ("04.02.2013", 1, 6, 102, 30.0, 2.0),
        ("01.03.2013", 2, 5, 101, 22.0, 4.0),
        ("02.03.2013", 2, 6, 100, 12.0, 1.0),
        ("03.03.2013", 2, 6, 100, 12.0, -1.0),
    ],
    "item_catalog": [(100, "Игра", 40), (101, "Фильм", 40), (102, "Книга", 55)],
    "item_categories": [(40, "Диски"), (55, "Книги")],
    "shops": [(5, "Верхнеград ТЦ"), (6, "!Ясногорье Центр")],
    "forecast_pairs": [(0, 5, 100), (1, 6, 101), (2, 6, 999)],
    "city_coords": [("верхнеград", 59.25, 39.75, 2)],
    "holiday_dates": [(date(2013, 1, 1), "New Year"), (date(2013, 1, 7), "Christmas")],
}


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in TABLE_COLUMNS[name].items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all source tables as Parquet and return the directory. Tables not provided are written empty."""
    for name in TABLE_COLUMNS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def make_sale(
    day: date,
    shop_id: int,
    item_id: int,
    price: float,
    units: float,
    booked_late: int = 0,
) -> tuple:
    return (
        f"{day:%d.%m.%Y}",
        (day.year - 2013) * 12 + day.month - 1 + booked_late,
        shop_id,
        item_id,
        price,
        units,
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build a small retail dataset with every defect type, 64-bit IDs and one row duplicated to a third of all sales."""
    rng = random.Random(1)
    sales = _make_valid_sales(rng) + _make_invalid_sales()
    feed = _make_feed(rng, sales)
    sales += [make_sale(date(2015, 3, 1), 2, HOT_ITEM, 199.0, 1.0)] * (len(sales) // 2)
    rng.shuffle(sales)
    items = [(item, f"Товар {item}", 1 + item % 3) for item in range(1, 19)]
    items += [
        (19, None, 1),
        (20, "", 2),
        (21, "No category", None),
        (22, "Unlisted category", 77),
    ]
    items += [
        (23, "Unnamed category", 4),
        (BIG_ITEM, ' "Big", id\\\r\nline ', 2**35),
        (500, "Never sold", 1),
    ]
    forecast_pairs = [
        (shop, item)
        for shop in (0, 2, 3, 57, 99, 1234)
        for item in (*range(1, 26), 500, 501, BIG_ITEM)
    ]
    return {
        "daily_sales": sales,
        "sales_feed": feed,
        "sales_csv_lines": [
            (i, f"export_{i % 2}.csv", line)
            for i, line in enumerate(_make_export_lines(sales))
        ],
        "item_catalog": items,
        "item_categories": [
            (1, "Игры"),
            (2, "Кино"),
            (3, ""),
            (4, None),
            (5, "Empty"),
            (2**35, "Big id"),
        ],
        "shops": [
            (0, "!Старгород филиал"),
            (57, "Новгородок Центр"),
            (2, "ВЕРХНЕГРАД\tТЦ"),
            (3, "  верхнеград\u00a0Вокзал"),
            (4, "!!Интернет-магазин"),
            (5, None),
            (6, " \u2003\u00a0"),
            (8, "\U0001f3ea-city mall"),
            (9, "\uff21-city mall"),
            (12, "Закрытск"),
            (BIG_SHOP, "Н.Дальний порт"),
        ],
        "forecast_pairs": [(i, *pair) for i, pair in enumerate(forecast_pairs)],
        "city_coords": [
            ("верхнеград", 59.25, 39.75, 2),
            ("старгород", 55.5, 37.5, 1),
            ("новгородок", 54.0, 83.0, 4),
            ("интернет-магазин", 0.0, 0.0, 0),
            ("пустоград", 50.0, 50.0, 3),
        ],
        "holiday_dates": [
            (date(year, month, 1), "Holiday")
            for year in (2013, 2014, 2015)
            for month in (1, 5, 11)
        ],
    }


def _make_valid_sales(rng: random.Random) -> list[tuple]:
    sales = []
    for _ in range(4000):
        item = rng.choice([*range(1, 25), BIG_ITEM, *[HOT_ITEM] * 8])
        launch_offset = 0 if item == HOT_ITEM else item % 23 * 45
        day = date(2013, 1, 1) + timedelta(rng.randint(launch_offset, 1060))
        shop = rng.choice([0, 57, 2, 2, 2, 3, 3, 4, 5, 6, 8, 9, 99, BIG_SHOP])
        if (day.year, day.month) == (2014, 2) or (shop == 4 and day.year == 2014):
            continue
        price = 100.0 + item % 23 * 20 + rng.choice([0, 0, 0.25, -10.5, 30])
        units = rng.choice([1, 1, 1, 2, 3, -1, 0, 2.75, -0.5]) * (
            4 if item == HOT_ITEM else 1
        )
        sales.append(
            make_sale(
                day, shop, item, price, float(units), booked_late=rng.random() < 0.02
            )
        )
    # Edge-case shops: a single day of sales, constant sales, and too few days for a partial autocorrelation.
    for shop, daily_units in {70: [3], 71: [2] * 70, 72: [1, 5, 2]}.items():
        sales += [
            make_sale(date(2014, 6, 1) + timedelta(i), shop, 1, 50.0, units)
            for i, units in enumerate(daily_units)
        ]
    return sales


def _make_invalid_sales() -> list[tuple]:
    valid_row = make_sale(date(2014, 3, 5), 2, 3, 150.0, 1.0)
    invalid_values = {
        0: [
            "",
            "31.02.2014",
            "2014-03-05",
            "5.3.2014",
            "05.03.14",
            " 05.03.2014",
            "05.03.2014\n",
            "5 .03.2014",
        ],
        1: [-1],
        4: [math.nan, math.inf, -math.inf, 0.0, -0.0, -5.0, 50000.0, 100000.0, 1e7],
        5: [math.nan, math.inf, 999.9, 1000.0, 5e9],
    }
    return [
        (*valid_row[:i], value, *valid_row[i + 1 :])
        for i in range(6)
        for value in (None, *invalid_values.get(i, []))
    ] + [(None,) * 6]


def _make_feed(rng: random.Random, sales: Sequence[tuple]) -> list[tuple]:
    restated_sales = [row for row in rng.sample(sales, 200) if None not in row]
    new_sales = [
        make_sale(date(2015, 12, 1 + i % 5), 3, 1 + i % 7, 120.0, 1.0)
        for i in range(50)
    ]
    records = []
    for day, month, shop, item, price, _ in rng.choices(
        restated_sales + new_sales, k=400
    ):
        records.append(
            (
                day,
                month + (rng.random() < 0.2),
                shop,
                item,
                price + 1,
                float(rng.randint(-1, 3)),
            )
        )
    records += _make_invalid_sales()
    ids = rng.sample(range(10**6), len(records))
    feed = [
        (row_id, datetime(2016, 1, rng.randint(1, 3), 23, 30), *record)
        for row_id, record in zip(ids, records)
    ]
    feed += rng.choices(feed, k=40) + [feed[0]] * 200
    rng.shuffle(feed)
    return feed


def _make_export_lines(sales: Sequence[tuple]) -> list[str | None]:
    header = ",".join(TABLE_COLUMNS["daily_sales"])
    valid = "05.03.2014,14,2,3,150.5,1.9"
    edge_cases = [
        None,
        "",
        "\r",
        "\ufeff",
        header,
        f"\ufeff{header}\r",
        f"\ufeff{valid}\r",
        f"\ufeff\ufeff{valid}",
    ]
    edge_cases += [
        f"{valid}\r\r",
        f"{valid}\n",
        f"{valid},",
        valid * 400,
        valid.replace(",", ";"),
        valid.replace(",", ", "),
    ]
    edge_cases += [
        '"05.03.2014","14","2","3","150.5","-1.9"',
        '"05.03.2014,14,2,3,150.5,1',
        '05.03.2014,14,2,3,"150,5",1',
    ]
    for month, item, price, units in [
        ("2147483648", "3", "1", "1"),
        ("-0", "9223372036854775807", "007.50", "-0.9"),
        ("14", "9223372036854775808", "1", "1"),
        ("14", "3", "9" * 400, "1"),
        ("14", "3", "1e3", "1"),
        ("+14", "3", "1", "1"),
        ("14", "\u0663", "1", "1"),
        ("14", "3", "1.", "1"),
        ("14", "3", "1", "9" * 20),
    ]:
        edge_cases.append(f"05.03.2014,{month},2,{item},{price},{units}")
    return edge_cases + [
        ",".join("" if value is None else str(value) for value in row)
        for row in sales[:300]
    ]
