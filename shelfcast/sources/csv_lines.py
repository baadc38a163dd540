"""Strict parsing of raw lines from the monthly point-of-sale CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import all_of, evaluate_once
from shelfcast.functions.dates import parse_day
from shelfcast.functions.numbers import is_finite
from shelfcast.sources.schemas import SALES_COLUMNS

_DATE = r"\d\d\.\d\d\.\d{4}"
_INTEGER = r"-?\d++"
_DECIMAL = rf"{_INTEGER}(?:\.\d++)?"
_FIELDS = ",".join(
    f'(?:{field}|"{field}")'
    for field in (_DATE, _INTEGER, _INTEGER, _INTEGER, _DECIMAL, _DECIMAL)
)
_BOM_OR_TRAILING_CR = r"\A\x{FEFF}|\r\z"


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Add a `status` and the six typed sales columns to each line. Malformed input never raises an error.

    Headers and empty lines are 'skipped'. A line is 'ok' if it has a valid date and five numbers that fit their
    types, each optionally quoted. All other lines are 'rejected'. The sales columns are null unless the line is 'ok'.
    """
    text, fields = F.col("text"), F.col("fields")
    well_formed_fields = F.when(
        text.rlike(rf"\A{_FIELDS}\z"), F.split(F.replace(text, F.lit('"')), ",")
    )
    typed_df = (
        lines.withColumn(
            "text",
            evaluate_once(F.regexp_replace("line_text", _BOM_OR_TRAILING_CR, "")),
        )
        .withColumn("fields", evaluate_once(well_formed_fields))
        .withColumns(
            {
                "sale_date": parse_day(fields[0]),
                "date_block_num": fields[1].try_cast("int"),
                "shop_id": fields[2].try_cast("bigint"),
                "item_id": fields[3].try_cast("bigint"),
                "item_price": fields[4].try_cast("double"),
                "item_cnt_day": F.substring_index(fields[5], ".", 1).try_cast("bigint"),
            }
        )
    )
    status = (
        F.when(text.isNull() | (text == "") | text.startswith("sale_date,"), "skipped")
        .when(all_of(map(F.isnotnull, SALES_COLUMNS)) & is_finite("item_price"), "ok")
        .otherwise("rejected")
    )
    is_ok = F.col("status") == "ok"
    return typed_df.withColumn("status", status).select(
        *lines.columns,
        "status",
        *(F.when(is_ok, F.col(name)).alias(name) for name in SALES_COLUMNS),
    )
