"""Geographic enrichment of shops with city, coordinates and region."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.shops import extract_city
from shelfcast.operators.encoding import add_label_codes
from shelfcast.operators.validation import filter_named_shops
from shelfcast.sources.files import Folder
from shelfcast.sources.staging import (
    broadcast_if_small,
    checkpoint_and_count,
    collect_small,
)

log = logging.getLogger(__name__)

LOCATION_COLUMNS = ("city_coord_1", "city_coord_2", "country_part")
CITY_COLUMNS = ("city_name", "city_id", *LOCATION_COLUMNS)
UNKNOWN_CITIES_FILE = "cities_without_coordinates.json"


def extract_shop_cities(shops: DataFrame) -> DataFrame:
    """Extract `city_name` from each shop's name, skipping unnamed shops."""
    return filter_named_shops(shops).select(
        "shop_id", extract_city("shop_name").alias("city_name")
    )


def get_shop_locations(shops: DataFrame, city_coords: DataFrame) -> DataFrame:
    """Return each named shop's city, coordinates and region. Unmatched cities get zeros and `city_known` false."""
    return (
        extract_shop_cities(shops)
        .join(city_coords, "city_name", "left")
        .withColumn("city_known", F.isnotnull("country_part"))
        .fillna(0, LOCATION_COLUMNS)
    )


def join_cities(
    df: DataFrame, shop_cities: DataFrame, active_shops: DataFrame
) -> DataFrame:
    """Join `extract_shop_cities` or `get_shop_locations` output to `df`, encoding only the cities present as `city_id`.

    `active_shops` must contain the same shops as `df` and be cheap to scan.
    """
    city_lookup, n_shops = checkpoint_and_count(
        shop_cities.join(active_shops.select("shop_id").distinct(), "shop_id")
    )
    return df.join(
        broadcast_if_small(
            add_label_codes(city_lookup, "city_name", "city_id"), n_shops
        ),
        "shop_id",
    )


def report_unknown_cities(shop_locations: DataFrame, output_dir: str) -> None:
    """Write a JSON report of cities without coordinates and their shops, and log a warning if there are any."""
    unmatched = shop_locations.filter(~F.col("city_known")).select(
        "city_name", "shop_id"
    )
    shops_by_city = {}
    for city, shop_id in sorted(
        collect_small(unmatched, "shops in cities without coordinates")
    ):
        shops_by_city.setdefault(city, []).append(shop_id)
    if shops_by_city:
        log.warning("Cities without coordinates, with their shops: %s", shops_by_city)
    Folder(shop_locations.sparkSession, output_dir).write_json(
        UNKNOWN_CITIES_FILE, shops_by_city
    )
