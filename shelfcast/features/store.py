"""Persistence of feature tables across runs, with manifest-based cache validation."""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.features.base import Feature, describe_features
from shelfcast.operators.encoding import is_indicator_of
from shelfcast.sources.versioned import (
    Manifest,
    UnreadableManifestError,
    VersionedTable,
)

log = logging.getLogger(__name__)

# Increment this whenever a code change alters the values of an existing feature.
FEATURE_CODE_VERSION = 1


@dataclass(frozen=True)
class TableRequest:
    """The features and columns requested from the feature store.

    `scope` holds the settings that determine the table's rows, such as its source and first month.
    `columns` are selected as is, and `encoded` columns are selected via their one-hot indicator columns.
    """

    features: Sequence[Feature]
    scope: Mapping
    columns: Sequence[str]
    encoded: Sequence[str] = ()

    def properties(self) -> dict:
        """Return the request as manifest properties. The JSON round trip normalizes tuples to lists for comparison."""
        features = describe_features(self.features)
        return json.loads(
            json.dumps(
                {
                    "code_version": FEATURE_CODE_VERSION,
                    "scope": self.scope,
                    "features": features,
                }
            )
        )

    def pick_columns(self, available_columns: Sequence[str]) -> list[str]:
        indicators = [
            name
            for column in self.encoded
            for name in available_columns
            if is_indicator_of(column, name)
        ]
        return [*self.columns, *indicators]

    def is_covered_by(self, manifest: Manifest) -> bool:
        requested = self.properties()
        stored = manifest.properties
        available_columns = [field["name"] for field in manifest.schema["fields"]]
        return (
            all(
                stored.get(name) == requested[name]
                for name in ("code_version", "scope")
            )
            and all(
                feature in stored.get("features", [])
                for feature in requested["features"]
            )
            and set(self.columns) <= set(available_columns)
            and all(
                any(is_indicator_of(column, name) for name in available_columns)
                for column in self.encoded
            )
        )


@dataclass(frozen=True)
class ServedTable:
    """The requested columns of one `version` of the stored table."""

    rows: DataFrame
    version: int
    reused: bool

    @property
    def edition(self) -> str:
        """A unique identifier built from the table version and a hash of the selected column names."""
        return f"{self.version:08d}-{hashlib.sha256(','.join(self.rows.columns).encode()).hexdigest()[:16]}"


class FeatureStore:
    """Cache for the latest build of a feature table. Source data changes are not detected and require a rebuild."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def serve(
        self,
        request: TableRequest,
        build_fn: Callable[[], DataFrame],
        rebuild: bool = False,
    ) -> ServedTable:
        """Return the requested columns, reusing the stored table if it covers the request or else calling `build_fn`."""
        reused = not rebuild and self.table.exists() and self._can_serve(request)
        if not reused:
            self.table.write(_assert_no_nulls(build_fn()), request.properties())
        log.info(
            "%s the feature table in %s",
            "Reusing" if reused else "Built",
            self.table.folder.path,
        )
        df = self.table.read()
        return ServedTable(
            df.selectExpr(*request.pick_columns(df.columns)),
            self.table.version(),
            reused,
        )

    def _can_serve(self, request: TableRequest) -> bool:
        try:
            manifest = self.table.manifest()
            return (
                request.is_covered_by(manifest)
                and self.table.read().count() == manifest.rows_written
            )
        except (UnreadableManifestError, PySparkException, Py4JJavaError) as error:
            log.warning(
                "The stored feature table is damaged: %s", str(error).splitlines()[0]
            )
            return False


def _assert_no_nulls(rows: DataFrame) -> DataFrame:
    """Add a lazy null check that runs during the write, so a table containing nulls is never published."""
    has_null = F.expr(" OR ".join(f"{name} IS NULL" for name in rows.columns))
    first_col = rows.columns[0]
    return rows.withColumn(
        first_col,
        F.when(has_null, F.raise_error("Null in a feature table")).otherwise(
            F.col(first_col)
        ),
    )
