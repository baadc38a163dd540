"""Versioned output tables with atomic commits.

Each write goes to a new folder under `data/` and is then committed by publishing a small manifest
in `manifests/` that lists the table's folders. An interrupted job leaves the table unchanged,
and files from earlier runs are never overwritten or deleted.
Concurrent writers are not supported.
"""

import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.concurrency import run_concurrently
from shelfcast.errors import DataError
from shelfcast.functions.frames import create_local_dataframe
from shelfcast.sources.files import Folder
from shelfcast.sources.staging import broadcast_if_small, counting

log = logging.getLogger(__name__)

# Metadata columns of a change record: the tombstone flag and the table version that wrote it.
DELETED, VERSION = "_deleted", "_version"

_PARTITION = "part"
_WHOLE_TABLE = "all"

# Small Parquet pages help data skipping, which unsorted tables cannot use. Larger pages write faster and save space.
_WHOLE_TABLE_OPTIONS = {
    "parquet.page.row.count.limit": "100000",
    "parquet.size.statistics.enabled": "false",
}


class UnreadableManifestError(DataError):
    """Raised when a table's latest manifest is corrupt."""


@dataclass(frozen=True)
class Manifest:
    """A table snapshot. `folders` maps each partition to its folder, relative to the table root.

    `changes` maps change folders, oldest first, to their row counts. Their records replace base rows with the same
    `key`. `base_rows` is the row count of the last full write.
    """

    schema: dict
    folders: dict[str, str]
    rows_written: int
    written_at: str = ""
    properties: dict = field(default_factory=dict)
    base_rows: int = 0
    key: list[str] = field(default_factory=list)
    changes: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A Parquet table at `path`, optionally split into sorted partitions by the integer expression `partition_by`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        self.sort_by = sort_by
        self._last_seen = 0

    def version(self) -> int:
        """Return the latest version, or 0 if there is none. Versions are contiguous, so no file listing is needed."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_manifest_name(version))

        step = 1
        while not is_missing(self._last_seen + step):
            step *= 2
        self._last_seen += bisect_left(
            range(self._last_seen + 1, self._last_seen + step), True, key=is_missing
        )
        return self._last_seen

    def exists(self) -> bool:
        return self.version() > 0

    def manifest_file(self) -> str | None:
        """Return the latest manifest's path relative to the table root, or None if nothing has been committed."""
        return _manifest_name(version) if (version := self.version()) else None

    def manifest(self) -> Manifest:
        name = self.manifest_file()
        if name is None:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}")
        try:
            return Manifest(**self.folder.read_json(name))
        except (ValueError, TypeError, Py4JJavaError) as error:
            raise UnreadableManifestError(
                f"Cannot read {self.folder.path}/{name}"
            ) from error

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later writes don't affect the result."""
        return self._read(partitions, narrow=lambda rows: rows)

    def write(
        self, rows: DataFrame, properties: Mapping | None = None, arranged: bool = False
    ) -> None:
        """Overwrite the table. Set `arranged` to skip the shuffle if `rows` is already clustered by partition."""
        self._write_beside(rows, {}, properties, arranged)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[int],
        properties: Mapping | None = None,
    ) -> None:
        """Overwrite the given partitions with `rows`, leaving the files of all other partitions untouched."""
        manifest = self.manifest() if self.exists() else Manifest({}, {}, 0)
        if manifest.changes:
            raise DataError(f"{self.folder.path} is updated by key, not by partition")
        replaced_partitions = set(map(str, partitions))
        retained_folders = {
            key: folder
            for key, folder in manifest.folders.items()
            if key not in replaced_partitions
        }
        self._write_beside(rows, retained_folders, properties)

    def partitions(self) -> list[int]:
        """Return the non-empty partitions of a partitioned table, or an empty list before the first write."""
        return sorted(map(int, self.manifest().folders)) if self.exists() else []

    def superseded_folders(self) -> list[str]:
        """Return unreferenced data folders, which a retention job can delete while no writer is active."""
        manifest = self.manifest()
        referenced = {*manifest.folders.values(), *manifest.changes}
        superseded = []
        for version_folder in (f"data/{name}" for name in self.folder.names("data")):
            partition_folders = set(self._partition_folders(version_folder).values())
            if referenced & partition_folders:
                superseded += sorted(partition_folders - referenced)
            elif version_folder not in referenced:
                superseded.append(version_folder)
        return [f"{self.folder.path}/{folder}" for folder in superseded]

    def _read(
        self, partitions: Iterable[int] | None, narrow: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge base rows with change records, first applying the key filter `narrow` to reduce the join input."""
        manifest = self.manifest()
        selected = (
            manifest.folders.keys() if partitions is None else set(map(str, partitions))
        )
        paths = [
            f"{self.folder.path}/{folder}"
            for key, folder in manifest.folders.items()
            if key in selected
        ]
        schema = StructType.fromJson(manifest.schema)
        rows = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )
        if not manifest.changes:
            return narrow(rows)
        changes = narrow(self._read_changes(manifest, manifest.changes))
        latest_changes = (
            get_latest_changes(changes, manifest.key)
            if len(manifest.changes) > 1
            else changes
        )
        rows = apply_changes(
            narrow(rows), latest_changes, sum(manifest.changes.values()), manifest.key
        )
        return (
            rows
            if partitions is None
            else rows.filter(self.partition_by.isin(*map(int, selected)))
        )

    def _read_changes(self, manifest: Manifest, folders: Iterable[str]) -> DataFrame:
        schema = (
            StructType.fromJson(manifest.schema)
            .add(DELETED, "boolean")
            .add(VERSION, "integer")
        )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder.path}/{folder}" for folder in folders)
        )

    def _write_beside(
        self,
        rows: DataFrame,
        retained: dict[str, str],
        properties: Mapping | None,
        arranged: bool = False,
    ) -> None:
        version = self.version() + 1
        added, n_rows = self._write_files(rows, self._new_folder(version), arranged)
        if conflicts := sorted(added.keys() & retained.keys()):
            raise DataError(
                f"Rows belong to partitions that are not being replaced: {conflicts}"
            )
        self._publish(
            version,
            Manifest(
                rows.schema.jsonValue(), retained | added, n_rows, base_rows=n_rows
            ),
            properties,
        )

    def _publish(
        self, version: int, manifest: Manifest, properties: Mapping | None
    ) -> None:
        now = datetime.now(UTC).isoformat(timespec="seconds")
        updated_manifest = replace(
            manifest, written_at=now, properties=dict(properties or {})
        )
        self.folder.publish_json(_manifest_name(version), asdict(updated_manifest))
        log.info(
            "Wrote %d rows to %s as version %d",
            manifest.rows_written,
            self.folder.path,
            version,
        )

    @staticmethod
    def _new_folder(version: int) -> str:
        return f"data/{version:08d}-{uuid.uuid4().hex[:8]}"

    def _write_files(
        self, rows: DataFrame, version_folder: str, arranged: bool
    ) -> tuple[dict[str, str], int]:
        path = f"{self.folder.path}/{version_folder}"
        if self.partition_by is None:
            observed_df, observation = counting(rows)
            observed_df.write.options(**_WHOLE_TABLE_OPTIONS).parquet(path)
            return {_WHOLE_TABLE: version_folder}, observation.get["total"]
        output_df = rows.withColumn(_PARTITION, self.partition_by)
        # Rebalance to avoid small files and spread skewed partitions across tasks.
        observed_df, observation = counting(
            output_df if arranged else output_df.hint("rebalance", _PARTITION)
        )
        observed_df.sortWithinPartitions(_PARTITION, *self.sort_by).write.partitionBy(
            _PARTITION
        ).parquet(path)
        return self._partition_folders(version_folder), observation.get["total"]

    def _partition_folders(self, version_folder: str) -> dict[str, str]:
        prefix = f"{_PARTITION}="
        names = [
            name
            for name in self.folder.names(version_folder)
            if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): f"{version_folder}/{name}" for name in names}


def get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change per key. Windows stay small: a key occurs at most once in each of a few folders."""
    row_num = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc(VERSION)))
    return changes.withColumn("_age", row_num).filter("_age = 1").drop("_age")


def apply_changes(
    rows: DataFrame, changes: DataFrame, n_changes: int, key: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes to `rows`. `changes` must have unique keys and at most `n_changes` records."""
    unchanged_df = rows.join(
        broadcast_if_small(changes.select(*key), n_changes), list(key), "left_anti"
    )
    return (
        changes.filter(~F.col(DELETED)).select(*rows.columns).unionByName(unchanged_df)
    )


def store(rows: DataFrame, path: str) -> VersionedTable:
    """Overwrite the versioned table at `path` with `rows`."""
    table = VersionedTable(rows.sparkSession, path)
    table.write(rows)
    return table


def store_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write several tables concurrently with `store`, each under its name in `output_dir`."""
    run_concurrently(
        spark,
        *(
            partial(store, rows, f"{output_dir}/{name}")
            for name, rows in tables.items()
        ),
    )


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the versioned table at `path`."""
    return VersionedTable(spark, path).read()


def _manifest_name(version: int) -> str:
    return f"manifests/{version:08d}.json"
