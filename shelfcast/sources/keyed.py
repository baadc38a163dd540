"""Merge-on-read tables that support upserts by key without a full rewrite.

Each upsert commits a folder of changed rows, which readers merge with the base data. Change folders are compacted
into one when there are too many, and merged into the base once they exceed `MAX_CHANGED_SHARE` of its row count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.staging import broadcast_if_small, checkpoint_and_count, counting
from shelfcast.sources.versioned import (
    DELETED,
    VERSION,
    VersionedTable,
    get_latest_changes,
    apply_changes,
)

MAX_CHANGED_SHARE = 0.25
MAX_CHANGE_FOLDERS = 8


class KeyedTable(VersionedTable):
    """A table whose `key` columns form a unique, non-null primary key. Files are sorted by the last key column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: Column | None = None,
    ):
        super().__init__(spark, path, partition_by, sort_by=key[::-1])
        self.key = list(key)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match `keys_df`, whose columns must be a subset of the primary key."""
        keys_df, n_keys = checkpoint_and_count(keys_df.distinct())
        keys_df = broadcast_if_small(keys_df, n_keys)

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return rows.join(keys_df, keys_df.columns, "left_semi").select(
                *rows.columns
            )

        return self._read(None, filter_by_keys)

    def upsert(
        self,
        rows: DataFrame,
        properties: Mapping | None = None,
        deletes: Column | bool = False,
    ) -> None:
        """Atomically upsert `rows` by key. Rows for which `deletes` is true delete their key instead."""
        if not self.exists():
            self.write(rows.filter(~F.lit(deletes)), properties)
            return
        version = self.version() + 1
        manifest = self.manifest()
        changes, n_rows = checkpoint_and_count(
            rows.withColumns({DELETED: F.lit(deletes), VERSION: F.lit(version)})
        )
        folders = dict(manifest.changes)
        if not n_rows:
            if properties is not None:
                self._publish(version, replace(manifest, rows_written=0), properties)
        elif n_rows + sum(folders.values()) > MAX_CHANGED_SHARE * manifest.base_rows:
            self.write(
                apply_changes(self.read(), changes, n_rows, self.key), properties
            )
        else:
            if len(folders) >= MAX_CHANGE_FOLDERS:
                changes = get_latest_changes(
                    changes.unionByName(self._read_changes(manifest, folders)), self.key
                )
                folders = {}
            change_folder = self._new_folder(version)
            observed_df, observation = counting(changes.hint("rebalance"))
            observed_df.write.parquet(f"{self.folder.path}/{change_folder}")
            folders[change_folder] = n_rows = observation.get["total"]
            self._publish(
                version,
                replace(manifest, rows_written=n_rows, key=self.key, changes=folders),
                properties,
            )
