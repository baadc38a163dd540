"""Incremental, exactly-once ingestion of point-of-sale export files."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.functions.frames import create_local_dataframe
from shelfcast.sources.csv_lines import parse_export_lines
from shelfcast.sources.files import Folder
from shelfcast.sources.schemas import SALES_COLUMNS
from shelfcast.sources.staging import collect_small, stage
from shelfcast.sources.versioned import VersionedTable

MAX_FILES_PER_LOAD = 100_000


def read_export_lines(
    spark: SparkSession, export_dir: str, file_names: Sequence[str]
) -> DataFrame:
    """Read the given files as (file_name, line_text) rows. Only LF ends a line, and large files are split."""
    if not file_names:
        return create_local_dataframe(spark, [], "file_name string, line_text string")
    paths = [
        f"{export_dir}/" + re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)
        for name in file_names
    ]
    # Spark percent-encodes file names but leaves "+" as is. Escape it so url_decode does not turn it into a space.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return spark.read.text(paths, lineSep="\n").select(
        file_name.alias("file_name"), F.col("value").alias("line_text")
    )


class ExportLoader:
    """Loads export files into the `exported_sales`, `rejected_export_lines` and `export_ledger` tables.

    Each load writes one partition, using the ledger's next load number. The ledger is committed last, so an
    interrupted load is retried with the same number and overwrites its partial output.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.sales, self.rejected, self.ledger = (
            VersionedTable(spark, f"{output_dir}/{name}", F.col("load_no"))
            for name in ("exported_sales", "rejected_export_lines", "export_ledger")
        )

    def load_new_files(self, export_dir: str) -> None:
        """Load files not yet in the ledger, skipping in-progress files (names starting with "." or "_")."""
        export_folder = Folder(self.spark, export_dir)
        if not export_folder.exists():
            raise FileNotFoundError(f"Missing export folder {export_dir}")
        complete_files = [
            name for name in export_folder.names() if not name.startswith((".", "_"))
        ]
        files_df = create_local_dataframe(
            self.spark, zip(complete_files), "file_name string"
        )
        is_full_batch = True
        while is_full_batch:
            new_df = (
                files_df.join(self.ledger.read(), "file_name", "left_anti")
                if self.ledger.exists()
                else files_df
            )
            file_names = [
                name
                for (name,) in collect_small(
                    new_df.limit(MAX_FILES_PER_LOAD), "new files"
                )
            ]
            if file_names or not self.ledger.exists():
                self._load(export_folder.path, file_names)
            is_full_batch = len(file_names) == MAX_FILES_PER_LOAD

    def _load(self, export_dir: str, file_names: Sequence[str]) -> None:
        load_no = self.ledger.version() + 1
        is_ok = F.col("status") == "ok"
        is_rejected = F.col("status") == "rejected"
        text = F.col("line_text")
        audit_columns = {
            "is_crlf": text.endswith("\r"),
            "line_text": F.when(is_rejected, text),
        }
        parsed_df = parse_export_lines(
            read_export_lines(self.spark, export_dir, file_names)
        )
        staged_df = stage(parsed_df.withColumns(audit_columns), "parsed-lines")
        file_stats = staged_df.groupBy("file_name").agg(
            F.count("*").alias("n_lines"),
            F.count_if("is_crlf").alias("n_crlf"),
            F.count_if(is_ok).alias("n_loaded"),
            F.count_if(is_rejected).alias("n_rejected"),
            F.count_if(F.col("status") == "skipped").alias("n_skipped"),
            F.sum("item_cnt_day").alias("units"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )

        def write_partition(table: VersionedTable, df: DataFrame) -> None:
            table.replace_partitions(
                df.withColumn("load_no", F.lit(load_no)), [load_no]
            )

        run_concurrently(
            self.spark,
            partial(
                write_partition,
                self.sales,
                staged_df.filter(is_ok).select("file_name", *SALES_COLUMNS),
            ),
            partial(
                write_partition,
                self.rejected,
                staged_df.filter(is_rejected).select("file_name", "line_text"),
            ),
        )
        files_df = create_local_dataframe(
            self.spark, zip(file_names), "file_name string"
        )
        write_partition(
            self.ledger, files_df.join(file_stats, "file_name", "left").fillna(0)
        )
