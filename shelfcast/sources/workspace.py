"""The shared folder for intermediate results and, by default, job output."""

import logging
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

from shelfcast.errors import ConfigurationError

log = logging.getLogger(__name__)

_output_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, with the session made ready to checkpoint there.

    Only a session that runs on one machine may do without the setting.
    """
    sc = spark.sparkContext
    with _output_folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise ConfigurationError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="shelfcast-")
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return `output_dir` if given, otherwise a unique path for the job under the shared folder."""
    folder = (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, folder)
    return folder
