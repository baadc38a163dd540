"""The jobs. Each takes a session and the folder of source tables, and returns its result as a DataFrame.

Jobs that also write tables or files take an `output_dir`. Without one they use a new folder
inside `spark.checkpoint.dir` and log its name. A module's `_sql` neighbour states what its jobs
return as DuckDB SQL, which the tests compare them with.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import apply_sql_defaults, tune_shuffle_partitions
from shelfcast.sources.files import Folder

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Offer a function on the command line under its own name, and run it with settings that suit its sales."""

    @wraps(function)
    def tuned(spark: SparkSession, *arguments, **options) -> DataFrame:
        if data_dir := arguments[0] if arguments else options.get("data_dir"):
            tune_shuffle_partitions(
                spark, Folder(spark, data_dir).size("daily_sales.parquet")
            )
        return function(apply_sql_defaults(spark), *arguments, **options)

    JOBS[function.__name__] = tuned
    return tuned
