"""The ``metrics.json`` files of training runs, read as rows of the table ``metrics_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.sources import files

_IDS_PER_MILLISECOND = 1_000_000


def find_runs(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the ``metrics.json`` files in the immediate subfolders of ``folder``."""
    return files.glob_paths(spark, files.join_path(folder, "*", "metrics.json"))


def read_runs(spark: SparkSession, metrics_paths: list[str]) -> DataFrame:
    """Read one row per metrics file. Sibling run folders form one experiment; metrics IDs increase with write time."""
    modified_at = F.col("_metadata.file_modification_time")
    path = F.col("_metadata.file_path")
    metrics_id = F.unix_millis(modified_at) * _IDS_PER_MILLISECOND + F.pmod(
        F.xxhash64(path), _IDS_PER_MILLISECOND
    )
    return spark.read.text(metrics_paths, wholetext=True).select(
        metrics_id.alias("metrics_id"),
        F.xxhash64(F.regexp_replace(path, "(/[^/]+){2}$", "")).alias("experiment_id"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("written_at"),
        F.col("value").alias("body"),
    )
