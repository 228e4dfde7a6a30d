"""Table access and the header-row filter shared by every attempt job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Delivery files were concatenated with their header lines, so a few rows of
# the attempt history hold the column names themselves.  A row is a header
# row when its first column equals this marker.
HEADER_MARKER = "MIOS_TRANS_CODE"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def is_parquet(spark: SparkSession, path: str) -> bool:
    """True for a path named ``.parquet`` or a folder of such files, in any file system Spark reads."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder) or not files.getFileStatus(folder).isDirectory():
        return False
    return any(f.getPath().getName().endswith(".parquet") for f in files.listStatus(folder))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True for an existing file or folder, in any file system Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def table_state(spark: SparkSession, path: str) -> tuple[str, int, int, int]:
    """Address, bytes, number of files and time of the last change of a stored table; any rewrite changes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    whole = files.getContentSummary(place)
    changed = max([files.getFileStatus(place).getModificationTime(), *[f.getModificationTime() for f in files.listStatus(place)]])
    return files.makeQualified(place).toString(), whole.getLength(), whole.getFileCount(), changed


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    A table stored as one large row group is read by a single task, and every
    narrow step after the scan (parsing, tagging, scoring) then runs on one
    core.  Such an input is dealt round-robin over ``min_partitions`` (the
    default parallelism) partitions.  An input that already has enough
    splits, as any large table does, is returned unchanged, so no shuffle is
    added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def drop_header_rows(df: DataFrame, column: str = "mios_trans_code", marker: str = HEADER_MARKER) -> DataFrame:
    """Remove rows whose first column holds the header marker."""
    return df.filter(~F.col(column).eqNullSafe(marker))
