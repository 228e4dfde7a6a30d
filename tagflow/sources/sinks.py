"""Writers: result tables as delimited text, dictionaries, tagged lines, Parquet.

Every writer replaces its destination (Spark's ``overwrite`` mode), as the
jobs re-run whole.  Delimited text keeps values byte for byte: leading and
trailing spaces, carriage returns and empty strings all survive a round trip,
and empty stays distinct from null.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tagflow.sources.config import DICTIONARY_COLUMNS

# CSV options that keep every value exactly: no whitespace trimming, quoted
# empty strings and an explicit null marker.  Line breaks inside values are
# escaped, so each row is one line and a large file is read by many tasks.
NULL_MARKER = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def write_table(df: DataFrame, path: str, fmt: str = "csv", sep: str = ",") -> None:
    """Write a result table, replacing the destination.

    ``csv`` writes delimited text with a header line, fields separated by ``sep``.  In text values a line
    feed becomes ``\\n``, a carriage return ``\\r`` and a backslash ``\\\\``; null is ``\\N``.  Other formats
    (``parquet``, ``json``, ``orc``) go through the same writer.  Vector
    columns cannot be stored as text, so they must be dropped first.
    """
    if fmt == "csv":
        df.withColumns(_texts(df.schema, escape_text)).write.mode("overwrite").options(**CSV_OPTIONS | {"sep": sep}).csv(path)
    else:
        options = {"ignoreNullFields": "false"} if fmt == "json" else {}
        df.write.mode("overwrite").format(fmt).options(**options).save(path)


def escape_text(value: Column) -> Column:
    """Text on one line: backslashes doubled, line feeds and carriage returns written as escapes."""
    doubled = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def unescape_text(value: Column) -> Column:
    """The text that :func:`escape_text` wrote."""
    # Between doubled backslashes, a backslash starts a line break.
    pieces = F.transform(
        F.split(value, r"\\\\", -1), lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    )
    return F.when(value.contains("\\"), F.array_join(pieces, "\\")).otherwise(value)


def _texts(schema: StructType, change: Callable[[Column], Column]) -> dict[str, Column]:
    """``change`` applied to every text column."""
    return {f.name: change(F.col(f"`{f.name}`")) for f in schema.fields if isinstance(f.dataType, StringType)}


def read_table(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read back a table written by :func:`write_table` with ``csv``."""
    table = spark.read.schema(schema).options(**CSV_OPTIONS | {"sep": sep}).csv(path)
    return table.withColumns(_texts(schema, unescape_text))


def dictionary_lines(dictionary: DataFrame) -> DataFrame:
    """Dictionary rows as text lines ``[id,tag_code,tag_value,...]`` in id order."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in DICTIONARY_COLUMNS]
    return dictionary.orderBy("id").select(F.concat(F.lit("["), F.concat_ws(",", *cols), F.lit("]")).alias("value"))


def write_tag_dictionary(dictionary: DataFrame, path: str) -> None:
    """Store a dictionary as one bracketed line per tag (a single small file)."""
    dictionary_lines(dictionary).coalesce(1).write.mode("overwrite").text(path)


def tagged_lines(df: DataFrame, columns: list[str], tags_col: str = "tags") -> DataFrame:
    """The original fields joined by tabs, then a tab and the tag string."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return df.select(F.concat_ws("\t", *fields, F.coalesce(F.col(tags_col), F.lit(""))).alias("value"))


def write_tagged(df: DataFrame, columns: list[str], path: str, tags_col: str = "tags") -> None:
    """Write tagged rows as text lines: fields, a tab, then tags."""
    tagged_lines(df, columns, tags_col).write.mode("overwrite").text(path)


def _qualified(spark: SparkSession, path: str) -> str:
    """The full address of a path, so that two spellings of one place are equal."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString().rstrip("/") + "/"


def _overlaps(spark: SparkSession, a: str, b: str) -> bool:
    a, b = _qualified(spark, a), _qualified(spark, b)
    return a.startswith(b) or b.startswith(a)


def write_parquet(df: DataFrame, path: str, source_paths: list[str] | tuple[str, ...] = ()) -> None:
    """Write Parquet, replacing the destination; refuse one that overlaps a source."""
    for src in source_paths:
        if _overlaps(df.sparkSession, path, src):
            raise ValueError(f"destination {path} overlaps source {src}")
    df.write.mode("overwrite").parquet(path)


def stored(df: DataFrame, *name: str) -> DataFrame:
    """The table written to shared storage and read back, so that later steps read it instead of computing it again."""
    path = shared_folder(df.sparkSession, *name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_base(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none and runs on a local master (one machine,
    whose disk every task sees) a fresh temporary folder is registered as the
    checkpoint directory.  On a cluster a missing setting is an error: a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagflow-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the cluster's checkpoint directory.

    Intermediate tables, saved models and stream state belong in storage
    every executor sees.  Each call gets a new unique sub-folder so runs
    never collide.
    """
    return os.path.join(checkpoint_base(spark), *parts, uuid.uuid4().hex)
