"""Raw delivery lines: header and blank detection, field splitting and naming.

A delivery file is tab-separated text with CRLF line ends, no quoting and no
escaping.  Empty fields are significant, trailing ones included, so splitting
keeps them (``split`` with limit -1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.functions._col import as_col
from tagflow.functions.text import remove_final_cr
from tagflow.sources.tables import HEADER_MARKER, is_parquet, spread

FIELD_SEPARATOR = "\t"


def split_fields(line, sep: str = FIELD_SEPARATOR) -> Column:
    """One final CR removed, then split on ``sep`` keeping every empty field."""
    return F.split(remove_final_cr(line), sep, -1)


def is_header_line(line, marker: str = HEADER_MARKER) -> Column:
    """True when the line contains the marker anywhere (case-sensitive)."""
    return as_col(line).contains(marker)


def is_blank_line(line) -> Column:
    """True when nothing is left after removing one final CR."""
    return remove_final_cr(line) == ""


def split_lines(df: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """``(id, fields)`` for every line, header and blank lines included."""
    return df.select(id_col, split_fields(F.col(line_col)).alias("fields"))


def drop_header_lines(df: DataFrame, line_col: str = "line", marker: str = HEADER_MARKER) -> DataFrame:
    """Drop every line containing the marker, wherever in a file it stands."""
    return df.filter(~is_header_line(F.col(line_col), marker))


def data_lines(df: DataFrame, line_col: str = "line", marker: str = HEADER_MARKER, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Lines that are neither headers nor blank, with ``fields`` and ``field_count`` added."""
    kept = df.filter(~is_header_line(F.col(line_col), marker) & ~is_blank_line(F.col(line_col)))
    return kept.withColumn("fields", split_fields(F.col(line_col), sep)).withColumn(
        "field_count", F.size("fields").cast("int")
    )


def name_fields(df: DataFrame, names: Sequence[str], fields_col: str = "fields") -> list[Column]:
    """Columns taking field i under ``names[i]``; short lines give null, extra fields are ignored."""
    return [F.get(F.col(fields_col), i).alias(n) for i, n in enumerate(names)]


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A small text file, or a folder of part files, as ``(line_no, line)`` in file order (1-based).

    Meant for configuration files (spec, fixed tags, dictionaries, schema),
    which are read whole so that line numbers are exact; part files are taken
    in name order.  A final empty line (after the last newline) is dropped.
    """
    whole = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file"), F.col("value"))
    lines = whole.select("file", F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"), F.size(F.split(F.col("value"), "\n", -1)).alias("n"))
    kept = lines.filter(~((F.col("pos") == F.col("n") - 1) & (F.col("line") == "")))
    # A configuration file is a few dozen lines, so one ordering window is fine.
    order = Window.orderBy("file", "pos")
    return kept.select(F.row_number().over(order).cast("int").alias("line_no"), F.col("line"))


def read_delimited(spark: SparkSession, path: str, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Text lines as ``(line, fields)``: one final CR removed, split on ``sep``, empty fields kept."""
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return lines.select("line", split_fields(F.col("line"), sep).alias("fields"))


def read_named(spark: SparkSession, path: str, names: Sequence[str], sep: str = FIELD_SEPARATOR, marker: str = HEADER_MARKER) -> DataFrame:
    """Delimited text as nullable string columns named by position.

    Header lines (containing ``marker``) and blank lines are dropped; a short
    line gives null for missing positions, extra fields are ignored, and
    ``field_count`` keeps the real width so wrong widths can be flagged.
    """
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    kept = lines.filter(~is_header_line(F.col("line"), marker) & ~is_blank_line(F.col("line")))
    parsed = kept.select(split_fields(F.col("line"), sep).alias("fields"))
    return parsed.select(F.size("fields").cast("int").alias("field_count"), *name_fields(parsed, names))


def delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivery lines with ``line_id, file_name, line_no, received_at, line``, from a Parquet table or text files.

    Text lines get ids in file order, the time of their file and no line
    number, since large files are read in parts.
    """
    if is_parquet(spark, path):
        return spread(spark.read.parquet(path))
    return spread(
        spark.read.option("lineSep", "\n").text(path).select(
            F.monotonically_increasing_id().alias("line_id"),
            F.col("_metadata.file_name").alias("file_name"),
            F.lit(None).cast("int").alias("line_no"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.col("value").alias("line"),
        )
    )
