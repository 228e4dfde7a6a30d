"""Tables of any storage format under a schema that the caller gives.

Types are never inferred.  Records that don't fit the schema are set aside with what is needed to
repair them: where they came from, how many fields they have and the record as it was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tagflow.functions._col import as_col
from tagflow.functions.text import java_trim
from tagflow.sources.sinks import CSV_OPTIONS, NULL_MARKER, unescape_text

TEXT_FORMATS = ("csv", "json")
_CORRUPT = "_malformed"
# A quoted field; separators inside it don't separate.
_QUOTED = r'"(?:[^"]|"")*"'


def schema_of(text: str) -> StructType:
    """A schema from ``name type`` pairs, or from bare names, which are strings."""
    fields = [part.split() for part in text.split(",")]
    if all(len(f) == 1 for f in fields):
        return StructType([StructField(f[0], StringType()) for f in fields])
    return StructType.fromDDL(text)


def read_source(spark: SparkSession, path: str, fmt: str, schema: StructType, sep: str = "\t") -> tuple[DataFrame, DataFrame]:
    """``(table, rejects)`` of a source in the format ``fmt``.

    ``csv`` is delimited text as :func:`~tagflow.sources.sinks.write_table` writes it, quotes optional, with or without header
    lines; ``json`` has one object a line.  Both are read line by line, so large files are split.
    Any other format that Spark reads (``parquet``, ``orc``, ...) is matched by column name; a missing column is null.

    ``rejects`` has ``record_id, file_name, field_count, record``: records with too many or too few fields, unreadable ones
    and those with a value that its type can't hold.  ``field_count`` is null where the format has no fields to count.
    Blank lines are no records.
    """
    if fmt not in TEXT_FORMATS:
        return _stored(spark, path, fmt, schema)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.monotonically_increasing_id().alias("record_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.regexp_replace("value", "\r$", "").alias("record"),
    )
    lines = lines.filter(java_trim(F.col("record")) != "") if fmt == "json" or len(schema) > 1 else lines.filter("record <> ''")
    with_corrupt = StructType([*schema.fields, StructField(_CORRUPT, StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}
    if fmt == "csv":
        lines = lines.filter(F.translate("record", '"', "") != sep.join(schema.names))
        keep = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "quoteAll", "lineSep", "encoding")}
        parsed = F.from_csv("record", with_corrupt.simpleString()[7:-1].replace(":", " "), keep | options | {"sep": sep, "nullValue": NULL_MARKER})
        fields = F.size(F.split(F.regexp_replace("record", _QUOTED, ""), f"\\Q{sep}\\E", -1))
    else:
        parsed = F.from_json("record", with_corrupt, options)
        fields = F.lit(None).cast("int")
    rows = lines.withColumns({"row": parsed, "field_count": fields})
    good = F.col(f"row.{_CORRUPT}").isNull() & F.col("row").isNotNull()
    if fmt == "csv":
        good = good & (F.col("field_count") == len(schema))
    text = unescape_text if fmt == "csv" else as_col
    columns = [text(F.col(f"row.`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"row.`{f.name}`") for f in schema.fields]
    return rows.filter(good).select(*columns), rows.filter(~good).select("record_id", "file_name", "field_count", "record")


def _stored(spark: SparkSession, path: str, fmt: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    stored = spark.read.format(fmt).load(path)
    here = {c.lower(): c for c in stored.columns}
    value = {f.name: F.col(f"`{here[f.name.lower()]}`") if f.name.lower() in here else F.lit(None) for f in schema.fields}
    typed = {f.name: value[f.name].try_cast(f.dataType) for f in schema.fields}
    lost = F.lit(False)
    for f in schema.fields:
        lost = lost | (value[f.name].isNotNull() & typed[f.name].isNull())
    rejects = stored.filter(lost).select(
        F.monotonically_increasing_id().alias("record_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(len(stored.columns)).alias("field_count"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in stored.columns])).alias("record"),
    )
    return stored.filter(~lost).select(*[typed[f.name].alias(f.name) for f in schema.fields]), rejects
