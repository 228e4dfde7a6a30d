"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.sources.sinks import shared_folder

# White space that separates words: the ASCII space and the controls 9 to 13.
SPACE_CHARS = " \t\n\v\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"

# With this setting Spark drops the shuffle files of a query as soon as it ends, not when the driver next collects garbage.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to shared storage and read it back.

    Steps that several later steps read are stored once, under the cluster's
    checkpoint folder.  A lost executor then costs a re-read, not a recompute,
    and the plan behind the table ends here.  Its shuffle files are released, so
    that a job of many steps needs disk for one step's shuffles at a time.
    """
    spark = df.sparkSession
    path = shared_folder(spark, "corpus", name)
    before = spark.conf.get(RELEASE_SHUFFLES, None)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(RELEASE_SHUFFLES)
        else:
            spark.conf.set(RELEASE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    """The words of a text in order (null or blank text: an empty array)."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_CLASS + "+"))


# Tasks that share the rows of one common key.
KEY_PARTS = 64


def with_group_values(
    rows: DataFrame, keys: list[str], dealt_by: str, values: dict[str, tuple[Callable[..., Column], str]], keep: str = "true"
) -> DataFrame:
    """Rows with aggregates over all rows of their key, however common a key is.

    ``values`` gives each new column its aggregate and the column it reads; the aggregate must
    combine its own results, as sum, min and max do.  ``keep`` is a condition on the new
    columns; rows of other keys go.  The rows of a key are dealt over ``KEY_PARTS`` parts by the column
    ``dealt_by``, and each part that occurs gets its own copy of the key's values.
    """
    rows = rows.withColumn("_part", F.pmod(F.hash(dealt_by), F.lit(KEY_PARTS)))
    parts = rows.groupBy(*keys, "_part").agg(*[f(c).alias(name) for name, (f, c) in values.items()])
    whole = parts.groupBy(*keys).agg(*[f(name).alias(name) for name, (f, _) in values.items()], F.collect_list("_part").alias("_parts"))
    dealt = whole.filter(keep).select(*keys, *values, F.explode("_parts").alias("_part"))
    return rows.join(dealt, [*keys, "_part"]).drop("_part")
