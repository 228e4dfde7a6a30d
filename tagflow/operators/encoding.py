"""Feature encoding: frequency indexing, one-hot blocks and feature assembly.

Two forms are offered.  The *table* forms (``string_index``,
``one_hot_drop_last``, ``one_hot_full``) report the vocabulary of each
column as a DataFrame.  The *model* form (:func:`fit_one_hot`) fits Spark ML
stages that go into a saved ``PipelineModel``, so scoring always reuses the
training vocabulary.

Indexing orders values by descending row count, ties by value; this is the
order of Spark's ``StringIndexer(stringOrderType='frequencyDesc')``, so both
forms agree.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.functions.labels import flag_equals, int_flag
from tagflow.functions.text import java_trim
from tagflow.operators.profiles import number_within_groups
from tagflow.sources.sinks import shared_folder, stored

# Widest vocabulary indexed through a constant map (a short generated scan);
# wider ones stay a table and are joined.
MAX_INLINE_VOCABULARY = 1_024

# Insurance types in the order of their one-hot positions.
INSURANCE_TYPES = ("health", "motor", "travel", "accident", "household")


def value_counts(df: DataFrame, columns: Sequence[str], weight_col: str | None = None) -> DataFrame:
    """``(column_name, value, rows)`` of all columns in one partial aggregation; null is not counted.

    A row counts as ``weight_col`` rows (default: one).
    """
    weight = (F.lit(1) if weight_col is None else F.col(weight_col)).cast("bigint")
    cells = df.select(
        weight.alias("weight"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("cell"),
    ).select("weight", "cell.column_name", "cell.value")
    return cells.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.sum("weight").alias("rows"))


def string_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, rows, idx)``: values as stored, null not indexed.

    Counting is a partial aggregation (one row per value per partition is
    shuffled); only the per-column vocabulary reaches the ranking window.
    """
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    return value_counts(df, columns).withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def _with_k(indexed: DataFrame) -> DataFrame:
    return indexed.withColumn("k", F.count(F.lit(1)).over(Window.partitionBy("column_name")).cast("int"))


def one_hot_drop_last(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, width, pos)`` with width k-1; the last index has null pos (all zeros).

    Columns with a single value have width 0 and are left out.
    """
    t = _with_k(string_index(df, columns)).filter(F.col("k") > 1)
    return t.select(
        "column_name",
        "value",
        (F.col("k") - 1).cast("int").alias("width"),
        F.when(F.col("idx") < F.col("k") - 1, F.col("idx")).cast("int").alias("pos"),
    )


def one_hot_full(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, width, pos)`` with width k and pos = idx."""
    t = _with_k(string_index(df, columns))
    return t.select("column_name", "value", F.col("k").alias("width"), F.col("idx").alias("pos"))


def insurance_one_hot(col) -> list[Column]:
    """Five 0/1 positions for the trimmed insurance type (unknown or null: all zeros)."""
    t = java_trim(F.col(col) if isinstance(col, str) else col)
    return [F.when(t == v, F.lit(1.0)).otherwise(F.lit(0.0)) for v in INSURANCE_TYPES]


def assemble_flags(trans_class: str = "trans_class", user_sex: str = "user_sex", insurance_type: str = "insurance_type") -> Column:
    """Transfer flag, sex flag and the five insurance-type positions as one array<double>."""
    return F.array(
        flag_equals(trans_class, "F", 0, 1).cast("double"),
        int_flag(user_sex, 1).cast("double"),
        *insurance_one_hot(insurance_type),
    )


def fit_one_hot(df: DataFrame, columns: Sequence[str], drop_last: bool, suffix: str = "_vec", weight_col: str | None = None) -> tuple[list[Transformer], list[str]]:
    """Fit frequency indexing plus one-hot encoding for ``columns`` over ``df``, a row counting as ``weight_col`` rows (default: one).

    Returns fitted stages and the output vector columns, in column order.

    * ``drop_last``: width k-1.  The least frequent value, null and any value
      unseen in ``df`` all encode as zeros.  Columns with one value (width
      0) are left out.
    * otherwise: width k.  Null and unseen values encode as zeros.

    One aggregation over ``df`` counts every column's values (partial-aggregated per
    partition).  A vocabulary of up to ``MAX_INLINE_VOCABULARY`` values becomes a constant in a
    :class:`CategoryIndexer`.  Once a column has more, the vocabularies stay a table, which a
    :class:`VocabularyIndexer` joins; the driver only sees how long they are.  In both, the dropped / unseen
    category is the extra last index, which the encoder drops; the encoder reads its sizes from the
    index metadata and needs no further pass.
    """
    if not columns:
        return [], []
    counts = stored(value_counts(df, columns, weight_col), "vocabularies")
    sizes = {r["column_name"]: r["n"] for r in counts.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    widths = {c: sizes.get(c, 0) - int(drop_last) for c in columns}
    kept = [c for c in columns if widths[c] > 0]
    if not kept:
        return [], []
    outputs = [f"{c}__idx" for c in kept]
    if max(widths.values()) <= MAX_INLINE_VOCABULARY:
        ranked = sorted(counts.collect(), key=lambda r: (-r["rows"], r["value"]))
        labels = [[r["value"] for r in ranked if r["column_name"] == c][: widths[c]] for c in kept]
        indexer = CategoryIndexer(inputCols=kept, outputCols=outputs, labels=labels)
    else:
        numbered = number_within_groups(counts, "column_name", [F.desc("rows"), F.asc("value")])
        table = shared_folder(df.sparkSession, "vocabularies")
        numbered.select("column_name", "value", (F.col("member_no") - 1).alias("idx")).write.parquet(table)
        indexer = VocabularyIndexer(inputCols=kept, outputCols=outputs, table=table, widths=[widths[c] for c in kept])
    schema_only = indexer.transform(df.sparkSession.createDataFrame([], df.schema))
    encoder = OneHotEncoder(inputCols=outputs, outputCols=[f"{c}{suffix}" for c in kept], dropLast=True).fit(schema_only)
    return [indexer, encoder], [f"{c}{suffix}" for c in kept]


class _VocabularyWriter(DefaultParamsWriter):
    """Saves the vocabulary table beside the parameters."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        SparkSession.active().read.parquet(self.instance.getTable()).write.parquet(f"{path}/vocabulary")


class _VocabularyReader(DefaultParamsReader):
    def load(self, path: str) -> VocabularyIndexer:
        return super().load(path)._set(table=f"{path}/vocabulary")


class VocabularyIndexer(Transformer, HasInputCols, HasOutputCols, MLReadable, MLWritable):
    """Index categories by a table of vocabularies: ``column_name, value, idx``.

    Each column is joined with its part of the table, so a vocabulary may have millions of values.
    Null, unseen values and indexes from the column's width on give the width.
    """

    table = Param(Params._dummy(), "table", "path of the vocabulary table", typeConverter=TypeConverters.toString)
    widths = Param(Params._dummy(), "widths", "number of indexed values of each column", typeConverter=TypeConverters.toListInt)

    def __init__(self, inputCols: list[str] | None = None, outputCols: list[str] | None = None, table: str | None = None, widths: list[int] | None = None):
        super().__init__()
        given = {"inputCols": inputCols, "outputCols": outputCols, "table": table, "widths": widths}
        self._set(**{k: v for k, v in given.items() if v is not None})

    def getTable(self) -> str:
        return self.getOrDefault(self.table)

    def write(self) -> MLWriter:
        return _VocabularyWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _VocabularyReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vocabulary = dataset.sparkSession.read.parquet(self.getTable())
        out = dataset
        for c, name, width in zip(self.getInputCols(), self.getOutputCols(), self.getOrDefault(self.widths)):
            part = vocabulary.filter((F.col("column_name") == c) & (F.col("idx") < width)).select(F.col("value").alias("_value"), F.col("idx").alias("_idx"))
            meta = {"ml_attr": {"type": "nominal", "name": name, "num_vals": width + 1}}
            index = F.coalesce("_idx", F.lit(width)).cast("double").alias(name, metadata=meta)
            out = out.join(part, out[c].cast("string") == part["_value"], "left").select(*[out[x] for x in out.columns], index)
        return out


class CategoryIndexer(Transformer, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Index categories by fixed vocabularies: label i gives i, anything else len(labels).

    One stage for every column, saved as parameters only.  Each column's
    vocabulary becomes a constant map looked up in generated code; the
    output carries nominal metadata (the labels plus an "unknown" value), so
    a following ``OneHotEncoder`` with ``dropLast=True`` knows its width
    without reading data and encodes unknown values as zeros.
    """

    labels = Param(Params._dummy(), "labels", "JSON list of label lists, one per input column", typeConverter=TypeConverters.toString)

    def __init__(self, inputCols: list[str] | None = None, outputCols: list[str] | None = None, labels: list[list[str]] | None = None):
        super().__init__()
        self._setDefault(labels="[]")
        if inputCols is not None:
            self._set(inputCols=list(inputCols))
        if outputCols is not None:
            self._set(outputCols=list(outputCols))
        if labels is not None:
            self._set(labels=json.dumps([list(map(str, labs)) for labs in labels]))

    def getLabels(self) -> list[list[str]]:
        return json.loads(self.getOrDefault(self.labels))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = []
        for c, out, labs in zip(self.getInputCols(), self.getOutputCols(), self.getLabels()):
            lookup = F.from_json(F.lit(json.dumps({v: i for i, v in enumerate(labs)})), "map<string,int>")
            index = F.coalesce(F.try_element_at(lookup, F.col(c).cast("string")), F.lit(len(labs))).cast("double")
            meta = {"ml_attr": {"type": "nominal", "name": out, "vals": [*labs, "__unknown"]}}
            cols.append(index.alias(out, metadata=meta))
        return dataset.select("*", *cols)
