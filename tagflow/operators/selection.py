"""Column selection, inline tables and attaching predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def select_columns(df: DataFrame, selector) -> DataFrame:
    """Select columns by name, position, half-open slice or name substring.

    * a list of names or 0-based positions: those columns in that order;
    * a ``slice``: positions ``[start, stop)``; a negative stop counts from the
      right, so ``slice(41, -1)`` drops the last column;
    * a string: every column whose name contains it, in table order.
    """
    cols = df.columns
    if isinstance(selector, slice):
        return df.select(*cols[selector])
    if isinstance(selector, str):
        return df.select(*[c for c in cols if selector in c])
    return df.select(*[cols[s] if isinstance(s, int) else s for s in selector])


def table_from_rows(spark: SparkSession, rows: Sequence[Sequence], columns: Sequence[str]) -> DataFrame:
    """A small inline table of nullable strings (configuration, examples)."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows], schema)


def attach_predictions(df: DataFrame, predictions: DataFrame, keys: Sequence[str], label_col: str = "prediction", output_col: str = "predict_label") -> DataFrame:
    """Left-join predictions on the key columns: keys first, the other columns, then ``output_col``.

    Rows without a prediction are kept with null; a key with several
    prediction rows repeats the row once per prediction.  Spark picks the
    join: a broadcast of a small prediction table, otherwise a sort-merge
    join whose skewed partitions adaptive execution splits.
    """
    preds = predictions.select(*keys, F.col(label_col).alias(output_col))
    others = [c for c in df.columns if c not in keys]
    return df.join(preds, list(keys), "left").select(*keys, *others, output_col)
