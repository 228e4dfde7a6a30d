"""Reproducible splits and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hash buckets used to place a key on the training or test side (also the
# largest number of rows of the split histogram read by the driver).
SPLIT_BUCKETS = 10_000
DEFAULT_SEED = 42


def split_bucket(keys: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Hash bucket 0..SPLIT_BUCKETS-1 of the key columns."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys]), F.lit(SPLIT_BUCKETS))


def calibrated_cut(df: DataFrame, keys: Sequence[str], test_share: float, seed: int = DEFAULT_SEED) -> int:
    """The bucket cut that puts the share of *rows* closest to ``test_share`` on the test side.

    Rows per hash bucket are counted in one partial aggregation (at most
    ``SPLIT_BUCKETS`` rows reach the driver); buckets from the top down go
    to the test side until the row share is nearest the target.  The cut
    depends only on the data, never on its partitioning, so reruns give the
    same sides.
    """
    hist = df.groupBy(split_bucket(keys, seed).alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
    total = sum(r.n for r in hist)
    target = float(test_share) * total
    best_gap, best_cut, taken = abs(target), SPLIT_BUCKETS, 0
    for r in sorted(hist, key=lambda r: -r.b):
        taken += r.n
        if abs(taken - target) < best_gap:
            best_gap, best_cut = abs(taken - target), r.b
    return best_cut


def split_side(keys: Sequence[str], test_share: float, seed: int = DEFAULT_SEED, cut: int | None = None) -> Column:
    """'train' or 'test' from a hash of the key columns.

    The side is a pure function of the key (and of ``cut``), so every row of
    a key lands on the same side and repartitioning never moves a row.
    Without ``cut`` the fixed threshold ``(1 - test_share) * SPLIT_BUCKETS``
    is used, which reaches the share as the data grows; pass
    :func:`calibrated_cut` to hit the share on small data too.
    """
    if cut is None:
        cut = int(round((1.0 - float(test_share)) * SPLIT_BUCKETS))
    return F.when(split_bucket(keys, seed) < F.lit(int(cut)), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, keys: Sequence[str], test_share: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a ``side`` column ('train'/'test') with the share calibrated on ``df``."""
    return df.withColumn("side", split_side(keys, test_share, seed, calibrated_cut(df, keys, test_share, seed)))


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-n sort, not a full sort)."""
    return df.orderBy(*order_by).limit(n)
