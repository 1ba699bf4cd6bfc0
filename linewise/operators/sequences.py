"""Order-dependent operators over a key's whole history that stay balanced on hot keys.

A plain window partitioned by the game key sends every row of a key to one task, and one
key may hold a large share of all rows. These operators cut each key's history into
segments that are monotone in the sort order (a day of ``updated_at``, or a range of ids),
run the window per ``(key, segment)``, and stitch segment borders with a per-segment
summary, which holds one row per key and segment. The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def day_segment(ts: str = "updated_at", seconds: int = DAY_SECONDS) -> Column:
    """A segment number that grows with ``ts`` (NULL times form their own first segment)."""
    return F.coalesce(F.floor(F.unix_seconds(F.col(ts)) / seconds), F.lit(-(2**62))).cast("long")


def previous_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    segment: Column | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the values of the row just before, in
    ascending ``order`` within ``keys`` (NULL for the first row of a key).

    ``segment`` must be non-decreasing in ``order``; the default is the day of ``updated_at``.
    """
    seg = "_seg"
    base = df.withColumn(seg, segment if segment is not None else day_segment())
    carried = list(dict.fromkeys(list(carry) + list(order)))

    within = Window.partitionBy(*keys, seg).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    with_lag = base.select(
        "*",
        *[F.lag(c).over(within).alias(prefix + c) for c in carried],
        F.row_number().over(within).alias("_pos"),
        F.lead(F.lit(True)).over(within).isNull().alias("_ends"),
    )

    # The last row of every (key, segment) is what the next segment of the key begins after. The
    # rows already lie by key and segment, so only these last rows move again.
    last = with_lag.filter("_ends").select(*keys, seg, F.struct(*carried).alias("_last"))
    # The keys are one struct here, so that the join's filter on them stays above and both uses of
    # ``with_lag`` share one shuffle.
    before = F.lag("_last").over(Window.partitionBy(F.struct(*keys)).orderBy(seg))
    borders = last.select(*keys, seg, before.alias("_before")).filter(F.col("_before").isNotNull())
    joined = with_lag.join(borders, [*keys, seg], "left")
    previous = [
        F.when(F.col("_pos") == 1, F.col("_before")[c]).otherwise(F.col(prefix + c)).alias(prefix + c) for c in carried
    ]
    return joined.select(*df.columns, *previous)


def prior_maximum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    segment: Column,
    out: str = "prior_max",
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same key with a smaller ``order``.

    ``segment`` must be non-decreasing in ``order`` (for ids, ``id div size``).
    """
    seg = "_seg"
    base = df.withColumn(seg, segment)
    within = (
        Window.partitionBy(*keys, seg)
        .orderBy(F.col(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run = base.withColumn("_within", F.max(value).over(within))
    seg_max = base.groupBy(*keys, seg).agg(F.max(value).alias("_seg_max"))
    before = Window.partitionBy(*keys).orderBy(seg).rowsBetween(Window.unboundedPreceding, -1)
    seg_prior = seg_max.withColumn("_earlier", F.max("_seg_max").over(before)).select(
        *keys, seg, "_earlier"
    )
    joined = with_run.join(seg_prior, [*keys, seg], "left")
    return joined.withColumn(out, F.greatest("_within", "_earlier")).drop(seg, "_within", "_earlier")
