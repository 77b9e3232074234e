"""Running totals and row positions without an unpartitioned window.

A window with no partition key, or with one hot key, runs as a single task.
These helpers split each key's rows into ranges of the ordering column (cut
points from ``percentile_approx``), run the window inside each range, and add
the totals of earlier ranges from a small table that holds one row per range.
Ties of the ordering column never straddle two ranges, so results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.session import cut_lineage, shuffle_partitions


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    return max(2, shuffle_partitions(df.sparkSession))


def with_range_buckets(df: DataFrame, order: str, keys: list[str] | tuple = (),
                       buckets: int | None = None, out: str = "_bucket") -> DataFrame:
    """Add ``out``: the index of the ``order`` range holding the row, per key group.

    Cut points are approximate quantiles per key group, so a key holding a
    third of all rows is still spread over many ranges.  They are stored before
    use: every reader of the result sees the same ranges, also after a retry.
    """
    b = _bucket_count(df, buckets)
    if b == 1:
        return df.withColumn(out, F.lit(0))
    probs = [i / b for i in range(1, b)]
    cuts = cut_lineage(df.groupBy(*keys).agg(
        F.percentile_approx(F.col(order).cast("double"), probs, 10000).alias("_cuts")), "range-cuts")
    joined = df.join(F.broadcast(cuts), list(keys), "inner") if keys else df.crossJoin(F.broadcast(cuts))
    # number of cut points strictly below the value: equal values share a range; found by halving
    value, halves = F.col(order).cast("double"), F.array(*[F.lit(1 << i) for i in reversed(range((b - 1).bit_length()))])
    below = F.aggregate(halves, F.lit(0), lambda n, step: F.when(F.get("_cuts", n + step - 1) < value, n + step).otherwise(n))
    return joined.withColumn(out, F.when(F.col("_cuts").isNotNull(), below)).drop("_cuts")


def running_sums(df: DataFrame, order: list[str], sums: dict[str, Column],
                 keys: list[str] | tuple = (), inclusive: bool = True,
                 bucket: str | None = None) -> DataFrame:
    """Add, for each name in ``sums``, the sum of that expression over rows of the
    same ``keys`` ordered before the row (and the row itself if ``inclusive``).

    ``order`` is a total order; its first column decides the ranges.  Pass
    ``bucket`` to reuse ranges computed by :func:`with_range_buckets`.
    """
    keys = list(keys)
    staged = df.withColumns({f"_v_{n}": e for n, e in sums.items()})
    drop_bucket = bucket is None
    if bucket is None:
        bucket = "_bucket"
        staged = with_range_buckets(staged, order[0], keys, out=bucket)
    totals = staged.groupBy(*keys, bucket).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    wk = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, bucket, *[
        F.coalesce(F.sum(f"_t_{n}").over(wk), F.lit(0)).alias(f"_o_{n}") for n in sums])
    frame_end = Window.currentRow if inclusive else -1
    wl = (Window.partitionBy(*keys, bucket).orderBy(*order)
          .rowsBetween(Window.unboundedPreceding, frame_end))
    local = staged.withColumns({
        f"_l_{n}": F.coalesce(F.sum(f"_v_{n}").over(wl), F.lit(0)) for n in sums})
    out = local.join(offsets, keys + [bucket], "inner").withColumns({
        n: F.col(f"_l_{n}") + F.col(f"_o_{n}") for n in sums})
    drop = [f"_v_{n}" for n in sums] + [f"_l_{n}" for n in sums] + [f"_o_{n}" for n in sums]
    if drop_bucket:
        drop.append(bucket)
    return out.drop(*drop)


def row_positions(df: DataFrame, order: list[str], keys: list[str] | tuple = (),
                  out: str = "position") -> DataFrame:
    """0-based position of each row within ``keys`` in ``order`` (ties broken by
    the later order columns; rows equal in all of them get distinct positions)."""
    return running_sums(df, order, {out: F.lit(1).cast("long")}, keys, inclusive=False)


def positions_across(df: DataFrame, group: str, order: list[str], out: str = "position") -> DataFrame:
    """0-based position of each row by ``group``, an integer column with few values
    such as a topic's partition, and then by ``order``.

    Rows are ranked inside their group, in ranges of ``order``, and the sizes of
    earlier groups are added, so a group with all rows is spread like any other.
    A null group comes first.
    """
    grouped = df.withColumn("_group", F.coalesce(F.col(group).cast("long"), F.lit(-2 ** 63)))
    earlier = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)  # one row per group
    before = grouped.groupBy("_group").agg(F.count(F.lit(1)).alias("_size")).select(
        "_group", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    return (row_positions(grouped, order, ["_group"], out="_place").join(F.broadcast(before), "_group")
            .withColumn(out, F.col("_place") + F.col("_before")).drop("_group", "_place", "_before"))
