"""Order-dependent operators that stay distributed.

A window with no partition key runs in one task.  Global ranks and running
sums here instead sort once with range partitioning (balanced even when one
value repeats, because the sort key ends in a unique id), number rows inside
each sorted partition, and add the row counts (or sums) of all earlier
partitions.  The per-partition totals are bounded by the partition count, so
they are safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import cut_lineage

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _sorted_and_tagged(df: DataFrame, order: list[Column]) -> DataFrame:
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    # The range bounds of a sort are sampled per job; materialise once so the
    # partition totals and the rows they are added to come from the same sort.
    tagged = cut_lineage(tagged)
    return tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))


def _partition_offsets(tagged: DataFrame, sums: dict[str, Column]) -> DataFrame:
    totals = tagged.groupBy("_part").agg(*[expr.alias(name) for name, expr in sums.items()])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(totals.select(
        "_part", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_off_{name}") for name in sums]))


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` over the whole table.

    ``order`` must be a total order (end it with a unique column) for the
    numbering to be repeatable.
    """
    tagged = _sorted_and_tagged(df, order)
    offsets = _partition_offsets(tagged, {"rows": F.count(F.lit(1))})
    local = F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    return (tagged.join(offsets, "_part")
            .withColumn(name, F.col("_off_rows") + local + F.lit(1))
            .drop("_mid", "_part", "_off_rows"))


def global_running_sums(df: DataFrame, order: list[Column], values: dict[str, str | Column]) -> DataFrame:
    """Add a running (inclusive) sum over ``order`` for each output name in ``values``."""
    exprs = {name: (F.col(v) if isinstance(v, str) else v) for name, v in values.items()}
    staged = df
    for name, expr in exprs.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    tagged = _sorted_and_tagged(staged, order)
    offsets = _partition_offsets(tagged, {name: F.sum(f"_v_{name}") for name in exprs})
    within = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(offsets, "_part")
    for name in exprs:
        out = out.withColumn(name, F.col(f"_off_{name}") + F.sum(f"_v_{name}").over(within))
    return out.drop("_mid", "_part", *[f"_off_{n}" for n in exprs], *[f"_v_{n}" for n in exprs])


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order`` and number them.

    Spark applies the limit per task before the shuffle (WindowGroupLimit), so
    a hot group sends at most n rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)


def forward_fill_bounded(df: DataFrame, columns: list[str], order: str,
                         partition: list[str] | None = None) -> DataFrame:
    """Fill NULLs with the last earlier non-NULL value in ``order``.

    Without ``partition`` all rows go through one window task, so use it only
    on tables of bounded size (dimension files such as an outline).
    """
    w = Window.orderBy(order) if not partition else Window.partitionBy(*partition).orderBy(order)
    w = w.rowsBetween(Window.unboundedPreceding, 0)
    for c in columns:
        df = df.withColumn(c, F.last(F.col(c), ignorenulls=True).over(w))
    return df


def forward_fill(df: DataFrame, columns: list[str], order: list[Column]) -> DataFrame:
    """Fill NULLs with the last earlier non-NULL value over a global order.

    No single task sees the whole table: rows are range-sorted once, each
    sorted partition reports its last non-NULL value per column (a table
    bounded by the partition count), the value carried into each partition is
    taken from the partitions before it, and the fill inside a partition is a
    window over that partition only.
    """
    tagged = _sorted_and_tagged(df, order)
    lasts = tagged.groupBy("_part").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_mid"))).alias(f"_last_{c}") for c in columns])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.broadcast(lasts.select("_part", *[
        F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in columns]))
    within = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(carried, "_part")
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.last(F.col(c), ignorenulls=True).over(within), F.col(f"_carry_{c}")))
    return out.drop("_mid", "_part", *[f"_carry_{c}" for c in columns])
