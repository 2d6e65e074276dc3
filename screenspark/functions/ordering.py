"""Running totals and ranks over an ordered key, without one task per group.

A plain ``Window.partitionBy(run_id).orderBy(score)`` sends every row of a
run to one task; one run may hold a third of all rows. Here all rows are dealt
by range over (group, order, ties), so a large group spreads over many tasks,
rows that tie on the leading column included. Each row's range is stored
with it before anything reads it: the running sums inside the ranges and the
totals of earlier ranges can't disagree, even when a task runs again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenspark.session import cut_lineage


def dealt_by_range(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """df cut into ranges of this order and stored, each row with the number of its range, _piece."""
    return cut_lineage(df.repartitionByRange(*order).withColumn("_piece", F.spark_partition_id()))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = True,
    tie_cols: Sequence[str] = (),
    prefix: str = "cum_",
) -> DataFrame:
    """Add inclusive running sums ``cum_<c>`` for each c in sum_cols.

    Rows are ordered by order_col (descending by default), then by tie_cols
    ascending. Without tie_cols, rows equal in order_col must already be
    aggregated into one row per (group, order value); with tie_cols, the
    ordering must be total within a group.
    """
    group_cols = list(group_cols)
    order = [F.col(order_col).desc() if descending else F.col(order_col).asc(),
             *[F.col(c).asc() for c in tie_cols]]
    dealt = dealt_by_range(df, [*[F.col(c).asc() for c in group_cols], *order])

    keys = [*group_cols, "_piece"]
    inner = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = dealt.groupBy(*keys).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    # one row per group and range
    before = Window.partitionBy(*group_cols).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(c).alias(f"_k_{c}") for c in keys], *[
        F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols])
    same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in keys]
    local = dealt.withColumns({f"_loc_{c}": F.sum(c).over(inner) for c in sum_cols})
    return local.join(offsets, same, "inner").select(
        *df.columns, *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"{prefix}{c}") for c in sum_cols])


def ranked(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    tie_col: str,
    descending: bool = True,
    rank_col: str = "rank",
    extra_sums: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row rank per group (order_col, then tie_col ascending),
    plus running sums ``cum_<c>`` of extra_sums along the same order."""
    one = "_one"
    out = running_totals(
        df.withColumn(one, F.lit(1)), group_cols, order_col, [one, *extra_sums],
        descending=descending, tie_cols=[tie_col])
    return out.withColumnRenamed(f"cum_{one}", rank_col).drop(one)

