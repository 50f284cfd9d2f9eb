"""Running totals inside groups of any size, without one task per group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(rows: DataFrame, group: str, order: list[str], value: Column,
                       name: str, row_count: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows of a group are ordered by the hash of ``order`` first, which deals
    even a group holding most of the table into about sqrt(row_count) cells.
    Each cell is summed by itself; the cells' totals, few per group, give the
    offsets. Rows equal in all ``order`` columns come in either order.
    ``group`` must not be null. Helper columns start with an underscore.
    """
    cells = max(1, math.isqrt(row_count))
    dealt = rows.withColumns({
        "_value": value.cast("long"),
        "_cell": F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int")})
    inside = (Window.partitionBy(group, "_cell").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    before = (Window.partitionBy(group).orderBy("_cell")
              .rowsBetween(Window.unboundedPreceding, -1))
    totals = (dealt.groupBy(group, "_cell").agg(F.sum("_value").alias("_total"))
              .select(group, "_cell",
                      F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start")))
    return (dealt.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(totals, [group, "_cell"])
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_value", "_cell", "_start", "_inside"))
