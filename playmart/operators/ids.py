"""Dense sequential ids (1, 2, 3, ...) in a total order, without one-task windows.

A global ``row_number()`` moves every row into one partition. Here the rows
are range-partitioned on the order (Spark samples the boundaries, so the
partitions are balanced), sorted inside each partition, and tagged with their
position there. A count per partition (one row per partition) gives each
partition's starting offset; that small table is broadcast back. The tagged
rows are first written as Parquet under the reliable checkpoint folder, so
both passes read the same numbering and a lost executor cannot renumber
anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import checkpoint_dir

_OFFSET_BITS = 33  # monotonically_increasing_id keeps the partition above bit 33


def number_rows(df: DataFrame, order: list[str], id_col: str, start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Append ``id_col`` numbering rows from ``start`` in ``order`` ascending.

    Columns outside ``order`` break ties, so rows that tie on the whole row
    are identical and any numbering of them gives the same table; a per-row
    tag then spreads such copies over partitions instead of one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A last key that differs between identical copies, so that even a huge
    # group of copies is split over several range partitions.
    keys = list(order) + [c for c in df.columns if c not in order] + ["_copy"]
    ranged = (df.withColumn("_copy", F.monotonically_increasing_id())
                .repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_pos", F.monotonically_increasing_id())
                .drop("_copy"))
    # Cut the lineage with a columnar copy in the reliable checkpoint folder:
    # both passes below read the same numbering, and a lost executor only
    # rereads files instead of recomputing (and possibly renumbering) rows.
    location = f"{checkpoint_dir(spark).rstrip('/')}/numbered-{uuid.uuid4().hex}"
    ranged.write.mode("errorifexists").parquet(location)
    tagged = spark.read.parquet(location)
    tagged = (tagged
              .withColumn("_part", F.shiftright("_pos", _OFFSET_BITS))
              .withColumn("_off", F.col("_pos").bitwiseAND((1 << _OFFSET_BITS) - 1)))
    # One row per partition: bounded by the partition count, safe to broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
                     .withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
                     .select("_part", "_base"))
    numbered = (tagged.join(F.broadcast(offsets), "_part")
                      .withColumn(id_col, (F.col("_base") + F.col("_off") + F.lit(start))
                                  .cast("bigint")))
    return numbered.select(id_col, *df.columns)
