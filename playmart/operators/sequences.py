"""Per-key ordered scans that never put one whole key into one task.

``previous_in_order`` gives every row the values of the row before it for
the same key. A plain ``lag`` over ``Window.partitionBy(key)`` would send all
rows of a key to one task, and a single listener can hold a tenth of the log.
Instead:

1. rows are range-partitioned on (key, order), so each partition (segment)
   holds a balanced, ordered slice, and a hot key spans many segments;
2. ``lag`` runs inside each (segment, key) group, which is bounded by the
   segment size;
3. the last row of each (segment, key) is carried to the next segment of the
   same key by a window over segment summaries, which has at most one row per
   segment for any key;
4. the first row of each (segment, key) takes the carried value.

The segmented rows are written once as Parquet under the checkpoint folder,
so the input is sampled, scanned and shuffled once and both uses agree on
the segments even if an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import checkpoint_dir


def _ordered(cols, descending: bool) -> list[Column]:
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.desc_nulls_last() if descending else c.asc_nulls_first())
    return out


def previous_in_order(df: DataFrame, key: str, order: list[str], payload: list[str],
                      descending: bool = False, partitions: int | None = None,
                      prev_col: str = "prev") -> DataFrame:
    """Add ``prev_col``: a struct of ``payload`` from the previous row of the same key.

    NULL for the first row of each key. With ``descending`` the scan runs
    backwards, so ``prev_col`` holds the next row instead.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows equal in (key, order) are interchangeable here; a per-row tag as
    # the last sort key lets range partitioning split even a huge group of
    # such copies over several segments.
    tagged = df.withColumn("_copy", F.monotonically_increasing_id())
    sort = _ordered([key, *order, "_copy"], descending)
    ranged = (tagged.repartitionByRange(n, *sort)
                    .withColumn("_seg", F.spark_partition_id()))
    # Store the segmented rows once (reliable checkpoint folder): both uses
    # below read the same segments, and the input is sampled, scanned and
    # range-shuffled only once.
    location = f"{checkpoint_dir(spark).rstrip('/')}/segments-{uuid.uuid4().hex}"
    ranged.write.mode("errorifexists").parquet(location)
    seg = spark.read.parquet(location)
    within = Window.partitionBy("_seg", key).orderBy(*_ordered([*order, "_copy"], descending))
    payload_struct = F.struct(*[F.col(c) for c in payload])
    seg = (seg.withColumn("_lag", F.lag(payload_struct).over(within))
              .withColumn("_first", F.row_number().over(within) == 1))

    # Last row of every (segment, key): one row per pair, at most one per
    # segment for any key, so the window below is small for every key.
    order_struct = F.struct(*[F.col(c) for c in order], payload_struct.alias("_p"))
    pick_last = F.min(order_struct) if descending else F.max(order_struct)
    summaries = seg.groupBy("_seg", key).agg(pick_last.alias("_last"))
    across = Window.partitionBy(key).orderBy("_seg")
    carry = (summaries.withColumn("_carry", F.lag(F.col("_last._p")).over(across))
                      .select("_seg", key, "_carry"))

    joined = seg.join(carry, ["_seg", key], "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag"))
    return joined.withColumn(prev_col, prev).drop("_seg", "_lag", "_first", "_carry", "_copy")
