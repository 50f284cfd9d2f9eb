"""Merging new rows into a keyed dimension: the three conflict policies.

* insert-ignore: an existing key keeps its row; a new key takes its first row;
* upsert-columns: listed columns take the latest value (even NULL), the rest
  keep the existing or first value;
* last-wins: the latest new row replaces the whole row.

New rows are reduced to one (first, last) pair per key with ``min``/``max``
over an order struct before they meet the target, so the merge is one
shuffle join of two key-unique sides and a hot key costs one row. Every
policy is idempotent: merging the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_last(new_rows: DataFrame, key: str, order: list[str],
               values: list[str]) -> DataFrame:
    """Per key: ``first`` and ``last`` structs of ``values`` in ``order``."""
    s = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    return new_rows.groupBy(key).agg(F.min(s).alias("first"), F.max(s).alias("last"))


def insert_ignore(target: DataFrame, new_rows: DataFrame, key: str, order: list[str],
                  values: list[str]) -> DataFrame:
    fl = first_last(new_rows, key, order, values)
    added = (fl.join(target.select(key), key, "left_anti")
               .select(key, *[F.col(f"first.{c}").alias(c) for c in values]))
    return target.select(key, *values).unionByName(added)


def upsert_columns(target: DataFrame, new_rows: DataFrame, key: str, order: list[str],
                   values: list[str], update: list[str]) -> DataFrame:
    fl = first_last(new_rows, key, order, values).withColumn("_new", F.lit(True))
    t = target.select(key, *values).withColumn("_old", F.lit(True))
    j = t.alias("t").join(fl.alias("n"), key, "full")
    out = []
    for c in values:
        if c in update:
            # presence flags, not coalesce, so an update can set NULL
            v = F.when(F.col("_new"), F.col(f"n.last.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            v = F.when(F.col("_old"), F.col(f"t.{c}")).otherwise(F.col(f"n.first.{c}"))
        out.append(v.alias(c))
    return j.select(key, *out)


def upsert_last_wins(target: DataFrame, new_rows: DataFrame, key: str, order: list[str],
                     values: list[str]) -> DataFrame:
    fl = first_last(new_rows, key, order, values).withColumn("_new", F.lit(True))
    t = target.select(key, *values)
    j = t.alias("t").join(fl.alias("n"), key, "full")
    return j.select(key, *[F.when(F.col("_new"), F.col(f"n.last.{c}"))
                           .otherwise(F.col(f"t.{c}")).alias(c) for c in values])
