"""Custom operators against brute-force answers, with a hot key and many copies."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from playmart.operators.ids import number_rows
from playmart.operators.sequences import previous_in_order


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = [(1, 100, "free")] * 3000          # one key, one order value: a big group of copies
    for _ in range(3000):                      # the same key again, spread over time
        rows.append((1, rnd.randint(0, 500), rnd.choice(["free", "paid"])))
    for k in range(2, 60):
        for _ in range(rnd.randint(1, 40)):
            rows.append((k, rnd.randint(0, 500), rnd.choice(["free", "paid", None])))
    rnd.shuffle(rows)
    return rows


def test_number_rows_dense_and_balanced(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "k int, t int, level string").repartition(5)
    numbered = number_rows(df, ["t", "k"], "id", start=1, partitions=8)
    got = numbered.collect()
    assert sorted(r.id for r in got) == list(range(1, len(rows) + 1))
    # ids follow the order
    by_id = sorted(got, key=lambda r: r.id)
    keys = [(r.t, r.k) for r in by_id]
    assert keys == sorted(keys)
    # the 3000 copies are not all in one range partition
    sizes = (df.withColumn("_copy", F.monotonically_increasing_id())
               .repartitionByRange(8, "t", "k", "level", "_copy")
               .groupBy(F.spark_partition_id()).count().collect())
    assert max(r["count"] for r in sizes) < 3000


def test_previous_in_order_matches_brute_force(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "k int, t int, level string")
    for descending in (False, True):
        out = previous_in_order(df, "k", ["t", "level"], ["level", "t"], descending=descending,
                                partitions=8).collect()
        # brute force: per key, sort, and pair each row with its neighbour
        by_key = {}
        for k, t, level in rows:
            by_key.setdefault(k, []).append((t, level))
        want = []
        for k, seq in by_key.items():
            seq.sort(key=lambda x: (x[0], x[1] is not None, x[1] or ""), reverse=descending)
            for i, (t, level) in enumerate(seq):
                prev = None if i == 0 else (seq[i - 1][1], seq[i - 1][0])
                want.append((k, t, level, prev))
        got = [(r.k, r.t, r.level, None if r.prev is None else (r.prev.level, r.prev.t))
               for r in out]
        def key(x):
            return (x[0], x[1], str(x[2]), str(x[3]))
        assert sorted(got, key=key) == sorted(want, key=key)
