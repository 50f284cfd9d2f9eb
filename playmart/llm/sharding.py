"""Dealing documents into a fixed number of shards of nearly equal bytes.

Equal texts always share a shard. Texts are hashed into a fixed number of
ordered groups; the smallest shard capacity for which a contiguous partition
of the groups exists is found by binary search, each guess being checked by
filling shards greedily, and the groups are cut there.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.running import with_running_total

GROUPS = 1 << 16


def smallest_capacity(ends: list[int], shards: int) -> int:
    """Smallest capacity at which greedy filling needs at most ``shards`` shards.

    ``ends`` holds the running totals of the ordered group sizes.
    """
    def fits(capacity: int) -> bool:
        start = 0
        for _ in range(shards):
            reached = bisect_right(ends, start + capacity)
            if reached == len(ends):
                return True
            start = ends[reached - 1] if reached else 0
        return False

    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_groups(sizes: list[int], shards: int) -> list[int]:
    """Number of groups before each of the ``shards - 1`` cuts.

    No shard exceeds the smallest feasible capacity; within that bound each
    cut lies as near as possible to an equal share, so the slack is spread
    over all shards and not left to the last one.
    """
    if not sizes:
        return [0] * (shards - 1)
    ends = list(accumulate(sizes))
    total, capacity = ends[-1], smallest_capacity(ends, shards)
    earliest, at = [], total
    for _ in range(shards - 1):
        at = 0 if at <= capacity else ends[bisect_left(ends, at - capacity)]
        earliest.append(at)
    cuts, start = [], 0
    for shard, least in enumerate(reversed(earliest), start=1):
        last = bisect_right(ends, start + capacity)
        first = bisect_left(ends, max(least, start)) + 1 if max(least, start) else 0
        share = total * shard / shards
        near = bisect_left(ends, share) + 1
        if near > 1 and share - ends[near - 2] <= ends[min(near, len(ends)) - 1] - share:
            near -= 1
        cut = min(max(near, first), last)
        cuts.append(cut)
        start = ends[cut - 1] if cut else 0
    return cuts


def shard_documents(documents: DataFrame, shards: int, id_col: str = "doc_id",
                    text_col: str = "text", overhead: int = 8) -> DataFrame:
    """The documents with their ``size``, ``text_crc32``, ``shard`` and ``slot``.

    All input columns are kept, but for those of these four names.

    ``size`` is the UTF-8 length of the text plus ``overhead`` bytes for the
    record itself; null texts count as empty. ``slot`` numbers each shard's
    documents from 0 without gaps. Null and repeated ids are kept, every row
    getting its own slot. An empty table gives an empty result.

    Only the sizes of the ``GROUPS`` hash groups reach the Spark driver.
    """
    given = {name: f"given_{at}" for at, name in enumerate(documents.columns)}
    text = F.coalesce(F.col(given[text_col]), F.lit(""))
    sized = documents.toDF(*given.values()).select(
        "*",
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("_group"))
    groups = sorted(sized.groupBy("_group").agg(F.sum("size"), F.count("*")).collect())
    cuts = cut_groups([size for _, size, _ in groups], shards)
    shard = F.lit(0)
    for cut in cuts:
        if cut < len(groups):
            shard = shard + (F.col("_group") >= groups[cut][0]).cast("int")
    placed = with_running_total(sized.withColumn("shard", shard).drop("_group"), "shard",
                                [given[id_col], "text_crc32", "size"], F.lit(1),
                                "slot", sum(rows for _, _, rows in groups))
    added = ["size", "text_crc32", "shard", "slot"]
    return placed.select(*(F.col(own).alias(name) for name, own in given.items() if name not in added), *added)
