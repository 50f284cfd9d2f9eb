"""Interleaving text sources so that every prefix holds them in target shares.

The mix is cut into ``SLOTS`` slots of equal size, and the text of each source
into blocks of that size. Block k of a source with share w may not come before
slot k / w and must come before slot (k + 1) / w. Taking, slot by slot, the
released block with the earliest deadline keeps every source within one block
of its share at any point (a proportionate-fair schedule). Times are
whole-number arithmetic on exact shares, so no error adds up.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.running import with_running_total

SLOTS = 1 << 16
REST = "(rest)"
ONE = 1 << 62
ORDER = ("mix_source", "mix_repeat", "mix_slot", "mix_offset")


def fair_slots(shares: dict[str, float], blocks: dict[str, int]) -> dict[str, list[int]]:
    """Slot of each source's first ``blocks`` blocks, earliest deadline first."""
    all_shares = sum(shares.values())
    weights = {name: max(1, round(share / all_shares * ONE)) for name, share in shares.items()}
    total = sum(weights.values())

    def window(name: str, block: int) -> tuple[int, int, str, int]:
        return block * total // weights[name], -(-(block + 1) * total // weights[name]), name, block

    waiting = [window(name, 0) for name in weights if blocks[name]]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots: dict[str, list[int]] = {name: [] for name in weights}
    for slot in range(sum(blocks.values())):
        while waiting and (waiting[0][0] <= slot or not ready):
            _, deadline, name, block = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, name, block))
        _, name, block = heapq.heappop(ready)
        slots[name].append(slot)
        if block + 1 < blocks[name]:
            heapq.heappush(waiting, window(name, block + 1))
    return slots


def tempered_shares(documents: DataFrame, exponent: float, text_col: str = "text",
                    source_col: str = "source") -> dict[str, float]:
    """Shares in proportion to each source's text size to the power ``exponent``.

    Below 1, small sources gain and large ones lose. Sources due less than one
    slot of the whole mix are pooled under ``REST`` with those without a name, so
    at most ``SLOTS`` names are returned however many sources there are.
    """
    sizes = (documents.groupBy(source_col)
             .agg(F.pow(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 1), F.lit(exponent)).alias("_weight")))
    total = sizes.agg(F.sum("_weight")).first()[0] or 1.0
    shares = {name: weight / total for name, weight in
              sizes.where(F.col(source_col).isNotNull() & (F.col("_weight") * SLOTS >= total)).collect()}
    if (left := 1 - sum(shares.values())) > 1e-9:
        shares[REST] = left
    return shares


def mix_sources(documents: DataFrame, shares: dict[str, float], id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Documents in mixed order: the input columns and ``mix_source``,
    ``mix_repeat`` and ``mix_slot``, ``mix_offset``, which give the order.

    ``shares`` names sources and their target share of the text; ``REST``
    stands for all others, null sources included (without it they get what
    the named shares leave up to 1, or their natural share if nothing is
    left). Sources without rows give their share to the others.

    No document is dropped. The source that is largest for its share is used
    once; the others start again from their first document as often as their
    share asks for, ``mix_repeat`` counting from 0. A document belongs to the
    block in which it starts, so long documents may overhang their block.
    Null texts count as empty; null and repeated ids are kept as rows. Only
    input columns with the names of the four added ones are replaced.
    """
    spark = documents.sparkSession
    named = spark.createDataFrame([(name,) for name in shares if name != REST], "known string")
    # Input columns go by number until the end, so that none clashes with those added here.
    kept = {f"column {at}": name for at, name in enumerate(documents.columns) if name.lower() not in ORDER}
    rows = (documents.select(
        *(F.col(f"`{name}`").alias(number) for number, name in kept.items()), F.col(source_col).alias("source"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1).alias("size"))
        .join(F.broadcast(named), F.col("source") == F.col("known"), "left")
        .withColumn("mix_source", F.coalesce("known", F.lit(REST))).drop("known", "source"))
    found = {name: (total, count) for name, total, count in
             rows.groupBy("mix_source").agg(F.sum("size"), F.count("*")).collect()}
    all_bytes = sum(total for total, _ in found.values())
    targets = dict(shares)
    if REST in found and REST not in shares:
        left = 1 - sum(shares.values())
        targets[REST] = left if left > 0 else found[REST][0] / all_bytes
    targets = {name: share for name, share in targets.items() if name in found and share > 0}
    if lost := set(found) - set(targets):
        raise ValueError(f"sources without a positive share: {sorted(lost)}")

    length = max((found[name][0] / share for name, share in targets.items()), default=0)
    block_bytes = max(1, math.ceil(length * sum(targets.values()) / SLOTS))
    due = {name: max(found[name][0], math.floor(length * share)) for name, share in targets.items()}
    blocks = {name: -(-size // block_bytes) for name, size in due.items()}
    schedule = spark.createDataFrame(
        [(name, block, slot) for name, slots in fair_slots(targets, blocks).items() for block, slot in enumerate(slots)],
        "mix_source string, block long, mix_slot long")
    plan = spark.createDataFrame([(name, found[name][0], due[name]) for name in targets], "mix_source string, once long, due long")

    placed = with_running_total(rows, "mix_source", ["id", "text"], F.col("size"), "offset", sum(count for _, count in found.values()))
    repeats = F.ceil(F.col("due") / F.col("once")).cast("int")
    return (placed.join(F.broadcast(plan), "mix_source")
            .withColumn("mix_repeat", F.explode(F.sequence(F.lit(0), repeats - 1)))
            .withColumn("mix_offset", F.col("mix_repeat") * F.col("once") + F.col("offset"))
            .where(F.col("mix_offset") < F.col("due"))
            .withColumn("block", F.floor(F.col("mix_offset") / block_bytes))
            .join(F.broadcast(schedule), ["mix_source", "block"])
            .select(*(F.col(f"`{number}`").alias(name) for number, name in kept.items()), *ORDER))
