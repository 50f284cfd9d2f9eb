"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from MinHash tables whose keys are pairs of half keys: HALVES
half keys of each of two collections give HALVES ** 2 tables, while only
2 * HALVES * ROWS minima are computed. Every candidate pair is then decided
on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.codes import LOWER_CODES, Texts, chunks, join_codes, mix
from playmart.llm.components import connected_components
from playmart.llm.membership import with_maybe_in
from playmart.llm.storage import stored

HALVES, ROWS = 12, 3
WORDS = 16


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct codes of each text's shingles of ``width`` words.

    Texts with fewer words have one shingle of all their words; without words
    the set is empty. A-Z count as lower case.
    """
    starts, ends, firsts = texts.words()
    words = texts.coded(LOWER_CODES).stretch(starts, ends)
    shingles = words[:max(0, len(words) - width + 1)]
    for at in range(1, width):
        shingles = join_codes(shingles, words[at:at + len(shingles)])
    for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if end - first >= width:
            codes = np.sort(shingles[first:end - width + 1])
            yield codes[np.diff(codes, prepend=codes[0] + np.uint64(1)) != 0]
        elif end > first:
            code = words[first:first + 1]
            for at in range(first + 1, end):
                code = join_codes(code, words[at:at + 1])
            yield mix(code + np.uint64(end - first))
        else:
            yield words[:0]


def half_keys(codes: np.ndarray) -> np.ndarray:
    """The 2 * HALVES half keys of a set, each made of ROWS minima."""
    count = 2 * HALVES * ROWS
    factors = np.random.default_rng(8).integers(0, 1 << 63, count, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
    least = np.full(count, ~np.uint64(0))
    for start in range(0, len(codes), 4096):
        np.minimum(least, (codes[start:start + 4096] * factors).min(axis=1), out=least)
    parts = least.reshape(2 * HALVES, ROWS)
    keys = parts[:, 0]
    for row in range(1, ROWS):
        keys = join_codes(keys, parts[:, row])
    return mix(keys + np.arange(2 * HALVES, dtype=np.uint64)).astype(np.int64)


def bitmap(codes: np.ndarray) -> np.ndarray:
    """WORDS numbers of 64 bits, in which each code of a set marks one bit."""
    marked = np.zeros(64 * WORDS, np.uint8)
    marked[mix(codes) % np.uint64(len(marked))] = 1
    return np.packbits(marked).view(np.int64)


def _sketches(documents: DataFrame, width: int) -> DataFrame:
    """(id, size, set_code, halves, bits) of each document's shingle set."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = [(len(codes), int(np.bitwise_xor.reduce(mix(codes)).astype(np.int64)) if len(codes) else 0,
                     *((half_keys(codes), bitmap(codes)) if len(codes) else (None, None)))
                    for codes in shingle_sets(Texts(batch.column(1)), width)]
            sizes, set_codes, halves, bits = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(set_codes, pa.int64()),
                 pa.array(halves, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["id", "size", "set_code", "halves", "bits"])

    return documents.mapInArrow(
        sketch, "id long, size long, set_code long, halves array<long>, bits array<long>")


def _sets_of(documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(id, codes) of the documents in ``wanted(id)``, and perhaps a few others."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            codes = [c.tobytes() for c in shingle_sets(Texts(batch.column(1)), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], ["id", "codes"])

    return (with_maybe_in(documents, "id", wanted, "_wanted").where("_wanted").select("id", "text")
            .mapInArrow(gather, "id long, codes binary"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have a Jaccard similarity of ``percent`` or more."""
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                if len(left) > len(right):
                    left, right = right, left
                both = int((right[np.minimum(np.searchsorted(right, left), len(right) - 1)] == left).sum())
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.filter(pa.array(keep, pa.bool_())).select([0, 1])

    return (pairs.join(sets.select(F.col("id").alias("b"), F.col("codes").alias("right")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("codes").alias("left")), "a")
            .select("a", "b", "left", "right").mapInArrow(decide, "a long, b long"))


def _may_be_similar(percent: int) -> Column:
    """False for pairs (size, bits), (other_size, other_bits) that cannot reach ``percent``.

    Similar sets differ in at most (100 - percent) / (100 + percent) of their
    summed sizes, and every bit in which two bitmaps differ stands for at least
    one element that only one of the sets has.
    """
    differing = sum((F.bit_count(F.get("bits", F.lit(at)).bitwiseXOR(F.get("other_bits", F.lit(at)))) for at in range(WORDS)),
                    F.lit(0))
    return differing * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)


def _first_shared_table() -> Column:
    """Number of the first table in which (halves) and (other_halves) have the same key."""
    def first_equal(start: int) -> Column:
        return F.coalesce(*(F.when(F.get("halves", F.lit(start + at)) == F.get("other_halves", F.lit(start + at)), at)
                            for at in range(HALVES)))

    return first_equal(0) * HALVES + first_equal(HALVES)


def _join_members(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Components of the documents in ``members`` by the links within each key.

    ``members`` has key, table and id, and size, bits and halves of the document.

    First every member is compared with the smallest one of its key. Where a
    key then still has several components, each member outside the largest
    one is compared with all members that it is not connected to. The join
    that finds these pairs tests their bitmaps, so it puts out only pairs that
    may be similar. Similar documents meet under many keys; a pair is put out
    only under that of the first table they share. Of keys with equal members just
    one is kept, with the number of the first table among theirs, so that one is it.
    """
    first = (members.groupBy("key").agg(F.min(F.struct("id", "size", "bits")).alias("first"))
             .select("key", *(F.col(f"first.{c}").alias(f"other_{c}") for c in ("id", "size", "bits"))))
    tried = stored(members.join(first, "key").where((F.col("id") != F.col("other_id")) & _may_be_similar(percent))
                   .select(F.col("other_id").alias("a"), F.col("id").alias("b")).distinct(), "pairs")
    links = _links(texts, tried, width, percent)
    found = connected_components(links)

    placed = (members.join(found.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    open_keys = (placed.groupBy("key", "component").agg(F.count("*").alias("members"))
                 .groupBy("key").agg(F.count("*").alias("components"), F.max_by("component", "members").alias("largest"))
                 .where("components > 1").select("key", "largest"))
    placed = stored(placed.join(open_keys, "key")
                    .withColumn("outside", F.col("component") != F.col("largest")).drop("largest"), "members")
    outside = placed.where("outside").select("key", *(F.col(c).alias(f"other_{c}") for c in ("id", "component", "size", "bits", "halves")))
    once = (~F.col("outside") | (F.col("id") < F.col("other_id"))) & (F.col("table") == _first_shared_table())
    pairs = (placed.join(outside, "key").where((F.col("component") != F.col("other_component")) & once & _may_be_similar(percent))
             .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")))
    more = _links(texts, stored(pairs.join(tried, ["a", "b"], "left_anti"), "pairs"), width, percent)
    return found if more.isEmpty() else connected_components(links.unionByName(more))


def _links(texts: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The similar ones of some candidate pairs (a, b), decided on full sets."""
    sets = _sets_of(texts, pairs.select("a").union(pairs.select("b")), width).dropDuplicates(["id"])
    return stored(_similar(pairs, sets, percent), "links")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked when 100 * |intersection| >= percent * |union| of
    their shingle sets; ``component_id`` is the smallest id reachable by
    links and ``kept`` marks the document that has it. Documents without words
    are linked with nothing. Rows with a null id are kept as their own
    component with a null id; rows repeating an id are judged alike.

    A pair at exactly 75 % similarity becomes a candidate with a probability
    of 99.7 %, more similar ones with more. Documents with equal sets are
    compared as one. Groups whose members resemble the smallest one cost one
    comparison for each member. A candidate pair is left out only if its documents are
    already connected, or if their sizes and bitmaps prove that it is not similar.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(_sketches(texts, width), "sketches")
    classes = (sketches.where("size > 0 and id is not null").groupBy("set_code", "size")
               .agg(F.min("id").alias("id"), F.first(F.struct("halves", "bits")).alias("sketch"))
               .select("set_code", "size", "id", "sketch.*"))
    halves = classes.select("id", F.posexplode("halves").alias("part", "code"))
    shared = halves.groupBy("part", "code").agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    sides = halves.join(shared, ["part", "code"]).groupBy("id").agg(
        *(F.collect_list(F.when((F.col("part") >= HALVES) == side, F.struct("part", "code"))).alias(name)
          for name, side in (("first", False), ("second", True))))
    sides = stored(sides.join(classes.select("id", "size", "bits", "halves"), "id"), "sides")
    tables = (sides.withColumn("first", F.explode("first")).withColumn("second", F.explode("second"))
              .select("id", "size", "bits", "halves", F.xxhash64("first.code", "second.code").alias("key"),
                      (F.col("first.part") * HALVES + F.col("second.part") - HALVES).alias("table")))
    # Of keys with the same members one is enough.
    shared = (tables.groupBy("key").agg(F.count("*").alias("_n"), F.bit_xor(F.xxhash64("id")).alias("_ids"),
                                        F.min("id").alias("_first"), F.min("table").alias("table")).where("_n > 1")
              .groupBy("_n", "_ids", "_first").agg(F.min(F.struct("table", "key")).alias("kept")).select("kept.key"))
    joined = _join_members(texts, stored(tables.join(shared, "key"), "members"), width, percent)

    smallest = classes.select("set_code", "size", F.col("id").alias("node")).join(joined, "node", "left")
    return (sketches.join(smallest, ["set_code", "size"], "left")
            .withColumn("component_id", F.when(F.col("id").isNotNull() & (F.col("size") > 0), F.coalesce("component", "node"))
                        .otherwise(F.col("id")))
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), "component_id",
                    (F.col("id").isNull() | (F.col("id") == F.col("component_id"))).alias("kept")))
