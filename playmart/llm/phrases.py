"""Collocations: phrases of two or three words that occur together unusually often.

Phrases grow word by word from counted prefixes. The count of a phrase is at
most that of its prefix, so a prefix bounds the score of everything that grows
from it: 1,000,000 * f(w1 w2) / f(w1). The best prefixes are grown first. A
language is settled once enough phrases survive above a score that no unopened
prefix can reach; otherwise that score is lowered and more prefixes are opened.

Words are counted per language in tasks, in pieces of text between punctuation
marks or line breaks, and the counts of equal phrases are then added up. Texts
are read once for words and pairs and once for each time that prefixes are opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.codes import LOWER_CODES, Texts, chunks, join_codes
from playmart.llm.storage import bounded_batches, stored

SCALE = 1_000_000
PREFIX_BITS = 24
CHUNK = 1 << 20
ROWS = 1 << 15

ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
IN_WORD = ~ENDS_PIECE
IN_WORD[list(b" \t")] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words:
    """The words of some texts: codes that include the language, pieces and spellings."""

    def __init__(self, languages: pa.Array, column: pa.Array):
        texts = Texts(column)
        self.starts, self.ends, first = texts.words(IN_WORD)
        self.text = np.repeat(np.arange(len(column)), np.diff(first))
        own = Texts(languages)
        language = own.coded().stretch(own.offsets[:-1], own.offsets[1:])
        self.language = language[self.text]
        self.codes = texts.coded(LOWER_CODES).stretch(self.starts, self.ends)
        self.pieces = np.cumsum(ENDS_PIECE[texts.bytes])[self.starts] + self.text if len(self.starts) else self.starts
        self._bytes = LOWER[texts.bytes]

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and codes of all runs of ``size`` words within a piece."""
        count = max(0, len(self.codes) - size + 1)
        at = np.flatnonzero(self.pieces[:count] == self.pieces[size - 1:size - 1 + count])
        return at, reduce(join_codes, (self.codes[at + i] for i in range(size)), self.language[at])

    def spelled(self, at: np.ndarray, size: int) -> pa.Array:
        """The runs as text, words joined by one space."""
        edges = np.stack([self.starts, self.ends], axis=1).astype(np.int64).ravel()
        if not len(at):
            return pa.array([], pa.string())
        parts = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(self._bytes))
        return pc.binary_join_element_wise(*(parts.take(pa.array(2 * (at + i))) for i in range(size)),
                                           pa.scalar(" ", pa.large_string())).cast(pa.string())


def _places(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - PREFIX_BITS)).astype(np.int64)


def count_phrases(texts: DataFrame, sizes: tuple[int, ...], prefixes: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, size, a): how often each phrase occurs in ``texts(lang, text)``.

    Size 0 counts all words of a language, under an empty phrase. With
    ``prefixes`` (see mark_prefixes) only phrases that grow from those are
    counted, and a few others, also in full.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=CHUNK):
            languages = batch.column(0)
            words = Words(languages, batch.column(1))
            for size in sizes:
                if size == 0:
                    found = np.bincount(words.text, minlength=len(batch))
                    spelled, of = pa.array([""] * len(batch)), np.arange(len(batch))
                else:
                    at, codes = words.runs(size)
                    if prefixes is not None:
                        pairs = reduce(join_codes, (words.codes[at + i] for i in range(size - 1)), words.language[at])
                        kept = prefixes[_places(pairs)]
                        at, codes = at[kept], codes[kept]
                    _, one, found = np.unique(codes, return_index=True, return_counts=True)
                    spelled, of = words.spelled(at[one], size), words.text[at[one]]
                table = pa.table(
                    [languages.take(pa.array(of)), spelled, pa.array(np.full(len(of), size, np.int32)), pa.array(found.astype(np.int64))],
                    ["lang", "phrase", "size", "a"])
                yield from table.to_batches(ROWS)

    return (texts.select("lang", "text").mapInArrow(count, "lang string, phrase string, size int, a long")
            .groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")))


def mark_prefixes(opened: DataFrame) -> np.ndarray:
    """A table of fixed size (16 MB) that holds true for every phrase of ``opened(lang, phrase)``."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=CHUNK):
            words = Words(batch.column(0), batch.column(1))
            yield pa.RecordBatch.from_arrays([pa.array(_places(words.runs(2)[1]) + 1)], ["place"])

    marked = np.zeros(1 << PREFIX_BITS, bool)
    places = opened.select("lang", "phrase").mapInArrow(place, "place long")
    for bucket, bits in (places.groupBy(F.bitmap_bucket_number("place"))
                         .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).collect()):
        bits = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
        marked[(bucket - 1) * len(bits):][:len(bits)] = bits
    return marked


def score(a, left, right) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact for counts up to 10 ** 15."""
    a, left, right = (F.col(c).cast("decimal(38,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(SCALE).cast("decimal(38,0)") * a * a, left * right)


def _with_count(phrases: DataFrame, counts: DataFrame, part: Column, name: str) -> DataFrame:
    known = counts.select("lang", F.col("phrase").alias("_part"), F.col("a").alias(name))
    return phrases.withColumn("_part", part).join(known, ["lang", "_part"]).drop("_part")


def _first_rows(rows: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows of each language by score, a and phrase, with their rank.

    Languages are first dealt into cells, each cut to ``count`` rows by itself.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    cell = F.pmod(F.xxhash64("phrase"), F.lit(64))
    rows = rows.withColumn("_cell", cell)
    for keys in (["lang", "_cell"], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= count)
    return rows.drop("_cell")


def collocations(documents: DataFrame, top: int = 2000, min_count: int = 10, inside_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words of each language: lang, rank, phrase, a, l, r, n, score.

    ``documents`` has lang and text; a null language counts as 'und', a null text
    as empty. A-Z are lower-cased. A phrase needs ``min_count`` occurrences, a.
    Cut into two parts that occur l and r times its score is
    1,000,000 * a * a / (l * r), rounded down, at the worst cut. A pair
    is left out if a phrase of three words that occurs at least ``min_count`` times
    contains it and makes up ``inside_percent`` of its occurrences. n counts all
    words of the language. Equal scores are ordered by a, descending, then by phrase.
    """
    bounded_batches(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = stored(count_phrases(texts, (0, 1, 2)).where((F.col("a") >= min_count) | (F.col("size") == 0)), "phrase-counts")
    words = counts.where("size = 1")
    first, last = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
    pairs = _with_count(_with_count(counts.where("size = 2").drop("size"), words, first, "l"), words, last, "r")
    bound = F.call_function("div", F.lit(SCALE) * F.col("a"), F.col("l"))
    pairs = stored(pairs.withColumns({"score": score("a", "l", "r"), "bound": bound}), "phrase-pairs")
    ranked = (pairs.groupBy("lang", "score").count()
              .withColumn("above", F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("score")))))

    open_languages, depth, grown, settled = pairs.select("lang").distinct(), 2 * top, None, []
    while not open_languages.isEmpty():
        reached = F.max(F.when(F.col("above") >= depth, F.col("score")))
        floors = stored(ranked.join(open_languages, "lang").groupBy("lang").agg(F.coalesce(reached, F.lit(0)).alias("floor")), "phrase-floors")
        live = pairs.join(floors, "lang").where(F.col("score") >= F.col("floor"))
        # A prefix is opened if what grows from it may reach the floor, or may contain a pair that does.
        starts = live.groupBy("lang", first.alias("_last")).agg(F.min("a").alias("least"))
        opened = (pairs.join(floors, "lang").withColumn("_last", last).join(starts, ["lang", "_last"], "left")
                  .where((F.col("bound") >= F.col("floor")) | (100 * F.col("a") >= inside_percent * F.col("least"))))
        triples = stored(count_phrases(texts, (3,), mark_prefixes(opened)).where(F.col("a") >= min_count).drop("size"), "phrase-triples")
        grown = triples if grown is None else grown.unionByName(triples).distinct()

        scored = grown.join(floors, "lang")
        for name, part in (("l1", first), ("r1", F.substring_index("phrase", " ", -2)),
                           ("l2", F.substring_index("phrase", " ", 2)), ("r2", last)):
            scored = _with_count(scored, counts, part, name)
        worst = F.least(*(F.struct(score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"),
                                   F.col(f"r{k}").alias("r")) for k in (1, 2)))
        scored = scored.withColumn("worst", worst).select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score", "floor")
        contained = (grown.select("lang", F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
                                  .alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("inside")))
        kept = (live.join(contained, ["lang", "phrase"], "left")
                .where(F.col("inside").isNull() | (100 * F.col("inside") < inside_percent * F.col("a"))))
        surviving = stored(kept.select(*scored.columns).unionByName(scored.where(F.col("score") >= F.col("floor"))), "phrases")
        done = (surviving.groupBy("lang").count().join(floors, "lang", "right")
                .where((F.coalesce("count", F.lit(0)) >= top) | (F.col("floor") == 0)).select("lang"))
        settled.append(surviving.join(done, "lang"))
        open_languages = stored(floors.join(done, "lang", "left_anti").select("lang"), "phrase-languages")
        depth *= 4

    if not settled:
        settled = [pairs.withColumn("floor", F.lit(0))]
    best = _first_rows(reduce(DataFrame.unionByName, settled), top)
    totals = counts.where("size = 0").select("lang", F.col("a").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
