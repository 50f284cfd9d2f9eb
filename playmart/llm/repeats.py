"""Removing stretches of text that already occur earlier in the corpus.

A stretch counts as repeated if ``window`` consecutive units (bytes or words)
of it occur earlier. Comparing every window with every other would move many
times the corpus over the network, so windows are compared through anchors:

1. In every window the run of ``anchor`` units with the smallest code is its
   anchor; equal windows have equal anchors, and about one position in
   ``window / 2`` is one. Anchors are sorted by their code, then by the code of
   all that surrounds them within a window's reach.
2. Where the whole surroundings occur earlier, all of it is repeated. Where an
   anchor has several surroundings, the windows around it, and only those, are
   compared one by one.

Both steps hash exactly what they compare; no window is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.codes import IN_WORD, Sequences, Texts, chunks
from playmart.llm.membership import with_maybe_in
from playmart.llm.storage import stored

COVERED, TIED = 0, 1
CROWDED = 32
PACKED = "part int, settled boolean, names binary, contexts binary, docs binary, places binary"


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """best(values[i:i + width]) for each i; the last ones see fewer values."""
    out, reach = values.copy(), 1
    while reach < width:
        step = min(reach, width - reach)
        out[:-step] = best(out[:-step], out[step:]) if step < len(out) else out[:-step]
        reach += step
    return out


def find_anchors(units: Sequences, window: int, anchor: int) -> np.ndarray:
    """Positions at which the anchor of some window starts."""
    count = int(units.offsets[-1])
    if count < window:
        return np.zeros(0, np.int64)
    at = np.arange(count - anchor + 1)
    codes = units.stretch(at, at + anchor) | np.uint64(1)
    reach = window - anchor + 1
    least = sliding(np.minimum, codes, reach)
    ends = np.repeat(units.offsets[1:], np.diff(units.offsets))[:len(at)]
    least[at + window > ends] = 0
    most = sliding(np.maximum, least[::-1], reach)[::-1]
    return np.flatnonzero(most == codes)


def compare(names: np.ndarray, contexts: np.ndarray, docs: np.ndarray, places: np.ndarray,
            same_document: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each row: does an earlier one have its name and context, and how many
    contexts does its name have? A document's own earlier rows count if ``same_document``."""
    order = np.lexsort((places, docs, contexts, names))
    names, contexts, docs, places = names[order], contexts[order], docs[order], places[order]
    new_name = np.diff(names, prepend=~names[:1]) != 0
    new_context = new_name | (np.diff(contexts, prepend=~contexts[:1]) != 0)
    first = np.maximum.accumulate(np.where(new_context, np.arange(len(names)), 0))
    later = (docs > docs[first]) | (same_document & (docs == docs[first]) & (places > places[first]))
    starts = np.flatnonzero(new_name)
    counts = np.repeat(np.add.reduceat(new_context.astype(np.int64), starts), np.diff(starts, append=len(names)))
    out = np.empty_like(later), np.empty_like(counts)
    out[0][order], out[1][order] = later, counts
    return out


def packed(parts: np.ndarray, settled: bool, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, holding its share of the columns."""
    order = np.argsort(parts, kind="stable")
    present, starts = np.unique(parts[order], return_index=True)
    blobs = [[piece.tobytes() for piece in np.split(column[order], starts[1:])] for column in columns]
    blobs = [[b""] * len(present)] * (4 - len(columns)) + blobs
    return pa.RecordBatch.from_arrays(
        [pa.array(present.astype(np.int32)), pa.array([settled] * len(present), pa.bool_()),
         *(pa.array(blob, pa.binary()) for blob in blobs)],
        ["part", "settled", "names", "contexts", "docs", "places"])


def deal(names: np.ndarray, contexts: np.ndarray, docs: np.ndarray, places: np.ndarray,
         same_document: bool, parts: int) -> Iterator[pa.RecordBatch]:
    """Rows for ``settle``, sent to the part of their name.

    What a batch can tell by itself is settled at once, so copies of one text
    send a row for each batch and not for each copy. Names with many contexts
    are dealt out by context, with a marker that the name has others.
    """
    if not len(names):
        return
    later, counts = compare(names, contexts, docs, places, same_document)
    if later.any():
        yield packed(docs[later] % parts, True, docs[later], places[later])
    names, contexts, docs, places, counts = (x[~later] for x in (names, contexts, docs, places, counts))
    crowded = counts > CROWDED
    part = np.where(crowded, contexts, names) % np.uint64(parts)
    home = np.unique(names[crowded])
    marks = np.unique(np.stack([np.concatenate([names[crowded], home]),
                                np.concatenate([part[crowded], home % np.uint64(parts)])]), axis=1)
    none = np.full(marks.shape[1], -1)
    yield packed(np.concatenate([part, marks[1]]).astype(np.int64), False, np.concatenate([names, marks[0]]),
                 np.concatenate([contexts, np.zeros(len(none), np.uint64)]),
                 np.concatenate([docs, none]), np.concatenate([places, none.astype(np.int32)]))


def settle(dealt: DataFrame, same_document: bool, parts: int) -> DataFrame:
    """(doc, place, kind) of the rows that occur earlier or have a name with other contexts."""
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(docs: np.ndarray, places: np.ndarray, kind: np.ndarray) -> Iterator[pa.RecordBatch]:
            for start in range(0, len(docs), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(x[start:start + (1 << 16)]) for x in (docs, places, kind)],
                                                 ["doc", "place", "kind"])

        kept: list[list[bytes]] = [[], [], [], []]
        for batch in batches:
            for settled, *blobs in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True):
                if settled:
                    docs, places = np.frombuffer(blobs[2], np.int64), np.frombuffer(blobs[3], np.int32)
                    yield from rows(docs, places, np.full(len(docs), COVERED, np.int32))
                else:
                    for column, blob in zip(kept, blobs, strict=True):
                        column.append(blob)
        if kept[0]:
            names, contexts, docs, places = (np.frombuffer(b"".join(column), kind) for column, kind in
                                             zip(kept, (np.uint64, np.uint64, np.int64, np.int32), strict=True))
            kept.clear()
            later, counts = compare(names, contexts, docs, places, same_document)
            told = (later | (counts > 1)) & (places >= 0)
            yield from rows(docs[told], places[told], np.where(later[told], COVERED, TIED).astype(np.int32))

    return dealt.repartitionById(parts, F.col("part")).mapInArrow(decide, "doc long, place int, kind int")


def union_of(count: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for the positions below ``count`` that lie in a range [start, end)."""
    depth = np.bincount(starts, minlength=count + 1) - np.bincount(ends, minlength=count + 1)
    return np.cumsum(depth)[:count] > 0


def flat(column: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions listed for each text, as positions in the batch, with their text's start and end."""
    counts = column.value_lengths().fill_null(0).to_numpy()
    starts, ends = np.repeat(offsets[:-1], counts), np.repeat(offsets[1:], counts)
    return np.minimum(column.flatten().to_numpy().astype(np.int64) + starts, ends), starts, ends


def remove_repeats(documents: DataFrame, units_of: Callable[[Texts], Sequences],
                   rest_of: Callable[[Texts, np.ndarray], list[bytes]], window: int, anchor: int,
                   same_document: bool, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n_units, n_removed, n_spans, kept) for every document.

    ``units_of`` turns texts into sequences of unit codes, ``rest_of`` gives
    what is left of each text for a mask of removed units.
    """
    last = 1 << 62
    unnamed = F.lit(last) + F.pmod(F.xxhash64(text_col), F.lit(last - 1))
    texts = documents.select(F.coalesce(F.col(id_col).cast("long"), unnamed).alias("doc"), F.col(text_col).alias("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = window - anchor

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            units = units_of(Texts(batch.column(1)))
            at = find_anchors(units, window, anchor)
            text = np.searchsorted(units.offsets, at, "right") - 1
            start, end = units.offsets[text], units.offsets[text + 1]
            before = np.maximum(start, at - left)
            contexts = units.stretch(before, np.minimum(end, at + window)) + (at - before).astype(np.uint64)
            yield from deal(units.stretch(at, at + anchor), contexts, batch.column(0).to_numpy()[text],
                            (at - start).astype(np.int32), same_document, parts)

    def ranges(column: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, start, end = flat(column, offsets)
        return np.maximum(start, at - left), np.minimum(end, at + window)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            units = units_of(Texts(batch.column(1)))
            count = int(units.offsets[-1])
            covered, tied = (ranges(batch.column(at), units.offsets) for at in (2, 3))
            open_, done = (union_of(count, start, np.maximum(start, end - window + 1)) for start, end in (tied, covered))
            at = np.flatnonzero(open_ & ~done)
            text = np.searchsorted(units.offsets, at, "right") - 1
            yield from deal(units.stretch(at, at + window), np.zeros(len(at), np.uint64), batch.column(0).to_numpy()[text],
                            (at - units.offsets[text]).astype(np.int32), same_document, parts)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = Texts(batch.column(1))
            offsets = units_of(texts).offsets
            count = int(offsets[-1])
            start, end = ranges(batch.column(2), offsets)
            single, _, limit = flat(batch.column(3), offsets)
            removed = union_of(count, np.concatenate([start, single]),
                               np.concatenate([end, np.minimum(single + window, limit)]))
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            edges = offsets[:-1][offsets[:-1] < count]
            begins[edges] = removed[edges]
            sums = [np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets]) for mask in (removed, begins)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), *(pa.array(x) for x in sums),
                 pa.array(rest_of(texts, removed), pa.binary())], ["doc", "n_units", "n_removed", "n_spans", "kept"])

    def listed(kind: int, name: str) -> Column:
        return F.collect_list(F.when(F.col("kind") == kind, F.col("place"))).alias(name)

    marks = stored(settle(texts.mapInArrow(anchors, PACKED), same_document, parts)
                   .groupBy("doc").agg(listed(COVERED, "covered"), listed(TIED, "tied")), "marks")
    tied = marks.where(F.size("tied") > 0)
    singles = settle(with_maybe_in(texts, "doc", tied.select("doc"), "_tied").where("_tied").join(tied, "doc")
                     .select("doc", "text", "covered", "tied").mapInArrow(windows, PACKED), same_document, parts)
    singles = singles.where(F.col("kind") == COVERED).groupBy("doc").agg(F.collect_list("place").alias("single"))
    found = stored(marks.where(F.size("covered") > 0).select("doc", "covered").join(singles, "doc", "full"), "marks")
    texts = with_maybe_in(texts, "doc", found.select("doc"), "_touched")
    none = F.lit(None).cast("array<int>")
    whole = texts.where("not _touched").select("doc", "text", none.alias("covered"), none.alias("single"))
    cut = texts.where("_touched").join(found, "doc", "left").select("doc", "text", "covered", "single")
    schema = "doc long, n_units long, n_removed long, n_spans long, kept binary"
    return (whole.mapInArrow(finish, schema).unionByName(cut.mapInArrow(finish, schema))
            .withColumn("doc", F.when(F.col("doc") < last, F.col("doc"))).withColumnRenamed("doc", "doc_id"))


def remove_repeated_strings(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = 100) -> DataFrame:
    """Texts without the strings of ``length`` bytes that already start earlier.

    Earlier means in a document with a smaller id, or further left in the same
    one; strings may overlap and are judged on the input. Returns doc_id,
    n_units (bytes), n_removed, n_spans (removed runs) and kept (binary, as a
    cut may fall inside a character). Null texts count as empty. Documents
    without an id come last, in an order given by their text. Rows repeating an
    id and text get equal results, as neither is earlier; an id must not stand
    for different texts, as what is found in one is cut from the others too.
    """
    def rest(texts: Texts, removed: np.ndarray) -> list[bytes]:
        return [texts.bytes[start:end][~removed[start:end]].tobytes()
                for start, end in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True)]

    return remove_repeats(documents, Texts.coded, rest, length, max(1, length // 3), True, id_col, text_col)


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             words: int = 13) -> DataFrame:
    """Texts without the runs of ``words`` words that a document with a smaller id has.

    Words are separated by ASCII white space and compared unchanged. Returns
    doc_id, n_units (words), n_removed, n_spans and kept (the other words,
    joined by single spaces). Null texts, null ids and repeated rows are
    treated as in ``remove_repeated_strings``.
    """
    def units(texts: Texts) -> Sequences:
        starts, ends, firsts = texts.words(IN_WORD)
        return Sequences(texts.coded().stretch(starts, ends), firsts)

    def rest(texts: Texts, removed: np.ndarray) -> list[bytes]:
        starts, ends, firsts = texts.words(IN_WORD)
        data, kept = texts.bytes.tobytes(), np.flatnonzero(~removed)
        words = [data[start:end] for start, end in zip(starts[kept].tolist(), ends[kept].tolist(), strict=True)]
        bounds = np.searchsorted(kept, firsts).tolist()
        return [b" ".join(words[start:end]) for start, end in zip(bounds[:-1], bounds[1:], strict=True)]

    return remove_repeats(documents, units, rest, words, max(1, words // 4), False, id_col, text_col)
