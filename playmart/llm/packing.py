"""Packing tokenised documents into fixed-length training sequences.

Documents longer than a sequence are first cut into full sequences; what is
left of each document is packed best-fit decreasing: longest piece first, each
into the open sequence with the least room that still holds it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SCHEMA = ("doc_id long, start long, length long, ids array<int>, doc_tokens long, "
          "sequence_id long, offset long")
BATCH_PIECES = 1024
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")


def load_encoder(description: str) -> tiktoken.Encoding:
    """Encoder for a byte-level BPE tokenizer file (its JSON text).

    The file is run by tiktoken, which gives the same ids several times
    faster. Byte-level files spell each byte as a printable character: the
    printable Latin-1 bytes as themselves, the others from U+0100 on.
    """
    described = json.loads(description)
    model, before = described["model"], described["pre_tokenizer"]
    if model["type"] != "BPE" or before["type"] != "ByteLevel" or before["add_prefix_space"] or described["normalizer"]:
        raise ValueError("only plain byte-level BPE tokenizer files are supported")
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): rank
             for token, rank in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


class TokenIds:
    """Token ids of texts by a byte-level BPE tokenizer file (its JSON text).

    A text that tiktoken refuses, such as one with a million blanks in a row, goes
    to the tokenizers library, which gives the same ids.
    """

    def __init__(self, description: str):
        self._description, self._slow = description, None
        self._fast = load_encoder(description)
        self._allowed = set(self._fast.special_tokens_set)

    def __call__(self, text: str) -> list[int]:
        try:
            return self._fast.encode(text, allowed_special=self._allowed)
        except ValueError:
            self._slow = self._slow or Tokenizer.from_str(self._description)
            return self._slow.encode(text, add_special_tokens=False).ids


class OpenSequences:
    """Open sequences by the room left in them, found through a segment tree.

    Leaf r of the tree counts the open sequences with room r; inner nodes hold
    the sums, so the smallest sufficient room is found in log(length) steps.
    """

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._count(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room >= needed."""
        node = needed + self.leaves
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, self.open[room].pop()

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences used."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, used = OpenSequences(length), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        found = tree.take(size) if size < length else None
        if found is None:
            found, used = (length, used), used + 1
        room, sequence[piece] = found
        offset[piece] = length - room
        if room > size:
            tree.add(room - size, int(sequence[piece]))
    return sequence, offset, used


def pack_documents(documents: DataFrame, tokenizer_file: str, length: int = 2048,
                   end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
                   group_pieces: int = 200_000, group_tokens: int = 1 << 24) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    A document is its token ids followed by ``end_id``; null and empty texts
    are just ``end_id``. Pieces are [start, start + length) of that list, given
    in ``ids``; a sequence is the ids of its pieces, in order of ``offset``.
    Rows with null or repeated ids are packed like any others.

    Each task packs the documents it reads, in groups that end at
    ``group_pieces`` pieces or ``group_tokens`` tokens, so nothing is shuffled
    and memory is bounded; a group leaves at most a few sequences partly filled.
    Later groups have higher sequence ids, so sorted documents stay in order up
    to a group. ``tokenizer_file`` is read through Spark and may lie in any file
    system it knows.
    """
    spark = documents.sparkSession
    description = spark.read.text(tokenizer_file, wholetext=True).first()[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_ids = TokenIds(description)
        task, used, pieces, tokens = TaskContext.get().partitionId() << 40, 0, [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal used
            doc_ids, starts, ids, totals = zip(*pieces, strict=True)
            lengths = np.array([len(piece) for piece in ids])
            sequence, offset, count = best_fit_decreasing(lengths, length)
            lists = pa.ListArray.from_arrays(np.append(0, lengths.cumsum()).astype("i4"), np.concatenate(ids))
            columns = [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths), lists,
                       pa.array(totals, pa.int64()), pa.array(sequence + task + used), pa.array(offset)]
            used += count
            group = pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in SCHEMA.split(", ")])
            yield from (group.slice(at, BATCH_PIECES) for at in range(0, len(pieces), BATCH_PIECES))

        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                ids = np.array([*token_ids(text.as_py() or ""), end_id], "i4")
                for start in range(0, len(ids), length):
                    pieces.append((doc_id.as_py(), start, ids[start:start + length], len(ids)))
                tokens += len(ids)
                if len(pieces) >= group_pieces or tokens >= group_tokens:
                    yield from packed()
                    pieces, tokens = [], 0
        if pieces:
            yield from packed()

    return (documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(pack, SCHEMA))
