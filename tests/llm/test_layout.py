"""Mixing, packing, sharding and vector search against their definitions."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from playmart.llm import embedding_duplicates, mixing, nearest, packing, queries, sharding
from playmart.llm.storage import stored

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("shares", [{"a": 0.61, "b": 0.3, "c": 0.0899, "d": 0.0001}, {"a": 1 / 3, "b": 2 / 3}, {"a": 0.5} | {f"s{i}": 0.5 / 499 for i in range(499)}])
def test_sources_stay_within_one_block_of_their_share(shares):
    length = 40_000
    slots = mixing.fair_slots(shares, {name: int(np.ceil(share * length)) for name, share in shares.items()})
    assert sorted(s for own in slots.values() for s in own) == list(range(sum(map(len, slots.values()))))
    for name, own in slots.items():
        done = np.cumsum(np.bincount([s for s in own if s < length], minlength=length))
        assert (abs(done - np.arange(1, length + 1) * shares[name]) < 1 + 1e-6).all()


def test_many_equal_sources_are_all_mixed(spark):
    rows = [(i, "text " * 4, f"source {i % 1200}") for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shares = mixing.tempered_shares(table, 0.85)
    assert len(shares) == 1200
    mixed = sorted(mixing.mix_sources(table, shares).collect(), key=lambda r: (r.mix_slot, r.mix_offset))
    assert len(mixed) == 6000 and all(len({r.source for r in mixed[at:at + 1200]}) == 1200 for at in range(0, 6000, 1200))


def test_mix_keeps_columns_and_does_not_repeat_tiny_sources(spark):
    rows = [(i, "x" * 500, "big", i, None) for i in range(5000)] + [(9999, "y", None, 7, "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, _size int, mix_slot string")
    mixed = mixing.mix_sources(table, mixing.tempered_shares(table, 1.0)).collect()
    assert mixed[0].asDict().keys() == {"doc_id", "text", "source", "_size", *mixing.ORDER}
    assert sorted((r.doc_id, r._size) for r in mixed) == sorted((r[0], r[3]) for r in rows)


def test_mix_keeps_every_document_and_holds_shares(spark):
    rng = random.Random(3)
    rows = [(i, "x" * rng.randint(1, 300), rng.choice(["big"] * 8 + ["small", None])) for i in range(2000)]
    table = spark.createDataFrame(rows + [(None, None, "big")] * 2, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table, {"big": 0.5, "small": 0.25, "gone": 0.1}).collect()
    assert {r.doc_id for r in mixed} == {r[0] for r in rows} | {None}
    mixed.sort(key=lambda r: (r.mix_slot, r.mix_offset))
    sizes = np.array([len(r.text or "") + 1 for r in mixed])
    total = np.cumsum(sizes)
    for name, share in (("big", 0.5 / 0.9), ("small", 0.25 / 0.9)):
        own = np.cumsum(sizes * np.array([r.mix_source == name for r in mixed]))
        assert (abs(own - share * total) < 3 * 1000).all()
    assert mixing.mix_sources(table.limit(0), {"big": 1.0}).count() == 0


def test_cuts_are_as_even_as_possible():
    rng = random.Random(4)
    for _ in range(200):
        sizes = [rng.choice([1, 2, 5, 40]) for _ in range(rng.randint(1, 9))]
        shards = rng.randint(1, 4)
        cuts = [0, *sharding.cut_groups(sizes, shards), len(sizes)]
        assert cuts == sorted(cuts)
        largest = max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)), strict=True))
                   for c in combinations(sorted([*range(len(sizes) + 1)] * shards), shards - 1))
        assert largest == best


def test_shards_keep_equal_texts_together(spark):
    texts = [None, "", "é", *["same"] * 400, *(f"text {i}" for i in range(800))]
    table = spark.createDataFrame([(i % 1000, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = sharding.shard_documents(table, 5).collect()
    assert len(rows) == len(texts) and len({r.shard for r in rows if r.text_crc32 == zlib.crc32(b"same")}) == 1
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(table.limit(0), 5).count() == 0


def test_shards_hold_the_documents(spark):
    rows = [(None, "a", 1), (None, "b", 2), (7, "c", 3), (7, None, 4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _value int")
    placed = sharding.shard_documents(table, 2)
    assert placed.columns == ["doc_id", "text", "_value", "size", "text_crc32", "shard", "slot"]
    assert {tuple(r)[:3] for r in placed.collect()} == set(rows)


@pytest.mark.skipif(not os.path.exists(FILE), reason="needs the tokenizer files")
def test_packed_pieces_give_back_every_document(spark):
    rng = random.Random(6)
    texts = [None, "", "It's 5 naïve 😀\n\n  tests", *(" ".join(rng.choices(["red", "Blau", "vert ", "12"], k=rng.randint(1, 900))) for _ in range(150)), "long " * 9000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    rows = packing.pack_documents(table, "file://" + FILE).collect()
    tokenizer = Tokenizer.from_file(FILE)
    for doc_id, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for piece in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            assert (piece.start, piece.ids, piece.doc_tokens) == (at, ids[at:at + piece.length].tolist(), len(ids))
            at += piece.length
        assert at == len(ids)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048 and sum(sequences.values()) > 0.95 * 2048 * len(sequences)


@pytest.mark.skipif(not os.path.exists(FILE), reason="needs the tokenizer files")
def test_checksums_of_packed_pieces(spark, tmp_path):
    texts = [None, "It's 5 naïve tests", "long " * 9000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.packed_sequences(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(FILE)
    ids = [np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4") for text in texts]
    assert sum(r.length for r in rows) == sum(map(len, ids))
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) for r in rows)


@pytest.mark.skipif(not os.path.exists(FILE), reason="needs the tokenizer files")
def test_packed_sequences_keep_the_mix(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "RANGE_TOKENS", 1 << 15)
    rows = [(i, "red " * 4000, "long") for i in range(100)] + [(1000 + i, "red " * 40, "short") for i in range(10_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = stored(corpus_pipeline.mix_sources(spark, table, ""), "mixed")
    pieces = sorted(corpus_pipeline.pack(spark, mixed, "").collect(), key=lambda r: (r.sequence_id, r.offset))
    total = np.cumsum([r.length for r in pieces])
    own = np.cumsum([r.length * (r.doc_id < 1000) for r in pieces])
    assert total[-1] > 700_000 and abs(own - total / 2).max() < 70_000


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((40, 24))
    rows = [(i, (centres[i % 40] + 0.1 * rng.standard_normal(24)).tolist(), i % 3) for i in range(600)]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], 0), (2002, rows[0][1], 0)]


def test_embedding_links(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    rows = {r.vec_id: r for r in embedding_duplicates.near_duplicate_vectors(table).collect()}
    good = [v for v in vectors if v[2] is not None and not 1000 <= v[0] < 2000]
    matrix = np.array([v[1] for v in good])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    labels = np.array([v[2] for v in good])
    linked = (matrix @ matrix.T >= 0.98) & (labels[:, None] == labels)
    want = dict.fromkeys((v[0] for v in vectors), 0) | {v[0]: int(n) - 1 for v, n in zip(good, linked.sum(axis=1), strict=True)}
    assert {i: r.n_links for i, r in rows.items()} == want
    assert rows[2002].component_id == rows[0].component_id and rows[1000].kept and rows[2000].kept


def test_nearest_vectors(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    rows = nearest.nearest_neighbours(table, table.where("vec_id % 50 = 0"), 7).collect()
    good = [v for v in vectors if not 1000 <= v[0] < 2000]
    ids, matrix = np.array([v[0] for v in good]), np.array([v[1] for v in good])
    for query in (v for v in good if v[0] % 50 == 0):
        distance = np.sqrt(((matrix - query[1]) ** 2).sum(axis=1))
        best = [int(i) for i in np.lexsort((ids, distance)) if ids[i] != query[0]][:7]
        found = sorted((r for r in rows if r.query_id == query[0]), key=lambda r: r.rank)
        assert [r.vec_id for r in found] == ids[best].tolist() and np.allclose([r.score for r in found], distance[best])
    assert {r.query_id for r in rows} == {v[0] for v in good if v[0] % 50 == 0}


def test_texts_that_the_fast_encoder_refuses(spark):
    text = "one" + " " * 1_000_001 + "two"
    want = Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids
    table = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    pieces = packing.pack_documents(table, f"file://{FILE}").where("doc_id = 1").orderBy("start").collect()
    assert [i for piece in pieces for i in piece.ids] == [*want, 1]
