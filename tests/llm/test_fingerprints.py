"""Fingerprints against hashes computed one by one, on small made-up texts with odd ones."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from playmart.llm import fingerprints

SIZE = 32


def _shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[max(0, end - 5):end]) for end in range(1, len(words) + 1)}


def _hash(shingle):
    code = 42
    for word in shingle:
        code = xxhash.xxh64_intdigest(word.encode(), code)
    return code - (code >> 63 << 64)


def _prose(rng, words):
    return " ".join(rng.choice(["Été", "ba", "KO", "li", "mu"]) + str(rng.randint(0, 99)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    long = _prose(rng, 400)
    return [None, "", " \t\n", "one", "One", "a b c", "a b d", " a  b\tc ", long, long, long[:1200] + _prose(rng, 100),
            _prose(rng, 20_000), "same " * 500]


@pytest.fixture(scope="module")
def marked(spark, texts):
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id int, text string, words string")
    return fingerprints.with_fingerprint(rows, "text", "fingerprint", SIZE)


def test_smallest_hashes(marked, texts):
    assert marked.columns == ["doc_id", "text", "words", "fingerprint"]
    for row in marked.collect():
        assert row.words == "x" and row.fingerprint == sorted(map(_hash, _shingles(texts[row.doc_id])))[:SIZE]


def test_estimates(marked, texts):
    pairs = marked.alias("a").join(marked.alias("b")).select(
        F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"),
        fingerprints.resemblance("a.fingerprint", "b.fingerprint", SIZE).alias("alike"),
        fingerprints.containment("a.fingerprint", "b.fingerprint", SIZE).alias("inside"),
        fingerprints.distinct_shingles("a.fingerprint", SIZE).alias("distinct"))
    for row in pairs.collect():
        a, b = _shingles(texts[row.a]), _shingles(texts[row.b])
        exact = len(a | b) <= SIZE
        assert row.alike == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=1e-9 if exact else 0.3)
        assert row.inside == pytest.approx(len(a & b) / len(a) if a else 1, abs=1e-9 if exact else 0.4)
        assert row.distinct == pytest.approx(len(a), rel=1e-9 if len(a) < SIZE else 0.6)


def test_merged_parts_equal_the_whole(marked, texts):
    parts = marked.select((F.col("doc_id") % 2).alias("part"), "fingerprint")
    merged = fingerprints.merge_fingerprints(parts, ["part"], "fingerprint", SIZE).collect()
    assert len(merged) == 2
    for row in merged:
        pooled = set().union(*(_shingles(text) for text in texts[row.part::2]))
        assert row.fingerprint == sorted(map(_hash, pooled))[:SIZE]
    assert fingerprints.merge_fingerprints(parts.limit(0), ["part"], "fingerprint", SIZE).count() == 0
    empty = fingerprints.merge_fingerprints(marked.where("doc_id < 3"), ["words"], "fingerprint", SIZE).collect()
    assert [r.fingerprint for r in empty] == [[]]
