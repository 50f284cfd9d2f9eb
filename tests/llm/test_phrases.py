"""Collocations against counts of every phrase, on small made-up texts with odd ones."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playmart.llm.phrases import collocations, score


def _expected(rows, top, least, percent):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = {}
    for lang, f in counts.items():
        held, best = Counter(), []
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= least:
                for part in (phrase[:2], phrase[1:]):
                    held[part] = max(held[part], a)
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and not (len(phrase) == 2 and held[phrase] and 100 * held[phrase] >= percent * a):
                value, _, left, right = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                            for k in range(1, len(phrase)))
                best.append((-value, -a, " ".join(phrase).encode(), left, right))
        for rank, (value, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            found[lang, rank] = (phrase.decode(), -a, left, right, totals[lang], -value)
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    words = ["The", "né", "of", "Été", "x y", "日本", *(f"w{i}" for i in range(30))]
    fixed = [" ".join(rng.sample(words, 3)) for _ in range(8)]

    def text(length):
        parts = (rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words[:rng.choice([4, 36])]) for _ in range(length))
        return "".join(part + rng.choice([" "] * 8 + ["  ", "\t ", ", ", ".\n", "\r\x0b"]) for part in parts)

    return [("en", text(rng.randint(0, 90))) for _ in range(150)] + [("fr", text(40)) for _ in range(40)] + [
        ("en", text(30_000)), ("en", "same " * 300), ("en", None), (None, "one two one two " * 9), ("und", "one two " * 9), ("xx", ""), ("", "a b " * 12)]


@pytest.mark.parametrize("top,least,percent", [(3, 10, 50), (40, 10, 50), (2000, 4, 90)])
def test_best_phrases(spark, rows, top, least, percent):
    table = spark.createDataFrame([(lang, text, 0) for lang, text in rows], "lang string, text string, score int")
    found = collocations(table, top, least, percent).collect()
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == _expected(rows, top, least, percent)


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([("en", "a b"), ("en", None)], "lang string, text string")).count() == 0


def test_scores_of_huge_counts(spark):
    big = spark.createDataFrame([(10**15 - 7, 10**15 - 3, 10**15 - 5)], "a long, l long, r long").select(score("a", "l", "r")).first()[0]
    assert big == 1_000_000 * (10**15 - 7) ** 2 // ((10**15 - 3) * (10**15 - 5))
