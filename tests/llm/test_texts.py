"""Text operators against plain Python versions, on small made-up rows with odd ones."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from playmart.llm import near_duplicates, personal_data, repeats, toxicity

SCHEMA = "doc_id long, text string, _key string, kept int"


def _documents(spark, texts):
    """Texts numbered from 1, with two columns whose names the operators use inside."""
    return spark.createDataFrame([(i + 1, text, "x", 0) for i, text in enumerate(texts)], SCHEMA)


def _prose(rng, words):
    return " ".join(rng.choice(["Ba", "do", "ki", "la", "mu", "né", "po", "ri", "so", "tu"]) + rng.choice("aeiou") for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    passage, base = _prose(rng, 40), _prose(rng, 200)
    copies = [" ".join(w if rng.random() > 0.02 else "zz" for w in base.split()) for _ in range(40)]
    return [base, *copies, base, passage, *(f"{_prose(rng, 30)} {passage}\n{_prose(rng, 9)}" for _ in range(40)),
            None, "", "  \t\n", "one", "one", "ONE two", "ab" * 300, "ab" * 170, "a" * 99, "a" * 99, "a" * 100, "é" * 50,
            _prose(rng, 30_000)]


def test_repeated_strings(spark, texts):
    seen, want = set(), {}
    for doc_id, text in enumerate(texts, 1):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                removed[at:at + 100] = True
            seen.add(data[at:at + 100])
        want[doc_id] = (len(data), int(removed.sum()), np.frombuffer(data, np.uint8)[~removed].tobytes())
    rows = repeats.remove_repeated_strings(_documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_units, r.n_removed, bytes(r.kept)) for r in rows} == want


def test_repeated_passages(spark, texts):
    first, want = {}, {}
    for doc_id, text in enumerate(texts, 1):
        words = (text or "").encode().split()
        removed = [False] * len(words)
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), doc_id) < doc_id:
                removed[at:at + 13] = [True] * 13
        want[doc_id] = (len(words), b" ".join(w for w, gone in zip(words, removed, strict=True) if not gone))
    rows = repeats.remove_repeated_passages(_documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_units, bytes(r.kept)) for r in rows} == want


def test_near_duplicates(spark, texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(sets)))
    for b, right in enumerate(sets):
        for a, left in enumerate(sets[:b]):
            if right and 100 * len(left & right) >= 75 * len(left | right):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    rows = near_duplicates.near_duplicates(_documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i + 1: (len(sets[i]), c + 1, c == i) for i, c in enumerate(component)}


def test_documents_are_chosen_without_a_second_python_process(spark):
    table = spark.range(-3000, 3000).selectExpr("if(id = 0, null, id) AS id", "concat('text ', id) AS text")
    wanted = spark.range(-3000, 3000, 50).where("id <> 0").toDF("a")
    chosen = near_duplicates._sets_of(table, wanted, 5)
    ids = {row.id for row in chosen.collect()}
    assert ids >= {row.a for row in wanted.collect()} and len(ids) < 130
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "EvalPython" not in plan


def test_bitmaps_never_reject_similar_sets(spark):
    rng = np.random.default_rng(3)
    rows, similar = [], []
    for size in (1, 7, 150, 3000):
        for changed in np.linspace(0, 0.4, 60):
            left = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            right = np.where(rng.random(size) < changed, rng.integers(0, 1 << 63, size, dtype=np.uint64), left)
            both = len(np.intersect1d(left, right))
            similar.append(100 * both >= 75 * (2 * size - both))
            rows.append((len(rows), size, near_duplicates.bitmap(left).tolist(), size, near_duplicates.bitmap(right).tolist()))
    table = spark.createDataFrame(rows, "at int, size long, bits array<long>, other_size long, other_bits array<long>")
    passed = {row.at for row in table.where(near_duplicates._may_be_similar(75)).collect()}
    assert passed >= {at for at, is_similar in enumerate(similar) if is_similar}
    assert len(passed & set(range(120, 180))) < sum(similar[120:180]) + 15


def test_one_row_of_each_group_is_kept_whatever_its_id(spark):
    text, other = (" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "blue"))
    table = spark.createDataFrame([(None, text), (2, text), (2, other), (1, text), (1, text), (None, "x y"), (None, "x y")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, text), (2, other), (None, "x y")]


# Made-up contact details; none belongs to anyone.
CONTACTS = {
    "a@b.c_d@e.f x": "[EMAIL][EMAIL] x",
    "1.2.3.4.5.6.7.8 999.1.1.1": "[IP].[IP] 999.1.1.1",
    "call +1 (602) 555-9039 or +12345678": "call [PHONE] or +12345678",
    "é😀 4111 1111 1111 1111, 4111-1111-1111-1112": "é😀 [CARD], 4111-1111-1111-1112",
    "9" * 5000: "9" * 5000,
    "": "",
}


def test_personal_data_is_replaced_by_kind(spark):
    rows = personal_data.remove_personal_data(_documents(spark, [*CONTACTS, None])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [*CONTACTS.values(), None]
    assert rows[0]._key == "x"
    found = personal_data.find_personal_data(_documents(spark, [*CONTACTS, None])).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in r.found] for r in found] == [
        [("email", 0, 5), ("email", 5, 11)], [("ip", 0, 7), ("ip", 8, 15)], [("phone", 5, 22)], [("card", 3, 22)], [], [], []]


def test_words_that_reveal_a_value_are_hidden(spark):
    rng = random.Random(1)
    named = [f"{_prose(rng, 5)} Zanthor writes from zed@example.com {_prose(rng, 5)}" for _ in range(5)]
    texts = named + [_prose(rng, 20) + " writes from" for _ in range(200)]
    rows = personal_data.remove_personal_data(_documents(spark, texts)).orderBy("doc_id").collect()
    assert all("[TERM] writes from [EMAIL]" in r.text for r in rows[:5])
    assert [r.text for r in rows[5:]] == texts[5:]


def test_words_inside_addresses_leave_no_part_of_them(spark):
    # Made-up addresses and numbers; none belongs to anyone.
    rng = random.Random(4)
    texts = [f"{_prose(rng, 6)} Email Zanthor +1 602 555 9039 {_prose(rng, 6)} jdoe{i}@zanthor.com" for i in range(5)]
    rows = personal_data.remove_personal_data(_documents(spark, texts + [_prose(rng, 20) for _ in range(200)])).orderBy("doc_id").collect()
    assert all("[TERM] [TERM] [PHONE]" in r.text and r.text.endswith(" [EMAIL]") for r in rows[:5])


def test_copies_and_templates_do_not_hide_revealing_words(spark):
    # Made-up addresses; none belongs to anyone.
    rng = random.Random(8)
    copied = [f"{_prose(rng, 5)} Zanthor writes from zed@example.com {_prose(rng, 5)}" for _ in range(5)] * 12
    signed = [f"{_prose(rng, 9)} -- best regards from Quillon at q@example.com" for _ in range(5)]
    texts = copied + signed + [_prose(rng, 20) + " writes -- best regards from you at" for _ in range(200)]
    rows = personal_data.remove_personal_data(_documents(spark, texts)).orderBy("doc_id").collect()
    assert all("[TERM] writes from [EMAIL]" in r.text for r in rows[:60])
    assert all(r.text.endswith("best regards from [TERM] at [EMAIL]") for r in rows[60:65])
    assert [r.text for r in rows[65:]] == texts[65:]


def test_revealing_words_far_from_the_value_are_hidden(spark):
    # Made-up addresses; none belongs to anyone.
    rng = random.Random(9)
    texts = [f"Hello Zanthor, {_prose(rng, 80)} zed@example.com" for _ in range(5)] + [f"Hello {_prose(rng, 80)}" for _ in range(200)]
    rows = personal_data.remove_personal_data(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [t.replace("Zanthor", "[TERM]").replace("zed@example.com", "[EMAIL]") for t in texts]
    found = personal_data.find_personal_data(_documents(spark, texts)).where("doc_id <= 5").collect()
    assert all([s.kind for s in r.found] == ["term", "email"] for r in found)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, _prose(rng, 60) + (" you idiot! " if i % 4 == 0 else " ") + _prose(rng, 60), int(i % 4 == 0)) for i in range(800)]
    table = spark.createDataFrame(rows + [(900, None, 0), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.where("doc_id < 600 or doc_id >= 900"))
    scored = table.select("*", toxicity.toxicity_score(table.text, model).alias("score")).collect()
    assert len(model[0]) < 5000 and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.3) == (r.toxic == 1) for r in scored if 600 <= r.doc_id < 900)


def test_empty_tables(spark):
    none = _documents(spark, ["x"]).limit(0)
    for operator in (repeats.remove_repeated_strings, repeats.remove_repeated_passages, near_duplicates.near_duplicates,
                     personal_data.remove_personal_data, personal_data.find_personal_data):
        assert operator(none).count() == 0


def test_null_and_repeated_ids(spark):
    text = " ".join(f"word{i}" for i in range(40))
    table = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (None, "x y")], "doc_id long, text string")
    kept = [(r.doc_id, r.n_removed > 0) for r in repeats.remove_repeated_strings(table).collect()]
    assert sorted(kept, key=str) == [(1, False), (1, False), (2, True), (None, False), (None, True)]
    groups = near_duplicates.near_duplicates(table).collect()
    assert sorted(((r.doc_id, r.component_id) for r in groups), key=str) == [(1, 1), (1, 1), (2, 1), (None, None), (None, None)]
