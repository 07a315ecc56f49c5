"""Passages, near copies, benchmark leaks and vectors against brute force. All texts here are made up for the tests."""

import random
import re

import numpy as np

from clickflow.llm.contamination import benchmark_leaks
from clickflow.llm.near_copies import near_copies
from clickflow.llm.neighbours import near_vectors
from clickflow.llm.substrings import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"


def _prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeiklmnorstu", k=draw.randint(2, 8))) for _ in range(words))


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_passages_match_brute_force(spark):
    shared = _prose(1, 30)
    texts = {
        1: f"{_prose(2, 20)}\n{shared} {_prose(3, 9)}", 2: f"{_prose(4, 5)} \t{shared}\n", 3: shared, 4: None, 5: "", 6: "x " * 40,
        7: _prose(5, 12), 8: f"é {_prose(6, 5)} {shared[: len(shared) // 2]}", 9: _prose(7, 30_000),
    }
    rows = [(i, t, "clash") for i, t in texts.items()] + [(None, shared, "clash")]
    first = {}
    for i in sorted(texts):
        words = _words(texts[i])
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for row in found:
        words = _words(texts.get(row.doc_id, shared))
        gone = set()
        for k in range(len(words) - 12 if row.doc_id else 0):
            if first[tuple(words[k : k + 13])] < row.doc_id:
                gone.update(range(k, k + 13))
        assert (row.n_words, row.n_removed) == (len(words), len(gone)), row.doc_id
        assert _words(row.text) == [w for k, w in enumerate(words) if k not in gone]
    assert {r.doc_id for r in found if r.text is None} == {4}
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_copies_join_edits_and_leave_others(spark):
    texts, groups = {}, {}
    for g in range(12):
        words = _prose(g, 200).split()
        for c in range(5):
            copy = list(words)
            if c:
                copy[40 * c] = f"changed{c}"
            texts[10 * g + c] = " ".join(copy)
            groups[10 * g + c] = 10 * g
    texts |= {200: None, 201: "", 202: " ", 203: "two words", 204: "Two  words", 205: "other pair"}
    groups |= {200: 200, 201: 201, 202: 202, 203: 203, 204: 203, 205: 205}
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, texts[0], "x"), (0, texts[0], "x")]
    found = near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.class_id for r in found if r.doc_id is not None} == groups
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.class_id) for r in found)
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_copies_are_found_among_many_texts_that_only_resemble_them(spark):
    shared = _prose(50, 100)
    texts, groups = {}, {}
    for g in range(40):
        own = _prose(400 + g, 20)
        for c in range(2):
            texts[10 * g + c] = f"{shared} {own} {_prose(500 + 2 * g + c, 1)}"
            groups[10 * g + c] = 10 * g
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA)
    for slice_rows in (1000, 7):
        assert {r.doc_id: r.class_id for r in near_copies(frame, sketches=4, slice_rows=slice_rows).collect()} == groups


def test_leaks_need_question_and_answer(spark):
    items = [(i, f"{_prose(100 + i, 25).capitalize()}. {_prose(300 + i, 12).capitalize()}.") for i in range(20)] + [(90, None), (91, "...")]
    question = items[3][1].split(". ")[0]
    docs = [
        (1, f"{_prose(1, 500)} {items[0][1]} {_prose(2, 80)}", "x"), (2, items[1][1].upper(), "x"), (3, f"{_prose(3, 90)} {question}", "x"),
        (4, None, "x"), (5, "", "x"), (6, _prose(6, 3000), "x"), (None, items[0][1], "x"), (7, f"{items[4][1]} {items[5][1]}", "x"), (7, items[4][1], "x"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {(1, 0), (2, 1), (7, 4), (7, 5)}
    for at_once in (20_000, 7):
        found = benchmark_leaks(spark.createDataFrame(docs, SCHEMA), benchmark, items_per_index=at_once).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert benchmark_leaks(spark.createDataFrame(docs, SCHEMA), benchmark.limit(0)).count() == 0


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((15, 16))
    vectors = {i: (centres[i % 15] + draw.standard_normal(16) * 0.25).tolist() for i in range(150)}
    vectors |= {500 + i: vectors[0] for i in range(4)} | {600: [3 * x for x in vectors[1]]}
    odd = {700: None, 701: [0.0] * 16, 702: [float("nan")] * 16, 703: [None] * 16, 704: [float("inf")] + [0.0] * 15, 705: [1.0]}
    rows = list((vectors | odd).items()) + [(None, vectors[0]), (0, vectors[0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    ids = sorted(vectors)
    unit = np.array([vectors[i] for i in ids])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    component = np.array(ids)
    for _ in ids:
        component = np.minimum(component, np.where(close, component[None, :], 10**9).min(1))
    for slice_rows in (2000, 3):
        found = {r.vec_id: r for r in near_vectors(frame, slice_rows=slice_rows).collect()}
        assert len(found) == len(vectors) + len(odd) + 1
        assert [found[i].n_links for i in ids] == close.sum(1).tolist()
        assert [found[i].component_id for i in ids] == component.tolist()
        assert all(found[i].n_links == 0 and found[i].kept for i in odd)


def test_vectors_next_to_the_limit_are_measured_exactly(spark):
    angle = np.arccos(0.9)
    turned = {1: 0.0, 2: angle - 1e-7, 3: -angle - 1e-7}
    frame = spark.createDataFrame([(i, [np.cos(a).item(), np.sin(a).item()]) for i, a in turned.items()], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(frame).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (0, 3)}


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0, 0.0]), (4, [0.0, 3.0, 0.0]), (5, [1.0, 0.0, 0.0]), (6, [5.0]), (7, [2.0]), (8, [1.0, 0.0, 0.0, 0.0])]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (1, 6), 7: (1, 6), 8: (0, 8)}


def test_leaks_do_not_depend_on_how_items_are_dealt(spark):
    # Made-up benchmark items, each a question and an answer.
    draw = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    items = [(k, " ".join(draw.choices(words, k=12)) + "? " + " ".join(draw.choices(words, k=8))) for k in range(60)]
    docs = [(k, " ".join(draw.choices(words, k=30)) + " " + text + " " + " ".join(draw.choices(words, k=30))) for k, text in items[::3]]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    whole, dealt = (sorted(benchmark_leaks(*tables, items_per_index=n).collect()) for n in (1000, 7))
    assert whole == dealt
    assert {(r.doc_id, r.item_id) for r in whole} >= {(k, k) for k, _ in docs}
