"""Near duplicates and tool calls against brute force on small rows."""

from __future__ import annotations

import json

import pytest

import itertools

import numpy as np

import corpus_pipeline
from strata.llm.near_duplicates import keep_one_of_each, near_duplicates
from strata.llm.tool_calls import chain_depths, link_tool_calls
from strata.llm.vector_duplicates import near_duplicate_vectors


def smallest_reachable(ids, linked) -> dict:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_documents_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = []
    for group in range(12):
        base = [f"g{group}w{k}" for k in range(60)]
        for _ in range(8):
            text = list(base)
            for k in rng.integers(0, 60, rng.integers(0, 5)):
                text[k] = f"new{rng.integers(1000)}"
            rows.append((len(rows) * 3, " ".join(text)))
    sets = {i: {tuple(t.split()[k : k + 4]) for k in range(57)} for i, t in rows}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    wanted = smallest_reachable(sets, linked)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == wanted
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_documents(odd_docs, no_docs):
    found = {(r.doc_id, r.n_shingles): r for r in near_duplicates(odd_docs).collect()}
    assert found[5, found_size(found, 5)].component_id == 1
    assert all(found[i, 0].component_id == i for i in (2, 3, 4))
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([None, 1, 10, 2, 3, 4, 7, 8, 9], key=str)
    assert near_duplicates(no_docs).count() == 0


def found_size(found, doc_id) -> int:
    return next(n for i, n in found if i == doc_id)


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(15, 16))
    rows = [(i, [float(x) for x in base[i % 15] + rng.normal(size=16) * 0.12 * (i % 4)], i % 2) for i in range(300)]
    rows += [(900, rows[0][1], 0), (901, None, 0), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, rows[0][1], None), (None, rows[0][1], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    units = {i: (np.array(v) / np.linalg.norm(v), lab) for i, v, lab in rows[:301]}
    linked = [(a, b) for a, b in itertools.combinations(units, 2) if units[a][1] == units[b][1] and units[a][0] @ units[b][0] >= 0.98]
    wanted = smallest_reachable([r[0] for r in rows if r[0] is not None], linked)
    found = near_duplicate_vectors(vectors, cell_size=20).collect()
    assert {r.vec_id: r.component_id for r in found if r.vec_id is not None} == wanted
    assert {r.vec_id: r.n_links for r in found if r.vec_id is not None} == {i: sum(i in pair for pair in linked) for i in wanted}
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_vectors_meet_across_far_apart_cells(spark):
    angles = np.random.default_rng(8).uniform(0, 2 * np.pi, 600)
    units = np.stack([np.cos(angles), np.sin(angles)], 1)
    vectors = spark.createDataFrame([(i, u, 0) for i, u in enumerate(units.tolist())], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(vectors, cell_size=200).collect()}
    assert found == dict(enumerate(((units @ units.T >= 0.98).sum(1) - 1).tolist()))


def test_longer_shingles_keep_texts_that_differ_in_two_words(spark):
    words = [f"w{k}" for k in range(80)]
    other = ["new" if k in (25, 55) else w for k, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert keep_one_of_each(docs).count() == 1
    assert corpus_pipeline.near_duplicates(spark, docs, "").count() == 2


def test_tool_calls(spark):
    # Conversations made up for this test.
    def call(i, name, arguments):
        return '{"tool_calls": [{"id": "%s", "name": "%s", "arguments": %s}]}' % (i, name, arguments)

    rows = [
        (1, 0, "user", "hello", "x"), (1, 1, "assistant", call("b", "add", '{"y": "$a", "x": 1}'), "x"), (1, 2, "assistant", call("a", "add", '{"x": "1", "y": 2}'), "x"),
        (1, 3, "tool", '{"tool_call_id": "a", "content": "3"}', "x"), (1, 4, "tool", '{"tool_call_id": "a", "content": "4"}', "x"),
        (1, 5, "assistant", call("a", "other", "{}"), "x"), (1, 6, "assistant", "not { json", "x"), (1, 7, "assistant", None, "x"),
        (2, 1, "assistant", call("p", "add", '{"x": "$q", "y": 1}'), "x"), (2, 2, "assistant", call("q", "add", '{"x": "$p", "y": 1}'), "x"),
        (None, 1, "assistant", call("z", "add", "{}"), "x"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    found = {(r.conv_id, r.call_id): r for r in link_tool_calls(messages, {"add": {"x": ("integer", True), "y": ("integer", True)}}).collect()}
    assert set(found) == {(1, "a"), (1, "b"), (2, "p"), (2, "q")}
    assert (found[1, "a"].depth, found[1, "a"].result_turn, found[1, "a"].faults) == (0, 3, ["x is not integer"])
    assert (found[1, "b"].depth, found[1, "b"].result_turn, found[1, "b"].faults) == (1, None, [])
    assert found[1, "b"].json == '{"arguments":{"x":1,"y":"$a"},"id":"b","name":"add","result":null}'
    assert found[2, "p"].depth is None and found[2, "q"].depth is None
    assert link_tool_calls(messages.limit(0), {}).count() == 0


def test_arguments_that_json_cannot_hold_are_faults(spark):
    # Tool arguments made up for this test: half a surrogate pair, deep nesting, numbers that are not finite.
    odd = ['{"x":"\\ud800"}', "[" * 200_000 + "]" * 200_000, '{"x":NaN}', '{"x":1e999}', "{broken", None, '{"x":"\\ud83d\\ude00"}']
    rows = [(i, 1, "assistant", json.dumps({"tool_calls": [{"id": "a", "name": "say", "arguments": text}]})) for i, text in enumerate(odd)]
    found = link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), {"say": {"x": ("string", True)}}).collect()
    assert {r.conv_id: r.faults for r in found} == {i: ["arguments are not an object"] for i in range(6)} | {6: []}
    for r in found:
        kept = json.loads(r.json, parse_constant=pytest.fail)["arguments"]
        assert kept == ({"x": "\U0001f600"} if r.conv_id == 6 else odd[r.conv_id])


def test_chain_depths():
    long = {str(i): {str(i - 1)} if i else set() for i in range(5000)}
    assert chain_depths(long) == {str(i): i for i in range(5000)}
    mixed = {"a": set(), "b": {"a"}, "c": {"a", "b"}, "p": {"q"}, "q": {"p"}, "after": {"p", "a"}, "self": {"self"}}
    assert chain_depths(mixed) == {"a": 0, "b": 1, "c": 2}
