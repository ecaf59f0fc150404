"""Near-duplicate documents by MinHash with tensored banding.

Each text becomes the set of its distinct shingles, four words each by default. Two small
collections of sub-keys, each over ``rows`` minhashes, are computed per set,
and every pair (left i, right j) forms one table key. ``tables`` sub-keys a
side thus give ``tables**2`` tables from ``2 * tables * rows`` minhashes, about
the square root of what separate bands need. A pair of similarity s meets in
some table with probability ``(1 - (1 - s**rows)**tables)**2``: 0.998 at 0.8
and over 0.9999 from 0.87 with the defaults.

Every candidate pair is confirmed on the full sets. Texts with equal sets form
one class, and only its smallest document goes on. Within a table key, members
are first compared with the key's smallest document. Where that leaves a key in
several components, all members of the key's left sub-key are compared in pairs
of blocks, each inside one task, which returns one link per member at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.blocks import block_pairs, least_reachable
from strata.llm.words import hashed_words, mix
from strata.operators.graph import connected_components
from strata.session import checkpoint_root

SHINGLE_WORDS = 4
PERCENT = 80
# A block holds about this many members and shingles.
BLOCK_MEMBERS = 512
BLOCK_SHINGLES = 1 << 21
_C = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each text, by runs of texts.

    A text of fewer words is one shingle; a null, empty or blank text has none.
    """
    for first, h, before in hashed_words(texts):
        n = max(0, len(h) - words + 1)
        joined = h[:n].copy()
        for k in range(1, words):
            joined = joined * _C + h[k : k + n]
        joined = mix(joined)
        sets = []
        for a, b in zip(before[:-1], before[1:]):
            if b - a >= words:
                sets.append(np.unique(joined[a : b - words + 1]))
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for x in h[a:b]:
                    whole = mix(whole * _C + x)
                sets.append(whole)
            else:
                sets.append(h[:0])
        yield first, sets


def _sub_keys(shingles: np.ndarray, starts: np.ndarray, tables: int, rows: int) -> np.ndarray:
    """(documents, 2 * tables) sub-keys, each a hash of ``rows`` minhashes."""
    draws = np.random.default_rng(7).integers(1, 2**63, 2 * tables * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.zeros((len(starts), 2 * tables), np.uint64)
    for k, draw in enumerate(draws):
        table = k // rows
        keys[:, table] = mix(keys[:, table] * _C + np.minimum.reduceat(shingles * draw, starts) + np.uint64(table))
    return keys


def _sign(batches: Iterator[pa.RecordBatch], tables: int, rows: int, words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in shingle_sets(batch.column(1), words):
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            prints = np.zeros((len(sets), 2), np.uint64)
            keys = np.zeros((len(sets), 2 * tables), np.uint64)
            if len(full):
                shingles = np.concatenate(sets)
                starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                prints[full, 0] = np.add.reduceat(mix(shingles), starts)
                prints[full, 1] = np.add.reduceat(mix(shingles ^ _C), starts)
                keys[full] = _sub_keys(shingles, starts, tables, rows)
            flat = keys.view(np.int64)
            lists = [
                pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(side).ravel()), tables).cast(pa.list_(pa.int64()))
                for side in (flat[:, :tables], flat[:, tables:])
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sets)), pa.array(sizes), pa.array(prints[:, 0].view(np.int64)),
                 pa.array(prints[:, 1].view(np.int64)), *lists],
                names=["doc_id", "n_shingles", "print_a", "print_b", "lefts", "rights"],
            )


def _shingle_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in shingle_sets(batch.column(1), words):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["doc_id", "shingles"],
            )


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets reach the similarity."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            at = np.minimum(np.searchsorted(y, x), len(y) - 1)
            both = int(np.count_nonzero(y[at] == x))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _shingles_of(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """(node, shingles) of the documents in ``nodes`` that have words."""
    wanted = docs.join(nodes.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    return (wanted.select("doc_id", "text").mapInArrow(partial(_shingle_rows, words=words), "node long, shingles binary")
            .filter(F.length("shingles") > 0))


def confirmed(docs: DataFrame, pairs: DataFrame, percent: int, words: int = SHINGLE_WORDS) -> DataFrame:
    """The pairs (src, dst) whose texts' shingle sets reach the similarity."""
    sets = _shingles_of(docs, pairs.select(F.explode(F.array("src", "dst")).alias("node")), words)
    a = sets.select(F.col("node").alias("src"), F.col("shingles").alias("a"))
    b = sets.select(F.col("node").alias("dst"), F.col("shingles").alias("b"))
    met = pairs.join(a, "src").join(b, "dst").select("src", "dst", "a", "b")
    return met.mapInArrow(partial(_similar, percent=percent), "src long, dst long").distinct()


def shared_shingles(a: list[np.ndarray], b: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Intersection sizes of every set in ``a`` with every set in ``b``."""
    values, column, count = np.unique(np.concatenate([*a, *b]), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(a) + len(b)), [len(s) for s in [*a, *b]])
    met = count[column] > 1
    column, owner = (np.cumsum(count > 1) - 1)[column[met]], owner[met]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(a), len(b)), np.int64)
    for start in range(0, int(np.count_nonzero(count > 1)), width):
        at = slice(*np.searchsorted(column, [start, start + width]))
        holds = np.zeros((len(a) + len(b), width), np.float32)
        holds[owner[at], column[at] - start] = 1
        shared += (holds[: len(a)] @ holds[len(a) :].T).astype(np.int64)
    return shared


def _join_blocks(table: pa.Table, percent: int) -> pa.Table:
    """Links that join what one pair of blocks connects, none longer than the blocks."""
    nodes, block = table["node"].to_numpy(), table["block"].to_numpy()
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
    src = dst = nodes[:0]
    if len(a) and len(b) and len(table["component"].unique()) > 1:
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        sizes = np.array([len(s) for s in sets])
        both = shared_shingles([sets[i] for i in a], [sets[i] for i in b])
        linked = 100 * both >= percent * (sizes[a][:, None] + sizes[b][None, :] - both)
        x, y = least_reachable(linked, nodes[a], nodes[b], low == high)
        src, dst = np.concatenate([nodes[a], nodes[b]]), np.concatenate([x, y])
    return pa.table({"src": pa.array(src[src != dst], pa.int64()), "dst": pa.array(dst[src != dst], pa.int64())})


def near_duplicates(docs: DataFrame, percent: int = PERCENT, tables: int = 10, rows: int = 3, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at least
    ``percent`` per cent Jaccard similarity between sets of ``words``-word
    shingles, ``kept`` marks that document.
    A text without words links with nothing. Rows that share an id count as one
    document and share a component. A row without an id is never linked: its
    component is null and it is kept. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = docs.mapInArrow(
        partial(_sign, tables=tables, rows=rows, words=words),
        "doc_id long, n_shingles long, print_a long, print_b long, lefts array<long>, rights array<long>",
    ).checkpoint()
    same_set = ["n_shingles", "print_a", "print_b"]
    usable = signed.filter("doc_id is not null and n_shingles > 0")
    classes = usable.groupBy(*same_set).agg(
        F.min("doc_id").alias("node"), F.min_by(F.struct("lefts", "rights"), "doc_id").alias("k")
    ).select(*same_set, "node", "k.*").checkpoint()

    numbers = F.array(*[F.lit(i) for i in range(tables)])
    entries = (
        classes.select("node", "lefts", "rights", F.explode(numbers).alias("i"))
        .select("node", F.col("lefts")[F.col("i")].alias("left"), "i", F.posexplode("rights").alias("j", "right"))
        .select("node", F.xxhash64("i", "j", "left", "right").alias("key"), (F.col("i") * tables + F.col("j")).alias("slot"))
    )
    met = entries.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most")
    members = entries.join(met.drop("most"), "key").checkpoint()

    stars = members.filter("least < node").select(F.col("least").alias("src"), F.col("node").alias("dst")).distinct().checkpoint()
    links = confirmed(docs, stars, percent, words).checkpoint()
    parts = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)

    labelled = members.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = labelled.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi")
    left = F.floor(F.col("slot") / tables).cast("int")
    rivals = (
        labelled.join(split.select("key"), "key", "left_semi").select("node", "component", left.alias("i")).distinct()
        .join(classes.select("node", "n_shingles", "lefts"), "node")
        .select("node", "component", "n_shingles", "i", F.col("lefts")[F.col("i")].alias("left")).checkpoint()
    )
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("n_shingles") / BLOCK_SHINGLES))
    more = (
        block_pairs(rivals, ["i", "left"], "node", blocks).drop("n_shingles").join(_shingles_of(docs, rivals, words), "node")
        .groupBy("i", "left", "low", "high").applyInArrow(lambda table: _join_blocks(table, percent), "src long, dst long")
        .distinct().checkpoint()
    )
    if not more.isEmpty():
        links = links.unionByName(more)
        parts = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)

    home = classes.select(*same_set, "node").join(parts, "node", "left").select(
        *same_set, F.coalesce("component", "node").alias("component_id"))
    return signed.select("doc_id", *same_set).join(home, same_set, "left").select(
        "doc_id", "n_shingles",
        F.expr("if(doc_id is null, null, coalesce(component_id, doc_id))").alias("component_id"),
        F.expr("doc_id is null or doc_id = coalesce(component_id, doc_id)").alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row for each near-duplicate group, the one of the smallest id.

    Rows that share an id count as one document, so one of them stays. Rows
    without an id all stay.
    """
    first = near_duplicates(docs, percent, words=words).filter("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.filter("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.filter("doc_id is null")).select(docs.columns)
