"""Near-duplicate vectors: spherical k-means cells, blocked cosines within cells.

Equal vectors form one entry with a count. Each entry lies in its nearest cell
and visits every cell whose border is within half the longest chord of a link.
Of two linked vectors on either side of a border one is that near to it, so no
pair is missed; a pair is judged only in the first cell that both lie in or visit. Large
cells are cut into blocks, and each pair of blocks is one group of bounded size.
A group returns link counts and one edge per entry, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.blocks import block_pairs, least_reachable
from strata.operators.graph import connected_components
from strata.session import checkpoint_root

BLOCK = 2048


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows scaled to length one in double precision; all have the first row's size."""
    flat = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def spherical_means(units: np.ndarray, cells: int, rounds: int = 15) -> np.ndarray:
    """Unit centroids that group unit vectors by cosine."""
    draw = np.random.default_rng(11)
    means = units[draw.choice(len(units), min(cells, len(units)), replace=False)]
    for _ in range(rounds):
        near = (units @ means.T).argmax(1)
        sums = np.zeros_like(means)
        np.add.at(sums, near, units)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        means = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), means)
    return means


def _place(batches: Iterator[pa.RecordBatch], means: dict, least: float) -> Iterator[pa.RecordBatch]:
    """One row for each cell that an entry lies in or visits."""
    reach = np.sqrt(max(0.0, 1 - least) / 2)
    for batch in batches:
        label, size = batch.column(0).to_numpy(), pc.list_value_length(batch.column(3)).to_numpy()
        for name, length in sorted(set(zip(label.tolist(), size.tolist()))):
            part = batch.filter(pa.array((label == name) & (size == length)))
            units, own = _unit(part.column(3)), means.get((name, length))
            if own is None:
                inside = np.ones((len(part), 1), bool)
            else:
                near = units @ own.T
                apart = np.linalg.norm(own[:, None] - own[None], axis=2)
                inside = near.max(1, keepdims=True) - near <= reach * apart[near.argmax(1)] + 1e-9
            row, cell = np.nonzero(inside)
            visits = [np.flatnonzero(i).tolist() for i in inside]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), pa.array(np.full(len(row), length, np.int64)), pa.array(cell),
                 part.column(1).take(pa.array(row)), part.column(2).take(pa.array(row)),
                 pa.array([visits[i] for i in row], pa.list_(pa.int64())), pa.array([units[i].tobytes() for i in row], pa.binary())],
                names=["label", "size", "cell", "node", "copies", "cells", "unit"])


def _first_shared(visits: list[tuple[int, ...]], others: list[tuple[int, ...]], cell: int) -> np.ndarray:
    """Whether ``cell``, which all lists hold, is the first that each two visit lists share."""
    column = {v: i for i, v in enumerate(sorted({v for each in (*visits, *others) for v in each if v < cell}))}

    def lower(lists: list[tuple[int, ...]]) -> np.ndarray:
        holds = np.zeros((len(lists), len(column)), np.float32)
        for row, each in zip(holds, lists):
            row[[column[v] for v in each if v < cell]] = 1
        return holds

    return lower(visits) @ lower(others).T == 0


def _compare(table: pa.Table, least: float) -> pa.Table:
    """Link counts and joining edges of one pair of blocks."""
    low, high, cell = (table[c][0].as_py() for c in ("low", "high", "cell"))
    block, nodes, copies = table["block"].to_numpy(), table["node"].to_numpy(), table["copies"].to_numpy()
    units = np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64).reshape(len(nodes), -1)
    visits = [tuple(v) for v in table["cells"].to_pylist()]
    a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
    out_node, out_links, out_to = nodes[:0], copies[:0], nodes[:0]
    if len(a) and len(b):
        linked = (units[a] @ units[b].T >= least) & _first_shared([visits[i] for i in a], [visits[i] for i in b], cell)
        if low == high:
            np.fill_diagonal(linked, False)
        rows, columns = linked.any(1), linked.any(0)
        x, y = least_reachable(linked, nodes[a], nodes[b], low == high)
        out_node, out_links, out_to = nodes[a][rows], (linked @ copies[b])[rows], x[rows]
        if low != high:
            out_node = np.concatenate([out_node, nodes[b][columns]])
            out_links = np.concatenate([out_links, (copies[a] @ linked)[columns]])
            out_to = np.concatenate([out_to, y[columns]])
    return pa.table({"node": pa.array(out_node, pa.int64()), "links": pa.array(out_links, pa.int64()), "least": pa.array(out_to, pa.int64())})


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, sample: int = 20_000, cell_size: int = 1500) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label and size link at a cosine of ``least`` or more.
    ``n_links`` counts the other vectors linked, ``component_id`` is the smallest
    id reachable, ``kept`` marks that vector. A vector that is null, zero or
    holds null or non-finite parts, or whose label or id is null, links with
    nothing; a null id has a null component and is kept. Rows equal in id, label
    and vector count as one. Cells are fitted to at most ``sample`` vectors.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.expr("vec_id is not null and label is not null and size(embedding) > 0 "
                   "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    entries = (rows.filter(sound).distinct().groupBy("label", "embedding")
               .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint())
    total = entries.count()
    picked = entries.select("label", "embedding", "node").orderBy(F.xxhash64("node"), "node").limit(sample).toArrow().to_pylist()
    groups: dict[tuple[int, int], list] = {}
    for r in picked:
        groups.setdefault((r["label"], len(r["embedding"])), []).append(r["embedding"])
    means = {}
    for key, members in groups.items():
        cells = min(round(len(members) * total / max(1, len(picked)) / cell_size), len(members) // 20)
        if cells > 1:
            means[key] = spherical_means(_unit(pa.array(members)), cells)

    placed = entries.select("label", "node", "copies", "embedding").mapInArrow(
        partial(_place, means=means, least=least),
        "label long, size long, cell long, node long, copies long, cells array<long>, unit binary").checkpoint()
    cell = ["label", "size", "cell"]
    paired = block_pairs(placed, cell, "node", F.ceil(F.count("*") / F.lit(BLOCK)))
    met = paired.groupBy(*cell, "low", "high").applyInArrow(
        lambda table: _compare(table, least), "node long, links long, least long").checkpoint()
    edges = met.filter("node != least").select(F.col("node").alias("src"), F.col("least").alias("dst"))
    parts = connected_components(met.select("node"), edges)
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    found = entries.join(links, "node", "left").join(parts, "node", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return rows.join(found, ["label", "embedding"], "left").select(
        "vec_id", F.expr("if(vec_id is null, 0, coalesce(n_links, 0))").alias("n_links"),
        F.expr("if(vec_id is null, null, coalesce(component_id, vec_id))").alias("component_id"),
        F.expr("vec_id is null or vec_id = coalesce(component_id, vec_id)").alias("kept"))
