"""Language-model scores from a Bloom filter that holds n-gram counts by their logarithm.

An n-gram seen c times enters the filter once for each power of two up to c.
Probing it at level 1, 2, ... until a probe fails gives its count to within a
factor of two. A text's score sums log10 of bigram probabilities smoothed by
unigrams, all read from the filter.

The filter consists of slices by n-gram hash. Each slice is sized by the distinct
n-grams counted for it, with ``ENTRY_BITS`` bits for each of their levels, so about
1 % of probes for absent n-grams succeed however large the corpus is. A filter
small enough is broadcast. A larger one stays distributed: texts send the
n-grams they hold to the slices and get their levels back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import hashed_words, mix
from strata.session import checkpoint_root

_U = np.uint64
END = _U(0x2545F4914F6CDD1D)
_C = _U(0x9E3779B97F4A7C15)
SLICE_BITS_LOG = 10
SLICES = 1 << SLICE_BITS_LOG
PROBES = 3
ENTRY_BITS = 12
# N-grams that a task gathers before it counts and sends them.
GATHERED = 1 << 21


def _sequences(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first, tokens with an end after each text, tokens before each text)."""
    for first, words, before in hashed_words(texts):
        yield first, np.insert(words, before[1:], END), before + np.arange(len(before))


def _bigrams(tokens: np.ndarray) -> np.ndarray:
    """The bigram ending at each token; a text begins after an end."""
    left = np.append(END, tokens[:-1])[: len(tokens)]
    return mix(left * _C + tokens) & ~_U(0xFFFF)


def _parcels(tokens: list[np.ndarray], pairs: list[np.ndarray]) -> pa.RecordBatch:
    columns: list[list] = [[], [], [], []]
    for order, keys in ((1, tokens), (2, pairs)):
        found, count = np.unique(np.concatenate(keys), return_counts=True)
        cut = np.searchsorted(found >> _U(64 - SLICE_BITS_LOG), np.arange(SLICES + 1))
        # A bigram's two lowest bytes are zero and are not sent.
        raw = np.ascontiguousarray(found.view(np.uint8).reshape(-1, 8)[:, 0 if order == 1 else 2 :])
        count = count.astype(np.uint32)
        for s in np.flatnonzero(np.diff(cut)).tolist():
            a, b = cut[s], cut[s + 1]
            for column, value in zip(columns, (s, order, raw[a:b].tobytes(), count[a:b].tobytes())):
                column.append(value)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary()), pa.array(columns[3], pa.binary())],
        names=["slice", "n", "ngrams", "counts"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens: list[np.ndarray] = []
    pairs: list[np.ndarray] = []
    held = 0
    for batch in batches:
        for _, own, _ in _sequences(batch.column(0)):
            tokens.append(own)
            pairs.append(_bigrams(own))
            held += len(own)
            if held >= GATHERED:
                yield _parcels(tokens, pairs)
                tokens, pairs, held = [], [], 0
    if held:
        yield _parcels(tokens, pairs)


def _place(keys: np.ndarray, level: int, probe: int, size: int | np.ndarray) -> np.ndarray:
    """The bit of each n-gram's level in its slice of ``size`` bits."""
    return (mix(keys + _U(level * PROBES + probe + 1) * _C) % np.asarray(size, np.uint64)).astype(np.int64)


def _merge(table: pa.Table, slice_bytes: int) -> pa.Table:
    """Sum one slice's counts; return its part of the filter, then its tokens with their counts.

    The part has ``slice_bytes`` bytes, or more where its n-grams need them.
    """
    summed = []
    tokens = counts = np.zeros(0, np.int64)
    order = table["n"].to_numpy()
    for n in (1, 2):
        rows = np.flatnonzero(order == n)
        if not len(rows):
            continue
        part = table.take(pa.array(rows))
        raw = np.frombuffer(b"".join(part["ngrams"].to_pylist()), np.uint8).reshape(-1, 8 if n == 1 else 6)
        keys = np.zeros((len(raw), 8), np.uint8)
        keys[:, 0 if n == 1 else 2 :] = raw
        found, place = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
        count = np.bincount(place, np.frombuffer(b"".join(part["counts"].to_pylist()), np.uint32)).astype(np.int64)
        if n == 1:
            tokens, counts = found.view(np.int64), count
        summed.append((found, count))
    entries = sum(int(np.frexp(count)[1].sum()) for _, count in summed)
    held = np.zeros(max(slice_bytes, -(-entries * ENTRY_BITS // 8)) * 8, bool)
    for found, count in summed:
        level, left, much = 1, found, count
        while len(left):
            for probe in range(PROBES):
                held[_place(left, level, probe, len(held))] = True
            more = much >= 1 << level
            left, much, level = left[more], much[more], level + 1
    number = table["slice"][0].as_py()
    return pa.table({
        "slice": pa.array(np.full(len(tokens) + 1, number)), "token": pa.array([None, *tokens.tolist()], pa.int64()),
        "count": pa.array([None, *counts.tolist()], pa.int64()),
        "bits": pa.array([np.packbits(held, bitorder="little").tobytes()] + [None] * len(tokens), pa.binary())})


class Counts:
    """Bigram probabilities from approximate n-gram counts, whose source a subclass gives."""

    def __init__(self, total: int, distinct: int):
        self.total, self.distinct = total, distinct

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """How many powers of two, from 1 on, the count of each n-gram reaches."""
        raise NotImplementedError

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Approximate count of each n-gram: 0, 1, then the middle of a power of two."""
        levels = self.levels(keys).astype(np.int64)
        return np.where(levels < 2, levels, 1.4 * 2.0 ** (levels - 1))

    def log_probabilities(self, tokens: np.ndarray, weight: float = 20.0) -> np.ndarray:
        """log10 P(token | token before it), a bigram share smoothed by the unigram share."""
        distinct, place = np.unique(tokens, return_inverse=True)
        one = self.counts(distinct)[place]
        share = (one + 0.5) / (self.total + 0.5 * (self.distinct + 1))
        before = np.append(self.counts(np.array([END])), one[:-1])[: len(tokens)]
        both = np.minimum(self.counts(_bigrams(tokens)), np.minimum(before, one))
        return np.log10((both + weight * share) / (before + weight))


class CountFilter(Counts):
    """Reads counts from the filter's bytes, whose slices have ``sizes`` bytes (all the same if not given)."""

    def __init__(self, data: bytes, total: int, distinct: int, sizes: np.ndarray | None = None):
        super().__init__(total, distinct)
        self.data = np.frombuffer(data, np.uint8)
        self.bits = (np.full(SLICES, len(data) // SLICES) if sizes is None else sizes).astype(np.int64) * 8
        self.begin = np.cumsum(self.bits) - self.bits

    def levels(self, keys: np.ndarray) -> np.ndarray:
        levels = np.zeros(len(keys), np.int64)
        part = (keys >> _U(64 - SLICE_BITS_LOG)).astype(np.int64)
        left, level = np.flatnonzero(self.bits[part]), 1
        while len(left) and level < 64:
            for probe in range(PROBES):
                place = self.begin[part[left]] + _place(keys[left], level, probe, self.bits[part[left]])
                left = left[(self.data[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1]
            levels[left] = level
            level += 1
        return levels


class KnownCounts(Counts):
    """Counts of sorted n-grams whose levels were looked up before."""

    def __init__(self, keys: np.ndarray, levels: np.ndarray, total: int, distinct: int):
        super().__init__(total, distinct)
        self.keys, self.known = keys, levels

    def levels(self, keys: np.ndarray) -> np.ndarray:
        return self.known[np.searchsorted(self.keys, keys)]


SCORED = "uid long, doc_id long, n_tokens long, n_known long, base_score double, score double, rest array<long>"


def _scores(uid: int, ids: pa.Array, tokens: np.ndarray, before: np.ndarray, reader: Counts, head: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Scores of a run of texts, the base score without the tokens in ``rest``."""
    known, counts = head
    below = np.log10(reader.total + 0.5 * (reader.distinct + 1))
    starts, n = before[:-1], np.diff(before)
    at = np.minimum(np.searchsorted(known, tokens), max(0, len(known) - 1))
    hit = known[at] == tokens if len(known) else np.zeros(len(tokens), bool)
    exact = np.where(hit, np.log10(np.where(hit, counts[at] if len(known) else 0, 1) + 0.5), 0.0)
    rest = tokens[~hit].view(np.int64)
    cut = np.append(0, np.cumsum(~hit))[before].astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(uid + np.arange(len(n))), ids, pa.array(n),
         pa.array(np.add.reduceat(hit.astype(np.int64), starts)), pa.array(np.add.reduceat(exact, starts) - n * below),
         pa.array(np.add.reduceat(reader.log_probabilities(tokens), starts)),
         pa.ListArray.from_arrays(pa.array(cut), pa.array(rest))],
        names=["uid", "doc_id", "n_tokens", "n_known", "base_score", "score", "rest"])


def _score(batches: Iterator[pa.RecordBatch], model, head) -> Iterator[pa.RecordBatch]:
    reader = CountFilter(*model.value)
    uid = TaskContext.get().partitionId() << 40
    for batch in batches:
        for first, tokens, before in _sequences(batch.column(1)):
            n = len(before) - 1
            yield _scores(uid, batch.column(0).slice(first, n), tokens, before, reader, head.value)
            uid += n


ASKED = "run long, slice long, data binary, doc_ids array<long>, sizes array<long>"


def _held(tokens: np.ndarray) -> np.ndarray:
    """The sorted distinct n-grams whose counts the scores of ``tokens`` need."""
    return np.unique(np.concatenate([[END], tokens, _bigrams(tokens)]))


def _questions(run: int, ids: list[pa.Array], tokens: list[np.ndarray], sizes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The n-grams of a run of texts by slice, then one row with the run itself."""
    own, length = np.concatenate(tokens), np.concatenate(sizes)
    keys = _held(own)
    cut = np.searchsorted(keys >> _U(64 - SLICE_BITS_LOG), np.arange(SLICES + 1))
    parts = np.flatnonzero(np.diff(cut))
    lists = pa.list_(pa.int64())
    names = ["run", "slice", "data", "doc_ids", "sizes"]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(parts), run)), pa.array(parts), pa.array([keys[cut[s] : cut[s + 1]].tobytes() for s in parts], pa.binary()),
         pa.nulls(len(parts), lists), pa.nulls(len(parts), lists)], names=names)
    packed = pa.compress(own.tobytes(), "zstd", asbytes=True)
    yield pa.RecordBatch.from_arrays(
        [pa.array([run], pa.int64()), pa.nulls(1, pa.int64()), pa.array([packed], pa.binary()),
         pa.ListArray.from_arrays(pa.array([0, len(length)], pa.int32()), pa.concat_arrays(ids)), pa.array([length], lists)], names=names)


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = TaskContext.get().partitionId() << 40
    ids: list[pa.Array] = []
    tokens: list[np.ndarray] = []
    sizes: list[np.ndarray] = []
    held = 0
    for batch in batches:
        for first, own, before in _sequences(batch.column(1)):
            ids.append(batch.column(0).slice(first, len(before) - 1))
            tokens.append(own)
            sizes.append(np.diff(before))
            held += len(own)
            if held >= GATHERED:
                yield from _questions(run, ids, tokens, sizes)
                run += sum(map(len, ids))
                ids, tokens, sizes, held = [], [], [], 0
    if held:
        yield from _questions(run, ids, tokens, sizes)


def _answer(asked: pa.Table, part: pa.Table) -> pa.Table:
    """The levels of all n-grams asked of one slice."""
    sizes = np.zeros(SLICES, np.int64)
    data = part["bits"][0].as_py() if len(part) else b""
    if len(part):
        sizes[part["slice"][0].as_py()] = len(data)
    reader = CountFilter(data, 0, 0, sizes)
    levels = [reader.levels(np.frombuffer(keys.as_buffer(), np.uint64)).astype(np.uint8).tobytes() for keys in asked["data"]]
    return pa.table({"run": asked["run"], "slice": asked["slice"], "data": pa.array(levels, pa.binary())})


def _score_run(table: pa.Table, total: int, distinct: int, head) -> pa.Table:
    """Scores of one run of texts from the levels that its slices returned."""
    table = table.sort_by("slice")
    *levels, packed = table["data"].to_pylist()
    sizes = np.array(table["sizes"][-1].as_py(), np.int64)
    tokens = np.frombuffer(pa.decompress(packed, int(sizes.sum()) * 8, "zstd", asbytes=True), np.uint64)
    reader = KnownCounts(_held(tokens), np.frombuffer(b"".join(levels), np.uint8), total, distinct)
    ids = pa.array(table["doc_ids"][-1].as_py(), pa.int64())
    return pa.Table.from_batches([_scores(table["run"][-1].as_py(), ids, tokens, np.append(0, np.cumsum(sizes)), reader, head.value)])


def _score_by_slice(docs: DataFrame, filled: DataFrame, total: int, distinct: int, head) -> DataFrame:
    """What ``_score`` returns, with the filter's slices left where they are."""
    asked = docs.mapInArrow(_ask, ASKED).checkpoint()
    answers = (asked.filter("slice is not null").select("run", "slice", "data").groupBy("slice").cogroup(filled.groupBy("slice"))
               .applyInArrow(_answer, "run long, slice long, data binary"))
    return (asked.filter("slice is null").unionByName(answers, allowMissingColumns=True).groupBy("run")
            .applyInArrow(lambda table: _score_run(table, total, distinct, head), SCORED))


def score_texts(docs: DataFrame, training: DataFrame, filter_mb: int = 64, head_tokens: int = 400_000, broadcast_mb: int = 128) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    The tokens of a text are its words, A-Z as a-z, and one end, so a null or
    empty text is its end alone. ``base_score`` is the exact unigram score with
    half a count added to every training token and to one unseen; ``score`` is
    the filter's. Exact counts of at most ``head_tokens`` frequent tokens are
    broadcast, all others are joined. Without training texts every score is
    that of unseen tokens. Other columns are ignored.

    The filter has ``filter_mb`` megabytes, or as many more as the n-grams need.
    Above ``broadcast_mb`` it is not broadcast but joined, with the same scores.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    slice_bytes = (filter_mb << 20) // SLICES
    merged = (training.select("text").mapInArrow(_count, "slice long, n long, ngrams binary, counts binary")
              .groupBy("slice").applyInArrow(lambda table: _merge(table, slice_bytes), "slice long, token long, count long, bits binary")
              .checkpoint())
    tokens = merged.filter("token is not null").select("token", "count")
    total, distinct = tokens.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()

    filled = merged.filter("bits is not null").select("slice", "bits")
    powers = tokens.groupBy(F.floor(F.log2("count") * 4).alias("size")).count().orderBy(F.desc("size")).collect()
    held, least = 0, None
    for size, n in powers:
        held += n
        if held > head_tokens:
            break
        least = size
    head = tokens.filter(F.floor(F.log2("count") * 4) >= (least if least is not None else 10**6)).toArrow()
    keys = head["token"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    common = spark.sparkContext.broadcast((keys[order], head["count"].to_numpy()[order]))

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    sizes = np.zeros(SLICES, np.int64)
    for row in filled.select("slice", F.length("bits").alias("size")).collect():
        sizes[row.slice] = row.size
    if sizes.sum() <= broadcast_mb << 20:
        data, begin = bytearray(int(sizes.sum())), np.cumsum(sizes) - sizes
        for row in filled.toLocalIterator():
            data[begin[row.slice] : begin[row.slice] + sizes[row.slice]] = row.bits
        shared = spark.sparkContext.broadcast((bytes(data), total, distinct, sizes))
        scored = texts.mapInArrow(partial(_score, model=shared, head=common), SCORED).checkpoint()
    else:
        scored = _score_by_slice(texts, filled, total, distinct, common).checkpoint()
    rare = scored.select("uid", F.explode("rest").alias("token")).groupBy("uid", "token").agg(F.count("*").alias("times"))
    found = (rare.join(tokens, "token", "left").groupBy("uid").agg(
        F.sum(F.expr("if(count is null, 0, times)")).alias("more_known"),
        F.sum(F.expr("times * log10(coalesce(count, 0) + 0.5D)")).alias("more_score")))
    return scored.drop("rest").join(found, "uid", "left").select(
        "doc_id", "n_tokens", F.expr("n_known + coalesce(more_known, 0)").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        F.expr("base_score + coalesce(more_score, 0)").alias("base_score"), "score")
