"""Alignment of the tokens that two tokenizers make of the same text.

The places where tokens of both end together cut a text into groups. They are
found by divide and conquer: a shared end near the middle is located by
bisection, both halves are treated alike, and a part without a shared end is a
group. All texts of a batch, and all parts of one depth, are handled at a time.

Tokens that share bytes are linked. How often each pair of ids is linked in the
whole corpus tells which token of one vocabulary best stands for a token of the
other.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.byte_pairs import CodePointClasses, code_point_classes
from strata.llm.token_files import LibraryEncoder
from strata.llm.words import runs, text_buffer
from strata.session import new_workspace

SPACE = "▁"
# Memory for the words whose byte-level tokens a worker remembers.
REMEMBERED_BYTES = 75_000_000
# Links that a worker holds before it counts their pairs.
HELD_LINKS = 1 << 22
# Linked id pairs whose counts are sent to every worker, 17 bytes each; more are joined.
BROADCAST_PAIRS = 1 << 23
_FAR = np.int64(2**62)
_FLAG = np.dtype(np.uint8)


@dataclass(frozen=True)
class TokenizerPair:
    """Definitions of both tokenizers, and the bytes that each id stands for."""

    definition: str
    model: bytes
    bytes_a: tuple[bytes, ...]
    bytes_b: tuple[bytes, ...]
    classes: CodePointClasses


def _visible_bytes() -> dict[str, int]:
    """The character that spells each byte in a byte-level vocabulary: itself if it is printable Latin-1, else the next one from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_tokenizers(byte_level_file: str, piece_file: str) -> TokenizerPair:
    """Read a byte-level tokenizer (JSON) and a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    definition, model = Path(byte_level_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()
    entries, byte_of = json.loads(definition), _visible_bytes()
    names = {i: t for t, i in entries["model"]["vocab"].items()}
    bytes_a = {i: bytes(byte_of[c] for c in t) if set(t) <= byte_of.keys() else t.encode() for i, t in names.items()}
    bytes_a |= {t["id"]: t["content"].encode() for t in entries.get("added_tokens") or []}
    pieces = SentencePieceProcessor(model_proto=model)
    bytes_b = [bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace(SPACE, " ").encode()
               for i in range(pieces.get_piece_size())]
    return TokenizerPair(definition, model, tuple(bytes_a.get(i, b"") for i in range(max(bytes_a) + 1)), tuple(bytes_b), code_point_classes())


def spell(numbers: np.ndarray, starts: np.ndarray, strings: pa.Array) -> list[bytes]:
    """Each row's strings one behind the other, given their numbers and the count of numbers before each row and in all."""
    if not len(numbers):
        return [b""] * (len(starts) - 1)
    _, offsets, data = strings.take(pa.array(numbers)).buffers()
    cuts, body = np.frombuffer(offsets, np.int64, len(numbers) + 1)[starts].tolist(), memoryview(data)
    return [body[x:y].tobytes() for x, y in zip(cuts, cuts[1:])]


class PairEncoder:
    """Encodes texts with both tokenizers; made once per worker process."""

    def __init__(self, pair: TokenizerPair):
        from sentencepiece import SentencePieceProcessor

        self.bytes_a, self.bytes_b = (pa.array(side, pa.large_binary()) for side in (pair.bytes_a, pair.bytes_b))
        self.a = LibraryEncoder(pair.definition, pair.classes, special=False, memory=REMEMBERED_BYTES)
        self.b = SentencePieceProcessor(model_proto=pair.model)
        # Without a normalizer, byte-level tokens always spell their text.
        self.exact = json.loads(pair.definition).get("normalizer") is None

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both for a space and each text; none where they don't spell exactly that."""
        coded_a = self.a.encode([" " + t for t in texts])
        coded_b = [ids.view(np.uint32) for ids in self.b.encode(texts, num_threads=1, return_type="numpy")]
        raw = [(" " + t).encode() if t else None for t in texts]
        same = self._spelled(coded_b, self.bytes_b, raw)
        if not self.exact:
            same = [x and y for x, y in zip(same, self._spelled(coded_a, self.bytes_a, raw))]
        none = np.zeros(0, np.uint32)
        return [(a, b) if s else (none, none) for a, b, s in zip(coded_a, coded_b, same)]

    @staticmethod
    def _spelled(coded: list[np.ndarray], strings: pa.Array, raw: list[bytes | None]) -> list[bool]:
        """Whether each text's ids spell its bytes."""
        found = spell(np.concatenate(coded), _starts([len(ids) for ids in coded]), strings)
        return [x == y for x, y in zip(found, raw)]


_MADE: dict[str, PairEncoder] = {}


def pair_encoder(pair: TokenizerPair) -> PairEncoder:
    """This process's encoder for both tokenizers."""
    key = hashlib.sha256(pair.definition.encode() + pair.model).hexdigest()
    if key not in _MADE:
        _MADE.clear()
        _MADE[key] = PairEncoder(pair)
    return _MADE[key]


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the tokens of both sides that end together, in order.

    ``ends_a`` and ``ends_b`` are ascending end offsets over all texts;
    ``last_a`` and ``last_b`` are each text's last tokens, which end together.
    """
    found_a, found_b = [last_a], [last_b]
    # The token of B that ends at each offset, or -1.
    ending = np.full(int(ends_b[-1]) + 1 if len(ends_b) else 0, -1, np.int64)
    ending[ends_b] = np.arange(len(ends_b))
    # Parts, given by the tokens whose ends lie inside them.
    low, high = np.append(0, last_a[:-1] + 1), last_a - 1
    low_b, high_b = np.append(0, last_b[:-1] + 1), last_b - 1
    while True:
        inner = (low <= high) & (low_b <= high_b)
        low, high, low_b, high_b = low[inner], high[inner], low_b[inner], high_b[inner]
        if not len(low):
            return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))
        middle, cut, left, reach = (low + high) // 2, np.full(len(low), -1), np.arange(len(low)), 0
        while len(left):
            m = middle[left]
            first, last = np.maximum(low[left], m - reach), np.minimum(high[left], m + reach)
            sizes = last - first + 1
            begin = np.cumsum(sizes) - sizes
            near = np.repeat(first - begin, sizes) + np.arange(int(sizes.sum()))
            off = near - np.repeat(m, sizes)
            shared = ending[ends_a[near]] >= 0
            best = np.minimum.reduceat(np.where(shared, 2 * np.abs(off) + (off > 0), _FAR), begin)
            hit = best < _FAR
            cut[left[hit]] = (m + np.where(best & 1, best >> 1, -(best >> 1)))[hit]
            left = left[~hit & ((first > low[left]) | (last < high[left]))]
            reach = 4 * reach + 1
        has = cut >= 0
        low, high, low_b, high_b, cut = low[has], high[has], low_b[has], high_b[has], cut[has]
        cut_b = ending[ends_a[cut]]
        found_a.append(cut)
        found_b.append(cut_b)
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut - 1, high])
        low_b, high_b = np.concatenate([low_b, cut_b + 1]), np.concatenate([cut_b - 1, high_b])


def id_type(vocabulary: np.ndarray) -> np.dtype:
    """The smallest unsigned integers, of two or four bytes, that hold all ids of a vocabulary."""
    return np.dtype("<u2" if len(vocabulary) <= 1 << 16 else "<u4")


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1,
                                 [None, pa.py_buffer((values.itemsize * starts).astype(np.int32)), pa.py_buffer(values)])


def _values(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """(values of all rows, values before each row) of a binary column of integers."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if at[0] == at[-1]:
        return np.zeros(0, kind), np.zeros(len(at), np.int64)
    return np.frombuffer(data, kind, (at[-1] - at[0]) // kind.itemsize, at[0]), (at - at[0]) // kind.itemsize


def _starts(sizes: list[int]) -> np.ndarray:
    return np.append(0, np.cumsum(np.array(sizes, np.int64)))


def _align(batches: Iterator[pa.RecordBatch], pair: TokenizerPair) -> Iterator[pa.RecordBatch]:
    encoder = pair_encoder(pair)
    size_a, size_b = (np.array([len(t) for t in side], np.int64) for side in (pair.bytes_a, pair.bytes_b))
    for batch in batches:
        for x, y in runs(text_buffer(batch.column(1))[1]):
            part = batch.slice(x, y - x)
            coded = encoder.encode([t or "" for t in part.column(1).to_pylist()])
            a, b = (np.concatenate([c[side] for c in coded]) for side in (0, 1))
            at_a, at_b = (_starts([len(c[side]) for c in coded]) for side in (0, 1))
            full = np.diff(at_a) > 0
            cut_a, cut_b = shared_cuts(np.cumsum(size_a[a]), np.cumsum(size_b[b]), at_a[1:][full] - 1, at_b[1:][full] - 1)
            ends_a, ends_b = np.zeros(len(a), _FLAG), np.zeros(len(b), _FLAG)
            ends_a[cut_a], ends_b[cut_b] = 1, 1
            yield pa.RecordBatch.from_arrays(
                [part.column(0), _binary(a.astype(id_type(size_a)), at_a), _binary(b.astype(id_type(size_b)), at_b), _binary(ends_a, at_a), _binary(ends_b, at_b)],
                names=["doc_id", "a_ids", "b_ids", "a_ends", "b_ends"])


def align_texts(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """(doc_id, a_ids, b_ids, a_ends, b_ends), one row per row of ``docs``.

    The texts are encoded behind a space, without special tokens, whose strings
    are ordinary text. The ids are little-endian unsigned integers, of two bytes
    if that holds the vocabulary (``id_type``); a byte for each of them is 1 where
    a group ends. A text that is null or empty, or that a tokenizer alters, has no
    tokens. Other columns are ignored.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        partial(_align, pair=pair), "doc_id long, a_ids binary, b_ids binary, a_ends binary, b_ends binary")


def _links(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The pairs of ids of all links, in order: between two neighbouring ends of either side lies one token of each."""
    ends_a, ends_b = np.cumsum(size_a[a]), np.cumsum(size_b[b])
    # Which tokens end behind each byte: one of A (1), of B (2) or of both (3).
    ending = np.zeros(int(ends_a[-1]) if len(a) else 0, np.uint8)
    ending[ends_a - 1] = 1
    ending[ends_b - 1] |= 2
    ending = ending[ending > 0]
    of_a, of_b = ending & 1, ending >> 1
    return a[np.cumsum(of_a, dtype=np.int64) - of_a].astype(np.int64) * len(size_b) + b[np.cumsum(of_b, dtype=np.int64) - of_b]


def _parts(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about a quarter of a million tokens."""
    for batch in batches:
        for x, y in runs(4 * _values(batch.column(1), kind)[1]):
            yield batch.slice(x, y - x)


def _count(batches: Iterator[pa.RecordBatch], size_a: np.ndarray, size_b: np.ndarray) -> Iterator[pa.RecordBatch]:
    _MADE.clear()  # this process may have encoded before, and needs that memory no more
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], names=["pair", "n"])

    for part in _parts(batches, id_type(size_a)):
        held.append(_links(_values(part.column(1), id_type(size_a))[0], _values(part.column(2), id_type(size_b))[0], size_a, size_b))
        if sum(map(len, held)) >= HELD_LINKS:
            yield counted()
    yield counted()


def _doc_pairs(batches: Iterator[pa.RecordBatch], size_a: np.ndarray, size_b: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(row, pair, times) of every text's different pairs."""
    for part in _parts(batches, id_type(size_a)):
        (a, at_a), (b, at_b) = _values(part.column(1), id_type(size_a)), _values(part.column(2), id_type(size_b))
        for k, row in enumerate(part.column(0).to_pylist()):
            pairs, n = np.unique(_links(a[at_a[k] : at_a[k + 1]], b[at_b[k] : at_b[k + 1]], size_a, size_b), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), row)), pa.array(pairs), pa.array(n.astype(np.int64))],
                                             names=["row", "pair", "times"])


def _group_texts(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, first_b: int) -> np.ndarray:
    """Numbers of the strings that spell all groups: an id with what follows it."""
    last_a, last_b = np.flatnonzero(ends_a), np.flatnonzero(ends_b)
    sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = 2 * a.astype(np.int64) + ends_a
    codes[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = first_b + 2 * b.astype(np.int64) + ends_b
    return codes


def _summarize(batches: Iterator[pa.RecordBatch], size_a: np.ndarray, size_b: np.ndarray, counts: Broadcast | None) -> Iterator[pa.RecordBatch]:
    _MADE.clear()  # as for counting
    strings = pa.array([b"%d%s" % (i, after) for n, end in ((len(size_a), b"|"), (len(size_b), b";")) for i in range(n) for after in (b",", end)],
                       pa.large_binary())
    for part in _parts(batches, id_type(size_a)):
        (a, at_a), (b, at_b), (ends_a, _), (ends_b, _) = (
            _values(part.column(i), kind) for i, kind in enumerate((id_type(size_a), id_type(size_b), _FLAG, _FLAG), 1))
        texts = spell(_group_texts(a, b, ends_a, ends_b, 2 * len(size_a)), at_a + at_b, strings)
        n_a, n_b, n_groups = np.diff(at_a), np.diff(at_b), np.diff(np.searchsorted(np.flatnonzero(ends_a), at_a))
        columns = [part.column(5), part.column(0), pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(n_a + n_b - n_groups),
                   pa.array([hashlib.sha256(t[:-1]).hexdigest() if t else "" for t in texts])]
        names = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
        if counts is not None:
            pairs, times, best = counts.value
            at = np.searchsorted(pairs, _links(a, b, size_a, size_b))
            cut = _starts((n_a + n_b - n_groups).tolist())
            for name, values in (("n_best", best[at]), ("count_sum", times[at])):
                names.append(name)
                columns.append(pa.array(np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[cut])))
        yield pa.RecordBatch.from_arrays(columns, names=names)


def pair_counts(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """(pair, n, best): links of each pair of ids, and whether no other id of A is linked more often with its id of B.

    ``pair`` is the id of A times the size of B's vocabulary, plus the id of B.
    """
    size_a, size_b = (np.array([len(t) for t in side], np.int64) for side in (pair.bytes_a, pair.bytes_b))
    counts = (aligned.select("doc_id", "a_ids", "b_ids").mapInArrow(partial(_count, size_a=size_a, size_b=size_b), "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair") % len(size_b)))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment_report(docs: DataFrame, pair: TokenizerPair, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Numbers of tokens, groups and links of every text, and how common its links are.

    Columns: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256. ``n_best`` counts links whose pair is the most frequent one of
    its id of B in all ``docs``, ties included; ``count_sum`` adds up the
    frequencies. The digest is that of the groups as ``a1,a2|b1;a3|b2,b3``, empty
    for a text without tokens. Aligned texts are stored once. Up to
    ``broadcast_pairs`` different pairs are sent to the workers; beyond that, the
    texts' pairs are joined with their counts.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "alignment")
    size_a, size_b = (np.array([len(t) for t in side], np.int64) for side in (pair.bytes_a, pair.bytes_b))
    (align_texts(docs, pair).withColumn("row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(f"{folder}/texts"))
    aligned = spark.read.parquet(f"{folder}/texts")
    pair_counts(aligned, pair).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")
    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    result = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    if counts.count() <= broadcast_pairs:
        held = counts.toArrow().sort_by("pair")
        sent = spark.sparkContext.broadcast(tuple(held[name].to_numpy() for name in ("pair", "n", "best")))
        return aligned.mapInArrow(partial(_summarize, size_a=size_a, size_b=size_b, counts=sent), schema + ", n_best long, count_sum long").select(result)
    own = aligned.select("row", "a_ids", "b_ids").mapInArrow(partial(_doc_pairs, size_a=size_a, size_b=size_b), "row long, pair long, times long")
    sums = own.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    texts = aligned.mapInArrow(partial(_summarize, size_a=size_a, size_b=size_b, counts=None), schema)
    return texts.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select(result)
