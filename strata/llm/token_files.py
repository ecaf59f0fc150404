"""Token ids in compressed shard files: one wavelet matrix per shard.

A shard holds the ids of consecutive documents as bit planes, highest bit
first, each plane stably parted by the one before it, with counts of set bits
every 512 positions. So a token can be read, counted or located without
unpacking the shard. Shards are rows of a Parquet folder in ascending document
order; Spark's writer commits them, so a lost executor leaves no half file.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.byte_pairs import CodePointClasses, WordCoder, code_point_classes

SHARD_TOKENS = 1 << 20
END_ID = 0
_HEAD = struct.Struct("<4sIQ")
_BLOCK = 512


def pack(ids: np.ndarray) -> bytes:
    """The wavelet matrix of unsigned ids."""
    ids = np.asarray(ids, np.uint32)
    levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    ids = ids.astype(np.uint16) if levels <= 16 else ids
    parts, zeros = [], []
    for level in range(levels - 1, -1, -1):
        bits = (ids & ids.dtype.type(1 << level)) != 0
        plane = np.packbits(bits, bitorder="little")
        plane = np.concatenate([plane, np.zeros(-len(plane) % 64, np.uint8)])
        ranks = np.cumsum(np.bitwise_count(plane.reshape(-1, 64)).sum(1, dtype=np.uint32), dtype=np.uint32)
        parts += [plane.tobytes(), np.append(np.uint32(0), ranks).astype(np.uint32).tobytes()]
        low = ids[~bits]
        zeros.append(len(low))
        ids = np.concatenate([low, ids[bits]])
    return _HEAD.pack(b"WVM1", levels, len(ids)) + np.array(zeros, np.uint64).tobytes() + b"".join(parts)


class WaveletMatrix:
    """Reads a packed shard."""

    def __init__(self, data: bytes | memoryview | pa.Buffer):
        mark, self.levels, self.size = _HEAD.unpack_from(data)
        if mark != b"WVM1":
            raise ValueError("not a wavelet matrix")
        at = _HEAD.size
        self.zeros = np.frombuffer(data, np.uint64, self.levels, at).astype(np.int64).tolist()
        at += 8 * self.levels
        blocks = -(-self.size // _BLOCK)
        self.planes, self.ranks = [], []
        for _ in range(self.levels):
            self.planes.append(np.frombuffer(data, np.uint8, blocks * 64, at))
            at += blocks * 64
            self.ranks.append(np.frombuffer(data, np.uint32, blocks + 1, at))
            at += 4 * (blocks + 1)

    def _ones(self, level: int, i: int) -> int:
        """Set bits of a plane before position i."""
        block, rest = divmod(i, _BLOCK)
        count = int(self.ranks[level][block])
        if rest:
            word = int.from_bytes(self.planes[level][block * 64 : block * 64 + 64].tobytes(), "little")
            count += (word & ((1 << rest) - 1)).bit_count()
        return count

    def __getitem__(self, i: int) -> int:
        value = 0
        for level in range(self.levels):
            bit = int(self.planes[level][i >> 3] >> (i & 7)) & 1
            ones = self._ones(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token before ``end`` lie below the last plane."""
        a, b = 0, end
        if token >> self.levels:
            return 0, 0
        for level in range(self.levels):
            x, y = self._ones(level, a), self._ones(level, b)
            a, b = (self.zeros[level] + x, self.zeros[level] + y) if token >> (self.levels - 1 - level) & 1 else (a - x, b - y)
        return a, b

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before position ``end`` (default: all)."""
        a, b = self._range(token, self.size if end is None else end)
        return b - a

    def locate(self, token: int, k: int) -> int:
        """Position of the token's k-th occurrence, from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        low, high = 0, self.size - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, middle + 1) > k else (middle + 1, high)
        return low

    def tokens(self) -> np.ndarray:
        """All ids, by undoing the planes from the last to the first."""
        ids = np.zeros(self.size, np.uint32)
        for level in range(self.levels - 1, -1, -1):
            bits = np.unpackbits(self.planes[level], count=self.size, bitorder="little").astype(bool)
            above = np.empty_like(ids)
            above[~bits] = ids[: self.zeros[level]]
            above[bits] = ids[self.zeros[level] :] | np.uint32(1 << (self.levels - 1 - level))
            ids = above
        return ids


class LibraryEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once while it is remembered.

    ``special``: whether strings of special tokens inside texts become these
    tokens, as is the library's default; such texts are encoded whole.
    """

    def __init__(self, definition: str, classes: CodePointClasses, special: bool = True, memory: int = 220_000_000):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(definition)
        self.model.encode_special_tokens = not special
        self.special = [t.content for t in self.model.get_added_tokens_decoder().values()] if special else []
        self.new_line = self._ids("\n")[0]
        self.words = WordCoder(classes, self._learn, memory)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """Ids of words, which are encoded as the lines of one text; white space by itself."""
        texts = [w.decode() for w in words]
        known = {t: self._ids(t).tobytes() for t in texts if t.isspace()}
        lines = [t for t in texts if t not in known]
        ids = self._ids("\n".join([*lines, ""]))
        raw, ends = ids.tobytes(), np.flatnonzero(ids == self.new_line).tolist()
        known.update((t, raw[4 * a : 4 * b]) for t, a, b in zip(lines, [0, *(e + 1 for e in ends)], ends))
        return [known[t] for t in texts]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        whole = {i for i, t in enumerate(texts) if any(s in t for s in self.special)}
        ids, starts = self.words.encode(["" if i in whole else t for i, t in enumerate(texts)])
        return [self._ids(t) if i in whole else ids[a:b] for i, (t, a, b) in enumerate(zip(texts, starts.tolist(), starts[1:].tolist()))]


_MADE: dict[str, LibraryEncoder] = {}


def library_encoder(definition: str, classes: CodePointClasses) -> LibraryEncoder:
    """This process's encoder for a tokenizer definition."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _MADE:
        _MADE.clear()
        _MADE[key] = LibraryEncoder(definition, classes)
    return _MADE[key]


def _shard(part: int, number: int, docs: list[int | None], coded: list[bytes]) -> pa.RecordBatch:
    sizes = [len(c) // 4 for c in coded]
    return pa.RecordBatch.from_arrays(
        [pa.array([part]), pa.array([number]), pa.array([sum(sizes)]), pa.array([docs], pa.list_(pa.int64())),
         pa.array([sizes], pa.list_(pa.int64())), pa.array([pack(np.frombuffer(b"".join(coded), np.uint32))], pa.binary())],
        names=["part", "shard", "n_tokens", "doc_ids", "sizes", "matrix"])


def _encode(batches: Iterator[pa.RecordBatch], definition: str, classes: CodePointClasses) -> Iterator[pa.RecordBatch]:
    encoder, part, number = library_encoder(definition, classes), TaskContext.get().partitionId(), 0
    docs: list[int | None] = []
    coded: list[bytes] = []
    held, end = 0, np.array([END_ID], np.uint32).tobytes()
    for batch in batches:
        for at in range(0, len(batch), 256):
            ids, texts = batch.column(0).slice(at, 256).to_pylist(), batch.column(1).slice(at, 256).to_pylist()
            for doc, own in zip(ids, encoder.encode([t or "" for t in texts])):
                docs.append(doc)
                coded.append(own.tobytes() + end)
                held += len(own) + 1
                if held >= SHARD_TOKENS:
                    yield _shard(part, number, docs, coded)
                    docs, coded, held, number = [], [], 0, number + 1
    if docs:
        yield _shard(part, number, docs, coded)


def write_token_files(docs: DataFrame, folder: str, definition: str) -> None:
    """Write all texts' ids, each text closed by id 0, in ascending ``doc_id`` order.

    A null or empty text is its end id alone. Rows without an id come first,
    rows that share an id follow each other. ``definition`` is the tokenizer's
    JSON, so executors need no file.
    """
    order = [F.col("doc_id"), F.xxhash64("text")]
    (docs.selectExpr("cast(doc_id as long) doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(partial(_encode, definition=definition, classes=code_point_classes()),
                 "part long, shard long, n_tokens long, doc_ids array<long>, sizes array<long>, matrix binary")
     .write.parquet(folder))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            begin, docs, sizes = batch.column(0)[k].as_py(), batch.column(1)[k].values, np.array(batch.column(2)[k].as_py(), np.int64)
            raw = memoryview(WaveletMatrix(batch.column(3)[k].as_buffer()).tokens().astype("<u4").tobytes())
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(raw[4 * (e - s) : 4 * e]) for s, e in zip(sizes.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [docs.cast(pa.int64()), pa.array(begin + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, unpacked from the files.

    ``start`` counts the ids of all documents before it over all shards.
    """
    files = spark.read.parquet(folder)
    before = F.sum("n_tokens").over(Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("part", "shard", "n_tokens").select("part", "shard", F.coalesce(before, F.lit(0)).alias("begin"))
    return files.join(F.broadcast(starts), ["part", "shard"]).select("begin", "doc_ids", "sizes", "matrix").mapInArrow(
        _digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
