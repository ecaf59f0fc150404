"""Byte-level BPE encoding and decoding of whole texts from a file of ranks.

Where words begin is found without regular expressions. Every code point has a
class, every class is a function from what came before it to what comes after
it, and an associative scan over these functions gives the state at each code
point. Each distinct word is merged once per worker and remembered; many new
words are merged at a time. The byte offset at which each token ends is kept,
so a text can be decoded in whole or in part.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.words import runs, text_buffer

# Memory for the words that a worker remembers; each takes some 200 bytes besides its own and its ids'.
REMEMBERED_BYTES = 100_000_000
# Longer words are merged one by one, with a heap.
_SHORT = 48
_NONE = np.int32(2**31 - 1)
# Parts the texts that are encoded together; no text can hold it.
_END = "\udfff"

# What a code point belongs to: a run, a joined space, or the rest of a contraction.
FRESH, LETTERS, DIGITS, OTHERS, SPACES, JOINED, LAST_TWO, LAST_ONE = range(8)
# Classes; white space and apostrophes are told apart by what follows them.
LETTER, DIGIT, OTHER, WHITE, SPACE_BEFORE_WORD, WHITE_BEFORE_WORD, SHORT_TAIL, LONG_TAIL, END = range(9)


def _after(state: int, kind: int) -> int:
    """The state behind a code point of a class."""
    if state == LAST_TWO:
        return LAST_ONE
    if state == LAST_ONE:
        return FRESH
    if kind in (SHORT_TAIL, LONG_TAIL) and state not in (OTHERS, JOINED):
        return LAST_ONE if kind == SHORT_TAIL else LAST_TWO
    return (LETTERS, DIGITS, OTHERS, SPACES, JOINED, FRESH, OTHERS, OTHERS, FRESH)[kind]


def _begins(state: int, kind: int) -> bool:
    """Whether a code point of a class begins a word."""
    goes_on = {LETTER: (LETTERS, JOINED, LAST_TWO, LAST_ONE), DIGIT: (DIGITS, JOINED), OTHER: (OTHERS, JOINED), WHITE: (SPACES,),
               SHORT_TAIL: (OTHERS, JOINED), LONG_TAIL: (OTHERS, JOINED)}
    return state not in goes_on.get(kind, ())


def _functions() -> tuple[np.ndarray, np.ndarray]:
    """All compositions of the classes' functions, and the table that composes two."""
    basic = list(dict.fromkeys([tuple(_after(s, k) for s in range(8)) for k in range(9)] + [tuple(range(8))]))
    known = list(basic)
    for f in known:  # grows while it is read, until nothing new comes up
        known += [h for h in dict.fromkeys(tuple(g[s] for s in f) for g in basic) if h not in known]
    number = {f: i for i, f in enumerate(known)}
    then = np.array([[number[tuple(g[s] for s in f)] for g in known] for f in known], np.uint32)
    return np.array(known, np.uint8), then


_APPLY, _THEN = _functions()
_FUNCTION_OF = np.array([_APPLY.tolist().index([_after(s, k) for s in range(8)]) for k in range(9)], np.uint32)
_IDENTITY = _APPLY.tolist().index(list(range(8)))
_BEGINS = np.array([[_begins(s, k) for k in range(9)] for s in range(8)])


def scan(kinds: np.ndarray) -> np.ndarray:
    """The state before each code point, by composing the functions blockwise."""
    n = len(kinds)
    width = max(1, int(n**0.5))
    blocks = -(-n // width)
    held = np.full(blocks * width, _IDENTITY, np.uint32)
    held[:n] = _FUNCTION_OF[kinds]
    held = np.ascontiguousarray(held.reshape(blocks, width).T)
    table, size = _THEN.ravel(), np.uint32(len(_THEN))
    for i in range(1, width):
        held[i] = table.take(held[i - 1] * size + held[i])
    entry = [FRESH]
    for whole in held[-1].tolist():
        entry.append(int(_APPLY[whole, entry[-1]]))
    after = _APPLY[held, np.array(entry[:-1], np.uint8)].T.ravel()[:n]
    return np.concatenate([np.array([FRESH], np.uint8), after[:-1]])


@dataclass(frozen=True)
class CodePointClasses:
    """Runs of code points that share a class: where each starts, and its class."""

    starts: tuple[int, ...]
    kinds: bytes

    def table(self) -> np.ndarray:
        return np.repeat(np.frombuffer(self.kinds, np.uint8), np.diff(np.append(self.starts, 0x110000)))


def code_point_classes() -> CodePointClasses:
    """Letters, digits and white space as the installed tokenizer library knows them, whose version of Unicode counts."""
    import tiktoken

    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (WHITE, r"\s")):
        reader = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        members = reader.decode(reader.encode_ordinary(every)).encode("utf-32-le")
        kinds[np.frombuffer(members, np.uint32)] = kind
    kinds[ord(_END)] = END
    starts = np.append(0, np.flatnonzero(np.diff(kinds)) + 1)
    return CodePointClasses(tuple(starts.tolist()), kinds[starts].tobytes())


class WordCoder:
    """Encodes texts word by word; ``learn`` gives the ids of new words, as 32-bit integers.

    Words are remembered until they fill ``memory`` bytes.
    """

    def __init__(self, classes: CodePointClasses, learn: Callable[[list[bytes]], list[bytes]], memory: int | None = None):
        self.memory = REMEMBERED_BYTES if memory is None else memory
        self.kinds = classes.table()
        self.learn = learn
        self.words: dict[bytes, bytes] = {}
        self.held = 0

    def _split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """All words, each text's followed by an end mark, and where the marks stand."""
        joined = _END.join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        raw = joined.encode("utf-8", "surrogatepass")
        kinds = self.kinds[points]
        white = kinds == WHITE
        last = np.flatnonzero(white[:-1] & ~white[1:] & (kinds[1:] != END))
        kinds[last] = np.where(points[last] == 32, SPACE_BEFORE_WORD, WHITE_BEFORE_WORD)
        quotes = np.flatnonzero(points == 39)
        tails = [joined[q + 1 : q + 3] for q in quotes.tolist()]
        kinds[quotes] = [SHORT_TAIL if t[:1] in ("s", "t", "m", "d") else LONG_TAIL if t in ("re", "ve", "ll") else OTHER for t in tails]
        first = np.flatnonzero(_BEGINS[scan(kinds), kinds])
        widths = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        begin = np.append((np.cumsum(widths) - widths)[first], len(raw))
        words = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(begin), pa.py_buffer(raw)])
        return words, np.flatnonzero(kinds[first] == END)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, ids before each text and in all)."""
        words, marks = self._split(texts)
        if self.held > self.memory:
            self.words.clear()
            self.held = 0
        self.words[_END.encode("utf-8", "surrogatepass")] = b""
        # Each word is looked up once, however often the texts hold it.
        places = words.dictionary_encode()
        distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.words.get, distinct))
        missing = [i for i, ids in enumerate(known) if ids is None]
        if missing:
            new = [distinct[i] for i in missing]
            learned = self.learn(new)
            self.words.update(zip(new, learned))
            self.held += sum(map(len, new)) + sum(map(len, learned)) + 200 * len(new)
            for i, ids in zip(missing, learned):
                known[i] = ids
        coded = pa.array(known, pa.large_binary()).take(places.indices)
        _, ends, ids = coded.buffers()
        before = np.frombuffer(ends, np.int64, len(coded) + 1) // 4
        return np.frombuffer(ids, "<u4", before[-1]), np.append(0, before[marks + 1])


@dataclass(frozen=True)
class ByteVocabulary:
    """Tokens by rank, and the classes of code points."""

    tokens: tuple[bytes, ...]
    classes: CodePointClasses

    @property
    def digest(self) -> str:
        return hashlib.sha256(repr((self.tokens, self.classes)).encode()).hexdigest()


def load_ranks(ranks_file: str) -> ByteVocabulary:
    """Read a file of ``base64(token) rank`` lines, ranks from 0 without gaps."""
    lines = [line.split() for line in Path(ranks_file).read_bytes().splitlines() if line]
    ranks = {int(rank): base64.b64decode(token) for token, rank in lines}
    return ByteVocabulary(tuple(ranks[i] for i in range(len(ranks))), code_point_classes())


class ByteEncoder:
    """Encodes and decodes; made once per worker process."""

    def __init__(self, vocabulary: ByteVocabulary):
        tokens = vocabulary.tokens
        self.rank = {t: i for i, t in enumerate(tokens)}
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.body = np.frombuffer(b"".join(tokens), np.uint8)
        self.at = np.cumsum(self.sizes) - self.sizes
        pairs = {}
        for token, i in self.rank.items():
            for cut in range(1, len(token)):
                left, right = self.rank.get(token[:cut]), self.rank.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        self.byte_ids = np.array([self.rank[bytes([b])] for b in range(256)], np.int32)
        self.coder = WordCoder(vocabulary.classes, self._merge)

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the tokens that pairs of tokens make together, or ``_NONE``."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], _NONE)

    def _merge_short(self, words: list[bytes]) -> list[bytes]:
        """Merge the lowest pair of every word, the leftmost of equals, until no word has one."""
        n, width = len(words), max(map(len, words))
        length = np.fromiter(map(len, words), np.int64, n)
        column = np.arange(width + 1)
        inside = column[:-1] < length[:, None]
        ids = np.full((n, width), -1, np.int32)
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        rank = np.full((n, width), _NONE, np.int32)
        paired = inside[:, 1:]
        rank[:, :-1][paired] = self._joined(ids[:, :-1][paired], ids[:, 1:][paired])
        after, before = np.tile(column + 1, (n, 1)), np.tile(column - 1, (n, 1))
        rows = np.arange(n)
        while len(rows):
            i = rank[rows].argmin(1)
            new = rank[rows, i]
            rows, i, new = rows[new != _NONE], i[new != _NONE], new[new != _NONE]
            gone = after[rows, i]
            following = after[rows, gone]
            ids[rows, i], ids[rows, gone] = new, -1
            rank[rows, gone] = rank[rows, i] = _NONE
            after[rows, i] = following
            more = following < length[rows]
            r, k, f = rows[more], i[more], following[more]
            before[r, f] = k
            rank[r, k] = self._joined(new[more], ids[r, f])
            earlier = before[rows, i]
            more = earlier >= 0
            r, p = rows[more], earlier[more]
            rank[r, p] = self._joined(ids[r, p], new[more])
        left = ids >= 0
        raw, ends = ids[left].astype("<u4").tobytes(), (4 * np.cumsum(left.sum(1))).tolist()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, word: bytes) -> bytes:
        """The same for one word, in time that grows little faster than its length."""
        n, rank = len(word), self.rank
        after, before = list(range(1, n + 2)), list(range(-1, n))
        pair = [rank.get(word[i : i + 2], -1) for i in range(n - 1)] + [-1]
        heap = [(r, i) for i, r in enumerate(pair) if r >= 0]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if pair[i] != r:
                continue
            gone = after[i]
            after[i], pair[gone] = after[gone], -1
            if after[i] < n:
                before[after[i]] = i
            for k in (i, before[i]):
                if k >= 0:
                    end = after[after[k]] if after[k] < n else n + 1
                    pair[k] = rank.get(word[k:end], -1) if end <= n else -1
                    if pair[k] >= 0:
                        heapq.heappush(heap, (pair[k], k))
        out, i = [], 0
        while i < n:
            out.append(rank[word[i : after[i]]])
            i = after[i]
        return np.array(out, "<u4").tobytes()

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of words; a word that is a token is not merged."""
        known = {w: self.rank[w].to_bytes(4, "little") for w in words if w in self.rank}
        rest = sorted((w for w in words if w not in known), key=len)
        short = [w for w in rest if len(w) <= _SHORT]
        for at in range(0, len(short), 1 << 14):
            known.update(zip(short[at : at + (1 << 14)], self._merge_short(short[at : at + (1 << 14)])))
        known.update((w, self._merge_long(w)) for w in rest[len(short) :])
        return [known[w] for w in words]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of all texts, byte offset in its text where each ends, ids before each text and in all)."""
        ids, starts = self.coder.encode(texts)
        ends = np.cumsum(self.sizes[ids])
        return ids, ends - np.repeat(np.append(0, ends)[starts[:-1]], np.diff(starts)), starts

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The bytes of ids, each written where its offset says."""
        sizes = self.sizes[ids]
        shift = self.at[ids] - (ends - sizes)
        return self.body[np.repeat(shift, sizes) + np.arange(int(sizes.sum())) + (int(ends[0] - sizes[0]) if len(ids) else 0)]


_MADE: dict[str, ByteEncoder] = {}


def byte_encoder(vocabulary: ByteVocabulary) -> ByteEncoder:
    """This process's encoder for a vocabulary."""
    key = vocabulary.digest
    if key not in _MADE:
        _MADE.clear()
        _MADE[key] = ByteEncoder(vocabulary)
    return _MADE[key]


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary column from 32-bit values and the number of values before each row."""
    offsets = (4 * starts).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values.astype("<u4"))])


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: ByteVocabulary) -> Iterator[pa.RecordBatch]:
    encoder = byte_encoder(vocabulary)
    for batch in batches:
        for a, b in runs(text_buffer(batch.column(1))[1]):
            part = batch.slice(a, b - a)
            ids, ends, starts = encoder.encode([t or "" for t in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column(0), _binary(ids, starts), _binary(ends, starts)], names=["doc_id", "ids", "ends"])


def encode_bytes(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """(doc_id, ids, ends), one row per row of ``docs``.

    ``ids`` holds the token ids and ``ends`` the byte offset in the UTF-8 text
    where each token ends, both as little-endian unsigned 32-bit integers. A
    null or empty text has none. Strings of special tokens are ordinary text.
    Other columns are ignored. A worker holds one text of any length, or
    several of together a megabyte, at about 60 bytes for each of theirs.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        partial(_encode, vocabulary=vocabulary), "doc_id long, ids binary, ends binary")


def _decode(batches: Iterator[pa.RecordBatch], vocabulary: ByteVocabulary) -> Iterator[pa.RecordBatch]:
    encoder = byte_encoder(vocabulary)
    for batch in batches:
        for at in range(0, len(batch), 256):
            part, texts = batch.slice(at, 256), []
            for ids, ends in zip(part.column(1), part.column(2)):
                own, to = np.frombuffer(ids.as_buffer(), "<u4"), np.frombuffer(ends.as_buffer(), "<u4")
                texts.append(encoder.decode(own, to.astype(np.int64)).tobytes())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "ends", "decoded"])


def decode_bytes(encoded: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """The rows of :func:`encode_bytes` with their texts' bytes as ``decoded``."""
    return encoded.select("doc_id", "ids", "ends").mapInArrow(
        partial(_decode, vocabulary=vocabulary), "doc_id long, ids binary, ends binary, decoded binary")
