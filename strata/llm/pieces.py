"""SentencePiece encoding with the N best segmentations, and decoding.

Pieces never run from a word into the following space, so the lattice of a text
is a chain of word lattices. A forward Viterbi pass gives each distinct word its
best pieces and the score gap to its second best. For the N best of the text,
the N - 1 words with the smallest gaps suffice; these are searched backward from
their end by A*, where the forward scores are exact estimates of what is left,
and the words' results are combined.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
# Bytes of words and their pieces that a worker remembers.
REMEMBERED = 120_000_000
# Words this long are searched one by one, shorter ones many at a time.
LONG_WORD = 64
AT_ONCE = 50_000
_CHUNK = re.compile(" +[^ ]*")
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Pieces:
    """Ordinary pieces with additive scores, and the ids of the 256 byte pieces."""

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    first_byte: int
    first_piece: int

    @property
    def digest(self) -> str:
        return hashlib.sha256(repr((self.texts, self.scores, self.first_byte)).encode()).hexdigest()


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model with byte fallback.

    A unigram model's scores are log-probabilities and are used as they are. The
    scores of a merge model are merge ranks, which do not add up; as merges are
    ordered by frequency, Zipf's law turns rank r into the probability 1 / (r H).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    first_byte = next(i for i in range(size) if model.is_byte(i))
    first = first_byte + 256
    texts = tuple(model.id_to_piece(i) for i in range(first, size))
    scores = [model.get_score(i) for i in range(first, size)]
    if any(s < -1000 for s in scores):
        harmonic = math.log(sum(1 / r for r in range(1, len(texts) + 1)))
        scores = [-math.log(r) - harmonic for r in range(1, len(texts) + 1)]
    return Pieces(texts, tuple(scores), first_byte, first)


def split_words(text: str) -> list[str]:
    """Words with the spaces before them but for one."""
    if "  " not in text and text[-1:] != " ":
        return text.split(" ") if text else []
    return [c[1:] for c in _CHUNK.findall(" " + text)]


class Segmenter:
    """Segments words; made once per worker process."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        # Every beginning of a piece is a key, so a search stops where no piece goes on.
        self.lattice: dict[str, tuple[float, int] | None] = {}
        for i, (text, score) in enumerate(zip(pieces.texts, pieces.scores)):
            for n in range(1, len(text)):
                self.lattice.setdefault(text[:n], None)
            self.lattice[text] = (score, i + pieces.first_piece)
        self.byte_score = min(pieces.scores) - _UNKNOWN_PENALTY
        self.score_of = np.full(pieces.first_piece + len(pieces.texts), self.byte_score)
        self.score_of[pieces.first_piece :] = pieces.scores
        self.text_of = [""] * pieces.first_piece + [t.replace(SPACE, " ") for t in pieces.texts]
        self.words: dict[str, bytes] = {}
        self.held = 0
        # The same beginnings as numbered states, for searches over many words: (state, next character) -> state.
        number = {"": 0} | {t: i for i, t in enumerate(self.lattice, 1)}
        steps = np.array([number[t[:-1]] << 21 | ord(t[-1]) for t in self.lattice], np.int64)
        self.state_after = np.argsort(steps)
        self.steps = steps[self.state_after]
        self.state_after += 1
        ends = [(-math.inf, 0), *(hit or (-math.inf, 0) for hit in self.lattice.values())]
        self.state_score = np.array([score for score, _ in ends])
        self.state_piece = np.array([piece for _, piece in ends], np.uint32)

    def _lattice_text(self, word: str) -> str:
        # The mark that stands for a space is itself spelled in bytes where a text holds it.
        return SPACE + word.replace(SPACE, "﷐").replace(" ", SPACE)

    def _bytes_of(self, char: str) -> list[int]:
        raw = (SPACE if char == "﷐" else char).encode("utf-8", "surrogatepass")
        return [self.pieces.first_byte + b for b in raw]

    def _edges(self, s: str, i: int) -> Iterator[tuple[int, float, int]]:
        """(end, score, piece id) of pieces from i; id -1 spells one character in bytes."""
        get, found = self.lattice.get, False
        for j in range(i + 1, len(s) + 1):
            hit = get(s[i:j], 0)
            if hit is None:
                continue
            if hit == 0:
                break
            found = found or j == i + 1
            yield j, hit[0], hit[1]
        if not found:
            yield i + 1, self.byte_score * len(self._bytes_of(s[i])), -1

    def _forward(self, s: str) -> tuple[list[float], list[tuple[int, int]], float]:
        """Best score up to each position, the edge that gives it, and the gap to the second best."""
        low, n = -math.inf, len(s)
        best, second, back = [low] * (n + 1), [low] * (n + 1), [(0, 0)] * (n + 1)
        best[0] = 0.0
        for i in range(n):
            b, c = best[i], second[i]
            for j, score, piece in self._edges(s, i):
                x = b + score
                if x > best[j]:
                    second[j] = max(best[j], c + score)
                    best[j], back[j] = x, (i, piece)
                elif x > second[j]:
                    second[j] = x
        return best, back, best[n] - second[n]

    def word(self, word: str) -> bytes:
        """The best piece ids (32 bits each), then the gap to the second best as a 32-bit float."""
        s = self._lattice_text(word)
        _, back, gap = self._forward(s)
        out: list[int] = []
        j = len(s)
        while j:
            i, piece = back[j]
            if piece >= 0:
                out.append(piece)
            else:
                out.extend(reversed(self._bytes_of(s[i])))
            j = i
        return np.array(out[::-1], np.uint32).tobytes() + np.float32(gap).tobytes()

    def _lattice_edges(self, codes: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position, length, state) of every piece found in ``codes``, none running past its word's ``last`` position."""
        at, state, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        length = 0
        while len(at):
            step = state << 21 | codes[at + length]
            k = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            hit = self.steps[k] == step
            at, state, length = at[hit], self.state_after[k[hit]], length + 1
            whole = self.state_score[state] > -math.inf
            found.append((at[whole], np.full(int(whole.sum()), length), state[whole]))
            more = at + length <= last[at]
            at, state = at[more], state[more]
        return tuple(np.concatenate(parts) for parts in zip(*found))

    def many_words(self, words: list[str]) -> dict[str, bytes]:
        """What :meth:`word` gives for each word, by one forward pass over all of them, position by position.

        Words with several spaces, or with characters that take several byte pieces, are left out.
        """
        n = len(words)
        size = np.fromiter(map(len, words), np.int64, n) + 1
        codes = np.frombuffer((SPACE + SPACE.join(words)).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        end = np.cumsum(size)
        first, of = end - size, np.repeat(np.arange(n), size)
        at, length, state = self._lattice_edges(codes, end[of] - 1)
        unknown = np.ones(len(codes), bool)
        unknown[at[length == 1]] = False
        one_byte = np.flatnonzero(unknown & (codes < 128))
        marks = codes == ord(SPACE)
        marks[first] = False
        sound = ~np.logical_or.reduceat(marks | (codes == ord(" ")) | (unknown & (codes >= 128)), first)
        score = np.append(self.state_score[state], np.full(len(one_byte), self.byte_score))
        piece = np.append(self.state_piece[state], (codes[one_byte] + self.pieces.first_byte).astype(np.uint32))
        at, length = np.append(at, one_byte), np.append(length, np.ones(len(one_byte), np.int64))

        # A word of k characters has k + 1 nodes. Edges from one position of a word end at different nodes.
        place = (at - first[of[at]]).astype(np.int16)
        order = np.argsort(place, kind="stable")
        source, score, piece = (at + of[at])[order], score[order], piece[order]
        target = source + length[order]
        best, second = np.full((2, len(codes) + n), -math.inf)
        back = np.zeros(len(best), np.int64)
        start = first + np.arange(n)
        best[start] = 0.0
        cuts = np.searchsorted(place[order], np.arange(int(size.max()) + 1))
        for a, b in itertools.pairwise(cuts.tolist()):
            x, y, to = best[source[a:b]] + score[a:b], second[source[a:b]] + score[a:b], target[a:b]
            old = best[to]
            better = x > old
            second[to] = np.where(better, np.maximum(old, y), np.maximum(second[to], x))
            best[to[better]] = x[better]
            back[to[better]] = np.flatnonzero(better) + a

        live = np.flatnonzero(sound)
        node = live + end[live]
        gaps = (best[node] - second[node]).astype(np.float32).view(np.uint32)
        owners, values = [live], [gaps]
        while len(live):
            edge = back[node]
            owners.append(live)
            values.append(piece[edge])
            node = source[edge]
            more = node > start[live]
            live, node = live[more], node[more]
        # Pieces were met from the end of each word, after its gap: turn them round.
        owner = np.concatenate(owners[::-1])
        raw = np.concatenate(values[::-1])[np.argsort(owner, kind="stable")].tobytes()
        stops = np.cumsum(np.bincount(owner, minlength=n)) * 4
        return {w: raw[a:b] for w, a, b in zip(words, [0, *stops.tolist()], stops.tolist()) if b > a}

    def learn(self, words: list[str]) -> None:
        """Remember the segmentation of all these words, forgetting earlier ones where memory is short."""
        missing = set(words).difference(self.words)
        if not missing:
            return
        size = 200 * len(missing) + 4 * sum(map(len, missing))
        if self.held + size > REMEMBERED:
            self.words.clear()
            self.held, missing = 0, set(words)
            size = 200 * len(missing) + 4 * sum(map(len, missing))
        self.held += size
        short = [w for w in missing if len(w) < LONG_WORD]
        for a in range(0, len(short), AT_ONCE):
            self.words.update(self.many_words(short[a : a + AT_ONCE]))
        for w in missing.difference(self.words):
            self.words[w] = self.word(w)

    def best_of_word(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The n best (score, piece ids), best first, by A* from the end of the word."""
        s = self._lattice_text(word)
        best, _, _ = self._forward(s)
        into: list[list[tuple[int, float, int]]] = [[] for _ in range(len(s) + 1)]
        for i in range(len(s)):
            for j, score, piece in self._edges(s, i):
                into[j].append((i, score, piece))
        order = itertools.count()
        agenda: list = [(-best[-1], len(s), next(order), 0.0, None)]
        found = []
        while agenda and len(found) < n:
            cost, at, _, done, path = heapq.heappop(agenda)
            if at == 0:
                ids: list[int] = []
                while path is not None:
                    (start, piece), path = path
                    ids.extend([piece] if piece >= 0 else self._bytes_of(s[start]))
                found.append((done, ids))
                continue
            for i, score, piece in into[at]:
                # Rounding must not tell equal scores apart: ties go to the path nearest its end.
                own = -(done + score + best[i])
                heapq.heappush(agenda, (own if own > cost + 1e-7 else cost, i, next(order), done + score, ((i, piece), path)))
        return found

    def encode(self, text: str, n: int) -> tuple[np.ndarray, list[tuple[float, list[tuple[int, list[int]]]]]]:
        """(piece ids, other segmentations as (score difference, changed words))."""
        if not text:
            return np.zeros(0, np.uint32), []
        words = split_words(text)
        self.learn(words)
        coded = [self.words[w] for w in words]
        both = np.frombuffer(b"".join(coded), np.uint32)
        last = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded))) // 4 - 1
        ids = np.delete(both, last)
        if n < 2:
            return ids, []
        gaps = both[last].view(np.float32)
        near = np.argsort(gaps, kind="stable")[: n - 1] if len(gaps) <= n else np.sort(np.argpartition(gaps, n - 2)[: n - 1])
        near = [int(i) for i in near if np.isfinite(gaps[i])]
        choices = [self.best_of_word(words[i], n) for i in near]
        every = []
        for pick in itertools.product(*(range(len(c)) for c in choices)):
            loss = sum(c[0][0] - c[k][0] for c, k in zip(choices, pick))
            every.append((loss, [(i, c[k][1]) for i, c, k in zip(near, choices, pick) if k]))
        every.sort(key=lambda e: (e[0], len(e[1])))
        return ids, [(-loss, changed) for loss, changed in every if changed][: n - 1]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; exact for ids that :meth:`encode` returned."""
        low, high = self.pieces.first_byte, self.pieces.first_piece
        if len(ids) and int(ids.min()) < high:
            raw = b"".join(bytes([i - low]) if low <= i < high else self.text_of[i].encode("utf-8", "surrogatepass") for i in ids.tolist())
            return raw.decode("utf-8", "surrogatepass")[1:]
        return "".join(map(self.text_of.__getitem__, ids.tolist()))[1:]


_MADE: dict[str, Segmenter] = {}


def segmenter(pieces: Pieces) -> Segmenter:
    """This process's segmenter for the pieces."""
    key = pieces.digest
    if key not in _MADE:
        _MADE.clear()
        _MADE[key] = Segmenter(pieces)
    return _MADE[key]


_CHANGES = pa.list_(pa.struct([("word", pa.int32()), ("piece_ids", pa.list_(pa.int32()))]))
_OTHERS = pa.list_(pa.struct([("score", pa.float64()), ("changes", _CHANGES)]))
ENCODED = ("piece_ids array<int>, score double, "
           "others array<struct<score:double,changes:array<struct<word:int,piece_ids:array<int>>>>>, decoded boolean")


def _encode(batches: Iterator[pa.RecordBatch], pieces: Pieces, n: int) -> Iterator[pa.RecordBatch]:
    seg = segmenter(pieces)
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            ids, scores, others, same = [], [], [], []
            texts = part.column(1).to_pylist()
            seg.learn(list(set().union(*(split_words(text or "") for text in texts))))
            for text in texts:
                own, rest = seg.encode(text or "", n)
                score = float(seg.score_of[own].sum())
                ids.append(own)
                scores.append(score)
                others.append([{"score": score + d, "changes": [{"word": i, "piece_ids": p} for i, p in c]} for d, c in rest])
                same.append(seg.decode(own) == (text or ""))
            offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
            flat = np.concatenate(ids).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array(scores),
                 pa.array(others, _OTHERS), pa.array(same)],
                names=["doc_id", "piece_ids", "score", "others", "decoded"])


def encode_pieces(docs: DataFrame, pieces: Pieces, n: int = 4) -> DataFrame:
    """(doc_id, piece_ids, score, others, decoded), one row per row of ``docs``.

    ``others`` holds the next ``n - 1`` segmentations of the whole text, best
    first, each as its score and the words that it splits differently; fewer if
    there are no more. ``decoded`` tells whether the ids give the text back. A
    null or empty text has no pieces and score 0. Equal scores are ordered by
    the number of changed words, then by position. Other columns are ignored.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(partial(_encode, pieces=pieces, n=n), "doc_id long, " + ENCODED)
