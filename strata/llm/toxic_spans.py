"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents. Words, and word beginnings of four to six bytes,
that occur in toxic documents far more often than chance allows label the
tokens of toxic training documents; the field learns to tag tokens from them,
with one weight per hashed feature and one per pair of neighbouring tags.
Forward-backward marginals over every whole text give the spans, and their sum
and maximum give the document's probability through a fitted logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import hash_spans, runs, text_buffer, word_spans

BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6)
STRETCH = 64


@dataclass(frozen=True)
class SpanTagger:
    """Feature weights, tag-pair weights and the curve from marginals to a probability."""

    weights: np.ndarray
    pairs: np.ndarray
    curve: np.ndarray


def _features(body: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """(features, words): the hashed word and its beginnings, each kind apart."""
    kinds = [hash_spans(body, first, end), *(hash_spans(body, first, np.minimum(end, first + n)) for n in BEGINNINGS)]
    # A comma or full stop after a word belongs to the text, not to the word.
    last = body[np.maximum(end - 1, 0)]
    bare = end - (((last == 44) | (last == 46) | (last == 33) | (last == 63)) & (end - first > 1))
    kinds[0] = hash_spans(body, first, bare)
    return np.stack([(k * np.uint64(2 * i + 1)) >> np.uint64(44) for i, k in enumerate(kinds)]).astype(np.int32)


def marginals(scores: np.ndarray, starts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """P(tag 1) of every token, for chains laid end to end that begin at ``starts``.

    The chains' step matrices are multiplied within stretches of fixed length,
    all stretches at once; a short loop then carries the state over stretches.
    """
    n = len(scores)
    if n == 0:
        return np.zeros(0)
    size = -(-n // STRETCH)
    x = np.ones(size * STRETCH)
    x[:n] = np.exp(np.clip(scores, -30, 30))
    t = np.exp(pairs)
    if n < len(x):  # what fills the last stretch is a chain of its own
        starts = np.append(starts, n)
    m = np.empty((4, size * STRETCH))
    m[0], m[1], m[2], m[3] = t[0, 0], t[0, 1] * x, t[1, 0], t[1, 1] * x
    m[0, starts], m[1, starts], m[2, starts], m[3, starts] = 1, x[starts], 1, x[starts]
    m = np.ascontiguousarray(m.reshape(4, size, STRETCH).transpose(2, 0, 1))

    whole = m[0].copy()
    for k in range(1, STRETCH):
        a, b, c, d = whole
        e, f, g, h = m[k]
        whole = np.stack([a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h])
        whole /= whole.sum(0)
    enter, leave, steps = np.empty((2, size)), np.empty((2, size)), whole.T.tolist()
    p, q = 1.0, 0.0
    for i, (a, b, c, d) in enumerate(steps):
        enter[:, i] = p, q
        p, q = p * a + q * c, p * b + q * d
        p, q = p / (p + q), q / (p + q)
    p, q = 0.5, 0.5
    for i in range(size - 1, -1, -1):
        leave[:, i] = p, q
        a, b, c, d = steps[i]
        p, q = a * p + b * q, c * p + d * q
        p, q = p / (p + q), q / (p + q)

    ahead = np.empty((STRETCH, 2, size))
    p, q = enter
    for k in range(STRETCH):
        a, b, c, d = m[k]
        p, q = p * a + q * c, p * b + q * d
        total = p + q
        p, q = p / total, q / total
        ahead[k] = p, q
    out = np.empty((STRETCH, size))
    p, q = leave
    for k in range(STRETCH - 1, -1, -1):
        one = ahead[k, 1] * q
        out[k] = one / (ahead[k, 0] * p + one)
        a, b, c, d = m[k]
        p, q = a * p + b * q, c * p + d * q
        total = p + q
        p, q = p / total, q / total
    return out.T.ravel()[:n]


def _starts(before: np.ndarray) -> np.ndarray:
    """First words of the texts that have words."""
    return before[:-1][np.diff(before) > 0]


def _by_text(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    """(sum of those from 0.5, maximum) over each text's marginals; zeros for a text without words.

    The many near-zero marginals of a long clean text do not add up.
    """
    out = np.zeros((2, len(before) - 1))
    full = np.diff(before) > 0
    if full.any():
        out[0, full] = np.add.reduceat(np.where(values >= 0.5, values, 0), before[:-1][full])
        out[1, full] = np.maximum.reduceat(values, before[:-1][full])
    return out


def _document_inputs(total: np.ndarray, most: np.ndarray) -> np.ndarray:
    return np.stack([np.ones_like(total), np.log(total + 0.01), most])


def _fit_curve(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    w = np.zeros(len(inputs))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(w @ inputs, -30, 30)))
        hessian = (inputs * (p * (1 - p))) @ inputs.T + np.eye(len(w))
        w = w + np.linalg.solve(hessian, inputs @ (labels - p) - w)
    return w


def _token_labels(features: np.ndarray, text_of: np.ndarray, toxic: np.ndarray, least_evidence: float) -> tuple[np.ndarray, np.ndarray]:
    """(tags, buckets with a weight). A token of a toxic text is tagged if a feature of its
    is tied to toxic texts by log-likelihood ratio.

    Evidence counts distinct (previous word, feature) pairs, so copies of a text count once.
    """
    marked, common = np.zeros(features.shape[1], bool), np.zeros(BUCKETS, bool)
    context = np.r_[np.int64(0), features[0, :-1].astype(np.int64)][: features.shape[1]]
    bad = toxic[text_of].astype(np.int64)
    rate = bad.mean() if len(bad) else 0.5
    for row in features:
        seen = np.unique(((context << 20) + row << 1) + bad)
        bucket = (seen >> 1) % BUCKETS
        n, a = np.bincount(bucket, minlength=BUCKETS), np.bincount(bucket, seen & 1, BUCKETS)
        share = np.clip(a / np.maximum(n, 1), 1e-9, 1 - 1e-9)
        ratio = 2 * (a * np.log(share / rate) + (n - a) * np.log((1 - share) / (1 - rate)))
        marked |= ((share > 0.9) & (ratio > least_evidence))[row]
        common |= n >= 3
    return marked & (bad == 1), common


def train_tagger(texts: pa.Array, toxic: np.ndarray, rounds: int = 60, least_evidence: float = 24.0,
                 clean_per_toxic: int = 1) -> SpanTagger | None:
    """Fit the field to labelled texts held in memory; None unless both labels occur.

    All texts count as evidence for which words are toxic. The field itself is fitted
    to the toxic texts and ``clean_per_toxic`` clean ones for each, 20 at least.
    """
    toxic = np.asarray(toxic, np.float64)
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return None
    body, offsets = text_buffer(texts)
    first, end, before = word_spans(body, offsets)
    features = np.concatenate(
        [_features(body[offsets[a] : offsets[b]], first[before[a] : before[b]] - offsets[a], end[before[a] : before[b]] - offsets[a])
         for a, b in runs(offsets)], axis=1)
    text_of = np.repeat(np.arange(len(toxic)), np.diff(before))
    tags, common = _token_labels(features, text_of, toxic, least_evidence)

    clean = np.flatnonzero(toxic == 0)[: max(20, clean_per_toxic * int(toxic.sum()))]
    used = np.zeros(len(toxic), bool)
    used[clean] = used[toxic == 1] = True
    some = used[text_of]
    f, y, t = features[:, some], tags[some].astype(float), text_of[some]
    starts = np.flatnonzero(np.r_[True, t[1:] != t[:-1]]) if len(t) else np.zeros(0, np.int64)
    inner = np.ones(len(t), bool)
    inner[starts] = False
    follow = np.flatnonzero(inner)
    weights, pairs = np.zeros(BUCKETS + 1), np.zeros((2, 2))
    weights[-1] = -3.0
    speed, pair_speed = np.full(BUCKETS + 1, 1e-2), np.full((2, 2), 1e-2)
    for _ in range(rounds):
        p = marginals(weights[f].sum(0) + weights[-1], starts, pairs)
        error = y - p
        slope = np.append(sum(np.bincount(row, error, BUCKETS) for row in f), error.sum())
        slope[:-1] -= 0.01 * weights[:-1]
        slope[:-1] *= common
        speed += slope**2
        weights += 0.7 * slope / np.sqrt(speed)
        # Tag pairs: observed less expected, neighbours taken as independent given the text.
        before_y, before_p = y[follow - 1], p[follow - 1]
        seen = np.array([[((1 - before_y) * (1 - y[follow])).sum(), ((1 - before_y) * y[follow]).sum()],
                         [(before_y * (1 - y[follow])).sum(), (before_y * y[follow]).sum()]])
        meant = np.array([[((1 - before_p) * (1 - p[follow])).sum(), ((1 - before_p) * p[follow]).sum()],
                          [(before_p * (1 - p[follow])).sum(), (before_p * p[follow]).sum()]])
        slope = seen - meant - 0.1 * pairs
        pair_speed += slope**2
        pairs += 0.1 * slope / np.sqrt(pair_speed)
    p = marginals(weights[features].sum(0) + weights[-1], _starts(before), pairs)
    curve = _fit_curve(_document_inputs(*_by_text(p, before)), toxic)
    return SpanTagger(weights.astype(np.float32), pairs, curve)


def score_texts(texts: pa.Array, tagger: SpanTagger | None) -> Iterator[tuple[int, np.ndarray, list[list[dict]]]]:
    """Runs of texts as (index of the first, probabilities, spans of each)."""
    body, offsets = text_buffer(texts)
    for a, b in runs(offsets):
        part, off = body[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        score, spans = np.zeros(b - a), [[] for _ in range(b - a)]
        if tagger is not None:
            first, end, before = word_spans(part, off)
            p = np.zeros(0)
            if len(first):
                emission = tagger.weights[_features(part, first, end)].sum(0, dtype=np.float64) + tagger.weights[-1]
                p = marginals(emission, _starts(before), tagger.pairs)
            score = 1 / (1 + np.exp(-np.clip(tagger.curve @ _document_inputs(*_by_text(p, before)), -30, 30)))
            hot = np.flatnonzero(p >= 0.5)
            if len(hot):
                chars = np.append(0, np.cumsum((part & 0xC0) != 0x80))
                text_of = np.searchsorted(before, hot, side="right") - 1
                new = np.flatnonzero(np.r_[True, (np.diff(hot) > 1) | (np.diff(text_of) > 0)])
                for i, j in zip(new, np.append(new[1:], len(hot))):
                    at = off[text_of[i]]
                    spans[text_of[i]].append({"start": int(chars[first[hot[i]]] - chars[at]),
                                              "end": int(chars[end[hot[j - 1]]] - chars[at]),
                                              "score": float(p[hot[i:j]].mean())})
        yield a, score, spans


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def _tag(batches: Iterator[pa.RecordBatch], tagger: SpanTagger | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, score, spans in score_texts(batch.column(1), tagger):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, len(score)), pa.array(score), pa.array(spans, _SPANS)], names=["doc_id", "score", "spans"])


def _below(batches: Iterator[pa.RecordBatch], tagger: SpanTagger | None, column: int, most: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, score, _ in score_texts(batch.column(column), tagger):
            yield batch.slice(a, len(score)).filter(pa.array(score < most))


def fit_toxic_spans(docs: DataFrame, labels: DataFrame, sample: int = 2000, clean_per_toxic: int = 1) -> SpanTagger | None:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of the id.

    ``labels`` has (doc_id, toxic); null ids and other labels than 0 and 1 teach
    nothing, and of documents that share an id one text is used. The whole texts
    of the sample are held on the driver, so ``sample`` bounds its memory. All of
    them tell which words are toxic; the tags are then fitted to the toxic texts
    and ``clean_per_toxic`` clean ones for each, 20 at least.
    """
    chosen = (labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic")).toArrow())
    rows = rows.sort_by("doc_id")
    texts = rows["text"].combine_chunks()
    return train_tagger(texts, rows["toxic"].to_numpy(), clean_per_toxic=clean_per_toxic)


def tag_toxic_spans(docs: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """(doc_id, score, spans) for every row: the probability that the text is toxic and the
    offending character ranges. A null, empty or blank text has no spans and the
    lowest score; without a tagger every score is 0. Other columns are ignored.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        partial(_tag, tagger=tagger), "doc_id long, score double, spans array<struct<start:int,end:int,score:double>>")


def drop_toxic(docs: DataFrame, tagger: SpanTagger | None, most: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``most``, with all their columns."""
    return docs.mapInArrow(partial(_below, tagger=tagger, column=docs.columns.index("text"), most=most), docs.schema)
