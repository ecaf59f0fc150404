"""Language of a text: first its family, then a vote within the family.

Features are counts of hashed byte trigrams and of whole short words. One
linear support vector machine per family tells it from all others; within the
winning family a one-versus-one machine for each pair of languages votes. All
machines are trained here by averaged stochastic subgradient steps.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import hash_spans, runs, text_buffer, word_spans

# ISO 639-1 codes by family. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
BUCKETS = 1 << 15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Digits and ASCII marks say nothing about the language and read as spaces.
_LOWER[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageModel:
    """(features, machines) weights; each machine's two sides, as family or language names."""

    weights: np.ndarray
    families: tuple[tuple[str, tuple[str, ...]], ...]
    pairs: tuple[tuple[str, str], ...]


def _codes(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(feature of each position and word, text it belongs to), in no particular order."""
    low = _LOWER[body]
    size = np.diff(offsets)
    text_of = np.repeat(np.arange(len(size), dtype=np.int32), size)
    codes, owners = [], []
    if len(low) >= 3:
        a, b, c = low[:-2].astype(np.uint32), low[1:-1].astype(np.uint32), low[2:].astype(np.uint32)
        inside = (text_of[:-2] == text_of[2:]) & ~((b == 32) & ((a == 32) | (c == 32)))
        tri = (a * 65536 + b * 256 + c) * np.uint32(2654435761) >> np.uint32(17)
        codes.append(tri[inside].astype(np.int64))
        owners.append(text_of[:-2][inside])
    first, end, _ = word_spans(low, offsets)
    short = end - first <= 8
    codes.append((hash_spans(low, first[short], end[short]) >> np.uint64(49)).astype(np.int64) + BUCKETS)
    owners.append(text_of[first[short]])
    return np.concatenate(codes), np.concatenate(owners)


def _has_letter(body: np.ndarray, offsets: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Whether each text holds a letter; only texts without an ASCII letter are decoded."""
    ascii_letters = np.append(0, np.cumsum((_LOWER[body] != 32) & (body < 128)))
    found = ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    return found


def _train(rows: list[np.ndarray], sides: np.ndarray, rounds: int = 12, ridge: float = 1e-4) -> np.ndarray:
    """Weights of one machine by Pegasos; ``rows`` hold feature ids, ``sides`` are -1 or 1."""
    weights, total = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
    order, step, scale = np.random.default_rng(3), 0, 1.0
    share = {s: len(sides) / (2 * max(1, np.count_nonzero(sides == s))) for s in (-1, 1)}
    for done in range(rounds):
        for i in order.permutation(len(rows)):
            step += 1
            rate = 1 / (ridge * (step + 1 / ridge))
            f = rows[i]
            margin = sides[i] * scale * weights[f].mean() * 30
            scale *= 1 - rate * ridge
            if margin < 1:
                np.add.at(weights, f, rate * sides[i] * share[sides[i]] * 30 / len(f) / scale)
        if done >= rounds // 2:
            total += weights * scale
    return total / (rounds - rounds // 2) * 30


def train_languages(texts: pa.Array, langs: list[str], families: dict[str, tuple[str, ...]] = FAMILIES) -> LanguageModel:
    """Fit all machines to labelled texts held in memory."""
    body, offsets = text_buffer(texts)
    codes, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in runs(offsets):
        c, o = _codes(body[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        codes.append(c.astype(np.int32))
        owners.append(o + a)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    rows = np.split(np.concatenate(codes)[order], np.searchsorted(owner[order], np.arange(1, len(langs))))
    use = [i for i, r in enumerate(rows) if len(r)]
    rows, lang = [rows[i] for i in use], np.array([langs[i] for i in use], object)
    of = {code: name for name, codes_ in families.items() for code in codes_}
    groups: dict[str, list[str]] = {}
    for code in sorted(set(lang)):
        groups.setdefault(of.get(code, code), []).append(code)
    family = np.array([of.get(code, code) for code in lang], object)
    columns = [_train(rows, np.where(family == name, 1, -1)) for name in groups] if len(groups) > 1 else [np.zeros(2 * BUCKETS)] * len(groups)
    pairs = [p for members in groups.values() for p in itertools.combinations(members, 2)]
    for a, b in pairs:
        both = [i for i, code in enumerate(lang) if code in (a, b)]
        columns.append(_train([rows[i] for i in both], np.where(lang[both] == a, 1, -1)))
    weights = np.stack(columns, 1).astype(np.float32) if columns else np.zeros((2 * BUCKETS, 0), np.float32)
    return LanguageModel(weights, tuple((k, tuple(v)) for k, v in groups.items()), tuple(pairs))


def _decide(margins: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """(language, score) of each row of machine margins."""
    n, k = len(margins), len(model.families)
    sure = 1 / (1 + np.exp(-2 * np.clip(margins, -30, 30)))
    best = sure[:, :k].argmax(1)
    lang, score = np.empty(n, object), np.zeros(n)
    for f, (_, members) in enumerate(model.families):
        here = np.flatnonzero(best == f)
        votes, trust = np.zeros((len(here), len(members))), np.zeros((len(here), len(members)))
        for j, (a, b) in enumerate(model.pairs):
            if a in members:
                p, x, y = sure[here, k + j], members.index(a), members.index(b)
                votes[:, x] += p >= 0.5
                votes[:, y] += p < 0.5
                trust[:, x] += p
                trust[:, y] += 1 - p
        won = (votes + trust / (len(members) + 1)).argmax(1)
        lang[here] = np.array(members, object)[won]
        within = trust[np.arange(len(here)), won] / (len(members) - 1) if len(members) > 1 else 1.0
        score[here] = (sure[here, f] if k > 1 else 1.0) * within
    return lang, score


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        body, offsets = text_buffer(batch.column(1))
        for a, b in runs(offsets):
            part, off = body[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            known = _has_letter(part, off, batch.column(1).slice(a, b - a))
            codes, owners = _codes(part, off)
            count = np.maximum(np.bincount(owners, minlength=b - a), 1)
            margins = np.stack([np.bincount(owners, column[codes], b - a) / count for column in model.weights.T], 1) \
                if model.weights.shape[1] else np.zeros((b - a, 0))
            lang, score = np.full(b - a, "und", object), np.zeros(b - a)
            if model.families and known.any():
                lang[known], score[known] = _decide(margins[known], model)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.array(lang, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])


def fit_languages(labelled: DataFrame, per_language: int = 400, families: dict[str, tuple[str, ...]] = FAMILIES) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each ``lang``, chosen by a hash of the id.

    The sample's texts are held on the driver. Null languages and texts teach nothing.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.filter("lang is not null and doc_id is not null").select("doc_id", "lang").distinct()
              .withColumn("place", F.row_number().over(first)).filter(F.col("place") <= per_language).drop("place"))
    rows = (labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
            .groupBy("doc_id", "lang").agg(F.min("text").alias("text")).toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")]))
    return train_languages(rows["text"].combine_chunks(), rows["lang"].to_pylist(), families)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row; ``und`` with score 0 for a text that is null or has no letter.

    Equal margins go to the alphabetically first language. Other columns are ignored.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        partial(_predict, model=model), "doc_id long, lang_pred string, score double")
