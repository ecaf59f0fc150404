"""Operators on single texts against plain Python on small rows."""

from __future__ import annotations

import collections
import itertools
import math
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import language_id, mixing, ngram_filter, pieces, quality_rules, token_files, toxic_spans, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_words_are_split_and_lowered_as_bytes():
    texts = ["Ab ab\tAB", None, "", " é\x0bÉ ", "x\x1cy"]
    found = [(h[b[i] : b[i + 1]]).tolist() for _, h, b in words.hashed_words(pa.array(texts)) for i in range(len(b) - 1)]
    assert [len(f) for f in found] == [3, 0, 0, 2, 1]
    assert len(set(found[0])) == 1 and len(set(found[3])) == 2


def repeated(text: str) -> int:
    w = WORD.findall(text)
    seen = collections.Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    return len({i + k for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for k in range(5)})


def test_quality_counts_equal_plain_python(odd_docs):
    report = quality_rules.quality_report(odd_docs)
    rows = report.join(odd_docs.select("doc_id", "text"), "doc_id").collect()
    texts = {r.text for r in rows}
    for r in rows:
        wanted = {(len(w := WORD.findall(t or "")), sum(map(len, w)), repeated(t or "")) for t in texts if t is None or r.text == t or r.doc_id == 10}
        assert (r.n_words, r.word_chars, r.n_repeat_words) in wanted
    assert {r.doc_id for r in report.collect() if r.kept}.isdisjoint({2, 3, 4, 7, 8, 9, 10})


def test_quality_rejects_only_far_texts(spark):
    good = [(i, " ".join("the of and to river in house a is friend that it market for on day".split()[k % 16] + ("" if k % 3 else "s" * (k % 5))
                         for k in range(i, i + 90 + i)), "en") for i in range(12)]
    bad = [(50, " ".join(f"|{k}| $$$ ###{k}" for k in range(60)), "en")]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    references = quality_rules.language_references(docs.filter("doc_id < 50"))
    report = {r.doc_id: r for r in quality_rules.quality_report(docs, references).collect()}
    assert report[50].class_distance > 0.3 and not report[50].kept
    assert all(report[i].class_distance < 0.3 for i in range(12))


def test_quality_keeps_languages_without_reference(spark):
    english = " ".join(f"the river{chr(97 + k % 26)} of house{chr(97 + k // 3)}" for k in range(30))
    other = " ".join(f"talo{chr(97 + k % 26)} joki{chr(97 + k // 3)}" for k in range(45))  # made up for this test
    docs = spark.createDataFrame([(1, english, "en"), (2, other, "fi"), (3, other, "en"), (4, other, None)], "doc_id long, text string, lang string")
    references = quality_rules.language_references(docs.filter("doc_id = 1"))
    report = {r.doc_id: (r.word_distance, r.kept) for r in quality_rules.quality_report(docs, references).collect()}
    assert report[2] == (None, True) and report[3] == report[4] == (1.0, False)
    assert {r.doc_id for r in quality_rules.keep_quality(docs, references).collect()} == {1, 2}


def test_quality_of_no_documents(no_docs):
    assert quality_rules.keep_quality(no_docs).columns == no_docs.columns
    assert quality_rules.quality_report(no_docs).count() == 0


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    pairs, scores, starts = rng.normal(size=(2, 2)), rng.normal(size=7) * 2, np.array([0, 3])
    found = toxic_spans.marginals(scores, starts, pairs)
    for a, b in ((0, 3), (3, 7)):
        total, one = 0.0, np.zeros(b - a)
        for tags in itertools.product((0, 1), repeat=b - a):
            x = math.exp(sum(scores[a + i] for i, t in enumerate(tags) if t) + sum(pairs[p, q] for p, q in zip(tags, tags[1:])))
            total, one = total + x, one + x * np.array(tags)
        assert np.allclose(found[a:b], one / total)


def test_toxic_spans_are_learned_and_located(spark, odd_docs, no_docs):
    plain = "river house market friend morning quiet people town day good".split()
    rng = np.random.default_rng(1)
    rows = []
    for i in range(240):
        text = [plain[k] for k in rng.integers(0, 10, 30)]
        if i % 4 == 0:
            text[5], text[20] = "zorgle,", "Zorgle"  # an insult made up for this test
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = toxic_spans.fit_toxic_spans(data.filter("doc_id < 160"), data.select("doc_id", "toxic"))
    found = toxic_spans.tag_toxic_spans(data.filter("doc_id >= 160"), tagger).join(data, "doc_id").collect()
    assert all((r.score >= 0.3) == (r.toxic == 1) for r in found)
    assert all([r.text[s.start : s.end].lower().strip(",") for s in r.spans] == ["zorgle"] * (2 * r.toxic) for r in found)
    assert toxic_spans.drop_toxic(odd_docs, tagger).count() == odd_docs.count()
    assert toxic_spans.fit_toxic_spans(no_docs, data.select("doc_id", "toxic")) is None
    assert {r.score for r in toxic_spans.tag_toxic_spans(odd_docs, None).collect()} == {0.0}


def test_languages_held_out(spark, odd_docs):
    lists = {k: v for k, v in quality_rules.COMMON_WORDS.items()}
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(lists[lang], 25)), lang) for i in range(200) for lang in [sorted(lists)[i % 4]]]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(data.filter("doc_id < 120"))
    right = language_id.predict_languages(data.filter("doc_id >= 120"), model).join(data, "doc_id").filter("lang = lang_pred").count()
    assert right >= 76
    odd = language_id.predict_languages(odd_docs, model).collect()
    assert all(r.lang_pred == "und" for r in odd if r.doc_id in (2, 3, 4)) and len(odd) == odd_docs.count()
    assert all(0 <= r.score <= 1 for r in odd)


def test_lm_base_scores_equal_plain_counts(odd_docs):
    rows = ngram_filter.score_texts(odd_docs, odd_docs, filter_mb=1, head_tokens=3).collect()
    texts = [(r.doc_id, (r.text or "").encode().lower().split() + [None]) for r in odd_docs.collect()]
    count = collections.Counter(t for _, w in texts for t in w)
    n, v = sum(count.values()), len(count)
    wanted = sorted((str(i), len(w), round(sum(math.log10((count[t] + 0.5) / (n + 0.5 * (v + 1))) for t in w), 4)) for i, w in texts)
    assert sorted((str(r.doc_id), r.n_tokens, round(r.base_score, 4)) for r in rows) == wanted
    assert all(r.train_tokens == n and r.score < 0 and r.n_known == r.n_tokens for r in rows)


def test_filter_counts_are_within_a_factor_of_two():
    keys = words.mix(np.arange(1, 2001, dtype=np.uint64))
    count = np.arange(1, 2001)
    parts = {}
    for s in range(ngram_filter.SLICES):
        own = np.flatnonzero(keys >> np.uint64(54) == s)
        table = pa.table({"slice": [s], "n": [1], "ngrams": [keys[own].tobytes()], "counts": [count[own].astype(np.uint32).tobytes()]})
        parts[s] = ngram_filter._merge(table, 1024)["bits"][0].as_py()
    read = ngram_filter.CountFilter(b"".join(parts[s] for s in range(ngram_filter.SLICES)), 10, 10).counts(keys)
    assert np.mean((read >= count / 2) & (read <= count * 2)) > 0.99


def test_filter_grows_with_its_ngrams():
    keys = np.sort(words.mix(np.arange(1, 400_001, dtype=np.uint64)))
    parts = []
    for own in np.split(keys, np.searchsorted(keys >> np.uint64(54), np.arange(1, ngram_filter.SLICES))):
        table = pa.table({"slice": [len(parts)], "n": [1], "ngrams": [own.tobytes()], "counts": [np.ones(len(own), np.uint32).tobytes()]})
        parts.append(ngram_filter._merge(table, 64)["bits"][0].as_py())
    reader = ngram_filter.CountFilter(b"".join(parts), 10, 10, np.array([len(p) for p in parts]))
    assert (reader.counts(keys) >= 1).all()
    unseen = words.mix(np.arange(1_000_000, 1_100_000, dtype=np.uint64))
    assert np.mean(reader.counts(unseen) > 0) < 0.02


def test_lm_scores_are_the_same_without_a_broadcast_filter(odd_docs, no_docs):
    def scores(training, **limits):
        rows = ngram_filter.score_texts(odd_docs, training, filter_mb=1, head_tokens=3, **limits).collect()
        return sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in rows)

    training = odd_docs.filter("doc_id < 8")
    assert scores(training, broadcast_mb=0) == scores(training)
    assert scores(no_docs, broadcast_mb=-1) == scores(no_docs)


@pytest.fixture(scope="module")
def model():
    return pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_best_segmentations_equal_enumeration(model):
    seg = pieces.segmenter(model)

    def every(s: str, i: int = 0) -> list[float]:
        return [0.0] if i == len(s) else [x + y for j, x, _ in seg._edges(s, i) for y in every(s, j)]

    for word in ("thentionst", "été", "a", "龘x"):
        wanted = sorted(every(seg._lattice_text(word)), reverse=True)[:5]
        assert np.allclose([s for s, _ in seg.best_of_word(word, 5)], wanted)
    whole = sorted((a + b for a in every("▁thing") for b in every("▁other")), reverse=True)[:4]
    ids, others = seg.encode("thing other", 4)
    best = seg.score_of[ids].sum()
    assert np.allclose([best, *(best + d for d, _ in others)], whole)


def test_many_words_are_searched_like_single_ones(model):
    seg = pieces.Segmenter(model)
    words = ["", "market", "end.\nNext", "  spaced", "a\u2581b", "naïve", "\U0001f600\U0001f600", "\ud800", "\t", "x" * 63, "x" * 200, "der", "quiet,"]
    words += [a + b for a in ("the", "Zu", "é", "1") for b in ("ing", "sammen", "9", "-")]
    seg.learn(words + words)
    assert set(seg.words) == set(words)
    assert all(seg.words[w] == seg.word(w) for w in words)


def test_pieces_decode_to_the_text(odd_docs, model):
    rows = pieces.encode_pieces(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and all(r.decoded for r in rows)
    assert all(r.piece_ids == [] and r.others == [] for r in rows if r.doc_id in (2, 3))


def test_wavelet_matrix_reads_counts_and_locates():
    ids = np.random.default_rng(4).integers(0, 300, 3000).astype(np.uint32)
    matrix = token_files.WaveletMatrix(token_files.pack(ids))
    assert (matrix.tokens() == ids).all()
    for i in range(0, 3000, 211):
        token = int(ids[i])
        before = int((ids[:i] == token).sum())
        assert (matrix[i], matrix.count(token, i), matrix.locate(token, before)) == (token, before, i)
    assert matrix.count(5000) == 0 and token_files.WaveletMatrix(token_files.pack(ids[:0])).tokens().size == 0


def test_token_files_round_trip(spark, odd_docs, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    extra = ["def f():\n    return 1  \n", " lead", "a \nb", "trail ", "x  y"]
    docs = odd_docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(extra)], "doc_id long, text string"))
    folder = f"file://{tmp_path}/tokens"
    token_files.write_token_files(docs, folder, Path(file).read_text(encoding="utf-8"))
    rows = token_files.read_token_digests(spark, folder).orderBy("start").collect()
    plain = Tokenizer.from_file(file)
    coded = [(r.doc_id, plain.encode(r.text or "", add_special_tokens=False).ids + [0]) for r in docs.collect()]
    wanted = collections.Counter((i, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for i, c in coded)
    assert collections.Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == wanted
    assert [r.start for r in rows] == [0, *itertools.accumulate(r.n_tokens for r in rows)][:-1]
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda i: -1 if i is None else i)


def test_mixing_meets_the_marginals(spark, odd_docs, no_docs):
    rows = [(i, "w " * 20, "en" if i % 3 else "fr", "big" if i % 10 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix(docs, 0.3, {"source": {"big": 0.8, "small": 0.2}, "lang": {"en": 0.5, "fr": 0.5}}).cache()
    share = mixed.groupBy("row.source").agg(F.sum("probability").alias("p")).collect()
    assert {r.source: round(r.p / 1200, 2) for r in share} == {"big": 0.8, "small": 0.2}
    assert abs(mixed.filter("kept").count() - 1200) < 120
    assert mixing.mix(odd_docs).count() == odd_docs.count() and mixing.mix(no_docs).count() == 0


def test_raking_goes_on_until_marginals_are_met(spark, caplog):
    schema = "source string, lang string, topic string, tokens long"
    # Nearly monolingual sources need many rounds.
    cells = spark.createDataFrame([("a", "en", "t", 100_000), ("a", "fr", "t", 1000), ("b", "en", "t", 1000), ("b", "fr", "t", 100_000)], schema)
    rows = mixing.rake(cells, 0.01, {"source": {"a": 0.6, "b": 0.4}, "lang": {"en": 0.4, "fr": 0.6}, "topic": {"t": 1.0}}).collect()
    assert abs(sum(r.tokens * r.probability for r in rows if r.source == "a") / 2020 - 0.6) < 0.002
    assert not caplog.records
    # Targets that contradict each other: each source has one language.
    apart = cells.filter("tokens > 1000")
    rows = mixing.rake(apart, 0.01, {"source": {"a": 0.6, "b": 0.4}, "lang": {"en": 0.4, "fr": 0.6}, "topic": {"t": 1.0}}).collect()
    assert {r.source: round(r.gap_source, 3) for r in rows} == {"a": -0.2, "b": 0.2}
    assert any("source a" in r.getMessage() for r in caplog.records)
