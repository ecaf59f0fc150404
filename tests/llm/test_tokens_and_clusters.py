"""Byte-level encoding, token alignment and integer clusters against plain versions."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest

from strata.llm import alignment, byte_pairs, pivot_clusters

# The split pattern that belongs to the ranks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["'", "s", "t", "re", "ve", "ll", "d", "m", " ", "  ", "\n", "\t", "a", "Z", "é", "1", "٣", "!", "。", "龘", "😀", " ", "　",
       "'s", "\x1c", "\x00", "<|endoftext|>", "</s>", "́", "▁", " the", " house", "ing"]


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(n: int, seed: int) -> list[str]:
    """Made up of parts that tokenizers treat in special ways."""
    draw = random.Random(seed)
    return ["".join(draw.choices(ODD, k=draw.randrange(0, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.load_ranks(file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def plain(vocabulary):
    import tiktoken

    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(vocabulary.tokens)}, special_tokens={})


@pytest.fixture(scope="module")
def pair():
    return alignment.load_tokenizers(file("byte_bpe_50k.json"), file("piece_bpe_32k.model"))


def test_byte_tokens_equal_the_plain_tokenizer(vocabulary, plain):
    encoder = byte_pairs.ByteEncoder(vocabulary)
    long = ["x" * 20_000, "ab" * 3000, "aaaaaaaaab" * 300, " " * 5000, "".join(random.Random(3).choices("abcdefgh", k=9000))]
    texts = odd_texts(4000, 1) + long
    ids, ends, starts = encoder.encode(texts)
    for text, a, b in zip(texts, starts, starts[1:]):
        wanted = plain.encode_ordinary(text)
        assert ids[a:b].tolist() == wanted
        assert encoder.decode(ids[a:b], ends[a:b]).tobytes() == text.encode()
        half = a + (b - a) // 2
        assert encoder.decode(ids[half:b], ends[half:b]).tobytes() == plain.decode_bytes(wanted[half - a :])


def test_word_beginnings_do_not_depend_on_the_block_size():
    kinds = np.random.default_rng(5).integers(0, 9, 5000).astype(np.uint8)
    state, wanted = byte_pairs.FRESH, []
    for kind in kinds.tolist():
        wanted.append(state)
        state = byte_pairs._after(state, kind)
    for n in (1, 2, 3, 50, 4999, 5000):
        assert byte_pairs.scan(kinds[:n]).tolist() == wanted[:n]


def test_forgetting_words_changes_nothing(vocabulary, plain, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_BYTES", 1000)
    encoder = byte_pairs.ByteEncoder(vocabulary)
    for seed in range(4):
        texts = odd_texts(50, seed)
        ids, _, starts = encoder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [plain.encode_ordinary(t) for t in texts]


def test_repeated_words_are_looked_up_once(vocabulary):
    class Counted(dict):
        asked = 0

        def get(self, key, default=None):
            self.asked += 1
            return super().get(key, default)

    coder = byte_pairs.ByteEncoder(vocabulary).coder
    coder.words = Counted()
    ids, starts = coder.encode([" one two" * 500, "", " two one"])
    assert coder.words.asked <= 3 and starts.tolist() == [0, 1000, 1000, 1002]
    assert (ids[:1000].reshape(-1, 2) == ids[:2]).all() and ids[1000:].tolist() == ids[1::-1].tolist()


def test_byte_tokens_of_odd_documents(odd_docs, no_docs, vocabulary, plain):
    rows = byte_pairs.decode_bytes(byte_pairs.encode_bytes(odd_docs, vocabulary), vocabulary).collect()
    found = sorted((r.doc_id or -1, bytes(r.ids), bytes(r.decoded)) for r in rows)
    texts = [(r.doc_id or -1, r.text or "") for r in odd_docs.collect()]
    assert found == sorted((i, np.array(plain.encode_ordinary(t), "<u4").tobytes(), t.encode()) for i, t in texts)
    assert byte_pairs.decode_bytes(byte_pairs.encode_bytes(no_docs, vocabulary), vocabulary).count() == 0


def spans(sizes: list[int]) -> list[tuple[int, int]]:
    ends = np.cumsum(sizes).tolist()
    return list(zip([0, *ends], ends))


def brute_alignment(pair, texts: list[str]) -> list[tuple]:
    """Tokens by the plain libraries, groups and links by comparing offsets one by one."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(pair.definition), SentencePieceProcessor(model_proto=pair.model)
    first.encode_special_tokens = True
    each, counts = [], collections.Counter()
    for text in texts:
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        raw = (" " + text).encode()
        if not text or b"".join(pair.bytes_a[i] for i in a) != raw or b"".join(pair.bytes_b[i] for i in b) != raw:
            each.append(([], [], [], ""))
            continue
        at_a, at_b = spans([len(pair.bytes_a[i]) for i in a]), spans([len(pair.bytes_b[i]) for i in b])
        links = [(a[i], b[j]) for i, (s, e) in enumerate(at_a) for j, (t, f) in enumerate(at_b) if s < f and t < e]
        groups, begin = [], 0
        for cut in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            own = [str(a[i]) for i, (s, e) in enumerate(at_a) if begin <= s and e <= cut]
            groups.append(",".join(own) + "|" + ",".join(str(b[j]) for j, (s, e) in enumerate(at_b) if begin <= s and e <= cut))
            begin = cut
        counts.update(links)
        each.append((a, b, links, ";".join(groups)))
    most = collections.Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(len(a), len(b), groups.count("|"), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for a, b, links, groups in each]


@pytest.mark.parametrize("broadcast_pairs", [alignment.BROADCAST_PAIRS, 0])
def test_alignment_equals_comparing_all_offsets(spark, pair, broadcast_pairs):
    texts = odd_texts(150, 2) + ["", "the quick brown fox jumps over it " * 9, "zzzzqqqqxxxx" * 20, "=" * 200]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, None, None)], "doc_id long, text string, row string").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.alignment_report(docs, pair, broadcast_pairs).collect()}
    wanted = dict(enumerate(brute_alignment(pair, texts)))
    assert found == wanted | {None: (0, 0, 0, 0, 0, 0, "")}


def test_shared_ends_and_links_need_no_search(monkeypatch):
    def search(*_):
        raise AssertionError("ends are looked up by offset")

    draw = random.Random(4)
    size_a, size_b = np.array([1, 2, 3, 5]), np.array([1, 2, 4])
    texts = []
    for n in (1, 2, 7, 300):
        sides = []
        for sizes in (size_a, size_b):
            ids = draw.choices(range(len(sizes)), k=n)
            rest = 5 * n - int(sizes[ids].sum())
            sides.append(np.array(ids + [0] * rest))
        texts.append(sides)
    a, b = (np.concatenate([t[side] for t in texts]) for side in (0, 1))
    last_a, last_b = (np.cumsum([len(t[side]) for t in texts]) - 1 for side in (0, 1))
    at_a, at_b = spans(size_a[a].tolist()), spans(size_b[b].tolist())
    shared = {e for _, e in at_a} & {e for _, e in at_b}
    monkeypatch.setattr(np, "searchsorted", search)
    cut_a, cut_b = alignment.shared_cuts(np.cumsum(size_a[a]), np.cumsum(size_b[b]), last_a, last_b)
    assert cut_a.tolist() == [i for i, (_, e) in enumerate(at_a) if e in shared]
    assert cut_b.tolist() == [j for j, (_, e) in enumerate(at_b) if e in shared]
    near = [(i, j) for i, (s, e) in enumerate(at_a) for j, (t, f) in enumerate(at_b) if s < f and t < e]
    assert alignment._links(a, b, size_a, size_b).tolist() == [a[i] * 3 + b[j] for i, j in near]


def test_alignment_of_odd_documents(odd_docs, no_docs, pair):
    rows = alignment.alignment_report(odd_docs, pair).collect()
    assert len(rows) == odd_docs.count()
    assert {(r.n_a, r.groups_sha256) for r in rows if r.doc_id in (2, 3)} == {(0, "")}
    assert alignment.alignment_report(no_docs, pair).count() == 0


def brute_clusters(rows: list[tuple[int, list[int]]], k: int, rounds: int) -> dict[int, tuple]:
    order = sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [list(v) for _, v in order[:k]]

    def assign() -> list[tuple[int, int]]:
        return [min((sum((x - y) ** 2 for x, y in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in rows]

    for _ in range(rounds):
        now = assign()
        for j in range(len(centroids)):
            mine = [v for (_, v), (_, c) in zip(rows, now) if c == j]
            if mine:
                centroids[j] = [sum(column) // len(mine) for column in zip(*mine)]
    now = assign()
    own = collections.Counter()
    for d, c in now:
        own[c] += d
    return {i: (c, d, own[c], sum(own.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for (i, _), (d, c) in zip(rows, now)}


def test_clusters_equal_comparing_all_centroids(spark):
    draw = np.random.default_rng(11)
    vectors = [(i, v) for i, v in enumerate((draw.normal(0, 0.05, (500, 64)) + draw.normal(0, 0.1, (9, 64))[draw.integers(0, 9, 500)]).tolist())]
    vectors += [(900 + i, vectors[i][1]) for i in range(40)] + [(950, [0.0] * 64), (951, [-0.0] * 64), (952, [1e5] * 64)]
    odd = [(960, None), (961, []), (962, [0.1] * 63), (963, [0.1] * 63 + [None]), (964, [0.1] * 63 + [float("nan")]), (965, [0.1] * 63 + [float("-inf")])]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], "vec_id long, embedding array<double>, vector string").repartition(5)
    found = {r.vec_id: tuple(r)[1:] for r in pivot_clusters.cluster_vectors(table).collect()}
    assert found == brute_clusters([(i, np.floor(64 * np.array(v)).astype(int).tolist()) for i, v in vectors], 16, 3)


def test_clusters_of_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert pivot_clusters.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    few = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64), (None, [0.25] * 64)], schema)
    assert sorted((r.vec_id or 0, r.distance) for r in pivot_clusters.cluster_vectors(few).collect()) == [(0, 0), (1, 0), (1, 0)]


def test_bounds_keep_the_nearest_centroid():
    draw = np.random.default_rng(2)
    centres = draw.integers(-2000, 2000, (16, 64))
    vectors = centres[draw.integers(0, 16, 3000)] + draw.integers(-20, 20, (3000, 64))
    pivots = pivot_clusters._spread(centres, 6)
    cluster, distance = pivot_clusters.nearest(vectors, pivot_clusters.to_pivots(vectors, pivots), centres, pivot_clusters.to_pivots(centres, pivots))
    every = ((vectors[:, None] - centres) ** 2).sum(2)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()
