"""Clustering, fill-in-middle and fingerprints against plain versions, over small and odd rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from watchlog.llm.centroids import CentroidSearch, cluster_vectors
from watchlog.llm.fill_in_middle import WordList, fill_in_middle, restore
from watchlog.llm.fingerprints import add_fingerprints, add_likeness, fingerprints

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORD_AFTER_BLANKS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 12), st.integers(0, 2**32 - 1))
def test_the_search_finds_the_nearest_centroid(count, seed):
    draw = np.random.default_rng(seed)
    centroids, vectors = draw.integers(-3, 4, (count, 3)), draw.integers(-5, 6, (40, 3))
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    cluster, distance = CentroidSearch(centroids).nearest(vectors)
    assert cluster.tolist() == distances.argmin(axis=1).tolist() and distance.tolist() == distances.min(axis=1).tolist()


def test_clusters_equal_a_plain_loop(spark):
    # Vectors made up for the test, with repeated, short, null and infinite ones among them.
    draw = np.random.default_rng(5)
    rows = [(i, [float(x) for x in draw.normal(0, 0.2, 4)]) for i in range(300)] + [(300, [0.5] * 4)] * 90
    odd = [(901, None), (902, []), (903, [0.1] * 3), (904, [0.1, None, 0.1, 0.1]), (905, [math.nan] * 4), (906, [math.inf, 0.0, 0.0, 0.0]), (907, [1e30] * 4)]
    frame = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id long, embedding array<double>, Cluster int").repartition(5)
    vectors = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    centroids = [v for _, v in sorted(vectors, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:9]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))
    for _ in range(3):
        held = {}
        for _, v in vectors:
            held.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(held[k]) for x in zip(*held[k], strict=True)] if k in held else c for k, c in enumerate(centroids)]
    found, final = cluster_vectors(frame, count=9, rounds=3, size=4)
    assert final.tolist() == centroids
    assert Counter((r.vec_id, r.distance, r.cluster) for r in found.collect()) == Counter((i, *nearest(v)) for i, v in vectors)
    few, _ = cluster_vectors(frame.where("vec_id < 2"), count=9, rounds=2, size=4)
    assert sorted(tuple(r)[1:] for r in few.collect()) == [(0, 0), (1, 0)]
    assert cluster_vectors(frame.limit(0), 9, 2, 4)[0].collect() == []


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from(" \n\x0b\x1c abé𝄞"), max_size=900), st.floats(0, 1))
def test_cuts_fall_on_word_borders(text, share):
    words = WORD_AFTER_BLANKS.findall(text)
    cut = round(share * len(words))
    found = WordList(text)
    assert found.n == len(words) and found.chars_before(cut) == len("".join(words[:cut]))


def test_texts_are_restored(spark):
    # Texts made up for the test: empty, blank, with marks, with half marks at the cuts, and a very long one.
    texts = [None, "", " \n ", "one", "a <P> b", "<M>", "<P <S> ", *[f"< <P {i} <S >M> é𝄞 " for i in range(60)], "word " * 200_000]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "x y z", 1), (7, texts[7], 1)]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, Output int"), rate=70)
    assert made.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
    found = made.collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "spm", "psm"}
    for r in found:
        assert restore(r.output, r.form) == (r.text or "") and r.n == len(WORD_AFTER_BLANKS.findall(r.text or ""))
        if r.form != "plain":
            assert len(r.output) == len(r.text) + 9 and r.prefix_chars + r.middle_chars <= len(r.text)
    assert fill_in_middle(made.limit(0)).collect() == []


def jaccard(a, b):
    a, b = (Counter(WORD.findall(t.lower())) for t in (a, b))
    return sum((a & b).values()) / sum((a | b).values())


def test_likeness_estimates_weighted_similarity():
    draw = np.random.default_rng(3)
    words = [f"w{i}" for i in range(120)]
    text = lambda size, of: " ".join(draw.choice(words[:of], size))
    pairs = [(a := text(n, of), a[: len(a) * 3 // 4] + " " + text(n // 4, 120)) for n in (40, 200, 1_000) for of in (5, 40, 120) for _ in range(12)]
    of = fingerprints([t for pair in pairs for t in pair])
    errors = []
    for (a, b), x, y in zip(pairs, of[::2], of[1::2], strict=True):
        same = sum(x[i : i + 4] == y[i : i + 4] for i in range(0, 256, 4)) / 64
        errors.append(same - jaccard(a, b))
    assert abs(np.mean(errors)) < 0.025 and np.sqrt(np.mean(np.square(errors))) < 0.08


@pytest.fixture(scope="module")
def pairs(spark):
    rows = [("a b c", "A  B\nc", 1), (None, "", 1), ("", "x", 1), (" \n", None, 1), ("a b", "c d", 1), ("long " * 100_000 + "end", "long " * 100_000 + "tail", 1), ("a b c", "A  B\nc", 1)]
    return spark.createDataFrame(rows, "one string, two string, Print int")


def test_fingerprints_of_odd_texts(pairs):
    found = add_fingerprints(pairs, {"print": "one", "other": "two"})
    assert found.columns == ["one", "two", "print", "other"]
    near = [r[0] for r in add_likeness(found, {"Near": ("print", "other")}).select("near").collect()]
    assert near[:5] == [1, 1, 0, 1, 0] and near[5] > 0.95 and near[6] == 1
    assert add_fingerprints(pairs.limit(0), {"print": "one"}).collect() == []
