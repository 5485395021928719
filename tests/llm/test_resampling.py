"""Resampling compared with a plain computation of every gain, weight and rank."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from scorewright.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[k : k + n]) for n in range(1, size + 1) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(gram.encode()) % 10_000 for gram in grams]


def _expected(rows, target, size):
    docs = [(i, *_features(text, size)) for i, text in rows]
    corpus, wanted = Counter(b for _, _, bs in docs for b in bs), Counter(b for t in target for b in _features(t, size)[1])
    big_s, big_t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (big_s + 10_000) / ((corpus[b] + 1) * (big_t + 10_000))))
    found = []
    for i, words, buckets in docs:
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        drawn = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        found.append((i, len(buckets), weight, score, words))
    able = sorted((-score, i) for i, _, _, score, words in found if words >= 20)
    ranks = {i: n + 1 for n, (_, i) in enumerate(able[: 10 * len(able) // 100])}
    return {i: (i, n, weight, score, ranks.get(i)) for i, n, weight, score, _ in found}


@pytest.mark.parametrize("size", [1, 2])
def test_ranks_match_a_plain_computation(spark, make_docs, documents, size):
    odd = [None, "", "!? --", "É" * 200 + " É", "Ab1 " * 5000, "z" * 300, "one-two THREE_four"]
    rows = list(enumerate(odd + [r["text"] for r in documents.collect()]))
    target = [text for _, text in rows[40:60]] + [None, ""]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = {r["doc_id"]: tuple(r) for r in resample(make_docs(rows), wanted, size=size).collect()}
    assert found == _expected(rows, target, size)


def test_odd_tables(spark, make_docs):
    target = spark.createDataFrame([("some words",)], "text string")
    assert resample(make_docs([]), target).count() == 0
    few = resample(make_docs([(1, "a b"), (None, None)]), target.limit(0)).collect()
    assert sorted((r["doc_id"] or 0, r["n_features"], r["rank"]) for r in few) == [(0, 0, None), (1, 2, None)]
    same = make_docs([(7, "a b c " * 10)] * 40)
    assert sorted(r["rank"] for r in resample(same, target).collect() if r["rank"]) == [1, 2, 3, 4]
