"""Learned operators: held-out accuracy, gradients and odd rows."""

import os
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scorewright.llm import likelihood
from scorewright.llm.boosting import fit_trees
from scorewright.llm.language import ByteTagger, fit_tagger, predict_language
from scorewright.llm.likelihood import CLASSES, FREQUENT, KnownCounts, WindowNetwork, _learn_partition, score_likelihood
from scorewright.llm.quality import keep_good_texts, score_quality
from scorewright.llm.queries import document_languages, document_quality
from scorewright.llm.words import hash_spans

ODD = [(1, None), (2, ""), (3, "123 --- !!"), (4, "word " * 50_000), (4, "word " * 50_000), (None, "text")]


def test_tagger_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = ByteTagger(3, hidden=4)
    model.params = {k: v.astype(np.float64) for k, v in model.params.items()}
    windows, lengths = rng.integers(0, 256, (7, 5)), np.array([7, 3, 7, 5, 1])
    labels, weights = np.array([0, 1, 2, 0, 1]), np.ones(5)

    def loss():
        real = np.arange(7)[:, None] < lengths
        return -(np.log(model.probabilities(windows)[:, labels, np.arange(5)]) * real).sum() / real.sum()

    for name, slope in model.gradients(windows, lengths, labels, weights).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value = model.params[name][at]
        model.params[name][at] = value + 1e-2
        above = loss()
        model.params[name][at] = value - 1e-2
        assert slope[at] == pytest.approx((above - loss()) / 2e-2, rel=0.02)
        model.params[name][at] = value


def test_held_out_languages(spark, sf_small):
    found = document_languages(spark, sf_small).where("held_out")
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "lang").dropna()
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_held_out_quality(spark, sf_small):
    found = document_quality(spark, sf_small).where("held_out")
    labels = spark.read.parquet(os.path.join(sf_small, "labels.parquet")).dropna()
    right = found.join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.93


def test_languages_of_odd_rows(make_docs, documents):
    docs = make_docs(ODD)
    model, languages = fit_tagger(documents, max_documents=20, windows_per_document=2)
    found = predict_language(docs, model, languages).collect()
    assert {r["doc_id"]: r["lang_pred"] == "und" for r in found} == {1: True, 2: True, 3: True, 4: False, None: False}
    assert len(found) == 6 and all(0 <= r["score"] <= 1 for r in found)
    unlabelled = fit_tagger(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in predict_language(docs, *unlabelled).collect()} == {"und"}
    assert predict_language(make_docs([]), model, languages).count() == 0


def test_quality_of_odd_rows(spark, make_docs):
    docs = make_docs(ODD)
    labels = spark.createDataFrame([(1, 0), (2, 1), (4, 1), (99, 1), (3, None)], "doc_id long, quality int")
    found = score_quality(docs, labels).collect()
    assert len(found) == 6 and all(0 <= r["score"] <= 1 for r in found)
    unlabelled = labels.where("doc_id > 1000")
    assert {r["score"] for r in score_quality(docs, unlabelled).collect()} == {0.5}
    kept = keep_good_texts(docs, unlabelled, 0.3)
    assert kept.columns == docs.columns and kept.count() == 6
    assert score_quality(make_docs([]), labels).count() == 0


def test_trees_learn_a_combination_of_features():
    x = np.random.default_rng(3).normal(size=(3000, 4))
    y = (x[:, 0] > 0) ^ (x[:, 2] > 0.5)
    model = fit_trees(x[:2000], y[:2000])
    assert np.mean((model.predict(x[2000:]) > 0.5) == y[2000:]) > 0.95


def test_likelihood_prefers_the_usual_word_order(make_docs):
    usual = [(k, "the cat sat on the mat and the dog sat on the rug " * 20) for k in range(40)]
    odd = [(100, "the cat sat on the mat and the dog"), (101, "cat cat the mat on dog sat on rug"), (102, None), (103, "one")]
    found = {r["doc_id"]: r for r in score_likelihood(make_docs(usual + odd), rounds=3).collect()}
    assert found[100]["log_likelihood_per_word"] > found[101]["log_likelihood_per_word"] + 1
    assert (found[102]["n_words"], found[102]["log_likelihood"]) == (0, 0.0)
    assert found[103]["n_words"] == 1 and found[103]["log_likelihood"] < 0
    assert score_likelihood(make_docs([])).count() == 0


def test_rare_words_score_by_their_own_frequency(make_docs):
    """Two words of one group, in the same place of made-up texts, differ by the logarithm of their counts."""
    rows = [(k, " ".join(f"w{n}" for n in range(200) for _ in range(2))) for k in range(30)]
    names = [f"rare{n}" for n in range(400)]
    groups = {}
    for name in names:
        data = np.frombuffer(name.encode(), np.uint8)
        (word,) = hash_spans(data, np.array([0]), np.array([len(data)]))
        groups.setdefault(int(word) % (CLASSES - FREQUENT), []).append(name)
    often, seldom = max(groups.values(), key=len)[:2]
    rows += [(100, often), (101, seldom), (102, " ".join([often] * 7)), (103, seldom)]
    found = {r["doc_id"]: r["log_likelihood"] for r in score_likelihood(make_docs(rows)).collect()}
    assert found[101] == pytest.approx(found[103])
    assert found[100] - found[101] == pytest.approx(np.log(8 / 2))


def test_network_slopes_match_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork()
    contexts, classes = rng.integers(0, CLASSES + 1, (50, 4)), rng.integers(0, CLASSES, 50)
    for value, slope in zip((network.around, network.out), network._slopes(contexts, classes)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, loss = value[at], []
        for step in (1e-2, -1e-2):
            value[at] = before + step
            loss.append(-network.log_probabilities(contexts, classes).mean())
        value[at] = before
        assert slope[at] == pytest.approx((loss[0] - loss[1]) / 2e-2, rel=0.02)


def test_usual_words_are_counted_without_a_row_for_each_text(make_docs, monkeypatch):
    """Scores do not depend on whether the counts of words are known to the tasks or joined."""
    docs = make_docs([(k, " ".join(f"w{n}" for n in range(k, 900, 1 + k % 7))) for k in range(30)] + [(100, None)])
    known = {r["doc_id"]: r["log_likelihood"] for r in score_likelihood(docs).collect()}
    monkeypatch.setattr(likelihood, "KNOWN_PART", 2.0)
    joined = {r["doc_id"]: r["log_likelihood"] for r in score_likelihood(docs).collect()}
    assert known == pytest.approx(joined)


def test_known_counts_of_words_that_share_a_slot():
    words = np.array([5, 6, 1 << 63], np.uint64)
    known, logs = KnownCounts(words, np.array([3, 9, 1])).find(np.append(words, np.uint64(0)))
    assert known.tolist() == [False, True, True, False]
    assert logs.tolist() == [0, np.log(9), 0, 0]


def test_every_word_is_learned_once(monkeypatch):
    words = np.arange(1, 1001, dtype=np.uint64)
    text = pa.RecordBatch.from_arrays([pa.array([" ".join(map(str, words))])], ["text"])
    learned = []
    monkeypatch.setattr(WindowNetwork, "learn", lambda self, contexts, classes: learned.extend(classes))
    for turn in range(3):
        list(_learn_partition(np.zeros(0, np.uint64), SimpleNamespace(value=None), turn, 3)(iter([text])))
    assert len(learned) == len(words)
