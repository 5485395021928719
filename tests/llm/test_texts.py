"""Byte pairs, benchmark search, URL rules, shards and the whole pipeline."""

import os
import random

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from scorewright.llm import url_filter
from scorewright.llm.byte_pairs import SPLIT_PATTERN, encode_texts
from scorewright.llm.decontamination import common_subsequence, drop_contaminated, find_benchmark_items, latent_space
from scorewright.llm.queries import URL_RULES, byte_vocabulary
from scorewright.llm.sharding import assign_shards, claim_slots
from scorewright.llm.url_filter import judge_urls


def test_token_ids_and_round_trip(make_docs, documents):
    ranks = byte_vocabulary()
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(1, None), (2, ""), (3, " \n\t x  "), (4, "a" * 3000 + " " + "the" * 700), (5, "<|endoftext|>"), (6, "né 漢字 🙂 !")]
    mixed = random.Random(5)  # white space, apostrophes and numerals in any order
    rows += [(10 + n, "".join(mixed.choices(" \n\t\x1c\x85  ab'st1½.é_", k=60))) for n in range(90)]
    rows += [(100 + r["doc_id"], r["text"]) for r in documents.collect()]
    found = {r["doc_id"]: r for r in encode_texts(make_docs(rows), ranks).collect()}
    for i, text in rows:
        assert found[i]["ids"] == library.encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]) == (text or "").encode()
    assert encode_texts(make_docs([]), ranks).count() == 0


ITEM = "Which river runs through the old town of Ambria and ends in the northern sea? It is the long river Tesk."


def test_benchmark_items_are_found(spark, make_docs, documents):
    """The item and the texts around it are made up."""
    filler = " ".join(r["text"] for r in documents.limit(5).collect())
    reworded = ITEM.replace("runs", "flows").replace("old", "ancient").replace("northern", "cold")
    shared = "through the old town of Ambria"
    rows = [(1, filler + " " + ITEM + " " + filler), (2, filler + " " + reworded), (3, filler + " " + shared), (4, None), (5, "")]
    items = spark.createDataFrame([(7, ITEM), (8, "too short"), (9, None)], "item_id int, text string")
    docs = make_docs(rows)
    assert sorted((r["doc_id"], r["item_id"]) for r in find_benchmark_items(docs, items).collect()) == [(1, 7), (2, 7)]
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5]
    assert find_benchmark_items(make_docs([]), items).count() == 0
    assert find_benchmark_items(docs, items.limit(0)).count() == 0


def test_items_of_common_words_are_found(spark, make_docs):
    """Made-up texts: the first item's words stand in many documents, the second's in none."""
    rng = random.Random(4)
    words = [f"w{n}" for n in range(100)]
    item = " ".join(rng.sample(words, 24))
    rows = [(n, " ".join(rng.sample(words, 60))) for n in range(600)] + [(1000, " ".join(rng.sample(words, 13)) + " " + item)]
    absent = " ".join(f"absent{n}" for n in range(20))
    items = spark.createDataFrame([(1, item), (2, absent)], "item_id int, text string")
    found = find_benchmark_items(make_docs(rows), items).where("overlap = 1").collect()
    assert (1000, 1) in {(r["doc_id"], r["item_id"]) for r in found}


def test_items_in_capitals_are_found(spark, make_docs):
    """The item is made up."""
    item = "où était né l'élève âgé préféré à l'école d'été près du théâtre fermé"
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    found = find_benchmark_items(make_docs([(1, item.upper()), (2, "autre texte")]), items).collect()
    assert [(r["doc_id"], r["overlap"]) for r in found] == [(1, 1.0)]


def test_short_items_are_found_as_one_sequence(spark, make_docs):
    """The items are made up."""
    items = spark.createDataFrame([(1, "Who built Ambria?"), (2, "Tesk"), (3, "")], "item_id int, text string")
    rows = [(1, "they ask: who built Ambria"), (2, "who has built Ambria"), (3, "who built"), (4, None), (5, "the Tesk")]
    found = find_benchmark_items(make_docs(rows), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (5, 2)]


def test_latent_space_holds_the_leading_singular_vectors(spark):
    rng = np.random.default_rng(3)
    passages = [(10 * (n % 4) + rng.integers(0, 10, 16)).tolist() for n in range(60)]  # four topics of ten words
    weight = rng.uniform(1, 3, 40)
    space = latent_space(spark.createDataFrame([(p,) for p in passages], "terms array<long>"), weight, 4, rounds=12)
    matrix = np.array([np.bincount(p, minlength=40) * weight for p in passages])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    leading = np.linalg.svd(matrix)[2][:4]
    assert space.shape == (40, 4) and np.allclose(space.T @ space, np.eye(4), atol=1e-4)
    assert np.linalg.norm(matrix @ space) == pytest.approx(np.linalg.norm(matrix @ leading.T), rel=1e-3)


def test_common_subsequence():
    assert common_subsequence("abcbdab", "bdcaba") == 4
    assert common_subsequence("abc", "") == 0


@pytest.mark.parametrize("most_rules", [url_filter.MAX_RULES, 2])
def test_url_rules(spark, monkeypatch, most_rules):
    """With few and with more rules than a worker holds."""
    monkeypatch.setattr(url_filter, "MAX_RULES", most_rules)
    urls = {
        "http://a.com/x": ("com/", "allow"),
        "http://a.com": (None, "allow"),
        "https://WWW.Example.com/en/1?x=/fr/": ("www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("example.com/en/", "block"),
        "https://badexample.com/en/": ("com/", "allow"),
        "http://x.net/es/1#t": ("net/es/", "block"),
        "http://x.net/es": (None, "allow"),
        "no scheme.com/": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "h", "r") for u in urls], "url string, host string, row string")
    found = judge_urls(pages, URL_RULES).collect()
    assert {r["url"]: (r["rule"], r["verdict"]) for r in found} == urls and len(found) == len(urls)
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_shards_share_the_slots_and_stay_put(make_docs):
    names = [f"s{n}" for n in range(10)]
    before, after = claim_slots(names, 1009), claim_slots(names[:-1], 1009)
    assert {before.count(n) for n in range(10)} <= {100, 101}
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.2 * 1009
    with pytest.raises(ValueError):
        claim_slots(names, 1000)
    docs = make_docs([(k, f"t{k}") for k in range(500)] + [(None, f"t{k}") for k in range(500)] + [(1, "again")])
    found = assign_shards(docs, ["doc_id"], names, spread=["text"]).collect()
    assert len(found) == 1001 and all(r["shard"] in names for r in found)
    assert len({r["shard"] for r in found if r["doc_id"] == 1}) == 1
    assert len({r["shard"] for r in found if r["doc_id"] is None}) == 10
    assert assign_shards(make_docs([]), ["doc_id"], names).count() == 0


def test_pipeline_stages_follow_each_other(spark, sf_tiny, documents):
    odd = spark.createDataFrame([(None, None, None, None, None), (5000, "", "en", None, 0)], documents.schema)
    docs = documents.union(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_tiny)
        assert kept.columns == documents.columns, name
        docs = spark.createDataFrame(kept.collect(), documents.schema)
        assert 0 < docs.count() <= documents.count() + 2
        assert stage(spark, documents.limit(0), sf_tiny).count() == 0
    tokens = corpus_pipeline.tokenize(spark, docs, sf_tiny).collect()
    assert len(tokens) == docs.count() and all(r["round_trip"] for r in tokens)
    assert os.environ["TOKENIZER_DIR"]
