"""Exact copies, near copies and repeated lines against brute force."""

import hashlib
import random
import re

from pyspark.sql import functions as F
from scorewright.llm.exact_dedup import exact_duplicates
from scorewright.llm.line_dedup import remove_repeated_lines

SPACE = "\x20\x09-\x0d"


def some_texts(seed=1):
    """Made-up texts: sentences, copies with a few changed words, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(400)]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice((3, 12, 60, 150)))]
        for changes in (0, 0, 1, 2, 4):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            cut = rng.randrange(len(copy))
            texts.append(" ".join(copy[:cut]) + "\n" + " ".join(copy[cut:]))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    odd = [(900, None), (901, ""), (902, " \t\n "), (903, "one"), (904, "ONE"), (None, texts[0]), rows[3], rows[3], (rows[3][0], "other text here")]
    return rows + odd + [(905, "very long " * 60_000)]


def shingle_set(text):
    words = re.findall(f"[^{SPACE}]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def similar(a, b):
    return bool(a) and 100 * len(a & b) >= 80 * len(a | b)


def test_exact_copies(make_docs):
    rows = some_texts()
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(f"[{SPACE}]+", " ", text or ""), []).append(i)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for n, i in enumerate(sorted(ids, key=lambda i: (i is None, i))):
            want.append((i, keep, len(ids), n == 0, digest))
    got = [tuple(r) for r in exact_duplicates(make_docs(rows)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_exact_copies_with_colliding_digests(make_docs):
    rows = [(1, "a b"), (2, "c"), (3, "a\tb"), (4, "c")]
    found = exact_duplicates(make_docs(rows), digest=lambda text: F.lit("same")).collect()
    assert sorted((r["doc_id"], r["keep_id"]) for r in found) == [(1, 1), (2, 2), (3, 1), (4, 2)]


def test_repeated_lines(make_docs):
    rows = [(i, t) for i, t in some_texts(2) if i is not None]
    lines = sorted(
        {(i, t or "", n, line) for i, t in rows for n, line in enumerate((t or "").split("\n")) if line.split()},
        key=lambda x: x[0],
    )
    distinct = dict.fromkeys(i for i, *_ in lines)
    got = {(r["doc_id"], r["text"]) for r in remove_repeated_lines(make_docs(rows)).collect()}
    texts = {i: [t for j, t in rows if i == j] for i in distinct}
    sets = {line: shingle_set(line) for *_, line in lines}
    for i in distinct:
        if len(set(texts[i])) > 1:
            continue
        text = texts[i][0]
        kept = []
        for n, line in enumerate(text.split("\n")):
            earlier = [l for j, _, m, l in lines if (j, m) < (i, n)]
            if not line.split() or not any(similar(sets[line], sets[e]) for e in earlier):
                kept.append(line)
        assert (i, "\n".join(kept)) in got
    assert (900, None) in got and (901, "") in got


def test_the_removal_count_replaces_a_column_of_its_name(make_docs):
    found = remove_repeated_lines(make_docs([(1, "a b\na b"), (2, "c")]), removed_col="size")
    assert found.columns.count("size") == 1
    assert sorted((r["doc_id"], r["size"]) for r in found.collect()) == [(1, 1), (2, 0)]


def test_common_and_usual_lines_are_both_removed(make_docs):
    """A line that every text holds, and lines that two of 1,100 texts share."""
    found = remove_repeated_lines(make_docs([(k, f"shared line\nown{k // 2} text") for k in range(1100)]))
    want = {k: "" if k % 2 else f"own{k // 2} text" for k in range(1100)}
    assert {r["doc_id"]: r["text"] for r in found.collect()} == want | {0: "shared line\nown0 text"}
