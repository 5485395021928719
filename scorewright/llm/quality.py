"""Text quality scores from document statistics.

Every whole text is reduced to a row of statistics (shares of character kinds,
word lengths, repetition of words and lines). Boosted trees learn the label from
those of the labelled documents and score all documents.

At most `max_rows` labels are used for fitting, those with the lowest hash of their
id; scores cover every document.

Defined results for odd input: a null text has the statistics of an empty one
and gets a score like any other. Labels that are null or whose document is
missing are left out; a document labelled twice counts twice. Repeated rows get
equal scores. Without labels of both kinds, every score is the smoothed share
of good labels. An empty table gives an empty result. Only the id and text
columns are read.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.boosting import TreeEnsemble, fit_trees
from scorewright.llm.words import distinct_per_group, hash_spans, text_chunks, word_spans

_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:",
    "shout": b"!?",
    "symbol": b"#$%&*+=<>@^_~\\/",
    "bracket": b"()[]{}|",
    "blank": b" \t\r",
}
_KIND_OF = np.zeros(256, dtype=np.uint8)
for _number, _letters in enumerate(_KINDS.values(), 1):
    _KIND_OF[list(_letters)] = _number
_KIND_OF[128:] = len(_KINDS) + 1

STATISTICS = (
    "log_bytes", "log_words", "word_bytes", "long_words", "word_variety", "top_word_share",
    "lines_per_word", "line_variety", "digit_words", *_KINDS, "other_script",
)


def _per_text(values, firsts):
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return total[firsts[1:]] - total[firsts[:-1]]


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text."""
    parts = [np.zeros((0, len(STATISTICS)), np.float32)]
    for _, data, offsets in text_chunks(column):
        n_bytes = np.diff(offsets)
        some = np.maximum(n_bytes, 1)
        starts, ends, firsts = word_spans(data, offsets)
        n_words = np.diff(firsts)
        words = np.maximum(n_words, 1)
        length = ends - starts
        hashes = hash_spans(data, starts, ends)
        kinds, kind_begins = distinct_per_group(hashes, firsts)
        text_of = np.repeat(np.arange(len(n_words)), n_words)
        order = np.lexsort((hashes, text_of))
        run = np.flatnonzero(np.concatenate(([True], (hashes[order][1:] != hashes[order][:-1])
                                             | (text_of[order][1:] != text_of[order][:-1])))) if len(order) else []
        top = np.zeros(len(n_words))
        if len(order):
            np.maximum.at(top, text_of[order][run], np.diff(np.append(run, len(order))))
        breaks = data == 10
        edge = np.unique(np.concatenate((offsets, np.flatnonzero(breaks) + 1)))
        line_hash = hash_spans(data, edge[:-1], edge[1:] - breaks[edge[1:] - 1]) if len(data) else np.zeros(0, np.uint64)
        line_firsts = np.searchsorted(edge[:-1], offsets)
        n_lines = np.diff(line_firsts)
        _, line_begins = distinct_per_group(line_hash, line_firsts)
        kind = _KIND_OF[data]
        columns = [
            np.log1p(n_bytes),
            np.log1p(n_words),
            _per_text(length, firsts) / words,
            _per_text(length > 15, firsts) / words,
            np.diff(kind_begins) / words,
            top / words,
            n_lines / words,
            np.diff(line_begins) / np.maximum(n_lines, 1),
            _per_text(_KIND_OF[data[starts]] == 2, firsts) / words,
            *(_per_text(kind == k, offsets) / some for k in range(1, len(_KINDS) + 2)),
        ]
        parts.append(np.stack(columns, axis=1).astype(np.float32))
    return np.concatenate(parts)


def _with_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_statistics(batch.column(1))
        offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS))
        values = pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column(0), values], ["id", "statistics"])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, statistics) for every row of `docs`."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_with_statistics, f"id {kind}, statistics array<float>")


def _sample_labels(labels: DataFrame, id_col: str, label_col: str, max_rows: int) -> DataFrame:
    """(id, label) of all labels, or of about `max_rows` and never more, picked by the hash of the id."""
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).dropna()
    share = 0.95 * max_rows / max(known.count(), 1)
    if share < 0.95:
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 32)) < int(share * (1 << 32)))
    return known.limit(max_rows)


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 20_000,
) -> TreeEnsemble:
    """Trees fitted on the texts that `labels` marks with 0 or 1; only these texts get statistics here."""
    picked = F.broadcast(_sample_labels(labels, id_col, label_col, max_rows))
    marked = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(picked, "id")
    marked = marked.select(F.struct("id", "label").alias("key"), "text")
    sample = document_statistics(marked, "key").limit(max_rows).orderBy("id.id", "id.label", "statistics").toPandas()
    x = np.stack(sample["statistics"]) if len(sample) else np.zeros((0, len(STATISTICS)), np.float32)
    return fit_trees(x, np.array([key["label"] > 0 for key in sample["id"]], bool))


def _scorer(model: TreeEnsemble):
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(text_statistics(texts)))

    return score


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """(id, score) for every document, learned from `labels`."""
    score = _scorer(learn_quality(docs, labels, id_col, text_col, label_col))
    return docs.select(docs[id_col].alias(id_col), score(docs[text_col]).alias("score"))


def keep_good_texts(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """The rows of `docs` whose text scores `threshold` or more, with all their columns."""
    score = _scorer(learn_quality(docs, labels, id_col, text_col, label_col))
    return docs.where(score(docs[text_col]) >= threshold)
