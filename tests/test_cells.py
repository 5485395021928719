"""Column-name tagging of export cells against a plain-Python statement of
the rule: normalize (strip the ends, collapse white-space runs to one space),
split at the first `_`, drop a trailing `_1` from the field."""

import re

import pytest
from pyspark.sql import functions as F

from scorewright.functions.text import UNEVEN_RUN, WS_CHARS, WS_CODEPOINTS, collapse_runs
from scorewright.operators.cells import in_fields, pivot_blocks, tag_cells

_RUN = re.compile("[" + re.escape(WS_CHARS) + "]+")


def _normalize(name):
    return _RUN.sub(" ", name.strip())


def _expected(name):
    col = _normalize(name)
    subject, sep, after = col.partition("_")
    field = re.sub(r"_1\Z", "", after) if sep else ""
    return col, subject, field, col.endswith("_1")


NAMES = [
    "Smith, Jo_Communication_1",
    "  Smith,  Jo _Communication_1 ",
    "Smith,　Jo_Technical_1\t",
    "Smith, Jo_ Reliability_1",
    "Smith, Jo_Feedback\n",
    "NoSeparator",
    "  padded only  ",
    "_Feedback",
    "X_1",
    "X_1 ",
    "X__1",
    "A_B_C_1",
    "T03-00042_OverallSatisfaction_1",
    "T03-00042_AdditionalFeedback",
    "Ünïcödé, Ñame _Communication_1 ",
    "Lead Space_Feedback",
    "",
]


@pytest.fixture(scope="module")
def tagged(spark):
    rows = [(i, "peer", n, "7") for i, n in enumerate(NAMES)]
    df = spark.createDataFrame(rows, "submission_seq long, export_name string, column_name string, cell string")
    return {r["submission_seq"]: r for r in tag_cells(df).collect()}


@pytest.mark.parametrize("i", range(len(NAMES)))
def test_tag_matches_normalized_split(tagged, i):
    r = tagged[i]
    assert (r["column"], r["subject"], r["field"], r["is_score"]) == _expected(NAMES[i])


def test_field_filter_agrees_with_tags(spark):
    rows = [(i, "peer", n, "7") for i, n in enumerate(NAMES)]
    df = spark.createDataFrame(rows, "submission_seq long, export_name string, column_name string, cell string")
    scores, texts = ["Communication", "OverallSatisfaction"], ["Feedback", "AdditionalFeedback"]
    got = {r["submission_seq"] for r in df.where(in_fields(scores, texts)).collect()}
    want = set()
    for i, n in enumerate(NAMES):
        _, _, field, is_score = _expected(n)
        if (is_score and field in scores) or (not is_score and field in texts):
            want.add(i)
    assert got == want


def test_pivot_counts_repeated_cells_once(spark):
    rows = [
        (1, "peer", "A, B_Communication_1", " 8 "),
        (1, "peer", "A, B_Communication_1", " 8 "),
        (1, "peer", "A,  B_Technical_1", "6"),
        (1, "peer", "A, B_Feedback", "  fine  "),
        (2, "peer", "A, B_Communication_1", "N/A"),
    ]
    df = spark.createDataFrame(rows, "submission_seq long, export_name string, column_name string, cell string")
    out = pivot_blocks(df, {"c": "Communication", "t": "Technical"}, {"f": "Feedback"}, "strip")
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, "A, B", 8.0, 6.0, "fine"), (2, "A, B", None, None, None)]


def test_only_uneven_white_space_is_rewritten(spark):
    """Every run becomes one space; a lone space, the usual case, is no match that costs time."""
    texts = [form.format(chr(c)) for c in WS_CODEPOINTS for form in ("a{0}b", "{0}a{0}{0}b ", "a {0} b{0}", "é{0}b c")]
    rows = spark.createDataFrame([(t, _RUN.sub(" ", t)) for t in texts], "text string, want string")
    assert rows.where(collapse_runs("text") != F.col("want")).count() == 0
    assert spark.range(1).where(F.lit("Last, First Second").rlike(UNEVEN_RUN)).count() == 0
