"""Tagging of export cells and pivoting them into blocks.

An export cell sits in column `{subject}_{field}` of the wide export (score
columns end in `_1`). Column names are normalized (ends stripped, white-space
runs collapsed) before the subject and field are split off at the first `_`.
Rows repeated in the export have the same cell, so every pivot below uses
order-free aggregates (max of equal values) and counts each cell once.

The name is split at its first `_` before any normalization, which gives the
same subject and field: stripping and collapsing white space never adds or
removes a `_`. Field names hold no white space, so whether a cell belongs to
a field is decided on the raw tail with a character trim alone, and the
regex that collapses white-space runs only runs on the cells that are kept,
once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.scores import cell_kind, parse_score
from scorewright.functions.text import clean_text, collapse_runs, collapse_ws, has_ws, lstrip_ws, rstrip_ws, strip_ws


def normalized_column(c="column_name") -> Column:
    return collapse_ws(c)


def _parts(c="column_name"):
    name = F.col(c) if isinstance(c, str) else c
    parts = F.split(name, "_", 2)
    return name, F.get(parts, 0), F.get(parts, 1)


def column_tail(c="column_name") -> Column:
    """The raw text after the first `_`, trailing white space removed; null
    when the name holds no `_`."""
    return rstrip_ws(_parts(c)[2])


def is_score_column(c="column_name") -> Column:
    """The normalized name ends in `_1` (the `_` may be the first one)."""
    tail = column_tail(c)
    return F.coalesce(tail.endswith("_1") | (tail == "1"), F.lit(False))


def in_fields(scores=(), texts=(), c="column_name") -> Column:
    """The cell is a score column of one of `scores` (`{subject}_{f}_1`) or a
    text column of one of `texts` (`{subject}_{f}`); a trim and a set lookup."""
    tail = column_tail(c)
    out = F.lit(False)
    if scores:
        out = out | tail.isin(*[f"{f}_1" for f in scores])
    if texts:
        out = out | tail.isin(*texts)
    return F.coalesce(out, F.lit(False))


def column_subject(c="column_name") -> Column:
    """Text before the first `_` of the normalized name."""
    name, head, tail = _parts(c)
    return F.when(tail.isNull(), collapse_ws(head)).otherwise(collapse_runs(lstrip_ws(head)))


def column_field(c="column_name") -> Column:
    """Text after the first `_` of the normalized name, without a trailing
    `_1`; empty when the name holds no `_`."""
    tail = column_tail(c)
    base = F.when(tail.endswith("_1"), F.left(tail, F.length(tail) - 2)).otherwise(tail)
    collapsed = F.when(has_ws(base), collapse_runs(base)).otherwise(base)
    return F.coalesce(collapsed, F.lit(""))


def tag_cells(cells: DataFrame) -> DataFrame:
    """Add `column` (normalized name), `subject`, `field` and `is_score`."""
    return cells.withColumns(
        {
            "column": normalized_column(),
            "subject": column_subject(),
            "is_score": is_score_column(),
            "field": column_field(),
        }
    )


def score_cells(cells: DataFrame) -> DataFrame:
    """Score cells only, with their kind ('numeric', 'missing', 'junk') and value."""
    tagged = tag_cells(cells.where(is_score_column()))
    return tagged.withColumn("kind", cell_kind("cell")).withColumn("score", parse_score("cell"))


def text_value(cell: Column, mode: str) -> Column:
    """How a text cell is kept: 'raw' as typed, 'strip'ped, or 'clean'
    (stripped, null when blank or a missing-value token)."""
    if mode == "raw":
        return cell
    if mode == "strip":
        return strip_ws(cell)
    if mode == "clean":
        return clean_text(cell)
    raise ValueError(f"unknown text mode {mode!r}")


def pivot_blocks(
    cells: DataFrame,
    scores: dict[str, str],
    texts: dict[str, str] | None = None,
    text_mode: str = "clean",
    filled_flag: str | None = None,
) -> DataFrame:
    """One row per (submission_seq, subject) holding the named fields.

    `scores` maps output column -> score field (a `{subject}_{field}_1`
    column, parsed to double, null unless numeric); `texts` maps output
    column -> text field. With `filled_flag`, that column tells whether any
    of the block's cells is non-blank and not a missing-value token. Only
    cells of the named fields are shuffled, and the aggregate is combined
    map-side before the exchange.
    """
    texts = texts or {}
    # Keep only the named fields' cells (cheap test on the raw name), then
    # tag and parse each kept cell once; the pivot only picks values by field.
    kept = cells.where(in_fields(list(scores.values()), list(texts.values())))
    tagged = kept.select(
        "submission_seq",
        "cell",
        column_subject().alias("subject"),
        column_field().alias("field"),
        is_score_column().alias("is_score"),
    )
    tagged = tagged.select(
        "submission_seq",
        "subject",
        "field",
        "is_score",
        F.when(F.col("is_score"), parse_score("cell")).alias("_score"),
        F.when(~F.col("is_score"), text_value(F.col("cell"), text_mode)).alias("_text"),
        *([clean_text("cell").isNotNull().alias("_filled")] if filled_flag else []),
    )
    aggs = [
        F.max(F.when(F.col("is_score") & (F.col("field") == f), F.col("_score"))).alias(name)
        for name, f in scores.items()
    ]
    aggs += [
        F.max(F.when(~F.col("is_score") & (F.col("field") == f), F.col("_text"))).alias(name)
        for name, f in texts.items()
    ]
    if filled_flag:
        aggs.append(F.max("_filled").alias(filled_flag))
    return tagged.groupBy("submission_seq", "subject").agg(*aggs)


def any_not_null(cols) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNotNull()
    return out


def present_mean(cols) -> Column:
    """Mean of the non-null columns, null when all are null."""
    total = None
    count = None
    for c in cols:
        v = F.coalesce(F.col(c), F.lit(0.0))
        n = F.col(c).isNotNull().cast("int")
        total = v if total is None else total + v
        count = n if count is None else count + n
    return F.when(count > 0, total / count)
