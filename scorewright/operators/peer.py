"""Peer survey: members rate their teammates.

Export columns: `{member}_Communication_1`, `{member}_Technical_1`,
`{member}_Reliability_1` (scores) and `{member}_Feedback` (text). A record
carries the rater's name and team.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.scores import blend, half_even, parse_recorded, time_then_seq_key
from scorewright.functions.text import clean_text, strip_ws
from scorewright.operators.cells import any_not_null, pivot_blocks, present_mean
from scorewright.operators.running import add_earlier

SKILLS = {"communication": "Communication", "technical": "Technical", "reliability": "Reliability"}
SKILL_COLS = list(SKILLS)


def peer_records(subs: DataFrame) -> DataFrame:
    """Per record: parsed time, cleaned rater and team (null when blank or a
    missing-value token)."""
    return subs.select(
        "submission_seq",
        "response_id",
        parse_recorded("recorded_date").alias("recorded_at"),
        clean_text("rater_name").alias("rater"),
        clean_text("team").alias("team"),
        "rater_name",
        "director_comment",
    )


def member_blocks(cells: DataFrame, feedback: str | None = "raw") -> DataFrame:
    """One row per (submission, member) with the three scores and, unless
    `feedback` is None, the feedback text ('raw', 'strip' or 'clean')."""
    texts = {"feedback": "Feedback"} if feedback else {}
    return pivot_blocks(cells, SKILLS, texts, text_mode=feedback or "clean")


def member_ratings(cells: DataFrame, subs: DataFrame, feedback: bool = True) -> DataFrame:
    """Long peer ratings: one row per submission and member with a numeric score.

    Blank raters and self-ratings are kept; feedback is the raw cell.
    """
    blocks = member_blocks(cells, "raw" if feedback else None).where(any_not_null(SKILL_COLS))
    recs = peer_records(subs).select("submission_seq", "response_id", "recorded_at", "rater", "team")
    out = blocks.join(recs, "submission_seq", "inner")
    cols = ["submission_seq", "response_id", "recorded_at", "rater", "team", "subject", *SKILL_COLS]
    return out.select(*cols, *(["feedback"] if feedback else []))


def has_usable_rater(rater="rater") -> Column:
    """A cleaned rater name that is present and not 'nan' or 'none' in any
    case (the same rule that quarantines anonymous submissions)."""
    c = F.col(rater)
    return c.isNotNull() & ~F.lower(c).isin("nan", "none")


def scored_blocks(cells: DataFrame, subs: DataFrame, feedback: bool = False) -> DataFrame:
    """Peer blocks with a named rater and at least one score, with the block
    value (mean of its present scores). Self-ratings are still included."""
    r = member_ratings(cells, subs, feedback=feedback).where(has_usable_rater())
    return r.withColumn("value", present_mean(SKILL_COLS))


def is_self_rating(rater="rater", subject="subject"):
    return F.lower(F.col(rater)) == F.lower(F.col(subject))


def kept_blocks(cells: DataFrame, subs: DataFrame, feedback: bool = False) -> DataFrame:
    """Blocks that count toward peer grades: named rater, scored, not a self-rating."""
    return scored_blocks(cells, subs, feedback).where(~is_self_rating())


def recency_key():
    """Order of a key's blocks: recorded time ascending, unparsable last, then arrival."""
    return time_then_seq_key("recorded_at", "submission_seq")


def rater_blends(blocks: DataFrame, w_last: float = 0.7, w_prev: float = 0.3) -> DataFrame:
    """Per (team, subject, rater): block count, last block value and the blend.

    Uses count, sum and max_by only, so the aggregate combines map-side and a
    hot key does not end up whole in one task.
    """
    agg = blocks.groupBy("team", "subject", "rater").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("total"),
        F.max_by("value", recency_key()).alias("last_score"),
    )
    return agg.select(
        "team",
        "subject",
        "rater",
        "n",
        "last_score",
        blend(F.col("n"), F.col("total"), F.col("last_score"), w_last, w_prev).alias("weighted"),
    )


def share_action(above: Column, below: Column) -> Column:
    """Bonus when all raters are above, Attention when half of them or more are below; both in per cent."""
    return F.when(above == 100, F.lit("Bonus")).when(below >= 50, F.lit("Attention")).otherwise(F.lit("Normal"))


def grade_members(blends: DataFrame, high: float = 8.0, low: float = 5.0, places: int = 2) -> DataFrame:
    """Per (team, member): mean of rater blends, threshold shares and action.

    Blends are compared after rounding to 9 places, so float noise such as
    0.7*6 + 0.3*6 = 5.999999999999999 does not cross a threshold.
    """
    w9 = F.round(F.col("weighted"), 9)
    g = blends.groupBy("team", "subject").agg(
        F.avg("weighted").alias("avg"),
        (F.lit(100.0) * F.count_if(w9 >= high) / F.count(F.lit(1))).alias("above"),
        (F.lit(100.0) * F.count_if(w9 < low) / F.count(F.lit(1))).alias("below"),
    )
    return grade_rows(g, places)


def grade_rows(members: DataFrame, places: int = 2) -> DataFrame:
    """Report rows from each member's mean (`avg`) and shares of raters `above` and `below` the thresholds."""
    return members.select(
        "team",
        F.col("subject").alias("student"),
        half_even("avg", places).alias("Avg_Score"),
        half_even("above", places).alias("Pct_Above_Threshold"),
        half_even("below", places).alias("Pct_Below_Threshold"),
        share_action(F.col("above"), F.col("below")).alias("Action"),
    )


def grade_history(blocks: DataFrame, high: float = 8.0, low: float = 5.0) -> DataFrame:
    """For every kept block, the member's grade and action once its submission had arrived.

    A block changes one rater's blend; the grade is the mean of the raters' blends so far.
    Earlier blends follow from running counts, sums and the latest value in time order, so
    a late submission takes its place among the earlier ones.
    """
    rows = blocks.select("submission_seq", "team", "subject", "rater", "value", F.struct(recency_key().alias("key"), "value").alias("timed"))
    rows = add_earlier(rows, ["team", "subject", "rater"], {"n": F.lit(1), "total": F.col("value")}, {"last": F.col("timed")})
    last = F.greatest("last", "timed")["value"]
    rows = rows.withColumns({
        "before": F.when(F.col("n") > 0, blend(F.col("n"), F.col("total"), F.col("last.value"))),
        "after": blend(F.col("n") + 1, F.col("total") + F.col("value"), last),
    })
    flag = lambda test: F.coalesce(test.cast("int"), F.lit(0))
    changes = {
        "total": F.col("after") - F.coalesce("before", F.lit(0.0)),
        "raters": F.col("before").isNull().cast("int"),
        "above": flag(F.round("after", 9) >= high) - flag(F.round("before", 9) >= high),
        "below": flag(F.round("after", 9) < low) - flag(F.round("before", 9) < low),
    }
    rows = rows.select("submission_seq", "team", "subject", "rater", *[c.alias(f"new_{name}") for name, c in changes.items()])
    rows = add_earlier(rows, ["team", "subject"], {name: F.col(f"new_{name}") for name in changes})
    now = {name: F.col(name) + F.col(f"new_{name}") for name in changes}
    action = lambda raters, above, below: share_action(100.0 * above / raters, 100.0 * below / raters)
    earlier = action(F.col("raters"), F.col("above"), F.col("below"))
    return rows.select(
        "team",
        F.col("subject").alias("student"),
        "submission_seq",
        "rater",
        (now["total"] / now["raters"]).alias("Avg_Score"),
        action(now["raters"], now["above"], now["below"]).alias("Action"),
        F.when(F.col("raters") > 0, earlier).alias("previous_action"),
    )


def legacy_rows(cells: DataFrame, subs: DataFrame) -> DataFrame:
    """Legacy reshape: one row per (submission, member) with any non-blank cell.

    Scores parse plain decimal text (zero kept); feedback is stripped or null;
    the reviewer is the stripped rater name, '' when null or blank.
    """
    blocks = pivot_blocks(cells, SKILLS, {"feedback": "Feedback"}, "clean", filled_flag="_filled")
    blocks = blocks.where(F.col("_filled"))
    recs = subs.select(
        "submission_seq",
        F.coalesce(strip_ws("rater_name"), F.lit("")).alias("reviewer"),
        clean_text("director_comment").alias("director_comment"),
    )
    return blocks.join(recs, "submission_seq", "inner").select(
        "submission_seq", "reviewer", "subject", *SKILL_COLS, "feedback", "director_comment"
    )
