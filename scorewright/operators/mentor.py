"""Mentor survey: mentors rate teams and members.

Export columns: per team `{team}_MentorName` (text), five scored dimensions
`{team}_OverallSatisfaction_1`, `_CommWithClient_1`, `_AlignWithClient_1`,
`_CriticalThinking_1`, `_Independence_1`, and the unscored texts
`_ClientMeetings`, `_HoursPerWeek`, `_DirectorComment`; per member the peer
rubric `{member}_Communication_1`, `_Technical_1`, `_Reliability_1` and
`{member}_Feedback`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.scores import blend, blend_or_mean, parse_recorded, time_then_seq_key
from scorewright.functions.text import clean_text
from scorewright.operators.cells import any_not_null, pivot_blocks, present_mean

DIMENSIONS = {
    "overall_satisfaction": "OverallSatisfaction",
    "comm_with_client": "CommWithClient",
    "align_with_client": "AlignWithClient",
    "critical_thinking": "CriticalThinking",
    "independence": "Independence",
}
DIM_COLS = list(DIMENSIONS)
# The four dimensions averaged into the team's dimension score; overall
# satisfaction is reported but not averaged.
AVERAGED = ["comm_with_client", "align_with_client", "critical_thinking", "independence"]

SKILLS = {"communication": "Communication", "technical": "Technical", "reliability": "Reliability"}
SKILL_COLS = list(SKILLS)


def mentor_records(subs: DataFrame) -> DataFrame:
    return subs.select(
        "submission_seq",
        "response_id",
        parse_recorded("recorded_date").alias("recorded_at"),
        clean_text("project_team").alias("project_team"),
    )


def team_ratings(cells: DataFrame, subs: DataFrame) -> DataFrame:
    """One row per submission and scored team block: five dimensions, the
    rater (named mentor, else Mentor_<response id>), director comment and
    block value."""
    blocks = pivot_blocks(
        cells, DIMENSIONS, {"_mentor": "MentorName", "director_comment": "DirectorComment"}, "clean"
    ).where(any_not_null(DIM_COLS))
    out = blocks.join(mentor_records(subs), "submission_seq", "inner").withColumnRenamed("subject", "team")
    rater = F.coalesce(F.col("_mentor"), F.concat(F.lit("Mentor_"), F.col("response_id")))
    return out.select(
        "submission_seq",
        "response_id",
        "recorded_at",
        rater.alias("rater"),
        "team",
        "project_team",
        *DIM_COLS,
        "director_comment",
        present_mean(DIM_COLS).alias("value"),
    )


def member_ratings(cells: DataFrame) -> DataFrame:
    """One row per submission and member with a numeric score or a non-blank
    feedback (feedback-only blocks stay)."""
    return (
        pivot_blocks(cells, SKILLS, {"feedback": "Feedback"}, "clean")
        .where(any_not_null([*SKILL_COLS, "feedback"]))
        .select("submission_seq", "subject", *SKILL_COLS, "feedback")
    )


def members_in_teams(members: DataFrame, teams: DataFrame) -> DataFrame:
    """Every member block joins every kept team block of its submission."""
    t = teams.select("submission_seq", "team", "rater", "recorded_at")
    return members.join(t, "submission_seq", "inner")


def oldest_anchored_key():
    """Blocks in recorded time descending, unparsable last, then arrival; the
    maximum of this key is the block weighted 0.7 (normally the oldest)."""
    return time_then_seq_key("recorded_at", "submission_seq", newest_first=True)


def anchor_key(anchor: str = "oldest"):
    """Key whose maximum is the block weighted 0.7: 'oldest' (the mentor
    reports' rule) or 'latest' (recorded time ascending, unparsable last,
    then arrival, as in the peer and client blends)."""
    if anchor == "oldest":
        return oldest_anchored_key()
    if anchor == "latest":
        return time_then_seq_key("recorded_at", "submission_seq")
    raise ValueError(f"unknown anchor {anchor!r}")


def rater_team_scores(blocks: DataFrame, w_last: float = 0.7, w_prev: float = 0.3,
                      anchor: str = "oldest") -> DataFrame:
    """Per (team, rater): count and oldest-anchored blend of block values."""
    agg = blocks.groupBy("team", "rater").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("_total"),
        F.max_by("value", anchor_key(anchor)).alias("_last"),
    )
    return agg.select(
        "team", "rater", "n", blend(F.col("n"), F.col("_total"), F.col("_last"), w_last, w_prev).alias("rater_score")
    )


def team_summary(blocks: DataFrame, w_last: float = 0.7, w_prev: float = 0.3,
                 anchor: str = "oldest") -> DataFrame:
    """Per team in two aggregates over one pass of its blocks: the mean of the
    raters' oldest-anchored blends (`team_score`), each dimension's mean over
    all the team's scores, the average of the four averaged dimensions, the
    sorted rater names and the rater count.

    The per-rater aggregate carries each dimension's sum and count, so the
    team roll-up needs no second pass over the blocks and no join.
    """
    per = blocks.groupBy("team", "rater").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("_total"),
        F.max_by("value", anchor_key(anchor)).alias("_last"),
        *[F.sum(c).alias(f"_s_{c}") for c in DIM_COLS],
        *[F.count(c).alias(f"_n_{c}") for c in DIM_COLS],
    )
    per = per.withColumn("rater_score", blend(F.col("n"), F.col("_total"), F.col("_last"), w_last, w_prev))
    means = [
        F.when(F.sum(f"_n_{c}") > 0, F.sum(f"_s_{c}") / F.sum(f"_n_{c}")).alias(c) for c in DIM_COLS
    ]
    g = per.groupBy("team").agg(
        F.avg("rater_score").alias("team_score"),
        *means,
        F.array_join(F.array_sort(F.collect_list("rater")), ", ").alias("rater_names"),
        F.count(F.lit(1)).alias("reviewer_count"),
    )
    four = sum((F.col(c) for c in AVERAGED[1:]), F.col(AVERAGED[0])) / F.lit(len(AVERAGED))
    return g.withColumn("dimension_avg", four)


def dimension_means(blocks: DataFrame) -> DataFrame:
    """Per team: mean of each dimension over all its scores, and the mean of
    the four averaged dimensions (null when any of them is null)."""
    g = blocks.groupBy("team").agg(*[F.avg(c).alias(c) for c in DIM_COLS])
    four = sum((F.col(c) for c in AVERAGED[1:]), F.col(AVERAGED[0])) / F.lit(len(AVERAGED))
    return g.withColumn("dimension_avg", four)


def rater_names(blocks: DataFrame) -> DataFrame:
    """Per team: distinct raters sorted by byte order and joined with ', '."""
    return blocks.groupBy("team").agg(
        F.array_join(F.array_sort(F.collect_set("rater")), ", ").alias("rater_names"),
        F.count_distinct("rater").alias("reviewer_count"),
    )


def member_rubric(joined: DataFrame, w_last: float = 0.7, w_prev: float = 0.3, order: str = "rater") -> DataFrame:
    """Per (team, subject, skill): count and blend of non-null scores in
    rater-then-time order (or time order with `order='time'`)."""
    stack = F.explode(
        F.array(*[F.struct(F.lit(f).alias("skill"), F.col(c).alias("score")) for c, f in SKILLS.items()])
    )
    long = joined.select("team", "subject", "rater", "recorded_at", "submission_seq", stack.alias("s")).select(
        "team", "subject", "rater", "recorded_at", "submission_seq", "s.skill", "s.score"
    )
    long = long.where(F.col("score").isNotNull())
    agg = _ordered_blend_parts(long, ["team", "subject", "skill"], ["score"], order)
    return agg.select(
        "team", "subject", "skill", F.col("_n_score").alias("n"),
        blend_or_mean(F.col("_n_score"), F.col("_s_score"), F.col("_l_score"), w_last, w_prev).alias("blended"),
    )


def member_blends(joined: DataFrame, w_last: float = 0.7, w_prev: float = 0.3, order: str = "rater") -> DataFrame:
    """Per (team, subject), every member of the joined blocks (feedback-only
    ones too): for each skill the blend of its non-null scores in
    rater-then-time order, null when it has none. No join."""
    g = skill_parts(joined, order)
    blends = [
        F.when(F.col(f"_n_{c}") > 0, blend_or_mean(F.col(f"_n_{c}"), F.col(f"_s_{c}"), F.col(f"_l_{c}"), w_last, w_prev))
        .alias(c)
        for c in SKILL_COLS
    ]
    return g.select("team", "subject", *blends)


def skill_parts(joined: DataFrame, order: str = "rater") -> DataFrame:
    """Per (team, subject), what the blends of each skill follow from: `_n_`, `_s_` and `_l_` columns
    with the number, the sum and the last of its scores."""
    return _ordered_blend_parts(joined, ["team", "subject"], SKILL_COLS, order)


def _ordered_blend_parts(df: DataFrame, keys: list[str], cols: list[str], order: str) -> DataFrame:
    """Per `keys`, for each column c: `_n_c` (non-null count), `_s_c` (sum)
    and `_l_c` (the last non-null value in the blend order).

    In rater order the work is split in two aggregates: per rater, the count,
    sum and latest value by a time key that keeps the aggregate hash-based;
    then per key the sums and the value of the last rater by name. Only the
    second, over one row per rater, needs a sort-based aggregate (its key is
    a string).
    """
    tkey = time_then_seq_key("recorded_at", "submission_seq")

    def parts(key):
        out = []
        for c in cols:
            out += [
                F.count(c).alias(f"_n_{c}"),
                F.sum(c).alias(f"_s_{c}"),
                F.max_by(c, F.when(F.col(c).isNotNull(), key)).alias(f"_l_{c}"),
            ]
        return out

    if order == "time":
        return df.groupBy(*keys).agg(*parts(tkey))
    if order != "rater":
        raise ValueError(f"unknown order {order!r}")
    per_rater = df.groupBy(*keys, "rater").agg(*parts(tkey))
    rolled = []
    for c in cols:
        rolled += [
            F.sum(f"_n_{c}").alias(f"_n_{c}"),
            F.sum(f"_s_{c}").alias(f"_s_{c}"),
            F.max_by(f"_l_{c}", F.when(F.col(f"_n_{c}") > 0, F.col("rater"))).alias(f"_l_{c}"),
        ]
    return per_rater.groupBy(*keys).agg(*rolled)
