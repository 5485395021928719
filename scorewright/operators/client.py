"""Client survey: project sponsors rate teams and their members.

Export columns: per team `{team}_OverallSatisfaction_1`, `_TechnicalEquipped_1`,
`_Independence_1`, `_MeetingUse_1`, `_FutureCollab_1` and the text
`{team}_AdditionalFeedback`; per member `{member}_Overall_1`. A record names
the organization, the client and the team picked in a dropdown.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.scores import blend, normalized_blend, parse_recorded, parse_score, time_then_seq_key
from scorewright.functions.text import clean_text
from scorewright.operators.cells import any_not_null, column_subject, column_tail, pivot_blocks, present_mean

TEAM_METRICS = {
    "overall_satisfaction": "OverallSatisfaction",
    "technical_equipped": "TechnicalEquipped",
    "independence": "Independence",
    "meeting_use": "MeetingUse",
    "future_collab": "FutureCollab",
}
METRIC_COLS = list(TEAM_METRICS)

# Report column of each team metric.
REPORT_NAMES = {
    "overall_satisfaction": "Team_OverallSatisfaction",
    "technical_equipped": "Team_TechnicalEquipped",
    "independence": "Team_Independence",
    "meeting_use": "Team_MeetingUse",
    "future_collab": "Team_FutureCollaboration",
}


def client_records(subs: DataFrame) -> DataFrame:
    """Per record: parsed time, rater (client name, else Reviewer_<response id>),
    cleaned dropdown team and organization."""
    return subs.select(
        "submission_seq",
        "response_id",
        parse_recorded("recorded_date").alias("recorded_at"),
        F.coalesce(clean_text("client_name"), F.concat(F.lit("Reviewer_"), F.col("response_id"))).alias("rater"),
        clean_text("project_team").alias("project_team"),
        clean_text("organization").alias("organization"),
    )


def team_ratings(cells: DataFrame, subs: DataFrame, feedback: bool = True) -> DataFrame:
    """Long team ratings: one row per submission and scored team block, with
    the block value (mean of its present scores)."""
    texts = {"feedback": "AdditionalFeedback"} if feedback else {}
    blocks = pivot_blocks(cells, TEAM_METRICS, texts, "clean").where(any_not_null(METRIC_COLS))
    out = blocks.join(client_records(subs), "submission_seq", "inner").withColumnRenamed("subject", "team")
    cols = [
        "submission_seq",
        "response_id",
        "recorded_at",
        "rater",
        "team",
        "project_team",
        "organization",
        *METRIC_COLS,
    ]
    return out.select(*cols, *(["feedback"] if feedback else []), present_mean(METRIC_COLS).alias("value"))


def member_overall(cells: DataFrame) -> DataFrame:
    """One numeric client score per submission and member.

    The column ends in `_Overall_1`; the member is the text before its first
    `_`, also when the name holds a second one.
    """
    tail = column_tail()
    return (
        cells.where((tail == "Overall_1") | tail.endswith("_Overall_1"))
        .groupBy("submission_seq", column_subject().alias("subject"))
        .agg(F.max(parse_score("cell")).alias("score"))
        .where(F.col("score").isNotNull())
    )


def recency_key():
    """Recorded time ascending, unparsable last, then arrival."""
    return time_then_seq_key("recorded_at", "submission_seq")


def rater_scores(blocks: DataFrame, w_last: float = 0.7, w_prev: float = 0.3,
                 keys: tuple[str, ...] = ("team", "rater"), dimension_sums: bool = False) -> DataFrame:
    """Per key (default (team, rater)): count, plain mean and normalized
    recency blend of `value` in recorded-time order.

    With `dimension_sums`, also each metric's sum and count over the blocks
    whose dropdown names the team (`_s_<metric>`, `_n_<metric>`), so a team
    roll-up of this table gives the pooled dimensions without another pass.
    """
    sums = []
    if dimension_sums:
        own = F.col("project_team") == F.col("team")
        sums = [F.sum(F.when(own, F.col(c))).alias(f"_s_{c}") for c in METRIC_COLS]
        sums += [F.count(F.when(own, F.col(c))).alias(f"_n_{c}") for c in METRIC_COLS]
    agg = blocks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("_total"),
        F.max_by("value", recency_key()).alias("_last"),
        *sums,
    )
    weighted = normalized_blend(F.col("n"), F.col("_total"), F.col("_last"), w_last, w_prev)
    return agg.select(
        *keys,
        "n",
        (F.col("_total") / F.col("n")).alias("mean_score"),
        weighted.alias("weighted_score"),
        *[c for c in agg.columns if c.startswith(("_s_", "_n_"))],
    )


def team_organization(blocks: DataFrame) -> DataFrame:
    """Per team with a kept block: the most frequent organization (ties to the
    smallest), null when no block names one."""
    counts = blocks.groupBy("team", "organization").agg(F.count(F.lit(1)).alias("n"))
    rank = F.struct(F.col("organization").isNull(), -F.col("n"), F.col("organization"))
    return counts.groupBy("team").agg(F.min_by("organization", rank).alias("organization"))


def dimension_scores(blocks: DataFrame, w_last: float = 0.7, w_prev: float = 0.3) -> DataFrame:
    """Per (team, metric): scores pooled over raters from blocks whose dropdown
    names the team; count, mean and the 0.7/0.3 blend in time order."""
    own = blocks.where(F.col("project_team") == F.col("team"))
    stack = F.explode(
        F.array(*[F.struct(F.lit(f).alias("metric"), F.col(c).alias("score")) for c, f in TEAM_METRICS.items()])
    )
    long = own.select("team", "recorded_at", "submission_seq", stack.alias("m")).select(
        "team", "recorded_at", "submission_seq", "m.metric", "m.score"
    )
    long = long.where(F.col("score").isNotNull())
    agg = long.groupBy("team", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("score").alias("_total"),
        F.max_by("score", recency_key()).alias("_last"),
    )
    return agg.select(
        "team",
        "metric",
        "n",
        (F.col("_total") / F.col("n")).alias("mean_score"),
        blend(F.col("n"), F.col("_total"), F.col("_last"), w_last, w_prev).alias("weighted_score"),
    )


def action_by_score(score, low: float):
    """Bonus at a perfect 10, Attention at or below `low`, else Normal."""
    s = F.round(score, 9)
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(F.round(score, 6) == 10, F.lit("Bonus"))
        .when(s <= low, F.lit("Attention"))
        .otherwise(F.lit("Normal"))
    )


def final_score(action, team_score, member_score, bonus_percent: float = 5.0):
    """Normal 10T, Attention T*M, Bonus 10T(1 + bonus/100); null inputs give null."""
    return (
        F.when(team_score.isNull() | member_score.isNull(), F.lit(None).cast("double"))
        .when(action == "Normal", F.lit(10.0) * team_score)
        .when(action == "Attention", team_score * member_score)
        .when(action == "Bonus", F.lit(10.0) * team_score * F.lit(1.0 + bonus_percent / 100.0))
    )
