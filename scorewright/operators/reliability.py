"""How far the raters of a survey agree, per question.

The measure is Krippendorff's alpha for interval data: one minus the variance within
subjects over the variance of all scores. 1 means that raters agree fully, 0 that their
scores tell no more about a subject than chance.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.scores import time_then_seq_key


def long_scores(blocks: DataFrame, survey: str, fields: dict[str, str], member: str | None = None) -> DataFrame:
    """One row per score of `blocks`; `fields` maps score columns to question names, `member` names the rated member."""
    subject = F.col(member) if member else F.lit(None).cast("string")
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("field"), F.col(c).alias("score")) for c, name in fields.items()]))
    rows = blocks.select(
        F.lit(survey).alias("survey"), F.struct("team", subject.alias("member")).alias("subject"), "rater",
        time_then_seq_key("recorded_at", "submission_seq").alias("at"), each.alias("given"),
    )
    return rows.select("survey", "given.field", "subject", "rater", "at", "given.score").where("score IS NOT NULL")


def rater_agreement(scores: DataFrame) -> DataFrame:
    """Per survey and field: subjects with two raters or more, their scores, and the raters' agreement.

    Each rater counts once per subject, with the latest score. Agreement is null if no
    subject counts or all scores are equal.
    """
    question = ["survey", "field"]
    latest = scores.groupBy(*question, "subject", "rater").agg(F.max_by("score", "at").alias("score"))
    subjects = latest.groupBy(*question, "subject").agg(F.count("score").alias("n"), F.var_samp("score").alias("within"))
    counted = latest.join(subjects.where("n > 1"), [*question, "subject"])
    spread = counted.groupBy(*question).agg(
        F.count("score").alias("ratings"), F.var_samp("score").alias("overall"), F.avg("within").alias("within")
    )
    numbers = subjects.groupBy(*question).agg(F.count_if(F.col("n") > 1).alias("subjects"))
    return numbers.join(spread, question, "left").select(
        *question, "subjects", F.coalesce("ratings", F.lit(0)).alias("ratings"),
        F.when(F.col("overall") > 0, 1 - F.col("within") / F.col("overall")).alias("agreement"),
    )
