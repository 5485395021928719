"""Leniency of raters: how much higher than others a rater scores the same teammates.

In each team, a score s of a rater for a subject is explained by the subject's level a
and the rater's leniency b, as the values that minimize the sum of (s - a - b)^2 over
the scores plus the sum of b^2 over the raters. For given b, a subject's level is the
mean of s - b, so only b is solved for, by conjugate gradients. The system's smallest
eigenvalue is at least 1, hence the error never exceeds the length of the residual.

A team of up to `LARGE_TEAM` scores is solved in one task. Larger ones (such as all
raters who named no team) are solved together by joins and aggregates over all tasks.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGE_TEAM = 200_000
PRECISION = 1e-6


def team_leniency(rater: np.ndarray, subject: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Leniency of raters 0, 1, ... of one team; the arrays have one entry a score."""
    weight, given = np.bincount(rater) + 1.0, np.bincount(subject)

    def common(values):
        """For each rater, the sum over rated subjects of the subject's mean value."""
        return np.bincount(rater, (np.bincount(subject, values) / given)[subject])

    found = np.zeros(len(weight))
    rest = np.bincount(rater, score) - common(score)
    step, length = rest / weight, np.sum(rest**2 / weight)
    while np.sqrt(np.sum(rest**2)) > PRECISION:
        moved = weight * step - common(step[rater])
        size = length / np.sum(step * moved)
        found += size * step
        rest = rest - size * moved
        last, length = length, np.sum(rest**2 / weight)
        step = rest / weight + length / last * step
    return found


def _solve_team(scores: pd.DataFrame) -> pd.DataFrame:
    rater, names = pd.factorize(scores["rater"])
    found = team_leniency(rater, pd.factorize(scores["subject"])[0], scores["weighted"].to_numpy())
    return pd.DataFrame({"team": [scores["team"].iloc[0]] * len(names), "rater": names, "leniency": found})


def _solve_large(scores: DataFrame) -> DataFrame:
    """The same steps for all given teams at once, as one system without links between them."""
    edges = scores.select(F.struct("team").alias("t"), "subject", "rater", "weighted").checkpoint()

    def common(values: DataFrame, name: str) -> DataFrame:
        means = values.groupBy("t", "subject").agg(F.avg(name).alias("mean"))
        return edges.join(means, ["t", "subject"]).groupBy("t", "rater").agg(F.sum("mean").alias("common"))

    state = edges.groupBy("t", "rater").agg((F.count(F.lit(1)) + 1.0).alias("weight"), F.sum("weighted").alias("total"))
    state = state.join(common(edges, "weighted"), ["t", "rater"]).select(
        "t", "rater", "weight", F.lit(0.0).alias("found"), (F.col("total") - F.col("common")).alias("rest"),
        ((F.col("total") - F.col("common")) / F.col("weight")).alias("step"),
    ).checkpoint()
    sizes = (F.sum(F.expr("rest * rest / weight")), F.sum(F.expr("rest * rest")))
    length, error = state.agg(*sizes).first()
    while error > PRECISION**2:
        steps = edges.join(state.select("t", "rater", "step"), ["t", "rater"])
        moved = state.join(common(steps, "step"), ["t", "rater"]).withColumn("moved", F.expr("weight * step - common")).checkpoint()
        size = length / moved.agg(F.sum(F.expr("step * moved"))).first()[0]
        state = moved.withColumn("found", F.col("found") + size * F.col("step")).withColumn(
            "rest", F.col("rest") - size * F.col("moved")
        )
        last = length
        length, error = state.agg(*sizes).first()
        state = state.withColumn("step", F.expr("rest / weight") + length / last * F.col("step")).drop("common", "moved")
    return state.select("t.team", "rater", F.col("found").alias("leniency"))


def rater_leniency(scores: DataFrame, large_team: int = LARGE_TEAM) -> DataFrame:
    """(team, rater, leniency) from one row (team, subject, rater, weighted) for each score; a null team is a team."""
    scores = scores.select("team", "subject", "rater", "weighted").checkpoint()
    large = scores.groupBy("team").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > large_team)
    large = large.select(F.struct("team").alias("large")).checkpoint()
    same = F.struct(scores["team"]) == large["large"]
    small = scores.join(large, same, "left_anti").groupBy("team").applyInPandas(_solve_team, "team string, rater string, leniency double")
    return small if large.isEmpty() else small.union(_solve_large(scores.join(large, same, "left_semi")))


def adjust_scores(scores: DataFrame, leniency: DataFrame) -> DataFrame:
    """Per team and subject: the plain mean, the mean without each rater's leniency, and the number of raters."""
    same = scores["team"].eqNullSafe(leniency["team"]) & (scores["rater"] == leniency["rater"])
    rows = scores.join(leniency, same).select(scores["team"], "subject", "weighted", "leniency")
    return rows.groupBy("team", "subject").agg(
        F.avg("weighted").alias("Avg_Score"),
        F.avg(F.col("weighted") - F.col("leniency")).alias("Adjusted_Score"),
        F.count(F.lit(1)).alias("Rater_Count"),
    ).withColumnRenamed("subject", "student")
