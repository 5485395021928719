"""Agreement of raters against the definition in plain Python. The scores are made up."""

import datetime
import random
import statistics

import pytest

from scorewright.operators.reliability import long_scores, rater_agreement


def _agreement(rows):
    latest = {}
    for seq, team, rater, at, score in sorted(rows, key=lambda r: (r[3] is None, r[3] or datetime.datetime.min, r[0])):
        if score is not None:
            latest[team, rater] = score
    subjects = {team: [s for (t, _), s in latest.items() if t == team] for team, _ in latest}
    subjects = [scores for scores in subjects.values() if len(scores) > 1]
    every = [s for scores in subjects for s in scores]
    overall = statistics.variance(every) if every else 0
    within = sum(statistics.variance(s) * len(s) for s in subjects) / len(every) if every else 0
    return len(subjects), len(every), 1 - within / overall if overall else None


@pytest.mark.parametrize("shift", [0.0, 1000.0])
def test_agreement_follows_its_definition(spark, shift):
    rng = random.Random(2)
    times = [None, *(datetime.datetime(2025, 1, d) for d in range(1, 5))]
    rows = [(n, rng.choice([None, "A", "B", "C"]), f"r{rng.randrange(6)}", rng.choice(times), rng.choice([None, 2.0, 5.5, 9.0])) for n in range(80)]
    rows += [(100, "alone", "r1", None, 4.0)]
    blocks = spark.createDataFrame(rows, "submission_seq long, team string, rater string, recorded_at timestamp_ntz, score double")
    blocks = blocks.withColumn("score", blocks["score"] + shift)
    (found,) = rater_agreement(long_scores(blocks, "s", {"score": "Q"})).collect()
    subjects, ratings, agreement = _agreement(rows)
    assert tuple(found)[:4] == ("s", "Q", subjects, ratings) and found["agreement"] == pytest.approx(agreement, abs=1e-9)


def test_equal_or_single_scores_have_no_agreement(spark):
    rows = [(1, "A", "x", 7.3, 1.0), (2, "A", "y", 7.3, None), (3, "B", "x", 7.3, None), (4, "B", "y", 7.3, None)]
    blocks = spark.createDataFrame(rows, "submission_seq long, team string, rater string, same double, single double")
    blocks = blocks.selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS recorded_at")
    found = rater_agreement(long_scores(blocks, "s", {"same": "same", "single": "single"}))
    assert {tuple(r)[1:] for r in found.collect()} == {("same", 2, 4, None), ("single", 0, 0, None)}
