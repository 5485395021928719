"""Missing evaluations, grade histories and adjusted scores against plain Python."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from scorewright.operators import severity
from survey_builder import Survey, time_of

SKILLS = ["Communication", "Technical", "Reliability"]


def dense_solution(scores):
    """Levels of the subjects and leniency of the raters from the normal equations of one team."""
    subjects, raters = sorted({s for s, _, _ in scores}), sorted({r for _, r, _ in scores})
    m, n = len(subjects), len(raters)
    rows = np.zeros((len(scores) + n, m + n))
    goal = np.zeros(len(rows))
    for k, (subject, rater, score) in enumerate(scores):
        rows[k, subjects.index(subject)] = rows[k, m + raters.index(rater)] = 1
        goal[k] = score
    rows[len(scores) :, m:] = np.eye(n)
    found = np.linalg.lstsq(rows, goal, rcond=None)[0]
    return dict(zip(subjects, found[:m])), dict(zip(raters, found[m:]))


@pytest.mark.parametrize("large_team", [severity.LARGE_TEAM, 25])
def test_leniency_matches_a_dense_solution(spark, large_team):
    rng = random.Random(3)
    teams = {"A": 4, "B": 9, None: 12, "C": 1}
    rows = [(t, f"m{s}", f"m{r}", float(rng.randint(1, 10))) for t, n in teams.items() for s in range(n) for r in range(n + 1)
            if s != r and rng.random() < 0.7]
    scores = spark.createDataFrame(rows, "team string, subject string, rater string, weighted double")
    leniency = severity.rater_leniency(scores, large_team)
    found = {(r["team"], r["rater"]): r["leniency"] for r in leniency.collect()}
    adjusted = {(r["team"], r["student"]): r for r in severity.adjust_scores(scores, leniency).collect()}
    assert len(adjusted) == len({row[:2] for row in rows})
    for team in {row[0] for row in rows}:
        levels, raters = dense_solution([row[1:] for row in rows if row[0] == team])
        for name, level in levels.items():
            own = [row[3] for row in rows if row[:2] == (team, name)]
            result = adjusted[team, name]
            assert abs(result["Adjusted_Score"] - level) < 1e-5 and abs(result["Avg_Score"] - np.mean(own)) < 1e-9
            assert result["Rater_Count"] == len(own)
        assert all(abs(found[team, name] - value) < 1e-5 for name, value in raters.items())


def small_survey(spark):
    """A made-up survey with late, resent, timeless and teamless submissions."""
    rng = random.Random(8)
    survey = Survey()
    for seq in range(1, 41):
        rater = rng.choice(["Ann Lee", "Bo", "Cy", "Di"])
        survey.record("peer", seq, recorded_date=time_of(rng.choice([None, *range(1, 29)])), rater_name=rater, team=rng.choice(["T", "T", None]))
        for member in rng.sample(["Ann Lee", "Bo", "Cy"], 2):
            survey.scores("peer", seq, member, SKILLS, [rng.randint(3, 10) for _ in range(3)])
    return survey, survey.write(spark)


def plain_missing(roster, records, cells):
    """Missing evaluations by nested loops."""
    blank = {"", "nan", "none", "n/a", "null", "na"}

    def key(name):
        name = " ".join((name or "").lower().split())
        last, comma, first = name.partition(",")
        return f"{first.strip()} {last.strip()}".strip() if comma else name

    team_of = lambda r: None if (r["team"] or "").strip().lower() in blank else r["team"].strip().lower()
    sent = {(key(r["rater_name"]), team_of(r)) for r in records}
    by_seq = {r["submission_seq"]: r for r in records}
    rated = set()
    for c in cells:
        member, _, field = c["column_name"].partition("_")
        if field.strip() in ("Communication_1", "Technical_1", "Reliability_1") and c["cell"].strip().replace(".", "").isdigit():
            r = by_seq[c["submission_seq"]]
            rated.add((key(r["rater_name"]), key(member), team_of(r)))
    people = defaultdict(dict)
    for r in roster:
        team = (r["group_name"] or "").strip()
        if team and team.lower() not in blank:
            names = people[team]
            name = r["name"].strip()
            names[key(name)] = min(names.get(key(name), name), name)
    for team, names in people.items():
        for a, member in names.items():
            for b, mate in names.items():
                if a != b and not {(a, b, team.lower()), (a, b, None)} & rated:
                    yield team, member, mate, bool({(a, team.lower()), (a, None)} & sent)
