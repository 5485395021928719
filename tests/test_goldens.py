"""Small worked cases with known answers, run through the real pipelines."""

import pytest

from scorewright.plans import client as client_plans
from scorewright.plans import mentor as mentor_plans
from survey_builder import Survey, time_of

SKILLS = ["Communication", "Technical", "Reliability"]
CLIENT_METRICS = ["OverallSatisfaction", "TechnicalEquipped", "Independence", "MeetingUse", "FutureCollab"]
MENTOR_METRICS = ["OverallSatisfaction", "CommWithClient", "AlignWithClient", "CriticalThinking", "Independence"]

# (seq, time rank, rater, team, {member: (c, t, r)}); seq 4 repeats seq 1's
# time and response id with different answers.
PEER_ROWS = [
    (1, 1, "p1", "A", {"a1": (3, 10, 3), "a2": (5, 6, 9), "a3": (10, 10, 10)}),
    (2, 2, "p2", "A", {"a1": (8, 10, 4), "a2": (10, 2, 10), "a3": (9, 10, 4)}),
    (3, 3, "p3", "B", {"b1": (9, 10, 1), "b2": (7, 10, 2), "b3": (10, 3, 10), "b4": (9, 5, 9), "b5": (10, 5, 10)}),
    (4, 1, "p1", "A", {"a1": (9, 10, 9), "a2": (9, 1, 9), "a3": (1, 1, 1)}),
]


def peer_survey(rows):
    s = Survey()
    for seq, t, rater, team, members in rows:
        s.record("peer", seq, recorded_date=time_of(t), rater_name=rater, team=team,
                 response_id="R_1" if seq == 4 else f"R_{seq}")
        for m, vals in members.items():
            s.scores("peer", seq, m, SKILLS, vals)
    return s


def as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


CLIENT_ROWS = [
    (1, 1, "c3", "o2", "A", (8, 7, 10, 4, 10), {"a1": 5, "a2": 10, "a3": 3}),
    (2, 2, "c1", "o1", "A", (5, 10, 5, 10, 4), {"a1": 7, "a2": 10, "a3": 4}),
    (3, 3, "c1", "o1", "A", (4, 9, 4, 8, 10), {"a1": 3, "a2": 10, "a3": 3}),
    (4, 4, "c5", "o4", "I", (6, 2, 10, 3, 10), {"i1": 3, "i2": 3, "i3": 8, "i4": 10}),
    (5, 5, "c4", "o3", "D", (6, 10, 4, 10, 4), {"d1": 5, "d2": 10, "d3": 10, "d4": 10}),
    (6, 6, "c2", "o5", "A", (6, 9, 4, 10, 4), {"a1": 6, "a2": 10, "a3": 4}),
]


def client_survey():
    s = Survey()
    for seq, t, rater, org, team, scores, members in CLIENT_ROWS:
        s.record("client", seq, recorded_date=time_of(t), client_name=rater, organization=org, project_team=team)
        s.scores("client", seq, team, CLIENT_METRICS, scores)
        for m, v in members.items():
            s.cell("client", seq, f"{m}_Overall_1", str(v))
    return s


def test_client_reports_golden(spark):
    folder = client_survey().write(spark)
    teams = as_dict(client_plans.client_team_report(spark, folder, high=8, low=6, mode="weighted"), "team")
    assert teams["A"]["Avg_Score"] == 7.113
    assert teams["D"]["Avg_Score"] == 6.8 and teams["I"]["Avg_Score"] == 6.2
    assert teams["A"]["Reviewer_Count"] == 3
    assert [teams["A"][c] for c in ("Team_OverallSatisfaction", "Team_TechnicalEquipped", "Team_Independence",
                                    "Team_MeetingUse", "Team_FutureCollaboration")] == [5.9, 8.9, 4.7, 9.2, 5.2]
    assert all(t["Action"] == "Normal" for t in teams.values())
    members = as_dict(
        client_plans.client_member_report(spark, folder, high=8, low=6, mode="weighted"), "Student_Name"
    )
    want = {
        "a1": (5.067, "Attention", 36.041), "a2": (10.0, "Bonus", 74.69), "a3": (3.433, "Attention", 24.422),
        "d1": (5.0, "Attention", 34.0), "d2": (10.0, "Bonus", 71.4), "i1": (3.0, "Attention", 18.6),
        "i3": (8.0, "Normal", 62.0), "i4": (10.0, "Bonus", 65.1),
    }
    for m, (avg, action, final) in want.items():
        r = members[m]
        assert (r["Student_Overall_Avg"], r["Action"], r["Student_Final_Score"]) == (avg, action, final), m
    assert len(members) == 11


MENTOR_ROWS = [
    (1, 1, "R_3", "A", (7, 7, 10, 3, 10), {"a1": (10, 8, 10), "a2": (3, 8, 10), "a3": (9, 10, 7)}),
    (2, 2, "R_4", "B", (7, 4, 10, 7, 10),
     {"b1": (4, 10, 10), "b2": (6, 9, 6), "b3": (8, 3, 10), "b4": (10, 10, 10), "b5": (10, 10, 10)}),
    (3, 3, "R_2", "A", (9, 5, 10, 4, 10), {"a1": (9, 10, 10), "a2": (4, 1, 1), "a3": (2, 4, 3)}),
    (4, 4, "R_1", "A", (6, 6, 10, 5, 10), {"a1": (10, 10, 6), "a2": (5, 8, 7), "a3": (7, 10, 6)}),
]


def mentor_survey(rows=MENTOR_ROWS):
    s = Survey()
    for seq, t, rid, team, scores, members in rows:
        s.record("mentor", seq, recorded_date=time_of(t), response_id=rid, project_team=team)
        s.cell("mentor", seq, f"{team}_MentorName", "")
        s.scores("mentor", seq, team, MENTOR_METRICS, scores)
        for m, vals in members.items():
            s.scores("mentor", seq, m, SKILLS, vals)
    return s


def test_mentor_reports_golden(spark):
    folder = mentor_survey().write(spark)
    teams = as_dict(mentor_plans.mentor_team_report(spark, folder), "team")
    assert round(teams["A"]["Weighted_Score"], 3) == 7.467 and teams["A"]["Dimension_Weighted_Avg"] == 7.5
    assert round(teams["B"]["Weighted_Score"], 3) == 7.6 and teams["B"]["Dimension_Weighted_Avg"] == 7.75
    assert teams["A"]["Reviewer_Count"] == 3 and teams["B"]["Reviewer_Count"] == 1
    assert teams["A"]["Mentor_Name_DB"] == "UNK"
    members = as_dict(mentor_plans.mentor_member_report(spark, folder), "Student_Name")
    want = {
        "a1": ((9.85, 8.6, 9.4), 9.283, "Normal", 75.0),
        "a2": ((3.45, 6.95, 8.2), 6.2, "Attention", 46.5),
        "a3": ((7.65, 9.1, 6.25), 7.667, "Normal", 75.0),
        "b1": ((4.0, 10.0, 10.0), 8.0, "Normal", 77.5),
        "b2": ((6.0, 9.0, 6.0), 7.0, "Attention", 54.25),
        "b3": ((8.0, 3.0, 10.0), 7.0, "Attention", 54.25),
        "b4": ((10.0, 10.0, 10.0), 10.0, "Bonus", 81.375),
        "b5": ((10.0, 10.0, 10.0), 10.0, "Bonus", 81.375),
    }
    assert set(members) == set(want)
    for m, (blends, avg, action, final) in want.items():
        r = members[m]
        got = (r["Student_Communication_Weighted"], r["Student_Technical_Weighted"], r["Student_Reliability_Weighted"])
        assert got == blends, m
        assert (r["Student_Weighted_Avg"], r["Action"], r["Final_Individual_Score"]) == (avg, action, final), m
        assert r["Mentor"] == "UNK"
