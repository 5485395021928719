"""Edge cases the worked examples do not reach."""

import json

from pyspark.sql import functions as F

from scorewright.functions.scores import half_even
from scorewright.operators import client, mentor, roster
from scorewright.plans import mentor as mentor_plans
from survey_builder import Survey, time_of

SKILLS = ["Communication", "Technical", "Reliability"]
MENTOR_METRICS = ["OverallSatisfaction", "CommWithClient", "AlignWithClient", "CriticalThinking", "Independence"]


def test_mentor_blend_weights_the_oldest_block(spark):
    s = Survey()
    for seq, t, v in ((1, 1, 4), (2, 2, 10)):
        s.record("mentor", seq, recorded_date=time_of(t), project_team="A")
        s.cell("mentor", seq, "A_MentorName", "m1")
        s.scores("mentor", seq, "A", MENTOR_METRICS, (v,) * 5)
    folder = s.write(spark)
    r = mentor_plans.mentor_team_scores(spark, folder).collect()
    assert len(r) == 1 and abs(r[0]["rater_score"] - 5.8) < 1e-9
    oldest = mentor_plans.mentor_team_report(spark, folder).collect()[0]
    latest = mentor_plans.mentor_team_report(spark, folder, anchor="latest").collect()[0]
    assert abs(oldest["Weighted_Score"] - 5.8) < 1e-9
    assert abs(latest["Weighted_Score"] - 8.2) < 1e-9


def test_score_parsing_and_junk(spark):
    from scorewright.functions.scores import cell_kind, parse_score

    # made-up cells covering numbers, padding, missing tokens and junk
    vals = [" 7 ", "8.5", "0", "11", "-1", "7d", "ten", "10/10", "1e1", "inf", "NaN", "", "N/A", "  ", "<NA>"]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    out = {r["c"]: (r["k"], r["v"]) for r in df.select("c", cell_kind("c").alias("k"), parse_score("c").alias("v")).collect()}
    assert out[" 7 "] == ("numeric", 7.0) and out["8.5"] == ("numeric", 8.5)
    assert out["11"] == ("numeric", 11.0) and out["-1"] == ("numeric", -1.0)
    for j in ("7d", "ten", "10/10", "1e1", "inf"):
        assert out[j] == ("junk", None), j
    for m in ("NaN", "", "N/A", "  ", "<NA>"):
        assert out[m] == ("missing", None), m


def test_modal_organization_ties_to_smallest(spark):
    df = spark.createDataFrame([("T", o) for o in ["b", "a", "b", "a"]], "team string, organization string")
    assert client.team_organization(df).collect()[0]["organization"] == "a"


def test_mentor_map_last_and_first(spark):
    mm = spark.createDataFrame([(1, " A ", "m1"), (2, "A", "m2 "), (3, "A", "  ")], "sheet_row long, group_name string, mentor_name string")
    assert roster.latest_mentor(mm).collect()[0]["mentor_name"] is None
    assert roster.first_mentor(mm).collect()[0]["mentor_name"] == "m1"
    mm2 = mm.where("sheet_row < 3")
    assert roster.latest_mentor(mm2).collect()[0]["mentor_name"] == "m2"


def test_final_score_bonus(spark):
    df = spark.range(1).select(F.lit(10.0).alias("t"), F.lit(10.0).alias("m"))
    a = client.action_by_score(F.col("m"), 5.0)
    r = df.select(a.alias("a"), client.final_score(a, F.col("t"), F.col("m"), 5.0).alias("f")).collect()[0]
    assert r["a"] == "Bonus" and abs(r["f"] - 105.0) < 1e-9


def test_mentor_feedback_only_member_has_no_action(spark):
    s = Survey()
    s.record("mentor", 1, recorded_date=time_of(1), project_team="A")
    s.scores("mentor", 1, "A", MENTOR_METRICS, (8, 8, 8, 8, 8))
    s.scores("mentor", 1, "x", SKILLS, (9, 9, 9))
    s.cell("mentor", 1, "y_Feedback", "only words")
    folder = s.write(spark)
    rows = {r["Student_Name"]: r for r in mentor_plans.mentor_member_report(spark, folder).collect()}
    assert rows["y"]["Action"] is None and rows["y"]["Final_Individual_Score"] is None
    assert rows["x"]["Action"] == "Normal"
    unscored = mentor_plans.mentor_unscored_feedback(spark, folder).collect()
    assert [(r["subject"], r["team"]) for r in unscored] == [("y", "A")]


def test_missing_dimension_gives_null_team_average(spark):
    s = Survey()
    s.record("mentor", 1, recorded_date=time_of(1), project_team="A")
    s.scores("mentor", 1, "A", MENTOR_METRICS, (8, 8, 8, 8, None))
    s.scores("mentor", 1, "x", SKILLS, (9, 9, 9))
    folder = s.write(spark)
    r = mentor_plans.mentor_member_report(spark, folder).collect()[0]
    assert r["Team_Avg_Score"] is None and r["Final_Individual_Score"] is None


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(2.675,), (1.015,), (0.125,), (7.125,), (5.999999999999999,)], "x double")
    got = [r[0] for r in df.select(half_even("x", 2)).collect()]
    assert got == [2.68, 1.02, 0.12, 7.12, 6.0]


def test_client_block_with_other_dropdown_counts_for_score_only(spark):
    s = Survey()
    s.record("client", 1, recorded_date=time_of(1), client_name="c", project_team="B", organization="o")
    s.scores("client", 1, "A", ["OverallSatisfaction", "TechnicalEquipped", "Independence", "MeetingUse", "FutureCollab"],
             (6, 6, 6, 6, 6))
    folder = s.write(spark)
    from scorewright.plans import client as client_plans

    r = client_plans.client_team_report(spark, folder).collect()[0]
    assert r["team"] == "A" and r["Avg_Score"] == 6.0 and r["Team_OverallSatisfaction"] is None
    assert client_plans.client_dimension_scores(spark, folder).count() == 0
    assert [x["team"] for x in client_plans.team_block_mismatch(spark, folder).collect()] == ["A"]


def test_mentor_audit_positions_count_team_blocks_without_members(spark):
    s = Survey()
    s.record("mentor", 1, recorded_date=time_of(1), project_team="A")
    s.scores("mentor", 1, "A", MENTOR_METRICS, (8, 8, 8, 8, 8))
    s.record("mentor", 2, recorded_date=time_of(2), project_team="A")
    s.scores("mentor", 2, "A", MENTOR_METRICS, (6, 6, 6, 6, 6))
    s.scores("mentor", 2, "x", SKILLS, (9, None, 7))
    folder = s.write(spark)
    rows = [(r["position"], r["subject"]) for r in mentor_plans.mentor_audit_trail(spark, folder).collect()]
    assert rows == [(2, "x")]


def test_mentor_member_blend_order_option(spark):
    s = Survey()
    # rater "b" scored first, rater "a" later: by rater name the last score is
    # b's 4; by time it is a's 10
    s.record("mentor", 1, recorded_date=time_of(1), project_team="A")
    s.cell("mentor", 1, "A_MentorName", "b")
    s.scores("mentor", 1, "A", MENTOR_METRICS, (8, 8, 8, 8, 8))
    s.scores("mentor", 1, "x", SKILLS, (4, 4, 4))
    s.record("mentor", 2, recorded_date=time_of(2), project_team="A")
    s.cell("mentor", 2, "A_MentorName", "a")
    s.scores("mentor", 2, "A", MENTOR_METRICS, (8, 8, 8, 8, 8))
    s.scores("mentor", 2, "x", SKILLS, (10, 10, 10))
    folder = s.write(spark)
    by_rater = mentor_plans.mentor_member_report(spark, folder).collect()[0]
    by_time = mentor_plans.mentor_member_report(spark, folder, order="time").collect()[0]
    assert by_rater["Student_Weighted_Avg"] == 5.8
    assert by_time["Student_Weighted_Avg"] == 8.2


def test_client_rater_columns_blocks_per_rater(spark):
    from scorewright.plans import client as client_plans

    metrics = ["OverallSatisfaction", "TechnicalEquipped", "Independence", "MeetingUse", "FutureCollab"]
    s = Survey()
    # two raters whose names give the same column (space vs underscore); the
    # first in byte order ("Ann B" < "Ann_B") keeps the column
    s.record("client", 1, recorded_date=time_of(2), client_name="Ann B", project_team="A")
    s.scores("client", 1, "A", metrics, (8, 8, 8, 8, 8))
    s.cell("client", 1, "A_AdditionalFeedback", " good ")
    s.record("client", 2, recorded_date=time_of(1), client_name="Ann B", project_team="A")
    s.scores("client", 2, "A", metrics, (6, 6, 6, 6, 6))
    s.record("client", 3, recorded_date=time_of(1), client_name="Ann_B", project_team="A")
    s.scores("client", 3, "A", metrics, (2, 2, 2, 2, 2))
    folder = s.write(spark)
    row = client_plans.client_rater_columns(spark, folder).collect()[0]
    cols = row["rater_columns"]
    assert list(cols) == ["Client_Ann_B"]
    block = json.loads(cols["Client_Ann_B"])
    assert block["aggregated_overall"] == 7.0
    assert [e["overall"] for e in block["evaluations"]] == [6.0, 8.0]
    assert [e["feedback"] for e in block["evaluations"]] == [None, "good"]
    wide = client_plans.widen_rater_columns(
        client_plans.client_rater_columns(spark, folder), ["Client_Ann_B", "Client_Nobody"]
    ).collect()[0]
    assert wide["Client_Nobody"] == "" and json.loads(wide["Client_Ann_B"]) == block
