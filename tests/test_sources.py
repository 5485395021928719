import os

import pytest

from scorewright.plans import mentor, roster
from scorewright.sources.tables import MissingColumnsError


def test_missing_required_columns_fail_before_scoring(spark, scratch):
    mm = spark.createDataFrame([(1, "T1")], "sheet_row long, group_name string")
    mm.write.parquet(os.path.join(scratch, "mentor_map.parquet"))
    with pytest.raises(MissingColumnsError):
        roster.mentor_map_latest(spark, scratch)
    r = spark.createDataFrame([("A", 1)], "name string, canvas_user_id long")
    r.write.parquet(os.path.join(scratch, "roster.parquet"))
    with pytest.raises(MissingColumnsError):
        roster.roster_clean(spark, scratch)


def test_mentor_report_needs_map_columns(spark, sf_tiny, scratch):
    for t in ("mentor_submissions", "answer_cells"):
        spark.read.parquet(os.path.join(sf_tiny, f"{t}.parquet")).write.parquet(os.path.join(scratch, f"{t}.parquet"))
    spark.createDataFrame([(1, "T1")], "sheet_row long, group_name string").write.parquet(
        os.path.join(scratch, "mentor_map.parquet")
    )
    with pytest.raises(MissingColumnsError):
        mentor.mentor_team_report(spark, scratch)


def test_known_column_of_another_type_fails(spark, scratch):
    from scorewright.sources.tables import SchemaMismatchError

    r = spark.createDataFrame([("A", "1", "T1")], "name string, canvas_user_id string, group_name string")
    r.write.parquet(os.path.join(scratch, "roster.parquet"))
    with pytest.raises(SchemaMismatchError):
        roster.roster_clean(spark, scratch)


def test_optional_columns_absent_from_files_read_as_null(spark, scratch):
    r = spark.createDataFrame([("A", 1, " T1 ", "extra")], "name string, canvas_user_id long, group_name string, x string")
    r.write.parquet(os.path.join(scratch, "roster.parquet"))
    from scorewright.sources.tables import read_table

    df = read_table(spark, scratch, "roster")
    assert df.columns == ["name", "canvas_user_id", "user_id", "sections", "group_name", "canvas_group_id", "group_id"]
    row = df.collect()[0]
    assert row["user_id"] is None and row["group_name"] == " T1 "
    assert [tuple(x) for x in roster.roster_clean(spark, scratch).collect()] == [(1, "A", "T1")]


def test_column_that_only_some_files_have_keeps_its_values(spark, scratch):
    from scorewright.sources.tables import read_table

    path = os.path.join(scratch, "roster.parquet")
    base = "name string, canvas_user_id long, group_name string"
    spark.createDataFrame([("A", 1, "T1")], base).coalesce(1).write.parquet(path)
    spark.createDataFrame([("B", 2, "T1", "S1")], base + ", sections string").coalesce(1).write.mode("append").parquet(path)
    rows = read_table(spark, scratch, "roster").select("name", "sections").collect()
    assert sorted(map(tuple, rows)) == [("A", None), ("B", "S1")]


def test_overall_column_with_a_second_underscore(spark):
    from scorewright.operators.client import member_overall

    cells = spark.createDataFrame(
        [(1, "client", "Ann_Overall_1", "7"), (1, "client", "Bo_x_Overall_1", "9"), (1, "client", "T1_OverallSatisfaction_1", "3")],
        "submission_seq long, export_name string, column_name string, cell string",
    )
    assert sorted(map(tuple, member_overall(cells).collect())) == [(1, "Ann", 7.0), (1, "Bo", 9.0)]


def test_blank_mentor_name_stays_blank(spark):
    from scorewright.operators.roster import roster_with_mentors

    members = spark.createDataFrame([("A", 1, "T1")], "name string, canvas_user_id long, group_name string")
    mentors = spark.createDataFrame([(1, "T1", "  "), (2, "T1", None)], "sheet_row long, group_name string, mentor_name string")
    rows = roster_with_mentors(members, mentors).select("sheet_row", "mentor_name").collect()
    assert sorted(map(tuple, rows)) == [(1, ""), (2, None)]
