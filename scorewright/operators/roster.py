"""Roster and mentor-map operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.text import clean_text, strip_ws
from scorewright.operators.ordering import number_rows


def _blank_to_null(c):
    s = strip_ws(c)
    return F.when(s != "", s)


def clean_roster(roster: DataFrame) -> DataFrame:
    """Members with a team: roster_seq (file order), stripped name and team.
    Rows whose team is blank or a missing-value token are unassigned and dropped."""
    return roster.select(
        F.col("canvas_user_id").alias("roster_seq"),
        strip_ws("name").alias("name"),
        clean_text("group_name").alias("team"),
    ).where(F.col("team").isNotNull())


def stripped_mentor_map(mentor_map: DataFrame) -> DataFrame:
    """sheet_row, team and mentor_name stripped; empty values become null."""
    return mentor_map.select(
        "sheet_row",
        _blank_to_null("group_name").alias("team"),
        _blank_to_null("mentor_name").alias("mentor_name"),
    )


def latest_mentor(mentor_map: DataFrame) -> DataFrame:
    """Per team: the mentor of its last sheet row (may be null)."""
    m = stripped_mentor_map(mentor_map).where(F.col("team").isNotNull())
    return m.groupBy("team").agg(F.max_by("mentor_name", "sheet_row").alias("mentor_name"))


def first_mentor(mentor_map: DataFrame) -> DataFrame:
    """Per team: the first non-null mentor in sheet order."""
    m = stripped_mentor_map(mentor_map).where(F.col("team").isNotNull() & F.col("mentor_name").isNotNull())
    return m.groupBy("team").agg(F.min_by("mentor_name", "sheet_row").alias("mentor_name"))


def roster_with_mentors(roster: DataFrame, mentor_map: DataFrame) -> DataFrame:
    """Inner join of members and mentor rows on team; a team mapped twice
    repeats its members. A blank mentor name stays an empty text."""
    m = mentor_map.select(
        "sheet_row", _blank_to_null("group_name").alias("team"), strip_ws("mentor_name").alias("mentor_name")
    ).where(F.col("team").isNotNull())
    return clean_roster(roster).join(m, "team", "inner").select(
        "roster_seq", "name", "team", "sheet_row", "mentor_name"
    )


def team_members(roster: DataFrame) -> DataFrame:
    """(team, position, name): members per team in roster order, duplicates kept."""
    return number_rows(clean_roster(roster), ["team"], ["roster_seq"]).select("team", "position", "name")


def unique_members(roster: DataFrame) -> DataFrame:
    """One row per name: the last team in byte order, and the roster position
    of its row with the first team (ties to the earliest row)."""
    r = clean_roster(roster)
    return r.groupBy("name").agg(
        F.max("team").alias("team"),
        F.min(F.struct("team", "roster_seq"))["roster_seq"].alias("first_seq"),
    )


def team_choice_index(roster: DataFrame) -> DataFrame:
    """Distinct teams numbered from 1 in byte order (the dropdown choice)."""
    teams = clean_roster(roster).select("team").distinct()
    return number_rows(teams, [], ["team"], name="choice")


def team_member_lists(roster: DataFrame, mentor_map: DataFrame) -> DataFrame:
    """Per team: member names in roster order and the first mapped mentor."""
    r = clean_roster(roster)
    members = r.groupBy("team").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("roster_seq", "name"))), lambda x: x["name"]).alias("members")
    )
    return members.join(first_mentor(mentor_map), "team", "left").select(
        "team", "members", F.col("mentor_name").alias("mentor")
    )
