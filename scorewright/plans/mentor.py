"""Mentor survey queries: team and member reports and their parts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.scores import half_even
from scorewright.operators import client as client_ops
from scorewright.operators import mentor
from scorewright.operators.cells import present_mean
from scorewright.operators.ordering import number_rows
from scorewright.operators.roster import latest_mentor
from scorewright.plans import sqltext as q
from scorewright.sources.tables import read_cells, read_submissions, read_table


def _inputs(spark: SparkSession, data_dir: str, arrived_before: str | None = None):
    return read_cells(spark, data_dir, "mentor"), read_submissions(spark, data_dir, "mentor", arrived_before)


def _team_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, subs = _inputs(spark, data_dir)
    return mentor.team_ratings(cells, subs)


def mentor_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long mentor team ratings: one row per submission and scored team block."""
    return _team_blocks(spark, data_dir).drop("value")


def mentor_member_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long mentor member ratings, feedback-only blocks included."""
    cells, _ = _inputs(spark, data_dir)
    return mentor.member_ratings(cells)


def mentor_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and mentor rater: the oldest-anchored blend, and the team mean."""
    per = mentor.rater_team_scores(_team_blocks(spark, data_dir))
    team = per.groupBy("team").agg(F.avg("rater_score").alias("team_score"))
    return per.join(team, "team", "inner").select("team", "rater", "n", "rater_score", "team_score")


def mentor_dimension_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: mean of each dimension and the average of four of them."""
    d = mentor.dimension_means(_team_blocks(spark, data_dir))
    return d.select(
        "team",
        *[F.col(c).alias(f) for c, f in mentor.DIMENSIONS.items()],
        "dimension_avg",
    )


def _mapped_mentor(spark: SparkSession, data_dir: str) -> DataFrame:
    mm = read_table(spark, data_dir, "mentor_map")
    return latest_mentor(mm)


def mentor_names_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: rater names, mapped mentor ('UNK' if none) and display name."""
    names = mentor.rater_names(_team_blocks(spark, data_dir))
    mapped = _mapped_mentor(spark, data_dir)
    j = names.join(mapped, "team", "left")
    m = F.coalesce(F.col("mentor_name"), F.lit("UNK"))
    return j.select(
        "team",
        "rater_names",
        m.alias("mapped"),
        F.when(F.col("rater_names").contains("Mentor_R_"), m).otherwise(F.col("rater_names")).alias("display"),
        "reviewer_count",
    )


def mentor_team_report(spark: SparkSession, data_dir: str, high: float = 8.0, low: float = 7.0,
                       anchor: str = "oldest") -> DataFrame:
    """Per mentor-rated team: raters, mapped mentor, weighted score, dimension
    means and average, 0/100 flags and rater count; unrounded.

    Each rater's blocks are blended 0.7 / 0.3 with the oldest block weighted
    0.7; `anchor='latest'` weights the newest instead."""
    summary = mentor.team_summary(_team_blocks(spark, data_dir), anchor=anchor)
    mapped = _mapped_mentor(spark, data_dir)
    r = summary.withColumnRenamed("team_score", "Weighted_Score").join(mapped, "team", "left")
    davg = F.when(F.col("dimension_avg") != 0, F.col("dimension_avg"))
    w = F.round(F.col("Weighted_Score"), 9)
    return r.select(
        "team",
        F.col("rater_names").alias("Mentor"),
        F.coalesce(F.col("mentor_name"), F.lit("UNK")).alias("Mentor_Name_DB"),
        "Weighted_Score",
        F.col("Weighted_Score").alias("Avg_Score"),
        davg.alias("Dimension_Weighted_Avg"),
        F.when(w >= high, F.lit(100)).otherwise(F.lit(0)).cast("long").alias("Pct_Above_Threshold"),
        F.when(w < low, F.lit(100)).otherwise(F.lit(0)).cast("long").alias("Pct_Below_Threshold"),
        F.col("reviewer_count").alias("Reviewer_Count"),
        *[F.col(c).alias(f) for c, f in mentor.DIMENSIONS.items()],
    )


def mentor_team_report_latest_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mentor team report with each rater's newest block weighted 0.7, beside the score that weights the oldest so."""
    report = mentor_team_report(spark, data_dir, anchor="latest")
    oldest = mentor.team_summary(_team_blocks(spark, data_dir)).select("team", F.col("team_score").alias("Oldest_Weighted_Score"))
    columns = report.columns
    columns.insert(columns.index("Avg_Score") + 1, "Oldest_Weighted_Score")
    return report.join(oldest, "team", "left").select(*columns)


def _members_joined(spark: SparkSession, data_dir: str, arrived_before: str | None = None):
    cells, subs = _inputs(spark, data_dir, arrived_before)
    teams = mentor.team_ratings(cells, subs)
    members = mentor.member_ratings(cells)
    return teams, mentor.members_in_teams(members, teams)


def mentor_member_rubric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, member and skill: the mentor blend in rater-then-time order."""
    _, joined = _members_joined(spark, data_dir)
    return mentor.member_rubric(joined)


def mentor_member_report(spark: SparkSession, data_dir: str, low: float = 7.0, bonus_percent: float = 5.0,
                         order: str = "rater", arrived_before: str | None = None) -> DataFrame:
    """Per team and member: rubric blends, their average, action and final
    score scaled by the team's dimension average; 3 places, halves to even.

    A member's scores are blended in rater-name-then-time order;
    `order='time'` blends them in recorded-time order instead."""
    teams, joined = _members_joined(spark, data_dir, arrived_before)
    skills = [f"Student_{f}_Weighted" for f in mentor.SKILLS.values()]
    r = mentor.member_blends(joined, order=order).select(
        "team", "subject", *[F.col(c).alias(n) for c, n in zip(mentor.SKILL_COLS, skills)]
    )
    m = F.col("_m")
    r = r.withColumn("_m", present_mean(skills))
    summary = mentor.team_summary(teams).select("team", F.col("dimension_avg").alias("_t"), "rater_names")
    mapped = _mapped_mentor(spark, data_dir)
    r = r.join(summary, "team", "left").join(mapped, "team", "left")
    t = F.col("_t")
    action = client_ops.action_by_score(m, low)
    final = client_ops.final_score(action, t, m, bonus_percent)
    mapped_name = F.coalesce(F.col("mentor_name"), F.lit("UNK"))
    display = F.when(F.col("rater_names").contains("Mentor_R_"), mapped_name).otherwise(F.col("rater_names"))
    return r.select(
        F.col("team").alias("Team"),
        F.col("subject").alias("Student_Name"),
        display.alias("Mentor"),
        half_even(t, 3).alias("Team_Avg_Score"),
        half_even(m, 3).alias("Student_Weighted_Avg"),
        action.alias("Action"),
        half_even(final, 3).alias("Final_Individual_Score"),
        *[half_even(c, 3).alias(c) for c in skills],
    )


def mentor_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: each mentor submission's member scores and feedback, the
    submissions numbered in rater-then-time order."""
    teams, joined = _members_joined(spark, data_dir)
    # Every kept team block holds a place in the team's list, also one whose
    # submission rated no member (it then gives no rows).
    subs = teams.select("team", "submission_seq", "rater", "recorded_at")
    numbered = number_rows(
        subs, ["team"], ["rater", F.col("recorded_at").asc_nulls_last(), "submission_seq"]
    )
    return joined.join(numbered.select("team", "submission_seq", "position"), ["team", "submission_seq"], "inner").select(
        "team", "position", "rater", "subject", *mentor.SKILL_COLS, "feedback"
    )


def mentor_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and dimension: raw scores in rater-then-time order, 3 places."""
    blocks = _team_blocks(spark, data_dir)
    stack = F.explode(
        F.array(*[F.struct(F.lit(f).alias("metric"), F.col(c).alias("score")) for c, f in mentor.DIMENSIONS.items()])
    )
    long = blocks.select("team", "rater", "recorded_at", "submission_seq", stack.alias("m")).select(
        "team", "rater", "recorded_at", "submission_seq", "m.metric", "m.score"
    ).where(F.col("score").isNotNull())
    numbered = number_rows(
        long, ["team", "metric"], ["rater", F.col("recorded_at").asc_nulls_last(), "submission_seq"]
    )
    return numbered.select("team", "metric", "position", half_even("score", 3).alias("score"))


def mentor_unscored_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentor member blocks with feedback but no score, with the submission's
    first kept team block's team (byte order)."""
    cells, subs = _inputs(spark, data_dir)
    members = mentor.member_ratings(cells).where(
        F.col("communication").isNull() & F.col("technical").isNull() & F.col("reliability").isNull()
    )
    teams = mentor.team_ratings(cells, subs).groupBy("submission_seq").agg(F.min("team").alias("team"))
    return members.join(teams, "submission_seq", "left").select("submission_seq", "subject", "team", "feedback")


def _mentor_kept_sql() -> str:
    cells = q.split_cols(q.tagged_cells("mentor"))
    m = {"os": "OverallSatisfaction", "cc": "CommWithClient", "ac": "AlignWithClient", "ct": "CriticalThinking",
         "ind": "Independence"}
    picks = ",\n".join(f"max(CASE WHEN is_score AND field = '{f}' THEN {q.score('cell')} END) AS {a}" for a, f in m.items())
    present = " + ".join(f"({a} IS NOT NULL)::INT" for a in m)
    total = " + ".join(f"coalesce({a}, 0)" for a in m)
    return f"""
    cells AS ({cells}),
    blocks AS (
      SELECT submission_seq, subject AS team, {picks},
             max(CASE WHEN NOT is_score AND field = 'MentorName' THEN {q.clean('cell')} END) AS named,
             max(CASE WHEN NOT is_score AND field = 'DirectorComment' THEN {q.clean('cell')} END) AS director_comment,
             max(CASE WHEN is_score AND field = 'Communication' THEN {q.score('cell')} END) AS mc,
             max(CASE WHEN is_score AND field = 'Technical' THEN {q.score('cell')} END) AS mt,
             max(CASE WHEN is_score AND field = 'Reliability' THEN {q.score('cell')} END) AS mr,
             max(CASE WHEN NOT is_score AND field = 'Feedback' THEN {q.clean('cell')} END) AS feedback
      FROM cells GROUP BY submission_seq, subject),
    recs AS (
      SELECT submission_seq, response_id, {q.recorded('recorded_date')} AS recorded_at,
             {q.clean('project_team')} AS project_team
      FROM mentor_submissions),
    kept AS (
      SELECT b.*, r.response_id, r.recorded_at, r.project_team, coalesce(b.named, 'Mentor_' || r.response_id) AS rater,
             ({total}) / ({present}) AS value
      FROM blocks b JOIN recs r USING (submission_seq) WHERE ({present}) > 0),
    members AS (
      SELECT submission_seq, team AS subject, mc AS communication, mt AS technical, mr AS reliability, feedback
      FROM blocks WHERE mc IS NOT NULL OR mt IS NOT NULL OR mr IS NOT NULL OR feedback IS NOT NULL),
    joined AS (
      SELECT k.team, m.*, k.rater, k.recorded_at FROM members m JOIN kept k USING (submission_seq)),
    map AS (
      SELECT team, mentor_name FROM (
        SELECT team, mentor_name, row_number() OVER (PARTITION BY team ORDER BY sheet_row DESC) AS rn FROM (
          SELECT sheet_row, nullif({q.strip('group_name')}, '') AS team, nullif({q.strip('mentor_name')}, '') AS mentor_name
          FROM mentor_map) WHERE team IS NOT NULL) WHERE rn = 1),
    names AS (
      SELECT team, string_agg(DISTINCT rater, ', ' ORDER BY rater) AS rater_names, count(DISTINCT rater) AS rc
      FROM kept GROUP BY team),
    dims AS (
      SELECT team, avg(os) AS os, avg(cc) AS cc, avg(ac) AS ac, avg(ct) AS ct, avg(ind) AS ind,
             (avg(cc) + avg(ac) + avg(ct) + avg(ind)) / 4 AS davg
      FROM kept GROUP BY team),
    rubric AS (
      SELECT team, subject, skill, n,
             CASE WHEN n = 1 THEN score ELSE 0.7 * score + 0.3 * (total - score) / (n - 1) END AS blended
      FROM (
        SELECT *, row_number() OVER w AS pos, count(*) OVER (PARTITION BY team, subject, skill) AS n,
               sum(score) OVER (PARTITION BY team, subject, skill) AS total
        FROM (
          SELECT team, subject, rater, recorded_at, submission_seq, 'Communication' AS skill, communication AS score FROM joined
          UNION ALL SELECT team, subject, rater, recorded_at, submission_seq, 'Technical', technical FROM joined
          UNION ALL SELECT team, subject, rater, recorded_at, submission_seq, 'Reliability', reliability FROM joined)
        WHERE score IS NOT NULL
        WINDOW w AS (PARTITION BY team, subject, skill
                     ORDER BY rater DESC, recorded_at IS NULL DESC, recorded_at DESC, submission_seq DESC))
      WHERE pos = 1)"""


# Reference SQL (DuckDB) of mentor_team_report.
MENTOR_TEAM_REPORT_SQL = f"""
WITH {_mentor_kept_sql()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team, rater
                               ORDER BY recorded_at IS NULL DESC, recorded_at ASC, submission_seq DESC) AS k,
         count(*) OVER (PARTITION BY team, rater) AS n, sum(value) OVER (PARTITION BY team, rater) AS total
  FROM kept),
per_rater AS (
  SELECT team, rater, CASE WHEN n = 1 THEN value ELSE 0.7 * value + 0.3 * (total - value) / (n - 1) END AS w
  FROM ranked WHERE k = 1),
scores AS (SELECT team, avg(w) AS ws FROM per_rater GROUP BY team)
SELECT s.team, n.rater_names AS Mentor, coalesce(m.mentor_name, 'UNK') AS Mentor_Name_DB, ws AS Weighted_Score,
       ws AS Avg_Score, CASE WHEN davg <> 0 THEN davg END AS Dimension_Weighted_Avg,
       CASE WHEN round(ws, 9) >= 8 THEN 100 ELSE 0 END AS Pct_Above_Threshold,
       CASE WHEN round(ws, 9) < 7 THEN 100 ELSE 0 END AS Pct_Below_Threshold,
       n.rc AS Reviewer_Count, os AS OverallSatisfaction, cc AS CommWithClient, ac AS AlignWithClient,
       ct AS CriticalThinking, ind AS Independence
FROM scores s JOIN dims d USING (team) JOIN names n USING (team) LEFT JOIN map m USING (team)
"""


# Reference SQL (DuckDB) of mentor_team_ratings.
MENTOR_TEAM_RATINGS_SQL = f"""
WITH {_mentor_kept_sql()}
SELECT submission_seq, response_id, recorded_at, rater, team, project_team, os AS overall_satisfaction,
       cc AS comm_with_client, ac AS align_with_client, ct AS critical_thinking, ind AS independence, director_comment
FROM kept"""

# Reference SQL (DuckDB) of mentor_member_ratings.
MENTOR_MEMBER_RATINGS_SQL = f"""
WITH {_mentor_kept_sql()}
SELECT submission_seq, subject, communication, technical, reliability, feedback FROM members"""

# Reference SQL (DuckDB) of mentor_team_scores: the block weighted 0.7 is the
# last one in (time descending, unparsable last, sequence ascending) order.
MENTOR_TEAM_SCORES_SQL = f"""
WITH {_mentor_kept_sql()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team, rater
                               ORDER BY recorded_at IS NULL DESC, recorded_at ASC, submission_seq DESC) AS k,
         count(*) OVER (PARTITION BY team, rater) AS n, sum(value) OVER (PARTITION BY team, rater) AS total
  FROM kept),
per_rater AS (
  SELECT team, rater, n, CASE WHEN n = 1 THEN value ELSE 0.7 * value + 0.3 * (total - value) / (n - 1) END AS w
  FROM ranked WHERE k = 1)
SELECT team, rater, n, w AS rater_score, avg(w) OVER (PARTITION BY team) AS team_score FROM per_rater"""

# Reference SQL (DuckDB) of mentor_dimension_average.
MENTOR_DIMENSION_AVERAGE_SQL = f"""
WITH {_mentor_kept_sql()}
SELECT team, os AS OverallSatisfaction, cc AS CommWithClient, ac AS AlignWithClient, ct AS CriticalThinking,
       ind AS Independence, davg AS dimension_avg
FROM dims"""

# Reference SQL (DuckDB) of mentor_names_by_team.
MENTOR_NAMES_BY_TEAM_SQL = f"""
WITH {_mentor_kept_sql()}
SELECT n.team, n.rater_names, coalesce(m.mentor_name, 'UNK') AS mapped,
       CASE WHEN contains(n.rater_names, 'Mentor_R_') THEN coalesce(m.mentor_name, 'UNK') ELSE n.rater_names END
         AS display,
       n.rc AS reviewer_count
FROM names n LEFT JOIN map m USING (team)"""

# Reference SQL (DuckDB) of mentor_member_rubric.
MENTOR_MEMBER_RUBRIC_SQL = f"""
WITH {_mentor_kept_sql()}
SELECT team, subject, skill, n, blended FROM rubric"""

# Reference SQL (DuckDB) of mentor_member_report.
MENTOR_MEMBER_REPORT_SQL = f"""
WITH {_mentor_kept_sql()},
wide AS (
  SELECT j.team, j.subject,
         max(CASE WHEN r.skill = 'Communication' THEN r.blended END) AS sc,
         max(CASE WHEN r.skill = 'Technical' THEN r.blended END) AS st,
         max(CASE WHEN r.skill = 'Reliability' THEN r.blended END) AS sr
  FROM (SELECT DISTINCT team, subject FROM joined) j
  LEFT JOIN rubric r ON j.team = r.team AND j.subject = r.subject
  GROUP BY j.team, j.subject),
scored AS (
  SELECT w.*, d.davg AS t,
         (coalesce(sc, 0) + coalesce(st, 0) + coalesce(sr, 0))
           / nullif((sc IS NOT NULL)::INT + (st IS NOT NULL)::INT + (sr IS NOT NULL)::INT, 0) AS m,
         CASE WHEN contains(nm.rater_names, 'Mentor_R_') THEN coalesce(mp.mentor_name, 'UNK') ELSE nm.rater_names END
           AS mentor
  FROM wide w LEFT JOIN dims d USING (team) LEFT JOIN names nm USING (team) LEFT JOIN map mp USING (team)),
graded AS (
  SELECT *, CASE WHEN m IS NULL THEN NULL WHEN round(m, 6) = 10 THEN 'Bonus'
                 WHEN round(m, 9) <= 7 THEN 'Attention' ELSE 'Normal' END AS action
  FROM scored)
SELECT team AS Team, subject AS Student_Name, mentor AS Mentor, {q.half_even('t', 3)} AS Team_Avg_Score,
       {q.half_even('m', 3)} AS Student_Weighted_Avg, action AS Action,
       {q.half_even("CASE action WHEN 'Normal' THEN 10 * t WHEN 'Attention' THEN t * m WHEN 'Bonus' THEN 10 * t * 1.05 END", 3)}
         AS Final_Individual_Score,
       {q.half_even('sc', 3)} AS Student_Communication_Weighted, {q.half_even('st', 3)} AS Student_Technical_Weighted,
       {q.half_even('sr', 3)} AS Student_Reliability_Weighted
FROM graded"""

# Reference SQL (DuckDB) of mentor_audit_trail.
MENTOR_AUDIT_TRAIL_SQL = f"""
WITH {_mentor_kept_sql()}
SELECT j.team, p.position, j.rater, j.subject, j.communication, j.technical, j.reliability, j.feedback
FROM joined j JOIN (
  SELECT team, submission_seq,
         row_number() OVER (PARTITION BY team ORDER BY rater, recorded_at IS NULL, recorded_at, submission_seq)::INT
           AS position
  FROM kept) p ON j.team = p.team AND j.submission_seq = p.submission_seq"""

# Reference SQL (DuckDB) of mentor_score_history.
MENTOR_SCORE_HISTORY_SQL = f"""
WITH {_mentor_kept_sql()},
long AS (
  SELECT * FROM (
    SELECT team, rater, recorded_at, submission_seq, 'OverallSatisfaction' AS metric, os AS score FROM kept
    UNION ALL SELECT team, rater, recorded_at, submission_seq, 'CommWithClient', cc FROM kept
    UNION ALL SELECT team, rater, recorded_at, submission_seq, 'AlignWithClient', ac FROM kept
    UNION ALL SELECT team, rater, recorded_at, submission_seq, 'CriticalThinking', ct FROM kept
    UNION ALL SELECT team, rater, recorded_at, submission_seq, 'Independence', ind FROM kept)
  WHERE score IS NOT NULL)
SELECT team, metric,
       row_number() OVER (PARTITION BY team, metric ORDER BY rater, recorded_at IS NULL, recorded_at, submission_seq)::INT
         AS position,
       {q.half_even('score', 3)} AS score
FROM long"""

# Reference SQL (DuckDB) of mentor_unscored_feedback.
MENTOR_UNSCORED_FEEDBACK_SQL = f"""
WITH {_mentor_kept_sql()}
SELECT m.submission_seq, m.subject, t.team, m.feedback
FROM members m LEFT JOIN (SELECT submission_seq, min(team) AS team FROM kept GROUP BY submission_seq) t
  USING (submission_seq)
WHERE communication IS NULL AND technical IS NULL AND reliability IS NULL"""
