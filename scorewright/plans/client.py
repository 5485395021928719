"""Client survey queries: team and member reports and their parts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.scores import half_even
from scorewright.operators import client
from scorewright.operators.ordering import number_rows
from scorewright.plans import sqltext as q
from scorewright.sources.tables import read_cells, read_submissions


def _blocks(spark: SparkSession, data_dir: str, feedback: bool = False) -> DataFrame:
    cells = read_cells(spark, data_dir, "client")
    subs = read_submissions(spark, data_dir, "client")
    return client.team_ratings(cells, subs, feedback=feedback)


def client_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long client team ratings: one row per submission and scored team block."""
    return _blocks(spark, data_dir, feedback=True).drop("value")


def client_member_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """One client overall score per submission and member."""
    return client.member_overall(read_cells(spark, data_dir, "client"))


def client_rater_blends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and client rater: plain mean and normalized 0.7/0.3 blend."""
    return client.rater_scores(_blocks(spark, data_dir))


def team_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client-rated team: the most frequent organization of its blocks."""
    return client.team_organization(_blocks(spark, data_dir))


def client_dimension_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and metric: pooled scores from blocks whose dropdown names the team."""
    return client.dimension_scores(_blocks(spark, data_dir))


def team_block_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client team blocks whose dropdown names another team or none."""
    b = _blocks(spark, data_dir)
    return b.where(~F.col("project_team").eqNullSafe(F.col("team"))).select(
        "submission_seq", "team", "project_team"
    )


def team_scores(blocks: DataFrame, high: float = 8.0, low: float = 5.0, mode: str = "mean",
                w_last: float = 0.7, w_prev: float = 0.3) -> DataFrame:
    """Per team: unrounded Avg_Score over raters, shares, rater count, the
    pooled dimension means (Team_*) and the organization."""
    if mode not in ("mean", "weighted"):
        raise ValueError(f"unknown aggregation mode {mode!r}")
    per_rater = client.rater_scores(blocks, w_last, w_prev, dimension_sums=True)
    score = F.col("mean_score") if mode == "mean" else F.col("weighted_score")
    s9 = F.round(score, 9)
    # Pooled dimension means: sums and counts of the raters' own-team blocks.
    dims = [
        F.when(F.sum(f"_n_{c}") > 0, F.sum(f"_s_{c}") / F.sum(f"_n_{c}")).alias(client.REPORT_NAMES[c])
        for c in client.METRIC_COLS
    ]
    teams = per_rater.groupBy("team").agg(
        F.avg(score).alias("Avg_Score"),
        (F.lit(100.0) * F.count_if(s9 >= high) / F.count(F.lit(1))).alias("Pct_Above_Threshold"),
        (F.lit(100.0) * F.count_if(s9 < low) / F.count(F.lit(1))).alias("Pct_Below_Threshold"),
        F.count(F.lit(1)).alias("Reviewer_Count"),
        *dims,
    )
    orgs = client.team_organization(blocks).withColumnRenamed("organization", "Organization")
    return teams.join(orgs, "team", "left")


def client_team_report(spark: SparkSession, data_dir: str, high: float = 8.0, low: float = 5.0,
                       mode: str = "mean") -> DataFrame:
    """Per scored team: client score, shares, rater count, organization,
    pooled dimensions and action; doubles rounded to 3 places."""
    blocks = _blocks(spark, data_dir)
    return team_report(blocks, high, low, mode)


def team_report(blocks: DataFrame, high: float = 8.0, low: float = 5.0, mode: str = "mean") -> DataFrame:
    teams = team_scores(blocks, high, low, mode)
    if mode == "mean":
        r = teams
    else:
        per_metric = client.dimension_scores(blocks)
        dims = per_metric.groupBy("team").agg(
            *[F.max(F.when(F.col("metric") == f, F.col("weighted_score"))).alias(client.REPORT_NAMES[c])
              for c, f in client.TEAM_METRICS.items()]
        )
        r = teams.drop(*client.REPORT_NAMES.values()).join(dims, "team", "left")
    r = r.withColumn("Action", client.action_by_score(F.col("Avg_Score"), low))
    dim_names = list(client.REPORT_NAMES.values())
    rounded = ["Avg_Score", "Pct_Above_Threshold", "Pct_Below_Threshold", *dim_names]
    return r.select(
        "team",
        "Organization",
        *[half_even(c, 3).alias(c) if c in rounded else F.col(c) for c in
          ["Avg_Score", "Pct_Above_Threshold", "Pct_Below_Threshold", "Reviewer_Count", *dim_names]],
        "Action",
    )


def client_team_report_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client team report with rater scores and dimensions blended towards the latest evaluation."""
    return client_team_report(spark, data_dir, mode="weighted")


def scores_by_rater(blocks: DataFrame, overall: DataFrame) -> DataFrame:
    """Member client scores joined to every kept team block of the submission."""
    return overall.join(blocks.select("submission_seq", "team", "rater", "recorded_at"), "submission_seq", "inner")


def member_scores(blocks: DataFrame, overall: DataFrame, mode: str = "mean",
                  w_last: float = 0.7, w_prev: float = 0.3) -> DataFrame:
    """Member client scores joined to every kept team block of the submission,
    then per (team, member, rater) the mean (or, in 'weighted' mode, the
    normalized recency blend) and the mean over raters."""
    joined = scores_by_rater(blocks, overall)
    if mode == "mean":
        per_rater = joined.groupBy("team", "subject", "rater").agg(F.avg("score").alias("m"))
    else:
        per_rater = client.rater_scores(
            joined.withColumnRenamed("score", "value"), w_last, w_prev, keys=("team", "subject", "rater")
        ).select("team", "subject", "rater", F.col("weighted_score").alias("m"))
    return per_rater.groupBy("team", "subject").agg(F.avg("m").alias("Student_Overall_Avg"))


def client_member_report(spark: SparkSession, data_dir: str, high: float = 8.0, low: float = 5.0,
                         bonus_percent: float = 5.0, mode: str = "mean", arrived_before: str | None = None) -> DataFrame:
    """Per team and member: client average, action and final score scaled by
    the team's unrounded client score; doubles rounded to 3 places."""
    cells = read_cells(spark, data_dir, "client")
    subs = read_submissions(spark, data_dir, "client", arrived_before)
    blocks = client.team_ratings(cells, subs, feedback=False)
    return member_report(blocks, client.member_overall(cells), high, low, bonus_percent, mode)


def member_report(blocks: DataFrame, overall: DataFrame, high: float = 8.0, low: float = 5.0,
                  bonus_percent: float = 5.0, mode: str = "mean") -> DataFrame:
    members = member_scores(blocks, overall, mode)
    teams = team_scores(blocks, high, low, mode).select(
        "team", "Organization", F.col("Avg_Score").alias("Team_Avg_Score")
    )
    r = members.join(teams, "team", "left")
    m = F.col("Student_Overall_Avg")
    t = F.col("Team_Avg_Score")
    r = r.withColumn("Action", client.action_by_score(m, low))
    r = r.withColumn("Student_Final_Score", client.final_score(F.col("Action"), t, m, bonus_percent))
    return r.select(
        "team",
        "Organization",
        F.col("subject").alias("Student_Name"),
        half_even("Student_Final_Score", 3).alias("Student_Final_Score"),
        half_even("Student_Overall_Avg", 3).alias("Student_Overall_Avg"),
        half_even("Team_Avg_Score", 3).alias("Team_Avg_Score"),
        "Action",
    )


def client_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and client rater: each evaluation in time order with its block
    value (3 places) and feedback, plus the rater's unrounded mean."""
    blocks = _blocks(spark, data_dir, feedback=True)
    means = blocks.groupBy("team", "rater").agg(F.avg("value").alias("aggregated_overall"))
    numbered = number_rows(
        blocks.select("team", "rater", "recorded_at", "submission_seq", "value", "feedback"),
        ["team", "rater"],
        [F.col("recorded_at").asc_nulls_last(), "submission_seq"],
    )
    return numbered.join(means, ["team", "rater"], "inner").select(
        "team",
        "rater",
        "position",
        F.date_format("recorded_at", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        half_even("value", 3).alias("overall"),
        "feedback",
        "aggregated_overall",
    )


def client_member_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and member: the team feedback texts reaching the member, in
    rater then time order (a team's text repeats for each member scored)."""
    cells = read_cells(spark, data_dir, "client")
    subs = read_submissions(spark, data_dir, "client")
    blocks = client.team_ratings(cells, subs, feedback=True).where(F.col("feedback").isNotNull())
    overall = client.member_overall(cells).select("submission_seq", "subject")
    joined = overall.join(
        blocks.select("submission_seq", "team", "rater", "recorded_at", "feedback"), "submission_seq", "inner"
    )
    numbered = number_rows(
        joined,
        ["team", "subject"],
        ["rater", F.col("recorded_at").asc_nulls_last(), "submission_seq"],
    )
    return numbered.select("team", "subject", "position", "rater", "feedback")


def rater_audit_blocks(blocks: DataFrame) -> DataFrame:
    """Per (team, rater): the audit block as JSON text, evaluations in time order."""
    ev = F.struct(
        F.date_format("recorded_at", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        half_even("value", 3).alias("overall"),
        F.col("feedback"),
    )
    keyed = F.struct(
        F.col("recorded_at").isNull().alias("k0"), F.col("recorded_at").alias("k1"),
        F.col("submission_seq").alias("k2"), ev.alias("e")
    )
    per = blocks.groupBy("team", "rater").agg(
        F.avg("value").alias("aggregated_overall"), F.array_sort(F.collect_list(keyed)).alias("_evs")
    )
    audit = F.struct(
        F.col("aggregated_overall"), F.transform("_evs", lambda x: x["e"]).alias("evaluations")
    )
    return per.select(
        "team",
        F.concat(F.lit("Client_"), F.regexp_replace("rater", " ", "_")).alias("column"),
        "rater",
        F.to_json(audit, {"ignoreNullFields": "false"}).alias("block"),
    )


def client_rater_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team report with its per-rater audit blocks as one map column
    `rater_columns`: Client_<rater> -> JSON audit block. On a name clash
    (two raters giving the same column) the first rater in byte order wins."""
    blocks = _blocks(spark, data_dir, feedback=True)
    report = team_report(blocks)
    per = rater_audit_blocks(blocks)
    first = per.groupBy("team", "column").agg(F.min_by("block", "rater").alias("block"))
    cols = first.groupBy("team").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("column", "block")))).alias("rater_columns")
    )
    return report.join(cols, "team", "left")


def widen_rater_columns(with_map: DataFrame, columns: list[str]) -> DataFrame:
    """Spread a bounded, caller-chosen list of Client_<rater> columns out of
    the `rater_columns` map; absent cells are empty strings."""
    extra = [F.coalesce(F.col("rater_columns")[c], F.lit("")).alias(c) for c in columns]
    return with_map.select(*[c for c in with_map.columns if c != "rater_columns"], *extra)


def _client_kept_sql() -> str:
    cells = q.split_cols(q.tagged_cells("client"))
    m = {"os": "OverallSatisfaction", "te": "TechnicalEquipped", "ind": "Independence", "mu": "MeetingUse",
         "fc": "FutureCollab"}
    picks = ",\n".join(f"max(CASE WHEN is_score AND field = '{f}' THEN {q.score('cell')} END) AS {a}" for a, f in m.items())
    present = " + ".join(f"({a} IS NOT NULL)::INT" for a in m)
    total = " + ".join(f"coalesce({a}, 0)" for a in m)
    return f"""
    cells AS ({cells}),
    blocks AS (
      SELECT submission_seq, subject AS team, {picks},
             max(CASE WHEN NOT is_score AND field = 'AdditionalFeedback' THEN {q.clean('cell')} END) AS feedback
      FROM cells GROUP BY submission_seq, subject),
    overall AS (
      SELECT submission_seq, subject, max({q.score('cell')}) AS score
      FROM cells WHERE suffix(col, '_Overall_1') GROUP BY submission_seq, subject HAVING max({q.score('cell')}) IS NOT NULL),
    recs AS (
      SELECT submission_seq, response_id, {q.recorded('recorded_date')} AS recorded_at,
             coalesce({q.clean('client_name')}, 'Reviewer_' || response_id) AS rater,
             {q.clean('project_team')} AS project_team, {q.clean('organization')} AS organization
      FROM client_submissions),
    kept AS (
      SELECT b.*, r.response_id, r.recorded_at, r.rater, r.project_team, r.organization,
             ({total}) / ({present}) AS value
      FROM blocks b JOIN recs r USING (submission_seq) WHERE ({present}) > 0)"""


# Reference SQL (DuckDB) of client_team_report in its default (mean) mode.
CLIENT_TEAM_REPORT_SQL = f"""
WITH {_client_kept_sql()},
per_rater AS (SELECT team, rater, avg(value) AS m FROM kept GROUP BY team, rater),
teams AS (
  SELECT team, avg(m) AS a,
         100.0 * count(*) FILTER (WHERE round(m, 9) >= 8) / count(*) AS above,
         100.0 * count(*) FILTER (WHERE round(m, 9) < 5) / count(*) AS below,
         count(*) AS rc
  FROM per_rater GROUP BY team),
orgs AS (
  SELECT team, organization FROM (
    SELECT team, organization, row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, organization) AS rn
    FROM kept WHERE organization IS NOT NULL GROUP BY team, organization) WHERE rn = 1),
dims AS (
  SELECT team, avg(os) AS d1, avg(te) AS d2, avg(ind) AS d3, avg(mu) AS d4, avg(fc) AS d5
  FROM kept WHERE project_team = team GROUP BY team)
SELECT t.team, o.organization AS Organization, {q.half_even('a', 3)} AS Avg_Score,
       {q.half_even('above', 3)} AS Pct_Above_Threshold, {q.half_even('below', 3)} AS Pct_Below_Threshold,
       rc AS Reviewer_Count,
       {q.half_even('d1', 3)} AS Team_OverallSatisfaction, {q.half_even('d2', 3)} AS Team_TechnicalEquipped,
       {q.half_even('d3', 3)} AS Team_Independence, {q.half_even('d4', 3)} AS Team_MeetingUse,
       {q.half_even('d5', 3)} AS Team_FutureCollaboration,
       CASE WHEN round(a, 6) = 10 THEN 'Bonus' WHEN round(a, 9) <= 5 THEN 'Attention' ELSE 'Normal' END AS Action
FROM teams t LEFT JOIN orgs o USING (team) LEFT JOIN dims d USING (team)
"""


def _client_ordered_sql() -> str:
    return f"""
    WITH {_client_kept_sql()},
    per_rater AS (
      SELECT team, rater, count(*) AS n, avg(value) AS mean_score,
             arg_max(value, [(recorded_at IS NULL)::INT::DOUBLE, epoch_us(recorded_at)::DOUBLE, submission_seq::DOUBLE])
               AS last_value, sum(value) AS total
      FROM kept GROUP BY team, rater),
    team_scores AS (SELECT team, avg(mean_score) AS t FROM per_rater GROUP BY team),
    orgs AS (
      SELECT team, organization FROM (
        SELECT team, organization, row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, organization) AS rn
        FROM kept WHERE organization IS NOT NULL GROUP BY team, organization) WHERE rn = 1),
    members AS (
      SELECT k.team, o.subject, k.rater, k.recorded_at, k.submission_seq, k.feedback, o.score
      FROM overall o JOIN kept k USING (submission_seq))"""


# Reference SQL (DuckDB) of client_team_ratings.
CLIENT_TEAM_RATINGS_SQL = f"""
WITH {_client_kept_sql()}
SELECT submission_seq, response_id, recorded_at, rater, team, project_team, organization,
       os AS overall_satisfaction, te AS technical_equipped, ind AS independence, mu AS meeting_use,
       fc AS future_collab, feedback
FROM kept"""

# Reference SQL (DuckDB) of client_member_overall.
CLIENT_MEMBER_OVERALL_SQL = f"""
WITH {_client_kept_sql()}
SELECT submission_seq, subject, score FROM overall"""

# Reference SQL (DuckDB) of client_rater_blends: the normalized blend with
# weights 0.7 and 0.3 (their sum is 1).
CLIENT_RATER_BLENDS_SQL = f"""
{_client_ordered_sql()}
SELECT team, rater, n, mean_score,
       CASE WHEN n = 1 THEN last_value ELSE (0.7 * last_value + 0.3 * (total - last_value) / (n - 1)) / (0.7 + 0.3) END
         AS weighted_score
FROM per_rater"""

# Reference SQL (DuckDB) of team_organization.
TEAM_ORGANIZATION_SQL = f"""
{_client_ordered_sql()}
SELECT t.team, o.organization FROM (SELECT DISTINCT team FROM kept) t LEFT JOIN orgs o USING (team)"""

# Reference SQL (DuckDB) of client_dimension_scores.
CLIENT_DIMENSION_SCORES_SQL = f"""
WITH {_client_kept_sql()},
long AS (
  SELECT team, recorded_at, submission_seq, metric, score FROM (
    SELECT team, recorded_at, submission_seq, 'OverallSatisfaction' AS metric, os AS score FROM kept WHERE project_team = team
    UNION ALL SELECT team, recorded_at, submission_seq, 'TechnicalEquipped', te FROM kept WHERE project_team = team
    UNION ALL SELECT team, recorded_at, submission_seq, 'Independence', ind FROM kept WHERE project_team = team
    UNION ALL SELECT team, recorded_at, submission_seq, 'MeetingUse', mu FROM kept WHERE project_team = team
    UNION ALL SELECT team, recorded_at, submission_seq, 'FutureCollab', fc FROM kept WHERE project_team = team)
  WHERE score IS NOT NULL),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY team, metric ORDER BY recorded_at IS NULL, recorded_at, submission_seq) AS pos,
         count(*) OVER (PARTITION BY team, metric) AS n, sum(score) OVER (PARTITION BY team, metric) AS total
  FROM long)
SELECT team, metric, n, total / n AS mean_score,
       CASE WHEN n = 1 THEN score ELSE 0.7 * score + 0.3 * (total - score) / (n - 1) END AS weighted_score
FROM ordered WHERE pos = n"""

# Reference SQL (DuckDB) of team_block_mismatch.
TEAM_BLOCK_MISMATCH_SQL = f"""
WITH {_client_kept_sql()}
SELECT submission_seq, team, project_team FROM kept WHERE project_team IS DISTINCT FROM team"""

# Reference SQL (DuckDB) of client_member_report in its default (mean) mode.
CLIENT_MEMBER_REPORT_SQL = f"""
{_client_ordered_sql()},
per_member AS (
  SELECT team, subject, avg(m) AS m FROM (
    SELECT team, subject, rater, avg(score) AS m FROM members GROUP BY team, subject, rater)
  GROUP BY team, subject),
graded AS (
  SELECT p.team, p.subject, p.m, t.t,
         CASE WHEN round(p.m, 6) = 10 THEN 'Bonus' WHEN round(p.m, 9) <= 5 THEN 'Attention' ELSE 'Normal' END AS action
  FROM per_member p LEFT JOIN team_scores t USING (team))
SELECT g.team, o.organization AS Organization, g.subject AS Student_Name,
       {q.half_even("CASE action WHEN 'Normal' THEN 10 * t WHEN 'Attention' THEN t * m ELSE 10 * t * 1.05 END", 3)}
         AS Student_Final_Score,
       {q.half_even('m', 3)} AS Student_Overall_Avg, {q.half_even('t', 3)} AS Team_Avg_Score, action AS Action
FROM graded g LEFT JOIN orgs o USING (team)"""

# Reference SQL (DuckDB) of client_audit_trail.
CLIENT_AUDIT_TRAIL_SQL = f"""
{_client_ordered_sql()}
SELECT k.team, k.rater,
       row_number() OVER (PARTITION BY k.team, k.rater
                          ORDER BY k.recorded_at IS NULL, k.recorded_at, k.submission_seq)::INT AS position,
       strftime(k.recorded_at, '%Y-%m-%d %H:%M:%S') AS timestamp, {q.half_even('k.value', 3)} AS overall,
       k.feedback, p.mean_score AS aggregated_overall
FROM kept k JOIN per_rater p ON k.team = p.team AND k.rater = p.rater"""

# Reference SQL (DuckDB) of client_member_feedback.
CLIENT_MEMBER_FEEDBACK_SQL = f"""
{_client_ordered_sql()}
SELECT team, subject,
       row_number() OVER (PARTITION BY team, subject
                          ORDER BY rater, recorded_at IS NULL, recorded_at, submission_seq)::INT AS position,
       rater, feedback
FROM members WHERE feedback IS NOT NULL"""
