"""Roster, mentor-map and survey-definition queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators import catalog, roster
from scorewright.plans import sqltext as q
from scorewright.sources.tables import read_table


def _roster(spark, data_dir):
    return read_table(spark, data_dir, "roster")


def _map(spark, data_dir):
    return read_table(spark, data_dir, "mentor_map")


def roster_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with a team, names and teams stripped."""
    return roster.clean_roster(_roster(spark, data_dir))


def mentor_map_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team to mentor, the last sheet row of a team winning."""
    return roster.latest_mentor(_map(spark, data_dir))


def first_mentor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, the first non-null mentor in sheet order."""
    return roster.first_mentor(_map(spark, data_dir))


def roster_with_mentors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members joined to their team's mentor rows."""
    return roster.roster_with_mentors(_roster(spark, data_dir), _map(spark, data_dir))


def team_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member names per team in roster order, duplicates kept."""
    return roster.team_members(_roster(spark, data_dir))


def unique_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member name with its last team and first roster position."""
    return roster.unique_members(_roster(spark, data_dir))


def team_choice_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct teams numbered from 1 in byte order."""
    return roster.team_choice_index(_roster(spark, data_dir))


def team_roster_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per team: members in roster order and the first mentor."""
    return roster.team_member_lists(_roster(spark, data_dir), _map(spark, data_dir))


def _templates(spark, data_dir):
    return read_table(spark, data_dir, "question_templates")


def _peer_catalog(spark, data_dir) -> DataFrame:
    members = roster.unique_members(_roster(spark, data_dir))
    return catalog.peer_catalog(members, _templates(spark, data_dir))


def _client_catalog(spark, data_dir) -> DataFrame:
    r = _roster(spark, data_dir)
    members = roster.team_members(r)
    teams = roster.clean_roster(r).select("team").distinct()
    return catalog.team_catalog("client", teams, members, _templates(spark, data_dir))


def _mentored_teams(spark, data_dir) -> DataFrame:
    r = roster.clean_roster(_roster(spark, data_dir)).select("team").distinct()
    mapped = roster.stripped_mentor_map(_map(spark, data_dir)).where(F.col("team").isNotNull())
    return r.join(mapped.select("team").distinct(), "team", "inner")


def _mentor_catalog(spark, data_dir) -> DataFrame:
    teams = _mentored_teams(spark, data_dir)
    members = roster.team_members(_roster(spark, data_dir)).join(teams, "team", "inner")
    return catalog.team_catalog("mentor", teams, members, _templates(spark, data_dir))


def peer_question_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peer survey's questions expanded over unique members."""
    return _peer_catalog(spark, data_dir).select(*catalog.CATALOG_COLS)


def client_question_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client survey's questions expanded over teams and their members."""
    return _client_catalog(spark, data_dir).select(*catalog.CATALOG_COLS)


def mentor_question_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mentor survey's questions expanded over mentored teams and members."""
    return _mentor_catalog(spark, data_dir).select(*catalog.CATALOG_COLS)


def block_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered survey flow of all three surveys."""
    choices = roster.team_choice_index(_roster(spark, data_dir))
    flows = [
        catalog.block_routing("peer", _peer_catalog(spark, data_dir), choices, per_member_blocks=True),
        catalog.block_routing("client", _client_catalog(spark, data_dir), choices, per_member_blocks=False),
        catalog.block_routing("mentor", _mentor_catalog(spark, data_dir), choices, per_member_blocks=True),
    ]
    out = flows[0].unionByName(flows[1]).unionByName(flows[2])
    return out.drop("_n")


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of every submission of the three surveys."""
    from scorewright.sources.tables import read_cells, read_submissions

    parts = []
    for survey, build, team_col in (
        ("peer", _peer_catalog, "team"),
        ("client", _client_catalog, "project_team"),
        ("mentor", _mentor_catalog, "project_team"),
    ):
        parts.append(
            catalog.validate(
                survey,
                build(spark, data_dir),
                read_submissions(spark, data_dir, survey),
                read_cells(spark, data_dir, survey),
                team_col,
                _templates(spark, data_dir),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


_CLEAN_ROSTER_SQL = f"""
SELECT canvas_user_id AS roster_seq, {q.strip('name')} AS name, {q.clean('group_name')} AS team
FROM roster WHERE {q.clean('group_name')} IS NOT NULL"""

# Reference SQL (DuckDB) of roster_clean.
ROSTER_CLEAN_SQL = _CLEAN_ROSTER_SQL

# Reference SQL (DuckDB) of team_choice_index.
TEAM_CHOICE_INDEX_SQL = f"""
SELECT team, CAST(row_number() OVER (ORDER BY team COLLATE "binary") AS INT) AS choice
FROM (SELECT DISTINCT team FROM ({_CLEAN_ROSTER_SQL}))"""

# Reference SQL (DuckDB) of unique_members.
UNIQUE_MEMBERS_SQL = f"""
SELECT name, max(team) AS team, arg_min(roster_seq, (team, roster_seq)) AS first_seq
FROM ({_CLEAN_ROSTER_SQL}) GROUP BY name"""

_MAP_SQL = f"""
SELECT sheet_row, nullif({q.strip('group_name')}, '') AS team, nullif({q.strip('mentor_name')}, '') AS mentor_name
FROM mentor_map"""

# Reference SQL (DuckDB) of mentor_map_latest.
MENTOR_MAP_LATEST_SQL = f"""
SELECT team, arg_max(mentor_name, sheet_row) AS mentor_name FROM ({_MAP_SQL}) WHERE team IS NOT NULL GROUP BY team"""

# Reference SQL (DuckDB) of first_mentor.
FIRST_MENTOR_SQL = f"""
SELECT team, arg_min(mentor_name, sheet_row) AS mentor_name FROM ({_MAP_SQL})
WHERE team IS NOT NULL AND mentor_name IS NOT NULL GROUP BY team"""

# Reference SQL (DuckDB) of roster_with_mentors.
ROSTER_WITH_MENTORS_SQL = f"""
SELECT r.roster_seq, r.name, r.team, m.sheet_row, m.mentor_name
FROM ({_CLEAN_ROSTER_SQL}) r
JOIN (SELECT sheet_row, {q.strip('group_name')} AS team, {q.strip('mentor_name')} AS mentor_name FROM mentor_map) m
  ON r.team = m.team"""

# Reference SQL (DuckDB) of team_members.
TEAM_MEMBERS_SQL = f"""
SELECT team, row_number() OVER (PARTITION BY team ORDER BY roster_seq)::INT AS position, name
FROM ({_CLEAN_ROSTER_SQL})"""

# Reference SQL (DuckDB) of team_roster_export.
TEAM_ROSTER_EXPORT_SQL = f"""
SELECT r.team, list(r.name ORDER BY r.roster_seq) AS members, any_value(f.mentor_name) AS mentor
FROM ({_CLEAN_ROSTER_SQL}) r
LEFT JOIN (SELECT team, arg_min(mentor_name, sheet_row) AS mentor_name FROM ({_MAP_SQL})
           WHERE team IS NOT NULL AND mentor_name IS NOT NULL GROUP BY team) f USING (team)
GROUP BY r.team"""


def _catalog_sql(survey: str, expanded: str) -> str:
    """Number `expanded` rows (template columns plus team, member and a sort
    key k1..k4) in key order and fill the placeholders."""
    fill = "replace(replace({x}, '{{team}}', coalesce(team, '')), '{{member}}', coalesce(member, ''))"
    return f"""
WITH t AS (SELECT * FROM question_templates WHERE survey = '{survey}'),
bounds AS (
  SELECT min(position) FILTER (WHERE scope <> 'once') AS first_subject,
         min(position) FILTER (WHERE scope = 'member') AS first_member
  FROM t),
r AS ({_CLEAN_ROSTER_SQL}),
rows AS ({expanded}),
numbered AS (SELECT *, row_number() OVER (ORDER BY k0, k1, k2, k3, k4)::INT AS qid FROM rows)
SELECT qid, block, team, member, kind,
       coalesce({fill.format(x='tag')}, 'Q' || qid) AS export_tag,
       {fill.format(x='prompt')} AS prompt, required, scope, validation
FROM numbered"""


def _team_catalog_rows(teams: str) -> str:
    """Once rows before and after the subject rows; per team its team
    templates in position order with the member templates repeated per
    member (roster order) where the member block falls."""
    return f"""
  SELECT t.*, NULL AS team, NULL AS member,
         CASE WHEN t.position < b.first_subject THEN 0 ELSE 2 END AS k0, '' AS k1, t.position AS k2, 0 AS k3, 0 AS k4
  FROM t, bounds b WHERE t.scope = 'once'
  UNION ALL
  SELECT t.*, tm.team, NULL, 1, tm.team, t.position, 0, 0
  FROM t JOIN ({teams}) tm ON t.scope = 'team'
  UNION ALL
  SELECT t.*, r.team, r.name, 1, r.team, b.first_member, r.roster_seq, t.position
  FROM t JOIN bounds b ON t.scope = 'member' JOIN r ON true JOIN ({teams}) tm ON tm.team = r.team"""


# Reference SQL (DuckDB) of client_question_catalog.
CLIENT_QUESTION_CATALOG_SQL = _catalog_sql(
    "client", _team_catalog_rows(f"SELECT DISTINCT team FROM ({_CLEAN_ROSTER_SQL})")
)

# Reference SQL (DuckDB) of mentor_question_catalog: teams of the roster that
# have a mentor-map row.
MENTOR_QUESTION_CATALOG_SQL = _catalog_sql(
    "mentor",
    _team_catalog_rows(
        f"SELECT DISTINCT r.team FROM ({_CLEAN_ROSTER_SQL}) r "
        f"JOIN (SELECT team FROM ({_MAP_SQL}) WHERE team IS NOT NULL) m ON r.team = m.team"
    ),
)

# Reference SQL (DuckDB) of peer_question_catalog: one member per name, in
# (last team, first roster position) order.
PEER_QUESTION_CATALOG_SQL = _catalog_sql(
    "peer",
    f"""
  SELECT t.*, NULL AS team, NULL AS member,
         CASE WHEN t.position < b.first_subject THEN 0 ELSE 2 END AS k0, '' AS k1, t.position AS k2, 0 AS k3, 0 AS k4
  FROM t, bounds b WHERE t.scope = 'once'
  UNION ALL
  SELECT t.*, u.team, u.name, 1, u.team, u.first_seq, t.position, 0
  FROM t JOIN ({UNIQUE_MEMBERS_SQL}) u ON t.scope = 'member'""",
)


# Record fields that answer once-asked questions, per survey (tag -> column).
_ANSWER_FIELDS = {
    "peer": {"Name": "rater_name", "StudentNo": "student_no", "Email": "email", "Team": "team"},
    "client": {"Organization": "organization", "ClientName": "client_name", "ProjectTeam": "project_team"},
    "mentor": {"ProjectTeam": "project_team"},
}
_ALL_FIELD_TAGS = ("Name", "StudentNo", "Email", "Team", "Organization", "ClientName", "ProjectTeam")


def _violations_sql(survey: str, catalog_sql: str, team_col: str) -> str:
    fields = _ANSWER_FIELDS[survey]
    from_record = "CASE a.export_tag " + " ".join(
        f"WHEN '{tag}' THEN {q.clean('a.' + col)}" for tag, col in fields.items()
    ) + " END"
    tags = ", ".join(f"'{t}'" for t in _ALL_FIELD_TAGS)
    return f"""
  SELECT * FROM (
    WITH cat AS (
      SELECT *, CASE WHEN kind = 'DISPLAY' THEN NULL WHEN validation IS NOT NULL THEN validation
                     WHEN required THEN 'required' END AS rule
      FROM ({catalog_sql})),
    recs AS (SELECT *, nullif({q.strip(team_col)}, '') AS asked_team FROM {survey}_submissions),
    asked AS (
      SELECT r.*, c.qid, c.export_tag, c.kind, c.scope, c.rule
      FROM recs r JOIN cat c ON c.rule IS NOT NULL AND (c.team IS NULL OR c.team = r.asked_team)),
    answers AS (
      SELECT submission_seq, {q.collapse('column_name')} AS col, max({q.clean('cell')}) AS answer
      FROM answer_cells WHERE export_name = '{survey}' GROUP BY 1, 2),
    j AS (
      SELECT a.submission_seq, a.qid, a.export_tag, a.rule,
             CASE WHEN a.scope = 'once' AND a.export_tag IN ({tags}) THEN {from_record} ELSE x.answer END AS answer
      FROM asked a LEFT JOIN answers x
        ON x.submission_seq = a.submission_seq
       AND x.col = CASE WHEN a.kind = 'SLIDER' THEN a.export_tag || '_1' ELSE a.export_tag END)
    SELECT submission_seq, '{survey}' AS export_name, qid, export_tag, rule, answer FROM j
    WHERE (rule = 'required' AND answer IS NULL)
       OR (rule = 'email' AND answer IS NOT NULL AND NOT contains(answer, '@'))
       OR (rule = 'number' AND answer IS NOT NULL
           AND NOT coalesce(regexp_full_match(answer, '[0-9]{{1,5}}')
                            AND TRY_CAST(answer AS INTEGER) BETWEEN 1 AND 10000, false)))"""


# Reference SQL (DuckDB) of validate_responses, over the reference SQL of the
# three catalogs.
VALIDATE_RESPONSES_SQL = " UNION ALL ".join(
    [
        _violations_sql("peer", PEER_QUESTION_CATALOG_SQL, "team"),
        _violations_sql("client", CLIENT_QUESTION_CATALOG_SQL, "project_team"),
        _violations_sql("mentor", MENTOR_QUESTION_CATALOG_SQL, "project_team"),
    ]
)


def _routing_sql(survey: str, catalog_sql: str) -> str:
    """Flow elements of one survey in (segment, subject, position) order:
    root; leading once blocks; per subject a branch and its blocks; trailing
    once blocks. Subjects are members for peer, teams otherwise; a block of
    member questions only counts per member except in the client survey."""
    subject_member = "member" if survey == "peer" else "NULL"
    per_member = "member_only" if survey != "client" else "false"
    return f"""
  SELECT * FROM (
    WITH c AS ({catalog_sql}),
    kinds AS (SELECT block, bool_and(scope = 'member') AS member_only FROM c GROUP BY block),
    cq AS (SELECT c.*, k.member_only FROM c JOIN kinds k USING (block)),
    first_subject AS (SELECT min(qid) AS q FROM cq WHERE scope <> 'once'),
    subjects AS (
      SELECT team, {subject_member} AS smember, min(qid) AS sq FROM cq WHERE team IS NOT NULL GROUP BY 1, 2),
    elements AS (
      SELECT 'root' AS element, NULL AS block, NULL AS team, NULL AS member, NULL::INT AS choice,
             0 AS seg, 0 AS sk, 0 AS bk
      UNION ALL
      SELECT 'block', block, NULL, NULL, NULL, CASE WHEN min(qid) < (SELECT q FROM first_subject) THEN 1 ELSE 3 END,
             0, min(qid)
      FROM cq WHERE team IS NULL GROUP BY block
      UNION ALL
      SELECT 'branch', NULL, s.team, s.smember, ch.choice, 2, s.sq, 0
      FROM subjects s LEFT JOIN ({TEAM_CHOICE_INDEX_SQL}) ch ON ch.team = s.team
      UNION ALL
      SELECT 'block', b.block, b.team, b.bmember, NULL, 2, s.sq, b.bq
      FROM (SELECT block, team, {subject_member} AS smember,
                   CASE WHEN {subject_member} IS NOT NULL THEN {subject_member}
                        WHEN {per_member} THEN member END AS bmember,
                   min(qid) AS bq
            FROM cq WHERE team IS NOT NULL GROUP BY 1, 2, 3, 4) b
      JOIN subjects s ON s.team = b.team AND s.smember IS NOT DISTINCT FROM b.smember)
    SELECT '{survey}' AS survey,
           'FL_' || row_number() OVER (ORDER BY seg, sk, element = 'block', bk) AS flow_id,
           element, block, team, member, choice
    FROM elements)"""


# Reference SQL (DuckDB) of block_routing.
BLOCK_ROUTING_SQL = " UNION ALL ".join(
    [
        _routing_sql("peer", PEER_QUESTION_CATALOG_SQL),
        _routing_sql("client", CLIENT_QUESTION_CATALOG_SQL),
        _routing_sql("mentor", MENTOR_QUESTION_CATALOG_SQL),
    ]
)
