"""Question catalogs: the survey definition expanded over the roster.

A catalog has one row per question, numbered by `qid` in survey order, with
the export tag that the answers come back under. Templates (a small fixed
table) hold the prompts with `{team}` / `{member}` placeholders and a scope:
'once' (asked once), 'team' (once per team) or 'member' (once per member).

Question ids are computed arithmetically from global ordinals of teams and
members rather than by walking the roster, so the expansion is one join of
the roster with the templates, distributed like any other.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.text import clean_text, has_ws, rstrip_ws, strip_ws
from scorewright.operators.cells import normalized_column
from scorewright.operators.ordering import number_rows
from scorewright.session import ensure_checkpoint_dir

CATALOG_COLS = ["qid", "block", "team", "member", "kind", "export_tag", "prompt", "required"]

# Up to this many rows the template table is broadcast; a larger one is joined
# as Spark sees fit.
BROADCAST_TEMPLATES = 10_000


def _templates(templates: DataFrame, survey: str) -> DataFrame:
    """The survey's templates with their rank within their part:
    part 'lead' (once rows before the first non-once row), 'tail' (once rows
    after it), 'before' / 'after' (team rows before / after the member rows)
    and 'member'."""
    t = templates.where(F.col("survey") == survey)
    w_all = Window.partitionBy("survey")
    first_subject = F.min(F.when(F.col("scope") != "once", F.col("position"))).over(w_all)
    first_member = F.min(F.when(F.col("scope") == "member", F.col("position"))).over(w_all)
    part = (
        F.when((F.col("scope") == "once") & (F.col("position") < first_subject), F.lit("lead"))
        .when(F.col("scope") == "once", F.lit("tail"))
        .when(F.col("scope") == "member", F.lit("member"))
        .when(first_member.isNull() | (F.col("position") < first_member), F.lit("before"))
        .otherwise(F.lit("after"))
    )
    t = t.withColumn("part", part)
    t = t.withColumn("rank", F.row_number().over(Window.partitionBy("survey", "part").orderBy("position")))
    # Every part of a catalog joins these few rows: they are ranked once, not in each join.
    ensure_checkpoint_dir(t.sparkSession)
    t = t.checkpoint()
    return F.broadcast(t) if t.count() <= BROADCAST_TEMPLATES else t


def _fill(c, team, member):
    out = F.replace(c, F.lit("{team}"), F.coalesce(team, F.lit("")))
    return F.replace(out, F.lit("{member}"), F.coalesce(member, F.lit("")))


def _finish(rows: DataFrame) -> DataFrame:
    tag = F.coalesce(_fill(F.col("tag"), F.col("team"), F.col("member")), F.concat(F.lit("Q"), F.col("qid").cast("string")))
    return rows.select(
        F.col("qid").cast("int").alias("qid"),
        "block",
        "team",
        "member",
        "kind",
        tag.alias("export_tag"),
        _fill(F.col("prompt"), F.col("team"), F.col("member")).alias("prompt"),
        "required",
        "scope",
        "validation",
    )


def _each(rows: DataFrame, t: DataFrame, part: str, size: int) -> DataFrame:
    """Every row with each of the part's `size` templates, joined by the template's rank."""
    ranks = F.array(*map(F.lit, range(1, size + 1))).cast("array<int>")
    return rows.withColumn("rank", F.explode(ranks)).join(t.where(F.col("part") == part).drop("part"), "rank")


def _part_sizes(t: DataFrame) -> dict:
    """Number of templates per part (a handful of small integers)."""
    return {r["part"]: r["n"] for r in t.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}


def peer_catalog(members: DataFrame, templates: DataFrame) -> DataFrame:
    """`members` = (name, team, first_seq), one row per member. Lead rows,
    then the member templates for each member ordered by (team, first_seq),
    then the tail rows: lead + 4 * members + tail questions."""
    t = _templates(templates, "peer")
    sizes = _part_sizes(t)
    lead, k = sizes.get("lead", 0), sizes.get("member", 0)
    numbered = number_rows(members.select("name", "team", "first_seq"), [], ["team", "first_seq", "name"], "i")
    n_members = numbered.count()
    member_rows = _each(numbered, t, "member", k).select(
        (F.lit(lead) + (F.col("i") - 1) * k + F.col("rank")).alias("qid"),
        "block", "team", F.col("name").alias("member"), "kind", "tag", "prompt", "required", "scope", "validation",
    )
    fixed = t.where(F.col("part").isin("lead", "tail")).select(
        F.when(F.col("part") == "lead", F.col("rank")).otherwise(F.lit(lead + n_members * k) + F.col("rank")).alias("qid"),
        "block", F.lit(None).cast("string").alias("team"), F.lit(None).cast("string").alias("member"),
        "kind", "tag", "prompt", "required", "scope", "validation",
    )
    return _finish(fixed.unionByName(member_rows))


def team_catalog(survey: str, teams: DataFrame, members: DataFrame, templates: DataFrame) -> DataFrame:
    """Client and mentor catalogs.

    `teams` = (team) in the survey, `members` = (team, position, name) for
    those teams. Per team in byte order: the team templates before the member
    rows, the member templates repeated for each member in roster order, then
    the remaining team templates; 'once' rows lead and trail.
    """
    t = _templates(templates, survey)
    sizes = _part_sizes(t)
    lead, before, after, k = (sizes.get(p, 0) for p in ("lead", "before", "after", "member"))
    per_team = before + after
    ti = number_rows(teams.select("team").distinct(), [], ["team"], "i")
    mg = number_rows(members.select("team", "position", "name"), [], ["team", "position"], "g")
    n_teams = ti.count()
    n_members = mg.count()
    first_g = mg.groupBy("team").agg(F.min("g").alias("first_g"), F.count(F.lit(1)).alias("m"))
    team_base = ti.join(first_g, "team", "left").select(
        "team",
        (F.lit(lead) + (F.col("i") - 1) * per_team + F.lit(k) * (F.coalesce(F.col("first_g"), F.lit(1)) - 1)).alias("base"),
        F.coalesce(F.col("m"), F.lit(0)).alias("m"),
    )
    cols = ["block", "kind", "tag", "prompt", "required", "scope", "validation"]
    start = {"before": F.col("base"), "after": F.col("base") + before + F.col("m") * k}
    first_rows, last_rows = (
        _each(team_base, t, part, sizes.get(part, 0)).select(
            (start[part] + F.col("rank")).alias("qid"), "team", F.lit(None).cast("string").alias("member"), *cols
        )
        for part in start
    )
    team_rows = first_rows.unionByName(last_rows)
    member_rows = _each(mg.join(ti, "team", "inner"), t, "member", k).select(
        (F.lit(lead) + (F.col("i") - 1) * per_team + before + (F.col("g") - 1) * k + F.col("rank")).alias("qid"),
        "team", F.col("name").alias("member"), *cols,
    )
    fixed = t.where(F.col("part").isin("lead", "tail")).select(
        F.when(F.col("part") == "lead", F.col("rank"))
        .otherwise(F.lit(lead + n_teams * per_team + n_members * k) + F.col("rank")).alias("qid"),
        F.lit(None).cast("string").alias("team"), F.lit(None).cast("string").alias("member"), *cols,
    )
    return _finish(fixed.unionByName(team_rows).unionByName(member_rows))


def block_routing(survey: str, catalog: DataFrame, choices: DataFrame, per_member_blocks: bool) -> DataFrame:
    """Number the survey flow FL_1, FL_2, ...: the root, the leading blocks,
    then per subject a branch on the team choice followed by its blocks, then
    the trailing blocks.

    Subjects are members (peer) or teams. Blocks are distinct per subject;
    with `per_member_blocks` a block holding only member questions counts
    once per member instead of once per team.
    """
    c = catalog
    subject_member = F.col("member") if survey == "peer" else F.lit(None).cast("string")
    member_only = c.groupBy("block").agg(F.min(F.col("scope") == "member").alias("_member_only"))
    c = c.join(member_only, "block", "inner")
    key_member = (
        F.when(F.col("_member_only"), F.col("member")) if per_member_blocks else F.lit(None).cast("string")
    )
    c = c.withColumn("_smember", subject_member).withColumn("_bmember", F.coalesce(F.col("_smember"), key_member))
    blocks = c.groupBy("block", "team", "_smember", "_bmember").agg(F.min("qid").alias("_q"))
    blocks = blocks.select(
        F.lit("block").alias("element"), "block", "team",
        F.col("_bmember").alias("member"), F.col("_q").cast("double").alias("_key"),
    )
    subjects = c.where(F.col("team").isNotNull()).groupBy("team", "_smember").agg(F.min("qid").alias("_q"))
    branches = subjects.join(choices, "team", "left").select(
        F.lit("branch").alias("element"), F.lit(None).cast("string").alias("block"), "team",
        F.col("_smember").alias("member"), (F.col("_q") - 0.5).alias("_key"), "choice",
    )
    root = c.sparkSession.range(1).select(
        F.lit("root").alias("element"), F.lit(None).cast("string").alias("block"),
        F.lit(None).cast("string").alias("team"), F.lit(None).cast("string").alias("member"),
        F.lit(0.0).alias("_key"),
    )
    blocks = blocks.withColumn("choice", F.lit(None).cast("int"))
    root = root.withColumn("choice", F.lit(None).cast("int"))
    elements = root.unionByName(blocks).unionByName(branches.select(*root.columns))
    numbered = number_rows(elements, [], ["_key", "element"], "n")
    return numbered.select(
        F.lit(survey).alias("survey"),
        F.concat(F.lit("FL_"), F.col("n").cast("string")).alias("flow_id"),
        "element", "block", "team", "member", F.col("choice").cast("int").alias("choice"),
        F.col("n").alias("_n"),
    )


# Once-asked questions whose answers are fields of the submission record.
RECORD_FIELDS = {
    "Name": "rater_name",
    "StudentNo": "student_no",
    "Email": "email",
    "Team": "team",
    "Organization": "organization",
    "ClientName": "client_name",
    "ProjectTeam": "project_team",
}


# Up to this many endings of export tags are looked for in the cells' column names.
MOST_ENDINGS = 1_000


def question_rule() -> Column:
    """The rule of a question or template: its validation if set, else 'required' if so; display items have none."""
    return F.when(F.col("kind") == "DISPLAY", F.lit(None).cast("string")).when(
        F.col("validation").isNotNull(), F.col("validation")
    ).when(F.col("required"), F.lit("required"))


def answers_checked(cells: DataFrame, survey: str, templates: DataFrame) -> DataFrame:
    """The cells without those of questions that have no rule, such as free comments.

    A cell's column name ends as its template's tag does after the last placeholder. If an
    ending is unknown, holds white space or there are very many, all cells are kept.
    """
    ending = F.concat(F.regexp_extract("tag", r"[^}]*\z", 0), F.when(F.col("kind") == "SLIDER", "_1").otherwise(""))
    ruled = templates.where((F.col("survey") == survey) & question_rule().isNotNull())
    ends = [r[0] for r in ruled.select(F.when(~has_ws(ending), ending)).distinct().limit(MOST_ENDINGS + 1).collect()]
    if None in ends or "" in ends or len(ends) > MOST_ENDINGS:
        return cells
    name = rstrip_ws("column_name")
    return cells.where(reduce(Column.__or__, [name.endswith(end) for end in ends], F.lit(False)))


def validate(survey: str, catalog: DataFrame, records: DataFrame, cells: DataFrame, team_col: str, templates: DataFrame | None = None) -> DataFrame:
    """Check each submission's answers against the rules of its questions.

    A submission is asked its survey's 'once' questions and the questions of
    its team (`team_col` of the record, stripped). Once questions named in
    RECORD_FIELDS are answered by the record; the others by the export cell
    `tag` (or `tag_1` for sliders). Rules: the question's validation if set,
    else 'required' when required; display items have none. Violations are a
    required answer that is absent, an e-mail without '@' and a number that
    is not a whole number from 1 to 10000. Answers are stripped; blank and
    missing-value tokens count as absent. With the survey's `templates`, cells
    of questions without a rule are left out early.
    """
    column = F.when(F.col("kind") == "SLIDER", F.concat(F.col("export_tag"), F.lit("_1"))).otherwise(F.col("export_tag"))
    questions = catalog.select("qid", "team", "export_tag", question_rule().alias("rule"), "scope", column.alias("column"))
    questions = questions.where(F.col("rule").isNotNull())
    asked_cols = ["qid", "export_tag", "rule", "column"]

    present = [c for c in RECORD_FIELDS.values() if c in records.columns]
    field_map = F.create_map(
        *[x for tag, c in RECORD_FIELDS.items() if c in present for x in (F.lit(tag), clean_text(c))]
    )
    # The survey's definition has a few 'once' questions, asked of every submission: an array, not a join.
    once = questions.where(F.col("team").isNull()).drop("team")
    kinds = once.schema
    of_record, of_cells = [], []
    for q in once.collect():
        row = F.struct(*[F.lit(q[f.name]).cast(f.dataType).alias(f.name) for f in kinds.fields])
        (of_record if q["scope"] == "once" and q["export_tag"] in RECORD_FIELDS else of_cells).append(row)

    def ask_all(recs: DataFrame, rows: list[Column]) -> DataFrame:
        every = F.array(*rows) if rows else F.array().cast(f"array<{kinds.simpleString()}>")
        return recs.withColumn("_question", F.explode(every)).select(*recs.columns, *[f"_question.{c}" for c in asked_cols])

    # Only questions that a cell answers are matched with the cells.
    team = F.when(strip_ws(team_col) != "", strip_ws(team_col))
    per_team = questions.where(F.col("team").isNotNull()).select("team", *asked_cols)
    asked = records.select("submission_seq", team.alias("team")).join(per_team, "team").drop("team")
    if of_cells:
        asked = asked.unionByName(ask_all(records.select("submission_seq"), of_cells))
    if templates is not None:
        cells = answers_checked(cells, survey, templates)
    answers = cells.select(
        "submission_seq", normalized_column().alias("column"), clean_text("cell").alias("answer")
    ).groupBy("submission_seq", "column").agg(F.max("answer").alias("answer"))
    j = asked.join(answers, ["submission_seq", "column"], "left").drop("column")
    by_record = ask_all(records.select("submission_seq", field_map.alias("_fields")), of_record)
    j = j.unionByName(by_record.withColumn("answer", F.col("_fields")[F.col("export_tag")]).drop("_fields", "column"))
    whole = F.col("answer").rlike(r"\A0*[0-9]{1,5}\z")
    as_int = F.when(whole, F.col("answer").cast("int"))
    bad = (
        ((F.col("rule") == "required") & F.col("answer").isNull())
        | ((F.col("rule") == "email") & F.col("answer").isNotNull() & ~F.col("answer").contains("@"))
        | (
            (F.col("rule") == "number")
            & F.col("answer").isNotNull()
            & ~F.coalesce((as_int >= 1) & (as_int <= 10000), F.lit(False))
        )
    )
    return j.where(bad).select(
        "submission_seq", F.lit(survey).alias("export_name"), F.col("qid").cast("int").alias("qid"),
        "export_tag", "rule", "answer",
    )
