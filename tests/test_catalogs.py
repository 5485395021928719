"""Catalogs and routing checked against a plain-Python expansion of the same
roster and templates."""

import os

import pandas as pd
import pytest
from helpers import shuffled_rows

from scorewright.operators import catalog
from scorewright.plans import roster as roster_plans
from scorewright.sources.tables import read_table


def _strip(x):
    return x.strip() if isinstance(x, str) else x


def _roster_clean(folder):
    r = pd.read_parquet(os.path.join(folder, "roster.parquet"))
    r["team"] = r["group_name"].map(_strip)
    r = r[r["team"].notna() & (r["team"] != "")]
    r["name"] = r["name"].map(_strip)
    return r.sort_values("canvas_user_id")


def _expand(templates, teams, members_by_team, survey):
    t = templates[templates.survey == survey].sort_values("position")
    once = t[t.scope == "once"]
    first_subject = t[t.scope != "once"].position.min()
    rows = [(r, None, None) for r in once[once.position < first_subject].itertuples()]
    for team in teams:
        for r in t[t.scope != "once"].itertuples():
            if r.scope == "team":
                rows.append((r, team, None))
            elif r.position == t[t.scope == "member"].position.min():
                for m in members_by_team[team]:
                    for mr in t[t.scope == "member"].itertuples():
                        rows.append((mr, team, m))
    rows += [(r, None, None) for r in once[once.position > first_subject].itertuples()]
    out = []
    for qid, (r, team, member) in enumerate(rows, start=1):
        tag = r.tag
        if tag is None:
            tag = f"Q{qid}"
        else:
            tag = tag.replace("{team}", team or "").replace("{member}", member or "")
        out.append((qid, r.block, team, member, r.kind, tag))
    return out


@pytest.fixture(scope="module")
def folder(sf_tiny):
    return sf_tiny


def _got(df):
    return sorted((r.qid, r.block, r.team, r.member, r.kind, r.export_tag) for r in df.collect())


def test_client_catalog(spark, folder):
    r = _roster_clean(folder)
    teams = sorted(r.team.unique())
    members = {t: list(r[r.team == t].name) for t in teams}
    tpl = pd.read_parquet(os.path.join(folder, "question_templates.parquet"))
    want = _expand(tpl, teams, members, "client")
    assert _got(roster_plans.client_question_catalog(spark, folder)) == want


def test_mentor_catalog(spark, folder):
    r = _roster_clean(folder)
    mm = pd.read_parquet(os.path.join(folder, "mentor_map.parquet"))
    mapped = set(mm.group_name.map(_strip).dropna()) - {""}
    teams = sorted(t for t in r.team.unique() if t in mapped)
    members = {t: list(r[r.team == t].name) for t in teams}
    tpl = pd.read_parquet(os.path.join(folder, "question_templates.parquet"))
    want = _expand(tpl, teams, members, "mentor")
    assert _got(roster_plans.mentor_question_catalog(spark, folder)) == want


def test_peer_catalog(spark, folder):
    r = _roster_clean(folder)
    uniq = {}
    for row in r.itertuples():
        cur = uniq.get(row.name)
        last = max(cur[0], row.team) if cur else row.team
        first = min(cur[1], (row.team, row.canvas_user_id)) if cur else (row.team, row.canvas_user_id)
        uniq[row.name] = (last, first)
    order = sorted(uniq.items(), key=lambda kv: (kv[1][0], kv[1][1][1]))
    tpl = pd.read_parquet(os.path.join(folder, "question_templates.parquet"))
    t = tpl[tpl.survey == "peer"].sort_values("position")
    rows = [(x, None, None) for x in t[(t.scope == "once") & (t.position < 6)].itertuples()]
    for name, (team, _) in order:
        rows += [(x, team, name) for x in t[t.scope == "member"].itertuples()]
    rows += [(x, None, None) for x in t[(t.scope == "once") & (t.position > 6)].itertuples()]
    want = []
    for qid, (x, team, member) in enumerate(rows, start=1):
        tag = f"Q{qid}" if x.tag is None else x.tag.replace("{member}", member or "")
        want.append((qid, x.block, team, member, x.kind, tag))
    assert _got(roster_plans.peer_question_catalog(spark, folder)) == want


def test_routing_counts(spark, folder):
    flows = roster_plans.block_routing(spark, folder).toPandas()
    r = _roster_clean(folder)
    n_members = r.name.nunique()
    n_teams = r.team.nunique()
    per = flows.groupby("survey").size().to_dict()
    assert per["peer"] == 1 + 2 + 2 * n_members + 1
    assert per["client"] == 1 + 1 + 5 * n_teams
    for survey, g in flows.groupby("survey"):
        ids = sorted(int(f.split("_")[1]) for f in g.flow_id)
        assert ids == list(range(1, len(ids) + 1))
    assert (flows[flows.element == "branch"].choice.notna()).all()


def _expand_full(templates, teams, members_by_team, survey):
    """Catalog rows as dicts with scope, rule fields and filled tags."""
    t = templates[templates.survey == survey].sort_values("position")
    once = t[t.scope == "once"]
    first_subject = t[t.scope != "once"].position.min()
    first_member = t[t.scope == "member"].position.min()
    rows = [(r, None, None) for r in once[once.position < first_subject].itertuples()]
    for team in teams:
        for r in t[t.scope != "once"].itertuples():
            if r.scope == "team":
                rows.append((r, team, None))
            elif r.position == first_member:
                for m in members_by_team[team]:
                    for mr in t[t.scope == "member"].itertuples():
                        rows.append((mr, team, m))
    rows += [(r, None, None) for r in once[once.position > first_subject].itertuples()]
    out = []
    for qid, (r, team, member) in enumerate(rows, start=1):
        tag = f"Q{qid}" if r.tag is None else r.tag.replace("{team}", team or "").replace("{member}", member or "")
        out.append(dict(qid=qid, block=r.block, team=team, member=member, kind=r.kind, tag=tag, scope=r.scope,
                        required=bool(r.required), validation=r.validation))
    return out


def _peer_rows(folder, tpl):
    r = _roster_clean(folder)
    uniq = {}
    for row in r.itertuples():
        cur = uniq.get(row.name)
        last = max(cur[0], row.team) if cur else row.team
        first = min(cur[1], (row.team, row.canvas_user_id)) if cur else (row.team, row.canvas_user_id)
        uniq[row.name] = (last, first)
    order = sorted(uniq.items(), key=lambda kv: (kv[1][0], kv[1][1][1]))
    t = tpl[tpl.survey == "peer"].sort_values("position")
    first_subject = t[t.scope != "once"].position.min()
    rows = [(x, None, None) for x in t[(t.scope == "once") & (t.position < first_subject)].itertuples()]
    for name, (team, _) in order:
        rows += [(x, team, name) for x in t[t.scope == "member"].itertuples()]
    rows += [(x, None, None) for x in t[(t.scope == "once") & (t.position > first_subject)].itertuples()]
    out = []
    for qid, (x, team, member) in enumerate(rows, start=1):
        tag = f"Q{qid}" if x.tag is None else x.tag.replace("{member}", member or "")
        out.append(dict(qid=qid, block=x.block, team=team, member=member, kind=x.kind, tag=tag, scope=x.scope,
                        required=bool(x.required), validation=x.validation))
    return out


def _catalogs(folder):
    r = _roster_clean(folder)
    tpl = pd.read_parquet(os.path.join(folder, "question_templates.parquet"))
    teams = sorted(r.team.unique())
    members = {t: list(r[r.team == t].name) for t in teams}
    mm = pd.read_parquet(os.path.join(folder, "mentor_map.parquet"))
    mapped = set(mm.group_name.map(_strip).dropna()) - {""}
    m_teams = [t for t in teams if t in mapped]
    return {
        "peer": _peer_rows(folder, tpl),
        "client": _expand_full(tpl, teams, members, "client"),
        "mentor": _expand_full(tpl, m_teams, members, "mentor"),
    }, {t: i for i, t in enumerate(teams, start=1)}


def _flow(rows, choices, survey):
    """Root, leading once blocks, per subject a branch and its blocks, trailing once blocks."""
    out = [("root", None, None, None, None)]
    seen = set()
    first_subject = next(i for i, q in enumerate(rows) if q["scope"] != "once")
    for q in rows[:first_subject]:
        if q["block"] not in seen:
            seen.add(q["block"])
            out.append(("block", q["block"], None, None, None))
    subject = None
    seen = set()
    for q in rows[first_subject:]:
        if q["scope"] == "once":
            continue
        key = (q["team"], q["member"]) if survey == "peer" else (q["team"],)
        if key != subject:
            subject, seen = key, set()
            out.append(("branch", None, q["team"], q["member"] if survey == "peer" else None, choices[q["team"]]))
        member = q["member"] if survey == "peer" or (survey == "mentor" and q["scope"] == "member") else None
        bkey = (q["block"], member)
        if bkey not in seen:
            seen.add(bkey)
            out.append(("block", q["block"], q["team"], member, None))
    seen = set()
    for q in rows[first_subject:]:
        if q["scope"] == "once" and q["block"] not in seen:
            seen.add(q["block"])
            out.append(("block", q["block"], None, None, None))
    return out


def test_routing_matches_flow_rule(spark, folder):
    cats, choices = _catalogs(folder)
    flows = roster_plans.block_routing(spark, folder).toPandas()
    for survey, rows in cats.items():
        g = flows[flows.survey == survey].copy()
        g["n"] = g.flow_id.str.slice(3).astype(int)
        g = g.sort_values("n")
        got = [
            (r.element, r.block, r.team, r.member, None if pd.isna(r.choice) else int(r.choice))
            for r in g.itertuples()
        ]
        got = [tuple(None if (not isinstance(v, str) and v is not None and pd.isna(v)) else v for v in x) for x in got]
        assert got == _flow(rows, choices, survey), survey


_TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
           "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
_FIELDS = {"Name": "rater_name", "StudentNo": "student_no", "Email": "email", "Team": "team",
           "Organization": "organization", "ClientName": "client_name", "ProjectTeam": "project_team"}


def _answer(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    s = v.strip()
    return None if s in _TOKENS else s


def test_validate_responses_brute_force(spark, folder):
    cats, _ = _catalogs(folder)
    cells = pd.read_parquet(os.path.join(folder, "answer_cells.parquet"))
    cells["col"] = cells.column_name.map(lambda c: " ".join(c.split()))
    answers = {}
    for r in cells.itertuples():
        a = _answer(r.cell)
        key = (r.submission_seq, r.col)
        if a is not None:
            answers[key] = max(answers.get(key, a), a)
    want = set()
    for survey, team_col in (("peer", "team"), ("client", "project_team"), ("mentor", "project_team")):
        subs = pd.read_parquet(os.path.join(folder, f"{survey}_submissions.parquet"))
        for rec in subs.to_dict("records"):
            team = rec.get(team_col)
            team = team.strip() if isinstance(team, str) and team.strip() else None
            for q in cats[survey]:
                if q["team"] is not None and q["team"] != team:
                    continue
                if q["kind"] == "DISPLAY":
                    continue
                rule = q["validation"] or ("required" if q["required"] else None)
                if rule is None:
                    continue
                if q["scope"] == "once" and q["tag"] in _FIELDS:
                    a = _answer(rec.get(_FIELDS[q["tag"]]))
                else:
                    col = q["tag"] + "_1" if q["kind"] == "SLIDER" else q["tag"]
                    a = answers.get((rec["submission_seq"], col))
                bad = (
                    (rule == "required" and a is None)
                    or (rule == "email" and a is not None and "@" not in a)
                    or (rule == "number" and a is not None
                        and not (a.isascii() and a.isdigit() and len(a) <= 5 and 1 <= int(a) <= 10000))
                )
                if bad:
                    want.add((rec["submission_seq"], survey, q["qid"], q["tag"], rule, a))
    got = {tuple(r) for r in roster_plans.validate_responses(spark, folder).collect()}
    assert got == want


def test_validation_compares_no_rows_without_a_common_key(spark, sf_tiny):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = roster_plans.validate_responses(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


# Made-up questions of a small survey: (scope, kind, tag, required, validation).
_QUESTIONS = [
    ("once", "TEXT", "Email", True, "email"),
    ("once", "TEXT", "Remark", True, None),
    ("member", "SLIDER", "{member}_Score", True, None),
    ("team", "TEXT", "{team}_Hours", False, "number"),
    ("member", "TEXT", "{member}_Note", False, None),
]
_TEMPLATE = "survey string, scope string, kind string, tag string, required boolean, validation string"


def test_validation_shuffles_only_answers_with_a_rule(spark):
    templates = spark.createDataFrame([("peer", *q) for q in _QUESTIONS] + [("client", "once", "TEXT", None, True, None)], _TEMPLATE)
    asked = [(None, None), (None, None), ("A", "Ann Lee"), ("A", None), ("A", "Ann Lee")]
    rows = [
        (n, team, kind, tag.replace("{team}", team or "").replace("{member}", member or ""), required, validation, scope)
        for n, ((scope, kind, tag, required, validation), (team, member)) in enumerate(zip(_QUESTIONS, asked), 1)
    ]
    questions = spark.createDataFrame(rows, "qid int, team string, kind string, export_tag string, required boolean, validation string, scope string")
    records = [(1, " A ", "a@b"), (2, "A", "ab"), (3, None, None), (4, "B", "N/A"), (5, "A", "a@b"), (5, "A", "a@b")]
    cells = [
        (1, "Remark", "fine"), (1, " Ann \u00a0Lee_Score_1 ", " 7 "), (1, "A_Hours", "10"),
        (2, "Remark", " "), (2, "Ann Lee_Score_1", "nan"), (2, "A_Hours", "ten"), (2, "A_Hours", "5"),
        (3, "Remark", None), (4, "Remark", "x"), (4, "Ann Lee_Score_1", None), (5, "Ann Lee_Score", "7"), (None, "Remark", "x"),
    ]
    notes = [(n, "Ann Lee_Note", f"note {n}") for n in range(500)]
    records, cells = (spark.createDataFrame(*x) for x in (
        (records, "submission_seq long, team string, email string"), (cells + notes, "submission_seq long, column_name string, cell string"),
    ))
    found = catalog.validate("peer", questions, records, cells, "team", templates)
    score, remark = ("Ann Lee_Score", "required", None), ("Remark", "required", None)
    assert sorted((r.submission_seq, r.qid, r.export_tag, r.rule, r.answer) for r in found.collect()) == [
        (2, 1, "Email", "email", "ab"), (2, 2, *remark), (2, 3, *score), (2, 4, "A_Hours", "number", "ten"),
        (3, 2, *remark), (5, 2, *remark), (5, 2, *remark), (5, 3, *score), (5, 3, *score),
    ]
    assert shuffled_rows(found) < 100
    assert catalog.answers_checked(cells, "peer", templates).count() == 11
    # A question without a tag may be answered by any column.
    assert catalog.answers_checked(cells, "client", templates).count() == cells.count()


def test_templates_are_ranked_once_for_all_joins(spark, sf_tiny):
    ranked = catalog._templates(read_table(spark, sf_tiny, "question_templates"), "mentor")
    parts = [(r["part"], r["rank"]) for r in ranked.orderBy("position").collect()]
    assert parts[:2] == [("lead", 1), ("lead", 2)] and parts[-1] == ("after", 1) and len(set(parts)) == len(parts)
    assert "Window" not in ranked._jdf.queryExecution().optimizedPlan().toString()
