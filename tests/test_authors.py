"""Authors of submissions against a comparison of every pair of names. All names are made up."""

import random

from helpers import shuffled_rows

from scorewright.operators.authors import match_authors, misspelt_names


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(name):
    name = " ".join(name.lower().split())
    last, comma, first = name.partition(",")
    return f"{first.strip()} {last.strip()}".strip() if comma else name


def _expected(rater, team, roster):
    if rater is None or rater.strip().lower() in ("", "nan", "none", "n/a"):
        return None, "none", None, None
    typed = _plain(rater)
    for in_team in (True, False):
        rows = [r for r in roster if not in_team or (team and r[2] and r[2].strip().lower() == team.strip().lower())]
        near = sorted((_distance(typed, _plain(name)), i) for i, name, _ in rows if name is not None)
        near = [(d, i) for d, i in near if 5 * d <= len(typed)]
        if near:
            best = [i for d, i in near if d == near[0][0]]
            return (best[0], "near" if near[0][0] else "exact", near[0][0], in_team) if len(best) == 1 else (None, "ambiguous", None, None)
    return None, "none", None, None


def test_authors_equal_a_comparison_of_all_names(spark):
    rng = random.Random(11)
    part = lambda: "".join(rng.choices("aeionrst", k=rng.randint(1, 9)))
    roster = [(n, f"{part().title()}, {part()}", rng.choice(["A", "b ", None])) for n in range(60)]
    roster += [(100, "Lee, Ann", "A"), (101, "lee, ann", "A"), (102, None, "A"), (103, "Jo", "B"), (104, "José Ñandú", "b")]
    subs = [(None, "A"), ("nan", "A"), ("Ann  Lee", "a"), ("Ann Lee", "B"), ("Jo", None), ("Ja", "B"), ("Jose Ñandu", "B"), ("x" * 4000, "A")]
    for _ in range(150):
        _, name, team = rng.choice(roster[:60])
        letters = list(rng.choice([name, _plain(name)]))
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "z", "e"])
        subs.append(("".join(letters), rng.choice([team, "A", "B", None])))
    people = spark.createDataFrame(roster, "canvas_user_id long, name string, group_name string")
    rows = spark.createDataFrame([(n, *s) for n, s in enumerate(subs)], "submission_seq long, rater_name string, team string")
    found = {r[0]: tuple(r)[2:] for r in match_authors(rows, people).collect()}
    assert found == {n: _expected(*s, roster) for n, s in enumerate(subs)}
    assert {match for _, match, _, _ in found.values()} == {"exact", "near", "ambiguous", "none"}
    assert match_authors(rows.limit(0), people).count() == 0


def test_tables_of_pieces_are_not_broadcast(spark):
    typed, known = spark.createDataFrame([("ann leee",)], "rater string"), spark.createDataFrame([("ann lee",)], "person string")
    found = misspelt_names(typed, known, [])
    assert [tuple(r) for r in found.collect()] == [("ann leee", "ann lee", 1)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_names_of_any_length_are_found_by_their_pieces(spark):
    rng = random.Random(5)
    known = [("".join(rng.choices("abc ", k=size)), team) for size in [*range(1, 48), 80, 95, 130] for team in ("A", "B")]
    typed = []  # made-up typing errors
    for name, team in known * 2:
        letters = list(name)
        for _ in range(rng.randint(0, 1 + len(name) // 4)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "z"])
        typed.append(("".join(letters), team))
    typed += [(None, "A"), ("abc abc", None), ("", "B")]
    known += [(None, "A"), ("abc abd", None), ("", "B")]
    near = {
        (t, team, k, d) for t, team in typed for k, other in known
        if t and k and t != k and team and team == other and 5 * abs(len(t) - len(k)) <= len(t) and 5 * (d := _distance(t, k)) <= len(t)
    }
    found = misspelt_names(spark.createDataFrame(typed, "rater string, team string"), spark.createDataFrame(known, "person string, team string"), ["team"])
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(near) and set(rows) == near


def test_few_misspelt_names_shuffle_little_of_the_roster(spark):
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdefghijklmnop", k=15)) for _ in range(400)]
    known = spark.createDataFrame([(name, f"team {n % 100}") for n, name in enumerate(names)], "person string, team string")
    typed = spark.createDataFrame([(names[7] + "x", "team 7")], "rater string, team string")
    assert shuffled_rows(misspelt_names(typed.drop("team"), known.drop("team"), [])) < 10 * len(names)
    assert shuffled_rows(misspelt_names(typed, known, ["team"])) < 2 * len(names)
