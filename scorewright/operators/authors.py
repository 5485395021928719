"""Finding the roster member behind a name typed by hand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.text import clean_text, person_key
from scorewright.operators.peer import has_usable_rater

#: A name may differ from the roster's in one of this many characters.
CHARACTERS_PER_ERROR = 5


def misspelt_names(typed: DataFrame, known: DataFrame, within: list[str]) -> DataFrame:
    """(rater, *within, person, distance) for typed names `rater` and other known names `person` within the errors allowed.

    Names are compared if they are equal in the columns `within`. If a typed name may have d
    errors, a known name is cut into d + 1 pieces. The typed name holds one of them intact,
    number n from 0, with n errors before it and at most d - n after it, so there are few
    places to look for it. Only names that share a piece so are compared. Known names are the
    many, so they get the few rows, one a piece. The tables of pieces are still larger than
    those of names, so they are never sent whole to every task.
    """
    per = CHARACTERS_PER_ERROR
    # Names are cut by their length, for long names rounded down to a multiple of `step`, or there would be too many ways.
    step = "(1 + least(2 * errors + 1, errors * errors div 16))"
    start, end = "number * long div (errors + 1)", "(number + 1) * long div (errors + 1)"
    if within:
        known = known.join(typed.select(*within), within, "left_semi")

    # A typed name with d errors has per * d to per * d + per - 1 characters, a known one near it up to d more or fewer.
    parts = known.select("person", *within, F.length("person").alias("size")).where(f"size >= {per - 1}")
    errors = F.expr(f"sequence(greatest(1, int(ceil((size - {per - 1}) / {per + 1}))), int(size div {per - 1}))")
    parts = parts.select("*", F.explode(errors).alias("errors")).withColumn("long", F.expr(f"size - size % {step}").cast("int"))
    parts = parts.select("*", F.explode(F.expr("sequence(0, errors)")).alias("number"))
    parts = parts.selectExpr("person", *within, "errors", "long", "number", f"substring(person, int({start}) + 1, int({end} - {start})) AS piece")

    pieces = typed.select("rater", *within, F.length("rater").alias("size")).withColumn("errors", F.expr(f"int(size div {per})")).where("errors > 0")
    longs = F.expr(f"sequence(int(size - errors - (size - errors) % {step}), size + errors, int{step})")
    pieces = pieces.select("*", F.explode(longs).alias("long"))
    pieces = pieces.select("*", F.explode(F.expr("sequence(0, errors)")).alias("number"))
    pieces = pieces.select("*", F.explode(F.expr("sequence(-number, number)")).alias("moved"))
    pieces = pieces.where(f"abs(size - long - moved) < errors - number + {step} AND {start} + moved >= 0 AND {end} + moved <= size")
    pieces = pieces.selectExpr("rater", *within, "size", "errors", "long", "number", f"substring(rater, int({start} + moved) + 1, int({end} - {start})) AS piece")

    pairs = pieces.join(parts.hint("merge"), ["piece", "number", "long", "errors", *within]).where("abs(length(person) - size) <= errors AND rater != person")
    # Most pairs are too far apart; they are dropped before anything is shuffled.
    pairs = pairs.withColumn("distance", F.expr("levenshtein(rater, person)")).where("distance <= errors")
    return pairs.select("rater", *within, "person", "distance").distinct()


def closest_names(typed: DataFrame, people: DataFrame, within: list[str]) -> DataFrame:
    """(rater, *within, best) for the typed names that have a near one among `people`.

    `best` holds the least distance, the number of people at it and one of their ids. No
    other name is nearer than an equal one, so only names without an equal one are compared.
    """
    typed = typed.select("rater", *within).dropna().distinct()
    known = people.select("person", *within, "canvas_user_id").dropna(subset=["person", *within])
    known = known.groupBy("person", *within).agg(F.count(F.lit(1)).alias("rows"), F.min("canvas_user_id").alias("id"))
    equal = known.withColumnRenamed("person", "rater")
    same = typed.join(equal, ["rater", *within]).select("rater", *within, F.struct(F.lit(0).alias("distance"), "rows", "id").alias("best"))
    # The search reads these few names more than once.
    other = typed.join(equal, ["rater", *within], "left_anti").checkpoint()
    near = misspelt_names(other, known, within).join(known, ["person", *within])
    near = near.groupBy("rater", *within, "distance").agg(F.sum("rows").alias("rows"), F.min("id").alias("id"))
    return same.union(near.groupBy("rater", *within).agg(F.min(F.struct("distance", "rows", "id")).alias("best")))


def match_authors(subs: DataFrame, roster: DataFrame) -> DataFrame:
    """Per submission the roster member who filled it in, searched in its team first and then on the whole roster.

    `match` is exact, near, ambiguous (several roster rows are equally close) or none.
    """
    cleaned = clean_text("rater_name")
    sent = subs.select("submission_seq", "rater_name", cleaned.alias("given"), F.lower(clean_text("team")).alias("for_team"))
    sent = sent.select("submission_seq", "rater_name", "for_team", F.when(has_usable_rater("given"), person_key("given")).alias("rater"))
    people = roster.select("canvas_user_id", person_key("name").alias("person"), F.lower(clean_text("group_name")).alias("for_team"))

    own = closest_names(sent, people, ["for_team"]).withColumnRenamed("best", "own").checkpoint()
    found = sent.join(own, ["rater", "for_team"], "left")
    anywhere = closest_names(found.where("own IS NULL"), people, []).withColumnRenamed("best", "anywhere")
    found = found.join(anywhere, "rater", "left")
    best = F.coalesce("own", "anywhere")
    found = found.select("submission_seq", "rater_name", best.alias("best"), F.col("own").isNotNull().alias("in_team"))
    clear = F.col("best.rows") == 1
    return found.select(
        "submission_seq",
        "rater_name",
        F.when(clear, F.col("best.id")).alias("canvas_user_id"),
        F.when(F.col("best").isNull(), "none").when(~clear, "ambiguous").when(F.col("best.distance") == 0, "exact").otherwise("near").alias("match"),
        F.when(clear, F.col("best.distance")).alias("distance"),
        F.when(clear, F.col("in_team")).alias("in_team"),
    )
