"""Exact de-duplication of texts that stays balanced when one text fills a third of the corpus.

Two texts are equal when they are identical after every run of ASCII white
space becomes one space. Copies are combined in three steps, and each step
groups by the whole normalised text, so a digest collision never merges two
different texts:

1. inside every input partition (the map-side half of the first aggregate);
2. per text and salt, where the salt comes from the row's id, so that copies of
   one text are spread over many tasks;
3. over the salts, where at most `SALTS` winners per text are left.

The result goes back to the rows by digest and salt, never by text alone, so
that join is balanced as well.

Defined results for odd input: a null text counts as empty, and all empty texts
are equal to each other. A null id is larger than every other one. When a row
is repeated with the same id and text, exactly one of the repeats is kept. An
empty table gives an empty result. Only the id and text columns are read, so
other columns may have any name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 32


def normalised_text(column):
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=None) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    `digest` maps the normalised text column to a string column; SHA-256 is
    the default.
    """
    digest = digest or (lambda text: F.sha2(text, 256))
    text = normalised_text(docs[text_col])
    rows = docs.select(docs[id_col].alias("id"), text.alias("text")).select(
        "id",
        "text",
        digest(F.col("text")).alias("digest"),
        F.xxhash64("text").alias("check"),
        F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int").alias("salt"),
    )
    salt_winners = rows.groupBy("digest", "check", "salt", "text").agg(
        F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("size")
    )
    winners = salt_winners.groupBy("digest", "check", "text").agg(
        F.min("keep_id").alias("keep_id"),
        F.sum("size").alias("group_size"),
        F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"),
    )
    per_salt = winners.select(
        "digest",
        "check",
        "keep_id",
        "group_size",
        F.explode(F.expr(f"filter(sequence(0, {SALTS - 1}), s -> (shiftright(salts, s) & 1L) = 1L)")).alias("salt"),
    )
    members = rows.groupBy("digest", "check", "salt", "id").agg(F.count(F.lit(1)).alias("repeats"))
    return (
        members.join(per_salt, ["digest", "check", "salt"])
        .withColumn("repeat", F.explode(F.expr("sequence(1L, repeats)")))
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )
