"""Data-quality queries over the raw export tables: column catalog, cell
classification, timestamps, duplicates and per-record answer counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.scores import cell_kind, parse_recorded
from scorewright.plans import sqltext as q
from scorewright.functions.text import clean_text
from scorewright.operators.cells import is_score_column, score_cells, tag_cells
from scorewright.sources.tables import SUBMISSION_TABLES, read_cells, read_submissions


def all_records(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """The three submission tables as one, with `export_name`."""
    parts = [
        read_submissions(spark, data_dir, export).select(
            "submission_seq", F.lit(export).alias("export_name"), "response_id", "recorded_date", "arrived_at", *extra
        )
        for export in SUBMISSION_TABLES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalized export columns per export, with subject, field,
    score flag and the number of submissions holding the column."""
    t = tag_cells(read_cells(spark, data_dir))
    # subject, field and the score flag are functions of the normalized name,
    # so they group along with it (string grouping keys keep the aggregate
    # hash-based; a string aggregate buffer would force a sort).
    return t.groupBy(
        "export_name", F.col("column").alias("column_name"), "subject", "field", "is_score"
    ).agg(F.count_distinct("submission_seq").alias("cells"))


def submission_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's parsed recorded date, a validity flag and the lag to arrival."""
    r = all_records(spark, data_dir)
    at = parse_recorded("recorded_date")
    return r.select(
        "submission_seq",
        "export_name",
        "recorded_date",
        at.alias("recorded_at"),
        at.isNotNull().alias("valid"),
        F.timestamp_diff("SECOND", at, F.col("arrived_at")).alias("lag_seconds"),
    )


def late_submissions(spark: SparkSession, data_dir: str, max_lag_seconds: int = 86_400) -> DataFrame:
    """Records that reached the export more than a day after they were recorded."""
    r = all_records(spark, data_dir).select(
        "submission_seq", "export_name", parse_recorded("recorded_date").alias("recorded_at"), "arrived_at"
    )
    lag_us = F.timestamp_diff("MICROSECOND", F.col("recorded_at"), F.col("arrived_at"))
    return r.where(F.col("recorded_at").isNotNull() & (lag_us > F.lit(max_lag_seconds * 1_000_000))).select(
        "submission_seq",
        "export_name",
        "recorded_at",
        "arrived_at",
        F.timestamp_diff("SECOND", F.col("recorded_at"), F.col("arrived_at")).alias("lag_seconds"),
    )


def score_cell_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cells holding text that is neither a number nor a missing value."""
    s = score_cells(read_cells(spark, data_dir)).where(F.col("kind") == "junk")
    # A repeated (submission, column) row is a copy, so a plain distinct keeps it once.
    return s.select("submission_seq", "export_name", "column_name", "cell").distinct()


def _numeric_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric score cells, each (submission, raw column) once."""
    s = score_cells(read_cells(spark, data_dir)).where(F.col("kind") == "numeric")
    return s.select("submission_seq", "column_name", "export_name", "subject", "field", "score").distinct()


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of numeric score values per export and field."""
    return _numeric_scores(spark, data_dir).groupBy("export_name", "field", "score").agg(
        F.count(F.lit(1)).alias("cells")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and median of numeric scores per export and field
    (rank error at most n / accuracy); n is exact."""
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    g = _numeric_scores(spark, data_dir).groupBy("export_name", "field").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return g.select(
        "export_name", "field", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def submission_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the numeric scores in each submission block."""
    s = score_cells(read_cells(spark, data_dir)).where(F.col("kind") == "numeric")
    # One exchange on (submission, subject) serves both the de-duplication of
    # repeated cells and the block aggregate.
    s = s.select("submission_seq", "subject", "column_name", "score").repartition("submission_seq", "subject")
    once = s.groupBy("submission_seq", "subject", "column_name").agg(F.max("score").alias("score"))
    return once.groupBy("submission_seq", "subject").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score")
    )


def submission_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: distinct cells, numeric / missing / junk score cells and
    non-blank text cells; zero for records without cells."""
    kind = F.when(is_score_column(), cell_kind("cell")).otherwise(
        F.when(clean_text("cell").isNotNull(), F.lit("text"))
    )
    # Each cell is classified before the exchange, so only (submission,
    # column, kind) is shuffled; one exchange on the submission serves both
    # the de-duplication (copies share their cell and kind) and the counts.
    t = read_cells(spark, data_dir).select("submission_seq", "column_name", kind.alias("k"))
    once = t.repartition("submission_seq").distinct()
    counts = once.groupBy("submission_seq").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("k") == "numeric").alias("numeric"),
        F.count_if(F.col("k") == "missing").alias("missing"),
        F.count_if(F.col("k") == "junk").alias("junk"),
        F.count_if(F.col("k") == "text").alias("texts"),
    )
    recs = all_records(spark, data_dir).select("submission_seq", "export_name")
    j = recs.join(counts, "submission_seq", "left")
    return j.select(
        "submission_seq", "export_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("cells", "numeric", "missing", "junk", "texts")]
    )


def duplicate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose response ID occurs more than once, with the number of
    copies and whether all copies have the same answers and recorded date.

    Each record's answer set is summarized by an order-free fingerprint: the
    count of its distinct (column, cell) pairs and two sums of independent
    64-bit hashes of them. Copies are identical when all their fingerprints
    agree, so no group of copies is ever paired up or collected.
    """
    recs = all_records(spark, data_dir)
    copies = recs.groupBy("response_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    dup = recs.join(copies, "response_id", "inner")
    cells = read_cells(spark, data_dir).select("submission_seq", "column_name", "cell").distinct()
    h1 = F.xxhash64("column_name", "cell").cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("second"), "cell", "column_name").cast("decimal(20,0)")
    prints = cells.join(dup.select("submission_seq"), "submission_seq", "left_semi").groupBy("submission_seq").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")
    )
    fp = dup.join(prints, "submission_seq", "left").select(
        "response_id", "submission_seq", "export_name", "copies",
        F.struct(
            F.coalesce(F.col("_n"), F.lit(0)), F.coalesce(F.col("_h1"), F.lit(0)),
            F.coalesce(F.col("_h2"), F.lit(0)), F.col("recorded_date")
        ).alias("_fp"),
    )
    same = fp.groupBy("response_id").agg((F.count_distinct(F.to_json("_fp")) == 1).alias("identical"))
    return fp.join(same, "response_id", "inner").select(
        "response_id", "submission_seq", "export_name", "copies", "identical"
    )


def _field_sql(col: str) -> str:
    after = f"CASE WHEN strpos({col}, '_') > 0 THEN substr({col}, strpos({col}, '_') + 1) ELSE '' END"
    return rf"regexp_replace({after}, '_1\z', '')"


# Reference SQL (DuckDB) of score_distribution.
SCORE_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT DISTINCT submission_seq, column_name, export_name, cell FROM answer_cells),
t AS (SELECT export_name, {q.collapse('column_name')} AS col, cell FROM c),
s AS (SELECT export_name, {_field_sql('col')} AS field, {q.score('cell')} AS score, {q.kind('cell')} AS k
      FROM t WHERE suffix(col, '_1'))
SELECT export_name, field, score, count(*) AS cells FROM s WHERE k = 'numeric' GROUP BY export_name, field, score
"""

# Reference SQL (DuckDB) of submission_timestamps.
SUBMISSION_TIMESTAMPS_SQL = f"""
WITH r AS (
  SELECT submission_seq, 'peer' AS export_name, recorded_date, arrived_at FROM peer_submissions
  UNION ALL SELECT submission_seq, 'client', recorded_date, arrived_at FROM client_submissions
  UNION ALL SELECT submission_seq, 'mentor', recorded_date, arrived_at FROM mentor_submissions),
p AS (SELECT *, {q.recorded('recorded_date')} AS recorded_at FROM r)
SELECT submission_seq, export_name, recorded_date, recorded_at, recorded_at IS NOT NULL AS valid,
       date_diff('second', recorded_at, arrived_at) AS lag_seconds
FROM p
"""

# Reference SQL (DuckDB) of submission_means.
SUBMISSION_MEANS_SQL = f"""
WITH c AS (SELECT DISTINCT submission_seq, column_name, cell FROM answer_cells),
t AS (SELECT submission_seq, {q.collapse('column_name')} AS col, {q.score('cell')} AS score FROM c)
SELECT submission_seq, split_part(col, '_', 1) AS subject, count(*) AS n, avg(score) AS mean_score
FROM t WHERE suffix(col, '_1') AND score IS NOT NULL GROUP BY submission_seq, split_part(col, '_', 1)
"""

_RECORDS_SQL = """
  SELECT submission_seq, 'peer' AS export_name, response_id, recorded_date, arrived_at FROM peer_submissions
  UNION ALL SELECT submission_seq, 'client', response_id, recorded_date, arrived_at FROM client_submissions
  UNION ALL SELECT submission_seq, 'mentor', response_id, recorded_date, arrived_at FROM mentor_submissions"""

# Reference SQL (DuckDB) of export_columns.
EXPORT_COLUMNS_SQL = f"""
WITH t AS (SELECT export_name, submission_seq, {q.collapse('column_name')} AS col FROM answer_cells)
SELECT export_name, col AS column_name, split_part(col, '_', 1) AS subject, {_field_sql('col')} AS field,
       suffix(col, '_1') AS is_score, count(DISTINCT submission_seq) AS cells
FROM t GROUP BY export_name, col"""

# Reference SQL (DuckDB) of late_submissions with the one-day limit.
LATE_SUBMISSIONS_SQL = f"""
WITH p AS (SELECT *, {q.recorded('recorded_date')} AS recorded_at FROM ({_RECORDS_SQL}))
SELECT submission_seq, export_name, recorded_at, arrived_at,
       CAST(trunc((epoch_us(arrived_at) - epoch_us(recorded_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM p WHERE recorded_at IS NOT NULL AND epoch_us(arrived_at) - epoch_us(recorded_at) > 86400000000"""

# Reference SQL (DuckDB) of score_cell_quality.
SCORE_CELL_QUALITY_SQL = f"""
SELECT DISTINCT submission_seq, export_name, column_name, cell FROM answer_cells
WHERE suffix({q.collapse('column_name')}, '_1') AND {q.kind('cell')} = 'junk'"""

# Reference SQL (DuckDB) of submission_answer_counts.
SUBMISSION_ANSWER_COUNTS_SQL = f"""
WITH c AS (SELECT DISTINCT submission_seq, column_name, cell FROM answer_cells),
k AS (
  SELECT submission_seq,
         CASE WHEN suffix({q.collapse('column_name')}, '_1') THEN {q.kind('cell')}
              WHEN {q.clean('cell')} IS NOT NULL THEN 'text' END AS k
  FROM c),
counts AS (
  SELECT submission_seq, count(*) AS cells, count(*) FILTER (WHERE k = 'numeric') AS numeric,
         count(*) FILTER (WHERE k = 'missing') AS missing, count(*) FILTER (WHERE k = 'junk') AS junk,
         count(*) FILTER (WHERE k = 'text') AS texts
  FROM k GROUP BY submission_seq)
SELECT r.submission_seq, r.export_name, coalesce(cells, 0) AS cells, coalesce(numeric, 0) AS numeric,
       coalesce(missing, 0) AS missing, coalesce(junk, 0) AS junk, coalesce(texts, 0) AS texts
FROM ({_RECORDS_SQL}) r LEFT JOIN counts USING (submission_seq)"""

# Reference SQL (DuckDB) of duplicate_responses: answer sets compared as
# sorted lists of distinct (column, cell) pairs.
DUPLICATE_RESPONSES_SQL = f"""
WITH r AS (SELECT *, count(*) OVER (PARTITION BY response_id) AS copies FROM ({_RECORDS_SQL})),
d AS (SELECT * FROM r WHERE copies > 1),
pairs AS (
  SELECT submission_seq, list(DISTINCT [column_name, cell] ORDER BY [column_name, cell]) AS answers
  FROM answer_cells WHERE submission_seq IN (SELECT submission_seq FROM d) GROUP BY submission_seq),
f AS (SELECT d.*, coalesce(p.answers, []) AS answers FROM d LEFT JOIN pairs p USING (submission_seq))
SELECT response_id, submission_seq, export_name, copies,
       count(DISTINCT [to_json(answers)::VARCHAR, coalesce(recorded_date, '<null>')]) OVER (PARTITION BY response_id) = 1
         AS identical
FROM f"""
