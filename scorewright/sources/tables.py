"""Explicit schemas and readers for the survey tables.

Every table is read with a fixed schema, so a changed export cannot silently
change a type, and required columns are checked against the file footer
before any scoring starts (a column missing from the file would otherwise
read as all-null).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


_S = StringType()
_L = LongType()

_RECORD_FIELDS = (
    ("submission_seq", _L),
    ("arrived_at", TimestampNTZType()),
    ("start_date", _S),
    ("end_date", _S),
    ("status", _S),
    ("progress", _S),
    ("duration_seconds", _S),
    ("finished", _S),
    ("recorded_date", _S),
    ("response_id", _S),
    ("distribution_channel", _S),
    ("user_language", _S),
)

SCHEMAS = {
    "roster": _schema(
        ("name", _S),
        ("canvas_user_id", _L),
        ("user_id", _L),
        ("sections", _S),
        ("group_name", _S),
        ("canvas_group_id", _L),
        ("group_id", _L),
    ),
    "mentor_map": _schema(("sheet_row", _L), ("group_name", _S), ("mentor_name", _S)),
    "peer_submissions": _schema(
        *_RECORD_FIELDS,
        ("rater_name", _S),
        ("student_no", _S),
        ("email", _S),
        ("team", _S),
        ("director_comment", _S),
    ),
    "client_submissions": _schema(
        *_RECORD_FIELDS, ("organization", _S), ("client_name", _S), ("project_team", _S)
    ),
    "mentor_submissions": _schema(*_RECORD_FIELDS, ("project_team", _S)),
    "answer_cells": _schema(
        ("submission_seq", _L), ("export_name", _S), ("column_name", _S), ("cell", _S)
    ),
    "question_templates": _schema(
        ("survey", _S),
        ("scope", _S),
        ("position", _L),
        ("block", _S),
        ("kind", _S),
        ("tag", _S),
        ("prompt", _S),
        ("required", BooleanType()),
        ("validation", _S),
    ),
}

# Columns a table must carry for the pipelines to mean anything.
REQUIRED = {
    "roster": ("name", "canvas_user_id", "group_name"),
    "mentor_map": ("sheet_row", "group_name", "mentor_name"),
    "peer_submissions": ("submission_seq", "recorded_date", "response_id", "rater_name", "team"),
    "client_submissions": ("submission_seq", "recorded_date", "response_id", "client_name"),
    "mentor_submissions": ("submission_seq", "recorded_date", "response_id"),
    "answer_cells": ("submission_seq", "export_name", "column_name", "cell"),
    "question_templates": ("survey", "scope", "position", "block", "kind", "tag", "prompt"),
}

SUBMISSION_TABLES = {
    "peer": "peer_submissions",
    "client": "client_submissions",
    "mentor": "mentor_submissions",
}


class MissingColumnsError(ValueError):
    """A source table lacks columns that the pipeline needs."""


class SchemaMismatchError(ValueError):
    """A source table holds a known column with another type."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_columns(present, name: str, required=None) -> None:
    """Raise MissingColumnsError unless every required column is present."""
    need = REQUIRED[name] if required is None else tuple(required)
    missing = [c for c in need if c not in set(present)]
    if missing:
        raise MissingColumnsError(f"{name}: missing required columns {missing}")


def read_table(spark: SparkSession, base: str, name: str, required=None) -> DataFrame:
    """Read one table from `base` in its explicit schema.

    A file's own schema is checked for the required columns and for the
    expected type of every known column before any scoring starts. All files
    are then read in the table's schema, so a column that only some of them
    have keeps its values; where a file lacks it, it is null. Other columns are
    left out.
    """
    path = table_path(base, name)
    df = spark.read.parquet(path)
    check_columns(df.columns, name, required)
    present = {f.name: f.dataType for f in df.schema.fields}
    wrong = [
        f"{f.name} is {present[f.name].simpleString()}, expected {f.dataType.simpleString()}"
        for f in SCHEMAS[name].fields
        if f.name in present and present[f.name] != f.dataType
    ]
    if wrong:
        raise SchemaMismatchError(f"{name}: " + "; ".join(wrong))
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_cells(spark: SparkSession, base: str, export: str | None = None) -> DataFrame:
    """answer_cells, optionally for one export (the filter reaches the scan)."""
    cells = read_table(spark, base, "answer_cells")
    if export is not None:
        cells = cells.where(cells.export_name == export)
    return cells


def read_submissions(spark: SparkSession, base: str, export: str, arrived_before: str | None = None) -> DataFrame:
    """The records of one survey, optionally only those that had arrived before a time."""
    subs = read_table(spark, base, SUBMISSION_TABLES[export])
    return subs if arrived_before is None else subs.where(subs.arrived_at < F.lit(arrived_before).cast("timestamp_ntz"))
