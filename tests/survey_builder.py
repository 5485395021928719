"""Builds small survey tables (records and long answer cells) in a folder,
in the same layout as real exports, for tests.

All names, teams and answers here are made up for the tests.
"""

import os
import tempfile

from scorewright.sources.tables import SCHEMAS


def _record(seq, export, **kw):
    base = {
        "submission_seq": seq,
        "arrived_at": None,
        "start_date": "2025-01-01 00:00:00",
        "end_date": "2025-01-01 00:10:00",
        "status": "IP Address",
        "progress": "100",
        "duration_seconds": "600",
        "finished": "True",
        "recorded_date": None,
        "response_id": f"R_{seq}",
        "distribution_channel": "anonymous",
        "user_language": "EN",
    }
    extra = {
        "peer": ["rater_name", "student_no", "email", "team", "director_comment"],
        "client": ["organization", "client_name", "project_team"],
        "mentor": ["project_team"],
    }[export]
    for k in extra:
        base[k] = None
    base.update(kw)
    return base


def time_of(t):
    """Recorded date text for time rank t (rank 0 -> unparsable)."""
    if t is None:
        return "N/A"
    return f"2025-01-{t:02d} 09:00:00"


class Survey:
    def __init__(self):
        self.records = {"peer": [], "client": [], "mentor": []}
        self.cells = []
        self.roster = []
        self.mentor_map = []
        self.templates = []

    def record(self, export, seq, **kw):
        self.records[export].append(_record(seq, export, **kw))
        return self

    def cell(self, export, seq, column, value):
        self.cells.append({"submission_seq": seq, "export_name": export, "column_name": column, "cell": value})
        return self

    def scores(self, export, seq, subject, fields, values):
        for f, v in zip(fields, values):
            if v is not None:
                self.cell(export, seq, f"{subject}_{f}_1", str(v))
        return self

    def write(self, spark, folder=None):
        folder = folder or tempfile.mkdtemp(prefix="scorewright-survey-")
        tables = {
            "peer_submissions": self.records["peer"],
            "client_submissions": self.records["client"],
            "mentor_submissions": self.records["mentor"],
            "answer_cells": self.cells,
            "roster": self.roster,
            "mentor_map": self.mentor_map,
            "question_templates": self.templates,
        }
        for name, rows in tables.items():
            schema = SCHEMAS[name]
            data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
            spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
                os.path.join(folder, f"{name}.parquet")
            )
        return folder
