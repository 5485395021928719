import os
import tempfile

import duckdb
import pytest

from scorewright.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4)
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root):
    return os.path.join(data_root, "sf0.001")


SURVEY_TABLES = (
    "roster",
    "mentor_map",
    "peer_submissions",
    "client_submissions",
    "mentor_submissions",
    "answer_cells",
    "question_templates",
)


def duck_for(folder):
    con = duckdb.connect()
    for t in SURVEY_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_small(sf_small):
    return duck_for(sf_small)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="scorewright-test-")
