"""Check every query that can be expressed in SQL against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

from reelmill.queries.catalog import discover_queries
from reelmill.queries.statements import list_statement_names
from tests.building import write_snapshot
from tests.comparing import assert_same_rows, run_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_REFERENCE_SQL = sorted(set(QUERIES) & set(list_statement_names()))

# These queries return embeddings from an encoder; the reference SQL covers all other columns.
REFERENCE_SQL_WITHOUT_VECTORS = {
    "transcribe_videos_job": ("transcribed_points", 384),
    "stream_chunk_points": ("transcribed_points", 384),
    "transcribe_restart": ("finished_points", 384),
    "chunk_points_upsert": ("merged_points", 384),
    "chunk_collection_rebuild": ("rebuilt_points", 384),
    "extract_frames_job": ("extracted_points", 512),
}

# These queries report store or run metadata, so they return rows even for empty input.
NEVER_EMPTY_QUERIES = {"store_setup", "run_metrics", "encoder_change_job"}


@pytest.fixture(scope="module")
def folders(small, awkward_rows, tmp_path_factory) -> dict[str, str]:
    return {
        "small": small,
        "awkward": awkward_rows,
        "empty": write_snapshot(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def result_of(request, spark, folders):
    """Yield a function that returns the result of a query on a snapshot.

    A query on so few rows uses only one core, so the selected queries are submitted to a thread
    pool up front. The edge-case ("awkward") snapshot is read with a non-UTC session time zone.
    """
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")

    def run_query(name: str, snapshot: str) -> pa.Table:
        session = non_utc_session if snapshot == "awkward" else spark
        return QUERIES[name](session, folders[snapshot]).toArrow()

    selected = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["snapshot"])
        for test in selected
    ]
    pool = ThreadPoolExecutor(5)
    futures = {case: pool.submit(run_query, *case) for case in cases}
    yield lambda *case: futures.pop(case).result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["small", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(result_of, folders, name, snapshot):
    assert_same_rows(
        result_of(name, snapshot), run_reference_sql(name, folders[snapshot])
    )


@pytest.mark.parametrize("snapshot", ["small", "awkward"])
@pytest.mark.parametrize("name", REFERENCE_SQL_WITHOUT_VECTORS)
def test_points_match_reference_sql_and_have_unit_vectors(
    result_of, folders, name, snapshot
):
    sql_name, dim = REFERENCE_SQL_WITHOUT_VECTORS[name]
    points = result_of(name, snapshot)
    payload = points.drop_columns("vector")
    assert_same_rows(
        payload,
        run_reference_sql(sql_name, folders[snapshot]).select(payload.column_names),
    )
    new_vectors = [
        p["vector"]
        for p in points.to_pylist()
        if p.get("change") not in ("kept", "removed")
    ]
    assert np.shape(new_vectors)[1] == dim
    assert np.allclose(np.linalg.norm(new_vectors, axis=1), 1, atol=1e-6)


@pytest.mark.parametrize("snapshot", ["awkward"])
@pytest.mark.parametrize(
    "name",
    sorted(
        set(QUERIES) - {*QUERIES_WITH_REFERENCE_SQL, *REFERENCE_SQL_WITHOUT_VECTORS}
    ),
)
def test_query_without_reference_sql_handles_edge_cases(result_of, name, snapshot):
    assert result_of(name, snapshot).num_rows > 0


@pytest.mark.parametrize("snapshot", ["empty"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - NEVER_EMPTY_QUERIES))
def test_query_returns_no_rows_for_empty_tables(result_of, name, snapshot):
    assert result_of(name, snapshot).num_rows == 0
