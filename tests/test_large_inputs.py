"""Tests for large-input code paths, triggered on small data by setting all size thresholds to 0."""

from functools import partial

import pytest

from reelmill.queries.catalog import discover_queries
from reelmill.session import run_in_parallel
from tests.comparing import assert_same_rows, run_reference_sql

# Queries whose execution plan depends on the measured data size.
SIZE_DEPENDENT_QUERIES = [
    "chunk_search",
    "channel_purge_job",
    "chunk_transcripts",
    "corpus_refresh_job",
    "corpus_repair_job",
    "frames_restart",
    "stream_daily_views",
    "stream_frame_points",
    "stream_search_alerts",
    "stream_transcription_lag",
    "stream_video_upsert",
]
SIZE_THRESHOLDS = [
    "reelmill.operators.rows.BROADCAST_ROWS",
    "reelmill.sources.table.BROADCAST_KEY_BYTES",
    "reelmill.sources.table.LARGE_TABLE_BYTES",
    "reelmill.sources.table.SMALL_TABLE_BYTES",
]


@pytest.fixture(scope="module")
def results(spark, awkward_rows) -> dict:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name: str):
        return discover_queries()[name](session, awkward_rows).toArrow()

    with pytest.MonkeyPatch.context() as patch:
        for threshold in SIZE_THRESHOLDS:
            patch.setattr(threshold, 0)
        patch.setattr("reelmill.sources.table.BUCKET_BYTES", 1000)
        patch.setattr("reelmill.sources.table._MAX_BUCKETS", 4)
        outputs = run_in_parallel(
            session, *(partial(run_query, name) for name in SIZE_DEPENDENT_QUERIES)
        )
    return dict(zip(SIZE_DEPENDENT_QUERIES, outputs))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_results_match_reference_sql_with_broadcast_disabled(
    results, awkward_rows, name
):
    assert_same_rows(results[name], run_reference_sql(name, awkward_rows))
