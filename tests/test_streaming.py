"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from formbook.cli import main
from formbook.session import STATE_STORE_SETTING, changed_settings
from formbook.sources.sizes import SHUFFLE_PARTITIONS_SETTING
from formbook.sources.tables import read_table, table_path
from formbook.streaming import forecasts, matches, uploads
from formbook.streaming.backfill import backfill, backfill_in_order
from formbook.streaming.job import StreamJob, read_parquet_stream
from tests.compare import assert_same_rows, run_sql, get_reference_sql
from tests.samples import (
    HEADER,
    add_file,
    make_csv_line,
    entry,
    interrupted,
    generate_entries,
    run_cases,
    values,
)

JOBS = {
    "stream_match_ingest": matches.MatchIngest,
    "stream_csv_uploads": uploads.UploadIntake,
    "stream_opponent_records": matches.OpponentRecords,
    "stream_live_ratings": matches.LiveRatings,
    "stream_opponent_scouting": matches.LiveScouting,
    "stream_daily_league_results": matches.DailyLeagueResults,
    "stream_play_sessions": matches.PlaySessions,
    "stream_sliding_brier": forecasts.SlidingBrier,
    "stream_forecast_settlement": forecasts.ForecastSettlement,
}


def run(job: StreamJob, input_dir: Path) -> None:
    streams = [
        read_parquet_stream(job.spark, table_path(str(input_dir), name), name)
        for name in job.reads
    ]
    job.start(*streams).awaitTermination()


@pytest.fixture(scope="module")
def restarted(spark, request, small_tables, tmp_path_factory):
    """Provide each job's output after two micro-batches and a restart before the second commit."""

    def run_with_restart(name: str):
        job_class, job_dir = JOBS[name], base_dir / name
        job = job_class(
            spark,
            str(job_dir),
            *(read_table(spark, small_tables, t) for t in job_class.lookups),
        )
        tables = {
            t: pq.read_table(table_path(small_tables, t)).to_pylist() for t in job.reads
        }
        for rows in tables.values():
            random.Random(0).shuffle(rows)
            if job_class is matches.LiveRatings:
                rows.sort(key=lambda row: (row["logged_at"], row["match_id"]))
        for batch_id in (0, 1):
            for table, rows in tables.items():
                midpoint = len(rows) // 2
                add_file(
                    job_dir / "inbox",
                    table,
                    rows[midpoint:] if batch_id else rows[:midpoint],
                )
            run(job, job_dir / "inbox")
        for commit_file in (job_dir / "checkpoint/commits").glob("*1*"):
            commit_file.unlink()
        run(job, job_dir / "inbox")
        return job.table().toArrow()

    base_dir = tmp_path_factory.mktemp("streams")
    return run_cases(spark, request, run_with_restart)


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_reference_after_replay_and_out_of_order_input(
    restarted, small_tables, name
):
    assert_same_rows(
        restarted[name].result(), run_sql(get_reference_sql(name), small_tables)
    )


def test_live_ratings_backfill_recovers_from_failure_between_table_writes(
    spark, tmp_path
):
    add_file(tmp_path, "match_log", generate_entries(100))
    job = matches.LiveRatings(spark, f"{tmp_path}/store")
    with interrupted("ratings", version=1), pytest.raises(StreamingQueryException):
        backfill_in_order(job, str(tmp_path), "logged_at")
    resumed_df = backfill_in_order(job, str(tmp_path), "logged_at")
    assert_same_rows(
        resumed_df.toArrow(),
        run_sql(get_reference_sql("stream_live_ratings"), tmp_path),
    )


def test_backfill_sizes_partitions_for_input_and_is_idempotent(spark, tmp_path):
    for _ in range(6):
        add_file(tmp_path, "match_log", map(entry, range(10)))
    job = matches.OpponentRecords(spark, f"{tmp_path}/store")
    with changed_settings(spark, {SHUFFLE_PARTITIONS_SETTING: "5000"}):
        for _ in range(2):
            records_df = backfill(job, str(tmp_path))
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "5000"
    assert values(records_df, "games") == [(60,)]
    state_dir = tmp_path / "store/checkpoint/state/0"
    assert len(list(state_dir.glob("[0-9]*"))) == spark.sparkContext.defaultParallelism
    assert len(list((tmp_path / "store/checkpoint/commits").glob("[0-9]"))) == 3


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_configured(spark, tmp_path, chosen):
    session = spark.newSession()
    session.conf.unset(STATE_STORE_SETTING)
    if chosen:
        session.conf.set(
            STATE_STORE_SETTING,
            f"org.apache.spark.sql.execution.streaming.state.{chosen}",
        )
    add_file(tmp_path, "match_log", [entry(1)])
    backfill(matches.MatchIngest(session, f"{tmp_path}/store"), str(tmp_path))
    offset_log = (tmp_path / "store/checkpoint/offsets/0").read_text()
    assert (chosen or "RocksDBStateStoreProvider") in offset_log
    assert bool(session.conf.get(STATE_STORE_SETTING, None)) == bool(chosen)


def test_most_duplicates_are_dropped_before_the_state_store(spark, tmp_path):
    add_file(tmp_path, "match_log", [entry(1)] * 30_000 + [entry(2)])
    job = matches.MatchIngest(spark, f"{tmp_path}/store")
    query = job.start(
        read_parquet_stream(spark, table_path(str(tmp_path), "match_log"), "match_log")
    )
    query.awaitTermination()
    assert values(job.table(), "match_id") == [(1,), (2,)]
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_late_match_merges_two_sessions(spark, tmp_path):
    noon = datetime(2025, 3, 1, 12)
    store_path = f"{tmp_path}/store"
    for minutes in ([0, 60, 91], [30]):
        entries = [
            entry(minute, logged_at=noon + timedelta(minutes=minute))
            for minute in minutes
        ]
        add_file(tmp_path, "match_log", entries)
        main(
            [
                "stream",
                "play-sessions",
                "--tables",
                str(tmp_path),
                "--store",
                store_path,
            ]
        )
    assert values(
        matches.PlaySessions(spark, store_path).table(), "session_start", "matches"
    ) == [
        (noon, 3),
        (noon + timedelta(minutes=91), 1),
    ]


def test_only_a_newer_valid_upload_replaces_a_document(spark, tmp_path):
    match_csv = f"{HEADER}\n{make_csv_line()}"
    versions = [
        (2, match_csv),
        (1, None),
        (5, HEADER),
        (9, "date"),
        (3, match_csv),
        (4, match_csv),
    ]
    for file_id, (day, text) in enumerate(versions):
        add_file(
            tmp_path,
            "match_files",
            [(file_id, 1, "log.csv", datetime(2025, 1, day), text)],
        )
    job = uploads.UploadIntake(spark, f"{tmp_path}/store")
    documents_df = backfill(job, str(tmp_path))
    assert values(documents_df, "file_id", "versions", "rejected", "records") == [
        (2, 4, 2, 0)
    ]
    assert job.records.read().isEmpty()
    assert values(job.rejected.read(), "file_id") == [(1,), (3,)]
    assert not (tmp_path / "store/inbox").exists()


def test_forecasts_settle_once_in_any_order_using_only_deduplication_state(
    spark, tmp_path
):
    def make_forecast(match_id: int) -> dict:
        ids = {"forecast_id": 10 * match_id, "match_id": match_id}
        return {**ids, "issued_at": datetime(2025, 3, 1, 19), "p": 0.5}

    job = forecasts.ForecastSettlement(spark, f"{tmp_path}/store")
    for forecast_match_ids, logged_match_ids in (
        ([1, 3, 4], [2, 3]),
        ([2, 3], [1, 3, 5]),
    ):
        add_file(tmp_path, "forecasts", map(make_forecast, forecast_match_ids))
        add_file(tmp_path, "match_log", map(entry, logged_match_ids))
        streams = (
            read_parquet_stream(spark, table_path(str(tmp_path), t), t)
            for t in job.reads
        )
        query = job.start(*streams)
        query.awaitTermination()
    assert values(job.table(), "forecast_id", "lead_seconds") == [
        (n, 3600) for n in (10, 20, 30)
    ]
    assert {state.operatorName for state in query.recentProgress[0].stateOperators} == {
        "dedupe"
    }
