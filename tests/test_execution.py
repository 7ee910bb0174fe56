"""Tests for query plan and checkpoint properties that matter on a cluster."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest

from formbook import rate
from formbook.concurrency import run_concurrently
from formbook.operators import joins
from formbook.plans.catalog import get_queries_by_name
from formbook.session import changed_settings
from formbook.sources import filesystem
from formbook.sources.workspace import (
    CHECKPOINT_SETTING,
    OUTPUT_SETTING,
    IterationCheckpointer,
    checkpoint_table,
    scratch_scope,
    shared_folder,
)
from tests.samples import entry, make_match_log


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain(name: str) -> str:
        get_queries_by_name()[name](spark, small_tables).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles", "uses_python"),
    [
        ("normalize_matches", 0, False),
        ("csv_header_check", 0, False),
        ("pair_rating_update", 0, False),
        ("overall_kpis", 1, False),
        ("opponent_scouting", 1, False),
        ("win_loss_streaks", 1, False),
        ("summary_bundle", 2, False),
        ("rating_history", 1, True),
    ],
)
def test_query_plan_has_single_scan_and_expected_shuffles(
    plan_of, name, shuffles, uses_python
):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles and "SinglePartition" not in plan
    assert bool(re.search("Python|Arrow|Pandas", plan)) == uses_python


def test_scan_prunes_unused_columns(plan_of):
    scanned_columns = re.search(
        r"FileScan parquet \[(.*?)\]", plan_of("rating_history")
    ).group(1)
    assert re.sub(r"#\w+", "", scanned_columns) == (
        "match_id,team_id,date,tournament_no,game_no,opponent,home_or_away,win_or_loss"
    )


def test_python_udf_receives_only_rating_update_inputs(plan_of):
    (udf_node,) = re.findall("ArrowEvalPython.*", plan_of("rating_history"))
    assert "_stake" in udf_node and "match_id" not in udf_node


def test_filtering_rated_matches_does_not_change_ratings(spark):
    rated_df = rate(make_match_log(spark, map(entry, range(30)))).rows.select(
        "match_id", "elo_post"
    )
    expected = sorted(row for row in rated_df.collect() if row.match_id >= 20)
    filtered_df = rated_df.where("match_id >= 20")
    assert sorted(filtered_df.collect()) == expected
    assert filtered_df.selectExpr("max(elo_post)").first()[0] == max(
        row.elo_post for row in expected
    )


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "PushedFilters: [IsNotNull(opponent)]" in plan_of("record_by_opponent")


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        "Exchange.*WindowGroupLimit.*Partial", plan_of("opponent_scouting"), re.DOTALL
    )


def test_large_log_is_rated_in_segments_within_task_row_limit(spark, tiny_tasks):
    log = make_match_log(spark, map(entry, range(3 * tiny_tasks)))
    no_coalesce_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    rated_df = rate(log).rows
    with changed_settings(spark, no_coalesce_settings):
        rows_per_task = (
            rated_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(row_count for _, row_count in rows_per_task) <= tiny_tasks


def test_large_tables_get_no_broadcast_hint(spark, monkeypatch):
    df = spark.range(100)
    assert joins.broadcast_if_small(df) is not df
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    assert joins.broadcast_if_small(df) is df


def test_checkpoints_are_written_to_checkpoint_directory(spark):
    files = checkpoint_table(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_out_of_scope_and_superseded_checkpoints_are_deleted(spark):
    def checkpoint_exists(files: list[str]) -> bool:
        return filesystem.exists(spark, files[0])

    df = spark.range(3)
    checkpointer = IterationCheckpointer()
    unscoped = checkpoint_table(df).inputFiles()
    with scratch_scope(spark):
        (scoped,) = run_concurrently(spark, lambda: checkpoint_table(df).inputFiles())
    first, second = (checkpointer.store(df).inputFiles() for _ in range(2))
    assert list(map(checkpoint_exists, (unscoped, scoped, first, second))) == [
        True,
        False,
        False,
        True,
    ]


def test_query_artifacts_are_written_to_output_directory(spark, small_tables, tmp_path):
    with changed_settings(spark, {OUTPUT_SETTING: str(tmp_path)}):
        get_queries_by_name()["match_consistency_audit"](spark, small_tables)
    assert list(tmp_path.glob("audit-*/run-00001/quarantine.parquet"))


def test_cluster_requires_checkpoint_directory():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(mock_spark)
