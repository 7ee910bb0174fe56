"""Test that shuffle partition counts scale with input size, even if the session setting is low."""

from __future__ import annotations

import re
from contextlib import ExitStack
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from formbook.operators.tasks import tasks_sized_for
from formbook.plans.catalog import get_queries_by_name
from formbook.session import changed_settings
from formbook.sources.sizes import SHUFFLE_PARTITIONS_SETTING
from formbook.sources.tables import table_path
from tests.samples import add_file, entry, make_dataframe

MATCHES, TEAMS, NEEDED = 600, 30, 6
UNDERPARTITIONED_CONF = {
    SHUFFLE_PARTITIONS_SETTING: "2",
    "spark.formbook.rowsPerPartition": str(MATCHES // NEEDED),
}


@pytest.fixture(scope="module")
def many_logs(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("many")
    entries_df = spark.range(MATCHES).crossJoin(
        make_dataframe(spark, [entry(0)], "match_log")
    )
    overrides = {
        "match_id": F.col("id"),
        "team_id": F.expr(f"if(id < {MATCHES // 2}, 1, id % {TEAMS})"),
        "logged_at": F.expr("logged_at + make_dt_interval(0, 0, 0, id)"),
        "win_or_loss": F.expr("if(id % 7 < 4, 'W', 'L')"),
    }
    entries_df.withColumns(overrides).drop("id").write.parquet(
        table_path(str(tables_dir), "match_log")
    )
    add_file(tables_dir, "pairings", [(1, 1, "Otters", "H", datetime(2025, 4, 1))])
    forecasts = [(n, n, "pundit", datetime(2020, 1, 1), 0.75, 1.0) for n in (40, 50)]
    add_file(tables_dir, "forecasts", forecasts)
    add_file(tables_dir, "match_edits", [])
    return str(tables_dir)


@pytest.fixture
def run(spark, many_logs, monkeypatch, capsys):
    """Provide a function that runs a query with given settings and returns rows and all plans."""

    def wrap_with_explain(action, get_df):
        def wrapper(target, *args, **kwargs):
            get_df(target).explain()
            return action(target, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        df_class, "checkpoint", wrap_with_explain(df_class.checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        wrap_with_explain(write_parquet, lambda writer: writer._df),
    )

    def run_query(name, settings):
        with changed_settings(spark, settings):
            original_conf = spark.conf.getAll
            result_df = get_queries_by_name()[name](spark, many_logs)
            assert spark.conf.getAll == original_conf
            result_df.explain()
            rows = sorted(result_df.collect(), key=repr)
        return rows, capsys.readouterr().out.split("== Physical Plan ==")

    return run_query


def min_shuffle_partitions(plans: list[str], key: str = "") -> int:
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z_]+", "".join(plans)
    )
    return min(int(partitions) for keys, partitions in shuffles if key in keys)


@pytest.mark.parametrize(
    "name",
    [
        "match_feature_store",
        "match_sequence",
        "win_loss_streaks",
        "forecast_skill_vs_rating",
    ],
)
def test_every_shuffle_is_sized_for_the_input(run, name):
    rows, plans = run(name, UNDERPARTITIONED_CONF)
    assert min_shuffle_partitions(plans) >= NEEDED
    assert rows and rows == run(name, {})[0]


def test_overlapping_jobs_keep_partition_count_and_restore_session_conf(spark):
    with changed_settings(spark, UNDERPARTITIONED_CONF):
        original_conf = spark.conf.getAll
        with pytest.raises(InterruptedError), ExitStack() as earlier_job:
            earlier_job.enter_context(tasks_sized_for(spark, MATCHES))
            with tasks_sized_for(spark, 2 * MATCHES):
                earlier_job.close()
                assert int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)) == 2 * NEEDED
                raise InterruptedError
        assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", ["recent_form", "recent_matches", "opponent_scouting"])
def test_recent_match_windows_use_enough_partitions(run, name):
    rows, plans = run(name, UNDERPARTITIONED_CONF)
    assert (
        min_shuffle_partitions([plan for plan in plans if "WindowGroupLimit" in plan])
        >= NEEDED
    )
    assert rows and rows == run(name, {})[0]
