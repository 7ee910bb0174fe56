"""Test that default settings split a heavily skewed team's log so no single task sorts it all."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from formbook.operators.groups import SEGMENT, Groups
from formbook.plans.catalog import get_queries_by_name
from formbook.sources.tables import table_path
from tests.samples import add_file, entry, make_dataframe

MATCHES = 600_000
ORDERED_QUERIES = [
    "recent_matches",
    "match_feature_store",
    "win_loss_streaks",
    "forecast_skill_vs_rating",
    "recent_form",
]


@pytest.fixture(scope="module")
def busy_tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("busy")
    logged_at = F.expr("logged_at + make_dt_interval(0, 0, 0, id)")
    entries_df = spark.range(MATCHES).crossJoin(
        make_dataframe(spark, [entry(0)], "match_log")
    )
    entries_df = entries_df.withColumns(
        {"match_id": F.col("id"), "logged_at": logged_at}
    )
    entries_df.drop("id").write.parquet(table_path(str(tables_dir), "match_log"))
    add_file(tables_dir, "pairings", [(1, 1, "Otters", "H", datetime(2025, 4, 1))])
    for table in ("match_edits", "forecasts"):
        add_file(tables_dir, table, [])
    return str(tables_dir)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_skewed_log_is_split_into_small_segments(spark, busy_tables, monkeypatch, name):
    original_cut, segment_sizes = Groups._cut, []

    def record_sizes_and_abort(*args):
        segment_sizes.extend(
            size for _, size in original_cut(*args).groupBy(SEGMENT).count().collect()
        )
        raise InterruptedError

    monkeypatch.setattr(Groups, "_cut", record_sizes_and_abort)
    with pytest.raises(InterruptedError):
        get_queries_by_name()[name](spark, busy_tables)
    assert sum(segment_sizes) >= MATCHES and max(segment_sizes) <= MATCHES / 3
