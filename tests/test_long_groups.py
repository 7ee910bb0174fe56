"""Tests that ordered operations give the same results for skewed groups too large for one task."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from formbook import MatchLog, final_ratings, rate
from formbook.operators import (
    pairings,
    ratings,
    records,
)
from formbook.operators.calibration import (
    to_forecast_outcome_pairs,
    compute_quantile_reliability,
)
from formbook.operators.groups import ROWS_PER_TASK_SETTING, SEGMENT, Groups
from formbook.operators.ordering import (
    with_rolling_aggregates,
    with_preceding_aggregates,
)
from formbook.session import changed_settings
from formbook.sources.sizes import get_source_bytes, get_source_row_count
from tests.samples import make_dataframe, values


def table(log: MatchLog, name: str):
    rows_by_table = {
        "teams": [
            (team, None, "North" if team > 2 else None, 1, 2) for team in range(1, 40)
        ],
        "opponent_roster": [(1, "Otters", "master")],
        "pairings": [
            (i, i % 3, "Otters", "H", datetime(2025, i % 12 + 1, 1)) for i in range(60)
        ],
    }
    return make_dataframe(log.rows.sparkSession, rows_by_table[name], name)


def test_running_totals_match_reference_loop_including_null_key(spark, tiny_tasks):
    rng = random.Random(0)
    keys = [None, None, None, "a", "a", *"bcdefgh"]
    amounts = [None, -3, 1, 8, 20]
    rows = [
        (position, rng.choice(keys), rng.choice(amounts)) for position in range(400)
    ]
    source_df = make_dataframe(spark, rows, "place long, key string, amount long")
    amount = F.col("amount")
    actual_df = with_preceding_aggregates(
        source_df,
        Groups(source_df, ["key"]),
        ["place"],
        sums={"sum": amount},
        maxima={"max": amount},
    )
    for position, key, _, running_sum, running_max in values(actual_df):
        preceding = [
            row[2] for row in rows[:position] if row[1] == key and row[2] is not None
        ]
        assert (running_sum, running_max) == (
            sum(preceding),
            max(preceding, default=None),
        )
    assert actual_df.count() == len(rows)


def test_duplicate_rows_are_distributed_across_segments(spark, tiny_tasks):
    source_df = make_dataframe(
        spark, [("hot", 1)] * 1000 + [("cold", 1)], "key string, place long"
    )
    unskewed_df, skewed_df = Groups(source_df, ["key"]).split(source_df, ["place"])
    segment_sizes = [size for _, size in skewed_df.groupBy(SEGMENT).count().collect()]
    assert values(unskewed_df) == [("cold", 1)]
    assert sum(segment_sizes) == 1000 and max(segment_sizes) <= tiny_tasks


def test_skewed_groups_are_detected_by_sampling(spark):
    source_df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id DIV 100) AS key")
    with changed_settings(spark, {ROWS_PER_TASK_SETTING: "50000"}):
        _, skewed_df = Groups(source_df, ["key"]).separate(source_df)
        assert values(skewed_df.groupBy("key").count()) == [(-1, 100_000)]


def test_highly_compressed_skewed_group_is_detected_in_one_scan(spark, tmp_path):
    skewed_df = spark.range(200_000, numPartitions=1).selectExpr(
        "7 AS key", "id % 5 AS kind"
    )
    skewed_df.write.parquet(f"{tmp_path}/hot")
    source_df = spark.read.parquet(f"{tmp_path}/hot")
    assert (
        get_source_bytes(source_df) < 10_000
        and get_source_row_count(source_df) == 200_000
    )

    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    groups = Groups(source_df.mapInArrow(count_rows, source_df.schema), ["key"])
    with changed_settings(spark, {ROWS_PER_TASK_SETTING: "50000"}):
        assert groups.any_long and groups.separate(source_df)[0].isEmpty()
        assert rows_scanned.value == 200_000
        assert not groups.of_values("kind").any_long


def test_colocated_rolling_window_blocks_stay_within_task_row_limit(spark):
    source_df = spark.range(1, 4001).selectExpr("7 AS key", "id AS place")
    settings = {
        ROWS_PER_TASK_SETTING: "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with changed_settings(spark, settings):
        sums_df = with_rolling_aggregates(
            source_df, Groups(source_df, ["key"]), "place", 3, {"sum": F.sum("place")}
        )
        actual = values(
            sums_df.withColumn("task", F.spark_partition_id()), "place", "sum", "task"
        )
    assert [total for _, total, _ in actual[3:]] == [
        3 * position - 6 for position in range(4, 4001)
    ]
    assert max(Counter(task for *_, task in actual).values()) < 1000
