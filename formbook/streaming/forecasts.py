"""Streaming jobs that process external forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formbook.concurrency import run_concurrently
from formbook.functions.dates import truncate_to_day
from formbook.functions.probability import squared_error
from formbook.functions.results import has_result, or_unknown, outcome, row_count
from formbook.operators.calibration import filter_binary_pairs
from formbook.sources.stored_table import StoredTable
from formbook.streaming.job import StreamJob, deduplicate_by_key, store_batches
from formbook.streaming.matches import ENTRY_COLUMNS, deduplicate_entries


class SlidingBrier(StreamJob):
    """Maintains each forecaster's Brier score over ``days``-day windows starting every midnight."""

    reads = {"forecasts": ["forecaster", "issued_at", "p", "y"]}
    _SCHEMA = """
        forecaster string, window_start date, n bigint, brier double, mean_p double, emp_rate double
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 7) -> None:
        super().__init__(spark, folder)
        self._days = days
        self._windows = StoredTable(
            spark, f"{folder}/windows", self._SCHEMA, ["forecaster", "window_start"]
        )

    def writer(self, forecasts_df: DataFrame) -> DataStreamWriter:
        window_scores_df = (
            filter_binary_pairs(forecasts_df)
            .groupBy(
                or_unknown("forecaster"),
                F.window("issued_at", f"{self._days} days", "1 day"),
            )
            .agg(
                row_count("n"),
                F.avg(squared_error(F.col("p"), F.col("y"))).alias("brier"),
                F.avg("p").alias("mean_p"),
                F.avg("y").alias("emp_rate"),
            )
            .withColumn("window_start", truncate_to_day("window.start"))
        )
        return store_batches(window_scores_df, self._windows.replace, mode="update")

    def table(self) -> DataFrame:
        return self._windows.read()


class ForecastSettlement(StreamJob):
    """Scores each forecast once its match is logged, regardless of which arrives first.

    A forecast is settled if its match was logged after the issue time, by at most ``days`` days.

    Neither side of the join expires, and most matches have no forecast. Both sides are therefore
    buffered in Parquet tables and joined per batch, so the streaming state holds only the IDs.
    """

    reads = {
        "forecasts": ["forecast_id", "match_id", "forecaster", "issued_at", "p"],
        "match_log": ENTRY_COLUMNS,
    }
    _FORECASTS = """
        forecast_id bigint, match_id bigint, forecaster string, issued_at timestamp_ntz, p double
    """
    _RESULTS = "match_id bigint, team_id bigint, logged_at timestamp_ntz, result string"
    _SCHEMA = """
        forecast_id bigint, match_id bigint, team_id bigint, forecaster string, p double,
        result string, squared_error double, lead_seconds bigint
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 7) -> None:
        super().__init__(spark, folder)
        self._days = days
        self._forecasts = StoredTable(spark, f"{folder}/forecasts", self._FORECASTS)
        self._results = StoredTable(spark, f"{folder}/results", self._RESULTS)
        self._settled = StoredTable(spark, f"{folder}/settled", self._SCHEMA)

    def writer(
        self, forecasts_df: DataFrame, entries_df: DataFrame
    ) -> DataStreamWriter:
        valid_df = forecasts_df.filter("p BETWEEN 0 AND 1 AND match_id IS NOT NULL")
        unique_forecasts_df = deduplicate_by_key(valid_df, "forecast_id")
        results_df = deduplicate_entries(entries_df).filter(has_result())
        return store_batches(
            unique_forecasts_df.unionByName(results_df, allowMissingColumns=True),
            self._settle,
        )

    def _settle(self, batch_df: DataFrame, batch_id: int) -> None:
        new_forecasts_df, new_results_df = run_concurrently(
            batch_df.sparkSession,
            lambda: self._forecasts.append(
                batch_df.filter(F.isnull("result")), batch_id
            ),
            lambda: self._results.append(batch_df.filter(has_result()), batch_id),
        )
        lead_time = F.col("logged_at") - F.col("issued_at")
        settled_df = (
            _join_pending(new_forecasts_df, self._results.read(before=batch_id + 1))
            .unionByName(
                _join_pending(new_results_df, self._forecasts.read(before=batch_id))
            )
            .filter(F.col("issued_at") < F.col("logged_at"))
            .filter(lead_time <= F.make_dt_interval(days=F.lit(self._days)))
            .select(
                "forecast_id",
                "match_id",
                "team_id",
                "forecaster",
                "p",
                "result",
                squared_error(F.col("p"), outcome()).alias("squared_error"),
                lead_time.cast("long").alias("lead_seconds"),
            )
        )
        self._settled.append(settled_df, batch_id)

    def table(self) -> DataFrame:
        return self._settled.read()


def _join_pending(incoming_df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Join on ``match_id``, skipping files of ``pending_df`` outside the incoming ID range."""
    min_id, max_id = incoming_df.agg(F.min("match_id"), F.max("match_id")).first()
    return incoming_df.join(
        pending_df.filter(F.col("match_id").between(min_id, max_id)), "match_id"
    )
