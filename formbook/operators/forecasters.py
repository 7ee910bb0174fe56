"""Forecaster evaluation metrics beyond a single Brier score."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.probability import bin_index, clip, log_loss, squared_error
from formbook.functions.results import has_result, outcome, row_count
from formbook.operators.calibration import filter_binary_pairs
from formbook.operators.groups import Groups
from formbook.operators.joins import join_null_safe
from formbook.operators.match_log import MatchLog
from formbook.operators.ordering import with_preceding_aggregates
from formbook.operators.tasks import materialize_if_large
from formbook.sources.schemas import extend_schema

# Forecasts per bootstrap shard. Task memory scales with this value times the number of resamples.
_SHARD_ROWS = 10_000


def decompose_brier(pairs: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute the Murphy decomposition of each group's Brier score over equal-width bins.

    ``reliability`` measures calibration error, ``resolution`` measures discrimination between
    matches, and ``uncertainty`` is the score from always forecasting the base rate.
    """
    p, y, n = F.col("p"), F.col("y"), F.col("n")
    group_window = Window.partitionBy(*by)
    binned = (
        filter_binary_pairs(pairs)
        .groupBy(*by, bin_index(p, bins).alias("bin_idx"))
        .agg(
            row_count("n"),
            F.sum(y).alias("wins"),
            F.avg(p).alias("mean_p"),
            F.sum(squared_error(p, y)).alias("error"),
        )
        .withColumn(
            "base_rate", F.sum("wins").over(group_window) / F.sum(n).over(group_window)
        )
    )
    win_rate = F.col("wins") / n
    base_rate = F.col("base_rate")
    return (
        binned.groupBy(*by)
        .agg(
            F.sum(n).alias("n"),
            F.max(base_rate).alias("base_rate"),
            (F.sum("error") / F.sum(n)).alias("brier"),
            (F.sum(n * squared_error(F.col("mean_p"), win_rate)) / F.sum(n)).alias(
                "reliability"
            ),
            (F.sum(n * squared_error(win_rate, base_rate)) / F.sum(n)).alias(
                "resolution"
            ),
        )
        .withColumn("uncertainty", base_rate * (1 - base_rate))
        .withColumn("skill", 1 - F.try_divide("brier", "uncertainty"))
    )


def compute_auc_and_log_loss(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC and the log loss for each group.

    AUC is the fraction of win-loss pairs in which the win had the higher forecast. Pairs are never
    materialized: the win count at each distinct forecast is multiplied by the running count of
    losses with a lower forecast.
    """
    p = F.col("p")
    y = F.col("y")
    wins = F.col("wins")
    losses = F.col("losses")
    totals_by_forecast = (
        filter_binary_pairs(pairs)
        .groupBy(*by, p)
        .agg(
            F.count_if(y == 1).alias("wins"),
            F.count_if(y == 0).alias("losses"),
            F.sum(log_loss(p, y)).alias("log_loss"),
        )
    )
    ranked = with_preceding_aggregates(
        totals_by_forecast, Groups(pairs, by), [p], sums={"lower_losses": losses}
    )
    concordant_pairs = F.sum(wins * (F.col("lower_losses") + losses / 2))
    return ranked.groupBy(*by).agg(
        F.sum(wins).alias("wins"),
        F.sum(losses).alias("losses"),
        F.try_divide(
            concordant_pairs, F.sum(wins).cast("double") * F.sum(losses)
        ).alias("auc"),
        (F.sum("log_loss") / F.sum(wins + losses)).alias("log_loss"),
    )


def compute_skill_vs_ratings(forecasts: DataFrame, rated_log: MatchLog) -> DataFrame:
    """Score each forecaster's latest forecast per match against the ratings on the same matches.

    Only forecasts issued before the match was logged are included, and outcomes come from the log.
    A ``brier_ratio`` below 1 means that the forecaster outperformed the ratings.
    """
    matches = (
        rated_log.rows.filter(has_result())
        .groupBy("match_id", "logged_at", outcome().alias("won"))
        .agg(F.min_by("p_win_pre", "seq").alias("p_win_pre"))
    )
    valid_forecasts = forecasts.filter(F.col("p").between(0, 1))
    latest_forecasts = (
        valid_forecasts.join(matches, "match_id")
        .filter(F.col("issued_at") < F.col("logged_at"))
        .groupBy("forecaster", "match_id", "won", "p_win_pre")
        .agg(F.max_by("p", F.struct("issued_at", "forecast_id")).alias("p"))
    )
    scores = (
        latest_forecasts.groupBy("forecaster")
        .agg(
            row_count("matches"),
            F.avg(squared_error(F.col("p"), F.col("won"))).alias("brier"),
            F.avg(squared_error(F.col("p_win_pre"), F.col("won"))).alias(
                "rating_brier"
            ),
        )
        .withColumn("brier_ratio", F.try_divide("brier", "rating_brier"))
    )
    return materialize_if_large(
        scores, rated_log.groups.size + Groups(valid_forecasts, ["match_id"]).size
    )


def bootstrap_brier_intervals(
    pairs: DataFrame, by: Sequence[str], resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Compute each group's Brier score with a 95% Poisson bootstrap confidence interval.

    Each pair gets a Poisson(1) weight in each resample, so no task needs a whole group. Pairs with
    equal errors share one draw. Seeds are derived from the data rather than the partitioning, so
    the intervals are reproducible.
    """
    error_counts = (
        filter_binary_pairs(pairs)
        .groupBy(*by, squared_error(F.col("p"), F.col("y")).alias("error"))
        .agg(row_count("copies"))
    )
    # Decimal sums do not depend on the order of addition.
    decimal_type = "decimal(38, 22)"
    totals = error_counts.groupBy(*by).agg(
        F.sum("copies").alias("n"),
        F.sum((F.col("error") * F.col("copies")).cast(decimal_type))
        .cast("double")
        .alias("error_sum"),
        F.min("error").alias("least"),
        F.max("error").alias("greatest"),
    )
    shard_id = F.pmod(F.xxhash64("error"), F.ceil(F.col("n") / _SHARD_ROWS))
    sharded = join_null_safe(error_counts, totals.select(*by, "n"), by).select(
        *by, F.xxhash64(*by, shard_id, F.lit(seed)).alias("stream"), "error", "copies"
    )

    def resample_shard(shard_rows: pa.Table) -> pa.Table:
        rows = shard_rows.sort_by("error")
        rng = np.random.default_rng(abs(rows["stream"][0].as_py()))
        draws = rng.poisson(rows["copies"].to_numpy(), (resamples, rows.num_rows))
        return pa.table(
            {
                **{name: pa.repeat(rows[name][0], resamples) for name in by},
                "resample": np.arange(resamples),
                "drawn": draws.sum(axis=1),
                "error": (draws * rows["error"].to_numpy()).sum(axis=1),
            }
        )

    schema = extend_schema(
        sharded.select(*by), "resample long, drawn long, error double"
    )
    bounds = (
        sharded.groupBy(*by, "stream")
        .applyInArrow(resample_shard, schema)
        .groupBy(*by, "resample")
        .agg(
            F.expr(
                f"try_divide(double(sum(cast(error AS {decimal_type}))), sum(drawn)) AS brier"
            )
        )
        .groupBy(*by)
        .agg(F.percentile("brier", [0.025, 0.975]).alias("bounds"))
    )
    lower, upper = (
        clip(F.col("bounds")[idx], F.col("least"), F.col("greatest")) for idx in (0, 1)
    )
    return join_null_safe(totals, bounds, by).select(
        *by,
        "n",
        (F.col("error_sum") / F.col("n")).alias("brier"),
        lower.alias("brier_lo"),
        upper.alias("brier_hi"),
    )
