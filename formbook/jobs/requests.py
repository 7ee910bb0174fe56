"""Process a batch of report requests, each with its own options, in one set of Spark stages."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.elo import MARGIN_MODES, EloRule
from formbook.functions.probability import bin_index
from formbook.functions.results import has_result, row_count
from formbook.jobs.report import CALIBRATION_BINS_RANGE, ReportOptions
from formbook.operators.calibration import (
    SQUARED_ERROR_MILLIONTHS,
    to_forecast_outcome_pairs,
    rounded_brier,
)
from formbook.operators.groups import Groups
from formbook.operators.joins import join_null_safe
from formbook.operators.match_log import MatchLog
from formbook.operators.ordering import with_row_number, with_preceding_aggregates
from formbook.operators.ratings import RATING_INPUTS, current_rating, rate
from formbook.sources.artifacts import new_run

RATING_POINTS_RANGE = (0, 400)
_RULE_OPTIONS = ("elo_k", "elo_home_adv", "elo_mov")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Fill in the default for every null option, and list each request's ``invalid_options``."""
    defaults = {
        name: F.coalesce(name, F.lit(default))
        for name, default in asdict(ReportOptions()).items()
    }
    checks = {
        "elo_k": F.col("elo_k").between(*RATING_POINTS_RANGE),
        "elo_home_adv": F.col("elo_home_adv").between(*RATING_POINTS_RANGE),
        "elo_mov": F.col("elo_mov").isin(*MARGIN_MODES),
        "calibration_bins": F.col("calibration_bins").between(*CALIBRATION_BINS_RANGE),
        "scout_recent": F.col("scout_recent") >= 0,
    }
    invalid_options = F.array_compact(
        F.array(*(F.when(~is_valid, name) for name, is_valid in checks.items()))
    )
    return requests.withColumns(defaults).withColumn("invalid_options", invalid_options)


def serve_requests(requests: DataFrame, log: MatchLog, folder: str) -> DataFrame:
    """Return one response per request, and write invalid requests to ``rejected_requests.parquet``.

    ``status`` is ``ok``, ``rejected`` or ``no_matches``; only ``ok`` rows have metrics. Computation
    is shared where options allow: a log is rated once per distinct rule, however many requests
    use that rule, and scanned a fixed number of times for all other metrics.
    """
    validated = validate_requests(requests)
    is_rejected = F.size("invalid_options") > 0
    with new_run(requests.sparkSession, folder) as out:
        rejected = out.write_parquet("rejected_requests", validated.filter(is_rejected))
    accepted = validated.filter(~is_rejected).drop("invalid_options")

    requested_matches = join_null_safe(
        log.rows, accepted.select("team_id").distinct(), log.by, "left_semi"
    )
    log = log.with_rows(
        requested_matches.select("team_id", *log.order, *RATING_INPUTS, "phase")
    ).stored()
    team_counts = log.rows.groupBy("team_id").agg(
        row_count("games"),
        F.count_distinct("tournament_no").alias("tournament_rows"),
        F.count_distinct("phase").alias("phase_rows"),
    )
    enriched = join_null_safe(
        _with_scouted_opponents(accepted, log), team_counts, ["team_id"]
    )
    enriched = join_null_safe(
        enriched, _compute_rating_metrics(accepted, log), ["team_id", *_RULE_OPTIONS]
    )

    has_matches = F.isnotnull("games")
    use_elo = F.col("use_elo")
    bins = F.transform("forecasts", lambda p: bin_index(p, F.col("calibration_bins")))
    metrics = {
        "games": F.col("games"),
        "current_rating": F.when(use_elo, F.col("current_rating")),
        "brier": F.when(use_elo, F.col("brier")),
        "bins_used": F.when(use_elo, F.size(F.array_distinct(bins)).cast("long")),
        "scouted": F.col("scouted"),
        "tournament_rows": F.when(
            F.col("per_tournament"), F.col("tournament_rows")
        ).otherwise(0),
        "phase_rows": F.when(F.col("split_phase"), F.col("phase_rows")).otherwise(0),
    }
    accepted_responses = enriched.select(
        "request_id",
        "team_id",
        F.when(has_matches, "ok").otherwise("no_matches").alias("status"),
        *(F.when(has_matches, metric).alias(name) for name, metric in metrics.items()),
    )
    rejected_responses = rejected.select(
        "request_id", "team_id", F.lit("rejected").alias("status")
    )
    return accepted_responses.unionByName(rejected_responses, allowMissingColumns=True)


def _compute_rating_metrics(requests: DataFrame, log: MatchLog) -> DataFrame:
    """Compute the rating, Brier score and distinct forecasts (at most 1001) per team and rule."""
    keys = ["team_id", *_RULE_OPTIONS]
    rules = requests.filter("use_elo").select(*keys).distinct()
    matches_by_rule = join_null_safe(log.rows, rules, ["team_id"], "inner")
    rule_logs = MatchLog.ordered(matches_by_rule, keys, log.order)
    rated = rate(rule_logs, EloRule(*map(F.col, _RULE_OPTIONS)), keep=["result"])
    return (
        to_forecast_outcome_pairs(rated)
        .groupBy(*keys)
        .agg(
            current_rating(),
            rounded_brier(f"sum({SQUARED_ERROR_MILLIONTHS})", "count(result)"),
            F.collect_set(F.when(has_result(), F.col("p"))).alias("forecasts"),
        )
    )


def _with_scouted_opponents(requests: DataFrame, log: MatchLog) -> DataFrame:
    """Add ``scouted``: the distinct opponent count in the team's last ``scout_recent`` matches.

    An opponent's ``depth`` is the recency rank of its latest match. Requests are unioned with these
    rows and sorted by depth, so a single running count serves all requests.
    """
    opponent_depths = (
        with_row_number(log.rows, log.groups, log.newest_first(), "depth")
        .groupBy("team_id", "opponent")
        .agg(F.min("depth").alias("depth"))
        .drop("opponent")
    )
    request_depths = requests.withColumn("depth", F.col("scout_recent"))
    is_request = F.isnotnull("request_id")
    with_counts = with_preceding_aggregates(
        request_depths.unionByName(opponent_depths, allowMissingColumns=True),
        Groups(
            log.rows.select("team_id").union(requests.select("team_id")), ["team_id"]
        ),
        ["depth", is_request],
        sums={"scouted": (~is_request).cast("int")},
    )
    return with_counts.filter(is_request).drop("depth")
