"""Build all match report artifacts from CSV logs, for all teams in one run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.elo import DEFAULT_RULE, EloRule
from formbook.functions.parsing import parse_number
from formbook.functions.results import row_count
from formbook.jobs.exports import (
    SUMMARY_CSVS,
    export_blocks,
    export_matches,
    export_pages,
)
from formbook.jobs.ingest import ingest, open_logs, promote_common_fields
from formbook.operators.cleaning import normalize
from formbook.operators.form import FORM_MATCHES
from formbook.operators.match_log import MatchLog
from formbook.operators.ratings import final_ratings, rate
from formbook.operators.summary import summarize
from formbook.operators.tasks import tasks_sized_for
from formbook.sources.artifacts import OutputFolder, new_run
from formbook.sources.uploads import LoadedLogs

CALIBRATION_BINS_RANGE = (2, 50)


@dataclass(frozen=True)
class ReportOptions:
    """Report configuration. Invalid values raise ``ValueError``.

    Attributes:
        per_tournament: Include the breakdown by tournament.
        split_phase: Include the breakdown into group and knockout games.
        use_elo: Compute Elo ratings. Otherwise the logs' ``p_win_pre`` column is scored.
        elo_k: The Elo K-factor, which sets the size of rating updates.
        elo_home_adv: The home advantage in rating points.
        elo_mov: ``simple`` to scale updates by the margin of victory, otherwise ``none``.
        calibration_bins: The number of reliability bins.
        scout_recent: The number of recent matches used for opponent scouting.
    """

    per_tournament: bool = True
    split_phase: bool = True
    use_elo: bool = True
    elo_k: float = DEFAULT_RULE.k
    elo_home_adv: float = DEFAULT_RULE.home_advantage
    elo_mov: str = DEFAULT_RULE.margin
    calibration_bins: int = 10
    scout_recent: int = FORM_MATCHES

    def __post_init__(self) -> None:
        min_bins, max_bins = CALIBRATION_BINS_RANGE
        if not min_bins <= self.calibration_bins <= max_bins:
            raise ValueError(f"calibration_bins must lie within {min_bins}..{max_bins}")
        if self.scout_recent < 0:
            raise ValueError("scout_recent must not be negative")
        self.rule()

    def rule(self) -> EloRule:
        return EloRule(self.elo_k, self.elo_home_adv, self.elo_mov)


def run_report(
    spark: SparkSession,
    source: str,
    folder: str,
    options: ReportOptions = ReportOptions(),
    *,
    pages: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load, validate, clean, rate and summarize match logs, writing a new run to ``folder``.

    ``source`` is passed to ``open_logs``, and ``date_formats`` to ``normalize``. Each step reads
    the table written by the previous step, so logs are parsed and rated only once.

    Args:
        pages: Also write an HTML page for every team.

    Returns:
        One row per team with its key metrics and row counts, read from the artifacts.

    Raises:
        FileNotFoundError: If ``source`` does not exist. Raised before any output is written.
    """
    loaded = promote_common_fields(open_logs(spark, source))
    with new_run(spark, folder) as out:
        log = _export_log(ingest(loaded, out), out, options, date_formats)
        with tasks_sized_for(spark, log.groups.size):
            summary = summarize(
                log,
                final_ratings(log) if options.use_elo else None,
                per_tournament=options.per_tournament,
                split_phase=options.split_phase,
                calibration_bins=options.calibration_bins,
                scout_recent=options.scout_recent,
            )
            blocks = {name: summary[name] for name in summary if name != "records"}
            artifacts = export_blocks(blocks, out)
            if pages:
                # Render from the written artifacts, except for the CSVs, which omit row positions.
                page_blocks = artifacts | {name: blocks[name] for name in SUMMARY_CSVS}
                export_pages(page_blocks, log.by, out, options.scout_recent)
    return _build_overview(log.rows, artifacts)


def _export_log(
    loaded: LoadedLogs,
    out: OutputFolder,
    options: ReportOptions,
    date_formats: Sequence[str],
) -> MatchLog:
    matches = normalize(loaded.matches, date_formats)
    log = MatchLog.of(matches, ["team_id"], loaded.tiebreak, loaded.teams)
    if options.use_elo:
        return export_matches(rate(log, options.rule()), out)
    with_forecasts = matches.withColumn("p_win_pre", parse_number("p_win_pre"))
    return export_matches(log.with_rows(with_forecasts), out)


def _build_overview(
    matches: DataFrame, artifacts: Mapping[str, DataFrame]
) -> DataFrame:
    """Union selected columns of each artifact and aggregate per team, avoiding multiple joins."""
    metric_columns = {
        "overall": ["games", "wins", "losses", "goal_diff", "win_pct"],
        "current_rating": ["current_rating"],
        "calibration": ["n AS scored", "brier"],
        "form": ["exp_wins"],
    }
    count_columns = {
        "ratings": "rating_rows",
        "opponents": "opponent_rows",
        "maps": "map_rows",
        "tournaments": "tournament_rows",
    }
    metric_dfs = [
        matches.groupBy("team_id").agg(F.count_distinct("file_id").alias("files"))
    ]
    for name, columns in metric_columns.items():
        if name in artifacts:
            metric_dfs.append(artifacts[name].selectExpr("team_id", *columns))
    for name, count_column in count_columns.items():
        if name in artifacts:
            metric_dfs.append(
                artifacts[name].groupBy("team_id").agg(row_count(count_column))
            )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    agg_exprs = [F.expr(f"max({name}) AS {name}") for name in unioned.columns[1:]]
    overview = unioned.groupBy("team_id").agg(*agg_exprs)
    return overview.fillna(
        0,
        [
            name
            for name in ("files", *count_columns.values())
            if name in overview.columns
        ],
    )
