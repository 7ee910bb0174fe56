"""The ``formbook`` CLI for running reports, named queries, streaming jobs and updates."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from formbook.functions.elo import MARGIN_MODES
from formbook.jobs.edits import MatchStore
from formbook.jobs.ingest import archive_logs
from formbook.jobs.refresh import RatingRefresher
from formbook.jobs.report import ReportOptions, run_report
from formbook.plans.catalog import get_queries_by_name
from formbook.session import build_session
from formbook.sources.artifacts import current_run
from formbook.sources.tables import read_table, scan_parquet, table_path
from formbook.streaming import forecasts, matches, uploads
from formbook.streaming.job import read_parquet_stream

STREAM_JOBS = {
    "match-ingest": matches.MatchIngest,
    "opponent-records": matches.OpponentRecords,
    "live-ratings": matches.LiveRatings,
    "opponent-scouting": matches.LiveScouting,
    "daily-league-results": matches.DailyLeagueResults,
    "play-sessions": matches.PlaySessions,
    "csv-uploads": uploads.UploadIntake,
    "sliding-brier": forecasts.SlidingBrier,
    "forecast-settlement": forecasts.ForecastSettlement,
}
_MAX_LISTED_PAGES = 5


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with an error on invalid options or missing or malformed input."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("formbook").setLevel(logging.INFO)
    try:
        args.run(args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="formbook", description="Analyze match logs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    out_help = "write the result as Parquet to this new folder, instead of showing its first rows"

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    report = add_command("report", _run_report)
    toggle = argparse.BooleanOptionalAction
    report.add_argument(
        "--input", required=True, help="CSV files, or a .parquet table of uploads"
    )
    report.add_argument("--out", default="out", help="the folder for all artifacts")
    report.add_argument(
        "--pages", action=toggle, default=True, help="write an HTML page per team"
    )
    report.add_argument(
        "--date-format", action="append", help="also read dates like MM/dd/yyyy"
    )
    report.add_argument(
        "--per-tournament", action=toggle, help="break results down by tournament"
    )
    report.add_argument(
        "--split-phase", action=toggle, help="compare group and knockout games"
    )
    report.add_argument("--use-elo", action=toggle, help="rate the matches")
    report.add_argument("--elo-k", type=float, help="the size of a rating step")
    report.add_argument(
        "--elo-home-adv", type=float, help="the rating points of playing at home"
    )
    report.add_argument(
        "--elo-mov", choices=MARGIN_MODES, help="scale steps by the goal margin"
    )
    report.add_argument(
        "--calibration-bins", type=int, help="the number of reliability bins"
    )
    report.add_argument(
        "--scout-recent", type=int, help="how many last matches scouting covers"
    )

    archive = add_command("archive", _run_archive)
    archive.add_argument(
        "--input", required=True, help="CSV files, or a .parquet table of uploads"
    )
    archive.add_argument(
        "--out", required=True, help="the folder for the cleaned match table"
    )

    add_command("list", _list_queries)
    query = add_command("query", _run_query)
    query.add_argument(
        "name",
        choices=get_queries_by_name(),
        metavar="name",
        help="see 'formbook list'",
    )
    query.add_argument("--tables", required=True, help="the folder of the input tables")
    query.add_argument("--out", help=out_help)

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--tables", required=True, help="the folder whose tables receive new files"
    )
    stream.add_argument(
        "--store", required=True, help="the folder of the job's state and results"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    refresh = add_command("refresh", _run_refresh)
    refresh.add_argument(
        "--load", required=True, help="Parquet files of new match entries"
    )
    refresh.add_argument(
        "--load-no", required=True, type=int, help="the load's rising number"
    )
    refresh.add_argument(
        "--store", required=True, help="the folder of the stored ratings"
    )

    merge = add_command("merge", _run_merge)
    merge.add_argument(
        "--tables", required=True, help="the folder of match_log and match_edits"
    )
    merge.add_argument(
        "--store", required=True, help="the folder of the stored matches"
    )
    return parser


def _get_or_create_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(master=args.master)


def _run_report(args: argparse.Namespace) -> None:
    """Load, clean, rate and summarize CSV logs, and write tables and HTML pages."""
    overrides = {
        field.name: getattr(args, field.name) for field in fields(ReportOptions)
    }
    options = ReportOptions(
        **{name: value for name, value in overrides.items() if value is not None}
    )
    spark = _get_or_create_session(args)
    formats = args.date_format or ()
    run_report(
        spark, args.input, args.out, options, pages=args.pages, date_formats=formats
    ).show()
    run_dir = current_run(spark, args.out)
    print(f"Report written to {run_dir}")
    if args.pages:
        page_index = spark.read.parquet(f"{run_dir}/page_index.parquet").filter(
            "page = 1"
        )
        for page in page_index.orderBy("team_id").take(_MAX_LISTED_PAGES):
            print(f"Page of team {page.team_id}: {run_dir}/pages/{page.path}")
        print(f"All pages are listed in {run_dir}/page_index.parquet")


def _run_archive(args: argparse.Namespace) -> None:
    """Clean CSV logs with any headers into one Parquet table that keeps their extra columns."""
    spark = _get_or_create_session(args)
    archive_logs(spark, args.input, args.out)
    print(f"Matches written to {current_run(spark, args.out)}/matches.parquet")


def _list_queries(args: argparse.Namespace) -> None:
    """List all queries and their descriptions."""
    lines = [
        f"{name:<28} {query.__doc__}\n"
        for name, query in sorted(get_queries_by_name().items())
    ]
    print("".join(lines), end="")


def _run_query(args: argparse.Namespace) -> None:
    """Run a named query over a folder of input tables."""
    result = get_queries_by_name()[args.name](_get_or_create_session(args), args.tables)
    if args.out is None:
        result.show()
    else:
        result.write.parquet(args.out)


def _run_stream(args: argparse.Namespace) -> None:
    """Process the files that have arrived since the job last ran."""
    spark = _get_or_create_session(args)
    job_cls = STREAM_JOBS[args.job]
    job = job_cls(
        spark,
        args.store,
        *(read_table(spark, args.tables, name) for name in job_cls.lookups),
    )
    streams = [
        read_parquet_stream(spark, table_path(args.tables, name), name)
        for name in job.reads
    ]
    job.start(*streams, every=args.every).awaitTermination()
    job.table().show()


def _run_refresh(args: argparse.Namespace) -> None:
    """Update stored ratings with one incremental load of matches."""
    spark = _get_or_create_session(args)
    refresher = RatingRefresher(spark, args.store)
    refresher.apply_load(args.load_no, scan_parquet(spark, args.load, "match_log"))
    refresher.history().filter(f"load_no = {args.load_no}").show()


def _run_merge(args: argparse.Namespace) -> None:
    """Merge a change feed into the match store, initializing it from the log on the first run."""
    spark = _get_or_create_session(args)
    store = MatchStore(spark, args.store)
    store.load(read_table(spark, args.tables, "match_log"))
    store.merge(read_table(spark, args.tables, "match_edits"))
    store.matches().groupBy("origin").count().show()
