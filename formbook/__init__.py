"""Win-loss records, Elo ratings and forecast evaluation for team match logs on Apache Spark."""

import sys

from pyspark import cloudpickle

from formbook.functions.elo import EloRule
from formbook.jobs.report import ReportOptions, run_report
from formbook.operators.cleaning import normalize
from formbook.operators.match_log import MatchLog
from formbook.operators.ratings import final_ratings, rate
from formbook.session import build_session
from formbook.sources.csv_files import load_csv_files

__all__ = [
    "EloRule",
    "MatchLog",
    "ReportOptions",
    "build_session",
    "final_ratings",
    "load_csv_files",
    "normalize",
    "rate",
    "run_report",
]

# Pickle the small amount of task-side code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
