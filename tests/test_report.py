"""End-to-end tests for the report, its HTML pages and the CLI."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from formbook import run_report
from formbook.cli import main
from formbook.plans.catalog import get_queries_by_name
from tests.samples import HEADER, make_csv_line, entry, values


@pytest.fixture
def season(tmp_path) -> str:
    # This synthetic opponent name contains markup to test HTML escaping.
    loss_line = make_csv_line(opponent="<b>V&V</b>", win_or_loss="L", home_or_away="A")
    earlier_win_line = make_csv_line(date="28.02.2025")
    (tmp_path / "season.csv").write_text(
        f"{HEADER},p_win_pre\n{loss_line},0.3\n{earlier_win_line},0.9\n"
    )
    return str(tmp_path / "season.csv")


def test_empty_log_produces_zero_totals_and_html_page(spark, tmp_path):
    (tmp_path / "log.csv").write_text(HEADER)
    overview_df = run_report(
        spark, f"{tmp_path}/log.csv", f"{tmp_path}/out", pages=True
    )
    assert values(overview_df, "team_id", "games", "wins", "goal_diff", "win_pct") == [
        (0, 0, 0, 0, 0)
    ]
    assert [page.name for page in tmp_path.rglob("*.html")] == ["team-0.html"]


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["--input", "absent.csv"], "input not found"),
        (["--input", "any.csv", "--calibration-bins", "1"], "calibration_bins"),
        (["--input", "any.csv", "--scout-recent", "-1"], "scout_recent"),
        (["--input", "any.csv", "--elo-mov", "fancy"], "invalid choice"),
    ],
)
def test_invalid_arguments_fail_before_writing_output(
    spark, tmp_path, capsys, options, message
):
    with pytest.raises(SystemExit):
        main(["report", "--out", str(tmp_path / "out"), *options])
    assert message in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_queries_can_be_listed_and_run_by_name(spark, small_tables, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_queries_by_name())
    main(
        [
            "query",
            "forecast_brier",
            "--tables",
            small_tables,
            "--out",
            str(tmp_path / "scores"),
        ]
    )
    assert "brier" in spark.read.parquet(str(tmp_path / "scores")).columns
