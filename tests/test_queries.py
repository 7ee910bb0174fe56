"""Tests of every named query against its reference SQL on shared, edge-case and empty tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from formbook.plans.catalog import get_queries_by_name
from formbook.session import changed_settings
from formbook.sources.schemas import RAW_COLUMNS, TABLE_SCHEMAS
from tests.compare import assert_same_rows, run_sql, get_reference_sql
from tests.samples import (
    HEADER,
    add_file,
    make_csv_line,
    entry,
    generate_entries,
    run_cases,
)

QUERIES = get_queries_by_name()
QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture(scope="module")
def awkward_tables(spark, tmp_path_factory) -> str:
    """Write synthetic tables with nulls, invalid values, duplicates, ties and orphaned keys."""
    folder = tmp_path_factory.mktemp("awkward")
    rng = random.Random(1)
    base_time = datetime(2025, 3, 1, 12)
    entries = generate_entries(400) + [entry(900, 50, **dict.fromkeys(RAW_COLUMNS))] * 3
    contents = [
        None,
        "",
        HEADER,
        f"{HEADER},ot\n{make_csv_line()},no",
        f"{HEADER}\r\n{make_csv_line(map='NA')}\r\n\r\n{make_csv_line()},extra\r\n2025-01-05,2",
        f"\ufeff{HEADER},p_win_pre\n{make_csv_line()},0.625\n{make_csv_line(win_or_loss='l')}, 1.5 \n",
    ]
    edits = [
        {
            **rng.choice(entries),
            "edit_id": edit_id,
            "match_id": rng.randrange(370, 420),
            "edited_at": base_time + timedelta(seconds=rng.randrange(3)),
            "edit_kind": rng.choice(["upsert", " UPSERT", "Delete\t", "undo", None]),
        }
        for edit_id in range(80)
    ]
    edge_cases = [0.0, 0.3, 0.7, 1.0, 1.2, NAN, INFINITY, None]
    forecasts = [
        (
            forecast_id,
            rng.choice([match["match_id"]] * 8 + [None, -1]),
            rng.choice(["oracle", "oracle", "Oracle", "Unknown", None]),
            match["logged_at"] - timedelta(hours=rng.choice([-1, 0, 1, 1, 168, 169])),
            rng.choice([rng.random(), rng.random(), *edge_cases]),
            rng.choice([0.0, 0.0, 1.0, 1.0, 0.5, NAN, None]),
        )
        for forecast_id, match in enumerate(rng.choices(entries[:60], k=300))
    ]
    ratings = [1500.0, 1320.5, -40.0, 1e300, NAN, -INFINITY, None]
    scores = [0.0, 0.5, 1.0, 3.0, NAN, None]
    tables = {
        "match_log": entries,
        "match_files": [
            (
                file_id,
                rng.randrange(4),
                rng.choice(["a.csv", "A.csv"]),
                base_time,
                content,
            )
            for file_id, content in enumerate(contents * 3)
        ],
        "match_edits": edits + edits[:5],
        "forecasts": forecasts + forecasts[:9],
        "pairings": [
            (
                pairing_id,
                rng.choice([1, 2, 3, 50, 77]),
                rng.choice(["Otters", "otters", "team_player", "", None]),
                rng.choice(["h", " Away", "@", None]),
                rng.choice(
                    [None, base_time, datetime(2024, 9, 10), datetime(2030, 1, 1)]
                ),
            )
            for pairing_id in range(60)
        ],
        "rating_pairs": [
            (pair_id, *rng.choices(ratings, k=2), *rng.choices(scores, k=2))
            for pair_id in range(60)
        ],
        "report_requests": [
            (
                request_id,
                rng.choice([1, 1, 2, 50, 77]),
                *rng.choices([True, False, None], k=3),
                *rng.choices([None, None, None, 0.0, 32.5, 400.0, 401.0, NAN], k=2),
                rng.choice([None, None, "none", "simple", "simple", "Simple"]),
                rng.choice([None, None, 1, 2, 7, 50]),
                rng.choice([None, None, -1, 0, 3, 5000]),
            )
            for request_id in range(60)
        ],
        "teams": [
            (
                team,
                None,
                rng.choice(["North", "All", None]),
                *rng.choices([*range(9), None], k=2),
            )
            for team in [*range(1, 11), 50, 60]
        ],
        "opponent_roster": [
            (2, "Otters", "master"),
            (1, "Otters", None),
            (3, "Herons", "novice"),
        ],
    }
    for name, rows in tables.items():
        add_file(folder, name, rows)
    return str(folder)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        add_file(folder, name, [])
    return str(folder)


def run_queries(spark, request, folder: str):
    return run_cases(
        spark, request, lambda name: QUERIES[name](spark, folder).toArrow()
    )


@pytest.fixture(scope="module")
def on_small(spark, request, small_tables):
    return run_queries(spark, request, small_tables)


@pytest.fixture(scope="module")
def on_awkward(spark, request, awkward_tables):
    with changed_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        return run_queries(spark, request, awkward_tables)


@pytest.fixture(scope="module")
def on_empty(spark, request, empty_tables):
    return run_queries(spark, request, empty_tables)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(on_small, small_tables, name):
    assert on_small[name].result().num_rows > 0
    assert_same_rows(
        on_small[name].result(), run_sql(get_reference_sql(name), small_tables)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases_in_non_utc_time_zone(
    on_awkward, awkward_tables, name
):
    assert_same_rows(
        on_awkward[name].result(), run_sql(get_reference_sql(name), awkward_tables)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(on_empty, empty_tables, name):
    if name in QUERIES_WITH_SQL:
        assert_same_rows(
            on_empty[name].result(), run_sql(get_reference_sql(name), empty_tables)
        )
    else:
        assert on_empty[name].result().num_rows == 0
