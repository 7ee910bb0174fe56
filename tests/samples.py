"""Small synthetic test datasets and helpers for running jobs on them."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formbook import MatchLog, normalize
from formbook.sources.schemas import RAW_COLUMNS, TABLE_SCHEMAS
from formbook.sources.stored_table import StoredTable

HEADER = ",".join(RAW_COLUMNS)
HOME_WIN = {
    "date": "2025-03-01",
    "tournament_no": "1",
    "round": "Group",
    "game_no": "1",
    "map": "Harbour",
    "opponent": "Otters",
    "home_or_away": "H",
    "win_or_loss": "W",
    "ot": "no",
    "score": "3-1",
    "goals_for": "3",
    "goals_against": "1",
    "player_1_goals": "2",
    "player_2_goals": "1",
    "shots_for": "9",
    "shots_against": "5",
}


def entry(match_id: int, team_id: int = 1, **changes: object) -> dict:
    """Build a raw match entry that defaults to a home win, with ``changes`` overriding fields."""
    metadata = {
        "match_id": match_id,
        "team_id": team_id,
        "logged_at": datetime(2025, 3, 1, 20),
    }
    return {**metadata, **HOME_WIN, **changes}


def make_csv_line(**changes: str) -> str:
    return ",".join({**HOME_WIN, **changes}.values())


def generate_entries(count: int, seed: int = 0, teams: int = 12) -> list[dict]:
    """Generate entries with nulls, invalid values, duplicates and skew (over a third are team 1)."""
    rng = random.Random(seed)

    def maybe_corrupt(value: object) -> str | None:
        return (
            rng.choice([None, "", "?", f" {value}\t"])
            if rng.random() < 0.08
            else str(value)
        )

    entries = []
    for match_id in range(count):
        played_at = datetime(2024, 9, 1) + timedelta(days=rng.randrange(0, 450, 9))
        p1_goals = rng.randrange(4)
        p2_goals = rng.randrange(3)
        goals_against = rng.randrange(5)
        fields = {
            "date": played_at.date(),
            "tournament_no": played_at.month,
            "round": rng.choice(["Group", "Group", "Pool", "sf", "Final"]),
            "game_no": rng.randrange(1, 12),
            "map": rng.choice(["Harbour", "harbour", "Old, Mill", "Back\\slash"]),
            "opponent": rng.choice(
                ["Otters", "Herons", "Voles", 'The "Newts"', "team_player"]
            ),
            "home_or_away": rng.choice(["H", "away", "Home", "A", "neutral"]),
            "win_or_loss": (
                "W"
                if p1_goals + p2_goals + rng.random() > goals_against + 0.5
                else "loss"
            ),
            "ot": rng.choice(["no", "N", "yes"]),
            "score": f"{p1_goals + p2_goals}-{goals_against}",
            "goals_for": p1_goals + p2_goals,
            "goals_against": goals_against,
            "player_1_goals": p1_goals,
            "player_2_goals": f"{p2_goals}.0",
            "shots_for": rng.randrange(2, 15),
            "shots_against": rng.randrange(2, 15),
        }
        logged_at = played_at + timedelta(
            minutes=10 * rng.choice([*range(12), 9000, 30000])
        )
        team_id = 1 if rng.random() < 0.35 else rng.randrange(2, teams + 1)
        raw_fields = {name: maybe_corrupt(value) for name, value in fields.items()}
        entries.append(entry(match_id, team_id, logged_at=logged_at, **raw_fields))
    return entries + rng.choices(entries, k=count // 25)


def make_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples; ``schema`` is DDL or an input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    ddl = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(ddl)
    )


def make_match_log(spark: SparkSession, entries: Iterable[Mapping]) -> MatchLog:
    return MatchLog.of(normalize(make_dataframe(spark, entries, "match_log")))


def add_file(folder: Path, table: str, rows: Iterable[Mapping | Sequence]) -> None:
    """Add one Parquet file to an input table in ``folder``."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, table),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


@contextmanager
def interrupted(table: str, version: int) -> Iterator[None]:
    """Raise ``InterruptedError`` just before a job writes the given version of ``table``."""
    original_write = StoredTable._write

    def write_or_raise(
        self: StoredTable, df: DataFrame, kind: str, write_version: int
    ) -> None:
        if self._path.endswith(f"/{table}") and write_version == version:
            raise InterruptedError
        original_write(self, df, kind, write_version)

    with patch.object(StoredTable, "_write", write_or_raise):
        yield


def run_cases(
    spark: SparkSession,
    request: pytest.FixtureRequest,
    run_case: Callable[[str], object],
) -> dict[str, Future]:
    """Call ``run_case`` concurrently with the ``name`` of each selected test using this fixture.

    Jobs this small spend most of their time waiting, so concurrency speeds up the suite severalfold.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(run_case), name)
            for name in names
        }
