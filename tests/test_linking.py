"""Tests of name resolution and connected components against brute force. All names are synthetic."""

from __future__ import annotations

import random
import unicodedata

import pytest

from formbook.operators.components import connected_components
from formbook.operators.names import resolve_opponents
from formbook.plans.records import record_by_roster_opponent
from formbook.session import changed_settings
from tests.samples import add_file, entry, make_dataframe, values


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def normalize_name(name: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", name).lower().split())


@pytest.mark.parametrize("max_edits", [0, 2])
def test_name_resolution_matches_brute_force(spark, max_edits):
    rng = random.Random(0)

    def random_name() -> str:
        return "".join(rng.choices("aabbC 🦦", k=rng.randrange(10)))

    roster = list(
        enumerate(
            [random_name() for _ in range(60)] + ["René Rovers", "René Rovers"], -5
        )
    )
    raw_names = {random_name() for _ in range(600)} | {
        " RENÉ\t rovers",
        "Ｒene Rover",
        "x" * 5000,
    }
    expected = []
    for name in sorted(raw_names):
        nearest = sorted(
            (edit_distance(normalize_name(name), normalize_name(roster_name)), id_)
            for id_, roster_name in roster
        )
        (distance, id_), is_ambiguous = nearest[0], nearest[0][0] == nearest[1][0]
        best_match = (
            (id_, distance, is_ambiguous)
            if distance <= max_edits
            else (None, None, False)
        )
        expected.append((name, 3, 2, *best_match))

    match_rows = [(team, name) for name in [*raw_names, None] for team in (1, 1, 2)]
    resolved_df = resolve_opponents(
        make_dataframe(spark, match_rows, "team_id long, opponent string"),
        make_dataframe(spark, roster, "opponent_roster"),
        max_edits,
    )
    assert values(resolved_df.drop("opponent_name")) == expected


def test_records_merge_only_unambiguous_misspellings(spark, tmp_path):
    raw_names = ["Otters", " OTERS", "Ottres", "Voles", "Holes", "Badgers", "", None]
    add_file(
        tmp_path,
        "match_log",
        [entry(i, opponent=name) for i, name in enumerate(raw_names)] * 2,
    )
    add_file(tmp_path, "opponent_roster", enumerate(["Otters", "Voles", "Moles"]))
    assert values(
        record_by_roster_opponent(spark, str(tmp_path)), "opponent", "games"
    ) == [
        ("", 2),
        ("Badgers", 2),
        ("Holes", 2),
        ("Otters", 6),
        ("Voles", 2),
    ]


@pytest.mark.parametrize("batch_rows", ["10000", "1"])
def test_connected_components_handles_chains_and_stars_regardless_of_batch_size(
    spark, batch_rows
):
    chain = random.Random(0).sample(range(1500), 1500)
    star = range(2000, 2300)
    edges = [*zip(chain, chain[1:]), *((2050, node) for node in star)]
    edges += [(-1, -2), (-2, -1), (7, None), (5000, 5000)]
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        labels = connected_components(
            make_dataframe(spark, edges, "a long, b long")
        ).collect()
    members: dict[int, set[int]] = {}
    for node, component in labels:
        members.setdefault(component, set()).add(node)
    assert sorted(members.values(), key=min) == [{-1, -2}, set(chain), set(star)]
    assert all(component in nodes for component, nodes in members.items())
