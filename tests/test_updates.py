"""Test that incremental table updates are idempotent and recover from interruptions."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from formbook import final_ratings, rate
from formbook.cli import main
from formbook.jobs.edits import CorrectedRatings, MatchStore
from formbook.jobs.refresh import RatingRefresher
from formbook.sources.stored_table import BUCKETS, StoredTable
from tests.compare import assert_same_rows
from tests.samples import (
    add_file,
    entry,
    make_dataframe,
    interrupted,
    make_match_log,
    generate_entries,
    values,
)


def edit(
    edit_id: int, match_id: int, day: int, kind: str, team_id: int = 1, **overrides
) -> dict:
    metadata = {
        "edit_id": edit_id,
        "edited_at": datetime(2024, 1, day),
        "edit_kind": kind,
    }
    return entry(match_id, team_id, **overrides) | metadata


def recompute_ratings(spark, entries):
    return final_ratings(rate(make_match_log(spark, entries))).toArrow()


@pytest.mark.parametrize(("untouched", "compaction"), [(0, "full"), (5000, "merged")])
def test_stored_table_upserts_and_deletes_match_reference_dict(
    spark, tmp_path, untouched, compaction
):
    schema = "key string, amount long"
    rng = random.Random(0)
    snapshots = [{}, {"a": 0} | {str(rng.random()): 0 for _ in range(untouched)}]
    table = StoredTable(spark, str(tmp_path), schema, ["key"], max_changes=2)
    table.replace(make_dataframe(spark, snapshots[1].items(), schema), version=0)
    for version in range(1, 6):
        *upsert_keys, delete_key = rng.sample(["a", "b", "c", "d", None], 3)
        upserts_df = make_dataframe(
            spark, [(key, version) for key in upsert_keys], schema
        )
        table.replace(
            upserts_df,
            version,
            cleared=make_dataframe(
                spark, [(delete_key, 0), (upsert_keys[0], 0)], schema
            ),
        )
        retained_rows = {
            key: amount for key, amount in snapshots[-1].items() if key != delete_key
        }
        snapshots.append(retained_rows | dict.fromkeys(upsert_keys, version))
    table.replace(make_dataframe(spark, [("a", -1)], schema), version=5)
    for version, expected in enumerate(snapshots):
        actual = values(table.read(before=version))
        assert dict(actual) == expected and len(actual) == len(expected)
    assert (tmp_path / f"kind={compaction}/version=3").exists()


def test_single_team_lookup_reads_one_bucket(spark, tmp_path):
    schema = "team_id long, amount long"
    table = StoredTable(spark, str(tmp_path), schema, ["team_id"], bucket_by="team_id")
    for version in range(2):
        table.replace(
            spark.range(100).selectExpr("id AS team_id", f"{version}L AS amount"),
            version,
        )
    ((team_bucket,),) = spark.sql(f"SELECT pmod(hash(7L), {BUCKETS})").collect()
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name != f"bucket={team_bucket}":
            file.write_text("corrupted on purpose, so that reading it would fail")
    assert values(table.read_for(make_dataframe(spark, [(7,)], "team_id int"))) == [
        (7, 1)
    ]


def test_uncommitted_version_is_ignored_and_can_be_rewritten(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "amount long")
    writer = make_dataframe(spark, [(1,)], "amount long").write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{tmp_path}/kind=changes/version=0/attempt=first"
    )
    assert table.read().isEmpty()
    table.append(make_dataframe(spark, [(2,)], "amount long"), version=0)
    assert values(table.read()) == [(2,)]


def test_merge_handles_out_of_order_and_duplicate_edits(spark, tmp_path):
    newer_edits = [
        edit(1, 1, 9, "delete"),
        edit(2, 2, 9, " Upsert", map="New"),
        edit(3, 3, 9, "undo"),
    ]
    older_edits = [
        edit(4, 1, 2, "upsert"),
        edit(5, 2, 2, "delete"),
        edit(6, 7, 2, "upsert", 5, map=None),
    ]
    add_file(tmp_path, "match_log", [entry(1), entry(2), entry(3), entry(3)])
    add_file(tmp_path, "match_edits", newer_edits)
    main(["merge", "--tables", str(tmp_path), "--store", f"{tmp_path}/store"])
    store = MatchStore(spark, f"{tmp_path}/store")
    for edit_batch in (older_edits, newer_edits + older_edits):
        store.merge(make_dataframe(spark, edit_batch, "match_edits"))
        assert values(store.matches(), "match_id", "team_id", "origin", "map") == [
            (2, 1, "updated", "New"),
            (3, 1, "logged", "Harbour"),
            (7, 5, "inserted", None),
        ]
    assert values(store.quarantined_edits(), "edit_id") == [(3,)]


def test_corrected_ratings_match_full_recompute(spark, tmp_path):
    entries = [
        entry(1),
        entry(2, opponent="Voles"),
        entry(3, 2),
        entry(4, 3),
        entry(4, 3),
    ]
    edits = [edit(1, 2, 1, "delete"), edit(2, 3, 1, "upsert", 9, win_or_loss="L")]
    match_log_df = make_dataframe(spark, entries, "match_log")
    store = CorrectedRatings(spark, str(tmp_path))
    for _ in range(2):
        store.load(match_log_df)
        changes_df = store.correct(
            match_log_df, make_dataframe(spark, edits, "match_edits")
        )
        match_counts = values(changes_df, "team_id", "matches_before", "matches_after")
        assert match_counts == [(1, 2, 1), (2, 1, 0), (9, 0, 1)]
    corrected_entries = [entry(1), entry(3, 9, win_or_loss="L"), entry(4, 3)]
    assert_same_rows(
        store.ratings().toArrow(), recompute_ratings(spark, corrected_entries)
    )


def test_superseded_corrections_leave_no_stale_ratings(spark, tmp_path):
    entries, edits = [entry(1), entry(2, 2)], []
    match_log_df = make_dataframe(spark, entries, "match_log")
    store = CorrectedRatings(spark, str(tmp_path))
    store.load(match_log_df)
    for edit_batch, corrected_entries in [
        (
            [edit(1, 9, 1, "upsert"), edit(2, 2, 1, "upsert", 3)],
            [entry(1), entry(9), entry(2, 3)],
        ),
        (
            [edit(3, 9, 2, "delete"), edit(4, 2, 2, "upsert", 4)],
            [entry(1), entry(2, 4)],
        ),
    ]:
        edits += edit_batch
        changes_df = store.correct(
            match_log_df, make_dataframe(spark, edits, "match_edits")
        )
        assert_same_rows(
            store.ratings().toArrow(), recompute_ratings(spark, corrected_entries)
        )
    assert values(changes_df, "team_id", "matches_before", "matches_after") == [
        (2, 1, 0),
        (4, 0, 1),
    ]


def test_late_or_undated_match_replays_only_subsequent_matches(spark, tmp_path):
    def make_dated_entry(day: int, opponent: str | None = "Otters") -> dict:
        return entry(
            day,
            date=f"2025-03-{day}",
            opponent=opponent,
            win_or_loss="WL"[day % 3 == 0],
        )

    initial_entries = [
        make_dated_entry(day, ["Otters", "Voles", None][day % 3])
        for day in range(1, 21)
    ]
    loads = [
        [*initial_entries, make_dated_entry(22, "Herons"), make_dated_entry(23)],
        [make_dated_entry(21), entry(99, date=None)],
        [make_dated_entry(25)],
    ]
    refresher = RatingRefresher(spark, str(tmp_path))
    for load_no, load in enumerate(loads, 1):
        refresher.apply_load(load_no, make_dataframe(spark, load, "match_log"))
    history = values(
        refresher.history(), "load_no", "matches", "late_matches", "replayed_matches"
    )
    assert history == [(1, 22, 0, 0), (2, 24, 1, 2), (3, 25, 1, 1)]
    assert_same_rows(
        refresher.ratings().toArrow(), recompute_ratings(spark, sum(loads, []))
    )


def test_rating_refresh_handles_late_matches_retries_and_interruption(spark, tmp_path):
    entries = generate_entries(200) + [
        entry(900, 77, date="2024-10-01"),
        entry(901, 77),
    ]
    first_load = [match for match in entries if match["match_id"] % 2 == 0]
    second_load_df = make_dataframe(
        spark, [match for match in entries if match["match_id"] % 2], "match_log"
    )
    add_file(tmp_path, "match_log", first_load)
    store_path = f"{tmp_path}/store"
    main(
        [
            "refresh",
            "--load",
            f"{tmp_path}/match_log.parquet",
            "--load-no",
            "1",
            "--store",
            store_path,
        ]
    )

    refresher = RatingRefresher(spark, store_path)
    with interrupted("loads", version=2), pytest.raises(InterruptedError):
        refresher.apply_load(2, second_load_df)
    with pytest.raises(ValueError, match="load 2 was interrupted"):
        refresher.apply_load(3, second_load_df)
    for _ in range(2):
        refresher.apply_load(2, second_load_df)
    assert_same_rows(refresher.ratings().toArrow(), recompute_ratings(spark, entries))
    late_counts = dict(
        values(refresher.history().filter("load_no = 2"), "team_id", "late_matches")
    )
    assert late_counts[1] > 0 and late_counts[77] == 0
