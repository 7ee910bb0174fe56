"""Tests for loading CSV logs and writing CSV artifacts. All malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime

import pytest

from formbook import load_csv_files
from formbook.jobs.ingest import archive_logs, promote_common_fields
from formbook.session import changed_settings
from formbook.sources.schemas import NULL_TOKENS, RAW_COLUMNS
from formbook.sources.uploads import EXTRAS, validate_headers, load_uploads
from tests.samples import HEADER, make_csv_line, make_dataframe, values

EDGE_CASE_NAMES = [
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    " pad ",
    "é",
]


def uploads(spark, *contents):
    uploaded_at = datetime(2025, 1, 1)
    rows = [
        (file_id, 1, "log.csv", uploaded_at, content)
        for file_id, content in enumerate(contents)
    ]
    return make_dataframe(spark, rows, "match_files")


def test_headers_are_validated_per_file(spark):
    files_df = uploads(
        spark,
        f"\ufeff \t\r\n{HEADER},notes,notes\r\n",
        ",".join(f'"{name}"' for name in reversed(RAW_COLUMNS)),
        HEADER.replace("map", "Map").replace(",ot,", ", ot,"),
        f"{HEADER},score,date",
        None,
    )
    assert values(
        validate_headers(files_df), "file_id", "accepted", "missing", "repeated"
    ) == [
        (0, True, "", ""),
        (1, True, "", ""),
        (2, False, "map,ot", ""),
        (3, False, "", "date,score"),
        (4, False, HEADER, ""),
    ]


def test_load_uploads_round_trips_csv_writer_output(spark):
    rng, contents, expected = random.Random(0), [], []
    for file_id in range(20):
        header = rng.sample(RAW_COLUMNS, len(RAW_COLUMNS))
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n"])
        writer = csv.DictWriter(
            buffer, header, quoting=quoting, lineterminator=line_ending
        )
        writer.writeheader()
        for record_no in range(1, 10):
            sample_values = [
                *EDGE_CASE_NAMES,
                "plain",
                "",
                "N/A",
                " NA",
                'long "note", ' * 2000,
            ]
            record = {name: rng.choice(sample_values) for name in RAW_COLUMNS}
            writer.writerow(record)
            fields = (
                None if field in NULL_TOKENS else field for field in record.values()
            )
            expected.append((file_id, record_no, 1, *fields))
        contents.append(buffer.getvalue())
    assert (
        values(load_uploads(uploads(spark, *contents)).matches.drop(EXTRAS)) == expected
    )


@pytest.mark.parametrize("note", ["x", "two\nlines"])
def test_csv_load_preserves_extra_columns_partition_columns_and_row_order(
    spark, tmp_path, note
):
    overlong_line = make_csv_line() + ",y,z"
    lines = [
        make_csv_line(map='"a,b"') + f',"{note}"',
        "",
        overlong_line,
        make_csv_line(map="NULL"),
        "2025-01-01",
    ]
    (tmp_path / "logs/team_id=7").mkdir(parents=True)
    (tmp_path / "logs/team_id=7/my log [1].csv").write_text(
        "\n".join([f"{HEADER},my.note", *lines])
    )
    loaded = promote_common_fields(load_csv_files(spark, f"{tmp_path}/logs"))
    sorted_df = loaded.matches.orderBy(*loaded.tiebreak).select(
        "team_id", "map", "`my.note`"
    )
    assert sorted_df.collect() == [(7, "a,b", note), (7, None, None), (7, None, None)]
    assert values(loaded.quarantined, "overlong_record") == [(overlong_line,)]


@pytest.mark.parametrize("name", ["Zoë", "Zoë\nand co"])
def test_loads_spreadsheet_csv_with_bom_and_crlf(spark, tmp_path, name):
    content = HEADER + "\r\n" + make_csv_line(opponent=f'"{name}"') + "\r\n \t\r\n"
    (tmp_path / "log.csv").write_bytes(content.encode("utf-8-sig"))
    matches_df = load_csv_files(spark, str(tmp_path / "log.csv")).matches
    assert values(matches_df, "date", "opponent", "shots_against") == [
        ("2025-03-01", name, "5")
    ]


@pytest.mark.parametrize(
    ("header", "fault"),
    [(HEADER.replace(",ot,", ","), "missing"), (f"{HEADER},ot", "repeated")],
)
def test_single_csv_file_with_missing_or_duplicate_column_raises(
    spark, tmp_path, header, fault
):
    (tmp_path / "log.csv").write_text(header + "\n")
    with pytest.raises(ValueError, match=f"{fault}: ot$"):
        load_csv_files(spark, str(tmp_path / "log.csv"))


def test_large_file_is_split_into_partitions_and_preserves_row_order(spark, tmp_path):
    lines = [make_csv_line(game_no=str(game_no), map='"a,b"') for game_no in range(400)]
    (tmp_path / "log.csv").write_text("\n".join([HEADER, *lines]))
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        loaded = load_csv_files(spark, str(tmp_path))
        actual = values(loaded.matches, *loaded.tiebreak, "game_no")
    assert [int(row[-1]) for row in actual] == list(range(400))
    assert len({offset for _, offset, _, _ in actual}) > 4


def test_archive_preserves_extra_columns_from_files_and_uploads(spark, tmp_path):
    contents = [
        f"note,{HEADER},,Note,note,phase\nfirst,{make_csv_line()},N/A, b\n",
        f"{HEADER}\n2025-1-2",
    ]
    uploads(spark, *contents).write.parquet(f"{tmp_path}/uploads.parquet")
    (tmp_path / "files").mkdir()
    for file_id, content in enumerate(contents):
        (tmp_path / f"files/{file_id}.csv").write_text(content)
    for source in ("uploads.parquet", "files"):
        archived_df = archive_logs(spark, f"{tmp_path}/{source}", f"{tmp_path}/out")
        assert values(archived_df, "goal_diff", "phase", EXTRAS) == [
            (
                2,
                "Group",
                [("note", "first"), ("", None), ("Note", " b"), ("note", None)],
            ),
            (None, "Group", []),
        ]
