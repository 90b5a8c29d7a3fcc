"""All JSON in this file, including the malformed lines, is synthetic test data."""

import gzip
import json
import os
import random
from unittest.mock import patch

import pytest

from playmart.cli import main
from playmart.plans.staging import (
    FILE_LOADS,
    load_mapped,
    load_files_atomically,
    refused_lines,
)
from playmart.schema import STAGING_EVENTS, STAGING_SONGS, TRACED_EVENTS, TableSpec
from playmart.sources import listing, store
from playmart.sources.lines import assign_line_numbers, read_lines, read_small_files
from playmart.sources.mapping import event_paths, paths_by_name
from playmart.sources.records import parse_json_objects, parse_lines
from playmart.warehouse import RefusedRows, materialize
from tests.helpers import SimulatedCrash, row_multiset, crash_before_commit, make_df


def make_lines_df(spark, lines):
    return make_df(
        spark,
        [("f", line_no, line) for line_no, line in enumerate(lines)],
        "event_lines",
    )


def parse(spark, lines, spec=STAGING_EVENTS, paths=None):
    parsed_df = parse_lines(
        make_lines_df(spark, lines), spec, paths or event_paths(spark)
    )
    return parsed_df.orderBy("line_no").collect()


def test_casts_valid_values_to_column_types(spark):
    cases = [
        ('{"userId": 7}', "user_id", 7),
        ('{"userId": "-7"}', "user_id", -7),
        ('{"userId": ""}', "user_id", None),
        ('{"userId": null}', "user_id", None),
        ('{"UserId": 7, "user_id": 7, "x": {"userId": 7}}', "user_id", None),
        ('{"\\u0075serId": 9223372036854775807}', "user_id", 2**63 - 1),
        ('{"length": "1e2"}', "length", 100.0),
        ('{"length": 3}', "length", 3.0),
        ('{"song": " \\u00e9\\n\\ud83d\\ude00"}', "song", " é\n😀"),
        ('{"song": "[1]"}', "song", "[1]"),
        ('{"song": "3.0E7"}', "song", "3.0E7"),
        ('{"song": ""}', "song", ""),
        ('{"song": 1999}', "song", "1999"),
        ('{"song": 12.0}', "song", "12.0"),
        ('{"song": 30000000.5}', "song", "30000000.5"),
        ('{"length": 10.1, "song": 10.10}', "song", "10.10"),
        ('{"song" : 1e3}', "song", "1e3"),
        ('{"song": false}', "song", "false"),
        (' \t{"method": "éé"}\r', "method", "éé"),
    ]
    rows = parse(spark, [line for line, _, _ in cases])
    actual = [
        (row.refusal, row[column])
        for row, (_, column, _) in zip(rows, cases, strict=True)
    ]
    assert actual == [(None, value) for _, _, value in cases]


def test_rejected_rows_report_first_invalid_column(spark):
    cases = {
        '{"userId": "x"}': ("user_id", "bad_value"),
        '{"userId": 7.0}': ("user_id", "bad_value"),
        '{"userId": 1e3}': ("user_id", "bad_value"),
        '{"userId": "+7"}': ("user_id", "bad_value"),
        '{"userId": "7\\n"}': ("user_id", "bad_value"),
        '{"userId": true}': ("user_id", "bad_value"),
        '{"status": 2147483648}': ("status", "bad_value"),
        '{"length": "NaN"}': ("length", "bad_value"),
        '{"length": 1e999}': ("length", "bad_value"),
        '{"length": "1e999"}': ("length", "bad_value"),
        '{"song": [1]}': ("song", "bad_value"),
        '{"song": {}}': ("song", "bad_value"),
        '{"song": {"twice": 1, "twice": 2}}': ("song", "bad_value"),
        '{"method": "PATCH"}': ("method", "too_long"),
        '{"userId": "x", "gender": "é"}': ("gender", "too_long"),
    }
    rows = parse(spark, list(cases))
    assert {row.refusal.line: tuple(row.refusal[:2]) for row in rows} == cases


def is_json_object(text: str) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_malformed_line_detection_matches_strict_json_parser(spark):
    rng = random.Random(5)
    valid = (
        '{"song": "a\\"b", "ts": -12, "extra": [1.5, {"deep": null}], "level": "free"}'
    )
    lines = [
        "null",
        "7",
        '""',
        "[]",
        f"[{valid}]",
        valid + valid,
        f"{valid},{valid}",
        valid + "] x",
    ]
    lines += [
        valid + "]}",
        valid + ",",
        "{'a': 1}",
        '{"a": NaN}',
        "{a: 1}",
        '{"a": 1} // note',
    ]
    for _ in range(6000):
        characters = list(valid)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(characters) + 1)
            characters[pos : pos + rng.randint(0, 1)] = rng.choice(
                [*'{}[]",:\\\t 0.e-x', ""]
            )
        lines.append("".join(characters))
    expected = {line for line in lines if is_json_object(line)}
    assert 100 < len(expected) < len(set(lines)) / 2

    rows = parse(spark, lines)
    well_formed = {
        lines[r.line_no]
        for r in rows
        if not r.refusal or r.refusal.reason != "malformed"
    }
    assert len(rows) == len(lines)
    assert well_formed == expected
    assert {
        line
        for (line,) in row_multiset(
            parse_json_objects(make_lines_df(spark, lines)), "line"
        )
    } == expected


def test_only_json_whitespace_counts_as_blank(spark):
    assert [row.line_no for row in parse(spark, ["", " \t\r", " ", "\f"])] == [2, 3]


def test_json_paths_extract_from_nested_objects_and_arrays(spark):
    spec = TableSpec.of(
        "t", "second int, quoted string, lower string, upper string, first string"
    )
    paths = ["$.a.b[1]", "$['odd. key']['x y']", "$.k", "$['K']", "$.a.b[0]"]
    lines = [
        '{"a": {"b": [null, 2]}, "odd. key": {"x y": "z"}, "k": "small", "K": "big"}',
        '{"a": "{\\"b\\": [1, 2]}"}',
        '{"a": {"b": ["null"]}}',
        '{"a": {"b": [[1]]}}',
    ]
    *valid_rows, nested_row = parse(spark, lines, spec, paths)
    assert [(*row[:5], row.refusal) for row in valid_rows] == [
        (2, "z", "small", "big", None, None),
        (None, None, None, None, None, None),
        (None, None, None, None, "null", None),
    ]
    assert nested_row.refusal[:2] == ("first", "bad_value")


def test_keys_match_column_names_case_sensitively(spark):
    lines = ['{"Title": "x", "year": 1999}', '{"year": 40000}']
    wrong_case, out_of_range = parse(
        spark, lines, STAGING_SONGS, paths_by_name(STAGING_SONGS)
    )
    assert (wrong_case.title, wrong_case.year, wrong_case.refusal) == (None, 1999, None)
    assert out_of_range.refusal[:2] == ("year", "bad_value")


@pytest.mark.parametrize(
    "last_paths", [[], ["$.a", "$.b"], ["userId"], ["$.a[*]"], ["$"], [7]]
)
def test_invalid_mapping_raises_before_reading_data(spark, last_paths):
    with pytest.raises(ValueError, match="path"):
        parse_lines(None, STAGING_EVENTS, event_paths(spark)[:-1] + last_paths)


@pytest.fixture
def log_folder(tmp_path):
    log_dir = tmp_path / "raw files" / "log_data"
    (log_dir / "2025" / "0 1").mkdir(parents=True)
    (log_dir / "empty folder").mkdir()
    (log_dir / "2025" / "0 1" / "a+b%20.json").write_bytes(b'{"ts":\r1}\r\n\n{"ts": 2}')
    (log_dir / "2025" / "bad.json").write_text('{"ts": 3}\n{"ts": \n{"ts": "x"}\n')
    (log_dir / "packed.json.gz").write_bytes(gzip.compress(b'{"ts": 4}\n'))
    (log_dir / "_notes").write_text("not for loading")
    (log_dir / "nothing.json").touch()
    return log_dir


def test_loads_directory_recursively_and_quarantines_invalid_lines(
    spark, warehouse, log_folder
):
    table = warehouse.table(STAGING_EVENTS).create()
    load_mapped(table, read_lines(spark, str(log_folder)), event_paths(spark))
    assert sorted(row_multiset(table.read(), "ts")) == [(1,), (2,), (3,), (4,)]
    assert sorted(
        row_multiset(
            table.refused(), "refusal.file_path", "refusal.reason", "refusal.line"
        )
    ) == [
        ("log_data/2025/bad.json", "bad_value", '{"ts": "x"}'),
        ("log_data/2025/bad.json", "malformed", '{"ts": '),
    ]


def test_strict_load_reports_invalid_file_and_writes_nothing(
    spark, warehouse, log_folder
):
    table = warehouse.table(STAGING_EVENTS).create()
    with pytest.raises(RefusedRows, match="log_data/2025/bad.json"):
        load_mapped(
            table, read_lines(spark, str(log_folder)), event_paths(spark), strict=True
        )
    assert table.read().isEmpty() and table.refused().isEmpty()


def test_rejected_lines_from_raw_files_have_line_numbers(spark, log_folder):
    rejected_df = refused_lines(
        read_lines(spark, str(log_folder)), STAGING_EVENTS, event_paths(spark)
    )
    assert sorted(row_multiset(rejected_df, "line_no", "column_name")) == [
        (2, None),
        (3, "ts"),
    ]


def test_atomic_load_rejects_only_invalid_file_when_retried_after_crash(
    spark, warehouse, log_folder
):
    lines_df = read_lines(spark, str(log_folder))
    with crash_before_commit("file_loads"), pytest.raises(SimulatedCrash):
        load_files_atomically(warehouse, lines_df, event_paths(spark))
    load_files_atomically(warehouse, lines_df, event_paths(spark))
    assert row_multiset(
        warehouse.table(TRACED_EVENTS).read(), "file_path", "line_no", "ts"
    ) == {
        ("log_data/2025/0 1/a+b%20.json", 1, 1): 1,
        ("log_data/2025/0 1/a+b%20.json", 3, 2): 1,
        ("log_data/packed.json.gz", 1, 4): 1,
    }
    assert sorted(row_multiset(warehouse.table(FILE_LOADS).read()).elements()) == [
        ("log_data/2025/0 1/a+b%20.json", 3, 1, 0, None, True, 2),
        ("log_data/2025/bad.json", 3, 0, 2, 2, False, 0),
        ("log_data/packed.json.gz", 1, 0, 0, None, True, 1),
    ]


def test_reload_stages_only_corrected_file(spark, warehouse, log_folder):
    for _ in range(2):
        load_files_atomically(
            warehouse, read_lines(spark, str(log_folder)), event_paths(spark)
        )
        (log_folder / "2025" / "bad.json").write_text('{"ts": 3}\n')
    assert row_multiset(warehouse.table(TRACED_EVENTS).read(), "ts") == {
        (ts,): 1 for ts in (1, 2, 3, 4)
    }
    assert row_multiset(warehouse.table(FILE_LOADS).read(), "loaded") == {(True,): 3}


def test_line_numbers_are_independent_of_file_partitioning(spark, tmp_path):
    for file_index in range(8):
        (tmp_path / str(file_index)).write_text("1\n2\n3\n")
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "8")
    numbered_df = assign_line_numbers(read_lines(session, str(tmp_path)))
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    assert row_multiset(numbered_df.selectExpr("line_no = bigint(line)")) == {
        (True,): 24
    }


def test_small_files_are_listed_and_read_on_executors(spark, log_folder):
    (log_folder / ".hidden").mkdir()
    (log_folder / ".hidden" / "a.json").write_text("{}")
    lines_df = read_small_files(spark, str(log_folder))
    assert not any("log_data" in path for path in lines_df.inputFiles())
    assert row_multiset(lines_df) == row_multiset(
        assign_line_numbers(read_lines(spark, str(log_folder)))
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    for name, line_count in (("long", 3000), ("short", 5)):
        (tmp_path / name).write_text("".join(f"{i + 1}\n" for i in range(line_count)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines_df = read_lines(session, str(tmp_path))
    assert lines_df.select("split_start").distinct().count() > 5
    assert row_multiset(
        assign_line_numbers(lines_df).selectExpr("line_no = bigint(line)")
    ) == {(True,): 3005}


def test_directory_manifest_includes_hidden_and_empty_files(spark, log_folder):
    objects_df = store.list_objects(spark, os.path.relpath(log_folder.parent))
    gzip_size = (log_folder / "packed.json.gz").stat().st_size
    assert sorted(
        row_multiset(listing.manifest(objects_df).drop("path", "prefix"))
    ) == [
        ("log_data", "_notes", 15, False),
        ("log_data", "nothing.json", 0, False),
        ("log_data", "packed.json.gz", gzip_size, True),
        ("log_data/2025", "bad.json", 30, True),
        ("log_data/2025/0 1", "a+b%20.json", 21, True),
    ]
    counts = (9, 5, 4, 3, 66 + gzip_size)
    assert set(row_multiset(listing.count_objects(objects_df))) == {
        ("log_data", *counts),
        (None, *counts),
    }


def test_broken_symlinks_and_fifos_are_listed_as_empty_files(spark, tmp_path):
    song_dir = tmp_path / "song_data"
    song_dir.mkdir()
    (song_dir / "sound.json").write_text("{}")
    (song_dir / "gone.json").symlink_to(tmp_path / "nowhere")
    os.mkfifo(song_dir / "pipe")
    manifest_df = listing.manifest(store.list_objects(spark, str(tmp_path)))
    assert sorted(row_multiset(manifest_df, "file_name", "size_bytes", "loadable")) == [
        ("gone.json", 0, False),
        ("pipe", 0, False),
        ("sound.json", 2, True),
    ]
    assert row_multiset(read_small_files(spark, str(song_dir))) == {
        ("song_data/sound.json", 1, "{}"): 1
    }


def test_read_tolerates_hidden_directory_deleted_during_listing(spark, tmp_path):
    upload_dir = tmp_path / "song_data" / "_temporary"
    upload_dir.mkdir(parents=True)
    (upload_dir.parent / "sound.json").write_text("{}")

    def materialize_then_delete_upload_dir(level_df):
        materialized_df = materialize(level_df)
        if upload_dir.exists():
            upload_dir.rmdir()
        return materialized_df

    with patch.object(store, "materialize", materialize_then_delete_upload_dir):
        lines_df = read_small_files(spark, str(upload_dir.parent))
    assert row_multiset(lines_df) == {("song_data/sound.json", 1, "{}"): 1}


def test_fetched_archive_matches_source_files(spark, log_folder, tmp_path):
    (log_folder / "marked.json").write_text(
        '{"song": "é"}\n' * 6000, encoding="utf-8-sig"
    )
    archive = str(tmp_path / "event_lines.parquet")
    assert main(["fetch", str(log_folder.parent), "log_data", "--output", archive]) == 0
    assert row_multiset(read_lines(spark, archive)) == row_multiset(
        assign_line_numbers(read_lines(spark, str(log_folder)))
    )
