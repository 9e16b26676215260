"""Test CSV export ingestion against a reference built on Python's CSV reader."""

from collections import Counter
from datetime import datetime

import pytest

from gradecast.jobs.ingest import load_grades, load_logs
from gradecast.plans import files, modelling, streams
from gradecast.sources import csv_files
from gradecast.sources.archive import ARCHIVE_ID_PATTERN, unpack_archive
from gradecast.sources.tables import read_table
from tests import brute_force
from tests.awkward_tables import write_tables
from tests.helpers import assert_same_rows, run_sql

HEADER = "heure,pseudo,evenement\n"


def read_file_contents(data_dir, table):
    return run_sql(f"SELECT file_id, content FROM {table} ORDER BY file_id", data_dir)[
        1
    ]


def expected_log(data_dir):
    exports = read_file_contents(data_dir, "log_files")
    return [row for file in exports for row in brute_force.parse_log_file(*file)[0]]


def expected_report(data_dir):
    return [
        brute_force.parse_log_file(*file)[1]
        for file in read_file_contents(data_dir, "log_files")
    ]


def expected_grades(data_dir):
    exports = read_file_contents(data_dir, "grade_files")
    return [row for file in exports for row in brute_force.parse_grade_file(*file)]


def test_load_log_files_matches_reference(spark, data_dir):
    assert_same_rows(files.load_log_files(spark, data_dir), expected_log(data_dir))


def test_stream_log_files_matches_reference(spark, data_dir):
    assert_same_rows(streams.stream_log_files(spark, data_dir), expected_log(data_dir))


def test_log_file_report_matches_reference(spark, data_dir):
    assert_same_rows(files.log_file_report(spark, data_dir), expected_report(data_dir))


def test_load_grade_files_matches_reference(spark, data_dir):
    assert_same_rows(files.load_grade_files(spark, data_dir), expected_grades(data_dir))


def test_modelling_table_from_files(spark, data_dir, tmp_path):
    log = expected_log(data_dir)
    grades = expected_grades(data_dir)
    names = sorted({row[3] for row in log if row[3]} | {row[2] for row in grades})
    id_by_name = {name: index for index, name in enumerate(names)}
    write_tables(
        tmp_path,
        activity_log=[
            (seq, row[2], id_by_name.get(row[3]), *row[4:])
            for seq, row in enumerate(log)
        ],
        raw_grades=[(id_by_name[name], str(grade)) for _, _, name, grade in grades],
    )
    _, rows = run_sql(modelling.MODELLING_TABLE_SQL, tmp_path)
    expected = [(names[learner_id], *values) for learner_id, *values in rows]
    assert_same_rows(files.build_modelling_table(spark, data_dir), expected)


def test_splitting_large_files_across_tasks_preserves_results(
    spark, awkward_tables, monkeypatch, settings
):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 2)
    settings({"spark.sql.files.maxPartitionBytes": 2_000})
    assert_same_rows(
        files.load_log_files(spark, awkward_tables), expected_log(awkward_tables)
    )
    assert_same_rows(
        files.log_file_report(spark, awkward_tables), expected_report(awkward_tables)
    )


def test_archived_files_are_restored_byte_for_byte(spark, awkward_tables, tmp_path):
    output_dir = tmp_path / "a folder é"
    unpack_archive(read_table(spark, awkward_tables, "log_files"), str(output_dir))
    assert {path.name: path.read_bytes() for path in output_dir.iterdir()} == {
        f"{file_id}.csv": text.encode()
        for file_id, text in read_file_contents(awkward_tables, "log_files")
    }


def test_loads_from_hadoop_file_system(spark, awkward_tables, tmp_path):
    mount_key = "fs.viewfs.mounttable.tests.link./data"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    archive_df = read_table(spark, awkward_tables, "log_files")
    unpack_archive(archive_df, f"{tmp_path}/exports")
    paths = "viewfs://tests/data/exports", "viewfs://tests/data/table"
    loaded = load_logs(spark, *paths, id_pattern=ARCHIVE_ID_PATTERN)
    assert_same_rows(loaded.accepted(), expected_log(awkward_tables))
    assert loaded.rejected_files().count() == 4


def test_rejected_log_files_and_records_are_quarantined_with_raw_text(spark, tmp_path):
    # Synthetic malformed exports.
    (tmp_path / "export 1+%.csv").write_text(HEADER + "soon,a,x\n,a,x,y\n,a,x\n")
    (tmp_path / "export_2.csv").write_text("heure,who\n,a\n")
    (tmp_path / "export_3.csv").write_text("")
    (tmp_path / "notes_4.txt").write_text("not an export")
    loaded = load_logs(spark, str(tmp_path), str(tmp_path / "_table"))
    assert_same_rows(loaded.accepted(), [(1, 3, None, "a", None, None, "x")])
    assert_same_rows(
        loaded.quarantine().drop("file_name"),
        [
            (1, 1, "unreadable_time", "soon,a,x"),
            (1, 2, "too_many_fields", ",a,x,y"),
            (2, 0, "missing_column", "heure,who"),
            (2, 1, "missing_column", ",a"),
            (3, 0, "empty_file", None),
        ],
    )


def test_loads_single_file_with_custom_timestamp_format(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        HEADER + '"31/03/24, 02:30",a,x\n"30/02/24, 10:00",a,x\n,a,x'
    )
    (tmp_path / "grades.csv").write_text("pseudo,note\na,12\n")
    loaded = load_logs(
        spark, f"{tmp_path}/log.csv", f"{tmp_path}/table", "dd/MM/yy, HH:mm"
    )
    times_df = loaded.accepted().select("record_no", "event_time")
    assert_same_rows(times_df, [(1, datetime(2024, 3, 31, 2, 30)), (3, None)])
    assert_same_rows(
        loaded.quarantine().select("record_no", "reason"), [(2, "unreadable_time")]
    )


def test_rejected_grades_have_reasons(spark, awkward_tables, tmp_path):
    input_dir = unpack_archive(
        read_table(spark, awkward_tables, "grade_files"), f"{tmp_path}/in"
    )
    loaded = load_grades(spark, input_dir, f"{tmp_path}/table", ARCHIVE_ID_PATTERN)
    expected_rejected = [(0, "empty_file", None), (1, "missing_column", "pseudo,grade")]
    assert_same_rows(loaded.rejected_files().drop("file_name"), expected_rejected)
    assert Counter(row.reason for row in loaded.quarantine().collect()) == {
        "empty_file": 1,
        "missing_column": 2,
        "too_many_fields": 1,
        "missing_value": 6,
        "unreadable_grade": 2,
    }


def test_grade_file_report(spark, awkward_tables):
    assert_same_rows(
        files.grade_file_report(spark, awkward_tables),
        [
            (0, False, 0, 0, 0, 0, 0),
            (1, False, 1, 0, 0, 0, 0),
            (2, True, 10, 1, 3, 2, 4),
            (3, True, 4, 0, 3, 0, 1),
        ],
    )


def test_reload_overwrites_previous_load(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    assert load_logs(spark, str(input_dir), f"{tmp_path}/table").accepted().count() == 0
    for learner in "ab":
        (input_dir / "log.csv").write_text(f"{HEADER},{learner},x\n")
        loaded = load_logs(spark, str(input_dir), f"{tmp_path}/table")
        assert [row.learner_id for row in loaded.accepted().collect()] == [learner]


@pytest.mark.parametrize("load", [load_logs, load_grades])
def test_missing_input_directory_raises(spark, tmp_path, load):
    with pytest.raises(FileNotFoundError):
        load(spark, f"{tmp_path}/nowhere", f"{tmp_path}/table")


@pytest.mark.parametrize(
    ("names", "id_pattern"),
    [
        (["log_2024-1-9", "log_2024-1-10", "log_2024-2-1", "maths", "physics"], None),
        (["week 9 part 1", "week 8 part 02", "day 7 part 3"], r"part (\d+)"),
    ],
)
def test_file_ids_follow_natural_sort_order_or_id_pattern(
    spark, tmp_path, names, id_pattern
):
    for name in names:
        (tmp_path / f"{name}.csv").write_text(f"{HEADER},{name},x")
    loaded = load_logs(
        spark, str(tmp_path), f"{tmp_path}/_table", id_pattern=id_pattern
    )
    assert_same_rows(
        loaded.accepted().select("file_id", "learner_id"), enumerate(names, start=1)
    )
