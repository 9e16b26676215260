"""Tests for the list, query and stream CLI commands."""

from gradecast import cli
from gradecast.jobs.ingest import LoadedExports
from gradecast.plans import activity
from gradecast.plans.common import activity_log
from gradecast.sources.versioned import Table
from tests.helpers import assert_same_rows


def test_list_prints_all_queries_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.get_available_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_writes_output_table(spark, small_tables, tmp_path):
    cli.main(["query", "mean_gap", "--data", small_tables, "--output", str(tmp_path)])
    assert_same_rows(
        Table(spark, str(tmp_path)).read(), activity.mean_gap(spark, small_tables)
    )


def test_streaming_sessions_match_batch_sessions(spark, small_tables, tmp_path):
    activity_log(spark, small_tables).write.parquet(f"{tmp_path}/inbox/first")
    cli.main(
        [
            "stream",
            "sessions",
            "--inbox",
            f"{tmp_path}/inbox",
            "--output",
            f"{tmp_path}/job",
        ]
    )
    sessions = Table(spark, f"{tmp_path}/job/sessions").read().drop("end_day")
    assert_same_rows(sessions, activity.study_sessions(spark, small_tables))


def test_each_export_is_loaded_or_quarantined_once(spark, tmp_path):
    inbox = tmp_path / "in box"
    inbox.mkdir()
    # Synthetic exports that arrive one at a time and out of order.
    exports = {
        "log 7.csv": "",
        "log 9 é+%.csv": "heure,pseudo,evenement\n,a,x\nsoon,a,x\n",
        "log 8.csv": "pseudo,evenement,heure\nb,y\n",
    }
    for name, content in exports.items():
        (inbox / name).write_text(content)
        cli.main(
            [
                "stream",
                "log-exports",
                "--inbox",
                str(inbox),
                "--output",
                f"{tmp_path}/job",
            ]
        )
    loaded = LoadedExports(spark, f"{tmp_path}/job/log")
    assert_same_rows(
        loaded.accepted().select("file_id", "learner_id"), [(8, "b"), (9, "a")]
    )
    rejected = [(7, 0, "empty_file"), (9, 2, "unreadable_time")]
    assert_same_rows(loaded.quarantine().drop("text", "file_name"), rejected)
