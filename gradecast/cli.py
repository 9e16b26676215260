"""CLI entry point: `python -m gradecast <command>` or `spark-submit gradecast/__main__.py`."""

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gradecast import plans
from gradecast.jobs.score import score
from gradecast.jobs.train import train
from gradecast.session import build_session
from gradecast.sources.tables import SCHEMAS
from gradecast.sources.versioned import Table
from gradecast.streaming import activity
from gradecast.streaming.exports import LogExportStream
from gradecast.streaming.grades import LatestGradeStream
from gradecast.streaming.job import read_parquet_stream

# Streaming jobs that read a single Parquet directory: job name -> (job class, source table).
_STREAMS = {
    "features": (activity.FeatureStream, "activity_log"),
    "daily-time": (activity.DailyTimeStream, "activity_log"),
    "sessions": (activity.SessionStream, "activity_log"),
    "hourly-activity": (activity.HourlyActivityStream, "activity_log"),
    "latest-grades": (LatestGradeStream, "grade_updates"),
}


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries, keyed by name."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in plans.__all__
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gradecast", description="Predict grades from activity."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        return subparser

    train_parser = add_command(
        "train",
        _train,
        logs="folder of CSV log exports, or one of them",
        grades="folder of CSV grade exports, or one of them",
        model="where to save the winner",
    )
    train_parser.add_argument(
        "--output", metavar="PATH", help="folder for tables and reports"
    )
    train_parser.add_argument(
        "--resume", action="store_true", help="keep and reuse finished models"
    )
    add_command(
        "score",
        _score,
        requests="Parquet table of requests",
        model="where the winner was saved",
        output="folder for predictions and surfaces",
    )
    stream_parser = add_command(
        "stream", _stream, inbox="folder to watch", output="the job's own folder"
    )
    stream_parser.add_argument("job", choices=["log-exports", *_STREAMS])
    stream_parser.add_argument(
        "--interval", help='such as "1 minute"; by default, stop when caught up'
    )
    for command_parser in (train_parser, stream_parser):
        command_parser.add_argument(
            "--time-pattern", help="of log exports, such as 'dd/MM/yy, HH:mm'"
        )
        command_parser.add_argument(
            "--id-pattern", help=r"finds a log export's number, such as '_(\d+)'"
        )
    query_parser = add_command(
        "query", _query, data="folder of the platform's Parquet tables"
    )
    query_parser.add_argument("name", choices=get_available_queries(), metavar="NAME")
    query_parser.add_argument(
        "--output", metavar="PATH", help="store the result instead of showing it"
    )
    add_command("list", _list)
    return parser


def _train(options: argparse.Namespace) -> None:
    """Compare twelve models on raw exports and save the best."""
    paths = options.logs, options.grades, options.model, options.output
    train_kwargs = {"resume": options.resume, "time_pattern": options.time_pattern}
    train(build_session(), *paths, **train_kwargs).orderBy("model_order").show()


def _score(options: argparse.Namespace) -> None:
    """Predict a grade and a sensitivity surface for every request."""
    score(build_session().read.parquet(options.requests), options.model, options.output)


def _stream(options: argparse.Namespace) -> None:
    """Keep a table current as files land in a folder."""
    spark = build_session()
    if options.job in _STREAMS:
        job_class, table_name = _STREAMS[options.job]
        job = job_class(spark, options.output)
        stream = read_parquet_stream(spark, options.inbox, SCHEMAS[table_name])
        job.start(stream, interval=options.interval).awaitTermination()
    else:
        patterns = options.time_pattern, options.id_pattern
        job = LogExportStream(spark, options.output, options.inbox, *patterns)
        job.quarantine_empty_files()
        job.run(options.interval)


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query."""
    spark = build_session()
    result_df = get_available_queries()[options.name](spark, options.data)
    if options.output:
        Table(spark, options.output).replace(result_df)
    else:
        result_df.show(truncate=False)


def _list(options: argparse.Namespace) -> None:
    """Describe the ready-made queries."""
    for name, query in get_available_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
