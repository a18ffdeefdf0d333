"""Run the jobs and reports of a warehouse from the command line."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from timepoint.jobs.exports import FORMAT_OPTIONS
from timepoint.queries.catalog import QUERIES
from timepoint.session import build_session
from timepoint.sources.dataset import Dataset
from timepoint.sources.log import KafkaLog, ParquetLog
from timepoint.sources.summaries import open_summary_store
from timepoint.warehouse import STREAM_JOBS, Warehouse

# Each subcommand calls the Warehouse method of the same name. Its arguments are defined in _build_parser.
_COMMANDS = {
    Warehouse.publish_feeds: ["--interval"],
    Warehouse.quarantine: [],
    Warehouse.load_gtfs: ["folder", "of_agency", "--now"],
    Warehouse.merge_releases: [],
    Warehouse.hourly_delays: ["--now"],
    Warehouse.daily_rollup: ["--now", "--lag-days"],
    Warehouse.backfill_summaries: [],
    Warehouse.refresh_summaries: ["since"],
    Warehouse.backfill_delays: [],
    Warehouse.compact_facts: [],
    Warehouse.restate_delays: [],
    Warehouse.export_arrivals: ["--file-format"],
    Warehouse.stream: ["name", "--interval"],
    Warehouse.positions: ["--now", "--city"],
    Warehouse.stop_heatmap: ["end_date", "--city"],
    Warehouse.stop_ranking: ["end_date", "--city"],
    Warehouse.route_ranking: ["end_date", "--city"],
    Warehouse.agency_history: ["end_date", "--agency"],
    Warehouse.available_dates: ["--now"],
    Warehouse.query: ["query"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. If it returns a report, show a preview, or write it in full with ``--json``."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    json_dir = options.pop("json")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("timepoint").setLevel(logging.INFO)

    spark = build_session(f"timepoint {command.__name__}", options.pop("master"))
    locations = {
        name: options.pop(name)
        for name in ("data", "root", "log", "topics", "summaries")
    }
    report = command(_open_warehouse(spark, **locations), **options)
    if report is not None and json_dir is not None:
        report.write.json(json_dir, ignoreNullFields=False)
    elif report is not None:
        report.show()


def _open_warehouse(
    spark: SparkSession,
    data: str,
    root: str,
    log: str | None,
    topics: str | None,
    summaries: str | None,
) -> Warehouse:
    dataset = Dataset(spark, data)
    if topics is None:
        position_log = ParquetLog(spark, log or dataset.path("position_log"))
    elif log is None:
        raise SystemExit("--topics needs the Kafka bootstrap servers in --log")
    else:
        position_log = KafkaLog(spark, log, topics.split(","))
    return Warehouse(
        dataset,
        root,
        position_log,
        open_summary_store(spark, summaries or f"{root}/summaries"),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="timepoint", description=__doc__)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--root", required=True, help="folder for everything that the jobs store"
    )
    parser.add_argument(
        "--log", help="the position log's folder, or with --topics its Kafka servers"
    )
    parser.add_argument("--topics", help="comma-separated Kafka topics")
    parser.add_argument("--summaries", help="folder or JDBC URL of the summary tables")
    parser.add_argument("--json", help="new folder to write a report to, as JSON lines")
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")

    arg_specs = {
        "--now": {
            "type": _moment,
            "default": datetime.now(UTC),
            "help": "ISO time, UTC unless it says so",
        },
        "--lag-days": {
            "type": int,
            "default": 1,
            "help": "days before each agency's local today",
        },
        "--file-format": {"choices": list(FORMAT_OPTIONS), "default": "parquet"},
        "--interval": {"help": 'time between micro-batches, such as "10 seconds"'},
        "--city": {"help": "only this city"},
        "--agency": {"help": "only this agency"},
        "folder": {"help": "folder of .txt files"},
        "of_agency": {"metavar": "agency", "help": "the agency whose feed it is"},
        "since": {"type": date.fromisoformat, "help": "first day, as YYYY-MM-DD"},
        "name": {"choices": list(STREAM_JOBS)},
        "query": {"choices": list(QUERIES), "metavar": "QUERY"},
        "end_date": {
            "type": date.fromisoformat,
            "help": "last day of the week, as YYYY-MM-DD",
        },
    }
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for method, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        subparser.set_defaults(command=method)
        for name in arg_names:
            subparser.add_argument(name, **arg_specs[name])
    return parser


def _moment(text: str) -> datetime:
    dt = datetime.fromisoformat(text)
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)
