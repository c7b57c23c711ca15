"""Command-line interface. Each job is a subcommand whose options are generated from the job's parameters."""

import argparse
import inspect
import json
import logging
import signal
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from daylume.functions.integrals import INTEGRATION_RULES
from daylume.functions.weights import WEIGHTINGS
from daylume.jobs import (
    air,
    feeds,
    learning,
    light,
    spectra,
    stations,
    sun,
    tables,
    weather,
)
from daylume.plans.catalog import discover_archive_queries
from daylume.session import build_session
from daylume.sinks import compaction
from daylume.sinks.period_table import Grain
from daylume.sinks.sql import CatalogTable, IfExists, JdbcTable, SqlTable
from daylume.sinks.tables import WriteMode
from daylume.sources.stations import ALL_STATIONS, StationSelector
from daylume.streaming import live_tables, loggers
from daylume.streaming.landing import FILES_PER_BATCH, StreamRun
from daylume.workspace import clear_scratch


def query(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Run one of the predefined queries on an archive."""
    return discover_archive_queries()[name](spark, folder)


# Jobs that write their own output.
WRITE_JOBS = (
    spectra.load_measurements,
    spectra.load_portable_spectra,
    spectra.summarize_spectra,
    spectra.build_flat_records,
    spectra.export_spectral_reports,
    spectra.export_weighted_matrices,
    spectra.append_measurement_documents,
    spectra.import_minute_cells,
    spectra.load_minute_store,
    spectra.purge_store_day,
    spectra.export_minute_store,
    air.load_air_workbooks,
    air.load_air_exports,
    air.build_air_series,
    air.backfill_air_log,
    air.publish_air_history,
    air.publish_air_hours,
    air.merge_best_known_air,
    weather.load_weather_exports,
    weather.build_weather_series,
    weather.load_uv_years,
    weather.load_sky_cover,
    feeds.load_uvi_days,
    feeds.migrate_uvi_log,
    sun.load_sun_times,
    sun.load_hourly_sun_positions,
    sun.load_minutely_sun_positions,
    sun.export_sun_times,
    sun.convert_sun_times,
    sun.import_sun_times,
    stations.geocode_stations,
    light.build_light_series,
    light.build_light_environment,
    light.build_station_hours,
    learning.train_uvi_model,
    learning.train_daylight_types,
    learning.train_clear_day_classifier,
    learning.train_pm25_imputation,
    learning.train_anomaly_norms,
    tables.pack_files,
    tables.export_csv,
    tables.publish_table,
    compaction.compact_log,
    compaction.recover_log,
    loggers.log_air_hours,
    loggers.log_uvi_slots,
    loggers.log_forecasts,
    live_tables.log_air_hours_without_retries,
    live_tables.keep_distinct_air_log,
    live_tables.keep_current_uvi,
    live_tables.keep_spectral_half_hours,
    live_tables.keep_air_level_changes,
    live_tables.keep_feed_outages,
    live_tables.keep_uvi_with_forecast,
)
# Jobs that return a DataFrame, which the CLI shows or saves.
QUERY_JOBS = (
    query,
    spectra.integrate_band,
    spectra.find_measurement_documents,
    spectra.look_up_minute,
    feeds.find_last_logged_hours,
    learning.score_uvi,
    learning.score_daylight_types,
    learning.score_clear_days,
    learning.score_pm25,
    learning.score_anomalies,
)


def station_selector(text: str) -> StationSelector:
    """Parse ``all``, ``group:LOCATION`` or a comma-separated list of station names."""
    if text == "all":
        return ALL_STATIONS
    if text.startswith("group:"):
        return StationSelector.group(text.removeprefix("group:"))
    return StationSelector.named(text.split(","))


# Extra argparse settings by job parameter name. Unlisted parameters are parsed as a single string.
OPTIONS = {
    "source": {
        "nargs": "+",
        "help": "folders of raw files, or a table *.parquet that packs them",
    },
    "folder": {"help": "the archive's folder"},
    "landing": {"help": "the folder in which new input appears"},
    "curves": {
        "help": "a table of weighting curves to use instead of the published ones"
    },
    "station_list": {"help": "the station list, as Parquet or CSV"},
    "rejects": {"help": "where to write the input that is set aside"},
    "model": {"help": "the model's folder"},
    "name": {"choices": sorted(discover_archive_queries())},
    "kind": {"choices": ("spectra", "weather", "air", "uv", "sky")},
    "stations": {
        "type": station_selector,
        "help": "all, group:LOCATION, or names separated by commas",
    },
    "wanted": {
        "type": json.loads,
        "help": "a JSON object of dotted field paths and their values",
    },
    "station_code": {
        "type": int,
        "help": "the station of the files that lie in no folder station_code=CODE",
    },
    "years": {"nargs": "+", "type": int},
    "mode": {"choices": get_args(WriteMode)},
    "if_exists": {"choices": get_args(IfExists)},
    "grain": {"choices": get_args(Grain), "help": "the partitions of a new table"},
    "weighting": {"choices": WEIGHTINGS},
    "rule": {"choices": INTEGRATION_RULES},
    **dict.fromkeys(("left", "right"), {"type": float}),
    **dict.fromkeys(("dates", "categories", "columns", "sort_columns"), {"nargs": "+"}),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="daylume", description="Jobs for daylight, UV, weather and air quality."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in (*QUERY_JOBS, *WRITE_JOBS):
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        if job in QUERY_JOBS:
            subparser.add_argument(
                "--save-as",
                help="write the result to this new Parquet table instead of showing it",
            )
    return parser


def run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the job selected by the parsed options."""
    builders = {"run": _stream_run, "sql_table": _sql_table}
    job_kwargs = {
        param.name: (
            builders[param.name](options)
            if param.name in builders
            else getattr(options, param.name)
        )
        for param in _get_job_parameters(options.job)
    }
    result = options.job(spark, **job_kwargs)
    if options.job not in QUERY_JOBS:
        return
    if options.save_as:
        result.write.parquet(options.save_as)
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job in a new Spark session, and clean up its scratch folder."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("daylume").setLevel(logging.INFO)
    with build_session(options.master) as spark:
        try:
            run_command(spark, options)
        finally:
            clear_scratch(spark)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "run":
        subparser.add_argument(
            "--checkpoint",
            required=True,
            help="a shared folder from which a restart resumes",
        )
        subparser.add_argument(
            "--once", action="store_true", help="take in what has landed, then end"
        )
        subparser.add_argument(
            "--interval", help="the time between batches, such as '5 minutes'"
        )
        subparser.add_argument(
            "--max-files-per-batch", type=int, default=FILES_PER_BATCH
        )
        return
    base_kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        **base_kwargs,
        **OPTIONS.get(parameter.name, {}),
    )
    if parameter.name == "sql_table":
        subparser.add_argument(
            "--jdbc-url",
            help="the table's database; without it, the table is in Spark's catalog",
        )
        subparser.add_argument(
            "--jdbc-properties",
            type=Path,
            help="a JSON file of settings such as user and password",
        )


def _stream_run(options: argparse.Namespace) -> StreamRun:
    run_config = StreamRun(
        options.checkpoint, options.once, options.interval, options.max_files_per_batch
    )
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: run_config.stop.set())
    return run_config


def _sql_table(options: argparse.Namespace) -> SqlTable | None:
    if options.sql_table is None:
        return None
    if options.jdbc_url is None:
        return CatalogTable(options.sql_table)
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    return JdbcTable(options.sql_table, options.jdbc_url, properties)
