"""CLI subcommand handlers. Each handler's docstring is also its help text."""

import logging
from argparse import Namespace
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.analyses import ANALYSES, RESPONSE_ANALYSES
from railhouse.plans.audits.integrity import require_star_integrity
from railhouse.plans.bronze.loads import load_newest_file, load_pending_files
from railhouse.plans.chain.arrivals import run_arrivals
from railhouse.plans.chain.progress import next_load_no
from railhouse.plans.chain.report_run import refresh_star_and_report
from railhouse.plans.chain.setup import initialize
from railhouse.plans.chain.weekly import propagate_from_bronze
from railhouse.plans.events import latest_events
from railhouse.plans.gold.aggregates import rebuild_gold
from railhouse.plans.gold.report_page import (
    compute_page_metrics,
    refresh_page,
    read_stored_page,
)
from railhouse.plans.gold.station_days import refresh_from_bronze
from railhouse.plans.landing.compaction import compact_by_year
from railhouse.plans.landing.inspection import validate_responses
from railhouse.plans.landing.responses import land_archive, land_week
from railhouse.plans.learned.imputation import impute_held_out
from railhouse.plans.learned.late_arrival import predict_late_arrivals
from railhouse.plans.learned.station_rhythms import cluster_stations
from railhouse.plans.learned.traffic_forecast import forecast_traffic
from railhouse.plans.silver.loads import backfill, load_new_days, load_with_lookback
from railhouse.plans.star.calendar import maintain_calendar
from railhouse.plans.star.catch_up import catch_up_star
from railhouse.plans.star.loads import build_complete_star, load_star
from railhouse.plans.star.parameters import STAR_FIRST_RUN, is_flag_set
from railhouse.queries import find_queries
from railhouse.schemas import BRONZE, RESPONSE
from railhouse.settings import LOCAL_TIMEZONE
from railhouse.sources import files
from railhouse.sources.catalog import register_database, register_views
from railhouse.sources.landing_folder import LandingFolder
from railhouse.sources.response_files import read_response_files
from railhouse.sources.station_csv import (
    read_station_csv,
    read_station_json,
    write_station_csv,
)
from railhouse.sources.warehouse import Warehouse
from railhouse.streaming import episodes, facts, ingest, monitors, stops
from railhouse.streaming.runtime import catch_up, read_file_stream

logger = logging.getLogger(__name__)

# Streaming job name -> (job function, input schema).
STREAMS = {
    "responses": (ingest.land_responses, RESPONSE),
    "bronze": (ingest.ingest_bronze, BRONZE),
    "distinct-rows": (ingest.drop_copies, BRONZE),
    "events": (facts.upsert_events, BRONZE),
    "station-windows": (monitors.monitor_stations, BRONZE),
    "status-board": (monitors.track_runs, BRONZE),
    "episodes": (episodes.detect_episodes, BRONZE),
    "stops": (stops.match_stops, BRONZE),
}

MAX_DISPLAY_ROWS = 50


def init(spark: SparkSession, args: Namespace) -> None:
    """Initialize a new warehouse's flags and watermark."""
    initialize(Warehouse(spark, args.warehouse))


def validate(spark: SparkSession, args: Namespace) -> None:
    """Classify saved JSON responses, and quarantine the blank and malformed ones."""
    _write_or_show(
        validate_responses(
            _read_responses(spark, args), Warehouse(spark, args.warehouse)
        ),
        args,
    )


def inspect(spark: SparkSession, args: Namespace) -> None:
    """Run a report or an audit on saved JSON responses."""
    _write_or_show(RESPONSE_ANALYSES[args.subject](_read_responses(spark, args)), args)


def week(spark: SparkSession, args: Namespace) -> None:
    """Land the previous week's JSON responses as one dataset."""
    land_week(
        read_response_files(spark, args.source), args.landing, _resolve_as_of_date(args)
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Land a directory's JSON responses as one dataset per year, unless already landed."""
    land_archive(spark, args.source, args.landing)


def export_stations(spark: SparkSession, args: Namespace) -> None:
    """Export the saved JSON station register as a CSV lookup table."""
    logger.info(
        "wrote %s",
        write_station_csv(read_station_json(spark, args.source), args.target),
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a directory of small landing files by year."""
    compact_by_year(
        spark.read.parquet(files.escape_glob(args.source)),
        Warehouse(spark, args.target),
    )


def bronze(spark: SparkSession, args: Namespace) -> None:
    """Load pending landing files into bronze."""
    warehouse = Warehouse(spark, args.warehouse)
    landing = LandingFolder(spark, args.landing)
    tables = warehouse.bronze, warehouse.bronze_log
    if args.newest_only:
        logger.info("loaded %s rows", load_newest_file(landing, *tables).count())
    else:
        _show(load_pending_files(landing, *tables, args.accept_drift))


def silver(spark: SparkSession, args: Namespace) -> None:
    """Load bronze rows newer than the watermark into silver."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = warehouse.bronze.read(), warehouse.silver, warehouse.silver_log
    if args.backfill:
        backfill(*tables)
    elif args.lookback is not None:
        logger.info(
            "loaded %s rows", load_with_lookback(*tables, args.lookback).count()
        )
    else:
        logger.info("loaded %s rows", load_new_days(*tables).count())


def calendar(spark: SparkSession, args: Namespace) -> None:
    """Build the calendar dimension, or extend it to today."""
    maintain_calendar(
        Warehouse(spark, args.warehouse), _resolve_as_of_date(args), args.start
    )


def star(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dimensions and load new silver events into the fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    stations_df = read_station_csv(spark, args.stations)
    if args.complete:
        build_complete_star(warehouse.bronze.read(), stations_df, warehouse)
    elif args.catch_up:
        catch_up_star(stations_df, warehouse)
    else:
        silver_df = warehouse.silver.read()
        if args.since:
            silver_df = silver_df.filter(F.col("departure_date") >= args.since)
        # An interrupted initial load leaves the fact table unreadable, so rerun it from scratch.
        is_first_run = is_flag_set(warehouse.parameters, STAR_FIRST_RUN)
        load_star(
            silver_df,
            stations_df,
            warehouse,
            1 if is_first_run else next_load_no(warehouse.fact_trains),
        )
    refresh_page(warehouse)


def check_star(spark: SparkSession, args: Namespace) -> None:
    """Fail unless every foreign key in the fact table matches exactly one dimension row."""
    require_star_integrity(Warehouse(spark, args.warehouse))


def arrivals(spark: SparkSession, args: Namespace) -> None:
    """Load all pending landing files through bronze and silver into the star schema."""
    landing = LandingFolder(spark, args.landing)
    stations_df = read_station_csv(spark, args.stations)
    warehouse = Warehouse(spark, args.warehouse)
    # Each file is loaded into the star schema only once, so a stale calendar would lose rows.
    maintain_calendar(warehouse, _resolve_as_of_date(args))
    _show(run_arrivals(landing, stations_df, warehouse))
    refresh_page(warehouse)


def weekly(spark: SparkSession, args: Namespace) -> None:
    """Load pending landing files into the star schema and report, with late rows and corrections."""
    warehouse = Warehouse(spark, args.warehouse)
    landing = LandingFolder(spark, args.landing)
    _show(load_pending_files(landing, warehouse.bronze, warehouse.bronze_log))
    propagate_from_bronze(warehouse, quarantine=args.quarantine)
    refresh_star_and_report(
        read_station_csv(spark, args.stations), warehouse, args.publish_as
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a directory."""
    job, schema = STREAMS[args.job]
    stream_df = read_file_stream(spark, args.source, schema, args.files_per_batch)
    writer = job(stream_df, Warehouse(spark, args.warehouse))
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        catch_up(writer)


def gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the gold aggregates from bronze."""
    warehouse = Warehouse(spark, args.warehouse)
    rebuild_gold(
        warehouse.bronze.read(), read_station_csv(spark, args.stations), warehouse
    )


def station_days(spark: SparkSession, args: Namespace) -> None:
    """Refresh the daily station aggregate for dates affected by new bronze files."""
    refresh_from_bronze(Warehouse(spark, args.warehouse))


def report(spark: SparkSession, args: Namespace) -> None:
    """Output the report page's metrics from stored aggregates or, if filtered, the star schema."""
    warehouse = Warehouse(spark, args.warehouse)
    if warehouse.gold_page.exists() and not args.where:
        metrics_df = read_stored_page(warehouse)
    else:
        metrics_df = compute_page_metrics(warehouse, args.where or "true")
    _write_or_show(metrics_df.orderBy("panel", "label"), args)


def analyze(spark: SparkSession, args: Namespace) -> None:
    """Run a report or an audit on a warehouse's bronze rows."""
    bronze_df = Warehouse(spark, args.warehouse).bronze.read()
    _write_or_show(
        ANALYSES[args.analysis](bronze_df, read_station_csv(spark, args.stations)), args
    )


def learn(spark: SparkSession, args: Namespace) -> None:
    """Fit a model to a warehouse's events; saved models and scores go into the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    events = latest_events(warehouse.bronze.read())
    model_path = (
        f"{warehouse.root}/models/{args.model}/{datetime.now(UTC):%Y%m%dT%H%M%S}"
    )
    train_end_date = _resolve_as_of_date(args) - timedelta(days=args.test_days)
    if args.model == "delays":
        result = impute_held_out(events, warehouse, model_path)
    elif args.model == "late-arrival":
        result = predict_late_arrivals(
            events, warehouse, model_path, train_end_date + timedelta(days=1)
        )
    elif args.model == "traffic":
        result = forecast_traffic(events, warehouse, train_end_date, args.test_days)
    else:
        result = cluster_stations(events)
    _write_or_show(result, args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement over the warehouse."""
    register_views(Warehouse(spark, args.warehouse))
    _write_or_show(spark.sql(args.statement), args)


def catalog(spark: SparkSession, args: Namespace) -> None:
    """Register the warehouse's tables in the cluster's catalog for BI tools."""
    register_database(Warehouse(spark, args.warehouse), args.database)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the named queries on a recorded feed."""
    _write_or_show(find_queries()[args.name](spark, args.data), args)


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_response_files(spark, args.source).withColumnRenamed(
        "response_path", "response_id"
    )


def _resolve_as_of_date(args: Namespace) -> date:
    return args.as_of or datetime.now(ZoneInfo(LOCAL_TIMEZONE)).date()


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df)
