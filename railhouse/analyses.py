"""Registry of the reports and audits that the CLI can run on live data, keyed by query name.

The named queries read a recorded feed. These entries apply the same transformations to a
warehouse's bronze table or to a directory of saved responses.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from railhouse.plans.audits import deliveries, keys, station_codes, values
from railhouse.plans.documents import versions as documents
from railhouse.plans.events import latest_events
from railhouse.plans.landing import coverage, inspection
from railhouse.plans.landing.responses import get_accepted_documents
from railhouse.plans.network import incidents, journeys, topology
from railhouse.plans.reports import (
    lookups,
    passengers,
    punctuality,
    rides,
    runs,
    sections,
    station_delays,
)
from railhouse.plans.silver import versions
from railhouse.plans.sketches import delays
from railhouse.plans.star import history
from railhouse.schemas import LANDING

Step = Callable[[DataFrame], DataFrame]

# An analysis takes the bronze rows and the station register.
Analysis = Callable[[DataFrame, DataFrame], DataFrame]


def _on_bronze_rows(transform: Step) -> Analysis:
    return lambda bronze, _register: transform(bronze)


def _on_latest_events(transform: Step) -> Analysis:
    return lambda bronze, _register: transform(latest_events(bronze))


def _on_accepted_documents(transform: Step) -> Step:
    return lambda responses: transform(get_accepted_documents(responses))


def _worst_stations(bronze: DataFrame, register: DataFrame) -> DataFrame:
    return station_delays.rank_stations_by_delay(latest_events(bronze), register)


ANALYSES: dict[str, Analysis] = {
    "approx_delay_hotspots": _on_bronze_rows(delays.frequent_late_hours),
    "approx_delay_quantiles": _on_bronze_rows(delays.weekly_quantiles),
    "cancellation_summary": _on_latest_events(runs.weekly_cancellations),
    "column_profile": _on_bronze_rows(
        lambda df: values.profile_columns(df.select(*LANDING.names))
    ),
    "commuter_line_weekly_trend": _on_latest_events(punctuality.line_weeks),
    "data_quality_report": values.score_files,
    "dedup_latest_events": _on_bronze_rows(versions.newest_deliveries),
    "delay_percentiles": _on_latest_events(station_delays.delay_distribution),
    "dim_trains_history": _on_bronze_rows(history.train_history),
    "earliest_arrivals": _on_latest_events(journeys.reach_from_hub),
    "event_key_audit": _on_bronze_rows(keys.shared_keys),
    "fact_change_feed": _on_bronze_rows(versions.corrections),
    "imputation_audit": _on_bronze_rows(values.delay_origins),
    "knock_on_delay_chains": _on_latest_events(incidents.delay_incidents),
    "late_run_streaks": _on_latest_events(punctuality.late_streaks),
    "missed_connections": _on_latest_events(passengers.connection_outcomes),
    "missing_day_gaps": _on_bronze_rows(deliveries.operator_gaps),
    "network_components": _on_bronze_rows(topology.connected_parts),
    "network_shortest_times": _on_latest_events(topology.running_times_from_hub),
    "newest_events": _on_bronze_rows(lookups.last_scheduled),
    "operator_punctuality": _on_latest_events(punctuality.final_punctuality),
    "origin_destination_matrix": _on_latest_events(rides.direct_rides),
    "peak_trains_in_traffic": _on_latest_events(runs.daily_peaks),
    "rolling_station_punctuality": _on_latest_events(
        station_delays.trailing_punctuality
    ),
    "section_delay_regression": _on_latest_events(sections.delay_carry_over),
    "section_running_times": _on_latest_events(sections.running_times),
    "station_code_repairs": station_codes.unknown_codes,
    "station_day_anomalies": _on_latest_events(station_delays.unusual_days),
    "station_dwell_times": _on_latest_events(sections.dwell_times),
    "station_headways": _on_latest_events(passengers.departure_gaps),
    "station_importance": _on_latest_events(topology.rank_stations),
    "train_run_summary": _on_latest_events(runs.summarize_runs),
    "train_version_punctuality": _on_bronze_rows(history.delays_by_version),
    "weekday_hour_profile": _on_latest_events(punctuality.delay_heat_map),
    "worst_stations_by_month": _worst_stations,
}

RESPONSE_ANALYSES: dict[str, Step] = {
    "delay_cause_ranking": _on_accepted_documents(documents.monthly_causes),
    "fetch_coverage": coverage.daily_coverage,
    "flatten_documents": _on_accepted_documents(documents.timetable_rows),
    "json_field_census": inspection.field_census,
    "latest_document_versions": _on_accepted_documents(documents.run_states),
    "live_estimate_accuracy": _on_accepted_documents(documents.estimate_errors),
    "timetable_revisions": _on_accepted_documents(documents.version_changes),
}
