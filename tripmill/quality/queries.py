"""Named data quality queries on a data directory's landed files, deliveries and loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.metrics import to_trips_with_duplicates
from tripmill.operators.normalize import normalize
from tripmill.operators.queries import trip_metrics
from tripmill.operators.rollups import count_zone_hours
from tripmill.quality import audits, deliveries, landed, monitoring
from tripmill.scratch import materialize
from tripmill.sources.tables import (
    DELIVERED_PERIOD,
    RAW_TABLES,
    STORED_PERIOD,
    STORED_TABLES,
    DataFolder,
)


def run_dates_from_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the run date of each landed raw object from its path."""
    return landed.derive_run_dates(DataFolder(spark, data_dir).listing())


def raw_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both containers are non-empty and raw trip files have landed."""
    return landed.check_inputs(DataFolder(spark, data_dir).listing())


def landed_versus_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed files with loaded rows to identify dates that need a load or repair."""
    data = DataFolder(spark, data_dir)
    return landed.compare_landed_with_loaded(data.listing(), data.stored())


def schema_conformance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery against the declared schema and count values that casts would alter."""
    data = DataFolder(spark, data_dir)
    return deliveries.check_schemas({name: data.table(name) for name in RAW_TABLES})


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of each raw file: null, NaN, negative and distinct counts, min and max."""
    return deliveries.profile_columns(DataFolder(spark, data_dir).raw())


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows by months late, and how many of them also appear in another file."""
    return deliveries.count_late_rows(DataFolder(spark, data_dir).raw())


def code_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range vendors, payment types, zones and dates in cleaned trips."""
    trips = to_trips_with_duplicates(DataFolder(spark, data_dir).raw())
    return audits.find_domain_violations(trips, DELIVERED_PERIOD)


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their rate code and distance."""
    return audits.find_fare_outliers(
        to_trips_with_duplicates(DataFolder(spark, data_dir).raw())
    )


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether trip totals equal the sum of their charges, per vendor and day."""
    return audits.audit_totals(trip_metrics(spark, data_dir))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match negative-fare records to the trips they cancel and report the affected revenue."""
    raw_df = DataFolder(spark, data_dir).raw()
    return audits.match_reversals(normalize(raw_df), to_trips_with_duplicates(raw_df))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of consecutive hours in which a vendor has no trips."""
    trips = to_trips_with_duplicates(DataFolder(spark, data_dir).raw())
    return monitoring.find_outages(trips, DELIVERED_PERIOD)


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distributions of key trip attributes."""
    return monitoring.measure_drift(trip_metrics(spark, data_dir))


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone-hours with pickups far above the prior four-week average for that weekday and hour."""
    zone_hours = materialize(
        count_zone_hours(trip_metrics(spark, data_dir)), "zone-hours"
    )
    return monitoring.find_demand_spikes(zone_hours)
