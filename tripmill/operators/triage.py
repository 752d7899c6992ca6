"""Identify and count the raw rows rejected during cleaning, with their rejection reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import added, explode_rows, alias_columns, quoted
from tripmill.functions.numbers import percent, sum_or_zero
from tripmill.functions.wallclock import week_start
from tripmill.operators.cleaning import (
    DEFAULT_LIMITS,
    CleaningLimits,
    is_valid,
    rule_failures,
)
from tripmill.operators.metrics import DERIVED_COLUMNS, add_metrics, has_plausible_speed
from tripmill.operators.normalize import normalize
from tripmill.operators.relational import (
    count_copies,
    window_partitioned_by,
    expand_copies,
)
from tripmill.schema import SOURCE_FILE


def count_rule_failures(
    raw: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the raw rows that fail each cleaning rule, and those that fail only that rule."""
    failures = rule_failures(limits)
    flags = normalize(raw).select(*alias_columns(failures))
    fails_one_rule = added(F.col(rule).cast("int") for rule in failures) == 1
    totals = flags.withColumn("alone", fails_one_rule).selectExpr(
        "count(*) AS raw_rows",
        *(f"count_if({rule}) AS {rule}" for rule in failures),
        *(f"count_if({rule} AND alone) AS only_{rule}" for rule in failures),
    )
    per_rule = explode_rows(
        {
            "rule_name": rule,
            "failed_rows": F.col(rule),
            "only_failed_rows": F.col(f"only_{rule}"),
        }
        for rule in failures
    )
    report = totals.select(per_rule, "raw_rows")
    return report.withColumn("failed_pct", percent("failed_rows", "raw_rows")).drop(
        "raw_rows"
    )


def failed_rule_names(limits: CleaningLimits = DEFAULT_LIMITS) -> Column:
    """Return a record's failed rules as a sorted, comma-separated string; empty if it is valid."""
    failures = rule_failures(limits)
    return F.concat_ws(
        ",", *(F.when(failures[rule], rule) for rule in sorted(failures))
    )


def classify_records(
    records: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Deduplicate normalized records, adding a `copies` count and `is_valid` and `is_trip` flags.

    Duplicates are counted map-side, so heavily duplicated records do not skew the shuffle.
    """
    valid = is_valid(limits)
    flags = {"is_valid": valid, "is_trip": valid & has_plausible_speed(limits)}
    return add_metrics(count_copies(records)).withColumns(flags).drop(*DERIVED_COLUMNS)


def _stage_counts() -> list[Column]:
    """Build aggregates over classified records to count the rows left after each cleaning stage."""
    return [
        sum_or_zero("copies").alias("raw_rows"),
        sum_or_zero(F.when(F.col("is_valid"), F.col("copies"))).alias("valid_rows"),
        F.count_if("is_valid").alias("clean_rows"),
        F.count_if("is_trip").alias("trip_rows"),
    ]


def file_retention(
    raw: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the rows remaining after each cleaning stage, evaluating each file independently."""
    classified = classify_records(normalize(raw, keep_source_file=True), limits)
    counts = classified.groupBy(SOURCE_FILE).agg(*_stage_counts())
    return counts.withColumn("pct_kept", percent("clean_rows", "raw_rows"))


def score_vendors(raw: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS) -> DataFrame:
    """Count the rows dropped at each stage and the store-and-forward rows, per vendor and week."""
    is_store_and_forward = F.trim("store_and_fwd_flag").isin("Y", "y")
    forwarded_count = sum_or_zero(F.when(is_store_and_forward, F.col("copies"))).alias(
        "forwarded_rows"
    )
    return (
        classify_records(normalize(raw), limits)
        .groupBy("vendor_id", week_start("pickup_datetime").alias("week_start"))
        .agg(*_stage_counts(), forwarded_count)
        .selectExpr(
            "vendor_id",
            "week_start",
            "raw_rows",
            "raw_rows - valid_rows AS invalid_rows",
            "valid_rows - clean_rows AS repeated_rows",
            "clean_rows - trip_rows AS too_fast_rows",
            "trip_rows",
            "forwarded_rows",
        )
    )


_TRIAGE_COLUMNS = ("copies", "is_valid", "is_trip", "is_first_file")


def triage(raw: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS) -> DataFrame:
    """Classify each record once per file, and flag the first file, by name, that contains it.

    `accepted_trips` and `rejected_rows` split the result; together they have one row for each
    raw row. Each window partition holds one row per file, regardless of the duplicate count.
    """
    records = normalize(raw, keep_source_file=True)
    record_cols = [quoted(name) for name in records.columns if name != SOURCE_FILE]
    file_rank = F.row_number().over(
        window_partitioned_by(*record_cols).orderBy(SOURCE_FILE)
    )
    return classify_records(records, limits).withColumn("is_first_file", file_rank == 1)


def accepted_trips(triaged: DataFrame) -> DataFrame:
    """Return the valid, deduplicated trips from triaged records, with metrics added."""
    accepted = triaged.filter("is_trip AND is_first_file")
    return add_metrics(accepted.drop(SOURCE_FILE, *_TRIAGE_COLUMNS))


def rejected_rows(
    triaged: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return every rejected raw row with its source file and `reason`.

    The reason lists the failed rules, or is 'duplicate' for an extra copy of a valid record,
    or 'speed' for the copy that is retained by deduplication but fails the speed rule.
    """
    valid = F.col("is_valid")
    passes_dedup = valid & F.col("is_first_file")
    rejections = explode_rows(
        [
            {
                "reason": F.when(valid, "duplicate").otherwise(
                    failed_rule_names(limits)
                ),
                "copies": F.col("copies") - passes_dedup.cast("bigint"),
            },
            {
                "reason": "speed",
                "copies": (passes_dedup & ~F.col("is_trip")).cast("bigint"),
            },
        ]
    )
    data_cols = [
        quoted(name) for name in triaged.columns if name not in _TRIAGE_COLUMNS
    ]
    with_rejections = triaged.filter("NOT (is_trip AND is_first_file AND copies = 1)")
    return expand_copies(with_rejections.select(*data_cols, rejections))
