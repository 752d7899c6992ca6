"""Look up the attributes of pickup and dropoff zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.relational import broadcast_if_small

UNKNOWN_BOROUGH = "Unknown"


def with_zone(
    df: DataFrame, zones: DataFrame, zone_id_col: str, **attributes: str
) -> DataFrame:
    """Left-join zone attributes on `zone_id_col`, each given as `new_name="lookup column"`.

    Attributes are null for zones missing from the lookup table.
    """
    attribute_cols = [
        F.col(source_col).alias(name) for name, source_col in attributes.items()
    ]
    lookup = broadcast_if_small(zones).select(
        F.col("location_id").alias("_zone"), *attribute_cols
    )
    return df.join(lookup, F.col(zone_id_col) == F.col("_zone"), "left").drop("_zone")


def with_borough(
    df: DataFrame, zones: DataFrame, zone_id_col: str, output_col: str
) -> DataFrame:
    """Add the zone's borough as `output_col`; 'Unknown' if it is null or the zone is unmatched."""
    return with_zone(df, zones, zone_id_col, **{output_col: "borough"}).fillna(
        {output_col: UNKNOWN_BOROUGH}
    )


def with_route_areas(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `pu_borough`, `pu_service_zone`, `do_borough` and `do_service_zone`."""
    for prefix in ("pu", "do"):
        attributes = {
            f"{prefix}_borough": "borough",
            f"{prefix}_service_zone": "service_zone",
        }
        df = with_zone(df, zones, f"{prefix}_location_id", **attributes)
    return df
