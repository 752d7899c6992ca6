"""Build and parse date-partitioned landing paths: `trips/YYYY/MM/DD/<file>`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.columns import ColumnOrName, as_column

LANDING_PREFIX = "trips/"

# Fallback for file names without a year and month; monthly files always land on day 01.
DEFAULT_YEAR_MONTH = ("2024", "01")
LANDING_DAY = "01"

# Number of path segments before the file name: prefix, year, month, day.
DATED_PATH_SEGMENTS = 4

# Prefix of the part files that Spark writes to an output directory.
PART_PREFIX = "part-"


def _parse_date_strict(date_str: Column) -> Column:
    """Parse a `YYYY/MM/DD` date (ASCII digits, year 1 or later); null if invalid."""
    is_well_formed = date_str.rlike(r"\A(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2}\z")
    return F.when(is_well_formed, F.translate(date_str, "/", "-").try_cast("date"))


def _day_folder(file_name: ColumnOrName) -> Column:
    """Build `YEAR/MONTH/01` from the name `x_y_YEAR-MONTH[_suffix].ext`, without validating it."""
    stem = F.regexp_replace(file_name, r"\.[^.]*\z", "")
    tokens = F.split(F.get(F.split(stem, "_"), 2), "-")
    year_month = F.when(F.size(tokens) == 2, tokens).otherwise(
        F.lit(list(DEFAULT_YEAR_MONTH))
    )
    return F.concat_ws("/", year_month, F.lit(LANDING_DAY))


def landing_path(file_name: ColumnOrName) -> Column:
    """Return a file's target path, relative to the landing directory."""
    return F.concat(
        F.lit(LANDING_PREFIX), _day_folder(file_name), F.lit("/"), as_column(file_name)
    )


def file_run_date(file_name: ColumnOrName) -> Column:
    """Return the first day of a file's landing month; null if the year or month is invalid."""
    return _parse_date_strict(_day_folder(file_name))


def path_segments(path: ColumnOrName) -> Column:
    """Split a slash-separated path into its non-empty segments."""
    return F.array_remove(F.split(path, "/"), "")


def path_run_date(path: ColumnOrName) -> Column:
    """Parse a date from the second through fourth path segments; null if invalid."""
    return _parse_date_strict(F.array_join(F.slice(path_segments(path), 2, 3), "/"))


def source_name_from_uri(uri: ColumnOrName) -> Column:
    """Extract the file name from a URI, or the parent directory name for a part file.

    Spark reports URIs percent-encoded, but `+` is a literal plus sign, not a space.
    """
    file_name = F.substring_index(uri, "/", -1)
    parent_name = F.substring_index(F.substring_index(uri, "/", -2), "/", 1)
    source_name = F.when(file_name.startswith(PART_PREFIX), parent_name).otherwise(
        file_name
    )
    return F.url_decode(F.replace(source_name, F.lit("+"), F.lit("%2B")))
