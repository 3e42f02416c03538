"""Date and local time expressions, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, regexp_replace, regexp_substr, when

from landfall.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
# Date format of landing folder names.
FOLDER_DATE_FORMAT = "dd-MM-yyyy"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"


def format_folder_name(day: date) -> str:
    """Return the landing folder name for a date."""
    return f"{day:%d-%m-%Y}"


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text)


def iso_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd date, returning null if invalid."""
    return _null_unless_matches(text, _ISO_DATE).try_cast("date")


def us_date(text: ColumnOrName) -> Column:
    """Parse an M/d/yyyy date, returning null if invalid."""
    pattern = rf"(\d\d?)/(\d\d?)/({_YEAR})"
    return regexp_replace(
        _null_unless_matches(text, pattern), pattern, "$3-$1-$2"
    ).try_cast("date")


def local_time(text: ColumnOrName) -> Column:
    """Parse a local timestamp such as 2022-06-07T13:00 (seconds optional), returning null if invalid."""
    return _null_unless_matches(text, rf"{_ISO_DATE}T\d\d:\d\d(?::\d\d)?").try_cast(
        "timestamp_ntz"
    )


def period_year(period: ColumnOrName, century: int = 2000) -> Column:
    """Extract the year from a period label ending in a slash and two digits: 'Jun/09' -> 2009."""
    return regexp_substr(period, lit(r"(?<=/)\d\d\z")).cast("int") + century


def local_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return seconds since 1970-01-01 in local time, so that differences ignore daylight saving."""
    return (as_column(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "long"
    )


def seconds_of_day(timestamp: ColumnOrName) -> Column:
    return pmod(local_epoch_seconds(timestamp), SECONDS_PER_DAY)


def clock_parts(seconds_col: str) -> dict[str, Column]:
    """Split a column of seconds since midnight into hour, minute and second."""
    return {
        "hour": expr(f"CAST({seconds_col} DIV 3600 AS INT)"),
        "minute": expr(f"CAST({seconds_col} % 3600 DIV 60 AS INT)"),
        "second": expr(f"CAST({seconds_col} % 60 AS INT)"),
    }
