"""Helpers for extracting keys encoded in the paths of landed files."""

import re
from datetime import date
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    substr,
    when,
)

from landfall.functions.columns import ColumnOrName
from landfall.functions.dates import iso_date
from landfall.sources import storage

# Matches a folder named dd-MM-yyyy, or a Hive-style key=yyyy-MM-dd partition.
DATE_FOLDER_PATTERN = r"(?<![^/])(?:[^/=]*=)?(\d\d-\d\d-\d{4}|\d{4}-\d\d-\d\d)/"


def with_file_path(df: DataFrame, root: str) -> DataFrame:
    """Add a `file_path` column to a file scan, holding each row's source path relative to `root`."""
    root_uri = storage.get_qualified_uri(df.sparkSession, root)
    root_path = unquote(urlsplit(root_uri).path).rstrip("/")
    # The scan reports a URI, where a plus sign is literal. Escape it, or `url_decode` would turn it into a space.
    path_sql = r"url_decode(replace(regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?', ''), '+', '%2B'))"
    decoded_path = expr(f"substring({path_sql}, {len(root_path) + 2})")
    # Decoding is slow and runs per row, so just strip the prefix from paths without percent-encoding.
    uri = col("_metadata.file_path")
    prefix = root_uri.replace(":///", ":/", 1).rstrip("/") + "/"
    rel_path = substr(uri.cast("binary"), lit(len(prefix) + 1)).cast("string")
    return df.withColumn(
        "file_path",
        when(uri.startswith(prefix) & ~rel_path.contains("%"), rel_path).otherwise(
            decoded_path
        ),
    )


def extract_path_key(pattern: str, path: ColumnOrName = "file_path") -> Column:
    """Extract the first capture group of the first `pattern` match in the path, or null if there is no match."""
    return get(regexp_extract_all(path, lit(pattern), 1), 0)


def extract_folder_date(path: ColumnOrName = "file_path") -> Column:
    """Extract the date from the path's date folder."""
    return iso_date(
        regexp_replace(
            extract_path_key(DATE_FOLDER_PATTERN, path),
            r"^(\d\d)-(\d\d)-(\d{4})",
            "$3-$2-$1",
        )
    )


def date_of_folder(path: str) -> date | None:
    """Parse the folder date of a single path; the pure-Python equivalent of `extract_folder_date`."""
    match = re.search(DATE_FOLDER_PATTERN, path)
    try:
        return match and date.fromisoformat(
            re.sub(r"^(\d\d)-(\d\d)-(\d{4})", r"\3-\2-\1", match[1])
        )
    except ValueError:
        return None
