"""Promote a reviewed document collection from staging to production."""

from pyspark.sql import DataFrame

from landfall.operators.sync import diff_snapshots
from landfall.sources.keyed_table import KeyedTable


def promote_to_production(
    production: KeyedTable, staging: DataFrame, label: str = ""
) -> DataFrame:
    """Replace production with staging, and return a diff with the `action` for every key in either.

    The old collection stays readable until the new one is fully written.
    """
    previous_snapshot = production.read(staging.schema)
    production.replace(staging, label)
    return diff_snapshots(previous_snapshot, production.read(), production.keys)
