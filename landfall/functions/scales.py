"""Bucketing of numeric measurements into labeled ranges."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from landfall.functions.columns import quoted, sql_text


@dataclass(frozen=True)
class Scale:
    """Labeled buckets defined by ascending exclusive upper bounds, plus a final unbounded bucket."""

    bounds: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.bounds) + 1 or list(self.bounds) != sorted(
            set(self.bounds)
        ):
            raise ValueError(
                "a scale needs ascending bounds and one label more than bounds"
            )

    def label(self, column: str) -> Column:
        """Return the label of the bucket containing the column's value, or null for null input."""
        conditions = [*(f"< {bound}" for bound in self.bounds), "IS NOT NULL"]
        cases = (
            f"WHEN {quoted(column)} {cond} THEN {sql_text(label)}"
            for cond, label in zip(conditions, self.labels)
        )
        return expr(f"CASE {' '.join(cases)} END")
