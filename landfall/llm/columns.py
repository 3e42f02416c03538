"""Column helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct, transform, xxhash64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a higher-order function."""
    return transform(array(value), body)[0]


def once(value: Column) -> Column:
    """Wrap an expression so that Catalyst cannot inline it into downstream filters and evaluate it again."""
    return explode(array(value))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that the operators expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a join key from the id and text hash, which works even if the id is null or shared by different texts."""
    return struct(
        col(id_col).cast("long").alias("doc_id"), xxhash64(text_col).alias("text_hash")
    )


def packed(docs: DataFrame) -> DataFrame:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return docs.select(struct("*").alias("row"))
