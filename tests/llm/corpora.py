"""Small test corpora. All text in these tests is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """row key owner data spans size count piece start length offset score scores range guest lanes new
    group member digest n_words n_tokens n_hit item_ids sequence_id toxic family kept stays _block _number""".split()
SYLLABLES = "ka lo mi ne ru sa ti vo ña é ßu Ze".split()


def generate_text(seed: object, n_words: int, syllables: int = 3) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, syllables)))
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, a very long text, a duplicate row, a duplicate ID and boundary IDs."""
    duplicate_text = generate_text("twice", 120)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, generate_text("long", 40_000)),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, generate_text("one", 90)),
        (9006, generate_text("other", 90)),
        (None, generate_text("no id", 90)),
        (2**63 - 1, "NUL\0 byte 🎻 İstanbul ΣΑΣ é <|endoftext|>"),
        (-(2**63), "x"),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with those the operators use."""
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(partitions)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def check_passthrough_and_get_texts(result: DataFrame) -> list[tuple]:
    """Assert that a filtered corpus preserves its passthrough columns, then return its IDs and texts."""
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    rows = result.collect()
    assert all(set(row[2:]) == {"mine"} for row in rows)
    return [row[:2] for row in rows]
