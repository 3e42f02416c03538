"""Match places and countries by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, substring

from landfall.functions.columns import ColumnOrName
from landfall.functions.text import ascii_fold, has_text
from landfall.operators.joins import enrich, skew_safe_join
from landfall.operators.reshape import with_column_no_pushdown
from landfall.runtime.sizing import broadcast_if_small, guard_exploded_broadcast

# Join keys are truncated to this length, which keeps the number of keys linear in the length of a name.
_KEY_LENGTH = 32
_SUBSTRINGS_PER_NAME = 100


def with_ascii_folded(
    df: DataFrame, name_col: ColumnOrName, output_col: str
) -> DataFrame:
    """Add the ASCII-folded name for accent-insensitive matching. Nulls become empty strings."""
    return with_column_no_pushdown(
        df, output_col, coalesce(ascii_fold(name_col), lit(""))
    )


def join_on_folded_name(
    df: DataFrame, dimension: DataFrame, name_col: str, how: str = "left"
) -> DataFrame:
    """Equi-join on the already folded `name_col`. Blank names never match."""
    return skew_safe_join(df, dimension.filter(has_text(name_col)), [name_col], how)


def containment_join(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    blocking_keys: Sequence[str],
) -> DataFrame:
    """Join rows with equal `blocking_keys` where either name contains the other. Blank names never match.

    Pairwise comparison is quadratic in the size of the largest block. Instead, each name is exploded
    into substrings that are equi-joined to the names on the other side, so the cost scales with the
    number of names and true matches. Every candidate pair is verified against the full names.
    """
    left = left.filter(has_text(left_col))
    right = right.filter(has_text(right_col))
    left_contains_right = _join_contained(
        left, left_col, right, right_col, blocking_keys
    )
    right_contains_left = _join_contained(
        right, right_col, left, left_col, blocking_keys
    )
    return left_contains_right.unionByName(
        right_contains_left.filter(f"{left_col} <> {right_col}")
    )


def _join_contained(
    texts: DataFrame,
    text_col: str,
    patterns: DataFrame,
    pattern_col: str,
    blocking_keys: Sequence[str],
) -> DataFrame:
    substrings = (
        texts.selectExpr("*", f"explode(sequence(1, length({text_col}))) AS _start")
        .selectExpr("*", f"substring({text_col}, _start, {_KEY_LENGTH}) AS _longest")
        .selectExpr("*", "explode(sequence(1, length(_longest))) AS _length")
        .selectExpr("* EXCEPT (_longest, _length)", "left(_longest, _length) AS _key")
    )
    lookup = broadcast_if_small(
        patterns.withColumn("_key", substring(pattern_col, 1, _KEY_LENGTH))
    )
    candidates = skew_safe_join(
        guard_exploded_broadcast(substrings, _SUBSTRINGS_PER_NAME),
        lookup,
        [*blocking_keys, "_key"],
    )
    # Matching only the first occurrence both verifies the full name and deduplicates the pairs.
    return candidates.filter(f"instr({text_col}, {pattern_col}) = _start").drop(
        "_start", "_key"
    )


def _look_up_code(
    df: DataFrame, key_sql: str, codes: DataFrame, output_col: str
) -> DataFrame:
    """Look up the SQL expression `key_sql` in a (`_spelling`, `code`) table and add the code as `output_col`."""
    lookup = codes.filter("_spelling <> ''").withColumnRenamed("code", output_col)
    return enrich(
        df.withColumn("_spelling", expr(key_sql)), lookup, ["_spelling"]
    ).drop("_spelling")


def with_alpha_3(
    df: DataFrame,
    countries: DataFrame,
    alpha_2_col: str,
    output_col: str = "country_3_code",
) -> DataFrame:
    """Add the alpha-3 code for a case-insensitive alpha-2 code, taking the smallest if several match."""
    codes = countries.groupBy(col("country_2_code").alias("_spelling"))
    return _look_up_code(
        df,
        f"upper({alpha_2_col})",
        codes.agg(expr("min(country_3_code) AS code")),
        output_col,
    )


def resolve_country(
    df: DataFrame,
    countries: DataFrame,
    aliases: DataFrame,
    name_col: str,
    alpha_2_col: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Add `country_3_code` and the `method` used to resolve it.

    Methods in order of precedence: 'name' (case-insensitive match on a country's name or either code),
    'code' (`alpha_2_col` matches an alpha-2 code) and 'alias' (exact match in the manually maintained
    `aliases`, where later rows override earlier ones). Unmatched rows get method 'unknown' and a null
    code, or fail the job if `strict` is set. The lookups never duplicate rows.
    """
    spellings_sql = "explode(array(lower(name), lower(country_2_code), lower(country_3_code))) AS _spelling"
    by_name = countries.selectExpr(spellings_sql, "country_3_code").groupBy("_spelling")
    by_alias = aliases.filter("country_code IS NOT NULL").groupBy(
        col("country_name").alias("_spelling")
    )

    df = _look_up_code(
        df,
        f"lower({name_col})",
        by_name.agg(expr("min(country_3_code) AS code")),
        "_by_name",
    )
    df = _look_up_code(
        df,
        name_col,
        by_alias.agg(expr("max_by(country_code, row_no) AS code")),
        "_by_alias",
    )
    methods = ["name", "alias"]
    if alpha_2_col:
        df = with_alpha_3(df, countries, alpha_2_col, "_by_code")
        methods.insert(1, "code")

    error_sql = f"raise_error(concat('unknown country: ', coalesce({name_col}, '')))"
    code_cols = [f"_by_{method}" for method in methods]
    when_clauses = " ".join(
        f"WHEN _by_{method} IS NOT NULL THEN '{method}'" for method in methods
    )
    resolved = {
        "country_3_code": expr(
            f"coalesce({', '.join(code_cols)}, {error_sql if strict else 'NULL'})"
        ),
        "method": expr(
            f"CASE {when_clauses} ELSE {error_sql if strict else repr('unknown')} END"
        ),
    }
    return df.withColumns(resolved).drop(*code_cols)
