"""Licence detection for the files in a directory tree, using only built-in Spark functions.

Passages containing licence keywords are compared with templates by the cosine similarity of sparse TF-IDF vectors,
computed as a join on terms. A file without its own notice inherits from the nearest ancestor directory that
contains a licence file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    call_function,
    coalesce,
    col,
    concat,
    count_distinct,
    exists,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    lower,
    md5,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from landfall.llm.license_texts import ALL_RIGHTS_RESERVED, TEMPLATES
from landfall.operators.joins import enrich, skew_safe_join
from landfall.runtime.scratch import Materializer, materialize, workspace
from landfall.runtime.sizing import guard_exploded_broadcast

MIN_COSINE = 0.7
# SPDX value for a licence that could not be identified.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser))?\z"
)
# Use single words, because a phrase would be missed if it spanned a line break.
_LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "reserved",
    "permission",
    "domain",
    "released",
)
_COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/\*|\*|--|;).*+\R?)++"
_BLANK_LINE = r"\n[ \t\r#/*;-]*\n"
# Estimated terms per passage and directory depth per file, used to size joins.
_TERMS_PER_PASSAGE, _DEPTH = 50, 10


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in notice templates as a DataFrame of `license` and `text`."""
    licenses, texts = (
        split(lit("\0".join(column)), "\0") for column in zip(*TEMPLATES)
    )
    return (
        spark.range(0, 1, 1, 1)
        .select(inline(arrays_zip(licenses, texts)))
        .toDF("license", "text")
    )


def _has_license_keyword(text: Column) -> Column:
    return exists(
        array(lower(text)),
        lambda lowered: greatest(
            *(lowered.contains(keyword) for keyword in _LICENSE_KEYWORDS)
        ),
    )


def _extract_candidate_passages(text: Column, is_license_file: Column) -> Column:
    """Extract the distinct lines, paragraphs, comment blocks and whole licence files that contain a licence keyword."""
    passages = concat(
        split(text, "\n"),
        split(text, _BLANK_LINE),
        regexp_extract_all(text, lit(_COMMENT_BLOCK), 0),
        array(when(is_license_file, text)),
    )
    return when(
        _has_license_keyword(text),
        array_distinct(F.filter(passages, _has_license_keyword)),
    )


def _term_frequencies(texts: DataFrame, key: str) -> DataFrame:
    """Compute the log-scaled term frequency `tf` for each `key` and `term` (a word or version number)."""
    normalized_text = replace(lower("text"), lit("licenc"), lit("licens"))
    terms = regexp_extract_all(normalized_text, lit(r"\p{L}++|\d++(?:\.\d++)?"), 0)
    counts = (
        texts.select(key, explode(terms).alias("term")).groupBy(key, "term").count()
    )
    return counts.select(key, "term", (1 + log("count")).alias("tf"))


def _build_template_vectors(
    templates: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each term's `idf` across licences and each template's L2-normalised TF-IDF vector."""
    templates = templates.select("license", "text").dropna().distinct()
    templates = store(
        templates.withColumn(
            "template", struct("license", xxhash64("text").alias("number"))
        )
    )
    frequencies = _term_frequencies(templates, "template")
    n_licenses = templates.select("license").distinct().count()
    idf_expr = 1 + log(lit(n_licenses) / count_distinct("template.license"))
    idf = store(frequencies.groupBy("term").agg(idf_expr.alias("idf")).coalesce(1))

    weights = frequencies.join(idf, "term").selectExpr(
        "template", "term", "tf * idf AS weight"
    )
    norms = weights.groupBy("template").agg(
        expr("sqrt(sum(weight * weight)) AS length")
    )
    vectors = weights.join(norms, "template").selectExpr(
        "template", "term", "weight / length AS unit_weight"
    )
    return idf, store(vectors.coalesce(1))


def _match_passages(
    passages: DataFrame, templates: DataFrame, min_cosine: float, store: Materializer
) -> DataFrame:
    """Return the closest `license`, its `cosine` and the dot product for each `passage` that meets `min_cosine`.

    Out-of-vocabulary terms, such as the name of a copyright holder, get the minimum IDF.
    """
    idf, vectors = _build_template_vectors(templates, store)
    frequencies = guard_exploded_broadcast(
        _term_frequencies(passages, "passage"), _TERMS_PER_PASSAGE
    )
    weights = store(
        enrich(frequencies, idf, ["term"]).selectExpr(
            "passage", "term", "tf * nvl(idf, 1) AS weight"
        )
    )
    norms = weights.groupBy("passage").agg(expr("sqrt(sum(weight * weight)) AS length"))
    terms_by_pair = skew_safe_join(weights, vectors, ["term"]).groupBy(
        "passage", "template"
    )
    dot_products = terms_by_pair.agg(expr("round(sum(weight * unit_weight), 9) AS dot"))
    best_matches = dot_products.groupBy("passage").agg(
        expr("min(struct(-dot, template.license, dot)) AS best")
    )
    matches = best_matches.join(norms, "passage")
    matches = matches.selectExpr(
        "passage", "best.license", "best.dot", "round(best.dot / length, 6) AS cosine"
    )
    return matches.filter(col("cosine") >= min_cosine)


def _select_best_match(*extra_columns: str) -> Column:
    """Return an aggregate that selects the match with the highest dot product.

    "All rights reserved" ranks below any grant, since many grants are preceded by it. NOASSERTION ranks last.
    """
    sort_keys = [
        col("license") == UNRECOGNISED,
        col("license") == ALL_RIGHTS_RESERVED,
        -col("dot"),
    ]
    return F.min(struct(*sort_keys, "license", "cosine", *extra_columns)).alias("match")


def _resolve_directory_licenses(files: DataFrame) -> DataFrame:
    """Resolve the licence of each `directory` from its own licence files, or the nearest ancestor that has any."""
    declared = (
        files.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(_select_best_match())
    )
    depths = sequence(lit(1), size(split("directory", "/")))
    ancestor_paths = transform(
        depths,
        lambda depth: call_function(
            "substring_index", col("directory"), lit("/"), depth
        ),
    )
    ancestors = (
        files.select("directory")
        .dropna()
        .distinct()
        .withColumn("ancestor", explode(ancestor_paths))
    )
    ancestor_licenses = skew_safe_join(
        guard_exploded_broadcast(ancestors, _DEPTH), declared, ["ancestor"]
    )
    nearest = F.max(struct("ancestor", "match.license", "match.cosine")).alias(
        "inherited"
    )
    return ancestor_licenses.groupBy("directory").agg(nearest)


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Detect the `license`, with its `cosine` similarity and `origin`, for each row of `doc_id`, `path` and `text`.

    `origin` is 'own', 'inherited' or 'none', and `inherited_from` is the source directory, such as `/a/b` or `/`.
    A licence file that matches no template is marked NOASSERTION, which files under its directory inherit, since
    an ancestor's licence no longer applies there. If there are several notices, the strongest match is used, with
    ties broken by identifier. `templates` has `license` and `text` columns and defaults to `standard_templates`.

    A null or empty text has no notice but can inherit a licence. A null path belongs to no directory. Duplicate
    rows and rows with a null id are preserved.
    """
    spark = files.sparkSession
    templates = standard_templates(spark) if templates is None else templates
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    normalized_path = regexp_replace(concat(lit("/"), "path"), "/+", "/")
    with workspace(spark) as store:
        scanned = store(
            files.select(
                "doc_id",
                "path",
                regexp_replace(normalized_path, r"/[^/]*\z", "").alias("directory"),
                is_license_file.alias("is_license_file"),
                _extract_candidate_passages(col("text"), is_license_file).alias(
                    "passages"
                ),
                monotonically_increasing_id().alias("row"),
            )
        )
        passages = scanned.select("row", explode("passages").alias("text")).withColumn(
            "passage", md5("text")
        )
        matches = _match_passages(
            passages.select("passage", "text").distinct(), templates, min_cosine, store
        )
        file_matches = (
            skew_safe_join(passages.drop("text"), matches, ["passage"])
            .groupBy("row")
            .agg(_select_best_match("dot"))
        )
        file_matches = file_matches.select(
            "row", "match.license", "match.cosine", "match.dot"
        )
        detected_license = coalesce(
            "license", when(col("is_license_file"), UNRECOGNISED)
        )
        classified = store(
            enrich(scanned.drop("passages"), file_matches, ["row"]).withColumn(
                "license", detected_license
            )
        )

        is_inherited = expr("license IS NULL AND inherited IS NOT NULL")
        result = enrich(
            classified, _resolve_directory_licenses(classified), ["directory"]
        ).select(
            "doc_id",
            "path",
            coalesce("license", "inherited.license").alias("license"),
            when(is_inherited, col("inherited.cosine"))
            .otherwise(col("cosine"))
            .alias("cosine"),
            when(is_inherited, "inherited")
            .when(col("license").isNotNull(), "own")
            .otherwise("none")
            .alias("origin"),
            when(is_inherited, expr("nvl(nullif(inherited.ancestor, ''), '/')")).alias(
                "inherited_from"
            ),
        )
        return materialize(result)
