"""Tests for joins, reshaping, order statistics, synchronisation and HTML element selection on small DataFrames."""

import random
import statistics

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from landfall.operators.audit import find_duplicate_keys
from landfall.operators.html import Step, select_elements
from landfall.operators.joins import skew_safe_join
from landfall.operators.names import containment_join
from landfall.operators.nesting import entries_to_maps, maps_to_entries, nest_entries
from landfall.operators.order_statistics import exact_median, with_rank
from landfall.operators.reshape import field_or_null, flatten, flatten_indexed
from landfall.operators.sync import diff_snapshots, sync, upsert
from landfall.operators.translation import translate
from tests.helpers import assert_same_rows, plain


def test_containment_join_matches_full_names_in_both_directions(spark):
    rng = random.Random(1)
    long_name = "".join(rng.choices("ab", k=90))

    def generate_name_rows(count):
        short_names = [
            "".join(rng.choices("ab ", k=rng.randint(0, 7))) for _ in range(count)
        ]
        names = [*short_names, None, long_name, long_name[20:80], long_name[:60] + "c"]
        return [
            (key, block, name)
            for key, name in enumerate(names)
            for block in "xy"[: 1 + key % 2]
        ]

    left_rows = generate_name_rows(80)
    right_rows = generate_name_rows(60)
    joined_df = containment_join(
        spark.createDataFrame(left_rows, "left_id int, block string, spelling string"),
        "spelling",
        spark.createDataFrame(right_rows, "right_id int, block string, name string"),
        "name",
        ["block"],
    )
    expected = [
        (a[0], b[0], a[1])
        for a in left_rows
        for b in right_rows
        if a[1] == b[1]
        and (a[2] or "").strip()
        and (b[2] or "").strip()
        and (a[2] in b[2] or b[2] in a[2])
    ]
    assert_same_rows(joined_df.select("left_id", "right_id", "block"), expected)


def test_skew_safe_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        skew_safe_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_medians_and_ranks_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randint(-400, 4000) / 8 for _ in range(size)]
        for size in (1, 2, 3, 10, 1001, 4000)
    }
    groups[0] = [5.0, 5.0, 7.0, 7.0]
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame([*rows, (1, None)], "key int, value double")
    expected_medians = [
        (key, statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(exact_median(df, ["key"], "value", "median"), expected_medians)
    sorted_groups = {key: sorted(values) for key, values in groups.items()}
    expected_ranks = [
        (key, value, sorted_groups[key].index(value) + 1) for key, value in rows
    ]
    assert_same_rows(
        with_rank(df, ["key"], "value", "rank"), [*expected_ranks, (1, None, None)]
    )


def test_flatten_names_fields_by_path(spark):
    df = spark.createDataFrame(
        [(1, ((7,), (8,)), [["a", None, ""], None, ["b"]]), (2, None, [])],
        "id int, place struct<capital: struct<size: int>, languages: struct<n: int>>, grid array<array<string>>",
    )
    assert flatten(df, keep=["languages"]).columns == [
        "id",
        "place_capital_size",
        "place_languages",
        "grid",
    ]
    fields = {
        "place_capital_size": "7",
        "place_languages_n": "8",
        "grid_0_0": "a",
        "grid_0_2": "",
        "grid_2_0": "b",
    }
    assert_same_rows(
        flatten_indexed(df, "id"), [(1, *field) for field in fields.items()]
    )
    selected_df = df.select(
        field_or_null(df, "place.capital.size"), field_or_null(df, "place.mayor.name")
    )
    assert_same_rows(selected_df, [(7, None), (None, None)])


def test_nest_entries_keeps_latest_row_per_key_and_round_trips_through_maps(spark):
    prices_df = spark.createDataFrame(
        [(1, "b", 1.0, 1), (1, "b", None, 2), (1, "a", 3.0, 3), (1, None, 4.0, 4)],
        "city int, item string, cost double, row_no int",
    )
    nested_df = nest_entries(
        prices_df, ["city"], ["item", "cost"], ["row_no"], "prices"
    )
    maps_df = entries_to_maps(nested_df, "prices")
    assert maps_df.first().prices == {"a": 3.0, "b": None}
    assert (
        plain(maps_to_entries(maps_df, {"prices": "item"}))
        == plain(nested_df)
        == [(1, [("a", 3.0), ("b", None)])]
    )


def test_find_duplicate_keys_counts_null_and_empty_as_distinct_versions(spark):
    rows = [
        (1, None, None, 0.0),
        (1, None, None, -0.0),
        (1, "", None, 0.0),
        (1, None, [], 0.0),
        (2, "x", [], 1.0),
    ]
    df = spark.createDataFrame(
        rows + [(None, "y", [], 1.0)] * 2,
        "id int, text string, list array<int>, x double",
    )
    assert plain(find_duplicate_keys(df, ["id"])) == [(1, 4, 3)]


def test_upsert_replaces_matched_rows_and_keeps_unmatched_rows(spark):
    target_df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, text string")
    feed_df = spark.createDataFrame([(2, None), (3, "c")], target_df.schema)
    assert_same_rows(
        upsert(target_df, feed_df, ["id"]), [(1, "a"), (2, None), (3, "c")]
    )


def test_sync_merges_only_within_feed_scopes(spark):
    target_df = spark.createDataFrame(
        [
            (key, scope, "old", ("old", "mine"), 0)
            for key, scope in [(1, "a"), (2, "a"), (3, "a"), (4, "b")]
        ],
        "id int, scope string, title string, place struct<street: string, note: string>, since int",
    )
    feed_df = spark.createDataFrame(
        [(key, "a", None, ("new",), key in (1, 5)) for key in (1, 2, 5, 6)],
        "id int, scope string, title string, place struct<street: string>, complete boolean",
    )

    def apply_sync(df):
        return sync(
            df,
            feed_df,
            ["id"],
            scope=["scope"],
            writable="complete",
            on_insert={"since": lit(9)},
        )

    expected = [
        (1, "a", None, ("new", "mine"), 0),
        (2, "a", "old", ("old", "mine"), 0),
        (4, "b", "old", ("old", "mine"), 0),
        (5, "a", None, ("new", None), 9),
    ]
    assert_same_rows(apply_sync(target_df), expected)
    assert_same_rows(apply_sync(apply_sync(target_df)), expected)


def test_sync_rejects_feed_with_duplicate_keys(spark):
    feed_df = spark.createDataFrame([(1, "a"), (1, "b")], "id int, text string")
    with pytest.raises(PySparkException, match="repeats the key"):
        sync(feed_df.limit(0), feed_df, ["id"]).collect()


def test_diff_snapshots_is_null_safe_and_compares_maps_by_content(spark):
    schema = "id int, text string, tags map<string, int>"
    old_df = spark.createDataFrame(
        [(1, None, {"a": 1, "b": 2}), (2, None, {}), (3, "", {}), (4, "", {"a": 1})],
        schema,
    )
    new_df = spark.createDataFrame(
        [(1, None, {"b": 2, "a": 1}), (2, "", {}), (4, "", {"a": 2}), (5, "", None)],
        schema,
    )
    expected = [
        (1, "unchanged"),
        (2, "update"),
        (3, "delete"),
        (4, "update"),
        (5, "insert"),
    ]
    assert_same_rows(diff_snapshots(old_df, new_df, ["id"]), expected)


def test_selector_chains_handle_malformed_html(spark):
    # The page is synthetic and deliberately malformed.
    page = """<script>"<nav><a href=no>no</a></nav>"</script><!-- <nav></nav> --><![endif]></p>
        <NAV><ul><li><a href="/a?x=1&amp;y=2">A &lt; B<style>p{}</style></a><br>!<li><A href>open</ul><a>out</a></NAV>
        <div class="Ad"></div><div class="big ad">x<div><div><b>deep</b></div></div></div><div class="ad">cut"""
    chains = {
        "links": [Step("nav"), Step("a", index=None)],
        "first": [Step("li", index=0)],
        "missing": [Step("li", index=2), Step("a")],
        "adverts": [Step("div", index=None, has_class="ad")],
        "once": [Step("div", index=None), Step("b", index=None)],
    }
    pages_df = spark.createDataFrame(
        [(1, page), (2, None), (3, "")], "id int, html string"
    )
    elements_df = select_elements(pages_df, "html", chains).selectExpr(
        "chain", "position", "text", "attributes['href']"
    )
    expected = [
        ("links", 0, "A < B", "/a?x=1&y=2"),
        ("links", 1, "open", ""),
        ("links", 2, "out", None),
        ("first", 0, "A < B!open", None),
        ("adverts", 0, "xdeep", None),
        ("adverts", 1, "cut", None),
        ("once", 0, "deep", None),
    ]
    assert_same_rows(elements_df, expected)


def test_translate_flags_only_failed_rows(spark):
    def fake_translate(texts):
        if "poison" in texts:
            raise ConnectionError("refused")
        return [None if text == "hard" else text.upper() for text in texts]

    rows = [
        (1, "a", "b"),
        (2, "poison", "b"),
        (3, "a", "hard"),
        (4, None, ""),
        (5, None, None),
    ]
    df = spark.createDataFrame(rows, "id int, name string, text string").coalesce(1)
    translated_df = translate(
        df, {"name": "name_en", "text": "text_en"}, fake_translate
    )
    assert translated_df.columns == ["id", "name_en", "text_en", "failure"]
    succeeded_df = translated_df.filter("failure IS NULL").drop("failure")
    assert_same_rows(succeeded_df, [(1, "A", "B"), (4, None, ""), (5, None, None)])
    assert_same_rows(
        translated_df.filter("failure LIKE 'refused%'").select("id"), [(2,), (3,)]
    )
