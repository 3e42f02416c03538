"""Tests for column functions, using synthetic edge-case and malformed values."""

import math
import random
import unicodedata
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, explode, lit, parse_json, struct
from pyspark.sql.types import ArrayType, MapType

from landfall.functions import (
    columns,
    dates,
    geo,
    json_values,
    map_text,
    markup,
    numbers,
    text,
)
from landfall.functions.scales import Scale
from landfall.plans.places.tags import (
    AREA_SCALE,
    CITY_SCALES,
    INDICATOR_SCALES,
    TAX_SCALES,
)
from landfall.schemas import DOUBLE, INT, STRING, build_struct
from tests.helpers import plain


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


def wrap_in_struct(function):
    return lambda column: struct(*function(column))


CASES = {
    "trimmed": (text.trimmed, {"\xa0 a b　\n": "a b", "": "", "\x1fa": "\x1fa"}),
    "blank_to_null": (text.blank_to_null, {" \xa0": None, "": None, " a ": "a"}),
    "strip_parenthesised": (
        text.strip_parenthesised,
        {"A (b) c (d)": "A  c", "A (b (c) d)": "A  d)", "A (b": "A (b"},
    ),
    "slug": (
        text.slug,
        {
            "Pantry: Figs (small, local), Dried": "pantry_figs_dried",
            "Take-away / Pie\xa0(1 kg)": "take_away_pie",
            "a, , b": "a__b",
            "--a--": "_a_",
        },
    ),
    "list_tokens": (text.list_tokens, {"a, b,, a ,\xa0": ["a", "b", "a"], "": []}),
    "file_stem": (
        text.file_stem,
        {"cities/costs_by_id/7.csv": "7", "a.csv.csv": "a.csv"},
    ),
    "parse_flag": (
        text.parse_flag,
        {" YES ": True, "1": True, "False": False, "0": False, "semi": None, "": None},
    ),
    "plain_number": (
        numbers.plain_number,
        {
            **{
                " 12.50\xa0": 12.5,
                "-3": -3.0,
                "+007": 7.0,
                "9" * 15: 999999999999999.0,
            },
            **dict.fromkeys(
                [
                    "1,204.50",
                    "?",
                    "",
                    "1e3",
                    "1d",
                    ".5",
                    "5.",
                    "450 EUR",
                    "NaN",
                    "9" * 16,
                    "١٢",
                ]
            ),
        },
    ),
    "first_number": (
        numbers.first_number,
        {"17098242.0 sq. km": 17098242.0, "about 61 km2": 61.0, "n/a": None},
    ),
    "format_price": (
        numbers.format_price,
        {
            "450.5": "450.50",
            "450.995": "451.00",
            "-1.005": "-1.01",
            "0": "0.00",
            "450 EUR": None,
        },
    ),
    "iso_date": (
        dates.iso_date,
        {
            "9999-12-31": date.max,
            "2023-02-29": None,
            "2024-3-4": None,
            "2024-03-04T": None,
        },
    ),
    "us_date": (
        dates.us_date,
        {
            "6/15/2024": date(2024, 6, 15),
            "02/29/2024": date(2024, 2, 29),
            "2/30/2024": None,
            "2024-06-15": None,
        },
    ),
    "local_time": (
        dates.local_time,
        {
            "2022-09-11T00:30": datetime(2022, 9, 11, 0, 30),
            "2022-06-07T25:00": None,
            "2022-06-07T13:00Z": None,
        },
    ),
    "period_year": (
        dates.period_year,
        {"Jun/09": 2009, "2023": None, "Dec/2023": None, "Dec/23\n": None},
    ),
    "parse_year_map": (
        map_text.parse_year_map,
        {
            "{'2021': 3.1, \"2022\": None, '2023': -1e-05}": {
                "2021": 3.1,
                "2022": None,
                "2023": -1e-05,
            },
            "{}": {},
            **dict.fromkeys(
                [
                    "{'2021': 3.1, ",
                    "{'21': 3.1}",
                    "{'2021': 'x'}",
                    "{'2021': 1} and more",
                ]
            ),
        },
    ),
    "parse_text_map": (
        map_text.parse_text_map,
        {
            repr(
                names := {"a": "N'Ko", "b": "x\xa0y, {z}", "c": 'it\'s "so" \\x'}
            ): names,
            **dict.fromkeys(["{'a': 1}", "{'a': None}", "{'a': 'b'", "[]"]),
        },
    ),
    "light_markup_to_html": (
        markup.light_markup_to_html,
        {
            "**a\nb** <5 & **c": "<b>a<br/>b</b> &lt;5 &amp; **c",
            "****": "<b></b>",
            "**\r**": "<b>\r</b>",
            "": "",
        },
    ),
    "break_sections": (
        markup.break_sections,
        {
            "x Información adicional: y 🎻🎻 z": "x \n\nInformación adicional:\n y \n🎻🎻 z",
            "Opiniones\r a 💬 b": "\n\nOpiniones\r a \n💬\n b",
            "Opiniones\n 星雲": "Opiniones\n \n星雲",
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_function_handles_edge_cases_and_null(spark, name):
    function, expected = CASES[name]
    expected = {**expected, None: None}
    assert dict(zip(expected, evaluate(spark, function, expected))) == expected


def test_ascii_fold_matches_nfkd_normalisation(spark):
    characters = [chr(code) for code in range(0x30000) if not 0xD800 <= code <= 0xDFFF]
    texts = [
        "|".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    texts += ["Málaga", "Straße", "Shefﬁeld", "東京", ""]
    expected = [
        unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode()
        for value in texts
    ]
    assert evaluate(spark, text.ascii_fold, [*texts, None]) == [*expected, None]


def test_splits_place_and_item_labels(spark):
    places = evaluate(
        spark,
        wrap_in_struct(text.split_place),
        ["Leon (old), Spain", "Austin, TX, USA, Earth", "Alone"],
    )
    assert plain(places) == [("Leon", "Spain"), ("Austin", "USA"), ("Alone", None)]
    labels = [
        "Pantry: Figs (small, local), Dried",
        "Sundries (other)",
        "A : b (c, d: e",
        "A: (), ,b)",
    ]
    assert plain(evaluate(spark, wrap_in_struct(text.split_item_label), labels)) == [
        ("Pantry", ["Figs", "small, local", "Dried"]),
        ("Sundries (other)", []),
        ("A", ["b c", "d"]),
        ("A", ["b"]),
    ]


def test_apply_aliases_replaces_exact_matches_only(spark):
    aliases = {"Tenerife": "Santa Cruz de Tenerife"}
    names = ["Tenerife", "Santa Cruz de Tenerife", None]
    assert evaluate(spark, lambda c: columns.apply_aliases(c, aliases), names) == [
        names[1],
        names[1],
        None,
    ]


def test_markup_preserves_html_when_escaping_is_disabled(spark):
    assert evaluate(
        spark, lambda c: markup.light_markup_to_html(c, escape=False), ["<i>\n"]
    ) == ["<i><br/>"]


def test_scale_labels_change_exactly_at_bounds(spark):
    scales = [
        AREA_SCALE,
        *(
            s
            for group in (CITY_SCALES, INDICATOR_SCALES, TAX_SCALES)
            for _, s in group.values()
        ),
    ]
    values = sorted(
        {
            bound - offset
            for scale in scales
            for bound in scale.bounds
            for offset in (0.0, 0.01)
        }
    )
    actual = evaluate(
        spark,
        lambda c: array(*(scale.label(c) for scale in scales)),
        [*values, None],
        "double",
    )
    expected = [
        [scale.labels[sum(b <= value for b in scale.bounds)] for scale in scales]
        for value in values
    ]
    assert actual == [*expected, [None] * len(scales)]


def test_scale_rejects_unsorted_bounds():
    with pytest.raises(ValueError):
        Scale((2, 1), ("a", "b", "c"))


def test_decimal_mean_matches_exact_half_up_rounding(spark):
    rng = random.Random(1)
    groups = [
        ["1.0", "1.01"],
        ["-1.0", "-1.01"],
        ["0.004999999"],
        ["-0.001"],
        ["0.0049999999996"],
    ]
    groups += [
        ["-0.0049999999996"],
        ["0.0049999999996", "0.0050000000004"],
        ["-0.01", "1e-18"],
        ["1e14", "0.01"],
    ]
    groups += [["1e16"], ["1e16", "-1e16", "3.0"]]
    groups += [[f"{rng.uniform(-40, 40):.1f}" for _ in range(20)] for _ in range(200)]
    rows = [
        (key, float(value)) for key, group in enumerate(groups) for value in group
    ] + [(-1, None)]
    means_df = (
        spark.createDataFrame(rows, "key int, value double")
        .groupBy("key")
        .agg(numbers.decimal_mean("value", 2))
    )
    exact_means = (sum(map(Decimal, group)) / len(group) for group in groups)
    expected = {
        key: float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for key, mean in enumerate(exact_means)
    }
    assert dict(means_df.collect()) == {**expected, -1: None}


def test_decimal_mean_does_not_overflow_on_large_doubles(spark):
    df = spark.range(2000).selectExpr("stack(2, 1, 1.5e308, 2, 9e14) AS (key, value)")
    means_df = df.groupBy("key").agg(numbers.decimal_mean("value", 2))
    assert dict(means_df.collect()) == pytest.approx({1: 1.5e308, 2: 9e14})


def test_integer_means_round_half_away_from_zero_or_truncate(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, 2), (2, -1), (2, -2), (3, None)], "key int, value int"
    )
    means_df = df.groupBy("key").agg(
        numbers.rounded_mean("value"), numbers.truncated_mean("value")
    )
    assert sorted(plain(means_df)) == [(1, 2, 1), (2, -2, -1), (3, None, None)]


def test_great_circle_km_handles_antimeridian_and_antipodes(spark):
    points = [
        (0.0, 179.5, 0.0, -179.5),
        (12.3, 45.0, -12.3, -135.0),
        (1.0, 1.0, 1.0, 1.0),
        (None, 0.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    distances = [
        row[0] for row in df.select(geo.great_circle_km("a", "b", "c", "d")).collect()
    ]
    assert distances == [
        pytest.approx(6371 * math.pi / 180),
        pytest.approx(6371 * math.pi),
        0.0,
        None,
    ]


def test_parse_json_object_requires_single_valid_object(spark):
    cases = {
        ' {"a": 1}\n': True,
        "{}": True,
        '{"a": 1': False,
        '{"a": 1}{"a": 1}': False,
        '{"a": 1}, 2': False,
    }
    cases |= {
        '{"a": 1}]': False,
        "[1]": False,
        "{'a': 1}": False,
        '{"a": NaN}': False,
        "": False,
        None: False,
    }
    assert evaluate(
        spark, lambda c: json_values.parse_json_object(c).isNotNull(), cases
    ) == list(cases.values())


def test_json_value_nulls_only_values_with_mismatched_types(spark):
    schema = build_struct(
        counts=ArrayType(INT),
        sizes=MapType(STRING, DOUBLE),
        names=ArrayType(STRING),
        owner=build_struct(name=STRING),
    )
    body = """{"counts": [1, "2", 3.5, null, true, 99999999999, [4], 5], "sizes": {"a": 1, "b": "2", "c": 1e2, "d": {}},
               "names": ["x", 7, {"y": 1}, null], "owner": "nobody"}"""
    parsed_df = spark.range(1).select(parse_json(lit(body)).alias("document"))
    decoded = parsed_df.select(json_values.json_value("document", "$", schema)).first()[
        0
    ]
    assert decoded.counts == [1, None, None, None, None, None, None, 5]
    assert decoded.sizes == {"a": 1.0, "b": None, "c": 100.0, "d": None}
    assert decoded.names == ["x", None, None, None]
    assert decoded.owner is None


def test_json_value_extracts_all_fields_with_one_document_lookup(spark):
    schema = build_struct(
        id=INT,
        owner=build_struct(name=STRING, age=INT),
        rooms=ArrayType(build_struct(size=DOUBLE)),
    )
    parsed_df = spark.range(1).select(
        explode(array(parse_json(lit("{}")))).alias("document")
    )
    execution = parsed_df.select(
        json_values.json_value("document", "$", schema).alias("home")
    )._jdf.queryExecution()
    assert execution.optimizedPlan().toString().count("try_variant_get(document#") == 1


def test_json_value_distinguishes_null_from_empty_and_matches_keys_exactly(spark):
    schema = build_struct(
        id=INT,
        owner=build_struct(**{"first name": STRING}),
        rooms=ArrayType(build_struct(tags=ArrayType(STRING))),
    )
    cases = {
        "{}": (None, None, None),
        '{"id": null, "owner": null, "rooms": null}': (None, None, None),
        '{"ID": 1, "owner": {}, "rooms": []}': (None, (None,), []),
        '{"id": 1.0, "owner": ["x"], "rooms": {"tags": []}}': (None, None, None),
        '{"id": 1, "owner": {"first name": ""}, "other": {"id": 2}}': (1, ("",), None),
        '{"rooms": [null, 3, {}, {"tags": []}, {"tags": [1]}]}': (
            None,
            None,
            [None, None, (None,), ([],), ([None],)],
        ),
        "[]": None,
        None: None,
    }
    decoded = evaluate(
        spark, lambda c: json_values.json_value(f"parse_json({c})", "$", schema), cases
    )
    assert plain(decoded) == list(cases.values())


def test_json_path_extraction_requires_single_valid_object(spark):
    cases = {
        '{"a": [1, 2]}': [1, 2],
        '{"a": []}': [],
        '{"a": 1}': None,
        "{}": None,
        '{"a": [1]} x': None,
        None: None,
    }
    cases |= {
        '{"a": [1]}, "end of body", null': None,
        '{"a": [1]}, "end of body"': None,
    }
    extracted = evaluate(
        spark, lambda c: json_values.parse_json_object(c, "$.a", "array<int>"), cases
    )
    assert extracted == list(cases.values())
