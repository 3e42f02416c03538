"""Tests for the license scanner, using a synthetic file tree and fictional copyright holders."""

import math
import textwrap
from collections import Counter

import pytest

from landfall.llm.license_texts import ALL_RIGHTS_RESERVED, NOTICES, TEMPLATES
from landfall.llm.licenses import UNRECOGNISED, scan_licenses
from tests.helpers import assert_same_rows
from tests.llm.corpora import generate_text

FILE_SCHEMA = "doc_id long, path string, text string"


def make_source_with_header(text):
    return textwrap.indent(textwrap.fill(text, 70), "# ") + "\n\nimport os\n"


def scan(spark, rows, **options):
    files = spark.createDataFrame(rows, FILE_SCHEMA).selectExpr(
        "*", "1 AS license", "2 AS directory", "3 AS row"
    )
    return scan_licenses(files, **options)


def test_detects_notices_at_any_position_and_ignores_unrelated_license_mentions(spark):
    bsd_header = (
        "# Copyright 2020 Ada Example.\n# All rights reserved.\n"
        + make_source_with_header(NOTICES["BSD-3-Clause"][-1])
    )
    cases = [(spdx, make_source_with_header(text)) for spdx, text in TEMPLATES]
    cases += [
        ("BSD-3-Clause", bsd_header),
        (
            "MIT",
            f"{generate_text(1, 30_000)}\nThis project is released under the MIT licence.\n{generate_text(2, 50)}",
        ),
        ("CC-BY-NC-4.0", "All rights reserved.\nLicensed under CC BY-NC 4.0."),
        (ALL_RIGHTS_RESERVED, "Copyright (c) 2021 Ada Example. All rights reserved."),
        (None, "You need a fishing licence and the permission of the owner."),
        (None, generate_text(3, 100)),
    ]
    result = scan(
        spark,
        [(doc_id, f"{doc_id}.py", text) for doc_id, (_, text) in enumerate(cases)],
    )
    assert_same_rows(
        result.select("doc_id", "license"), enumerate(spdx for spdx, _ in cases)
    )


def test_files_inherit_from_nearest_directory_with_license_file(spark):
    file_tree = {
        "LICENSE": (
            f"MIT License\n\nCopyright (c) 2020 Ada Example\n\n{NOTICES['MIT'][-1]}",
            "MIT",
            "own",
            None,
        ),
        "a.py": ("", "MIT", "inherited", "/"),
        "lib/COPYING.txt": (NOTICES["GPL-3.0"][-1], "GPL-3.0", "own", None),
        "/lib//x/y/z.py": (None, "GPL-3.0", "inherited", "/lib"),
        "lib/x/own.py": ("// SPDX-License-Identifier: ISC", "ISC", "own", None),
        "lib/x/license.py": ("pass", "GPL-3.0", "inherited", "/lib"),
        "library/b.py": ("pass", "MIT", "inherited", "/"),
        "vendor/LICENSE-2.0.md": ("Ask us first.", UNRECOGNISED, "own", None),
        "vendor/c.py": ("pass", UNRECOGNISED, "inherited", "/vendor"),
        None: ("pass", None, "none", None),
    }
    result = scan(
        spark, [(None, path, text) for path, (text, *_) in file_tree.items()] * 2
    )
    expected = [
        (path, *expected_fields) for path, (_, *expected_fields) in file_tree.items()
    ] * 2
    assert_same_rows(
        result.select("path", "license", "origin", "inherited_from"), expected
    )


def test_cosine_similarity_matches_tf_idf_reference(spark):
    templates = [
        ("A", "license to fish fish here"),
        ("B", "license to hunt"),
        ("A", None),
        (None, "license"),
    ]
    idf = {"fish": 1 + math.log(2), "here": 1 + math.log(2)}

    def compute_tf_idf(text):
        return {
            term: (1 + math.log(n)) * idf.get(term, 1)
            for term, n in Counter(text.split()).items()
        }

    doc_vector = compute_tf_idf("a license to fish")
    template_vector = compute_tf_idf(templates[0][1])
    dot = sum(
        weight * template_vector.get(term, 0) for term, weight in doc_vector.items()
    )
    cosine = (
        dot / math.hypot(*doc_vector.values()) / math.hypot(*template_vector.values())
    )
    templates_df = spark.createDataFrame(templates, "license string, text string")
    row = scan(
        spark, [(1, "f", "a license to fish")], templates=templates_df, min_cosine=0.1
    ).first()
    assert (row.license, row.cosine) == ("A", pytest.approx(cosine, abs=1e-6))


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []).collect() == []
