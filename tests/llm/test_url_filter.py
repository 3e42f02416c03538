"""Tests for URL filter rules and their propagation to aliases. All URLs and pages are synthetic."""

import duckdb
import pytest

from landfall.llm.expected_sql import RULED_URLS_SQL
from landfall.llm.queries import url_verdicts
from landfall.llm.url_filter import extract_url_aliases, apply_url_rules
from tests.helpers import assert_same_rows, get_sample_data_dir, read_table_rows

PAGE = "page_id long, url string, html string"
RULE = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "HTTP://WWW.Example.COM/en/x",
    "http://a.www.example.com/en/?q=/",
    "http://notexample.com/en/",
    "http://example.com",
    "http://example.com/EN/",
    "http://example.com:80/en/",
    "http://É.net/fr/#/x",
    "://net/es/\n",
    "a?b=http://x.net/fr/",
    "http://" + "a." * 20_000 + "net/es/",
]


def make_canonical_link(target):
    return f'<link rel="canonical" href="{target}">'


def test_url_verdicts_match_reference_sql(spark, tmp_path):
    rows = [
        tuple(row.values()) for row in read_table_rows(get_sample_data_dir(), "pages")
    ]
    rows += [(None, url, None) for url in EDGE_CASE_URLS] * 2
    pages_df = spark.createDataFrame(rows, PAGE).selectExpr(
        "*", "1 AS host", "2 AS rule", "3 AS verdict", "4 AS link"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    conn = duckdb.connect()
    conn.sql(
        f"CREATE VIEW pages AS SELECT page_id, url FROM '{tmp_path}/pages.parquet/*.parquet'"
    )
    assert_same_rows(
        url_verdicts(spark, str(tmp_path)).drop("blocked_by"),
        conn.sql(RULED_URLS_SQL).fetchall(),
    )


def test_blocks_propagate_through_alias_chains_unless_allowlisted(spark):
    rules = [
        ("bad.test", None, "block"),
        ("good.test", "/", "allow"),
        (None, "/", "block"),
    ]
    rules += [("TIE.test", "/", "block"), ("tie.test", "/", "allow")]
    pages = [
        (1, "http://mirror.test/a#top", make_canonical_link("https://short.test/0")),
        (2, "http://bad.test/b", make_canonical_link("//copy.test")),
        (3, "https://COPY.test/", None),
        (4, "http://bad.test/c", make_canonical_link("http://good.test/c")),
        (5, "http://third.test/c", make_canonical_link("http://good.test/c")),
        (6, "http://mirror.test/a?other", ""),
        (7, "http://tie.test/", ""),
        (8, None, make_canonical_link("http://bad.test/")),
        (9, "no scheme", make_canonical_link("http://bad.test/")),
    ]
    hops = [
        (f"http://short.test/{hop}", f"http://short.test/{hop + 1}")
        for hop in range(200)
    ]
    hops += [
        ("http://short.test/200", "http://www.bad.test/end"),
        ("http://short.test/9", "http://short.test/0"),
    ]
    redirects_df = spark.createDataFrame(
        [*hops, (None, "http://bad.test/")], "url string, target string"
    )
    verdicts_df = apply_url_rules(
        spark.createDataFrame(pages, PAGE),
        spark.createDataFrame(rules, RULE),
        redirects_df,
    )
    expected = [
        (1, None, "block", "bad.test"),
        (2, "bad.test", "block", None),
        (3, None, "block", "bad.test"),
    ]
    expected += [(4, "bad.test", "block", None), (7, "tie.test/", "allow", None)]
    expected += [(page_id, None, "allow", None) for page_id in (5, 6, 8, 9)]
    assert_same_rows(verdicts_df.drop("host", "path"), expected)


def test_extracts_aliases_only_from_active_canonical_and_refresh_tags(spark):
    html = f"""<!-- {make_canonical_link("/comment")} --><script>'{make_canonical_link("/script")}'</script><link rel=icon href=/icon>
        <LINK title="a > b" HREF='../up?a=1&amp;b=2' REL='alternate Canonical'>{make_canonical_link("http://[broken")}
        <meta content="0; URL='/moved'" http-equiv=Refresh><meta http-equiv="refresh" content="30">"""
    aliases_df = extract_url_aliases(
        spark.createDataFrame([(1, "http://site.test/a/b/c", html)], PAGE)
    )
    targets = [row.target for row in aliases_df.collect()]
    assert targets == ["http://site.test/a/up?a=1&b=2", None, "http://site.test/moved"]


def test_accepts_empty_tables_and_rejects_unknown_verdict(spark):
    empty_pages_df = spark.createDataFrame([], PAGE)
    assert (
        apply_url_rules(empty_pages_df, spark.createDataFrame([], RULE)).collect() == []
    )
    with pytest.raises(Exception, match="must be allow or block"):
        apply_url_rules(
            empty_pages_df, spark.createDataFrame([("a.test", "/", "deny")], RULE)
        )
