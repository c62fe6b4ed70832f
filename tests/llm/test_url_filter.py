"""Compare trie-based URL filtering with brute-force rule matching. All URLs are synthetic."""

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import queries
from ledgerlake.llm.url_filter import ALLOW, BLOCK, Rule, RuleTrie, apply_url_rules
from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns
from tests.rows import frame

PAGE_SCHEMA = "page_id long, url string"
HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.one_of(st.just(""), st.text("ab/", max_size=4).map("/{}".format))
RULES = RuleTrie(map(Rule.parse, queries.URL_RULES))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS)),
    HOSTS,
    PATHS,
)
def test_trie_returns_longest_matching_rule(rules, host, path):
    host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule.host}")]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    expected = max(matching_rules, key=lambda rule: rule.precedence, default=None)
    assert RuleTrie(rules).longest_match(host, path) == expected


def test_block_rule_takes_precedence_on_tie():
    rules = RuleTrie(
        map(Rule.parse, ["allow A.test/x", "block a.test/x", "allow a.test/x"])
    )
    assert rules.longest_match("www.a.test", "/xy") == Rule(BLOCK, "a.test", "/x")


def test_rejects_rules_that_exceed_broadcast_limit_or_are_malformed():
    with pytest.raises(ValueError, match="exceed"):
        RuleTrie([Rule.parse("allow example.org/")], max_characters=5)
    with pytest.raises(ValueError, match="allow or block"):
        RuleTrie([Rule.parse("maybe example.org/")])


def test_handles_edge_case_urls(spark):
    long_path = "/es" * 100_000
    expected = {
        None: ("", "", None, "none"),
        "example.org/es/": ("", "", None, "none"),
        "http://example.org": ("example.org", "", None, "none"),
        "http://example.org?q=/es/": ("example.org", "", None, "none"),
        "x://WWW.Example.ORG/en/19#a": (
            "www.example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/en/21": ("example.org", "/en/21", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "http://É.example.com/de/\n?://": ("É.example.com", "/de/\n", "com/de/", BLOCK),
        "http://example.com/de": ("example.com", "/de", None, "none"),
        f"://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            BLOCK,
        ),
    }
    rows = [(None, None), (0, None), *enumerate(expected)]
    verdicts_df = apply_url_rules(
        with_conflicting_columns(frame(spark, PAGE_SCHEMA, rows)), RULES, default="none"
    )
    assert collect_sorted_rows(verdicts_df) == [
        (page_id, *expected[url]) for page_id, url in rows
    ]
    assert apply_url_rules(frame(spark, PAGE_SCHEMA, []), RULES).isEmpty()


def test_sample_verdicts_match_reference_sql(spark, sample_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_tables}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.URL_VERDICTS_SQL).to_arrow_table()
    assert_tables_equal(queries.url_verdicts(spark, sample_tables).toArrow(), expected)
