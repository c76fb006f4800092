"""Rules outrank terms, and terms count only as words. All addresses are made up for the tests."""

import re
from itertools import product

import pytest

from footfall.llm import queries
from footfall.llm.url_filter import Rule, TermMatcher, Vocabulary, with_url_verdicts
from tests.compare import assert_rows_equal, make_df, get_physical_plan, to_records
from tests.llm import corpus

URL_FILTER_CASES = [
    (
        "http://A.Example.ORG/es/7?q#f",
        "a.example.org",
        "/es/7",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://casino.example.org/en/2", "casino.example.org", "/en/2", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?to=x://y.com/de/", "example.org", "", None, "allow"),
    ("ftp://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://É.example.com/DE/", "É.example.com", "/DE/", None, "allow"),
    ("http://example.net/%43asino", "example.net", "/%43asino", None, "block"),
    ("http://free-bets.example.net", "free-bets.example.net", "", None, "block"),
    ("http://freebets24.example.net", "freebets24.example.net", "", None, "block"),
    ("http://example.net/poker/poker", "example.net", "/poker/poker", None, "allow"),
    ("http://example.net/buy-cheap", "example.net", "/buy-cheap", None, "allow"),
    (
        "http://sussex.example/specialist",
        "sussex.example",
        "/specialist",
        None,
        "allow",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("example.net/" + "a-" * 100_000 + "xxx", "", "", None, "block"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_verdicts_match_expected_values(spark):
    pages_df = make_df(spark, [row[:1] for row in URL_FILTER_CASES * 2], "url string")
    result = with_url_verdicts(
        corpus.with_clashing_columns(pages_df, "host"), queries.URL_RULES
    )
    assert_rows_equal(
        result.select("url", "host", "path", "rule", "verdict"), URL_FILTER_CASES * 2
    )
    corpus.assert_extra_columns_preserved(to_records(result))
    assert with_url_verdicts(pages_df.limit(0)).collect() == []


def test_query_classifies_all_pages_in_single_pass(spark, sample_data):
    result = queries.url_verdicts(spark, sample_data)
    assert result.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert (
        len(to_records(result))
        == queries.read_table(spark, sample_data, "pages").count()
    )
    plan = get_physical_plan(result)
    assert (
        "Exchange" not in plan
        and "html" not in plan
        and plan.count("count_terms(") == 1
    )


def test_terms_match_only_in_tokens_composed_entirely_of_terms():
    terms = ("a", "ab", "bc", "cab")
    matcher = TermMatcher(Vocabulary(terms, {}))
    any_terms = f"(?:{'|'.join(terms)})*"
    for url in map("".join, product("abc-", repeat=6)):
        expected = {
            term
            for term in terms
            if re.search(rf"\b{any_terms}{term}{any_terms}\b", url)
        }
        assert matcher.terms_in(url) == expected


def test_block_rule_wins_ties_and_empty_vocabulary_allows(spark):
    pages_df = make_df(
        spark, [("http://a.example/",), ("http://xxx.test/",)], "url string"
    )
    rules = [Rule("allow", "example", "/"), Rule("block", "example", "/")]
    result = with_url_verdicts(pages_df, rules, Vocabulary((), {}))
    assert_rows_equal(
        result.select("rule", "verdict"), [("example/", "block"), (None, "allow")]
    )
    with pytest.raises(ValueError, match="maybe"):
        with_url_verdicts(pages_df, [Rule("maybe", "example", "/")])
