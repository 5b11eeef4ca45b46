import math
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from closebell.llm.queries import URL_RULES
from closebell.llm.url_filter import (
    ALLOW,
    BLOCK,
    NaiveBayes,
    Rule,
    segment_words,
    classify_urls,
    match_longest_rule,
    split_url,
    strip_html,
    count_words,
)
from tests.llm.corpus import to_multiset, make_df

PAGES_SCHEMA = "page_id long, url string"
WORDS = "cheap pills casino bonus online city library museum news daily"


def counts_of(spark, text):
    return count_words(make_df(spark, [(1, text), (2, None)]))


def test_splits_url_and_matches_longest_rule(spark):
    expected = [
        (
            "https://WWW.Example.com/en/a?x=/b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("https://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://net/fr/1", "net", "/fr/1", "net/fr/", BLOCK),
        ("http://a.net/fr", "a.net", "/fr", None, None),
        ("http://example.com", "example.com", "", None, None),
        ("http://ÄB.com:80/x", "Äb.com:80", "/x", None, None),
        ("x://a.org?u=http://b.com/", "a.org", "", None, None),
        ("example.com/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    urls_df = make_df(spark, [row[:1] for row in expected], "url string").select(
        "url", *split_url(col("url"))
    )
    matched_df = urls_df.select(
        "*", match_longest_rule(col("host"), col("path"), URL_RULES).alias("fit")
    )
    assert to_multiset(matched_df.select(*urls_df.columns, "fit.*")) == to_multiset(
        expected
    )


@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(1, 50)),
)
def test_viterbi_finds_maximum_likelihood_segmentation(name, counts):
    total = sum(counts.values())

    def likelihood(words):
        return math.prod(
            counts.get(word, 10.0 ** -len(word)) / (total + 2) for word in words
        )

    candidates = (
        "".join(map(str.__add__, name, (*separators, "")))
        for separators in product(("", " "), repeat=len(name) - 1)
    )
    segments = segment_words(name, counts, total)
    assert "".join(segments) == name
    assert math.isclose(
        likelihood(segments),
        max(likelihood(candidate.split()) for candidate in candidates),
    )


def test_words_are_counted_in_visible_text_only(spark):
    html = "<style>p{x}</style><p class='y'>One two</p><!-- z --><script>a<b</script>TWO für"
    texts_df = make_df(spark, [(1, html)]).select(strip_html(col("text")).alias("text"))
    assert to_multiset(count_words(texts_df)) == to_multiset([("one", 1), ("two", 2)])


def test_naive_bayes_log_odds_match_formula(spark):
    examples = [
        (0, ["a", "a", "b"], True),
        (1, ["b", "c"], False),
        (2, ["c"], False),
        (3, ["a", "c", "new"], None),
    ]
    examples_df = make_df(
        spark, examples, "row long, tokens array<string>, label boolean"
    )
    positive_counts = Counter("aab")
    negative_counts = Counter("bcc")
    weights = {
        token: math.log((positive_counts[token] + 1) / (negative_counts[token] + 1))
        for token in "abc"
    }
    expected = {
        row_id: math.log(2 / 3) + sum(weights.get(token, 0) for token in tokens)
        for row_id, tokens, _ in examples
    }
    assert dict(
        NaiveBayes.fit(examples_df).log_odds(examples_df).collect()
    ) == pytest.approx(expected)


def test_classifies_unmatched_hosts_by_words_and_missing_hosts_by_prior(no_broadcast):
    # These hosts are synthetic test data.
    blocked_hosts = ["cheappills", "casinobonus"]
    allowed_hosts = ["citylibrary", "museumnews", "dailynews"]
    rules = [
        Rule(BLOCK if name in blocked_hosts else ALLOW, f"{name}.test")
        for name in blocked_hosts + allowed_hosts
    ]
    unmatched_hosts = ["cheapcasino24", "daily-citymuseum"]
    pages = [
        (n, f"http://{name}.test/{n}")
        for n, name in enumerate(blocked_hosts + allowed_hosts + unmatched_hosts)
    ]
    pages += [(None, None), (7, ""), (7, ""), (8, "http://" + "library" * 500)]
    result = classify_urls(
        make_df(no_broadcast, pages, PAGES_SCHEMA),
        rules,
        counts_of(no_broadcast, WORDS),
    ).collect()
    by_id = {row.page_id: row for row in result}
    assert len(result) == len(pages)
    assert (by_id[0].rule, by_id[0].verdict) == ("cheappills.test/", BLOCK)
    assert (by_id[5].rule, by_id[5].verdict, by_id[5].host_words) == (
        None,
        BLOCK,
        ["cheap", "casino", "24", "test"],
    )
    assert (by_id[6].verdict, by_id[6].host_words) == (
        ALLOW,
        ["daily", "city", "museum", "test"],
    )
    assert (by_id[None].host_words, by_id[None].block_probability) == (
        [],
        pytest.approx(3 / 7),
    )
    assert by_id[8].host_words == ["library"] * 500


def test_handles_empty_input_and_no_training_data(spark):
    assert classify_urls(
        make_df(spark, [], PAGES_SCHEMA), URL_RULES, counts_of(spark, WORDS)
    ).isEmpty()
    row = classify_urls(
        make_df(spark, [(1, "http://a.org/")], PAGES_SCHEMA), [], counts_of(spark, "")
    ).first()
    assert (row.verdict, row.block_probability) == (ALLOW, 0.5)
