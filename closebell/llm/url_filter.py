"""Allow or block URLs using rules, falling back to a classifier over host and path tokens.

Host names concatenate words, as in ``cheappillsonline``. They are segmented with the Viterbi algorithm and a unigram
model of the corpus, and multinomial naive Bayes scores the resulting tokens together with the path tokens. Word counts
and weights are joined as DataFrames, so there is no limit on the vocabulary size or the number of hosts.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    exp,
    explode,
    explode_outer,
    flatten,
    left,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from closebell.llm.documents import null_to_empty
from closebell.operators.joins import join_skewed
from closebell.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MAX_WORD_LENGTH = 24

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|$)|<!--.*?(?:-->|$)|<[^<>]*>"

# An out-of-vocabulary word gets the probability of a word seen once, divided by this factor for each letter.
_UNSEEN_LETTER_PENALTY = 10


class Rule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty if the URL is null or lacks ``://``."""
    host, path = (
        regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower()).alias("host"), path.alias(
        "path"
    )


def match_longest_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """Return the longest matching rule as a ``rule``/``verdict`` struct, or null. Ties go to the first rule."""
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def strip_html(html: Column) -> Column:
    """Remove tags, comments, scripts and styles from HTML."""
    return regexp_replace(html, _MARKUP_PATTERN, " ")


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in the ``text`` column that could appear in a host name."""
    words = texts.select(explode(split(lower("text"), r"\P{L}+")).alias("word"))
    return (
        words.filter(col("word").rlike(f"^[a-z]{{1,{MAX_WORD_LENGTH}}}$"))
        .groupBy("word")
        .count()
    )


def segment_words(
    name: str, word_counts: Mapping[str, int], total_count: int
) -> list[str]:
    """Split ``name`` into its most likely word sequence under a unigram model."""
    log_total = math.log(total_count + 2)
    unseen_letter_cost = math.log(_UNSEEN_LETTER_PENALTY)

    def cost(word: str) -> float:
        return (
            log_total - math.log(word_counts[word])
            if word in word_counts
            else log_total + unseen_letter_cost * len(word)
        )

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        starts = range(max(end - MAX_WORD_LENGTH, 0), end)
        best.append(
            min((best[start][0] + cost(name[start:end]), start) for start in starts)
        )
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segment_hosts(hosts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct ``host`` into ``host_words``, using the materialized output of ``count_words``.

    Runs of the letters a to z are split into words. Runs of digits or non-ASCII characters are kept as single tokens.
    """
    total_count = word_counts.agg(F.sum("count")).first()[0] or 0

    @arrow_udf("array<string>")
    def segment_udf(names: pa.Array, vocabs: pa.Array) -> pa.Array:
        pairs = zip(names.to_pylist(), vocabs.to_pylist(), strict=True)
        return pa.array(
            [segment_words(name, dict(vocab), total_count) for name, vocab in pairs],
            pa.list_(pa.string()),
        )

    name = col("name")
    parts = regexp_extract_all("host", lit(r"[a-z]+|[0-9]+|[^\x00-\x7F]+"), 0)
    names = (
        hosts.select("host")
        .distinct()
        .select("host", posexplode_outer(parts).alias("place", "name"))
    )
    names = materialize(names, "host-names")

    alpha_names = (
        names.filter(name.rlike("^[a-z]"))
        .select("name", sha2(name, 256).alias("name_key"))
        .distinct()
    )
    substrings = alpha_names.select(
        "name_key", explode(_candidate_substrings(name)).alias("word")
    )
    lattices = (
        join_skewed(substrings, word_counts, ["word"], spread_by="name_key")
        .groupBy("name_key")
        .agg(map_from_entries(collect_list(struct("word", "count"))).alias("known"))
    )
    vocab = coalesce("known", create_map().cast("map<string, long>"))
    segmented = alpha_names.join(lattices, "name_key", "left").select(
        "name", segment_udf(name, vocab).alias("words")
    )

    joined = join_skewed(
        names, materialize(segmented, "host-splits"), ["name"], "left", spread_by="host"
    )
    words = struct(
        "place", coalesce("words", array_compact(array(name))).alias("words")
    )
    return joined.groupBy("host").agg(
        flatten(sort_array(collect_list(words))["words"]).alias("host_words")
    )


@dataclass(frozen=True)
class NaiveBayes:
    """Binary multinomial naive Bayes model with prior log odds and a table of log-likelihood ratios per ``token``."""

    prior: float
    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float = 1.0) -> Self:
        """Fit on ``tokens`` and a boolean ``label`` with additive smoothing, ignoring rows with a null label."""
        examples = examples.filter(col("label").isNotNull())
        class_aggs = count_if("label").alias("yes"), count_if(~col("label")).alias("no")
        tokens = examples.select("label", explode("tokens").alias("token"))
        token_counts = materialize(
            tokens.groupBy("token").agg(*class_aggs), "token-counts"
        )
        class_counts = examples.agg(*class_aggs).first()
        totals = token_counts.agg(
            count("*").alias("tokens"),
            *(F.sum(label).alias(label) for label in ("yes", "no")),
        ).first()

        def log_likelihood(label: str) -> Column:
            return log(
                (col(label) + smoothing)
                / ((totals[label] or 0) + smoothing * totals["tokens"])
            )

        weights = token_counts.select(
            "token", (log_likelihood("yes") - log_likelihood("no")).alias("weight")
        )
        return cls(
            math.log(
                (class_counts["yes"] + smoothing) / (class_counts["no"] + smoothing)
            ),
            weights,
        )

    def log_odds(self, df: DataFrame) -> DataFrame:
        """Compute ``log_odds`` from the ``tokens`` of each unique ``row``, ignoring out-of-vocabulary tokens."""
        tokens = df.select("row", explode_outer("tokens").alias("token"))
        weighted = join_skewed(tokens, self.weights, ["token"], "left", spread_by="row")
        # Decimal sums are order-independent, which keeps verdicts near the threshold deterministic.
        weight_sum = F.sum(coalesce("weight", lit(0.0)).cast("decimal(18, 12)")).cast(
            "double"
        )
        return weighted.groupBy("row").agg((weight_sum + self.prior).alias("log_odds"))


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    word_counts: DataFrame,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``page_id`` and ``url`` row as allowed or blocked, given corpus counts from ``count_words``.

    The model is trained on all URLs that match a rule. Any other URL is blocked if its ``block_probability`` exceeds
    ``threshold``. The result has ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``host_words`` and
    ``block_probability``.

    Each input row produces one output row, even if its id is null or duplicated. A null or malformed URL has no tokens
    and is scored by the prior alone. If no URL matches a rule, the probability is 0.5. Other columns are ignored, and
    empty input returns an empty result.
    """
    urls = pages.select("page_id", *split_url(col("url")))
    hosts = materialize(
        segment_hosts(urls, materialize(word_counts, "word-counts")), "hosts"
    )
    path_words = regexp_extract_all(lower("path"), lit(r"\p{L}+|\p{N}+"), 0)
    tokens = concat(
        _tag_tokens("host:", col("host_words")), _tag_tokens("path:", path_words)
    )
    features = join_skewed(urls, hosts, ["host"], spread_by="page_id").select(
        "*",
        monotonically_increasing_id().alias("row"),
        match_longest_rule(col("host"), col("path"), rules).alias("fit"),
        tokens.alias("tokens"),
    )
    features = materialize(features, "urls")

    model = NaiveBayes.fit(
        features.select("tokens", (col("fit.verdict") == BLOCK).alias("label"))
    )
    probability = 1 / (1 + exp(-col("log_odds")))
    verdict = coalesce(
        "fit.verdict", when(probability > threshold, BLOCK).otherwise(ALLOW)
    )
    return features.join(model.log_odds(features), "row").select(
        *urls.columns,
        "fit.rule",
        verdict.alias("verdict"),
        "host_words",
        probability.alias("block_probability"),
    )


def _candidate_substrings(name: Column) -> Column:
    """Return the distinct substrings of ``name`` with at most ``MAX_WORD_LENGTH`` characters."""

    def prefixes(text: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(text)), lambda length: left(text, length)
        )

    windows = regexp_extract_all(name, lit(f"(?=(.{{1,{MAX_WORD_LENGTH}}}))"), 1)
    return array_distinct(flatten(transform(windows, prefixes)))


def _tag_tokens(tag: str, words: Column) -> Column:
    """Prefix words with a URL component tag and mask digits. Numbers are usually ids, so only their length matters."""
    return transform(
        words, lambda word: concat(lit(tag), translate(word, "123456789", "000000000"))
    )
