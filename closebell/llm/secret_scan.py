"""Detect credentials in text and distinguish copied examples from likely live secrets. Uses only DataFrame functions.

A regex identifies what looks like a credential, but not whether it is sensitive. Corpus frequency is used for that:
a value found in many owners' repositories comes from documentation, while a value with a single owner is specific to
that owner. Raw values never leave the task that extracted them; only their hashes do.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from closebell.llm.documents import null_to_empty
from closebell.operators.joins import join_skewed
from closebell.sources.scratch import materialize

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


class SecretPattern(NamedTuple):
    """A detection rule: leftmost matches of ``regex`` whose ``value_group`` has at least ``shortest_value`` characters.

    Matches of a ``tentative`` pattern are low confidence and are reported only if they are classified as live.
    """

    kind: str
    regex: str
    value_group: int = 0
    shortest_value: int = 0
    tentative: bool = False


BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

# A maximal run of 20 or more token characters containing a digit, a lowercase letter and an uppercase letter.
OPAQUE_TOKEN = SecretPattern(
    "opaque",
    r"(?<![\w-])(?=[\w-]{20})(?=[\w-]*?\d)(?=[\w-]*?[a-z])(?=[\w-]*?[A-Z])[\w-]+",
    tentative=True,
)

# Obvious placeholder values: common dummy words, sequential digits, or a repeated character.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|12345678|(.)\1{7}"
)


def find_candidates(
    documents: DataFrame, repository: str, owner: str, patterns: Sequence[SecretPattern]
) -> DataFrame:
    """Materialize a unique ``row`` id, ``doc_id``, ``repository``, ``owner`` and ``matches`` for each input row."""
    texts = documents.select(
        "doc_id",
        col(repository).alias("repository"),
        col(owner).alias("owner"),
        null_to_empty("text").alias("text"),
    )
    matches = concat(
        *(
            _extract_matches(col("text"), rank, pattern)
            for rank, pattern in enumerate(patterns)
        )
    )
    row_id = monotonically_increasing_id().alias("row")
    return materialize(
        texts.select(row_id, "doc_id", "repository", "owner", matches.alias("matches")),
        "candidates",
    )


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count the distinct repositories and owners for each ``value_sha256``.

    A null owner counts as one additional owner, and a null repository as one additional repository for its owner.
    """
    occurrences = candidates.select("value_sha256", "owner", "repository").distinct()
    owner_counts = occurrences.groupBy("value_sha256", "owner").count()
    return owner_counts.groupBy("value_sha256").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )


def scan_secrets(
    documents: DataFrame,
    *,
    repository: str,
    owner: str,
    patterns: Sequence[SecretPattern] = (*BASE_PATTERNS, OPAQUE_TOKEN),
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row. ``repository`` and ``owner`` are column names in ``documents``.

    Findings are ordered by ``start``, then by pattern. ``start`` and ``end`` delimit the full match in code points,
    and the value is the last ``value_length`` code points of the match. Each finding also has ``kind``,
    ``value_sha256``, ``n_repositories``, ``n_owners`` and a ``status``:

    - ``example``: found under at least ``example_owners`` owners and in at least ``example_repositories`` repositories;
    - ``placeholder``: not an example, but clearly a dummy value;
    - ``live``: found under a single owner, in any number of repositories;
    - ``shared``: found under a few owners, for example after a fork.

    Returns one row per input row, even for null or duplicate ids; duplicate rows do not increase the owner or
    repository counts. Null or empty text has no findings, and long text is not truncated. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    document_matches = find_candidates(documents, repository, owner, patterns)
    running_window = (
        Window.partitionBy("row", "rank")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = (
        document_matches.select("row", "repository", "owner", inline("matches"))
        .withColumn("end", F.sum(col("gap") + col("length")).over(running_window))
        .filter("is_long_enough")
    )
    candidates = materialize(candidates, "placed-candidates")

    is_example = (col("n_owners") >= example_owners) & (
        col("n_repositories") >= example_repositories
    )
    status = (
        when(is_example, EXAMPLE)
        .when(col("is_stand_in"), PLACEHOLDER)
        .when(col("n_owners") == 1, LIVE)
        .otherwise(SHARED)
    )
    classified = join_skewed(
        candidates,
        count_repositories_and_owners(candidates),
        ["value_sha256"],
        spread_by="row",
    )
    classified = classified.withColumns(
        {"status": status, "start": col("end") - col("length")}
    )
    fields = (
        "start",
        "rank",
        "kind",
        "end",
        "value_length",
        "value_sha256",
        "n_repositories",
        "n_owners",
        "status",
    )
    sorted_findings = transform(
        sort_array(collect_list(struct(*fields))),
        lambda finding: finding.dropFields("rank"),
    )
    reported = classified.filter(~col("tentative") | (col("status") == LIVE))
    findings = reported.groupBy("row").agg(sorted_findings.alias("findings"))
    return document_matches.join(findings, "row", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def _extract_matches(text: Column, rank: int, pattern: SecretPattern) -> Column:
    """Extract a pattern's matches, each with its length and the preceding gap length. Running sums give the offsets."""
    regex = lit(pattern.regex)

    def build_match_struct(pair: Column, match_index: Column) -> Column:
        value = regexp_extract(pair["match"], pattern.regex, pattern.value_group)
        value = value if pattern.value_group else pair["match"]
        return struct(
            lit(rank).alias("rank"),
            lit(pattern.kind).alias("kind"),
            lit(pattern.tentative).alias("tentative"),
            match_index.alias("number"),
            length(pair["gap"]).alias("gap"),
            length(pair["match"]).alias("length"),
            length(value).alias("value_length"),
            (length(value) >= pattern.shortest_value).alias("is_long_enough"),
            value.rlike(_PLACEHOLDER_PATTERN).alias("is_stand_in"),
            sha2(value, 256).alias("value_sha256"),
        )

    # arrays_zip pairs the trailing gap with a null match.
    pairs = arrays_zip(
        split(text, regex).alias("gap"),
        regexp_extract_all(text, regex, 0).alias("match"),
    )
    match_structs = transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()), build_match_struct
    )
    return when(text.rlike(pattern.regex), match_structs).otherwise(array())
