"""Detect credentials and use ownership counts to distinguish likely live secrets from examples.

A value published by many owners was likely copied from documentation, while a value used by a single owner, in any
number of repositories, is probably real. Candidates are therefore hashed and counted across the corpus. Only hashes
are shuffled or stored, never raw text or values, and the scan uses only built-in Spark functions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from clickrank.llm.columns import null_to_empty
from clickrank.operators.joins import join_lookup
from clickrank.storage.workspace import materialize

# Keywords and repeated characters that indicate a placeholder value.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|xxxxx"
_MIN_DISTINCT_CHARACTERS = 5


@dataclass(frozen=True)
class _SecretRule:
    """Detection rule: leftmost non-overlapping matches of ``pattern`` are candidates if their value passes ``accepts``."""

    name: str
    pattern: str
    accepts: Callable[[Column], Column]
    value_group: int = 0
    only_if_live: bool = False


def _has_mixed_case_and_digits(value: Column) -> Column:
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")


_SECRET_RULES = [
    _SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda value: length(value) >= 6,
        value_group=2,
    ),
    _SecretRule("access", r"AKIA[A-Z0-9]+", lambda value: length(value) >= 20),
    _SecretRule("hex", r"[0-9a-f]{24,}", isnotnull),
    # This pattern is prone to false positives, so matches are reported only if corpus-wide counts classify them as live.
    _SecretRule(
        "opaque",
        r"(?<![\w+/-])[\w+/-]{20,}",
        _has_mixed_case_and_digits,
        only_if_live=True,
    ),
]
PATTERN_KINDS = [rule.name for rule in _SECRET_RULES if not rule.only_if_live]


def find_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for every input row, including duplicates and null ids.

    Each secret has a ``kind``, the ``start`` and exclusive ``end`` of its match in code points, the ``value_sha256``,
    the ``n_repositories`` and ``n_owners`` counts for the value, and a ``verdict``. Secrets are ordered by start and
    kind. Null text yields no secrets.

    A value is an ``example`` if it has at least ``example_owners`` owners, or multiple owners and at least
    ``example_repositories`` repositories. Otherwise it is a ``placeholder`` if it looks like one, ``shared`` if it has
    multiple owners, and ``live`` if neither applies. All null owners count as one, as do an owner's null repositories.
    """
    scanned = materialize(_scan_documents(docs, repository, owner))
    matches = (
        scanned.select("*", posexplode("matches"))
        .select("*", "col.*")
        .drop("matches", "col")
    )
    ownership_counts = (
        matches.filter("accepted")
        .select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )

    running_window = (
        Window.partitionBy("row", "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(running_window)
    )
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    verdict = (
        when(
            (n_owners >= example_owners)
            | (n_owners > 1) & (n_repositories >= example_repositories),
            "example",
        )
        .when(col("placeholder"), "placeholder")
        .when(n_owners > 1, "shared")
        .otherwise("live")
    )
    classified = join_lookup(
        with_offsets, ownership_counts, ["value_sha256"], "left"
    ).withColumns({"start": col("end") - col("length"), "verdict": verdict})

    should_report = col("accepted") & (
        col("kind").isin(PATTERN_KINDS) | (col("verdict") == "live")
    )
    secret = struct(
        "kind", "start", "end", "value_sha256", "n_repositories", "n_owners", "verdict"
    ).alias("secret")
    sorted_secrets = sort_array(
        collect_list(when(should_report, struct("start", "pos", secret)))
    )
    findings = (
        classified.groupBy("row", "doc_id")
        .agg(sorted_secrets["secret"].alias("secrets"))
        .drop("row")
    )
    empty_secrets = array().cast(findings.schema["secrets"].dataType)
    return findings.union(
        scanned.filter(size("matches") == 0).select("doc_id", empty_secrets)
    )


def _scan_documents(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Extract each row's ``matches``, ordered by rule and then by position."""
    texts = docs.select(
        "doc_id",
        repository.alias("repository"),
        owner.alias("owner"),
        null_to_empty().alias("text"),
    )
    extracted = texts.withColumns(
        {
            rule.name: regexp_extract_all("text", lit(rule.pattern), 0)
            for rule in _SECRET_RULES
        }
    )
    matches = concat(*map(_extract_matches, _SECRET_RULES)).alias("matches")
    return extracted.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        "repository",
        "owner",
        matches,
    )


def _extract_matches(kind: _SecretRule) -> Column:
    """Build an array of match structs for one rule.

    Spark cannot list regex match offsets, so match and gap lengths are recorded to derive them with a running sum.
    """

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = (
            regexp_extract(match, kind.pattern, kind.value_group)
            if kind.value_group
            else match
        )
        has_few_distinct_chars = (
            size(array_distinct(split(value, ""))) < _MIN_DISTINCT_CHARACTERS
        )
        return struct(
            lit(kind.name).alias("kind"),
            length(gap).alias("gap"),
            length(match).alias("length"),
            kind.accepts(value).alias("accepted"),
            sha2(value, 256).alias("value_sha256"),
            (value.rlike(_PLACEHOLDER_PATTERN) | has_few_distinct_chars).alias(
                "placeholder"
            ),
        )

    n_matches = size(kind.name)
    gaps = when(
        n_matches > 0, F.slice(split("text", kind.pattern), 1, n_matches)
    ).otherwise(col(kind.name))
    return zip_with(kind.name, gaps, build_match_struct)
