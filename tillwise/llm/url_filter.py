"""Allow or block pages by host and path rules, using Bloom filter cascades.

Each URL has a few candidate *keys*: each parent domain of its host, concatenated with each path prefix whose length
equals that of some rule's path. A rule matches a URL if it equals one of those keys. The cascades are built over all
keys in the corpus, so lookups are exact, take a few bytes per rule, and run map-side without a join.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    left,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from tillwise.llm.bloom_cascade import BloomCascade, fingerprint
from tillwise.session import apply_defaults

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Allows or blocks the URLs of a host and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


def create_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Create a DataFrame from in-memory rules. Prefer reading large rule sets directly as a table."""
    schema = pa.schema([(name, pa.string()) for name in UrlRule._fields])
    return spark.createDataFrame(
        pa.Table.from_pylist([UrlRule(*rule)._asdict() for rule in rules], schema)
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Apply (verdict, host, path) rules to each (page_id, url) row, returning (page_id, host, path, rule, verdict).

    A rule matches its host and all subdomains if its path is a prefix of the URL's; a rule without a path matches
    every path. The longest match wins, with ties broken by the longer host, and "block" wins if a rule has both
    verdicts. Unmatched pages get a null rule and the `default` verdict. A URL that is null or lacks "://" has an
    empty host and path. Duplicate rows and rows with a null id are evaluated like any other. A rule is ignored
    unless it has a host, one of the two verdicts, and either no path or one that starts with "/".
    """
    spark = apply_defaults(pages.sparkSession)
    rules = rules.select(
        "verdict",
        _lower_ascii("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    is_valid = col("host").rlike(r"\A[^/]+\z") & col("path").rlike(r"\A(/|\z)")
    rules = rules.filter(is_valid & col("verdict").isin(ALLOW, BLOCK))
    rule_keys = rules.select(
        "verdict", fingerprint(concat("host", "path")).alias("key")
    )

    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", _lower_ascii(host).alias("host"), path.alias("path")
    )
    keyed = parsed.withColumn("keys", _RuleKeyBounds.of(rules).keys())
    keyed = keyed.withColumn("prints", transform("keys", lambda key: fingerprint(key)))

    rule_cascade = BloomCascade.build(
        rule_keys, keyed.select(explode("prints").alias("key"))
    )
    block_cascade = BloomCascade.build(
        rule_keys.filter(col("verdict") == BLOCK), rule_keys
    )
    first_match_index = (
        array_position(rule_cascade.contains_each(spark, col("prints")), True).cast(
            "int"
        )
        - 1
    )
    probed = keyed.withColumns(
        {
            "fit": first_match_index,
            "blocks": block_cascade.contains_each(spark, col("prints")),
        }
    )
    verdict = (
        when(col("fit") < 0, default).when(get("blocks", "fit"), BLOCK).otherwise(ALLOW)
    )
    return probed.select(
        "page_id",
        "host",
        "path",
        get("keys", "fit").alias("rule"),
        verdict.alias("verdict"),
    )


@dataclass(frozen=True)
class _RuleKeyBounds:
    """The rules' maximum host label count and distinct path lengths, which bound the candidate keys of any URL."""

    labels: int
    path_lengths: list[int]

    @classmethod
    def of(cls, rules: DataFrame) -> _RuleKeyBounds:
        max_labels, lengths = rules.agg(
            F.max(size(split("host", r"\."))), collect_set(F.length("path"))
        ).first()
        return cls(max_labels or 1, lengths or [0])

    def keys(self) -> Column:
        """Build the candidate keys from the `host` and `path` columns, sorted by rule precedence."""
        prefix_lengths = F.filter(
            array(*map(lit, self.path_lengths)),
            lambda length: length <= F.length("path"),
        )

        def build_domain_keys(domain: Column) -> Column:
            def build_sortable_key(length: Column) -> Column:
                key = concat(domain, left(col("path"), length))
                return struct(
                    F.length(key).alias("size"),
                    F.length(domain).alias("host"),
                    key.alias("key"),
                )

            return transform(prefix_lengths, build_sortable_key)

        domains = [
            substring_index("host", ".", -label_count)
            for label_count in range(1, self.labels + 1)
        ]
        return sort_array(
            flatten(transform(array_distinct(array(*domains)), build_domain_keys)),
            asc=False,
        ).key


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
