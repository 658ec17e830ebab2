"""URL allowlist and blocklist filtering by any number of host and path rules, using DataFrames.

Each URL is expanded into the expressions a rule could match: a host suffix combined with a path
prefix. Expressions are joined to rules on a four-byte SHA-256 prefix, the few candidate matches are
verified against the full digest, and the longest matching rule determines the verdict.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.functions.arrays import let
from rxlake.operators.joins import lookup_join, salted_join, materialize_and_measure
from rxlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(verdict, host, path)`` rules."""
    rules_array = F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rules_df = spark.range(1).select(F.explode(rules_array).alias("rule"))
    column_names = ("verdict", "host", "path")
    return rules_df.select(
        *[F.col("rule")[index].alias(name) for index, name in enumerate(column_names)]
    )


def parse_host_and_path(url: Column | str) -> list[Column]:
    """Extract the host and path between the first ``://`` and the query or fragment.

    Both are empty if there is no ``://``. A to Z are lowercased in the host. Nothing else is
    normalized, so any port remains part of the host.
    """
    parts = [
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    ]
    return [_ascii_lower(parts[0]).alias("host"), parts[1].alias("path")]


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Classify each ``(page_id, url)`` row, returning ``(page_id, host, path, rule, verdict)``.

    A rule ``(verdict, host, path)`` matches its host and all subdomains when its path is a prefix of
    the URL's path. The longest rule wins; ties go to block rules, then to the longer host. If no
    rule matches, ``rule`` is null and the verdict is ``default``. Every input row is classified,
    including duplicates and rows with a null id or URL; other columns are ignored. A null rule path
    is treated as empty, rules without a host or verdict are ignored, and any verdict other than
    allow or block raises an error.
    """
    rule_lookup = materialize_and_measure(_rule_digests(rules, prefix_bytes))
    parsed_urls = materialize(pages.select("page_id", *parse_host_and_path("url")))
    expressions = (
        parsed_urls.select("host", "path")
        .distinct()
        .select("*", F.explode(_expression_digests(rule_lookup.rows)).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, prefix_bytes))
    )
    # Digests have a fixed length, so startswith tests equality without making them a join key.
    best_matches = (
        lookup_join(
            expressions,
            rule_lookup.select("prefix", "rule_digest", "ruling"),
            ["prefix"],
        )
        .filter(F.startswith("digest", "rule_digest"))
        .groupBy("host", "path")
        .agg(F.max("ruling").alias("ruling"))
    )
    verdict = F.coalesce("ruling.verdict", F.lit(default)).alias("verdict")
    classified_urls = salted_join(parsed_urls, best_matches, ["host", "path"], "left")
    return classified_urls.select("page_id", "host", "path", "ruling.rule", verdict)


def _rule_digests(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    verdict = F.col("verdict")
    verdict_error = F.raise_error(
        F.concat(F.lit("a verdict must be allow or block, not "), verdict)
    )
    rule = F.concat(host, path)
    prioritized_rule = F.struct(
        F.length(rule).alias("length"),
        (verdict == BLOCK).alias("blocks"),
        F.length(host).alias("host_length"),
        rule.alias("rule"),
        F.when(verdict.isin(ALLOW, BLOCK), verdict)
        .otherwise(verdict_error)
        .alias("verdict"),
    )
    complete_rules = rules.filter((host != "") & verdict.isNotNull())
    return complete_rules.select(
        F.substring(_digest(host, path), 1, prefix_bytes).alias("prefix"),
        _digest(host, path).alias("rule_digest"),
        prioritized_rule.alias("ruling"),
        F.size(_host_labels(host)).alias("depth"),
        F.length(path).alias("path_length"),
    ).distinct()


def _expression_digests(rules: DataFrame) -> Column:
    """Hash the combinations of a URL's host suffixes and path prefixes.

    Only host depths and path lengths present in the rules are generated, as no others can match.
    """
    depths, path_lengths = (
        F.lit(sorted(sizes)).cast("array<int>")
        for sizes in rules.agg(
            F.collect_set("depth"), F.collect_set("path_length")
        ).first()
    )

    def hash_expressions(labels: Column) -> Column:
        suffix_depths = F.filter(depths, lambda depth: depth <= F.size(labels))
        host_suffixes = F.transform(
            suffix_depths, lambda n: F.array_join(F.slice(labels, -n, n), ".")
        )
        prefix_lengths = F.filter(
            path_lengths, lambda length: length <= F.length("path")
        )
        return F.transform(
            host_suffixes,
            lambda host: F.transform(
                prefix_lengths, lambda n: _digest(host, F.left("path", n))
            ),
        )

    return F.flatten(let(_host_labels(F.col("host")), hash_expressions))


def _digest(host: Column, path: Column) -> Column:
    """Hash a host and path separated by ``#``, which cannot occur in either part of a URL."""
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _host_labels(host: Column) -> Column:
    return F.split(host, r"\.")


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _UPPER, _UPPER.lower())
