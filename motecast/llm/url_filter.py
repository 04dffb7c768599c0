"""URL allowlist and blocklist filtering using hash-prefix matching.

Each URL is expanded into candidate expressions: every combination of its host suffixes and path
prefixes. Candidates are joined to the rules on a prefix of their SHA-256 digests. Each match is then
verified against the full digest, and the longest matching rule determines the verdict.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    get,
    inline,
    left,
    lit,
    posexplode_outer,
    regexp_extract,
    right,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zeroifnull,
)

from motecast.operators.joins import Lookup

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence; ties are broken by
    the longer host, then block over allow. If no rule matches, the verdict is ``default``. Rules without a
    host or a valid verdict are ignored, and a null rule path is treated as empty.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the path
    from there to ``?`` or ``#``; both are empty for null URLs and those without ``://``. Each input row yields
    exactly one output row, including duplicates and rows with a null id. Other columns are ignored.
    """
    index = Lookup(_build_rule_index(rules, prefix_bytes))
    sizes = (
        index.table.select(inline("rules"))
        .agg(collect_set("labels"), collect_set("path_length"))
        .first()
    )

    url = coalesce(col(url_col), lit(""))
    urls = pages.select(
        col(id_col).alias("id"),
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        # Salt with the input partition id so heavily duplicated rows don't skew the aggregation.
        spark_partition_id().alias("salt"),
    )
    candidates = urls.select(
        "*", posexplode_outer(_expression_digests(*sizes)).alias("position", "digest")
    )
    joined = index.join_to(
        candidates.withColumn("prefix", _prefix("digest", prefix_bytes)),
        ["prefix"],
        "left",
    )

    matched_decision = get(
        F.filter("rules", lambda rule: rule["digest"] == col("digest")), 0
    )["decision"]
    # Keep each row's first candidate so the row is preserved and counted even if no rule matches.
    is_first = zeroifnull("position") == 0
    decisions = (
        joined.where(is_first | col("rules").isNotNull())
        .groupBy("id", "host", "path", "salt")
        .agg(
            F.max(matched_decision).alias("decision"),
            count_if(is_first).alias("repeats"),
        )
        .withColumn("repeat", explode(sequence(lit(1), "repeats")))
    )
    rule, verdict = _decode_decision(col("decision"))
    verdict = coalesce(verdict, lit(default))
    return decisions.select(
        col("id").alias(id_col),
        "host",
        "path",
        rule.alias("rule"),
        verdict.alias("verdict"),
    )


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return one row for each hash ``prefix``, with the ``rules`` that share it."""
    valid = rules.where((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    grouped = valid.groupBy(
        _lower_ascii(col("host")).alias("host"), coalesce("path", lit("")).alias("path")
    )
    entry = struct(
        _digest(col("host"), col("path")).alias("digest"),
        size(split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
        _encode_decision().alias("decision"),
    )
    entries = grouped.agg(F.max("verdict").alias("verdict")).select(
        entry.alias("entry")
    )
    prefix = _prefix("entry.digest", prefix_bytes).alias("prefix")
    return entries.groupBy(prefix).agg(collect_list("entry").alias("rules"))


def _encode_decision() -> Column:
    """Pack a rule's length, host length and verdict into a long that sorts by precedence.

    A numeric max uses hash aggregation, whereas a max over structs would make Spark sort all URLs.
    """
    host_length, path_length = (
        F.length(name).cast("long") for name in ("host", "path")
    )
    return (
        shiftleft(host_length + path_length, 32)
        + 2 * host_length
        + (col("verdict") == BLOCK).cast("long")
    )


def _decode_decision(decision: Column) -> tuple[Column, Column]:
    """Unpack a decision into its rule and verdict, rebuilding the rule from the URL's host suffix and path prefix."""
    length = shiftright(decision, 32)
    host_length = shiftright(decision % (1 << 32), 1)
    rule = concat(
        right("host", host_length.cast("int")),
        left("path", (length - host_length).cast("int")),
    )
    return rule, when(decision % 2 == 1, BLOCK).when(decision % 2 == 0, ALLOW)


def _expression_digests(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Hash each pair of host suffix and path prefix. Only lengths used by a rule can match, so others are skipped."""

    def get_substrings(
        lengths: list[int], extract: Callable[[Column], Column]
    ) -> Column:
        return array_distinct(
            transform(lit(sorted(lengths)).cast("array<int>"), extract)
        )

    suffixes = get_substrings(
        label_counts,
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )
    prefixes = get_substrings(path_lengths, lambda n: left("path", n))
    return flatten(
        transform(
            suffixes, lambda host: transform(prefixes, lambda path: _digest(host, path))
        )
    )


def _digest(host: Column, path: Column) -> Column:
    return sha2(concat(host, lit("#"), path), 256)


def _prefix(digest_col: str, prefix_bytes: int) -> Column:
    return substring(digest_col, 1, 2 * prefix_bytes)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
