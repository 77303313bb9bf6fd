"""URL filtering with allow and block rules on host suffixes and path prefixes.

To avoid a cross join between URLs and rules, each URL is expanded into the few lookup expressions that a rule
could equal, such as ``example.net/en/`` and ``net/``. These are joined to the rules using a prefix of their
SHA-256 digest as the join key. Candidate matches are then verified against the full digest.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.frames import stash_columns, restore_columns
from lendscope.llm.lookups import fits_broadcast
from lendscope.operators.skew import salt, salted_join
from lendscope.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Append ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to ``pages(url)``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path continues to
    ``?`` or ``#``. Both are empty for a null URL or one without ``://``. A row of ``rules(host, path, action)``
    matches its host and all subdomains if its path is a prefix of the URL's. The longest rule takes precedence, then
    ``block`` over ``allow``, then the longer host. If none matches, ``rule`` is null and the verdict is ``default``.

    Every row is classified, including duplicates and URLs of any length, and either table may be empty. Other columns
    are preserved unless they share a name with an output column. A rule with a null path matches every path, and one
    without a host or an action matches nothing. Any action other than ``allow`` or ``block`` raises an error.

    Args:
        prefix_bytes: Number of digest bytes used as the join key, from 1 to 7. Does not affect the result.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError("Give allow or block as the default, and 1 to 7 prefix bytes.")
    prefix = F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("long")
    rule_index = materialize(
        _index_rules(rules)
        .withColumn("prefix", prefix)
        .withColumnRenamed("digest", "rule_digest")
    )
    rule_shapes = sorted(
        rule_index.select("n_labels", "path_length").distinct().collect()
    )

    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    # Salt by page id, when available, to reduce skew from frequent URLs.
    salt_col = salt("page_id" if "page_id" in pages.columns else "url")
    urls = stash_columns(pages, host=_lower_ascii(host), path=path, lane=salt_col)
    join_keys = ["host", "path", "lane"]
    probes = urls.select(
        *join_keys, F.explode(_url_lookup_expressions(rule_shapes)).alias("expression")
    )
    probes = probes.select(
        *join_keys, F.sha2("expression", 256).alias("digest")
    ).withColumn("prefix", prefix)

    if fits_broadcast(rule_index):
        candidates = probes.join(F.broadcast(rule_index), "prefix")
    else:
        candidates = salted_join(probes, rule_index, "prefix", "lane")
    precedence = F.struct(
        F.length("rule"), F.col("action") == BLOCK, "n_labels", "rule", "action"
    )
    best_matches = (
        candidates.filter(F.col("digest") == F.col("rule_digest"))
        .groupBy(*join_keys)
        .agg(F.max(precedence).alias("best"))
    )
    classified = urls.join(best_matches, join_keys, "left").withColumns(
        {
            "rule": F.col("best.rule"),
            "verdict": F.coalesce("best.action", F.lit(default)),
        }
    )
    return restore_columns(classified, pages, "host", "path", "rule", "verdict")


def _index_rules(rules: DataFrame) -> DataFrame:
    """Return the distinct valid rules with their expression, action, digest, host label count and path length."""
    action_error = F.raise_error(
        F.concat_ws(" ", F.lit("A rule's action must be allow or block, not"), "action")
    )
    action = F.when(F.col("action").isin(ALLOW, BLOCK), F.col("action")).otherwise(
        action_error
    )
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    well_formed = host.rlike(r"\A[^/]+\z") & ((path == "") | path.startswith("/"))
    valid_rules = rules.filter(well_formed & F.col("action").isNotNull())
    return valid_rules.select(
        F.concat(host, path).alias("rule"),
        action.alias("action"),
        F.sha2(F.concat(host, path), 256).alias("digest"),
        F.size(F.split(host, r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
    ).distinct()


def _url_lookup_expressions(rule_shapes: Sequence[tuple[int, int]]) -> Column:
    """Concatenate a URL's host suffix and path prefix for each (host label count, path length) in ``rule_shapes``."""
    label_counts, path_lengths = (
        F.lit([shape[i] for shape in rule_shapes]).cast("array<int>") for i in (0, 1)
    )

    def build_expression(n_labels: Column, path_length: Column) -> Column:
        suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -n_labels
        )
        return F.when(
            path_length <= F.length("path"),
            F.concat(suffix, F.left(F.col("path"), path_length)),
        )

    return F.array_distinct(
        F.array_compact(F.zip_with(label_counts, path_lengths, build_expression))
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
