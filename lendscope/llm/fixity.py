"""Fixity checks for web archive replicas using Merkle trees.

Each replica of a file gets a tree of SHA-256 digests, with records as leaves and progressively wider offset ranges
above them. Range boundaries are fixed, so a missing record only changes its own path to the root. The audit compares
roots and descends only into mismatched branches. Record bytes are hashed map-side and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.lookups import Lookup
from lendscope.sources.scratch import materialize


@dataclass(frozen=True)
class MerkleTrees:
    """Materialized Merkle trees for all files and replicas.

    Attributes:
        levels: One ``(replica, file, node, digest)`` DataFrame per level, from leaves to roots. A leaf's node id
            is its record offset.
        shifts: For each level below the roots, the right shift in bits that maps a node id to its parent's id.
    """

    levels: Sequence[DataFrame]
    shifts: Sequence[int]

    @classmethod
    def build(
        cls, records: DataFrame, range_bits: int = 16, fan_bits: int = 4
    ) -> MerkleTrees:
        """Build the trees from ``records(replica, file, offset, record)``.

        A null replica or file is treated as an empty string, and a null or negative offset as 0. Null and empty
        records hash differently. Rows with the same offset are hashed together, so a duplicated record differs from
        a single copy. Other columns are ignored.

        Args:
            range_bits: The lowest-level ranges span ``2^range_bits`` bytes.
            fan_bits: Each higher-level range spans ``2^fan_bits`` child ranges.
        """
        if not (1 <= range_bits <= 24 and 1 <= fan_bits <= 16):
            raise ValueError("Give 1 to 24 range bits and 1 to 16 fan bits.")
        levels = [materialize(_hash_records(records))]
        shifts = []
        max_offset = levels[0].agg(F.max("node")).first()[0] or 0
        while not shifts or max_offset >> sum(shifts):
            shifts.append(fan_bits if shifts else range_bits)
            levels.append(materialize(_build_parent_level(levels[-1], shifts[-1])))
        return cls(levels, shifts)

    def roots(self) -> DataFrame:
        """Return ``(replica, file, root)``. Each root is a hex digest that depends only on that copy of the file."""
        return self.levels[-1].select(
            "replica", "file", _hex(F.col("digest")).alias("root")
        )

    def audit(self, replicas: Sequence[str] | None = None) -> DataFrame:
        """Return ``(file, offset, replica, fault, digest, expected_digest)`` for each inconsistent copy of a record.

        ``fault`` is ``altered``, ``missing`` or ``unexpected`` relative to a strict majority of the replicas. If
        there is no majority, every replica is reported as ``disputed``. Consistent or empty archives produce no
        rows.

        Args:
            replicas: The replicas to compare. Defaults to all replicas with at least one record.
        """
        if replicas is None:
            replicas = [
                row.replica
                for row in self.levels[-1].select("replica").distinct().collect()
            ]
        replicas = sorted(set(replicas))
        *lower_levels, roots = (
            level.filter(F.col("replica").isin(replicas)) for level in self.levels
        )
        mismatches = _find_mismatched_nodes(roots, len(replicas))
        for level, shift in zip(reversed(lower_levels), reversed(self.shifts)):
            # A hash collision is harmless: it only expands an extra branch whose nodes all match.
            branches = Lookup.of(
                mismatches.select(
                    F.xxhash64("file", "node").alias("branch")
                ).distinct(),
                "branch",
            )
            child_nodes = branches.join(
                level.withColumn(
                    "branch", F.xxhash64("file", F.shiftright("node", shift))
                )
            )
            mismatches = _find_mismatched_nodes(child_nodes, len(replicas))
        return _classify_faults(mismatches, replicas)


def _hash_records(records: DataFrame) -> DataFrame:
    node = F.greatest(F.col("offset").cast("long"), F.lit(0))
    prefix = F.concat(
        F.lit("record "),
        node.cast("string"),
        F.when(F.col("record").isNull(), "!").otherwise(":"),
    )
    content = F.concat(
        prefix.cast("binary"), F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    )
    key_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("replica", "file")
    )
    hashed_df = records.select(
        *key_cols, node.alias("node"), _sha256(content).alias("digest")
    )

    # Combine any number of rows with the same offset using order-independent, constant-memory aggregates.
    checksum = F.concat_ws(
        " ",
        F.lit("repeats"),
        F.count("*"),
        F.sum(F.xxhash64("digest").cast("decimal(28, 0)")),
    )
    combined_digest = _sha256(
        F.concat(checksum.cast("binary"), F.min("digest"), F.max("digest"))
    )
    digest = F.when(F.count("*") == 1, F.min("digest")).otherwise(combined_digest)
    return hashed_df.groupBy("replica", "file", "node").agg(digest.alias("digest"))


def _build_parent_level(level: DataFrame, shift: int) -> DataFrame:
    """Hash the children of each range in offset order. A parent with a single child reuses that child's digest."""
    grouped = level.groupBy(
        "replica", "file", F.shiftright("node", shift).alias("parent")
    )
    ranges = grouped.agg(
        F.sort_array(F.collect_list(F.struct("node", "digest")))["digest"].alias(
            "children"
        )
    )
    child_digests = F.unhex(
        F.array_join(F.transform("children", lambda child: F.hex(child)), "")
    )
    digest = F.when(F.size("children") == 1, F.col("children")[0]).otherwise(
        _sha256(F.concat(F.lit(b"range"), child_digests))
    )
    return ranges.select(
        "replica", "file", F.col("parent").alias("node"), digest.alias("digest")
    )


def _find_mismatched_nodes(nodes: DataFrame, n_replicas: int) -> DataFrame:
    """Return nodes that are missing or have a different digest in any replica. ``held`` maps replica to digest."""
    digests_by_replica = F.map_from_entries(
        F.collect_list(F.struct("replica", "digest"))
    ).alias("held")
    n_versions = F.size(F.array_distinct(F.map_values("held")))
    return (
        nodes.groupBy("file", "node")
        .agg(digests_by_replica)
        .filter((F.size("held") < n_replicas) | (n_versions > 1))
    )


def _classify_faults(mismatches: DataFrame, replicas: Sequence[str]) -> DataFrame:
    replica_names = F.lit(list(replicas)).cast("array<string>")
    missing_marker = F.lit("")
    votes = F.transform(
        replica_names,
        lambda name: F.coalesce(_hex(F.try_element_at("held", name)), missing_marker),
    )

    def has_majority(vote: Column) -> Column:
        return 2 * F.size(F.filter("votes", lambda other: other == vote)) > len(
            replicas
        )

    votes_df = mismatches.withColumn("votes", votes).withColumn(
        "expected", F.get(F.filter("votes", has_majority), 0)
    )
    per_replica_df = votes_df.select(
        "*",
        F.explode(F.map_from_arrays(replica_names, "votes")).alias("replica", "found"),
    )
    expected = F.col("expected")
    found = F.col("found")
    fault = (
        F.when(expected.isNull(), "disputed")
        .when(found == missing_marker, "missing")
        .when(expected == missing_marker, "unexpected")
        .otherwise("altered")
    )
    return per_replica_df.filter(~found.eqNullSafe(expected)).select(
        "file",
        F.col("node").alias("offset"),
        "replica",
        fault.alias("fault"),
        F.nullif(found, missing_marker).alias("digest"),
        F.nullif(expected, missing_marker).alias("expected_digest"),
    )


def _sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))
