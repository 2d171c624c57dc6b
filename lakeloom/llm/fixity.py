"""Fixity auditing of replicated WARC archives using Merkle trees.

Records are the leaves. A level-0 node hashes, in order, the records that start within one offset range.
Each higher node hashes ``fanout`` adjacent ranges, and the top node is the archive's root. The tree structure
depends only on offsets, so the trees of two replicas align regardless of where or when they were built.

An audit compares the roots, then descends only into mismatched nodes. Only records in mismatched ranges
are joined. Duplicate records are distinguished by offset, and replicas with no archives produce an
empty result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    isnull,
    lit,
    lower,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from lakeloom.llm.corpus import store
from lakeloom.operators.joins import broadcast_if_small

_NODE_KEY = ["archive", "node"]


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Tree parameters: bytes per level-0 range, children per node, and number of levels below the root.

    The root hashes all nodes of the level below it. By default, each of those covers 256 MB.
    """

    range_bytes: int = 2**16
    fanout: int = 64
    levels: int = 3

    def parent(self, level: int) -> Column:
        """Return the parent index of a ``node`` at the given level."""
        return (
            expr(f"node DIV {self.fanout}")
            if level + 1 < self.levels
            else lit(0).cast("long")
        )


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees for all archives in a replica: the record index, plus ``archive``, ``node`` and ``hash`` per level."""

    shape: MerkleTreeConfig
    records: DataFrame
    levels: tuple[DataFrame, ...]

    @classmethod
    def build(
        cls, index: DataFrame, config: MerkleTreeConfig = MerkleTreeConfig()
    ) -> "MerkleTrees":
        """Build and materialize the trees from the output of :func:`lakeloom.llm.warc.index_records`."""
        records = store(
            index.withColumn("node", expr(f"offset DIV {config.range_bytes}"))
        )
        levels = [store(_hash_children(records, col("node"), "offset", 0))]
        for level in range(config.levels):
            levels.append(
                store(
                    _hash_children(levels[-1], config.parent(level), "node", level + 1)
                )
            )
        return cls(config, records, tuple(levels))

    def roots(self) -> DataFrame:
        """Return each ``archive`` with its hex-encoded ``root`` hash, as a compact manifest for later audits."""
        return self.levels[-1].select("archive", lower(F.hex("hash")).alias("root"))


def audit_replicas(primary: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Return one row per ``intact`` archive and one per record that differs between the primary and the replica.

    A record's ``finding`` is ``altered`` if its id exists on both sides with different content, ``missing`` if
    it is only in the primary, and ``extra`` if it is only in the replica. Identical records at different offsets,
    such as all those after a deletion, produce one ``displaced`` row per archive, with the first offsets.
    Each unreadable offset on either side produces an ``unreadable`` row with no record count. Such an archive
    is never reported as intact, even if both sides are corrupted identically.

    The output columns are ``archive``, ``finding``, ``n_records``, ``record_id``, ``target_uri``,
    ``primary_offset``, ``primary_sound``, ``replica_offset`` and ``replica_sound``. The ``*_sound`` flags show
    which side is valid and should be used for repair.
    """
    mismatched_ranges = broadcast_if_small(find_mismatched_ranges(primary, replica))
    sides = [
        trees.records.filter("NOT unreadable")
        .join(mismatched_ranges, _NODE_KEY, "left_semi")
        .withColumn("is_primary", lit(is_primary))
        for trees, is_primary in ((primary, True), (replica, False))
    ]
    join_keys = ["archive", "offset", "hash"]
    unmatched = (
        sides[0]
        .join(sides[1], join_keys, "left_anti")
        .union(sides[1].join(sides[0], join_keys, "left_anti"))
    )
    content_counts = store(
        unmatched.groupBy("archive", "hash", "record_id", "target_uri", "sound").agg(
            expr("count_if(is_primary) AS in_primary"),
            expr("count_if(NOT is_primary) AS in_replica"),
            expr("min(offset) FILTER (WHERE is_primary) AS primary_offset"),
            expr("min(offset) FILTER (WHERE NOT is_primary) AS replica_offset"),
        )
    )
    displaced = (
        content_counts.filter("least(in_primary, in_replica) > 0")
        .groupBy("archive")
        .agg(
            lit("displaced").alias("finding"),
            expr("sum(least(in_primary, in_replica)) AS n_records"),
            F.min("primary_offset").alias("primary_offset"),
            F.min("replica_offset").alias("replica_offset"),
        )
    )
    unreadable = _find_unreadable_offsets(primary, "primary").unionByName(
        _find_unreadable_offsets(replica, "replica"), allowMissingColumns=True
    )
    matching_roots = primary.levels[-1].join(
        replica.levels[-1], ["archive", "hash"], "left_semi"
    )
    intact = matching_roots.join(
        unreadable.select("archive").distinct(), "archive", "left_anti"
    )
    return (
        _find_damaged_records(content_counts)
        .unionByName(displaced, allowMissingColumns=True)
        .unionByName(unreadable, allowMissingColumns=True)
        .unionByName(
            intact.selectExpr("archive", "'intact' AS finding", "n_records"),
            allowMissingColumns=True,
        )
    )


def find_mismatched_ranges(primary: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Compare the trees top-down and return ``archive`` and ``node`` for each mismatched level-0 range."""
    if primary.shape != replica.shape:
        raise ValueError("Only trees of the same shape can be compared.")
    mismatched = None
    for level in reversed(range(len(primary.levels))):
        sides = [primary.levels[level], replica.levels[level]]
        if mismatched is not None:
            parents = broadcast_if_small(mismatched.withColumnRenamed("node", "parent"))
            sides = [
                nodes.withColumn("parent", primary.shape.parent(level))
                for nodes in sides
            ]
            sides = [
                nodes.join(parents, ["archive", "parent"], "left_semi")
                for nodes in sides
            ]
        hashes_match = expr("count(*) = 2 AND min(hash) = max(hash) AS agree")
        mismatched = store(
            sides[0]
            .union(sides[1])
            .groupBy(_NODE_KEY)
            .agg(hashes_match)
            .filter("NOT agree")
            .drop("agree")
        )
    return mismatched


def _hash_children(
    children: DataFrame, parent: Column, position_col: str, level: int
) -> DataFrame:
    """Hash each parent's children in order, including the level and positions so different trees hash differently."""
    sorted_children = sort_array(collect_list(struct("place", "hash")))
    entries = transform(
        sorted_children,
        lambda child: concat_ws(":", child["place"], F.hex(child["hash"])),
    )
    digest = unhex(sha2(concat_ws(",", lit(f"level {level}"), entries), 256))
    record_count = col("n_records") if level else lit(1)
    df = children.select(
        "archive",
        parent.alias("node"),
        col(position_col).alias("place"),
        "hash",
        record_count.alias("weight"),
    )
    return df.groupBy(_NODE_KEY).agg(
        digest.alias("hash"), F.sum("weight").alias("n_records")
    )


def _find_unreadable_offsets(trees: MerkleTrees, side: str) -> DataFrame:
    unreadable = trees.records.filter("unreadable")
    return unreadable.selectExpr(
        "archive",
        "'unreadable' AS finding",
        f"offset AS {side}_offset",
        f"sound AS {side}_sound",
    )


def _find_damaged_records(content_counts: DataFrame) -> DataFrame:
    """Pair contents with mismatched counts by record id, and classify each as missing, extra or altered."""
    missing_filter = "FILTER (WHERE in_primary > in_replica)"
    extra_filter = "FILTER (WHERE in_primary < in_replica)"
    paired = (
        content_counts.filter("in_primary != in_replica")
        .groupBy("archive", coalesce("record_id", F.hex("hash")))
        .agg(
            expr("max(abs(in_primary - in_replica)) AS n_records"),
            expr("min(record_id) AS record_id"),
            expr(
                f"coalesce(min(target_uri) {missing_filter}, min(target_uri)) AS target_uri"
            ),
            expr(f"min(primary_offset) {missing_filter} AS primary_offset"),
            expr(f"every(sound) {missing_filter} AS primary_sound"),
            expr(f"min(replica_offset) {extra_filter} AS replica_offset"),
            expr(f"every(sound) {extra_filter} AS replica_sound"),
        )
    )
    finding = when(isnull("replica_offset"), "missing").when(
        isnull("primary_offset"), "extra"
    )
    return paired.select(
        "archive", finding.otherwise("altered").alias("finding"), *paired.columns[2:]
    )
