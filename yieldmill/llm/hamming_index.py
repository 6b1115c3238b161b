"""Hierarchical Gray-order index for linking 64-bit fingerprints within a Hamming distance.

Fingerprints with adjacent Gray ranks share many bits. Each index node stores the bits common to
all fingerprints in its subtree, as a *mask* of positions and their bit *pattern*. If two nodes'
patterns differ at a position in both masks, every pair of fingerprints from their subtrees
differs there too. This distance can only grow further down the tree, so a node pair that exceeds
the threshold is pruned along with all its descendants.

Consecutive nodes are packed into *pages*, one per row, which become the nodes of the next level.
Spark joins the candidate page pairs that the parent level did not prune, and a task traverses the
small tree within each page. Pages are split by rank, so a large cluster of similar fingerprints
produces more pages rather than one oversized page.

Pruning starts earlier if the top of the tree can require an exact match. The index is therefore
built for ``max_distance + 1`` bit rotations: any pair within the threshold has identical leading
bits in at least one of them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldmill.llm.batches import run_slices, rebatch
from yieldmill.llm.components import Pairs, label_local_components
from yieldmill.llm.frames import store

NODES_PER_PAGE = 4096

_FAN_OUT = 4
_PAIR_BATCH_SIZE = 1 << 14
_PAGE_SCHEMA = (
    "rotation int, rank long, node long, mask long, pattern long, "
    "members struct<nodes: array<long>, masks: array<long>, patterns: array<long>>"
)
_PAIR_SCHEMA = "rotation int, left long, right long"

TreeLevel = tuple[np.ndarray, np.ndarray]
PairSelector = Callable[[Iterator[Pairs], int], Iterator[Pairs]]


@dataclass(frozen=True)
class _HammingTolerance:
    max_distance: int

    @property
    def rotations(self) -> int:
        return self.max_distance + 1

    @property
    def leading_bits(self) -> int:
        return 64 // self.rotations

    def allows(self, diff_bits: np.ndarray) -> np.ndarray:
        bits = diff_bits.view(np.uint64)
        prefix = bits >> np.uint64(64 - self.leading_bits)
        return (prefix == 0) & (np.bitwise_count(bits) <= self.max_distance)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, nodes_per_page: int = NODES_PER_PAGE
) -> DataFrame:
    """Return edges (``left``, ``right``) between the distinct values of the ``fingerprint`` column.

    Two fingerprints are in the same connected component if and only if there is a path between
    them in which each step changes at most ``max_distance`` bits. Each page pair contributes a
    spanning forest rather than all of its matching pairs.
    """
    if not 0 <= max_distance < 64 or nodes_per_page < _FAN_OUT:
        raise ValueError(
            f"Need a distance of 0 to 63 bits and pages of {_FAN_OUT} nodes or more"
        )
    tolerance = _HammingTolerance(max_distance)
    count = fingerprints.count() * tolerance.rotations
    edges_df = _search(
        _build_leaves(fingerprints, tolerance),
        count,
        tolerance,
        nodes_per_page,
        _select_spanning_forest,
    )
    return edges_df.drop("rotation")


def _build_leaves(fingerprints: DataFrame, tolerance: _HammingTolerance) -> DataFrame:
    def rotate_left(shift: int) -> Column:
        wrapped_bits = F.shiftrightunsigned("fingerprint", (64 - shift) % 64)
        return F.shiftleft("fingerprint", shift).bitwiseOR(wrapped_bits)

    patterns = [
        rotate_left(rotation * tolerance.leading_bits)
        for rotation in range(tolerance.rotations)
    ]
    leaves_df = fingerprints.select(
        F.col("fingerprint").alias("node"),
        F.lit(-1).cast("long").alias("mask"),
        F.posexplode(F.array(*patterns)).alias("rotation", "pattern"),
    ).withColumn("rank", F.col("pattern"))
    # The Gray rank is the prefix XOR of the pattern, from the most significant bit. Gray order is
    # cyclic, so sorting the ranks as signed integers only shifts its starting point.
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        leaves_df = leaves_df.withColumn("rank", prefix_xor)
    return leaves_df


def _search(
    nodes_df: DataFrame,
    count: int,
    tolerance: _HammingTolerance,
    nodes_per_page: int,
    select: PairSelector,
) -> DataFrame:
    """Find pairs of distinct nodes within the tolerance and reduce them with ``select``."""
    root_capacity = nodes_per_page * tolerance.rotations
    is_root = count <= root_capacity
    if is_root:
        pages_df = _store_pages(nodes_df.coalesce(1), root_capacity)
    else:
        shuffle_partitions = int(
            nodes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = min(shuffle_partitions, count // nodes_per_page)
        pages_df = _store_pages(
            nodes_df.repartitionByRange(num_partitions, "rotation", "rank"),
            nodes_per_page,
        )

    def alias_pages(side: str) -> DataFrame:
        return pages_df.select("rotation", "node", "members").toDF(
            "rotation", side, f"{side}s"
        )

    null_members = F.lit(None).cast(pages_df.schema["members"].dataType)
    page_pairs_df = alias_pages("left").drop("left").withColumn("rights", null_members)
    if not is_root:
        candidates_df = _search(
            pages_df.drop("members"),
            pages_df.count(),
            tolerance,
            nodes_per_page,
            _select_all_pairs,
        )
        for side in ("left", "right"):
            candidates_df = candidates_df.join(alias_pages(side), ["rotation", side])
        page_pairs_df = page_pairs_df.unionByName(candidates_df.drop("left", "right"))
    return page_pairs_df.mapInArrow(
        partial(_search_pages, tolerance=tolerance, select=select), _PAIR_SCHEMA
    )


def _store_pages(nodes_df: DataFrame, nodes_per_page: int) -> DataFrame:
    def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, nodes_per_page):
            for rotation_slice in run_slices(table["rotation"].to_numpy()):
                yield _build_page(table[rotation_slice])

    return store(
        nodes_df.sortWithinPartitions("rotation", "rank").mapInArrow(
            build_pages, _PAGE_SCHEMA
        )
    )


def _build_page(members: pa.Table) -> pa.RecordBatch:
    """Pack the members into one row that takes the first member's node ID and rank."""
    nodes, masks, patterns = (
        members[name].to_numpy() for name in ("node", "mask", "pattern")
    )
    mask, pattern = _build_parent_level((masks, patterns), len(members))
    first_member = {
        name: members[name].to_numpy()[:1] for name in ("rotation", "rank", "node")
    }
    packed_members = [{"nodes": nodes, "masks": masks, "patterns": patterns}]
    members_type = pa.struct(
        [(name, pa.list_(pa.int64())) for name in packed_members[0]]
    )
    return pa.record_batch(
        {
            **first_member,
            "mask": mask,
            "pattern": pattern,
            "members": pa.array(packed_members, members_type),
        }
    )


def _build_parent_level(children: TreeLevel, fan_out: int) -> TreeLevel:
    """Return the mask and pattern of the bits shared by each group of ``fan_out`` children."""
    masks, patterns = children
    group_starts = np.arange(0, len(masks), fan_out)
    common_set_bits = np.bitwise_and.reduceat(patterns, group_starts)
    diff_bits = common_set_bits ^ np.bitwise_or.reduceat(patterns, group_starts)
    parent_masks = np.bitwise_and.reduceat(masks, group_starts) & ~diff_bits
    return parent_masks, common_set_bits & parent_masks


def _search_pages(
    batches: Iterator[pa.RecordBatch],
    tolerance: _HammingTolerance,
    select: PairSelector,
) -> Iterator[pa.RecordBatch]:
    """Match each row's left page against its right page, or against itself if the right is null."""
    for batch in batches:
        for rotation, *sides in zip(batch["rotation"], batch["lefts"], batch["rights"]):
            pages = [
                [field.values.to_numpy() for field in side.values()]
                for side in sides
                if side.is_valid
            ]
            nodes = np.concatenate([page[0] for page in pages])
            right_offset = len(nodes) - len(pages[-1][0])
            close_pairs = _find_close_pairs(
                tuple(pages[0][1:]), tuple(pages[-1][1:]), tolerance
            )
            for a, b in select(
                ((a, b + right_offset) for a, b in close_pairs), len(nodes)
            ):
                yield pa.record_batch(
                    {
                        "rotation": pa.repeat(rotation, len(a)),
                        "left": nodes[a],
                        "right": nodes[b],
                    }
                )


def _find_close_pairs(
    left: TreeLevel, right: TreeLevel, tolerance: _HammingTolerance
) -> Iterator[Pairs]:
    """Yield indices of pairs within the tolerance, checking only children of matching parents."""
    (left_masks, left_patterns), (right_masks, right_patterns) = left, right
    if len(left_masks) == len(right_masks) == 1:
        parent_pairs = [(np.zeros(1, np.intp), np.zeros(1, np.intp))]
    else:
        parent_pairs = _find_close_pairs(
            _build_parent_level(left, _FAN_OUT),
            _build_parent_level(right, _FAN_OUT),
            tolerance,
        )
    left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    for left_parents, right_parents in parent_pairs:
        for start in range(0, len(left_parents), _PAIR_BATCH_SIZE):
            a = (
                left_parents[start : start + _PAIR_BATCH_SIZE, None] * _FAN_OUT
                + left_offsets
            ).ravel()
            b = (
                right_parents[start : start + _PAIR_BATCH_SIZE, None] * _FAN_OUT
                + right_offsets
            ).ravel()
            in_bounds = (a < len(left_masks)) & (b < len(right_masks))
            a, b = a[in_bounds], b[in_bounds]
            diff_bits = (
                (left_patterns[a] ^ right_patterns[b]) & left_masks[a] & right_masks[b]
            )
            within_tolerance = tolerance.allows(diff_bits)
            yield a[within_tolerance], b[within_tolerance]


def _select_all_pairs(pairs: Iterator[Pairs], _count: int) -> Iterator[Pairs]:
    return ((a[a < b], b[a < b]) for a, b in pairs)


def _select_spanning_forest(pairs: Iterator[Pairs], count: int) -> Iterator[Pairs]:
    """Link each of ``count`` indices to the smallest in its component, omitting self-loops."""
    roots = label_local_components(pairs, count)
    non_roots = np.flatnonzero(roots != np.arange(count))
    yield roots[non_roots], non_roots
