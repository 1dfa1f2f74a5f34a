"""Assign rows to shards by traversing a weighted tree of regions, racks and shards (based on Weil et al., 2006).

At each level, every child gets an exponential variate from a hash of the key and its own name, divided by its weight.
The child with the lowest value is selected, so selection is proportional to weight and rows never move between siblings
whose weights are unchanged. A traversal that reaches a vacant bay (a leaf with no shard) retries from the root, so
filling a bay only moves rows into its shard and emptying one only moves that shard's rows. All row processing uses
native Spark expressions.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.llm.corpus import add_group_row_number

_NODES_SCHEMA = "array<struct<shard: int, children: array<struct<node: int, path: string, weight: double>>>>"


@dataclass(frozen=True)
class Node:
    """A region, rack or bay in the shard tree. A bay is a leaf node that either holds ``shard`` or is vacant.

    ``weight`` defaults to 1 for a bay and to the sum of the child weights otherwise. Setting it explicitly on a rack or
    region confines data movement caused by changes in that subtree to the subtree.
    """

    name: str
    children: Sequence["Node"] = ()
    weight: float | None = None
    shard: int | None = None

    def __post_init__(self):
        if len({child.name for child in self.children}) < len(self.children):
            raise ValueError(f"the children of {self.name!r} need distinct names")
        if self.weight is not None and not 0 <= self.weight < math.inf:
            raise ValueError(
                f"the weight of {self.name!r} must be finite and not negative"
            )

    @property
    def total_weight(self) -> float:
        if self.weight is not None:
            return self.weight
        return (
            sum(child.total_weight for child in self.children) if self.children else 1.0
        )

    @property
    def depth(self) -> int:
        return max((child.depth + 1 for child in self.children), default=0)

    @property
    def occupancy(self) -> float:
        """The probability that a traversal from this node reaches a shard."""
        weight_sum = sum(child.total_weight for child in self.children)
        if not weight_sum:
            return float(self.shard is not None)
        return (
            sum(child.total_weight * child.occupancy for child in self.children)
            / weight_sum
        )


def build_uniform_tree(
    num_shards: int,
    num_regions: int = 4,
    racks_per_region: int = 4,
    bays_per_rack: int = 4,
) -> Node:
    """Build a tree of equally weighted shards, numbered from 0 and assigned round-robin across regions and racks.

    The remaining bays are left vacant. Size the tree for the maximum expected number of shards. Within that capacity,
    adding a shard moves its proportional share of the rows and no others.
    """
    if not 1 <= num_shards <= num_regions * racks_per_region * bays_per_rack:
        raise ValueError(
            f"this tree holds from 1 to {num_regions * racks_per_region * bays_per_rack} shards"
        )

    def iter_bays(region: int, rack: int) -> Iterator[Node]:
        for bay in range(bays_per_rack):
            shard = (bay * racks_per_region + rack) * num_regions + region
            yield Node(f"bay{bay}", shard=shard if shard < num_shards else None)

    def build_racks(region: int) -> list[Node]:
        return [
            Node(f"rack{rack}", list(iter_bays(region, rack)))
            for rack in range(racks_per_region)
        ]

    return Node(
        "root",
        [Node(f"region{region}", build_racks(region)) for region in range(num_regions)],
    )


def shard_for_key(key: Column, tree: Node) -> Column:
    """Return the shard for ``key``, determined only by the key and the tree. Null is treated like any other key."""
    if not tree.occupancy:
        raise ValueError("the tree has no shard with a positive weight")
    nodes = F.from_json(F.lit(json.dumps(_flatten_tree(tree))), _NODES_SCHEMA)

    def score_child(child: Column, attempt: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(child.path, attempt, key), 12) + 0.5
        ) / float(1 << 52)
        return F.struct(
            (-F.log(uniform) / child.weight).alias("draw"), child.node.alias("node")
        )

    def traverse_tree(attempt: Column) -> Column:
        def select_child(node: Column, _level: Column) -> Column:
            selected = F.array_min(
                F.transform(
                    nodes[node]["children"], lambda child: score_child(child, attempt)
                )
            )
            return F.coalesce(selected.node, node)

        return nodes[
            F.aggregate(F.array_repeat(F.lit(0), tree.depth), F.lit(0), select_child)
        ].shard

    # Allow enough attempts that the probability of reaching a vacant bay every time is below 2 ** -80.
    max_attempts = (
        math.ceil(-80 / math.log2(1 - tree.occupancy)) if tree.occupancy < 1 else 1
    )
    null_shard = F.lit(None).cast("int")
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(max_attempts)),
        null_shard,
        lambda acc, attempt: F.coalesce(acc, traverse_tree(attempt)),
    )


def assign_shards(
    df: DataFrame, tree: Node, key: str = "doc_id", tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, a zero-based row number within the shard in deterministic, pseudorandom order.

    All rows are kept regardless of their text. Rows with the same key, including null, share a shard. For a skewed key
    such as a source, pass ``tie_break`` columns that distinguish its rows, so that numbering is spread across tasks;
    rows that still tie get adjacent slots. Existing ``shard`` and ``slot`` columns are replaced, and empty input
    returns no rows.
    """
    # Exploding a single-element array evaluates the traversal once; a plain column would be repeated in inferred filters.
    sharded_df = df.withColumn(
        "shard", F.explode(F.array(shard_for_key(F.col(key), tree)))
    )
    return add_group_row_number(sharded_df, "shard", [key, *tie_break], "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")


def _flatten_tree(tree: Node) -> list[dict]:
    """Return the nodes in breadth-first order, each with the index, path and weight of its positive-weight children."""
    queue, nodes = [(tree, tree.name)], []
    for node, path in queue:
        children = []
        for child in filter(lambda child: child.total_weight > 0, node.children):
            children.append(
                {
                    "node": len(queue),
                    "path": f"{path}/{child.name}",
                    "weight": child.total_weight,
                }
            )
            queue.append((child, f"{path}/{child.name}"))
        nodes.append({"shard": node.shard, "children": children})
    return nodes
