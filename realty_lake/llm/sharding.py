"""Places documents in shards by descending a weighted tree of regions, racks and shards.

At every level a document draws one number per child, from the hash of its id and
the child's name, and takes the child with the best draw for its weight.  A child's
share of the documents is its share of the weight, and changing a weight moves
documents only in and out of the subtree it belongs to.  A shard added by
:func:`with_new_shard` opens a region of its own, so the draws between the earlier
ones stay as they are and documents move only into the new shard.

Everything is native column expressions.  Texts are read once; what is shuffled to
number the documents of a shard is a few numbers for each, and a shard is numbered in
slices, so its size doesn't matter.

Odd input: a null text is empty; documents with equal or null ids share a shard and
keep their own slots; an empty table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.operators.ordering import number_within
from realty_lake.sources.tables import read_table
from realty_lake.workspace import materialize

REGIONS, RACKS, SHARDS = 3, 2, 4
#: Bytes that a document takes besides its text.
HEADER_BYTES = 8
_DRAWS = 1 << 52


@dataclass(frozen=True)
class Node:
    """A region, rack or shard: ``name`` is unique in the tree, and only a shard has a ``shard`` number."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    capacity: float = 1.0

    @property
    def weight(self) -> float:
        return sum(child.weight for child in self.children) if self.children else self.capacity


def even_tree(regions: int = REGIONS, racks: int = RACKS, shards: int = SHARDS) -> Node:
    """A cluster of equal shards, numbered from 0."""
    def rack(r: int, k: int) -> Node:
        first = (r * racks + k) * shards
        return Node(f"{r}/{k}", tuple(Node(f"{r}/{k}/{s}", shard=first + s) for s in range(shards)))

    return Node("", tuple(Node(str(r), tuple(rack(r, k) for k in range(racks))) for r in range(regions)))


def with_new_shard(tree: Node, shard: int, capacity: float = 1.0) -> Node:
    """The cluster with one more shard, in a rack and region of its own."""
    name = f"new{shard}"
    rack = Node(f"{name}/0", (Node(f"{name}/0/0", shard=shard, capacity=capacity),))
    return Node(tree.name, (*tree.children, Node(name, (rack,))))


def _draw(key: Column, node: Node) -> Column:
    """How long the node takes to claim the key: exponential, the faster the heavier the node."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(node.name)), F.lit(_DRAWS)) + 0.5) / _DRAWS
    return -F.log(uniform) / node.weight


def _choice(key: Column, nodes: tuple[Node, ...]) -> Column:
    """Position in ``nodes`` of the one that claims the key first."""
    if len(nodes) == 1:
        return F.lit(0)
    return F.array_min(F.array(*[F.struct(_draw(key, n).alias("draw"), F.lit(i).alias("at")) for i, n in enumerate(nodes)]))["at"]


def _descend(key: Column, nodes: tuple[Node, ...], chosen: Column) -> Column:
    """The shard below the chosen one of ``nodes``; only the branch taken is evaluated."""
    def below(node: Node) -> Column:
        return F.lit(node.shard) if node.shard is not None else shard_of(key, node)

    if all(n.shard is not None for n in nodes):
        return F.element_at(F.array(*[F.lit(n.shard) for n in nodes]), chosen + 1)
    branches = F.when(F.lit(False), F.lit(None).cast("int"))
    for i, node in enumerate(nodes):
        branches = branches.when(chosen == i, below(node))
    return branches


def shard_of(key: Column, tree: Node) -> Column:
    """The shard of a key in the cluster ``tree``."""
    choice = F.transform(F.array(_choice(key, tree.children)), lambda chosen: _descend(key, tree.children, chosen))
    return choice[0]


def place_documents(docs: DataFrame, tree: Node, grown: Node) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, grown_shard) of every document.

    ``slot`` counts the documents of a shard from 0, by id; ``grown_shard`` is the
    document's shard in the cluster ``grown``.
    """
    text, key = F.coalesce(F.col("text"), F.lit("")), F.col("doc_id")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + HEADER_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        shard_of(key, grown).alias("grown_shard"),
    )
    numbered = number_within(materialize(placed, "placed-documents"), "shard", ["doc_id", "text_crc32"])
    return numbered.withColumn("slot", (F.col("seq") - 1).cast("long")).drop("seq")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place among 24 shards, and its shard once there is one more."""
    tree = even_tree()
    placed = place_documents(read_table(spark, tables_dir, "documents"), tree, with_new_shard(tree, REGIONS * RACKS * SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
