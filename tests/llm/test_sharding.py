import math
import zlib
from collections import Counter, defaultdict

import xxhash
from pyspark.sql import functions as F

from realty_lake.llm.sharding import Node, even_tree, place_documents, shard_of, with_new_shard

TEXTS = [None, "", "é" * 70_000, "same", "same"] + [f"text {i}" for i in range(1_200)]


def expected_shard(key, node):
    """Spark chains the hash of several columns through the seed."""
    while node.shard is None:
        def draw(child):
            seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little"), 42)
            u = xxhash.xxh64_intdigest(child.name.encode(), seed)
            u = u - 2**64 if u >= 2**63 else u
            return -math.log((u % 2**52 + 0.5) / 2**52) / child.weight

        node = min(node.children, key=draw)
    return node.shard


def test_matches_brute_force(make_docs):
    tree = even_tree()
    grown = with_new_shard(tree, 24)
    rows = place_documents(make_docs(TEXTS), tree, grown).collect()
    got = {r.doc_id: (r.size, r.text_crc32, r.shard, r.grown_shard) for r in rows}
    data = [(t or "").encode() for t in TEXTS]
    assert got == {
        i: (len(t) + 8, zlib.crc32(t), expected_shard(i, tree), expected_shard(i, grown)) for i, t in enumerate(data)
    }
    slots = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.doc_id):
        slots[r.shard].append(r.slot)
    assert len(slots) == 24 and all(s == list(range(len(s))) for s in slots.values())
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {24}


def test_weights_set_the_shares_and_confine_movement(spark):
    def tree(capacity):
        racks = tuple(Node(f"a/{k}", tuple(Node(f"a/{k}/{s}", shard=2 * k + s, capacity=capacity if k + s == 0 else 1.0) for s in range(2))) for k in range(2))
        return Node("", (Node("a", racks), Node("b", (Node("b/0", (Node("b/0/0", shard=4),)),))))

    ids = spark.range(60_000)
    rows = ids.select(shard_of(F.col("id"), tree(1.0)).alias("old"), shard_of(F.col("id"), tree(5.0)).alias("new")).collect()
    share = Counter(r.new for r in rows)
    assert all(abs(share[s] / 60_000 - (5 if s == 0 else 1) / 9) < 0.01 for s in range(5))
    moved = Counter((r.old, r.new) for r in rows if r.old != r.new)
    # The heavier shard draws documents into its rack and region, never out of them.
    assert not [m for m in moved if m[1] == 4 or (m[0] < 2 and m[1] > 1) or m == (0, 1)]


def test_repeated_ids_and_empty_table(make_docs):
    docs = make_docs(["a", "b"])
    tree = even_tree(1, 1, 2)
    rows = place_documents(docs.unionByName(docs).withColumn("shard", F.lit("x")).withColumn("slot", F.lit(1)), tree, tree).collect()
    assert sorted(r.slot for r in rows if r.shard == rows[0].shard) == list(range(sum(r.shard == rows[0].shard for r in rows)))
    assert len(rows) == 4
    assert place_documents(docs.where("false"), tree, tree).count() == 0
    no_ids = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r.slot for r in place_documents(no_ids, tree, tree).collect()) == [0, 1]
