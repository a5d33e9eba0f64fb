"""Placing rows in shards by descending a weighted tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrcraft.llm.numbering import numbered

# Bytes that a stored row takes besides its text.
ROW_OVERHEAD = 16

Tree = dict[str, dict[str, dict[int, float]]]


def shard_tree(shards: int, shards_per_rack: int = 5, racks_per_region: int = 2) -> Tree:
    """Regions of racks of equally weighted shards ``0..shards-1``, filled in order."""
    tree: Tree = {}
    for s in range(shards):
        rack = s // shards_per_rack
        tree.setdefault(f"region-{rack // racks_per_region}", {}).setdefault(f"rack-{rack}", {})[s] = 1.0
    return tree


def _pick(key: list[Column], children: Column) -> Column:
    """The value of the child with the smallest draw: each wins in proportion to its weight.

    Draws are exponential with the child's weight as their rate, and fixed by the key and the
    child's name.
    """

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(child["name"], *key), 11)
        return F.struct((-F.log((bits + 1) / F.lit(float(2**53))) / child["weight"]).alias("draw"), child["value"].alias("value"))

    return F.array_min(F.transform(children, draw))["value"]


def _children(nodes: dict[str, tuple[float, str | int]]) -> Column:
    return F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(float(w)).alias("weight"), F.lit(value).alias("value"))
        for name, (w, value) in nodes.items() if w > 0
    ])


def place(df: DataFrame, key: list[str], tree: Tree, name: str) -> DataFrame:
    """Adds ``name``: the shard that ``key`` falls to in ``tree``.

    At each level a row takes the child with the smallest weighted hash draw, where a node
    weighs as much as the shards below it. Draws depend on the key and the node alone, so a
    changed weight moves rows only into or out of that node: a new region takes rows from the
    others and moves none between them, and a new shard in a rack leaves the placement
    inside all other racks as it was. Equal keys go to the same shard; null keys count as
    one key. Weights must not be negative, and one of each node's children must weigh more than 0.
    """
    keys = [F.col(c) for c in key]
    weights = {r: {k: sum(shards.values()) for k, shards in racks.items()} for r, racks in tree.items()}
    regions = _children({r: (sum(racks.values()), r) for r, racks in weights.items()})
    racks_of = {r: _children({f"{r}/{k}": (w, f"{r}/{k}") for k, w in racks.items()}) for r, racks in weights.items() if sum(racks.values())}
    shards_of = {
        f"{r}/{k}": _children({f"{r}/{k}/{s}": (w, s) for s, w in shards.items()})
        for r, racks in tree.items() for k, shards in racks.items() if sum(shards.values())
    }
    below = lambda nodes, parent: F.create_map(*[x for name, c in nodes.items() for x in (F.lit(name), c)])[F.col(parent)]
    return (
        df.withColumn("_region", _pick(keys, regions))
        .withColumn("_rack", _pick(keys, below(racks_of, "_region")))
        .withColumn(name, _pick(keys, below(shards_of, "_rack")))
        .drop("_region", "_rack")
    )


def sharded(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Places every document in one of ``shards`` shards and numbers the rows of each shard.

    Returns doc_id, size (UTF-8 bytes of the text plus 16; a null text has none), text_crc32,
    law (``key``: the document's id and the number of shards decide), shard, slot (0, 1, ...
    within the shard) and grown_shard: the shard once one more is added as a region of its
    own, which takes rows only into itself. Repeated rows stay and get slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = shard_tree(shards)
    placed = place(rows, ["doc_id"], tree, "shard")
    grown = place(placed, ["doc_id"], tree | {"region-new": {"rack-new": {shards: 1.0}}}, "grown_shard")
    return numbered(grown, ["shard"], ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def sharded_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents placed in 40 shards."""
    return sharded(spark.read.parquet(f"{tables_dir}/documents.parquet"))
