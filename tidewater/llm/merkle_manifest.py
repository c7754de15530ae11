"""A manifest of hash trees over a dataset, to prove that single records are unchanged.

Every record is a leaf. The leaves of a group, in the order of their key, are joined three at a time
into parent hashes until one is left, and the roots of the groups are joined likewise into the root of the dataset. A
record's proof is the list of its siblings on the way up.

A tree is stored in blocks: aligned subtrees of up to ``BLOCK_LEVELS`` levels above their leaves, and further blocks over
the roots of those. Each block is one row with all its hashes in van Emde Boas order: the upper half of the levels
comes first, then each subtree below it, every part laid out by the same rule. Whatever the size of a
cache line or page, a path through the block then touches few of them. Addresses follow from level and number alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import stored

ARITY = 3
BLOCK_LEVELS = 8
_DIGEST = 32
_PROOF = "array<struct<before:string, after:string>>"


# --------------------------------------------------------------------------- layout of a block

def _nodes(levels: int) -> int:
    return (ARITY**levels - 1) // (ARITY - 1)


@lru_cache(maxsize=None)
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Where a full subtree of so many levels of nodes stores each level, from its root down."""
    if levels == 1:
        return (np.zeros(1, dtype=np.int64),)
    upper = levels // 2
    lower = levels - upper
    out = list(addresses(upper))
    for depth, place in enumerate(addresses(lower)):
        number = np.arange(ARITY**(upper + depth))
        out.append(_nodes(upper) + number // ARITY**depth * _nodes(lower) + place[number % ARITY**depth])
    return tuple(out)


def _height(n: int) -> int:
    """Levels above n leaves until one node is left."""
    height = 0
    while n > 1:
        n, height = -(-n // ARITY), height + 1
    return height


def build_block(leaves: Sequence[bytes], height: int) -> bytes:
    """The hashes of a subtree of ``height`` levels above its leaves; places without a node stay zero."""
    where = addresses(height + 1)
    block = np.zeros((_nodes(height + 1), _DIGEST), dtype=np.uint8)
    level = [leaf.hex() for leaf in leaves]
    for depth in range(height, -1, -1):
        block[where[depth][:len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), dtype=np.uint8).reshape(-1, _DIGEST)
        if depth:
            level = [sha256("".join(level[i:i + ARITY]).encode()).hexdigest() for i in range(0, len(level), ARITY)]
    return block.tobytes()


def _siblings(block: bytes, n: int, height: int) -> list[list[tuple[str, str]]]:
    """For each level, from the leaves up, the siblings before and after each node."""
    where, raw, out = addresses(height + 1), memoryview(block), []
    for depth in range(height, 0, -1):
        level = [raw[a:a + _DIGEST].hex() for a in (where[depth][:n] * _DIGEST).tolist()]
        out.append([("".join(level[i - i % ARITY:i]), "".join(level[i + 1:i - i % ARITY + ARITY])) for i in range(n)])
        n = -(-n // ARITY)
    return out


# --------------------------------------------------------------------------- building

def record_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of a record, as text: of each column - for null, else the value's length in UTF-8 bytes, a colon and the value."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows from 0 in ``order``, and add their partition as _part.

    Only one row for each partition goes through a single task.
    """
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_id", 33))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return placed.join(sizes, "_part").withColumn(name, F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1)).drop("_id", "_before")


def _store_block(key: tuple, table: pa.Table, levels: int) -> pa.Table:
    size = table.column("size")[0].as_py()
    height = min(levels, _height(size))
    hashes = build_block(table.sort_by("slot").column("digest").to_pylist(), height)
    return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "size": [size], "n": pa.array([table.num_rows], pa.int32()),
                     "height": pa.array([height], pa.int32()), "hashes": pa.array([hashes], pa.binary())})


def _build_trees(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Blocks over nodes (tree, number, size, digest), where size is the tree's number of nodes.

    The next tier is built over the roots of the blocks of those trees that have more than one.
    """
    tiers, full = [], ARITY**levels
    while True:
        dealt = nodes.select("tree", F.floor(F.col("number") / full).alias("block"), (F.col("number") % full).alias("slot"), "size", "digest")
        blocks = stored(dealt.groupBy("tree", "block").applyInArrow(
            lambda key, table: _store_block(key, table, levels), "tree long, block long, size long, n int, height int, hashes binary"))
        tiers.append(blocks)
        nodes = blocks.where(F.col("size") > full).select(
            "tree", F.col("block").alias("number"), F.ceil(F.col("size") / full).alias("size"), F.substring("hashes", 1, _DIGEST).alias("digest"))
        if nodes.isEmpty():
            return tiers


def _roots(tiers: list[DataFrame], levels: int) -> DataFrame:
    """tree and root of every tree, from the tier where it has one block."""
    done = [t.where(F.col("size") <= ARITY**levels).select("tree", F.substring("hashes", 1, _DIGEST).alias("root")) for t in tiers]
    out = done[0]
    for df in done[1:]:
        out = out.unionByName(df)
    return out


@dataclass(frozen=True)
class Manifest:
    """The hash trees of a dataset, as tables in the shared checkpoint folder.

    ``leaves`` has group, key, copy (from 1, among records with the same group and key), leaf, tree and
    number. ``group_tiers`` holds the blocks of the groups' trees and ``top_tiers`` those of the tree over their roots.
    """

    leaves: DataFrame
    group_tiers: list[DataFrame]
    top_tiers: list[DataFrame]
    root: str | None
    block_levels: int


def _hashed_records(records: DataFrame, group: str, key: str, columns: Sequence[str]) -> DataFrame:
    hashed = records.select(F.col(group).alias("group"), F.col(key).alias("key"), record_hash(columns).alias("leaf"))
    return hashed.withColumn("copy", F.row_number().over(Window.partitionBy("group", "key").orderBy("leaf")))


def build_manifest(records: DataFrame, group: str, key: str, columns: Sequence[str], block_levels: int = BLOCK_LEVELS) -> Manifest:
    """Hash the named columns of all records; ``group`` and ``key`` name the columns that order them.

    Groups and keys ascend with null first, text by its UTF-8 bytes; records with the same group and key
    are ordered by their hashes. An empty table has no root.
    """
    hashed = stored(_hashed_records(records, group, key, columns))
    leaves = _numbered(hashed, [F.asc_nulls_first("group"), F.asc_nulls_first("key"), F.asc("copy")], "_at")
    # A group's first place names its tree. Statistics are kept by partition, so that the join back splits large groups.
    parts = leaves.groupBy("group", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("group")
    parts = parts.select(F.col("group").alias("_group"), F.col("_part").alias("_of"), F.min("_first").over(whole).alias("tree"), F.sum("_n").over(whole).alias("size"))
    leaves = leaves.join(parts, F.col("group").eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    leaves = stored(leaves.select("group", "key", "copy", "leaf", "tree", (F.col("_at") - F.col("tree")).alias("number"), "size"))
    group_tiers = _build_trees(leaves.select("tree", "number", "size", F.unhex("leaf").alias("digest")), block_levels)
    tops = _numbered(_roots(group_tiers, block_levels), [F.asc("tree")], "number")
    tops = tops.select(F.lit(0).cast("long").alias("tree"), "number", F.lit(tops.count()).cast("long").alias("size"), F.col("root").alias("digest"))
    top_tiers = _build_trees(tops, block_levels)
    root = _roots(top_tiers, block_levels).select(F.lower(F.hex("root"))).first()
    return Manifest(leaves.drop("size"), group_tiers, top_tiers, root and root[0], block_levels)


# --------------------------------------------------------------------------- proofs

def _read_proofs(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    """Add each row's proof: its siblings within the block, then those of the block itself."""
    if not rows.num_rows:
        return rows.drop_columns(["_block", "_slot"]).append_column("subroot", pa.array([], pa.binary())).append_column(
            "proof", pa.array([], blocks.schema.field("above").type))
    block = blocks.slice(0, 1).to_pylist()[0]
    levels = _siblings(block["hashes"], block["n"], block["height"]) + [[(s["before"], s["after"])] for s in block["above"]]
    slot = rows.column("_slot").to_numpy()
    step, first = np.empty((len(slot), len(levels)), dtype=np.int64), 0
    for i, level in enumerate(levels):
        step[:, i] = first + (slot // ARITY**i if i < block["height"] else 0)
        first += len(level)
    before, after = zip(*(s for level in levels for s in level)) if levels else ((), ())
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], names=["before", "after"])
    offsets = pa.array(np.arange(len(slot) + 1) * len(levels), pa.int32())
    proofs = pa.ListArray.from_arrays(offsets, steps.take(pa.array(step.ravel())))
    return rows.drop_columns(["_block", "_slot"]).append_column("subroot", pa.array([block["subroot"]] * len(slot), pa.binary())).append_column("proof", proofs)


def _with_proofs(nodes: DataFrame, tiers: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Add subroot, the root of a node's tree, and proof to nodes (tree, number, ...).

    tops holds subroot and above, the proof of that root, for each tree.
    """
    full = ARITY**levels
    known = tiers[0].where(F.col("size") <= full).join(tops, "tree").select("tree", "block", "n", "height", "hashes", "subroot", "above")
    if len(tiers) > 1:
        inner = tiers[0].where(F.col("size") > full).select("tree", F.col("block").alias("number"), "n", "height", "hashes")
        inner = _with_proofs(inner, tiers[1:], tops, levels).withColumnsRenamed({"number": "block", "proof": "above"})
        known = known.unionByName(inner)
    dealt = nodes.withColumns({"_block": F.floor(F.col("number") / full), "_slot": F.col("number") % full})
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    return dealt.groupBy("tree", "_block").cogroup(known.groupBy("tree", "block")).applyInArrow(_read_proofs, f"{kept}, subroot binary, proof {_PROOF}")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a record's hash and its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def verify_records(manifest: Manifest, records: DataFrame, group: str, key: str, columns: Sequence[str]) -> DataFrame:
    """Check records against the manifest that ``build_manifest`` made of the same columns.

    One row for each record of the manifest: group, key, leaf, subroot (of its group), root, proof (siblings before
    and after the record's hash or its parents', from the bottom), received (the hash of the record as given, null if it is missing), folded_root and
    verified. Given records that the manifest doesn't hold are left out. Repeated records are matched in the order
    of their hashes.
    """
    given = _hashed_records(records, group, key, columns).select(
        F.col("group").alias("_g"), F.col("key").alias("_k"), F.col("copy").alias("_c"), F.col("leaf").alias("received"))
    same = F.col("group").eqNullSafe(F.col("_g")) & F.col("key").eqNullSafe(F.col("_k")) & (F.col("copy") == F.col("_c"))
    leaves = manifest.leaves.join(given, same, "left").drop("_g", "_k", "_c", "copy")
    top = _roots(manifest.top_tiers, manifest.block_levels).select("tree", F.col("root").alias("subroot"), F.array().cast(_PROOF).alias("above"))
    groups = _numbered(_roots(manifest.group_tiers, manifest.block_levels), [F.asc("tree")], "number")
    groups = groups.select(F.lit(0).cast("long").alias("tree"), "number", F.col("tree").alias("_tree"), F.col("root").alias("_root"))
    groups = stored(_with_proofs(groups, manifest.top_tiers, top, manifest.block_levels)).select(
        F.col("_tree").alias("tree"), F.col("_root").alias("subroot"), F.col("proof").alias("above"))
    out = _with_proofs(leaves, manifest.group_tiers, groups, manifest.block_levels)
    out = out.withColumns({"subroot": F.lower(F.hex("subroot")), "root": F.lit(manifest.root), "folded_root": folded(F.col("received"), F.col("proof"))})
    return out.select("group", "key", "leaf", "subroot", "root", "proof", "received", "folded_root",
                      F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
