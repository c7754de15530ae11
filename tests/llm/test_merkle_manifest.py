import random
from hashlib import sha256

import numpy as np
import pytest

from tidewater.llm.merkle_manifest import addresses, build_manifest, proof_hash, verify_records

COLUMNS = ["doc_id", "text", "n"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def joined_up(nodes):
    """The root over nodes, and each node's siblings level by level."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(place):
            proofs[i] += [nodes[j] for j in range(p - p % 3, min(p - p % 3 + 3, len(nodes))) if j != p]
            place[i] = p // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows, group, values, changed=lambda row: row):
    """(key, leaf, subroot, root, hash of the proof, verified) of each row, by plain loops; keys are unique."""
    null_first = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    groups = {}
    for row in sorted(rows, key=lambda r: null_first(r[0])):
        groups.setdefault(group(row), []).append(row)
    names = sorted(groups, key=null_first)
    trees = {name: joined_up([leaf(values(r)) for r in groups[name]]) for name in names}
    root, tops = joined_up([trees[name][0] for name in names])
    return sorted(((row[0], leaf(values(row)), trees[name][0], root, digest(*own, *top), values(row) == values(changed(row)))
                   for name, top in zip(names, tops) for row, own in zip(groups[name], trees[name][1])), key=repr)


def test_layout_places_every_node_once_and_halves_first():
    for levels in range(1, 8):
        assert sorted(np.concatenate(addresses(levels)).tolist()) == list(range((3**levels - 1) // 2))
    two = addresses(4)
    assert [x.tolist() for x in two[:2]] == [[0], [1, 2, 3]] and two[2][:2].tolist() == [4, 8] and two[3][:4].tolist() == [5, 6, 7, 9]


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_equals_plain_loops(spark, levels):
    pick = random.Random(levels)
    names = [None, "", "b", "a", "é", "Z", "中", "hot"] + [f"s{i}" for i in range(4)]
    rows = [(i, pick.choice(["one\ntwo", "é\n", None, "", "x" * 900]), pick.choice([None, i]), pick.choice(names + ["hot"] * 6)) for i in range(150)]
    rows += [(None, "no key", 1, "only"), (-5, "t", 2, "hot")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int, src string, tree int").repartition(4)
    manifest = build_manifest(docs, "src", "doc_id", COLUMNS, block_levels=levels)
    changed = lambda r: (r[0], r[1] and r[1].replace("\n", ""), *r[2:])
    given = spark.createDataFrame([(*changed(r), 1) for r in rows], docs.schema)
    out = verify_records(manifest, given, "src", "doc_id", COLUMNS)
    found = out.select("key", "leaf", "subroot", "root", proof_hash(out["proof"]), "verified").collect()
    assert sorted(map(tuple, found), key=repr) == expected(rows, lambda r: r[3], lambda r: r[:3], changed)


def test_missing_repeated_and_no_records(spark):
    rows = [(1, "a", 1, "s"), (1, "a", 1, "s"), (1, "b", 1, "s"), (2, "c", 1, "s")]
    schema = "doc_id long, text string, n int, src string"
    manifest = build_manifest(spark.createDataFrame(rows, schema), "src", "doc_id", COLUMNS)
    out = verify_records(manifest, spark.createDataFrame(rows[:3] + [(9, "new", 1, "s")], schema), "src", "doc_id", COLUMNS)
    assert sorted((r["key"], r["received"] is not None, r["verified"]) for r in out.collect()) == [(1, True, True)] * 3 + [(2, False, False)]
    empty = spark.createDataFrame([], schema)
    manifest = build_manifest(empty, "src", "doc_id", COLUMNS)
    assert manifest.root is None and verify_records(manifest, empty, "src", "doc_id", COLUMNS).count() == 0
