import random
import re
from collections import Counter

import numpy as np

from tidewater.llm.near_duplicates import BLOCK_TEXTS, _cells, dart_signatures, document_near_duplicates, near_duplicate_classes
from tidewater.llm.shared import leave_out

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_bag(text):
    words = WORD.findall(text or "")
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def classes_by_brute_force(rows, weighted=False):
    bags = [shingle_bag(text) for _, text in rows]
    if not weighted:
        bags = [Counter(set(bag)) for bag in bags]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common, union = sum((bags[i] & bags[j]).values()), sum((bags[i] | bags[j]).values())
            if union and common >= 0.8 * union - 1e-9 and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return sorted((rows[i][0], min(rows[j][0] for j in range(len(rows)) if label[j] == label[i]), label.count(label[i]))
                  for i in range(len(rows)))


def made_up_rows():
    pick = random.Random(5)
    text = lambda n: [f"w{pick.randrange(3000)}" for _ in range(n)]
    base, rows = text(300), []
    for i in range(60):  # near copies, some of them linked only through others
        words = list(base)
        for _ in range(pick.randrange(0, 12)):
            words[pick.randrange(300)] = f"new{pick.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    chain = text(200)
    for i in range(15):
        chain = chain[4:] + text(4)
        rows.append((100 + i, "\n".join(chain)))
    rows += [(200 + i, " ".join(text(pick.randrange(1, 150)))) for i in range(40)]
    return rows + [(300, None), (301, ""), (302, " \t"), (303, "one two"), (304, "one  two"), (305, "one"),
                   (306, "same " * 50), (307, "same " * 90), rows[3], (308, rows[3][1])]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, node int").repartition(3)
    for weighted in (False, True):
        found = near_duplicate_classes(docs, weighted=weighted).select("doc_id", "class_id", "class_size").collect()
        assert sorted(map(tuple, found)) == classes_by_brute_force(rows, weighted)


def test_dart_agreement_estimates_similarity():
    a, b = np.arange(1000, dtype=np.uint64), np.arange(250, 1250, dtype=np.uint64)
    darts = dart_signatures(np.repeat([0, 1], 1000), np.concatenate((a, b)) * np.uint64(2654435761), 3, 4096)
    assert abs((darts[0] == darts[1]).mean() - 0.6) < 0.04
    assert np.isinf(darts[2]).all() and np.isfinite(darts[:2]).all()


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_table(spark, small_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect()]
    found = document_near_duplicates(spark, small_root).select("doc_id", "class_id", "class_size").collect()
    assert sorted(map(tuple, found)) == classes_by_brute_force(rows)


def test_outer_texts_meet_all_others_and_no_cell_holds_a_text_twice(spark):
    for outside, n in ((3, 40), (2, 4 * BLOCK_TEXTS), (BLOCK_TEXTS + 9, 2 * BLOCK_TEXTS + 30)):
        texts = [(1, bytes([i % 256, i // 256]), n, b"a" if i >= outside else b"b%d" % i, b"a", outside) for i in range(n)]
        cells = _cells(spark.createDataFrame(texts, "bucket long, node binary, n long, component binary, largest binary, outside long")).collect()
        assert len({(c.node, c.i, c.j) for c in cells}) == len(cells)
        if outside <= BLOCK_TEXTS:  # one row of cells: texts of the largest group are not copied
            assert sum(c.component == b"a" for c in cells) == n - outside
        right = {}
        for c in cells:
            if c.is_right:
                right.setdefault((c.i, c.j), []).append(bytes(c.node))
        met = Counter((bytes(c.node), other) for c in cells if c.is_left for other in right.get((c.i, c.j), []))
        assert len(met) == outside * n and set(met.values()) == {1}


def test_rows_left_out_without_moving_the_others(spark):
    rows = spark.createDataFrame([(i % 500, f"text {i}") for i in range(1000)] + [(None, "no id")], "id long, text string")
    keys = spark.range(0, 2000, 7).toDF("id")
    left = leave_out(rows, keys)
    assert sorted(left.collect(), key=str) == sorted((r for r in rows.collect() if r.id is None or r.id % 7), key=str)
    assert leave_out(rows, keys.where("id < 0")).count() == 1001
