"""Jobs without a SQL statement, checked against direct Python computations on
the smallest data folder and on the folder of odd rows."""

import datetime
import heapq
import itertools
import math
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from tidewater.plans import cars, devices, events, graphs, logs, ml, payments, weblogs


def _rows(root, sql):
    con = duckdb.connect()
    return con.execute(sql.replace("{root}", root)).fetchall()


@pytest.fixture(params=["small_root", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def _graph(root):
    nodes = [r[0] for r in _rows(root, "select node_id from '{root}/nodes.parquet'")]
    ns = set(nodes)
    links = _rows(root, "select src, dst, weight, created_at from '{root}/links.parquet'")
    pairs = sorted({(s, d) for s, d, _, _ in links if s in ns and d in ns})
    return nodes, links, pairs


def test_pagerank_hits_labels(spark, root):
    nodes, _, pairs = _graph(root)
    labels = dict(_rows(root, "select node_id, label from '{root}/nodes.parquet'"))
    n = len(nodes)
    e = [(s, d) for s, d in pairs if s != d]
    out = Counter(s for s, _ in e)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(10):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        inc = defaultdict(float)
        for s, d in e:
            inc[d] += r[s] / out[s]
        r = {v: 0.85 * (inc[v] + dangling / n) + 0.15 / n for v in nodes}
    got = dict(graphs.pagerank(spark, root).collect())
    assert all(math.isclose(got[v], r[v], rel_tol=1e-9) for v in nodes)
    lab = dict(labels)
    ins = defaultdict(list)
    for s, d in e:
        ins[d].append(s)
    for _ in range(10):
        new = {v: (max(Counter(lab[s] for s in ins[v]).items(), key=lambda kv: (kv[1], kv[0]))[0] if ins[v] else lab[v])
               for v in nodes}
        changed, lab = new != lab, new
        if not changed:
            break
    assert dict(graphs.label_propagation(spark, root).collect()) == lab


def _dijkstra(nodes, links):
    ns = set(nodes)
    w = {}
    for s, d, wt, _ in links:
        if s in ns and d in ns and wt is not None:
            w[(s, d)] = min(w.get((s, d), math.inf), wt)
    adj = defaultdict(list)
    for (s, d), wt in w.items():
        adj[s].append((d, wt))
    src = min(nodes)
    dist, pq = {src: 0.0}, [(0.0, src)]
    while pq:
        dd, u = heapq.heappop(pq)
        if dd > dist.get(u, math.inf):
            continue
        for v, wt in adj[u]:
            if dd + wt < dist.get(v, math.inf):
                dist[v] = dd + wt
                heapq.heappush(pq, (dd + wt, v))
    return {v: dist.get(v, 1.7976931348623157e308) for v in nodes}


def test_shortest_paths_and_repair(spark, root):
    nodes, links, pairs = _graph(root)
    assert dict(graphs.shortest_paths(spark, root).collect()) == _dijkstra(nodes, links)
    cut = datetime.datetime(2026, 3, 5)
    kept = [l for l in links if l[3] < cut]
    assert dict(graphs.incremental_sssp(spark, root).collect()) == _dijkstra(nodes, kept)


def test_connected_components(spark, root):
    nodes, _, pairs = _graph(root)
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for s, d in pairs:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    exp = {v: min(m) for m in groups.values() for v in m}
    assert dict(graphs.connected_components(spark, root).collect()) == exp


def test_triadic_census_small(spark, small_root):
    nodes, _, pairs = _graph(small_root)
    edges = {(s, d) for s, d in pairs if s != d}

    def kind(c, o):
        return "m" if (c, o) in edges and (o, c) in edges else ("o" if (c, o) in edges else "i")

    def code(tri):
        dy = [(x, y) for x, y in itertools.combinations(tri, 2) if (x, y) in edges or (y, x) in edges]
        mutual = sum(1 for x, y in dy if (x, y) in edges and (y, x) in edges)
        if not dy:
            return "003"
        if len(dy) == 1:
            return "102" if mutual else "012"
        if len(dy) == 2:
            c = (set(dy[0]) & set(dy[1])).pop()
            ks = tuple(sorted(kind(c, y if x == c else x) for x, y in dy))
            return {("o", "o"): "021D", ("i", "i"): "021U", ("i", "o"): "021C", ("i", "m"): "111D",
                    ("m", "o"): "111U", ("m", "m"): "201"}[ks]
        if mutual == 3:
            return "300"
        if mutual == 2:
            return "210"
        outs = {x: sum(1 for y in tri if (x, y) in edges) for x in tri}
        if mutual == 1:
            mp = [(x, y) for x, y in dy if (x, y) in edges and (y, x) in edges][0]
            z = (set(tri) - set(mp)).pop()
            ins = sum(1 for y in tri if (y, z) in edges)
            return "120D" if outs[z] == 2 else ("120U" if ins == 2 else "120C")
        return "030C" if all(v == 1 for v in outs.values()) else "030T"
    exp = Counter(code(t) for t in itertools.combinations(sorted(nodes), 3))
    got = {r[0]: int(r[1]) for r in graphs.triadic_census(spark, small_root).collect()}
    assert got == {t: exp.get(t, 0) for t in graphs.TRIAD_TYPES}


def test_state_machine_alerts(spark, root):
    rules = {(f, e): t for f, e, t, _ in _rows(root, "select * from '{root}/machine_rules.parquet'")}
    ev = _rows(root, "select distinct event_seq, source_address, event_ts, event_type "
                     "from '{root}/machine_events.parquet' order by source_address, event_seq")
    exp, state = set(), {}
    for seq, src, ts, et in ev:
        s = state.get(src, "new")
        if (s, et) in rules:
            t = rules[(s, et)]
            state[src] = "new" if t == "closed" else t
        else:
            exp.add((seq, src, ts, s, et))
    assert {tuple(r) for r in devices.state_machine_alerts(spark, root).collect()} == exp


def test_top_speed_windowing(spark, root):
    rows = _rows(root, "select distinct car_id, ts, speed_kmh, odometer_m from '{root}/car_telemetry.parquet' "
                       "where speed_kmh is not null and odometer_m is not null order by car_id, ts")
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    exp = set()
    for car, rs in by.items():
        anchor = None
        for i, (_, ts, sp, od) in enumerate(rs):
            if anchor is None:
                anchor = od
                continue
            if od - anchor > 50:
                anchor = od
                win = [x for x in rs[:i + 1] if x[1] > ts - datetime.timedelta(seconds=10)]
                best = sorted(win, key=lambda x: (-x[2], x[1]))[0]
                exp.add((car, ts, best[1], best[2], best[3]))
    assert {tuple(r) for r in cars.top_speed_windowing(spark, root).collect()} == exp


def test_event_funnel(spark, root):
    rows = _rows(root, "select event_id, ts, user_id, event_type from '{root}/events.parquet' "
                       "where ts is not null and user_id is not null order by user_id, ts, event_id")
    by = defaultdict(list)
    for r in rows:
        by[r[2]].append(r)
    hour = datetime.timedelta(hours=1)
    exp = set()
    for user, evs in by.items():
        i = 0
        while i < len(evs):
            found = None
            for a in range(i, len(evs)):
                if evs[a][3] != "view":
                    continue
                c = next((b for b in range(a + 1, len(evs)) if evs[b][3] == "click"), None)
                if c is None:
                    break
                p = next((b for b in range(c + 1, len(evs)) if evs[b][3] == "purchase"), None)
                if p is not None and evs[p][1] - evs[a][1] <= hour:
                    found = (a, c, p)
                    break
            if not found:
                break
            a, c, p = found
            exp.add((user, evs[a][0], evs[c][0], evs[p][0], evs[a][1], evs[p][1]))
            i = p + 1
    assert {tuple(r) for r in events.event_funnel_matches(spark, root).collect()} == exp


def test_kmeans(spark, small_root):
    rows = _rows(small_root, "select vec_id, embedding from '{root}/embeddings.parquet' order by vec_id")
    rows = [(i, v) for i, v in rows if v is not None and all(x is not None for x in v)]
    dim = len(rows[0][1])
    rows = [(i, np.array(v, dtype=float)) for i, v in rows if len(v) == dim]
    x = np.stack([v for _, v in rows])
    c = x[:4].copy()
    for _ in range(10):
        a = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
        for j in range(4):
            if (a == j).any():
                c[j] = x[a == j].mean(0)
    a = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
    exp = {rows[i][0]: int(a[i]) + 1 for i in range(len(rows))}
    assert dict(ml.kmeans_embeddings(spark, small_root).collect()) == exp


def test_sample_is_uniform_exact_and_repeatable(spark, small_root):
    full = payments.txn_dedup(spark, small_root)
    s1 = payments.txn_sample_fixed(spark, small_root)
    ids = [r.txn_id for r in s1.collect()]
    n = full.count()
    assert len(ids) == min(1000, n) and len(set(ids)) == len(ids)
    assert s1.subtract(full).count() == 0
    assert sorted(ids) == sorted(r.txn_id for r in payments.txn_sample_fixed(spark, small_root).collect())


def test_approx_daily_visitors_within_tolerance(spark, small_root):
    from pyspark.sql import functions as F
    exact = dict(weblogs.access_log_parse(spark, small_root).groupBy(F.to_date("request_ts")).agg(
        F.count_distinct("ip")).collect())
    got = dict(weblogs.approx_daily_visitors(spark, small_root).collect())
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= max(1, 0.05 * exact[d]) for d in exact)


def test_checksum_ignores_order(spark, small_root):
    t = payments.txn_dedup(spark, small_root)
    a = payments.table_checksum(t).first()
    b = payments.table_checksum(t.orderBy("amount").repartition(3)).first()
    assert a == b and a.n_rows == t.count()


def test_checksum_tells_apart_which_column_is_null(spark):
    one, other = (spark.createDataFrame([row], "a long, b long") for row in ((1, None), (None, 1)))
    assert payments.table_checksum(one).first() != payments.table_checksum(other).first()


def test_written_partitions_hold_every_log_row(spark, small_root, tmp_path):
    logs.write_log_tables(spark, small_root, str(tmp_path / "logs"))
    weblogs.write_access_log(spark, small_root, str(tmp_path / "requests"))
    assert spark.read.parquet(str(tmp_path / "logs/events")).count() == logs.log_ingest(spark, small_root).count()
    assert spark.read.parquet(str(tmp_path / "requests/requests")).count() == weblogs.access_log_parse(spark, small_root).count()
