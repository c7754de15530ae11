"""Finite-state machines over each key's ordered events, split across tasks.

Composition of transition functions over a finite state set is associative,
so a key's sequence can be cut into chunks that are processed independently:
every chunk runs the machine from *every* possible entry state at once, a
small per-key pass over the chunk summaries finds each chunk's real entry
state, and each row then picks its own column. The result equals one
sequential pass per key, while a key with most of the events is still spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import CHUNK, chunk, join_chunks

MAX_RULES = 100_000


def state_machine(events: DataFrame, keys: Sequence[str], order: Sequence[str], event_col: str,
                  rules: DataFrame, initial: str, resets: dict[str, str] | None = None) -> DataFrame:
    """Add ``state`` (before the event) and ``valid`` to every event.

    ``rules`` has ``from_state, event_type, to_state``; an event with no rule
    for the current state is invalid and leaves the state unchanged. After a
    valid transition into a state listed in ``resets`` the machine moves on to
    the mapped state (a terminal state returning to the start, for example).
    """
    keys = list(keys)
    resets = resets or {}
    n_rules = rules.limit(MAX_RULES + 1).count()
    if n_rules > MAX_RULES:
        raise ValueError(f"transition table larger than {MAX_RULES} rows")
    # The rule table is small and fixed; it travels to every task inside the function.
    table = [tuple(r) for r in rules.select("from_state", "event_type", "to_state").collect()]
    states = sorted({initial} | {r[0] for r in table} | {r[2] for r in table} | set(resets) | set(resets.values()))
    index = {s: i for i, s in enumerate(states)}
    n = len(states)
    ev_types = sorted({r[1] for r in table})
    ev_index = {e: i for i, e in enumerate(ev_types)}
    trans = np.full((n, len(ev_types) + 1), -1, dtype=np.int64)
    for f, e, t in table:
        target = resets.get(t, t)
        trans[index[f], ev_index[e]] = index[target]
    unknown = len(ev_types)

    info = chunk(events, keys, order)
    names = F.array(*[F.lit(x) for x in states])
    start = index[initial]
    trans_rows = trans.tolist()
    if info.hot is None:
        # Every key is one chunk: run the machine once per key from the initial state.
        parted = events.repartition(*keys).sortWithinPartitions(*keys, *order)
        cols = events.columns
        kpos = [cols.index(k) for k in keys]
        epos = cols.index(event_col)
        out_schema = events.schema.simpleString()[len("struct<"):-1] + ", _state int, valid boolean"

        def single(batches):
            last_key, cur = None, start
            for pdf in batches:
                st, ok = [], []
                for rec in pdf.itertuples(index=False, name=None):
                    key = tuple(rec[i] for i in kpos)
                    if key != last_key:
                        cur, last_key = start, key
                    nxt = trans_rows[cur][ev_index.get(rec[epos], unknown)]
                    st.append(cur)
                    ok.append(nxt >= 0)
                    if nxt >= 0:
                        cur = nxt
                out = pdf.copy()
                out["_state"] = st
                out["valid"] = ok
                yield out

        ran = parted.mapInPandas(single, out_schema)
        return ran.select(*events.columns, F.element_at(names, F.col("_state") + 1).alias("state"), "valid")

    chunked = info.df.repartition(*keys, CHUNK).sortWithinPartitions(*keys, CHUNK, *order)
    in_cols = chunked.columns
    key_pos = [in_cols.index(k) for k in keys] + [in_cols.index(CHUNK)]
    ev_pos = in_cols.index(event_col)
    schema = chunked.schema.simpleString()[len("struct<"):-1]
    schema += ", _before array<int>, _ok array<boolean>, _after array<int>"
    every = list(range(n))

    def run(batches):
        cur = None
        last_key = None
        for pdf in batches:
            befores, oks, afters = [], [], []
            for rec in pdf.itertuples(index=False, name=None):
                key = tuple(rec[i] for i in key_pos)
                if key != last_key:
                    cur = every
                    last_key = key
                e = ev_index.get(rec[ev_pos], unknown)
                nxt = [trans_rows[c][e] for c in cur]
                befores.append(cur)
                oks.append([x >= 0 for x in nxt])
                cur = [x if x >= 0 else c for x, c in zip(nxt, cur)]
                afters.append(cur)
            out = pdf.copy()
            out["_before"] = befores
            out["_ok"] = oks
            out["_after"] = afters
            yield out

    scanned = chunked.mapInPandas(run, schema)
    summary = scanned.groupBy(*keys, CHUNK).agg(F.max_by("_after", F.struct(*order)).alias("_exit"))
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in events.schema.fields if f.name in keys)

    def stitch(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(CHUNK)
        state = start
        entries = []
        for exit_map in pdf["_exit"]:
            entries.append(state)
            state = int(exit_map[state])
        return pd.DataFrame({**{k: pdf[k].values for k in keys}, CHUNK: pdf[CHUNK].values, "_entry": entries})

    entry = summary.groupBy(*keys).applyInPandas(stitch, f"{key_schema}, {CHUNK} long, _entry int")
    joined = join_chunks(scanned, entry, keys)
    pick = F.col("_entry") + 1
    return joined.select(*[c for c in events.columns],
                         F.element_at(names, F.element_at("_before", pick) + 1).alias("state"),
                         F.element_at("_ok", pick).alias("valid"))
