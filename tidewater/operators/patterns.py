"""Event pattern matching over each key's ordered events.

A :class:`Pattern` is a sequence of stages, each a Spark ``Column`` predicate
with a quantifier and a contiguity:

* ``next`` (strict): the stage's events must follow without any other event;
* ``followed_by`` (relaxed): events that do not fit are skipped.

Predicates are evaluated as boolean columns before the shuffle; the matcher
then walks every key's rows in order. A partial match never passes over an event
that fits its current stage (up to the quantifier's maximum) or the next one; where
an event fits both, both ways are followed. A condition may also depend on the events
taken so far, see :meth:`Pattern.given`. ``within`` bounds a
match's span and drops expired partial matches (optionally reported as timed
out). A last stage with a quantifier goes on taking events past others that do
not fit, until it is full, ``within`` or the key ends; a consecutive one ends at
the first event that does not fit. After a match, ``skip`` decides what
survives: ``past_last`` (default) drops every partial match that started before
the match ended, and an event that starts a new match ends a complete one;
``no_skip`` keeps them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.sequential import KeyedProcessor, sequential_scan


@dataclass
class Stage:
    name: str
    condition: Column
    low: int = 1
    high: int | None = 1
    strict: bool = False       # its first event must directly follow the previous stage
    consecutive: bool = False  # its repeated events must directly follow each other
    given: Callable | None = None


class Pattern:
    """Builder: ``Pattern.begin("a", cond).followed_by("b", cond).times(2, 3).within(micros)``."""

    def __init__(self):
        self.stages: list[Stage] = []
        self.within_micros: int | None = None
        self.skip = "past_last"
        self.value: Column | None = None
        self.start = self.add = None

    @classmethod
    def begin(cls, name: str, condition: Column) -> "Pattern":
        p = cls()
        p.stages.append(Stage(name, condition))
        return p

    def next(self, name: str, condition: Column) -> "Pattern":
        self.stages.append(Stage(name, condition, strict=True))
        return self

    def followed_by(self, name: str, condition: Column) -> "Pattern":
        self.stages.append(Stage(name, condition, strict=False))
        return self

    def times(self, low: int, high: int | None = None) -> "Pattern":
        """Quantify the last stage: ``low`` to ``high`` events (``None`` = unbounded)."""
        self.stages[-1].low, self.stages[-1].high = low, high
        return self

    def one_or_more(self) -> "Pattern":
        return self.times(1, None)

    def consecutive(self) -> "Pattern":
        """The last stage's repeated events must follow each other directly."""
        self.stages[-1].consecutive = True
        return self

    def remembering(self, value: Column, start, add: Callable) -> "Pattern":
        """Keep a summary of the events taken: ``start`` at first, then ``add(summary, value)`` after each event."""
        self.value, self.start, self.add = value, start, add
        return self

    def given(self, condition: Callable) -> "Pattern":
        """The last stage also needs ``condition(summary, value)``: the summary before the event, and the event's value."""
        self.stages[-1].given = condition
        return self

    def within(self, micros: int) -> "Pattern":
        self.within_micros = int(micros)
        return self

    def after_match(self, skip: str) -> "Pattern":
        if skip not in ("past_last", "no_skip"):
            raise ValueError("skip is 'past_last' or 'no_skip'")
        self.skip = skip
        return self


@dataclass
class _Partial:
    """A partial match: where it stands, and the events it took as nested pairs (earlier ones, last one)."""

    start_ts: object
    stage: int
    count: int
    events: tuple
    first: int   # places of its first and last event among the key's events
    last: int
    summary: object


class _Matcher(KeyedProcessor):
    """Runs one pattern over one key's events."""

    def __init__(self, n_keys, stages, within, skip, timeouts, keys, start, add):
        super().__init__()
        self.n_keys, self.stages, self.within, self.skip, self.timeouts = n_keys, stages, within, skip, timeouts
        self.start, self.add = start, add
        self.columns = list(keys) + ["kind", "events"]

    def new_key(self, key):
        self.partials, self.place = [], 0

    def _complete(self, p):
        last = len(self.stages) - 1
        return p.stage == last and p.count >= self.stages[last][0]

    def _emit(self, kind, p):
        events, rest = [], p.events
        while rest:
            rest, (stage, ev_id, ts) = rest
            events.append({"stage": stage, "id": ev_id, "ts": ts})
        self.emit(*self.key, kind, events[::-1])

    def _dies(self, p):
        low, high, _, consecutive, _ = self.stages[p.stage]
        if p.count < low:
            return consecutive
        last = len(self.stages) - 1
        full = high is not None and p.count >= high
        return p.stage < last and self.stages[p.stage + 1][2] and (full or consecutive)

    def row(self, rec):
        nk = self.n_keys
        ev_id, ts, value = rec[nk:nk + 3]
        flags = rec[nk + 3:nk + 3 + len(self.stages)]
        last = len(self.stages) - 1
        self.place += 1
        completed, survivors = [], []

        def fits(stage, summary):
            given = self.stages[stage][4]
            return flags[stage] and (given is None or given(summary, value))

        def take(stage, count, start_ts, events, first, summary):
            p = _Partial(start_ts, stage, count, (events, (stage, ev_id, ts)), first, self.place, self.add(summary, value) if self.add else None)
            (completed if stage == last and self.stages[last][1] == count else survivors).append(p)

        if self.within is not None:
            alive = []
            for p in self.partials:
                if ts - p.start_ts > self.within:
                    if self._complete(p):
                        completed.append(p)
                    elif self.timeouts:
                        self._emit("timeout", p)
                else:
                    alive.append(p)
            self.partials = alive
        for p in self.partials:
            low, high = self.stages[p.stage][:2]
            stays = (high is None or p.count < high) and fits(p.stage, p.summary)
            moves = p.count >= low and p.stage < last and fits(p.stage + 1, p.summary)
            if stays:
                take(p.stage, p.count + 1, p.start_ts, p.events, p.first, p.summary)
            if moves:
                take(p.stage + 1, 1, p.start_ts, p.events, p.first, p.summary)
            if stays or moves:
                continue
            if self._complete(p):
                ended = self.stages[last][3] or (self.skip == "past_last" and flags[0])
                (completed if ended else survivors).append(p)
            elif not self._dies(p):
                survivors.append(p)
        if fits(0, self.start):
            take(0, 1, ts, (), self.place, self.start)
        if self.skip == "past_last":
            survivors = self._prune(survivors)
        self._finish(completed, survivors)

    def _prune(self, partials):
        """Keep the earliest of partial matches in the same state.

        Those with the same start, or with any if there is no time bound, behave identically from now on, and
        under ``past_last`` only the earliest can ever be reported, so the rest
        (for example one per event of a long run) are dropped.
        """
        seen, kept = set(), []
        for p in partials:
            low, high = self.stages[p.stage][:2]
            state = (p.stage, min(p.count, low) if high is None else p.count, p.summary, self.within is not None and p.first)
            if state not in seen:
                seen.add(state)
                kept.append(p)
        return kept

    def _finish(self, completed, survivors):
        if completed:
            if self.skip == "past_last":
                end = 0
                for q in sorted(completed, key=lambda q: q.first):
                    if q.first > end:
                        self._emit("match", q)
                        end = q.last
                survivors = [q for q in survivors if q.first > end]
            else:
                for q in completed:
                    self._emit("match", q)
        self.partials = survivors

    def close_key(self):
        done = [p for p in self.partials if self._complete(p)]
        if self.timeouts:
            for p in self.partials:
                if not self._complete(p):
                    self._emit("open", p)
        self._finish(done, [])


def match_pattern(df: DataFrame, keys: list[str], order: list[str], id_col: str, ts_col: str,
                  pattern: Pattern, timeouts: bool = False) -> DataFrame:
    """Find the pattern's matches per key, in ``order`` (which must order each key totally).

    Returns ``keys``, ``kind`` ('match'; with ``timeouts`` also 'timeout' for
    partial matches that expired and 'open' for ones left at the end) and, per
    stage, ``<stage>_ids`` and ``<stage>_ts`` arrays of the events it took.
    """
    n_keys = len(keys)
    flags = [F.coalesce(s.condition, F.lit(False)).alias(f"_p{i}") for i, s in enumerate(pattern.stages)]
    ordering = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    rows = df.select(*keys, F.col(id_col).alias("_id"), F.col(ts_col).alias("_ts"),
                     (F.lit(None) if pattern.value is None else pattern.value).alias("_value"), *flags, *ordering)
    stages = [(s.low, s.high, s.strict, s.consecutive, s.given) for s in pattern.stages]
    within = pd.Timedelta(microseconds=pattern.within_micros) if pattern.within_micros is not None else None
    skip, start, add = pattern.skip, pattern.start, pattern.add
    key_types = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    id_type = df.schema[id_col].dataType.simpleString()
    ts_type = df.schema[ts_col].dataType.simpleString()

    def factory():
        return _Matcher(n_keys, stages, within, skip, timeouts, keys, start, add)

    schema = f"{key_types}, kind string, events array<struct<stage:int, id:{id_type}, ts:{ts_type}>>"
    out = sequential_scan(rows, keys, [f"_o{i}" for i in range(len(order))], factory, schema)
    def of_stage(i):
        return lambda e: e["stage"] == i

    for i, s in enumerate(pattern.stages):
        taken = F.filter("events", of_stage(i))
        out = out.withColumn(f"{s.name}_ids", F.transform(taken, lambda e: e["id"])).withColumn(
            f"{s.name}_ts", F.transform(taken, lambda e: e["ts"]))
    return out.drop("events")
