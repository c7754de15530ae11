"""Streams in shuffled order, stopped and resumed midway, give what the batch jobs give."""

import os
import random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tidewater.plans import  events
from tidewater.streaming.tiers import _TierSpend


def write_part(table, folder, i):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{i}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_000_000 + i, 1_000_000 + i))


class Cell:
    """A value state outside Spark."""

    value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_tier_spend_in_any_interleaving():
    pick = random.Random(3)
    payments_made = [{"units": pick.randrange(-50, 900)} for _ in range(6)]
    changes = [{"changed_at": at, "change_id": i, "live": pick.random() < 0.7, "tier": pick.choice(["gold", "basic", None])}
               for i, at in enumerate([5, 5, 1, 9, 7])]
    for _ in range(200):
        account, sums = _TierSpend(), {}
        account.spend, account.latest = Cell(), Cell()
        events = payments_made + changes + pick.sample(changes, 2)  # copies of changes arrive too
        pick.shuffle(events)
        while events:
            n = pick.randrange(1, 5)
            frame, events = pd.DataFrame(events[:n], columns=["units", "changed_at", "change_id", "live", "tier"]), events[n:]
            for out in account.handleInputRows((1,), iter([frame]), None):
                for tier, *figures in out.itertuples(index=False, name=None):
                    sums[tier] = [a + b for a, b in zip(sums.get(tier, (0, 0, 0)), figures)]
        last = changes[3]
        expected = {last["tier"]: [1, 6, sum(p["units"] for p in payments_made)]} if last["live"] else {}
        assert {t: s for t, s in sums.items() if any(s)} == expected
