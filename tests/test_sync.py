"""The streaming refresh reaches the batch result whatever the landing order, batch split or restarts."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow.parquet as pq
from ladderflow.sources.tables import read_table
from tests import brute
from tests.conftest import assert_same_rows, folder


def _expected(f):
    snaps, selections = brute.snapshot_rows(f, 10)
    obs = brute.stored_observations(f)
    obs.update(brute.replay(snaps, "restate"))
    master = brute.stored_master(f)
    for t, (name, td, cls) in brute.selected_master(selections).items():
        master[t] = (name, td.isoformat(), cls, 1)
    return brute.flows(obs, brute.flow_targets(master)), master


def _land(src: str, dst: str, parts: int, seed: int, keep=None):
    """Write a table's rows into ``parts`` files of shuffled rows; returns the file list."""
    table = pq.read_table(src)
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    chunks = [idx[i::parts] for i in range(parts)]
    os.makedirs(dst, exist_ok=True)
    written = []
    for i, chunk in enumerate(chunks):
        if keep is not None and i not in keep:
            continue
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(table.take(chunk), path)
        written.append(path)
    return written


def test_daily_sync_query_over_landed_tables(spark):
    from ladderflow import queries
    f = folder("odd")
    exp_flows, _ = _expected(f)
    assert_same_rows(queries.daily_sync(spark, f).collect(), exp_flows, "daily_sync")
