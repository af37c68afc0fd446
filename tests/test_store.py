"""Merging new publications into the clean store: idempotent and order-free."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from gridcast.jobs import store

SCHEMA = "series string, kind string, area_id bigint, publishTime timestamp, startTime timestamp, value double"
T = dt.datetime


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


BASE = [("demand", "actual", 1, T(2025, 1, 1, 1), T(2025, 1, 1, 0), 10.0),
        ("demand", "actual", 1, T(2025, 1, 2, 1), T(2025, 1, 2, 0), 20.0),
        ("supply", "forecast", 1, T(2024, 12, 31, 9), T(2025, 1, 1, 0), 5.0)]
BATCH_A = [("demand", "actual", 1, T(2025, 1, 1, 2), T(2025, 1, 1, 0), 11.0),
           ("demand", "actual", 2, None, T(2025, 1, 3, 0), 7.0)]
BATCH_B = [("demand", "actual", 1, T(2025, 1, 1, 2), T(2025, 1, 1, 0), 12.0),
           ("demand", "actual", 1, T(2025, 1, 1, 0), T(2025, 1, 1, 0), 99.0),
           ("demand", "actual", 2, T(2025, 1, 4, 0), T(2025, 1, 3, 0), None)]


def _table(spark, path):
    return sorted(tuple(r) for r in store.read_store(spark, path).collect())


def _store_with(spark, scratch_dir, name, batches):
    path = os.path.join(scratch_dir, name)
    store.build_store(_rows(spark, BASE), path)
    for b in batches:
        store.merge_into_store(spark, path, _rows(spark, b))
    return _table(spark, path)


def test_merge_laws(spark, scratch_dir):
    ab = _store_with(spark, scratch_dir, "store-ab", [BATCH_A, BATCH_B])
    ba = _store_with(spark, scratch_dir, "store-ba", [BATCH_B, BATCH_A])
    once = _store_with(spark, scratch_dir, "store-once", [BATCH_A + BATCH_B])
    again = _store_with(spark, scratch_dir, "store-again", [BATCH_A, BATCH_B, BATCH_A, BATCH_B])
    assert ab == ba == once == again
    got = {(r[0], r[1], r[2], r[3]): (r[4], r[5]) for r in ab}
    # the later publication wins; equal publications keep the larger value
    assert got[("demand", "actual", 1, T(2025, 1, 1, 0))] == (T(2025, 1, 1, 2), 12.0)
    # a missing publication time counts as latest
    assert got[("demand", "actual", 2, T(2025, 1, 3, 0))] == (None, 7.0)
    # periods without new rows are unchanged
    assert got[("demand", "actual", 1, T(2025, 1, 2, 0))] == (T(2025, 1, 2, 1), 20.0)
    assert got[("supply", "forecast", 1, T(2025, 1, 1, 0))] == (T(2024, 12, 31, 9), 5.0)


def test_a_stopped_merge_changes_nothing(spark, scratch_dir, monkeypatch):
    from gridcast.plans import partitions

    path = os.path.join(scratch_dir, "store-stopped")
    store.build_store(_rows(spark, BASE), path)
    before, names = _table(spark, path), partitions._names

    def stop(session, folder):
        # the new partitions are written, but not yet part of the table
        if "write=" in folder:
            raise KeyboardInterrupt
        return names(session, folder)

    with monkeypatch.context() as m:
        m.setattr(partitions, "_names", stop)
        with pytest.raises(KeyboardInterrupt):
            store.merge_into_store(spark, path, _rows(spark, BATCH_A))
    assert _table(spark, path) == before
    # a list of partitions that was cut off is passed over
    with open(os.path.join(path, "_lists", f"{2:012d}"), "w") as f:
        f.write("write=unfinished/settlement_date=2025-")
    assert _table(spark, path) == before
    store.merge_into_store(spark, path, _rows(spark, BATCH_A))
    assert _table(spark, path) == _store_with(spark, scratch_dir, "store-not-stopped", [BATCH_A])


def test_readers_see_whole_tables_during_merges(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store-read")

    def version(v):
        return _rows(spark, [("demand", "actual", 1, T(2025, 2, 1, v), T(2025, 1, day, 0), float(v))
                             for day in range(1, 6)])

    store.build_store(version(0), path)
    opened = store.read_store(spark, path)
    with ThreadPoolExecutor(1) as pool:
        merges = pool.submit(lambda: [store.merge_into_store(spark, path, version(v)) for v in range(1, 7)])
        seen = []
        while not merges.done():
            values = {r["value"] for r in store.read_store(spark, path).collect()}
            assert len(values) == 1
            seen += values
        merges.result()
    assert seen == sorted(seen)
    assert {r["value"] for r in store.read_store(spark, path).collect()} == {6.0}
    # a table that was opened before the merges can still be read
    assert [r["value"] for r in opened.collect()] == [0.0] * 5


def test_unused_folders_are_those_that_later_writes_replaced(spark, scratch_dir):
    from gridcast.plans.partitions import unused_folders

    path = os.path.join(scratch_dir, "store-unused")
    store.build_store(_rows(spark, BASE), path)
    assert unused_folders(spark, path) == []
    store.merge_into_store(spark, path, _rows(spark, BATCH_A))
    assert [os.path.basename(f) for f in unused_folders(spark, path)] == ["settlement_date=2025-01-01"]
