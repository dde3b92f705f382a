"""Comparing snapshots by digests: the same changes, and untouched folders stay closed."""

from __future__ import annotations

import re

from labelgate.operators.index import chunk_changes
from labelgate.sources import snapshots

SCHEMA = "chunk_id string, path string, chunked_text string, departments string"


def stored(spark, scratch, rows, name):
    snapshots.write_snapshot(spark.createDataFrame(rows, SCHEMA), f"{scratch}/{name}", ranges=4)
    return f"{scratch}/{name}"


def test_changes_are_found_and_equal_ranges_are_not_read(spark, scratch):
    rows = [(f"{i:03d}", f"p{i % 9}", f"text {i}", ("HR", "hr", "", None)[i % 4]) for i in range(120)]
    rows += [("x", None, "y", "HR"), ("y", "p", None, "HR")]
    changed = [r for r in rows if r[0] != "004"] + [("new", "p1", "added", "Legal"), ("004", "p4", "text 4", None)]
    changed[changed.index(rows[7])] = (*rows[7][:2], None, rows[7][3])
    old, new = stored(spark, scratch, rows, "old"), stored(spark, scratch, changed, "new")
    before, after = snapshots.differing_rows(spark, old, new)
    found = sorted(map(tuple, chunk_changes(before, after).collect()), key=str)
    whole = chunk_changes(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(changed, SCHEMA))
    assert found == sorted(map(tuple, whole.collect()), key=str) and len(found) == 3
    folders = {re.search("label_key=.*span=.", f)[0] for side in (before, after) for f in side.inputFiles()}
    assert len(folders) <= 4


def test_equal_and_empty_snapshots_differ_in_nothing(spark, scratch):
    rows = [("a", "p", "t", None), ("b", None, "t", "HR")]
    one, same = stored(spark, scratch, rows, "one"), stored(spark, scratch, rows[::-1], "same")
    assert all(side.isEmpty() for side in snapshots.differing_rows(spark, one, same))
    none = stored(spark, scratch, [], "none")
    gone, rest = snapshots.differing_rows(spark, one, none)
    assert gone.count() == 2 and rest.isEmpty()
