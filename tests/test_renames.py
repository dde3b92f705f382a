"""Names of labels through time, against a plain reading of the rule, on a small made-up history."""

from __future__ import annotations

import datetime
import random

from labelgate.operators.renames import follow_renames

EVENTS = "event_id long, label string, action string, new_label string, changed_at timestamp_ntz"
SEARCHES = "request_id long, received_at timestamp_ntz, departments array<string>, question string"


def day(n):
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(days=n)


def current(events, name, at):
    told = sorted({e for e in events if e[2] in ("register", "rename") and not (e[2] == "rename" and e[3] in (None, e[1]))}, key=lambda e: (e[4], e[0]))
    told = [e for e in told if at is not None and e[4] <= at and name in (e[1], e[3])]
    if told and told[-1][2] == "rename" and told[-1][1] == name:
        return current(events, told[-1][3], at)
    return name


def test_filters_hold_what_the_current_name_holds_and_never_more(spark):
    rng = random.Random(4)
    names = list("ABCDEF")
    events = [(1, "A", "register", None, day(0)), (2, "A", "rename", "B", day(2)), (3, "B", "rename", "C", day(4)), (4, "C", "rename", "A", day(6))]
    events += [(5, "D", "rename", "D", day(1)), (6, "D", "rename", None, day(3)), (7, "E", "retire", None, day(3)), (8, "B", "register", None, day(8))]
    for i in range(9, 40):
        action = rng.choice(["rename", "rename", "register", "restore"])
        events.append((i, rng.choice(names), action, rng.choice(names) if action == "rename" else None, day(rng.randrange(9, 20))))
    events += events[1:4]
    searches = [(i * 7 + j, day(i - 1), [name], None) for i in range(24) for j, name in enumerate([*names, "hr"])]
    searches += [(1000, day(5), None, "q"), (1001, day(5), [], "q"), (1002, None, ["B", "C"], "q"), (1003, day(5), ["A", "F", None], "q")]
    found = {r["request_id"]: r["departments"] for r in follow_renames(spark.createDataFrame(searches, SEARCHES), spark.createDataFrame(events, EVENTS)).collect()}
    assert len(found) == len(searches)
    for request, at, asked, _ in searches:
        if asked is None:
            assert found[request] is None
            continue
        wanted = {current(events, a, at) for a in asked if a}
        held = {n for n in [*names, "hr"] if current(events, n, at) in wanted}
        assert found[request] == sorted(held), (request, at, asked)
