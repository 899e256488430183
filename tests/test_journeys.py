"""Earliest arrivals against a search that takes one stop after the other."""

import heapq
import re

import pytest

from tramlytics.operators.journeys import earliest_arrivals
from tramlytics.sources.tables import Tables, load_tables


def search(tables, name, start):
    rows = lambda t: tables[t].collect()
    stops = {r.stop_id: r.stop_name for r in rows("stops")}
    lines = {r.line_id for r in rows("transit_lines")}
    route = [r for r in rows("line_stops") if r.line_id in lines and r.stop_id in stops]
    times = {}
    for r in rows("timetables"):
        side, m = r.direction.strip().upper(), re.fullmatch(r"(\d{1,2}):([0-5]\d):([0-5]\d)", r.departure_time)
        if side in ("A", "B") and m and int(m[1]) < 24:
            times.setdefault((r.line_stop_id, side), []).append(int(m[1]) * 3600 + int(m[2]) * 60 + int(m[3]))
    after = {}
    for r in route:
        for side, sign in (("A", 1), ("B", -1)):
            later = [sign * x.stop_order for x in route if x.line_id == r.line_id and sign * x.stop_order > sign * r.stop_order]
            after[r.line_stop_id, side] = [x for x in route if later and x.line_id == r.line_id and sign * x.stop_order == min(later)]
    best, queue = {}, [(start, s) for s, n in stops.items() if n.rstrip(" ").lower() == name.rstrip(" ").lower()]
    heapq.heapify(queue)
    while queue:
        now, stop = heapq.heappop(queue)
        if stop in best:
            continue
        best[stop] = now
        for r in (r for r in route if r.stop_id == stop):
            for side in "AB":
                board = min((t for t in times.get((r.line_stop_id, side), []) if t >= now), default=None)
                for x in after[r.line_stop_id, side] if board is not None else []:
                    arrive = min((t for t in times.get((x.line_stop_id, side), []) if t > board), default=None)
                    if arrive is not None:
                        heapq.heappush(queue, (arrive, x.stop_id))
    return {(s, stops[s], "%02d:%02d:%02d" % (t // 3600, t // 60 % 60, t % 60)) for s, t in best.items()}


@pytest.fixture(scope="module")
def network(spark):
    """Two lines that meet at stop 3; a third that shares a place, visits a stop twice and has a gap."""
    rows = {
        "stops": [(i, f"Stop {i}") for i in range(1, 12)],
        "transit_lines": [(1, "1"), (2, "2"), (3, "3")],
        "line_stops": [(i, 1, i, i) for i in range(1, 6)]
        + [(10 + i, 2, s, i) for i, s in enumerate([6, 3, 7, 8])]
        + [(20, 3, 8, 1), (21, 3, 9, 2), (22, 3, 10, 2), (23, 3, 8, 5), (24, 3, 11, 7), (25, 3, 99, 6), (26, 9, 11, 1)],
    }
    clock = lambda t: f"{t // 60}:{t % 60:02d}:00"
    deps = [(i, side, 480 + 20 * k + (i if side == "A" else -i)) for i in range(1, 6) for side in "AB" for k in range(9)]
    deps += [(10 + i, "a ", 470 + 30 * k + 2 * i) for i in range(4) for k in range(9)]
    deps += [(20, "A", 600), (21, "A", 604), (22, "A", 603), (23, "A", 604), (23, "A", 605), (24, "A", 700), (24, "C", 606)]
    rows["timetables"] = [(i, row, clock(t), side) for i, (row, side, t) in enumerate(deps)] + [(999, 24, "24:10:00", "A")]
    return Tables.from_rows(spark, rows)


@pytest.mark.parametrize("name, start", [("stop 1  ", "08:05:00"), ("Stop 5", "9:00:00"), ("Stop 6", "07:00:00"), ("Stop 8", "10:00:00"), ("nowhere", "08:00:00")])
def test_arrivals_with_changes_match_a_sequential_search(network, name, start):
    h, m, s = map(int, start.split(":"))
    found = earliest_arrivals(network, name, start)
    assert {tuple(r) for r in found.collect()} == search(network, name, h * 3600 + m * 60 + s)


def test_arrivals_in_a_whole_city(spark, small):
    tables = load_tables(spark, small)
    name = tables.line_stops.where("line_stop_id = 0").join(tables.stops, "stop_id").first()["stop_name"]
    found = {tuple(r) for r in earliest_arrivals(tables).collect()}
    assert found == search(tables, name, 8 * 3600) and len(found) > 2
