"""How soon a passenger can reach each stop from a named one, changing lines.

A ride is described by the timetable alone: at a stop of a line the passenger
takes the first departure at or after the time of being there, and is at the
line's next stop when the first later departure leaves it. Changing takes no
time, and nothing runs past midnight.

The search goes in rounds. Each round rides every line from all stops reached
so far to its end, in both directions, and keeps the earliest time per stop; a
journey with n changes is found in round n + 1. Lines are ridden by built-in
array functions over their stops, each with its departures, so a round is one
join and two aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramlytics.functions.columns import hms_seconds, seconds_hms
from tramlytics.operators.lookups import matching_stops
from tramlytics.sources.store import checkpoint_folder


def line_halts(tables) -> DataFrame:
    """line_id, direction, place, stop_id and times of every stop of a line, once per direction.

    place ascends along the ride; times are the departures in seconds since
    midnight, empty where the timetable has none.
    """
    known = tables.line_stops.join(tables.transit_lines.select("line_id"), "line_id", "left_semi").join(
        tables.stops.select("stop_id"), "stop_id", "left_semi"
    )
    both = known.select("*", F.explode(F.array(F.lit("A"), F.lit("B"))).alias("direction"))
    times = (
        tables.timetables.select(
            "line_stop_id", F.upper(F.trim("direction")).alias("direction"), hms_seconds("departure_time").alias("time")
        )
        .groupBy("line_stop_id", "direction")
        .agg(F.collect_set("time").alias("times"))
    )
    place = F.when(F.col("direction") == "A", F.col("stop_order")).otherwise(-F.col("stop_order"))
    return both.join(times, ["line_stop_id", "direction"], "left").select(
        "line_id", "direction", place.alias("place"), "stop_id", F.coalesce("times", F.array().cast("array<int>")).alias("times")
    )


def _first(times, allowed):
    """Earliest of ``times`` that is ``allowed``, or null."""
    return F.array_min(F.filter(times, allowed))


def _ride(so_far, halts):
    """Go on to the next stops of a line; several may share one place."""
    reached = F.transform(
        halts["halts"],
        lambda h: F.struct(
            h["stop_id"].alias("stop_id"), h["times"].alias("times"), h["since"].alias("since"),
            _first(h["times"], lambda t: t > so_far["boarded"]).alias("arrival"),
        ),
    )
    boarded = F.transform(reached, lambda h: _first(h["times"], lambda t: t >= F.least(h["since"], h["arrival"])))
    arrivals = F.transform(reached, lambda h: F.struct(h["stop_id"].alias("stop_id"), h["arrival"].alias("arrival")))
    return F.struct(
        F.array_min(boarded).alias("boarded"),
        F.concat(so_far["arrivals"], F.filter(arrivals, lambda h: h["arrival"].isNotNull())).alias("arrivals"),
    )


def earliest_arrivals(tables, name=None, start="08:00:00") -> DataFrame:
    """stop_id, stop_name and arrival_time (HH:MM:SS) of every stop that can be reached.

    ``name`` matches stops ignoring case and trailing spaces (default: the
    stop of route row 0); they are reached at ``start``. An unknown name gives
    no rows, as does a ``start`` that is no time of day.
    """
    checkpoint_folder(tables.spark)
    halts = line_halts(tables).checkpoint()
    best = matching_stops(tables, name, 0).select("stop_id", hms_seconds(F.lit(start)).alias("since"))
    best = best.where("since is not null").checkpoint()
    changed = best
    nothing = F.struct(F.lit(None).cast("int").alias("boarded"), F.array().cast("array<struct<stop_id:bigint,arrival:int>>").alias("arrivals"))
    while not changed.isEmpty():
        lines = halts.join(changed.select("stop_id"), "stop_id", "left_semi").select("line_id").distinct()
        rides = (
            halts.join(lines, "line_id", "left_semi")
            .join(best, "stop_id", "left")
            .groupBy("line_id", "direction", "place")
            .agg(F.collect_list(F.struct("stop_id", "times", "since")).alias("halts"))
            .groupBy("line_id", "direction")
            .agg(F.array_sort(F.collect_list(F.struct("place", "halts")), lambda a, b: a["place"] - b["place"]).alias("route"))
        )
        arrivals = rides.select(F.inline(F.aggregate("route", nothing, _ride)["arrivals"]))
        found = arrivals.groupBy("stop_id").agg(F.min("arrival").alias("arrival"))
        joined = best.join(found, "stop_id", "full").select(
            "stop_id", F.least("since", "arrival").alias("since"),
            (F.col("since").isNull() | (F.col("arrival") < F.col("since"))).alias("better"),
        ).checkpoint()
        best, changed = joined.drop("better"), joined.where("better")
    return tables.stops.join(best, "stop_id").select("stop_id", "stop_name", seconds_hms("since").alias("arrival_time"))
