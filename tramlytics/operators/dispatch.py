"""Failure reports appended batch by batch, with mechanic dispatch.

A batch (one report upload) is rejected whole when a row names an unknown
vehicle or a mechanic id that is no mechanic. In an accepted batch a row that
names a mechanic is 'preassigned', an unassigned row already repaired is
'already_repaired', and the other rows are pending at their vehicle's home
depot (its lowest depot id). A mechanic is busy while holding an open failure
(no repair date) among the accepted rows so far; failures never reopen, so
once busy a mechanic stays busy.

Pending failures of a batch are matched to free mechanics of their depot in
rounds: per depot, failures ranked by id pair with free mechanics ranked by
id; a mechanic paired in several depots keeps the lowest failure id; matched
pairs leave and the rounds repeat until no pair forms.

With ``by_specialization`` a batch's pending failures are served one by one
instead, in the order of their ids: each takes a free mechanic of its depot who
suits the vehicle's category if there is one, else any other, the lowest id first.

Batches apply in ascending batch_id, and a batch's matches depend on every
earlier match, but only through mechanics: two depots interact only if some
mechanic works at both. Depots are therefore split into connected components
(label propagation over the depot-mechanic links), and each component replays
its own batches in order as one grouped pandas step on an executor,
independently of the others.

That step is bounded by the staff, not by the feed. A failure left unmatched
means that its depot has run out of free mechanics for good, and every match
uses one up, so a depot with K mechanics can only match among its first K
pending failures in (batch_id, failure_id) order. Spark ranks the failures and
settles all later ones before the grouped step.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramlytics.functions.columns import fold_text
from tramlytics.plans.ordering import running_sum
from tramlytics.plans.roles import home_depots, mechanic_depots, mechanic_ids

NEVER = 2**62
FAILURE_COLUMNS = ["failure_id", "batch_id", "vehicle_id", "mechanic_id", "report_date", "repair_date", "description"]


def failure_batches(tables) -> DataFrame:
    """Every failure row with ``accepted`` = its batch breaks no reference."""
    f = tables.vehicle_failures
    known_vehicle = tables.vehicles.select("vehicle_id", F.lit(True).alias("_veh"))
    known_mech = mechanic_ids(tables).select(F.col("employee_id").alias("mechanic_id"), F.lit(True).alias("_mech"))
    f = f.join(known_vehicle, "vehicle_id", "left").join(known_mech, "mechanic_id", "left")
    bad = F.col("_veh").isNull() | (F.col("mechanic_id").isNotNull() & F.col("_mech").isNull())
    batch_ok = f.groupBy("batch_id").agg((F.max(bad.cast("int")) == 0).alias("accepted"))
    return f.drop("_veh", "_mech").join(batch_ok, "batch_id")


def append_failures(tables):
    """Append accepted batches unchanged. Returns (outcome, appended)."""
    rows = failure_batches(tables)
    outcome = rows.select(
        "failure_id", "batch_id", F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("status")
    )
    return outcome, rows.where(F.col("accepted")).select(*FAILURE_COLUMNS)


PAIRS_SCHEMA = "failure_id bigint, employee_id bigint"
SUITED_SCHEMA = PAIRS_SCHEMA + ", suited boolean"

# The grouped step ships its code with the task, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def match_rounds(pending, free):
    """Matching rounds for one batch, on plain Python pairs.

    ``pending`` holds (failure_id, depot_id), ``free`` (employee_id, depot_id)
    for every depot a free mechanic works at. Returns [(failure_id, employee_id)].
    """
    pending = sorted(set(pending))
    works_at = {}
    for mechanic, depot in free:
        works_at.setdefault(depot, set()).add(mechanic)
    taken, matched = set(), []
    while True:
        by_depot = {}
        for failure, depot in pending:
            by_depot.setdefault(depot, []).append(failure)
        claims = {}
        for depot, failures in by_depot.items():
            mechanics = sorted(m for m in works_at.get(depot, ()) if m not in taken)
            for failure, mechanic in zip(failures, mechanics):
                if mechanic not in claims or failure < claims[mechanic]:
                    claims[mechanic] = failure
        if not claims:
            return matched
        matched.extend((f, m) for m, f in claims.items())
        taken.update(claims)
        done = set(claims.values())
        pending = [p for p in pending if p[0] not in done]


def _replay_component(frame):
    """Replay one component's batches in order; returns the (failure_id, employee_id) pairs."""
    import pandas as pd

    failures = frame[frame["kind"] == "f"].sort_values(["batch_id", "id"])
    staff = frame[frame["kind"] == "m"]
    busy_from = dict(zip(staff["id"].tolist(), staff["batch_id"].tolist()))
    free = {depot: set(rows["id"].tolist()) for depot, rows in staff.groupby("depot_id")}
    pairs = []
    for batch, rows in failures.groupby("batch_id", sort=True):
        pending = list(zip(rows["id"].tolist(), rows["depot_id"].tolist()))
        depots = {depot for _, depot in pending}
        for depot in depots:  # who is busy now stays busy
            free[depot] = {m for m in free[depot] if busy_from[m] > batch}
        found = match_rounds(pending, [(m, depot) for depot in depots for m in free[depot]])
        pairs.extend(found)
        busy_from.update((m, batch) for _, m in found)
    return pd.DataFrame(pairs, columns=["failure_id", "employee_id"], dtype="int64")


def _replay_preferring(frame):
    """Serve one component's failures in order; returns (failure_id, employee_id, suited)."""
    import pandas as pd

    staff = frame[frame["kind"] == "m"]
    busy_from = dict(zip(staff["id"].tolist(), staff["batch_id"].tolist()))
    suits = dict(zip(staff["id"].tolist(), map(set, staff["categories"])))
    works_at = {depot: sorted(rows["id"].tolist()) for depot, rows in staff.groupby("depot_id")}
    served = []
    failures = frame[frame["kind"] == "f"].sort_values(["batch_id", "id"])
    for failure, depot, batch, categories in zip(*(failures[c].tolist() for c in ("id", "depot_id", "batch_id", "categories"))):
        free = works_at[depot] = [m for m in works_at[depot] if busy_from[m] > batch]  # who is busy now stays busy
        if free:
            mechanic = min(free, key=lambda m: (suits[m].isdisjoint(categories), m))
            busy_from[mechanic] = batch
            served.append((failure, mechanic, not suits[mechanic].isdisjoint(categories)))
    return pd.DataFrame(served, columns=["failure_id", "employee_id", "suited"]).astype({"failure_id": "int64", "employee_id": "int64", "suited": "bool"})


def _mechanic_categories(tables) -> DataFrame:
    """The vehicle categories that each mechanic's specialization suits."""
    pairs = tables.specializations.select(fold_text("specialization").alias("_skill"), fold_text("category").alias("category"))
    mechanics = tables.employees.select("employee_id", fold_text("mechanic_specialization").alias("_skill"))
    return mechanics.join(pairs, "_skill").groupBy("employee_id").agg(F.collect_set("category").alias("categories"))


def _vehicle_categories(tables) -> DataFrame:
    """Each vehicle's category as a list, empty for an unknown type."""
    kinds = tables.vehicle_types.select("type_id", F.array(fold_text("category")).alias("categories"))
    return tables.vehicles.select("vehicle_id", "type_id").join(kinds, "type_id", "left").select("vehicle_id", _listed("categories"))


def _listed(name: str):
    return F.coalesce(F.col(name), F.array().cast("array<string>")).alias(name)


def contending_failures(pending: DataFrame, staff: DataFrame) -> DataFrame:
    """The pending failures that may still get a mechanic: at most one per link of ``staff``.

    ``pending`` has batch_id, failure_id and depot_id; ``staff`` has
    employee_id, depot_id and busy_from, the batch that finds the mechanic busy.
    """
    depots = staff.groupBy("depot_id").agg(F.max("busy_from").alias("free_until"), F.count("*").alias("mechanics"))
    open_ = pending.join(depots, "depot_id").where(F.col("batch_id") < F.col("free_until"))
    ranked = running_sum(
        open_.select("*", F.struct("batch_id", "failure_id").alias("turn"), F.lit(1).cast("bigint").alias("one")),
        "depot_id", "turn", "one", "place",
    )
    return ranked.where(F.col("place") <= F.col("mechanics")).select(*pending.columns)


def depot_components(staff: DataFrame) -> DataFrame:
    """(depot_id, component): depots linked through shared mechanics share a component.

    Label propagation: every depot starts with its own id and repeatedly takes
    the smallest label among the depots of its mechanics, until stable.
    """
    labels = staff.select("depot_id").distinct().withColumn("component", F.col("depot_id")).checkpoint()
    links = staff.select("employee_id", "depot_id").distinct().checkpoint()
    while True:
        per_mechanic = links.join(labels, "depot_id").groupBy("employee_id").agg(F.min("component").alias("_m"))
        spread = links.join(per_mechanic, "employee_id").groupBy("depot_id").agg(F.min("_m").alias("_new"))
        nxt = labels.join(spread, "depot_id", "left").select(
            "depot_id", F.least(F.col("component"), F.coalesce(F.col("_new"), F.col("component"))).alias("component")
        ).checkpoint()
        changed = nxt.join(labels.withColumnRenamed("component", "_old"), "depot_id").where(
            F.col("component") != F.col("_old")
        )
        labels = nxt
        if changed.isEmpty():
            return labels


def dispatch_failures(tables, busy: DataFrame | None = None, by_specialization=False):
    """Append failure batches and dispatch mechanics. Returns (outcome, appended).

    outcome: failure_id, batch_id, mechanic_id (final), status, and with
    ``by_specialization`` suited (null unless assigned). ``busy`` lists
    mechanics (employee_id) already holding an open failure from earlier
    batches, as a stream job carries them from one micro-batch to the next.
    """
    rows = failure_batches(tables).join(home_depots(tables), "vehicle_id", "left").checkpoint()
    accepted = F.col("accepted")
    is_open = F.col("repair_date").isNull()
    pending_rows = rows.where(accepted & F.col("mechanic_id").isNull() & is_open & F.col("home_depot").isNotNull())
    no_category = F.array().cast("array<string>").alias("categories")
    if by_specialization:
        pending_rows, no_category = pending_rows.join(_vehicle_categories(tables), "vehicle_id"), "categories"
    pending = pending_rows.select("batch_id", "failure_id", F.col("home_depot").alias("depot_id"), no_category).checkpoint()

    # Batch at which each mechanic becomes busy through a preassigned open failure.
    first_busy = (
        rows.where(accepted & F.col("mechanic_id").isNotNull() & is_open)
        .groupBy(F.col("mechanic_id").alias("employee_id"))
        .agg(F.min("batch_id").alias("busy_from"))
    )
    if busy is not None:
        earlier = busy.select("employee_id", F.lit(-1).cast("bigint").alias("busy_from"))
        first_busy = first_busy.unionByName(earlier).groupBy("employee_id").agg(F.min("busy_from").alias("busy_from"))
    staff = (
        mechanic_depots(tables)
        .join(first_busy, "employee_id", "left")
        .withColumn("busy_from", F.coalesce(F.col("busy_from"), F.lit(NEVER)))
        .checkpoint()
    )
    suits = _mechanic_categories(tables) if by_specialization else staff.select("employee_id", no_category).limit(0)

    components = depot_components(staff)
    group = contending_failures(pending, staff).join(components, "depot_id").select(
        F.lit("f").alias("kind"), "component", F.col("failure_id").alias("id"), "depot_id", "batch_id", "categories"
    ).unionByName(
        staff.join(components, "depot_id").join(suits, "employee_id", "left").select(
            F.lit("m").alias("kind"),
            "component",
            F.col("employee_id").alias("id"),
            "depot_id",
            F.col("busy_from").alias("batch_id"),
            _listed("categories"),
        )
    )
    replay = (_replay_preferring, SUITED_SCHEMA) if by_specialization else (_replay_component, PAIRS_SCHEMA)
    assigned = group.groupBy("component").applyInPandas(*replay).checkpoint()

    out = rows.join(assigned, "failure_id", "left")
    status = (
        F.when(~accepted, "rejected")
        .when(F.col("mechanic_id").isNotNull(), "preassigned")
        .when(~is_open, "already_repaired")
        .when(F.col("employee_id").isNotNull(), "assigned")
        .otherwise("no_free_mechanic")
    )
    final_mechanic = F.coalesce(F.col("mechanic_id"), F.col("employee_id"))
    suited = ["suited"] if by_specialization else []
    outcome = out.select("failure_id", "batch_id", final_mechanic.alias("mechanic_id"), status.alias("status"), *suited)
    appended = out.where(accepted).withColumn("mechanic_id", final_mechanic).select(*FAILURE_COLUMNS)
    return outcome, appended


# Reference SQL (DuckDB) stating what append_failures reports per failure.
FAILURE_APPEND_SQL = """
WITH bad AS (
    SELECT DISTINCT batch_id FROM vehicle_failures
    WHERE vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)
       OR (mechanic_id IS NOT NULL
           AND mechanic_id NOT IN (SELECT employee_id FROM employees WHERE mechanic_specialization IS NOT NULL))
)
SELECT failure_id, batch_id, CASE WHEN batch_id IN (SELECT batch_id FROM bad) THEN 'rejected' ELSE 'accepted' END AS status
FROM vehicle_failures
"""
