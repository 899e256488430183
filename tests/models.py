"""Plain-Python models of the batch-ordered write jobs, one batch at a time.

They walk batches in order exactly as the rules are written, so the Spark
jobs (which settle many batches per distributed round) are checked against
an independent, obviously sequential version.
"""

from collections import defaultdict

import duckdb


def _fetch(folder, sql):
    return duckdb.connect().execute(sql.format(folder=folder)).fetchall()


def sale_batches_model(folder, check="total"):
    rows = _fetch(folder, "SELECT DISTINCT sale_id, batch_id, ticket_id, quantity, line_id FROM read_parquet('{folder}/ticket_sales.parquet')")
    stock = dict(_fetch(folder, "SELECT ticket_id, total_number FROM read_parquet('{folder}/tickets.parquet')"))
    lines = {r[0] for r in _fetch(folder, "SELECT line_id FROM read_parquet('{folder}/transit_lines.parquet')")}
    by_batch = defaultdict(list)
    for row in rows:
        by_batch[row[1]].append(row)
    out = {}
    for batch in sorted(by_batch):
        requested, largest = defaultdict(int), {}
        for _, _, ticket, qty, _ in by_batch[batch]:
            requested[ticket] += qty
            largest[ticket] = max(largest.get(ticket, qty), qty)
        invalid = any(q <= 0 or t not in stock or ln not in lines for _, _, t, q, ln in by_batch[batch])
        need = requested if check == "total" else largest
        short = any(t in stock and need[t] > stock[t] for t in requested)
        status = "insufficient_stock" if short else "constraint_violation" if invalid else "accepted"
        for ticket in requested:
            out[(batch, ticket)] = (requested[ticket], stock.get(ticket), status)
        if status == "accepted":
            for ticket in requested:
                stock[ticket] -= requested[ticket]
    return out, stock


def dispatch_model(folder):
    rows = _fetch(folder, "SELECT failure_id, batch_id, vehicle_id, mechanic_id, repair_date FROM read_parquet('{folder}/vehicle_failures.parquet')")
    vehicles = dict(_fetch(folder, "SELECT vehicle_id, depot_ids FROM read_parquet('{folder}/vehicles.parquet')"))
    mechanics = {
        emp: {d for d in (depots or []) if d is not None}
        for emp, spec, depots in _fetch(
            folder, "SELECT employee_id, mechanic_specialization, mechanic_depot_ids FROM read_parquet('{folder}/employees.parquet')"
        )
        if spec is not None
    }
    by_batch = defaultdict(list)
    for row in rows:
        by_batch[row[1]].append(row)
    busy, out = set(), {}
    for batch in sorted(by_batch):
        batch_rows = by_batch[batch]
        if any(v not in vehicles or (m is not None and m not in mechanics) for _, _, v, m, _ in batch_rows):
            for failure, _, _, mechanic, _ in batch_rows:
                out[failure] = (batch, mechanic, "rejected")
            continue
        pending = []
        for failure, _, vehicle, mechanic, repaired in batch_rows:
            if mechanic is not None:
                out[failure] = (batch, mechanic, "preassigned")
                if repaired is None:
                    busy.add(mechanic)
            elif repaired is not None:
                out[failure] = (batch, None, "already_repaired")
            else:
                depots = [d for d in (vehicles[vehicle] or []) if d is not None]
                if depots:
                    pending.append((failure, min(depots)))
                else:
                    out[failure] = (batch, None, "no_free_mechanic")
        free = {m for m in mechanics if m not in busy}
        while True:
            by_depot = defaultdict(list)
            for failure, depot in sorted(pending):
                by_depot[depot].append(failure)
            claims = {}
            for depot, failures in by_depot.items():
                for failure, mechanic in zip(failures, sorted(m for m in free if depot in mechanics[m])):
                    if mechanic not in claims or failure < claims[mechanic]:
                        claims[mechanic] = failure
            if not claims:
                break
            for mechanic, failure in claims.items():
                out[failure] = (batch, mechanic, "assigned")
                busy.add(mechanic)
                free.discard(mechanic)
            pending = [p for p in pending if p[0] not in set(claims.values())]
        for failure, _ in pending:
            out[failure] = (batch, None, "no_free_mechanic")
    return out


def preferring_dispatch_model(tables):
    """Dispatch by specialization over collected tables: failure_id -> (batch_id, mechanic_id, status, suited)."""
    fold = lambda text: None if text is None else text.rstrip(" ").lower()
    category = {r.type_id: fold(r.category) for r in tables.vehicle_types.collect()}
    vehicles = {r.vehicle_id: (min((d for d in r.depot_ids or [] if d is not None), default=None), category.get(r.type_id)) for r in tables.vehicles.collect()}
    skills = {(fold(r.specialization), fold(r.category)) for r in tables.specializations.collect()}
    mechanics = {r.employee_id: (fold(r.mechanic_specialization), r.mechanic_depot_ids or []) for r in tables.employees.collect() if r.mechanic_specialization is not None}
    by_batch, busy, out = defaultdict(list), set(), {}
    for row in tables.vehicle_failures.collect():
        by_batch[row.batch_id].append(row)
    for batch, rows in sorted(by_batch.items()):
        rejected = any(r.vehicle_id not in vehicles or (r.mechanic_id is not None and r.mechanic_id not in mechanics) for r in rows)
        if not rejected:
            busy |= {r.mechanic_id for r in rows if r.mechanic_id is not None and r.repair_date is None}
        for r in sorted(rows, key=lambda r: r.failure_id):
            mechanic, suited, status = r.mechanic_id, None, "rejected" if rejected else "preassigned"
            if not rejected and mechanic is None:
                status = "already_repaired"
                if r.repair_date is None:
                    depot, kind = vehicles[r.vehicle_id]
                    free = [((skill, kind) not in skills, m) for m, (skill, depots) in mechanics.items() if depot is not None and depot in depots and m not in busy]
                    status = "assigned" if free else "no_free_mechanic"
                    if free:
                        unsuited, mechanic = min(free)
                        suited = not unsuited
                        busy.add(mechanic)
            out[r.failure_id] = (batch, mechanic, status, suited)
    return out
