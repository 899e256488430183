"""Ticket sales applied to stock, batch by batch, all or nothing per batch.

A batch (one upload of the sales feed) is accepted only when it breaks no
constraint and every ticket it asks for has enough stock left; an accepted
batch lowers the stock of each of its tickets by the quantity it asked for.
Batches apply in ascending ``batch_id``, so each verdict depends on the
verdicts before it.

Walking the batches one at a time would be one job per batch. Instead the
feed is first reduced to one row per (batch, ticket), and verdicts are found
in rounds over that table, each round a handful of distributed jobs:

* Tickets whose whole demand fits their stock decide nothing and are left out.
* Running sums of each remaining ticket's demand give two bounds on what the
  batches before a batch take: with all undecided ones accepted, and with
  none. A batch that fits under the first is accepted, one that fails even
  under the second is rejected, and the next round has tighter bounds.
* Once few rows are undecided, one task goes through their batches in turn.

``check="total"`` compares a batch's summed demand per ticket with the stock;
``check="row"`` compares each sale row alone, which lets a batch oversell.
"""

from __future__ import annotations

from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramlytics.plans.cleaning import SALE_COLUMNS, deal_out, one_per_key, sales_with_reason
from tramlytics.plans.ordering import running_sums_by_number
from tramlytics.sources.store import keep

CHECKS = ("total", "row")
ROWS_IN_TURN = 500_000


def batch_demand(tables, sales: DataFrame | None = None) -> DataFrame:
    """One row per (batch_id, ticket_id) of the distinct feed.

    requested: summed quantity; largest_row: largest single quantity;
    known: the ticket exists; valid: the whole batch breaks no constraint.
    ``sales`` may pass the feed already classified by ``sales_with_reason``.
    """
    sales = sales if sales is not None else sales_with_reason(tables)
    asked = sales.select("batch_id", "ticket_id", "quantity", F.col("reason").isNull().alias("_good"))
    per_ticket = deal_out(asked, "batch_id").groupBy("batch_id", "ticket_id").agg(
        F.sum("quantity").cast("bigint").alias("requested"),
        F.max("quantity").cast("bigint").alias("largest_row"),
        F.min("_good").alias("_good"),
    )
    valid = F.min("_good").over(Window.partitionBy("batch_id")).alias("valid")
    known = tables.tickets.select("ticket_id", F.lit(True).alias("known"))
    return (
        per_ticket.select("batch_id", "ticket_id", "requested", "largest_row", valid)
        .join(known, "ticket_id", "left")
        .withColumn("known", F.coalesce("known", F.lit(False)))
    )


def _need(check):
    if check not in CHECKS:
        raise ValueError(f"check must be one of {CHECKS}")
    return F.col("requested") if check == "total" else F.col("largest_row")


def _in_turn():
    """A function for tasks, which need not import this module."""

    def accepted(rows: pd.DataFrame) -> pd.DataFrame:
        """Go through batches in order; ``left`` is the stock that batches decided before leave to a row."""
        used, taken = {}, []
        rows = rows.sort_values("batch_id")
        columns = [rows[c].tolist() for c in ("batch_id", "ticket_id", "requested", "need", "left")]
        for batch, asked in groupby(zip(*columns), key=lambda row: row[0]):
            asked = list(asked)
            if all(need <= left - used.get(ticket, 0) for _, ticket, _, need, left in asked):
                taken.append(batch)
                for _, ticket, requested, _, _ in asked:
                    used[ticket] = used.get(ticket, 0) + requested
        return pd.DataFrame({"batch_id": pd.Series(taken, dtype="int64")})

    return accepted


def accepted_batches(demand: DataFrame, stock: DataFrame, check="total", in_turn=ROWS_IN_TURN) -> DataFrame:
    """batch_id of every accepted batch, found in rounds.

    ``demand`` is ``batch_demand``'s table, ``stock`` has (ticket_id, stock)
    before the first batch. Tickets whose whole demand fits their stock decide
    nothing and are left out. Each round accepts the batches that fit even if
    all undecided earlier ones are accepted, and rejects those that fail even
    if none of them is. The first undecided batch is always decided, and
    usually most are. The last ``in_turn`` rows are decided in one task.
    """
    rows = demand.where(F.col("valid")).select("batch_id", "ticket_id", "requested", _need(check).alias("need"))
    stock = stock.select("ticket_id", F.col("stock").cast("bigint"))
    most = rows.groupBy("ticket_id").agg((F.sum("requested") + F.max("need")).alias("_most"))
    tight = keep(stock.join(most, "ticket_id").where(F.col("_most") > F.col("stock")).drop("_most"))
    contested = keep(rows.where("need is not null").join(tight, "ticket_id").withColumn("taken", F.lit(None).cast("boolean")))
    free = rows.select("batch_id").distinct().join(contested.select("batch_id").distinct(), "batch_id", "left_anti")
    while undecided := contested.where("taken is null").count():
        sure = F.when(F.col("taken"), F.col("requested")).otherwise(0).cast("bigint")
        sums = running_sums_by_number(
            contested.withColumns({"_sure": sure, "_possible": F.col("requested")}),
            "ticket_id", "batch_id", {"_least": "_sure", "_most": "_possible"},
        ).where("taken is null")
        if undecided <= in_turn:
            last = sums.select("batch_id", "ticket_id", "requested", "need", (F.col("stock") - F.col("_least")).alias("left"))
            last = last.groupBy().applyInPandas(_in_turn(), "batch_id bigint")
            return free.union(contested.where("taken").select("batch_id").distinct()).union(last)
        fits = F.col("_most") - F.col("_possible") + F.col("need") <= F.col("stock")
        fails = F.col("_least") + F.col("need") > F.col("stock")
        verdict = sums.groupBy("batch_id").agg(F.min(fits).alias("_fits"), F.max(fails).alias("_fails"))
        known = F.when(F.col("_fails"), False).when(F.col("_fits"), True)
        # Rejected batches take nothing, so their rows are left out from here on.
        contested = keep(
            contested.join(verdict, "batch_id", "left")
            .withColumn("taken", F.coalesce("taken", known))
            .where("taken is null or taken")
            .drop("_fits", "_fails")
        )
    return free.union(contested.where("taken").select("batch_id").distinct())


def apply_sale_batches(tables, check="total", distinct=False):
    """Apply the feed to ticket stock.

    Returns (outcome, final_stock, appended_sales):
    outcome has one row per batch and ticket (batch_id, ticket_id, requested,
    available, status); final_stock is the tickets table with total_number
    lowered by accepted sales; appended_sales are the accepted distinct sales
    with the sale_date default applied. ``distinct`` says that the feed holds
    no replays and is cheap to read again.
    """
    need = _need(check)
    # The feed is deduplicated and classified once; demand and the appended
    # sales are both read from this materialised copy.
    if distinct:
        classified = sales_with_reason(tables, True)
    else:
        sales = one_per_key(tables.ticket_sales, "sale_id", "batch_id")
        classified = sales_with_reason(tables.with_table("ticket_sales", sales), True)
        classified = keep(classified.sortWithinPartitions("batch_id", "sale_id"))
    demand = keep(batch_demand(tables, classified))
    opening = tables.tickets.select("ticket_id", F.col("total_number").cast("bigint").alias("stock"))
    accepted = keep(accepted_batches(demand, opening, check)).withColumn("accepted", F.lit(True))

    flagged = demand.join(accepted, "batch_id", "left").withColumn(
        "accepted", F.coalesce(F.col("accepted"), F.lit(False))
    )
    taken = F.when(F.col("accepted"), F.col("requested")).otherwise(F.lit(0)).cast("bigint")
    known = running_sums_by_number(flagged.where(F.col("known")).withColumn("taken", taken), "ticket_id", "batch_id", {"through": "taken"})
    known = known.join(opening, "ticket_id").withColumn(
        "available", F.col("stock") - (F.col("through") - F.col("taken"))
    )
    unknown = flagged.where(~F.col("known")).withColumn("available", F.lit(None).cast("bigint"))
    # A valid batch was rejected for its stock alone; an invalid one may be short of stock, too.
    cols = ["batch_id", "ticket_id", "requested", "valid", "accepted", "available"]
    short = (~F.col("valid") & F.coalesce(need > F.col("available"), F.lit(False))).alias("_short")
    rows = keep(known.select(*cols, short).unionByName(unknown.select(*cols, short)))
    short = rows.where("_short").select("batch_id", F.lit(True).alias("_batch_short")).distinct()
    status = (
        F.when(F.col("accepted"), "accepted")
        .when(F.col("valid") | F.col("_batch_short"), "insufficient_stock")
        .otherwise("constraint_violation")
    )
    outcome = rows.join(keep(short), "batch_id", "left").select("batch_id", "ticket_id", "requested", "available", status.alias("status"))

    used = flagged.where(F.col("accepted")).groupBy("ticket_id").agg(F.sum("requested").alias("_used"))
    final_stock = tables.tickets.join(used, "ticket_id", "left").select(
        "ticket_id",
        "price",
        "duration_minutes",
        "ticket_type",
        (F.col("total_number") - F.coalesce(F.col("_used"), F.lit(0))).cast("int").alias("total_number"),
    )
    appended = (
        classified.join(accepted.select("batch_id"), "batch_id", "left_semi")
        .select(*SALE_COLUMNS)
    )
    return outcome, final_stock, appended
