"""Stream forms of the two batch-ordered write jobs.

Batches apply in ascending batch_id, each to what the ones before it left
(stock, or free mechanics). Usually they also arrive in that order, and the
batch with the highest id is held back until a later one shows that it is
whole. But a row may come late, for a batch that has its verdict, or a whole
batch may. Then the verdicts from that batch onwards are revised:

* Every received row is kept, once per id.
* Each micro-batch decides all batches from the lowest one it adds to, with
  the same operator as the batch job, and writes their verdicts and
  accepted rows as one part, with the state before its first batch.
* A part replaces what earlier parts say about its first and all later
  batches. So the state before any batch follows from one part alone, and a
  feed in order never reads old parts again.

The final result is therefore that of the batch job, however the feed is cut.
Each micro-batch is committed once (see ``state.EpochLog``): a replayed one is
skipped, and a restart resumes from the last. When the job is asked for its
result, the batch still held back is applied on the fly, without committing
it, so a feed that later grows continues correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramlytics.operators.dispatch import dispatch_failures
from tramlytics.operators.stock import apply_sale_batches
from tramlytics.plans.cleaning import one_per_key
from tramlytics.sources.schemas import SCHEMAS, key_column
from tramlytics.sources.store import keep
from tramlytics.streaming.feeds import feed_stream, job_folder, run_available
from tramlytics.streaming.state import EpochLog

# Verdicts on the batches from ``first`` up to, not including, ``until`` stand in the part of ``epoch``.
PARTS_SCHEMA = "epoch bigint, first bigint, until bigint"
SALE_OUTCOME_SCHEMA = "batch_id bigint, ticket_id bigint, requested bigint, available bigint, status string"
FAILURE_OUTCOME_SCHEMA = "failure_id bigint, batch_id bigint, mechanic_id bigint, status string"
BUSY_SCHEMA = "employee_id bigint"


class BatchOrderedStream:
    """Received rows, parts and commits shared by both stream jobs."""

    feed = None
    outcome_schema = None
    state_schema = None

    def __init__(self, tables, log: EpochLog):
        self.tables = tables
        self.log = log
        self.spark = tables.spark

    def opening(self) -> DataFrame:
        """The state before the first batch."""
        raise NotImplementedError

    def advance(self, state: DataFrame, accepted: DataFrame) -> DataFrame:
        """The state that ``accepted`` rows leave."""
        raise NotImplementedError

    def decide(self, rows: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Outcome and accepted rows of whole batches."""
        raise NotImplementedError

    def parts(self) -> list[tuple[int, int, int]]:
        """(epoch, first, until) of all parts in force, ascending: one row a micro-batch at most."""
        snap = self.log.snapshot("parts", PARTS_SCHEMA)
        return sorted((tuple(r) for r in snap.collect()), key=lambda p: p[1]) if snap is not None else []

    def received(self, first=None) -> DataFrame:
        """Rows kept so far, of the batches from ``first`` on."""
        rows = self.log.log("received", SCHEMAS[self.feed])
        return rows if first is None else rows.where(F.col("batch_id") >= F.lit(first))

    def state_before(self, batch: int, parts) -> DataFrame:
        known = [p for p in parts if p[1] <= batch]
        if not known:
            return self.opening()
        epoch, first, _ = known[-1]
        state = self.log.part(epoch, "snap", "before", self.state_schema)
        if first == batch:
            return state
        accepted = self.log.part(epoch, "log", "accepted", SCHEMAS[self.feed])
        return self.advance(state, accepted.where(F.col("batch_id") < F.lit(batch)))

    def in_force(self, name: str, schema, parts) -> DataFrame:
        """Rows of all parts that no later part replaces."""
        rows = self.log.log(name, f"epoch bigint, {schema}")
        bounds = self.spark.createDataFrame(parts, PARTS_SCHEMA)
        return rows.join(F.broadcast(bounds), "epoch").where("batch_id < until").drop("epoch", "first", "until")

    def apply(self, rows: DataFrame, epoch: int):
        """Take in one micro-batch exactly once."""
        if self.log.is_committed(epoch):
            return
        key, parts = key_column(self.feed), self.parts()
        new = one_per_key(rows, key, "batch_id")
        if self.log.last_epoch() is not None:
            received = self.received(rows.agg(F.min("batch_id")).first()[0]).select(key)
            new = new.join(received.join(rows.select(key), key, "left_semi"), key, "left_anti")
        attempt, new = self.log.prepare(epoch, "received", new.select(*SCHEMAS[self.feed].names).sortWithinPartitions("batch_id", key))
        low, high = new.agg(F.min("batch_id"), F.max("batch_id")).first()
        if low is None:
            self.log.commit(epoch)
            return
        held_back = [parts[-1][2]] if parts else []
        first, until = min([low, *held_back]), max([high, *held_back])
        state = keep(self.state_before(first, parts))
        whole = self.received(first).unionByName(new).where(F.col("batch_id").between(F.lit(first), F.lit(until - 1)))
        outcome, accepted = self.decide(whole, state)
        parts = [(e, f, min(u, first)) for e, f, u in parts if f < first] + [(epoch, first, until)]
        written = {"outcome": outcome.withColumn("epoch", F.lit(epoch)), "accepted": accepted.withColumn("epoch", F.lit(epoch))}
        snapshots = {"parts": self.spark.createDataFrame(parts, PARTS_SCHEMA), "before": state}
        self.log.commit(epoch, snapshots, written, attempt)

    def result(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Outcome, accepted rows and final state, the batch held back included."""
        parts = self.parts()
        if not parts:
            nothing = self.spark.createDataFrame([], SCHEMAS[self.feed])
            return self.spark.createDataFrame([], self.outcome_schema), nothing, self.opening()
        last = parts[-1][2]
        state = self.state_before(last, parts)
        outcome, accepted = self.decide(self.received(last), state)
        accepted = keep(accepted)
        return (
            self.in_force("outcome", self.outcome_schema, parts).unionByName(outcome),
            self.in_force("accepted", _ddl(self.feed), parts).unionByName(accepted),
            self.advance(state, accepted),
        )


def _ddl(table: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[table].fields)


class SaleBatchStream(BatchOrderedStream):
    """The state is the tickets table, with the stock left."""

    feed = "ticket_sales"
    outcome_schema = SALE_OUTCOME_SCHEMA
    state_schema = SCHEMAS["tickets"]

    def __init__(self, tables, log, check="total"):
        super().__init__(tables, log)
        self.check = check

    def opening(self):
        return self.tables.tickets

    def advance(self, state, accepted):
        sold = accepted.groupBy("ticket_id").agg(F.sum("quantity").alias("_sold"))
        left = (F.col("total_number") - F.coalesce(F.col("_sold"), F.lit(0))).cast("int")
        return state.join(sold, "ticket_id", "left").withColumn("total_number", left).select(*SCHEMAS["tickets"].names)

    def decide(self, rows, state):
        bundle = self.tables.with_table("ticket_sales", rows).with_table("tickets", state)
        outcome, _, accepted = apply_sale_batches(bundle, self.check, distinct=True)
        return outcome, accepted


class FailureBatchStream(BatchOrderedStream):
    """The state is the mechanics that hold an open failure."""

    feed = "vehicle_failures"
    outcome_schema = FAILURE_OUTCOME_SCHEMA
    state_schema = BUSY_SCHEMA

    def opening(self):
        return self.spark.createDataFrame([], BUSY_SCHEMA)

    def advance(self, state, accepted):
        now = accepted.where("repair_date is null and mechanic_id is not null").select(F.col("mechanic_id").alias("employee_id"))
        return state.unionByName(now).distinct()

    def decide(self, rows, state):
        return dispatch_failures(self.tables.with_table("vehicle_failures", rows), state)


def _run(job_cls, spark, tables, feed_folder, name, max_files_per_trigger=None, **kw):
    folder = job_folder(spark, feed_folder, name)
    job = job_cls(tables, EpochLog(spark, folder + "/state"), **kw)
    stream = feed_stream(spark, feed_folder, job_cls.feed, max_files_per_trigger)
    run_available(stream, job.apply, folder + "/checkpoint", name)
    return job


def ticket_sale_stream(spark, tables, feed_folder, max_files_per_trigger=None, check="total"):
    """Consume the sales feed in ``feed_folder`` as a stream. Returns (outcome, accepted sales, final tickets).

    With ``check="row"`` each sale row alone is tested against stock.
    """
    name = "ticket_sale_stream" if check == "total" else "ticket_sale_stream_rowcheck"
    return _run(SaleBatchStream, spark, tables, feed_folder, name, max_files_per_trigger, check=check).result()


def failure_dispatch_stream(spark, tables, feed_folder, max_files_per_trigger=None):
    """Consume the failure feed in ``feed_folder`` as a stream. Returns (dispatch outcome, accepted failures, busy mechanics)."""
    return _run(FailureBatchStream, spark, tables, feed_folder, "failure_dispatch_stream", max_files_per_trigger).result()
