"""Ticket sales analytics over the cleaned sales feed.

Revenue is quantity x the ticket's current price, exact in decimal. Sales are
summed per group and ticket before the price lookup (see ``priced_sales``),
so the hot central line and the popular tickets are reduced by map-side
partial aggregation before any shuffle of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramlytics.functions.columns import month_start, utc_date
from tramlytics.plans.cleaning import GOOD_CHECKS_SQL, GOOD_SALES_SQL, distinct_sales, good_checks, good_sales, one_per_key, priced_sales, valid_sale_rows

def _zero():
    return F.lit(0).cast("decimal(29,4)")


def _with_month(sales):
    return sales.withColumn("year", F.year("sale_date").cast("int")).withColumn(
        "month", F.month("sale_date").cast("int")
    )


def line_revenue_by_month(tables) -> DataFrame:
    """Tickets sold and revenue per line and calendar month."""
    p = priced_sales(_with_month(good_sales(tables)), tables, ["line_id", "year", "month"])
    return p.select("line_id", "year", "month", "quantity", "revenue")


def daily_sales_by_line(tables) -> DataFrame:
    """Sales count, tickets sold and revenue per line and sale day."""
    p = priced_sales(good_sales(tables), tables, ["line_id", "sale_date"])
    return p.select("line_id", "sale_date", F.col("sales").cast("bigint"), "quantity", "revenue")


def top_lines_by_revenue(tables, top=10) -> DataFrame:
    """The ``top`` lines by revenue in each calendar month."""
    monthly = line_revenue_by_month(tables)
    w = Window.partitionBy("year", "month").orderBy(F.desc("revenue"), "line_id")
    ranked = monthly.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("year", "month", "rank", "line_id", "revenue")


def ticket_stock_position(tables) -> DataFrame:
    """Stock of each ticket against all valid sales, flagging oversold tickets."""
    sold = good_sales(tables).groupBy("ticket_id").agg(F.sum("quantity").alias("sold"))
    t = tables.tickets.join(sold, "ticket_id", "left")
    stock = F.col("total_number").cast("bigint")
    sold_c = F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    return t.select(
        "ticket_id",
        stock.alias("stock"),
        sold_c.alias("sold"),
        (stock - sold_c).alias("remaining"),
        ((stock - sold_c) < 0).alias("oversold"),
    )


def ticket_type_mix_by_month(tables) -> DataFrame:
    """Monthly split of tickets sold and revenue between normalised ticket types."""
    p = priced_sales(_with_month(good_sales(tables)), tables, ["year", "month", "ticket_id"])
    types = tables.tickets.select("ticket_id", F.lower(F.trim("ticket_type")).alias("ticket_type"))
    by_type = p.join(types, "ticket_id").groupBy("year", "month", "ticket_type").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").cast("decimal(29,4)").alias("revenue"),
    )
    w = Window.partitionBy("year", "month")
    return by_type.select(
        "year",
        "month",
        "ticket_type",
        "quantity",
        "revenue",
        (F.col("quantity") / F.sum("quantity").over(w)).cast("double").alias("quantity_share"),
    )


def late_sales_report(tables) -> DataFrame:
    """Sales received after the day they were made, with days late."""
    # Replays are identical, so the few late rows are picked before replays are removed.
    s = tables.ticket_sales.withColumn("received_date", utc_date("recorded_at"))
    late = one_per_key(s.where(F.col("sale_date") < F.col("received_date")), "sale_id")
    return late.select(
        "sale_id",
        "line_id",
        "sale_date",
        "received_date",
        F.datediff("received_date", "sale_date").cast("int").alias("days_late"),
    )


def duplicate_sales(tables) -> DataFrame:
    """Sale ids delivered by two or more feed rows."""
    return (
        tables.ticket_sales.groupBy("sale_id")
        .agg(F.min("batch_id").alias("batch_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def line_performance(tables) -> DataFrame:
    """All-time revenue, tickets, inspections and fines per line, with ratios."""
    sales = priced_sales(good_sales(tables), tables, ["line_id"])
    checks = good_checks(tables).groupBy("line_id").agg(
        F.count(F.lit(1)).alias("checks"), F.sum("number_of_fines").alias("fines")
    )
    out = tables.transit_lines.join(sales, "line_id", "left").join(checks, "line_id", "left")
    qty = F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")
    n_checks = F.coalesce(F.col("checks"), F.lit(0)).cast("bigint")
    fines = F.coalesce(F.col("fines"), F.lit(0)).cast("bigint")
    return out.select(
        "line_id",
        "line_name",
        qty.alias("quantity"),
        F.coalesce(F.col("revenue"), _zero()).cast("decimal(29,4)").alias("revenue"),
        n_checks.alias("checks"),
        fines.alias("fines"),
        F.when(n_checks > 0, fines / n_checks).cast("double").alias("fines_per_check"),
        F.when(qty > 0, F.lit(1000.0) * fines / qty).cast("double").alias("fines_per_1000_tickets"),
    )


def batch_flags(tables, sales: DataFrame) -> DataFrame:
    """Rule flags of distinct sales: bad quantity, unknown ticket or line, missing date."""
    tickets = tables.tickets.select("ticket_id", F.lit(True).alias("_t"))
    lines = tables.transit_lines.select("line_id", F.lit(True).alias("_l"))
    s = sales.join(tickets, "ticket_id", "left").join(lines, "line_id", "left")
    return s.select(
        "batch_id",
        "sale_id",
        (F.col("quantity") <= 0).cast("int").alias("bad_quantity"),
        F.col("_t").isNull().cast("int").alias("unknown_ticket"),
        F.col("_l").isNull().cast("int").alias("unknown_line"),
        F.col("sale_date").isNull().cast("int").alias("missing_date"),
    )


QUALITY_COLUMNS = [
    "batch_id", "rows", "sales", "replays", "bad_quantity", "unknown_ticket",
    "unknown_line", "missing_date", "first_received", "last_received",
]


def batch_quality_report(tables) -> DataFrame:
    """Rows, replays and rule breaks of each uploaded sales batch."""
    raw = tables.ticket_sales.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("recorded_at").alias("first_received"),
        F.max("recorded_at").alias("last_received"),
    )
    flags = batch_flags(tables, distinct_sales(tables)).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("sales"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("bad_quantity", "unknown_ticket", "unknown_line", "missing_date")],
    )
    out = raw.join(flags, "batch_id")
    return out.withColumn("replays", F.col("rows") - F.col("sales")).select(*QUALITY_COLUMNS)


def monthly_revenue_change(tables) -> DataFrame:
    """Month-over-month revenue change of every line over the sales' month span."""
    sales = good_sales(tables).withColumn("month_start", month_start("sale_date"))
    monthly = priced_sales(sales, tables, ["line_id", "month_start"])
    day = month_start("sale_date")
    span = valid_sale_rows(tables).agg(F.min(day).alias("lo"), F.max(day).alias("hi")).collect()[0]
    if span["lo"] is None:
        return monthly.select(
            "line_id", "month_start", "revenue",
            F.col("revenue").alias("previous_revenue"),
            F.col("revenue").cast("decimal(30,4)").alias("change"),
        ).where(F.lit(False))
    months = F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]), F.expr("interval 1 month")))
    grid = tables.transit_lines.select("line_id", months.alias("month_start"))
    out = grid.join(monthly.select("line_id", "month_start", "revenue"), ["line_id", "month_start"], "left")
    rev = F.coalesce(F.col("revenue"), _zero())
    w = Window.partitionBy("line_id").orderBy("month_start")
    out = out.withColumn("revenue", rev).withColumn("previous_revenue", F.lag("revenue").over(w))
    return out.select(
        "line_id",
        "month_start",
        F.col("revenue").cast("decimal(29,4)"),
        F.col("previous_revenue").cast("decimal(29,4)"),
        (F.col("revenue") - F.col("previous_revenue")).cast("decimal(30,4)").alias("change"),
    )


# Reference SQL (DuckDB) stating what the sales reports above return.
DAILY_SALES_BY_LINE_SQL = "WITH" + GOOD_SALES_SQL + """
SELECT s.line_id, s.sale_date, CAST(COUNT(*) AS BIGINT) AS sales, CAST(SUM(s.quantity) AS BIGINT) AS quantity,
       CAST(SUM(s.quantity * t.price) AS DECIMAL(29, 4)) AS revenue
FROM good_sales AS s JOIN tickets AS t ON t.ticket_id = s.ticket_id
GROUP BY 1, 2
"""

LINE_REVENUE_BY_MONTH_SQL = "WITH" + GOOD_SALES_SQL + """
SELECT s.line_id, CAST(year(s.sale_date) AS INTEGER) AS year, CAST(month(s.sale_date) AS INTEGER) AS month,
       CAST(SUM(s.quantity) AS BIGINT) AS quantity, CAST(SUM(s.quantity * t.price) AS DECIMAL(29, 4)) AS revenue
FROM good_sales AS s JOIN tickets AS t ON t.ticket_id = s.ticket_id
GROUP BY 1, 2, 3
"""

DUPLICATE_SALES_SQL = """
SELECT sale_id, MIN(batch_id) AS batch_id, CAST(COUNT(*) AS BIGINT) AS copies
FROM ticket_sales
GROUP BY sale_id
HAVING COUNT(*) >= 2
"""

LATE_SALES_REPORT_SQL = """
WITH s AS (
    SELECT DISTINCT sale_id, line_id, sale_date,
           DATE '1970-01-01' + CAST(floor(epoch_us(recorded_at) / 86400000000) AS INTEGER) AS received_date
    FROM ticket_sales
)
SELECT sale_id, line_id, sale_date, received_date, CAST(received_date - sale_date AS INTEGER) AS days_late
FROM s
WHERE sale_date < received_date
"""

TICKET_STOCK_POSITION_SQL = "WITH" + GOOD_SALES_SQL + """,
sold AS (SELECT ticket_id, SUM(quantity) AS q FROM good_sales GROUP BY 1)
SELECT t.ticket_id, CAST(t.total_number AS BIGINT) AS stock, CAST(COALESCE(s.q, 0) AS BIGINT) AS sold,
       CAST(t.total_number - COALESCE(s.q, 0) AS BIGINT) AS remaining,
       t.total_number - COALESCE(s.q, 0) < 0 AS oversold
FROM tickets AS t LEFT JOIN sold AS s ON s.ticket_id = t.ticket_id
"""

TOP_LINES_BY_REVENUE_SQL = "WITH" + GOOD_SALES_SQL + """,
monthly AS (
    SELECT year(s.sale_date) AS y, month(s.sale_date) AS m, s.line_id, SUM(s.quantity * t.price) AS revenue
    FROM good_sales AS s JOIN tickets AS t ON t.ticket_id = s.ticket_id
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY y, m ORDER BY revenue DESC, line_id) AS rank FROM monthly
)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(rank AS INTEGER) AS rank, line_id,
       CAST(revenue AS DECIMAL(29, 4)) AS revenue
FROM ranked
WHERE rank <= 10
"""

BATCH_QUALITY_REPORT_SQL = """
WITH delivered AS (
    SELECT batch_id, COUNT(*) AS rows, MIN(recorded_at) AS first_received, MAX(recorded_at) AS last_received
    FROM ticket_sales GROUP BY 1
),
flags AS (
    SELECT batch_id, COUNT(*) AS sales,
           SUM(CASE WHEN quantity <= 0 THEN 1 ELSE 0 END) AS bad_quantity,
           SUM(CASE WHEN ticket_id NOT IN (SELECT ticket_id FROM tickets) THEN 1 ELSE 0 END) AS unknown_ticket,
           SUM(CASE WHEN line_id NOT IN (SELECT line_id FROM transit_lines) THEN 1 ELSE 0 END) AS unknown_line,
           SUM(CASE WHEN sale_date IS NULL THEN 1 ELSE 0 END) AS missing_date
    FROM (SELECT DISTINCT * FROM ticket_sales) AS s GROUP BY 1
)
SELECT d.batch_id, CAST(d.rows AS BIGINT) AS rows, CAST(f.sales AS BIGINT) AS sales,
       CAST(d.rows - f.sales AS BIGINT) AS replays, CAST(f.bad_quantity AS BIGINT) AS bad_quantity,
       CAST(f.unknown_ticket AS BIGINT) AS unknown_ticket, CAST(f.unknown_line AS BIGINT) AS unknown_line,
       CAST(f.missing_date AS BIGINT) AS missing_date, d.first_received, d.last_received
FROM delivered AS d JOIN flags AS f ON f.batch_id = d.batch_id
"""

LINE_PERFORMANCE_SQL = "WITH" + GOOD_SALES_SQL + "," + GOOD_CHECKS_SQL + """,
sold AS (
    SELECT s.line_id, SUM(s.quantity) AS q, SUM(s.quantity * t.price) AS r
    FROM good_sales AS s JOIN tickets AS t ON t.ticket_id = s.ticket_id GROUP BY 1
),
checked AS (SELECT line_id, COUNT(*) AS c, SUM(number_of_fines) AS f FROM good_checks GROUP BY 1)
SELECT l.line_id, l.line_name, CAST(COALESCE(s.q, 0) AS BIGINT) AS quantity,
       CAST(COALESCE(s.r, 0) AS DECIMAL(29, 4)) AS revenue, CAST(COALESCE(c.c, 0) AS BIGINT) AS checks,
       CAST(COALESCE(c.f, 0) AS BIGINT) AS fines,
       CASE WHEN COALESCE(c.c, 0) > 0 THEN CAST(c.f AS DOUBLE) / c.c END AS fines_per_check,
       CASE WHEN COALESCE(s.q, 0) > 0 THEN 1000.0 * COALESCE(c.f, 0) / s.q END AS fines_per_1000_tickets
FROM transit_lines AS l
LEFT JOIN sold AS s ON s.line_id = l.line_id
LEFT JOIN checked AS c ON c.line_id = l.line_id
"""

TICKET_TYPE_MIX_BY_MONTH_SQL = "WITH" + GOOD_SALES_SQL + """,
mix AS (
    SELECT year(s.sale_date) AS y, month(s.sale_date) AS m, lower(trim(t.ticket_type)) AS ticket_type,
           SUM(s.quantity) AS q, SUM(s.quantity * t.price) AS r
    FROM good_sales AS s JOIN tickets AS t ON t.ticket_id = s.ticket_id
    GROUP BY 1, 2, 3
)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, ticket_type, CAST(q AS BIGINT) AS quantity,
       CAST(r AS DECIMAL(29, 4)) AS revenue, CAST(q AS DOUBLE) / SUM(q) OVER (PARTITION BY y, m) AS quantity_share
FROM mix
"""

MONTHLY_REVENUE_CHANGE_SQL = "WITH" + GOOD_SALES_SQL + """,
monthly AS (
    SELECT s.line_id, CAST(date_trunc('month', s.sale_date) AS DATE) AS ms, SUM(s.quantity * t.price) AS r
    FROM good_sales AS s JOIN tickets AS t ON t.ticket_id = s.ticket_id
    GROUP BY 1, 2
),
span AS (
    SELECT CAST(MIN(date_trunc('month', sale_date)) AS DATE) AS lo, CAST(MAX(date_trunc('month', sale_date)) AS DATE) AS hi
    FROM good_sales
),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS ms FROM span),
filled AS (
    SELECT l.line_id, m.ms, COALESCE(x.r, 0) AS r
    FROM transit_lines AS l CROSS JOIN months AS m
    LEFT JOIN monthly AS x ON x.line_id = l.line_id AND x.ms = m.ms
)
SELECT line_id, ms AS month_start, CAST(r AS DECIMAL(29, 4)) AS revenue,
       CAST(LAG(r) OVER (PARTITION BY line_id ORDER BY ms) AS DECIMAL(29, 4)) AS previous_revenue,
       CAST(r - LAG(r) OVER (PARTITION BY line_id ORDER BY ms) AS DECIMAL(30, 4)) AS change
FROM filled
"""
