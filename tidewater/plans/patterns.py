"""Relational patterns: runs of consecutive ids, running totals, trip cancellation rates,
balance shares, an interval backlog per month and numeric ordering of text.

Global order (islands, running totals, ranks of distinct values) is computed with the bucketed
prefix of ``tidewater.operators.ordering``, never with a window over the whole table.  The
backlog replaces the month-by-interval join with signed deltas: each interval adds its quantity
in its first month and removes it in the month after its last, and a running sum over the
(small, calendar-bounded) month spine gives the open quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import ratio
from tidewater.operators.ordering import position_by_key, running_sum_by_key
from tidewater.operators.relational import sql_steps
from tidewater.sources.tables import read_table

CANCELLED = ["cancelled_by_client", "cancelled_by_driver"]


# ---------------------------------------------------------------- runs of consecutive ids

def island_ids(df: DataFrame, id_col: str = "id", predicate=None) -> DataFrame:
    """Qualifying rows tagged with ``island = id - r``, r the row's 1-based position among
    qualifying rows in id order; consecutive ids share an island."""
    busy = df.filter(predicate if predicate is not None else F.col("people") >= 100)
    ranked = position_by_key(busy, id_col, name="__r")
    return ranked.withColumn("island", (F.col(id_col) - F.col("__r")).cast("long")).drop("__r")


def consecutive_runs(df: DataFrame, id_col: str = "id", predicate=None, min_len: int = 3
                     ) -> DataFrame:
    """Qualifying rows that belong to runs of at least ``min_len`` consecutive ids."""
    tagged = island_ids(df, id_col, predicate)
    sizes = tagged.groupBy("island").agg(F.count(F.lit(1)).alias("__len"))
    return (tagged.join(sizes.filter(F.col("__len") >= min_len), "island", "left_semi")
            .select(*df.columns))


def venue_running_total(visits: DataFrame) -> DataFrame:
    """Running total of visitors in id order across the whole table."""
    return running_sum_by_key(visits.select("id", "people"), "id", "people",
                              name="running_people")


# ---------------------------------------------------------------- trips

def unbanned_trips(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Trips whose client and driver are both known users with ``banned = 'No'``.

    Two semi-joins keep the trip columns and never multiply trips."""
    allowed = users.filter(F.col("banned") == "No").select(F.col("users_id"))
    clients = allowed.withColumnRenamed("users_id", "client_id")
    drivers = allowed.withColumnRenamed("users_id", "driver_id")
    return (trips.join(clients, "client_id", "left_semi")
            .join(drivers, "driver_id", "left_semi")
            .select(*trips.columns))


def cancellation_rate(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Per request day, the share of unbanned trips cancelled by client or driver."""
    return unbanned_trips(trips, users).groupBy("request_at").agg(
        ratio(F.count_if(F.col("status").isin(CANCELLED)), F.count(F.lit(1)))
        .alias("cancellation_rate"))


def proportion(df: DataFrame, predicate, rows_name: str = "rows") -> DataFrame:
    """One row: the row count and the share of rows matching ``predicate``."""
    return df.agg(F.count(F.lit(1)).alias(rows_name),
                  ratio(F.count_if(F.coalesce(predicate, F.lit(False))), F.count(F.lit(1)))
                  .alias("share"))


def completed_trip_share(trips: DataFrame) -> DataFrame:
    return proportion(trips, F.col("status") == "completed")


# ---------------------------------------------------------------- balances

def above_twice_mean_balance(customers: DataFrame) -> DataFrame:
    """Mean balance, customers with a balance, and the share above twice the mean."""
    stats = customers.agg(F.avg("c_acctbal").alias("mean_balance"),
                          F.count("c_acctbal").alias("customers"))
    above = (customers.crossJoin(F.broadcast(stats))
             .agg(F.count_if(F.col("c_acctbal") > F.col("mean_balance") * 2).alias("__above")))
    return (stats.crossJoin(F.broadcast(above))
            .select("mean_balance", "customers",
                    ratio("__above", "customers").alias("share")))


def filtered_group_average(df: DataFrame, where, key: str, value: str, name: str
                           ) -> DataFrame:
    """Mean of ``value`` per non-null ``key`` over rows matching ``where``, descending."""
    return (df.filter(where & F.col(key).isNotNull()).groupBy(key)
            .agg(F.avg(value).alias(name)).orderBy(F.col(name).desc(), key))


def high_balance_segment_average(customers: DataFrame, floor: float = 2200.0) -> DataFrame:
    return filtered_group_average(customers, F.col("c_acctbal") > F.lit(floor),
                                  "c_mktsegment", "c_acctbal", "avg_acctbal")


# ---------------------------------------------------------------- backlog

def month_spine(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """First days of the months whose month end ``m`` satisfies ``lo <= m <= hi``.

    ``bounds`` holds one row with dates ``lo`` and ``hi``; the spine has one row per month and
    stays small (it is bounded by the calendar, not by the data).
    """
    first = F.trunc(F.col(lo), "month")
    last = F.trunc(F.col(hi), "month")
    last = F.when(F.last_day(last) > F.col(hi), F.add_months(last, -1)).otherwise(last)
    n = F.months_between(last, first).cast("int")
    return (bounds.select(first.alias("__first"), n.alias("__n"))
            .filter(F.col("__n") >= 0)
            .select(F.explode(F.sequence(F.lit(0), F.col("__n"))).alias("__i"), "__first")
            .select(F.add_months(F.col("__first"), F.col("__i")).alias("month")))


def monthly_backlog(orders: DataFrame, lineitem: DataFrame, delivery_month: int = 12
                    ) -> DataFrame:
    """Quantity ordered but not delivered at each month end.

    An interval starts on the first of its order month and ends on the first of
    ``delivery_month`` in its shipping year; it is open at month end ``m`` when
    ``start <= m <= end``.  Intervals with a null bound or ending before they start are
    dropped.  The spine runs over month ends from the earliest start to the latest end.
    """
    # Line items are reduced to one quantity per (order, shipping year) before the join:
    # every item of that pair has the same interval, so the join carries far fewer rows.
    items = (lineitem.filter(F.col("l_shipdate").isNotNull() & F.col("l_quantity").isNotNull())
             .groupBy("l_orderkey", F.year("l_shipdate").alias("ship_year"))
             .agg(F.sum("l_quantity").alias("q")))
    rows = (items.join(orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_orderdate"),
                       "l_orderkey", "inner")
            .select(F.trunc(F.to_date("o_orderdate"), "month").alias("start"),
                    F.make_date(F.col("ship_year"), F.lit(delivery_month), F.lit(1))
                    .alias("end"),
                    "q")
            .filter(F.col("start").isNotNull() & (F.col("end") >= F.col("start"))))
    # open from the start month through the month before the end month (the month end of
    # the end month lies after the end date, which is the first of that month)
    deltas = (rows.select(F.col("start").alias("month"), F.col("q").alias("d"))
              .unionByName(rows.select(F.col("end").alias("month"), (-F.col("q")).alias("d")))
              .groupBy("month").agg(F.sum("d").alias("d")))
    bounds = rows.agg(F.min("start").alias("lo"), F.max("end").alias("hi"))
    spine = month_spine(bounds)
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (spine.join(deltas, "month", "left")
            .withColumn("open_quantity",
                        F.sum(F.coalesce(F.col("d"), F.lit(0.0))).over(running))
            .select(F.last_day("month").alias("month_end"),
                    F.year("month").alias("year"), F.month("month").alias("month"),
                    F.date_format("month", "yyyy-MM").alias("label"),
                    F.col("open_quantity").cast("double").alias("open_quantity")))


# ---------------------------------------------------------------- ordering text by number

def sort_numeric_strings(values: DataFrame, column: str = "value") -> DataFrame:
    """Distinct text values with their 1-based rank by numeric value.

    Numbers come first, ordered by value (equal numbers by their text); text that is not a
    number follows in text order, and a null comes last.  Both parts are numbered with the
    bucketed prefix, so no single task sees all values.
    """
    from tidewater.operators.ordering import ordered_position

    distinct = values.select(F.col(column).alias("value")).distinct()
    keyed = distinct.select("value", F.col("value").try_cast("double").alias("__num"))
    numbers = keyed.filter(F.col("__num").isNotNull())
    words = keyed.filter(F.col("__num").isNull() & F.col("value").isNotNull())
    nulls = keyed.filter(F.col("value").isNull())
    ranked_numbers = position_by_key(numbers, "__num", tiebreak=["value"], name="rank")
    ranked_words = ordered_position(words, F.substring("value", 1, 1), ["value"], name="__r")
    counts = numbers.agg(F.count(F.lit(1)).alias("__c")).crossJoin(
        words.agg(F.count(F.lit(1)).alias("__w")))
    words_out = (ranked_words.crossJoin(F.broadcast(counts))
                 .select("value", (F.col("__c") + F.col("__r")).alias("rank")))
    nulls_out = (nulls.crossJoin(F.broadcast(counts))
                 .select("value", (F.col("__c") + F.col("__w") + 1).alias("rank")))
    return (ranked_numbers.select("value", "rank")
            .unionByName(words_out).unionByName(nulls_out)
            .select("value", F.col("rank").cast("long").alias("rank")))


#: The customers with one of the three highest balances of their market segment.  Distinct balances are
#: ranked before customers are joined to them, so no task holds a whole segment.
TOP_SEGMENT_BALANCES = {
    "balances": """SELECT DISTINCT c_mktsegment, c_acctbal FROM customer
                   WHERE c_mktsegment IS NOT NULL AND c_acctbal IS NOT NULL""",
    "ranked": """SELECT *, ROW_NUMBER() OVER (PARTITION BY c_mktsegment ORDER BY c_acctbal DESC) AS rank
                 FROM balances""",
    "highest": "SELECT * FROM ranked WHERE rank <= 3",
    "holders": """SELECT c_mktsegment, rank, c_custkey, c_acctbal
                  FROM customer JOIN highest USING (c_mktsegment, c_acctbal)""",
}


# ---------------------------------------------------------------- jobs on a table folder

def top_segment_balances_job(spark: SparkSession, base: str) -> DataFrame:
    return sql_steps(spark, TOP_SEGMENT_BALANCES, customer=read_table(spark, base, "customer"))



def island_ids_job(spark: SparkSession, base: str) -> DataFrame:
    return island_ids(read_table(spark, base, "venue_visits")).select("id", "people", "island")


def consecutive_runs_job(spark, base):
    return consecutive_runs(read_table(spark, base, "venue_visits"))


def venue_running_total_job(spark, base):
    return venue_running_total(read_table(spark, base, "venue_visits"))


def unbanned_trips_job(spark, base):
    return unbanned_trips(read_table(spark, base, "trips"), read_table(spark, base, "trip_users"))


def cancellation_rate_job(spark, base):
    return cancellation_rate(read_table(spark, base, "trips"),
                             read_table(spark, base, "trip_users"))


def completed_trip_share_job(spark, base):
    return completed_trip_share(read_table(spark, base, "trips"))


def above_twice_mean_balance_job(spark, base):
    return above_twice_mean_balance(read_table(spark, base, "customer"))


def high_balance_segment_average_job(spark, base):
    return high_balance_segment_average(read_table(spark, base, "customer"))


def monthly_backlog_job(spark, base):
    return monthly_backlog(read_table(spark, base, "orders"), read_table(spark, base, "lineitem"))


# ---------------------------------------------------------------- the same results in SQL

ISLAND_IDS_SQL = """
SELECT id, people, id - ROW_NUMBER() OVER (ORDER BY id) AS island
FROM venue_visits WHERE people >= 100
"""
CONSECUTIVE_RUNS_SQL = f"""
WITH i AS (SELECT id, visit_date, people, id - ROW_NUMBER() OVER (ORDER BY id) AS island
           FROM venue_visits WHERE people >= 100)
SELECT id, visit_date, people FROM i
WHERE island IN (SELECT island FROM i GROUP BY island HAVING COUNT(*) >= 3)
"""
VENUE_RUNNING_TOTAL_SQL = """
SELECT id, people, SUM(people) OVER (ORDER BY id ROWS UNBOUNDED PRECEDING)::BIGINT
  AS running_people
FROM venue_visits
"""
UNBANNED_TRIPS_SQL = """
SELECT t.* FROM trips t
WHERE t.client_id IN (SELECT users_id FROM trip_users WHERE banned = 'No')
  AND t.driver_id IN (SELECT users_id FROM trip_users WHERE banned = 'No')
"""
CANCELLATION_RATE_SQL = f"""
SELECT request_at,
       COUNT(*) FILTER (WHERE status IN ('cancelled_by_client', 'cancelled_by_driver'))
         / COUNT(*) AS cancellation_rate
FROM ({UNBANNED_TRIPS_SQL}) u GROUP BY request_at
"""
COMPLETED_TRIP_SHARE_SQL = """
SELECT COUNT(*) AS rows,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE status = 'completed') / COUNT(*) END
         AS share
FROM trips
"""
ABOVE_TWICE_MEAN_BALANCE_SQL = """
WITH s AS (SELECT AVG(c_acctbal) AS m, COUNT(c_acctbal) AS n FROM customer)
SELECT s.m AS mean_balance, s.n AS customers,
       CASE WHEN s.n > 0 THEN
         (SELECT COUNT(*) FROM customer WHERE c_acctbal > 2 * s.m) / s.n END AS share
FROM s
"""
HIGH_BALANCE_SEGMENT_AVERAGE_SQL = """
SELECT c_mktsegment, AVG(c_acctbal) AS avg_acctbal FROM customer
WHERE c_acctbal > 2200 AND c_mktsegment IS NOT NULL GROUP BY 1
"""
MONTHLY_BACKLOG_SQL = """
WITH r AS (
  SELECT date_trunc('month', o.o_orderdate)::DATE AS s,
         make_date(year(l.l_shipdate), 12, 1) AS e, l.l_quantity AS q
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey),
k AS (SELECT * FROM r WHERE s IS NOT NULL AND e IS NOT NULL AND q IS NOT NULL AND e >= s),
spine AS (
  SELECT last_day(m::DATE) AS m FROM (
    SELECT unnest(generate_series((SELECT MIN(s) FROM k)::TIMESTAMP,
                                  (SELECT MAX(e) FROM k)::TIMESTAMP, INTERVAL 1 MONTH)) AS m)
  WHERE last_day(m::DATE) <= (SELECT MAX(e) FROM k))
SELECT spine.m AS month_end, year(spine.m)::INTEGER AS year, month(spine.m)::INTEGER AS month,
       strftime(spine.m, '%Y-%m') AS label,
       COALESCE((SELECT SUM(q) FROM k WHERE k.s <= spine.m AND spine.m <= k.e), 0)::DOUBLE
         AS open_quantity
FROM spine
"""

TOP_SEGMENT_BALANCES_SQL = """
SELECT c_mktsegment, rank, c_custkey, c_acctbal FROM (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY c_mktsegment ORDER BY c_acctbal DESC) AS INTEGER) AS rank
  FROM customer WHERE c_mktsegment IS NOT NULL AND c_acctbal IS NOT NULL) t
WHERE rank <= 3
"""
