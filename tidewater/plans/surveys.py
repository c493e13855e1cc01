"""Summaries of bank clients, ship passengers, course activity and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import ratio
from tidewater.operators.ordering import running_sum
from tidewater.operators.quantiles import exact_quantiles
from tidewater.sources.tables import read_table

ENROLMENT = ["code_module", "code_presentation", "id_student"]


def deposits_by_education(bank: DataFrame) -> DataFrame:
    """Clients and accepted deposits per education level; null is a level of its own."""
    return bank.groupBy("education").agg(
        F.count("*").alias("clients"), F.count_if(F.col("deposit") == "yes").alias("deposits"),
    ).withColumn("share", ratio("deposits", "clients"))


def survival_by_class(passengers: DataFrame) -> DataFrame:
    """Survival rate and count over known outcomes, and the median of all known fares."""
    group = ["Pclass", "Sex"]
    fares = exact_quantiles(passengers.select(*group, "Fare"), "Fare", [0.5], group).select(
        *group, F.col("q0").alias("median_fare"))
    return (passengers.groupBy(*group)
            .agg(F.avg(F.col("Survived").cast("double")).alias("survival_rate"),
                 F.count("Survived").alias("count"))
            .join(fares, group, "left"))


def cumulative_survival(passengers: DataFrame) -> DataFrame:
    """Passengers with at most each fare or age, and the share of them who survived.

    Rows are counted per distinct value first, and the running totals go over ranges of values.
    """
    points = F.explode(F.array(*(
        F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in ("Fare", "Age"))))
    counts = (passengers.where("Survived is not null").select("Survived", points.alias("p"))
              .where("p.value is not null").groupBy("p.measure", "p.value")
              .agg(F.count("*").alias("n"), F.sum("Survived").alias("s")))
    for total, column in (("passengers", "n"), ("survived", "s")):
        counts = running_sum(counts, column, F.floor("value"), ["value"], total, ["measure"])
    return counts.select("measure", "value", "passengers",
                         ratio("survived", "passengers").alias("survival_rate"))


def weekly_course_activity(clicks: DataFrame, info: DataFrame) -> DataFrame:
    """Active students and clicks per course, final result and week (week 0 begins on day 0).

    ``active_share`` relates to all enrolments of the course with that result, active or not.
    """
    group = ["code_module", "code_presentation", "final_result"]
    enrolled = info.select(*ENROLMENT, "final_result").dropDuplicates(ENROLMENT)
    weekly = clicks.groupBy(*ENROLMENT, F.floor(F.col("date") / 7).cast("int").alias("week")).agg(
        F.coalesce(F.sum("sum_click"), F.lit(0)).alias("clicks"))
    active = (weekly.join(enrolled, ENROLMENT).groupBy(*group, "week")
              .agg(F.count("*").alias("active_students"), F.sum("clicks").alias("clicks")))
    return (active.join(enrolled.groupBy(*group).agg(F.count("*").alias("enrolments")), group)
            .select(*group, "week", "active_students", "clicks",
                    ratio("active_students", "enrolments").alias("active_share")))


def course_clicks(clicks: DataFrame, info: DataFrame) -> DataFrame:
    """Clicks of every enrolment, 0 if it has none, with its final result."""
    totals = clicks.groupBy(*ENROLMENT).agg(F.sum("sum_click").alias("total_clicks"))
    return (info.select(*ENROLMENT, "final_result").dropDuplicates(ENROLMENT)
            .join(totals, ENROLMENT, "left").fillna({"total_clicks": 0}))


def quote_time(text: str) -> F.Column:
    """The time of a quote, written year first with dashes or day first with dots; else null."""
    iso = F.regexp_replace(text, r"^(\d{2})\.(\d{2})\.(\d{4}) ", "$3-$2-$1 ")
    return F.when(iso.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), iso).try_cast("timestamp_ntz")


def price_line(prices: DataFrame) -> DataFrame:
    """Each day's last price per instrument, the highest so far, and the drawdown from it.

    Quotes without a valid time or price don't count.  Of equally late quotes, the highest does.
    """
    quotes = prices.select("instrument", quote_time("date").alias("time"), "close").where(
        "time is not null and close is not null")
    daily = quotes.groupBy("instrument", F.to_date("time").alias("day")).agg(
        F.max(F.struct("time", "close"))["close"].alias("close"))
    so_far = (Window.partitionBy("instrument").orderBy("day")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_max", F.max("close").over(so_far)).withColumn(
        "drawdown", ratio(F.col("running_max") - F.col("close"), "running_max"))


def deposits_by_education_job(spark: SparkSession, base: str) -> DataFrame:
    return deposits_by_education(read_table(spark, base, "bank"))


def survival_by_class_job(spark: SparkSession, base: str) -> DataFrame:
    return survival_by_class(read_table(spark, base, "passengers"))


def course_clicks_job(spark: SparkSession, base: str) -> DataFrame:
    return course_clicks(read_table(spark, base, "student_vle"),
                         read_table(spark, base, "student_info"))


def price_line_job(spark: SparkSession, base: str) -> DataFrame:
    return price_line(read_table(spark, base, "prices"))


def cumulative_survival_job(spark: SparkSession, base: str) -> DataFrame:
    return cumulative_survival(read_table(spark, base, "passengers"))


def weekly_course_activity_job(spark: SparkSession, base: str) -> DataFrame:
    return weekly_course_activity(read_table(spark, base, "student_vle"),
                                  read_table(spark, base, "student_info"))


CUMULATIVE_SURVIVAL_SQL = """
WITH points AS (
  SELECT 'Fare' AS measure, Fare AS value, Survived FROM passengers
  UNION ALL SELECT 'Age', Age, Survived FROM passengers)
SELECT DISTINCT measure, value, count(*) OVER upto AS passengers, avg(Survived) OVER upto AS survival_rate
FROM points WHERE value IS NOT NULL AND Survived IS NOT NULL
WINDOW upto AS (PARTITION BY measure ORDER BY value)
"""

WEEKLY_COURSE_ACTIVITY_SQL = """
WITH enrolled AS (
  SELECT DISTINCT code_module, code_presentation, id_student, final_result FROM student_info),
sizes AS (
  SELECT code_module, code_presentation, final_result, count(*) AS n FROM enrolled GROUP BY ALL)
SELECT code_module, code_presentation, final_result, CAST(floor(date / 7.0) AS INT) AS week,
       count(DISTINCT id_student) AS active_students,
       CAST(coalesce(sum(sum_click), 0) AS BIGINT) AS clicks,
       count(DISTINCT id_student) / any_value(n) AS active_share
FROM student_vle JOIN enrolled USING (code_module, code_presentation, id_student)
JOIN sizes USING (code_module, code_presentation, final_result)
GROUP BY ALL
"""
