"""Phone traffic records: region labels, totals, tops, quarantine, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.phone import phone_digits, phone_region
from linewise.functions.times import utc_day, utc_hour_start, utc_month
from linewise.operators.core import top_n_per_group

FLOW_COLUMNS = ("flow_id", "phone", "flow", "ts")


def with_phone_region(df: DataFrame, col: str = "phone", out: str = "region", **kw) -> DataFrame:
    """Adds the region of each number; every row is kept."""
    return df.withColumn(out, phone_region(F.col(col), **kw))


def _flow_sum() -> F.Column:
    return F.coalesce(F.sum("flow"), F.lit(0)).cast("bigint")


def flow_by_region(labelled: DataFrame) -> DataFrame:
    """Per region: records, traffic and distinct numbers (null regions left out)."""
    return (
        labelled.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("records"), _flow_sum().alias("flow"), F.countDistinct("phone").alias("phones"))
    )


def top_phones_per_region(flows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` numbers with most traffic per region: ``region, rank, phone, flow``.

    Traffic is summed per number first (the region is a function of the
    number), then each task forwards at most ``n`` numbers per region.
    """
    per_phone = flows.where(F.col("phone").isNotNull()).groupBy("phone").agg(_flow_sum().alias("flow"))
    labelled = per_phone.withColumn("region", phone_region(F.col("phone")))
    ranked = top_n_per_group(labelled, "region", [F.col("flow").desc(), F.col("phone").asc()], n)
    return ranked.select("region", F.col("rank").cast("int"), "phone", "flow")


def daily_flow_per_phone(flows: DataFrame) -> DataFrame:
    """Per number and UTC day: records and traffic."""
    return (
        flows.where(F.col("phone").isNotNull())
        .groupBy("phone", utc_day("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("records"), _flow_sum().alias("flow"))
    )


def hourly_flow_by_region(labelled: DataFrame) -> DataFrame:
    """Per region and UTC hour: records and traffic."""
    return (
        labelled.where(F.col("region").isNotNull())
        .groupBy("region", utc_hour_start("ts").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("records"), _flow_sum().alias("flow"))
    )


def dedup_flows(flows: DataFrame) -> DataFrame:
    """One row per ``flow_id`` (rows sharing an id are identical)."""
    return flows.select(*FLOW_COLUMNS).dropDuplicates(["flow_id"])


def allowance_crossings(flows: DataFrame, allowance: int = 1_000_000) -> DataFrame:
    """The record with which each number exceeds its allowance of a UTC month, if it does.

    Columns: ``phone, month, flow_id, crossed_at, used, month_flow``; ``used`` is the
    running total with that record.  ``flows`` holds each record once; those without
    number or traffic do not count.  Totals per hour first tell in which hours the
    allowance can run out, and only the records of these are put in order, hour by
    hour.  So a very busy number is spread over tasks.
    """
    used = flows.where("phone IS NOT NULL AND flow IS NOT NULL").select(
        "phone", utc_hour_start("ts").alias("hour"), "ts", "flow_id", F.col("flow").cast("decimal(20,0)").alias("flow"))
    hours = used.groupBy("phone", "hour").agg(F.sum("flow").alias("total"), F.sum(F.greatest("flow", F.lit(0))).alias("rise"))
    month = Window.partitionBy("phone", "month")
    earlier = month.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("month", utc_month("hour")).select(
        "phone", "month", "hour", "total", "rise", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"),
        F.sum("total").over(month).alias("month_flow"))
    # Negative traffic can hide a crossing within an hour, so hours count up to the first that ends above the allowance.
    above = F.min(F.when(F.col("before") + F.col("total") > allowance, F.col("hour"))).over(month)
    possible = hours.withColumn("above", above).where(
        (F.col("before") + F.col("rise") > allowance) & (F.col("above").isNull() | (F.col("hour") <= F.col("above"))))

    running = F.sum("flow").over(Window.partitionBy("phone", "hour").orderBy("ts", "flow_id").rowsBetween(Window.unboundedPreceding, 0))
    over = used.join(possible.select("phone", "hour", "month", "before", "month_flow"), ["phone", "hour"]).select(
        "phone", "month", "flow_id", F.col("ts").alias("crossed_at"), (F.col("before") + running).cast("decimal(38,0)").alias("used"),
        F.col("month_flow").cast("decimal(38,0)").alias("month_flow")).where(F.col("used") > allowance)
    return over.groupBy("phone", "month").agg(F.min_by(
        F.struct("flow_id", "crossed_at", "used", "month_flow"), F.struct("crossed_at", "flow_id")).alias("first")).select("phone", "month", "first.*")


def flow_quarantine(flows: DataFrame, min_digits: int = 11) -> DataFrame:
    """Records unfit for billing, with the first reason that applies."""
    reason = (
        F.when(F.col("phone").isNull(), "phone_null")
        .when(F.length(phone_digits(F.col("phone"))) < min_digits, "phone_short")
        .when(F.col("flow").isNull(), "flow_null")
        .when(F.col("flow") < 0, "flow_negative")
    )
    return flows.select(*FLOW_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def flow_quantiles_per_region(labelled: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of per-record traffic per region.

    ``percentile_approx`` keeps a fixed-size sketch per group; its rank error
    is at most ``1/accuracy`` of the group (0.1% here).
    """
    q = F.percentile_approx("flow", [0.5, 0.95], accuracy)
    return (
        labelled.where(F.col("region").isNotNull() & F.col("flow").isNotNull())
        .groupBy("region")
        .agg(q.alias("q"))
        .select("region", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def daily_distinct_phones(flows: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct numbers per UTC day (HyperLogLog++)."""
    return (
        flows.where(F.col("phone").isNotNull())
        .groupBy(utc_day("ts").alias("day"))
        .agg(F.approx_count_distinct("phone", rsd).cast("bigint").alias("phones"))
    )
