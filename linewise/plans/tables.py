"""Queries over the record tables: logins, order items and lines, phone traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import logins as lg
from linewise.operators import orders, phones
from linewise.operators.profile import profile_columns
from linewise.operators.upsert import latest_table
from linewise.sources.scratch import new_run_dir
from linewise.sources.tables import load_table

# --- logins -------------------------------------------------------------------


def login_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per login event, with the values of its first arrival."""
    logins = load_table(spark, data_dir, "logins")
    return lg.login_dedup(logins, logins.count())


def login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated logins whose time reads, with the parsed UTC time."""
    return lg.login_events(login_dedup(spark, data_dir))


def login_time_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated logins whose time does not read, with the raw value."""
    return lg.login_time_quarantine(login_dedup(spark, data_dir))


def logins_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per exact place."""
    return lg.logins_per_place(login_dedup(spark, data_dir))


def approx_users_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct users per exact place."""
    return lg.approx_users_per_place(login_dedup(spark, data_dir))


def logins_per_place_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per place with spelling variants merged."""
    return lg.logins_per_place_normalized(login_dedup(spark, data_dir))


def user_home_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most frequent place with its share of the user's events."""
    return lg.user_home_place(login_dedup(spark, data_dir))


def user_place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's stays: runs of logins from one place, with their periods."""
    return lg.user_place_history(login_events(spark, data_dir))


def login_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first-login month logged in again in later months."""
    return lg.login_cohort_retention(login_events(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products of the same orders, with how much more often than by chance."""
    return orders.products_bought_together(load_table(spark, data_dir, "order_lines"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each buyer, by what buyers of their products also bought."""
    return orders.product_recommendations(load_table(spark, data_dir, "order_lines"))


def away_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable logins from a place other than the user's home place."""
    dedup = login_dedup(spark, data_dir)
    return lg.away_logins(lg.login_events(dedup), lg.user_home_place(dedup))


def monthly_logins_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per place and UTC month."""
    return lg.monthly_logins_per_place(login_events(spark, data_dir))


def hourly_logins_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per place and UTC hour."""
    return lg.hourly_logins_per_place(login_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and events per UTC day."""
    return lg.daily_active_users(login_events(spark, data_dir))


def new_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per UTC day of their first readable login."""
    return lg.new_users_per_day(login_events(spark, data_dir))


def user_login_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: events, distinct places, first and last readable login."""
    return lg.user_login_summary(login_dedup(spark, data_dir))


def multi_country_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users seen in two or more trimmed places, with the sorted places."""
    return lg.multi_country_users(login_dedup(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive logins of a user from different places at most an hour apart."""
    return lg.impossible_travel(login_events(spark, data_dir))


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user sessions split at gaps of more than 30 minutes."""
    return lg.login_sessions(login_events(spark, data_dir), rows=load_table(spark, data_dir, "logins").count())


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day the most login sessions open at one moment, and when that was first so."""
    return lg.peak_concurrent_sessions(login_sessions(spark, data_dir))


def late_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login events delivered more than an hour after they happened."""
    return lg.late_logins(login_events(spark, data_dir))


def top_users_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with most events in each place."""
    return lg.top_users_per_place(login_dedup(spark, data_dir))


def logins_clustered_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every login row, all rows of a place in one partition and contiguous."""
    return lg.logins_clustered_by_place(load_table(spark, data_dir, "logins"))


def sample_logins_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded sample of about one percent of each place's events."""
    return lg.sample_per_place(login_dedup(spark, data_dir))


# --- order items and lines ----------------------------------------------------


def top3_items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three dearest distinct items of each order, ranked."""
    return orders.top3_items_per_order(load_table(spark, data_dir, "order_items"))


def order_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: items, priced items, total, lowest and highest price."""
    return orders.order_item_stats(load_table(spark, data_dir, "order_items"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: buyer, lines, usable lines, units and exact amount."""
    return orders.order_totals(load_table(spark, data_dir, "order_lines"))


def user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: orders, units and amount."""
    return orders.user_spend(order_totals(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product name: distinct orders, units and exact revenue."""
    return orders.product_revenue(load_table(spark, data_dir, "order_lines"))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products with most revenue, ranked."""
    return orders.top_products_by_revenue(product_revenue(spark, data_dir))


def order_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that cannot be priced, with the reason."""
    return orders.order_line_quarantine(load_table(spark, data_dir, "order_lines"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 of line amounts (rank error at most 1/accuracy)."""
    lines = load_table(spark, data_dir, "order_lines")
    q = F.percentile_approx(orders.line_amount(), [0.5, 0.9, 0.99], accuracy)
    return (
        lines.where(orders.usable(lines))
        .agg(q.alias("q"))
        .select(*[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: distinct logins, orders and amount, from both feeds.

    Both sides are reduced to one row per account before the full outer
    join, so a very active account is one row on each side.
    """
    logins = login_dedup(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("logins"))
    spend = order_totals(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")
    )
    joined = logins.join(spend, "user_id", "full_outer")
    return joined.select(
        "user_id",
        F.coalesce("logins", F.lit(0)).cast("bigint").alias("logins"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("amount"),
    )


# --- phone traffic ------------------------------------------------------------


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return phones.with_phone_region(load_table(spark, data_dir, "phone_flows"))


def flow_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, traffic and distinct numbers per phone region."""
    return phones.flow_by_region(_labelled(spark, data_dir))


def top_phones_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten numbers with most traffic in each region."""
    return phones.top_phones_per_region(load_table(spark, data_dir, "phone_flows"))


def daily_flow_per_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and traffic per number and UTC day."""
    return phones.daily_flow_per_phone(load_table(spark, data_dir, "phone_flows"))


def hourly_flow_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and traffic per region and UTC hour."""
    return phones.hourly_flow_by_region(_labelled(spark, data_dir))


def phone_flow_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per traffic record id."""
    return phones.dedup_flows(load_table(spark, data_dir, "phone_flows"))


def phone_flow_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic records unfit for billing, with the reason."""
    return phones.flow_quarantine(load_table(spark, data_dir, "phone_flows"))


def phone_allowance_crossings(spark: SparkSession, data_dir: str, allowance: int = 1_000_000) -> DataFrame:
    """When each number used up its monthly data allowance (in bytes)."""
    return phones.allowance_crossings(phone_flow_dedup(spark, data_dir), allowance)


def approx_flow_quantiles_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of traffic per region."""
    return phones.flow_quantiles_per_region(_labelled(spark, data_dir))


def approx_daily_distinct_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of active numbers per UTC day."""
    return phones.daily_distinct_phones(load_table(spark, data_dir, "phone_flows"))


def record_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and value range of every column of the record tables, to judge a delivery."""
    names = ("logins", "order_items", "order_lines", "phone_flows")
    return profile_columns({name: load_table(spark, data_dir, name) for name in names})


def login_upsert_latest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the feed into the table ``target``, keyed by ``login_id``, the latest arrival winning.

    Each run merges what arrived from the table's last ``received_at`` onward, so
    the feed can be merged as often as wanted: no row is missed, and merging a
    row again changes nothing.  Returns the table.
    """
    table = latest_table(spark, target or new_run_dir(spark, "login_upsert_latest"), "login_id", "received_at")
    feed = load_table(spark, data_dir, "logins").select(*lg.LOGIN_COLUMNS)
    current = table.read()
    last = current.agg(F.max(F.unix_micros("received_at"))).first()[0] if current is not None else None
    if last is not None:
        feed = feed.where(F.col("received_at") >= F.timestamp_micros(F.lit(last)))
        if feed.subtract(current).isEmpty():
            return current
    merged = table.parts("rows")
    table.add(merged[-1].last + 1 if merged else 0, feed)
    return table.read()
