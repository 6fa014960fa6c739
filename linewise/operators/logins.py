"""Login events from an at-least-once feed.

The feed repeats rows (exact copies) and resends events later with a later
``received_at``.  :func:`login_dedup` gives one row per event at its first
arrival; :func:`login_events` adds the parsed login time.  Everything else is
built on those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.text import trim_white
from linewise.functions.times import (
    MICROS_PER_MINUTE,
    micros_between,
    parse_wall_clock_utc,
    utc_day,
    utc_hour_start,
    utc_month,
    whole_minutes_between,
)
from linewise.operators.core import cluster_by_key, spread, top_n_per_group, top_per_group
from linewise.operators.sequences import BUCKET, time_bucket, with_previous

LOGIN_COLUMNS = ("login_id", "user_id", "login_time", "login_place", "received_at")

def login_dedup(logins: DataFrame, rows: int = 0) -> DataFrame:
    """One row per ``login_id`` with the values of its earliest arrival.

    Ranked with ``row_number`` and kept at rank 1, which Spark plans with a
    per-task limit before the shuffle on the id, so copies are dropped
    before they cross the network.  Rows of one id at the same instant are
    copies; the remaining columns only make the choice deterministic.  With ``rows``,
    the feed's length, a long feed is spread over more tasks (:func:`spread`).
    """
    order = [F.col("received_at").asc(), F.col("login_time").asc(), F.col("login_place").asc(), F.col("user_id").asc()]
    return top_per_group(spread(logins.select(*LOGIN_COLUMNS), rows, "login_id"), "login_id", order)


def login_events(dedup: DataFrame) -> DataFrame:
    """Events whose time reads: ``login_id, user_id, login_place, login_ts, received_at``."""
    ts = parse_wall_clock_utc(F.col("login_time"))
    return dedup.select("login_id", "user_id", "login_place", ts.alias("login_ts"), "received_at").where(
        F.col("login_ts").isNotNull()
    )


def login_time_quarantine(dedup: DataFrame) -> DataFrame:
    """Events whose time does not read: ``login_id, login_time`` (raw value)."""
    return dedup.where(parse_wall_clock_utc(F.col("login_time")).isNull()).select("login_id", "login_time")


def logins_per_place(dedup: DataFrame) -> DataFrame:
    """Per place (exact string; null and empty are groups): events and distinct users."""
    return dedup.groupBy("login_place").agg(
        F.count(F.lit(1)).alias("logins"), F.countDistinct("user_id").alias("users")
    )


def approx_users_per_place(dedup: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per place: a HyperLogLog++ estimate of distinct users."""
    return dedup.groupBy("login_place").agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users"))


def monthly_logins_per_place(events: DataFrame) -> DataFrame:
    return events.groupBy("login_place", utc_month("login_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("logins"), F.countDistinct("user_id").alias("users")
    )


def hourly_logins_per_place(events: DataFrame) -> DataFrame:
    return events.groupBy("login_place", utc_hour_start("login_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("logins")
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    return events.groupBy(utc_day("login_ts").alias("day")).agg(
        F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("logins")
    )


def new_users_per_day(events: DataFrame) -> DataFrame:
    """Users per UTC day of their first readable login."""
    firsts = events.groupBy("user_id").agg(F.min("login_ts").alias("first_ts"))
    return firsts.groupBy(utc_day("first_ts").alias("day")).agg(F.count(F.lit(1)).alias("new_users"))


def user_login_summary(dedup: DataFrame) -> DataFrame:
    """Per user: events, distinct non-empty places, first and last readable login."""
    ts = parse_wall_clock_utc(F.col("login_time"))
    place = F.when(F.length("login_place") > 0, F.col("login_place"))
    return dedup.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("logins"),
        F.countDistinct(place).alias("places"),
        F.min(ts).alias("first_login"),
        F.max(ts).alias("last_login"),
    )


def multi_country_users(dedup: DataFrame) -> DataFrame:
    """Users in two or more trimmed places, with the sorted list of places.

    Distinct (user, place) pairs are formed first, so the list a user
    carries is bounded by the number of places, not by the user's events.
    """
    place = trim_white("login_place")
    pairs = (
        dedup.select("user_id", place.alias("place"))
        .where(F.col("place").isNotNull() & (F.length("place") > 0))
        .distinct()
    )
    return (
        pairs.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("places"), F.array_sort(F.collect_list("place")).alias("place_list"))
        .where(F.col("places") >= 2)
    )


def _place_key(c: str) -> F.Column:
    return F.lower(trim_white(c))


def impossible_travel(events: DataFrame, max_minutes: int = 60, bucket_seconds: int = 86400) -> DataFrame:
    """Consecutive logins of a user from different places at most ``max_minutes`` apart.

    Places compare after trimming white space and lower-casing.  The
    previous event is found per (user, day) with a carried last event from
    earlier days, so a very active account is spread over many tasks.
    """
    ev = events.where(F.length(trim_white("login_place")) > 0)
    prev = with_previous(
        ev,
        "user_id",
        ["login_ts", "login_id"],
        ["login_id", "login_place", "login_ts"],
        time_bucket("login_ts", bucket_seconds),
    )
    moved = (
        prev.where(F.col("prev_login_id").isNotNull())
        .where(_place_key("login_place") != _place_key("prev_login_place"))
        .where(micros_between("prev_login_ts", "login_ts") <= max_minutes * 60_000_000)
    )
    return moved.select(
        "user_id",
        F.col("prev_login_id").alias("from_login_id"),
        F.col("login_id").alias("to_login_id"),
        F.col("prev_login_place").alias("from_place"),
        F.col("login_place").alias("to_place"),
        whole_minutes_between("prev_login_ts", "login_ts").alias("minutes"),
    )


def login_pieces(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each event as a piece of a session: ``user_id, slot, login_place, session_start, session_end, logins``.

    ``slot`` is the stretch of ``gap_minutes`` in which the event lies, as microseconds.
    """
    micros = F.unix_micros("login_ts")
    slot = micros - F.pmod(micros, F.lit(gap_minutes * MICROS_PER_MINUTE))
    return events.select("user_id", slot.alias("slot"), "login_place", F.col("login_ts").alias("session_start"),
                         F.col("login_ts").alias("session_end"), F.lit(1).cast("long").alias("logins"))


def merge_pieces(pieces: DataFrame, rows: int = 0) -> DataFrame:
    """Pieces gathered into one per user, slot and place, in the same columns.

    The events of a user within one slot are never further apart than the gap, so
    they belong to one session.  A very active account thus shrinks before its
    rows meet.  Places are keys, not arrays, so that Spark can combine rows in
    hash tables.  ``rows`` is the most pieces there can be.
    """
    return spread(pieces, rows, "user_id", "slot").groupBy("user_id", "slot", "login_place").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("logins").alias("logins"),
    )


def join_pieces(pieces: DataFrame, gap_minutes: int = 30, rows: int = 0) -> DataFrame:
    """Whole sessions from their pieces: ``user_id, session_start, session_end, logins, places``.

    A piece belongs to the session before it unless it starts more than
    ``gap_minutes`` after everything earlier has ended.  Pieces may overlap, as
    those of logins that came at different times do.  ``rows`` is the most there can be.
    """
    order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    ended = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(micros_between(ended, "session_start") > gap_minutes * MICROS_PER_MINUTE, F.lit(True))
    numbered = spread(pieces, rows, "user_id").withColumn("new", starts.cast("long")).withColumn("session", F.sum("new").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    span = F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("logins").alias("logins")
    return numbered.groupBy("user_id", "session", "login_place").agg(*span).groupBy("user_id", "session").agg(
        *span, F.count("login_place").alias("places")).drop("session")


def login_sessions(events: DataFrame, gap_minutes: int = 30, rows: int = 0) -> DataFrame:
    """Sessions per user: a new one starts after a gap of more than ``gap_minutes``.

    Columns: ``user_id, session_start, session_end, logins, places``, the last being
    the number of distinct places.  Only pieces of sessions are sorted
    per user; their number follows the time covered and the places, not the user's events.
    ``rows`` is the most events there can be.
    """
    return join_pieces(merge_pieces(login_pieces(events, gap_minutes), rows), gap_minutes, rows)


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Per UTC day the most sessions open at one moment, and when first: ``day, sessions, peak, peak_at``.

    A session is open from its start to its end, both included, and on every day it
    touches.  Sessions shrink to one row per moment at which any opens or closes;
    login times are whole minutes, so a day has at most 1,440 of these.
    """
    first, last = utc_day("session_start"), utc_day("session_end")
    daily = sessions.select("session_start", "session_end", last.alias("last"), F.explode(F.sequence(first, last)).alias("day"))
    midnight = F.timestamp_seconds(F.unix_date("day").cast("long") * 86400)
    closes = F.when(F.col("day") == F.col("last"), F.struct(F.col("session_end").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    opens = F.struct(F.greatest("session_start", midnight).alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    moments = daily.select("day", F.inline(F.array_compact(F.array(opens, closes)))).groupBy("day", "at").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    until = Window.partitionBy("day").orderBy("at")
    # What closes at a moment is still open then.
    still = F.sum("opened").over(until) - F.sum("closed").over(until) + F.col("closed")
    return moments.withColumn("open", still).groupBy("day").agg(
        F.sum("opened").alias("sessions"), F.max("open").alias("peak"),
        F.max_by("at", F.struct("open", -F.unix_micros("at"))).alias("peak_at"))


def late_logins(events: DataFrame, max_delay_minutes: int = 60) -> DataFrame:
    """Events delivered more than ``max_delay_minutes`` after they happened."""
    late = micros_between("login_ts", "received_at") > max_delay_minutes * 60_000_000
    return events.where(late).select(
        "login_id",
        "user_id",
        "login_ts",
        "received_at",
        whole_minutes_between("login_ts", "received_at").alias("delay_minutes"),
    )


def top_users_per_place(dedup: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with most events per place: ``login_place, rank, user_id, logins``."""
    counts = (
        dedup.where(F.col("login_place").isNotNull())
        .groupBy("login_place", "user_id")
        .agg(F.count(F.lit(1)).alias("logins"))
    )
    ranked = top_n_per_group(counts, "login_place", [F.col("logins").desc(), F.col("user_id").asc()], n)
    return ranked.select("login_place", F.col("rank").cast("int"), "user_id", "logins")


def logins_clustered_by_place(logins: DataFrame) -> DataFrame:
    """Every row, with all rows of one place in one partition and contiguous."""
    return cluster_by_key(logins, "login_place")


def sample_per_place(dedup: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of each place's events, the same rows for the same seed.

    Each event is kept when a seeded hash of its id falls below the
    fraction, an independent coin per event: the sample of every place is
    binomial around ``fraction × n``, needs no shuffle, and does not depend
    on how the input is partitioned.
    """
    buckets = 1_000_000
    u = F.pmod(F.xxhash64(F.col("login_id"), F.lit(seed)), F.lit(buckets))
    return dedup.where(u < int(round(fraction * buckets)))


def place_key(c: str = "login_place") -> F.Column:
    """A place name trimmed of white space and lower-cased; null when empty."""
    key = _place_key(c)
    return F.when(F.length(key) > 0, key)


def logins_per_place_normalized(dedup: DataFrame) -> DataFrame:
    """Events and distinct users per place with spelling variants merged.

    ``France``, ``france`` and ``France `` count as one place; null and
    empty places form the null group.
    """
    return dedup.groupBy(place_key().alias("place")).agg(
        F.count(F.lit(1)).alias("logins"), F.countDistinct("user_id").alias("users")
    )


def user_place_history(events: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Unbroken runs of a user's events from one place: ``user_id, stay_no, place, valid_from, valid_to, logins``.

    Places compare trimmed and lower-cased; events without one are left out.  Events are
    numbered per user and day, and a summary with one row per day says how many
    events and stays came before and where the next stay begins.  A very active
    account is thus spread over tasks.
    """
    named = events.select("user_id", "login_ts", "login_id", place_key().alias("place")).where("place IS NOT NULL")
    order = ["login_ts", "login_id"]
    moved = with_previous(named, "user_id", order, ["place"], time_bucket("login_ts", bucket_seconds))
    day = Window.partitionBy("user_id", BUCKET).orderBy(*order)
    numbered = moved.withColumn("event", F.row_number().over(day)).withColumn("starts", ~F.col("place").eqNullSafe(F.col("prev_place")))
    days = numbered.groupBy("user_id", BUCKET).agg(
        F.count(F.lit(1)).alias("events"), F.count_if("starts").alias("stays"),
        F.min(F.when(F.col("starts"), F.struct("event", "login_ts"))).alias("first"))

    by_day = Window.partitionBy("user_id").orderBy(BUCKET)
    earlier, later = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(1, Window.unboundedFollowing)
    days = days.select("*", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("events", "stays")),
                       F.sum("events").over(Window.partitionBy("user_id")).alias("all_events"))
    following = F.when(F.col("first").isNotNull(), F.struct((F.col("events_before") + F.col("first.event")).alias("event"), F.col("first.login_ts").alias("ts")))
    days = days.withColumn("own", following).withColumn("next_day", F.first("own", ignorenulls=True).over(later)).select(
        "user_id", BUCKET, "events_before", "stays_before", "all_events", "next_day")

    stays = numbered.where("starts").select(
        "user_id", BUCKET, "place", "login_ts", "event", F.row_number().over(day).alias("stay"),
        F.lead("event").over(day).alias("next_event"), F.lead("login_ts").over(day).alias("next_ts"))
    event = F.col("events_before") + F.col("event")
    until = F.coalesce(F.col("events_before") + F.col("next_event"), F.col("next_day.event"), F.col("all_events") + 1)
    return stays.join(days, ["user_id", BUCKET]).select(
        "user_id", (F.col("stays_before") + F.col("stay")).alias("stay_no"), "place", F.col("login_ts").alias("valid_from"),
        F.coalesce("next_ts", "next_day.ts").alias("valid_to"), (until - event).alias("logins"))


def login_cohort_retention(events: DataFrame) -> DataFrame:
    """Users who first logged in during a month and came back: ``cohort_month, month, cohort_users, users, retention``.

    Events shrink to one row per user and month first, whatever a user's activity.
    """
    active = events.select("user_id", utc_month("login_ts").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    counts = active.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("users"))
    # At most one row per pair of months is left here.
    started = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("users"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_users", started).select(
        "cohort_month", "month", "cohort_users", "users", (F.col("users") / F.col("cohort_users")).alias("retention"))


def user_home_place(dedup: DataFrame) -> DataFrame:
    """Each user's most frequent normalised place: ``user_id, home_place, logins, share``.

    Ties go to the place that sorts first.  Users without any named place
    have no row.
    """
    counts = (
        dedup.select("user_id", place_key().alias("place"))
        .where(F.col("place").isNotNull())
        .groupBy("user_id", "place")
        .agg(F.count(F.lit(1)).alias("logins"))
    )
    totals = counts.groupBy("user_id").agg(F.sum("logins").alias("__total"))
    top = top_per_group(counts, "user_id", [F.col("logins").desc(), F.col("place").asc()])
    return top.join(totals, "user_id").select(
        "user_id",
        F.col("place").alias("home_place"),
        "logins",
        (F.col("logins") / F.col("__total")).alias("share"),
    )


def away_logins(events: DataFrame, homes: DataFrame, salts: int = 16) -> DataFrame:
    """Readable logins from a named place other than the user's home place.

    Columns: ``login_id, user_id, login_ts, login_place, home_place``.  The events
    of each user are dealt to ``salts`` join keys and the user's one home row
    is repeated for each, so that a very active account is spread over tasks.
    """
    named = events.withColumn("__place", place_key()).where(F.col("__place").isNotNull())
    dealt = named.withColumn("__salt", F.pmod(F.xxhash64("login_id"), F.lit(salts)).cast("int"))
    repeated = homes.select("user_id", "home_place", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("__salt"))
    return dealt.join(repeated, ["user_id", "__salt"]).where(F.col("__place") != F.col("home_place")).select(
        "login_id", "user_id", "login_ts", "login_place", "home_place"
    )
