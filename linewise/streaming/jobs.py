"""Streaming jobs over arriving text files and feed rows.

Sources are Spark's file stream sources, which remember in the checkpoint
which files were taken in.  Each micro-batch is reduced to what it adds and
goes into tables that merge their batches when read
(:mod:`linewise.sources.merged`).  So a batch writes as much as it brings, a
replayed batch changes nothing, results do not depend on the size of
batches, and no state is kept in executors.  Each job has a function that
reads its result.  Several streams may feed one table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linewise.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, micros_between, utc_hour_start
from linewise.operators import corpus, numbers
from linewise.operators import logins as lg
from linewise.operators.phones import with_phone_region
from linewise.operators.upsert import latest_table
from linewise.sources.files import data_files, file_lines, line_tokens, relative_path
from linewise.sources.merged import MergedTable

# --- sources --------------------------------------------------------------------


def text_file_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole text files arriving under ``root``: ``path`` (below root), ``content``."""
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(root)
    path = relative_path(F.col("_metadata.file_path"), root)
    return data_files(df.select(path.alias("path"), F.col("value").alias("content")))


def table_stream(
    spark: SparkSession, root: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of rows arriving anywhere under ``root``, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(root)


def _each_batch(
    rows: DataFrame, checkpoint: str, available_now: bool, publish: Callable[[DataFrame, int, str], None]
) -> StreamingQuery:
    """Call ``publish(batch, number, stream)`` for each micro-batch; ``stream`` names the checkpoint's stream."""

    def step(batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            publish(batch, number, batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"))
        finally:
            batch.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _appended(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(spark, path, lambda rows: rows)


def _summed(spark: SparkSession, path: str, keys: list[str], sums: list[str]) -> MergedTable:
    return MergedTable(spark, path, lambda rows: rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums)))


# --- word count and running max -----------------------------------------------------


def _words(spark: SparkSession, table_dir: str) -> MergedTable:
    return _summed(spark, table_dir, ["word"], ["count"])


def stream_word_count(files: DataFrame, table_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the count of every word current as files arrive."""
    def publish(batch: DataFrame, number: int, stream: str) -> None:
        counts = corpus.word_count(line_tokens(file_lines(batch), keep_cols=()))
        _words(batch.sparkSession, table_dir).add(number, counts, stream)

    return _each_batch(files, checkpoint, available_now, publish)


def read_word_count(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """``word, count`` over all files so far."""
    return _words(spark, table_dir).read()


def _maximum(spark: SparkSession, table_dir: str, column: str) -> MergedTable:
    return MergedTable(spark, table_dir, lambda rows: rows.agg(F.max(column).alias(column)))


def stream_running_max(
    files: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep the largest valid integer so far; invalid lines go to the table in ``quarantine_dir``."""
    def publish(batch: DataFrame, number: int, stream: str) -> None:
        lines = numbers.classify_number_lines(file_lines(batch))
        _appended(batch.sparkSession, quarantine_dir).add(number, numbers.invalid_number_lines(lines), stream)
        _maximum(batch.sparkSession, table_dir, "max_value").add(number, numbers.max_value(lines), stream)

    return _each_batch(files, checkpoint, available_now, publish)


def read_running_max(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """One row, ``max_value``."""
    return _maximum(spark, table_dir, "max_value").read()


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The rows of a table that a stream only appends to: rejected lines, logins or alerts."""
    return _appended(spark, table_dir).read()


# --- traffic totals ---------------------------------------------------------------


def _phone_totals(spark: SparkSession, table_dir: str) -> MergedTable:
    return _summed(spark, table_dir, ["region", "phone"], ["records", "flow"])


def stream_flow_by_region(flows: DataFrame, table_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep records and traffic current per region and number, so that numbers can be counted too."""
    def publish(batch: DataFrame, number: int, stream: str) -> None:
        known = with_phone_region(batch).where(F.col("region").isNotNull())
        totals = known.groupBy("region", "phone").agg(F.count(F.lit(1)).alias("records"), F.sum("flow").alias("flow"))
        _phone_totals(batch.sparkSession, table_dir).add(number, totals, stream)

    return _each_batch(flows, checkpoint, available_now, publish)


def read_flow_by_region(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """``region, records, flow, phones`` over all traffic so far."""
    totals = _phone_totals(spark, table_dir).read()
    return None if totals is None else totals.groupBy("region").agg(
        F.sum("records").alias("records"), F.coalesce(F.sum("flow"), F.lit(0)).alias("flow"), F.count("phone").alias("phones"))


# --- login feed ---------------------------------------------------------------------


def _new_logins(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Logins of a batch that no earlier batch brought, each at its first arrival.

    The stored ids are first cut to those of the batch, so only few of them are
    shuffled where the batch is small.
    """
    firsts = lg.login_dedup(batch)
    if seen is None:
        return firsts
    again = seen.select("login_id").join(batch.select("login_id"), "login_id", "left_semi")
    return firsts.join(again, "login_id", "left_anti")


def _each_new_login(
    logins: DataFrame, seen_dir: str, checkpoint: str, available_now: bool,
    publish: Callable[[DataFrame, DataFrame, int, str], None] | None = None,
) -> StreamingQuery:
    """Store each login once in ``seen_dir`` after ``publish(new, batch, number, stream)`` has used it."""
    def step(batch: DataFrame, number: int, stream: str) -> None:
        table = _appended(batch.sparkSession, seen_dir)
        new = _new_logins(batch, table.read())
        if publish:
            new = new.persist()
            publish(new, batch, number, stream)
        table.add(number, new, stream)
        new.unpersist()

    return _each_batch(logins.select(*lg.LOGIN_COLUMNS), checkpoint, available_now, step)


def stream_login_dedup(logins: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append each login once, at its first arrival, however late its copies come (see :func:`read_appended`)."""
    return _each_new_login(logins, out_dir, checkpoint, available_now)


def stream_late_login_alerts(
    logins: DataFrame, out_dir: str, seen_dir: str, checkpoint: str, max_delay_minutes: int = 60, available_now: bool = False
) -> StreamingQuery:
    """Append one alert per login whose first arrival came over ``max_delay_minutes`` late (see :func:`read_appended`)."""
    def publish(new: DataFrame, batch: DataFrame, number: int, stream: str) -> None:
        _appended(batch.sparkSession, out_dir).add(number, lg.late_logins(lg.login_events(new), max_delay_minutes), stream)

    return _each_new_login(logins, seen_dir, checkpoint, available_now, publish)


def stream_login_upsert(logins: DataFrame, table_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Merge each batch into a login table keyed by id; the latest arrival wins."""
    def publish(batch: DataFrame, number: int, stream: str) -> None:
        latest_table(batch.sparkSession, table_dir, "login_id", "received_at").add(number, batch, stream)

    return _each_batch(logins.select(*lg.LOGIN_COLUMNS), checkpoint, available_now, publish)


def read_login_upsert(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Each login with the values of its latest arrival."""
    return latest_table(spark, table_dir, "login_id", "received_at").read()


def _add_clock(batch: DataFrame, out_dir: str, number: int, stream: str) -> None:
    """Note the latest arrival time, which decides what is closed."""
    _maximum(batch.sparkSession, f"{out_dir}/clock", "received_at").add(number, batch.select("received_at"), stream)


def _clock(spark: SparkSession, out_dir: str) -> int | None:
    """The latest arrival time noted so far, in microseconds."""
    times = _maximum(spark, f"{out_dir}/clock", "received_at").read()
    return None if times is None else times.select(F.unix_micros("received_at")).first()[0]


def _hours(spark: SparkSession, out_dir: str) -> MergedTable:
    return _summed(spark, f"{out_dir}/hours", ["login_place", "hour_start"], ["logins"])


def stream_hourly_logins(
    logins: DataFrame, out_dir: str, seen_dir: str, checkpoint: str, delay_minutes: int = 120, available_now: bool = False
) -> StreamingQuery:
    """Count logins per place and UTC hour; an hour closes ``delay_minutes`` after its end and is then emitted once.

    Logins that first arrive once their hour is closed are dropped.  Whether
    one is late depends on its own ``received_at`` only, not on its batch.  The feed
    has to arrive in order of ``received_at``.  Each batch appends the hours that
    its arrivals close to the table that :func:`read_hourly_logins` reads.
    """
    wait = MICROS_PER_HOUR + delay_minutes * MICROS_PER_MINUTE

    def publish(new: DataFrame, batch: DataFrame, number: int, stream: str) -> None:
        events = lg.login_events(new).withColumn("hour_start", utc_hour_start("login_ts"))
        in_time = events.where(micros_between("hour_start", "received_at") < wait)
        counts = in_time.groupBy("login_place", "hour_start").agg(F.count(F.lit(1)).alias("logins"))
        spark, hours = batch.sparkSession, _hours(batch.sparkSession, out_dir)
        hours.add(number, counts, stream)
        # The clock moves on last: a batch that is repeated after a crash finds the same hours to emit.
        before, latest = _clock(spark, out_dir), batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        closes = F.unix_micros("hour_start") + wait
        closed = (closes <= F.lit(latest).cast("long")) & ((closes > before) if before is not None else F.lit(True))
        _appended(spark, f"{out_dir}/emitted").add(number, hours.read().where(F.coalesce(closed, F.lit(False))), stream)
        _add_clock(batch, out_dir, number, stream)

    return _each_new_login(logins, seen_dir, checkpoint, available_now, publish)


def read_hourly_logins(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """``login_place, hour_start, logins`` of the hours emitted so far."""
    return read_appended(spark, f"{out_dir}/emitted")


def _pieces(spark: SparkSession, out_dir: str) -> MergedTable:
    return MergedTable(spark, f"{out_dir}/pieces", lg.merge_pieces)


SESSION = ("user_id", "session_start", "session_end", "logins", "places")
#: How far before the oldest open session's end pieces of sessions are read, in microseconds: few sessions last longer.
LOOK_BACK = 24 * MICROS_PER_HOUR


def _emitted_sessions(spark: SparkSession, out_dir: str) -> MergedTable:
    """Sessions with ``change``: 1 where a batch emits one, -1 where it takes one back."""
    return MergedTable(spark, f"{out_dir}/emitted", lambda rows: rows.groupBy(*SESSION).agg(F.sum("change").alias("change")).where("change <> 0"))


def stream_login_sessions(
    logins: DataFrame, out_dir: str, seen_dir: str, checkpoint: str, gap_minutes: int = 30, delay_minutes: int = 72 * 60,
    available_now: bool = False,
) -> StreamingQuery:
    """Emit each user's sessions once they are closed, and correct them where a login comes later still.

    A session closes when a login arrives more than the gap and ``delay_minutes``, the
    feed's longest delay, after its end.  Each batch appends the sessions that its
    arrivals close to the table that :func:`read_login_sessions` reads, and for that
    looks only at pieces from ``LOOK_BACK`` before the oldest session still open.  The
    whole history is read only for users with a session that reaches further back, or
    with a login so late that it may change emitted sessions: these are taken back
    and emitted as what they have become.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    wait = gap + delay_minutes * MICROS_PER_MINUTE

    def at(micros: int) -> Column:
        return F.timestamp_micros(F.lit(micros).cast("long"))

    def publish(new: DataFrame, batch: DataFrame, number: int, stream: str) -> None:
        spark, events = batch.sparkSession, lg.login_events(new).where("user_id IS NOT NULL")
        pieces, emitted = _pieces(spark, out_dir), _emitted_sessions(spark, out_dir)
        pieces.add(number, lg.login_pieces(events, gap_minutes), stream)
        # The clock moves on last: a batch that is repeated after a crash finds the same sessions to emit.
        before, latest = _clock(spark, out_dir), batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        if latest is None:
            return
        closed = F.col("session_end") < at(max(latest, latest if before is None else before) - wait)
        added = F.lit(1).alias("change")
        if before is None:
            emitted.add(number, lg.join_pieces(pieces.stored(), gap_minutes).where(closed).select(*SESSION, added), stream)
        else:
            out = before - wait  # what ended earlier is emitted
            recent = pieces.stored().where(F.col("session_end") >= at(out - LOOK_BACK))
            closes = lg.join_pieces(recent, gap_minutes).where(closed & (F.col("session_end") >= at(out))).persist()
            longer = closes.where(F.col("session_start") <= at(out - LOOK_BACK + gap)).select("user_id")
            users = events.where(F.col("login_ts") <= at(out + gap)).select("user_id").union(longer).distinct().persist()
            changes = closes.select(*SESSION, added)
            if users.count():
                whole = lg.join_pieces(pieces.stored().join(users, "user_id", "left_semi"), gap_minutes).where(closed)
                known = emitted.read().join(users, "user_id", "left_semi")
                changes = changes.join(users, "user_id", "left_anti").union(whole.select(*SESSION, added)).union(
                    known.select(*SESSION, F.lit(-1).alias("change")))
            emitted.add(number, changes, stream)
            users.unpersist()
            closes.unpersist()
        _add_clock(batch, out_dir, number, stream)

    return _each_new_login(logins, seen_dir, checkpoint, available_now, publish)


def read_login_sessions(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """``user_id, session_start, session_end, logins, places`` of the sessions emitted so far, as corrected."""
    emitted = _emitted_sessions(spark, out_dir).read()
    return None if emitted is None else emitted.select(*SESSION)
