"""Streaming jobs over the corrections feed, using Spark's state store to track keys and update IDs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    current_timestamp,
    expr,
    lag,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ratebook.functions.causes import is_single_cause
from ratebook.functions.cells import parse_count
from ratebook.functions.wide import alias_columns, sum_or_zero, sums
from ratebook.layout import RECORD_KEY
from ratebook.plans.corrections.merge import IS_DELETE, IS_UPSERT, latest_updates
from ratebook.sources.tables import SCHEMAS, TableFolder
from ratebook.streaming.keyed_table import KeyedTable, start_foreach_batch
from ratebook.workspace import new_temp_path

_MICROS_PER_MINUTE = 60_000_000
_MINUTES_PER_DAY = 24 * 60


def _period_index_sql(period_minutes: int) -> str:
    """Build SQL for the index of the fixed-length period containing ``revised_at``, counted from the Unix epoch."""
    period_micros = period_minutes * _MICROS_PER_MINUTE
    return f"(UNIX_MICROS(revised_at) - PMOD(UNIX_MICROS(revised_at), {period_micros})) DIV {period_micros}"


def deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Emit each update once, in the micro-batch that first delivers it. Redeliveries are exact duplicates.

    Spark's streaming deduplication has no map-side step, so a burst of redeliveries would all go to one task.
    An aggregation avoids this skew through partial aggregation before the shuffle. ``current_timestamp`` is
    constant within a micro-batch, even when it is replayed, so it identifies the batch.
    """
    batch_range = alias_columns(
        {"first_batch": "MIN(batch_time)", "last_batch": "MAX(batch_time)"}
    )
    seen_df = (
        updates_df.withColumn("batch_time", current_timestamp())
        .groupBy(*updates_df.columns)
        .agg(*batch_range)
    )
    return seen_df.filter("first_batch = last_batch").select(*updates_df.columns)


class CurrentTotals:
    """Upserts each key's latest update into ``latest`` and applies each micro-batch's delta to ``totals``.

    Deletes remain in ``latest`` as tombstones, so a late-arriving upsert cannot restore a deleted key.
    """

    _GROUP = ["country", "year"]
    _SCHEMA = "country string, year string, live_keys bigint, deleted_keys bigint, deaths bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.latest = KeyedTable(
            spark, f"{folder}/latest", RECORD_KEY, SCHEMAS["death_updates"]
        )
        self.totals = KeyedTable(spark, f"{folder}/totals", self._GROUP, self._SCHEMA)

    def start(
        self, updates_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of updates."""
        return start_foreach_batch(
            latest_updates(updates_df), self.folder, self._record, interval
        )

    def read(self) -> DataFrame:
        """Return live and deleted key counts, and single-cause deaths for live keys, per country and year."""
        return self.totals.read()

    def _record(self, changes_df: DataFrame, batch_id: int) -> None:
        changes_df = self.latest.upsert(changes_df, batch_id)
        signed_df = changes_df.withColumn("sign", lit(1))
        if batch_id > 0:
            signed_df = signed_df.unionByName(
                self.latest.read(batch_id, keys_of=changes_df).withColumn(
                    "sign", lit(-1)
                )
            )
        live_deaths = when(
            expr(IS_UPSERT) & is_single_cause(), col("sign") * parse_count("deaths1")
        )
        deltas_df = signed_df.groupBy(*self._GROUP).agg(
            expr(f"SUM(IF({IS_UPSERT}, sign, 0)) AS live_keys"),
            expr(f"SUM(IF({IS_DELETE}, sign, 0)) AS deleted_keys"),
            sum_or_zero(live_deaths).alias("deaths"),
        )
        self.totals.add(deltas_df, batch_id, self._add_up)

    def _add_up(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy(*self._GROUP).agg(
            *sums(["live_keys", "deleted_keys", "deaths"])
        )


def run_stream_current_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the corrections received since the last run and return totals over the latest state of each key."""
    job = CurrentTotals(spark, output_dir or new_temp_path(spark, "current-totals"))
    job.start(TableFolder(spark, data_dir).stream("death_updates")).awaitTermination()
    return job.read()


class MonthlyRevisions:
    """Counts updates by country and UTC month of ``revised_at``, no matter how late they arrive."""

    _SCHEMA = (
        "month_start date, country string, updates bigint, upserts bigint, deletes bigint, rejected bigint, "
        "late_updates bigint, last_received_at timestamp"
    )

    def __init__(self, spark: SparkSession, folder: str, late_after_hours: int = 168):
        self.folder = folder
        self.late_after_hours = late_after_hours
        self.counts = KeyedTable(
            spark, f"{folder}/counts", ["month_start", "country"], self._SCHEMA
        )

    def start(
        self, updates_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of updates."""
        projected_df = updates_df.select(
            "update_id", "country", "change_type", "revised_at", "received_at"
        )
        return start_foreach_batch(
            deduplicate_updates(projected_df), self.folder, self._record, interval
        )

    def _record(self, updates_df: DataFrame, batch_id: int) -> None:
        delay_sql = "UNIX_MICROS(received_at) - UNIX_MICROS(revised_at)"
        counts_df = updates_df.selectExpr(
            f"TRUNC(DATE_FROM_UNIX_DATE(INT({_period_index_sql(_MINUTES_PER_DAY)})), 'month') AS month_start",
            "country",
            "1 AS updates",
            f"IF({IS_UPSERT}, 1, 0) AS upserts",
            f"IF({IS_DELETE}, 1, 0) AS deletes",
            "1 - upserts - deletes AS rejected",
            f"IF({delay_sql} > {self.late_after_hours * 60 * _MICROS_PER_MINUTE}, 1, 0) AS late_updates",
            "received_at AS last_received_at",
        )
        self.counts.add(self._add_up(counts_df), batch_id, self._add_up)

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        sum_exprs = sums(["updates", "upserts", "deletes", "rejected", "late_updates"])
        return counts_df.groupBy(*self.counts.keys).agg(
            *sum_exprs, F.max("last_received_at").alias("last_received_at")
        )

    def read(self) -> DataFrame:
        """Return update counts by type, the late update count and the last arrival time, per month and country."""
        return self.counts.read()


def run_stream_monthly_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the corrections received since the last run and return update counts per month and country."""
    job = MonthlyRevisions(
        spark, output_dir or new_temp_path(spark, "monthly-revisions")
    )
    job.start(TableFolder(spark, data_dir).stream("death_updates")).awaitTermination()
    return job.read()


class SubmissionSessions:
    """Sessionizes each country's updates, starting a new session after a gap of more than ``gap_minutes``.

    Spark's session windows would send all of a country's updates to one task. Instead, the stream pre-aggregates
    into time slots of ``gap_minutes`` each. A slot cannot contain a session boundary, so sessions can be derived
    exactly from the slots, whose count depends on the time range covered rather than the number of updates.
    """

    _SCHEMA = "country string, slot bigint, year string, first_at timestamp, last_at timestamp, updates bigint"

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        self.folder = folder
        self.gap_minutes = gap_minutes
        self.slots = KeyedTable(
            spark, f"{folder}/slots", ["country", "slot", "year"], self._SCHEMA
        )

    def start(
        self, updates_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of updates."""
        projected_df = updates_df.filter("country IS NOT NULL").select(
            "update_id", "country", "year", "revised_at"
        )
        return start_foreach_batch(
            deduplicate_updates(projected_df), self.folder, self._record, interval
        )

    def _record(self, updates_df: DataFrame, batch_id: int) -> None:
        slot_sql = f"{_period_index_sql(self.gap_minutes)} AS slot"
        slots_df = updates_df.selectExpr(
            "*",
            slot_sql,
            "revised_at AS first_at",
            "revised_at AS last_at",
            "1 AS updates",
        )
        self.slots.add(self._add_up(slots_df), batch_id, self._add_up)

    def _add_up(self, slots_df: DataFrame) -> DataFrame:
        agg_exprs = alias_columns(
            {
                "first_at": "MIN(first_at)",
                "last_at": "MAX(last_at)",
                "updates": "SUM(updates)",
            }
        )
        return slots_df.groupBy(*self.slots.keys).agg(*agg_exprs)

    def read(self) -> DataFrame:
        """Return one row per session so far, including sessions that may still grow or merge."""
        slots_df = self.slots.read()
        country_window = Window.partitionBy("country").orderBy("slot")
        gap_micros = unix_micros("first_at") - unix_micros(
            lag("last_at").over(country_window)
        )
        sessions_df = (
            slots_df.groupBy("country", "slot")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
            .withColumn(
                "follows_pause", gap_micros > self.gap_minutes * _MICROS_PER_MINUTE
            )
            .select(
                "country",
                "slot",
                count_if("follows_pause").over(country_window).alias("session"),
            )
        )
        return (
            slots_df.join(sessions_df, ["country", "slot"])
            .groupBy("country", "session")
            .agg(
                F.min("first_at").alias("first_revised_at"),
                F.max("last_at").alias("last_revised_at"),
                F.sum("updates").alias("updates"),
                count_distinct("year").cast("int").alias("years_touched"),
            )
            .drop("session")
        )


def run_stream_submission_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the corrections received since the last run and return each country's submission sessions."""
    job = SubmissionSessions(
        spark, output_dir or new_temp_path(spark, "submission-sessions")
    )
    job.start(TableFolder(spark, data_dir).stream("death_updates")).awaitTermination()
    return job.read()
