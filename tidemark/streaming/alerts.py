"""Alerts on the live feed: a vessel falls silent, or enters a zone.

A report counts when the insert job would accept it and its position and time are possible.
Each micro-batch is judged together with the last reports of every vessel that earlier
batches left, and leaves them anew; so a silence is raised as soon as the feed itself has
gone on for long enough. A vessel whose reports come in another order than they were
received is judged again from all of its arrivals, which takes the place of its earlier
alerts: the result is that of one run over the whole feed, in whatever order it is read.

Every table of a batch appears whole and once, so that a batch run again after a stop goes
on where it was stopped. A task sorts what one vessel sent in one batch, which the number
of files in a batch bounds; only a vessel that is judged again has its history sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.enrich import missing_columns
from tidemark.operators.ingest import stored_keys_for, time_span
from tidemark.operators.spatial import zone_join
from tidemark.schema import KEY
from tidemark.session import materialize, use_utc
from tidemark.sources.feed import conform
from tidemark.streaming.ingest import BatchJob

SILENCE = "1 hour"
REPORT = "mmsi int, datetime timestamp_ntz, received_at timestamp, msg_id long, zones array<long>"
TABLES = {
    "arrivals": f"{REPORT}, possible boolean, replaces boolean, batch_id long",
    "last_reports": f"{REPORT}, newest boolean, since long, batch_id long",
    "alerts": "mmsi int, datetime timestamp_ntz, kind string, zones array<long>, raised_at timestamp, batch_id long",
    "clock": "clock timestamp, batch_id long",
}


def _arrival() -> Column:
    """Orders reports as they were received."""
    return F.struct("received_at", "msg_id")


def _possible() -> Column:
    """Whether position and time can be right; NaN is greater than any number."""
    return (F.abs("longitude") <= 180) & (F.abs("latitude") <= 90) & (F.col("datetime") <= F.col("received_at").cast("timestamp_ntz"))


def first_arrivals(feed: DataFrame) -> DataFrame:
    """The first valid arrival of each key. Rows without an arrival time are passed over."""
    valid = conform(feed).where(F.col("conform_ok") & missing_columns().isNull() & F.col("received_at").isNotNull())
    first = valid.groupBy(*KEY).agg(F.min(F.struct("received_at", "msg_id", "longitude", "latitude")).alias("_first"))
    return first.select(*KEY, "_first.*").withColumn("possible", _possible())


def with_zones(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds ``zones``: the ids of all zones that a report lies in, ascending."""
    inside = zone_join(rows.select(*KEY, "longitude", "latitude"), zones).groupBy(*KEY).agg(F.sort_array(F.collect_set("zone_id")).alias("zones"))
    return rows.join(inside, KEY, "left").withColumn("zones", F.coalesce("zones", F.array().cast("array<long>")))


class StreamAlerts(BatchJob):
    """Raises alerts from a feed stream. ``stored`` holds the reports that were stored before
    it began, whose keys don't count again."""

    def __init__(self, spark: SparkSession, root: str, stored: DataFrame, zones: DataFrame, silence: str = SILENCE):
        super().__init__(spark, root)
        self.stored, self.zones, self.silence = stored, zones, F.expr(f"INTERVAL {silence}")

    def _table(self, name: str) -> DataFrame:
        if not self.fs.exists(f"{self.root}/{name}"):
            return self.spark.createDataFrame([], TABLES[name])
        return self.spark.read.schema(TABLES[name]).parquet(f"{self.root}/{name}")

    def _last_reports(self, before: int | None = None) -> DataFrame:
        """What the latest batch (before a given one) left of each vessel: its last report, and
        the last one that wasn't late."""
        batches = [int(name.split("=")[1]) for name in self.fs.list_dirs(f"{self.root}/last_reports")]
        latest = max((b for b in batches if before is None or b < before), default=-1)
        return self._table("last_reports").where(F.col("batch_id") == latest).drop("batch_id")

    def _new_arrivals(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """First arrivals of new keys, and arrivals before the one that was known (``replaces``)."""
        rows = materialize(first_arrivals(batch))
        lo, hi = time_span(rows)
        known = self._table("arrivals").where((F.col("batch_id") < batch_id) & F.col("datetime").between(F.lit(lo), F.lit(hi)))
        known = known.groupBy(*KEY).agg(F.min(_arrival()).alias("_known"))
        rows = rows.join(stored_keys_for(self.stored, rows), KEY, "left_anti").join(known, KEY, "left")
        rows = rows.where(F.col("_known").isNull() | (_arrival() < F.col("_known"))).withColumn("replaces", F.col("_known").isNotNull())
        return with_zones(rows, self.zones).select(*KEY, "received_at", "msg_id", "zones", "possible", "replaces")

    def _to_judge(self, batch_id: int, before: Column) -> DataFrame:
        """The batch's reports after the last ones of all vessels (``seen``), or all reports of a
        vessel that has to be judged again: one came before the last one known, or within the
        silence that the clock had raised ``before``."""
        arrivals, last = self._table("arrivals").where(F.col("batch_id") <= batch_id), self._last_reports(batch_id)
        fresh = arrivals.where(F.col("batch_id") == batch_id)
        reached = last.where("newest").select("mmsi", _arrival().alias("_reached"))
        due = F.col("_reached.received_at") + self.silence
        out_of_order = (_arrival() < F.col("_reached")) | F.coalesce(before > due, F.lit(False)) & (F.col("received_at") <= due)
        again = fresh.join(reached, "mmsi").where(F.col("replaces") | F.col("possible") & out_of_order)
        again = materialize(again.select("mmsi").distinct())
        report = [*KEY, "received_at", "msg_id", "zones"]
        history = arrivals.join(again, "mmsi").groupBy(*KEY).agg(F.min(F.struct("received_at", "msg_id", "zones", "possible")).alias("_first"))
        new = history.select(*KEY, "_first.*").unionByName(fresh.join(again, "mmsi", "left_anti").select(*report, "possible")).where("possible")
        new = new.select(*report, F.lit(True).alias("newest"), F.lit(batch_id).cast("long").alias("since"), F.lit(False).alias("seen"))
        return new.unionByName(last.join(again, "mmsi", "left_anti").withColumn("seen", F.lit(True)))

    def _judge(self, batch_id: int) -> DataFrame:
        """Adds what a report raises: ``silent`` and ``entered``, the zones that are new."""
        clock = self._table("clock").agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("clock"))), F.max(F.when(F.col("batch_id") <= batch_id, F.col("clock"))))
        before, now = (F.lit(t) for t in clock.first())
        vessel = Window.partitionBy("mmsi")
        arrived = vessel.orderBy("received_at", "msg_id")
        on_time = Window.partitionBy("mmsi", "late").orderBy("received_at", "msg_id")
        due = F.col("received_at") + self.silence
        rows = self._to_judge(batch_id, before).withColumns({
            "since": F.min("since").over(vessel),
            "late": F.coalesce(F.col("datetime") < F.max("datetime").over(arrived.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False)),
            "next": F.lead("received_at").over(arrived),
        })
        raised = F.col("seen") & F.coalesce(before > due, F.lit(False))
        return rows.withColumns({
            "silent": F.col("newest") & (F.coalesce("next", now) > due) & ~raised,
            "entered": F.when(~F.col("late") & ~F.col("seen"), F.array_except("zones", F.lag("zones").over(on_time))),
            "stays": F.col("next").isNull() | ~F.col("late") & F.lead("mmsi").over(on_time).isNull(),
            "due": due,
        })

    def process(self, batch: DataFrame, batch_id: int) -> None:
        use_utc(batch.sparkSession)

        def publish(name: str, rows: DataFrame) -> None:
            self._publish(rows, f"{self.root}/{name}/batch_id={batch_id}")

        publish("clock", batch.agg(F.max("received_at").alias("clock")))
        if not self._done(f"{self.root}/arrivals/batch_id={batch_id}"):
            publish("arrivals", self._new_arrivals(batch, batch_id))
        judged = materialize(self._judge(batch_id))
        silences = judged.where("silent").select(*KEY, F.lit("silence").alias("kind"), F.array().cast("array<long>").alias("zones"), F.col("due").alias("raised_at"))
        entries = judged.where(F.size("entered") > 0).select(*KEY, F.lit("entry").alias("kind"), F.col("entered").alias("zones"), F.col("received_at").alias("raised_at"))
        publish("alerts", silences.unionAll(entries))
        publish("last_reports", judged.where("stays").select(*KEY, "received_at", "msg_id", "zones", F.col("next").isNull().alias("newest"), "since"))

    def alerts(self) -> DataFrame:
        """All alerts that stand: ``mmsi, datetime, kind, zones, raised_at``. Those of a vessel that
        was judged again count from then on."""
        valid = self._last_reports().where("newest").select("mmsi", "since")
        return self._table("alerts").join(valid, "mmsi").where("batch_id >= since").drop("batch_id", "since")
