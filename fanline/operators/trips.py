"""Trips of vehicle trackers: their position reports, cut where they fell silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanline.functions import attributes as A
from fanline.functions import payload as P
from fanline.operators.traffic import MINUTE_MICROS, floor_ts

EARTH_KM = 6371.0


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two points with lat and lon in degrees."""
    half = lambda x, y: F.pow(F.sin(F.radians(y - x) / 2), F.lit(2.0))
    h = half(a["lat"], b["lat"]) + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * half(a["lon"], b["lon"])
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def position_reports(messages: DataFrame) -> DataFrame:
    """(tracker, payload, publish_ts, at, speed) of each distinct report with a position, at its earliest time."""
    tracker = F.coalesce(F.when(F.col("ordering_key").isNotNull(), F.coalesce(A.clean(F.col("ordering_key")), F.lit(""))),
                         A.device_id(F.col("attributes")))
    reports = (messages.select(tracker.alias("tracker"), "payload", "publish_ts").where("tracker <> ''")
               .groupBy("tracker", "payload").agg(F.min("publish_ts").alias("publish_ts")))
    parsed = P.with_parsed(reports)
    lat, lon, speed = (P.number_field(name)[0] for name in ("lat", "lon", "speed_kmh"))
    return (parsed.where(P.decode_error(F.col("payload"), F.col(P.TEXT), F.col(P.JSON)).isNull())
            .select("tracker", "payload", "publish_ts", F.struct(lat.alias("lat"), lon.alias("lon")).alias("at"), speed.alias("speed"))
            .where(F.col("at.lat").between(-90, 90) & F.col("at.lon").between(-180, 180)))


def tracker_trips(messages: DataFrame, silence_minutes: int = 30) -> DataFrame:
    """One row per trip; a new one starts after ``silence_minutes`` without a report.

    Reports are first joined to stretches within each hour, which splits the
    work on a busy tracker, then the few stretches of each tracker to trips.
    """
    gap = silence_minutes * MINUTE_MICROS
    micros = F.unix_micros("publish_ts")
    hourly = Window.partitionBy("tracker", "hour").orderBy("publish_ts", "payload")
    reports = (position_reports(messages).withColumn("hour", floor_ts(F.col("publish_ts"), 60 * MINUTE_MICROS))
               .withColumns({"before": F.lag("at").over(hourly), "since": micros - F.lag(micros).over(hourly)})
               .withColumn("starts", F.coalesce(F.col("since") >= gap, F.lit(True)))
               .withColumn("stretch", F.sum(F.col("starts").cast("int")).over(hourly)))
    order = F.struct("publish_ts", "payload")
    stretches = reports.groupBy("tracker", "hour", "stretch").agg(
        F.min("publish_ts").alias("first_ts"), F.max("publish_ts").alias("last_ts"), F.count(F.lit(1)).alias("n"),
        F.min_by("at", order).alias("first_at"), F.max_by("at", order).alias("last_at"), F.max("speed").alias("speed"),
        F.sum(F.when(~F.col("starts"), distance_km(F.col("before"), F.col("at"))).otherwise(0.0)).alias("km"))
    joined = Window.partitionBy("tracker").orderBy("hour", "stretch")
    silent = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(joined))
    trips = (stretches.withColumns({"starts": F.coalesce(silent >= gap, F.lit(True)), "from": F.lag("last_at").over(joined)})
             .withColumn("trip", F.sum(F.col("starts").cast("int")).over(joined))
             .withColumn("km", F.col("km") + F.when(~F.col("starts"), distance_km(F.col("from"), F.col("first_at"))).otherwise(0.0)))
    return (trips.groupBy("tracker", "trip")
            .agg(F.min("first_ts").alias("trip_start"), F.max("last_ts").alias("trip_end"), F.sum("n").alias("n_reports"),
                 F.sum("km").alias("distance_km"), F.max("speed").alias("max_speed_kmh")).drop("trip"))
