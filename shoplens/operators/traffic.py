"""Page views, sessions and non-bounce visits.

A session is *non-bounce* on a day once it has two views that day; it
*qualifies* at its second-earliest view (equal times count separately). The
qualification row is the unit every visit metric is built from, so hourly
counts add up to the daily count and the cumulative curve ends at it.

The crawler problem: one session can hold a large share of all views. The
second view is found with ``row_number() = 2``, which Spark executes with a
partial ``WindowGroupLimit`` before the shuffle, so at most two rows per
session and input partition ever cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timefmt import (compact_day, day_text, hours_of_day, minute_key,
                                        minute_of, minute_of_day, time_title, whole_second)
from shoplens.operators.periods import beside_earlier

HOURS = 24


def daily_page_views(views: DataFrame) -> DataFrame:
    """Views per event day: day, pv."""
    return views.groupBy("day").agg(F.count(F.lit(1)).alias("pv"))


def session_page_views(views: DataFrame) -> DataFrame:
    """Views per day and session, uncapped: day, session_id, views."""
    return views.groupBy("day", "session_id").agg(F.count(F.lit(1)).alias("views"))


def daily_uv(views: DataFrame, min_views: int = 2) -> DataFrame:
    """Distinct sessions and non-bounce sessions per day: day, sessions, uv."""
    per_session = session_page_views(views)
    return per_session.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("views") >= min_views).alias("uv"))


def page_of(url: Column) -> Column:
    """A url without its query text, in lower case and without spaces around it."""
    return F.lower(F.trim(F.substring_index(url, "?", 1)))


def page_transitions(views: DataFrame) -> DataFrame:
    """Moves between pages within a day's sessions: day, page, next_page, moves.

    A session's views of a day are ordered by time, then page; neighbours on one
    page are one stay, and next_page is null where the session's day ends.
    Views are ordered within each minute, and only the last of each minute looks
    for the next minute's first page, so a session with very many views is spread
    over many tasks and no task orders more than a day's minutes. Copies of a view
    follow one another in that order; the last one stands for all.
    """
    minute = ["day", "session_id", "_minute"]
    seen = (views.select("day", "session_id", F.date_trunc("minute", "ts").alias("_minute"), "ts",
                         page_of(F.col("url")).alias("page")))
    in_minute = Window.partitionBy(*minute).orderBy("ts", "page")
    steps = (seen.withColumn("next_page", F.lead("page").over(in_minute))
             .withColumn("_next_ts", F.lead("ts").over(in_minute))
             .withColumn("_first", F.first("page").over(in_minute))
             .where(~(F.col("_next_ts").eqNullSafe(F.col("ts")) & F.col("next_page").eqNullSafe(F.col("page")))))
    last = steps.where(F.col("next_page").isNull()).withColumn(
        "next_page", F.lead("_first").over(Window.partitionBy("day", "session_id").orderBy("_minute")))
    moved = F.col("next_page").isNull() | (F.col("next_page") != F.col("page"))
    return (steps.where(F.col("next_page").isNotNull()).unionByName(last).where(moved)
            .groupBy("day", "page", "next_page").agg(F.count(F.lit(1)).alias("moves")))


def landing_pages(views: DataFrame) -> DataFrame:
    """Sessions that began on each page and those that left after one view: day, page, sessions, bounces.

    A page is a url without its query text, in lower case and without spaces
    around it. A session lands each day on the page of its earliest view; of views at
    one time the page that is smallest as text counts. Each session is reduced to
    its first view and number of views inside every task before the shuffle.
    """
    sessions = (views.select("day", "session_id", F.struct("ts", page_of(F.col("url")).alias("page")).alias("_view"))
                .groupBy("day", "session_id").agg(F.min("_view").alias("_first"), F.count(F.lit(1)).alias("_views")))
    return sessions.groupBy("day", F.col("_first.page").alias("page")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("_views") == 1).alias("bounces"))


def qualified_sessions(views: DataFrame, min_views: int = 2) -> DataFrame:
    """One row per (day, session_id) at its ``min_views``-th view: qualified_at."""
    order = Window.partitionBy("day", "session_id").orderBy("ts", "msg_id")
    return (views.select("day", "session_id", "ts", "msg_id")
            .withColumn("_n", F.row_number().over(order))
            .where(F.col("_n") == min_views)
            .select("day", "session_id", F.col("ts").alias("qualified_at")))


def hourly_uv(qualified: DataFrame) -> DataFrame:
    """Sessions that became non-bounce in each hour: day, hour, uv."""
    return (qualified.groupBy("day", F.hour("qualified_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("uv")))


def hourly_profile(qualified: DataFrame) -> DataFrame:
    """Each day's qualifications as 24 counts in numeric hour order, zeros filled."""
    hour = F.hour("qualified_at")
    slots = [F.count_if(hour == h) for h in range(HOURS)]
    return qualified.groupBy("day").agg(F.array(*slots).cast("array<bigint>").alias("hourly"))


def curve_points(qualified: DataFrame) -> DataFrame:
    """Curve rows with the minute's own count ``n`` kept beside the running ``uv``."""
    per_minute = (qualified.groupBy("day", minute_of(F.col("qualified_at")).alias("minute"))
                  .agg(F.count(F.lit(1)).alias("n"), F.max("qualified_at").alias("_last")))
    so_far = (Window.partitionBy("day").orderBy("minute")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_minute.select(
        "day", "minute", time_title(F.col("minute")).alias("time_title"),
        hours_of_day(F.col("_last")).alias("x"), "n",
        F.sum("n").over(so_far).cast("bigint").alias("uv"))


def uv_curve(qualified: DataFrame) -> DataFrame:
    """Cumulative non-bounce count at every minute holding a qualification.

    Columns: day, minute, time_title (unpadded H:m), x (time of day in hours
    of the minute's latest qualification, 6 places) and uv. The running sum
    is over one day's minutes, at most 1,440 rows per window partition.
    """
    return curve_points(qualified).drop("n")


def latest_uv_point(curve: DataFrame) -> DataFrame:
    """Each day's newest curve point: day, time_title, x, uv."""
    point = F.max_by(F.struct("time_title", "x", "uv"), "minute")
    return curve.groupBy("day").agg(point.alias("_p")).select("day", "_p.*")


def compare_uv_curves(curve: DataFrame, offset_days: int = 1) -> DataFrame:
    """Each day's curve beside the curve ``offset_days`` earlier, by time of day.

    One row per day and minute of day where either day has a point:
    day, time_title, uv, previous_uv. One pass over the curve.
    """
    points = curve.select("day", minute_of_day(F.col("minute")).alias("_mod"), "time_title", "uv")
    both = beside_earlier(points, ["_mod"], ["time_title", "uv"], offset_days)
    return both.select("day", F.coalesce("time_title", "previous_time_title").alias("time_title"),
                       "uv", "previous_uv")


def _chart(points):
    return F.transform(points, lambda p: F.struct(p["time_title"].alias("name"),
                                                  p["x"].alias("x"), p["uv"].alias("y")))


def series_json(curve: DataFrame) -> DataFrame:
    """Each day's curve as one JSON array of ``{name, x, y}`` in minute order."""
    points = F.sort_array(F.collect_list(F.struct("minute", "time_title", "x", "uv")))
    return curve.groupBy("day").agg(F.to_json(_chart(points)).alias("series"))


def day_summary(points: DataFrame) -> DataFrame:
    """Per day, from curve rows with counts (:func:`curve_points`), in one aggregation:
    series (JSON chart points), latest (time_title, x, uv of the newest
    point) and hourly (24 counts in hour order).
    """
    chart = F.sort_array(F.collect_list(F.struct("minute", "time_title", "x", "uv")))
    hour = F.hour("minute")
    slots = [F.sum(F.when(hour == h, F.col("n")).otherwise(F.lit(0))) for h in range(HOURS)]
    return points.groupBy("day").agg(
        F.to_json(_chart(chart)).alias("series"),
        F.max_by(F.struct("time_title", "x", "uv"), "minute").alias("latest"),
        F.array(*slots).cast("array<bigint>").alias("hourly"))


def compose_row_keys(qualified: DataFrame) -> DataFrame:
    """Store keys of each qualification: session, minute, hour and latest keys."""
    day = day_text(F.col("day"))
    return qualified.select(
        "day", "session_id",
        F.concat(day, F.lit("_"), F.col("session_id")).alias("session_key"),
        minute_key(F.col("qualified_at")).alias("minute_key"),
        F.concat(day, F.lit("_hour_"), F.hour("qualified_at").cast("string")).alias("hour_key"),
        F.concat(day, F.lit("_lastest")).alias("latest_key"))


def time_buckets(views: DataFrame) -> DataFrame:
    """Second, minute, day and compact-day keys of each view."""
    return views.select("msg_id", whole_second(F.col("ts")).alias("ts"),
                        minute_of(F.col("ts")).alias("minute"), "day",
                        compact_day(F.col("day")).alias("day_key"))


def time_of_day(views: DataFrame) -> DataFrame:
    """Chart labels of each view: time_title (unpadded H:m) and x (hours)."""
    return views.select("msg_id", "ts", time_title(F.col("ts")).alias("time_title"),
                        hours_of_day(F.col("ts")).alias("x"))
