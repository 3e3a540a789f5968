"""Requests to news sources that allow only so many attempts a day.

Each source has one queue, worked through in order by one task, so its limit holds
whatever runs beside it. Every attempt is stored with its answer. The
stored attempts are the only memory: a later run continues each source's day and
queue from them and never repeats an answered request.

Queues hold no response bodies, and a task keeps only its source's current day.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wirelens.functions.timefeatures import utc_iso_text
from wirelens.tables import Deliveries

REFUSED = 429  # status of a source that wants no more requests that day
ATTEMPTS = T.StructType([T.StructField(name, kind) for name, kind in [
    ("response_id", T.LongType()), ("source", T.StringType()), ("topic", T.StringType()), ("attempt", T.IntegerType()),
    ("attempted_on", T.DateType()), ("status_code", T.IntegerType()), ("body", T.StringType()), ("error", T.StringType())]])
_EPOCH = dt.date(1970, 1, 1)

#: A queued request (a named tuple) and the number of this attempt -> status, body, error.
Ask = Callable[[Any, int], tuple[int | None, str | None, str | None]]


def attempts_table(spark: SparkSession, root: str) -> Deliveries:
    return Deliveries(spark, f"{root}/attempts", [])


def open_queues(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Unanswered requests with their due day, earlier attempts, and the last day of their source."""
    refused = F.col("status_code").eqNullSafe(REFUSED)
    made = attempts.groupBy("response_id").agg(F.count(F.lit(1)).cast("int").alias("made"), F.bool_and(refused).alias("open"))
    days = attempts.groupBy("source", "attempted_on").agg(
        F.count(F.lit(1)).cast("int").alias("used"), F.bool_or(refused).alias("closed"))
    last = days.groupBy("source").agg(F.max(F.struct(
        F.unix_date("attempted_on").alias("day"), "used", "closed")).alias("last"))
    due = F.unix_date(F.to_date(F.substring(utc_iso_text("requested_at"), 1, 10)))
    return (requests.withColumn("due", due).join(made, "response_id", "left").where(F.coalesce("open", F.lit(True)))
            .join(last, "source", "left")
            .select(*requests.columns, "due", F.coalesce("made", F.lit(0)).alias("made"),
                    F.coalesce("last.day", F.lit(-1)).alias("last_day"), F.coalesce("last.used", F.lit(0)).alias("last_used"),
                    F.coalesce("last.closed", F.lit(False)).alias("last_closed")))


def work_queues(queued: DataFrame, ask: Ask, daily_limit: int, today: dt.date | None = None) -> DataFrame:
    """Make the queued requests of each source in order, each on the first day with an attempt left.

    A refusal ends the source's day, and its request comes first on the next one. With ``today``
    only this day's attempts are made and the rest stays queued; without it days pass as the queues
    need them, as in a replay.
    """
    now = (today - _EPOCH).days if today else None

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, day, used = object(), 0, 0
        for batch in batches:
            out = []
            for request in batch.itertuples(index=False):
                if request.source != source:
                    source, day = request.source, request.last_day
                    used = daily_limit if request.last_closed else request.last_used
                first = max(request.due, now or 0)
                if first > day:
                    day, used = first, 0
                attempt, waiting = request.made, True
                while waiting:
                    if used >= daily_limit:
                        day, used = day + 1, 0
                    if now is not None and day > now:
                        break
                    attempt, used = attempt + 1, used + 1
                    status, body, error = ask(request, attempt)
                    out.append((request.response_id, source, request.topic, attempt, _EPOCH + dt.timedelta(day),
                                status, body, error))
                    waiting = status == REFUSED
                    if waiting:
                        used = daily_limit
            yield pd.DataFrame(out, columns=ATTEMPTS.fieldNames()).astype({"status_code": "Int32"})

    return (queued.repartition("source").sortWithinPartitions("source", F.desc("made"), "requested_at", "response_id")
            .mapInPandas(work, ATTEMPTS))


def make_requests(requests: DataFrame, ask: Ask, root: str, daily_limit: int, today: dt.date | None = None,
                  answers: DataFrame | None = None) -> int:
    """Make all unanswered ``requests`` within the limit, store every attempt below ``root``, and count them.

    ``requests`` need ``response_id`` (unique), ``source``, ``topic`` and ``requested_at``, and
    whatever else ``ask`` reads. They are made and stored month by month of their due
    dates, so a stop costs one month's work at most. Live runs pass
    ``today``. If a task is lost, the requests it had made are made again.
    ``answers`` (``response_id``, ``body``, ``error``) hold recorded bodies of first attempts, which then
    bypass the queues.
    """
    if daily_limit < 1:
        raise ValueError("daily_limit must be at least 1")
    store = attempts_table(requests.sparkSession, root)
    month = F.substring(utc_iso_text("requested_at"), 1, 7)
    waiting = open_queues(requests, store.read(ATTEMPTS))
    added = 0
    for (name,) in sorted(waiting.select(month).distinct().collect()):
        attempts = work_queues(open_queues(requests.where(month == name), store.read(ATTEMPTS)), ask, daily_limit, today)
        if answers is not None:
            recorded = answers.select("response_id", F.lit(1).alias("attempt"), "body", "error")
            attempts = attempts.drop("body", "error").join(recorded, ["response_id", "attempt"], "left")
        added += store.add(uuid.uuid4().hex, attempts.select(*ATTEMPTS.fieldNames()))
    return added


def answered_requests(attempts: DataFrame) -> DataFrame:
    """Per request: the days of its first and last attempt, and their number. Refused ones have no last day yet."""
    answered = ~F.col("status_code").eqNullSafe(REFUSED)
    return attempts.groupBy("response_id", "source", "topic").agg(
        F.min("attempted_on").alias("first_attempt_on"), F.max(F.when(answered, F.col("attempted_on"))).alias("answered_on"),
        F.count(F.lit(1)).cast("int").alias("attempts"))
