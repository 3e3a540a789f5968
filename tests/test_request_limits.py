"""Daily limits per source, on made-up requests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from wirelens.plans.ingest import recorded_outcome
from wirelens.session import job_folder
from wirelens.sources import limits

START = dt.datetime(2026, 6, 28, 12)
# (id, source, days after START, recorded status): a busy source with refusals, and a quiet one.
REQUESTS = [(i, "busy", i // 5, 429 if i % 4 == 1 else 200) for i in range(20)] + [
    (100, "quiet", 0, None), (101, "quiet", 9, 429), (102, "quiet", 9, 500)]


def made(spark, limit, runs):
    root = job_folder(spark, "test_limits")
    rows = [(i, source, "gold", START + dt.timedelta(days), status) for i, source, days, status in REQUESTS]
    requests = spark.createDataFrame(rows, "response_id long, source string, topic string, requested_at timestamp, status_code int")
    added = [limits.make_requests(requests, recorded_outcome, root, limit, today) for today in runs]
    return limits.attempts_table(spark, root).read(limits.ATTEMPTS), added


def worked_by_hand(limit):
    """Day of each attempt, found by going through the days one by one."""
    attempts = set()
    for name in ("busy", "quiet"):
        queue = [(i, days, status) for i, source, days, status in REQUESTS if source == name]
        repeated, day = False, 0
        while queue:
            for _ in range(limit):
                if not queue or queue[0][1] > day:
                    break
                i, _, status = queue[0]
                attempts.add((i, 2 if repeated else 1, (START + dt.timedelta(day)).date()))
                if status == 429 and not repeated:
                    repeated = True
                    break
                queue, repeated = queue[1:], False
            day += 1
    return attempts


def test_limit_holds_and_refusals_end_the_day(spark):
    for limit in (1, 3):
        attempts, added = made(spark, limit, [None, None])
        rows = attempts.collect()
        assert {(r.response_id, r.attempt, r.attempted_on) for r in rows} == worked_by_hand(limit)
        assert added == [len(rows), 0]  # a repeated run asks for nothing
        assert max(Counter((r.source, r.attempted_on) for r in rows).values()) <= limit


def test_daily_runs_continue_each_other(spark):
    days = [(START + dt.timedelta(d)).date() for d in (0, 0, *range(1, 12))]
    attempts, added = made(spark, 3, days)
    assert {(r.response_id, r.attempt, r.attempted_on) for r in attempts.collect()} == worked_by_hand(3)
    assert added[0] > 0 and added[1] == 0 and sum(added) == attempts.count()
