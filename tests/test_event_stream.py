"""Streams of events on a few made-up files: lateness, restarts and the edges of time limits."""

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from brewledger.streaming import event_stream

DAY = datetime(2024, 3, 1)
COLUMNS = ["event_id", "ts", "user_id", "event_type"]


def _at(**after) -> datetime:
    return DAY + timedelta(**after)


def _deliver(folder: str, number: int, rows: list[tuple]) -> None:
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("event_id", pa.int64()), ("ts", pa.timestamp("us")), ("user_id", pa.int64()), ("event_type", pa.string())])
    pq.write_table(pa.Table.from_pylist([dict(zip(COLUMNS, r)) for r in rows], schema), f"{folder}/{number}.parquet")
    os.utime(f"{folder}/{number}.parquet", (1_700_000_000 + number,) * 2)


def test_late_events_are_set_aside_and_a_restart_counts_nothing_twice(spark, scratch):
    files = scratch + "/events"
    _deliver(files, 1, [(1, _at(hours=10, minutes=5), 1, "view")] * 2 + [(2, _at(hours=10, minutes=40), 1, "view"), (7, None, 1, "view")])
    _deliver(files, 2, [(3, _at(days=1, hours=10, minutes=59), 1, "view"), (9, _at(hours=11, minutes=30), None, None)])
    count = lambda: {(r.hour_start - DAY) / timedelta(hours=1): (r.events, r.late_events) for r in event_stream.count_hourly_events(spark, files, scratch).collect()}
    assert count() == {10: (2, 0), 11: (1, 0), 34: (1, 0)}
    # The hour from 10 ended less than 24 hours before the latest event, the hour from 9 did not.
    _deliver(files, 3, [(4, _at(hours=10, minutes=10), 1, "view"), (1, _at(hours=10, minutes=5), 1, "view"), (5, _at(hours=9), 1, "view")])
    expected = {9: (0, 1), 10: (3, 0), 11: (1, 0), 34: (1, 0)}
    assert count() == expected
    assert count() == expected


def test_purchases_on_the_edges_of_the_week(spark):
    week, instant = timedelta(days=7), timedelta(microseconds=1)
    signups = [(user, _at(hours=12), user, "signup") for user in range(1, 7)]
    bought = {1: [week], 2: [week + instant], 3: [timedelta(0)], 4: [-instant], 5: [-instant, week + instant]}
    purchases = [(0, _at(hours=12) + after, user, "purchase") for user, times in bought.items() for after in times]
    table = lambda rows: spark.createDataFrame(rows, event_stream.EVENTS_SCHEMA)
    found = event_stream.without_purchase(table(signups * 2), table(purchases)).collect()
    assert sorted(r.user_id for r in found) == [2, 4, 5, 6]


def test_signups_are_reported_when_their_week_is_over(spark, scratch):
    files = scratch + "/events"
    _deliver(files, 1, [(1, _at(), 1, "signup"), (2, _at(), 2, "signup"), (3, _at(days=3), 3, "signup"), (4, _at(days=7), None, "view")])
    find = lambda: sorted(r.event_id for r in event_stream.find_signups_without_purchase(spark, files, scratch).collect())
    assert find() == [1, 2]
    # A purchase that arrives late withdraws a report that was not final yet.
    _deliver(files, 2, [(5, _at(days=2), 2, "purchase"), (6, _at(days=20), 9, "view")])
    assert find() == [1, 3]


def test_purchases_pair_with_errors_of_the_hour_before(spark, scratch):
    hour, instant = timedelta(hours=1), timedelta(microseconds=1)
    error = _at(hours=5, minutes=30)
    times = [error, error + instant, error + hour, error + hour + instant]
    rows = [(10 + i, ts, 1, "purchase") for i, ts in enumerate(times)] + [(1, error, 1, "error"), (2, error, None, "error"), (20, times[1], 2, "purchase")]
    _deliver(scratch + "/events", 1, rows * 2)
    found = event_stream.pair_purchases_with_errors(spark, scratch + "/events", scratch).collect()
    assert sorted((r.error_id, r.purchase_id) for r in found) == [(1, 11), (1, 12)]
