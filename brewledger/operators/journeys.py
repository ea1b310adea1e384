"""Users who take given steps in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JOURNEY = ("signup", "view", "click", "purchase")


def completed_journeys(events: DataFrame, steps: Sequence[str] = JOURNEY, stop: str = "error") -> DataFrame:
    """user_id, journeys and first_completed_at of every user who took all `steps` in order.

    A user waits for one step at a time; other events change nothing, but `stop` sends the user back to
    the first.  Events follow each other by ts, event_id and event_type; repeated rows count once, and
    rows without user, time or type not at all.

    A day of a user is folded on its own, for every step that the user may be waiting for
    when it begins; the days are then chained.  So a busy user's events never meet in one task.
    """
    steps = list(steps)
    ts_type = dict(events.dtypes)["ts"]
    never = F.lit(None).cast(ts_type)

    def state(waiting: Column, journeys: Column, first: Column) -> Column:
        return F.struct(waiting.cast("int").alias("waiting"), journeys.cast("bigint").alias("journeys"), first.alias("first"))

    def follow(was: Column, event: Column) -> Column:
        taken = F.array(*[F.lit(s) for s in steps])[was["waiting"]] == event["event_type"]
        done = taken & (was["waiting"] == len(steps) - 1)
        waiting = F.when(done | (~taken & (event["event_type"] == stop)), 0).when(taken, was["waiting"] + 1).otherwise(was["waiting"])
        return state(waiting, was["journeys"] + done.cast("int"), F.coalesce(was["first"], F.when(done, event["ts"])))

    told = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*steps, stop))
    days = told.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.array_sort(F.collect_set(F.struct("ts", "event_id", "event_type"))).alias("events")
    )
    begun = F.array(*[state(F.lit(i), F.lit(0), never) for i in range(len(steps))])
    folded = days.select(
        "user_id", "day", F.aggregate("events", begun, lambda all_states, event: F.transform(all_states, lambda s: follow(s, event))).alias("ends")
    )

    def chain(was: Column, day: Column) -> Column:
        now = day["ends"][was["waiting"]]
        return state(now["waiting"], was["journeys"] + now["journeys"], F.coalesce(was["first"], now["first"]))

    users = folded.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("day", "ends"))).alias("days"))
    return (
        users.select("user_id", F.aggregate("days", state(F.lit(0), F.lit(0), never), chain).alias("end"))
        .where("end.journeys > 0")
        .select("user_id", "end.journeys", F.col("end.first").alias("first_completed_at"))
    )
