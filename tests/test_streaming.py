"""Streaming jobs on small deliveries: late rows, re-deliveries and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

from estatekit.operators import attribution as A
from estatekit.operators import reporting as R
from estatekit.streaming import activity as SA
from estatekit.streaming import attribution as SF

ACTIVITY = ("activity_id bigint, post_id bigint, cuntcode string, district string, activity_ts timestamp_ntz, "
            "hits bigint, channel string, loaded_at timestamp_ntz")
EVENTS = ("event_id bigint, cuntcode string, form_type int, agent_no string, obtained_at timestamp_ntz, "
          "recorded_at timestamp_ntz")
T0 = dt.datetime(2024, 1, 1)


def _deliver(spark, rows, schema, folder, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/d{i:03d}")
    time.sleep(0.01)


def _activity(aid, post, day, hits, delay_days):
    ts = T0 + dt.timedelta(days=day)
    return (aid, post, "U1", "D1", ts, hits, "web", ts + dt.timedelta(days=delay_days))


def test_weekly_metrics_stream_counts_each_activity_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    deliveries = [
        [_activity(1, 1, 0, 3, 0), _activity(2, 2, 1, 1, 0)],
        [_activity(1, 1, 0, 3, 0), _activity(3, 1, 40, 2, 0)],
        [_activity(4, 3, 6, 7, 35), _activity(2, 2, 1, 1, 0)],
    ]
    for i, rows in enumerate(deliveries):
        _deliver(spark, rows, ACTIVITY, f"{root}/in", i)
    stream = spark.readStream.schema(ACTIVITY).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    SA.start_weekly_metrics(stream, f"{root}/partials", f"{root}/ckpt").awaitTermination()
    got = {(r["district"], r["week"]): (r["ads"], r["hits"])
           for r in SA.weekly_metrics_from_partials(spark, f"{root}/partials").collect()}
    everything = spark.createDataFrame([r for d in deliveries for r in d], ACTIVITY)
    expected = {(r["district"], r["week"]): (r["ads"], r["hits"]) for r in R.weekly_metrics(everything).collect()}
    assert got == expected
    # A restart with new files continues from the checkpoint without counting old rows again.
    _deliver(spark, [_activity(5, 1, 41, 4, 0), _activity(3, 1, 40, 2, 0)], ACTIVITY, f"{root}/in", 9)
    stream = spark.readStream.schema(ACTIVITY).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    SA.start_weekly_metrics(stream, f"{root}/partials", f"{root}/ckpt").awaitTermination()
    after = {(r["district"], r["week"]): (r["ads"], r["hits"])
             for r in SA.weekly_metrics_from_partials(spark, f"{root}/partials").collect()}
    assert after[("D1", dt.date(2024, 2, 5))] == (1, 6)


def test_dedup_stream_writes_each_activity_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    for i, rows in enumerate([[_activity(1, 1, 0, 3, 0)], [_activity(1, 1, 0, 3, 0), _activity(2, 1, 2, 1, 0)]]):
        _deliver(spark, rows, ACTIVITY, f"{root}/in", i)
    stream = spark.readStream.schema(ACTIVITY).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    SA.start_activity_dedup(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    out = SA.stored_activity(spark, f"{root}/out")
    assert sorted(r["activity_id"] for r in out.collect()) == [1, 2]
    assert dict(out.dtypes)["activity_ts"] == "timestamp_ntz"


def test_dedup_stream_keeps_rows_of_any_lateness(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    late = _activity(3, 1, 0, 5, 92)

    def run():
        stream = spark.readStream.schema(ACTIVITY).option("recursiveFileLookup", "true") \
            .option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
        SA.start_activity_dedup(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()

    for i, rows in enumerate([[_activity(1, 1, 91, 3, 0)], [late]]):
        _deliver(spark, rows, ACTIVITY, f"{root}/in", i)
    run()
    _deliver(spark, [late, _activity(1, 1, 91, 3, 0)], ACTIVITY, f"{root}/in", 8)
    run()
    assert sorted(r["activity_id"] for r in SA.stored_activity(spark, f"{root}/out").collect()) == [1, 3]
    # A batch compares its rows with stored dates only, so the table has a folder for each.
    dates = SA.stored_activity(spark, f"{root}/out", batches=True).where("activity_date = '2024-01-01'")
    assert "PartitionFilters: [isnotnull(activity_date" in dates._jdf.queryExecution().toString()
    assert [r["activity_id"] for r in dates.collect()] == [3]


def test_first_agent_stream_late_earlier_event_wins(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    def d(n):
        return T0 + dt.timedelta(days=n)

    deliveries = [
        [(1, "U1", 3, "a2", d(5), d(5)), (2, "U2", 5, "b1", d(1), d(1))],
        [(3, "U1", 3, "a1", d(2), d(9)), (1, "U1", 3, "a2", d(5), d(5))],
        [(4, "U1", 5, "c1", d(3), d(10)), (5, "U1", 3, "a0", d(2), d(11))],
    ]
    for i, rows in enumerate(deliveries):
        _deliver(spark, rows, EVENTS, f"{root}/in", i)
    stream = spark.readStream.schema(EVENTS).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    SF.start_first_agents(stream, f"{root}/log", f"{root}/ckpt").awaitTermination()
    got = {r["cuntcode"]: (r["FirstForm3AgentNo"], r["FirstForm5AgentNo"])
           for r in SF.first_agents_from_log(spark, f"{root}/log").collect()}
    batch = spark.createDataFrame([r for x in deliveries for r in x], EVENTS)
    expected = {r["cuntcode"]: (r["FirstForm3AgentNo"], r["FirstForm5AgentNo"])
                for r in A.first_agent_per_unit(batch).collect()}
    assert got == expected == {"U1": ("a0", "c1"), "U2": (None, "b1")}
