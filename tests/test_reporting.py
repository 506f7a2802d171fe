"""Weekly metrics on hand-worked rows; approximations against exact answers; the forecast."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from estatekit.operators import reporting as R
from estatekit.plans import weekly_report as W

SCHEMA = ("activity_id bigint, post_id bigint, cuntcode string, district string, activity_ts timestamp_ntz, "
          "hits bigint, channel string, loaded_at timestamp_ntz")


def _row(aid, post, day, hits, district="D1", channel="web", unit="U1"):
    ts = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    return (aid, post, unit, district, ts, hits, channel, ts + dt.timedelta(hours=1))


def test_weekly_metrics_hand_worked(spark):
    rows = [_row(1, 1, 0, 3), _row(2, 1, 6, 1), _row(3, 2, 6, 0), _row(3, 2, 6, 0), _row(4, 1, 7, 5),
            _row(5, 3, 7, None, district="D1  "), _row(6, 4, 8, None, district=None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["district"], r["week"]): (r["ads"], r["hits"], r["hit_rate"]) for r in R.weekly_metrics(df).collect()}
    assert got == {("D1", dt.date(2024, 1, 1)): (2, 4, 2.0), ("D1", dt.date(2024, 1, 8)): (2, 5, 2.5),
                   (None, dt.date(2024, 1, 8)): (1, 0, 0.0)}
    wow = {(r["district"], r["week"]): (r["prev_ads"], r["ads_change"])
           for r in R.week_over_week_change(R.weekly_metrics(df)).collect()}
    assert wow[("D1", dt.date(2024, 1, 8))] == (2, 0) and wow[("D1", dt.date(2024, 1, 1))] == (None, None)


def test_top_posts_ties_and_limit(spark):
    rows = [_row(i, p, 0, h) for i, (p, h) in enumerate([(1, 5), (2, 5), (3, 7), (4, 1), (5, 0), (6, 9), (7, 2)])]
    top = R.top_posts_by_hits(spark.createDataFrame(rows, SCHEMA)).orderBy("rank").collect()
    assert [(r["rank"], r["post_id"]) for r in top] == [(1, 6), (2, 3), (3, 1), (4, 2), (5, 7)]


def test_approximations_are_close(spark):
    rnd = random.Random(7)
    rows = [_row(i, rnd.randrange(50), rnd.randrange(21), rnd.randrange(100), district=f"D{rnd.randrange(3)}",
                 unit=f"U{rnd.randrange(3000)}") for i in range(20000)]
    df = spark.createDataFrame(rows, SCHEMA)
    exact = {}
    for r in rows:
        exact.setdefault((r[3], dt.date(2024, 1, 1) + dt.timedelta(days=7 * ((r[4] - dt.datetime(2024, 1, 1)).days // 7))),
                         set()).add(r[2])
    approx = {(r["district"], r["week"]): r["approx_units"] for r in R.approx_weekly_reach(df).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())
    for r in R.hits_quantiles(df).collect():
        vals = sorted(x[5] for x in rows if x[3] == r["district"])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


def test_forecast_matches_least_squares(spark):
    weeks = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(6)]
    hits = {"D1": [10, 12, 15, 15, 19, 21], "D2": [None, None, 4, 0, 8, None]}
    metrics = spark.createDataFrame(
        [(d, w, 1, h, float(h)) for d, hs in hits.items() for w, h in zip(weeks, hs) if h is not None],
        "district string, week date, ads bigint, hits bigint, hit_rate double")
    got = {r["district"]: r for r in R.weekly_hits_forecast(metrics).collect()}
    x = np.arange(6)
    slope, intercept = np.polyfit(x, hits["D1"], 1)
    assert abs(got["D1"]["forecast_hits"] - (intercept + slope * 6)) < 1e-9
    assert got["D1"]["forecast_week"] == dt.date(2024, 2, 12)
    series = [4, 0, 8, 0]  # the missing last week counts as no hits
    slope, intercept = np.polyfit(np.arange(4), series, 1)
    assert abs(got["D2"]["forecast_hits"] - max(0.0, intercept + slope * 4)) < 1e-9
    assert got["D2"]["weeks_used"] == 4


def test_held_out_week_beats_mean_on_trend(spark):
    rnd = random.Random(3)
    weeks = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(13)]
    rows, truth = [], {}
    for d in range(5):
        series = [100 + 10 * d + 8 * i + rnd.randint(-3, 3) for i in range(13)]
        truth[f"D{d}"] = series[-1]
        rows += [(f"D{d}", w, 1, h, float(h)) for w, h in zip(weeks[:-1], series[:-1])]
    metrics = spark.createDataFrame(rows, "district string, week date, ads bigint, hits bigint, hit_rate double")
    fc = {r["district"]: r["forecast_hits"] for r in R.weekly_hits_forecast(metrics).collect()}
    err = np.mean([abs(fc[d] - truth[d]) for d in truth])
    mean_err = np.mean([abs(np.mean([h for dd, _, _, h, _ in rows if dd == d]) - truth[d]) for d in truth])
    assert err < 5 and err < mean_err / 5


DIMENSION = "cuntcode string, Territory string, District string, HMA string, Street string, cestcode string"


def test_drilldown_counts_a_unit_once_in_each_of_its_groups(spark):
    # U1 lies in two districts of one territory and is listed twice in the first; U2's district is unknown.
    dimension = spark.createDataFrame(
        [("U1", "T", "D1", "A", "S", "e"), ("U1", "T", "D1", "A", "S", "e"), ("U1", "T", "D2", "A", "S", "e"),
         ("U2", "T", None, "A", "S", "e")], DIMENSION)
    rows = [_row(1, 1, 0, 3), _row(1, 1, 0, 3), _row(2, 1, 1, 2), _row(3, 1, 1, 5, unit="U2"), _row(4, 2, 1, None, unit="U2"),
            _row(5, 9, 1, 7, unit="elsewhere")]
    got = R.advertising_drilldown(spark.createDataFrame(rows, SCHEMA), dimension)
    counts = {(r["level"], r["Territory"], r["District"]): (r["ads"], r["units"], r["hits"], r["hit_rate"])
              for r in got.where("level < 3").collect()}
    assert counts == {(0, None, None): (3, 3, 17, 17 / 3), (1, "T", None): (2, 2, 10, 5.0),
                      (2, "T", "D1"): (1, 1, 5, 5.0), (2, "T", "D2"): (1, 1, 5, 5.0), (2, "T", None): (2, 1, 5, 2.5)}
    assert got.where("level = 5").count() == 3


def test_drilldown_of_nothing_is_empty(spark):
    nothing = R.advertising_drilldown(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], DIMENSION))
    assert nothing.count() == 0


def test_history_appends_each_load_once(spark, tmp_path):
    folder = str(tmp_path)
    loaded = lambda row, day: (*row[:-1], dt.datetime(2024, 1, day, 12))
    late = loaded(_row(3, 2, 0, 4), 20)
    rows = [loaded(_row(1, 1, 0, 3), 2), loaded(_row(2, 1, 1, 1), 3), late, late, loaded(_row(4, 1, 15, 2), 20)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/post_activity.parquet")

    def history(until=None):
        found = W.weekly_metrics_history(spark, folder, until)
        assert dict(found.dtypes)["load_date"] == "date"
        return sorted((r["load_date"].day, r["week"].day, r["ads"], r["hits"]) for r in found.collect())

    first = history(until=dt.date(2024, 1, 10))
    assert first == [(2, 1, 1, 3), (3, 1, 1, 4)]
    # The late row adds a second advertisement to the first week, whose earlier rows stay.
    assert history() == first + [(20, 1, 2, 8), (20, 15, 1, 2)]
    assert history() == first + [(20, 1, 2, 8), (20, 15, 1, 2)]


def test_last_history_row_equals_the_weekly_metrics(spark, sf_dir):
    history = W.weekly_metrics_history(spark, sf_dir).collect()
    last = {}
    for r in sorted(history, key=lambda r: r["load_date"]):
        assert r["ads"] >= last.get((r["district"], r["week"]), (0,))[0]
        last[r["district"], r["week"]] = (r["ads"], r["hits"], r["hit_rate"])
    assert last == {(r["district"], r["week"]): (r["ads"], r["hits"], r["hit_rate"])
                    for r in W.weekly_metrics(spark, sf_dir).collect()}


def test_ageing_counts_quiet_advertisements(spark):
    rows = [_row(1, 1, 0, 4), _row(2, 2, 6, None), _row(2, 2, 6, None), _row(3, 1, 14, 2), _row(4, 3, 14, 1)]
    got = sorted(tuple(r) for r in R.advertisement_ageing(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(dt.date(2024, 1, 1), 0, 2, 2, 1.0, 4, 2.0), (dt.date(2024, 1, 1), 2, 2, 1, 0.5, 2, 1.0),
                   (dt.date(2024, 1, 15), 0, 1, 1, 1.0, 1, 1.0)]
