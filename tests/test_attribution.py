"""First agents, advertised units and the scoring feed on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from estatekit.operators import attribution as A

EVENT_SCHEMA = ("event_id bigint, cuntcode string, form_type int, agent_no string, "
                "obtained_at timestamp_ntz, recorded_at timestamp_ntz")
DAY1, DAY2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)


def test_first_agents_and_feed(spark):
    events = spark.createDataFrame([
        (1, "U1", 3, "a2", DAY1, DAY1), (2, "U1", 3, "a1", DAY1, DAY1), (3, "U1", 5, "a3", DAY2, DAY2),
        (4, "U2", 3, "a4", DAY1, DAY1), (5, None, 3, "a5", DAY1, DAY1), (6, "U3", 7, "a6", DAY1, DAY1),
        (6, "U3", 7, "a6", DAY1, DAY1), (7, "U3", 3, None, DAY1, DAY1), (8, "U4", None, "a7", DAY1, DAY1),
        (9, "U9", 3, "a8", DAY1, DAY1), (10, "U1", 5, " ", DAY2, DAY2)], EVENT_SCHEMA)
    firsts = {r["cuntcode"]: (r["FirstForm3AgentNo"], r["FirstForm5AgentNo"])
              for r in A.first_agent_per_unit(events).collect()}
    assert firsts == {"U1": ("a1", " "), "U2": ("a4", None), "U9": ("a8", None)}
    posts = spark.createDataFrame([(1, "U1"), (2, "U1"), (3, "U9"), (4, None)], "post_id bigint, cuntcode string")
    units = spark.createDataFrame([(c, 1, "s", None, None, "k") for c in ("U1", "U2", "U3", "U4")],
                                  "cuntcode string, status_category short, status_category_name string, "
                                  "only_trust_form3_agent_no string, only_trust_form5_agent_no string, "
                                  "key_agent_no string")
    feed = A.agent_feed(A.first_agent_per_unit(events), units, posts).collect()
    assert [(r["cuntcode"], r["FirstForm3AgentNo"], r["KeyAgentNo"]) for r in feed] == [("U1", "a1", "k")]
    quarantine = {r["event_id"]: r["reason"] for r in A.form_event_quarantine(events, units).collect()}
    assert quarantine == {5: "no_unit", 6: "other_form", 7: "no_agent", 8: "no_form", 9: "unknown_unit",
                          10: "no_agent"}
    counts = {r["agent_no"]: tuple(r)[1:] for r in A.agent_first_form_counts(A.first_agent_per_unit(events)).collect()}
    assert counts["a1"] == (1, 0, 0) and counts[" "] == (0, 1, 0)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.sampled_from(["U1", "U2", "U3", None]), max_size=10),
       st.lists(st.sampled_from(["U1", "U2", "U4", None]), max_size=10))
def test_keep_advertised_is_sub_bag(spark, left_units, post_units):
    left = spark.createDataFrame([(i, u) for i, u in enumerate(left_units)], "event_id bigint, cuntcode string")
    posts = spark.createDataFrame([(i, u) for i, u in enumerate(post_units)], "post_id bigint, cuntcode string")
    kept = sorted(r["event_id"] for r in A.keep_advertised(left, posts).collect())
    assert kept == [i for i, u in enumerate(left_units) if u is not None and u in post_units]


UNITS = ("cuntcode string, status_category short, status_category_name string, only_trust_form3_agent_no string, "
         "only_trust_form5_agent_no string, key_agent_no string")
POSTS = "activity_id bigint, post_id bigint, cuntcode string, hits bigint, loaded_at timestamp_ntz"


def test_late_event_with_an_earlier_date_changes_the_feed(spark):
    load = dt.datetime(2024, 1, 10)
    before, after = dt.datetime(2024, 1, 9), dt.datetime(2024, 1, 10)
    events = spark.createDataFrame([
        (1, "U1", 3, "a1", DAY2, before), (2, "U1", 3, "a2", DAY1, after), (2, "U1", 3, "a2", DAY1, after),
        (3, "U2", 3, "b1", DAY1, before), (4, "U2", 3, "b2", DAY2, after),
        (5, "U3", 5, "c1", DAY1, before), (6, "U4", 5, "d1", DAY1, before), (7, "U4", 3, "d2", DAY1, after),
        (8, "gone", 5, "e1", DAY1, after)], EVENT_SCHEMA)
    posts = spark.createDataFrame([(1, 1, "U1", 1, before), (2, 2, "U2", 1, before), (3, 3, "U3", 1, after),
                                   (4, 4, "U4", 1, before), (5, 5, "gone", 1, before)], POSTS)
    units = spark.createDataFrame([(u, 1, "s", None, None, None) for u in ("U1", "U2", "U3", "U4")], UNITS)
    got = {r["cuntcode"]: tuple(r)[1:] for r in A.feed_changes(events, units, posts, load).collect()}
    # U2's later event changes nothing; U3 is newly fed, since it was not advertised before.
    assert got == {"U1": (True, "a1", "a2", None, None), "U3": (False, None, None, None, "c1"),
                   "U4": (True, None, "d2", "d1", "d1")}


def test_scorecard_counts_a_unit_once_whatever_the_roles(spark):
    feed = spark.createDataFrame(
        [("U1", "a", "a", None, "b", "a"), ("U2", "b", None, None, None, "a")],
        "cuntcode string, " + ", ".join(f"{c} string" for c in A.AGENT_ROLES.values()))
    # Advertisement 1 names both units; the first activity is delivered twice.
    posts = spark.createDataFrame([(1, 1, "U1", 4, DAY1), (1, 1, "U1", 4, DAY1), (2, 1, "U2", 1, DAY1),
                                   (3, 2, "U2", None, DAY1), (4, 3, "elsewhere", 9, DAY1)], POSTS)
    got = {r["agent_no"]: tuple(r)[1:] for r in A.agent_scorecard(feed, posts).collect()}
    assert got == {"a": (2, 1, 1, 0, 0, 2, 2, 5, 2.5), "b": (2, 1, 0, 0, 1, 0, 2, 5, 2.5)}


def test_frequent_units_are_spread_by_their_size(spark):
    units = ["hot"] * 800 + [f"U{i}" for i in range(199)] + [None]
    left = spark.createDataFrame(list(enumerate(units)), "event_id bigint, cuntcode string")
    spread = A.unit_spread(left, rows_a_task=100)
    assert spread == {"hot": 8}
    posts = spark.createDataFrame([(1, "hot"), (2, "hot"), (3, "U7")], "post_id bigint, cuntcode string")
    kept = A.keep_advertised(left, posts, spread=spread)
    assert kept.columns == left.columns
    assert sorted(r["event_id"] for r in kept.collect()) == [*range(800), 807]
    assert A.unit_spread(left.limit(0)) == {}


def test_activity_before_the_first_form_is_listed(spark):
    events = spark.createDataFrame([(1, "U1", 3, "a", DAY2, DAY2), (2, "U1", 7, "a", DAY1, DAY1)], EVENT_SCHEMA)
    posts = spark.createDataFrame([(1, 1, "U1", 4, DAY1), (1, 1, "U1", 4, DAY1), (2, 1, "U1", 1, DAY2), (3, 1, "U2", None, DAY2),
                                   (4, 2, "U1", 1, DAY2)],
                                  "activity_id bigint, post_id bigint, cuntcode string, hits bigint, activity_ts timestamp_ntz")
    got = {(r["post_id"], r["cuntcode"]): tuple(r)[2:] for r in A.advertised_without_form(events, posts).collect()}
    assert got == {(1, "U1"): (DAY2, 2, 1, DAY1, DAY1, 4), (1, "U2"): (None, 1, 1, DAY2, DAY2, 0)}


def test_a_flat_under_two_codes_is_settled_as_one(spark):
    units = spark.createDataFrame([("U1", "B1  ", "3", " A"), ("U2", "B1", " 3 ", "A"), ("U3", "B1", "4", "A"),
                                   ("U4", "B1", " ", "A"), ("U5", "B1", "", "A")],
                                  "cuntcode string, centabldg string, y_axis string, x_axis string")
    events = spark.createDataFrame([(1, "U1", 3, "late", DAY2, DAY2), (2, "U2", 3, "early", DAY1, DAY1),
                                    (3, "U3", 5, "x", DAY1, DAY1)], EVENT_SCHEMA)
    posts = spark.createDataFrame([(1, "U1"), (1, "U2"), (1, "U1"), (2, "U1")], "post_id bigint, cuntcode string")
    got = sorted(tuple(r) for r in A.duplicate_flats(units, events, posts).collect())
    assert got == [("U1", "B1", "3", "A", 2, "late", None, "early", None, 2, 2),
                   ("U2", "B1", "3", "A", 2, "early", None, "early", None, 1, 2)]
