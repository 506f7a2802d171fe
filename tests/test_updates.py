"""The compliance update on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from estatekit.operators import updates as U

S = "\r\r拍攝日期: 2018-03-04\r廣告日期: 2018-05-06"
VIDEO_SCHEMA = ("video_id string, menu_id bigint, type int, code string, shoot_date date, "
                "video_title string, video_description string")


def _video(vid, menu=1, type_=0, code="c", shoot=dt.date(2018, 3, 4), desc="D"):
    return (vid, menu, type_, code, shoot, "T", desc)


def test_update_cases(spark):
    videos = spark.createDataFrame([
        _video("once"), _video("twice"), _video("no_shoot", shoot=None), _video("unlisted"),
        _video("type1", type_=1), _video("blank", code="  "), _video("nullcode", code=None),
        _video("nomenu", menu=99), _video("nulldesc", desc=None)], VIDEO_SCHEMA)
    menu = spark.createDataFrame([(1, dt.date(2018, 5, 6))], "menu_id bigint, video_date date")
    changes = spark.createDataFrame([
        (1, "A1", "once"), (3, "A2", "twice"), (2, "A1", "twice"), (4, "A1", "no_shoot"), (5, "A1", "type1"),
        (6, "A1", "blank"), (7, "A1", "nullcode"), (8, "A1", "nomenu"), (9, "A1", "nulldesc")],
        "seq bigint, adv_num string, video_id string")
    out = {r["video_id"]: (r["video_title"], r["video_description"])
           for r in U.update_videos(videos, menu, changes).collect()}
    assert out["once"] == ("T (物業編號: A1)", "D" + S)
    assert out["twice"] == ("T (物業編號: A1) (物業編號: A2)", "D" + S + S)
    assert out["no_shoot"] == ("T (物業編號: A1)", None)
    assert out["nulldesc"] == ("T (物業編號: A1)", None)
    for vid in ("unlisted", "type1", "blank", "nullcode", "nomenu"):
        assert out[vid] == ("T", "D")
    audit = {r["seq"]: r["outcome"] for r in U.video_update_audit(videos, menu, changes).collect()}
    assert audit[1] == "applied" and audit[5] == "ineligible" and audit[6] == "ineligible"
    assert audit[8] == "no_menu"


def test_change_list_by_position(spark):
    sheet = spark.createDataFrame([(1, "b", "AD1", "e", "a", None, "r", "V1"), (2, "b", None, "e", "a", None, "r", "V2"),
                                   (3, "b", "AD3", "e", "a", None, "r", None)],
                                  "s bigint, c1 string, c2 string, c3 string, c4 string, c5 date, c6 string, c7 string")
    ok, rejected = U.read_change_list(sheet)
    assert [tuple(r) for r in ok.collect()] == [(1, "AD1", "V1")]
    assert sorted(r["seq"] for r in rejected.collect()) == [2, 3]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["v1", "v2", "v3", "v9"]), st.sampled_from(["A", "B"])), max_size=8))
def test_update_keeps_rows(spark, listings):
    videos = spark.createDataFrame([_video("v1"), _video("v2", type_=1), _video("v3", menu=None)], VIDEO_SCHEMA)
    menu = spark.createDataFrame([(1, dt.date(2018, 5, 6))], "menu_id bigint, video_date date")
    changes = spark.createDataFrame([(i, a, v) for i, (v, a) in enumerate(listings)],
                                    "seq bigint, adv_num string, video_id string")
    out = {r["video_id"]: r for r in U.update_videos(videos, menu, changes).collect()}
    assert sorted(out) == ["v1", "v2", "v3"]
    assert out["v2"]["video_title"] == "T" and out["v3"]["video_title"] == "T"
    expected = "T" + "".join(f" (物業編號: {a})" for v, a in listings if v == "v1")
    assert out["v1"]["video_title"] == expected


def test_no_description_is_lost_and_gaps_are_listed(spark):
    videos = spark.createDataFrame([
        _video("full"), _video("no_shoot", shoot=None), _video("unlisted"), _video("no_text", desc=None),
        _video("old", desc="D\r\r拍攝日期: 2001-01-01\r廣告日期: 2018-05-06"), _video("type1", type_=1)], VIDEO_SCHEMA)
    menu = spark.createDataFrame([(1, dt.date(2018, 5, 6))], "menu_id bigint, video_date date")
    changes = spark.createDataFrame([(1, "A1", "full"), (2, "A1", "no_shoot"), (3, "A1", "no_text"), (4, "A2", "full")],
                                    "seq bigint, adv_num string, video_id string")
    updated = U.update_videos(videos, menu, changes, keep_on_null=True)
    assert {r["video_id"]: r["video_description"] for r in updated.collect()}["no_shoot"] == "D"
    gaps = {r["video_id"]: tuple(r)[1:5] for r in U.compliance_gaps(updated, menu, changes).collect()}
    assert gaps == {"no_shoot": (True, False, True, True), "unlisted": (False, True, True, True),
                    "no_text": (True, False, True, True), "old": (False, True, True, False)}


def test_long_texts_are_shuffled_once(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        videos = spark.createDataFrame([_video("v")], VIDEO_SCHEMA)
        menu = spark.createDataFrame([(1, dt.date(2018, 5, 6))], "menu_id bigint, video_date date")
        changes = spark.createDataFrame([(1, "A1", "v")], "seq bigint, adv_num string, video_id string")
        plan = U.update_videos(videos, menu, changes)._jdf.queryExecution().executedPlan()
        exchanges = [node for node in _nodes(plan) if node.nodeName() == "Exchange"]
        assert sum("video_description" in node.output().mkString(",") for node in exchanges) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_cleanup_undoes_a_second_update(spark):
    videos = spark.createDataFrame([_video("v"), _video("w", desc=None), _video("x", desc="D\r\nmore" + S + " tail")], VIDEO_SCHEMA)
    menu = spark.createDataFrame([(1, dt.date(2018, 5, 6))], "menu_id bigint, video_date date")
    changes = spark.createDataFrame([(1, "A1", "v"), (2, "A2", "v"), (3, "a1", "v"), (4, "A1", "x")],
                                    "seq bigint, adv_num string, video_id string")
    twice = U.update_videos(U.update_videos(videos, menu, changes), menu, changes)
    got = {r["video_id"]: (r["video_title"], r["video_description"]) for r in U.clean_up_notes(twice).collect()}
    assert got == {"v": ("T (物業編號: A1) (物業編號: A2) (物業編號: a1)", "D" + S), "w": ("T", None),
                   "x": ("T (物業編號: A1)", "D\r\nmore tail" + S)}


def _nodes(plan):
    """All nodes of a physical plan, also below adaptive execution."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    children = plan.children()
    return [plan] + [node for i in range(children.size()) for node in _nodes(children.apply(i))]
