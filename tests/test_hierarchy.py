"""Hand-worked hierarchy cases: validation, repair, labels, names and the fixpoint."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estatekit.operators import hierarchy as H
from estatekit.operators import quality as Q

RAW = [
    ("E1", "B1", "H1", "Alpha", "s1", "D1", "T1"),
    ("E1", "B2", "H2", "Beta", "s2", "D2", "T2"),
    ("E2", "B2", "H1", "Alpha", "s3", "D1", "T2"),
    ("E3", "B3", "H3", "其他", "s4", "D1", "T1"),
    ("E4", "B4", "H4", "其他", "s5", "D3", None),
    ("E5", "B5", None, "Beta", "s6", "D3", None),
]
SCHEMA = "centaest string, centabldg string, hma_code string, hma string, street string, district string, terr string"


def _raw(spark, rows=RAW):
    # Codes are stored fixed-width in the source, padded with spaces.
    padded = [(r[0] + " " * 3, r[1] + " " * 3) + r[2:] for r in rows]
    return spark.createDataFrame(padded, SCHEMA)


def test_violations_of_each_rule(spark):
    snap = H.stage_snapshot(_raw(spark))
    found = {r.name: sorted(tuple(x) for x in Q.rule_violations(snap, r).collect()) for r in Q.hierarchy_rules()}
    assert found == {
        "dist_terr": [("D1",)], "hma_terr": [("Alpha", "D1")], "hma_dist": [("Beta",)],
        "est_terr": [("E1",)], "est_dist": [("E1",)], "est_hma": [("E1",)], "bldg_est": [("B2",)],
    }


def test_validation_report_runs_every_rule(spark):
    rows = H.stage_snapshot(_raw(spark))
    report = {r["rule"]: r for r in Q.validation_report(rows, Q.hierarchy_rules()).collect()}
    assert len(report) == 7
    assert all(r["violations"] == 1 and not r["passed"] and not r["all_passed"] for r in report.values())
    clean = H.stage_snapshot(_raw(spark, [RAW[0]]))
    assert all(r["passed"] and r["all_passed"] for r in Q.validation_report(clean, Q.hierarchy_rules()).collect())
    details = Q.violation_details(rows, Q.hierarchy_rules()).collect()
    assert ("hma_terr", "Alpha | D1") in {(d["rule"], d["child_key"]) for d in details}


def test_repair_chains_greatest_parents(spark):
    out = Counter(tuple(r) for r in H.repair_hierarchy(H.stage_snapshot(_raw(spark))).collect())
    assert out == Counter([
        ("E1", "B1", "H2", "Beta", "s1", "D2", "T2"),
        ("E2", "B2", "H1", "Alpha", "s2", "D1", "T2"),
        ("E2", "B2", "H1", "Alpha", "s3", "D1", "T2"),
        ("E3", "B3", "H3", "其他", "s4", "D1", "T2"),
        ("E4", "B4", "H4", "其他", "s5", "D3", None),
    ])


def test_changes_of_each_raw_row(spark):
    out = {(r.centabldg, r.centaest): tuple(r)[2:] for r in H.hierarchy_changes(H.stage_snapshot(_raw(spark))).collect()}
    assert len(out) == len(RAW)
    assert out["B1", "E1"] == ("E1", False, "H1", "H2", True, "D1", "D2", True, "T1", "T2", True, False)
    assert out["B4", "E4"] == ("E4", False, "H4", "H4", False, "D3", "D3", False, None, None, False, False)
    assert out["B5", "E5"] == ("E5", False, None, None, False, "D3", None, True, None, None, False, True)


def test_code_with_two_names_doubles_rows(spark):
    rows = [("E1", "B1", "H1", "Alpha", "s1", "D1", "T1"), ("E1", "B1", "H1", "Alpha ", "s1", "D1", "T1")]
    out = H.repair_hierarchy(H.stage_snapshot(_raw(spark, rows))).collect()
    assert sorted(r["hma"] for r in out) == ["Alpha", "Alpha", "Alpha ", "Alpha "]


def test_labels(spark):
    rows = [("", "Alpha", "D1"), ("   ", "Alpha", "D1"), ("未劃分", "Alpha", "D1"), ("Main St", "其他", "D1"),
            ("Main St", "Alpha", "D1"), (None, "Alpha", "D1"), ("Main St", "其他區", "D1"), ("", "Alpha", None)]
    df = spark.createDataFrame(rows, "street string, hma string, district string")
    got = {(r["street"], r["hma"], r["district"]): (r["street_label"], r["hma_label"])
           for r in H.dimension_labels(df).collect()}
    assert got[("", "Alpha", "D1")] == ("未劃分(D1)", "Alpha")
    assert got[("   ", "Alpha", "D1")] == ("未劃分(D1)", "Alpha")
    assert got[("未劃分", "Alpha", "D1")] == ("未劃分(D1)", "Alpha")
    assert got[("Main St", "其他", "D1")] == ("其他(D1)", "其他(D1)")
    assert got[("Main St", "Alpha", "D1")] == ("Alpha", "Alpha")
    assert got[(None, "Alpha", "D1")] == ("Alpha", "Alpha")
    assert got[("Main St", "其他區", "D1")] == ("其他區", "其他區")
    assert got[("", "Alpha", None)] == (None, "Alpha")


def test_estate_names(spark):
    b = spark.createDataFrame([("B1", "E1", " 一期 ", " Park "), ("B2", "E2", "", ""), ("B3", "E3", None, None),
                               ("B4", "E4", "\t期", "　II")],
                              "centabldg string, centaest string, c_phase string, e_phase string")
    e = spark.createDataFrame([("E1", "海景", " II "), ("E2", "花園", "Park"), ("E3", "苑", "Court"),
                               ("E4", "閣", "Tower")], "centaest string, c_estate string, e_estate string")
    got = {r["centabldg"]: (r["EstateChName"], r["EstateEnName"]) for r in H.estate_names(b, e).collect()}
    assert got["B1"] == ("海景一期", "II Park")
    assert got["B2"] == ("花園", "Park ")
    assert got["B3"] == (None, None)
    assert got["B4"] == ("閣\t期", "Tower 　II")


def test_flatten_and_dropped_units(spark):
    snap = H.stage_snapshot(_raw(spark))
    repaired = H.repair_hierarchy(snap)
    units = spark.createDataFrame([("U1", "B1", " 3 ", "A"), ("U2", "B2", "G", "B"), ("U3", None, "1", "C"),
                                   ("U4", "B9", "1", "D"), ("U5", "B5", "1", "E"), ("U6", "B6", "1", "F")],
                                  "cuntcode string, centabldg string, y_axis string, x_axis string")
    buildings = spark.createDataFrame([("B1", "E1", "c1", " 樓 ", "Tower ", "", ""),
                                       ("B2", "E2", "c2", "閣", "Court", "一期", "Phase 1"),
                                       ("B5", "E5", "c5", "座", "Block", None, None),
                                       ("B6", "E1", "c6", "座", "Block", None, None)],
                                      "centabldg string, centaest string, cblgcode string, c_property string, "
                                      "e_property string, c_phase string, e_phase string")
    estates = spark.createDataFrame([("E1", "e1", "海", "Sea"), ("E2", "e2", "山", "Hill")],
                                    "centaest string, cestcode string, c_estate string, e_estate string")
    dim = H.flatten_hierarchy(units, buildings, estates, repaired).collect()
    assert sorted(r["cuntcode"] for r in dim) == ["U1", "U2", "U2"]
    u1 = next(r for r in dim if r["cuntcode"] == "U1")
    assert (u1["Floor"], u1["BuildingChName"], u1["EstateEnName"], u1["HMA"], u1["Street"]) == \
        ("3", "樓", "Sea ", "Beta", "Beta")
    u2 = next(r for r in dim if r["cuntcode"] == "U2")
    assert u2["EstateEnName"] == "Hill Phase 1" and u2["HMA"] == "Alpha"
    dropped = {r["cuntcode"]: r["reason"] for r in H.units_dropped(units, buildings, estates, repaired).collect()}
    assert dropped == {"U6": "no_hierarchy", "U3": "no_building", "U4": "no_building", "U5": "no_estate"}
    dup = Q.unique_key_violations(H.flatten_hierarchy(units, buildings, estates, repaired), ["cuntcode"]).collect()
    assert [(r["cuntcode"], r["copies"]) for r in dup] == [("U2", 2)]


def _order(t):
    return tuple((x is None, x or "") for x in t)


def _brute_violations(rows, child_idx, parent_idx):
    parents = {}
    for r in rows:
        if r[parent_idx] is not None:
            parents.setdefault(tuple(r[i] for i in child_idx), set()).add(r[parent_idx])
    return sorted((k for k, v in parents.items() if len(v) > 1), key=_order)


codes = st.sampled_from(["A", "B", "C", None])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(codes, codes, codes), min_size=0, max_size=25))
def test_violations_equal_distinct_count(spark, rows):
    df = spark.createDataFrame(rows, "c1 string, c2 string, p string")
    got = sorted((tuple(r) for r in Q.dependency_violations(df, ["c1", "c2"], "p").collect()), key=_order)
    assert got == _brute_violations(rows, (0, 1), 2)


def test_fixpoint_stops_when_stable(spark):
    rows = [("E1", "B1", "H1", "Alpha", "s1", "D1", "T1"), ("E2", "B1", "H2", "Beta", "s2", "D2", "T2")]
    out = H.repair_until_stable(H.stage_snapshot(_raw(spark, rows))).collect()
    assert {r["rounds"] for r in out} == {2}
    assert sorted((r["centaest"], r["street"]) for r in out) == [("E2", "s1"), ("E2", "s2")]
    two_names = [("E1", "B1", "H1", "Alpha", "s1", "D1", "T1"), ("E1", "B1", "H1", "Alpha ", "s1", "D1", "T1")]
    grown = H.repair_until_stable(H.stage_snapshot(_raw(spark, two_names)), max_rounds=3).collect()
    assert len(grown) == 2 * 2 ** 3 and {r["rounds"] for r in grown} == {3}


def test_copies_of_few_rows_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(H, "COPIES_PER_BLOCK", 10)
    monkeypatch.setattr(H, "COPIES_PER_TASK", 32)
    names = [("E1", "B1", "H1", name, "s1", "D1", "T1") for name in ("Alpha", "Alpha ", "Beta", None)]
    grown = H.repair_until_stable(H.stage_snapshot(_raw(spark, names)), max_rounds=3)
    assert sorted(grown.groupBy("hma").count().collect(), key=lambda r: r["hma"] or "") == [
        (None, 64), ("Alpha", 64), ("Alpha ", 64), ("Beta", 64)]
    sizes = [r["count"] for r in grown.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert len(sizes) == 8 and max(sizes) <= 64
