"""Table refresh, declared widths, views and clustered storage, read back."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from estatekit.sources import sinks
from estatekit.sources.jdbc import jdbc_options
from estatekit.sources.sheets import read_change_sheets

COLUMNS = (("code", "VARCHAR(4)"), ("name", "VARCHAR(10)"), ("n", "INT"))


def test_replace_keeps_definition_and_removes_old_rows(spark):
    where = tempfile.mkdtemp(prefix="sink-")
    sinks.ensure_database(spark, "sinktest")
    df1 = spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], "code string, name string, n int")
    df2 = spark.createDataFrame([("c", None, 3)], "code string, name string, n int")
    sinks.replace_table(df1, "sinktest.t", COLUMNS, f"{where}/t")
    sinks.replace_table(df2, "sinktest.t", COLUMNS, f"{where}/t")
    assert [tuple(r) for r in spark.table("sinktest.t").collect()] == [("c", None, 3)]
    sinks.replace_table(df2, "sinktest.t", COLUMNS, f"{where}/t")
    assert spark.table("sinktest.t").count() == 1
    sinks.append_table(df1, "sinktest.t", COLUMNS, f"{where}/t")
    assert spark.table("sinktest.t").count() == 3


def test_declared_width_is_enforced(spark):
    where = tempfile.mkdtemp(prefix="sink-")
    sinks.ensure_database(spark, "sinktest")
    too_long = spark.createDataFrame([("abcde", "x", 1)], "code string, name string, n int")
    with pytest.raises(Exception) as err:
        sinks.replace_table(too_long, "sinktest.w", COLUMNS, f"{where}/w")
    assert "length" in str(err.value).lower() or "exceed" in str(err.value).lower()
    # Rows of an earlier load survive one that fails.
    sinks.replace_table(too_long.selectExpr("'ab' AS code", "name", "n"), "sinktest.w", COLUMNS, f"{where}/w")
    with pytest.raises(Exception):
        sinks.replace_table(too_long, "sinktest.w", COLUMNS, f"{where}/w")
    assert [r["code"] for r in spark.table("sinktest.w").collect()] == ["ab"]


def test_publish_view_replaces(spark):
    sinks.ensure_database(spark, "sinktest")
    sinks.publish_view(spark, "sinktest.v", "SELECT 1 AS x")
    sinks.publish_view(spark, "sinktest.v", "SELECT 2 AS x")
    assert spark.table("sinktest.v").first()["x"] == 2


def test_write_clustered_folders_and_order(spark):
    where = tempfile.mkdtemp(prefix="sink-")
    rows = [(t, d, i) for t in ("1", "", None) for d in ("D2", "D1") for i in range(5)]
    df = spark.createDataFrame(rows, "Territory string, District string, id int")
    sinks.write_clustered(df, f"{where}/dim", "Territory", ["Territory", "District", "id"], num_partitions=3)
    folders = sorted(x for x in os.listdir(f"{where}/dim") if x.startswith("Territory_folder="))
    assert folders == ["Territory_folder=is-", "Territory_folder=is-1", "Territory_folder=none"]
    back = spark.read.schema(df.schema).parquet(f"{where}/dim").select(df.columns)
    # Digits stay text, and an empty text stays apart from NULL.
    assert Counter(map(tuple, back.collect())) == Counter(rows)
    for f in os.listdir(f"{where}/dim/Territory_folder=is-1"):
        if f.endswith(".parquet"):
            part = [tuple(r) for r in spark.read.parquet(f"{where}/dim/Territory_folder=is-1/{f}").collect()]
            assert part == sorted(part)


def test_jdbc_options():
    opts = jdbc_options("jdbc:x://h/db", query="select * from t", partition_column="id", lower_bound=1,
                        upper_bound=100, num_partitions=4)
    assert opts["dbtable"] == "(select * from t) AS q" and opts["numPartitions"] == "4"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x://h/db", query="q", table="t")
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x://h/db", table="t", partition_column="id")


# A made-up change list, with cells that span lines.
HEADER = "seq,branch,adv_num,estate_name,agent_no,request_date,remark,video_id"
SHEETS = {"a.csv": f'{HEADER}\n1,b, AD1 ,"say ""hi"", you",007,2024-01-02,"one\r\ntwo\nthree",V1\n2,b,  ,e,,,,V2\n',
          "b.csv": f"{HEADER}\n3,b,AD3,e,a,,r,\n"}


def test_change_sheets_keep_every_cell(spark, tmp_path):
    for name, text in SHEETS.items():
        (tmp_path / name).write_bytes(text.encode())
    rows = [tuple(r) for r in read_change_sheets(spark, str(tmp_path)).orderBy("seq").collect()]
    assert rows == [(1, "b", " AD1 ", 'say "hi", you', "007", "2024-01-02", "one\r\ntwo\nthree", "V1"),
                    (2, "b", "  ", "e", None, None, None, "V2"), (3, "b", "AD3", "e", "a", None, "r", None)]


@pytest.mark.parametrize("header", [HEADER.removeprefix("seq,"), HEADER.replace("seq", "no")])
def test_sheet_without_sequence_is_refused(spark, tmp_path, header):
    (tmp_path / "a.csv").write_text(SHEETS["b.csv"])
    (tmp_path / "b.csv").write_text(f"{header}\n1,b,AD3,e,a,,r,V\n")
    with pytest.raises(Exception, match="CSV header"):
        read_change_sheets(spark, str(tmp_path)).collect()
