"""Stored tables survive stops, lose emptied partitions and take on new columns. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourfold.plans.warehouse import Warehouse

DAY = dt.date(2024, 3, 1)


def days(spark, *counts, first=0):
    rows = [(DAY + dt.timedelta(days=i), first + n) for i, count in enumerate(counts) for n in range(count)]
    return spark.createDataFrame(rows, "day date, n int")


def counted(df):
    return {r.day: r["count"] for r in df.groupBy("day").count().collect()}


def test_tables_persist_and_can_be_replaced_by_their_readers(spark):
    wh = Warehouse(spark, label="test-warehouse")
    table = wh.save(days(spark, 2, 1), "t", ["day"])
    wh.save(table.where("n = 0"), "t", ["day"])
    again = Warehouse(spark, wh.root)
    assert counted(again.read("t")) == {DAY: 1, DAY + dt.timedelta(days=1): 1}
    assert counted(table) == {DAY: 2, DAY + dt.timedelta(days=1): 1}  # readers of the old version are not disturbed


def test_partitions_are_replaced_dropped_and_pruned(spark):
    wh = Warehouse(spark, label="test-warehouse")
    wh.save(days(spark, 2, 2, 2).unionByName(spark.createDataFrame([(None, 5)], "day date, n int")), "t", ["day"])
    second, third = DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=2)
    wh.replace_partitions(days(spark, 3), "t", ["day"], touched=[DAY, second])
    assert counted(wh.read("t")) == {DAY: 3, third: 2, None: 1}
    assert counted(wh.read("t", partitions=[third, None])) == {third: 2, None: 1}
    assert wh.read("t", partitions=[second]).count() == 0


def test_empty_tables_can_be_read(spark):
    wh = Warehouse(spark, label="test-warehouse")
    for partition_by in (None, ["day"]):
        assert wh.save(days(spark), "t", partition_by).columns == ["day", "n"]
        assert Warehouse(spark, wh.root).read("t").count() == 0


def test_a_stop_leaves_all_tables_as_they_were(spark):
    wh = Warehouse(spark, label="test-warehouse")
    wh.save(days(spark, 1), "a", ["day"])
    broken = days(spark, 1).withColumn("n", F.raise_error(F.lit("stopped while writing")).cast("int"))
    with pytest.raises(Exception, match="stopped while writing"):
        wh.save(broken, "a", ["day"])
    with pytest.raises(Exception, match="stopped while writing"):
        with wh.transaction():
            wh.save(days(spark, 4), "a", ["day"])
            wh.save(days(spark, 4), "b")
            wh.save(broken, "c")
    for seen in (wh, Warehouse(spark, wh.root)):
        assert counted(seen.read("a")) == {DAY: 1} and not seen.exists("b") and not seen.exists("c")


def test_two_writers_do_not_lose_changes(spark):
    wh = Warehouse(spark, label="test-warehouse")
    other = Warehouse(spark, wh.root)
    wh.save(days(spark, 1), "a")
    with pytest.raises(RuntimeError, match="another writer"):
        other.save(days(spark, 2), "b")


def test_new_columns_are_null_in_old_partitions(spark):
    wh = Warehouse(spark, label="test-warehouse")
    wh.save(days(spark, 1, 1), "t", ["day"])
    wider = days(spark, 1).withColumn("wind", F.lit(2.5))
    wh.follow_schema("t", wider.schema)
    assert [r.wind for r in wh.read("t").collect()] == [None, None]
    wh.replace_partitions(wider, "t", ["day"])
    assert sorted((r.day, r.wind) for r in wh.read("t").collect()) == [(DAY, 2.5), (DAY + dt.timedelta(days=1), None)]
