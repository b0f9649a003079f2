import os

import pytest
from pyspark.sql import functions as F
from logpulse.sinks.versions import FolderTable

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_versioned_table_shows_old_or_new_rows(spark, scratch):
    schema = "day string, v int"
    table = FolderTable(spark, f"{scratch}/t", keep=2)
    with pytest.raises(ValueError):
        table.read()
    rows = lambda: sorted(tuple(r) for r in FolderTable(spark, f"{scratch}/t").read().collect())
    first = [("20240301", 1), ("20240302", 2), ("a b/ü", 3)]
    table.replace(spark.createDataFrame(first, schema), "day")
    assert rows() == first
    table.write(spark.createDataFrame([("20240301", 9)], schema), "day")  # a job that dies before it commits
    assert rows() == first
    with pytest.raises(Exception):
        table.replace(spark.createDataFrame(first, schema).withColumn("v", F.expr("raise_error('lost')").cast("int")), "day", ["20240301"])
    assert rows() == first
    table.replace(spark.createDataFrame([("20240301", 9), ("20240302", 9)], schema), "day", ["20240301", "a b/ü"])
    assert rows() == [("20240301", 9), ("20240302", 2)]
    assert [tuple(r) for r in table.read(["20240302", "20240399"]).collect()] == [("20240302", 2)]


def test_versioned_table_keeps_what_another_writer_commits(spark, scratch):
    one, other = (FolderTable(spark, f"{scratch}/t") for _ in range(2))
    one.replace(spark.createDataFrame([("a", 1)], "day string, v int"), "day")
    rows = spark.createDataFrame([("b", 2)], "day string, v int")
    met = []

    def change(parts, notes):
        if not met:  # the other writer is faster once
            met.append(other.replace(spark.createDataFrame([("c", 3)], "day string, v int"), "day", ["c"]))
        return parts | new, notes

    new = one.write(rows, "day")
    one.commit(rows.schema, change)
    assert sorted(tuple(r) for r in one.read().collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_with_position_is_global(spark):
    from logpulse.operators.tables import with_position

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    got = [(r.pos, r.k) for r in with_position(df, [F.col("k").desc()]).collect()]
    assert sorted(got) == [(i + 1, 4999 - i) for i in range(5000)]
