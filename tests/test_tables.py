"""Write modes of directory tables and year-partitioned raw writes."""

from __future__ import annotations

import pytest

from incident_lake.operators.tables import TableExistsError, partition_years, superseded_rows, surviving_rows, write_table, write_year_partitions

SCHEMA = "ori string, agency_name string, n int"


def rows(spark, path):
    return sorted((tuple(r) for r in spark.read.parquet(path).collect()), key=str)


def test_write_modes(spark, scratch):
    base = [("A1", "one", 1), ("A2", "two", 2), (None, "nokey", 3)]
    incoming = [("A2", "two new", 20), ("A3", "three", 30), ("A3", "three again", 31), (None, "nokey new", 4)]
    for mode in ["append", "append-new", "upsert", "replace", "fail"]:
        path = f"{scratch}/{mode}"
        write_table(spark.createDataFrame(base, SCHEMA), path, mode, "ori")
        batch = spark.createDataFrame(incoming, SCHEMA)
        if mode == "fail":
            with pytest.raises(TableExistsError):
                write_table(batch, path, mode)
            assert rows(spark, path) == sorted(base, key=str)
            continue
        write_table(batch, path, mode, "ori")
        got = rows(spark, path)
        key = str
        if mode == "append":
            assert sorted(got, key=key) == sorted(base + incoming, key=key)
        elif mode == "append-new":
            assert sorted(got, key=key) == sorted(base + incoming[1:], key=key)
        elif mode == "upsert":
            assert sorted(got, key=key) == sorted([base[0], base[2]] + incoming, key=key)
        elif mode == "replace":
            assert sorted(got, key=key) == sorted(incoming, key=key)


def test_keyed_modes_need_keys_and_unknown_modes_fail(spark, scratch):
    df = spark.createDataFrame([("A1", "x", 1)], SCHEMA)
    with pytest.raises(ValueError):
        write_table(df, f"{scratch}/t", "upsert")
    with pytest.raises(ValueError):
        write_table(df, f"{scratch}/t", "merge", "ori")
    write_table(df, f"{scratch}/s", "upsert", "ori")
    write_table(df, f"{scratch}/s", "upsert", "ori")
    assert rows(spark, f"{scratch}/s") == [("A1", "x", 1)]


def test_year_partitions_replace_only_loaded_years(spark, scratch):
    path = f"{scratch}/raw"
    df = spark.createDataFrame([(2019, "a"), (2020, "b"), (2020, "c"), (2021, "d")], "nibrs_year int, v string")
    write_year_partitions(df, path, [2019, 2020, 2021], [2019, 2020, 2021])
    again = spark.createDataFrame([(2020, "B")], "nibrs_year int, v string")
    write_year_partitions(again, path, [2020, 2021], [2020])
    got = sorted((r.nibrs_year, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(2019, "a"), (2020, "B")]
    assert partition_years(spark, path) >= {2019, 2020}


def test_an_upsert_splits_the_target_into_superseded_and_surviving_rows(spark):
    target = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    batch = spark.createDataFrame([("a", 9), ("c", 9), (None, 9)], "k string, v int")
    assert sorted(r.v for r in superseded_rows(target, batch, ["k"]).collect()) == [1, 2]
    assert sorted(r.v for r in surviving_rows(target, batch, ["k"]).collect()) == [3, 4]
