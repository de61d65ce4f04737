"""Generic operators: merges, first-row dedup and dense ids."""

from pyspark.sql import functions as F

from aerolith.operators.dedup import keep_first
from aerolith.operators.ids import assign_ids
from aerolith.operators.merge import insert_only, new_rows, partial_upsert, type1_upsert


def test_insert_only_keeps_stored_rows(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "changed"), (2, "b")], "k int, v string")
    assert sorted(insert_only(target, source, ["k"]).collect()) == [(1, "a"), (2, "b")]
    assert new_rows(source, target, ["k"]).collect() == [(2, "b")]


def test_type1_upsert_replaces_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    assert sorted(type1_upsert(target, source, ["k"]).collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_partial_upsert_writes_nulls_and_keeps_other_columns(spark):
    target = spark.createDataFrame([(1, "keep", 5.0)], "k int, label string, x double")
    source = spark.createDataFrame([(1, None), (2, 7.0)], "k int, x double")
    out = partial_upsert(target, source, ["k"], update=["x"], on_insert={"label": F.lit("new")})
    assert sorted(out.collect()) == [(1, "keep", None), (2, "new", 7.0)]


def test_keep_first_uses_the_order(spark):
    df = spark.createDataFrame([("a", 2, "late"), ("a", 1, "early"), ("b", 3, "only")], "k string, pos int, v string")
    got = sorted((r.k, r.v) for r in keep_first(df, ["k"], [F.col("pos")]).collect())
    assert got == [("a", "early"), ("b", "only")]


def test_assign_ids_dense_unique_and_repeatable(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("key"))
    first = assign_ids(df, ["key"], 100, "rid", 8)
    ids = sorted(r.rid for r in first.collect())
    assert ids == list(range(100, 1100))
    again = {r.key: r.rid for r in assign_ids(df, ["key"], 100, "rid", 8).collect()}
    assert again == {r.key: r.rid for r in first.collect()}


def test_upserted_table_loses_no_row(spark):
    from aerolith.session import scratch_path
    from aerolith.sources.tables import upsert_table

    path = scratch_path(spark, "upsert-test")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    second = spark.createDataFrame([(2, "B"), (3, "c")], "id int, name string")
    assert [upsert_table(df, path, ["id"]) for df in (first, first, second, second, first.where("id = 1"))] == [1, 0, 1, 0, 0]
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "a"), (2, "B"), (3, "c")]
