"""Generic operators: merges, dense ids, ordered scans, conformance, inserts and catalog helpers.

Rows are made up for the test.
"""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from playmart.functions.keys import unique_id
from playmart.operators.components import connected_components
from playmart.operators import merge, quality, relational, scan, sinks
from playmart.session import fresh_path

TARGET = [(1, "a", "free"), (2, "b", "free")]
BATCH = [(2, "B", "paid", 1), (3, "c", "free", 1), (3, "C", None, 2), (2, "b2", "free", 0)]


@pytest.fixture
def frames(spark):
    t = spark.createDataFrame(TARGET, "k int, name string, level string")
    b = spark.createDataFrame(BATCH, "k int, name string, level string, o int")
    return t, b


def test_insert_ignore_keeps_stored_and_first_batch_row(frames):
    t, b = frames
    new = merge.insert_ignore(t, b, ["k"], ["o"]).collect()
    assert [tuple(r) for r in new] == [(3, "c", "free")]


def test_upsert_columns_updates_only_listed_columns_and_allows_null(frames):
    t, b = frames
    out = {r.k: (r.name, r.level) for r in merge.upsert_columns(t, b, ["k"], ["level"], ["o"]).collect()}
    assert out == {1: ("a", "free"), 2: ("b", "paid"), 3: ("c", None)}


def test_upsert_rows_is_idempotent_and_batches_compose(frames):
    t, b = frames
    once = merge.upsert_rows(t, b.drop("o"), ["k"], ["name"])
    twice = merge.upsert_rows(once, b.drop("o"), ["k"], ["name"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    b1, b2 = b.where("o <= 1").drop("o"), b.where("o = 2").drop("o")
    split = merge.upsert_rows(merge.upsert_rows(t, b1, ["k"], ["name"]), b2, ["k"], ["name"])
    assert {r.k for r in split.collect()} == {1, 2, 3}


def test_sequence_id_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("v"))
    out = scan.sequence_id(df, "sid", ["v"], start=10).collect()
    assert sorted(r.sid for r in out) == list(range(10, 5010))
    assert all(r.sid == r.v + 10 for r in out)


def test_ordered_scan_matches_a_plain_window(spark):
    rows = [(k, t, (t * 13) % 7) for k in ["hot", "x"] for t in range(0, 3000, 7)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    out = scan.ordered_scan(df, ["k"], ["t"], (F.col("t") / 50).cast("long"), lag=["v"], lead=["t"],
                            running_max=["v"], ordinal="n").collect()
    by_key = {}
    for r in sorted(out, key=lambda r: (r.k, r.t)):
        by_key.setdefault(r.k, []).append(r)
    for rs in by_key.values():
        for i, r in enumerate(rs):
            assert r.n == i + 1
            assert r.prev_v == (rs[i - 1].v if i else None)
            assert r.next_t == (rs[i + 1].t if i + 1 < len(rs) else None)
            assert r.max_v == max(x.v for x in rs[: i + 1])


def test_conform_fails_or_quarantines(spark):
    df = spark.createDataFrame([("1", "ok"), ("x", "ok"), ("3", None), ("4", "é" * 200)], "a string, b string")
    cols = [("a", "int"), ("b", "string")]
    good, bad = quality.conform(df, cols, required=["b"], limits={"b": 255}, on_error="quarantine")
    assert [r.a for r in good.collect()] == [1]
    assert sorted(r.reason.split(":")[0] for r in bad.collect()) == ["a", "b", "b"]
    with pytest.raises(Exception, match="load rejected"):
        quality.conform(df, cols, required=["b"], on_error="fail").collect()


def test_key_violations_and_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "k int")
    v = {(r.key_value, r.occurrences) for r in quality.key_violations(df, ["k"], "t").collect()}
    assert v == {("1", 2), (None, 1)}
    assert relational.count_rows(df).first()[0] == 4
    assert relational.count_nulls(df).first()["k"] == 1


def test_many_folders_are_laid_out_as_spark_does(spark):
    names = ["plain", "two words", "Bjö?rk/[x]^{y}", "50%=1:2", "tab\t\\'\"#*", "", None, "plain"]  # made up for the test
    rows = spark.createDataFrame([(f"s{i}", y, n, float(i)) for i, n in enumerate(names) for y in (0, 1999, None)],
                                 "id string, year int, name string, length double")
    ours, theirs = fresh_path(spark, "folders"), fresh_path(spark, "folders")
    assert sinks.write_many_folders(rows, ours, ["year", "name"], ["id"]) == rows.count()
    sinks.write_partitioned(rows, theirs, ["year", "name"], spread=["id"])
    assert {os.path.relpath(d, ours) for d, _, _ in os.walk(ours)} == {os.path.relpath(d, theirs) for d, _, _ in os.walk(theirs)}
    back = [sorted(map(repr, spark.read.schema(rows.schema).parquet(p).select(rows.columns).collect())) for p in (ours, theirs)]
    assert back[0] == back[1] and len(back[0]) == rows.count()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        sinks.write_many_folders(rows, ours, ["year", "name"])
    assert sinks.write_many_folders(rows.limit(0), fresh_path(spark, "folders"), ["year", "name"]) == 0


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "a", ""), (2, "b", "x")], "id int, s string, t string")
    p = relational.project(df, {"ident": 0, "name": "s", "upper": F.upper("s"), "again": F.col("upper")})
    assert p.columns == ["ident", "name", "upper", "again"]
    assert relational.filter_nonempty(df, "t").count() == 1
    assert relational.filter_by_key(df, id=2, s="b").count() == 1
    assert [r.id for r in relational.preview(df, 1, ["id"]).collect()] == [1]
    assert relational.union_all(df, df).count() == 4
    assert df.select(unique_id().alias("u")).distinct().count() == 2


def test_catalog_corrections_apply_twice_is_a_no_op(spark):
    import os
    from playmart.plans import reports
    from playmart.sources import tables
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    r = tables.song_records(spark, root)
    fixes = r.where(F.col("file_path").endswith(".v2.json"))
    once = reports.catalog_corrections_upsert(spark, root)
    again = reports.apply_catalog_corrections(once.drop("corrected"), fixes)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_size_shuffles_reads_file_sizes(spark):
    import os
    from playmart.session import input_bytes, size_shuffles
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert input_bytes(spark, [os.path.join(root, "activity_log.parquet")]) > 0
        n = size_shuffles(spark, [os.path.join(root, "activity_log.parquet")], partition_bytes=1 << 16)
        assert n >= spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_sequence_id_keeps_nulls_and_splits_bursts(spark):
    # One time holds most rows, and some rows have no time.
    rows = [(None, i) for i in range(5)] + [(7, i) for i in range(3000)] + [(9, i) for i in range(50)]
    out = scan.sequence_id(spark.createDataFrame(rows, "t long, n long"), "sid", ["t", "n"]).collect()
    assert [(r.t, r.n) for r in sorted(out, key=lambda r: r.sid)] == rows
    assert sorted(r.sid for r in out) == list(range(1, 3056))


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    pairs = chain.unionByName(spark.createDataFrame([(1000, 1001), (2000, 2000), (None, 3)], "a long, b long"))
    got = {r.node: r.label for r in connected_components(pairs).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000, 2000: 2000}
