"""Staging tables and their quarantines. All lines and records are made up for the tests."""

import json
import uuid
from playmart.plans import staging
from playmart.session import fresh_path
from playmart.sources import files


def _root(spark, **tables):
    root = fresh_path(spark, "test-staging")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def _reasons(spark, table, *origin):
    return {tuple(r[c] for c in origin): r.reason for r in spark.table(f"{table}_quarantine").collect()}


def test_bad_lines_of_files_are_reported_not_nulled(spark):
    root = fresh_path(spark, "test-json-files")
    spark.createDataFrame([('{"artist": "A"}',), ('{"artist": "B',), ("",)], "value string").coalesce(1).write.text(root)
    rows = files.stage_json_paths(spark, root, ["$.artist"], [("artist", "string")]).collect()
    assert [r.artist for r in rows] == ["A"]
    assert sorted(r.line for r in files.malformed_json_lines(spark, root).collect()) == ["", '{"artist": "B']
