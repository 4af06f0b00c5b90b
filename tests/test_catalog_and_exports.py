"""Exports read back exactly; SQL views and table functions equal the DataFrame functions."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from ledgerlens.__main__ import job_names, main
from ledgerlens.operators import rules, summaries
from ledgerlens.plans import catalog, jobs
from ledgerlens.schema import LOG_COLUMNS, OPERATIONS_SCHEMA
from ledgerlens.sources import sinks, tables
from tests.builders import props_log, small_log
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def test_export_json_round_trip(spark, folder):
    ops = tables.read_operations(spark, tables.table_path(folder, "operations"))
    out = tempfile.mkdtemp(prefix="json-") + "/ops"
    lines = sinks.export_json(ops, out)
    assert lines.columns == ["line"] and lines.count() == ops.count()
    back = spark.read.schema(OPERATIONS_SCHEMA).json(out).select(*LOG_COLUMNS)
    assert rows_of(back.collect()) == rows_of(ops.collect())


def test_export_json_keeps_null_keys(spark):
    df = spark.createDataFrame([(1, None)], "id bigint, json_str string")
    out = tempfile.mkdtemp(prefix="json-") + "/nulls"
    assert [r["line"] for r in sinks.export_json(df, out).collect()] == ['{"id":1,"json_str":null}']


def test_snapshot_refuses_to_overwrite(spark):
    ops = small_log(spark)
    root = tempfile.mkdtemp(prefix="snap-")
    report = {r["table"]: r["rows"] for r in sinks.export_snapshot({"operations": ops}, root, "day1").collect()}
    assert report == {"operations": ops.count()}
    with pytest.raises(Exception):
        sinks.export_snapshot({"operations": ops}, root, "day1")


def test_views_equal_functions(spark):
    ops = small_log(spark)
    catalog.publish_views(spark, ops, props_log(spark, [("lag", "5")]))
    catalog.publish_views(spark, ops, props_log(spark, [("lag", "5")]))
    assert rows_of(spark.table("delegators").collect()) == rows_of(summaries.delegators(ops).collect())
    assert rows_of(spark.table("rulesets").collect()) == rows_of(rules.rulesets(ops).collect())
    assert rows_of(spark.table("stats").collect()) == rows_of(summaries.stats(ops).collect())
    assert [tuple(r) for r in spark.table("properties").collect()] == [("lag", "5")]


def test_table_functions_equal_functions(spark):
    ops = small_log(spark)
    catalog.publish_views(spark, ops, props_log(spark, [("lag", "5")]))
    catalog.publish_table_functions(spark)
    for moment in ("99.9999", "102.0000", "102.0001", "999999999999"):
        sql_rows = spark.sql(f"SELECT * FROM all_rulesets(moment => {moment})").collect()
        assert rows_of(sql_rows) == rows_of(rules.all_rulesets_at_moment(ops, Decimal(moment)).collect())
    by_delegator = spark.sql("SELECT id FROM rulesets_by_delegator_at_moment(delegator => 'ann', moment => 102.0001)").collect()
    assert sorted(r[0] for r in by_delegator) == sorted(
        r[0] for r in rules.rulesets_by_delegator_at_moment(ops, "ann", Decimal("102.0001")).select("id").collect()
    )
    pair = spark.sql(
        "SELECT id FROM rulesets_by_delegator_for_voter_at_moment(delegator => 'ann', voter => 'bob', moment => 102)"
    ).collect()
    assert len(pair) == 1
    assert spark.sql("SELECT * FROM all_rulesets(moment => NULL)").count() == 0


def test_publish_jobs_read_the_tables(spark, folder):
    sizes = {r["name"]: r["rows"] for r in jobs.publish_views(spark, folder).collect()}
    assert sizes["operations"] == tables.read_operations(spark, tables.table_path(folder, "operations")).count()
    assert set(sizes) == set(catalog.VIEW_NAMES)


def test_command_line_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "health_report" in listed and listed == job_names()


def test_table_function_called_laterally(spark):
    ops = small_log(spark)
    catalog.publish_views(spark, ops, props_log(spark, [("lag", "5")]))
    catalog.publish_table_functions(spark)
    rows = spark.sql(
        "SELECT a.name, r.id FROM VALUES ('ann'), ('dan') AS a(name), "
        "LATERAL rulesets_by_delegator_at_moment(a.name, 999999999999) AS r"
    ).collect()
    expected = rules.rulesets(ops).where("delegator in ('ann', 'dan')").collect()
    assert sorted((r["name"], r["id"]) for r in rows) == sorted((r["delegator"], r["id"]) for r in expected)
