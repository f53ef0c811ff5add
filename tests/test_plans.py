"""Physical plans: native expressions only where the work is relational,
pruned and filtered scans, one registry scan for all years, no forced
broadcast of the registry."""

from __future__ import annotations

import contextlib
import io
from wattlake.plans import energy_reports as E
from wattlake.plans import tables as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_report_is_native_and_pruned(spark, sf):
    plan = plan_text(E.address_energy_report(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "PushedFilters: [In(annee, [2021,2022,2023])" in plan or "In(annee" in plan
    # The consumption scan reads only the columns the report needs.
    scan = [line for line in plan.split("\n") if line.startswith("ReadSchema") and "annee" in line][0]
    assert "code_iris" not in scan and "nom_iris" not in scan


def test_registry_scanned_once_for_all_years(spark, sf):
    plan = plan_text(T.staged_consumption(spark, sf))
    assert plan.count("address_registry.parquet") == 1
    assert plan.count("meter_consumption.parquet") == 1


def test_registry_not_forced_to_broadcast(spark, sf):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(T.staged_consumption(spark, sf))
        assert "BroadcastHashJoin" not in plan
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_value_counts_reads_one_column(spark, sf):
    from wattlake.plans import certificates as C
    plan = plan_text(C.value_counts(spark, sf))
    scan = [line for line in plan.split("\n") if line.startswith("ReadSchema")][0]
    assert scan.strip() == "ReadSchema: struct<etiquette_dpe:string>"


def test_only_certified_addresses_are_matched_for_the_analysis(spark, sf):
    from wattlake.plans import tables

    certificates = tables.existing_certificates(spark, sf).select("identifiant_ban").distinct()
    staged = tables.staged_consumption(spark, sf).select("annee", "adresse", "id")
    expected = staged.join(certificates, staged["id"] == certificates["identifiant_ban"], "left_semi")
    found = tables.certified_consumption(spark, sf).select("annee", "adresse", "id")
    assert 0 < found.count() < staged.count()
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
