"""Jobs without an SQL statement, checked against brute-force computations
on the same tables."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest

from table_checks import duck
from wattlake.plans import certificates as C
from wattlake.plans import energy_reports as E
from wattlake.plans import feed as P
from wattlake.plans import prediction as R
from wattlake.plans import tables as T


def test_project_by_type_reads_the_schema(spark, sf):
    out = {r["column_name"]: r["data_type"] for r in E.project_by_type(spark, sf).collect()}
    schema = T.analysis_table(spark, sf).schema
    expected = {f.name: f.dataType.simpleString() for f in schema.fields
                if f.dataType.simpleString() in ("int", "bigint", "double")
                and f.name not in ("nombre_de_logements",
                                   "consommation_annuelle_totale_de_l_adresse_mwh",
                                   "consommation_annuelle_moyenne_par_site_de_l_adresse_mwh",
                                   "consommation_annuelle_moyenne_de_la_commune_mwh")}
    assert out == expected == {"annee": "int", "i": "bigint"}


def test_approx_quantiles_rank_error(spark, sf):
    got = E.approx_gap_quantiles(spark, sf).toPandas()
    gaps = duck(sf, "WITH " + E.MEASURED_SQL + " SELECT annee, gap_kwh FROM measured WHERE gap_kwh IS NOT NULL")
    for r in got.itertuples(index=False):
        values = np.sort(gaps[gaps.annee == r.annee].gap_kwh.to_numpy())
        n = len(values)
        target = math.ceil(r.q * n - 1e-9)
        lo = np.searchsorted(values, r.gap_kwh, side="left") + 1
        hi = np.searchsorted(values, r.gap_kwh, side="right")
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_validation_report_matches_pandas(spark, sf):
    got = {(r["table_name"], r["column_name"], r["rule"]): r["failing_rows"]
           for r in C.certificate_validation_report(spark, sf).collect()}
    for table in ("dpe_existing", "dpe_new_build"):
        pdf = pd.read_parquet(f"{sf}/{table}.parquet")
        dates = pdf["date_etablissement_dpe"].dropna()
        parsed = pd.to_datetime(dates.str.slice(0, 10), format="%Y-%m-%d", errors="coerce")
        shaped = dates.str.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?")
        bad_dates = int((~(shaped & parsed.notna())).sum())
        assert got.get((table, "date_etablissement_dpe", "date"), 0) == bad_dates
        for col in pdf.columns:
            if not col.startswith(("conso_", "cout_", "emission_ges_", "surface_habitable_")):
                continue
            s = pdf[col].dropna()
            ok = s.str.fullmatch(r" *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *")
            failing = int((~ok).sum())
            assert got.get((table, col, "number"), 0) == failing


def test_flatten_matches_plain_python(spark, sf):
    got = {(r["page_id"], r["record_index"], r["field"]): r["value"]
           for r in P.flatten_nested_records(spark, sf).collect()}
    expected = {}
    for r in T.feed_pages(spark, sf).collect():
        try:
            obj = json.loads(r["body"], parse_float=str, parse_int=str)
        except ValueError:
            continue
        for key, v in obj.items():
            if key == "results":
                for i, rec in enumerate(v):
                    for f, val in rec.items():
                        expected[(r["page_id"], i, f)] = val
            else:
                expected[(r["page_id"], None, key)] = v
    assert got == expected


def test_predicted_report_extends_the_report(spark, sf):
    base = E.address_energy_report(spark, sf).toPandas()
    pred = R.address_energy_report_predicted(spark, sf).toPandas()
    assert len(pred) == len(base)
    assert pred["predicted_kwh"].notna().all()
    cols = list(base.columns)
    key = ["annee", "adresse_ban"]
    merged = base.merge(pred[cols], on=key, suffixes=("", "_p"))
    assert len(merged) == len(base)
    assert (merged["metered_class"] == merged["metered_class_p"]).all()
