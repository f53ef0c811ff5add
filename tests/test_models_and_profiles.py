"""The consumption model against least squares, saved-artefact reuse, data
profiles against pandas, and restartable incremental ingestion."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from table_checks import duck
from wattlake.operators import prediction as P
from wattlake.operators import profiling
from wattlake.plans import energy_reports as E
from wattlake.plans import prediction as R
from wattlake.plans import tables as T
from wattlake.schemas import DASHBOARD_CATEGORIES, MODEL_FEATURES, PER_SITE_MWH


def test_model_is_least_squares_and_reloads(spark, sf, tmp_path):
    path = str(tmp_path / "model")
    model = R.fit_and_save(spark, sf, path)
    coef = {r["feature"]: r["coefficient"] for r in P.coefficients(spark, model).collect()}
    sql = ("WITH " + E.MEASURED_SQL + " SELECT per_site, "
           + ", ".join(f"{E._num_sql(c)} AS {c}" for c in MODEL_FEATURES)
           + " FROM measured WHERE per_site IS NOT NULL AND NOT isnan(per_site)")
    d = duck(sf, sql)
    x = d[list(MODEL_FEATURES)].astype(float)
    x = x.fillna(x.mean())
    z = (x - x.mean()) / x.std(ddof=0)
    a = np.column_stack([z.to_numpy(), np.ones(len(z))])
    beta = np.linalg.lstsq(a, d["per_site"].to_numpy(), rcond=None)[0]
    for f, b in zip([*MODEL_FEATURES, "intercept"], beta):
        assert coef[f] == pytest.approx(b, rel=1e-6, abs=1e-9)
    rows = T.analysis_table(spark, sf)
    first = P.predict(model, rows, keep=["n_dpe"]).toPandas()
    again = P.predict(P.load(path), rows, keep=["n_dpe"]).toPandas()
    assert np.allclose(first["predicted_kwh"], again["predicted_kwh"])
    assert first["predicted_kwh"].notna().all()
    subset = P.predict(P.load(path), rows.limit(5), keep=["n_dpe"]).toPandas()
    assert len(subset) == 5


def test_artifacts_are_reused(spark, sf, tmp_path):
    path = str(tmp_path / "artifacts")
    analysis = T.analysis_table(spark, sf)
    enc1, sc1 = R.load_or_fit_artifacts(spark, analysis, path)
    # A second call with other data must not refit.
    enc2, sc2 = R.load_or_fit_artifacts(spark, analysis.limit(3), path)
    ranks = {(r.column_name, r.category): r["rank"] for r in enc1.collect()}
    assert ranks == {(r.column_name, r.category): r["rank"] for r in enc2.collect()}
    assert sc1.collect() == sc2.collect()
    rows = analysis.select(*DASHBOARD_CATEGORIES, *MODEL_FEATURES).toPandas()
    assert ranks == {(c, text): float(rank) for c in DASHBOARD_CATEGORIES
                     for rank, text in enumerate(sorted(set(rows[c].fillna("nan"))))}
    for r in sc1.collect():
        known = pd.to_numeric(rows[r.feature].str.strip() if rows[r.feature].dtype == object else rows[r.feature],
                              errors="coerce")
        assert r["mean"] == pytest.approx(known.mean())
        assert r["stddev"] == pytest.approx(known.std(ddof=0))


def test_profiles_match_pandas(spark, sf):
    pdf = T.new_build_certificates(spark, sf).toPandas()
    prof = {r["column_name"]: r for r in profiling.null_profile(T.new_build_certificates(spark, sf)).collect()}
    for c in pdf.columns:
        assert prof[c]["missing"] == int(pdf[c].isna().sum())
        assert prof[c]["missing_pct"] == pytest.approx(100 * pdf[c].isna().mean())
    well = {r["column_name"] for r in profiling.well_filled_columns(
        T.new_build_certificates(spark, sf), 30).collect()}
    assert well == {c for c in pdf.columns if 100 * pdf[c].isna().mean() < 30}
    summary = profiling.column_summary(T.existing_certificates(spark, sf)).collect()
    ex = T.existing_certificates(spark, sf).toPandas()
    assert [r["column_name"] for r in sorted(summary, key=lambda r: r["position"])] == list(ex.columns)
    for r in summary:
        assert r["non_null"] == int(ex[r["column_name"]].notna().sum())


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([(None if i < 3 else "x", None if i < 2 else "y") for i in range(10)],
                               "a string, b string")
    assert [r["column_name"] for r in profiling.well_filled_columns(df, 30).collect()] == ["b"]


def test_validation_rules(spark):
    rows = [("D1", "2022-01-01", "12.5"), ("", "04/03/2022", "1,5"), (None, "n/a", None)]
    df = spark.createDataFrame(rows, "n_dpe string, date_etablissement_dpe string, conso_x string")
    got = {(r["column_name"], r["rule"]): r["failing_rows"]
           for r in profiling.validation_report(df, "t").collect()}
    assert got == {("date_etablissement_dpe", "date"): 2, ("conso_x", "number"): 1, ("n_dpe", "key"): 2}


def _page(page_id, page_no, n_rows):
    """A made-up feed page of ``n_rows`` certificate records, for the test."""
    recs = ",".join('{"N°DPE": "P%d-%d", "Date_établissement_DPE": "2022-05-0%d", "_i": %d}'
                    % (page_no, j, j + 1, page_no * 10 + j) for j in range(n_rows))
    return (page_id, "existing", page_no, datetime(2024, 1, page_no), '{"results": [%s]}' % recs)


def test_per_site_label_is_the_measure(spark, sf):
    assert PER_SITE_MWH in T.analysis_table(spark, sf).columns


def test_load_or_fit_reuses_saved_model(spark, tmp_path):
    from pyspark.ml.feature import Imputer
    from wattlake.operators.features import load_or_fit
    df = spark.createDataFrame([(1.0,), (2.0,), (None,)], "x double")
    path = str(tmp_path / "imputer")
    est = Imputer(inputCols=["x"], outputCols=["x_filled"])
    first = load_or_fit(path, est, df)
    other = spark.createDataFrame([(10.0,), (None,)], "x double")
    again = load_or_fit(path, est, other)
    assert [r[0] for r in again.transform(df).select("x_filled").collect()] == [1.0, 2.0, 1.5]
    assert first.surrogateDF.collect() == again.surrogateDF.collect()


def test_model_takes_another_regressor(spark, sf):
    from pyspark.ml.regression import DecisionTreeRegressor
    tree = DecisionTreeRegressor(featuresCol=P.FEATURES_COL, labelCol="_label",
                                 predictionCol=P.PREDICTION_COL, maxDepth=3, seed=1)
    rows = T.analysis_table(spark, sf)
    model = P.fit_consumption_model(rows, MODEL_FEATURES, PER_SITE_MWH, regression=tree)
    scored = P.predict(model, rows, keep=["n_dpe"])
    assert scored.filter("predicted_kwh IS NULL").count() == 0
