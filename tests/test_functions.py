"""Scalar expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wattlake.functions import (
    address_key,
    category_text,
    coerce_numeric,
    energy_class,
    normalize_text,
    published_key_to_column,
)
from wattlake.operators import energy as ops


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_address_key_skips_nulls_and_collapses_whitespace(spark):
    out = values(spark, [("12  RUE Émile", None, "Lyon"), (None, None, None)],
                 "a string, b string, c string", address_key("a", "b", "c"))
    assert out == ["12 rue émile lyon", ""]


def test_normalize_keeps_edges_and_no_break_space(spark):
    out = values(spark, [(" A  B ",), ("A B",), ("a\t\n b",)], "t string",
                 normalize_text("t"))
    assert out == [" a b ", "a b", "a b"]


def test_coerce_numeric(spark):
    rows = [(" 1.5 ",), ("1,5",), ("NaN",), ("1d",), ("",), ("-",), ("1 234",), ("-2",),
            (".5",), ("Infinity",), (None,)]
    out = values(spark, rows, "t string", coerce_numeric("t"))
    assert out == [1.5, None, None, None, None, None, None, -2.0, 0.5, None, None]


def test_energy_class_bands(spark):
    rows = [(0.0,), (50.0,), (51.0,), (450.0,), (451.0,), (-1.0,), (50.5,), (450.5,),
            (None,), (float("nan"),)]
    out = values(spark, rows, "x double", energy_class("x"))
    assert out == ["A", "A", "B", "F", "G", "Inconnu", "Inconnu", "Inconnu", "Inconnu", "Inconnu"]


def test_category_text(spark):
    out = values(spark, [(None,), ("",), (" Bonne ",)], "t string", category_text("t"))
    assert out == ["nan", "", " Bonne "]


def test_published_key_to_column():
    assert published_key_to_column("N°DPE") == "n_dpe"
    assert published_key_to_column("Conso_5_usages_par_m²_é_primaire") == \
        "conso_5_usages_par_m2_e_primaire"
    assert published_key_to_column("Adresse_(BAN)") == "adresse_ban"
    assert published_key_to_column("Identifiant__BAN") == "identifiant_ban"
    assert published_key_to_column("_i") == "i"


def test_gap_example(spark):
    df = spark.createDataFrame([(6.0, "110", "50")],
                               "consommation_annuelle_moyenne_par_site_de_l_adresse_mwh double, "
                               "conso_5_usages_par_m2_e_primaire string, "
                               "surface_habitable_logement string")
    r = ops.with_measures(df).first()
    assert r["gap_kwh"] == pytest.approx(500.0)
    assert r["gap_pct"] == pytest.approx(9.090909, rel=1e-6)


def test_zero_area_gives_null_intensity(spark):
    df = spark.createDataFrame([(6.0, "110", "0"), (6.0, "110", None)],
                               "consommation_annuelle_moyenne_par_site_de_l_adresse_mwh double, "
                               "conso_5_usages_par_m2_e_primaire string, "
                               "surface_habitable_logement string")
    assert [r["metered_kwh_m2"] for r in ops.with_measures(df).collect()] == [None, None]


def test_gap_band_keeps_both_ends(spark):
    df = spark.createDataFrame([(-800.01,), (-800.0,), (1000.0,), (1000.01,), (None,)],
                               "gap_kwh double")
    assert sorted(r[0] for r in ops.filter_gap_band(df).collect()) == [-800.0, 1000.0]


def _report(spark, cls, before=110.0, area=50.0, metered=5500.0):
    return spark.createDataFrame(
        [(2022, "x", cls, before, area, metered)],
        "annee int, adresse_ban string, metered_class string, mean_metered_kwh_m2 double, "
        "surface_m2 double, metered_kwh double")


def test_scenarios_skip_current_class(spark):
    assert ops.expand_scenarios(_report(spark, "C")).count() == 18
    assert ops.expand_scenarios(_report(spark, "Inconnu")).count() == 21


def test_renovation_worked_cases(spark):
    out = ops.renovation_scenarios(ops.expand_scenarios(_report(spark, "C")))
    to_b = {r["tariff"]: r for r in out.filter(F.col("target_class") == "B").collect()}
    assert to_b["Base"]["delta_kwh"] == pytest.approx(-1975.0)
    assert to_b["Base"]["new_total_kwh"] == pytest.approx(3525.0)
    assert [round(to_b[t]["cost_eur"], 2) for t in ("Base", "Heures Pleines", "Heures Creuses")] \
        == [-496.91, -533.25, -408.43]
    assert to_b["Base"]["direction"] == "reduction"
    to_d = out.filter((F.col("target_class") == "D") & (F.col("tariff") == "Base")).first()
    assert to_d["delta_kwh"] == pytest.approx(4025.0)
    assert round(to_d["cost_eur"], 2) == 1012.69
    assert to_d["direction"] == "increase"
    assert not math.isnan(to_d["delta_kwh_per_m2"])


def test_ordinal_encoding_is_code_point_order(spark):
    from wattlake.operators.features import encode_ordinal, fit_ordinal_encoder
    df = spark.createDataFrame([("9.0",), ("10.0",), ("Z",), ("b",), (None,), ("É",)], "c string")
    model = fit_ordinal_encoder(df, ["c"])
    out = [r["c"] for r in encode_ordinal(df, model, ["c"]).collect()]
    assert out == [1.0, 0.0, 2.0, 3.0, 4.0, 5.0]
    # A character beyond U+FFFF sorts after U+FFFD by code point (made-up values).
    df2 = spark.createDataFrame([("\U0001F600",), ("�",), ("a",)], "c string")
    model2 = fit_ordinal_encoder(df2, ["c"])
    assert [r["c"] for r in encode_ordinal(df2, model2, ["c"]).collect()] == [2.0, 1.0, 0.0]
    with pytest.raises(Exception):
        unseen = spark.createDataFrame([("zz",)], "c string")
        encode_ordinal(unseen, model, ["c"]).collect()


def test_folded_report_equals_pair_report(spark):
    """Folding repeated consumption rows into weights changes no report value."""
    from pyspark.sql import functions as F
    # Made-up rows: one registry id with repeated consumption rows and several
    # certificates (an apartment building), plus a second id.
    matched = spark.createDataFrame(
        [(2022, "R1", 5.0), (2022, "R1", 5.0), (2022, "R1", 5.0), (2022, "R1", 5.4),
         (2022, "R1", None), (2022, "R2", 3.0), (2023, "R1", 5.0)],
        "annee int, id string, consommation_annuelle_moyenne_par_site_de_l_adresse_mwh double")
    certs = spark.createDataFrame(
        [("D1", 1, "R1", "1 rue a", "100", "50", "C"), ("D2", 2, "R1", "1 rue a", "95", "52", "D"),
         ("D3", 3, "R1", "1 rue a", "0", "x", "E"), ("D4", 4, "R2", "2 rue b", "60", "50", "B")],
        "n_dpe string, i bigint, identifiant_ban string, adresse_ban string, "
        "conso_5_usages_par_m2_e_primaire string, surface_habitable_logement string, "
        "etiquette_dpe string")
    for c in ("type_batiment", "type_installation_chauffage", "type_energie_principale_chauffage",
              "qualite_isolation_murs", "qualite_isolation_menuiseries", "zone_climatique",
              "modele_dpe", "indicateur_confort_ete"):
        certs = certs.withColumn(c, F.lit(None).cast("string"))
    pairs = ops.address_report(ops.with_measures(ops.join_certificates(certs, matched)))
    folded = ops.address_report(ops.with_measures(ops.weighted_analysis(certs, matched)))
    key = ["annee", "adresse_ban"]
    a = sorted(pairs.collect(), key=lambda r: (r.annee, r.adresse_ban))
    b = sorted(folded.collect(), key=lambda r: (r.annee, r.adresse_ban))
    assert len(a) == len(b) > 0
    for x, y in zip(a, b):
        for f in pairs.columns:
            u, v = x[f], y[f]
            assert (u == pytest.approx(v)) if isinstance(u, float) else u == v, (f, u, v)
    rows_pairs = ops.address_mean_intensity(ops.filter_gap_band(
        ops.with_measures(ops.join_certificates(certs, matched)))).orderBy(*key).collect()
    rows_folded = ops.address_mean_intensity(ops.filter_gap_band(
        ops.with_measures(ops.weighted_analysis(certs, matched)))).orderBy(*key).collect()
    assert [r["rows"] for r in rows_pairs] == [r["rows"] for r in rows_folded]
