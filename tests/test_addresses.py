"""Addresses found by their folded text, and the year-on-year comparison."""

from __future__ import annotations

import unicodedata

from wattlake.functions.text import fold_text
from wattlake.operators.addresses import (
    longest_matches,
    match_addresses,
    match_addresses_packed,
    recover_addresses,
    unpack_matches,
)

DECOMPOSED = unicodedata.normalize("NFD", "é")


def plain_fold(text):
    if text is None:
        return None
    kept = [c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M"]
    return " ".join("".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " "
                            for c in "".join(kept).lower()).split())


def test_fold_equals_plain_python(spark):
    texts = [None, "", " - ", "12 RUE DE L'ÉGLISE", f"12 rue de l{DECOMPOSED}glise", "Ångström-Straße 7", "각 ½ ٣", "Œuvre_ß"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", fold_text("t").alias("f")).collect()
    assert {r.t: r.f for r in rows} == {t: plain_fold(t) for t in texts}


# Made-up registry points for these tests.
POINTS = [("a", "1", None, "Rue de l'Église", "01000", "01001", "Bourg-en-Bresse"),
          ("b", "1", None, f"Rue de l'{DECOMPOSED}glise", "01000", "01001", "Bourg"),
          ("c", "2", "bis", "Rue Haute", "01000", "01001", "Bourg"), ("d", "2", None, "Rue Haute", "01000", "01002", "Autre"),
          ("e", "2", None, "Rue", "01000", "01001", "Bourg"), ("f", "-", None, "-", "01000", "01001", "Bourg")]


def registry(spark):
    return spark.createDataFrame(POINTS, "id string, numero string, rep string, nom_voie string, code_postal string, "
                                 "code_insee string, nom_commune string")


def test_addresses_are_recovered_in_their_commune(spark):
    rows = [(2021, "1 RUE DE L EGLISE", "01001", "BOURG EN BRESSE")] * 2 + [
        (2022, "1 RUE DE L EGLISE", "01001", "BOURG EN BRESSE"), (2022, "2 rue haute", "01001", "Bourg"),
        (2022, "2 Rue Haute", "01002", "Autre"), (2020, "2, rue", "01001", "X"), (2021, "--", "01001", "X"), (2021, None, "01001", "X")]
    df = spark.createDataFrame(rows, "annee int, adresse string, code_commune string, nom_commune string")
    got = sorted((r.adresse, r.id, r.rows) for r in recover_addresses(df, registry(spark)).collect())
    assert got == [("1 RUE DE L EGLISE", "a", 3), ("1 RUE DE L EGLISE", "b", 3)]


def test_the_longest_registry_text_counts(spark):
    texts = ["2 BIS rue haute, bât. 3", "2, RUE HAUTE", "2 rue basse", "1 rue de l'eglise apt 4", "2 ruelle", "", None, "2 rue " + "x " * 9000]
    df = spark.createDataFrame([(i, t, "01000") for i, t in enumerate(texts)], "i int, adresse_brute string, code_postal_brut string")
    got = {r.i: (r.identifiant_ban, r.candidates) for r in longest_matches(df, registry(spark), ["i"]).collect()}
    assert got == {0: ("c", 1), 1: ("d", 1), 2: ("e", 1), 3: (None, 2), 7: ("e", 1)}
    assert longest_matches(df, registry(spark).limit(0), ["i"]).count() == 0


def test_packed_matches_hold_every_pair_once(spark):
    """Many rows and many points of one made-up address stay lists until they are unpacked."""
    consumption = spark.createDataFrame(
        [(2021, "1 rue A", "01001", "Ville", f"seg{i}" if i else None) for i in range(30)] * 2
        + [(2021, "2 rue A", "01001", "Ville", "x"), (2022, "1 rue A", "01001", "Ville", "x"), (2021, None, None, "ville", "x")],
        "annee int, adresse string, code_commune string, nom_commune string, segment string")
    registry = spark.createDataFrame(
        [(f"p{i}", "1", "rue a", "01001", "ville") for i in range(40)] + [("q", "3", "rue a", "01001", "ville")],
        "id string, numero string, nom_voie string, code_insee string, nom_commune string")
    pairs = match_addresses(consumption, registry, [2021])
    packed = match_addresses_packed(consumption, registry, [2021])
    assert packed.count() == 1 and pairs.count() == 60 * 40
    for at_once in (7, 10_000):
        found = unpack_matches(match_addresses_packed(consumption, registry, [2021], at_once)).select(*pairs.columns)
        assert found.exceptAll(pairs).isEmpty() and pairs.exceptAll(found).isEmpty()
