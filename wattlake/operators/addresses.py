"""Matching metered consumption to the national address registry.

Both sides get a normalised text key; the match is an exact equi-join on it.
The registry is scanned and keyed once for all years. No side is forced to a
broadcast: the registry grows with the country, so the join is left to
Catalyst and adaptive execution, which broadcasts only below the size
threshold and splits skewed key partitions at run time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.text import address_key, compose_address, fold_text
from wattlake.schemas import CONSUMPTION_KEY_PARTS, REGISTRY_KEY_PARTS, STAGED_YEARS


def consumption_key(df: DataFrame, parts=CONSUMPTION_KEY_PARTS) -> DataFrame:
    """Add ``adresse_brute``, the normalised key of a consumption row."""
    return df.withColumn("adresse_brute", address_key(*parts))


def registry_keys(registry: DataFrame, parts=REGISTRY_KEY_PARTS) -> DataFrame:
    """The registry pruned to its key and id: ``adresse_normalisee_insee``, ``id``."""
    return registry.select(
        address_key(*parts).alias("adresse_normalisee_insee"), F.col("id"))


def match_addresses(consumption: DataFrame, registry: DataFrame,
                    years: Iterable[int] | None = STAGED_YEARS) -> DataFrame:
    """Inner join of consumption rows to registry points on equal keys.

    Adds ``adresse_brute``, ``adresse_normalisee_insee`` and ``id``. Unmatched
    rows vanish; a key held by several registry points multiplies the row;
    repeated consumption rows stay repeated. ``years`` filters ``annee`` first
    (pushed down to the scan); None keeps all years.
    """
    if years is not None:
        consumption = consumption.filter(F.col("annee").isin(list(years)))
    left = consumption_key(consumption)
    right = registry_keys(registry)
    return left.join(right, left["adresse_brute"] == right["adresse_normalisee_insee"],
                     "inner")


def _gathered(df: DataFrame, key: str, values, name: str, at_once: int) -> DataFrame:
    """The ``values`` of each ``key`` as lists of up to ``at_once``."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return (df.select(key, values.alias(name), F.floor((place - 1) / at_once).alias("_part"))
            .groupBy(key, "_part").agg(F.collect_list(name).alias(name)).drop("_part"))


def match_addresses_packed(consumption: DataFrame, registry: DataFrame, years: Iterable[int],
                           at_once: int = 10_000) -> DataFrame:
    """The pairs of ``match_addresses`` as lists: for each shared key the consumption
    ``rows`` and the registry ``ids`` that it pairs, up to ``at_once`` of each in a row.

    Pairs multiply where several rows and several points share a key; the lists do not.
    ``unpack_matches`` makes the pairs of them.
    """
    left = consumption_key(consumption.filter(F.col("annee").isin(list(years))))
    rows = _gathered(left.where("adresse_brute IS NOT NULL"), "adresse_brute", F.struct(*consumption.columns), "rows", at_once)
    ids = _gathered(registry_keys(registry), "adresse_normalisee_insee", F.struct("id"), "ids", at_once)
    return rows.join(ids, rows["adresse_brute"] == ids["adresse_normalisee_insee"]).drop("adresse_normalisee_insee")


def unpack_matches(packed: DataFrame) -> DataFrame:
    """Every pair of the lists of ``match_addresses_packed``, as ``match_addresses`` gives them."""
    rows = packed.select("adresse_brute", "ids", F.inline("rows"))
    columns = [c for c in rows.columns if c not in ("adresse_brute", "ids")]
    return rows.select(*columns, "adresse_brute", F.col("adresse_brute").alias("adresse_normalisee_insee"), F.inline("ids"))


def registry_key_fanout(registry: DataFrame) -> DataFrame:
    """Registry keys held by two or more address points, with their sorted ids."""
    keyed = registry_keys(registry)
    return (keyed.groupBy("adresse_normalisee_insee")
            .agg(F.count(F.lit(1)).alias("ids"), F.sort_array(F.collect_list("id")).alias("id_list"))
            .filter(F.col("ids") >= 2)
            .withColumnRenamed("adresse_normalisee_insee", "address_key"))


def _matched_flag(consumption: DataFrame, registry: DataFrame) -> DataFrame:
    """Consumption rows with a boolean ``matched``: their key exists in the registry.

    The registry keys are deduplicated before the join, so fan-out never
    multiplies rows here, and a hot key costs one row on the build side.
    """
    keys = (registry_keys(registry).select("adresse_normalisee_insee").distinct()
            .withColumn("matched", F.lit(True)))
    left = consumption_key(consumption)
    joined = left.join(keys, left["adresse_brute"] == keys["adresse_normalisee_insee"], "left")
    return joined.drop("adresse_normalisee_insee").withColumn(
        "matched", F.coalesce(F.col("matched"), F.lit(False)))


def unmatched_consumption(consumption: DataFrame, registry: DataFrame,
                          years: Iterable[int] = STAGED_YEARS) -> DataFrame:
    """Per year, commune code and key: consumption rows whose key is not in the registry."""
    left = consumption_key(consumption.filter(F.col("annee").isin(list(years))))
    keys = registry_keys(registry).select("adresse_normalisee_insee")
    missing = left.join(keys, left["adresse_brute"] == keys["adresse_normalisee_insee"],
                        "left_anti")
    return (missing.groupBy("annee", "code_commune", "adresse_brute")
            .agg(F.count(F.lit(1)).alias("rows")))


def recover_addresses(consumption: DataFrame, registry: DataFrame,
                      years: Iterable[int] = STAGED_YEARS) -> DataFrame:
    """Registry addresses for the consumption addresses that the exact match loses.

    An address without an exact match is looked up in its commune by its folded text,
    whatever the accents, punctuation and commune name. Each candidate gives a row with
    its ``id`` and the address's number of consumption ``rows``. Only distinct unmatched
    addresses are folded on the consumption side.
    """
    address = list(CONSUMPTION_KEY_PARTS)
    counted = (consumption.filter(F.col("annee").isin(list(years))).groupBy(*address)
               .agg(F.count(F.lit(1)).alias("rows")))
    keys = registry_keys(registry).select("adresse_normalisee_insee")
    left = consumption_key(counted)
    missing = left.join(keys, left["adresse_brute"] == keys["adresse_normalisee_insee"], "left_anti")
    wanted = missing.where("adresse IS NOT NULL").select(*address, "rows", fold_text("adresse").alias("folded"))
    points = registry.select("id", "code_insee", fold_text(compose_address("numero", "nom_voie")).alias("street"))
    return (wanted.where("folded != ''")
            .join(points, (F.col("code_commune") == F.col("code_insee")) & (F.col("folded") == F.col("street")))
            .select(*address, "id", "rows"))


def longest_matches(missing: DataFrame, registry: DataFrame, key: list[str]) -> DataFrame:
    """For each row of ``missing``, the registry address that its ``adresse_brute`` begins with.

    Within the postal code, the longest folded registry text that is the row's whole
    text or its beginning up to a space counts. ``candidates`` is the number of registry
    rows with that text, ``identifiant_ban`` the id if there is one alone. Every beginning
    of a text is looked up by equality, so the join needs no comparison of ranges.
    """
    points = (registry.select("id", F.col("code_postal").alias("postal"),
                              fold_text(compose_address("numero", "rep", "nom_voie")).alias("street"))
              .where("street != ''").groupBy("postal", "street")
              .agg(F.count(F.lit(1)).alias("candidates"), F.min("id").alias("id")))
    # No registry text has more words, so longer beginnings need not be looked up.
    longest = points.agg(F.max(F.size(F.split("street", " ")))).first()[0] or 0
    words = missing.select(*key, F.col("code_postal_brut").alias("postal"),
                           F.split(fold_text("adresse_brute"), " ", longest + 1).alias("words"))
    begins = F.transform(F.sequence(F.lit(1), F.least(F.size("words"), F.lit(max(longest, 1)))),
                         lambda n: F.struct(n.alias("length"), F.array_join(F.slice("words", 1, n), " ").alias("street")))
    found = (words.where("words IS NOT NULL").select(*key, "postal", F.explode(begins).alias("begin"))
             .select(*key, "postal", "begin.*").join(points, ["postal", "street"]))
    best = found.groupBy(*key).agg(F.max(F.struct("length", "candidates", "id")).alias("best"))
    return best.select(*key, F.when(F.col("best.candidates") == 1, F.col("best.id")).alias("identifiant_ban"),
                       "best.candidates")


def match_rate_by_commune(consumption: DataFrame, registry: DataFrame,
                          years: Iterable[int] = STAGED_YEARS) -> DataFrame:
    """Share of consumption rows per year and commune whose key finds a registry point."""
    flagged = _matched_flag(consumption.filter(F.col("annee").isin(list(years))), registry)
    return (flagged.groupBy("annee", "code_commune")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("matched")).alias("matched_rows"))
            .withColumn("match_rate", F.col("matched_rows") / F.col("rows")))


def distinct_matched_addresses(matched: DataFrame) -> DataFrame:
    """Distinct (year, consumption key, registry id) among matched rows."""
    return matched.select("annee", "adresse_brute", "id").distinct()


def normalized_address_keys(registry: DataFrame, consumption: DataFrame) -> DataFrame:
    """The key of every registry row (with its id) and of every consumption row."""
    reg = registry.select(F.lit("registry").alias("source"), F.col("id").alias("ref"),
                          address_key(*REGISTRY_KEY_PARTS).alias("address_key"))
    con = consumption.select(F.lit("consumption").alias("source"),
                             F.lit(None).cast("string").alias("ref"),
                             address_key(*CONSUMPTION_KEY_PARTS).alias("address_key"))
    return reg.unionByName(con)
