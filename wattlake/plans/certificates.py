"""Jobs over the certificate tables: typed views of their text fields and
data-quality profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions import category_text, coerce_numeric, energy_class, year_of
from wattlake.operators import profiling
from wattlake.operators.addresses import longest_matches
from wattlake.operators.features import encode_ordinal as apply_encoder
from wattlake.operators.features import fit_ordinal_encoder
from wattlake.operators.tables import align_features as align
from wattlake.operators.tables import project_columns
from wattlake.plans import tables as T
from wattlake.plans.energy_reports import FOLD_SQL, _class_sql, _num_sql
from wattlake.schemas import DASHBOARD_CATEGORIES, STAGED_YEARS


def certificate_year(spark: SparkSession, root: str) -> DataFrame:
    """Year of each certificate's establishment date; null when the text is not a date."""
    d = T.existing_certificates(spark, root)
    return d.select("n_dpe", "i", "date_etablissement_dpe",
                    year_of("date_etablissement_dpe").cast("int").alias("certificate_year"))


CERTIFICATE_YEAR_SQL = """
SELECT n_dpe, i, date_etablissement_dpe,
  CAST(CASE WHEN regexp_matches(date_etablissement_dpe,
      '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$')
    THEN year(try_strptime(substr(date_etablissement_dpe, 1, 10), '%Y-%m-%d')) END AS INTEGER)
    AS certificate_year
FROM dpe_existing"""


def _both_tables(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Columns of all certificates, with the ``dataset`` they belong to."""
    tables = {"existing": T.existing_certificates(spark, root), "new_build": T.new_build_certificates(spark, root)}
    first, second = (t.select(F.lit(name).alias("dataset"), *columns) for name, t in tables.items())
    return first.unionByName(second)


def certificate_year_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Certificates per dataset and year, and whether the ingested tables hold the year."""
    years = _both_tables(spark, root, year_of("date_etablissement_dpe").cast("int").alias("annee"))
    held = F.coalesce(F.col("annee").isin(list(STAGED_YEARS)), F.lit(False))
    return years.groupBy("dataset", "annee").agg(F.count(F.lit(1)).alias("rows")).withColumn("ingested", held)


CERTIFICATE_YEAR_DISTRIBUTION_SQL = f"""
WITH y AS (SELECT 'existing' AS dataset, certificate_year AS annee FROM ({CERTIFICATE_YEAR_SQL})
  UNION ALL SELECT 'new_build', certificate_year FROM ({CERTIFICATE_YEAR_SQL.replace("dpe_existing", "dpe_new_build")}))
SELECT dataset, annee, count(*) AS rows, coalesce(annee IN (2021, 2022, 2023), false) AS ingested
FROM y GROUP BY dataset, annee"""


def geocode_certificates(spark: SparkSession, root: str) -> DataFrame:
    """Registry addresses for certificates that were never geocoded."""
    missing = (_both_tables(spark, root, "i", "n_dpe", "identifiant_ban", "code_postal_brut", "adresse_brute")
               .where("identifiant_ban IS NULL").dropDuplicates(["dataset", "i"]))
    found = longest_matches(missing, T.registry(spark, root), ["dataset", "i"])
    return missing.select("dataset", "i", "n_dpe").join(found, ["dataset", "i"], "left").select(
        "dataset", "i", "n_dpe", "identifiant_ban", F.coalesce("candidates", F.lit(0)).alias("candidates"))


_REGISTRY_FOLD_SQL = FOLD_SQL.format("concat_ws(' ', numero, rep, nom_voie)")
GEOCODE_CERTIFICATES_SQL = f"""
WITH c AS (
  SELECT dataset, i, any_value(n_dpe) AS n_dpe, any_value(code_postal_brut) AS p,
    {FOLD_SQL.format("any_value(adresse_brute)")} AS f
  FROM (SELECT 'existing' AS dataset, i, n_dpe, identifiant_ban, code_postal_brut, adresse_brute FROM dpe_existing
        UNION ALL SELECT 'new_build', i, n_dpe, identifiant_ban, code_postal_brut, adresse_brute FROM dpe_new_build)
  WHERE identifiant_ban IS NULL GROUP BY dataset, i),
r AS (SELECT code_postal AS p, {_REGISTRY_FOLD_SQL} AS f, count(*) AS n, min(id) AS id
  FROM address_registry GROUP BY ALL),
m AS (SELECT c.dataset, c.i, arg_max(r.n, length(r.f)) AS n, arg_max(r.id, length(r.f)) AS id
  FROM c JOIN r ON r.p = c.p AND r.f != '' AND (c.f = r.f OR starts_with(c.f, r.f || ' ')) GROUP BY ALL)
SELECT c.dataset, c.i, c.n_dpe, CASE WHEN m.n = 1 THEN m.id END AS identifiant_ban, coalesce(m.n, 0) AS candidates
FROM c LEFT JOIN m USING (dataset, i)"""


def coerce_numeric_measures(spark: SparkSession, root: str) -> DataFrame:
    """The certificate's text measures as numbers; junk becomes missing."""
    d = T.existing_certificates(spark, root)
    return d.select("n_dpe", "i",
                    coerce_numeric("surface_habitable_logement").alias("surface_m2"),
                    coerce_numeric("conso_5_usages_par_m2_e_primaire").alias("kwh_m2_primary"),
                    coerce_numeric("conso_5_usages_e_primaire").alias("kwh_primary"),
                    coerce_numeric("cout_total_5_usages").alias("cost_total_eur"))


COERCE_NUMERIC_MEASURES_SQL = f"""
SELECT n_dpe, i, {_num_sql("surface_habitable_logement")} AS surface_m2,
  {_num_sql("conso_5_usages_par_m2_e_primaire")} AS kwh_m2_primary,
  {_num_sql("conso_5_usages_e_primaire")} AS kwh_primary,
  {_num_sql("cout_total_5_usages")} AS cost_total_eur
FROM dpe_existing"""

CATEGORY_TEXT_COLUMNS = ("qualite_isolation_murs", "etiquette_dpe", "type_batiment",
                         "zone_climatique")


def category_text_values(spark: SparkSession, root: str) -> DataFrame:
    """Categorical certificate values as category text, missing as 'nan'."""
    d = T.existing_certificates(spark, root)
    return d.select("n_dpe", "i", *[category_text(c).alias(c) for c in CATEGORY_TEXT_COLUMNS])


CATEGORY_TEXT_SQL = "SELECT n_dpe, i, " + ", ".join(
    f"coalesce({c}, 'nan') AS {c}" for c in CATEGORY_TEXT_COLUMNS) + " FROM dpe_existing"


def certificate_energy_class(spark: SparkSession, root: str) -> DataFrame:
    """Class A-G of each certificate's printed primary kWh/m2."""
    d = T.existing_certificates(spark, root)
    x = coerce_numeric("conso_5_usages_par_m2_e_primaire")
    return d.select("n_dpe", "i", x.alias("kwh_m2_primary"), energy_class(x).alias("computed_class"))


ENERGY_CLASS_SQL = f"""
SELECT n_dpe, i, x AS kwh_m2_primary, {_class_sql("x")} AS computed_class
FROM (SELECT n_dpe, i, {_num_sql("conso_5_usages_par_m2_e_primaire")} AS x FROM dpe_existing) t"""

TRAINING_COLUMNS = ("a_missing_feature", "surface_habitable_logement", "ubat_w_m2_k")


def align_features(spark: SparkSession, root: str) -> DataFrame:
    """Certificate features shaped to a saved training column list."""
    return align(T.existing_certificates(spark, root), TRAINING_COLUMNS, keep=("n_dpe", "i"))


ALIGN_FEATURES_SQL = f"""
SELECT n_dpe, i, 0.0::DOUBLE AS a_missing_feature,
  {_num_sql("surface_habitable_logement")} AS surface_habitable_logement,
  {_num_sql("ubat_w_m2_k")} AS ubat_w_m2_k
FROM dpe_existing"""

SEGMENT_EXPORT_COLUMNS = ("n_dpe", "etiquette_dpe", "type_batiment", "categorie_enr",
                          "surface_habitable_logement", "etiquette_dpe",
                          "conso_5_usages_e_primaire")


def select_clustering_columns(spark: SparkSession, root: str) -> DataFrame:
    """The segmentation export's named columns of new-build certificates, each once."""
    return project_columns(T.new_build_certificates(spark, root), SEGMENT_EXPORT_COLUMNS)


SELECT_CLUSTERING_COLUMNS_SQL = """
SELECT n_dpe, etiquette_dpe, type_batiment, categorie_enr, surface_habitable_logement,
       conso_5_usages_e_primaire
FROM dpe_new_build"""


def encode_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """The eighteen dashboard categories encoded as code-point ranks of their text."""
    d = T.existing_certificates(spark, root)
    encoder = fit_ordinal_encoder(d, DASHBOARD_CATEGORIES)
    return apply_encoder(d, encoder, DASHBOARD_CATEGORIES, keep=("n_dpe", "i"))


ENCODE_ORDINAL_SQL = "SELECT n_dpe, i, " + ", ".join(
    f"(dense_rank() OVER (ORDER BY coalesce({c}, 'nan') COLLATE \"C\") - 1)::DOUBLE AS {c}"
    for c in DASHBOARD_CATEGORIES) + " FROM dpe_existing"


def column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Name, type, position and non-null count of every existing-home certificate column."""
    return profiling.column_summary(T.existing_certificates(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing count and share of every new-build certificate column."""
    return profiling.null_profile(T.new_build_certificates(spark, root))


def well_filled_columns(spark: SparkSession, root: str, max_pct: float = 30.0) -> DataFrame:
    """New-build certificate columns with a missing share strictly under ``max_pct``."""
    return profiling.well_filled_columns(T.new_build_certificates(spark, root), max_pct)


def value_counts(spark: SparkSession, root: str, column: str = "etiquette_dpe") -> DataFrame:
    """Frequency of each certified label among existing homes, largest first."""
    return profiling.value_counts(T.existing_certificates(spark, root), column)


VALUE_COUNTS_SQL = """
SELECT etiquette_dpe AS value, count(*) AS count FROM dpe_existing
WHERE etiquette_dpe IS NOT NULL GROUP BY etiquette_dpe ORDER BY count DESC, value"""


def certificate_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of values breaking the declared types, per table, column and rule."""
    return (profiling.validation_report(T.existing_certificates(spark, root), "dpe_existing")
            .unionByName(profiling.validation_report(T.new_build_certificates(spark, root),
                                                     "dpe_new_build")))

