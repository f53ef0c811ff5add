"""Reports on metered use against certificate estimates, per year and address.

Each function takes a session and the folder of the lake tables and returns a
lazy DataFrame. The SQL constants state the same results over the raw tables
(as DuckDB views named like the tables) and serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlake.operators import energy as ops
from wattlake.operators.addresses import distinct_matched_addresses as distinct_matched
from wattlake.operators.tables import named_and_others, numeric_columns
from wattlake.plans import tables as T
from wattlake.schemas import (
    CERTIFICATE_OVERVIEW,
    CONSUMPTION_COLUMNS,
    CONSUMPTION_MEASURES,
    NOT_IN_REPORT_OVERVIEW,
    PER_SITE_MWH,
    UNDECLARED_CERTIFICATE_COLUMNS,
)
from wattlake.session import scratch_path
from wattlake.sources.files import read_csv_with_schema
from wattlake.sources.sinks import write_csv

# --- SQL building blocks over the raw tables --------------------------------

NORM_SQL = "lower(regexp_replace({}, '[\\t\\n\\x0B\\f\\r ]+', ' ', 'g'))"


# The letters and digits of a text, without accents, case or punctuation.
FOLD_SQL = "trim(regexp_replace(lower(strip_accents({})), '[^\\pL\\p{{Nd}}]+', ' ', 'g'))"


def _num_sql(expr: str) -> str:
    return (f"(CASE WHEN regexp_matches({expr}, '^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *$') "
            f"THEN CAST(trim({expr}) AS DOUBLE) END)")


def _div_sql(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) = 0 THEN NULL ELSE ({a}) / ({b}) END)"


def _class_sql(x: str) -> str:
    return (f"(CASE WHEN {x} BETWEEN 0 AND 50 THEN 'A' WHEN {x} BETWEEN 51 AND 90 THEN 'B' "
            f"WHEN {x} BETWEEN 91 AND 150 THEN 'C' WHEN {x} BETWEEN 151 AND 230 THEN 'D' "
            f"WHEN {x} BETWEEN 231 AND 330 THEN 'E' WHEN {x} BETWEEN 331 AND 450 THEN 'F' "
            f"WHEN {x} >= 451 THEN 'G' ELSE 'Inconnu' END)")


STAGED_SQL = f"""
staged AS (
  SELECT c.*, c.adresse_brute_ AS adresse_brute, r.adresse_normalisee_insee, r.id
  FROM (SELECT *, {NORM_SQL.format("concat_ws(' ', adresse, code_commune, nom_commune)")} AS adresse_brute_
        FROM meter_consumption WHERE annee IN (2021, 2022, 2023)) c
  JOIN (SELECT id, {NORM_SQL.format("concat_ws(' ', numero, nom_voie, code_insee, nom_commune)")}
               AS adresse_normalisee_insee FROM address_registry) r
    ON c.adresse_brute_ = r.adresse_normalisee_insee
)"""

MEASURED_SQL = STAGED_SQL + f""",
analysis AS (
  SELECT s.annee, s.id, s.{PER_SITE_MWH} AS per_site, d.*
  FROM staged s JOIN (SELECT * EXCLUDE (id) FROM dpe_existing) d ON s.id = d.identifiant_ban
),
measured AS (
  SELECT *, metered_kwh - estimated_kwh AS gap_kwh FROM (
    SELECT *,
      CASE WHEN isnan(per_site) THEN NULL ELSE per_site END * 1000 AS metered_kwh,
      {_num_sql("surface_habitable_logement")} AS surface_m2,
      {_num_sql("conso_5_usages_par_m2_e_primaire")} AS certificate_kwh_m2,
      {_num_sql("conso_5_usages_par_m2_e_primaire")} * {_num_sql("surface_habitable_logement")}
        AS estimated_kwh
    FROM analysis) x
)"""

# --- the report's input ------------------------------------------------------


def write_analysis_table(spark: SparkSession, root: str, target: str) -> StructType:
    """Write the report's input as headed ',' CSV, packed with gzip: every consumption row that finds a
    registry address, with each certificate of that address. Returns its schema.

    Columns are those of both tables; ``id`` is the registry address, and the
    certificate's own is ``certificate_id``."""
    certificates = T.existing_certificates(spark, root).withColumnRenamed("id", "certificate_id")
    staged = T.certified_consumption(spark, root).select(*CONSUMPTION_COLUMNS, "id")
    table = staged.join(certificates, F.col("id") == F.col("identifiant_ban"))
    write_csv(table, target, sep=",", compression="gzip")
    return table.schema


def stored_analysis_table(spark: SparkSession, root: str) -> DataFrame:
    """The report's input, written as CSV and read back."""
    target = scratch_path(spark, "analysis-table")
    return read_csv_with_schema(spark, target, write_analysis_table(spark, root, target), sep=",")


def build_analysis_table(spark: SparkSession, root: str) -> DataFrame:
    """The report's input with its main columns by name and the rest as one array."""
    certificate = [c for c in CERTIFICATE_OVERVIEW if c not in NOT_IN_REPORT_OVERVIEW]
    added = [c for c in UNDECLARED_CERTIFICATE_COLUMNS if c != "categorie_enr"]
    return named_and_others(stored_analysis_table(spark, root),
                            [*CONSUMPTION_COLUMNS, "id", *certificate, "certificate_id", *added])


STORED_ANALYSIS_TABLE_SQL = "WITH " + STAGED_SQL + """
SELECT s.* EXCLUDE (adresse_brute, adresse_brute_, adresse_normalisee_insee), d.* RENAME (id AS certificate_id)
FROM staged s JOIN dpe_existing d ON s.id = d.identifiant_ban"""


# --- queries -----------------------------------------------------------------


def consumption_measures(spark: SparkSession, root: str) -> DataFrame:
    """Per analysis row: metered kWh, certificate estimate, metered kWh/m2, gap and gap %."""
    m = T.measured_analysis(spark, root)
    return m.select("annee", "id", "n_dpe", "metered_kwh", "estimated_kwh", "metered_kwh_m2",
                    "gap_kwh", "gap_pct")


CONSUMPTION_MEASURES_SQL = "WITH " + MEASURED_SQL + f"""
SELECT annee, id, n_dpe, metered_kwh, estimated_kwh,
       {_div_sql("metered_kwh", "surface_m2")} AS metered_kwh_m2, gap_kwh,
       {_div_sql("100 * gap_kwh", "estimated_kwh")} AS gap_pct
FROM measured"""


def filter_gap_band(spark: SparkSession, root: str, low: float = -800.0,
                    high: float = 1000.0) -> DataFrame:
    """Analysis rows whose metered-minus-estimated gap lies in [low, high]."""
    m = ops.filter_gap_band(T.measured_analysis(spark, root), low, high)
    return m.select("annee", "id", "n_dpe", "gap_kwh")


GAP_BAND_ROWS_SQL = "WITH " + MEASURED_SQL + """
SELECT annee, id, n_dpe, gap_kwh FROM measured WHERE gap_kwh BETWEEN -800 AND 1000"""


def address_mean_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Mean metered kWh/m2 per year and certified address over gap-filtered rows."""
    m = ops.filter_gap_band(T.report_analysis(spark, root))
    return ops.address_mean_intensity(m)


ADDRESS_MEAN_INTENSITY_SQL = "WITH " + MEASURED_SQL + f"""
SELECT annee, adresse_ban, avg({_div_sql("metered_kwh", "surface_m2")}) AS mean_metered_kwh_m2,
       count(*) AS rows
FROM measured WHERE gap_kwh BETWEEN -800 AND 1000 AND adresse_ban IS NOT NULL
GROUP BY annee, adresse_ban"""


def address_first_record(spark: SparkSession, root: str) -> DataFrame:
    """The first gap-filtered record of each year and certified address, nulls kept."""
    m = ops.filter_gap_band(T.report_analysis(spark, root))
    return ops.address_first_record(
        m, ["n_dpe", "id", "metered_kwh", "type_installation_chauffage", "modele_dpe"])


_FIRST_SQL = """
first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY annee, adresse_ban
      ORDER BY n_dpe NULLS LAST, id NULLS LAST, metered_kwh NULLS LAST, i NULLS LAST) AS rn
    FROM measured WHERE gap_kwh BETWEEN -800 AND 1000 AND adresse_ban IS NOT NULL) t
  WHERE rn = 1
)"""

ADDRESS_FIRST_RECORD_SQL = "WITH " + MEASURED_SQL + "," + _FIRST_SQL + """
SELECT annee, adresse_ban, n_dpe, id, metered_kwh, type_installation_chauffage, modele_dpe
FROM first"""


def address_energy_report(spark: SparkSession, root: str) -> DataFrame:
    """Per year and certified address: metered against estimated use and the
    class the meter implies."""
    return ops.address_report(T.report_analysis(spark, root))


_REPORT_SQL = MEASURED_SQL + "," + _FIRST_SQL + f""",
means AS (
  SELECT annee, adresse_ban, avg({_div_sql("metered_kwh", "surface_m2")}) AS mean_metered_kwh_m2
  FROM measured WHERE gap_kwh BETWEEN -800 AND 1000 AND adresse_ban IS NOT NULL
  GROUP BY annee, adresse_ban
),
report AS (
  SELECT f.annee, f.adresse_ban, f.metered_kwh, f.estimated_kwh, f.gap_kwh,
    {_div_sql("100 * f.gap_kwh", "f.estimated_kwh")} AS gap_pct,
    f.surface_m2, f.certificate_kwh_m2, f.type_batiment, f.etiquette_dpe,
    f.type_installation_chauffage, f.type_energie_principale_chauffage,
    f.qualite_isolation_murs, f.qualite_isolation_menuiseries, f.zone_climatique,
    f.modele_dpe, f.indicateur_confort_ete,
    {_class_sql(_div_sql("f.estimated_kwh", "f.surface_m2"))} AS estimated_class,
    m.mean_metered_kwh_m2, {_class_sql("m.mean_metered_kwh_m2")} AS metered_class
  FROM first f JOIN means m ON f.annee = m.annee AND f.adresse_ban = m.adresse_ban
)"""

ADDRESS_ENERGY_REPORT_SQL = "WITH " + _REPORT_SQL + "\nSELECT * FROM report"


def class_agreement_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Report addresses counted by certified label and meter-implied class per year."""
    return ops.class_agreement(address_energy_report(spark, root))


CLASS_AGREEMENT_MATRIX_SQL = "WITH " + _REPORT_SQL + """
SELECT annee, etiquette_dpe, metered_class, count(*) AS addresses
FROM report GROUP BY annee, etiquette_dpe, metered_class"""


def expand_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Each report row paired with every other target class and every tariff."""
    out = ops.expand_scenarios(address_energy_report(spark, root))
    return out.select("annee", "adresse_ban", "current_class", "target_class",
                      "target_kwh_m2", "tariff", "price_eur_kwh")


_OPTIONS_SQL = """
targets(target_class, target_kwh_m2) AS (VALUES ('A', 25.0::DOUBLE), ('B', 70.5), ('C', 120.5),
  ('D', 190.5), ('E', 280.5), ('F', 390.5), ('G', 500.0)),
prices(tariff, price_eur_kwh) AS (VALUES ('Base', 0.2516::DOUBLE), ('Heures Pleines', 0.27),
  ('Heures Creuses', 0.2068)),
scen AS (
  SELECT r.*, r.metered_class AS current_class, t.target_class, t.target_kwh_m2,
         p.tariff, p.price_eur_kwh
  FROM report r, targets t, prices p WHERE t.target_class <> r.metered_class
)"""

EXPAND_SCENARIOS_SQL = "WITH " + _REPORT_SQL + "," + _OPTIONS_SQL + """
SELECT annee, adresse_ban, current_class, target_class, target_kwh_m2, tariff, price_eur_kwh
FROM scen"""


def renovation_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Price each move to another energy class under each tariff, per address and year."""
    return ops.renovation_scenarios(ops.expand_scenarios(address_energy_report(spark, root)))


RENOVATION_SCENARIOS_SQL = "WITH " + _REPORT_SQL + "," + _OPTIONS_SQL + f"""
SELECT annee, adresse_ban, current_class, target_class, tariff,
  mean_metered_kwh_m2 AS kwh_m2_before, target_kwh_m2 AS kwh_m2_after,
  (target_kwh_m2 - mean_metered_kwh_m2) * surface_m2 AS delta_kwh,
  {_div_sql("(target_kwh_m2 - mean_metered_kwh_m2) * surface_m2", "surface_m2")} AS delta_kwh_per_m2,
  abs((target_kwh_m2 - mean_metered_kwh_m2) * surface_m2) AS abs_delta_kwh,
  metered_kwh + (target_kwh_m2 - mean_metered_kwh_m2) * surface_m2 AS new_total_kwh,
  (target_kwh_m2 - mean_metered_kwh_m2) * surface_m2 * price_eur_kwh AS cost_eur,
  CASE WHEN mean_metered_kwh_m2 > target_kwh_m2 THEN 'reduction' ELSE 'increase' END AS direction
FROM scen"""


def gap_by_certified_label(spark: SparkSession, root: str) -> DataFrame:
    """Rows, mean and median gap per certified label, before any gap filter."""
    return ops.gap_by_label(T.measured_analysis(spark, root))


GAP_BY_CERTIFIED_LABEL_SQL = "WITH " + MEASURED_SQL + """
SELECT etiquette_dpe, count(*) AS rows, avg(gap_kwh) AS mean_gap_kwh,
       median(gap_kwh) AS median_gap_kwh
FROM measured WHERE gap_kwh IS NOT NULL GROUP BY etiquette_dpe"""


def exact_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact deciles and quartiles of the gap per year over all analysis rows."""
    return ops.exact_gap_quantiles(T.measured_analysis(spark, root))


EXACT_GAP_QUANTILES_SQL = "WITH " + MEASURED_SQL + """,
g AS (SELECT annee, gap_kwh, row_number() OVER (PARTITION BY annee ORDER BY gap_kwh) AS rn,
             count(*) OVER (PARTITION BY annee) AS n
      FROM measured WHERE gap_kwh IS NOT NULL),
qs(q) AS (VALUES (0.1::DOUBLE), (0.25), (0.5), (0.75), (0.9))
SELECT g.annee, qs.q, g.gap_kwh FROM g, qs
WHERE g.rn = least(g.n, greatest(1, ceil(qs.q * g.n - 1e-9)))"""


def approx_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles and quartiles of the gap per year over all analysis rows."""
    return ops.approx_gap_quantiles(T.measured_analysis(spark, root))


def project_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Numeric columns of the analysis table usable as model features."""
    return numeric_columns(T.analysis_table(spark, root), exclude=CONSUMPTION_MEASURES)


def distinct_matched_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct matched (year, normalised consumption address, registry id)."""
    return distinct_matched(T.staged_consumption(spark, root))


DISTINCT_MATCHED_ADDRESSES_SQL = "WITH " + STAGED_SQL + """
SELECT DISTINCT annee, adresse_brute, id FROM staged"""


def renovation_potential_by_commune(spark: SparkSession, root: str) -> DataFrame:
    """Per year and commune of the certified address: reported addresses, those
    metered worse than class C, and the kWh and euros (Base tariff) if each of
    them reached class C."""
    report = ops.address_report(T.report_analysis(spark, root), extra_first=("code_insee_ban",))
    scenarios = ops.renovation_scenarios(ops.expand_scenarios(report), keep=("code_insee_ban",))
    return ops.renovation_potential(scenarios)


RENOVATION_POTENTIAL_BY_COMMUNE_SQL = "WITH " + _REPORT_SQL + """,
rep AS (
  SELECT r.*, f.code_insee_ban FROM report r
  JOIN first f ON f.annee = r.annee AND f.adresse_ban = r.adresse_ban
),
moves AS (
  SELECT annee, code_insee_ban, count(*) AS n,
         sum((120.5 - mean_metered_kwh_m2) * surface_m2) AS delta_kwh,
         sum((120.5 - mean_metered_kwh_m2) * surface_m2 * 0.2516) AS cost_eur
  FROM rep WHERE metered_class IN ('D', 'E', 'F', 'G')
  GROUP BY annee, code_insee_ban
)
SELECT c.annee, c.code_insee_ban, c.addresses, coalesce(m.n, 0)::BIGINT AS addresses_to_renovate,
       m.delta_kwh, m.cost_eur
FROM (SELECT annee, code_insee_ban, count(*) AS addresses FROM rep
      GROUP BY annee, code_insee_ban) c
LEFT JOIN moves m ON m.annee = c.annee AND m.code_insee_ban IS NOT DISTINCT FROM c.code_insee_ban"""


def report_coverage_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year, how much published consumption is left after each step of the report."""
    return ops.report_coverage(T.consumption(spark, root), T.registry(spark, root),
                               T.existing_certificates(spark, root))


REPORT_COVERAGE_BY_YEAR_SQL = f"""
WITH c AS (
  SELECT row_number() OVER () AS n, annee, 1000 * CASE WHEN NOT isnan({PER_SITE_MWH}) THEN {PER_SITE_MWH} END AS kwh,
    {NORM_SQL.format("concat_ws(' ', adresse, code_commune, nom_commune)")} AS k
  FROM meter_consumption WHERE annee IN (2021, 2022, 2023)),
p AS (
  SELECT c.n, c.annee, r.id, d.identifiant_ban, d.adresse_ban,
    c.kwh - {_num_sql("d.conso_5_usages_par_m2_e_primaire")} * {_num_sql("d.surface_habitable_logement")} AS gap
  FROM c LEFT JOIN address_registry r
    ON c.k = {NORM_SQL.format("concat_ws(' ', r.numero, r.nom_voie, r.code_insee, r.nom_commune)")}
  LEFT JOIN dpe_existing d ON d.identifiant_ban = r.id),
f AS (SELECT n, annee, true AS published, bool_or(id IS NOT NULL) AS matched,
    bool_or(identifiant_ban IS NOT NULL) AS certified, bool_or(gap IS NOT NULL) AS comparable,
    coalesce(bool_or(gap BETWEEN -800 AND 1000 AND adresse_ban IS NOT NULL), false) AS reported FROM p GROUP BY ALL),
s AS (UNPIVOT f ON published, matched, certified, comparable, reported INTO NAME step VALUE held)
SELECT annee, step, count(*) FILTER (held) AS rows,
  100.0 * count(*) FILTER (held) / count(*) AS share_pct
FROM s GROUP BY annee, step"""
