"""Metered use against certificate estimates: the analysis table and its reports.

The analysis table pairs each address-matched consumption row with every
certificate of that registry address (apartments share an address, so rows fan
out). Reports then aggregate per year and certified address in one pass with
partial (map-side) aggregation, so a hot address never gathers its rows in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.energy import (
    change_direction,
    consumption_gap,
    energy_class,
    estimated_kwh,
    gap_percent,
    metered_intensity,
    metered_kwh,
    renovation_delta,
    tariff_cost,
)
from wattlake.functions.numbers import coerce_numeric, nan_to_null, safe_divide
from wattlake.operators.addresses import consumption_key, registry_keys
from wattlake.operators.quantiles import exact_median, exact_quantiles
from wattlake.schemas import (
    CLASS_TARGET_KWH_M2,
    CONSUMPTION_KEY_PARTS,
    GAP_BAND_KWH,
    PER_SITE_MWH,
    REPORT_DESCRIPTORS,
    STAGED_YEARS,
    TARIFFS_EUR_KWH,
)

# Name given to the certificate's own feed-line id in the analysis table, where
# ``id`` is the registry address id.
CERTIFICATE_LINE_ID = "certificate_line_id"


def join_certificates(certificates: DataFrame, matched: DataFrame) -> DataFrame:
    """The analysis table: matched consumption rows joined to certificates on
    ``identifiant_ban = id``, every pair kept.

    Certificate columns whose names clash with matched-consumption columns are
    renamed: the certificate's feed-line ``id`` becomes ``certificate_line_id``
    and any other clash ``x`` (such as the assessor's ``adresse_brute``) becomes
    ``dpe_x``.
    """
    clashes = {c: (CERTIFICATE_LINE_ID if c == "id" else f"dpe_{c}")
               for c in certificates.columns if c in matched.columns}
    certs = certificates.withColumnsRenamed(clashes)
    return matched.join(certs, matched["id"] == certs["identifiant_ban"], "inner")


def weighted_analysis(certificates: DataFrame, matched: DataFrame) -> DataFrame:
    """The analysis table for the per-address reports, with repeats folded.

    Matched consumption rows are first reduced to one row per (year, registry
    id, metered kWh) with a ``weight`` (their count), before the join: rows
    that differ only in fields the reports never read give identical pairs,
    so folding them shrinks the join for addresses with many repeated or
    fanned-out rows without changing any report. Rows without a metered value
    are dropped (their gap is unknown, so no report keeps them).
    """
    folded = (matched.select("annee", "id", metered_kwh(PER_SITE_MWH).alias("metered_kwh"))
              .filter(F.col("metered_kwh").isNotNull())
              .groupBy("annee", "id", "metered_kwh").agg(F.count(F.lit(1)).alias("weight")))
    return join_certificates(certificates, folded)


def folded_readings(consumption: DataFrame) -> DataFrame:
    """The known per-site readings of each year and address as one row.

    It holds their mean, their number (``weight``) and their squared deviations from the
    mean (``spread``). Errors and least-squares fits over all readings follow from these,
    while pairs with registry points and certificates no longer multiply.
    """
    reading = nan_to_null(F.col(PER_SITE_MWH))
    return (consumption.filter(F.col("annee").isin(list(STAGED_YEARS)) & reading.isNotNull())
            .groupBy("annee", *CONSUMPTION_KEY_PARTS)
            .agg(F.avg(reading).alias(PER_SITE_MWH), F.count(reading).alias("weight"),
                 (F.var_pop(reading) * F.count(reading)).alias("spread")))


def with_measures(analysis: DataFrame) -> DataFrame:
    """Add metered, estimated, intensity and gap columns to analysis rows
    (``metered_kwh`` is kept when the rows already carry it)."""
    if "metered_kwh" not in analysis.columns:
        analysis = analysis.withColumn("metered_kwh", metered_kwh(PER_SITE_MWH))
    return (analysis
            .withColumn("surface_m2", coerce_numeric("surface_habitable_logement"))
            .withColumn("certificate_kwh_m2", coerce_numeric("conso_5_usages_par_m2_e_primaire"))
            .withColumn("estimated_kwh", estimated_kwh("certificate_kwh_m2", "surface_m2"))
            .withColumn("metered_kwh_m2", metered_intensity("metered_kwh", "surface_m2"))
            .withColumn("gap_kwh", consumption_gap("metered_kwh", "estimated_kwh"))
            .withColumn("gap_pct", gap_percent("gap_kwh", "estimated_kwh")))


def filter_gap_band(df: DataFrame, low: float = GAP_BAND_KWH[0],
                    high: float = GAP_BAND_KWH[1], col: str = "gap_kwh") -> DataFrame:
    """Rows whose gap lies in [low, high]; missing gaps are dropped."""
    return df.filter(F.col(col).between(F.lit(low), F.lit(high)))


def _first_record_order():
    """Ordering of the 'first' record: certificate number, address id, metered
    kWh, nulls last in each. The certificate line ``i`` settles the remaining
    ties, so the choice is repeatable (lines equal in ``i`` are copies)."""
    return F.struct(
        F.col("n_dpe").isNull(), F.col("n_dpe"),
        F.col("id").isNull(), F.col("id"),
        F.col("metered_kwh").isNull(), F.col("metered_kwh"),
        F.col("i").isNull(), F.col("i"))


def _weight(df: DataFrame):
    return F.col("weight") if "weight" in df.columns else F.lit(1)


def _mean(df: DataFrame, col: str):
    """Mean of ``col`` over rows, each counted ``weight`` times; nulls skipped."""
    w = _weight(df)
    x = F.col(col)
    return F.try_divide(F.sum(F.when(x.isNotNull(), x * w)),
                        F.sum(F.when(x.isNotNull(), w)).cast("double"))


def address_mean_intensity(measured: DataFrame) -> DataFrame:
    """Per year and certified address: unweighted mean metered kWh/m2 over the
    analysis rows (a folded row counts ``weight`` times) and their number."""
    return (measured.filter(F.col("adresse_ban").isNotNull())
            .groupBy("annee", "adresse_ban")
            .agg(_mean(measured, "metered_kwh_m2").alias("mean_metered_kwh_m2"),
                 F.sum(_weight(measured)).cast("bigint").alias("rows")))


def address_first_record(measured: DataFrame, columns) -> DataFrame:
    """Per year and certified address, the named columns of its first record.

    ``min_by`` over a struct keeps the record whole, missing values included,
    and aggregates partially before the shuffle.
    """
    rec = F.struct(*[F.col(c) for c in columns])
    return (measured.filter(F.col("adresse_ban").isNotNull())
            .groupBy("annee", "adresse_ban")
            .agg(F.min_by(rec, _first_record_order()).alias("first"))
            .select("annee", "adresse_ban", *[F.col(f"first.{c}").alias(c) for c in columns]))


REPORT_FIRST_COLUMNS = (
    "metered_kwh", "estimated_kwh", "gap_kwh", "gap_pct", "surface_m2",
    "certificate_kwh_m2", *REPORT_DESCRIPTORS,
)


def address_report(measured: DataFrame, extra_first=()) -> DataFrame:
    """One row per year and certified address of gap-filtered measured rows.

    From the first record: measures, descriptors and the class its estimate
    implies; from all records: the mean metered kWh/m2 and the class it implies.
    Both come from a single aggregation.
    """
    cols = (*REPORT_FIRST_COLUMNS, *extra_first)
    rec = F.struct(*[F.col(c) for c in cols])
    agg = (filter_gap_band(measured).filter(F.col("adresse_ban").isNotNull())
           .groupBy("annee", "adresse_ban")
           .agg(F.min_by(rec, _first_record_order()).alias("first"),
                _mean(measured, "metered_kwh_m2").alias("mean_metered_kwh_m2")))
    out = agg.select(
        "annee", "adresse_ban", *[F.col(f"first.{c}").alias(c) for c in cols],
        "mean_metered_kwh_m2")
    out = out.withColumn(
        "estimated_class",
        energy_class(safe_divide("estimated_kwh", "surface_m2")))
    out = out.withColumn("metered_class", energy_class("mean_metered_kwh_m2"))
    ordered = ["annee", "adresse_ban", *REPORT_FIRST_COLUMNS, "estimated_class",
               "mean_metered_kwh_m2", "metered_class", *extra_first]
    return out.select(*ordered)


def class_agreement(report: DataFrame) -> DataFrame:
    """Report addresses per year, certified label and meter-implied class."""
    return (report.groupBy("annee", "etiquette_dpe", "metered_class")
            .agg(F.count(F.lit(1)).alias("addresses")))


def scenario_options(targets=CLASS_TARGET_KWH_M2, prices=TARIFFS_EUR_KWH):
    """Every (target class, kWh/m2, tariff, price) combination as an array literal.

    The options are a fixed list (seven classes by three tariffs), so they are
    generated in each row's task: no join and no shuffle.
    """
    return F.array(*[
        F.struct(F.lit(cls).alias("target_class"), F.lit(float(kwh)).alias("target_kwh_m2"),
                 F.lit(name).alias("tariff"), F.lit(float(price)).alias("price_eur_kwh"))
        for cls, kwh in targets for name, price in prices])


def expand_scenarios(report: DataFrame, targets=CLASS_TARGET_KWH_M2,
                     prices=TARIFFS_EUR_KWH, current: str = "metered_class") -> DataFrame:
    """Pair every report row with each target class other than its current one
    and with each tariff. A current class outside the targets (Inconnu) keeps
    all of them."""
    base = report.withColumn("current_class", F.col(current))
    expanded = base.select("*", F.inline(scenario_options(targets, prices)))
    return expanded.filter(~F.col("target_class").eqNullSafe(F.col("current_class")))


def renovation_scenarios(scenarios: DataFrame, keep=()) -> DataFrame:
    """kWh and euro effect of each class change; 'before' is the address's mean
    metered kWh/m2. ``keep`` names extra report columns to carry along."""
    before = F.col("mean_metered_kwh_m2")
    after = F.col("target_kwh_m2")
    delta = renovation_delta(before, after, "surface_m2")
    return scenarios.select(
        "annee", "adresse_ban", *keep, "current_class", "target_class", "tariff",
        before.alias("kwh_m2_before"), after.alias("kwh_m2_after"),
        delta.alias("delta_kwh"),
        safe_divide(delta, "surface_m2").alias("delta_kwh_per_m2"),
        F.abs(delta).alias("abs_delta_kwh"),
        (F.col("metered_kwh") + delta).alias("new_total_kwh"),
        tariff_cost(delta, "price_eur_kwh").alias("cost_eur"),
        change_direction(before, after).alias("direction"))


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def gap_by_label(measured: DataFrame) -> DataFrame:
    """Rows, mean and exact median gap per certified label, before any gap filter.

    All three come from range-partitioned ranks (see
    ``wattlake.operators.quantiles``), so a label holding most rows is never
    gathered into one task.
    """
    return exact_median(measured, ["etiquette_dpe"], "gap_kwh").select(
        "etiquette_dpe", F.col("n").alias("rows"), F.col("mean").alias("mean_gap_kwh"),
        F.col("median").alias("median_gap_kwh"))


def exact_gap_quantiles(measured: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Per year, the gap at rank ceil(q * n) of the non-null gaps, for each q."""
    return exact_quantiles(measured, ["annee"], "gap_kwh", quantiles).select(
        "annee", F.col("quantile").alias("q"), F.col("value").alias("gap_kwh"))


def approx_gap_quantiles(measured: DataFrame, quantiles=QUANTILES,
                         accuracy: int = 10000) -> DataFrame:
    """Approximate gap quantiles per year with a mergeable sketch (rank error 1/accuracy)."""
    qs = list(quantiles)
    agg = (measured.filter(F.col("gap_kwh").isNotNull())
           .groupBy("annee")
           .agg(F.percentile_approx("gap_kwh", qs, accuracy).alias("values")))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                         F.col("values").alias("gap_kwh"))
    return (agg.select("annee", F.inline(pairs))
            .select("annee", F.col("q").cast("double"), F.col("gap_kwh").cast("double")))


CLASSES = "ABCDEFG"


def renovation_potential(scenarios: DataFrame, target: str = "C", tariff: str = "Base",
                         area: str = "code_insee_ban") -> DataFrame:
    """Per year and area: reported addresses, those metered worse than ``target``,
    and the total kWh and euro change if each of them reached ``target``.

    Each address is first folded to its move to the target, then areas are
    summed: one pass over the scenarios. Addresses already at or better than the
    target count as reported only.
    """
    moves = ((F.col("target_class") == target) & (F.col("tariff") == tariff)
             & F.col("current_class").isin(list(CLASSES[CLASSES.index(target) + 1:])))
    addresses = scenarios.groupBy("annee", area, "adresse_ban").agg(
        F.count_if(moves).alias("moves"), *[F.sum(F.when(moves, F.col(c))).alias(c) for c in ("delta_kwh", "cost_eur")])
    return addresses.groupBy("annee", area).agg(
        F.count(F.lit(1)).alias("addresses"), F.sum("moves").alias("addresses_to_renovate"),
        F.sum("delta_kwh").alias("delta_kwh"), F.sum("cost_eur").alias("cost_eur"))


def report_coverage(consumption: DataFrame, registry: DataFrame, certificates: DataFrame,
                    years=STAGED_YEARS) -> DataFrame:
    """Per year and step of the address report, the consumption rows that get that far.

    Rows of one year, address and metered value get equally far, so they are folded
    before the joins and count as often as they occur, however many partners they have.
    """
    key = ["annee", "adresse_brute", "metered_kwh"]
    rows = (consumption_key(consumption.filter(F.col("annee").isin(list(years))))
            .withColumn("metered_kwh", metered_kwh(PER_SITE_MWH)).groupBy(*key).agg(F.count(F.lit(1)).alias("rows")))
    certified = certificates.where("identifiant_ban IS NOT NULL").select("identifiant_ban", "adresse_ban", estimated_kwh(
        coerce_numeric("conso_5_usages_par_m2_e_primaire"), coerce_numeric("surface_habitable_logement")).alias("estimated"))
    pairs = (rows.join(registry_keys(registry), F.col("adresse_brute") == F.col("adresse_normalisee_insee"), "left")
             .join(certified, F.col("id") == F.col("identifiant_ban"), "left")
             .withColumn("gap", F.col("metered_kwh") - F.col("estimated")))
    steps = {
        "published": F.lit(True),
        "matched": F.col("id").isNotNull(),
        "certified": F.col("identifiant_ban").isNotNull(),
        "comparable": F.col("gap").isNotNull(),
        "reported": F.col("gap").between(*GAP_BAND_KWH) & F.col("adresse_ban").isNotNull(),
    }
    reached = pairs.groupBy(*key, "rows").agg(*[F.bool_or(held).alias(step) for step, held in steps.items()])
    counts = reached.groupBy("annee").agg(*[F.sum(F.when(F.col(s), F.col("rows")).otherwise(0)).alias(s) for s in steps])
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).alias("rows")) for s in steps])).alias("s")
    return counts.select("annee", "published", each).select(
        "annee", "s.step", "s.rows", (100 * F.col("s.rows") / F.col("published")).alias("share_pct"))
