"""Consumption model jobs: fit and save, score, the report with predictions,
and the category encoder and scaler artefacts of the dashboard model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from wattlake.functions.energy import metered_kwh
from wattlake.functions.numbers import coerce_numeric, nan_to_null
from wattlake.operators import prediction as P
from wattlake.operators.energy import address_report
from wattlake.operators.features import fit_ordinal_encoder, read_ordinal_encoder
from wattlake.plans import tables as T
from wattlake.schemas import DASHBOARD_CATEGORIES, MODEL_FEATURES, PER_SITE_MWH
from wattlake.session import path_exists, scratch_path


def fit_and_save(spark: SparkSession, root: str, path: str):
    """Fit the consumption model on the analysis rows and save it at ``path``."""
    model = P.fit_consumption_model(T.analysis_table(spark, root), MODEL_FEATURES, PER_SITE_MWH)
    P.save(model, path)
    return model


def load_or_fit_model(spark: SparkSession, root: str, path: str | None = None):
    """The saved model at ``path`` if there is one, else a new fit saved there."""
    path = path or scratch_path(spark, "consumption-model")
    if path_exists(spark, path):
        return P.load(path)
    return fit_and_save(spark, root, path)


def fit_consumption_model(spark: SparkSession, root: str) -> DataFrame:
    """Standardised coefficients and intercept of the saved consumption model."""
    path = scratch_path(spark, "consumption-model")
    fit_and_save(spark, root, path)
    return P.coefficients(spark, P.load(path))


def predict_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Predicted yearly kWh per site for every analysis row, from the saved model."""
    model = load_or_fit_model(spark, root)
    return P.predict(model, T.analysis_table(spark, root), keep=["annee", "n_dpe", "id"])


def address_energy_report_predicted(spark: SparkSession, root: str) -> DataFrame:
    """The address energy report with the first record's predicted kWh."""
    model = load_or_fit_model(spark, root)
    measured = T.report_analysis(spark, root)
    scored = P.predict(model, measured)
    return address_report(scored, extra_first=("predicted_kwh",))


def label_errors(scored: DataFrame) -> DataFrame:
    """Per certified label, how far predictions are from metered use."""
    error = F.col("predicted_kwh") - F.col("metered_kwh")
    return scored.groupBy("etiquette_dpe").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("metered_kwh").alias("mean_metered_kwh"),
        F.avg(error).alias("mean_error_kwh"), F.avg(F.abs(error)).alias("mae_kwh"),
        F.sqrt(F.avg(error * error)).alias("rmse_kwh"))


def evaluate_consumption_model(spark: SparkSession, root: str, fitted=(2021, 2022), tested: int = 2023) -> DataFrame:
    """The errors of a model fitted on earlier years, on a year it has not seen.

    Coefficients, feature means and deviations all come from the ``fitted`` years."""
    rows = T.analysis_table(spark, root).select(
        "annee", "etiquette_dpe", *MODEL_FEATURES, nan_to_null(F.col(PER_SITE_MWH)).alias(PER_SITE_MWH))
    model = P.fit_consumption_model(rows.where(F.col("annee").isin(list(fitted))), MODEL_FEATURES, PER_SITE_MWH)
    unseen = rows.where((F.col("annee") == tested) & F.col(PER_SITE_MWH).isNotNull())
    return label_errors(P.predict(model, unseen.withColumn("metered_kwh", metered_kwh(PER_SITE_MWH))))


def choose_model(rows: DataFrame, path: str, fitted: int = 2021, validated: int = 2022,
                 tested: int = 2023) -> list[tuple]:
    """Fit several kinds of model on one year, choose by the errors of the next, and save
    the chosen one at ``path``. Returns each model's name, both errors and whether it is
    chosen; the ``tested`` year decides nothing. ``rows`` may be folded
    (see ``P.weighted_rows``)."""
    known = P.weighted_rows(rows, PER_SITE_MWH)
    year = {y: known.where(F.col("annee") == y).persist(StorageLevel.MEMORY_AND_DISK)
            for y in (fitted, validated, tested)}
    models = P.candidate_models(year[fitted], MODEL_FEATURES, DASHBOARD_CATEGORIES)
    errors = {name: [P.root_mean_square_error(m, year[y]) for y in (validated, tested)] for name, m in models.items()}
    best = min(errors, key=lambda name: errors[name][0] if errors[name][0] is not None else float("inf"))
    P.save(models[best], path)
    for part in year.values():
        part.unpersist()
    return [(name, *both, name == best) for name, both in errors.items()]


def select_consumption_model(spark: SparkSession, root: str) -> DataFrame:
    """The kinds of consumption model with their errors on years they have not seen."""
    rows = T.analysis_table(spark, root, fold=True).select(
        "annee", PER_SITE_MWH, "weight", "spread", *MODEL_FEATURES, *DASHBOARD_CATEGORIES)
    found = choose_model(rows, scratch_path(spark, "chosen-model"))
    return spark.createDataFrame(found, "model string, validation_rmse_kwh double, test_rmse_kwh double, chosen boolean")


# --- dashboard artefacts ----------------------------------------------------------------


def fit_scaler_stats(df: DataFrame, features) -> list[tuple]:
    """Mean and population deviation of each numeric feature over its known values."""
    aggs = []
    for i, f in enumerate(features):
        x = coerce_numeric(f)
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return [(f, row[f"m{i}"], row[f"s{i}"]) for i, f in enumerate(features)]


def load_or_fit_artifacts(spark: SparkSession, analysis: DataFrame, path: str,
                          categories=DASHBOARD_CATEGORIES, features=MODEL_FEATURES):
    """The category encoder and numeric scaler saved under ``path``; each is fitted on
    ``analysis`` and saved only when absent, so a second run reuses them."""
    encoder_path, scaler_path = f"{path}/encoder", f"{path}/scaler"
    if not path_exists(spark, encoder_path):
        fit_ordinal_encoder(analysis, [c for c in categories if c in analysis.columns], encoder_path)
    if not path_exists(spark, scaler_path):
        stats = fit_scaler_stats(analysis, features)
        spark.createDataFrame(stats, "feature string, mean double, stddev double").write.parquet(scaler_path)
    return read_ordinal_encoder(spark, encoder_path), spark.read.parquet(scaler_path)


def artifacts_frame(encoder: DataFrame, scaler: DataFrame) -> DataFrame:
    """The artefacts as rows: encoder ranks per category, then means and deviations."""
    ranks = encoder.select(F.lit("encoder").alias("artifact"), "column_name", "category",
                           F.col("rank").alias("value"))
    stats = scaler.select(F.explode(F.array(
        F.struct(F.lit("mean").alias("artifact"), F.col("feature").alias("column_name"),
                 F.lit(None).cast("string").alias("category"), F.col("mean").alias("value")),
        F.struct(F.lit("stddev").alias("artifact"), F.col("feature").alias("column_name"),
                 F.lit(None).cast("string").alias("category"), F.col("stddev").alias("value"))))
        .alias("a")).select("a.*")
    return ranks.unionByName(stats)


def load_or_fit_feature_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's category encoder and scaler, fitted once and then reused."""
    path = scratch_path(spark, "artifacts")
    analysis = T.analysis_table(spark, root)
    load_or_fit_artifacts(spark, analysis, path)
    encoder, scaler = load_or_fit_artifacts(spark, analysis, path)
    return artifacts_frame(encoder, scaler)
