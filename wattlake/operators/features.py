"""Feature preparation: numeric coercion, mean imputation, population scaling
and ordinal encoding of categories.

Fitting a scaling reads the data once and brings back a mean and a deviation per
feature; applying it is a plain projection. An encoder is a table of category
ranks, and applying it a join.
"""

from __future__ import annotations

import importlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions import category_text, coerce_numeric
from wattlake.operators.quantiles import ordered_values
from wattlake.schemas import (
    CLUSTERING_FEATURES,
    PRIMARY_FINAL_GAP,
    PRIMARY_FINAL_GAP_M2,
)
from wattlake.session import path_exists, scratch_path


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


@dataclass(frozen=True)
class Scaling:
    """Fitted per-feature mean (used for imputation) and population deviation.

    The deviation is that of the imputed column, so a standardised feature has
    mean 0 and population variance 1 (or is all 0 when constant).
    """
    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def impute(self, name: str) -> Column:
        mean = self.means[self.features.index(name)]
        return F.coalesce(_q(name), F.lit(mean))

    def standardize(self, name: str) -> Column:
        i = self.features.index(name)
        mean, std = self.means[i], self.stds[i]
        if std == 0.0 or not math.isfinite(std):
            return F.lit(0.0)
        return (F.coalesce(_q(name), F.lit(mean)) - F.lit(mean)) / F.lit(std)

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """``keep`` columns, then every feature imputed and standardised."""
        return df.select(*[_q(k) for k in keep],
                         *[self.standardize(f).alias(f) for f in self.features])

    def to_rows(self) -> list[tuple]:
        return [(f, m, s) for f, m, s in zip(self.features, self.means, self.stds)]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.to_rows(), "feature string, mean double, stddev double")

    @staticmethod
    def from_frame(df: DataFrame) -> "Scaling":
        rows = df.collect()
        return Scaling(tuple(r["feature"] for r in rows), tuple(r["mean"] for r in rows),
                       tuple(r["stddev"] for r in rows))


def fit_scaling(df: DataFrame, features: Sequence[str]) -> Scaling:
    """Mean of the non-missing values and deviation after mean imputation, per feature.

    One aggregation pass: with m non-missing values of population variance v
    among n rows, the imputed column has population variance v * m / n.
    An all-missing feature gets mean 0 and is constant after imputation.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(features):
        aggs += [F.avg(_q(f)).alias(f"m{i}"), F.var_pop(_q(f)).alias(f"v{i}"),
                 F.count(_q(f)).alias(f"k{i}")]
    row = df.agg(*aggs).first()
    n = row["_n"]
    means, stds = [], []
    for i, _ in enumerate(features):
        mean, var, k = row[f"m{i}"], row[f"v{i}"], row[f"k{i}"]
        if mean is None or n == 0:
            means.append(0.0)
            stds.append(0.0)
            continue
        means.append(float(mean))
        stds.append(math.sqrt(max(float(var), 0.0) * k / n))
    return Scaling(tuple(features), tuple(means), tuple(stds))


def fit_weighted_scaling(df: DataFrame, features: Sequence[str], weight: str) -> Scaling:
    """``fit_scaling`` of rows that stand for ``weight`` equal rows each."""
    w = _q(weight)
    found = df.agg(*[F.try_divide(F.sum(_q(f) * w), F.sum(F.when(_q(f).isNotNull(), w)).cast("double")) for f in features]).first()
    means = [float(m or 0.0) for m in found]
    spread = df.agg(*[F.sum((_q(f) - F.lit(m)) ** 2 * w) / F.sum(w) for f, m in zip(features, means)]).first()
    return Scaling(tuple(features), tuple(means), tuple(math.sqrt(s or 0.0) for s in spread))


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace missing values of numeric columns with the column mean, as doubles."""
    doubles = df.withColumns({c: _q(c).cast("double") for c in cols})
    scaling = fit_scaling(doubles, cols)
    return doubles.withColumns({c: scaling.impute(c) for c in cols})

def standardize(df: DataFrame, cols: Sequence[str], scaling: Scaling | None = None) -> DataFrame:
    """(x - mean) / population deviation; a constant column gives 0. Fit unless given."""
    scaling = scaling or fit_scaling(df, cols)
    return df.withColumns({c: scaling.standardize(c) for c in cols})


def clustering_measure_columns() -> dict:
    """The nineteen segmentation features as expressions over a certificate table.

    Seventeen are certificate measures read from text; two are the gaps
    between primary and final energy, in total and per m2.
    """
    cols = {}
    for f in CLUSTERING_FEATURES:
        if f == PRIMARY_FINAL_GAP:
            cols[f] = coerce_numeric("conso_5_usages_e_primaire") - coerce_numeric(
                "conso_5_usages_e_finale")
        elif f == PRIMARY_FINAL_GAP_M2:
            cols[f] = coerce_numeric("conso_5_usages_par_m2_e_primaire") - coerce_numeric(
                "conso_5_usages_m2_e_finale")
        else:
            cols[f] = coerce_numeric(f)
    return cols


def clustering_measures(certs: DataFrame, keep: Sequence[str] = ("n_dpe", "i")) -> DataFrame:
    """``keep`` columns and the nineteen segmentation features, as numbers."""
    cols = clustering_measure_columns()
    return certs.select(*[_q(k) for k in keep], *[c.alias(n) for n, c in cols.items()])


def prepared_features(certs: DataFrame, keep: Sequence[str] = ("n_dpe", "i")) -> tuple[DataFrame, Scaling]:
    """Segmentation features imputed with their means and standardised."""
    measures = clustering_measures(certs, keep)
    scaling = fit_scaling(measures, CLUSTERING_FEATURES)
    return scaling.transform(measures, keep), scaling


# --- ordinal encoding ---------------------------------------------------------


def fit_ordinal_encoder(df: DataFrame, cols: Sequence[str], path: str | None = None) -> DataFrame:
    """A category encoder: ``column_name``, ``category`` and ``rank``, each text's
    0-based rank in code-point order among the texts of its column.

    The ranks are computed in Spark for any number of texts and saved at ``path``
    (default: a fresh scratch folder), one partition per column.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), category_text(_q(c)).alias("category"))
                        for c in cols])
    texts = df.select(F.inline(entries)).distinct()
    path = path or scratch_path(df.sparkSession, "encoder")
    (ordered_values(texts, ["column_name"], "category")
     .select("column_name", "category", F.col("before").cast("double").alias("rank"))
     .write.partitionBy("column_name").parquet(path))
    return read_ordinal_encoder(df.sparkSession, path)


def read_ordinal_encoder(spark: SparkSession, path: str) -> DataFrame:
    """The encoder saved at ``path``."""
    return spark.read.schema("category string, rank double, column_name string").parquet(path)


def encode_ordinal(df: DataFrame, encoder: DataFrame, cols: Sequence[str],
                   keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, then the rank of each column's text, as a double. A text
    the encoder does not know is an error.

    Each column is joined with its own ranks; Spark broadcasts those that are small.
    """
    coded = df.select(*[_q(k).alias(f"_k{i}") for i, k in enumerate(keep)],
                      *[category_text(_q(c)).alias(f"_t{i}") for i, c in enumerate(cols)])
    for i, c in enumerate(cols):
        ranks = encoder.where(F.col("column_name") == c).select(F.col("category").alias(f"_c{i}"),
                                                                F.col("rank").alias(f"_r{i}"))
        coded = coded.join(ranks, F.col(f"_t{i}") == F.col(f"_c{i}"), "left")
    return coded.select(*[F.col(f"_k{i}").alias(k) for i, k in enumerate(keep)], *[
        F.coalesce(f"_r{i}", F.raise_error(F.concat(F.lit(f"unknown category of {c}: "), F.col(f"_t{i}")))
                   .cast("double")).alias(c) for i, c in enumerate(cols)])


def load_or_fit(path: str, estimator, df: DataFrame):
    """A fitted model saved at ``path`` if one is there, else ``estimator``
    fitted on ``df`` and saved there first. The estimator's own model class
    reads it back, so a reused artefact is exactly the saved one."""
    if not path_exists(df.sparkSession, path):
        estimator.fit(df).write().overwrite().save(path)
    return _model_class(estimator).load(path)


def _model_class(estimator):
    """The model class an MLlib estimator produces (``Imputer`` -> ``ImputerModel``)."""
    module = importlib.import_module(type(estimator).__module__)
    return getattr(module, type(estimator).__name__ + "Model")
