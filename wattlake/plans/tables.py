"""Readers of the lake tables the jobs start from.

Every job takes the folder of the lake tables as an argument and reads only
the columns it needs; Catalyst prunes the Parquet scan to them and pushes the
year filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators.addresses import match_addresses
from wattlake.operators.energy import folded_readings, join_certificates, weighted_analysis, with_measures
from wattlake.session import read_table
from wattlake.schemas import STAGED_YEARS


def consumption(spark: SparkSession, root: str) -> DataFrame:
    """Yearly metered consumption per address."""
    return read_table(spark, root, "meter_consumption")


def registry(spark: SparkSession, root: str) -> DataFrame:
    """The national address registry."""
    return read_table(spark, root, "address_registry")


def existing_certificates(spark: SparkSession, root: str) -> DataFrame:
    """Energy certificates of existing homes."""
    return read_table(spark, root, "dpe_existing")


def new_build_certificates(spark: SparkSession, root: str) -> DataFrame:
    """Energy certificates of new builds."""
    return read_table(spark, root, "dpe_new_build")


def feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Certificate feed pages as landed."""
    return read_table(spark, root, "dpe_feed_pages")


def staged_consumption(spark: SparkSession, root: str, years=STAGED_YEARS) -> DataFrame:
    """Consumption rows of the staged years matched to registry addresses."""
    return match_addresses(consumption(spark, root), registry(spark, root), years)


def certified_consumption(spark: SparkSession, root: str, fold: bool = False) -> DataFrame:
    """The staged consumption rows of addresses that have a certificate. Other addresses
    are left out before the match, in which consumption rows multiply. With ``fold`` the
    readings of a year and address are one row (see ``folded_readings``)."""
    certified = existing_certificates(spark, root).select("identifiant_ban")
    addresses = registry(spark, root)
    rows = consumption(spark, root)
    return match_addresses(folded_readings(rows) if fold else rows, addresses.join(
        certified, addresses["id"] == certified["identifiant_ban"], "left_semi"))


def analysis_table(spark: SparkSession, root: str, fold: bool = False) -> DataFrame:
    """Matched consumption joined to existing-home certificates on the registry id. With
    ``fold`` a certificate has one row for each year and address text, its known readings folded."""
    return join_certificates(existing_certificates(spark, root), certified_consumption(spark, root, fold))


def measured_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The analysis table with metered, estimated and gap measures."""
    return with_measures(analysis_table(spark, root))


def report_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Measured analysis rows for the per-address reports, repeats folded into weights."""
    return with_measures(weighted_analysis(existing_certificates(spark, root),
                                           staged_consumption(spark, root)))
