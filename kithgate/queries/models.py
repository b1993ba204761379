"""Queries that train a model and return its scores on held-out data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgate.learning import duplicate_contacts, opt_out_risk, unusual_grants
from kithgate.queries.common import create_temp_store
from kithgate.sources.tables import Tables


def learn_duplicate_contacts(
    spark: SparkSession, source: str, cutoff: date = date(2024, 6, 21)
) -> DataFrame:
    """Predict the merge probability of each pair reviewed on or after `cutoff`, training on earlier staff decisions."""
    requests = Tables.from_folder(spark, source).user_request
    return duplicate_contacts.learn_duplicate_contacts(
        create_temp_store(spark, source), requests, cutoff
    )


def learn_unusual_grants(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability that each active relationship grants access and flag anomalous grants."""
    return unusual_grants.learn_unusual_grants(create_temp_store(spark, source))


def learn_opt_out_risk(
    spark: SparkSession, source: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict the probability that each group member as of `cutoff` opts out within six months."""
    return opt_out_risk.learn_opt_out_risk(create_temp_store(spark, source), cutoff)
