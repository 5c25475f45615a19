"""The monthly refresh of the deployed model, from new deliveries to decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanrisk.operators import applications as apps
from loanrisk.operators import features as feat
from loanrisk.operators import network as nn
from loanrisk.operators import prepare
from loanrisk.plans import models
from loanrisk.plans.deliveries import labelled_from_deliveries
from loanrisk.sources import tables
from loanrisk.sources.sinks import replace_table

REFRESHED_NETWORK = "network_refreshed"


def retrain(spark: SparkSession, data_dir: str) -> nn.Network:
    """Merge the deliveries, rebuild the labelled table, train on its fit part and save the network."""
    train, _ = prepare.split_by_last_digit(labelled_from_deliveries(spark, data_dir))
    rows = feat.complete_rows(train, feat.NETWORK_FEATURES)
    fit, _ = feat.holdout_split(rows, "loan_identifier", models.HOLDOUT_FRACTION, models.HOLDOUT_SEED)
    trained = nn.fit_network(fit, feat.NETWORK_FEATURES, models.NETWORK_HIDDEN, models.NETWORK_EPOCHS, models.NETWORK_BATCH)
    models.save_network(spark, trained.network, REFRESHED_NETWORK)
    return trained.network


def redeploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the refreshed network and write its decision on every application, once for each request id."""
    net = models.load_network(spark, REFRESHED_NETWORK)
    requests = apps.earliest_requests(tables.applications(spark, data_dir), ["values"])
    decided = apps.decide(requests, net).select("request_id", "received_at", "p", "at_risk", "reason")
    return replace_table(decided, "refreshed_decisions")


def retrain_and_redeploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the network with the newest deliveries and decide all applications with it."""
    retrain(spark, data_dir)
    return redeploy(spark, data_dir)
