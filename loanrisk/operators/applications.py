"""Decisions on loan applications with a saved network.

A request carries its inputs as an array in the model's feature order. Each
request id is decided once, from its earliest arrival; malformed requests get
a reason and no score. Deduplication is an aggregation (`min_by` over the
arrival time), so re-sent requests are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.operators import network as nn
from loanrisk.operators.common import count_rows

# Cut-off above which a score predicts foreclosure costs (strictly greater).
DECISION_CUTOFF = 0.65


def earliest_requests(apps: DataFrame, carry: list[str] = ("values", "property_state", "seller_name")) -> DataFrame:
    """One row per request id with the fields of its earliest arrival."""
    carry = list(carry)
    first = apps.groupBy("request_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by(F.struct(*carry), "received_at").alias("first"),
    )
    return first.select("request_id", "received_at", *[F.col(f"first.{c}").alias(c) for c in carry])


def rejection_reason(values: Column, width: int) -> Column:
    """Why a request cannot be scored, or NULL when it can."""
    return (
        F.when(values.isNull(), F.lit("missing"))
        .when(F.size(values) != width, F.lit("wrong_length"))
        .when(F.exists(values, lambda x: x.isNull()), F.lit("null_value"))
        .when(F.exists(values, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))), F.lit("not_finite"))
    )


def decide(requests: DataFrame, net: nn.Network, cutoff: float = DECISION_CUTOFF, values: str = "values") -> DataFrame:
    """Add reason (unless already present), p and at_risk; only well-formed
    requests are scored."""
    width = len(net.features)
    with_reason = (
        requests
        if "reason" in requests.columns
        else requests.withColumn("reason", rejection_reason(F.col(values), width))
    )
    valid = F.col("reason").isNull()
    inputs = [F.when(valid, F.try_element_at(F.col(values), F.lit(i + 1))) for i in range(width)]
    scored = nn.score(with_reason, net, inputs=inputs, output="_p")
    return scored.withColumn("p", F.when(valid, F.col("_p"))).withColumn(
        "at_risk", F.when(valid, F.col("p") > F.lit(cutoff))
    ).drop("_p")


def values_from_fields(requests: DataFrame, features: list[str], values: str = "values") -> DataFrame:
    """Requests given as named input columns, packed into the model's order.

    A request missing a named column cannot be packed; the columns must all
    exist, and NULL or NaN fields are then caught by the rejection reasons.
    """
    missing = [f for f in features if f not in requests.columns]
    if missing:
        raise ValueError(f"requests lack model inputs: {missing}")
    return requests.withColumn(values, F.array(*[F.col(f).cast("double") for f in features]))


def flag(scored: DataFrame, cutoff: float = DECISION_CUTOFF, p: str = "p") -> DataFrame:
    """at_risk is true when the score predicts foreclosure costs (p > cut-off)."""
    return scored.withColumn("at_risk", F.col(p) > F.lit(cutoff))


def decisions_by(decisions: DataFrame, key: str) -> DataFrame:
    return decisions.groupBy(key).agg(
        count_rows().alias("requests"),
        F.count_if(F.col("at_risk")).alias("at_risk"),
        F.count_if(~F.col("at_risk")).alias("cleared"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
