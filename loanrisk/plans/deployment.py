"""Deployment jobs: score loans and applications with the saved network.

The network is read from its weight table once per job and compiled into
column expressions, so scoring is a plain projection over the input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanrisk.operators import applications as apps
from loanrisk.operators import features as feat
from loanrisk.operators import network as nn
from loanrisk.plans.preparation import LABELLED_LOANS_SQL, labelled_rows
from loanrisk.sources import tables


def _layers_sql(source: str, key: str) -> str:
    """Reference SQL for the forward pass over `source(key, i, v)` and saved_network."""
    parts = [f"a0 AS (SELECT {key}, i, v FROM {source})"]
    for layer in (1, 2, 3, 4):
        act = "greatest(0.0, z)" if layer < 4 else "1.0 / (1.0 + exp(-z))"
        parts.append(
            f"""a{layer} AS (
  SELECT {key}, i, {act} AS v FROM (
    SELECT p.{key}, w.unit AS i, SUM(w.weight * p.v) + MAX(b.weight) AS z
    FROM a{layer - 1} p JOIN saved_network w ON w.layer = {layer} AND w.input_index = p.i
    JOIN saved_network b ON b.layer = {layer} AND b.unit = w.unit AND b.input_index = -1
    GROUP BY p.{key}, w.unit))"""
        )
    return ",\n".join(parts)


# Reference SQL (DuckDB dialect, tables registered as views under their names).
NETWORK_SCORES_SQL = f"""
WITH x AS (
  SELECT row_number() OVER () AS rid, loan_identifier, label,
    [channel, intrate, loanamt, loan2val, numborrowers, creditscore] AS a
  FROM ({LABELLED_LOANS_SQL})
  WHERE channel IS NOT NULL AND intrate IS NOT NULL AND loanamt IS NOT NULL AND loan2val IS NOT NULL
    AND numborrowers IS NOT NULL AND creditscore IS NOT NULL),
xs AS (SELECT rid, unnest(range(0, 6)) AS i, unnest(a) AS v FROM x),
{_layers_sql("xs", "rid")}
SELECT x.loan_identifier, x.label, a4.v AS p FROM x JOIN a4 ON x.rid = a4.rid
"""

FLAGGED_LOANS_SQL = f"SELECT loan_identifier, p, p > 0.65 AS at_risk FROM ({NETWORK_SCORES_SQL})"

APPLICATION_DECISIONS_SQL = f"""
WITH first AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1),
r AS (
  SELECT request_id, received_at, property_state, "values",
    CASE WHEN "values" IS NULL THEN 'missing'
         WHEN len("values") <> 6 THEN 'wrong_length'
         WHEN len(list_filter("values", lambda x: x IS NULL)) > 0 THEN 'null_value'
         WHEN len(list_filter("values", lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite' END AS reason
  FROM first),
xs AS (SELECT request_id, unnest(range(0, 6)) AS i, unnest("values") AS v FROM r WHERE reason IS NULL),
{_layers_sql("xs", "request_id")}
SELECT r.request_id, r.received_at, a4.v AS p, a4.v > 0.65 AS at_risk, r.reason
FROM r LEFT JOIN a4 ON r.request_id = a4.request_id
"""

DECISIONS_BY_STATE_SQL = f"""
WITH d AS ({APPLICATION_DECISIONS_SQL.replace("SELECT r.request_id, r.received_at,", "SELECT r.request_id, r.property_state, r.received_at,")})
SELECT property_state, COUNT(*)::BIGINT AS requests, COUNT(*) FILTER (WHERE at_risk)::BIGINT AS at_risk,
  COUNT(*) FILTER (WHERE NOT at_risk)::BIGINT AS cleared, COUNT(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected
FROM d GROUP BY property_state
"""


def saved_network(spark: SparkSession, data_dir: str) -> nn.Network:
    return nn.network_from_table(tables.saved_network(spark, data_dir), feat.NETWORK_FEATURES)


def score_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled loans with every network input present, scored by the saved network."""
    net = saved_network(spark, data_dir)
    rows = feat.complete_rows(labelled_rows(spark, data_dir), net.features)
    return nn.score(rows.select("loan_identifier", "label", *net.features), net).select("loan_identifier", "label", "p")


def flag_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose saved-network score predicts foreclosure costs (p > 0.65)."""
    return apps.flag(score_network(spark, data_dir)).select("loan_identifier", "p", "at_risk")


def application_decisions(spark: SparkSession, data_dir: str, carry=("property_state",)) -> DataFrame:
    net = saved_network(spark, data_dir)
    requests = apps.earliest_requests(tables.applications(spark, data_dir), ["values", *carry])
    return apps.decide(requests, net)


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decision per request id, or a reason when the request is malformed."""
    decided = application_decisions(spark, data_dir, carry=())
    return decided.select("request_id", "received_at", "p", "at_risk", "reason")


def decisions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged, cleared and rejected applications per property state."""
    return apps.decisions_by(application_decisions(spark, data_dir), "property_state").select(
        "property_state", "requests", "at_risk", "cleared", "rejected"
    )

