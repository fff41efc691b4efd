"""Whether new prospects resemble the contacts that the models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensa.operators.drift import distribution_distance
from propensa.plans.common import MODEL_CATEGORICAL, MODEL_FEATURES, MODEL_NUMERIC, contacts, current_contacts, labelled
from propensa.plans.contacts_state import CONTACTS_CURRENT_SQL
from propensa.sources.tables import read_table


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between labelled contacts and listed prospects for each model feature."""
    past = labelled(current_contacts(contacts(spark, tables_dir).select("contact_id", "loaded_at", "y", *MODEL_FEATURES)))
    found = distribution_distance(past, read_table(spark, tables_dir, "prospects"), MODEL_CATEGORICAL, MODEL_NUMERIC)
    return found.withColumnsRenamed({"n_a": "n_contacts", "n_b": "n_prospects"})


def _unpivoted(columns: list[str], value: str) -> str:
    return " UNION ALL ".join(f"SELECT side, '{c}' AS feature, {value.format(c)} AS value FROM rows" for c in columns)


FEATURE_DRIFT_SQL = f"""
WITH cur AS ({CONTACTS_CURRENT_SQL}),
rows AS (SELECT 'a' AS side, {', '.join(MODEL_FEATURES)} FROM cur WHERE lower(trim(y)) IN ('yes', 'no')
         UNION ALL SELECT 'b', {', '.join(MODEL_FEATURES)} FROM prospects),
levels AS (SELECT feature, value, count(*) FILTER (WHERE side = 'a') AS a, count(*) FILTER (WHERE side = 'b') AS b
           FROM ({_unpivoted(MODEL_CATEGORICAL, "coalesce(lower(trim({})), 'unknown')")}) GROUP BY ALL),
points AS (SELECT feature, value, count(*) FILTER (WHERE side = 'a') AS a, count(*) FILTER (WHERE side = 'b') AS b
           FROM ({_unpivoted(MODEL_NUMERIC, "{}")}) WHERE value IS NOT NULL GROUP BY ALL),
sums AS (SELECT feature, sum(a) OVER w AS a, sum(b) OVER w AS b, sum(a) OVER f AS all_a, sum(b) OVER f AS all_b
         FROM points WINDOW w AS (PARTITION BY feature ORDER BY value), f AS (PARTITION BY feature)),
shares AS (SELECT feature, a, b, sum(a) OVER f AS all_a, sum(b) OVER f AS all_b FROM levels WINDOW f AS (PARTITION BY feature))
SELECT feature, CAST(max(all_a) AS BIGINT) AS n_contacts, CAST(max(all_b) AS BIGINT) AS n_prospects, sum(abs(a / all_a - b / all_b)) / 2 AS distance
FROM shares GROUP BY feature
UNION ALL
SELECT feature, CAST(max(all_a) AS BIGINT), CAST(max(all_b) AS BIGINT), max(abs(a / all_a - b / all_b)) FROM sums GROUP BY feature
"""
