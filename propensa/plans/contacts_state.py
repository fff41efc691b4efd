"""Jobs over the current state of the call records.

Records are re-delivered (exact copies) and corrected (a later-loaded version of
the same contact).  The current table keeps the latest-loaded version of each
contact; response rates are computed over it so a corrected outcome counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensa.functions.columns import category
from propensa.plans.common import contacts, current_contacts, outcome_col
from propensa.sources.tables import read_table
from propensa.sources.workspace import fresh_path


def write_keyed(df: DataFrame, path: str, key: str, clustered: bool = False) -> None:
    """Write ``df`` to a new folder ``path`` clustered by ``key``: rows of one key share
    a file and files are sorted by key, so readers filtering or joining on the key
    prune row groups.  ``clustered`` says the rows already come partitioned by
    the key (for example from a grouped aggregate), which saves a shuffle.
    Writing the same rows again gives the same table."""
    if not clustered:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
    df.sortWithinPartitions(key).write.mode("errorifexists").parquet(path)


def contacts_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-loaded version of each contact, all columns unchanged.

    The table is written keyed by contact_id to a new folder of this
    application's work area and read back; running the job again, or on its own
    output, gives the same rows.
    """
    cur = current_contacts(contacts(spark, tables_dir))
    path = fresh_path(spark, "tables", "contacts_current")
    write_keyed(cur, path, "contact_id", clustered=True)
    return spark.read.parquet(path)


CONTACTS_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) AS rn FROM contacts
) WHERE rn = 1
"""


def campaign_response_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: stored rows, labelled current contacts, subscribers and their rate.

    Both counts are aggregated per campaign before the join with the campaign
    list, so the join sees one row per campaign on each side; campaigns without
    calls keep zero counts and a NULL rate.
    """
    calls = contacts(spark, tables_dir)
    n_rows = calls.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n_rows"))
    cur = current_contacts(calls.select("contact_id", "loaded_at", "campaign_id", "y"))
    outcome = outcome_col()
    labelled = cur.groupBy("campaign_id").agg(
        F.count(outcome).alias("n_labelled"),
        F.count_if(outcome == "yes").alias("n_yes"),
    )
    camps = read_table(spark, tables_dir, "campaigns").select("campaign_id", "campaign_code")
    out = camps.join(n_rows, "campaign_id", "left").join(labelled, "campaign_id", "left")
    return out.select(
        "campaign_id",
        "campaign_code",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_labelled", F.lit(0)).cast("bigint").alias("n_labelled"),
        F.coalesce("n_yes", F.lit(0)).cast("bigint").alias("n_yes"),
        F.try_divide(F.col("n_yes").cast("double"), F.col("n_labelled").cast("double")).alias("rate"),
    )


_OUTCOME_SQL = "CASE WHEN lower(trim(y)) IN ('yes', 'no') THEN lower(trim(y)) END"

CAMPAIGN_RESPONSE_RATES_SQL = f"""
WITH cur AS ({CONTACTS_CURRENT_SQL}),
r AS (SELECT campaign_id, count(*) AS n_rows FROM contacts GROUP BY campaign_id),
l AS (SELECT campaign_id, count({_OUTCOME_SQL}) AS n_labelled,
             count(*) FILTER (WHERE {_OUTCOME_SQL} = 'yes') AS n_yes FROM cur GROUP BY campaign_id)
SELECT c.campaign_id, c.campaign_code, coalesce(r.n_rows, 0) AS n_rows, coalesce(l.n_labelled, 0) AS n_labelled,
       coalesce(l.n_yes, 0) AS n_yes,
       CASE WHEN coalesce(l.n_labelled, 0) > 0 THEN CAST(l.n_yes AS DOUBLE) / l.n_labelled END AS rate
FROM campaigns c LEFT JOIN r USING (campaign_id) LEFT JOIN l USING (campaign_id)
"""


def segment_response_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription rate per (job, education) segment over labelled current contacts."""
    cur = current_contacts(contacts(spark, tables_dir).select("contact_id", "loaded_at", "job", "education", "y"))
    outcome = outcome_col()
    lab = cur.filter(outcome.isNotNull())
    grouped = lab.groupBy(category("job").alias("job"), category("education").alias("education")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(outcome == "yes").alias("n_yes"),
    )
    return grouped.withColumn("rate", F.col("n_yes") / F.col("n"))


SEGMENT_RESPONSE_RATES_SQL = f"""
WITH cur AS ({CONTACTS_CURRENT_SQL})
SELECT coalesce(lower(trim(job)), 'unknown') AS job, coalesce(lower(trim(education)), 'unknown') AS education,
       count(*) AS n, count(*) FILTER (WHERE {_OUTCOME_SQL} = 'yes') AS n_yes,
       CAST(count(*) FILTER (WHERE {_OUTCOME_SQL} = 'yes') AS DOUBLE) / count(*) AS rate
FROM cur WHERE {_OUTCOME_SQL} IS NOT NULL
GROUP BY 1, 2
"""


def contacts_current_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored version of each contact, and whether it is the current one, to audit corrections.

    Copies collapse before the window, so a contact has only its versions there.
    """
    versions = contacts(spark, tables_dir).dropDuplicates(["contact_id", "loaded_at"])
    latest = F.max("loaded_at").over(Window.partitionBy("contact_id"))
    return versions.withColumn("is_current", F.col("loaded_at") == latest)


CONTACTS_CURRENT_HISTORY_SQL = """
SELECT *, loaded_at = max(loaded_at) OVER (PARTITION BY contact_id) AS is_current FROM (
  SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contact_id, loaded_at) = 1)
"""
