"""The call history of listed prospects, derived from the call records themselves.

Lists of prospects carry ``campaign``, ``pdays``, ``previous`` and ``poutcome`` as
delivered.  Here they are computed as of the moment a prospect was listed, so
later calls never leak into a prospect's features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensa.plans.common import contacts, current_contacts, outcome_col
from propensa.plans.contacts_state import CONTACTS_CURRENT_SQL
from propensa.sources.tables import read_table


def call_history(listings: DataFrame, calls: DataFrame) -> DataFrame:
    """``campaign``, ``pdays``, ``previous`` and ``poutcome`` of each listing, from earlier calls to its customer.

    ``listings`` has ``prospect_id``, ``customer_id``, ``campaign_id`` and
    ``listed_at``; ``calls`` has ``contact_id``, ``customer_id``, ``campaign_id``,
    ``contacted_at`` and ``y``, one row per call.  A call counts if it was before
    ``listed_at``; one at the same moment does not.  Listings without a customer
    have no calls.

    No call is compared with every listing.  A customer's listings cut time into
    stretches, and the calls of a campaign within a stretch collapse to one row
    before they are shuffled, however many there are.  These rows and the
    listings then form one stream per customer, which carries along the latest
    call and the latest one of any other campaign.
    """
    named = listings.select("prospect_id", "customer_id", "campaign_id", "listed_at")
    known = named.filter("customer_id IS NOT NULL")
    moments = known.groupBy("customer_id").agg(F.array_sort(F.collect_set("listed_at")).alias("moments"))

    stretch = F.size(F.filter("moments", lambda t: t <= F.col("contacted_at")))
    placed = calls.join(moments, "customer_id").withColumn("stretch", stretch).filter(F.col("stretch") < F.size("moments"))
    outcome = outcome_col()
    summed = placed.groupBy("customer_id", "campaign_id", "stretch").agg(
        F.count("*").alias("n"), F.max(F.struct("contacted_at", "contact_id")).alias("latest"),
        F.count_if(outcome == "yes").alias("n_yes"), F.count_if(outcome == "no").alias("n_no"))
    listed = known.join(moments, "customer_id").withColumn("stretch", (F.array_position("moments", F.col("listed_at")) - 1).cast("int"))
    stream = summed.withColumn("listing", F.lit(False)).unionByName(
        listed.drop("moments").withColumns({"listing": F.lit(True), "n": F.lit(0).cast("long")}), allowMissingColumns=True)

    # one exchange by customer serves all windows
    stream = stream.repartition("customer_id")
    in_campaign = Window.partitionBy("customer_id", "campaign_id").orderBy("stretch", "listing")
    order = Window.partitionBy("customer_id").orderBy("stretch", "listing", "latest")
    so_far, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    stream = stream.withColumns({f"own_{c}": F.sum(c).over(in_campaign.rangeBetween(Window.unboundedPreceding, 0)) for c in ("n", "n_yes", "n_no")})
    call = F.when(~F.col("listing"), F.struct("latest.contacted_at", "campaign_id", "own_n_yes", "own_n_no"))
    stream = stream.withColumns({"calls": F.sum("n").over(so_far), "last": F.last(call, ignorenulls=True).over(before)})
    changed = ~F.col("last.campaign_id").eqNullSafe(F.col("campaign_id"))
    turn = F.when(~F.col("listing") & F.col("last").isNotNull() & changed, F.col("last"))
    stream = stream.withColumn("other", F.last(turn, ignorenulls=True).over(so_far)).filter("listing")
    earlier = F.when(changed, F.col("last")).otherwise(F.col("other"))

    found = stream.withColumn("earlier", earlier).select(
        "prospect_id",
        (F.col("own_n") + 1).cast("int").alias("campaign"),
        F.coalesce(F.expr("extract(DAY FROM listed_at - earlier.contacted_at)"), F.lit(-1)).cast("int").alias("pdays"),
        (F.col("calls") - F.col("own_n")).cast("int").alias("previous"),
        F.when(F.col("earlier.own_n_yes") > 0, "success").when(F.col("earlier.own_n_no") > 0, "failure").otherwise("unknown").alias("poutcome"))
    strangers = named.filter("customer_id IS NULL").select(
        "prospect_id", F.lit(1).alias("campaign"), F.lit(-1).alias("pdays"), F.lit(0).alias("previous"), F.lit("unknown").alias("poutcome"))
    return found.unionByName(strangers)


def prospect_call_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call-history features of every listed prospect, from the current version of the call records."""
    calls = current_contacts(contacts(spark, tables_dir).select(
        "contact_id", "loaded_at", "customer_id", "campaign_id", "contacted_at", "y"))
    return call_history(read_table(spark, tables_dir, "prospects"), calls.drop("loaded_at"))


PROSPECT_CALL_HISTORY_SQL = f"""
WITH cur AS ({CONTACTS_CURRENT_SQL}),
calls AS (SELECT p.prospect_id, p.campaign_id AS own, p.listed_at, c.contact_id, c.campaign_id, c.contacted_at, lower(trim(c.y)) AS y
          FROM prospects p JOIN cur c ON c.customer_id = p.customer_id AND c.contacted_at < p.listed_at),
latest AS (SELECT prospect_id, campaign_id, contacted_at FROM calls WHERE campaign_id <> own
           QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY contacted_at DESC, contact_id DESC) = 1),
outcomes AS (SELECT prospect_id, bool_or(y = 'yes') AS yes, bool_or(y = 'no') AS no
             FROM calls JOIN latest USING (prospect_id, campaign_id) GROUP BY prospect_id),
counts AS (SELECT prospect_id, count(*) FILTER (WHERE campaign_id = own) AS own_n, count(*) FILTER (WHERE campaign_id <> own) AS other_n
           FROM calls GROUP BY prospect_id)
SELECT p.prospect_id, CAST(1 + coalesce(own_n, 0) AS INT) AS campaign,
       CAST(coalesce(floor(epoch(p.listed_at - l.contacted_at) / 86400), -1) AS INT) AS pdays,
       CAST(coalesce(other_n, 0) AS INT) AS previous,
       CASE WHEN o.yes THEN 'success' WHEN o.no THEN 'failure' ELSE 'unknown' END AS poutcome
FROM prospects p LEFT JOIN counts USING (prospect_id) LEFT JOIN latest l USING (prospect_id) LEFT JOIN outcomes o USING (prospect_id)
"""
