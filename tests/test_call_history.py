"""Call-history features against SQL over the tables, and on calls made up for odd cases."""

from datetime import datetime, timedelta

from propensa.plans.call_history import PROSPECT_CALL_HISTORY_SQL, call_history, prospect_call_history
from tests.oracle import assert_same

NOON = datetime(2010, 6, 1, 12)
CALLS = "contact_id long, customer_id long, campaign_id long, contacted_at timestamp_ntz, y string"
LISTINGS = "prospect_id long, customer_id long, campaign_id long, listed_at timestamp_ntz, campaign int, poutcome string"


def _history(spark, listings, calls):
    rows = [(*x, 99, "success") for x in listings]  # what was delivered plays no part
    return {r[0]: tuple(r)[1:] for r in call_history(spark.createDataFrame(rows, LISTINGS), spark.createDataFrame(calls, CALLS)).collect()}


def test_matches_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same(prospect_call_history(spark, folder), PROSPECT_CALL_HISTORY_SQL, folder)


def test_equal_times_and_null_customers(spark):
    day = timedelta(days=1)
    calls = [
        (1, 7, 1, NOON - 3 * day, " YES"), (2, 7, 2, NOON - 2 * day, "no"), (3, 7, 2, NOON - 2 * day, None),
        (4, 7, 3, NOON - 2 * day, "maybe"),  # same moment, highest contact_id
        (5, 7, 1, NOON, "yes"),  # at the moment of listing: too late
        (6, None, 1, NOON - day, "yes"),
    ]
    got = _history(spark, [(1, 7, 1, NOON), (2, 7, 3, NOON), (3, 7, 9, NOON - 2 * day + timedelta(seconds=1)), (4, None, 1, NOON),
                           (5, 8, 1, NOON), (6, 7, 3, NOON + day), (7, 7, 9, NOON - 5 * day)], calls)
    assert got == {
        1: (2, 2, 3, "unknown"), 2: (2, 2, 3, "failure"), 3: (1, 0, 4, "unknown"), 4: (1, -1, 0, "unknown"),
        5: (1, -1, 0, "unknown"), 6: (2, 1, 4, "success"), 7: (1, -1, 0, "unknown")}


def test_customer_with_very_many_calls(spark):
    calls = spark.range(300_000).selectExpr(
        "id AS contact_id", "IF(id % 100 = 0, id, 7) AS customer_id", "id % 3 AS campaign_id",
        "TIMESTAMP_NTZ '2010-06-01 12:00:00' - make_dt_interval(0, 0, 0, id) AS contacted_at", "'no' AS y")
    listings = spark.createDataFrame([(1, 7, 1, NOON, 0, ""), (2, 7, 5, NOON - timedelta(seconds=200_000), 0, "")], LISTINGS)
    found = call_history(listings, calls)
    assert {tuple(r) for r in found.collect()} == {(1, 99_001, 0, 198_000, "failure"), (2, 1, 0, 99_000, "failure")}
    # the calls meet the listings by customer, never by a comparison of times
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
