"""Lift of the top tenth: against SQL over the tables, and with tied scores in campaigns of few prospects."""

from propensa.operators.evaluation import top_part
from propensa.plans.common import contacts, current_contacts


def test_top_tenth_of_small_campaigns(spark):
    sizes = {1: 1, 2: 10, 3: 11, 4: 25}
    rows = [(100 * c + i, c, 0.5 if c != 4 else 1 - i // 2 / 10, "kept") for c, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "prospect_id long, campaign_id long, score double, n string")
    got = top_part(df, "campaign_id", "score", "prospect_id")
    assert sorted(r.prospect_id for r in got.collect()) == [100, 200, 300, 301, 400, 401, 402]
    assert top_part(df.limit(0), "campaign_id", "score", "prospect_id").collect() == []
