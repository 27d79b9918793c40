"""Joins of facts with dimensions: no row is lost, and no dimension is collected on the driver."""

from tripintent.functions.joins import left_join_spread
from tripintent.sources import storage


def test_a_stored_dimension_is_not_collected_on_the_driver(spark):
    # Made-up users: equal flags make a file of a few kB, however many rows it has.
    users = storage.stored(spark.range(5000).selectExpr("id AS user_id", "1 AS flag"))
    views = spark.range(100).selectExpr("id AS view_id", "IF(id % 10 = 0, NULL, id * 100) AS user_id")
    joined = left_join_spread(views, users, ["user_id"])
    found = {r["view_id"]: r["flag"] for r in joined.collect()}
    assert found == {k: 1 if k % 10 and k * 100 < 5000 else None for k in range(100)}
    assert "BroadcastExchange" not in joined._jdf.queryExecution().executedPlan().toString()
