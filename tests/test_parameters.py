"""Planning-sheet parameters and tenant scoping on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from souk.functions.cleaning import day_count
from souk.plans.parameters import plan_days, tenant_scope


def test_day_count(spark):
    df = spark.createDataFrame([("15 days",), (" 30 ",), ("soon",), (None,), ("7.5 days",)], "v string")
    assert [r[0] for r in df.select(day_count("v")).collect()] == [15, 30, 0, 0, 0]


def test_plan_days(spark):
    sheet = spark.createDataFrame([(1, "P0 Demand DOC", "10 days"), (2, "P2 Demand DOC", "junk"), (3, "P0 Demand DOC", "20 days"),
                                   (4, "Sale Report Days", "30 days")], "row_seq long, particular string, value string")
    assert plan_days(sheet) == (10, 30, 60)
    assert plan_days(sheet.where(F.lit(False))) == (15, 30, 60)


def test_tenant_scope(spark):
    users = spark.createDataFrame([(1, None), (2, None), (3, 1)], "user_id int, created_by int")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (1, "c")], "tenant_id int, v string")
    assert sorted(r.v for r in tenant_scope(rows, users, 3).collect()) == ["a", "c"]
    assert [r.v for r in tenant_scope(rows, users, 2).collect()] == ["b"]


def test_zones_come_from_the_directory_alone(spark):
    from souk.plans.replenishment import zone_of_cluster
    from souk.sources.tables import SCHEMAS
    # made-up directory rows for the test
    fc = spark.createDataFrame([(1, "AB1", "AMAZON", "NORTH_CLUSTER", "NORTH"),
                                (2, "AB2", "AMAZON", "NORTH_CLUSTER", "EAST")], SCHEMAS["fc_directory"])
    assert [(r.cluster, r.zone) for r in zone_of_cluster(fc).collect()] == [("NORTH_CLUSTER", "NORTH")]
    assert zone_of_cluster(spark.createDataFrame([], SCHEMAS["fc_directory"])).isEmpty()
