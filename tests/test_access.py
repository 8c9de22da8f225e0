"""Role-scoped views: allowed requests return the right rows, others are refused."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.jobs import access as jobs
from tessera.jobs import inputs
from tessera.operators.policy import AccessDenied, Claims, guarded_rows, role_aggregate, role_view
from tessera.plans.access import WAREHOUSE_POLICIES
from tessera.plans.marts import taxi_zones
from tessera.sources.tables import load_table
from tests.support import assert_matches_sql, data_dir

CASES = [
    (jobs.role_view_job, jobs.ROLE_VIEW_SQL),
    (jobs.claim_row_filter_job, jobs.CLAIM_ROW_FILTER_SQL),
    (jobs.public_or_owner_filter, jobs.PUBLIC_OR_OWNER_FILTER_SQL),
    (jobs.kiosk_zone_list, jobs.KIOSK_ZONE_LIST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, data_dir(folder)), data_dir(folder), sql)


@pytest.fixture()
def zones(spark):
    return taxi_zones(inputs.zones(spark, data_dir("sf0.001")))


def test_refusals(spark, zones):
    kiosk = Claims({"X-BOROUGH": "Northgate"})
    with pytest.raises(AccessDenied):
        role_view(zones, WAREHOUSE_POLICIES, None, "taxi_zones", kiosk)
    with pytest.raises(AccessDenied):
        role_view(zones, WAREHOUSE_POLICIES, "kiosk", "zone_daily_stats", kiosk)
    with pytest.raises(AccessDenied):
        role_view(zones, WAREHOUSE_POLICIES, "kiosk", "taxi_zones", kiosk, ["zone_id", "service_zone"])
    with pytest.raises(AccessDenied):
        role_view(zones, WAREHOUSE_POLICIES, "kiosk", "taxi_zones", Claims({}))
    with pytest.raises(AccessDenied):
        role_aggregate(zones, WAREHOUSE_POLICIES, "kiosk", "taxi_zones", kiosk, [F.count(F.lit(1))], ["zone_id"])
    with pytest.raises(AccessDenied):
        role_view(zones, WAREHOUSE_POLICIES, "analyst", "export_runs", Claims({}))
    with pytest.raises(AccessDenied):
        role_view(zones, WAREHOUSE_POLICIES, "ops", "zone_daily_stats", Claims({}))


def test_allowed(spark, zones):
    assert role_view(zones, WAREHOUSE_POLICIES, "analyst", "taxi_zones", Claims({})).count() == 265
    total = role_aggregate(zones, WAREHOUSE_POLICIES, "analyst", "taxi_zones", Claims({}),
                           [F.count(F.lit(1)).alias("n")], ["zone_id"]).collect()[0]["n"]
    assert total == 265
    # The row filter uses a column the role may not select.
    view = role_view(zones, WAREHOUSE_POLICIES, "kiosk", "taxi_zones", Claims({"x-borough": "Northgate"}),
                     ["zone_id", "zone_name"])
    assert view.columns == ["zone_id", "zone_name"] and view.count() > 0


def test_claim_value_is_exact(spark, zones):
    assert role_view(zones, WAREHOUSE_POLICIES, "kiosk", "taxi_zones", Claims({"x-borough": "northgate"})).count() == 0


def test_non_numeric_user_claim_is_refused(spark):
    users = load_table(spark, data_dir("sf0.001"), "app_users")
    with pytest.raises(AccessDenied):
        role_view(users, WAREHOUSE_POLICIES, "underage_user", "users", Claims({"x-user-id": "five"})).count()


def test_guarded_insert_rules(spark):
    users = load_table(spark, data_dir("sf0.001"), "app_users")
    new_id = users.agg(F.max("id")).collect()[0][0] + 1
    claims = Claims({"X-User-Id": str(new_id)})
    # Made-up rows for the test.
    rows = spark.createDataFrame([(dt.date(2010, 5, 1), 1)], "dob date, id bigint")
    out = guarded_rows(rows, users, WAREHOUSE_POLICIES, "underage_user", "users", claims).collect()
    assert [(r["id"], r["dob"], r["name"], r["is_public"], r["role"]) for r in out] == \
        [(new_id, dt.date(2010, 5, 1), None, None, None)]
    with pytest.raises(AccessDenied):
        guarded_rows(rows.withColumn("name", F.lit("x")), users, WAREHOUSE_POLICIES, "underage_user", "users", claims)
    taken = Claims({"x-user-id": "1"})
    with pytest.raises(AccessDenied):
        guarded_rows(rows, users, WAREHOUSE_POLICIES, "underage_user", "users", taken)


def test_claims_are_plain_digits():
    import pytest

    from tessera.operators.policy import AccessDenied, Claims

    assert Claims({"user": " 10 "}).get_int("user") == 10
    for value in ("1_0", "١٠", "", "1.0"):
        with pytest.raises(AccessDenied):
            Claims({"user": value}).get_int("user")
