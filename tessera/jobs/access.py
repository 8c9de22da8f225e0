"""Role-scoped reads of the marts and app users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.jobs import inputs
from tessera.jobs.marts import TAXI_ZONES_SQL
from tessera.operators.policy import Claims, RoleCatalogue, claim_row_filter, role_view
from tessera.plans.access import BOROUGH_CLAIM, USER_ID_CLAIM, WAREHOUSE_POLICIES
from tessera.plans.consumers import answer_requests, kiosk_zones
from tessera.plans.marts import taxi_zones
from tessera.plans.runs import run_ledger
from tessera.sources.tables import load_table


def _zones(spark, data_dir):
    return taxi_zones(inputs.zones(spark, data_dir))


def role_view_job(spark: SparkSession, data_dir: str, borough: str = "Northgate") -> DataFrame:
    """A kiosk's view of taxi_zones: its borough's zones, three columns."""
    return role_view(_zones(spark, data_dir), WAREHOUSE_POLICIES, "kiosk", "taxi_zones",
                     Claims({BOROUGH_CLAIM: borough}))


def claim_row_filter_job(spark: SparkSession, data_dir: str, borough: str = "Riverside") -> DataFrame:
    """Zones of the borough named by the caller's claim, all columns."""
    return claim_row_filter(_zones(spark, data_dir), "borough", Claims({"X-Borough": borough}), BOROUGH_CLAIM)


def public_or_owner_filter(spark: SparkSession, data_dir: str, user_id: str = "5") -> DataFrame:
    """What user ``user_id`` (an underage user) sees of the users table."""
    return role_view(load_table(spark, data_dir, "app_users"), WAREHOUSE_POLICIES, "underage_user", "users",
                     Claims({USER_ID_CLAIM: user_id}))


def kiosk_zone_list(spark: SparkSession, data_dir: str, borough: str = "Northgate", n: int = 4) -> DataFrame:
    """The kiosk screen: first ``n`` zones of the claimed borough by name."""
    tables = {"taxi_zones": _zones(spark, data_dir)}
    return kiosk_zones(RoleCatalogue(tables, WAREHOUSE_POLICIES, "kiosk", Claims({BOROUGH_CLAIM: borough})), n)


def consumer_access_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each consumer app gets of the marts and the run ledger under its role, and what it is refused."""
    ledger = run_ledger(load_table(spark, data_dir, "run_events"))
    return answer_requests(spark, {**inputs.marts(spark, data_dir), "export_runs": ledger})


ROLE_VIEW_SQL = f"SELECT zone_id, zone_name, borough FROM ({TAXI_ZONES_SQL}) z WHERE borough = 'Northgate'"

CLAIM_ROW_FILTER_SQL = f"SELECT * FROM ({TAXI_ZONES_SQL}) z WHERE borough = 'Riverside'"

PUBLIC_OR_OWNER_FILTER_SQL = """
SELECT id, name, dob, is_public, CAST(role AS VARCHAR) AS role FROM app_users
WHERE COALESCE(is_public, false) OR id = 5
"""

KIOSK_ZONE_LIST_SQL = f"""
SELECT zone_name, borough FROM ({TAXI_ZONES_SQL}) z WHERE borough = 'Northgate'
ORDER BY zone_name, zone_id LIMIT 4
"""
