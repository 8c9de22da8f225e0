"""The warehouse's roles and what each may see.

- ``ops`` reads the run ledger: all columns and rows, with aggregates.
- ``analyst`` reads the three marts: all columns and rows, with aggregates.
- ``kiosk`` reads zone id, name and borough of its claimed borough's zones.
- ``underage_user`` reads users that are public or its own row, and may
  insert only its own row (``dob`` and ``id``, the id preset from its claim).
- ``admin`` reads everything.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.policy import Policies, TablePolicy, claim_equals, public_or_owner

BOROUGH_CLAIM = "x-borough"
USER_ID_CLAIM = "x-user-id"

_ALL_AGG = TablePolicy(aggregates=True)

WAREHOUSE_POLICIES = Policies(roles={
    "ops": {"export_runs": _ALL_AGG},
    "analyst": {"taxi_zones": _ALL_AGG, "zone_daily_stats": _ALL_AGG, "payment_daily_stats": _ALL_AGG},
    "kiosk": {"taxi_zones": TablePolicy(columns=("zone_id", "zone_name", "borough"),
                                        rows=claim_equals("borough", BOROUGH_CLAIM))},
    "underage_user": {"users": TablePolicy(
        columns=("id", "name", "dob", "is_public", "role"),
        rows=public_or_owner("is_public", "id", USER_ID_CLAIM),
        insert_columns=("dob", "id"),
        insert_presets=lambda claims: {"id": F.lit(claims.get_int(USER_ID_CLAIM)).cast("bigint")},
        insert_check=lambda claims: F.col("id") == F.lit(claims.get_int(USER_ID_CLAIM)),
    )},
})
