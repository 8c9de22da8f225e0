"""Readers: column contracts over Parquet and CSV sources, and table loading."""

from tessera.sources.contract import (
    TRIP_CONTRACT,
    ColumnContract,
    ContractColumn,
    ContractError,
    contract_scan,
)
from tessera.sources.tables import load_table
from tessera.sources.zones import ZONE_CONTRACT, read_zone_csv, zones_from_lookup

__all__ = [
    "TRIP_CONTRACT",
    "ZONE_CONTRACT",
    "ColumnContract",
    "ContractColumn",
    "ContractError",
    "contract_scan",
    "load_table",
    "read_zone_csv",
    "zones_from_lookup",
]
