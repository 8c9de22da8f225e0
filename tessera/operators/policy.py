"""Role-scoped access: per role and table, the visible columns, a row filter
built from the caller's claims, whether aggregates are allowed, and for
inserts the writable columns, presets and a row check.

Policies shape what a role is handed; they are not a security boundary.
Anyone who can read the files or the session can bypass them.

A table, column or aggregate outside a role's policy is refused exactly as if
it did not exist, and a request without a role is refused.  Row filters are
applied before columns are dropped, so a filter may use a hidden column.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class AccessDenied(PermissionError):
    """The request names something the role cannot see, or lacks a role or claim."""


class Claims:
    """The caller's session claims; names match case-insensitively, values exactly."""

    def __init__(self, values: Mapping[str, str] | None = None):
        self._values = {k.lower(): v for k, v in (values or {}).items()}

    def get(self, name: str) -> str:
        value = self._values.get(name.lower())
        if value is None:
            raise AccessDenied(f"missing claim {name}")
        return value

    def get_int(self, name: str) -> int:
        value = self.get(name).strip()
        if not re.fullmatch(r"-?[0-9]+", value):
            raise AccessDenied(f"claim {name} is not a number")
        return int(value)


RowFilter = Callable[[Claims], Column]


@dataclass(frozen=True)
class TablePolicy:
    """What one role may do with one table."""

    columns: tuple[str, ...] | None = None  # None: every column
    rows: RowFilter | None = None  # None: every row
    aggregates: bool = False
    insert_columns: tuple[str, ...] = ()
    insert_presets: Callable[[Claims], Mapping[str, Column]] | None = None
    insert_check: RowFilter | None = None


@dataclass(frozen=True)
class Policies:
    """Table policies per role; unrestricted roles see everything."""

    roles: Mapping[str, Mapping[str, TablePolicy]]
    unrestricted_roles: frozenset[str] = field(default_factory=lambda: frozenset({"admin"}))

    def policy(self, role: str | None, table: str) -> TablePolicy:
        if not role:
            raise AccessDenied("no role given")
        if role in self.unrestricted_roles:
            return TablePolicy(aggregates=True)
        found = self.roles.get(role, {}).get(table)
        if found is None:
            raise AccessDenied(f"table {table} not found")
        return found


def claim_equals(column: str, claim: str) -> RowFilter:
    """Rows whose ``column`` equals the claim's value (NULL never matches)."""
    return lambda claims: F.col(column) == F.lit(claims.get(claim))


def claim_row_filter(df: DataFrame, column: str, claims: Claims, claim: str) -> DataFrame:
    """Keep rows whose ``column`` equals the claim; a missing claim is an error."""
    return df.filter(claim_equals(column, claim)(claims))


def public_or_owner(public_col: str, id_col: str, claim: str) -> RowFilter:
    """Rows that are public (NULL is not public) or whose id is the caller's."""
    return lambda claims: F.coalesce(F.col(public_col), F.lit(False)) | (F.col(id_col) == F.lit(claims.get_int(claim)))


def role_view(df: DataFrame, policies: Policies, role: str | None, table: str, claims: Claims,
              columns: Sequence[str] | None = None) -> DataFrame:
    """What ``role`` may read of ``table``: policy rows first, then its columns."""
    policy = policies.policy(role, table)
    visible = list(policy.columns) if policy.columns is not None else list(df.columns)
    wanted = list(columns) if columns is not None else visible
    hidden = [c for c in wanted if c not in visible]
    if hidden:
        raise AccessDenied(f"field {hidden[0]} not found in {table}")
    filtered = df.filter(policy.rows(claims)) if policy.rows is not None else df
    return filtered.select(*[F.col(f"`{c}`") for c in wanted])


def role_aggregate(df: DataFrame, policies: Policies, role: str | None, table: str, claims: Claims,
                   aggregates: Sequence[Column], inputs: Sequence[str]) -> DataFrame:
    """Whole-table aggregates over the role's view, if the role may aggregate."""
    policy = policies.policy(role, table)
    if not policy.aggregates:
        raise AccessDenied(f"aggregate of {table} not found")
    return role_view(df, policies, role, table, claims, inputs).agg(*aggregates)


class RoleCatalogue:
    """The tables that a query may use, each only as ``role`` sees it.

    A query that takes its tables from here can't reach past its role's policy,
    not even through a nested table.
    """

    def __init__(self, tables: Mapping[str, DataFrame], policies: Policies, role: str | None, claims: Claims):
        self.tables, self.policies, self.role, self.claims = tables, policies, role, claims

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """The role's rows and columns of a table; a hidden one is refused as if it didn't exist."""
        self.policies.policy(self.role, name)
        if name not in self.tables:
            raise AccessDenied(f"table {name} not found")
        return role_view(self.tables[name], self.policies, self.role, name, self.claims, columns)

    def aggregate(self, name: str, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``summarise`` applied to the role's view of a table, if the role may aggregate it."""
        if not self.policies.policy(self.role, name).aggregates:
            raise AccessDenied(f"aggregate of {name} not found")
        return summarise(self.table(name))


def guarded_rows(rows: DataFrame, table: DataFrame, policies: Policies, role: str | None, table_name: str,
                 claims: Claims, key: str = "id") -> DataFrame:
    """Rows a role may insert, with presets applied, in the table's column order.

    Giving a column outside the role's insert columns refuses the whole
    insert; presets (such as the id from the caller's claim) override the
    given values; any row failing the role's check, or repeating an existing
    key, rejects the whole insert.
    """
    policy = policies.policy(role, table_name)
    extra = [c for c in rows.columns if c not in policy.insert_columns]
    if extra:
        raise AccessDenied(f"field {extra[0]} not found in insert into {table_name}")
    presets = dict(policy.insert_presets(claims)) if policy.insert_presets else {}
    shaped = rows.withColumns(presets) if presets else rows
    if policy.insert_check is not None:
        if not shaped.filter(~F.coalesce(policy.insert_check(claims), F.lit(False))).isEmpty():
            raise AccessDenied(f"check failed for insert into {table_name}")
    if not shaped.join(table.select(key), key, "left_semi").isEmpty():
        raise AccessDenied(f"insert into {table_name} repeats an existing {key}")
    if not shaped.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        raise AccessDenied(f"insert into {table_name} repeats {key}")
    out = []
    for f in table.schema.fields:
        value = F.col(f"`{f.name}`") if f.name in shaped.columns else F.lit(None)
        out.append(value.cast(f.dataType).alias(f.name))
    return shaped.select(*out)
