"""Column masks and row filters that publish a table for one role.

A policy is a function of the role and the row.  The role is an argument,
not a session property, so the same job publishes one governed table per
role.  Row filters decide on raw values; masks apply afterwards.  These shape
what a role is given; they do not stop anyone who can read the files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import bounded_broadcast

ADMIN_ROLES = ("admin",)


def mask_with_constant(value: Column, allowed: bool, constant, data_type: str) -> Column:
    """The value for allowed roles, else a constant of the same type (NULLs too)."""
    return value.cast(data_type) if allowed else F.lit(constant).cast(data_type)


def mask_keep_head(value: Column, allowed: bool, keep: int = 3, fill: str = "****") -> Column:
    """First ``keep`` characters then ``fill``; a shorter value is kept whole."""
    return value if allowed else F.concat(F.left(value, F.lit(keep)), F.lit(fill))


def mask_keep_tail(value: Column, allowed: bool, keep: int = 4, fill: str = "******") -> Column:
    """``fill`` then the last ``keep`` characters; a shorter value is kept whole."""
    return value if allowed else F.concat(F.lit(fill), F.right(value, F.lit(keep)))


def mask_with_digest(value: Column, allowed: bool, salt: str | None = None) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 value (optionally salted); equal in, equal out."""
    if allowed:
        return value
    data = value if salt is None else F.concat(F.lit(salt), value)
    return F.sha2(data, 256)


def rows_for_role_by_mapping(rows: DataFrame, role: str, mapping: DataFrame, column: str,
                             mapping_role_col: str = "role_name", mapping_value_col: str = "country_code",
                             admin_roles: Iterable[str] = ADMIN_ROLES, max_mapping_rows: int = 100_000) -> DataFrame:
    """Rows visible to ``role``: all for admins, else those whose ``column`` is mapped to it.

    The role's slice of the mapping table is broadcast once its size is
    proven small; a NULL value is never mapped.
    """
    if role in admin_roles:
        return rows
    allowed = (mapping.filter(F.col(mapping_role_col) == role)
               .select(F.col(mapping_value_col).alias(column)).distinct())
    return rows.join(bounded_broadcast(allowed, max_mapping_rows), column, "left_semi")


def rows_for_role_by_rule(rows: DataFrame, role: str, rule: dict[str, Column],
                          admin_roles: Iterable[str] = ADMIN_ROLES) -> DataFrame:
    """Rows visible under a fixed rule: ``rule[role]`` is the role's predicate."""
    if role in admin_roles:
        return rows
    if role not in rule:
        return rows.filter(F.lit(False))
    return rows.filter(F.coalesce(rule[role], F.lit(False)))
