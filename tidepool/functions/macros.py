"""Reusable model expressions ("macros") returning Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pay bands on yearly pay, highest first: (lower bound, band).
SALARY_BANDS = ((80000, "High"), (60000, "Medium"))
# Job title to job family; other titles are 'Other'.
JOB_FAMILIES = {"SALESMAN": "Commercial", "MANAGER": "Commercial",
                "CLERK": "Operations", "ANALYST": "Operations", "ENGINEER": "Operations"}


def salary_band(yearly_pay: Column, bands=SALARY_BANDS, default: str = "Low") -> Column:
    """Threshold bands; a NULL pay falls to the default band."""
    expr = None
    for bound, name in bands:
        cond = yearly_pay >= bound
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(default)


def job_family(job: Column, families=JOB_FAMILIES, default: str = "Other") -> Column:
    """Value mapping with an exact match on the title."""
    expr = None
    for title, family in families.items():
        cond = job == title
        expr = F.when(cond, family) if expr is None else expr.when(cond, family)
    return expr.otherwise(default)
