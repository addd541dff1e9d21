"""User-defined functions.

SQL functions are registered as temporary functions and inline into the
plan like any built-in.  The one scripted function is an Arrow-batched pandas
UDF; ``mask_email_builtin`` is its JVM-only twin, preferred in hot paths.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def mask_email(email: pd.Series) -> pd.Series:
    """Keep two characters and the domain: ``ab****@domain``.

    NULL gives NULL; a value that does not split into exactly two parts at
    '@' is returned unchanged.
    """
    parts = email.str.split("@", regex=False)
    two = parts.str.len() == 2
    masked = parts.str[0].str[:2] + "****@" + parts.str[1]
    return email.where(~two.fillna(False).astype(bool), masked)


def mask_email_builtin(email: Column) -> Column:
    """The same mask with built-in functions only."""
    parts = F.split(email, "@", -1)
    return (F.when(F.size(parts) == 2,
                   F.concat(F.left(parts[0], F.lit(2)), F.lit("****@"), parts[1]))
            .otherwise(email))


def register_annual_salary(spark: SparkSession, name: str = "annual_salary") -> str:
    """``annual_salary(monthly_sal)``: monthly salary times twelve, exact."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(monthly_sal DECIMAL(7,2)) "
              "RETURNS DECIMAL(9,2) RETURN monthly_sal * 12")
    return name


def register_net_salary_lookup(spark: SparkSession, staff_view: str, name: str = "net_sal") -> str:
    """``net_sal(p_empno)``: sal + coalesce(comm, 0) of that employee, NULL if none.

    The body is a correlated scalar subquery, which Spark decorrelates into
    an aggregate and a join rather than a lookup per row.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(p_empno BIGINT) RETURNS DECIMAL(8,2) "
              f"RETURN (SELECT MAX(sal + COALESCE(comm, 0)) FROM {staff_view} WHERE empno = p_empno)")
    return name


def register_department_staff(spark: SparkSession, staff_view: str, name: str = "dept_staff") -> str:
    """``dept_staff(p_deptno)``: a table function returning a department's staff."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(p_deptno INT) "
              "RETURNS TABLE(empno BIGINT, ename STRING, sal DECIMAL(7,2)) "
              f"RETURN SELECT empno, ename, sal FROM {staff_view} WHERE deptno = p_deptno")
    return name
