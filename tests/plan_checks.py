"""Reading a DataFrame's physical plan for the properties the jobs promise."""

from __future__ import annotations

FORBIDDEN_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def assert_no_pair_joins(df) -> None:
    plan = physical_plan(df)
    for op in FORBIDDEN_JOINS:
        assert op not in plan, f"{op} in plan"


def python_evaluated(df) -> bool:
    plan = physical_plan(df)
    return any(op in plan for op in PYTHON_EVAL)
