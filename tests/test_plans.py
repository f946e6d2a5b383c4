"""Shapes of the physical plans: work stays in the JVM, products never
pair every row with every row, top-k never sorts everything, and scans read
only the needed columns with the filters pushed down."""

import os

from tabulon.operators import matrix as M
from tabulon.plans import analytics as A
from tabulon.plans import survey as S
from tabulon.plans import tokens as T
from tabulon.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_and_pruned_scans(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    r = read_table(spark, tables, "responses")
    for df in (S.response_counts(r), S.salary_stats(r), A.salary_stats_by_role(r), A.top_roles_per_country(r),
               T.word_counts(read_table(spark, tables, "prose_lines"))):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    plan = _plan(S.response_counts(r))
    assert "ReadSchema: struct<country:string,salary:string,salary_type:string,src_file:string,src_line:bigint>" in plan
    assert "PushedFilters: [Or(" in plan


def test_product_has_no_cartesian_and_topk_has_no_full_sort(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    a = read_table(spark, tables, "matrix_a")
    b = read_table(spark, tables, "matrix_b")
    for df in (M.multiply(a, b), M.partial_products(a, b)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    top = T.top_choices(read_table(spark, tables, "role_lines"), 10)
    plan = _plan(top)
    assert "TakeOrderedAndProject" in plan
