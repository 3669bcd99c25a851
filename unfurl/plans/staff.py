"""Employees and departments: orphans, headcount and reporting chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unfurl.operators.graph import chain_tops
from unfurl.sources.tables import read_table


def department_key(staff: DataFrame, column: str = "emp_dept_id") -> DataFrame:
    """Staff rows with ``_dept`` = the department text read as a whole number, or NULL."""
    return staff.withColumn("_dept", F.trim(F.col(column)).try_cast("bigint"))


def department_headcount(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Headcount and mean salary per department, every department listed, plus
    one row with NULL department for employees matching none."""
    per_key = department_key(staff).groupBy("_dept").agg(
        F.count(F.lit(1)).alias("n"), F.sum("salary").alias("s"), F.count("salary").alias("c"))
    matched = departments.join(per_key, departments["dept_id"] == per_key["_dept"], "left").select(
        "dept_id", "dept_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("headcount"),
        (F.col("s") / F.col("c")).alias("avg_salary"))
    orphans = per_key.join(departments, per_key["_dept"] == departments["dept_id"], "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("headcount"),
        (F.sum("s") / F.sum("c")).alias("avg_salary"))
    orphan_row = orphans.select(F.lit(None).cast("bigint").alias("dept_id"),
                                F.lit(None).cast("string").alias("dept_name"), "headcount", "avg_salary")
    return matched.unionByName(orphan_row)


def reporting_chain(staff: DataFrame) -> DataFrame:
    """Top superior and depth of each employee's reporting chain (NULL in a cycle)."""
    tops = chain_tops(staff, "emp_id", "superior_emp_id")
    return tops.select("emp_id", F.col("top").alias("top_emp_id"), F.col("depth").cast("int").alias("depth"))


def department_headcount_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Headcount and mean salary per department, orphans in one extra row."""
    return department_headcount(read_table(spark, root, "staff"), read_table(spark, root, "departments"))


def reporting_chain_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Top superior and depth of every employee."""
    return reporting_chain(read_table(spark, root, "staff"))


DEPARTMENT_HEADCOUNT_SQL = """
WITH s AS (SELECT *, TRY_CAST(trim(emp_dept_id) AS BIGINT) AS k FROM staff)
SELECT d.dept_id, d.dept_name, count(s.emp_id) AS headcount, avg(s.salary) AS avg_salary
FROM departments d LEFT JOIN s ON s.k = d.dept_id GROUP BY d.dept_id, d.dept_name
UNION ALL
SELECT NULL, NULL, count(*), avg(salary) FROM s
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = s.k)
"""

REPORTING_CHAIN_SQL = """
WITH RECURSIVE p AS (
  SELECT s.emp_id, CASE WHEN EXISTS (SELECT 1 FROM staff t WHERE t.emp_id = s.superior_emp_id)
                        THEN s.superior_emp_id END AS parent
  FROM staff s),
walk AS (
  SELECT emp_id, emp_id AS cur, 0 AS depth FROM p
  UNION ALL
  SELECT w.emp_id, p.parent, w.depth + 1 FROM walk w JOIN p ON p.emp_id = w.cur
  WHERE p.parent IS NOT NULL AND w.depth < (SELECT count(*) FROM staff))
SELECT p.emp_id, t.cur AS top_emp_id, t.depth::INTEGER AS depth
FROM p LEFT JOIN (
  SELECT w.emp_id, w.cur, w.depth FROM walk w JOIN p ON p.emp_id = w.cur
  WHERE p.parent IS NULL) t ON t.emp_id = p.emp_id
"""
