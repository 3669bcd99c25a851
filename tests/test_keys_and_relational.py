import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from unfurl.operators.keys import assign_dense_keys, assign_sparse_ids
from unfurl.operators.relational import hash_sample, new_rows, orphan_rows, union_distinct, add_fingerprint


def _utf8_sorted(values):
    nulls = [v for v in values if v is None]
    return nulls + sorted((v for v in values if v is not None), key=lambda s: s.encode("utf-8"))


def test_dense_keys_with_offset(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "id long")
    got = sorted(r.key for r in assign_dense_keys(df, "id", "key", offset=1).collect())
    assert got == [2, 3, 4]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=4)), unique=True, max_size=40),
       st.integers(min_value=1, max_value=6), st.integers(min_value=0, max_value=1000))
def test_dense_keys_match_a_global_sort(spark, values, parts, offset):
    df = spark.createDataFrame([(v,) for v in values], "name string").repartition(3)
    got = {r.name: r.key for r in assign_dense_keys(df, "name", "key", offset, num_partitions=parts).collect()}
    want = {v: offset + i + 1 for i, v in enumerate(_utf8_sorted(values))}
    assert got == want


def test_sparse_ids_are_unique(spark):
    df = spark.range(1000).repartition(7)
    ids = [r.id for r in assign_sparse_ids(df.select(F.col("id").alias("x")), "id").collect()]
    assert len(set(ids)) == 1000


def test_orphans_compare_text_with_integer_keys(spark):
    emp = spark.createDataFrame(
        [(1, "10"), (2, "20"), (3, "10"), (4, " 10 "), (5, "40"), (6, "50"), (7, None), (8, "n/a"), (9, "10a"), (10, "")],
        "emp_id long, emp_dept_id string")
    dept = spark.createDataFrame([(10,), (20,), (30,), (40,)], "dept_id long")
    got = sorted(r.emp_id for r in orphan_rows(emp, dept, "emp_dept_id", "dept_id").collect())
    assert got == [6, 7, 8, 9, 10]


def test_new_rows_keep_left_duplicates_and_match_null_with_empty(spark):
    left = add_fingerprint(spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "library string"), ["library"])
    right = add_fingerprint(spark.createDataFrame([("b",), ("",)], "library_name string"), ["library_name"])
    got = sorted(r.library for r in new_rows(left, right).collect())
    assert got == ["a", "a"]


def test_union_distinct_by_name(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "v string, k int")
    assert sorted(tuple(r) for r in union_distinct([a, b]).collect()) == [(1, "x"), (2, "y")]
    single = union_distinct([a])
    assert single.count() == 1


def test_union_distinct_needs_input():
    import pytest
    with pytest.raises(ValueError):
        union_distinct([])


def test_hash_sample_ignores_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("doc_id"))
    a = {r.doc_id for r in hash_sample(df.repartition(3), "doc_id", 0.1).collect()}
    b = {r.doc_id for r in hash_sample(df.repartition(11), "doc_id", 0.1).collect()}
    assert a == b and 350 < len(a) < 650
    import hashlib
    want = {i for i in range(5000) if int(hashlib.md5(str(i).encode()).hexdigest()[:8], 16) < 429496730}
    assert a == want


def test_dense_keys_plan_has_no_global_window(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("name"))
    plan = assign_dense_keys(df, "name", "key")._jdf.queryExecution().executedPlan().toString()
    assert "row_number" not in plan and "PythonUDF" not in plan
