import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from unfurl.operators import nested
from unfurl.operators.columns import clean_column_names, conform_columns


def test_struct_chain_takes_one_pass(spark):
    df = spark.createDataFrame([({"a": {"b": 1}},)], "s struct<a: struct<b: int>>")
    out = nested.flatten(df, max_depth=1)
    assert out.columns == ["s_a_b"] and out.first()[0] == 1


def test_sibling_arrays_cross(spark):
    df = spark.createDataFrame([(1, [1, 2], [7, 8, 9])], "id int, a array<int>, b array<int>")
    out = nested.flatten(df)
    assert out.columns == ["id", "a", "b"]
    assert sorted(tuple(r) for r in out.collect()) == sorted((1, a, b) for a in (1, 2) for b in (7, 8, 9))


@pytest.mark.parametrize("value", [[], None])
def test_empty_or_null_array_gives_one_row(spark, value):
    df = spark.createDataFrame([(value,)], "a array<int>")
    assert [tuple(r) for r in nested.flatten(df).collect()] == [(None,)]


def test_array_of_arrays(spark):
    df = spark.createDataFrame([([[1, 2], [3]],)], "a array<array<int>>")
    assert sorted(r[0] for r in nested.flatten(df).collect()) == [1, 2, 3]


def test_pass_limit_leaves_structs(spark):
    df = spark.createDataFrame([([{"x": 1}],)], "a array<struct<x: int>>")
    out = nested.flatten(df, max_depth=1)
    assert out.schema["a"].dataType.simpleString() == "struct<x:int>"
    assert nested.flatten(df).columns == ["a_x"]


def test_maps_become_key_value_text(spark):
    df = spark.createDataFrame([(1, {"k": 1, "j": None}), (2, {}), (3, None)], "id int, m map<string,int>")
    got = sorted((r.id, r.m) for r in nested.flatten(df).collect())
    assert got == [(1, "j"), (1, "k=1"), (2, ""), (3, "")]


def test_map_of_structs_as_json(spark):
    df = spark.createDataFrame([({"k": {"a": 1}},)], "m map<string, struct<a: int>>")
    assert nested.explode_maps(df).first()[0] == 'k={"a":1}'


def test_names_cleaned_and_made_unique(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Unit Price (USD)` int, `_id` int, `a.b` int")
    assert nested.flatten(df).columns == ["Unit_Price_USD", "id", "a_b"]
    df2 = spark.createDataFrame([({"b": 1}, 2)], "a struct<b: int>, a_b int")
    out = nested.flatten(df2)
    assert out.columns == ["a_b", "a_b_2"] and tuple(out.first()) == (1, 2)


def test_existing_position_column_survives(spark):
    df = spark.createDataFrame([([1], 5)], "x array<int>, x_pos int")
    out = nested.flatten(df, keep_positions=True)
    assert set(out.columns) == {"x", "x_pos", "x_pos_2"}
    r = out.first()
    assert r.x_pos == 5


def test_flatten_rejects_non_frames():
    with pytest.raises(ValueError):
        nested.flatten([1, 2])


def test_flatten_loses_no_parent_row(spark, sf001):
    snaps = spark.read.parquet(f"{sf001}/metric_snapshots.parquet")
    flat = nested.flatten(snaps)
    assert not nested.has_nested(flat)
    assert flat.select("snapshot_id").distinct().count() == snaps.count()


def test_conform_columns_types_missing_columns(spark):
    df = spark.createDataFrame([("a", 1)], "name string, extra int")
    out = conform_columns(df, [("name", "library_name", "string"), ("versionInfo", "version", "string")],
                          keep_rest=True)
    assert out.columns == ["library_name", "version", "extra"]
    assert out.schema["version"].dataType.simpleString() == "string"


def test_clean_column_names_keeps_values(spark):
    df = spark.createDataFrame([(1,)], "`a b` int")
    out = clean_column_names(df)
    assert out.columns == ["a_b"] and out.first()[0] == 1


def test_flatten_plan_has_no_shuffle(spark, sf001):
    snaps = spark.read.parquet(f"{sf001}/metric_snapshots.parquet")
    plan = nested.flatten(snaps)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan



@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.integers(0, 9), max_size=3)), min_size=1, max_size=4),
       st.lists(st.one_of(st.none(), st.lists(st.text("ab", max_size=2), max_size=3)), min_size=1, max_size=4),
       st.lists(st.one_of(st.none(), st.dictionaries(st.text("kx", min_size=1, max_size=2), st.integers(0, 3),
                                                     max_size=3)), min_size=1, max_size=4))
def test_flatten_row_count_is_the_product_of_siblings(spark, a, b, m):
    n = min(len(a), len(b), len(m))
    rows = [(i, a[i], b[i], m[i]) for i in range(n)]
    df = spark.createDataFrame(rows, "id int, a array<int>, b array<string>, m map<string,int>")
    flat = nested.flatten(df)
    assert not nested.has_nested(flat)
    want = sum(max(1, len(a[i] or [])) * max(1, len(b[i] or [])) * max(1, len(m[i] or {})) for i in range(n))
    assert flat.count() == want
    assert flat.select("id").distinct().count() == n


def test_names_that_collide_after_cleaning(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a.b` int, `a_b` int, `A-B` int")
    out = nested.flatten(df)
    assert out.columns == ["a_b", "a_b_2", "A_B_3"]
    assert tuple(out.first()) == (1, 2, 3)


def test_excluded_columns_stay_nested(spark):
    df = spark.createDataFrame([(1, [1, 2], [{"x": 1}, {"x": 2}])], "id int, a array<int>, big array<struct<x: int>>")
    out = nested.flatten(df, exclude=("big",))
    assert out.count() == 2
    assert out.schema["big"].dataType.simpleString() == "array<struct<x:int>>"
