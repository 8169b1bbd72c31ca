"""Types found from text, and tables that widen."""

from panelprop.sources.inferred import infer_types, write_typed

FILES = {  # made-up values
    "a.csv": {"n": ["1", "-5", None], "id": ["12", "0", "7"], "big": ["2147483647", "", "0"], "x": [None, None, ""], "code": ["1", "2", "3"]},
    "b.csv": {"n": ["2", "2.50", "1E3"], "id": ["007", "8", "9"], "big": ["2147483648", "1", "-9223372036854775808"], "x": ["5", "", "6"], "code": ["4", "5", ""]},
    "c.csv": {"n": ["NaN", "-Infinity", ".5"], "id": ["1", "2", "3"], "big": ["1", "2", "3"], "x": ["7", "8", "9"], "code": ["+5", " 6", "99999999999999999999"]},
}
WANT = {
    "n": (["INT", "DOUBLE", "DOUBLE"], ["INT", "DOUBLE", "DOUBLE"]), "id": (["INT", "STRING", "INT"], ["INT", "STRING", "STRING"]),
    "big": (["INT", "BIGINT", "INT"], ["INT", "BIGINT", "BIGINT"]), "x": ([None, "INT", "INT"], [None, "INT", "INT"]),
    "code": (["INT", "INT", "STRING"], ["INT", "INT", "STRING"]),
}


def test_types_widen_and_no_value_is_lost(spark, tmp_path):
    names = list(WANT)
    rows = [(f, *values) for f, columns in FILES.items() for values in zip(*(columns[c] for c in names))]
    table = spark.createDataFrame(rows * 2, ", ".join(f"{c} string" for c in ["file", *names])).repartition(4)  # repeats do not matter
    types = infer_types(table, list(FILES))
    found = {(r.column_name, r.file): (r.batch_type, r.table_type) for r in types.collect()}
    assert found == {(c, f): (WANT[c][0][k], WANT[c][1][k]) for c in names for k, f in enumerate(FILES)}

    written = write_typed(table, types, str(tmp_path / "table"))
    assert dict(written.dtypes) == {"file": "string", "n": "double", "id": "string", "big": "bigint", "x": "int", "code": "string"}
    kept = [r for r in written.where("file = 'b.csv'").collect()]
    assert {r.id for r in kept} == {"007", "8", "9"} and {r.n for r in kept} == {2.0, 2.5, 1000.0} and {r.code for r in kept} == {"4", "5", None}
    assert {r.code for r in written.where("file = 'c.csv'").collect()} == {"+5", " 6", "99999999999999999999"}


def test_no_rows(spark, tmp_path):
    empty = spark.createDataFrame([], "file string, n string")
    assert infer_types(empty, []).count() == 0
    assert write_typed(empty, infer_types(empty, []), str(tmp_path / "table")).count() == 0
