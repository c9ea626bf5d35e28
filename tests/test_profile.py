"""Exact column profiles: every type keeps its own equality, and a value is grouped without its row."""

from kilim.operators.profile import profile_table


def test_values_are_counted_by_type_and_apart_from_their_rows(spark, capsys):
    rows = [(1, "1", 0.0, [1]), (1, "", -0.0, [1]), (2, None, float("nan"), None), (None, "1", float("nan"), [2])]
    table = spark.createDataFrame(rows, "a long, `b.c` string, d double, e array<int>")
    profile = profile_table(table)
    found = [tuple(r) for r in profile.orderBy("position").collect()]
    assert found == [("a", 1, "bigint", 3, 1, 2), ("b.c", 2, "string", 3, 1, 2), ("d", 3, "double", 4, 0, 2), ("e", 4, "array<int>", 3, 1, 2)]
    profile.explain()
    assert "Expand" not in capsys.readouterr().out  # it would hold a row of the whole table's width for each value


def test_an_empty_table_has_zero_counts(spark):
    assert [tuple(r) for r in profile_table(spark.range(0)).collect()] == [("id", 1, "bigint", 0, 0, 0)]
