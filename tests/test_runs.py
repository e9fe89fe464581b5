"""Jobs that are stopped, resumed or run in turns end where one clean run ends."""

from strata import schema as S
from strata.operators.compare import compared
from strata.sources.tables import subfolders


def same_rows(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_compared_tables_count_copies_nulls_and_array_borders(spark):
    schema = "a string, b string, x array<string>, y array<string>"
    same, twice = ("k", None, ["p"], ["q"]), ("k", "k", [], None)
    got = spark.createDataFrame([same, twice, twice, (None, "k", ["p"], ["q"])], schema)
    want = spark.createDataFrame([same, twice, ("k", None, ["p", "q"], [])], schema)
    assert tuple(compared(got, want).first()) == (4, 1, 2)
    assert tuple(compared(got.limit(0), want.limit(0)).first()) == (0, 0, 0)
