import pytest

from airside.operators import projections, reshape


@pytest.fixture
def quotes(spark):
    return spark.sql("VALUES (1, 2, 3) AS t(`Close*`, `AB.C`, `2018`)")


def test_selects_columns_by_exact_name_or_position(quotes):
    assert projections.select_existing(quotes, ["2018", "none", "AB.C"]).columns == [
        "2018",
        "AB.C",
    ]
    assert projections.drop_columns(quotes, "AB.C", 0).columns == ["2018"]
    assert projections.conform_by_position(quotes, ["a", "b"]).first().asDict() == {
        "a": 1,
        "b": 2,
    }


def test_rename_can_swap_column_names(quotes):
    swapped_df = projections.rename_columns(quotes, {"2018": "AB.C", "AB.C": "2018"})
    assert swapped_df.columns == ["Close*", "2018", "AB.C"]


def test_missing_columns_raise_value_error(quotes):
    with pytest.raises(ValueError, match="No such columns"):
        projections.drop_columns(quotes, "close*")
    with pytest.raises(ValueError, match="at least 4"):
        projections.conform_by_position(quotes, list("abcd"))
