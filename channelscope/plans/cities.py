"""City attributes derived from the cities table: income bracket and tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.config import INCOME_BRACKETS, UNKNOWN_TIER
from channelscope.errors import InputError
from channelscope.functions.parsing import parse_number
from channelscope.functions.rowwise import bucketize, one_hot
from channelscope.operators.distribution import exact_quantiles
from channelscope.operators.joins import left_join
from channelscope.sources.tables import read_table

QUARTILE_EDGES = {
    "lowest": 0.0,
    "lower_quartile": 0.25,
    "median": 0.5,
    "upper_quartile": 0.75,
    "highest": 1.0,
}


def with_numeric_income(cities: DataFrame) -> DataFrame:
    """Return the cities with a numeric ``income`` column; unparseable values become null."""
    return cities.select(
        "city_id",
        "city_name",
        "city_tier",
        parse_number("per_capita_income").alias("income"),
    )


def assign_income_brackets(cities: DataFrame) -> DataFrame:
    """Assign each city row to an income quartile; raise ``InputError`` if the bin edges are not unique."""
    incomes = with_numeric_income(cities)
    edges = list(exact_quantiles(incomes, "income", QUARTILE_EDGES).first())
    if edges[0] is not None and len(set(edges)) < len(edges):
        raise InputError(
            f"the income quartile edges {edges} are not all different, so a bracket would be empty"
        )
    inner_edges = edges[1:-1]
    return incomes.withColumns(
        {
            "income_bracket": bucketize(
                "income", inner_edges, list(INCOME_BRACKETS.values())
            ),
            "bracket_upper": bucketize("income", inner_edges, edges[1:]).cast("double"),
        }
    ).withColumns(one_hot("income_bracket", INCOME_BRACKETS))


def with_city_tier(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``city_tier`` without join fan-out, using each city's first tier in code point order, or ``unknown``."""
    tiers = cities.groupBy("city_id").agg(F.min("city_tier").alias("city_tier"))
    return left_join(df, tiers, ["city_id"]).fillna({"city_tier": UNKNOWN_TIER})


def income_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five exact quartile edges of city per-capita income as a single row."""
    return exact_quantiles(
        with_numeric_income(read_table(spark, data_dir, "cities")),
        "income",
        QUARTILE_EDGES,
    )


def city_income_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city row with its income quartile, the quartile's upper edge, and one-hot quartile flags.

    A city without a valid income has a null bracket, and all of its flags are false.
    """
    return assign_income_brackets(read_table(spark, data_dir, "cities"))
