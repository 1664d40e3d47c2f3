import pytest
from pyspark.sql import DataFrame

from panelcast.queries.inputs import read_table


@pytest.fixture(scope="session")
def documents(spark, small_tables) -> DataFrame:
    return read_table(spark, small_tables, "documents")


@pytest.fixture(scope="session")
def larger_tables(small_tables) -> str:
    """Return the path to tables with enough labelled rows to measure accuracy."""
    return small_tables.removesuffix("sf0.001") + "sf0.01"
