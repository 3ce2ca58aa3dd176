import os
from pathlib import Path

import pytest

from rxtrends.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to verify that results do not depend on it.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(made_up.SYNTHETIC_TABLE_SCHEMAS, []),
    )


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema like "a int, b string" and tuples."""

    def build(schema: str, rows: list[tuple]):
        column_types = dict(column.split(" ") for column in schema.split(", "))
        return spark.createDataFrame(
            made_up.to_arrow_table(
                column_types, [dict(zip(column_types, row)) for row in rows]
            )
        )

    return build


@pytest.fixture(scope="session")
def series_of(table):
    """Return a factory that builds national series starting in 2001 from units keyed by NDC."""

    def build(units_by_ndc: dict[str, list[float]]):
        rows = [(ndc, 2001, units) for ndc, units in units_by_ndc.items()]
        return table("ndc string, start_year int, units array<double>", rows)

    return build
