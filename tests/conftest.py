"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import tables

_VARIANTS = {
    "hostile": tables.write_hostile_tables,
    "empty": tables.write_empty_tables,
    "null": tables.write_null_tables,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST gaps at midnight, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory taking a DDL schema and rows. Non-tuples are one-column rows."""

    def create_df(ddl: str, *rows: object) -> DataFrame:
        schema = T.StructType.fromDDL(ddl)
        tuples = (row if isinstance(row, tuple) else (row,) for row in rows)
        records = [dict(zip(schema.names, row, strict=True)) for row in tuples]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session settings for the duration of the test."""
    original_values = {}

    def override_setting(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_setting
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> Callable[[str], str]:
    """Return a directory resolver for scale factors (e.g. ``sf0.01``) and ``sf0.001`` variants."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    variants_dir = tmp_path_factory.mktemp("variants")

    def resolve_dir(name: str) -> str:
        if name not in _VARIANTS:
            return str(root / name)
        if not (variants_dir / name).exists():
            (variants_dir / name).mkdir()
            _VARIANTS[name](root / "sf0.001", variants_dir / name)
        return str(variants_dir / name)

    return resolve_dir
