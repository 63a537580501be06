"""Shared fixtures: a local Spark session and directories of sample tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from monthcast.jobs.loads import ingest_facts
from monthcast.operators.cleaning import clean_categories
from monthcast.session import build_session, temporary_setting
from monthcast.sources.inputs import Inputs
from tests.awkward_tables import write_edge_case_tables
from tests.small_company import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.codegen.cache.maxEntries": "1000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(sample_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the smallest sample tables, extended with edge cases they lack."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(sample_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def session_setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            temporary_setting(spark, name, value)
        )


@pytest.fixture(scope="session")
def company_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small input tables whose expected outlook is known exactly."""
    return write_inputs(tmp_path_factory.mktemp("company"))


@pytest.fixture(scope="session")
def ingested_dirs(
    spark: SparkSession, awkward_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> tuple[str, str]:
    """Return two directories of edge-case tables.

    The first has the ingested facts; the second has the same facts as a single cleaned table.
    """
    ingested_dir, cleaned_dir = (
        tmp_path_factory.mktemp(name) for name in ("ingested", "accepted")
    )
    for table in Path(awkward_dir).iterdir():
        if table.stem != "sales_fact":
            (ingested_dir / table.name).symlink_to(table)
            (cleaned_dir / table.name).symlink_to(table)
    facts = Inputs(spark, awkward_dir).sales_fact
    ingest_facts(facts, str(ingested_dir))
    pq.write_table(
        clean_categories(facts).toArrow(), cleaned_dir / "sales_fact.parquet"
    )
    return str(ingested_dir), str(cleaned_dir)
