from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO
from threading import Lock

import pytest

from strata.session import build_session
from strata.sources.lake import Lake
from tests import awkward_shop, builders
from tests.support import LOCAL_SPARK_CONFIG, get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a non-UTC time zone, since results must not depend on the session time zone."""
    session = build_session(
        "strata tests",
        {**LOCAL_SPARK_CONFIG, "spark.sql.session.timeZone": "America/Los_Angeles"},
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every table written during the test, including scratch tables."""
    df_class = type(spark.range(0))
    plans = []
    lock = Lock()
    original_write = df_class.write.fget

    def write_with_plan_capture(df):
        with lock, redirect_stdout(StringIO()) as output:
            df.explain()
        plans.append(output.getvalue())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_with_plan_capture))
    return plans


@pytest.fixture(scope="session")
def shops(tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: the generated sample, handwritten edge cases, and empty datasets."""
    return {
        "sample": get_sample_data_dir("sf0.01"),
        "awkward": builders.write_datasets(
            tmp_path_factory.mktemp("awkward"), **awkward_shop.DATASETS
        ),
        "empty": builders.write_datasets(tmp_path_factory.mktemp("empty")),
    }
