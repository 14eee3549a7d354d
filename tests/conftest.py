from __future__ import annotations

import os
import tempfile
from collections.abc import Callable
from pathlib import Path

import pyarrow.dataset as ds
import pytest

from forkline import settings
from forkline.session import get_session
from forkline.streaming.run import StreamRun
from tests import awkward
from tests.support import configured


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Fail any test whose plan contains an implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
    }
    session = get_session("forkline tests", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return data_dir


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so small inputs use the large-table plans: salted joins, slicing and tiling."""
    thresholds = {
        settings.BROADCAST_BYTES: 0,
        settings.WINDOW_ROWS: 0,
        settings.TILE_LISTINGS: 90,
        settings.TILE_SEARCHES: 40,
    }
    with configured(
        spark, {setting.key: value for setting, value in thresholds.items()}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run the test with both the small-table and large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def run(spark, tmp_path) -> StreamRun:
    return StreamRun(spark, str(tmp_path / "output"))


@pytest.fixture
def most_rows_stored(tmp_path_factory, monkeypatch) -> Callable[[], int]:
    """Return a callable that reports the row count of the largest intermediate table materialized so far."""
    root = tmp_path_factory.mktemp("stored")
    monkeypatch.setattr(
        "forkline.plans.stored.scratch_folder", lambda _: tempfile.mkdtemp(dir=root)
    )
    return lambda: max(
        ds.dataset(table_dir).count_rows() for table_dir in root.iterdir()
    )
