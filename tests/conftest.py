import os
from functools import partial
from pathlib import Path

import pytest

from tests.odd_sources import EdgeCaseSourceGenerator, write_tables
from tiffin.session import build_session, overridden
from tiffin.sources.folder import Sources
from tiffin.storage.scratch import scratch_scope
from tiffin.storage.warehouse import Warehouse

# Force small test datasets through the code paths for skewed keys and large tables.
LARGE_SCALE_CONF = {
    "spark.tiffin.rowsPerTask": 5,
    "spark.tiffin.intervalsPerRow": 3,
    "spark.tiffin.listedRows": 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to verify that results don't depend on the session time zone.
    return build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "2g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )


@pytest.fixture(autouse=True)
def clean_scratch():
    with scratch_scope():
        yield


@pytest.fixture
def settings(spark):
    return partial(overridden, spark)


@pytest.fixture
def as_if_large(settings):
    with settings(LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, settings):
    with settings(LARGE_SCALE_CONF if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseSourceGenerator(0).tables()
    )


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture
def sources_of(spark, tmp_path_factory):
    return lambda **tables: Sources(
        spark, write_tables(tmp_path_factory.mktemp("in"), **tables)
    )
