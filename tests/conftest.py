import os

import pytest

from stridekit.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(8, shuffle_partitions=8)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def tables_from_rows(spark, tmp_path):
    """Write small tables as Parquet files in a fresh folder and return the folder."""

    def make(**tables):
        for name, lines in tables.items():
            spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return str(tmp_path)

    return make
