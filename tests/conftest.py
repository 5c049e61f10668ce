import os
from pathlib import Path

import pytest

from skysift.operators import skew
from skysift.session import build_session
from tests import built_data, dirty_data, helpers


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def dirty_dir(small_dir, tmp_path_factory) -> str:
    return dirty_data.write_dirty_copy(small_dir, tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return dirty_data.write_empty_copy(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def built_dir(tmp_path_factory) -> str:
    return built_data.write_synthetic_tables(tmp_path_factory.mktemp("built"))


@pytest.fixture(params=["built_dir", "small_dir", "dirty_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(tmp_path) -> helpers.TableFolder:
    return helpers.TableFolder(tmp_path / "input")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def always_salt(monkeypatch):
    monkeypatch.setattr(skew, "MIN_SKEWED_BYTES", 0)
