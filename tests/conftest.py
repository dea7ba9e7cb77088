import os
import tempfile

import pytest

from courierpay.session import local_session


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1; required, no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="courierpay-tests-")
    session = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=checkpoints)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
