import pytest
from helpers import DATA_DIR, TEST_SALT

from aerolith.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.aerolith.salt": TEST_SALT})
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return DATA_DIR
