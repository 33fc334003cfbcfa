import pytest

from ledgerflow.session import ship_package


@pytest.fixture(scope="session", autouse=True)
def shipped(spark):
    """The operators run Python on the executors, which need this package."""
    ship_package(spark)
