import os

import pytest

import wardflow


@pytest.fixture(scope="session", autouse=True)
def package_on_workers(spark):
    """Python workers import the package wherever the tests are started from."""
    spark.sparkContext.environment["PYTHONPATH"] = os.path.dirname(os.path.dirname(wardflow.__file__))
