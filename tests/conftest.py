import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from tessera.session import build_session

    session = build_session(master="local[4]", app_name="tessera-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g", "spark.sql.adaptive.coalescePartitions.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for jobs that write tables, unique to the test."""
    return str(tmp_path)


@pytest.fixture()
def small_tasks(spark):
    """Adaptive execution leaves small shuffle partitions as they are, so that small tables take many tasks too."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
