import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from snapsync.session import local_session

    session = local_session(cores="*", shuffle_partitions=8, app="snapsync-tests")
    yield session
    session.stop()
