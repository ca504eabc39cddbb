import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from adfunnel.session import local_session

    session = local_session(cores=4, shuffle_partitions=4, app="adfunnel-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
