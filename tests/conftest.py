import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from terrapane.session import local_session
    s = local_session(cores=8, app="terrapane-tests", memory="8g",
                      extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf():
    from oracle import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from oracle import data_dir
    return data_dir("odd")


@pytest.fixture(scope="session")
def con(sf):
    from oracle import duck
    return duck(sf)


@pytest.fixture(scope="session")
def odd_con(odd):
    from oracle import duck
    return duck(odd)
