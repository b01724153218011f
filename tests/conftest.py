import pytest

from starmart.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, app="starmart-tests")
    yield session
    session.stop()
