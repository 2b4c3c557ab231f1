"""Fixtures that force small tables through the code paths used for large ones."""

import pytest

from tests.helpers import NO_BROADCAST_CONF, settings


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test twice: with the default config and with broadcast joins disabled."""
    with settings(spark, NO_BROADCAST_CONF if request.param == "shuffled" else {}):
        yield
