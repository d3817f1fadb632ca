"""Run slow parametrized test cases concurrently, since jobs on small tables leave most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_in_parallel(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Submit ``run_case`` for the ``name`` parameter of each selected test that uses the calling fixture."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    return {name: pool.submit(run_case, name) for name in names}
