"""Run parametrized test cases concurrently, since Spark is mostly idle on small datasets."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def start_cases(
    request: pytest.FixtureRequest, make_check: Callable[..., Callable[[], None]]
) -> Iterator[dict[str, Future]]:
    """Submit a check to a thread pool for each selected test that uses the calling fixture.

    Use as the body of a module-scoped fixture. ``make_check`` takes a test's parameters and
    returns a callable that runs its assertions. Yields a dict of futures keyed by node ID, so
    each test can wait for its own result.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            test.nodeid: pool.submit(make_check(**test.callspec.params))
            for test in tests
        }
        pool.shutdown(cancel_futures=True)
