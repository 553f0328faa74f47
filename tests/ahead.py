"""Run parametrised test cases concurrently, because a single small query leaves most cores idle."""

from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def prefetch_results(
    request: pytest.FixtureRequest, param_name: str, func: Callable
) -> Iterator[dict[Hashable, Future]]:
    """Yield a mapping from each selected test parameter value to a future of ``func(value)``, for a module-scoped fixture."""
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    values = dict.fromkeys(
        item.callspec.params[param_name]
        for item in module_tests
        if param_name in item.fixturenames
    )
    pool = ThreadPoolExecutor(5)
    yield {value: pool.submit(func, value) for value in values}
    pool.shutdown(cancel_futures=True)
