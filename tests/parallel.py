"""Run parametrized test cases concurrently, since small Spark jobs spend most of their time waiting."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

_MAX_WORKERS = 6


def run_cases_in_parallel(request, run_case: Callable) -> Iterator[Callable]:
    """Submit `run_case` to a thread pool for each selected test case in the module.

    Intended for a module-scoped fixture in a module with a single parametrized test.
    Yields a function that blocks until a case finishes, then returns its result or raises its error.
    """
    items = (item for item in request.session.items if item.module is request.module)
    cases = [item.callspec.params for item in items]
    pool = ThreadPoolExecutor(_MAX_WORKERS)
    futures = {frozenset(case.items()): pool.submit(run_case, **case) for case in cases}
    try:
        yield lambda **case: futures[frozenset(case.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)
