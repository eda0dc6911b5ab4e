"""A pytest plugin that runs independent tests in a thread pool, as each is too small to saturate the Spark session.

A test is independent if it takes only parametrized arguments, ``tmp_path`` and the shared fixtures. Other tests,
such as those that monkeypatch or capture output, and tests marked ``alone`` run sequentially afterwards.
"""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

THREADS = 6
SHARED_FIXTURES = {"spark", "sample_dir", "awkward_dir", "folders", "tmp_path_factory"}

_STARTED = pytest.StashKey[Future]()


def _required_fixtures(test: pytest.Function) -> set[str]:
    return set(inspect.signature(test.function).parameters) - set(_parameters(test))


def _parameters(test: pytest.Function) -> dict[str, object]:
    return test.callspec.params if hasattr(test, "callspec") else {}


def _is_independent(test: pytest.Function) -> bool:
    serial_marker = test.get_closest_marker("alone") or test.get_closest_marker(
        "usefixtures"
    )
    return not serial_marker and _required_fixtures(test) <= SHARED_FIXTURES | {
        "tmp_path"
    }


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(key=lambda test: not _is_independent(test))


@pytest.fixture(scope="session", autouse=True)
def start_independent_tests(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[None]:
    """Submit all independent tests during the first test's setup; pytest then waits for each result in order."""

    def resolve_fixture(name: str) -> object:
        return (
            tmp_path_factory.mktemp("test")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    pool = ThreadPoolExecutor(THREADS)
    for test in filter(_is_independent, request.session.items):
        fixtures = {name: resolve_fixture(name) for name in _required_fixtures(test)}
        test.stash[_STARTED] = pool.submit(
            test.function, **fixtures, **_parameters(test)
        )
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if _STARTED not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_STARTED].result()
    return True
