import inspect


def pytest_collection_modifyitems(items):
    """Run tests that wait for the whole thread pool last, so they don't delay other results."""
    items.sort(
        key=lambda test: "pooled_tests" in inspect.signature(test.function).parameters
    )
