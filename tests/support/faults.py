"""Fault injection helpers that simulate a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from rollbook.sources import markers

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopped_before_writing(uri_part: str, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before (or ``after``) writing a marker whose URI contains ``uri_part``."""
    original_create = markers.create

    def create_or_fail(spark, uri, text=""):
        if uri_part not in uri or after:
            original_create(spark, uri, text)
        if uri_part in uri:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with mock.patch.object(markers, "create", create_or_fail), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
