"""Fault injection that simulates a process crash just before or after a commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from dialtally import Store


@contextmanager
def stop_at_first_commit(*, after: bool):
    original_record = Store.record

    def failing_record(store, snapshot):
        if after:
            original_record(store, snapshot)
        raise InterruptedError("planned stop")

    with patch.object(Store, "record", failing_record):
        with pytest.raises(Exception, match="planned stop"):
            yield
