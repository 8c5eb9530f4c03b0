"""Test that killed runs are resumed and active runs are not, including across processes."""

import time

import pytest

from tableferry.errors import ConcurrentWriteError
from tableferry.sinks import claims
from tableferry.sinks.claims import TableLock
from tableferry.storage import Folder


@pytest.fixture
def root(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(claims, "HEARTBEAT_SECONDS", 0.1)
    monkeypatch.setattr(claims, "SILENCE_SECONDS", 3.0)
    return Folder(spark, str(tmp_path))


def test_lock_with_active_heartbeat_is_not_taken_over(root, monkeypatch):
    with TableLock(root, "mail", "first"):
        monkeypatch.setattr(claims, "_THIS_PROCESS", "another")
        with TableLock(root, "mail", "second") as second_lock:
            assert (second_lock.run_id, second_lock.continues) == ("second", False)
        with pytest.raises(ConcurrentWriteError), TableLock(root, "mail", "first"):
            pass
    assert root.names() == []


def test_stale_lock_is_taken_over_after_heartbeat_timeout(root, monkeypatch):
    start_time = time.monotonic()
    with pytest.raises(SystemExit), TableLock(root, "mail", "first"):
        raise SystemExit
    monkeypatch.setattr(claims, "_THIS_PROCESS", "another")
    with TableLock(root, "post", "second") as other_table_lock, TableLock(
        root, "mail", "second"
    ) as same_table_lock:
        assert (other_table_lock.run_id, same_table_lock.run_id) == ("second", "first")
    assert time.monotonic() - start_time > 2.5 and root.names() == []
