import pytest

from holdfast.operators import joins


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Force the code path for lookups too large to broadcast, and salt even low-frequency keys."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
