import pytest

from basketcast.llm import tables


@pytest.fixture
def large_tables(monkeypatch, no_broadcast) -> None:
    """Treat every intermediate table as too large to broadcast."""
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
