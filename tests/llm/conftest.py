"""Fixtures for the corpus tests."""

import pytest

from monthcast.llm.queries import SURROGATE_KEY_SETTING


@pytest.fixture(scope="session")
def corpus_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture
def surrogate_secret(session_setting) -> None:
    # Dummy key for tests only.
    session_setting(SURROGATE_KEY_SETTING, "test key")


@pytest.fixture
def no_broadcasts(monkeypatch, session_setting) -> None:
    """Force shuffle joins to simulate a corpus whose lookup tables are too large to broadcast."""
    monkeypatch.setattr("monthcast.llm.frames.LOOKUP_LIMIT_BYTES", -1)
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
