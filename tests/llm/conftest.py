"""Spark config fixtures for the corpus tests."""

from collections.abc import Callable

import pytest

from linepulse.llm.frames import MAX_BROADCAST_SETTING


@pytest.fixture
def large_tables(configure: Callable[[str, object], None], tiny_blocks: None) -> None:
    """Force large-table plans by disabling broadcast joins and lowering the hot-key threshold."""
    configure(MAX_BROADCAST_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
