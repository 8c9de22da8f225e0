"""Files that arrive by stream and whole count once; the version log stays short."""

import pytest

from tessera.jobs import inputs
from tessera.sources.storage import CompactedLog


def test_a_long_version_log_is_read_from_its_last_chapter(spark, scratch):
    log = CompactedLog(spark, f"{scratch}/log", chapter_size=3)
    assert log.latest("a") is None
    log.append("b", "000", "path-b")
    for i in range(8):
        log.append("a", f"{i:03d}", f"path-{i}")
        assert log.latest("a")["path"] == f"path-{i}" and log.latest("b")["path"] == "path-b"
        assert log.records().count() <= 5
