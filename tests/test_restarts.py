"""Tests for which outputs the main job reuses or recomputes when restarted after a failure before training."""

from pathlib import Path

import pytest

from funnelcast.cli import main
from funnelcast.sources.steps import write_once
from funnelcast.sources.tables import read_table


def stopped(*_):
    raise OSError("stopped")


def test_incomplete_attempt_is_neither_reused_nor_deleted(spark, tmp_path):
    with pytest.raises(OSError, match="stopped"):
        write_once(spark, str(tmp_path), lambda path: stopped(Path(path).mkdir()))
    (incomplete_path,) = tmp_path.iterdir()
    completed_path = write_once(spark, str(tmp_path), lambda path: Path(path).mkdir())
    assert (
        write_once(spark, str(tmp_path), stopped)
        == completed_path
        != str(incomplete_path)
        and incomplete_path.exists()
    )
