"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable; there is no default.
"""

from __future__ import annotations

import os
import sys
import time
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

# Collected timestamps come back as naive local times: pin the local zone.
os.environ["TZ"] = "UTC"
time.tzset()

from mirrorlens.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        "local[4]",
        app_name="mirrorlens-tests",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": str(ckpt), "spark.sql.adaptive.enabled": "true"},
    )
    session.sparkContext.setCheckpointDir(str(ckpt))
    yield session
    session.stop()
