"""Session and small-table fixtures for the corpus operators."""

from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

os.environ["TZ"] = "UTC"
time.tzset()

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_docs():
    """Made-up rows: NULLs, empty and very long texts, repeated rows and ids, ties."""
    passage = " ".join(f"w{i}" for i in range(30))
    lines = "\n".join(f"line number {i}" for i in range(6))
    return [
        (5, passage, "en", "b", 1),
        (1, "start " + passage + " end", "en", "a", 1),
        (2, passage + " " + passage, None, "a", 1),
        (2, passage + " " + passage, None, "a", 1),
        (3, None, "en", "a", None),
        (4, "", "en", None, 0),
        (6, " \t\n\x0b ", "en", "b", 5),
        (None, passage + " tail", "en", "b", 1),
        (7, "x " * 50_000, "de", None, 1),
        (8, lines, "en", "c", 1),
        (9, "intro\n" + lines + "\noutro", "en", "c", 1),
        (10, lines + "\n\n\n\n\nÄrger \U0001f600 " + passage[:60], "de", "c", 1),
        (11, "one two", "en", "é", 1),
        (11, "one two three", "en", "é", 1),
        (12, "ONE Two", "en", "c", 1),
    ]
