"""Makes the package importable in Spark's Python workers, and builds small document tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
if ROOT not in os.environ.get("PYTHONPATH", "").split(os.pathsep):
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def documents(spark):
    """Builds a table from (doc_id, text) or (doc_id, text, source)."""
    def build(rows):
        full = [(row[0], row[1], "en", row[2] if len(row) > 2 else "web", len(row[1] or "")) for row in rows]
        return spark.createDataFrame(full, COLUMNS)
    return build


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences: ``prose(seed, n)`` gives n words."""
    import random

    def text(seed, n):
        source = random.Random(seed)
        return " ".join("".join(source.choice("aeioulnrst") for _ in range(source.randint(2, 9))) for _ in range(n))
    return text


@pytest.fixture()
def odd_rows(prose):
    """Nulls, empty and repeated rows, a repeated doc_id with another text, and one very long text."""
    long = "\n".join(prose(i, 300) for i in range(60))
    return [(1, None), (2, ""), (3, prose(3, 80)), (3, prose(3, 80)), (4, prose(4, 80), None), (4, prose(5, 80)),
            (None, prose(6, 80)), (7, long), (8, " \n\t "), (9, prose(3, 80).upper())]
