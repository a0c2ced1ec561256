"""Small document tables that the tests build themselves; all texts are made up."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, row string, n_tokens string, hashes string, text_hash string, print string"


@pytest.fixture()
def documents(spark):
    """Builds documents from (id, text) pairs, with further columns named like the operators' own."""

    def build(rows: list[tuple[int | None, str | None]]):
        return spark.createDataFrame([(*row, None, "x", "x", "x", "x", "x") for row in rows], SCHEMA)

    return build


@pytest.fixture()
def labels(spark):
    def build(rows: list[tuple[int | None, int | None]], name: str):
        return spark.createDataFrame(rows, f"doc_id long, {name} int")

    return build


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def by_id(frame, *columns: str) -> dict:
    """The rows of a small result by their id."""
    return {row[0]: tuple(row)[1:] if len(columns) > 1 else row[1] for row in frame.select("doc_id", *columns).collect()}
