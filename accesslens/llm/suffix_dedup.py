"""Remove byte strings that occur more than once in the corpus.

A string counts from 200 bytes on. The result is that of a suffix array cut off
at this depth: its groups of equal suffixes. But no suffixes are sorted, since a
row for each would be many times the text. Windows of 200 bytes are grouped by a
64-byte piece that their content picks and compared by hash, whole runs first;
see :mod:`accesslens.llm.repeats`.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from accesslens.llm.repeats import Windows, covered, edit_texts, identified, repeated_runs
from accesslens.session import ship_package
from accesslens.sources.tables import read_table

LEAST_BYTES = 200
SEED_BYTES = 64


def byte_values(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data.astype(np.uint64) + np.uint64(1), offsets


def remove_repeated_bytes(docs: DataFrame, least: int = LEAST_BYTES, seed: int = SEED_BYTES,
                          keep_text: bool = False) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept_sha256, the SHA-256 of the bytes that stay; with
    ``keep_text`` also these as ``text``, with characters cut in half replaced.

    A byte goes if it lies in ``least`` bytes that also start anywhere else, in
    the same document too, overlaps included. Texts are compared as they came
    in. A null text is empty; repeated rows clear each other.
    """
    ship_package(docs.sparkSession)
    texts = identified(docs)
    runs = repeated_runs(texts, Windows(byte_values, least, seed, (least - seed) // 2), earlier=False)

    def edit(text: bytes, starts: np.ndarray, counts: np.ndarray) -> dict:
        gone = covered(len(text), starts, counts, least)
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
        row = {"n_bytes": len(text), "n_removed": int(gone.sum()), "n_spans": spans,
               "kept_sha256": hashlib.sha256(kept).hexdigest()}
        return row | {"text": kept.decode("utf-8", "replace")} if keep_text else row

    return edit_texts(texts, runs, edit, "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
                      + ", text string" * keep_text)


def run_remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Strings of 200 bytes and more that occur twice or more, removed."""
    return remove_repeated_bytes(read_table(spark, folder, "documents"))
