"""Remove word passages that an earlier document already has.

A passage counts from 13 words on. Every 13-word window is known by the piece
in it with the smallest hash, so equal windows of different documents meet
there; they are then compared by hash, whole runs first and single windows at
the edges. No pairs of documents are formed and no match is extended word by
word: see :mod:`accesslens.llm.repeats`.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from accesslens.llm.repeats import Windows, covered, edit_texts, identified, repeated_runs
from accesslens.llm.words import find_words, piece_hashes, prefix_sums
from accesslens.session import ship_package
from accesslens.sources.tables import read_table

LEAST_WORDS = 13
ANCHOR_WORDS = 5


def word_values(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, splits = find_words(data, offsets)
    return piece_hashes(prefix_sums(data.astype(np.uint64) + np.uint64(1)), starts, ends), splits


def remove_repeated_passages(docs: DataFrame, least: int = LEAST_WORDS, anchor: int = ANCHOR_WORDS,
                             keep_text: bool = False) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_sha256, the
    SHA-256 of the words that stay, joined by spaces; with ``keep_text`` also
    these words as ``text``.

    A word goes if it lies in ``least`` words in a row that a document with a
    smaller doc_id has too. Texts are compared as they came in, not as they
    are left. A null text has no words; a null doc_id counts as the largest;
    rows with equal doc_id never clear each other.
    """
    ship_package(docs.sparkSession)
    texts = identified(docs)
    runs = repeated_runs(texts, Windows(word_values, least, anchor), earlier=True)

    def edit(text: bytes, starts: np.ndarray, counts: np.ndarray) -> dict:
        words = text.split()
        gone = covered(len(words), starts, counts, least)
        kept = b" ".join([w for w, g in zip(words, gone) if not g]) if len(starts) else b" ".join(words)
        row = {"n_words": len(words), "n_removed": int(gone.sum()), "kept_sha256": hashlib.sha256(kept).hexdigest()}
        return row | {"text": kept.decode("utf-8", "replace")} if keep_text else row

    return edit_texts(texts, runs, edit, "n_words long, n_removed long, kept_sha256 string"
                      + ", text string" * keep_text)


def run_remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 13 words and more that earlier documents have, removed."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
