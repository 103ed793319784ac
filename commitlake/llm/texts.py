"""Reading the corpus and handing whole texts to vectorised functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.sources.tables import read_table

SLICE_BYTES = 1_000_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from (null ids do not)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def as_array(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array of non-null strings; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return texts.cast(pa.string()).fill_null("")


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``most`` bytes each; a longer text is a run of its own.

    Vectorised code makes many arrays of its input's length, so it works
    through a batch in runs and its memory does not depend on the batch size.
    """
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of the texts, each word's index among them, and the number of words per text.

    Words are runs of anything but ASCII white space.
    """
    split = pc.ascii_split_whitespace(texts)
    flat = pc.list_flatten(split)
    some = pc.fill_null(pc.not_equal(flat, ""), False)
    per_text = np.bincount(pc.list_parent_indices(split).to_numpy(zero_copy_only=False),
                           weights=some.to_numpy(zero_copy_only=False), minlength=len(texts)).astype(np.int64)
    coded = flat.filter(some).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), per_text


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, of the given lengths."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
