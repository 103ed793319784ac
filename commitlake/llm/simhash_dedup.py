"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import re
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from commitlake.llm.near_links import cross_links, distance, star_links
from commitlake.llm.texts import documents
from commitlake.operators.components import connected_components
from commitlake.operators.lineage import stored, with_row_keys

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}  # A-Z only
BITS = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, as a signed long; 0 without words."""
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return 0
    grams = map(" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [" ".join(words)]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), grams), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 50_000 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def segment_counts(fp: str) -> Column:
    """Set bits of each 2-bit segment, 32 counts packed two bits each into a long."""
    low = F.lit(0x5555555555555555)
    first, second = F.shiftrightunsigned(F.col(fp), 1).bitwiseAND(low), F.col(fp).bitwiseAND(low)
    return F.shiftleft(first.bitwiseAND(second), 1).bitwiseOR(first.bitwiseXOR(second))


def cells(fps: DataFrame, max_bits: int) -> DataFrame:
    """Grid cells of the count vectors, projected so that near vectors share one: ``(bucket, id, sig)``.

    One changed bit moves the 32-dimensional count vector by at most one, so
    the Manhattan distance of two vectors is at most their bit distance.  The
    axes are dealt into ``max_bits + 2`` slabs; vectors within ``max_bits``
    agree fully on two slabs or more, so a cell for each pair of slabs finds
    every such vector, whatever the size of the range.
    """
    slabs = [sum(3 << 2 * axis for axis in range(s, BITS // 2, max_bits + 2)) for s in range(max_bits + 2)]
    masks = [a | b for a, b in combinations(slabs, 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    counts = segment_counts("fp")
    keys = F.array(*(F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    return fps.select(F.explode(keys).alias("bucket"), F.col("fp").alias("id"), F.col("fp").alias("sig"))


def fingerprint_groups(nodes: DataFrame, max_bits: int) -> DataFrame:
    """``(fp, component)`` of all distinct fingerprints ``fp`` that have a partner within ``max_bits``."""
    entries = cells(nodes, max_bits)
    close = distance("sig", "other") <= max_bits
    stars = stored(star_links(entries, close).select(F.col("id").alias("a"), F.col("other").alias("b")), "simhash")
    joined = connected_components(stars)
    rest = cross_links(entries, joined, close).select(F.col("id").alias("a"), F.col("other_id").alias("b"))
    return connected_components(stars.union(rest)).withColumnRenamed("node", "fp")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group.

    Documents of one fingerprint form one node.  Fingerprints are embedded as
    bit counts per segment; a range join on the grid of these vectors, whose
    Manhattan distance bounds the bit distance from below, proposes partners,
    and the bit distance decides.  Links are transitive.  A dense group is
    joined through the ends of its cells first, so its pairs are not all formed.

    Null texts count as empty; all texts without words share fingerprint 0.
    Rows with a null id get their group's component_id like others, and never
    name a group unless it has no other id.  Returns doc_id, fingerprint (16
    hex digits), component_id (least id of the group).
    """
    fps = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle).alias("fp")), "simhash")
    nodes = fps.groupBy("fp").agg(F.min("doc_id").alias("first"))
    named = nodes.join(fingerprint_groups(nodes, max_bits), "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_fp = named.join(least, "component").select("fp", "component_id")
    return fps.join(by_fp, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                            max_bits: int = 4, from_files: bool = False) -> DataFrame:
    """The rows of ``docs`` that are the first of their near-duplicate group, with all columns.

    The first has the least id; of rows that share it, one stays.  Rows without
    an id come last.  ``from_files`` spares a copy of ``docs``, as ``with_row_keys`` says.
    """
    rows = with_row_keys(docs, "simhash", from_files)
    of = F.col("doc")[doc_id]
    prints = stored(rows.select(F.struct(of.isNull(), of, "row").alias("place"), fingerprints(F.col("doc")[text], shingle).alias("fp")), "simhash")
    groups = fingerprint_groups(prints.select("fp").distinct(), max_bits)
    firsts = prints.join(groups, "fp", "left").groupBy(
        F.coalesce("component", "fp")).agg(F.min("place").alias("place")).select("place.row")
    return rows.join(firsts, "row", "left_semi").select("doc.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(documents(spark, data_dir))
