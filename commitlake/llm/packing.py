"""Packing tokenised documents into sequences of fixed length."""

from __future__ import annotations

import math
import os
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from commitlake.llm.texts import as_array, documents, slices, sums, words
from commitlake.operators.lineage import stored

LENGTH = 4096
END_ID = 1
GROUP_PIECES = 30_000  # pieces packed together
CACHED_WORDS = 1_000_000
LETTER = "0-9A-Za-zÀ-ÖØ-öø-ÿ"
PUNCTUATED = rf"([{LETTER}])([.,;:!?]+)([{LETTER}\s]|$)"  # the tokenizer cuts a word before and after such punctuation


class WordTokens:
    """Token ids of words, each looked up in the tokenizer once while the table has room.

    The tokenizer splits at white space before anything else, so a text's ids
    are those of its words in a row.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = [np.zeros(0, np.uint32)], np.zeros(1, np.int64)

    def of(self, distinct: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids held, and where each of the given words' ids start and end."""
        if len(self.known) > CACHED_WORDS:
            self.clear()
        new = [w for w in distinct if w not in self.known]
        if new:
            coded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            ids = [c.ids for c in coded]
            self.known.update(zip(new, range(len(self.ends) - 1, len(self.ends) - 1 + len(new))))
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            flat = np.fromiter((i for some in ids for i in some), np.uint32, int(lengths.sum()))
            self.ids = [np.concatenate([*self.ids, flat])]
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        return self.ids[0], self.ends[at], self.ends[at + 1]


@cache
def word_tokens(path: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, each text closed by ``END_ID``, and their number per text."""
    # lower case makes fewer words and no difference, but to special tokens such as <|endoftext|>
    texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
    distinct, index, n = words(pc.replace_substring_regex(texts, PUNCTUATED, r"\1 \2 \3"))
    ids, start, end = word_tokens(path).of(distinct.to_pylist())
    size = (end - start)[index]
    per_text, total = sums(size, n), int(size.sum())
    source = np.arange(total) + np.repeat(start[index] - (np.cumsum(size) - size), size)
    out = np.full(total + len(texts), END_ID, "<u4")
    out[np.arange(total) + np.repeat(np.arange(len(texts)), per_text)] = ids[source]
    return out, per_text + 1


def pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents as pieces of at most ``length`` tokens: doc_id, piece, start, length, ids_crc32."""

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def cut(texts: pa.Array) -> pa.Array:
        rows = []
        for part in slices(as_array(texts)):
            ids, n = token_ids(part, tokenizer)
            for end, size in zip(np.cumsum(n).tolist(), n.tolist()):
                own = ids[end - size:end]
                rows.append([{"piece": i, "start": s, "length": min(length, size - s), "ids_crc32": crc32(own[s:s + length])}
                             for i, s in enumerate(range(0, size, length))])
        return pa.array(rows, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                                                  ("ids_crc32", pa.int64())])))

    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(cut(text)).alias("p")).select("doc_id", "p.*")


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Bins of piece numbers: largest pieces first, each into the fullest bin with room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0  # bit r is set while some bin has r tokens of room
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(i)
        else:
            room, b = length, len(bins)
            bins.append([i])
        if room > size:
            by_room[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins


def swap_search(bins: list[list[int]], sizes: np.ndarray, length: int) -> list[list[int]]:
    """Empties underfull bins by moving and exchanging pieces, each step raising the sum of squared fills.

    The emptiest bin gives: it moves a piece to a bin with room, or exchanges
    one for a smaller one, or two for one smaller than both, from a fuller bin.
    A bin that no step improves any more is set aside.  The search ends when no
    more bins can vanish: all room left in the others is less than one bin.
    """
    fill = np.array([int(sizes[b].sum()) for b in bins])
    where = np.full(len(sizes), -1)
    for b in np.flatnonzero(fill < length):
        where[bins[b]] = b
    loose = np.flatnonzero(where >= 0)  # pieces of underfull bins
    active = set(np.unique(where[loose]).tolist()) if len(loose) else set()
    spare = length * len(bins) - int(fill.sum())
    while active and spare >= length:
        giver = min(active, key=lambda b: (fill[b], b))
        step = best_step(giver, bins, sizes, fill, where, loose, length)
        if step is None:
            active.discard(giver)
            continue
        out, back, taker = step
        for i in out:
            bins[giver].remove(i)
            bins[taker].append(i)
            where[i] = taker
        for i in back:
            bins[taker].remove(i)
            bins[giver].append(i)
            where[i] = giver
        moved = int(sizes[out].sum() - sizes[back].sum())
        fill[giver] -= moved
        fill[taker] += moved
        if not bins[giver]:
            active.discard(giver)
            spare -= length
    return [b for b in bins if b]


def best_step(giver: int, bins: list[list[int]], sizes: np.ndarray, fill: np.ndarray, where: np.ndarray,
              loose: np.ndarray, length: int) -> tuple[list[int], list[int], int] | None:
    """Pieces to give, pieces to take back and the partner: the step that moves the most tokens to a fuller bin."""
    other = loose[(where[loose] != giver) & (fill[where[loose]] >= fill[giver])]
    if not len(other):
        return None
    room, own = length - fill[where[other]], sorted(bins[giver], key=lambda i: -sizes[i])
    best, moved = None, 0
    gifts = [[i] for i in own] + [[i, j] for a, i in enumerate(own[:32]) for j in own[a + 1:32]]
    for gift in gifts:
        size = int(sizes[gift].sum())
        if len(gift) == 1 and size > moved and size <= room.max():
            fits = np.flatnonzero(room >= size)
            best, moved = (gift, [], int(where[other[fits[np.argmin(room[fits])]]])), size
        gain = size - sizes[other]
        gain = np.where(gain <= room, gain, 0)
        k = int(np.argmax(gain))
        if gain[k] > moved:
            best, moved = (gift, [int(other[k])], int(where[other[k]])), int(gain[k])
    return best


def packed(parts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``parts`` (with a column length) with sequence_id and offset, in as few sequences as the search finds.

    Pieces are dealt by hash into groups of bounded size, each packed on its
    own: best fit first, then the swap search.  A group wastes at most part of
    a sequence that a joint packing might save.  Ids are unique across groups.
    """
    parts = stored(parts, "packing")
    groups = max(1, math.ceil(parts.count() / GROUP_PIECES))
    dealt = parts.withColumn("part", F.pmod(F.xxhash64(*parts.columns), F.lit(groups)))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([c for c in ("doc_id", "piece", "length") if c in group], kind="stable").reset_index(drop=True)
        sizes = group["length"].to_numpy(np.int64)
        bins = swap_search(best_fit(sizes, length), sizes, length)
        order = np.concatenate([np.array(b) for b in bins])
        n = np.array([len(b) for b in bins])
        before = np.cumsum(sizes[order]) - sizes[order]
        group = group.iloc[order]
        group["sequence_id"] = np.repeat(np.arange(len(bins)) * groups + int(key[0]), n)
        group["offset"] = before - np.repeat(before[np.cumsum(n) - n], n)
        return group.drop(columns="part")

    schema = ", ".join(f"`{c}` {t}" for c, t in parts.dtypes) + ", sequence_id long, offset long"
    return dealt.groupBy("part").applyInPandas(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The corpus in sequences of 4096 tokens.

    Each document is its token ids and a closing 1; only longer ones are cut.
    Null texts are empty.  Returns doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  ``tokenizer`` is a tokenizer file, by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    return packed(pieces(documents(spark, data_dir), tokenizer or default_tokenizer()))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
