"""Scoring documents with a byte-level language model: prediction by partial matching."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlake.llm.texts import as_array, documents, held_out, slices, sums, words
from commitlake.operators.lineage import stored

ORDER = 5  # bytes of context
RARE = 2**-21  # share of the training bytes (or words) below which a context (or word) stays out of workers' memory
BUCKET_GRAMS = 300_000  # grams whose tries one task builds at a time
CONTEXT = 8  # added to a context's length in its key, to tell it from a gram's


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, A-Z in lower case, each text followed by ``ORDER`` zeros; and the padded lengths.

    The first zero stands for the end of the text.
    """
    kind = pa.large_binary()
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(kind), pa.scalar(b"", kind), pa.scalar(b"\0" * (ORDER), kind), pa.scalar(b"", kind))
    ends = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset:padded.offset + len(padded) + 1]
    return np.frombuffer(padded.buffers()[2], np.uint8)[ends[0]:ends[-1]], np.diff(ends)


def grams(data: np.ndarray) -> np.ndarray:
    """Each byte with the ``ORDER`` before it, packed into a long."""
    padded = np.concatenate([np.zeros(ORDER, np.int64), data])
    out = np.zeros(len(data), np.int64)
    for k in range(ORDER + 1):
        out <<= 8
        out |= padded[k:k + len(data)]
    return out


def scored(lengths: np.ndarray) -> np.ndarray:
    """Which positions are a byte of a text or its end, not padding."""
    keep = np.ones(int(lengths.sum()), bool)
    for k in range(1, ORDER):
        keep[np.cumsum(lengths) - k] = False
    return keep


def key(gram: np.ndarray, length: int, kind: int = 0) -> np.ndarray:
    """The last ``length`` bytes of each gram with their number, as a table key."""
    return (gram & ((1 << 8 * length) - 1)) | (length + kind) << 48


@dataclass
class Trie:
    """Context trie as an open-addressing table: log10 probability of a gram's last byte, or a context's escape."""

    keys: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(keys: np.ndarray, values: np.ndarray) -> Trie:
        size = 1 << max(4, (2 * len(keys)).bit_length())
        trie = Trie(np.full(size, -1, np.int64), np.zeros(size, np.float32))
        place, left = trie.slot(keys), np.arange(len(keys))
        while len(left):
            free = left[trie.keys[place[left]] < 0]
            trie.keys[place[free]] = keys[free]  # where several keys meet, one stays and the others move on
            left = left[trie.keys[place[left]] != keys[left]]
            place[left] = (place[left] + 1) & (size - 1)
        trie.values[place] = values
        return trie

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """The used places only."""
        used = self.keys >= 0
        return self.keys[used], self.values[used]

    def __reduce__(self):
        return Trie.of, self.entries()  # travels without its free places

    def slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(65 - len(self.keys).bit_length())).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        out, left, slot = np.full(len(keys), -1, np.int64), np.arange(len(keys)), self.slot(keys)
        while len(left):
            held = self.keys[slot]
            hit = held == keys[left]
            out[left[hit]] = slot[hit]
            on = ~hit & (held >= 0)
            left, slot = left[on], (slot[on] + 1) & (len(self.keys) - 1)
        return out

    def logs(self, gram: np.ndarray, order: int = ORDER, unseen: float = 0) -> np.ndarray:
        """log10 probability of each gram's last byte after the ``order`` before it.

        Contexts that do not know the byte escape to the next shorter one;
        below the shortest, all bytes are alike.  ``unseen`` is added where the
        trie lacks the longest context.
        """
        log, left = np.zeros(len(gram)), np.arange(len(gram))
        for k in range(order, -1, -1):
            at = self.find(key(gram[left], k + 1))
            log[left[at >= 0]] += self.values[at[at >= 0]]
            left = left[at < 0]
            at = self.find(key(gram[left] >> 8, k, CONTEXT))
            log[left] += np.where(at >= 0, self.values[at], unseen if k == order else 0)
        log[left] -= np.log10(256)
        return log

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """log10 probability of each text with its end, but for those grams whose longest context the trie lacks.

        These grams follow, and how many each text has.
        """
        data, lengths = text_bytes(texts)
        keep, log = scored(lengths), np.zeros(len(data))
        gram = grams(data)[keep]
        log[keep] = self.logs(gram, unseen=np.nan)
        open_ = np.isnan(log)
        return sums(np.where(open_, 0, log), lengths), gram[open_[keep]], sums(open_, lengths)

    def shortest(self) -> Trie:
        """The part with contexts of one byte at most, which is complete."""
        some = np.isin(self.keys >> 48, [1, 2, CONTEXT, CONTEXT + 1])
        return Trie.of(self.keys[some], self.values[some])


def build_trie(counts: pd.DataFrame, shorter: Trie | None = None) -> Trie:
    """The trie from counts: depth (bytes of context), gram, n; ``shorter`` holds the contexts below those depths.

    A context seen n times with q different bytes gives a byte seen c times
    the probability (c - 1/2) / n, and escapes with q / 2n.  After an escape the shorter context's probabilities are scaled up by what the bytes
    known to the longer one would have taken there (symbol exclusion).
    """
    trie = shorter or Trie.of(np.zeros(0, np.int64), np.zeros(0))
    keys, values = trie.entries()
    for depth, level in counts.sort_values(["depth", "gram"]).groupby("depth"):
        gram, n = level["gram"].to_numpy(np.int64), level["n"].to_numpy(np.float64)
        contexts, start, kinds = np.unique(gram >> 8, return_index=True, return_counts=True)
        total = np.add.reduceat(n, start)
        excluded = np.add.reduceat(10 ** trie.logs(gram, depth - 1), start)
        escape = kinds / 2 / total / np.maximum(1 - excluded, 1e-9)
        keys = np.concatenate([keys, key(gram, depth + 1), key(contexts, depth, CONTEXT)])
        values = np.concatenate([values, np.log10((n - 0.5) / np.repeat(total, kinds)), np.log10(escape)])
        trie = Trie.of(keys, values)
    return trie


def training_counts(docs: DataFrame, text: str) -> DataFrame:
    """Counts over all training texts: (word, n) and, with a null word, (gram, n); the empty word is a text's end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(as_array(batch.column(0))):
                found, index, _ = words(pc.ascii_lower(part))
                data, lengths = text_bytes(part)
                gram, n = np.unique(grams(data)[scored(lengths)], return_counts=True)
                word = pa.concat_arrays([found.cast(pa.string()), pa.array([""]), pa.nulls(len(gram), pa.string())])
                times = np.concatenate([np.bincount(index, minlength=len(found)), [len(part)], n])
                grams_of = np.concatenate([np.zeros(len(found) + 1, np.int64), gram])
                yield pa.RecordBatch.from_arrays([word, pa.array(grams_of), pa.array(times)], ["word", "gram", "n"])

    return (docs.select(text).mapInArrow(count, "word string, gram long, n long")
            .groupBy("word", "gram").agg(F.sum("n").alias("n")))


def trie_of(counts: DataFrame, least: float) -> Trie:
    """The trie of all contexts seen ``least`` times or more, and of all that have one byte at most.

    Each comes with every byte that ever followed it, and its shorter contexts
    are as frequent, so what this trie scores is exact.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("depth")
    cut = F.expr("gram & (shiftleft(1L, 8 * (depth + 1)) - 1)")
    grams_ = counts.select("gram", "n", levels).groupBy("depth", cut.alias("gram")).agg(F.sum("n").alias("n"))
    context = Window.partitionBy("depth", F.shiftright("gram", 8))  # 256 rows at most
    kept = grams_.withColumn("seen", F.sum("n").over(context)).where((F.col("seen") >= least) | (F.col("depth") <= 1))

    def build(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values = build_trie(pd.concat([pd.DataFrame({"depth": [], "gram": [], "n": []}, dtype="int64"), *parts])).entries()
        yield pd.DataFrame({"keys": [keys.tobytes()], "values": [values.tobytes()]})

    # one task builds the bounded table, so the driver only passes it on
    table = kept.select("depth", "gram", "n").repartition(1).mapInPandas(build, "keys binary, values binary").first()
    if table is None:
        return Trie.of(np.zeros(0, np.int64), np.zeros(0))
    return Trie.of(np.frombuffer(table["keys"], np.int64), np.frombuffer(table["values"], np.float32))


def rare_logs(counts: DataFrame, n_counts: int, wanted: DataFrame, shortest: Trie) -> DataFrame:
    """log10 probabilities of the distinct grams ``wanted``, from all ``counts``: gram, log.

    All longer contexts that end in the same two bytes meet in one bucket, which
    builds their part of the trie on the complete ``shortest`` one.
    """
    ending = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF))
    bucket = F.pmod(F.xxhash64(ending), F.lit(1 + n_counts // BUCKET_GRAMS))

    def score(known: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        gram = asked["gram"].to_numpy(np.int64)
        if not len(gram):
            return pd.DataFrame({"gram": gram, "log": np.zeros(0)})
        levels = [pd.DataFrame({"depth": k, "gram": known["gram"] & ((1 << 8 * (k + 1)) - 1), "n": known["n"]})
                  .groupby(["depth", "gram"], as_index=False)["n"].sum() for k in range(2, ORDER + 1)]
        return pd.DataFrame({"gram": gram, "log": build_trie(pd.concat(levels), shortest).logs(gram)})

    return counts.select("gram", "n").groupBy(bucket).cogroup(wanted.groupBy(bucket)).applyInPandas(score, "gram long, log double")


def log_probabilities(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", rare: float = RARE) -> DataFrame:
    """Scores every document with a model of those where ``learn`` holds.

    ``score`` is the log10 probability of the text (A-Z in lower case) and its
    end under a trie of byte contexts.  For comparison, ``base_score`` is that
    of the text's words, and one end, under add-one word frequencies.  Word and
    context counts cover all training texts, and none is left out.  Frequent
    words and contexts, of which there can be 1 / ``rare`` of a length at most,
    are looked up in memory; the others by a join.

    Null texts are empty: they consist of their end.  Without training texts
    all bytes, and all words, are equally likely.  Repeated rows are scored
    each.  Returns doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), learn.alias("learn"))
    counts = stored(training_counts(rows.where("learn"), "text"), "ppm")
    word_counts = counts.where("word is not null").select("word", "n")
    total, distinct = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    ends = (word_counts.where("word = ''").first() or (None, 0))[1]
    spark = docs.sparkSession
    frequent = word_counts.where((F.col("word") != "") & (F.col("n") >= total * rare * 8)).toPandas()
    gram_counts = counts.where("word is null").select("gram", "n")
    n_bytes, n_grams = gram_counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    trie = trie_of(gram_counts, n_bytes * rare)
    shared = spark.sparkContext.broadcast((trie, frequent["word"].to_list(), frequent["n"].to_numpy(np.int64)))

    @F.arrow_udf("n_words long, known long, logs double, score double, rare array<string>, grams array<long>")
    def score(texts: pa.Array) -> pa.Array:
        trie, known_words, known_counts = shared.value
        vocabulary, weight = pa.array(known_words, pa.string()), np.append(np.log10(known_counts + 1.0), 0)
        out = []
        for part in slices(as_array(texts)):
            found, index, n = words(pc.ascii_lower(part))
            at = pc.fill_null(pc.index_in(found, vocabulary), len(vocabulary)).to_numpy(zero_copy_only=False)[index]
            unknown = at == len(vocabulary)
            rare_per_text = sums(unknown, n)
            rare = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(rare_per_text)]).astype(np.int32),
                                            found.take(pa.array(index[unknown])).cast(pa.string()))
            log, gram, open_per_text = trie.score(part)
            open_ = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(open_per_text)]).astype(np.int32), pa.array(gram))
            out.append(pa.StructArray.from_arrays(
                [pa.array(n), pa.array(n - rare_per_text), pa.array(sums(weight[at], n)), pa.array(log), rare, open_],
                ["n_words", "known", "logs", "score", "rare", "grams"]))
        return pa.concat_arrays(out)

    first = stored(rows.select("doc_id", "learn", F.monotonically_increasing_id().alias("row"), score("text").alias("s"))
                   .select("doc_id", "learn", "row", "s.*"), "ppm")
    open_ = first.select("row", F.explode("grams").alias("gram"))
    rest = open_.join(rare_logs(gram_counts, n_grams, open_.select("gram").distinct(), trie.shortest()), "gram").groupBy("row").agg(
        F.sum("log").alias("rest"))
    more = first.select("row", F.explode("rare").alias("word")).join(word_counts, "word").groupBy("row").agg(
        F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    n_tokens = F.col("n_words") + 1
    return first.join(more, "row", "left").join(rest, "row", "left").select(
        "doc_id", (~F.col("learn")).alias("held_out"), n_tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(ends + 1))
         - n_tokens * float(np.log10(total + distinct + 1))).alias("base_score"), (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the corpus with a model of six sevenths of it, dealt by a checksum of the id."""
    return log_probabilities(documents(spark, data_dir), ~held_out("doc_id", 7, 2))
