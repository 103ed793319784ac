"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm.simhash_dedup import fingerprints
from commitlake.llm.texts import as_array, documents, held_out, slices, sums, words
from commitlake.sources.tables import read_table

CHAIN = 64  # tokens in one row; a text's chain runs through as many as it takes
BLOCK_ROWS = 4096  # rows fitted together
RUN_TOKENS = 200_000  # tokens whose features are counted together
PREFIXES = 4, 5, 6  # letters of a word's beginning
TRIMMED = " !\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¿¡«»“”„…"
SAMPLE = 8_000  # most labelled documents that a model learns from
TAGS = 2  # clean, toxic


def features(distinct: pa.Array) -> list[pa.Array]:
    """Of each distinct token: the word without case and outer punctuation, and its beginnings (marked ``^``)."""
    word = pc.utf8_trim(pc.utf8_lower(distinct.cast(pa.string())), characters=TRIMMED)
    return [word, *(pc.binary_join_element_wise("^", pc.utf8_slice_codeunits(word, 0, n), "") for n in PREFIXES)]


@dataclass
class ChainModel:
    """Weights of a two-tag chain: per feature and for no feature towards toxic, and between neighbouring tags."""

    names: list[str]
    weights: np.ndarray
    bias: float
    links: np.ndarray

    def emissions(self, distinct: pa.Array) -> np.ndarray:
        """Score of each distinct token towards the toxic tag."""
        names, weights = pa.array(self.names, pa.string()), np.append(self.weights, 0)
        at = (pc.fill_null(pc.index_in(f, names), len(names)).to_numpy(zero_copy_only=False) for f in features(distinct))
        return self.bias + sum(weights[a] for a in at)


def chains(values: np.ndarray, counts: np.ndarray, fill: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of consecutive texts in rows of ``CHAIN`` tokens, with at least one place to spare after each text.

    Also returns each value's place in the flattened rows, and which rows begin a text.
    """
    rows = np.where(counts > 0, counts // CHAIN + 1, 0)
    first = np.cumsum(rows) - rows
    place = np.arange(len(values)) + np.repeat(first * CHAIN - (np.cumsum(counts) - counts), counts)
    out = np.full(int(rows.sum()) * CHAIN, fill, values.dtype)
    out[place] = values
    begins = np.zeros(int(rows.sum()), bool)
    begins[first[counts > 0]] = True
    return out.reshape(-1, CHAIN), place, begins


def messages(e: np.ndarray, t: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The odds of a toxic tag that each row of a chain gets from the row before it, and from the row after it.

    A row changes these odds by one 2 x 2 matrix, the product of its steps, so
    only these matrices are walked through text by text.
    """
    m = [np.where(begins, i == j, t[i, j]) * (e[:, 0] if j else 1.0) for i in range(TAGS) for j in range(TAGS)]
    for k in range(1, e.shape[1]):
        m = [x for i in (0, 2) for x in (m[i] * t[0, 0] + m[i + 1] * t[1, 0], (m[i] * t[0, 1] + m[i + 1] * t[1, 1]) * e[:, k])]
        scale = 1 / (m[0] + m[1] + m[2] + m[3])
        m = [x * scale for x in m]
    before, after = np.ones(len(e)), np.ones(len(e))
    start = np.flatnonzero(begins)
    length = np.diff(np.append(start, len(e)))
    for k in range(1, int(length.max(initial=1))):
        some = length > k
        at = start[some] + k - 1
        before[at + 1] = (m[1][at] + before[at] * m[3][at]) / (m[0][at] + before[at] * m[2][at])
        at = (start + length)[some] - k
        after[at - 1] = (m[2][at] + m[3][at] * after[at]) / (m[0][at] + m[1][at] * after[at])
    return before, after


def marginals(toxic: np.ndarray, links: np.ndarray, begins: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over rows of emissions: P(toxic) per token, and expected tag pairs (2 x 2).

    With two tags, a message is the odds of the toxic one.  Rows go on with the
    text of the row before them unless they begin one; without ``begins``, all do.
    """
    n, length = toxic.shape
    begins = np.ones(n, bool) if begins is None else begins
    e, t = np.exp(np.clip(toxic, -50, 50)), np.exp(links)
    before, after = messages(e, t, begins)
    e = np.ascontiguousarray(e.T)
    forward, backward = np.empty((length, n)), np.empty((length, n))
    forward[0] = np.where(begins, 1.0, (t[0, 1] + before * t[1, 1]) / (t[0, 0] + before * t[1, 0])) * e[0]
    for k in range(1, length):
        forward[k] = (t[0, 1] + forward[k - 1] * t[1, 1]) / (t[0, 0] + forward[k - 1] * t[1, 0]) * e[k]
    backward[-1] = after
    for k in range(length - 2, -1, -1):
        right = backward[k + 1] * e[k + 1]
        backward[k] = (t[1, 0] + t[1, 1] * right) / (t[0, 0] + t[0, 1] * right)

    def joint(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left, right = left.ravel(), right.ravel()
        part = 1 / (t[0, 0] + t[0, 1] * right + left * (t[1, 0] + t[1, 1] * right))
        return t * [[part.sum(), part @ right], [part @ left, (part * left) @ right]]

    cut = np.flatnonzero(~begins)
    pairs = joint(forward[:-1], backward[1:] * e[1:]) + joint(forward[-1, cut - 1], backward[0, cut] * e[0, cut])
    odds = forward * backward
    return (odds / (1 + odds)).T, pairs


def fit(tokens: np.ndarray, begins: np.ndarray, index: list[np.ndarray], names: list[str], tags: np.ndarray,
        rounds: int = 25) -> ChainModel:
    """Maximum-likelihood weights with a small L2 penalty, by Adam.

    ``index`` maps a token's number to its features' places in ``names``
    (``len(names)`` for none); ``tokens`` and ``tags`` are rows of chains, which
    are worked through in blocks of whole texts.
    """
    size = len(names) + 1
    w = np.concatenate([np.zeros(size), [-3.0], np.zeros(TAGS * TAGS)])
    seen_pairs = np.zeros((TAGS, TAGS))
    np.add.at(seen_pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
    cut = np.flatnonzero(~begins)
    np.add.at(seen_pairs, (tags[cut - 1, -1], tags[cut, 0]), 1)
    start = np.flatnonzero(begins)
    cuts = [*start[np.unique(np.searchsorted(start, np.arange(0, len(tokens), BLOCK_ROWS)).clip(max=len(start) - 1))], len(tokens)]
    blocks = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
    m, v = np.zeros(len(w)), np.zeros(len(w))
    for r in range(1, rounds + 1):
        w[size - 1] = 0
        grad = np.concatenate([np.zeros(size + 1), seen_pairs.ravel()]) - 0.01 * w
        emission, miss = sum(w[places] for places in index) + w[size], np.zeros(len(index[0]))
        for rows in blocks:
            p, pairs = marginals(emission[tokens[rows]], w[size + 1:].reshape(TAGS, TAGS), begins[rows])
            miss += np.bincount(tokens[rows].ravel(), (tags[rows] - p).ravel(), len(miss))
            grad[size + 1:] -= pairs.ravel()
        for places in index:
            grad[:size] += np.bincount(places, miss, size)
        grad[size] += miss.sum()
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        w += 0.3 * (m / (1 - 0.9**r)) / (np.sqrt(v / (1 - 0.99**r)) + 1e-8 * tokens.size)
    keep = np.flatnonzero(np.abs(w[:size - 1]) > 0.01)
    return ChainModel([names[i] for i in keep], w[keep], float(w[size]), w[size + 1:].reshape(TAGS, TAGS))


def words_of_all(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """What ``words`` returns, of texts that are split a run at a time."""
    distinct, index, n = zip(*map(words, slices(texts)))
    coded = pa.chunked_array([pa.DictionaryArray.from_arrays(i, d) for d, i in zip(distinct, index)]).unify_dictionaries()
    return coded.chunk(0).dictionary, np.concatenate([c.indices.to_numpy(zero_copy_only=False) for c in coded.chunks]), np.concatenate(n)


def toxic_features(texts: pa.Array, toxic: np.ndarray) -> tuple[set[str], list[str]]:
    """Features that mark toxic documents, and all features that more than one document has.

    A feature marks them if no clean document has it and chance would not
    explain the toxic ones that do: their likelihood, times the number of
    features, is below one in twenty.  Near copies are no evidence of their own,
    so ``texts`` should hold one of each group.
    """
    distinct, index, n = words_of_all(texts)
    coded = pa.chunked_array([f.cast(pa.string()) for f in features(distinct)]).combine_chunks().dictionary_encode()
    kinds = coded.indices.to_numpy(zero_copy_only=False).reshape(-1, len(distinct))
    size, ends = max(len(coded.dictionary), 1), np.concatenate([[0], np.cumsum(n)])
    count, count_toxic = np.zeros(size, np.int64), np.zeros(size)
    for run in np.array_split(np.arange(len(n)), min(len(n), len(index) // RUN_TOKENS + 1)):
        tokens, text = index[ends[run[0]]:ends[run[-1] + 1]], np.repeat(run, n[run]) * size
        held = np.unique(np.concatenate([text + kind[tokens] for kind in kinds]))
        count += np.bincount(held % size, minlength=size)
        count_toxic += np.bincount(held % size, toxic[held // size], minlength=size)
    shared = (count > 1) & ~pc.is_in(coded.dictionary, pa.array(["", "^"])).to_numpy(zero_copy_only=False)
    by_chance = count * np.log(toxic.mean()) + np.log(max(shared.sum(), 1)) >= np.log(0.05)
    marks, names = (coded.dictionary.filter(pa.array(some)).to_pylist() for some in (shared & (count_toxic == count) & ~by_chance, shared))
    return set(marks), names


def without_near_copies(prints: np.ndarray, toxic: np.ndarray, max_bits: int = 10) -> np.ndarray:
    """Places of the fingerprints that have no near copy of the same label before them.

    Copies edited here and there still share their rare words, so the limit is
    wide; fingerprints of unrelated texts differ in about 32 bits.
    """
    prints, kept = prints.view(np.uint64), []
    for label in (0, 1):
        own = np.flatnonzero(toxic == label)
        free = np.ones(len(own), bool)
        for i in range(len(own)):
            if free[i]:
                free[i + 1:] &= np.bitwise_count(prints[own[i + 1:]] ^ prints[own[i]]) > max_bits
        kept.append(own[free])
    return np.sort(np.concatenate(kept))


def model_of(texts: pa.Array, toxic: np.ndarray) -> ChainModel | None:
    """A chain model from labelled documents; none without a feature that marks the toxic ones.

    Documents carry the labels, so tokens take theirs from them: a token is
    toxic if the document is and the token has a feature that marks such
    documents.  Each text is one chain, whatever its length.
    """
    if not 0 < toxic.sum() < len(toxic):
        return None
    marks, names = toxic_features(texts, toxic)
    if not marks:
        return None
    distinct, index, n = words_of_all(texts)
    kinds = features(pa.concat_arrays([distinct.cast(pa.string()), pa.array([""])]))  # the last pads short rows
    known, all_names = pa.array(sorted(marks), pa.string()), pa.array(names, pa.string())
    places = [pc.fill_null(pc.index_in(f, all_names), len(names)).to_numpy(zero_copy_only=False) for f in kinds]
    marked = np.any([pc.is_in(f, known).to_numpy(zero_copy_only=False) for f in kinds], axis=0)
    tokens, _, begins = chains(index, n, len(distinct))
    of_toxic, _, _ = chains(np.repeat(toxic.astype(np.int8), n), n, 0)
    return fit(tokens, begins, places, names, (marked[tokens] & (of_toxic == 1)).astype(np.int8))


def learn(labelled: DataFrame) -> ChainModel:
    """The chain model of labelled documents (text, toxic), fitted in one task.

    At most about ``SAMPLE`` documents come in, so that task's work is bounded,
    and the driver receives the model's weights only.
    """

    def fitted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "toxic": [], "fp": []}), *parts]).sort_values("text", ignore_index=True)
        toxic = rows["toxic"].to_numpy(np.int64)
        once = without_near_copies(rows["fp"].to_numpy(np.int64), toxic)
        texts = pa.array(rows["text"].iloc[once], pa.string())
        del rows
        model = model_of(texts, toxic[once])
        if model:
            yield pd.DataFrame({"names": [model.names], "weights": [model.weights], "bias": [model.bias], "links": [model.links.ravel()]})

    row = labelled.select("text", "toxic", fingerprints(F.col("text"), 4).alias("fp")).repartition(1).mapInPandas(
        fitted, "names array<string>, weights array<double>, bias double, links array<double>").first()
    if row is None:
        return ChainModel([], np.zeros(0), -30.0, np.zeros((TAGS, TAGS)))
    return ChainModel(row["names"], np.array(row["weights"]), row["bias"], np.array(row["links"]).reshape(TAGS, TAGS))


def toxicity(text: Column, model: ChainModel, spark: SparkSession) -> Column:
    """``score`` of a text and the offending ``tokens``, as places from 0.

    The score is the chance that any token is toxic, taking the tokens'
    marginals as independent.  Empty and null texts score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("score double, tokens array<int>")
    def of(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(as_array(texts)):
            distinct, index, n = words(part)
            rows, place, begins = chains(shared.value.emissions(distinct)[index], n, -50.0)
            p = marginals(rows, shared.value.links, begins)[0].ravel()[place] if len(index) else np.zeros(0)
            score = 1 - np.exp(sums(np.log1p(-np.minimum(p, 1 - 1e-12)), n))
            hit = p >= 0.5
            at = (np.arange(len(p)) - np.repeat(np.cumsum(n) - n, n))[hit].astype(np.int32)
            found = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sums(hit, n))]).astype(np.int32), pa.array(at))
            out.append(pa.StructArray.from_arrays([pa.array(np.clip(score, 0, 1)), found], ["score", "tokens"]))
        return pa.concat_arrays(out)

    return of(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """(text, toxic) of about ``most`` labelled documents outside the held-out third, drawn by a hash of the id.

    Equal texts count once, as toxic if one of them is.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out("doc_id", 3, 1)).select("doc_id", "toxic")
    share = min(1.0, most / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return sample.join(F.broadcast(drawn), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))


def toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``toxicity`` (score, tokens) and ``predicted`` (1 if the score reaches ``threshold``).

    Labels (doc_id, toxic) of two thirds of the documents train the model; the
    score reads the text alone.  Rows with null columns are scored like others.
    """
    model = learn(labelled_sample(docs, labels))
    scored = docs.withColumn("toxicity", toxicity(F.col("text"), model, docs.sparkSession))
    return scored.withColumn("predicted", (F.col("toxicity.score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``; null and empty texts stay."""
    model = learn(labelled_sample(docs, labels))
    return docs.where(toxicity(F.col("text"), model, docs.sparkSession)["score"] < threshold)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted, tokens."""
    scored = toxic_documents(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "toxicity.score", "predicted",
                         "toxicity.tokens")
