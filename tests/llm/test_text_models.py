"""Language model, personal data, toxicity and licences on small made-up corpora."""

import math
import re
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from commitlake.llm import ppm, toxicity
from commitlake.llm.pii import KINDS, luhn, spans
from commitlake.sources.tables import read_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            n = sum(c.isdigit() for c in m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= n <= 19 and luhn(re.sub("[^0-9]", "", m[0])) or kind == "phone" and 10 <= n <= 15):
                yield m.start(), m.end(), kind


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="0123459.+-@ ()ab%é", max_size=60))
def test_anchors_find_what_patterns_find(text):
    base = [s for s in spans(text) if s[2] in PATTERNS]
    assert base == sorted(by_pattern(text), key=lambda s: (s[0], KINDS.index(s[2])))


def test_accounts_and_addresses():
    # made-up credentials
    text = "See https://host.test/a?b=1. IBAN: GB82 WEST 1234 5698 7654 32, account no 12-345678; account holder"
    assert [(k, text[a:b]) for a, b, k in spans(text) if k in ("url", "account")] == [
        ("url", "https://host.test/a?b=1"), ("account", "GB82 WEST 1234 5698 7654 32"), ("account", "12-345678")]


@pytest.mark.parametrize("cue", ["Tax ID", "Customer ID", "User ID", "Member ID", "Customer No", "tax id", "IBAN", "PassPort"])
def test_cues_in_any_case_announce_accounts(cue):
    text = f"\u0130 {cue}: 12-3456789"  # made-up number, after a letter that grows in lower case
    assert [(k, text[a:b]) for a, b, k in spans(text)] == [("account", "12-3456789")]


def test_context_probabilities_sum_to_one():
    data, lengths = ppm.text_bytes(pa.array(["the cat sat on the mat", "the hat", ""]))
    gram = ppm.grams(data)[ppm.scored(lengths)]
    levels = [pd.DataFrame({"depth": k, "gram": gram & ((1 << 8 * (k + 1)) - 1)}).value_counts().reset_index(name="n")
              for k in range(ppm.ORDER + 1)]
    trie = ppm.build_trie(pd.concat(levels))
    for context in (b"e cat", b"zzzzz", b"\0\0\0\0\0", b"n the"):
        start = int.from_bytes(context, "big") << 8
        assert math.isclose(sum(10 ** trie.logs(start + np.arange(256))), 1, rel_tol=1e-4)


def brute_log(seen, history, byte, order=ppm.ORDER):
    """log10 probability of a byte by plain counting: ``seen`` has every (context, byte) of the training texts."""
    log = 0.0
    for k in range(order, -1, -1):
        after = [b for context, b in seen if context[ppm.ORDER - k:] == history[ppm.ORDER - k:]]
        if byte in after:
            return log + math.log10((after.count(byte) - 0.5) / len(after))
        if after:
            taken = sum(10 ** brute_log(seen, history, b, k - 1) for b in set(after))
            log += math.log10(len(set(after)) / 2 / len(after) / (1 - taken))
    return log - math.log10(256)


@pytest.mark.parametrize("rare", [0.0, 0.04, 1.0])
def test_scores_equal_plain_counting(spark, rare):
    texts = ["the cat sat", "the hat", "a cat", None, "", "that cat \u00e9", "zzz", "the cat sat"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in ppm.log_probabilities(docs, F.col("doc_id") < 5, rare=rare).collect()}

    def steps(text):
        data = b"\0" * ppm.ORDER + (text or "").encode() + b"\0"
        return [(data[i - ppm.ORDER:i], data[i]) for i in range(ppm.ORDER, len(data))]

    seen = [step for t in texts[:5] for step in steps(t)]
    assert got == pytest.approx({i: sum(brute_log(seen, *step) for step in steps(t)) for i, t in enumerate(texts)}, rel=1e-4)


def test_word_scores_equal_brute_force(spark):
    texts = ["A b c", None, "", "b b\tunseen", "a  c", "a b c d e", "rare words here", "c"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, learn int")
    got = {r.doc_id: r for r in ppm.log_probabilities(docs, F.col("doc_id") % 3 != 0).collect()}
    words = [[*(t or "").lower().split(), None] for t in texts]
    seen = [w for i, ws in enumerate(words) if i % 3 for w in ws]
    for i, ws in enumerate(words):
        base = sum(math.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in ws)
        assert math.isclose(got[i].base_score, base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in seen for w in ws), len(seen))
        assert got[i].score < 0 and got[i].held_out == (i % 3 == 0)


def test_held_out_toxic_documents_are_found(spark, data_root):
    data = f"{data_root}/sf0.1"
    scored = toxicity.score_toxicity(spark, data).join(read_table(spark, data, "labels"), "doc_id").where("held_out")
    right = {r.toxic: r.right for r in scored.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("right")).collect()}
    assert right[0] > 0.99 and right[1] > 0.75


def test_a_word_of_few_toxic_documents_marks_them():
    texts = [("zork" if i < 20 else "blib", 1) for i in range(1000)] + [("plain", 0)] * 1000  # made-up words
    assert {"zork", "blib"} <= toxicity.toxic_features(pa.array([t for t, _ in texts]), np.array([toxic for _, toxic in texts]))[0]


def test_language_model_without_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    assert ppm.log_probabilities(docs.limit(0), F.lit(True)).count() == 0
    rows = {r.doc_id: r for r in ppm.log_probabilities(docs, F.lit(False)).collect()}
    assert all(r.held_out and r.n_known == r.train_tokens == 0 and r.score < 0 for r in rows.values()) and rows[1].score < rows[2].score


def test_toxicity_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity.toxic_documents(docs, labels).collect()] == [0, 0, 0]


def test_marginals_equal_enumeration():
    emissions, links = np.array([[0.5, -1.0, 2.0]]), np.array([[0.3, -0.2], [0.1, 0.7]])
    weight = {}
    for path in np.ndindex(2, 2, 2):
        weight[path] = math.exp(sum(e for e, t in zip(emissions[0], path) if t) + links[path[0], path[1]] + links[path[1], path[2]])
    expected = [sum(w for p, w in weight.items() if p[k]) / sum(weight.values()) for k in range(3)]
    assert np.allclose(toxicity.marginals(emissions, links)[0][0], expected)


def test_a_chain_cut_into_rows_gives_the_same_marginals(monkeypatch):
    rng, links = np.random.default_rng(1), np.array([[0.3, -0.9], [-0.4, 1.7]])
    counts = np.array([130, 0, 64, 1, 400, 65])
    values = rng.normal(0, 2, counts.sum())

    def by_rows(length):
        monkeypatch.setattr(toxicity, "CHAIN", length)
        rows, place, begins = toxicity.chains(values, counts, -50.0)
        p, pairs = toxicity.marginals(rows, links, begins)
        return p.ravel()[place], pairs.sum() - rows.size

    whole, cut = by_rows(400), by_rows(5)
    assert np.allclose(whole[0], cut[0], atol=1e-9) and whole[1] == pytest.approx(cut[1]) == -np.count_nonzero(counts)


def test_folds_use_the_checksum_of_the_id(spark):
    from commitlake.llm.texts import held_out

    rows = spark.range(50).select("id", held_out("id", 7, 2).alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 7 == 2) for r in rows)


def test_features_of_long_texts_are_counted_in_little_memory():
    # made-up texts, 2,000,000 words in all
    texts = pa.array([" ".join(f"w{i * j % 97}" for j in range(5000)) for i in range(1, 401)])
    toxic = np.arange(400) % 2
    tracemalloc.start()
    try:
        toxicity.toxic_features(texts, toxic)
        assert tracemalloc.get_traced_memory()[1] < 20 * 2_000_000
    finally:
        tracemalloc.stop()
