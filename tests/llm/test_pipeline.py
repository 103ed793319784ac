"""The corpus pipeline from raw documents to sequences."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from commitlake.llm.texts import documents
from commitlake.session import checkpoint_root


def test_stages_pass_documents_on(spark, odd):
    docs = documents(spark, odd)
    columns = docs.columns
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "test")
        assert docs.columns == columns, name
        assert docs.count() > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    rows = packed.groupBy("sequence_id").sum("length").collect()
    assert max(r[1] for r in rows) <= 4096
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= ids


def test_stages_change_texts_and_keep_columns_of_any_name(spark, scratch):
    words = [f"w{i}" for i in range(400)]
    text = lambda i: " ".join(words[(i * 37 + k * k * (i + 1)) % 400] for k in range(40))
    docs = [(i, text(i), "en", "a", 1) for i in range(60)]
    docs += [(100, text(1) + "\nshared line of some words", "en", "a", 1), (101, text(70) + "\nshared line of some words", "en", "a", 1), (102, None, "en", None, 0)]
    docs += [(200 + i, f"{text(80 + i)} grobnik", "en", "a", 1) for i in range(60)]  # a made-up word that marks toxic texts
    clashing = ["row", "doc", "gone", "lines", "fp", "tie", "copies", "toxicity", "predicted", "removed_lines"]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    table = table.select("*", *(F.col("doc_id").alias(c) for c in clashing))
    spark.createDataFrame([(i, int(i >= 200)) for i, *_ in docs], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, scratch)
        assert kept.columns == table.columns and kept.where(" or ".join(f"{c} <> doc_id" for c in clashing)).count() == 0
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        if name == "toxicity":
            assert ids == {i for i, *_ in docs if i < 200}
        if name == "line dedup":
            texts = {r.doc_id: r.text for r in kept.collect()}
            assert texts[100] == "shared line of some words" and texts[101] == text(70) and texts[102] is None
        if name == "near dedup":
            assert ids == {r.doc_id for r in before.select("doc_id").collect()}
    assert corpus_pipeline.STAGES[-1][1](spark, kept, scratch).count() > 0


def test_working_tables_of_the_stages_go(spark, sf01):
    root = checkpoint_root(spark)

    def tables():
        return {f"{job}/{t}" for job in ("lines", "components") if os.path.isdir(f"{root}/{job}") for t in os.listdir(f"{root}/{job}")}

    before = tables()
    assert corpus_pipeline.run(spark, sf01).count() > 0
    assert tables() == before
