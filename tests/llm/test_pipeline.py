"""The whole corpus pipeline over a small made-up folder of tables."""

import numpy as np

import corpus_pipeline


def test_pipeline_from_documents_to_sequences(spark, scratch):
    rng = np.random.default_rng(0)
    words = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "nu") for b in ("ra", "se", "ti", "vo", "zu", "den", "lim")]
    text = lambda n: " ".join(rng.choice(words, n))
    texts = [text(80) + (" vilescum " + text(5) if i % 4 == 0 else "") for i in range(200)]
    texts[5] += " api_key = 9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"
    texts += [texts[1], texts[1], None, "", text(3000)]
    ids = [*range(len(texts) - 1), None]
    rows = [(i, t, "s", "r", 1) for i, t in zip(ids, texts)]
    spark.createDataFrame(rows, "doc_id long, text string, secrets string, row_id string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, scratch)
        assert after.dtypes == docs.dtypes
        docs = corpus_pipeline.written(after, "kept")
    kept = docs.toPandas()
    clean = {i for i in range(200) if i % 4}
    assert clean | {202} == {int(i) for i in kept["doc_id"].dropna()}  # 200 and 201 are copies, 203 is as empty as 202
    assert kept["doc_id"].isna().sum() == 1 and not kept["text"].fillna("").str.contains("9f8e7d6c").any()

    packed = corpus_pipeline.run(spark, scratch).toPandas()
    assert {int(i) for i in packed["doc_id"].dropna()} == clean | {202}
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 2048
