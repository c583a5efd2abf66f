"""All stages from documents to tokens, on small odd tables (all texts made up for the tests)."""

import random

import corpus_pipeline


def prose(seed, n=80):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(500)}" for _ in range(n))


def write(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_out_its_own_documents(spark, tmp_path):
    near = prose(1)
    texts = [
        (1, near), (2, near), (3, near + " end"),  # a copy and a near copy
        (5, near + " stop"), (5, prose(5)),  # an id that different texts share
        (7, prose(7)), (8, f"{prose(8)} {prose(99, 12)}"),  # the latter quotes the benchmark
        (9, None), (None, prose(10)),
    ]
    bad = [(i, f"vile scum {prose(i, 30)}") for i in range(100, 130)]
    fine = [(i, prose(i, 30)) for i in range(200, 260)]
    docs = [(i, None, None, None, text) for i, text in texts + bad + fine]
    write(spark, tmp_path, docs, [(i, int(i < 200)) for i, _ in bad + fine], [("a", prose(99, 12)), (None, None)])
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) for r in found)
    left = sorted((r.doc_id or 0, r.n_tokens > 0) for r in found if (r.doc_id or 0) < 200)
    assert left == [(0, True), (1, True), (5, True), (7, True), (9, False)]
    assert sum((r.doc_id or 0) >= 200 for r in found) == 60


def test_empty_tables_give_no_tokens(spark, tmp_path):
    write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
