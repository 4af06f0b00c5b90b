"""The pipeline from documents to tokens on made-up rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))
    copied = text(200)
    secret = "password=abcDEF123456ghi"  # made up
    rows = [(i, text(rng.choice((40, 300))), "en", f"s{i % 3}", None, i) for i in range(60)]
    rows += [(100, copied, "en", "s0", 1, 0), (101, copied + " end", "en", None, 1, 0), (102, copied, None, "s1", 1, 0)]
    rows += [(103, f"{text(30)} {secret} {text(30)}", "en", "s2", 1, 0), (104, None, None, None, None, None), (105, "short", "en", "s0", 1, 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, dropped_id long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    folder = str(tmp_path)
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == spark.createDataFrame([], schema).dtypes, name
        seen[name] = docs.collect()
    assert {r.doc_id for r in seen["quality rules"]} == {*range(60), 100, 101, 102, 103}
    assert {r.doc_id for r in seen["near duplicates"]} == {*range(60), 100, 103}
    masked = next(r for r in seen["secrets"] if r.doc_id == 103)
    assert secret not in masked.text and "[secret]" in masked.text and masked.n_chars == len(masked.text)
    assert sum(len(r.text.split()) for r in seen["source mix"]) > 0
    result = corpus_pipeline.run(spark, folder).collect()
    assert result and all(r.decodes and r.n_tokens == len(r.token_ids) for r in result)
    assert len(result) == len(seen["source mix"])


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("stage", [corpus_pipeline.mask_secrets, corpus_pipeline.encode_texts])
def test_text_stages_need_one_python_worker_a_task(spark, tmp_path, capsys, stage):
    """Workers live on through later stages, so a second one for each task adds to the memory of them all."""
    docs = spark.createDataFrame([(1, "some text", "en", "s0", 9)], "doc_id long, text string, lang string, source string, n_chars long")
    stage(spark, docs, str(tmp_path)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
