import pytest

import corpus_pipeline


@pytest.fixture
def folder(spark, tmp_path):
    # Made-up documents: ordinary ones, a group of copies, a toxic one, a benchmark passage and empty texts.
    passage = " ".join(f"question{chr(97 + i)}" for i in range(12))
    texts = [" ".join(f"w{chr(97 + i)}{chr(97 + (i * k) % 26)}" for k in range(30)) for i in range(20)]
    texts += [texts[3], texts[3].upper(), "vile vile insult " * 9, f"Own words before it {passage} and after it", None, ""]
    rows = [(i, text, "en", f"s{i % 5}", len(text or "")) for i, text in enumerate(texts)]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([(i, 1, int(i == 22)) for i in range(24)], "doc_id long, quality int, toxic int"),
              "benchmark": ([("b1", passage), (None, None)], "item_id string, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_clean_documents_reach_the_sequences(spark, folder):
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert set(range(20)) | {23} <= kept
    assert not kept & {20, 21}
