import duckdb
import pytest
from pyspark.sql import functions as F

from tickwright.llm import queries
from tickwright.llm.exact_duplicates import deduplicate_table, exact_duplicates, update_contents


def stream(spark, path, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def weak(text):
    return F.substring(F.encode(text, "utf-8"), 1, 1)


@pytest.mark.parametrize("digest", [None, weak])
def test_groups_by_full_text(spark, tmp_path, digest):
    rows = [(1, "Same", "a"), (2, "same", "b"), (3, "SAME", "c"), (4, "sand", "d"), (5, "É", "e"), (6, "é", "f"), (7, None, "g"),
            (8, "", "h"), (9, "x" * 100_000, "i"), (10, "X" * 100_000, "j")]
    path = str(tmp_path / "docs")
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    docs.repartition(4).write.parquet(path)
    docs = spark.read.parquet(path)
    args = [digest] if digest else []
    got = deduplicate_table(spark, docs, stream(spark, path, docs.schema), "doc_id", "text", *args)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got.collect()} == {
        1: (3, 3, False), 2: (3, 3, False), 3: (3, 3, True), 4: (4, 1, True), 5: (5, 1, True), 6: (6, 1, True),
        7: (8, 2, False), 8: (8, 2, True), 9: (10, 2, False), 10: (10, 2, True)}


def test_later_files_join_earlier_contents(spark, tmp_path):
    path, state = str(tmp_path / "docs"), str(tmp_path / "state")
    schema = "doc_id long, text string"
    spark.createDataFrame([(1, "a"), (2, "b")], schema).write.parquet(path)
    update_contents(stream(spark, path, schema), state, "doc_id", "text")
    spark.createDataFrame([(3, "A"), (4, "c")], schema).write.mode("append").parquet(path)
    contents = update_contents(stream(spark, path, schema), state, "doc_id", "text")
    got = exact_duplicates(spark.read.parquet(path), contents, "doc_id", "text")
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in got.collect()} == {(1, 3, 2), (3, 3, 2), (2, 2, 1), (4, 4, 1)}


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "docs")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(path)
    docs = spark.read.parquet(path)
    assert deduplicate_table(spark, docs, stream(spark, path, docs.schema)).count() == 0


def test_query_equals_sql(spark, any_dir):
    got = {tuple(r) for r in queries.exact_copies(spark, any_dir).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{any_dir}/documents.parquet'")
    assert got == set(con.execute(queries.EXACT_COPIES_SQL).fetchall())
