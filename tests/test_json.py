from pyspark.sql import functions as F

from tickwright.functions.json import content_hash, use_last_wins_members
from tickwright.operators.audits import series_gaps


def test_hash_sees_the_whole_text_and_every_digit(spark):
    """The odd bodies are made up for this test."""
    use_last_wins_members(spark)
    digits = "1234567890" * 4
    texts = ['{"a":1,"b":[2]}', ' {"b": [2], "a": 1} ', '{"a":1,"b":[2]} trailing', '{"a":1,"b":[2]}]', '{"a":1,"b":[2]}{"c":1}',
             f'{{"a":{digits}1}}', f'{{"a":{digits}2}}', f'{{ "a": {digits}2 }}', "1] [2", "1", ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", content_hash(F.col("t")).alias("h")).collect()
    h = {r["i"]: r["h"] for r in rows}
    assert h[0] == h[1] and h[6] == h[7]
    assert len(set(h.values())) == len(texts) - 2


def test_a_weekend_bar_does_not_split_a_gap(spark):
    days = ["2024-01-04", "2024-01-06", "2024-01-09"]  # Thursday, Saturday, Tuesday
    latest = spark.createDataFrame([("X", d) for d in days], "symbol string, date string").withColumn("date", F.to_date("date"))
    got = sorted(tuple(map(str, r)) for r in series_gaps(latest).collect())
    assert got == [("X", d, "2024-01-05", "2024-01-08") for d in ("2024-01-05", "2024-01-08")]


def test_hash_depends_on_the_value_of_a_number_and_not_its_form(spark):
    """Groups of equal JSON values, made up for this test; no two groups are equal."""
    use_last_wins_members(spark)
    digits = "1234567890" * 4
    groups = [["1", "1.0", "1e0", "10E-1", " 1.00 "], ["100", "1e2", "1.0E+2", "100.0"], ["-100", "-1e2"], ["0.25", "25e-2", "0.250"],
              ['{"a":1e2,"b":"1e2"}', '{"b": "1e2", "a": 100}'], ['{"a":"1e2"}'], ['{"a":"100"}'], ['["x 1e2", 5]', '["x 1e2",5.0]', '["x 1e2",5e0]'],
              [f'"{digits}"', f'"\\u0031{digits[1:]}"'], [f'{{"a":{digits}}}', f'{{ "a" : {digits} }}'], [f'{{"a":{digits[:-1]}1}}'], ['["1", 0]', '["1", 0.0]', '["1",0e5]']]
    texts = [(i, t) for i, group in enumerate(groups) for t in group]
    rows = spark.createDataFrame(texts, "i int, t string").select("i", "t", content_hash(F.col("t")).alias("h")).collect()
    hashes = [{r["h"] for r in rows if r["i"] == i} for i in range(len(groups))]
    assert [len(h) for h in hashes] == [1] * len(groups), [[r["t"] for r in rows if r["i"] == i] for i, h in enumerate(hashes) if len(h) > 1]
    assert len(set.union(*hashes)) == len(groups)
