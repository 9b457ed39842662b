import random

from pyspark.sql import functions as F

from tickwright.llm.chat_format import JOINER, format_conversations, learned_text, turns_of

SCHEMA = "conv_id long, turn long, role string, text string, parts int"


def test_layout(spark):
    # A made-up conversation.
    rows = [(1, 3, "assistant", "Yes.", 0), (1, 1, "user", "Hi", 0), (1, 2, "user", "there?", 0), (1, 0, "system", "Be kind", 0), (1, 4, "assistant", "Bye", 0)]
    row = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row["formatted"] == "<s>[ROLE]system[/ROLE]Be kind[END][INST] Hi[TURN]there? [/INST] Yes.[TURN]Bye</s>"
    assert [p["text"] for p in row["parts"] if p["learn"]] == ["Yes.", "Bye"]


def test_every_turn_can_be_read_back(spark):
    rng = random.Random(4)
    # Made-up turns full of control strings, whole and in pieces.
    pieces = ["</s>", "<s>", "[INST]", "[/INST]", " [/INST]", "[ROLE]", "[/ROLE]", "[TURN]", "[END]", "<", "/s>", "[", "INST]", JOINER, JOINER * 2, "\n", " ", "ok", "$1", "\\"]
    roles = ["user", "assistant", "system", None, "", "tool [/ROLE] x", "User"]
    rows = [(c, rng.choice([None, *range(6)]), rng.choice(roles), rng.choice([None, "", "".join(rng.choices(pieces, k=rng.randrange(9)))]), 0)
            for c in range(300) for _ in range(rng.randrange(1, 9))]
    rows += [(None, 1, "user", "no conversation", 0), (7000, 1, "user", "twice", 0), (7000, 1, "user", "twice", 0)]
    rows += [(8000, i, "assistant" if i % 3 else "user", f"turn {i}", 0) for i in range(3000)]
    done = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = {r["conv_id"]: r for r in done.select("*", turns_of(F.col("formatted")).alias("turns"), learned_text(F.col("parts")).alias("learned")).collect()}
    want = {}
    for c, turn, role, text, _ in rows:
        want.setdefault(c, []).append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    assert got.keys() == want.keys()
    for c, turns in want.items():
        turns = [(role.decode(), text.decode()) for _, _, role, text in sorted(turns)]
        assert [tuple(t) for t in got[c]["turns"]] == turns
        assert got[c]["learned"] == "".join(text for role, text in turns if role == "assistant")
        assert "".join(p["text"] for p in got[c]["parts"]) == got[c]["formatted"]


def test_an_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
