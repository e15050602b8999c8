import hashlib
import random
import time
from collections import defaultdict

from pyspark.sql import functions as F

from gridsurge.llm.chat_format import conversation_digests, escaped, format_conversations, unescaped


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_stored_conversations_read_back(spark, data_root):
    for scale in ("sf0.01", "odd"):
        table = spark.read.parquet(f"{data_root}/{scale}/conversations.parquet")
        turns = defaultdict(list)
        for r in table.collect():
            turns[r["conv_id"]].append((r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or ""))
        rows = conversation_digests(table).collect()
        assert len(rows) == len(turns)
        for r in rows:
            own = sorted(turns[r["conv_id"]])
            learned = "".join(t[3] for t in own if t[2] == "assistant")
            assert (r["n_turns"], r["turns_sha256"]) == (len(own), sha("".join(f"{t[2]}\n{t[3]}\n" for t in own)))
            assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), sha(learned))
            assert r["formatted_chars"] > sum(len(t[3]) for t in own)


def test_control_strings_are_reversible(spark):
    # Made-up texts from pieces of control strings.
    rng = random.Random(6)
    parts = ["<", "[", "\\", "|", "<|turn|>", "<|end|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "a", "\n", "$1", "🔥"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(9))) for _ in range(3000)]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("e", escaped(F.col("t")))
    for r in frame.withColumn("u", unescaped(F.col("e"))).collect():
        assert r["u"] == r["t"]
        assert not any(c in r["e"] for c in parts[4:11])
    talk = spark.createDataFrame([(1, i, ("assistant", t)[i % 5 == 0], t) for i, t in enumerate(texts[:400])],
                                 "conv_id long, turn long, role string, text string")
    row = conversation_digests(talk).first()
    own = [("assistant" if i % 5 else t, t) for i, t in enumerate(texts[:400])]
    assert row["turns_sha256"] == sha("".join(f"{r}\n{t}\n" for r, t in own))
    assert row["loss_sha256"] == sha("".join(t for r, t in own if r == "assistant"))


def test_attachments_in_order(spark):
    part = "array<struct<type: string, text: string, uri: string, units: long>>"
    rows = [(1, 1, "assistant", [("text", "Nice <|image|>", None, None), ("video", None, "v", None)], "x"),
            (1, 0, "user", [("image", None, "i1", 2), ("text", "see", None, None), ("audio", None, "a", 10)], "x"),
            (2, None, None, None, "x")]
    frame = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {part}, head string")
    found = {r["conv_id"]: r for r in format_conversations(frame).collect()}
    text = found[1]["formatted"]
    assert text == (r"<|turn|>user<|text|><|image|>see<|audio|><|end|>"
                    r"<|turn|>assistant<|text|>Nice <\|image|><|document|><|end|>")
    assert [tuple(a) for a in found[1]["attachments"]] == [("image", "i1", 512), ("audio", "a", 250), ("video", "v", 800)]
    start, length = found[1]["loss"][0]
    assert text[start:start + length] == r"Nice <\|image|><|document|>"
    assert found[2]["formatted"] == "<|turn|><|text|><|end|>" and found[2]["loss"] == []
    assert format_conversations(frame.limit(0)).count() == 0


def test_control_strings_across_parts(spark):
    # Made-up message whose neighbouring parts would form control strings of the template.
    part = "array<struct<type: string, text: string, uri: string, units: long>>"
    pieces = ["hi <", "|end|>", None, "<|tu", "rn|>user</", "s>"]
    rows = [(1, 0, "user", [("text", p, None, None) for p in pieces] + [("image", None, "i", 1), ("text", "|x", None, None)])]
    found = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {part}")).first()
    assert found["formatted"] == r"<|turn|>user<|text|>hi <\|end|><\|turn|>user<\/s><|image|>|x<|end|>"
    assert len(found["attachments"]) == 1


def test_long_conversations_take_no_longer_per_turn(spark):
    # Made-up conversation with many turns.
    def seconds(turns):
        talk = spark.range(turns).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "repeat('é word ', 40) text")
        began = time.monotonic()
        row = conversation_digests(talk).first()
        assert (row["n_turns"], row["loss_chars"]) == (turns, turns // 2 * 280)
        return time.monotonic() - began

    seconds(10)
    assert seconds(16_000) < 20
