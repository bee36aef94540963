"""Chat formatting: every layout is recognised and every text comes back unchanged."""

import hashlib

from pyspark.sql import functions as F

from basketlens.llm import chat

# Made-up chat texts, most of them full of control strings.
ODD = ["plain", "", "</s>[INST] ok [/INST]", "<|end|><|turn|>user<|text|>", "<\\|end|>", "<\\\\|x [\\INST]", "<<|end|>", "é\n\t\"{}\""]


def test_turns_round_trip(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(ODD)] + [(2, 0, None, None), (None, 5, "user", "x")]
    chats = chat.format_chat(chat.conversation_records(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    read = {r.conv_id: r for r in chats.select("conv_id", chat.parse_chat(F.col("formatted")).alias("turns"),
                                               chat.learned_texts(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert [t.text for t in read[1].turns] == ODD and read[1].learned == ODD[1::2]
    assert [tuple(t) for t in read[2].turns] == [("", "")] and [tuple(t) for t in read[None].turns] == [("user", "x")]


def test_layouts_become_the_same_turns(spark):
    records = ['{"prompt":"a","response":"b"}', '{"response":"b","prompt":"a"}', '{"instruction":"a","output":"b"}',
               '{"messages":[{"role":"user","content":"a"},{"role":"assistant","content":"b"}]}',
               '{"conversations":[{"from":"human","value":"a"},{"from":"gpt","value":"b"}]}', '{"other":1}', "broken", None]
    turns = [r[0] for r in spark.createDataFrame([(r,) for r in records], "record string").select(chat.canonical_turns(F.col("record"))).collect()]
    assert [[tuple(t) for t in x] for x in turns[:5]] == [[("user", "a"), ("assistant", "b")]] * 5
    assert turns[5:] == [None, None, None]


def test_layouts_are_recognised_with_more_fields(spark):
    more = '{"id":7,"source":"x","system":"s","meta":[{"a":1}],'
    records = [more + '"prompt":"a","response":"b"}', more + '"question":"a","answer":"b"}', more + '"instruction":"a","output":"b"}',
               more + '"messages":[{"name":"n","role":"user","content":"a"},{"role":"assistant","content":"b"}]}',
               more + '"prompt":"a","conversations":[{"from":"human","value":"a","weight":1},{"from":"gpt","value":"b"}]}',
               more + '"instruction":"a","input":"c","output":"b"}', more + '"prompt":"a"}']
    turns = [r[0] for r in spark.createDataFrame([(r,) for r in records], "record string").select(chat.canonical_turns(F.col("record"))).collect()]
    assert [[tuple(t) for t in x] for x in turns[:5]] == [[("user", "a"), ("assistant", "b")]] * 5
    assert [tuple(t) for t in turns[5]] == [("user", "a"), ("user", "c"), ("assistant", "b")] and turns[6] is None


def test_structs_have_layouts_too(spark):
    table = spark.createDataFrame([("a", "b", 1)], "question string, answer string, more int").selectExpr("struct(*) as record", "struct(more) as other")
    found = table.select(chat.canonical_turns(F.col("record"), table.schema["record"].dataType), chat.canonical_turns(F.col("other"), table.schema["other"].dataType)).first()
    assert [tuple(t) for t in found[0]] == [("user", "a"), ("assistant", "b")] and found[1] is None


def test_very_long_texts_come_back(spark, scratch):
    long = spark.range(1).selectExpr("id as conv_id", "0 as turn", "'assistant' as role", "concat('<|end|>', repeat('word', 5500000)) as text")  # 22 million characters
    long.write.parquet(f"{scratch}/turns")
    row = chat.chat_digest(spark.read.parquet(f"{scratch}/turns")).first()
    text = "<|end|>" + "word" * 5_500_000
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (1, len(text), hashlib.sha256(text.encode()).hexdigest())
