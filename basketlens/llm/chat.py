"""Chat formatting that recognises how a record lays out its conversation.

A record is a JSON text or a struct. The hash of its nested field paths, without those that a
layout does not use, selects a declarative mapping, which turns prompt and answer pairs,
instructions or message lists into turns of role and text. The template marks turns with control strings; the same strings inside texts are
escaped, and ``parse_chat`` gives every turn back unchanged.

Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from basketlens.llm.common import let

# Field paths of each known layout and how it maps to turns: either a list with its fields
# for role and text, or single fields with a fixed role, in order. The first that fits counts.
LAYOUTS = {
    ("messages[].content", "messages[].role"): ("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): ("conversations", "from", "value"),
    ("prompt", "response"): (("prompt", "user"), ("response", "assistant")),
    ("question", "answer"): (("question", "user"), ("answer", "assistant")),
    ("input", "instruction", "output"): (("instruction", "user"), ("input", "user"), ("output", "assistant")),
    ("instruction", "output"): (("instruction", "user"), ("output", "assistant")),
}
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this and other templates. A backslash after the first character breaks
# one; where some stand there already, one more is added, so that taking one away restores the text.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def field_paths(record: Column) -> Column:
    """The nested field paths; the fields of a list are those of its first element."""
    def paths(key: Column) -> Column:
        inner = F.json_object_keys(F.call_function("get_json_object", record, F.concat(F.lit("$['"), key, F.lit("'][0]"))))
        return F.coalesce(F.transform(inner, lambda sub: F.concat(key, F.lit("[]."), sub)), F.array(key))
    return F.flatten(F.transform(F.json_object_keys(record), paths))


def fingerprint(paths: Column) -> Column:
    """Hash of the sorted field paths."""
    return F.xxhash64(F.array_sort(paths))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def struct_paths(kind: StructType) -> list[str]:
    """The nested field paths of a struct column, written as those of a JSON record."""
    nested = lambda f: isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType)
    return [path for f in kind.fields for path in ([f"{f.name}[].{sub}" for sub in f.dataType.elementType.names] if nested(f) else [f.name])]


def canonical_turns(record: Column, kind: DataType | None = None) -> Column:
    """Array of (role, text). Unknown layouts, NULL and broken records give NULL; NULL texts are empty.

    ``kind`` is the type of a struct column; without it the record is a JSON text, whose single
    texts Spark's parser limits to 20 million characters. Structs have no such limit.
    """
    known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    typed = isinstance(kind, StructType)

    def chosen(paths: Column) -> Column:
        turns = F.lit(None).cast("array<struct<role:string,text:string>>")
        for fields, mapping in reversed(LAYOUTS.items()):
            if typed and not set(fields) <= set(struct_paths(kind)):
                continue
            if isinstance(mapping[0], str):
                rows, role, text = mapping
                parsed = record if typed else F.from_json(record, f"`{rows}` array<struct<`{role}`: string, `{text}`: string>>")
                value = _listed(parsed[rows], role, text, known)
            else:
                parsed = record if typed else F.from_json(record, ", ".join(f"`{field}` string" for field, _ in mapping))
                value = F.array(*[_turn(F.lit(role), parsed[field]) for field, role in mapping])
            used = F.array(*[F.lit(f) for f in fields])
            turns = F.when(fingerprint(F.array_intersect(paths, used)) == fingerprint(used), value).otherwise(turns)
        return turns

    return let(F.array(*[F.lit(p) for p in struct_paths(kind)]) if typed else field_paths(record), chosen)


def _listed(messages: Column, role: str, text: str, known: Column) -> Column:
    return F.transform(messages, lambda m: _turn(F.coalesce(F.try_element_at(known, m[role]), m[role]), m[text]))


def format_chat(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``formatted`` and ``loss_spans``: (start, end) code points of each assistant text."""
    parts = F.transform(canonical_turns(F.col(record), records.schema[record].dataType), lambda t: F.struct(
        (t["role"] == "assistant").alias("learn"), F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)).alias("head"), escaped(t["text"]).alias("body")))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def spans(parts: Column) -> Column:
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), lambda a, p: let(
            a["at"] + F.length(p["head"]), lambda start: F.struct(
                (start + F.length(p["body"]) + len(END)).alias("at"),
                F.when(p["learn"], F.concat(a["spans"], F.array(F.struct(start.alias("start"), (start + F.length(p["body"])).alias("end"))))).otherwise(a["spans"]).alias("spans"))))["spans"]

    done = let(parts, lambda p: F.struct(
        F.array_join(F.transform(p, lambda x: F.concat(x["head"], x["body"], F.lit(END))), "").alias("formatted"), spans(p).alias("loss_spans")))
    return records.withColumn("_chat", done).select(*[F.col(f"`{c}`") for c in records.columns if c not in ("formatted", "loss_spans")], "_chat.*")


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation, texts unescaped."""
    quoted = lambda mark: mark.replace("|", r"\|")
    turns = F.slice(F.split(formatted, quoted(TURN)), 2, F.greatest(F.size(F.split(formatted, quoted(TURN))) - 1, F.lit(0)))
    return F.transform(turns, lambda t: let(F.split(t, quoted(TEXT)), lambda p: F.struct(
        unescaped(p[0]).alias("role"), unescaped(F.regexp_replace(p[1], quoted(END) + r"\z", "")).alias("text"))))


def learned_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped."""
    return F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))


def conversation_records(turns: DataFrame) -> DataFrame:
    """conv_id and a ``record`` in the layout of message lists for each conversation of a table of turns.

    Turns sort by number, then role and text; repeated rows stay.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("content"))))
    messages = F.transform(ordered, lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return turns.groupBy("conv_id").agg(F.struct(messages.alias("messages")).alias("record"))


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format each conversation and describe what can be read back from the output."""
    chats = format_chat(conversation_records(turns))
    joined = lambda parts: F.array_join(parts, "")
    read = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), parse_chat(F.col("formatted")).alias("turns"),
                        joined(learned_texts(F.col("formatted"), F.col("loss_spans"))).alias("learned"))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
