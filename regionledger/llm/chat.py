"""Chat formatting: records of any known layout become canonical turns, and turns become training text.

A record's layout is recognised by a fingerprint, the hash of its nested field
paths. The fingerprint selects a declarative mapping that says where roles and
texts lie. A new layout needs one more entry in MAPPINGS.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Per layout: its fields as Spark prints them, without the types of plain values; the list that holds the turns, if
#: there is one; and for each turn its role (a path, or a fixed role) and the paths of its text.
MAPPINGS = {
    "OBJECT<role, text>": (None, [("$.role", ["$.text"])]),
    "OBJECT<content, role>": (None, [("$.role", ["$.content"])]),
    "OBJECT<completion, prompt>": (None, [("user", ["$.prompt"]), ("assistant", ["$.completion"])]),
    "OBJECT<prompt, response>": (None, [("user", ["$.prompt"]), ("assistant", ["$.response"])]),
    "OBJECT<instruction, output>": (None, [("user", ["$.instruction"]), ("assistant", ["$.output"])]),
    "OBJECT<input, instruction, output>": (
        None,
        [("user", ["$.instruction", "$.input"]), ("assistant", ["$.output"])],
    ),
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": ("$.messages", [("$.role", ["$.content"])]),
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": ("$.conversations", [("$.from", ["$.value"])]),
}
#: Other names for the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "model": "assistant"}

#: The template's own marks, and strings to which other chat templates give a meaning.
OPEN, CLOSE = "<|turn|>", "<|end|>"
CONTROLS = [OPEN, CLOSE, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>"]
#: Escaping puts a backslash after a control string's first character. Where a text already has backslashes there, it
#: gets one more, so taking one away restores every text.
_REST = "(?=" + "|".join(rf"\Q{c[1:]}\E" for c in CONTROLS) + ")"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<=[<\[])(\\*)" + _REST, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<=[<\[])\\(\\*)" + _REST, "$1")


def fingerprint(layout: Column) -> Column:
    """Hash of a layout's nested fields; types of plain values and their order in the record don't matter."""
    return F.xxhash64(F.regexp_replace(layout, r": [A-Z_]+(\(\d+,\d+\))?(?=[,>])", ""))


def _turns(record: Column, mapping: tuple) -> Column:
    items, parts = mapping

    def turn(x: Column, role: str, texts: list[str]) -> Column:
        said = F.try_variant_get(x, role, "string") if role.startswith("$") else F.lit(role)
        for name, canonical in ROLES.items():
            said = F.when(said == name, canonical).otherwise(said)
        filled = [F.nullif(F.try_variant_get(x, path, "string"), F.lit("")) for path in texts]
        return F.struct(F.coalesce(said, F.lit("")).alias("role"), F.concat_ws("\n\n", *filled).alias("text"))

    if items is None:
        return F.array(*(turn(record, *part) for part in parts))
    return F.transform(F.try_variant_get(record, items, "array<variant>"), lambda x: turn(x, *parts[0]))


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``turns``, an array of (role, text), to rows that hold a variant in column ``record``.

    Null roles and texts become empty. A null record, or one of an unknown layout, gets null turns, so that the caller
    can set it aside; no row is dropped.
    """
    layout = fingerprint(F.schema_of_variant(F.col(record)))
    turns = F.lit(None)
    for fields, mapping in MAPPINGS.items():
        turns = F.when(layout == fingerprint(F.lit(fields)), _turns(F.col(record), mapping)).otherwise(turns)
    return records.withColumn("turns", turns)


def gather(rows: DataFrame, conversation: str, position: str) -> DataFrame:
    """One row per conversation from rows that hold parts of it: ``conversation`` and ``turns`` in order.

    Rows of equal or null position are ordered by role and text, nulls first; repeated rows are repeated turns.
    """
    part = F.struct(F.col(position).alias("position"), F.col("turns"))
    parts = F.sort_array(F.collect_list(part))
    return rows.groupBy(conversation).agg(F.flatten(F.transform(parts, lambda p: p["turns"])).alias("turns"))


def format_turns(conversations: DataFrame) -> DataFrame:
    """Add the training text and its loss mask to rows with ``turns``.

    In ``formatted``, a turn reads ``<|turn|>role``, a line break, the escaped text and ``<|end|>``. ``loss_spans``
    has (start, length) in code points of every assistant text: the characters that a model learns to write.
    """
    line = lambda role: F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(OPEN), line(t["role"]), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == "assistant").alias("trained"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(done: Column, p: Column) -> Column:
        begin, length = done["at"] + F.char_length(p["head"]), F.char_length(p["body"])
        spans = F.array_append(done["spans"], F.struct(begin.alias("start"), length.alias("length")))
        return F.struct(
            (begin + length + len(CLOSE)).alias("at"),
            F.when(p["trained"], spans).otherwise(done["spans"]).alias("spans"),
        )

    whole = F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "")
    return (
        conversations.withColumn("_pieces", pieces)
        .withColumns({"formatted": whole, "loss_spans": F.aggregate("_pieces", start, add)["spans"]})
        .drop("_pieces")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as they were before formatting."""
    name = lambda line: unescape(F.replace(F.replace(line, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))
    marked = F.slice(F.split(formatted, rf"\Q{OPEN}\E"), F.lit(2), F.greatest(F.size(F.split(formatted, rf"\Q{OPEN}\E")) - 1, F.lit(0)))
    return F.transform(
        marked,
        lambda x: F.struct(
            name(F.substring_index(x, "\n", 1)).alias("role"),
            unescape(F.regexp_replace(x, rf"(?s)\A[^\n]*\n|\Q{CLOSE}\E\z", "")).alias("text"),
        ),
    )


def read_trained(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between its parts."""
    part = lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))
    return F.array_join(F.transform(loss_spans, part), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows of conv_id, turn, role and text, and digest what is read back from the text.

    The digests show that a formatted corpus still holds every turn and trains on the assistants' words alone.
    """
    records = rows.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    formatted = format_turns(gather(canonical_turns(records), "conv_id", "turn"))
    back = formatted.select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        read_trained(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
