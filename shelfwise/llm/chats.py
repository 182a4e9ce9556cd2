"""Chat records of many layouts brought to one template, with what a model learns from marked.

Collected chats come as prompt and completion, as instructions, or as lists of
messages under one name or another.  The nested field paths of a record, hashed,
are its fingerprint, and ``LAYOUTS`` says for each known fingerprint where roles
and texts stand.  A new layout is a new line there, not new code.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: For each layout its turns: a role, or the path of one, and the paths of the text.
#: ``[]`` stands for each item of a list; a field that ends in ``?`` may be missing.
LAYOUTS = {
    "messages": [("messages[].role", "messages[].content")],
    "conversations": [("conversations[].from", "conversations[].value")],
    "dialogue": [("system", "system?"), ("turns[].speaker", "turns[].text")],
    "completion": [("system", "system?"), ("user", "prompt"), ("assistant", "completion")],
    "instruction": [("system", "system?"), ("user", "instruction", "input?"), ("assistant", "output")],
    "question": [("user", "question"), ("assistant", "answer")],
    "prompted messages": [("prompt[].role", "prompt[].content"), ("completion[].role", "completion[].content")],
}
#: Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
START, END = "<|im_start|>", "<|im_end|>\n"


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a parsed record, whatever the order and types of its fields."""
    paths = F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY|OBJECT)[A-Z]+(\([0-9,]+\))?", "")
    return F.when(record.isNotNull(), F.xxhash64(paths))


def shape(paths: list[str]) -> str:
    """What ``fingerprint`` hashes for a record with these field paths."""
    fields: dict[str, list[str]] = {}
    for path in paths:
        name, _, item = path.partition("[].")
        fields.setdefault(name, []).extend([item] if item else [])
    return "OBJECT<%s>" % ", ".join(
        f"{name}: ARRAY<{shape(items)}>" if items else name for name, items in sorted(fields.items()))


def fingerprints(turns: list[tuple[str, ...]]) -> list[Column]:
    """Those of records with and without each field that may be missing."""
    paths = [p for role, *texts in turns for p in ([role] if "[]" in role else []) + texts]
    choices = product(*[([p[:-1]], []) if p.endswith("?") else ([p],) for p in paths])
    return [F.xxhash64(F.lit(shape([p for there in choice for p in there]))) for choice in choices]


def turns_at(record: Column, role: str, *texts: str) -> Column:
    """The turns, each with ``role`` and ``text``, that a record has at these paths.

    Fields of one turn are joined by a blank line, empty ones that may be missing left out.
    """
    if "[]" not in role:
        found = [F.try_variant_get(record, f"$.{text.rstrip('?')}", "string") for text in texts]
        found = [F.nullif(x, F.lit("")) if text.endswith("?") else x for x, text in zip(found, texts, strict=True)]
        turn = F.array(F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *found).alias("text")))
        return F.filter(turn, lambda _: found[0].isNotNull()) if texts[0].endswith("?") else turn
    (name, _, role), text = role.partition("[]."), texts[0].partition("[].")[2]
    items = F.try_variant_get(record, f"$.{name}", f"array<struct<`{role}`: string, `{text}`: string>>")
    known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.transform(items, lambda item: F.struct(
        F.coalesce(F.try_element_at(known, item[role]), item[role], F.lit("")).alias("role"),
        F.coalesce(item[text], F.lit("")).alias("text")))


def canonical_turns(chats: DataFrame, record: str = "record") -> DataFrame:
    """``chats`` with ``layout``, ``fingerprint`` and ``turns``, an array of ``role`` and ``text``.

    ``record`` names a column of JSON.  A null text or role counts as empty.  Of
    a record whose fields no layout has, and of one that is null or not JSON,
    ``layout`` and ``turns`` are null; its fingerprint tells which layout to add.
    """
    made = ("layout", "fingerprint", "turns")
    rows = chats.select(
        F.struct(*[F.col(f"`{c}`") for c in chats.columns if c not in made]).alias("row"),
        F.try_parse_json(F.col(f"`{record}`")).alias("parsed"))
    rows = rows.withColumn("fingerprint", fingerprint(F.col("parsed")))
    layout = turns = F
    for name, places in LAYOUTS.items():
        fits = F.col("fingerprint").isin(fingerprints(places))
        layout = layout.when(fits, F.lit(name))
        turns = turns.when(fits, F.concat(*[turns_at(F.col("parsed"), *place) for place in places]))
    return rows.select("row.*", layout.alias("layout"), "fingerprint", turns.alias("turns"))


def escaped(text: Column) -> Column:
    """The text without any ``<|``: one more backslash goes between the two."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def header(role: Column) -> Column:
    """Start of a turn; a role stays on one line, whatever is in it."""
    return F.concat(F.lit(START), F.replace(F.replace(escaped(role), F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")), F.lit("\n"))


def format_chats(chats: DataFrame) -> DataFrame:
    """``turns`` replaced by ``segments``, an array of ``text`` and ``learned``, whose texts in a row are the chat.

    A model is to learn the segments with ``learned``: all that an assistant
    says, and nothing else.  Marks of the template inside a text are escaped.
    No turns give no segments; null stays null.
    """
    segments = F.flatten(F.transform("turns", lambda turn: F.array(
        F.struct(header(turn["role"]).alias("text"), F.lit(False).alias("learned")),
        F.struct(escaped(turn["text"]).alias("text"), (turn["role"] == "assistant").alias("learned")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("learned")))))
    return chats.withColumn("segments", segments).drop("turns")


def formatted(segments: Column) -> Column:
    """The whole chat as a model sees it."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned(segments: Column) -> Column:
    """All that a model learns from a chat, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescaped(s["text"])), "")


def read_turns(chat: Column) -> Column:
    """The turns of a formatted chat, as ``format_chats`` took them."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        name = F.replace(F.replace(F.substr(role, F.lit(len(START) + 1)), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))
        return F.struct(unescaped(name).alias("role"), unescaped(F.substr(part, F.char_length(role) + 2)).alias("text"))

    parts = F.split(chat, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)
