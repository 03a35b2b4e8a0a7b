"""Conversations of many layouts in one training template.

Records come as JSON in whatever layout their source uses.  The paths of a
record's nested fields, hashed, tell its layout; a declared mapping then reads
its turns.  The template marks turns and escapes its own markers inside texts,
so every record can be read back exactly.  All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each layout is declared by an example and where its turns lie: in a list (path, field of the role, field of the
#: text), or one in each field (role, path).
LAYOUTS = {
    "messages": ('{"messages": [{"role": "", "content": ""}]}', ("$.messages", "role", "content")),
    "from_value": ('{"conversations": [{"from": "", "value": ""}]}', ("$.conversations", "from", "value")),
    "prompt_response": ('{"prompt": "", "response": ""}', [("user", "$.prompt"), ("assistant", "$.response")]),
    "system_prompt_response": ('{"system": "", "prompt": "", "response": ""}', [("system", "$.system"), ("user", "$.prompt"), ("assistant", "$.response")]),
    "instruction_output": ('{"instruction": "", "output": ""}', [("user", "$.instruction"), ("assistant", "$.output")]),
}
#: What some layouts call the speakers.
SPEAKERS = {"from_value": {"human": "user", "gpt": "assistant"}}

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TURNS = "array<struct<role:string,text:string>>"


def layout_key(record: Column) -> Column:
    """Hash of the paths of all fields of a variant; the types of plain values don't matter, so a null does as well."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r"(?<=: |ARRAY<)(?!OBJECT<|ARRAY<)[A-Z_]+(\(\d+, ?\d+\))?", ""))


def _turns_of(record: Column, layout: str) -> Column:
    place = LAYOUTS[layout][1]
    if isinstance(place, tuple):
        path, role, text = place
        listed = F.try_variant_get(record, path, f"array<struct<`{role}`:string,`{text}`:string>>")
        names = SPEAKERS.get(layout, {})

        def turn(x: Column) -> Column:
            speaker = F.coalesce(*[F.when(x[role] == old, new) for old, new in names.items()], x[role], F.lit(""))
            return F.struct(speaker.alias("role"), F.coalesce(x[text], F.lit("")).alias("text"))

        return F.transform(listed, turn)
    return F.array(*[F.struct(F.lit(role).alias("role"), F.coalesce(F.try_variant_get(record, path, "string"), F.lit("")).alias("text")) for role, path in place])


def canonical_turns(records: DataFrame, json_col: str) -> DataFrame:
    """``records`` with ``layout`` and ``turns`` (role, text); columns already named so are replaced.

    Null values read as empty texts.  A record that is null, no JSON or of no
    declared layout keeps its row with both null.  An empty list of turns is
    of no layout, as nothing in it tells one from another.
    """
    record = F.col("__record")
    known = F.col("__key")
    keyed = records.drop("layout", "turns").withColumn("__record", F.try_parse_json(F.col(json_col))).withColumn("__key", layout_key(record))
    is_layout = {name: known == layout_key(F.parse_json(F.lit(example))) for name, (example, _) in LAYOUTS.items()}
    return (
        keyed.withColumn("layout", F.coalesce(*[F.when(match, name) for name, match in is_layout.items()]))
        .withColumn("turns", F.coalesce(*[F.when(F.col("layout") == name, _turns_of(record, name)) for name in LAYOUTS]))
        .drop("__record", "__key")
    )


def escape(text: Column) -> Column:
    """One more backslash inside everything that begins like a marker."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(turns: Column, learn_from: str = "assistant") -> Column:
    """A struct of the ``formatted`` conversation and its loss ``mask``.

    The mask lists code point ranges (start, end exclusive) of the texts of
    ``learn_from``.  Null turns give null; no turns give an empty text.
    """
    pieces = F.transform(turns, lambda t: F.struct(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("text"), (t["role"] == learn_from).alias("learnt")))
    begun = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("mask"))

    def add(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["head"])
        end = start + F.length(p["text"])
        mask = F.when(p["learnt"], F.concat(done["mask"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(done["mask"])
        return F.struct((end + len(END)).alias("at"), mask.alias("mask"))

    formatted = F.array_join(F.transform(pieces, lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
    return F.when(turns.isNotNull(), F.struct(formatted.alias("formatted"), F.aggregate(pieces, begun, add, lambda x: x["mask"]).alias("mask")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation."""
    parts = F.split(formatted, r"<\|turn\|>")
    found = F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        role = F.split_part(part, F.lit(TEXT), F.lit(1))
        text = F.split_part(F.split_part(part, F.lit(TEXT), F.lit(2)), F.lit(END), F.lit(1))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(found, turn)


def masked_texts(formatted: Column, mask: Column) -> Column:
    """The texts under the loss mask, as they were before escaping."""
    return F.transform(mask, lambda m: unescape(F.substring(formatted, m["start"] + 1, m["end"] - m["start"])))
