"""Chat formatting of records whose layouts differ.

Chat data comes as prompt and response, as instruction, input and output, as lists of messages,
or with one row per turn. The nested field names of a record, hashed, are its layout's
fingerprint. A registry maps each known fingerprint to a declaration of where the
conversation's id, roles and texts lie; records of unknown layouts are returned apart.

The template marks each turn as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Text that looks like such a mark is escaped: between ``<`` and ``|`` one
backslash is added to those already there, and taken away when reading back. The loss mask
covers exactly the assistants' texts.

Turns are formatted row by row and read back as a sorted stream, so a conversation of any
length passes through without being held in memory.

NULL texts and roles count as empty. Turns are ordered by number (NULL first), then role and
text; repeated rows are repeated turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.common import on_workers

TURN = "struct<turn: bigint, role: string, text: string>"
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its conversation.

    ``fields`` are the record's nested field names, ``[]`` marking lists. ``conversation`` is the
    path of the id. Either ``turns`` lists ``(role, path of the text)`` for a record that holds a
    whole exchange, ``messages`` names a list and its role and text fields, or ``turn`` gives the
    paths of one turn's number, role and text.
    """

    fields: tuple[str, ...]
    conversation: str
    turns: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None
    turn: tuple[str, str, str] | None = None


LAYOUTS = (
    Layout(("conv_id", "turn", "role", "text"), "conv_id", turn=("turn", "role", "text")),
    Layout(("conv_id", "index", "from", "value"), "conv_id", turn=("index", "from", "value")),
    Layout(
        ("conversation.id", "conversation.turn", "message.role", "message.content"),
        "conversation.id",
        turn=("conversation.turn", "message.role", "message.content"),
    ),
    Layout(("conv_id", "prompt", "response"), "conv_id", turns=(("user", "prompt"), ("assistant", "response"))),
    Layout(
        ("conv_id", "instruction", "input", "output"),
        "conv_id",
        turns=(("system", "instruction"), ("user", "input"), ("assistant", "output")),
    ),
    Layout(("conv_id", "messages[].role", "messages[].content"), "conv_id", messages=("messages", "role", "content")),
    Layout(("id", "conversations[].from", "conversations[].value"), "id", messages=("conversations", "from", "value")),
)


def _outline(fields: tuple[str, ...]) -> str:
    """The fields as Spark describes a parsed record, without types."""
    tree: dict = {}
    for field in fields:
        at = tree
        for part in field.split("."):
            at = at.setdefault(part, {})

    def write(node: dict) -> str:
        parts = []
        for name in sorted(node, key=lambda n: n.removesuffix("[]")):
            inner = write(node[name]) if node[name] else ""
            parts.append(f"{name.removesuffix('[]')}:" + (f"ARRAY<{inner}>" if name.endswith("[]") else inner))
        return f"OBJECT<{','.join(parts)}>"

    return write(tree)


def fingerprint_of(layout: Layout) -> str:
    """The fingerprint that records of this layout have."""
    return hashlib.sha256(_outline(layout.fields).encode()).hexdigest()


def _fingerprint(record: Column) -> Column:
    outline = F.regexp_replace(F.schema_of_variant(record), r":\s*(?!OBJECT<|ARRAY<)[A-Z]+(\([0-9, ]*\))?", ":")
    return F.sha2(F.regexp_replace(outline, r"(?<=[:,])\s+", ""), 256)


def _turns(record: Column, layout: Layout) -> Column:
    def read(path: str, kind: str = "string") -> Column:
        return F.try_variant_get(record, f"$.{path}", kind)

    if layout.turn:
        number, role, text = layout.turn
        found = F.array(F.struct(read(number, "bigint"), read(role), read(text)))
    elif layout.messages:
        name, role, text = layout.messages
        listed = read(name, f"array<struct<{role}: string, {text}: string>>")
        found = F.transform(
            listed, lambda m, i: F.struct(i.cast("bigint"), m.getField(role), m.getField(text))
        )
    else:
        found = F.array(
            *[F.struct(F.lit(i).cast("bigint"), F.lit(r), read(p)) for i, (r, p) in enumerate(layout.turns)]
        )
    return found.cast(f"array<{TURN}>")


# As strict as JSON is, but for texts of any length: the parser's own limit is 20 million characters.
STRICT_JSON = {
    "maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"
}


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> tuple[DataFrame, DataFrame]:
    """Turns of all records whose layout is known, and the records whose layout isn't.

    ``records`` has a JSON text ``record``. The first result has ``conv_id, turn, role, text``;
    the second keeps the record with its fingerprint (NULL where it isn't JSON).
    """
    parsed = records.select("record", F.from_json("record", "variant", STRICT_JSON).alias("_parsed")).withColumn(
        "fingerprint", _fingerprint(F.col("_parsed"))
    )
    conversation, turns = F.lit(None).cast("bigint"), F.lit(None).cast(f"array<{TURN}>")
    for layout in layouts:
        fits = F.col("fingerprint") == fingerprint_of(layout)
        path = f"$.{layout.conversation}"
        conversation = F.when(fits, F.try_variant_get("_parsed", path, "bigint")).otherwise(conversation)
        turns = F.when(fits, _turns(F.col("_parsed"), layout)).otherwise(turns)
    known = F.col("fingerprint").isin([fingerprint_of(layout) for layout in layouts])
    found = parsed.where(known).select(conversation.alias("conv_id"), F.explode(turns).alias("t"))
    unknown = parsed.where(~F.coalesce(known, F.lit(False))).select("record", "fingerprint")
    return found.select("conv_id", "t.turn", "t.role", "t.text"), unknown


def escape(text: Column) -> Column:
    """Text in which no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def format_turns(turns: DataFrame) -> DataFrame:
    """Each turn as the template writes it, with the part under the loss mask.

    Returns ``conv_id, turn, role, text, formatted, loss_start, loss_length``; start and length
    count code points of ``formatted``. A conversation is its turns' parts in order.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit("<|im_start|>"), escape(role), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    learned = F.col("role").eqNullSafe(LEARNED_ROLE)
    return turns.select(
        "conv_id", "turn", "role", "text",
        F.concat(head, body, F.lit("<|im_end|>\n")).alias("formatted"),
        F.when(learned, F.length(head)).otherwise(0).alias("loss_start"),
        F.when(learned, F.length(body)).otherwise(0).alias("loss_length"),
    )


_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_ESCAPED = re.compile(r"<\\(\\*)\|")
_ROLE_ESCAPE = re.compile(r"\\(.)")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = _TURN.fullmatch(formatted).groups()
    return _ROLE_ESCAPE.sub(lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)


DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in DIGEST_SCHEMA.split(", ")]
    current, turns, loss, count, learned, chars = None, None, None, 0, 0, 0

    def row() -> dict:
        return dict(zip(names, (current, count, turns.hexdigest(), learned, loss.hexdigest(), chars), strict=True))

    for batch in batches:
        done = []
        for conv_id, formatted, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if turns is None or conv_id != current:
                if turns is not None:
                    done.append(row())
                current, turns, loss, count, learned, chars = conv_id, hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            role, text = parse_turn(formatted)
            turns.update(f"{role}\n{text}\n".encode())
            masked = unescape(formatted[start : start + length])
            loss.update(masked.encode())
            count, learned, chars = count + 1, learned + len(masked), chars + len(formatted)
        yield pa.RecordBatch.from_pylist(done, _digest_fields())
    if turns is not None:
        yield pa.RecordBatch.from_pylist([row()], _digest_fields())


def _digest_fields() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, DIGEST_SCHEMA.split(", "))])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its formatted turns say when read back: counts and digests."""
    on_workers(formatted.sparkSession)
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_length").mapInArrow(_read_back, DIGEST_SCHEMA)


def formatted_conversations(records: DataFrame) -> DataFrame:
    """Digests of all conversations in ``records``, read back from the formatted output."""
    turns, _ = canonical_turns(records)
    return conversation_digests(format_turns(turns))
