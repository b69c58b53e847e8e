"""Chat formatting: prompt, instruction and message layouts become canonical turns and one marked-up text.

A layout is a declarative mapping from nested field paths to turns. The
fields a table offers are fingerprinted (a hash over their sorted paths) and
select the mapping, so a new source needs one more entry here and no code.
Everything is a DataFrame expression.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from lendpulse.llm.common import table

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = "struct<role:string,text:string>"


@dataclass(frozen=True)
class Layout:
    """How one source layout maps to turns.

    ``turns`` lists (role, field path) pairs of a layout with one field per
    turn. ``messages`` is the path of an array with one element per turn,
    ``role`` and ``text`` its fields. With ``order`` set, each row is one turn
    of the conversation that ``key`` names. ``roles`` renames source roles.
    """

    name: str
    turns: tuple[tuple[str, str], ...] = ()
    messages: str = ""
    role: str = ""
    text: str = ""
    key: str = ""
    order: str = ""
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        """The nested field paths that the layout reads; ``[]`` marks an array."""
        inside = f"{self.messages}[]." if self.messages else ""
        own = [self.key, self.order, *(path for _, path in self.turns)]
        return sorted({*(p for p in own if p), *(inside + p for p in (self.role, self.text) if p)})


#: Known layouts; the first whose fingerprint matches is used.
LAYOUTS = (
    Layout("turn rows", key="conv_id", order="turn", role="role", text="text"),
    Layout("messages", messages="messages", role="role", text="content"),
    Layout(
        "speaker values",
        messages="conversations",
        role="from",
        text="value",
        roles={"human": "user", "gpt": "assistant"},
    ),
    Layout("instruction with input", turns=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("instruction", turns=(("user", "instruction"), ("assistant", "output"))),
    Layout("prompt with response", turns=(("user", "prompt"), ("assistant", "response"))),
    Layout("prompt with completion", turns=(("user", "prompt"), ("assistant", "completion"))),
)


def field_paths(schema: DataType, prefix: str = "") -> list[str]:
    """Every nested field path of a schema, such as ``messages[].role``."""
    if isinstance(schema, ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    if not isinstance(schema, StructType):
        return [prefix]
    dot = f"{prefix}." if prefix else ""
    return [path for f in schema.fields for path in field_paths(f.dataType, dot + f.name)]


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def select_layout(schema: StructType, layouts: Iterable[Layout] = LAYOUTS) -> Layout:
    """The first layout whose fields have the same fingerprint in ``schema``; further fields do not matter."""
    offered = set(field_paths(schema))
    for layout in layouts:
        wanted = layout.paths()
        if fingerprint(offered.intersection(wanted)) == fingerprint(wanted):
            return layout
    raise ValueError(f"no known layout fits the fields {sorted(offered)}")


def _text(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(""))


def _turn(role: Column, text: Column, renames: dict[str, str]) -> Column:
    role = _text(role)
    for old, new in renames.items():
        role = F.when(role == old, new).otherwise(role)
    return F.struct(role.alias("role"), _text(text).alias("text"))


def canonical_turns(rows: DataFrame, layouts: Iterable[Layout] = LAYOUTS) -> DataFrame:
    """One row per conversation with its ``turns``, an array of (role, text).

    Layouts with one row per turn give the conversation's key and its turns in
    order; equal positions are ordered by role, then text, and rows without a
    key form one conversation. Other layouts keep all their columns but one
    named ``turns``. Null roles and texts are empty; fields of a one-field-per-turn
    layout that are null give no turn.
    """
    layout = select_layout(rows.schema, layouts)
    if layout.order:
        turn = _turn(F.col(layout.role), F.col(layout.text), layout.roles)
        placed = F.struct(F.col(layout.order).alias("at"), turn.alias("turn"))
        listed = rows.groupBy(layout.key).agg(F.sort_array(F.collect_list(placed)).alias("turns"))
        return listed.withColumn("turns", F.col("turns.turn"))
    if layout.messages:
        found = F.transform(layout.messages, lambda m: _turn(m[layout.role], m[layout.text], layout.roles))
        return rows.withColumn("turns", F.coalesce(found, F.array().cast(f"array<{TURN}>")))
    given = [F.when(F.col(path).isNotNull(), _turn(F.lit(role), F.col(path), layout.roles)) for role, path in layout.turns]
    return rows.withColumn("turns", F.filter(F.array(*given), lambda t: t.isNotNull()))


def _escape(text: Column) -> Column:
    r"""Break control strings: ``<|`` becomes ``<\|``, and ``<\|`` becomes ``<\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    r"""Roles end at the line break, so theirs are written as ``\n``, and backslashes are doubled."""
    return _escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    parts = F.split(_unescape(role), r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")


def format_chat(rows: DataFrame, learn: str = "assistant", layouts: Iterable[Layout] = LAYOUTS) -> DataFrame:
    """Canonical turns with their ``formatted`` text and ``loss_mask``.

    Each turn is written as its start mark, role, line break, text and end
    mark. Marks inside texts are escaped, so the text reads back exactly.
    ``loss_mask`` has one (skip, take) pair per turn: of the turn's characters,
    ``skip`` are passed over and the next ``take`` count towards the loss: the
    text of the ``learn`` role, and nothing else.
    """
    header = lambda t: F.concat(F.lit(START), _escape_role(t.role), F.lit("\n"))
    piece = lambda t: F.concat(header(t), _escape(t.text), F.lit(END))
    taken = lambda t: F.when(t.role == learn, F.length(_escape(t.text))).otherwise(0)
    mask = lambda t: F.struct(F.length(header(t)).alias("skip"), taken(t).alias("take"))
    return canonical_turns(rows, layouts).withColumns(
        {"formatted": F.array_join(F.transform("turns", piece), ""), "loss_mask": F.transform("turns", mask)}
    )


def read_back(chats: DataFrame) -> DataFrame:
    """Turns and learned texts, read from ``formatted`` and ``loss_mask`` alone, as ``read_turns`` and ``learned``."""
    pieces = F.split("formatted", r"<\|im_end\|>\n", -1)
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        return F.struct(
            _unescape_role(F.substr(role, F.lit(len(START) + 1))).alias("role"),
            _unescape(F.substr(piece, F.length(role) + 2)).alias("text"),
        )

    read = chats.withColumn("pieces", pieces)
    under = F.zip_with("pieces", "loss_mask", lambda p, m: _unescape(F.substr(p, m.skip + 1, m["take"])))
    return read.withColumns({"read_turns": F.transform("pieces", turn), "learned": F.array_join(under, "")}).drop("pieces")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what reads back from the output.

    Per ``conv_id``: the number of turns, a digest of all roles and texts, the
    length and digest of all text under the loss mask, and the length of the
    formatted text.
    """
    read = read_back(format_chat(conversations))
    lines = F.transform("read_turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("read_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all formatted conversations."""
    return chat_digests(table(spark, data_dir, "conversations"))
