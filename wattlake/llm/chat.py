"""Format conversations of any known layout as training texts with a loss mask.

Chat data come as prompts with completions, instructions with outputs, lists of
messages or one row per turn. The nested field paths of a record (``messages[].role``)
are hashed to a fingerprint, which selects a declarative mapping to canonical turns.
A template then marks the turns. Control strings inside texts are escaped, so no text
can end its turn or start another, and the formatted text reads back exactly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"

# Control strings of common chat templates, without their first character. A text that
# holds one gets a backslash after that character, also where backslashes already stand.
CONTROL_STRINGS = r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"

# Names that layouts use for the roles "user" and "assistant".
ROLE_NAMES = {"human": "user", "gpt": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where a record layout keeps its turns: in the list ``turns``, or else as one row
    per turn, with the fields ``role`` and ``text``; ``turn`` numbers the rows. ``texts``
    gives further turns that stand before these, as a role and the fields that hold its
    text. Fields in ``optional`` may be absent; those that nothing reads are ignored."""

    name: str
    turns: str = ""
    turn: str = ""
    role: str = ""
    text: str = ""
    texts: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()

    def fields(self) -> list[str]:
        """The nested paths of all fields that the layout names."""
        inside = f"{self.turns}[]." if self.turns else ""
        read = [inside + f for f in (self.role, self.text, self.turn) if f]
        return sorted({*read, *chain(*(names for _, names in self.texts)), *self.optional})

    def fingerprints(self) -> list[str]:
        """One fingerprint for each choice of the optional fields."""
        needed = set(self.fields()) - set(self.optional)
        choices = chain(*(combinations(self.optional, n) for n in range(len(self.optional) + 1)))
        return [fingerprint(needed.union(c)) for c in choices]


_SYSTEM = ("system", ("system",))
LAYOUTS = (
    Layout("turn rows", turn="turn", role="role", text="text"),
    Layout("messages", turns="messages", role="role", text="content", optional=("prompt",)),
    Layout("conversations", turns="conversations", role="from", text="value", texts=(_SYSTEM,), optional=("system",)),
    Layout("instruction", texts=(_SYSTEM, ("user", ("instruction", "input")), ("assistant", ("output",))),
           optional=("system", "input", "text")),
    Layout("prompt", texts=(_SYSTEM, ("user", ("prompt",)), ("assistant", ("completion",))), optional=("system",)),
    Layout("question", texts=(("system", ("system_prompt",)), ("user", ("question",)), ("assistant", ("response",))),
           optional=("system_prompt",)),
)


def fingerprint(paths) -> str:
    """The hash of a set of field paths."""
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def _table_paths(schema: T.StructType) -> list[str]:
    """Field paths of a table; those inside a list of objects are written ``list[].field``."""
    paths = []
    for f in schema.fields:
        inner = f.dataType.elementType if isinstance(f.dataType, T.ArrayType) else None
        paths += [f"{f.name}[].{g.name}" for g in inner] if isinstance(inner, T.StructType) else [f.name]
    return paths


def _record_paths(record: Column, lists: list[str]) -> Column:
    """Field paths of a JSON record; a list's are those of its first entry."""
    keys = lambda json: F.coalesce(F.json_object_keys(json), F.array().cast("array<string>"))
    inside = lambda name: F.transform(keys(F.get_json_object(record, f"$.{name}[0]")),
                                      lambda key: F.concat(F.lit(f"{name}[]."), key))
    return F.concat(keys(record), *map(inside, lists))


def _turns(layout: Layout, field) -> Column:
    """The array of (turn, role, text) that a layout's mapping makes of a record's fields."""
    joined = [F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *[F.nullif(field(n), F.lit("")) for n in names])
                       .alias("text")) for role, names in layout.texts]
    # A system prompt is a turn only where there is one.
    turns = F.filter(F.array(*joined), lambda t: (t["role"] != "system") | (t["text"] != "")) if joined else None
    if layout.turns:
        listed = F.transform(field(layout.turns), lambda t: F.struct(
            t[layout.role].cast("string").alias("role"), t[layout.text].cast("string").alias("text")))
        turns = F.concat(turns, listed) if joined else listed
    elif layout.role:
        return F.array(F.struct(field(layout.turn).cast("bigint").alias("turn"), field(layout.role).alias("role"),
                                field(layout.text).alias("text")))
    return F.transform(turns, lambda t, i: F.struct(i.cast("bigint").alias("turn"), t["role"], t["text"]))


def _json_schema(layout: Layout) -> T.StructType:
    text, schema = T.StringType(), T.StructType()
    if layout.turns:
        schema.add(layout.turns, T.ArrayType(T.StructType().add(layout.role, text).add(layout.text, text)))
    for name in layout.fields():
        if "[]." not in name:
            schema.add(name, T.LongType() if name == layout.turn else text)
    return schema


def canonical_turns(records: DataFrame, key: str = "conv_id", record: str | None = None,
                    layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``conv_id``, ``layout``, ``turn``, ``role`` and ``text`` of every turn in ``records``.

    The fields are columns of ``records``, or those of the JSON text in its column
    ``record``, where each row can have a layout of its own. Fields that no layout
    names are ignored. A table of unknown layout is an error. A JSON record of unknown
    layout (an empty list shows none), or a text that is no JSON object, comes back as
    one row with null ``layout`` and ``role`` and the record itself as ``text``. An empty
    list in a table has no turns; repeated records give repeated turns; an empty table
    gives an empty table.
    """
    known = sorted({path for layout in layouts for path in layout.fields()})
    if record is None:
        columns = {c: F.col(f"`{c}`") for c in records.columns}
        found = fingerprint(set(_table_paths(records.schema)).intersection(known))
        layout = next((each for each in layouts if found in each.fingerprints()), None)
        if layout is None:
            raise ValueError(f"no layout has the fields {_table_paths(records.schema)}")
        rows = records.select(columns[key].alias("conv_id"), F.lit(layout.name).alias("layout"), F.explode(
            _turns(layout, lambda name: columns.get(name, F.lit(None).cast("string")))).alias("t"))
    else:
        lists = sorted({layout.turns for layout in layouts if layout.turns})
        paths = F.array_intersect(_record_paths(F.col(record), lists), F.array(*map(F.lit, known)))
        marked = records.select(F.col(key).alias("conv_id"), F.col(record).alias("record"),
                                F.md5(F.array_join(F.array_sort(paths), "\n")).alias("found"))
        nothing = lambda kind: F.lit(None).cast(kind)
        name, turns = nothing("string"), F.array(F.struct(
            nothing("bigint").alias("turn"), nothing("string").alias("role"), F.col("record").alias("text")))
        for layout in layouts:
            here = F.col("found").isin(layout.fingerprints())
            fields = F.from_json("record", _json_schema(layout))
            name = F.when(here, F.lit(layout.name)).otherwise(name)
            turns = F.when(here, _turns(layout, lambda name, of=fields: of[name])).otherwise(turns)
        rows = marked.select("conv_id", name.alias("layout"), F.explode(turns).alias("t"))
    role = F.col("t.role")
    for old, new in ROLE_NAMES.items():
        role = F.when(F.col("t.role") == old, new).otherwise(role)
    return rows.select("conv_id", "layout", "t.turn", role.alias("role"), "t.text")


def escaped(text: Column) -> Column:
    """``text`` with every control string made an ordinary one."""
    return F.regexp_replace(text, CONTROL_STRINGS, r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, CONTROL_STRINGS.replace(r"(\\*)", r"(\\*)\\"), "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``segments`` of every conversation in ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``).

    Joined, the ``text`` of the segments is the formatted conversation; ``loss`` is true
    for those to train on, the assistant's texts. Turns follow their numbers, those
    without one last; turns with one number follow their role and text. Repeated turns
    are kept. A null role or text is empty. Line breaks in a role become spaces. Turns
    with a null ``conv_id`` form one conversation. A conversation is one row, so it must
    fit in one, and is put together in one task.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"[\r\n]", " ")
    ready = turns.select("conv_id", F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", escaped(role).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text")).alias("t"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = lambda t: F.array(
        segment(F.concat(F.lit(START), t["role"], F.lit("\n")), F.lit(False)),
        segment(t["text"], t["role"] == "assistant"), segment(F.lit(f"{END}\n"), F.lit(False)))
    return ready.groupBy("conv_id").agg(F.flatten(F.transform(
        F.sort_array(F.collect_list("t")), parts)).alias("segments"))


def read_turns(formatted: Column) -> Column:
    """The array of (role, text) that a formatted conversation holds."""
    marked = F.filter(F.split(formatted, START.replace("|", r"\|")), lambda t, i: i > 0)
    part = lambda t, group: unescaped(F.regexp_extract(t, rf"(?s)\A([^\n]*)\n(.*){END}\n\z".replace("|", r"\|"), group))
    return F.transform(marked, lambda t: F.struct(part(t, 1).alias("role"), part(t, 2).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation: its number of turns, sizes and digests, read back from the formatted text.

    ``turns_sha256`` covers role and text of each turn, each followed by a line break;
    ``loss_sha256`` all text under the loss mask.
    """
    text = lambda segments: F.array_join(F.transform(segments, lambda s: s["text"]), "")
    found = format_conversations(canonical_turns(conversations)).select(
        "conv_id", text(F.col("segments")).alias("formatted"),
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])).alias("loss"))
    read = found.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                        F.array_join("loss", "").alias("loss"), F.length("formatted").alias("size"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"), F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.col("size").cast("bigint").alias("formatted_chars"))
