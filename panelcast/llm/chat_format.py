"""Chat records of different layouts to canonical turns, and to training text with a loss mask.

A record is a JSON object.  Of its nested field paths, those that can hold
turns form its fingerprint, whose hash selects the mapping that reads the
turns; fields such as an id or a source make no difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIELDS = (
    "prompt string, completion string, system string, instruction string, input string, output string, "
    "messages array<struct<role:string,content:string>>, conversations array<struct<`from`:string,value:string>>"
)
_TEXT_FIELDS = ("completion", "input", "instruction", "output", "prompt", "system")
# Lists of turns, with the names of their role and text fields.
_LISTS = {"conversations": ("from", "value"), "messages": ("role", "content")}

# Field paths of each known layout, in alphabetical order, and the turns it stands for: a role with the fields
# that make up its text, or a list of turns.
LAYOUTS = {
    "completion prompt": (("user", "prompt"), ("assistant", "completion")),
    "completion prompt system": (("system", "system"), ("user", "prompt"), ("assistant", "completion")),
    "instruction output": (("user", "instruction"), ("assistant", "output")),
    "instruction output system": (("system", "system"), ("user", "instruction"), ("assistant", "output")),
    "input instruction output": (("user", "instruction", "input"), ("assistant", "output")),
    "input instruction output system": (("system", "system"), ("user", "instruction", "input"), ("assistant", "output")),
    "messages": ("messages",),
    "messages messages.content messages.role": ("messages",),
    "messages messages.content messages.role system": (("system", "system"), "messages"),
    "conversations": ("conversations",),
    "conversations conversations.from conversations.value": ("conversations",),
    "conversations conversations.from conversations.value system": (("system", "system"), "conversations"),
}
# Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "chatgpt": "assistant", "bot": "assistant", "model": "assistant"}

TURN_END = "</turn>\n"
LOSS_ROLE = "assistant"


def layout_fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a JSON object that can hold turns; null if it isn't one."""
    parsed = F.try_parse_json(record)
    known = F.array(*map(F.lit, (*_TEXT_FIELDS, *_LISTS)))
    paths = F.array_intersect(F.json_object_keys(record), known)
    for name, inner in _LISTS.items():
        # The names of an element's fields stand before colons in the list's type.
        kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))
        names = F.array_intersect(F.regexp_extract_all(kind, F.lit("([a-z]+)`?:"), 1), F.array(*map(F.lit, inner)))
        # A list with nothing that can be read differs from an empty one.
        names = F.when(kind == "ARRAY<VOID>", F.array()).when(F.size(names) == 0, F.array(F.lit("?"))).otherwise(names)
        inside = F.transform(names, lambda n: F.concat(F.lit(f"{name}."), n))
        paths = F.concat(paths, F.when(kind.isNotNull(), inside).otherwise(F.array()))
    return F.when(parsed.isNotNull(), F.xxhash64(F.array_join(F.array_sort(paths), " ")))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _listed_turns(fields: Column, name: str) -> Column:
    role, text = _LISTS[name]
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.transform(fields[name], lambda turn: _turn(F.coalesce(F.try_element_at(names, turn[role]), turn[role]), turn[text]))


def canonical_turns(record: Column) -> Column:
    """Turns (role, text) of a JSON record in order; null if its layout is unknown.

    Roles go by one name each.  An input that isn't empty follows its
    instruction after a blank line.  A null role or text is an empty string.
    """
    fields = F.from_json(record, _FIELDS)
    fingerprint = layout_fingerprint(record)
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for paths, mapping in LAYOUTS.items():
        parts = []
        for turn in mapping:
            if isinstance(turn, str):
                parts.append(_listed_turns(fields, turn))
            else:
                role, first, *more = turn
                texts = [F.coalesce(fields[first], F.lit("")), *(F.nullif(fields[name], F.lit("")) for name in more)]
                parts.append(F.array(_turn(F.lit(role), F.concat_ws("\n\n", *texts))))
        turns = F.when(fingerprint == F.xxhash64(F.lit(paths)), F.concat(*parts)).otherwise(turns)
    return turns


def _escape(text: Column) -> Column:
    """Put a backslash into everything that the template could read as a mark of its own."""
    return F.regexp_replace(text, r"([\\#:]|(?<=<)/(?=turn>))", r"\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    r"""Format JSON chat records as training text.

    Each turn becomes ``### role: text</turn>`` and a newline, with control
    strings inside roles and texts escaped.  Replaces the column ``record`` by
    ``formatted`` and ``loss_spans``, the array of (start, length) in code
    points of the escaped assistant texts.  A record of unknown layout, or
    that is not JSON, has null in both; one without turns has an empty text.
    """
    turns = F.transform(
        "_turns",
        lambda t: F.struct(
            F.concat(F.lit("### "), _escape(t["role"]), F.lit(": ")).alias("head"),
            _escape(t["text"]).alias("text"),
            (t["role"] == LOSS_ROLE).alias("loss"),
        ),
    )
    state = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")
    )

    def step(s: Column, t: Column) -> Column:
        start, length = s["at"] + F.char_length(t["head"]), F.char_length(t["text"])
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct(
            (start + length + len(TURN_END)).alias("at"),
            F.when(t["loss"], F.array_append(s["spans"], span)).otherwise(s["spans"]).alias("spans"),
        )

    return (
        records.drop("formatted", "loss_spans")
        .withColumn("_turns", canonical_turns(F.col(record)))
        .withColumn("_turns", turns)
        .withColumns(
            {
                "formatted": F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["text"], F.lit(TURN_END))), ""),
                "loss_spans": F.aggregate("_turns", state, step, lambda s: s["spans"]),
            }
        )
        .drop("_turns", record)
    )


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) read back from formatted text."""
    pattern = r"(?s)^### ((?:\\.|[^\\:])*+): (.*)$"
    pieces = F.filter(F.split(formatted, TURN_END), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            _unescape(F.regexp_extract(p, pattern, 1)).alias("role"),
            _unescape(F.regexp_extract(p, pattern, 2)).alias("text"),
        ),
    )


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between its parts."""
    return F.array_join(F.transform(spans, lambda s: _unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted chats hold, read back from their text and mask.

    Replaces ``formatted`` and ``loss_spans`` by ``n_turns``;
    ``turns_sha256`` of role, newline, text and newline per turn;
    ``loss_chars`` and ``loss_sha256`` of the text that bears loss; and
    ``formatted_chars``.
    """
    turns = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = loss_text(F.col("formatted"), F.col("loss_spans"))
    return (
        formatted.withColumns({"_turns": read_turns(F.col("formatted")), "_loss": loss})
        .withColumns(
            {
                "n_turns": F.size("_turns").cast("long"),
                "turns_sha256": F.sha2(F.array_join(turns, ""), 256),
                "loss_chars": F.char_length("_loss").cast("long"),
                "loss_sha256": F.sha2("_loss", 256),
                "formatted_chars": F.char_length("formatted").cast("long"),
            }
        )
        .drop("_turns", "_loss", "formatted", "loss_spans")
    )
