"""Chat records of any known layout as canonical turns, and their training text.

Data sets store conversations in many layouts: message lists, prompt and response
pairs, instructions with an input.  A record's layout is recognised by its schema
fingerprint, a hash of its nested field paths; the fingerprint selects a declarative
mapping that yields the record's turns.  A new layout is one more entry in
``LAYOUTS``.  ``format_turns`` writes the turns with a template that texts cannot
imitate and marks what the assistant said as the part to learn from;
``read_turns`` and ``read_loss_text`` take them out again.

Only SQL functions run here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates; a text that holds one gets it broken by a backslash.
CONTROL = ("<|", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "<start_of_turn>", "<end_of_turn>")
# Characters up to which a record is parsed as it is, and up to which one without its texts surely can be.
LARGE_RECORD, LARGEST_FRAME = 10_000_000, 100_000_000
# Other names under which data sets store the usual roles.
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant",
              "chatgpt": "assistant"}


@dataclass(frozen=True)
class Layout:
    """A record layout: its field paths, how to parse it, and the turns as an SQL expression over ``r``."""

    name: str
    paths: str
    schema: str
    turns: str

    @classmethod
    def of_list(cls, items: str, role: str, text: str) -> Layout:
        """A list of turns, each with a role and a text."""
        fields = ", ".join(sorted((role, text)))
        return cls(items, f"OBJECT<{items}: ARRAY<OBJECT<{fields}>>>",
                   f"struct<{items}: array<struct<`{role}`: string, `{text}`: string>>>",
                   f"transform(r.{items}, m -> struct(m.`{role}` as role, m.`{text}` as text))")

    @classmethod
    def of_fields(cls, **roles: str) -> Layout:
        """One field per turn, by role and in order; fields joined by + form one turn."""
        fields = sorted(f for names in roles.values() for f in names.split("+"))
        turns = (f"struct('{role}' as role, concat_ws('\\n\\n', {', '.join(f"nullif(r.{f}, '')" for f in names.split('+'))})"
                 " as text)" for role, names in roles.items())
        return cls("_".join(roles.values()), f"OBJECT<{', '.join(fields)}>",
                   f"struct<{', '.join(f'{f}: string' for f in fields)}>", f"array({', '.join(turns)})")


LAYOUTS = (
    Layout.of_list("messages", "role", "content"),
    Layout.of_list("conversations", "from", "value"),
    Layout.of_fields(user="prompt", assistant="response"),
    Layout.of_fields(user="prompt", assistant="completion"),
    Layout.of_fields(system="system", user="prompt", assistant="response"),
    Layout.of_fields(user="question", assistant="answer"),
    Layout.of_fields(user="instruction", assistant="output"),
    Layout.of_fields(user="instruction+input", assistant="output"),
    Layout.of_fields(user="instruction+context", assistant="response"),
)


def _without_texts(record: Column) -> Column:
    """A JSON record with its string values emptied; null or still invalid if it was no valid JSON."""
    marked = F.regexp_replace(record, r'\\["\\]', "\x7F")  # now every quote starts or ends a string
    emptied = F.regexp_replace(marked, r'("[^"]*+"\s*+:)|(")[^"\x00-\x1F]*+(")|("[^"]*+")', "$1$2$3$4")
    return F.when(~marked.rlike(r"\\(?![bfnrt/]|u[0-9A-Fa-f]{4})"), emptied)


def schema_fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a JSON record, whatever its values; null for invalid JSON.

    Spark parses neither very long strings nor very large records as variants, so
    large records are parsed without their texts.  One that is too large even so is an error.
    """
    emptied = _without_texts(record)
    too_large = F.when(F.length(emptied) > LARGEST_FRAME, F.raise_error(F.lit("a chat record has too many fields to parse")))
    schema = F.when(F.length(record) <= LARGE_RECORD, F.schema_of_variant(F.try_parse_json(record))).otherwise(
        F.coalesce(F.schema_of_variant(F.try_parse_json(emptied)), too_large.cast("string")))
    return F.xxhash64(F.regexp_replace(schema, r": (?!OBJECT<|ARRAY<)[A-Z_]+(\([0-9,]+\))?", ""))


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` (an array of role and text) to JSON records.

    Both are null for records that are null, no valid JSON or of an unknown layout.
    A missing role or text counts as empty.
    """
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role: string, text: string>>")
    for known in layouts:
        found = F.col("_fingerprint") == F.xxhash64(F.lit(known.paths))
        layout = F.when(found, F.lit(known.name)).otherwise(layout)
        turns = F.when(found, F.expr(
            f"transform(array(from_json(`{record}`, '{known.schema}', map('maxStringLen', '{(1 << 31) - 1}'))), "
            f"r -> {known.turns})[0]")).otherwise(turns)
    names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    same_names = F.transform("turns", lambda t: F.struct(
        F.coalesce(F.element_at(names, t["role"]), t["role"], F.lit("")).alias("role"),
        F.coalesce(t["text"], F.lit("")).alias("text")))
    return records.withColumn("_fingerprint", schema_fingerprint(F.col(record))).withColumns(
        {"layout": layout, "turns": turns}).withColumn("turns", same_names).drop("_fingerprint")


def _escaped(text: Column) -> Column:
    """Break every control string, reversibly: a backslash follows its first character, and every backslash."""
    rest = "|".join(rf"\Q{control[1:]}\E" for control in CONTROL)
    return F.regexp_replace(text, rf"(\\|[<\[](?=\\|{rest}))", r"$1\\")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def format_turns(conversations: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Add ``formatted``, the training text of ``turns``, and ``loss``, the spans in it to learn from.

    A span holds its first code point, counted from 0, and its length; there is one for
    each turn of the role ``learn_from``.  Null turns give null.
    """
    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit("\n")).alias("head"), _escaped(t["text"]).alias("body"),
        (t["role"] == learn_from).alias("learned")))
    spans = F.expr(f"""aggregate(_pieces, struct(0 as at, cast(array() as array<struct<start: int, length: int>>) as spans),
        (s, p) -> struct(
            s.at + length(p.head) + length(p.body) + {len(TURN_END) + 1} as at,
            if(p.learned, array_append(s.spans, struct(s.at + length(p.head) as start, length(p.body) as length)),
               s.spans) as spans),
        s -> s.spans)""")
    text = F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END + "\n"))), "")
    return conversations.withColumn("_pieces", pieces).withColumns({"formatted": text, "loss": spans}).drop("_pieces")


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text was made of."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>", -1), 2, 1 << 30)
    return F.transform(parts, lambda p: F.struct(
        F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
        _unescaped(F.substring(p, F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(TURN_END) - 1)).alias("text")))


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """Everything under the loss spans, unescaped, one after the other."""
    return F.array_join(F.transform(loss, lambda s: _unescaped(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_records(rows: DataFrame) -> DataFrame:
    """One message-list record per conversation from rows of conv_id, turn, role and text.

    Rows of the same turn stay separate turns, ordered by role and text; a null
    turn comes first; null texts and roles are empty.
    """
    empty = F.lit("")
    messages = F.transform(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("content")))),
        lambda m: F.struct(m["role"], m["content"]))
    return rows.groupBy("conv_id").agg(messages.alias("messages")).select(
        "conv_id", F.to_json(F.struct("messages")).alias("record"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format every conversation and read back what the text holds: turns and learned text, as counts and digests."""
    formatted = format_turns(canonical_turns(conversation_records(rows))).select("conv_id", "formatted", "loss")
    read = formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                            read_turns(F.col("formatted")).alias("turns"),
                            read_loss_text(F.col("formatted"), F.col("loss")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars")
