"""Chat formatting using only built-in DataFrame functions.

Chat data comes in many JSON layouts. The nested field paths of each record are hashed to a fingerprint,
which selects a declarative mapping to canonical turns. A template then delimits the turns, escapes any
special tokens inside them, and flags the segments that count towards the loss.
"""

import functools
import hashlib
import itertools
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    is_variant_null,
    lit,
    map_entries,
    map_from_arrays,
    nullif,
    regexp_replace,
    sha2,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_TURNS = "array<struct<role: string, text: string>>"
_NODES = "array<struct<path: string, value: variant>>"


@dataclass(frozen=True)
class Turn:
    """A fixed-role turn read from ``path``. The ``appended`` field, if present, follows after a blank line."""

    role: str
    path: str
    appended: str | None = None
    is_optional: bool = False

    @property
    def paths(self) -> dict[str, bool]:
        """The field paths this part reads, each mapped to whether it is required."""
        return {self.path: not self.is_optional} | (
            {self.appended: False} if self.appended else {}
        )

    def read(self, record: Column) -> Column:
        """Return the turn as an array, which is empty if the field is absent."""
        value = _field(record, self.path)
        suffixes = (
            [nullif(_text(_field(record, self.appended)), lit(""))]
            if self.appended
            else []
        )
        turn = _turn(lit(self.role), concat_ws("\n\n", _text(value), *suffixes))
        return when(_is_present(value), array(turn)).otherwise(array().cast(_TURNS))


@dataclass(frozen=True)
class TurnList:
    """An array of turns at ``path``, each with its own role field; ``aliases`` maps roles to canonical names."""

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> dict[str, bool]:
        """The field paths this part reads, each mapped to whether it is required."""
        return {f"{self.path}[].{self.role}": True, f"{self.path}[].{self.text}": True}

    def read(self, record: Column) -> Column:
        """Return one turn for each item."""

        def read_item(item: Column) -> Column:
            role = raw_role = _text(_field(item, self.role))
            for alias, canonical_role in self.aliases.items():
                role = when(raw_role == alias, canonical_role).otherwise(role)
            return _turn(role, _text(_field(item, self.text)))

        return transform(_field(record, self.path, "array<variant>"), read_item)


@dataclass(frozen=True)
class Layout:
    """Maps the fields of one record schema to turns. ``ignored`` lists fields of other layouts that it allows."""

    name: str
    parts: Sequence[Turn | TurnList]
    ignored: Sequence[str] = ()

    @property
    def paths(self) -> dict[str, bool]:
        """The layout's field paths, each mapped to whether it is required."""
        return functools.reduce(
            dict.__or__,
            (part.paths for part in self.parts),
            dict.fromkeys(self.ignored, False),
        )

    def fingerprints(self) -> list[str]:
        """Return the fingerprint of every field combination that matches this layout."""
        choices = (
            [[path]] if required else [[], [path]]
            for path, required in self.paths.items()
        )
        return [
            _fingerprint(itertools.chain(*combination))
            for combination in itertools.product(*choices)
        ]


_SYSTEM_PROMPT = Turn(SYSTEM, "system", is_optional=True)
LAYOUTS = (
    Layout(
        "messages",
        [_SYSTEM_PROMPT, TurnList("messages", "role", "content")],
        ignored=["prompt"],
    ),
    Layout(
        "speakers",
        [
            _SYSTEM_PROMPT,
            TurnList(
                "conversations", "from", "value", {"human": USER, "gpt": ASSISTANT}
            ),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_PROMPT,
            Turn(USER, "instruction", appended="input"),
            Turn(ASSISTANT, "output"),
        ],
    ),
    Layout(
        "context",
        [
            _SYSTEM_PROMPT,
            Turn(USER, "instruction", appended="context"),
            Turn(ASSISTANT, "response"),
        ],
    ),
    Layout(
        "completion",
        [_SYSTEM_PROMPT, Turn(USER, "prompt"), Turn(ASSISTANT, "completion")],
    ),
    Layout(
        "question",
        [
            _SYSTEM_PROMPT,
            Turn(USER, "question", appended="context"),
            Turn(ASSISTANT, "answer"),
        ],
    ),
)


@dataclass(frozen=True)
class Template:
    """A chat template. Its delimiters and ``reserved`` tokens are always escaped inside a turn's text.

    Escaping inserts a backslash after the first character of each such token and doubles existing backslashes.
    """

    turn_start: str = "<|start_header_id|>"
    role_end: str = "<|end_header_id|>\n\n"
    turn_end: str = "<|eot_id|>"
    reserved: Sequence[str] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_roles: Sequence[str] = (ASSISTANT,)
    trains_turn_end: bool = False

    def __post_init__(self) -> None:
        for token in self.controls:
            if len(token) < 2 or "\\" in token or token[0] in token[1:]:
                raise ValueError(
                    f"{token!r} needs two characters, no backslash, and a first that does not recur."
                )

    @property
    def controls(self) -> list[str]:
        """The special tokens to escape."""
        return [
            marker.strip() for marker in (self.turn_start, self.role_end, self.turn_end)
        ] + list(self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape every special token and backslash in ``text``."""
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        first_chars = re.escape("".join({"\\", *(token[0] for token in self.controls)}))
        return regexp_replace(
            text, rf"(?=[{first_chars}])(?:\\|{'|'.join(patterns)})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, turns: Column) -> Column:
        """Return the formatted chat as consecutive segments, each with its ``text`` and a ``loss`` mask flag."""

        def format_turn(turn: Column) -> Column:
            is_trained = turn["role"].isin(*self.trained_roles)
            header = concat(
                lit(self.turn_start), self.escape(turn["role"]), lit(self.role_end)
            )
            turn_segments = [
                (header, lit(False)),
                (self.escape(turn["text"]), is_trained),
                (lit(self.turn_end), is_trained & lit(self.trains_turn_end)),
            ]
            return array(
                *(
                    struct(text.alias("text"), loss.alias("loss"))
                    for text, loss in turn_segments
                )
            )

        return flatten(transform(turns, format_turn))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted chat back into turns."""

        def parse_turn(chunk: Column) -> Column:
            header, text = (
                split_part(chunk, lit(self.role_end), lit(part)) for part in (1, 2)
            )
            return _turn(
                self.unescape(substr(header, lit(len(self.turn_start) + 1))),
                self.unescape(text),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def trained_text(self, segments: Column) -> Column:
        """Return the concatenated, unescaped text of the segments that count towards the loss."""
        return self.unescape(
            array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
        )


def format_chats(
    records: DataFrame,
    record_col: str = "record",
    template: Template = Template(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Add ``fingerprint``, ``layout``, ``turns``, ``segments`` and ``formatted`` to rows of JSON strings or structs.

    Existing columns with those names are replaced. Null fields count as absent, fields that no layout reads
    are ignored, and a null role or text within an array becomes an empty string. Null, malformed or
    unrecognised records are kept, with a null layout and no formatted output. Rows are processed
    independently, without deduplication or a shuffle. Spark's JSON parser limits each text to 20 million
    characters.
    """
    lookup = {
        fingerprint: layout.name
        for layout in reversed(layouts)
        for fingerprint in layout.fingerprints()
    }
    known_paths = sorted({path for layout in layouts for path in layout.paths})
    depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    is_string = records.select(record_col).dtypes[0][1] == "string"
    json = col(record_col) if is_string else to_json(record_col)

    value = col("value")
    turns = lit(None).cast(_TURNS)
    for layout in layouts:
        layout_turns = concat(*(part.read(value) for part in layout.parts))
        turns = when(col("layout") == layout.name, layout_turns).otherwise(turns)
    matched_paths = array_intersect(lit(known_paths), field_paths(value, depth))
    new_cols = {
        "fingerprint": sha2(array_join(sort_array(matched_paths), "\n"), 256),
        "layout": try_element_at(
            map_from_arrays(lit(list(lookup)), lit(list(lookup.values()))),
            "fingerprint",
        ),
        "turns": turns,
        "segments": template.segments(col("turns")),
        "formatted": array_join("segments.text", ""),
    }
    df = records.select(struct("*").alias("row"), try_parse_json(json).alias("value"))
    for name, expr in new_cols.items():
        df = df.withColumn(name, expr)
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in records.columns
        if name.lower() not in new_cols
    )
    return df.select(*passthrough_cols, *new_cols)


def aggregate_turns(
    df: DataFrame,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Aggregate one row per turn into one row per conversation, with its id and ``turns``.

    Null roles and texts become empty strings. Turns with a null ``order_col`` sort last, ties are broken by
    role and text, and duplicate rows are kept as repeated turns. Rows with a null conversation id are dropped.
    """
    role, text = (coalesce(col(name), lit("")) for name in (role_col, text_col))
    entry = struct(
        col(order_col).isNull(),
        col(order_col).alias("number"),
        _turn(role, text).alias("turn"),
    )
    valid_df = df.where(col(id_col).isNotNull())
    return valid_df.groupBy(id_col).agg(
        sort_array(collect_list(entry))["turn"].alias("turns")
    )


def field_paths(record: Column, depth: int) -> Column:
    """Return the distinct paths, such as ``messages[].role``, of a variant's non-null values down to ``depth``."""

    def to_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def walk(parent: Column, levels: int) -> Column:
        path, value = parent["path"], parent["value"]
        fields = map_entries(value.try_cast("map<string, variant>"))
        children = coalesce(
            transform(
                fields,
                lambda entry: to_node(
                    concat_ws(".", path, entry["key"]), entry["value"]
                ),
            ),
            transform(
                value.try_cast("array<variant>"),
                lambda x: to_node(concat_ws("", path, lit("[]")), x),
            ),
            array().cast(_NODES),
        )
        non_null = F.filter(children, lambda child: _is_present(child["value"]))
        if levels == 1:
            return non_null["path"]
        return flatten(
            transform(
                non_null,
                lambda child: array_append(walk(child, levels - 1), child["path"]),
            )
        )

    return array_distinct(walk(to_node(lit(None).cast("string"), record), depth))


def _fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _field(value: Column, path: str, data_type: str = "variant") -> Column:
    return try_variant_get(value, f"$.{path}", data_type)


def _is_present(value: Column) -> Column:
    return value.isNotNull() & ~is_variant_null(value)


def _text(value: Column) -> Column:
    """Convert a variant to a string, concatenating the ``text`` of any content parts. Null becomes an empty string."""
    parts = transform(
        value.try_cast("array<variant>"), lambda part: _field(part, "text", "string")
    )
    return coalesce(array_join(parts, ""), value.try_cast("string"), lit(""))
