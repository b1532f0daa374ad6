"""Chat formatting: normalize JSON records of varying layouts and render them as training text.

A record's schema *fingerprint* is a hash of its nested field paths. Each distinct fingerprint is
matched once against declarative layouts, then used as the join key to look up each record's layout.
This module uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    least,
    length,
    lit,
    nvl,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from hopweave.operators.ranking import rank_in_group
from hopweave.operators.skew import lookup_join
from hopweave.plans.snapshots import snapshot

# Turn delimiters of the ChatML template.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Field paths are truncated to this nesting depth when fingerprinting.
_MAX_PATH_DEPTH = 8


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn with a fixed role, whose text is the non-empty ``fields`` joined by blank lines.

    The turn is omitted if all fields are null or missing. The first is required unless ``optional``.
    """

    role: str
    fields: tuple[str, ...]
    optional: bool = False

    def required_paths(self) -> list[str]:
        """Return the field paths that a record must have."""
        return [] if self.optional else [self.fields[0]]

    def turns(self, record: Column) -> Column:
        """Extract the array of normalized turns from a parsed record."""
        texts = array_compact(
            array(*(_get_variant_field(record, name) for name in self.fields))
        )
        turn = _build_turn(lit(self.role), array_join(array_remove(texts, ""), "\n\n"))
        return array_repeat(turn, least(size(texts), lit(1)))


@dataclass(frozen=True)
class MessageArray:
    """A message array at ``path`` with one turn per element and roles mapped through ``aliases``.

    Message text may be a string, or an array of parts whose ``text`` fields are concatenated.
    """

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        """Return the field paths that a record must have."""
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        """Extract the array of normalized turns from a parsed record."""
        return transform(
            _get_variant_field(record, self.path, "array<variant>"),
            lambda m: self._turn_of(m),
        )

    def _turn_of(self, message: Column) -> Column:
        role = _get_variant_field(message, self.role)
        alias_cases = [
            when(role == alias, name) for alias, name in self.aliases.items()
        ]
        parts = transform(
            _get_variant_field(message, self.text, "array<variant>"),
            lambda p: _get_variant_field(p, "text"),
        )
        text = coalesce(array_join(parts, ""), _get_variant_field(message, self.text))
        return _build_turn(coalesce(*alias_cases, role), text)


Layouts = Mapping[str, Sequence[FixedRoleTurn | MessageArray]]

_SYSTEM_TURN = FixedRoleTurn("system", ("system",), optional=True)

# Common layouts of public instruction and chat datasets. The first matching layout is used.
LAYOUTS: Layouts = {
    "messages": (_SYSTEM_TURN, MessageArray("messages", "role", "content")),
    "conversations": (
        _SYSTEM_TURN,
        MessageArray(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "contents": (MessageArray("contents", "role", "parts", {"model": "assistant"}),),
    "instruction": (
        _SYSTEM_TURN,
        FixedRoleTurn("user", ("instruction", "input")),
        FixedRoleTurn("assistant", ("output",)),
    ),
    "context": (
        FixedRoleTurn("user", ("instruction", "context")),
        FixedRoleTurn("assistant", ("response",)),
    ),
    "completion": (
        _SYSTEM_TURN,
        FixedRoleTurn("user", ("prompt",)),
        FixedRoleTurn("assistant", ("completion",)),
    ),
    "question": (
        _SYSTEM_TURN,
        FixedRoleTurn("user", ("question",)),
        FixedRoleTurn("assistant", ("answer",)),
    ),
}


def profile_schemas(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return ``(fingerprint, paths, n_records, layout)`` per schema in the JSON column ``record``.

    ``layout`` is null for unmatched schemas, which shows what mappings a new dataset needs.
    """
    schemas = _with_schema_fingerprint(records.select("record")).groupBy(
        "fingerprint", "paths"
    )
    matches = [
        when(size(array_except(_get_required_paths(specs), "paths")) == 0, name)
        for name, specs in layouts.items()
    ]
    return schemas.agg(count("*").alias("n_records")).withColumn(
        "layout", coalesce(*matches)
    )


def normalize_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Normalize ``(conv_id, position, record)`` rows to ``(conv_id, position, layout, turns)``.

    A conversation may span several records, ordered by ``position``. ``turns`` is an array of
    ``(role, text)`` with nulls replaced by empty strings. A record that is null, is invalid JSON or
    matches no layout has a null ``layout`` and no turns.
    """
    lookup = snapshot(
        profile_schemas(records, layouts).select("fingerprint", "layout").dropna()
    )
    parsed = _with_schema_fingerprint(records.select("conv_id", "position", "record"))
    with_layout = lookup_join(parsed, lookup.df, "fingerprint", "left", lookup.rows)
    layout_cases = [
        when(
            col("layout") == name,
            concat(*(spec.turns(col("parsed")) for spec in specs)),
        )
        for name, specs in layouts.items()
    ]
    return with_layout.select(
        "conv_id", "position", "layout", coalesce(*layout_cases, array()).alias("turns")
    )


def format_chats(normalized: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Render :func:`normalize_turns` output as ChatML ``(conv_id, part, text, loss_spans)`` rows.

    Long conversations are split into parts so that no task has to collect one in full.
    ``loss_spans`` lists the zero-based ``(start, stop)`` code point offsets of each assistant text.
    To prevent delimiter injection, a backslash is inserted in the text after each ``<`` that
    precedes ``|`` or a backslash. Roles are percent-encoded.

    Null positions sort last, and ties are broken by index in the record, then role, then text.
    Duplicate records are kept. Records with a null id form one conversation. Conversations with no
    turns are omitted.
    """
    turns = snapshot(
        normalized.selectExpr("conv_id", "position", "posexplode(turns)").selectExpr(
            "conv_id", "position IS NULL AS unplaced", "position", "pos", "col.*"
        )
    )
    ranked = rank_in_group(
        turns.df, "conv_id", ["unplaced", "position", "pos", "role", "text"]
    )
    escaped = ranked.withColumns(
        {
            "part": expr(f"rank DIV {turns_per_part:d}"),
            "head": concat(lit(TURN_START), url_encode("role"), lit("\n")),
            "body": _escape(col("text")),
        }
    )
    turn_text = concat("head", "body", lit(TURN_END))
    window = Window.partitionBy("conv_id", "part").orderBy("rank")
    with_stop = escaped.withColumn(
        "stop", F.sum(length(turn_text)).over(window) - len(TURN_END)
    )
    span = struct((col("stop") - length("body")).alias("start"), "stop")
    sorted_turns = sort_array(collect_list(struct("rank", turn_text.alias("piece"))))
    spans = sort_array(collect_list(when(col("role") == "assistant", span)))
    return with_stop.groupBy("conv_id", "part").agg(
        array_join(sorted_turns.piece, "").alias("text"), spans.alias("loss_spans")
    )


def parse_chat(text: Column) -> Column:
    """Parse ChatML text back into its original array of ``(role, text)`` turns."""

    def parse_turn(turn_text: Column) -> Column:
        header = substring_index(turn_text, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        return _build_turn(role, _unescape(substr(turn_text, length(header) + 2)))

    return transform(array_remove(split(text, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_masked_texts(text: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span."""
    return transform(
        loss_spans, lambda s: _unescape(substr(text, s.start + 1, s.stop - s.start))
    )


def _escape(text: Column) -> Column:
    backslashes_escaped = replace(text, lit("<\\"), lit("<\\\\"))
    return replace(backslashes_escaped, lit("<|"), lit("<\\|"))


def _unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def _with_schema_fingerprint(records: DataFrame) -> DataFrame:
    """Add the ``parsed`` record, its sorted field ``paths`` and their ``fingerprint``."""
    sql = f"""aggregate(
        sequence(1, {_MAX_PATH_DEPTH + 1}),
        named_struct('level', array(named_struct('path', '', 'value', parsed)), 'seen', array('')),
        (state, depth) -> named_struct(
            'level', flatten(transform(state.level, node -> coalesce(
                transform(map_entries(try_cast(node.value AS MAP<STRING, VARIANT>)),
                    e -> named_struct('path', node.path || '.' || e.key, 'value', e.value)),
                transform(try_cast(node.value AS ARRAY<VARIANT>),
                    element -> named_struct('path', node.path || '[]', 'value', element)),
                array()))),
            'seen', array_union(state.seen, state.level.path)),
        state -> sort_array(transform(array_remove(state.seen, ''), path -> substr(path, 2))))"""
    parsed = records.withColumn("parsed", try_parse_json("record")).drop("record")
    return parsed.withColumn("paths", expr(sql)).withColumn(
        "fingerprint", xxhash64("paths")
    )


def _get_required_paths(specs: Sequence[FixedRoleTurn | MessageArray]) -> Column:
    return lit([path for spec in specs for path in spec.required_paths()])


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(value, f"$.{path}", data_type)


def _build_turn(role: Column, text: Column) -> Column:
    return struct(nvl(role, lit("")).alias("role"), nvl(text, lit("")).alias("text"))
