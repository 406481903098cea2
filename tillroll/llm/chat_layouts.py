"""Normalize JSON chat records with different layouts into canonical turns, using only Spark SQL.

Chat datasets differ in field names and nesting, often within the same directory. Each record's
nested field paths are hashed into a schema fingerprint, which selects a declared ``Layout``. To
support another dataset, declare the paths to its role and text fields.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    from_json,
    lit,
    map_entries,
    map_from_arrays,
    nullif,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    try_variant_get,
    when,
)

from tillroll.functions.evaluation import prevent_pushdown
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import assign_dense_ids
from tillroll.sources.scratch import materialize

TURNS_TYPE = "array<struct<role: string, text: string>>"
MAX_TURNS = 1024
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role, whose text is read from a dotted ``path``.

    An ``optional`` turn is omitted if it is empty. Non-empty text at the ``addition`` path is
    appended as a new paragraph.
    """

    role: str
    path: str
    optional: bool = False
    addition: str | None = None

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        return {
            self.path: not self.optional,
            **({self.addition: False} if self.addition else {}),
        }

    def turns(self, record: Column) -> Column:
        """Extract the turn from a parsed record as an array of at most one element."""
        text = _get_variant_text(record, self.path)
        if self.addition:
            extra_text = nullif(_get_variant_text(record, self.addition), lit(""))
            text = concat_ws("\n\n", text, extra_text)
        turns = array(_turn_struct(lit(self.role), text))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class TurnList:
    """One turn per element of the array at ``path``; ``roles`` maps aliases to canonical roles.

    If ``piece`` is set, ``text`` may also be an array of objects. Their ``piece`` fields are then
    joined with newlines, and objects without that field, such as images, are skipped.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    piece: str | None = None

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        role_path, text_path = (
            f"{self.path}[].{name}" for name in (self.role, self.text)
        )
        piece_paths = {f"{text_path}[].{self.piece}": True} if self.piece else {}
        return {role_path: True, text_path: not piece_paths, **piece_paths}

    def turns(self, record: Column) -> Column:
        """Extract the array of turns from a parsed record."""

        def to_turn(element: Column) -> Column:
            role = _get_variant_text(element, self.role)
            if self.roles:
                role = coalesce(_literal_map(self.roles)[role], role)
            return _turn_struct(role, self._text(element))

        return transform(_get_variant_array(record, self.path), to_turn)

    def _text(self, element: Column) -> Column:
        if not self.piece:
            return _get_variant_text(element, self.text)
        lines = transform(
            _get_variant_array(element, self.text),
            lambda piece: try_variant_get(piece, f"$.{self.piece}", "string"),
        )
        return coalesce(array_join(lines, "\n"), _get_variant_text(element, self.text))


@dataclass(frozen=True)
class Layout:
    """A named chat record schema, with its ``parts`` listed in conversation order.

    ``ignored`` lists paths that another layout reads but that are redundant in this one.
    """

    name: str
    parts: Sequence[Turn | TurnList]
    ignored: Sequence[str] = ()

    def paths(self) -> dict[str, bool]:
        """Map each field path allowed in this layout to whether it is required."""
        source_paths = {
            path: is_required
            for part in self.parts
            for path, is_required in part.paths().items()
        }
        return dict.fromkeys(self.ignored, False) | source_paths

    def fingerprints(self) -> list[str]:
        """Return a schema fingerprint for every combination of optional fields."""
        required = [path for path, is_required in self.paths().items() if is_required]
        optional = [path for path in self.paths() if path not in required]
        subsets = chain.from_iterable(
            combinations(optional, n) for n in range(len(optional) + 1)
        )
        signatures = ("\n".join(sorted([*required, *subset])) for subset in subsets)
        return [
            hashlib.sha256(signature.encode()).hexdigest() for signature in signatures
        ]


SYSTEM_TURNS = [
    Turn("system", path, optional=True) for path in ("system", "system_prompt")
]
ROLE_ALIASES = {"human": "user", "gpt": "assistant"}


def single_turn_layout(
    name: str, prompt_path: str, response_path: str, addition: str = "context"
) -> Layout:
    """Build a layout with an optional system prompt, one user turn and one assistant response."""
    user_turn = Turn("user", prompt_path, addition=addition)
    return Layout(name, [*SYSTEM_TURNS, user_turn, Turn("assistant", response_path)])


LAYOUTS = (
    single_turn_layout("prompt_response", "prompt", "response"),
    single_turn_layout("prompt_completion", "prompt", "completion"),
    single_turn_layout("question_answer", "question", "answer"),
    single_turn_layout("question_response", "question", "response"),
    single_turn_layout("instruction", "instruction", "output", addition="input"),
    single_turn_layout("instruction_response", "instruction", "response"),
    Layout(
        "messages",
        [*SYSTEM_TURNS, TurnList("messages", "role", "content")],
        ignored=["prompt"],
    ),
    Layout(
        "message_pieces",
        [*SYSTEM_TURNS, TurnList("messages", "role", "content", piece="text")],
    ),
    Layout(
        "from_value",
        [*SYSTEM_TURNS, TurnList("conversations", "from", "value", ROLE_ALIASES)],
    ),
    Layout("nested_dialog", [TurnList("dialog.turns", "author.role", "body.text")]),
)


def normalize_turns(
    records: DataFrame,
    id_column: str,
    json_column: str,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return each record's id, ``fingerprint``, matching ``layout`` and canonical ``turns``.

    Fields that no layout reads are excluded from the fingerprint. Null roles and texts become
    empty strings. A record is kept with a null layout and null turns if it is null, is malformed,
    exceeds Spark's 128 MB variant limit, matches no layout or mixes several layouts. Rows are
    processed independently, regardless of their ids.
    """
    known_paths = sorted({path for layout in layouts for path in layout.paths()})
    depth = max(path.count(".") + 1 for path in known_paths)
    layout_names = {
        fingerprint: layout.name
        for layout in layouts
        for fingerprint in layout.fingerprints()
    }
    if len(layout_names) < sum(len(layout.fingerprints()) for layout in layouts):
        raise ValueError("Two layouts fit the same fields")

    record = col("record")
    present_paths = array_intersect(lit(known_paths), field_paths(record, depth))
    return (
        records.select(
            col(id_column).alias("id"),
            prevent_pushdown(
                from_json(json_column, "variant", UNLIMITED_STRING_OPTIONS)
            ).alias("record"),
        )
        .withColumn(
            "fingerprint", prevent_pushdown(sha2(array_join(present_paths, "\n"), 256))
        )
        .withColumn("layout", _literal_map(layout_names)[col("fingerprint")])
        .withColumn("turns", _turns_by_layout(record, col("layout"), layouts))
        .select(col("id").alias(id_column), "fingerprint", "layout", "turns")
    )


def field_paths(record: Column, depth: int) -> Column:
    """Return the distinct paths to a variant's scalar values, such as ``messages[].role``.

    Objects and arrays of objects are expanded one level at a time, up to ``depth`` levels.
    """

    def expand_node(node: Column) -> Column:
        def get_children(value: Column, separator: str) -> Column:
            return transform(
                map_entries(value.try_cast("map<string, variant>")),
                lambda entry: _node_struct(
                    concat(node.path, lit(separator), entry.key), entry.value
                ),
            )

        elements = node.value.try_cast("array<variant>")
        element_children = flatten(
            transform(elements, lambda element: get_children(element, "[]."))
        )
        return coalesce(element_children, get_children(node.value, "."), array(node))

    def is_scalar(node: Column) -> Column:
        as_object = node.value.try_cast("map<string, variant>")
        return as_object.isNull() & node.value.try_cast("array<variant>").isNull()

    nodes = array(_node_struct(lit(""), record))
    for _ in range(depth):
        nodes = flatten(transform(nodes, expand_node))
    paths = transform(
        F.filter(nodes, is_scalar), lambda node: substr(node.path, lit(2))
    )
    return array_distinct(paths)


def collect_turns(messages: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into ``conv_id``, ``part`` and ``turns``.

    Each conversation becomes one row with a null ``part``. A conversation longer than ``max_turns``
    is split into several rows, ordered by ``part``, to avoid collecting it in a single task.

    Null roles and texts become empty strings. Null turn numbers sort first, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null id form a single conversation.
    """
    message_columns = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    rows = messages.select(struct("conv_id").alias("key"), "turn", *message_columns)
    oversized_keys = materialize(
        rows.groupBy("key").count().filter(col("count") > max_turns)
    )
    if oversized_keys.isEmpty():
        parts = rows.withColumn("part", lit(None).cast("long"))
    else:
        numbered = assign_dense_ids(
            lookup_join(rows, oversized_keys, "key", "left_semi"), rows.columns, "part"
        )
        parts = numbered.withColumn("part", floor(col("part") / max_turns)).unionByName(
            lookup_join(rows, oversized_keys, "key", "left_anti"),
            allowMissingColumns=True,
        )
    turn = struct("turn", _turn_struct(col("role"), col("text")).alias("said"))
    turns = sort_array(collect_list(turn)).getField("said")
    return parts.groupBy("key.conv_id", "part").agg(turns.alias("turns"))


def _turns_by_layout(
    record: Column, layout_name: Column, layouts: Sequence[Layout]
) -> Column:
    """Extract a record's turns according to its layout.

    Layouts with the same part at the same position share one expression, to keep the plan small.
    """
    turn_arrays = []
    for parts in zip_longest(*(layout.parts for layout in layouts)):
        branches = []
        for index, part in enumerate(parts):
            if part and part not in parts[:index]:
                names = [
                    layout.name
                    for layout, layout_part in zip(layouts, parts)
                    if layout_part == part
                ]
                branches.append(when(layout_name.isin(names), part.turns(record)))
        turn_arrays.append(coalesce(*branches, array()))
    return when(layout_name.isNotNull(), concat(*turn_arrays)).cast(TURNS_TYPE)


def _get_variant_text(value: Column, path: str) -> Column:
    return coalesce(try_variant_get(value, f"$.{path}", "string"), lit(""))


def _get_variant_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _node_struct(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _literal_map(mapping: Mapping[str, str]) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
