"""Serialization of nested JSON documents as ordered text fragments, so no row holds an entire document.

Concatenated in order, the fragments form ASCII JSON with four-space indentation and ``[]`` for empty arrays.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    floor,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from trendlens.session import rows_per_task

INDENT = 4

# A JSON object field: either a column name or a (name, value) pair.
Field = str | tuple[str, Column | str]

_MAX_DEPTH = 3
_FRAGMENT_TYPE = "struct<place: struct<at0: bigint, at1: bigint, at2: bigint>, text: string, times: int>"
_MAX_SORT_KEY = 2**63 - 1


@dataclass(frozen=True)
class Level:
    """The array elements at one nesting level of a report's documents.

    ``path`` lists the columns of ``rows`` that locate an element: the 1-based positions of its ancestors, then
    its own. ``content`` is a list of object fields, or a single column name for a scalar value.
    ``children`` is the key of the array populated by the next level. On the last level, ``times`` optionally
    names a column holding each element's repeat count.
    """

    rows: DataFrame
    path: Sequence[str]
    content: list[Field] | str
    children: str | None = None
    times: str | None = None


def build_document_fragments(
    datasets: DataFrame, report: int, root_key: str, levels: Sequence[Level]
) -> DataFrame:
    """Build the fragments of a report's documents. Each of ``datasets`` gets a document, even with no records.

    Each row holds a fragment's ``text``, its sort key in the document (``place``) and its repeat count (``times``).
    """
    root = [
        _make_fragment([], lit(f'{{{_indented_newline(1)}"{root_key}": [')),
        _make_fragment([], lit("]\n}\n"), padding=_MAX_SORT_KEY),
    ]
    sources = [
        (datasets, root),
        *((level.rows, _build_level_fragments(level)) for level in levels),
    ]
    fragment_dfs = [
        df.select("dataset", inline(array(*fragments))) for df, fragments in sources
    ]
    # A section is a bounded-size chunk of one innermost array.
    innermost_key = f"at{len(levels) - 1}"
    chunk_index = floor(
        col("place")[innermost_key] / rows_per_task(datasets.sparkSession)
    )
    return reduce(DataFrame.unionByName, fragment_dfs).withColumns(
        {
            "report": lit(report),
            "section": col("place").withField(innermost_key, chunk_index),
        }
    )


def _indented_newline(depth: int) -> str:
    return "\n" + " " * (INDENT * depth)


def _to_json_value(value: Column | str) -> Column:
    return btrim(
        to_json(array(value), {"writeNonAsciiCharacterAsCodePoint": "true"}), lit("[]")
    )


def _make_fragment(
    path: Sequence[Column],
    text: Column,
    repeat_count: Column | int = 1,
    padding: int = 0,
) -> Column:
    sort_keys = [*path, *[lit(padding)] * (_MAX_DEPTH - len(path))]
    return struct(struct(*sort_keys), text, lit(repeat_count)).cast(_FRAGMENT_TYPE)


def _build_level_fragments(level: Level) -> list[Column]:
    *ancestors, position = path = [col(name) for name in level.path]
    array_indent, item_indent, field_indent = (
        _indented_newline(2 * len(path) + offset) for offset in (-1, 0, 1)
    )
    if isinstance(level.content, str):
        parts = [lit(item_indent), _to_json_value(level.content)]
    else:
        parts = []
        for field in level.content:
            name, value = (field, field) if isinstance(field, str) else field
            parts += lit(
                ("," if parts else item_indent + "{") + f'{field_indent}"{name}": '
            ), _to_json_value(value)
        parts.append(
            lit(
                f',{field_indent}"{level.children}": ['
                if level.children
                else item_indent + "}"
            )
        )

    # The first element also emits the newline before its array's closing bracket, so empty arrays stay on one line.
    fragments = [
        _make_fragment(path, concat(when(position > 1, ",").otherwise(""), *parts)),
        _make_fragment(
            ancestors,
            lit(array_indent),
            (position == 1).cast("int"),
            padding=_MAX_SORT_KEY - 1,
        ),
    ]
    if level.children:
        fragments.append(
            _make_fragment(path, lit(f"]{item_indent}}}"), padding=_MAX_SORT_KEY)
        )
    if level.times:
        fragments.append(
            _make_fragment(
                [*ancestors, position + 1],
                concat(lit(","), *parts),
                col(level.times) - 1,
            )
        )
    return fragments
