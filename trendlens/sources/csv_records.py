"""Regex-based CSV parsing that applies the same grammar to files of any size.

Spark's CSV reader processes a multiline file in a single task, because a reader starting mid-file cannot know
whether it is inside a quoted field. Here, the ending quote state of each byte range of a large file is computed
for both starting states. A window then propagates the state and aligns the ranges to record boundaries.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    isnotnull,
    last,
    lead,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    substring,
    when,
    zeroifnull,
)

from trendlens.scratch import materialize
from trendlens.sources.text_files import TextFiles

_BLANK_LINES_PATTERN = r"(?:\r?\n)*+"


class Dialect:
    """CSV dialect where ``escape`` escapes quotes in quoted fields. Only a leading quote makes a field quoted."""

    def __init__(self, escape: str):
        escape_re = re.escape(escape)
        self._escaped = rf'{escape_re}(["{escape_re}])'
        self._quoted = (
            r'"(?:[^"]++|"")*+"'
            if escape == '"'
            else rf'"(?:[^"{escape_re}]++|{escape_re}.)*+"'
        )
        field_re = rf'(?:{self._quoted}|(?!"))[^,\n]*+'
        self.record = rf"{field_re}(?:,{field_re})*+"
        # After an unclosed quote, the remaining text is treated as a single record.
        self._next_record = (
            rf"(?s)\G{_BLANK_LINES_PATTERN}({self.record}(?=\n|\z)|.++)\n?"
        )

    def first_record(self, text: Column) -> Column:
        """Return the first record in ``text`` without its line ending, or null if there is none."""
        return strip_carriage_return(regexp_extract(text, self._next_record, 1))

    def records(self, text: Column) -> Column:
        """Split ``text`` into records. Callers must apply :func:`strip_carriage_return` to each one."""
        return regexp_extract_all(text, lit(self._next_record), 1)

    def fields(self, record: Column) -> tuple[Column, Column]:
        """Return two arrays with one entry per field: the quoted prefix, if any, and the unquoted remainder."""
        terminated = concat(record, lit(","))
        field_re = lit(rf"(?s)\G({self._quoted}|)([^,]*+),")
        return regexp_extract_all(terminated, field_re, 1), regexp_extract_all(
            terminated, field_re, 2
        )

    def value(self, quoted: Column, unquoted: Column) -> Column:
        """Return a field's unescaped value. Enclosing quotes are kept if anything but spaces or tabs follows them."""
        unescaped = regexp_replace(
            substring(quoted, lit(2), length(quoted) - 2), self._escaped, "$1"
        )
        return (
            when(quoted == "", unquoted)
            .when(btrim(unquoted, lit(" \t")) == "", unescaped)
            .otherwise(concat(lit('"'), unescaped, lit('"'), unquoted))
        )


def strip_carriage_return(record: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending. Return null if the result is empty."""
    stripped = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    return when(~record.isin("", "\r"), stripped)


def record_ranges(files: TextFiles, dialect: Dialect) -> DataFrame:
    """Return byte ranges aligned to record boundaries. ``has_header`` flags those that start with the header."""
    ranges = files.ranges()
    is_whole_file = col("end") - col("start") == col("size")
    whole_file_ranges = ranges.filter(is_whole_file).withColumn("has_header", lit(True))
    if not files.has_several_ranges:
        return whole_file_ranges

    # ISO-8859-1 is a single-byte encoding, so string lengths can be used as byte offsets.
    text = decode("content", "ISO-8859-1")
    quote_prefixed = concat(lit('"'), text)
    complete_records_re = rf"(?s)\A(?:{dialect.record}\n)*+\z"
    end_states = files.read(ranges.filter(~is_whole_file)).select(
        *ranges.columns,
        (~text.rlike(complete_records_re)).cast("int").alias("if_outside"),
        (~quote_prefixed.rlike(complete_records_re)).cast("int").alias("if_inside"),
        (
            length(regexp_extract(quote_prefixed, rf"(?s)\A{dialect.record}\n", 0)) - 1
        ).alias("remainder"),
        text.rlike(rf"\A{_BLANK_LINES_PATTERN}\z").alias("is_blank"),
    )

    # A range preserves the quote state, flips it, or resets it to a fixed value. Count flips since the last reset.
    file_window = Window.partitionBy("file_name").orderBy("end")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    resets_state = col("if_outside") == col("if_inside")
    last_reset = last(
        when(resets_state, col("if_outside") - col("flips")), ignorenulls=True
    ).over(preceding)
    starts_outside_quotes = (zeroifnull(last_reset) + col("flips")) % 2 == 0
    bytes_to_skip = when(starts_outside_quotes, 0).when(
        col("remainder") > 0, col("remainder")
    )
    split_file_ranges = (
        end_states.withColumn(
            "flips", count_if(col("if_outside") > col("if_inside")).over(preceding)
        )
        .withColumn("start", col("start") + bytes_to_skip)
        .filter(isnotnull("start") & ~col("is_blank"))
        .select(
            *ranges.drop("end").columns,
            coalesce(lead("start").over(file_window), "size").alias("end"),
            (row_number().over(file_window) == 1).alias("has_header"),
        )
    )
    return whole_file_ranges.unionByName(materialize(split_file_ranges))
