"""Sessionization of each channel's trending days into spells, using Spark's state store."""

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    nullif,
    unix_date,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trendlens.operators.videos import CHANNEL_KEYS
from trendlens.scratch import materialize
from trendlens.sources.arrow_files import register_module_by_value
from trendlens.sources.schema import to_snapshots
from trendlens.streaming.job import UpdatingJob

register_module_by_value(__name__)

_SPELL_COLUMNS = ["first", "last", "snapshots", "peak"]
_SPELL_SCHEMA = "dataset string, channel_title string, " + ", ".join(
    f"{name} long" for name in _SPELL_COLUMNS
)
# Sentinel for null views: pandas would cast an integer column with nulls to float and lose precision.
_NULL_VIEWS_SENTINEL = -(2**63)


class ChannelSpells(UpdatingJob):
    """Maintain each channel's spells: runs of trending days that are at most ``max_gap`` days apart.

    A late row can extend a spell or merge two. A batch loads state only for its own channels, bounded by the
    number of calendar days. Rows are pre-aggregated by day before the shuffle to avoid skew from hot channels.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, max_gap: int = 3):
        super().__init__(spark, folder)
        self.max_gap = max_gap
        self.spells = self.table(
            "spells",
            "dataset string, channel_title string, start_date date, end_date date, snapshots bigint, "
            "peak_views bigint",
            key=CHANNEL_KEYS,
            partition_by=["dataset"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        max_gap = self.max_gap

        def update_state(
            key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            spells = state.get[0] if state.exists else []
            for daily_totals in batches:
                spells = _merge_spells(
                    [*spells, *daily_totals[_SPELL_COLUMNS].to_numpy().tolist()],
                    max_gap,
                )
            state.update((spells,))
            yield pd.DataFrame(
                [[*key, *spell] for spell in spells],
                columns=[*CHANNEL_KEYS, *_SPELL_COLUMNS],
            )

        day = unix_date("day").cast("long")
        views = coalesce("views", lit(_NULL_VIEWS_SENTINEL))
        return (
            to_snapshots(stream)
            .dropna(subset=["channel_title", "day"])
            .select(
                *CHANNEL_KEYS,
                day.alias("first"),
                day.alias("last"),
                views.alias("views"),
            )
            .mapInArrow(_aggregate_by_day, _SPELL_SCHEMA)
            .groupBy(*CHANNEL_KEYS)
            .applyInPandasWithState(
                update_state,
                _SPELL_SCHEMA,
                "spells array<array<long>>",
                self.output_mode,
                GroupStateTimeout.NoTimeout,
            )
            .withColumns(
                {
                    "start_date": date_from_unix_date(col("first").cast("int")),
                    "end_date": date_from_unix_date(col("last").cast("int")),
                    "peak_views": nullif("peak", lit(_NULL_VIEWS_SENTINEL)),
                }
            )
        )

    def update(self, batch: DataFrame, label: str) -> None:
        self.spells.upsert(materialize(batch), label)

    def result(self) -> DataFrame:
        return self.spells.read()


def _aggregate_by_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_day = pa.table(batch).group_by(
            [*CHANNEL_KEYS, "first", "last"], use_threads=False
        )
        daily_totals = by_day.aggregate([([], "count_all"), ("views", "max")])
        yield from daily_totals.rename_columns(
            [*CHANNEL_KEYS, *_SPELL_COLUMNS]
        ).to_batches()


def _merge_spells(spells: list[list[int]], max_gap: int) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end, count, peak in sorted(spells):
        if merged and start - merged[-1][1] <= max_gap:
            prev_start, prev_end, prev_count, prev_peak = merged.pop()
            start = prev_start
            end = max(prev_end, end)
            count = prev_count + count
            peak = max(prev_peak, peak)
        merged.append([start, end, count, peak])
    return merged
