"""Small test tables covering nulls, ties, duplicates, hot keys, date gaps and edge-case text.

All names, text and URLs are synthetic.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, record
from trendlens.sources.schema import (
    DELIVERY_SCHEMA,
    FILE_SCHEMA,
    RECORD_SCHEMA,
    SNAPSHOT_COLUMNS,
)

DATASETS = [
    "USvideos",
    "USvideos",
    "USvideos",
    "US extra+1%",
    "GBvideos",
    "007",
    "é😀/x=1",
]
CHANNELS = ["Zorvelu Daily"] * 8 + [
    "",
    " ",
    "😀",
    "Ａ",
    *(f"channel {n}" for n in range(24)),
]
TAGS = [
    "pop",
    "Pop",
    " pop",
    "p  op",
    "P op",
    "live",
    "[none]",
    "",
    " ",
    "É",
    "é",
    "é",
    "😀",
    "Ａ",
    "a,b",
]
TEXTS = [
    "",
    " \t\n",
    'say "hi", then \\ leave\\',
    "#two\n\nlines ",
    "]}",
    '"\0',
    "null",
    "see https://WWW.One.example./a and http://www.www.two.example, http://. HTTP://no.example",
    "https://www. https://one.example http://http://three.example",
]
BAD_DATES = [
    "",
    "24.31.02",
    "24.1.2",
    "24.05.02\n",
    " 24.05.02",
    "2024-02-05",
    "٢٤.٠٥.٠٢",
    "24.00.01",
]

CATEGORY_FILES = {
    "US_category_id.json": json.dumps(
        {
            "items": [
                {"id": "10", "snippet": {"title": "Music"}},
                {"snippet": {"title": "No id"}},
                {"id": "024", "snippet": {"title": "Padded"}},
                {"id": "2"},
                {"id": "2", "snippet": {"title": "Second listing"}},
                {"id": "77", "snippet": {"title": "Unused"}},
            ]
        },
        indent=1,
    ),
    "GB_category_id.json": '{"items": [{"id": "10", "snippet": {"title": "Cut off"}}, {"id": "2',
    "é😀_category_id.json": '{"items": [null, "text", [], {"id": "24", "snippet": {"title": " Fun "}}]}',
    "USA_category_id.json": '{"items": [{"id": "24", "snippet": {"title": "Misnamed file"}}]}',
}


def make_messy_records(seed: int, videos: int) -> list[dict]:
    rng = random.Random(seed)
    rows = []
    for video_index in range(videos):
        video_rng = random.Random(video_index)
        start = date(2023, 10, 20) + timedelta(
            video_rng.choice([0, 5, 9, 12, 68, 72, 125])
        )
        video_id = "#ID?" if video_index % 6 == 0 else f"video{video_index:06d}"
        for dataset in sorted(set(rng.sample(DATASETS, 2))):
            rows += _make_daily_records(
                rng,
                dataset,
                video_id,
                start + timedelta(rng.randrange(3)),
                _random_attributes(video_rng),
            )
    for row in rng.sample(rows, len(rows) // 5):
        row[rng.choice(SNAPSHOT_COLUMNS)] = None
    for row, bad_date in zip(rng.sample(rows, len(BAD_DATES)), BAD_DATES):
        row["trending_date"] = bad_date
    hot_key_row = record(
        "flood000000",
        "2023-11-01",
        channel_title="Zorvelu Daily",
        tags="pop|live",
        likes=10**6,
    )
    rows += rng.sample(rows, len(rows) // 10) + [hot_key_row] * (len(rows) // 2)
    rows += [
        hot_key_row | {"trending_date": "23.30.10", "dataset": dataset}
        for dataset in ("USvideos", "GBvideos")
    ]
    rows.append(dict.fromkeys(SNAPSHOT_COLUMNS) | {"dataset": "ZZnulls"})
    rng.shuffle(rows)
    return rows


def make_messy_deliveries() -> list[dict]:
    rng = random.Random(3)
    records = make_messy_records(seed=2, videos=25) + [record(dataset="NEWvideos")]
    delivery_ids = rng.sample(range(10 * len(records)), len(records))
    start = datetime(2023, 11, 1, tzinfo=UTC)
    return [
        row
        | {
            "delivery_id": delivery_id,
            "received_at": start + timedelta(hours=3 * rng.randrange(30)),
        }
        for row, delivery_id in zip(records, delivery_ids)
    ]


def write_messy_tables(output_dir: Path) -> str:
    tables = {
        "trending_snapshots": make_arrow_table(
            make_messy_records(seed=1, videos=120), RECORD_SCHEMA
        ),
        "snapshot_feed": make_arrow_table(make_messy_deliveries(), DELIVERY_SCHEMA),
        "category_files": make_arrow_table(CATEGORY_FILES.items(), FILE_SCHEMA),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=200)
    return str(output_dir)


def _random_attributes(rng: random.Random) -> dict:
    tokens = [
        rng.choice(["{}", '"{}"']).format(tag)
        for tag in rng.choices(TAGS, k=rng.randrange(8))
    ]
    return {
        "title": rng.choice(TEXTS),
        "channel_title": rng.choice(CHANNELS),
        "category_id": rng.choice([10, 10, 10, 24, 2, -1]),
        "tags": "|".join(tokens) if tokens else "[none]",
        "description": rng.choice(TEXTS),
    }


def _make_daily_records(
    rng: random.Random, dataset: str, video_id: str, day: date, attributes: dict
) -> list[dict]:
    rows = []
    views = rng.choice([0, -5, 900, 100_000, 150_000, 150_000, 3_000_000_000])
    for _ in range(rng.randrange(1, 12)):
        counters = {
            "views": views,
            "likes": rng.choice([0, 10, 30, 60, -1]),
            "dislikes": rng.randrange(4),
        }
        rows.append(record(video_id, day, dataset=dataset, **attributes, **counters))
        day += timedelta(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 4, 9]))
        views = int(
            views * rng.choice([1, 0.5, 9, *(1 + rng.random() / 5 for _ in range(9))])
        )
        if rng.random() < 0.2:
            attributes = attributes | dict(
                [rng.choice(list(_random_attributes(rng).items()))]
            )
    return rows
