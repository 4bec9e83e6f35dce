"""A small edge-case dataset with low-cardinality columns, so ties, nulls and boundary values are common.

All names and corrupt records are synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from playmart.tables.schema import STAGING_EVENTS, STAGING_SONGS
from tests.support import DAY, HOUR, MINUTE, T0, make_arrow_table

NAN, INF = float("nan"), float("inf")

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
TITLES = [
    "Alpha",
    "Beta",
    "Café",
    "～",
    "\U0001f3b6",
    "ab",
    "",
    "One Two",
    "a:b",
    "Gamma",
]
MISSPELT_TITLES = [
    "alpha",
    "Alpa",
    "Café",
    " One  Two ",
    "Bet\U0001f3b6",
    "b",
    "Gmama",
    "Nothing",
]
ARTISTS = ["Ann", "Bo", "ann ", "Élo", "～", "\U0001f3b6"]
LENGTHS = [
    200.0,
    200.0,
    200.0,
    201.99,
    202.0,
    198.0,
    199.5,
    207.9,
    208.1,
    0.0,
    1.5,
    NAN,
    INF,
    None,
]
USERS = ["417"] * 6 + ["1", "2", "3", "10", "20", "～", "\U0001f3b6", "", None]
PAGES = ["NextSong"] * 12 + [
    "Upgrade",
    "Upgrade",
    "Submit Upgrade",
    "Home",
    "nextsong",
    None,
]
USER_AGENTS = [
    "A/1 (Phone; rev 1)",
    '"A/2 ( TV )"',
    "bare/1",
    "A/3 (",
    "A (Car",
    "A (;x) (Phone)",
    None,
]
DAY_OFFSETS = [0, 1, 2, 3, 5, 6, 7, 13, 26, 27, 28, 31, 33, 34, 35, 40, 41, 45]
TIME_OFFSETS_MS = [
    0,
    1,
    999,
    1000,
    100_000,
    200_000,
    30 * MINUTE,
    HOUR - 1,
    HOUR,
    HOUR + 1,
    6 * HOUR,
    DAY - 1,
]
LOG_KEYS = [
    *(
        "artist",
        "auth",
        "firstName",
        "gender",
        "itemInSession",
        "lastName",
        "length",
        "level",
    ),
    *(
        "location",
        "method",
        "page",
        "registration",
        "sessionId",
        "song",
        "status",
        "ts",
    ),
    *("userAgent", "userId"),
]
LOG_PATHS = tuple(f"$['{key}']" for key in LOG_KEYS)
DELIVERED_AT = datetime(2021, 1, 5, 23, 59, 59)


def generate_event(rng: random.Random) -> dict:
    choice = rng.choice
    typical_ts = T0 + choice(DAY_OFFSETS) * DAY + choice(TIME_OFFSETS_MS)
    return {
        "artist": choice([*ARTISTS[:2] * 3, *ARTISTS, "Nobody", None]),
        "auth": choice(["Logged In", None]),
        "first_name": choice(["Ada", "Ada", "", None]),
        "gender": choice(["F", "M", None]),
        "item_in_session": choice(
            [0, 1, 2, 3, 4, 7, 65_535, 65_536, 65_540, 2**31 - 1, -(2**31), None]
        ),
        "last_name": choice(["～", "\U0001f3b6", None]),
        "length": choice(LENGTHS),
        "level": choice(["free", "free", "paid", "paid", "Paid", None]),
        "location": choice(["Oslo, NO", "Oslo, NO", "Rome, IT", "", None]),
        "method": "PUT",
        "page": choice(PAGES),
        "registration": choice([1.5e12, NAN, None]),
        "session_id": choice([1, 2, 3, 4, 5, 6, 2**40, None]),
        "song": choice([*TITLES * 3, *MISSPELT_TITLES, None]),
        "status": choice([200, 200, 399, 400, 503, None]),
        "ts": (
            typical_ts
            if rng.random() < 0.93
            else choice([None, -1999, -500, 0, 999, -DAY])
        ),
        "user_agent": choice(USER_AGENTS),
        "user_id": choice(USERS),
    }


def song(rng: random.Random) -> dict:
    choice = rng.choice
    return {
        "song_id": choice([*(f"S{i}" for i in range(25)), "", None]),
        "title": choice([*TITLES, None]),
        "duration": choice(
            [200.0, 200.0, 200.0, 201.0, 199.0, 206.0, 0.0, NAN, INF, None]
        ),
        "year": choice([0, -5, 7, 1999, 2000, 2009, None]),
        "artist_id": choice([*(f"R{i}" for i in range(9)), "～", "\U0001f3b6", None]),
        "artist_name": choice([*ARTISTS[:2] * 3, *ARTISTS, " ", None]),
        "artist_latitude": choice([-0.1, 5.0, 90.0, 91.0, NAN, None]),
        "artist_longitude": choice([-180.0, 4.999, 181.0, None]),
        "artist_location": choice(["Oslo, NO", "", None]),
        "num_songs": choice([1, None]),
    }


def to_fuzzed_json(
    rng: random.Random,
    row: dict,
    keys: list[str],
    corruptions: list[dict],
    **json_options: int,
) -> str:
    """Serialize ``row`` as JSON with random variations, occasionally producing a corrupt record."""
    record = {}
    for key, value in zip(keys, row.values()):
        if isinstance(value, float) and not abs(value) < INF:
            value = ""
        if isinstance(value, (int, float)) and rng.random() < 0.1:
            value = str(value)
        if rng.random() < 0.97:
            record[key if rng.random() < 0.98 else key.upper()] = value
    record |= rng.choice(
        [{}] * 6 + [{"extra": {"ts": "x"}}, {"flags": [1], "trial": True}]
    )
    text = json.dumps(record, **json_options)
    if not corruptions or rng.random() < 0.85:
        return text
    return rng.choice(
        [json.dumps(record | corruption) for corruption in corruptions]
        + [
            text[:-9],
            text + " x",
            text + text,
            f"[{text}]",
            "[]",
            "null",
            "7",
            "oops",
            "",
            " \t",
        ]
    )


def tables(seed: int = 1) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    events = [generate_event(rng) for _ in range(900)]
    events += rng.sample(events, 60) + [events[0]] * 20
    events += [
        {**generate_event(rng), "user_id": "gone", "ts": ts}
        for ts in (T0, T0 + DAY, None) * 3
    ]
    next_events = [generate_event(rng) for _ in range(150)] + rng.sample(events, 20)
    next_events += [{**generate_event(rng), "user_id": "99", "ts": T0 + 50 * DAY}] * 3
    songs = [song(rng) for _ in range(70)]
    songs += rng.sample(songs, 10)
    next_songs = [song(rng) for _ in range(25)] + rng.sample(songs, 3)
    next_songs += [
        {
            **songs[0],
            "song_id": "NEW",
            "artist_id": "NEW",
            "title": "Nothing",
            "artist_name": "Ann",
            "duration": 200.0,
        }
    ] * 2

    log_corruptions = [
        {"ts": "noon"},
        {"status": 2**31, "ts": 1.5},
        {"itemInSession": 1.5},
        {"length": "3:41"},
    ]
    log_lines = [("log_data/blank.json", 1, DELIVERED_AT, "  ")]
    for file_index, path in enumerate(
        ["log_data/1/a.json", "log_data/b.json", "log_data_retry/a.json", "x/a"]
    ):
        corruptions = log_corruptions if file_index % 2 == 0 else []
        for line_no in range(1, 90):
            text = to_fuzzed_json(
                rng,
                rng.choice([generate_event(rng), rng.choice(events)]),
                LOG_KEYS,
                corruptions,
            )
            log_lines.append(
                (path, line_no, DELIVERED_AT + timedelta(seconds=file_index), text)
            )
    song_corruptions = [
        {"year": 40000},
        {"year": "unknown", "num_songs": 1.5},
        {"duration": "4:05"},
    ]
    song_files = [
        (
            f"{rng.choice(['song_data/A', 'song_data/A', 'song_data_extra', 'x'])}/{file_index}.json",
            DELIVERED_AT,
            to_fuzzed_json(
                rng,
                song(rng),
                STAGING_SONGS.columns,
                song_corruptions,
                indent=rng.choice([None, 1]),
            ),
        )
        for file_index in range(90)
    ]
    return {
        "staging_events": make_arrow_table(STAGING_EVENTS, events),
        "next_events": make_arrow_table(STAGING_EVENTS, next_events),
        "staging_songs": make_arrow_table(STAGING_SONGS, songs),
        "next_songs": make_arrow_table(STAGING_SONGS, next_songs),
        "log_lines": pa.table(
            list(zip(*log_lines)), ["file_path", "line_no", "delivered_at", "line"]
        ),
        "song_files": pa.table(
            list(zip(*song_files)), ["file_path", "delivered_at", "body"]
        ),
        "log_paths": pa.table(
            {"path_no": range(18, 0, -1), "json_path": LOG_PATHS[::-1]}
        ),
    }


def write(output_dir: Path, seed: int = 1, empty: bool = False) -> str:
    """Write the dataset as Parquet. If ``empty``, every table except ``log_paths`` has zero rows."""
    for name, table in tables(seed).items():
        output_table = table.slice(0, 0) if empty and name != "log_paths" else table
        pq.write_table(output_table, output_dir / f"{name}.parquet")
    return str(output_dir)
