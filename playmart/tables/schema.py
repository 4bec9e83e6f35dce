"""Specifications of the two staging tables, the five star schema tables and the control tables."""

from __future__ import annotations

from playmart.tables.spec import DELIVERY, TableSpec

# Column order matters in staging_events: JSON paths are mapped to columns by position.
STAGING_EVENTS = TableSpec(
    "staging_events",
    {
        "artist": "string",
        "auth": "string",
        "first_name": "string",
        "gender": "string",
        "item_in_session": "int",
        "last_name": "string",
        "length": "float",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "double",
        "session_id": "bigint",
        "song": "string",
        "status": "int",
        "ts": "bigint",
        "user_agent": "string",
        "user_id": "string",
    },
    lineage={"file_path": "string", DELIVERY: "string"},
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    {
        "song_id": "string",
        "title": "string",
        "duration": "float",
        "year": "smallint",
        "artist_id": "string",
        "artist_name": "string",
        "artist_latitude": "float",
        "artist_longitude": "float",
        "artist_location": "string",
        "num_songs": "int",
    },
    lineage={DELIVERY: "string"},
)

SONGPLAYS = TableSpec(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "string",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    key=("songplay_id",),
    not_null=("start_time", "user_id"),
    identity="songplay_id",
    order_by=("user_id", "start_time"),
    max_file_rows=2_000_000,
)

USERS = TableSpec(
    "users",
    {
        "user_id": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    key=("user_id",),
    order_by=("user_id", "first_name", "last_name"),
)

SONGS = TableSpec(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "smallint",
        "duration": "float",
    },
    key=("song_id",),
    order_by=("artist_id", "song_id", "title"),
)

ARTISTS = TableSpec(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "float",
        "longitude": "float",
    },
    key=("artist_id",),
    order_by=("artist_id", "name"),
)

TIME = TableSpec(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "smallint",
        "day": "smallint",
        "week": "smallint",
        "month": "smallint",
        "year": "smallint",
        "weekday": "smallint",
    },
    key=("start_time",),
    order_by=("start_time",),
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
CORE_TABLES = STAGING_TABLES + STAR_TABLES

FACT_COLUMNS = [name for name in SONGPLAYS.columns if name != SONGPLAYS.identity]
# The play event columns needed to build fact rows.
PLAY_SOURCE_COLUMNS = [
    "song",
    "artist",
    "length",
    "ts",
    "user_id",
    "level",
    "session_id",
    "location",
    "user_agent",
]

_REJECTED_RECORD_TYPES = {
    "file_path": "string",
    "line_no": "bigint",
    "reason": "string",
    "column_name": "string",
    "text": "string",
}
# Lineage needed to replay a rejected record: its delivery, JSON paths and staging table incarnation.
_REJECT_LINEAGE_TYPES = dict.fromkeys(
    (DELIVERY, "json_paths", "staging_life"), "string"
)
REJECTED_LOG_LINES = TableSpec(
    "rejected_log_lines", _REJECTED_RECORD_TYPES, lineage=_REJECT_LINEAGE_TYPES
)
REJECTED_SONG_FILES = TableSpec(
    "rejected_song_files", _REJECTED_RECORD_TYPES, lineage=_REJECT_LINEAGE_TYPES
)
REJECT_TABLES = {
    STAGING_EVENTS.name: REJECTED_LOG_LINES,
    STAGING_SONGS.name: REJECTED_SONG_FILES,
}
REJECTED_PLAYS = TableSpec(
    "rejected_plays", {**STAGING_EVENTS.types, "reason": "string"}
)

# Source files of each staging table's bulk loads and merges, with their metadata at listing time.
LOADED_FILES = {
    table.name: TableSpec(
        name,
        {"file_path": "string", "n_bytes": "bigint", "delivered_at": "timestamp_ntz"},
        lineage=dict.fromkeys((DELIVERY, "staging_life"), "string"),
    )
    for table, name in zip(STAGING_TABLES, ("loaded_log_files", "loaded_song_files"))
}

LOAD_HISTORY = TableSpec(
    "load_history",
    {"load_id": "string", "table_name": "string", "run_no": "int"},
    key=("load_id", "table_name"),
)

# ``edition`` is the staging version, which changes on any modification other than a new delivery.
PENDING_PLAYS = TableSpec(
    "waiting_plays",
    {
        **{name: STAGING_EVENTS.types[name] for name in PLAY_SOURCE_COLUMNS},
        "edition": "string",
    },
)

CONTROL_TABLES = (
    *REJECT_TABLES.values(),
    *LOADED_FILES.values(),
    REJECTED_PLAYS,
    LOAD_HISTORY,
    PENDING_PLAYS,
)
