"""Builders for small test inputs. All names, IDs and malformed lines are synthetic."""

import json
import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spinlake.sources.archive import DELIVERY_COLUMNS, LINE_COLUMNS
from spinlake.sources.schemas import EVENT_COLUMNS, LOG_FIELDS, SONG_FIELDS

MINUTE = 60_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
}
_ARCHIVE_COLUMNS = {
    "event_log": LOG_FIELDS | DELIVERY_COLUMNS,
    "event_log_delta": LOG_FIELDS | DELIVERY_COLUMNS,
    "song_feed": SONG_FIELDS,
    "song_feed_delta": SONG_FIELDS | DELIVERY_COLUMNS,
    "log_lines": LINE_COLUMNS,
    "song_lines": LINE_COLUMNS,
}


def at(iso_datetime: str) -> int:
    """Convert an ISO date or datetime in UTC to epoch milliseconds."""
    since_epoch = datetime.fromisoformat(iso_datetime) - datetime(1970, 1, 1)
    return since_epoch // timedelta(milliseconds=1)


def to_utc_date(ts: int) -> date:
    return datetime.fromtimestamp(ts // 1000, UTC).date()


def make_event(**overrides) -> dict:
    """Build a play of :func:`record`, delivered on its event date, with optional overrides."""
    row = {
        "user_id": "1",
        "first_name": "Ada",
        "last_name": "Ash",
        "gender": "F",
        "level": "free",
        "page": "NextSong",
        "ts": at("2018-06-15T12:00"),
        "song": "Tune",
        "artist": "Band",
        "length": 200.0,
        "session_id": 1,
        "location": "Town, TT",
        "user_agent": "App/1.0 (Phone; Sys 1_0) Kit/1",
    } | overrides
    return {"file_date": to_utc_date(row["ts"] or at("2018-06-15"))} | row


def record(**overrides) -> dict:
    """Build a song catalogue record with optional overrides."""
    return {
        "song_id": "S1",
        "title": "Tune",
        "artist_id": "A1",
        "artist_name": "Band",
        "duration": 200.0,
        "year": 2000,
        "num_songs": 1,
        "artist_location": "Town, TT",
        "artist_latitude": 10.0,
        "artist_longitude": 20.0,
    } | overrides


def to_raw_event(row: dict) -> dict:
    """Map an event's column names to the raw feed's field names."""
    return {field: row[name] for field, name in zip(LOG_FIELDS, EVENT_COLUMNS)}


def make_df(spark: SparkSession, rows: list, **columns: str) -> DataFrame:
    """Build a DataFrame from tuples or dicts via Arrow, so reading it needs no Python worker."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(records, columns))


def make_events_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), **EVENT_COLUMNS, **DELIVERY_COLUMNS)


def make_song_records_df(spark: SparkSession, *rows: dict) -> DataFrame:
    delivery_columns = DELIVERY_COLUMNS if rows and "file_date" in rows[0] else {}
    return make_df(spark, list(rows), **SONG_FIELDS, **delivery_columns)


def write_files(root: Path, files: dict[str, list[dict | str]]) -> str:
    """Write JSON Lines files, serializing dicts and writing strings verbatim."""
    for name, lines in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        serialized = (
            line if isinstance(line, str) else json.dumps(line) for line in lines
        )
        path.write_text("".join(f"{text}\n" for text in serialized), "utf-8")
    return str(root)


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Write a feed archive. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in _ARCHIVE_COLUMNS.items():
        rows = tables.get(name, [])
        if name.startswith("event_log"):
            rows = [row | to_raw_event(row) for row in rows]
        pq.write_table(_to_arrow_table(rows, columns), folder / f"{name}.parquet")
    return str(folder)


def write_long_user_agent_archive(folder: Path) -> tuple[str, Counter]:
    """Write an archive with a few long user agents; return its path and play counts per agent."""
    rng = random.Random(0)
    agents = rng.choices([rng.randbytes(125).hex() for _ in range(15)], k=8000)
    plays = [
        make_event(song=str(n % 400), user_agent=agent)
        for n, agent in enumerate(agents)
    ]
    songs = [record(song_id=rng.randbytes(16).hex(), title=str(n)) for n in range(300)]
    return write_archive(folder, event_log=plays, song_feed=songs), Counter(zip(agents))


def write_edge_case_archive(folder: Path, seed: int = 0) -> str:
    """Write an archive of low-cardinality edge-case values with many ties, duplicates and nulls."""
    rng = random.Random(seed)
    songs = [_make_edge_case_record(rng) for _ in range(90)]
    songs += rng.choices(songs, k=10)
    delta_songs = [_make_edge_case_record(rng) for _ in range(40)] + rng.choices(
        songs, k=15
    )
    events = _make_edge_case_events(rng, songs + delta_songs, sessions=260)
    delta_events = _make_edge_case_events(
        rng, songs + delta_songs, sessions=40
    ) + rng.choices(events, k=80)
    raw_events = [to_raw_event(row) for row in events[:500]]
    return write_archive(
        folder,
        song_feed=songs,
        song_feed_delta=[
            row | {"file_date": date(2019, 1, rng.choice([16, 23]))}
            for row in delta_songs
        ],
        event_log=events,
        event_log_delta=[
            row | {"file_date": date(2019, 2, rng.randint(1, 3))}
            for row in delta_events
        ],
        song_lines=_make_edge_case_lines(rng, "song_data/A/B", songs),
        log_lines=_make_edge_case_lines(rng, "log-data/2018", raw_events),
    )


def _to_arrow_table(rows: list[dict], columns: dict[str, str]) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(rows, schema)


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {
        k: None if k != "file_date" and rng.random() < 0.04 else v
        for k, v in row.items()
    }


def _make_edge_case_record(rng: random.Random) -> dict:
    # U+FF5E sorts before the emoji by code point, but after it in UTF-16.
    titles = [
        "Intro",
        "intro",
        "Café au lait",
        "Песня",
        "～",
        "😀 ok",
        'a "b" \\',
        "",
        "ab",
    ]
    artist_names = [
        "Band",
        "band",
        "Band feat. Z",
        "Z",
        "Öl",
        "～",
        "😀",
        "",
        "Solo",
        "Duo",
    ]
    artist_index = rng.randrange(len(artist_names))
    artist_ids = ["007", "7", "", "A/1=%", "1e3", "A5", "A6", "A7", "A8", "A9"]
    row = record(
        song_id=f"S{rng.randrange(70)}",
        title=rng.choice(titles),
        artist_id=artist_ids[artist_index - (rng.random() < 0.06)],
        artist_name=artist_names[artist_index],
        duration=rng.choice([60.0, 60.25, 60.5, 120.0, 199.75, 200.0, 0.0]),
        year=rng.choice([0, 0, -5, 7, 1989, 1990, 2018]),
        artist_location=rng.choice(["", "Here", "There"]),
        artist_latitude=rng.choice([None, -90.0, -0.5, 5.0, 90.0, 999.0]),
        artist_longitude=rng.choice([None, -180.0, -2.5, 180.0, 181.0]),
    )
    return _inject_nulls(rng, row)


def _perturb_text(rng: random.Random, text: str | None) -> str | None:
    if text is None or rng.random() < 0.85:
        return text
    pos = rng.randint(0, len(text))
    padded = f" {text} ".replace(" ", "  ")
    decomposed = text.replace("é", "é")
    typos = [
        text[:pos] + "😀" + text[pos:],
        text[:pos] + text[pos + 2 :],
        f"x{text[1:]}y",
    ]
    return rng.choice([text.upper(), padded, decomposed, f"{text}\t", *typos])


def _make_edge_case_events(
    rng: random.Random, songs: list[dict], sessions: int
) -> list[dict]:
    base_dates = [
        "1970-01-01",
        "2017-12-29",
        "2018-02-26",
        "2018-10-29",
        "2018-11-28",
        "2018-12-29",
    ]
    gaps_ms = [
        0,
        0,
        1,
        30_000,
        MINUTE,
        10 * MINUTE,
        10 * MINUTE + 1,
        30 * MINUTE,
        30 * MINUTE + 1,
    ]
    pages = [
        "Like",
        "Dislike",
        "Upgrade",
        "ConfirmUpgrade",
        "Error",
        "nextsong",
        "NextSong ",
    ]
    rows = [
        make_event(user_id="2", page="CloseAccount", ts=None),
        make_event(user_id="", page="CloseAccount"),
        make_event(user_id="2", ts=at("2001-01-01")),
        make_event(ts=at("9999-12-31T23:59:59.999"), file_date=date(2018, 1, 1)),
        make_event(ts=0, file_date=date(1970, 1, 1)),
        make_event(length=1e15),
    ]
    for _ in range(sessions):
        user_id = rng.choice(["1", "1", "1", "", "01", "10", str(rng.randrange(2, 30))])
        session_id = rng.choice([1, rng.randrange(150), rng.randrange(150)])
        ts = (
            at(rng.choice(base_dates))
            + rng.randrange(6) * DAY
            + rng.choice([0, 23, 23]) * HOUR
        )
        level = rng.choice(["free", "paid"])
        for _ in range(rng.randint(1, 18)):
            ts += rng.choice(gaps_ms)
            song = rng.choice(songs[: rng.choice([6, len(songs)])])
            row = make_event(
                user_id=user_id,
                session_id=session_id,
                last_name=rng.choice(["Ash"] * 8 + ["ash", "Äsh"]),
                level=rng.choice([level] * 10 + ["free", "paid", "Paid"]),
                page=rng.choice(["NextSong"] * 16 + pages),
                ts=ts,
                song=_perturb_text(rng, song["title"]),
                artist=_perturb_text(rng, song["artist_name"]),
                length=rng.choice(
                    [song["duration"]] * 12 + [60.125, 59.5, 200.25, -1.0, 0.0]
                ),
                location=rng.choice(["", "Here", "here"]),
                user_agent=rng.choice(
                    ['"A/1.2 (B; C 1) D"', 'A/1 (B"; D 1)', "A/1 (B; C)", ""]
                ),
                file_date=to_utc_date(ts)
                + timedelta(rng.choice([0, 0, 0, 0, 1, 2, 2, 3, 40, -1])),
            )
            rows.append(_inject_nulls(rng, row))
    duplicates = rng.choices(rows, k=len(rows) // 10)
    rows += [
        row | {"file_date": row["file_date"] + timedelta(rng.randrange(3))}
        for row in duplicates
    ]
    rng.shuffle(rows)
    return rows


def _make_edge_case_lines(
    rng: random.Random, folder: str, records: list[dict]
) -> list[dict]:
    included_paths = ["01/a.json", "01/b c+%2F.json", "01/_d.json", "_e/.f.json"]
    included_paths += ["g=1/é:[*].json", "../h.json"]
    excluded_paths = ["a.json", "01/old/a.json", "01/a.json.tmp", "01/a.JSON"]
    invalid_lines = ["", "  ", "\t", "null", "12", "[]", '[{"page": "NextSong"}]']
    invalid_lines += ["{'ts': 1}", "{} x", "{}{}"]
    lines = invalid_lines + [
        "{}",
        ' { "page" : "NextSong" , "PAGE" : "x" , "song" : "}" } ',
    ]
    for row in records:
        row = {k: v for k, v in row.items() if v is not None or rng.random() < 0.5}
        wrong_types = [
            {"userId": 42},
            {"ts": "n/a", "year": "1999"},
            {"length": "NaN", "duration": 60},
        ]
        extra_fields = [
            {"tags": [1]},
            {"player": {"a": {}}},
            {"gone": None, "on": True},
        ]
        mixed_types = [{"mixed": 1, "wide": 1}, {"mixed": "1", "wide": 1.5}]
        row |= rng.choice([{}] * 20 + wrong_types + extra_fields + mixed_types)
        text = json.dumps(
            row, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.5
        )
        lines.append(
            text[: rng.randrange(1, len(text))] if rng.random() < 0.08 else text
        )
    return [
        {
            "file_path": f"{folder}/{rng.choice(included_paths * 6 + excluded_paths)}",
            "line_no": n,
            "raw_line": line,
        }
        for n, line in enumerate(lines, start=1)
    ]
