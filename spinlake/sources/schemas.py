"""Declared schemas of the two feeds.

Loads never use schema inference: it requires an extra pass over the data, drops fields that are
null throughout a delivery, and widens a whole column to string because of one bad value.
"""

from collections.abc import Mapping

# Catalogue record schema, using the source field names.
SONG_FIELDS = {
    "song_id": "string",
    "title": "string",
    "artist_id": "string",
    "artist_name": "string",
    "duration": "double",
    "year": "bigint",
    "num_songs": "bigint",
    "artist_location": "string",
    "artist_latitude": "double",
    "artist_longitude": "double",
}

# Log record schema, using the source field names.
LOG_FIELDS = {
    "userId": "string",
    "firstName": "string",
    "lastName": "string",
    "gender": "string",
    "level": "string",
    "page": "string",
    "ts": "bigint",
    "song": "string",
    "artist": "string",
    "length": "double",
    "sessionId": "bigint",
    "location": "string",
    "userAgent": "string",
}

# Log fields are renamed once on read, so all downstream code uses snake_case.
EVENT_NAMES = {
    "userId": "user_id",
    "firstName": "first_name",
    "lastName": "last_name",
    "sessionId": "session_id",
    "userAgent": "user_agent",
}

FEED_NAMES = {
    column_name: source_name for source_name, column_name in EVENT_NAMES.items()
}

EVENT_COLUMNS = {
    EVENT_NAMES.get(name, name): data_type for name, data_type in LOG_FIELDS.items()
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
