"""Entity definitions and transport schemas for posts, locations and users."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Entity:
    """A record type. The record ID (``ind`` after cleaning) is the join key across entities."""

    name: str
    topic: str
    raw_fields: tuple[str, ...]
    clean_columns: tuple[str, ...]

    @property
    def key(self) -> str:
        """Name of the raw field that holds the record ID."""
        return self.raw_fields[0]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def source_table(self) -> str:
        return f"source_{self.name}"


# Raw fields are in serialization order; clean columns follow ``ind`` in table order.
POSTS = Entity(
    name="posts",
    topic="pin",
    raw_fields=(
        "index",
        "unique_id",
        "title",
        "description",
        "poster_name",
        "follower_count",
        "tag_list",
        "is_image_or_video",
        "image_src",
        "downloaded",
        "save_location",
        "category",
    ),
    clean_columns=(
        "unique_id",
        "title",
        "description",
        "follower_count",
        "poster_name",
        "tag_list",
        "is_image_or_video",
        "image_src",
        "save_location",
        "category",
    ),
)
LOCATIONS = Entity(
    name="locations",
    topic="geo",
    raw_fields=("ind", "timestamp", "latitude", "longitude", "country"),
    clean_columns=("country", "coordinates", "timestamp"),
)
USERS = Entity(
    name="users",
    topic="user",
    raw_fields=("ind", "first_name", "last_name", "age", "date_joined"),
    clean_columns=("user_name", "age", "date_joined"),
)

ENTITIES = (POSTS, LOCATIONS, USERS)
TOPICS = tuple(entity.topic for entity in ENTITIES)

TOPIC_LINE_SCHEMA = "topic string, partition_id int, line_offset bigint, produced_at timestamp_ntz, line string"
STREAM_RECORD_SCHEMA = (
    "sequence_number bigint, stream_name string, partition_key string, "
    "arrived_at timestamp_ntz, data binary"
)
LINE_POSITION_COLUMNS = ["topic", "partition_id", "line_offset"]
