"""Table specs for the two staging tables and the five star schema tables.

A single spec drives table creation, type conversion of raw values and validation on write.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A column definition: Spark SQL type, maximum width in UTF-8 bytes and NOT NULL constraint."""

    name: str
    type: str
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys and file layout.

    Attributes:
        key: Primary key columns. Uniqueness is audited but not enforced.
        replace_on: Upsert key columns, used to match the existing rows to replace.
        identity: Identity column, populated with a generated ID on write if the row has none.
        time_column: Epoch-millisecond column used to partition the data files.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    replace_on: tuple[str, ...] = ()
    identity: str | None = None
    time_column: str | None = None

    def __post_init__(self) -> None:
        if (
            self.replace_on
            and self.time_column
            and self.time_column not in self.replace_on
        ):
            raise ValueError(
                f"{self.name}: a row and its replacement must share the time column"
            )

    @classmethod
    def of(cls, name: str, ddl: str, **options) -> TableSpec:
        """Create a spec without column constraints from DDL such as ``"id bigint, name string"``."""
        return cls(
            name, tuple(Field(*column.split()) for column in ddl.split(",")), **options
        )

    @classmethod
    def like(cls, name: str, df: DataFrame, **options) -> TableSpec:
        """Create a spec without column constraints from the schema of `df`."""
        return cls(name, tuple(Field(*column) for column in df.dtypes), **options)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def plus(self, *fields: Field) -> TableSpec:
        """Return a copy of this spec with `fields` appended."""
        return replace(self, fields=self.fields + fields)


STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        Field("artist", "string", 200),
        Field("auth", "string", 30),
        Field("first_name", "string", 50),
        Field("gender", "string", 1),
        Field("item_in_session", "int"),
        Field("last_name", "string", 100),
        Field("length", "double"),
        Field("level", "string", 10),
        Field("location", "string", 200),
        Field("method", "string", 4),
        Field("page", "string", 20),
        Field("registration", "double"),
        Field("session_id", "bigint"),
        Field("song", "string", 200),
        Field("status", "int"),
        Field("ts", "bigint"),
        Field("user_agent", "string", 200),
        Field("user_id", "bigint"),
    ),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        Field("num_songs", "int"),
        Field("artist_id", "string", 30),
        Field("artist_latitude", "double"),
        Field("artist_longitude", "double"),
        Field("artist_location", "string", 200),
        Field("artist_name", "string", 300),
        Field("song_id", "string", 30),
        Field("title", "string", 300),
        Field("duration", "double"),
        Field("year", "smallint"),
    ),
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        Field("songplay_id", "bigint"),
        Field("start_time", "bigint", required=True),
        Field("user_id", "bigint"),
        Field("level", "string", 10, required=True),
        Field("song_id", "string", 30),
        Field("artist_id", "string", 30),
        Field("session_id", "bigint", required=True),
        Field("location", "string", 200, required=True),
        Field("user_agent", "string", 200, required=True),
    ),
    key=("songplay_id",),
    replace_on=("session_id", "start_time"),
    identity="songplay_id",
    time_column="start_time",
)

USERS = TableSpec(
    "users",
    (
        Field("user_id", "bigint", required=True),
        Field("first_name", "string", 50, required=True),
        Field("last_name", "string", 100, required=True),
        Field("gender", "string", 1, required=True),
        Field("level", "string", 10, required=True),
    ),
    key=("user_id",),
    replace_on=("user_id",),
)

SONGS = TableSpec(
    "songs",
    (
        Field("song_id", "string", 30, required=True),
        Field("title", "string", 300, required=True),
        Field("artist_id", "string", 30, required=True),
        Field("year", "smallint", required=True),
        Field("duration", "double", required=True),
    ),
    key=("song_id",),
    replace_on=("song_id",),
)

ARTISTS = TableSpec(
    "artists",
    (
        Field("artist_id", "string", 30, required=True),
        Field("name", "string", 300, required=True),
        Field("location", "string", 200),
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
    key=("artist_id",),
    replace_on=("artist_id",),
)

TIME = TableSpec(
    "time",
    (
        Field("start_time", "bigint", required=True),
        Field("hour", "smallint", required=True),
        Field("day", "smallint", required=True),
        Field("week", "smallint", required=True),
        Field("month", "smallint", required=True),
        Field("year", "smallint", required=True),
        Field("weekday", "smallint", required=True),
    ),
    key=("start_time",),
    time_column="start_time",
)

STAGING_LAYER = (STAGING_EVENTS, STAGING_SONGS)
STAR_LAYER = (USERS, SONGS, ARTISTS, TIME, SONGPLAYS)
ALL_TABLES = STAGING_LAYER + STAR_LAYER
LAYERS = {"staging": STAGING_LAYER, "star": STAR_LAYER, "all": ALL_TABLES}

# Number of the batch that wrote the row; null for rows that predate the first batch.
BATCH_NO = Field("batch_no", "int")

# The fact table as written by loads. Unmatched plays keep their title so they can be rematched later.
TITLED_SONGPLAYS = SONGPLAYS.plus(Field("song", "string"))

# Staging events with lineage columns for the source file and line number.
TRACED_EVENTS = STAGING_EVENTS.plus(
    Field("file_path", "string"), Field("line_no", "bigint")
)
