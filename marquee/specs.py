"""Specifications of the seven catalogue dumps and the typed tables built
from them.

Each dump arrives as text: ``\\N`` marks a null, list fields are
comma-joined and flags are ``0``/``1``.  A :class:`Field` says how one raw
column decodes into a typed column; a :class:`TableSpec` groups the fields of
one dump with its key and the informational keys of the typed table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Kinds of decoding applied to a raw text column.
TEXT = "text"            # kept exactly; \N gives null
INT = "int"              # surrounding spaces dropped, optional '-', digits
UINT = "uint"            # digits only, nothing trimmed
UINT_TRIM = "uint_trim"  # surrounding spaces dropped, digits only
FLOAT = "float"          # digits with an optional '.' and digits
FLAG = "flag"            # 1/0/true/false in any case
LIST = "list"            # comma split; '' gives []; an item \N is a null item
LIST_RAW = "list_raw"    # comma split; '' gives []; items kept as text

NUMERIC_KINDS = (INT, UINT, UINT_TRIM, FLOAT)
LIST_KINDS = (LIST, LIST_RAW)


@dataclass(frozen=True)
class Field:
    """One column: its typed name, raw source column, decoding kind and the
    declared width (characters; for lists, the width of each item)."""

    name: str
    source: str
    kind: str = TEXT
    width: int | None = None

    @property
    def spark_type(self) -> str:
        return {
            TEXT: "string", INT: "int", UINT: "int", UINT_TRIM: "int",
            FLOAT: "float", FLAG: "boolean", LIST: "array<string>",
            LIST_RAW: "array<string>",
        }[self.kind]


@dataclass(frozen=True)
class TableSpec:
    """A raw dump and the typed table it loads into."""

    raw_name: str                 # raw dump table, e.g. title_basics
    table: str                    # typed table, e.g. movies
    fields: tuple[Field, ...]
    raw_key: tuple[str, ...]      # raw columns naming one record
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[str, ...] = field(default=())
    header: tuple[str, ...] = ()  # header line of the tab-separated dump

    @property
    def key(self) -> tuple[str, ...]:
        by_source = {f.source: f.name for f in self.fields}
        return tuple(by_source[c] for c in self.raw_key)

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return tuple(f.source for f in self.fields)

    @property
    def ddl(self) -> str:
        cols = [f"{f.name} {f.spark_type}" for f in self.fields]
        return ", ".join(cols + ["snapshot_ts timestamp"])

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)


SNAPSHOT = "snapshot_ts"

# Declared widths of the original typed tables (VARCHAR(n) and the item
# width of ARRAY<VARCHAR(n)>).
ID_WIDTH = 9
TITLES = TableSpec(
    raw_name="title_basics",
    table="movies",
    fields=(
        Field("id", "tconst", TEXT, ID_WIDTH),
        Field("type", "titleType", TEXT, 10),
        Field("primaryTitle", "primaryTitle", TEXT, 100),
        Field("originalTitle", "originalTitle", TEXT, 100),
        Field("isAdult", "isAdult", FLAG),
        Field("startYear", "startYear", INT),
        Field("endYear", "endYear", INT),
        Field("runtimeMinutes", "runtimeMinutes", INT),
        Field("genres", "genres", LIST, 20),
    ),
    raw_key=("tconst",),
    primary_key=("id",),
    header=("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
            "startYear", "endYear", "runtimeMinutes", "genres"),
)

RATINGS = TableSpec(
    raw_name="title_ratings",
    table="ratings",
    fields=(
        Field("id", "tconst", TEXT, ID_WIDTH),
        Field("averageRating", "averageRating", FLOAT),
        Field("numVotes", "numVotes", UINT_TRIM),
    ),
    raw_key=("tconst",),
    foreign_keys=("id -> movies.id",),
    header=("tconst", "averageRating", "numVotes"),
)

PERSONS = TableSpec(
    raw_name="name_basics",
    table="persons",
    fields=(
        Field("id", "nconst", TEXT, ID_WIDTH),
        Field("name", "primaryName", TEXT, 100),
        Field("birthYear", "birthYear", INT),
        Field("deathYear", "deathYear", INT),
        Field("primaryProfession", "primaryProfession", LIST, 20),
        Field("knownForTitles", "knownForTitles", LIST, 20),
    ),
    raw_key=("nconst",),
    primary_key=("id",),
    header=("nconst", "primaryName", "birthYear", "deathYear",
            "primaryProfession", "knownForTitles"),
)

CREW = TableSpec(
    raw_name="title_crew",
    table="crew",
    fields=(
        Field("movie_id", "tconst", TEXT, ID_WIDTH),
        Field("directors", "directors", LIST, 20),
        Field("writers", "writers", LIST, 20),
    ),
    raw_key=("tconst",),
    header=("tconst", "directors", "writers"),
)

PRINCIPALS = TableSpec(
    raw_name="title_principals",
    table="principals",
    fields=(
        Field("movie_id", "tconst", TEXT, ID_WIDTH),
        Field("ordering", "ordering", UINT),
        Field("person_id", "nconst", TEXT, ID_WIDTH),
        Field("category", "category", TEXT, 20),
        Field("job", "job", TEXT, 100),
        Field("characters", "characters", LIST_RAW, 100),
    ),
    raw_key=("tconst", "ordering"),
    header=("tconst", "ordering", "nconst", "category", "job", "characters"),
)

EPISODES = TableSpec(
    raw_name="title_episode",
    table="episodes",
    fields=(
        Field("movie_id", "tconst", TEXT, ID_WIDTH),
        Field("parent_movie", "parentTconst", TEXT, ID_WIDTH),
        Field("seasonNumber", "seasonNumber", INT),
        Field("episodeNumber", "episodeNumber", INT),
    ),
    raw_key=("tconst",),
    header=("tconst", "parentTconst", "seasonNumber", "episodeNumber"),
)

AKAS = TableSpec(
    raw_name="title_akas",
    table="akas",
    fields=(
        Field("movie_id", "titleId", TEXT, ID_WIDTH),
        Field("ordering", "ordering", UINT),
        Field("title", "title", TEXT, 100),
        Field("region", "region", TEXT, 10),
        Field("language", "language", TEXT, 10),
        Field("types", "types", LIST_RAW, 20),
        Field("attributes", "attributes", LIST_RAW, 20),
        Field("isOriginalTitle", "isOriginalTitle", FLAG),
    ),
    raw_key=("titleId", "ordering"),
    header=("titleId", "ordering", "title", "region", "language", "types",
            "attributes", "isOriginalTitle"),
)

ALL_SPECS: tuple[TableSpec, ...] = (
    TITLES, RATINGS, PERSONS, CREW, PRINCIPALS, EPISODES, AKAS)

BY_RAW_NAME = {s.raw_name: s for s in ALL_SPECS}
BY_TABLE = {s.table: s for s in ALL_SPECS}
