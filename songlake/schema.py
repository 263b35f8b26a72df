"""The song field table and everything derived from it.

A song carries 54 fields in three storage groups (metadata, analysis and
musicbrainz).  Three profiles are in use:

* ``full``      - all 54 fields, including the per-segment analysis arrays;
* ``analytics`` - 40 fields: the 33 scalars plus 7 light arrays, the shape of
  the exported JSON documents and of the ``songs`` table;
* ``summary``   - the 33 scalars only.

Any profile may also carry the lineage columns ``source_file`` (container
path) and ``song_idx`` (0-based position of the song in that container).

Everything else in the package - schemas, defaults, ``get_`` aliases, byte
widths, group membership - is generated from :data:`FIELDS`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "string", "int", "double", "array<string>", ...
    group: str  # "metadata", "analysis" or "musicbrainz"
    width: int | None = None  # stored byte width of a string (or of each element)
    heavy: bool = False  # dropped by the analytics profile

    @property
    def is_array(self) -> bool:
        return self.kind.startswith("array")

    @property
    def spark_type(self) -> T.DataType:
        return _TYPES[self.kind]

    @property
    def legacy_name(self) -> str:
        return "get_" + self.name


_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "array<string>": T.ArrayType(T.StringType()),
    "array<int>": T.ArrayType(T.IntegerType()),
    "array<double>": T.ArrayType(T.DoubleType()),
    "array<array<double>>": T.ArrayType(T.ArrayType(T.DoubleType())),
}

_M, _A, _B = "metadata", "analysis", "musicbrainz"

# The 54 song fields, in the column order of the songs table.  Widths are the
# stored byte widths of the fixed-width string columns (32-byte ids, 40-byte
# MusicBrainz ids, 1024-byte free text; 20 bytes per similar-artist id and
# 256 bytes per term or tag).
FIELDS: tuple[Field, ...] = (
    Field("track_id", "string", _A, 32),
    Field("song_id", "string", _M, 32),
    Field("artist_id", "string", _M, 32),
    Field("artist_mbid", "string", _M, 40),
    Field("artist_location", "string", _M, 1024),
    Field("artist_name", "string", _M, 1024),
    Field("release", "string", _M, 1024),
    Field("title", "string", _M, 1024),
    Field("audio_md5", "string", _A, 32),
    Field("artist_playmeid", "int", _M),
    Field("artist_7digitalid", "int", _M),
    Field("release_7digitalid", "int", _M),
    Field("track_7digitalid", "int", _M),
    Field("analysis_sample_rate", "int", _A),
    Field("key", "int", _A),
    Field("mode", "int", _A),
    Field("time_signature", "int", _A),
    Field("year", "int", _B),
    Field("artist_familiarity", "double", _M),
    Field("artist_hotttnesss", "double", _M),
    Field("artist_latitude", "double", _M),
    Field("artist_longitude", "double", _M),
    Field("song_hotttnesss", "double", _M),
    Field("danceability", "double", _A),
    Field("duration", "double", _A),
    Field("end_of_fade_in", "double", _A),
    Field("energy", "double", _A),
    Field("key_confidence", "double", _A),
    Field("loudness", "double", _A),
    Field("mode_confidence", "double", _A),
    Field("start_of_fade_out", "double", _A),
    Field("tempo", "double", _A),
    Field("time_signature_confidence", "double", _A),
    Field("similar_artists", "array<string>", _M, 20),
    Field("artist_terms", "array<string>", _M, 256),
    Field("artist_terms_freq", "array<double>", _M),
    Field("artist_terms_weight", "array<double>", _M),
    Field("artist_mbtags", "array<string>", _B, 256),
    Field("artist_mbtags_count", "array<int>", _B),
    Field("sections_confidence", "array<double>", _A),
    Field("segments_start", "array<double>", _A, heavy=True),
    Field("segments_confidence", "array<double>", _A, heavy=True),
    Field("segments_pitches", "array<array<double>>", _A, heavy=True),
    Field("segments_timbre", "array<array<double>>", _A, heavy=True),
    Field("segments_loudness_max", "array<double>", _A, heavy=True),
    Field("segments_loudness_max_time", "array<double>", _A, heavy=True),
    Field("segments_loudness_start", "array<double>", _A, heavy=True),
    Field("sections_start", "array<double>", _A, heavy=True),
    Field("beats_start", "array<double>", _A, heavy=True),
    Field("beats_confidence", "array<double>", _A, heavy=True),
    Field("bars_start", "array<double>", _A, heavy=True),
    Field("bars_confidence", "array<double>", _A, heavy=True),
    Field("tatums_start", "array<double>", _A, heavy=True),
    Field("tatums_confidence", "array<double>", _A, heavy=True),
)

BY_NAME: dict[str, Field] = {f.name: f for f in FIELDS}

LINEAGE = ("source_file", "song_idx")
LINEAGE_FIELDS = (
    T.StructField("source_file", T.StringType()),
    T.StructField("song_idx", T.IntegerType()),
)

PROFILES: dict[str, tuple[str, ...]] = {
    "full": tuple(f.name for f in FIELDS),
    "analytics": tuple(f.name for f in FIELDS if not f.heavy),
    "summary": tuple(f.name for f in FIELDS if not f.is_array),
}

SCALARS: tuple[str, ...] = PROFILES["summary"]
ARRAYS: tuple[str, ...] = tuple(n for n in PROFILES["analytics"] if BY_NAME[n].is_array)
HEAVY: tuple[str, ...] = tuple(f.name for f in FIELDS if f.heavy)
NUMERIC_SCALARS: tuple[str, ...] = tuple(
    n for n in SCALARS if BY_NAME[n].kind in ("int", "double")
)


def profile_fields(profile: str) -> tuple[str, ...]:
    try:
        return PROFILES[profile]
    except KeyError:
        raise ValueError(f"unknown profile {profile!r}; use one of {sorted(PROFILES)}") from None


def song_schema(profile: str = "analytics", lineage: bool = True, legacy_names: bool = False) -> T.StructType:
    """The declared Spark schema of a song row in ``profile``."""
    fields = [
        T.StructField(BY_NAME[n].legacy_name if legacy_names else n, BY_NAME[n].spark_type)
        for n in profile_fields(profile)
    ]
    if lineage:
        fields.extend(LINEAGE_FIELDS)
    return T.StructType(fields)


def json_song_schema(profile: str = "analytics") -> T.StructType:
    """Schema of one element of an exported JSON document (``get_`` keys)."""
    return song_schema(profile, lineage=False, legacy_names=True)


def group_fields(group: str, profile: str = "analytics") -> tuple[str, ...]:
    return tuple(n for n in profile_fields(profile) if BY_NAME[n].group == group)


def canonical_name(name: str) -> str:
    """Field name without the legacy ``get_`` prefix; raises on unknown names."""
    bare = name[4:] if name.startswith("get_") else name
    if bare not in BY_NAME:
        raise ValueError(f"unknown song field {name!r}")
    return bare
