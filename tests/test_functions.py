"""Foreign-id parsing on the id shapes found in entity tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from songlake.functions import foreign_id_int, foreign_id_text

CASES = [
    # value, any-space id, 7digital-only id, third token as text
    ("7digital:track:42", 42, 42, "42"),
    ("playme:artist:7", 7, -1, "7"),
    (None, -1, -1, ""),
    ("", -1, -1, ""),
    ("7digital:track", -1, -1, ""),
    ("7digital:track:x", -1, -1, "x"),
    ("7digital:track:2147483648", -1, -1, "2147483648"),
    ("7digital:track:12:13", 12, 12, "12"),
    ("musicbrainz:artist:", -1, -1, ""),
]


def test_foreign_ids(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "v string")
    got = df.select(
        foreign_id_int("v").alias("any"),
        foreign_id_int("v", space="7digital").alias("seven"),
        foreign_id_text(F.col("v")).alias("text"),
    ).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in CASES]
