"""Raw JSON song documents.

A song document is one file holding a JSON array of song objects whose keys
are the analytics fields prefixed ``get_``.  Documents are handled as a
DataFrame of ``(doc_path, modified_at, content)``: one row per file, read
whole, so that a bad file can be recognised and reported on its own instead
of poisoning the rows of a multi-line JSON scan.

Parsing always uses the declared schema, never inference.  Each document is
parsed once into an array of semi-structured values (Spark's VARIANT type),
which keeps every value's JSON type; a field then takes its value only when
that type fits the declared one, so a value of the wrong JSON type (a quoted
year, a number where text belongs) becomes NULL for that field only.  ``{}``
is an all-NULL song; bare ``NaN`` is NaN.  A file that is not one complete
JSON array gives no songs and is reported as corrupt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake import schema
from songlake.session import cut_lineage

DOC_COLUMNS = ("doc_path", "modified_at", "content")

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
_ANALYTICS = [f for f in schema.FIELDS if not f.heavy]

# JSON value types (as named by schema_of_variant) accepted for each
# declared kind: integers for int, any number for double, text for string,
# and arrays whose elements all have such a type (or no elements at all).
_INTS = "TINYINT|SMALLINT|INT|BIGINT"
_NUMBERS = _INTS + r"|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\)"
_ACCEPTED = {
    "string": "^STRING$",
    "int": f"^({_INTS})$",
    "double": f"^({_NUMBERS})$",
    "array<string>": "^ARRAY<(STRING|VOID)>$",
    "array<int>": f"^ARRAY<({_INTS}|VOID)>$",
    "array<double>": f"^ARRAY<({_NUMBERS}|VOID)>$",
    "array<array<double>>": f"^ARRAY<(ARRAY<({_NUMBERS}|VOID)>|VOID)>$",
}


def read_song_docs(spark: SparkSession, path: str, glob: str = "*.json", recursive: bool = True) -> DataFrame:
    """Read a folder of JSON song files as ``(doc_path, modified_at, content)``.

    Each file is one row (``wholetext``); its path and modification time come
    from the file metadata.  Only names matching ``glob`` are read.
    """
    return (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", str(recursive).lower())
        .option("pathGlobFilter", glob)
        .load(path)
        .select(
            F.col("_metadata.file_path").alias("doc_path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("value").alias("content"),
        )
    )


def read_song_json(
    spark: SparkSession, path: str, infer: bool = False, lines: bool = False, glob: str = "*.json"
) -> DataFrame:
    """Songs from a folder of JSON song files, under their bare field names.

    Default: each file is one JSON array of songs, read with the declared
    schema, with ``source_file``/``song_idx`` lineage; files that are not a
    whole array give no songs (see :func:`quarantined_docs`).
    ``lines=True`` reads JSON Lines (one song object per line), typed the
    same way; a line has no position, so ``song_idx`` is NULL.
    ``infer=True`` lets Spark infer the schema from the data instead and
    keeps the names as found; it costs an extra pass over all input.
    """
    if infer:
        return (
            spark.read.option("multiLine", str(not lines).lower())
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true")
            .json(path)
        )
    if lines:
        text = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(path)
        element = F.from_json(F.col("value"), "variant", _JSON_OPTIONS)
        song = text.where(F.trim("value") != "").select(
            _song(element).alias("song"), F.col("_metadata.file_path").alias("source_file")
        )
        return song.select(
            *[F.col("song").getField(f.legacy_name).alias(f.name) for f in _ANALYTICS],
            "source_file",
            F.lit(None).cast("int").alias("song_idx"),
        )
    return songs_from_docs(read_song_docs(spark, path, glob))


def _elements(content: Column) -> Column:
    """The document's elements as VARIANT values; NULL unless the content is
    one complete JSON array.

    The parser stops at the end of the first value.  Inside brackets of our
    own it has to read on to the end of the file, so a second array or any
    text after the first one shows."""
    wrapped = F.from_json(F.concat(F.lit("["), content, F.lit("]")), "array<array<variant>>", _JSON_OPTIONS)
    whole = content.rlike(r"^\s*\[") & content.rlike(r"\]\s*$") & (F.size(wrapped) == 1)
    return F.when(whole, F.element_at(wrapped, 1))


def _field(element: Column, f: schema.Field) -> Column:
    """The element's value for ``f`` when its JSON type fits, else NULL."""
    path = f"$.{f.legacy_name}"
    kind = F.schema_of_variant(F.variant_get(element, path, "variant"))
    return F.when(kind.rlike(_ACCEPTED[f.kind]), F.try_variant_get(element, path, f.kind))


def _song(element: Column) -> Column:
    return F.struct(*[_field(element, f).alias(f.legacy_name) for f in _ANALYTICS])


def _incomplete(element: Column) -> Column:
    """An element lacking one of the keys, or holding a value of the wrong
    JSON type.  JSON null and bare NaN are not faults."""
    fault = F.lit(False)
    for f in _ANALYTICS:
        raw = F.variant_get(element, f"$.{f.legacy_name}", "variant")
        fault = fault | raw.isNull() | (~F.is_variant_null(raw) & _field(element, f).isNull())
    return fault


def parse_docs(docs: DataFrame) -> DataFrame:
    """Add ``elements`` (the document's elements as VARIANT values, NULL when
    corrupt) and ``status``.

    status is ``corrupt`` when the content is not one complete JSON array,
    ``empty`` for ``[]`` and ``ok`` otherwise.  Typing happens later, per
    field, so only the fields a job reads are ever converted.
    """
    elements = _elements(F.col("content"))
    return docs.withColumn("elements", elements).withColumn(
        "status",
        F.when(F.col("elements").isNull(), F.lit("corrupt"))
        .when(F.size("elements") == 0, F.lit("empty"))
        .otherwise(F.lit("ok")),
    )


def with_parsed_songs(docs: DataFrame) -> DataFrame:
    """Add ``songs`` (the typed songs as one array, NULL when corrupt) and
    ``status`` (see :func:`parse_docs`)."""
    return parse_docs(docs).withColumn("songs", F.transform("elements", _song)).drop("elements")


def _parsed(docs: DataFrame) -> DataFrame:
    return docs if "elements" in docs.columns else parse_docs(docs)


def songs_from_docs(docs: DataFrame, keep_legacy_names: bool = False) -> DataFrame:
    """One typed row per element of every readable document.

    Lineage: ``source_file`` is the document path and ``song_idx`` the 0-based
    element position.  Corrupt documents contribute nothing.  Column order is
    the 40 analytics fields, then the lineage columns.  ``docs`` may already
    be parsed (:func:`parse_docs`), so one parse can feed several outputs.
    Each field is typed as its own column, so a job that reads three fields
    converts only those three.
    """
    parsed = _parsed(docs).where(F.col("status") == "ok")
    exploded = parsed.select(
        F.col("doc_path").alias("source_file"),
        F.posexplode("elements").alias("song_idx", "element"),
    )
    fields = [
        _field(F.col("element"), f).alias(f.legacy_name if keep_legacy_names else f.name) for f in _ANALYTICS
    ]
    return exploded.select(*fields, "source_file", F.col("song_idx").cast("int").alias("song_idx"))


def quarantined_docs(docs: DataFrame) -> DataFrame:
    """Documents that give no songs because they are not one whole JSON array."""
    return (
        _parsed(docs)
        .where(F.col("status") == "corrupt")
        .select("doc_path", "modified_at", F.lit("not one complete JSON array").alias("reason"))
    )


def validate_docs(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-document parse status, song count and incomplete songs.

    Columns: doc_path, modified_at, status, n_songs, n_incomplete, digest
    (SHA-256 of the content, used to find exact re-uploads), then the
    columns named in ``keep``, passed through.
    """
    parsed = parse_docs(docs)
    corrupt = F.col("status") == "corrupt"
    return parsed.select(
        "doc_path",
        "modified_at",
        "status",
        F.when(~corrupt, F.size("elements")).cast("int").alias("n_songs"),
        F.when(~corrupt, F.size(F.filter("elements", _incomplete))).cast("int").alias("n_incomplete"),
        F.sha2("content", 256).alias("digest"),
        *keep,
    )


def doc_validation_report(docs: DataFrame) -> DataFrame:
    """Validation report with exact re-uploads flagged.

    duplicate_of: among files with byte-identical content, the one that comes
    first by (modified_at, doc_path), when that is another, earlier file.
    Identical files are found by content digest; the first file of each digest
    is found with a partial aggregate, so even one hugely repeated document
    (say ``[]``) never lands whole in one task.
    """
    checked = validate_docs(docs)
    digests = docs.select("modified_at", "doc_path", F.sha2("content", 256).alias("digest"))
    first = digests.groupBy("digest").agg(
        F.min(F.struct("modified_at", "doc_path")).getField("doc_path").alias("first_path")
    )
    # Stored first, so that the join can split a digest that many files share.
    first = cut_lineage(first)
    return (
        checked.join(first, "digest", "left")
        .select(
            "doc_path",
            "status",
            "n_songs",
            "n_incomplete",
            F.when(F.col("first_path") != F.col("doc_path"), F.col("first_path")).alias("duplicate_of"),
        )
    )
