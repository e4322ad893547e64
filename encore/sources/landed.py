"""Landed API responses: one row per response, the body kept as JSON text.

A collector lands every response of the music and tag APIs with an envelope
(landing id, subject, poll and landing times) and the raw body in ``payload``.
``Landing`` reads those tables with declared schemas and parses each payload
once, with a payload schema that names only the fields the jobs use.

Every parsed response gets a ``kind``:

* ``empty``     - null payload: the API answered with no content;
* ``ok``        - a JSON object without an ``error`` field;
* ``error``     - a JSON object with a top-level ``error`` field;
* ``malformed`` - text that is not one JSON object (truncated, a bare value, empty,
  an object followed by other text).

A field of another type than declared is null; the rest of its response stays.

Malformed and error responses never reach a built table (the tag API's error
reply is the exception: it is a valid answer with no tags).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas as S

EMPTY, OK, ERROR, MALFORMED = "empty", "ok", "error", "malformed"

# Enough of any payload to classify it: malformed text fails to parse whatever
# fields are declared, and an error body has a top-level ``error`` field.
CLASSIFY_ONLY = S.struct(("error", S.S))


def as_text(kind: T.DataType) -> T.DataType:
    """``kind`` with text in place of every number and boolean."""
    if isinstance(kind, T.StructType):
        return S.struct(*[(f.name, as_text(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(as_text(kind.elementType))
    return T.StringType()


def parse_payload(df: DataFrame, table: str, payload: str = "payload",
                  classify_only: bool = False, fields: T.StructType | None = None) -> DataFrame:
    """Add ``doc`` (the parsed payload), ``kind`` and ``status`` (the HTTP-like
    status of an error body) to landed rows of ``table``. With ``classify_only``
    the payload is parsed for its kind and status alone, which is all the
    quarantine needs; ``fields`` names further fields to parse in that case."""
    schema = S.PAYLOADS[table]
    if classify_only:
        schema = T.StructType([*CLASSIFY_ONLY.fields, *(fields.fields if fields else [])])
    # In brackets, text is an array of one object exactly when it is one object. The
    # parser skips what follows the closing bracket, so the text must end its object.
    # Values are read as text and cast one by one: a wrong one is null by itself.
    whole = F.rtrim(F.translate(payload, "\t\r\n", "   ")).endswith("}")
    objects = F.from_json(F.when(whole, F.concat(F.lit("["), F.col(payload), F.lit("]"))),
                          T.ArrayType(as_text(schema)))
    doc = F.transform(F.array(objects), lambda found: F.struct(
        F.when(F.size(found) == 1, F.get(found, F.lit(0)).try_cast(schema)).alias("doc")))
    # The parse goes through a one-row generator so that it runs exactly once
    # per response: a plain column would be inlined by the optimizer into every
    # filter and projection that reads it, parsing the same text many times.
    parsed = df.select("*", F.inline(doc))
    kind = (F.when(F.col(payload).isNull(), F.lit(EMPTY))
            .when(F.col("doc").isNull(), F.lit(MALFORMED))
            .when(F.col("doc.error").isNotNull(), F.lit(ERROR))
            .otherwise(F.lit(OK)))
    status = F.when(F.col("kind") == ERROR,
                    F.get_json_object(F.col("doc.error"), "$.status").try_cast("int"))
    return parsed.withColumn("kind", kind).withColumn("status", status)


def is_usable(table: str) -> Column:
    """Responses a job may use: empty answers and JSON objects without an
    error; for the tag API an error reply also counts, as an answer with no tags."""
    kinds = [EMPTY, OK, ERROR] if table == "tag_responses" else [EMPTY, OK]
    return F.col("kind").isin(kinds)


def latest_response(responses: DataFrame, table: str) -> DataFrame:
    """Which usable response of each account has the greatest ``polled_at``: account_id,
    polled_at and response_id (the lowest of those polled at one time)."""
    best = F.max_by("response_id", F.struct("polled_at", -F.col("response_id")))
    return (responses.where(is_usable(table)).groupBy("account_id")
            .agg(F.max("polled_at").alias("polled_at"), best.alias("response_id")))


def parse_chosen(landed: DataFrame, chosen: DataFrame, table: str) -> DataFrame:
    """The landed responses whose response_id is in ``chosen``, one copy of each, parsed. Of
    an archive of polls a job mostly needs the latest few, so they are chosen by a light
    parse and only they get the full one."""
    picked = landed.join(chosen.select("response_id"), "response_id", "left_semi").dropDuplicates(["response_id"])
    return parse_payload(picked.select(*landed.columns), table)


class Landing:
    """The landed tables of one landing folder.

    ``folder`` holds one Parquet table per landed feed, named after the feed
    (``play_polls.parquet`` or a ``play_polls`` directory of Parquet files), plus
    the stored ``known_genres`` seed. An absent table reads as empty, but a folder
    without any landed table is an error.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str | None:
        """Where ``table`` lies, if the folder has it."""
        return next(filter(self._exists, (f"{self.folder}/{table}.parquet", f"{self.folder}/{table}")), None)

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    def _read(self, table: str, schema) -> DataFrame:
        path = self.path(table)
        if path is None:
            if not any(map(self.path, S.LANDED_TABLES)):
                raise FileNotFoundError(f"no landed table in {self.folder}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def envelope(self, table: str) -> DataFrame:
        """Raw landed rows of ``table`` with the declared envelope schema."""
        return self._read(table, S.LANDED_TABLES[table][0])

    def responses(self, table: str) -> DataFrame:
        """Landed rows of ``table`` with the payload parsed and classified."""
        return parse_payload(self.envelope(table), table)

    def classified(self, table: str, fields: T.StructType | None = None) -> DataFrame:
        """Landed rows of ``table`` with only their kind and error status, and ``fields`` if
        any (a light parse)."""
        return parse_payload(self.envelope(table), table, classify_only=True, fields=fields)

    def chosen(self, table: str, ids: DataFrame) -> DataFrame:
        """The responses with the given response_ids, parsed (see ``parse_chosen``)."""
        return parse_chosen(self.envelope(table), ids, table)

    def usable(self, table: str) -> DataFrame:
        """Parsed responses a job may use (see ``is_usable``)."""
        return self.responses(table).where(is_usable(table))

    def known_genres(self) -> DataFrame:
        """The stored artist-to-genre seed."""
        return self._read("known_genres", S.GENRE_SEED)

    def play_archive(self) -> DataFrame:
        """Plays from the data exports that listeners asked for."""
        return self._read("play_archive", S.PLAY_ARCHIVE)
