"""Names that differ by a few characters.

Two names match when at most a fifth of the longer one's characters have to be edited.
If the longer name is cut into one more piece than edits are allowed, at least one piece
is left whole and stands in the shorter name too, moved by no more characters than were
inserted or deleted. So both sides list such pieces, only names with a common piece
meet, and the edit distance decides. No matching pair is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import Stages

# One edit is allowed for so many characters of the longer name.
CHARACTERS_PER_EDIT = 5
# Longer names list their pieces without place and length: there are few such names, and
# the places where a piece may stand grow with the cube of the length.
LONGEST_PLACED = 40


def _piece_bounds(names: DataFrame) -> DataFrame:
    """Add piece numbers ``i`` with ``start`` and ``size`` for names of length ``l``."""
    pieces = f"(l div {CHARACTERS_PER_EDIT} + 1)"
    return (names.withColumn("i", F.expr(f"explode(sequence(0L, {pieces} - 1))"))
            .withColumn("start", F.expr(f"i * l div {pieces}"))
            .withColumn("size", F.expr(f"(i + 1) * l div {pieces} - start")))


def pieces_of_longer(names: DataFrame) -> DataFrame:
    """The pieces (l, i, piece) into which each ``name`` is cut as the longer one of a pair."""
    cut = _piece_bounds(names.withColumn("l", F.length("name").cast("long")))
    placed = F.col("l") <= LONGEST_PLACED
    return cut.select("name", F.when(placed, F.col("l")).otherwise(-1).alias("l"), F.when(placed, F.col("i")).otherwise(-1).alias("i"),
                      F.expr("substring(name, int(start + 1), int(size))").alias("piece"))


def pieces_of_shorter(names: DataFrame) -> DataFrame:
    """Where pieces of a longer or equally long name may stand in each ``name``."""
    sized = names.withColumn("n", F.length("name").cast("long"))
    longest = f"n * {CHARACTERS_PER_EDIT} div {CHARACTERS_PER_EDIT - 1}"
    placed = _piece_bounds(sized.where(f"n <= {LONGEST_PLACED}")
                           .withColumn("l", F.expr(f"explode(sequence(n, least({longest}, {LONGEST_PLACED}L)))")))
    # Of the allowed edits, l - n are deletions; the others shift a piece by one for every two.
    spare = f"((l div {CHARACTERS_PER_EDIT} - (l - n)) div 2)"
    placed = (placed.withColumn("at", F.expr(f"explode(sequence(start - (l - n) - {spare}, start + {spare}))"))
              .where("at >= 0 and at + size <= n"))
    anywhere = (sized.where(f"{longest} > {LONGEST_PLACED}")
                .withColumn("size", F.explode(F.array(F.lit(CHARACTERS_PER_EDIT - 1), F.lit(CHARACTERS_PER_EDIT))))
                .withColumn("at", F.expr("explode(sequence(0L, n - size))"))
                .withColumns({"l": F.lit(-1), "i": F.lit(-1)}))
    piece = F.expr("substring(name, int(at + 1), int(size))").alias("piece")
    return placed.select("name", "l", "i", piece).union(anywhere.select("name", "l", "i", piece)).distinct()


def near_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of matching names (a, b, edits) of two tables with distinct, non-null
    names (name). Equal names have 0 edits; names under five characters match only those."""
    def meet(longer: DataFrame, shorter: DataFrame, longer_as: str, shorter_as: str) -> DataFrame:
        return (pieces_of_longer(longer).withColumnRenamed("name", longer_as)
                .join(pieces_of_shorter(shorter).withColumnRenamed("name", shorter_as), ["l", "i", "piece"]).select("a", "b"))
    pairs = meet(left, right, "a", "b").union(meet(right, left, "b", "a"))
    allowed = F.floor(F.greatest(F.length("a"), F.length("b")) / CHARACTERS_PER_EDIT).cast("int")
    return (pairs.where(F.abs(F.length("a") - F.length("b")) <= allowed).distinct()
            .withColumn("edits", F.levenshtein("a", "b")).where(F.col("edits") <= allowed))


def near_artist_names(pending: DataFrame, name_genres: DataFrame, stages: Stages) -> DataFrame:
    """Answered tag lookups whose name nearly equals that of a ``pending`` artist
    (artist_id, artist): (artist_id, artist, answered_name, edits).

    ``name_genres`` (artist, genre) holds the genres of answered names; names known only
    as 'unknown' are no help. Letter case and outer blanks do not count as edits.
    Artists without a name match nothing. Both lists of names are kept in ``stages``,
    because several steps read them."""
    compared = F.lower(F.trim("artist")).alias("name")
    pending = stages.materialize(pending.where("artist is not null").select("artist_id", "artist", compared).distinct(), "pending")
    answered = stages.materialize(name_genres.where("genre <> 'unknown' and artist is not null")
                                  .select(F.col("artist").alias("answered_name"), compared).distinct(), "answered")
    near = near_names(pending.select("name").distinct(), answered.select("name").distinct())
    return (near.join(pending.withColumnRenamed("name", "a"), "a").join(answered.withColumnRenamed("name", "b"), "b")
            .select("artist_id", "artist", "answered_name", "edits"))
