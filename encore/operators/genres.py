"""The artist-to-genre dimension and its audits.

Artists referenced by the history and the current rankings form the artist
universe. Those without any stored genre row are missing; their genres come
from the latest landed tag reply for their exact name: the first five tags, in
reply order, lower-cased and deduplicated, or the single genre ``unknown`` for a
reply without tags (which also stops the artist from being looked up again).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore import schemas as S
from encore.functions.scalar import normalize_genre, percent_encode
from encore.sources.landed import EMPTY, ERROR, OK

UNKNOWN = "unknown"
UNASSIGNED = "unassigned"
MAX_TAGS = 5
GENRE_MAX_LEN = S.LENGTH_LIMITS["artist_genres"]["genre"]
ARTIST_ID_MAX_LEN = S.LENGTH_LIMITS["artist_genres"]["artist_id"]


def artist_pairs(*frames: DataFrame) -> DataFrame:
    """Union of (artist_id, artist) pairs of several tables, one distinct step
    at the end, null ids left out."""
    pairs = None
    for df in frames:
        p = df.select("artist_id", "artist")
        pairs = p if pairs is None else pairs.unionByName(p)
    return pairs.where(F.col("artist_id").isNotNull()).distinct()


def artist_universe(history: DataFrame, top_tracks: DataFrame, top_artists: DataFrame) -> DataFrame:
    """Distinct (artist_id, artist) pairs referenced by the history and the
    current rankings; an id seen under two names gives two rows."""
    return artist_pairs(history, top_tracks, top_artists)


def referenced_artist_ids(history: DataFrame, top_tracks: DataFrame,
                          top_artists: DataFrame) -> DataFrame:
    """Distinct non-null artist ids of the history and the current rankings."""
    ids = (history.select("artist_id").unionByName(top_tracks.select("artist_id"))
           .unionByName(top_artists.select("artist_id")))
    return ids.where(F.col("artist_id").isNotNull()).distinct()


def artists_missing_genres(universe: DataFrame, genres: DataFrame) -> DataFrame:
    """Universe pairs whose id has no genre row at all ('unknown' counts as a row)."""
    stored = genres.select("artist_id").where(F.col("artist_id").isNotNull())
    return universe.join(stored, "artist_id", "left_anti").select("artist_id", "artist")


def latest_tag_replies(tag_responses: DataFrame) -> DataFrame:
    """Per exact artist name, the latest usable tag reply (greatest poll time,
    then landing time). A null payload and an error reply are usable answers
    without tags; malformed replies are ignored."""
    usable = tag_responses.where(F.col("kind").isin(EMPTY, OK, ERROR))
    return usable.groupBy("artist").agg(
        F.max_by(F.col("doc.toptags.tag.name"),
                 F.struct("polled_at", "landed_at")).alias("tags"))


def tags_to_genres(replies: DataFrame, subject: str = "artist") -> DataFrame:
    """Genre rows of tag replies: the first five tag names, lower-cased with no
    trimming, deduplicated keeping the first; ``unknown`` when there are none.
    ``genre_rank`` is the 1-based position after deduplication."""
    kept = F.array_distinct(F.transform(F.slice(F.coalesce(F.col("tags"), F.array()), 1, MAX_TAGS),
                                        normalize_genre))
    kept = F.filter(kept, lambda g: g.isNotNull())
    genres = F.when(F.size(kept) > 0, kept).otherwise(F.array(F.lit(UNKNOWN)))
    return replies.select(subject, F.posexplode(genres).alias("pos", "genre")).select(
        subject, "genre", (F.col("pos") + 1).cast("int").alias("genre_rank"))


def genres_from_tags(tag_responses: DataFrame) -> DataFrame:
    """Genre rows that the latest usable reply for each artist name yields."""
    return tags_to_genres(latest_tag_replies(tag_responses))


def enrich_genres(missing: DataFrame, name_genres: DataFrame) -> DataFrame:
    """New genre rows for missing artists, by exact name. Different ids sharing
    a name both get its genres; when one id's two names give one genre the
    smallest name is kept; genres and artists whose text is over the length limit are
    left out (such an artist stays among the missing ones)."""
    rows = (missing.join(name_genres.select("artist", "genre"), "artist")
            .where((F.length("genre") <= GENRE_MAX_LEN) & (F.length("artist_id") <= ARTIST_ID_MAX_LEN)))
    return rows.groupBy("artist_id", "genre").agg(F.min("artist").alias("artist")).select(
        "artist_id", "artist", "genre")


def tag_lookup_requests(missing: DataFrame, tag_responses: DataFrame) -> DataFrame:
    """Missing artists whose exact name has no usable tag reply yet (a name
    with only malformed replies stays pending), with the name percent-encoded
    for the tag API's query string."""
    answered = tag_responses.where(F.col("kind").isin(EMPTY, OK, ERROR)).select("artist")
    pending = missing.join(answered, "artist", "left_anti")
    return pending.select("artist_id", "artist", percent_encode(F.col("artist")).alias("encoded_artist"))


def orphan_genre_artists(genres: DataFrame, referenced_ids: DataFrame) -> DataFrame:
    """Stored (artist_id, artist) pairs whose id nothing references any more."""
    pairs = genres.select("artist_id", "artist").distinct()
    return pairs.join(referenced_ids.where(F.col("artist_id").isNotNull()), "artist_id", "left_anti")


def orphan_genre_artists_strict(genres: DataFrame, referenced: DataFrame) -> DataFrame:
    """The orphan report with SQL ``NOT IN`` null semantics: one null referenced
    id empties it. The null test is an uncorrelated ``EXISTS`` that Spark runs
    once as a scalar subquery; the id exclusion stays a plain anti-join."""
    orphans = orphan_genre_artists(genres, referenced)
    has_null = referenced.where(F.col("artist_id").isNull())
    return orphans.where(~has_null.exists())


def genre_counts(genres: DataFrame) -> DataFrame:
    """Number of stored genres per (artist_id, artist); a null name is a group."""
    return genres.groupBy("artist_id", "artist").agg(F.count(F.lit(1)).alias("genre_count"))


def single_genre_artists(genres: DataFrame) -> DataFrame:
    """Artists stored with exactly one genre, joined back on the id alone (so
    an id stored under two names can fan out, as the stored audit does)."""
    singles = genre_counts(genres).where(F.col("genre_count") == 1)
    return (genres.select("artist_id", "genre").join(singles, "artist_id")
            .select("genre", "artist_id", "artist", "genre_count"))


def genre_listening_share(history: DataFrame, genres: DataFrame) -> DataFrame:
    """How each listener's plays spread over genres. A play counts once for each
    genre of its artist, or under 'unassigned' when the artist has none.

    Plays are first counted per (listener, artist); only those counts meet the
    genre rows, so a heavily played artist costs one row per listener, not one
    per play.
    """
    per_artist = (history.where(F.col("artist_id").isNotNull())
                  .groupBy("account_id", "artist_id").agg(F.count(F.lit(1)).alias("n")))
    g = genres.select("artist_id", "genre").where(F.col("artist_id").isNotNull()).distinct()
    joined = per_artist.join(g, "artist_id", "left").withColumn(
        "genre", F.coalesce(F.col("genre"), F.lit(UNASSIGNED)))
    counts = joined.groupBy("account_id", "genre").agg(F.sum("n").alias("n_plays"))
    totals = per_artist.groupBy("account_id").agg(F.sum("n").alias("_total"))
    return (counts.join(totals, "account_id")
            .select("account_id", "genre", "n_plays", (F.col("n_plays") / F.col("_total")).alias("share")))


def artist_name_conflicts(*pair_frames: DataFrame) -> DataFrame:
    """Artist ids seen under two or more distinct names (exact text), with the
    names sorted by code point."""
    pairs = None
    for df in pair_frames:
        p = df.select("artist_id", "artist")
        pairs = p if pairs is None else pairs.unionByName(p)
    pairs = pairs.where(F.col("artist_id").isNotNull() & F.col("artist").isNotNull()).distinct()
    return (pairs.groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("artist")).alias("names"))
            .where(F.col("n_names") >= 2))


def artist_plays(history: DataFrame) -> DataFrame:
    """Plays (n) of each artist by each listener."""
    return (history.where(F.col("artist_id").isNotNull())
            .groupBy("account_id", "artist_id").agg(F.count(F.lit(1)).alias("n")))


def genre_scores(plays: DataFrame, genres: DataFrame, targets: DataFrame) -> DataFrame:
    """How well each genre suits each of ``targets`` (artist_id), judged by what else
    their listeners play: (artist_id, genre, score).

    Each listener has a genre profile: plays per genre over artists with known (not
    'unknown') genres. A genre's score is the sum, over the target's listeners, of
    their plays of the target times the genre's share in their other such plays. A
    target's own stored genres are taken out of every profile first, so they never
    speak for themselves.

    A profile is one row with a map over the genre vocabulary. A listener who plays very
    many artists thus has many rows on one side of the join only, which Spark splits."""
    known = genres.where(F.col("genre") != UNKNOWN).select("artist_id", "genre").distinct()
    profile = (plays.join(known, "artist_id").groupBy("account_id", "genre").agg(F.sum("n").alias("plays"))
               .groupBy("account_id").agg(F.collect_list(F.struct("genre", "plays")).alias("profile"),
                                          F.sum("plays").alias("total")))
    own = known.groupBy("artist_id").agg(F.collect_set("genre").alias("own"))
    rows = (plays.join(targets.select("artist_id").distinct(), "artist_id").join(own, "artist_id", "left")
            .withColumn("own", F.coalesce("own", F.array().cast("array<string>")))
            .join(profile, "account_id")
            .select("artist_id", "n", "own", (F.col("total") - F.col("n") * F.size("own")).alias("others"),
                    F.inline("profile")))
    plays_of_others = F.col("plays") - F.when(F.array_contains("own", F.col("genre")), F.col("n")).otherwise(0)
    return (rows.withColumn("plays", plays_of_others).where("plays > 0")
            .groupBy("artist_id", "genre").agg(F.sum(F.col("n") * F.col("plays") / F.col("others")).alias("score")))


def genre_guess(history: DataFrame, genres: DataFrame, targets: DataFrame, top_n: int = 3) -> DataFrame:
    """The ``top_n`` best genres for each of ``targets`` (artist_id, artist) by
    ``genre_scores``. ``score`` is a genre's share in the scores of all genres."""
    scores = genre_scores(artist_plays(history), genres, targets)
    of_artist = Window.partitionBy("artist_id")
    top = (scores.withColumn("score", F.col("score") / F.sum("score").over(of_artist))
           .withColumn("rank", F.row_number().over(of_artist.orderBy(F.round("score", 9).desc(), "genre")))
           .where(F.col("rank") <= top_n))
    names = targets.groupBy("artist_id").agg(F.min("artist").alias("artist"))
    return top.join(names, "artist_id").select("artist_id", "artist", "genre", "rank", "score")


def genre_guess_check(history: DataFrame, genres: DataFrame) -> DataFrame:
    """Guesses for artists whose genres are stored, made as if they were not: the best
    genre, whether it is one of theirs (hit), and whether always guessing the genre that
    most artists have would be right (common_hit). Artists who share no listener with
    another artist of known genres are left out."""
    known = genres.where(F.col("genre") != UNKNOWN).select("artist_id", "genre").distinct()
    scores = genre_scores(artist_plays(history), genres, known)
    guesses = scores.groupBy("artist_id").agg(
        F.min_by("genre", F.struct(-F.round("score", 9), F.col("genre"))).alias("guess"))
    common = (known.groupBy("genre").agg(F.count(F.lit(1)).alias("k"))
              .agg(F.min_by("genre", F.struct(-F.col("k"), F.col("genre"))).alias("common")))
    stored = known.groupBy("artist_id").agg(F.collect_set("genre").alias("own"))
    return guesses.join(stored, "artist_id").select(
        "artist_id", "guess", F.array_contains("own", F.col("guess")).alias("hit"),
        F.array_contains("own", common.scalar()).alias("common_hit"))
