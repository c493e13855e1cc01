"""Listening analytics over the track catalogue, listener accounts and plays.

The pipeline profiles and cleans the catalogue and the accounts, enriches every play with track
and listener attributes into one play fact, and summarises the fact per track, genre, listener
and country, with leader boards and short insight sentences on top.

Scale notes.  The fact is a left join of the play table (the largest input) with two
dimensions.  No join is hinted: adaptive execution turns a join into a broadcast when the
dimension's runtime size is under the broadcast threshold and otherwise keeps a sort-merge join,
splitting the partitions of the hot track and the shared account (skew join).  Summaries
aggregate map-side first, so the hot track reaches the final aggregation as one partial row per
task.  Medians for filling are exact and distributed (``tidewater.operators.quantiles``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import (
    age_group,
    clip,
    complete_listen,
    count_pieces,
    days_between,
    listen_percentage,
    popularity_category,
    ratio,
)
from tidewater.operators.ordering import top_k
from tidewater.operators.quantiles import null_safe_join
from tidewater.session import with_small_tasks
from tidewater.sources.tables import read_table

# Numeric catalogue columns that are median-filled, and the text columns filled with 'unknown'.
NUMERIC_TRACK_COLUMNS = [
    "popularity", "duration_ms", "danceability", "energy", "loudness", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo",
]
TEXT_TRACK_COLUMNS = ["track_name", "artists", "album_name", "track_genre"]
TRACK_COLUMNS = [
    "track_id", "track_name", "artists", "album_name", "track_genre", "popularity",
    "duration_ms", "explicit", "danceability", "energy", "loudness", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo",
]
MIN_DURATION_MS, MAX_DURATION_MS = 30_000, 600_000
MIN_AGE, MAX_AGE = 13, 100
COMPLETE_THRESHOLD = 85.0


# ---------------------------------------------------------------- cleaning and features

def impute_median(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace nulls in each column by the column's exact median; columns become double.

    The medians are exact and computed without gathering a column into one task; they form
    one row, attached with a broadcast of that single row.
    """
    from tidewater.operators.quantiles import median_row

    medians = median_row(df, columns, prefix="__m_")
    out = df.crossJoin(F.broadcast(medians))
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"__m_{c}")))
    return out.drop(*[f"__m_{c}" for c in columns])


def impute_constant(df: DataFrame, columns: list[str], value="unknown") -> DataFrame:
    """Replace nulls in the given columns by a constant."""
    return df.fillna({c: value for c in columns})


def clean_songs(tracks: DataFrame, numeric: list[str] | None = None) -> DataFrame:
    """Median-fill numbers, fill missing text with 'unknown', bound durations to 30 s..10 min."""
    out = impute_median(tracks, numeric or NUMERIC_TRACK_COLUMNS)
    out = impute_constant(out, TEXT_TRACK_COLUMNS)
    out = out.withColumn("duration_ms", clip("duration_ms", float(MIN_DURATION_MS),
                                             float(MAX_DURATION_MS)))
    return out.select(*TRACK_COLUMNS)


def clean_users(listeners: DataFrame) -> DataFrame:
    """Upper-case country codes and bound ages to 13..100; nulls stay null."""
    return listeners.select(
        "user_id", "user_name",
        F.upper("user_country").alias("user_country"),
        clip("user_age", MIN_AGE, MAX_AGE).cast("int").alias("user_age"),
        "created_at",
    )


def song_features(tracks: DataFrame) -> DataFrame:
    """Length in minutes, popularity band and number of credited artists, on raw values."""
    return tracks.select(
        "track_id", "track_genre",
        (F.col("duration_ms") / F.lit(60000.0)).alias("duration_min"),
        popularity_category("popularity").alias("popularity_category"),
        count_pieces("artists", ",").cast("int").alias("artist_count"),
    )


def user_features(listeners: DataFrame, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Age band and whole days since account creation as of a fixed instant."""
    return listeners.select(
        "user_id",
        age_group("user_age").alias("age_group"),
        days_between("created_at", F.lit(as_of).cast("timestamp_ntz")).cast("long")
        .alias("account_age_days"),
    )


def drop_incomplete_listeners(listeners: DataFrame) -> DataFrame:
    """Listener rows with both country and age present."""
    return listeners.dropna(subset=["user_country", "user_age"])


# ---------------------------------------------------------------- the play fact

def enriched_plays(plays: DataFrame, tracks: DataFrame, listeners: DataFrame) -> DataFrame:
    """Raw plays with track and listener attributes and how much of the track was heard.

    Left joins on ``user_id`` and ``track_id``: a key listed twice multiplies the play and a
    missing key gives nulls.  Tracks come last, so that their long texts aren't moved between the
    joins and equal ones are written next to each other.
    """
    track_cols = tracks.select("track_id", "track_name", "artists", "track_genre", "popularity",
                               "duration_ms")
    user_cols = listeners.select("user_id", "user_name", "user_age", "user_country")
    fact = (plays.select("user_id", "track_id", "listen_time", "listened_ms")
            .join(user_cols, "user_id", "left")
            .join(track_cols, "track_id", "left"))
    pct = listen_percentage("listened_ms", "duration_ms")
    return fact.select(
        "user_id", "track_id", "listen_time", "listened_ms", "track_name", "artists",
        "track_genre", "popularity", "duration_ms", "user_name", "user_age", "user_country",
        pct.alias("listen_percentage"),
        complete_listen(pct, COMPLETE_THRESHOLD).alias("complete_listen"),
    )


def fact_from_clean(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """The play fact from already cleaned tracks and listeners, joined as in ``enriched_plays``."""
    songs = songs.select("track_id", "track_name", "artists", "track_genre", "popularity",
                         "duration_ms")
    users = users.select("user_id", "user_name", "user_age", "user_country")
    fact = (plays.select("user_id", "track_id", "listen_time", "listened_ms")
            .join(users, "user_id", "left")
            .join(songs, "track_id", "left"))
    pct = listen_percentage("listened_ms", "duration_ms")
    return fact.select(
        "user_id", "track_id", "listen_time", "listened_ms", "track_name", "artists",
        "track_genre", "popularity", "duration_ms",
        popularity_category("popularity").alias("popularity_category"),
        "user_name", "user_age", "user_country",
        age_group("user_age").alias("age_group"),
        pct.alias("listen_percentage"),
        complete_listen(pct, COMPLETE_THRESHOLD).alias("complete_listen"),
    )


def play_fact(plays: DataFrame, tracks: DataFrame, listeners: DataFrame) -> DataFrame:
    """The cleaned play fact every summary is computed from."""
    songs = clean_songs(tracks, numeric=["popularity", "duration_ms"])
    return fact_from_clean(plays, songs, clean_users(listeners))


def _completion_rate() -> F.Column:
    return F.avg(F.col("complete_listen").cast("double"))


# ---------------------------------------------------------------- summaries

def smallest_values(df: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Smallest non-null value of each column per key, as ``{output: input}``.

    ``min`` over strings cannot use a hash-aggregation buffer, so the rows are first reduced
    to their distinct (key, values) combinations with a hash aggregate and only that small
    set goes through the sort-based minimum.
    """
    combos = df.select(key, *columns.values()).distinct()
    return combos.groupBy(key).agg(*[F.min(src).alias(out) for out, src in columns.items()])


def beside_equals(df: DataFrame, key: str, value: str, parts: int) -> DataFrame:
    """The rows, those with equal key and value in one partition and those of a key in few.

    A new column ``part`` numbers a key's ``parts``, which are cut by value.  Values can be counted per
    key and part where they are, and a key then has few partial results however many tasks there are.
    """
    return df.withColumn("part", F.pmod(F.hash(value), F.lit(parts))).repartition(key, "part")


def distinct_per_key(df: DataFrame, key: str, value: str, name: str, parts: int) -> DataFrame:
    """Number of distinct non-null values per key, as column ``name``."""
    counts = (beside_equals(df.select(key, value), key, value, parts)
              .groupBy(key, "part").agg(F.count_distinct(value).alias("n")))
    return counts.groupBy(key).agg(F.sum("n").alias(name))


def track_stats(fact: DataFrame, songs: DataFrame | None = None, plays: DataFrame | None = None
                ) -> DataFrame:
    """Per-track reach, completion and engagement = mean share x completion x ln(1 + plays).

    Names come from the cleaned ``songs`` and listeners from the ``plays`` behind the fact if given,
    which saves reading the fact again.
    """
    heard = fact.select("track_id", "user_country", "listen_percentage", "complete_listen")
    per_part = beside_equals(heard, "track_id", "user_country", parts=8).groupBy("track_id", "part").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("listen_percentage").alias("percentages"),
        F.count("listen_percentage").alias("measured"),
        F.count_if("complete_listen").alias("complete"),
        F.count_distinct("user_country").alias("countries"),
    )
    measures = per_part.groupBy("track_id").agg(
        F.sum("plays").alias("stream_count"),
        ratio(F.sum("percentages"), F.sum("measured")).alias("avg_listen_percentage"),
        ratio(F.sum("complete"), F.sum("plays")).alias("complete_listen_rate"),
        F.sum("countries").alias("countries_reached"),
    )
    listeners = distinct_per_key(fact if plays is None else plays, "track_id", "user_id",
                                 "unique_listeners", parts=32)
    measures = null_safe_join(measures, listeners, ["track_id"])
    names = smallest_values(fact if songs is None else songs, "track_id", {"track_name": "track_name",
                                               "artists": "artists", "genre": "track_genre"})
    agg = measures.join(names, "track_id", "left")
    return agg.select(
        "track_id", "track_name", "artists", "genre", "stream_count", "unique_listeners",
        "avg_listen_percentage", "complete_listen_rate", "countries_reached",
        (F.col("avg_listen_percentage") * F.col("complete_listen_rate")
         * F.log1p(F.col("stream_count").cast("double"))).alias("engagement_score"))


def genre_stats(fact: DataFrame) -> DataFrame:
    """Per-genre plays, distinct tracks and listeners, play-weighted popularity, completion."""
    return fact.filter(F.col("track_genre").isNotNull()).groupBy("track_genre").agg(
        F.count(F.lit(1)).alias("total_streams"),
        F.count_distinct("track_id").alias("unique_tracks"),
        F.count_distinct("user_id").alias("unique_listeners"),
        F.avg("popularity").alias("avg_popularity"),
        F.avg("listen_percentage").alias("avg_listen_percentage"),
        _completion_rate().alias("complete_listen_rate"),
    )


def user_stats(fact: DataFrame, users: DataFrame | None = None, plays: DataFrame | None = None
               ) -> DataFrame:
    """Per-listener activity, variety, completion and favourite genre (ties alphabetical).

    Names come from the cleaned ``users`` and tracks from the ``plays`` behind the fact if given,
    which saves reading the fact again.
    """
    accounts = fact if users is None else users.withColumn("age_group", age_group("user_age"))
    heard = fact.select("user_id", "track_genre", "user_age", "listen_percentage", "complete_listen")
    per_genre = beside_equals(heard, "user_id", "track_genre", parts=8).groupBy(
        "user_id", "part", "track_genre").agg(
        F.min("user_age").alias("age"),
        F.count(F.lit(1)).alias("plays"),
        F.sum("listen_percentage").alias("percentages"),
        F.count("listen_percentage").alias("measured"),
        F.count_if("complete_listen").alias("complete"),
    )
    most_played = F.when(F.col("user_id").isNotNull() & F.col("track_genre").isNotNull(),
                         F.struct(-F.col("plays"), "track_genre"))
    per_part = per_genre.groupBy("user_id", "part").agg(
        F.min("age").alias("age"),
        *[F.sum(c).alias(c) for c in ("plays", "percentages", "measured", "complete")],
        F.count("track_genre").alias("genres"),
        F.min(most_played).alias("favorite"),
    )
    measures = per_part.groupBy("user_id").agg(
        F.min("age").alias("age"),
        F.sum("plays").alias("stream_count"),
        F.sum("genres").alias("unique_genres"),
        ratio(F.sum("percentages"), F.sum("measured")).alias("avg_listen_percentage"),
        ratio(F.sum("complete"), F.sum("plays")).alias("complete_listen_rate"),
        F.min("favorite").getField("track_genre").alias("favorite_genre"),
    )
    tracks = distinct_per_key(fact if plays is None else plays, "user_id", "track_id", "unique_tracks",
                              parts=8)
    measures = null_safe_join(measures, tracks, ["user_id"])
    names = smallest_values(accounts, "user_id", {"user_name": "user_name",
                                              "age_group": "age_group",
                                              "country": "user_country"})
    return measures.join(names, "user_id", "left").select(
        "user_id", "user_name", "age", "age_group", "country", "stream_count",
        "unique_tracks", "unique_genres", "avg_listen_percentage", "complete_listen_rate",
        "favorite_genre", ratio("unique_genres", "stream_count").alias("genre_diversity"))


def country_stats(fact: DataFrame) -> DataFrame:
    """Per-country listeners, plays, plays per listener, mean listen share and top genre."""
    agg = fact.filter(F.col("user_country").isNotNull()).groupBy("user_country").agg(
        F.count_distinct("user_id").alias("user_count"),
        F.count(F.lit(1)).alias("total_streams"),
        F.avg("listen_percentage").alias("avg_listen_percentage"),
    )
    top = top_category_per_group(fact, "user_country", "track_genre").select(
        "user_country", "top_genre")
    return agg.join(top, "user_country", "left").select(
        "user_country", "user_count", "total_streams",
        ratio("total_streams", "user_count").alias("avg_streams_per_user"),
        "avg_listen_percentage", "top_genre",
    )


def overall_engagement(fact: DataFrame) -> DataFrame:
    """Mean share of a track heard and percentage of complete listens, in one row."""
    return fact.agg(
        F.avg("listen_percentage").alias("avg_listen_percentage"),
        (F.avg(F.col("complete_listen").cast("double")) * 100.0).alias("complete_listen_pct"),
    )


def top_category_per_group(df: DataFrame, key: str, category: str,
                           count_name: str = "plays") -> DataFrame:
    """Most frequent non-null category per non-null key; ties go to the smallest category.

    Two aggregations: rows per (key, category), then the best pair per key, picked with
    ``min`` over ``(-count, category)`` so no group is ever sorted or collected.
    """
    counts = (df.filter(F.col(key).isNotNull() & F.col(category).isNotNull())
              .groupBy(key, category).agg(F.count(F.lit(1)).alias("__n")))
    best = counts.groupBy(key).agg(
        F.min(F.struct((-F.col("__n")).alias("neg"), F.col(category).alias("cat"))).alias("b"))
    return best.select(key, F.col("b.cat").alias(f"top_{category}" if category != "track_genre"
                                                 else "top_genre"),
                       (-F.col("b.neg")).alias(count_name))


def top_genre_per_age_group(fact: DataFrame) -> DataFrame:
    return top_category_per_group(fact, "age_group", "track_genre", "plays")


def listening_leaders(tracks_summary: DataFrame, genres_summary: DataFrame,
                      countries_summary: DataFrame) -> DataFrame:
    """Ten tracks by engagement, five genres by plays and the one country with most plays."""
    boards = [
        (tracks_summary, "track", "track_id", "engagement_score", 10),
        (genres_summary, "genre", "track_genre", "total_streams", 5),
        (countries_summary, "country", "user_country", "total_streams", 1),
    ]
    parts = []
    for df, board, name, value, k in boards:
        ranked = top_k(df.select(F.col(name).alias("name"), F.col(value).cast("double")
                                 .alias("value")),
                       [F.col("value").desc_nulls_last(), F.col("name").asc_nulls_last()], k)
        parts.append(ranked.select(F.lit(board).alias("board"), "rank", "name", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def listening_insights(fact: DataFrame, tracks_summary: DataFrame, genres_summary: DataFrame,
                       countries_summary: DataFrame) -> DataFrame:
    """Short insight sentences by category, built from the summaries."""
    top_track = top_k(tracks_summary, [F.col("engagement_score").desc_nulls_last(),
                                       F.col("track_id").asc()], 1).select(
        F.lit("Top Performing Tracks").alias("category"),
        F.format_string("The top performing track is '%s' by %s with %d streams and %d unique "
                        "listeners.", "track_name", "artists", "stream_count",
                        "unique_listeners").alias("insight"))
    top_genre = top_k(genres_summary, [F.col("total_streams").desc(),
                                       F.col("track_genre").asc()], 1).select(
        F.lit("Popular Genres").alias("category"),
        F.format_string("The most streamed genre is '%s' with %d streams across %d tracks.",
                        "track_genre", "total_streams", "unique_tracks").alias("insight"))
    engagement = overall_engagement(fact).select(
        F.lit("User Engagement").alias("category"),
        F.format_string("Users listen to %.1f%% of tracks on average, with %.1f%% of streams "
                        "being complete listens (>85%% of track).", "avg_listen_percentage",
                        "complete_listen_pct").alias("insight"))
    ages = top_genre_per_age_group(fact).select(
        F.lit("Age Demographics").alias("category"),
        F.format_string("The '%s' age group prefers the '%s' genre.", "age_group",
                        "top_genre").alias("insight"))
    country = top_k(countries_summary, [F.col("total_streams").desc(),
                                        F.col("user_country").asc()], 1).select(
        F.lit("Geographic Trends").alias("category"),
        F.format_string("Users from %s are the most active with %d streams, averaging %.1f "
                        "streams per user.", "user_country", "total_streams",
                        "avg_streams_per_user").alias("insight"))
    out = top_track
    for part in (top_genre, engagement, ages, country):
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- catalogue and play queries

def youngest_listeners(listeners: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` youngest distinct listener rows by stated age, then id."""
    rows = listeners.filter(F.col("user_age").isNotNull()).distinct()
    ranked = top_k(rows, [F.col("user_age").asc(), F.col("user_id").asc(),
                          F.col("user_name").asc_nulls_first(),
                          F.col("user_country").asc_nulls_first(),
                          F.col("created_at").asc_nulls_first()], n)
    return ranked.select("rank", "user_id", "user_name", "user_age", "user_country")


def random_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of ``n`` distinct rows.

    Each distinct row gets a pseudo-random key hashed from the seed and all its values; the
    ``n`` smallest keys are taken by a distributed top-k.  The choice depends only on the
    rows and the seed, never on partitioning or input order.
    """
    cols = df.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    ranked = df.distinct().withColumn("__k", key)
    return (ranked.orderBy(F.col("__k"), *[F.col(c).asc_nulls_first() for c in cols])
            .limit(n).drop("__k"))


def random_listeners(listeners: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    return random_rows(listeners, n, seed)


def extreme_keys(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys of the smallest and the largest non-null value; ties go to the smallest key."""
    stats = df.filter(F.col(value).isNotNull()).agg(
        F.min(F.struct(F.col(value).alias("v"), F.col(key).alias("k"))).alias("lo"),
        F.min(F.struct((-F.col(value)).alias("v"), F.col(key).alias("k"))).alias("hi"),
    )
    lo = stats.select(F.lit("min").alias("which"), F.col("lo.k").alias(key),
                      F.col("lo.v").alias(value))
    hi = stats.select(F.lit("max").alias("which"), F.col("hi.k").alias(key),
                      (-F.col("hi.v")).alias(value))
    return lo.unionByName(hi).filter(F.col(key).isNotNull())


def extreme_duration_tracks(tracks: DataFrame) -> DataFrame:
    return extreme_keys(tracks, "track_id", "duration_ms")


def tracks_in_both_years(plays: DataFrame, first: int = 2023, second: int = 2024) -> DataFrame:
    """Track ids played at least once in each of two calendar years."""
    start = F.lit(f"{first}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{second + 1}-01-01 00:00:00").cast("timestamp_ntz")
    year = F.year("listen_time")
    return (plays.filter((F.col("listen_time") >= start) & (F.col("listen_time") < end))
            .groupBy("track_id")
            .agg(F.max((year == first).cast("int")).alias("a"),
                 F.max((year == second).cast("int")).alias("b"))
            .filter((F.col("a") == 1) & (F.col("b") == 1))
            .select("track_id"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of one column, compared exactly."""
    return df.select(column).filter(F.col(column).isNotNull()).distinct()


def monthly_plays_pivot(plays: DataFrame) -> DataFrame:
    """Plays per calendar month as rows, one column per year; absent cells are null."""
    counted = plays.select(F.month("listen_time").alias("month"),
                           F.year("listen_time").alias("year"))
    years = [r[0] for r in counted.select("year").distinct().orderBy("year").collect()]
    return (counted.groupBy("month").pivot("year", years).agg(F.count(F.lit(1)))
            .withColumnsRenamed({str(y): str(y) for y in years})
            .select(F.col("month").cast("int").alias("month"),
                    *[F.col(str(y)).cast("long").alias(str(y)) for y in years]))


def artist_stats(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per credited artist: plays, distinct listeners, distinct tracks and completion share.

    Plays of unknown tracks drop out, and a track listed twice counts once; each non-empty comma-separated name of the track's artists gets the
    play.  Completion uses the raw catalogue duration.
    """
    catalogue = tracks.groupBy("track_id").agg(F.min("artists").alias("artists"),
                                               F.min("duration_ms").alias("duration_ms"))
    credited = (plays.select("user_id", "track_id", "listened_ms")
                .join(catalogue, "track_id", "inner")
                .select("user_id", "track_id",
                        complete_listen(listen_percentage("listened_ms", "duration_ms"))
                        .alias("complete_listen"),
                        F.explode(F.split("artists", ",", -1)).alias("artist"))
                .filter(F.col("artist") != ""))
    return credited.groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("unique_listeners"),
        F.count_distinct("track_id").alias("tracks"),
        _completion_rate().alias("complete_listen_rate"))


def late_play_share(plays: DataFrame) -> DataFrame:
    """Per delivery day: plays delivered, plays delivered on a later day than they were
    listened to, their share, and the largest delay in days."""
    delivered = F.to_date("ingested_at")
    delay = F.datediff(delivered, F.to_date("listen_time"))
    return (plays.select(delivered.alias("delivery_date"), delay.alias("__delay"))
            .groupBy("delivery_date").agg(
                F.count(F.lit(1)).alias("plays"),
                F.count_if(F.col("__delay") > 0).alias("late_plays"),
                ratio(F.count_if(F.col("__delay") > 0), F.count(F.lit(1))).alias("late_share"),
                F.max("__delay").cast("int").alias("max_delay_days")))


def monthly_retention(plays: DataFrame) -> DataFrame:
    """Per calendar month: active listeners, those also active the month before, listeners in
    their first month, and retention (retained over the previous month's active listeners,
    null when the previous month had none).

    Plays are reduced to distinct (listener, month) pairs first, so a heavy account is one
    row per month; retention is an equi-join of those pairs with themselves shifted by a
    month.
    """
    active = (plays.select("user_id", F.trunc(F.to_date("listen_time"), "month").alias("month"))
              .filter(F.col("month").isNotNull()).distinct())
    per_month = active.groupBy("month").agg(F.count(F.lit(1)).alias("active_listeners"))
    shifted = active.select("user_id", F.add_months("month", 1).alias("month"))
    retained = (active.join(shifted, ["user_id", "month"])
                .groupBy("month").agg(F.count(F.lit(1)).alias("retained_listeners")))
    first = (active.groupBy("user_id").agg(F.min("month").alias("month"))
             .groupBy("month").agg(F.count(F.lit(1)).alias("new_listeners")))
    previous = per_month.select(F.add_months("month", 1).alias("month"),
                                F.col("active_listeners").alias("__prev"))
    return (per_month.join(retained, "month", "left").join(first, "month", "left")
            .join(previous, "month", "left")
            .select("month", "active_listeners",
                    F.coalesce("retained_listeners", F.lit(0)).alias("retained_listeners"),
                    F.coalesce("new_listeners", F.lit(0)).alias("new_listeners"),
                    F.when(F.col("__prev").isNotNull(),
                           ratio(F.coalesce("retained_listeners", F.lit(0)), "__prev"))
                    .alias("retention_rate")))


# ---------------------------------------------------------------- the whole pipeline

def profile_report(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-column profile (type, non-null and null counts) and the duplicate-row count."""
    from tidewater.operators.profiling import duplicate_count, null_counts, table_profile

    columns = table_profile(df).join(null_counts(df), "column_name")
    return columns, duplicate_count(df)


def run_listening_pipeline(spark: SparkSession, plays: DataFrame, tracks: DataFrame,
                           listeners: DataFrame, out_dir: str) -> DataFrame:
    """Profile, clean, enrich, summarise and write every output under ``out_dir``.

    The cleaned tables and the play fact are written once and read back, so the four
    summaries and the insights reuse the written fact instead of recomputing the joins.
    ``out_dir`` must not hold these outputs yet.  Returns the written fact.
    """
    import os

    def out(name: str) -> str:
        return os.path.join(out_dir, name)

    for name, df in (("tracks", tracks), ("listeners", listeners), ("plays", plays)):
        columns, duplicates = profile_report(df)
        columns.write.parquet(out(f"profile/{name}/columns"))
        duplicates.write.parquet(out(f"profile/{name}/duplicates"))
    clean_songs(tracks).write.parquet(out("clean_songs"))
    clean_users(listeners).write.parquet(out("clean_users"))
    songs = spark.read.parquet(out("clean_songs"))
    users = spark.read.parquet(out("clean_users"))
    fact_from_clean(plays, songs, users).write.parquet(out("fact"))
    fact = spark.read.parquet(out("fact"))
    summaries = {"track_stats": track_stats(fact, songs), "genre_stats": genre_stats(fact),
                 "user_stats": user_stats(fact, users), "country_stats": country_stats(fact)}
    for name, df in summaries.items():
        df.write.parquet(out(name))
    written = {name: spark.read.parquet(out(name)) for name in summaries}
    listening_insights(fact, written["track_stats"], written["genre_stats"],
                       written["country_stats"]).write.parquet(out("insights"))
    return fact


def artist_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return artist_stats(read_table(spark, base, "plays"), read_table(spark, base, "tracks"))


def late_play_share_job(spark: SparkSession, base: str) -> DataFrame:
    return late_play_share(read_table(spark, base, "plays"))


def monthly_retention_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_retention(read_table(spark, base, "plays"))


def listening_analytics_job(spark: SparkSession, base: str) -> DataFrame:
    from tidewater.session import work_dir

    plays, tracks, listeners = _inputs(spark, base)
    return run_listening_pipeline(plays.sparkSession, plays, tracks, listeners,
                                  work_dir(spark, "listening_analytics"))


# ---------------------------------------------------------------- jobs on a table folder

def _inputs(spark: SparkSession, base: str):
    spark = with_small_tasks(spark, partitions=1000)
    return (read_table(spark, base, "plays"), read_table(spark, base, "tracks"),
            read_table(spark, base, "listeners"))


def fact_job(spark: SparkSession, base: str) -> DataFrame:
    plays, tracks, listeners = _inputs(spark, base)
    return play_fact(plays, tracks, listeners)


def clean_songs_job(spark, base):
    return clean_songs(read_table(spark, base, "tracks"))


def clean_users_job(spark, base):
    return clean_users(read_table(spark, base, "listeners"))


def song_features_job(spark, base):
    return song_features(read_table(spark, base, "tracks"))


def user_features_job(spark, base):
    return user_features(read_table(spark, base, "listeners"))


def drop_incomplete_listeners_job(spark, base):
    return drop_incomplete_listeners(read_table(spark, base, "listeners"))


def enriched_plays_job(spark, base):
    plays, tracks, listeners = _inputs(spark, base)
    return enriched_plays(plays, tracks, listeners)


def track_stats_job(spark, base):
    plays, tracks, listeners = _inputs(spark, base)
    return track_stats(play_fact(plays, tracks, listeners), impute_constant(tracks, TEXT_TRACK_COLUMNS), plays)


def genre_stats_job(spark, base):
    return genre_stats(fact_job(spark, base))


def user_stats_job(spark, base):
    plays, tracks, listeners = _inputs(spark, base)
    return user_stats(play_fact(plays, tracks, listeners), clean_users(listeners), plays)


def country_stats_job(spark, base):
    return country_stats(fact_job(spark, base))


def overall_engagement_job(spark, base):
    return overall_engagement(fact_job(spark, base))


def top_genre_per_age_group_job(spark, base):
    return top_genre_per_age_group(fact_job(spark, base))


def shared_fact(spark: SparkSession, base: str) -> DataFrame:
    """The play fact computed once and kept in the shared checkpoint folder, for jobs that
    build several summaries from it, so the joins and the median fill run once (a reliable
    checkpoint: a lost executor does not force them to run again)."""
    from tidewater.session import checkpoint_root

    checkpoint_root(spark)
    return fact_job(spark, base).checkpoint(eager=True)


def listening_leaders_job(spark, base):
    fact = shared_fact(spark, base)
    return listening_leaders(track_stats(fact), genre_stats(fact), country_stats(fact))


def listening_insights_job(spark, base):
    fact = shared_fact(spark, base)
    return listening_insights(fact, track_stats(fact), genre_stats(fact), country_stats(fact))


def youngest_listeners_job(spark, base):
    return youngest_listeners(read_table(spark, base, "listeners"))


def random_listeners_job(spark, base):
    return random_listeners(read_table(spark, base, "listeners"))


def extreme_duration_tracks_job(spark, base):
    return extreme_duration_tracks(read_table(spark, base, "tracks"))


def tracks_in_both_years_job(spark, base):
    return tracks_in_both_years(read_table(spark, base, "plays"))


def distinct_genres_job(spark, base):
    return distinct_values(read_table(spark, base, "tracks"), "track_genre")


def monthly_plays_pivot_job(spark, base):
    return monthly_plays_pivot(read_table(spark, base, "plays"))


# ---------------------------------------------------------------- the same results in SQL

def _clean_tracks_sql() -> str:
    medians = ", ".join(f"MEDIAN({c}::DOUBLE) AS m_{c}" for c in NUMERIC_TRACK_COLUMNS)
    cols = []
    for c in TRACK_COLUMNS:
        if c in TEXT_TRACK_COLUMNS:
            cols.append(f"COALESCE(t.{c}, 'unknown') AS {c}")
        elif c == "duration_ms":
            d = "COALESCE(t.duration_ms::DOUBLE, m.m_duration_ms)"
            cols.append(f"CASE WHEN {d} < 30000 THEN 30000.0 WHEN {d} > 600000 THEN 600000.0 "
                        f"ELSE {d} END AS duration_ms")
        elif c in NUMERIC_TRACK_COLUMNS:
            cols.append(f"COALESCE(t.{c}::DOUBLE, m.m_{c}) AS {c}")
        else:
            cols.append(f"t.{c}")
    return (f"SELECT {', '.join(cols)} FROM tracks t, (SELECT {medians} FROM tracks) m")


def _bins_sql(x: str, edges, labels) -> str:
    parts = " ".join(f"WHEN {x} > {lo} AND {x} <= {hi} THEN '{lab}'"
                     for lo, hi, lab in zip(edges[:-1], edges[1:], labels))
    return f"CASE {parts} END"


CLEAN_SONGS_SQL = _clean_tracks_sql()

CLEAN_USERS_SQL = """
SELECT user_id, user_name, UPPER(user_country) AS user_country,
       CASE WHEN user_age < 13 THEN 13 WHEN user_age > 100 THEN 100 ELSE user_age END::INTEGER
         AS user_age,
       created_at
FROM listeners
"""

SONG_FEATURES_SQL = f"""
SELECT track_id, track_genre, duration_ms / 60000.0 AS duration_min,
       {_bins_sql('popularity', [0, 25, 50, 75, 100], ['Low', 'Medium', 'High', 'Very High'])}
         AS popularity_category,
       CASE WHEN artists IS NULL THEN 0 ELSE len(string_split(artists, ',')) END::INTEGER
         AS artist_count
FROM tracks
"""

USER_FEATURES_SQL = f"""
SELECT user_id,
       {_bins_sql('user_age', [0, 18, 25, 35, 50, 100],
                  ['Under 18', '18-24', '25-34', '35-49', '50+'])} AS age_group,
       FLOOR((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(created_at))
             / 86400000000)::BIGINT AS account_age_days
FROM listeners
"""

DROP_INCOMPLETE_LISTENERS_SQL = """
SELECT * FROM listeners WHERE user_country IS NOT NULL AND user_age IS NOT NULL
"""

_PCT = ("CASE WHEN d.duration_ms IS NULL OR d.duration_ms = 0 OR p.listened_ms IS NULL "
        "THEN NULL WHEN p.listened_ms::DOUBLE / d.duration_ms * 100 > 100 THEN 100.0 "
        "ELSE p.listened_ms::DOUBLE / d.duration_ms * 100 END")

ENRICHED_PLAYS_SQL = f"""
SELECT p.user_id, p.track_id, p.listen_time, p.listened_ms, d.track_name, d.artists,
       d.track_genre, d.popularity, d.duration_ms, u.user_name, u.user_age, u.user_country,
       {_PCT} AS listen_percentage,
       COALESCE({_PCT} > 85, FALSE) AS complete_listen
FROM plays p LEFT JOIN tracks d ON p.track_id = d.track_id
LEFT JOIN listeners u ON p.user_id = u.user_id
"""

FACT_SQL = f"""
WITH d AS ({CLEAN_SONGS_SQL}), u AS ({CLEAN_USERS_SQL})
SELECT p.user_id, p.track_id, p.listen_time, p.listened_ms, d.track_name, d.artists,
       d.track_genre, d.popularity, d.duration_ms,
       {_bins_sql('d.popularity', [0, 25, 50, 75, 100], ['Low', 'Medium', 'High', 'Very High'])}
         AS popularity_category,
       u.user_name, u.user_age, u.user_country,
       {_bins_sql('u.user_age', [0, 18, 25, 35, 50, 100],
                  ['Under 18', '18-24', '25-34', '35-49', '50+'])} AS age_group,
       {_PCT} AS listen_percentage,
       COALESCE({_PCT} > 85, FALSE) AS complete_listen
FROM plays p LEFT JOIN d ON p.track_id = d.track_id LEFT JOIN u ON p.user_id = u.user_id
"""


def _top_per(key: str, filter_sql: str = "") -> str:
    return f"""(SELECT {key}, track_genre AS top_genre, n FROM (
        SELECT {key}, track_genre, COUNT(*) AS n,
               ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY COUNT(*) DESC, track_genre) AS rk
        FROM f WHERE track_genre IS NOT NULL AND {key} IS NOT NULL {filter_sql}
        GROUP BY {key}, track_genre) x WHERE rk = 1)"""


TRACK_STATS_SQL = f"""
WITH f AS ({FACT_SQL})
SELECT track_id, MIN(track_name) AS track_name, MIN(artists) AS artists,
       MIN(track_genre) AS genre, COUNT(*) AS stream_count,
       COUNT(DISTINCT user_id) AS unique_listeners,
       AVG(listen_percentage) AS avg_listen_percentage,
       AVG(complete_listen::DOUBLE) AS complete_listen_rate,
       COUNT(DISTINCT user_country) AS countries_reached,
       AVG(listen_percentage) * AVG(complete_listen::DOUBLE) * LN(1 + COUNT(*))
         AS engagement_score
FROM f GROUP BY track_id
"""

GENRE_STATS_SQL = f"""
WITH f AS ({FACT_SQL})
SELECT track_genre, COUNT(*) AS total_streams, COUNT(DISTINCT track_id) AS unique_tracks,
       COUNT(DISTINCT user_id) AS unique_listeners, AVG(popularity) AS avg_popularity,
       AVG(listen_percentage) AS avg_listen_percentage,
       AVG(complete_listen::DOUBLE) AS complete_listen_rate
FROM f WHERE track_genre IS NOT NULL GROUP BY track_genre
"""

USER_STATS_SQL = f"""
WITH f AS ({FACT_SQL}), fav AS {_top_per('user_id')}
SELECT f.user_id, MIN(user_name) AS user_name, MIN(user_age) AS age,
       MIN(age_group) AS age_group, MIN(user_country) AS country, COUNT(*) AS stream_count,
       COUNT(DISTINCT track_id) AS unique_tracks, COUNT(DISTINCT track_genre) AS unique_genres,
       AVG(listen_percentage) AS avg_listen_percentage,
       AVG(complete_listen::DOUBLE) AS complete_listen_rate,
       MIN(fav.top_genre) AS favorite_genre,
       COUNT(DISTINCT track_genre) / COUNT(*) AS genre_diversity
FROM f LEFT JOIN fav ON f.user_id = fav.user_id GROUP BY f.user_id
"""

COUNTRY_STATS_SQL = f"""
WITH f AS ({FACT_SQL}), top AS {_top_per('user_country')}
SELECT f.user_country, COUNT(DISTINCT user_id) AS user_count, COUNT(*) AS total_streams,
       COUNT(*) / COUNT(DISTINCT user_id) AS avg_streams_per_user,
       AVG(listen_percentage) AS avg_listen_percentage, MIN(top.top_genre) AS top_genre
FROM f LEFT JOIN top ON f.user_country = top.user_country
WHERE f.user_country IS NOT NULL GROUP BY f.user_country
"""

OVERALL_ENGAGEMENT_SQL = f"""
WITH f AS ({FACT_SQL})
SELECT AVG(listen_percentage) AS avg_listen_percentage,
       AVG(complete_listen::DOUBLE) * 100 AS complete_listen_pct
FROM f
"""

TOP_GENRE_PER_AGE_GROUP_SQL = f"""
WITH f AS ({FACT_SQL})
SELECT age_group, top_genre, n AS plays FROM {_top_per('age_group')} t
"""

YOUNGEST_LISTENERS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY user_age, user_id)::INTEGER AS rank, user_id, user_name,
       user_age, user_country
FROM (SELECT DISTINCT * FROM listeners WHERE user_age IS NOT NULL) l
ORDER BY user_age, user_id LIMIT 10
"""

EXTREME_DURATION_TRACKS_SQL = """
SELECT * FROM (
  (SELECT 'min' AS which, track_id, duration_ms FROM tracks WHERE duration_ms IS NOT NULL
   ORDER BY duration_ms, track_id LIMIT 1)
  UNION ALL
  (SELECT 'max', track_id, duration_ms FROM tracks WHERE duration_ms IS NOT NULL
   ORDER BY duration_ms DESC, track_id LIMIT 1))
"""

TRACKS_IN_BOTH_YEARS_SQL = """
SELECT track_id FROM plays GROUP BY track_id
HAVING COUNT(*) FILTER (WHERE year(listen_time) = 2023) > 0
   AND COUNT(*) FILTER (WHERE year(listen_time) = 2024) > 0
"""

DISTINCT_GENRES_SQL = """
SELECT DISTINCT track_genre FROM tracks WHERE track_genre IS NOT NULL
"""

MONTHLY_PLAYS_PIVOT_SQL = """
SELECT month(listen_time)::INTEGER AS month,
       NULLIF(COUNT(*) FILTER (WHERE year(listen_time) = 2023), 0) AS "2023",
       NULLIF(COUNT(*) FILTER (WHERE year(listen_time) = 2024), 0) AS "2024"
FROM plays GROUP BY 1
"""

LISTENING_ANALYTICS_SQL = FACT_SQL

LISTENING_LEADERS_SQL = f"""
WITH t AS ({TRACK_STATS_SQL}), g AS ({GENRE_STATS_SQL}), c AS ({COUNTRY_STATS_SQL})
SELECT * FROM (
  (SELECT 'track' AS board,
          ROW_NUMBER() OVER (ORDER BY engagement_score DESC NULLS LAST, track_id)::INTEGER
            AS rank, track_id AS name, engagement_score AS value
   FROM t ORDER BY engagement_score DESC NULLS LAST, track_id LIMIT 10)
  UNION ALL
  (SELECT 'genre', ROW_NUMBER() OVER (ORDER BY total_streams DESC, track_genre)::INTEGER,
          track_genre, total_streams::DOUBLE
   FROM g ORDER BY total_streams DESC, track_genre LIMIT 5)
  UNION ALL
  (SELECT 'country', 1, user_country, total_streams::DOUBLE
   FROM c ORDER BY total_streams DESC, user_country LIMIT 1))
"""

LISTENING_INSIGHTS_SQL = f"""
WITH f AS ({FACT_SQL}), t AS ({TRACK_STATS_SQL}), g AS ({GENRE_STATS_SQL}),
     c AS ({COUNTRY_STATS_SQL}), a AS {_top_per('age_group')}
SELECT * FROM (
  (SELECT 'Top Performing Tracks' AS category,
          printf('The top performing track is ''%s'' by %s with %d streams and %d unique '
                 || 'listeners.', track_name, artists, stream_count, unique_listeners) AS insight
   FROM t ORDER BY engagement_score DESC NULLS LAST, track_id LIMIT 1)
  UNION ALL
  (SELECT 'Popular Genres',
          printf('The most streamed genre is ''%s'' with %d streams across %d tracks.',
                 track_genre, total_streams, unique_tracks)
   FROM g ORDER BY total_streams DESC, track_genre LIMIT 1)
  UNION ALL
  (SELECT 'User Engagement',
          printf('Users listen to %.1f%% of tracks on average, with %.1f%% of streams being '
                 || 'complete listens (>85%% of track).', AVG(listen_percentage),
                 AVG(complete_listen::DOUBLE) * 100) FROM f)
  UNION ALL
  (SELECT 'Age Demographics',
          printf('The ''%s'' age group prefers the ''%s'' genre.', age_group, top_genre) FROM a)
  UNION ALL
  (SELECT 'Geographic Trends',
          printf('Users from %s are the most active with %d streams, averaging %.1f streams '
                 || 'per user.', user_country, total_streams, avg_streams_per_user)
   FROM c ORDER BY total_streams DESC, user_country LIMIT 1))
"""

ARTIST_STATS_SQL = """
SELECT artist, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS unique_listeners,
       COUNT(DISTINCT track_id) AS tracks,
       AVG(CASE WHEN listened_ms IS NOT NULL AND duration_ms IS NOT NULL AND duration_ms <> 0
                 AND LEAST(listened_ms::DOUBLE / duration_ms * 100, 100) > 85
                THEN 1.0 ELSE 0.0 END) AS complete_listen_rate
FROM (SELECT p.user_id, p.track_id, p.listened_ms, t.duration_ms,
             unnest(string_split(t.artists, ',')) AS artist
      FROM plays p JOIN (SELECT track_id, MIN(artists) AS artists, MIN(duration_ms) AS duration_ms
                         FROM tracks GROUP BY track_id) t ON p.track_id = t.track_id) x
WHERE artist <> ''
GROUP BY artist
"""

LATE_PLAY_SHARE_SQL = """
SELECT CAST(ingested_at AS DATE) AS delivery_date, COUNT(*) AS plays,
       COUNT(*) FILTER (WHERE CAST(ingested_at AS DATE) > CAST(listen_time AS DATE))
         AS late_plays,
       COUNT(*) FILTER (WHERE CAST(ingested_at AS DATE) > CAST(listen_time AS DATE)) / COUNT(*)
         AS late_share,
       MAX(date_diff('day', CAST(listen_time AS DATE), CAST(ingested_at AS DATE)))::INTEGER
         AS max_delay_days
FROM plays GROUP BY 1
"""

MONTHLY_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', listen_time)::DATE AS month FROM plays
           WHERE listen_time IS NOT NULL),
m AS (SELECT month, COUNT(*) AS active FROM a GROUP BY month),
r AS (SELECT a.month, COUNT(*) AS retained FROM a JOIN a p
        ON a.user_id = p.user_id AND p.month = (a.month - INTERVAL 1 MONTH)::DATE
      GROUP BY a.month),
f AS (SELECT first_month AS month, COUNT(*) AS new_listeners
      FROM (SELECT user_id, MIN(month) AS first_month FROM a GROUP BY user_id) x GROUP BY 1)
SELECT m.month, m.active AS active_listeners, COALESCE(r.retained, 0) AS retained_listeners,
       COALESCE(f.new_listeners, 0) AS new_listeners,
       CASE WHEN pm.active IS NOT NULL THEN COALESCE(r.retained, 0) / pm.active END
         AS retention_rate
FROM m LEFT JOIN r ON m.month = r.month LEFT JOIN f ON m.month = f.month
LEFT JOIN m pm ON pm.month = (m.month - INTERVAL 1 MONTH)::DATE
"""
