"""Profiles, distributions and dashboard estimates of the track catalogue and the play table.

The approximate jobs are for dashboards at scale.  Distinct listeners per genre and day merge
HyperLogLog sketches: plays are sketched per (track, day) map-side, the small sketches meet the
catalogue, and sketches are unioned per (genre, day), so no exact distinct set is ever shuffled.
Quantiles of time listened use ``percentile_approx``, whose summaries also merge map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import profiling
from tidewater.sources.tables import TRACKS, read_table

AUDIO_MEASURES = ["acousticness", "danceability", "energy", "instrumentalness", "liveness",
                  "loudness", "speechiness", "tempo", "valence"]
DESCRIBED = ["popularity", "duration_ms", "danceability", "energy", "loudness", "speechiness",
             "acousticness", "instrumentalness", "liveness", "valence", "tempo"]
GENRE_DESCRIBED = ["popularity", "duration_ms", "energy"]
PAIR_PLOT = [("danceability", "energy"), ("danceability", "valence"), ("energy", "valence")]


def approx_daily_genre_listeners(plays: DataFrame, tracks: DataFrame, lg_k: int = 14
                                 ) -> DataFrame:
    """Estimated distinct listeners per (genre, day) from mergeable HLL sketches."""
    sketches = (plays.select("track_id", F.to_date("listen_time").alias("listen_date"),
                             "user_id")
                .groupBy("track_id", "listen_date")
                .agg(F.hll_sketch_agg("user_id", lg_k).alias("__s")))
    joined = sketches.join(tracks.select("track_id", "track_genre"), "track_id", "inner")
    return (joined.groupBy("track_genre", "listen_date")
            .agg(F.hll_union_agg("__s").alias("__u"))
            .select("track_genre", "listen_date",
                    F.hll_sketch_estimate("__u").cast("long").alias("listeners")))


def approx_listen_quantiles(plays: DataFrame, tracks: DataFrame, accuracy: int = 10000
                            ) -> DataFrame:
    """Approximate median, 90th and 99th percentile of time listened per genre."""
    joined = (plays.filter(F.col("listened_ms").isNotNull()).select("track_id", "listened_ms")
              .join(tracks.select("track_id", "track_genre"), "track_id", "inner"))
    q = F.percentile_approx("listened_ms", [0.5, 0.9, 0.99], accuracy)
    return (joined.groupBy("track_genre")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("track_genre", "n", F.col("__q")[0].cast("long").alias("p50"),
                    F.col("__q")[1].cast("long").alias("p90"),
                    F.col("__q")[2].cast("long").alias("p99")))


# ---------------------------------------------------------------- jobs on a table folder

def _tracks(spark, base):
    return read_table(spark, base, "tracks")


def tracks_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return profiling.table_profile(_tracks(spark, base))


def tracks_null_counts_job(spark, base):
    return profiling.null_counts(_tracks(spark, base))


def plays_duplicate_count_job(spark, base):
    return profiling.duplicate_count(read_table(spark, base, "plays"))


def describe_audio_features_job(spark, base):
    return profiling.describe_numeric(_tracks(spark, base), DESCRIBED)


def describe_by_genre_job(spark, base):
    return profiling.describe_by_group(_tracks(spark, base), "track_genre", GENRE_DESCRIBED)


def duration_histogram_job(spark, base):
    return profiling.histogram(_tracks(spark, base), "duration_ms", 30)


def energy_density_job(spark, base):
    return profiling.density_curve(_tracks(spark, base), "energy", 200)


def tempo_box_stats_job(spark, base):
    return profiling.box_stats(_tracks(spark, base), "tempo", "track_genre")


def audio_correlation_job(spark, base):
    return profiling.correlation_matrix(_tracks(spark, base), AUDIO_MEASURES)


def audio_pair_density_job(spark, base):
    return profiling.pair_density(_tracks(spark, base), PAIR_PLOT, 10)


def track_name_characters_job(spark, base):
    return profiling.character_frequencies(_tracks(spark, base), "track_name")


def approx_daily_genre_listeners_job(spark, base):
    return approx_daily_genre_listeners(read_table(spark, base, "plays"), _tracks(spark, base))


def approx_listen_quantiles_job(spark, base):
    return approx_listen_quantiles(read_table(spark, base, "plays"), _tracks(spark, base))


# ---------------------------------------------------------------- the same results in SQL

TRACKS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"COUNT({f.name}) AS non_null, COUNT(*) AS row_count FROM tracks" for f in TRACKS.fields)

TRACKS_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, COUNT(*) FILTER (WHERE {f.name} IS NULL) AS nulls "
    f"FROM tracks" for f in TRACKS.fields)

PLAYS_DUPLICATE_COUNT_SQL = """
SELECT COUNT(*) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM plays)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM plays)) AS duplicates
FROM plays
"""


def _describe_sql(c: str, group: str | None) -> str:
    x = f"{c}::DOUBLE"
    key = f"{group}, " if group else ""
    tail = f" GROUP BY {group}" if group else ""
    return (f"SELECT {key}'{c}' AS column_name, COUNT({c}) AS count, AVG({x}) AS mean, "
            f"STDDEV_SAMP({x}) AS stddev, MIN({x}) AS min, QUANTILE_CONT({x}, 0.25) AS p25, "
            f"QUANTILE_CONT({x}, 0.5) AS p50, QUANTILE_CONT({x}, 0.75) AS p75, "
            f"MAX({x}) AS max FROM tracks{tail}")


DESCRIBE_AUDIO_FEATURES_SQL = " UNION ALL ".join(_describe_sql(c, None) for c in DESCRIBED)
DESCRIBE_BY_GENRE_SQL = " UNION ALL ".join(_describe_sql(c, "track_genre")
                                           for c in GENRE_DESCRIBED)

DURATION_HISTOGRAM_SQL = """
WITH v AS (SELECT duration_ms AS x FROM tracks WHERE duration_ms IS NOT NULL),
s AS (SELECT MIN(x) AS lo, MAX(x) AS hi, COUNT(*) AS n FROM v),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 1
                  ELSE LEAST((v.x - s.lo) * 30 // (s.hi - s.lo) + 1, 30) END AS bin FROM v, s),
c AS (SELECT bin, COUNT(*) AS cnt FROM b GROUP BY bin),
g AS (SELECT unnest(CASE WHEN hi = lo THEN [1] ELSE range(1, 31) END) AS bin, lo, hi, n
      FROM s WHERE n > 0)
SELECT g.bin::INTEGER AS bin, g.lo + (g.bin - 1) * ((g.hi - g.lo)::DOUBLE / 30) AS lower,
       CASE WHEN g.hi = g.lo THEN g.hi::DOUBLE
            ELSE g.lo + g.bin * ((g.hi - g.lo)::DOUBLE / 30) END AS upper,
       COALESCE(c.cnt, 0) AS count,
       CASE WHEN g.hi <> g.lo THEN COALESCE(c.cnt, 0) / (g.n * ((g.hi - g.lo)::DOUBLE / 30))
       END AS density
FROM g LEFT JOIN c ON g.bin = c.bin
"""

ENERGY_DENSITY_SQL = """
WITH v AS (SELECT energy::DOUBLE AS v FROM tracks WHERE energy IS NOT NULL),
s AS (SELECT COUNT(*) AS n, STDDEV_SAMP(v) AS sd, MIN(v) AS lo, MAX(v) AS hi FROM v),
p AS (SELECT n, sd * pow(n, -0.2) AS h, lo, hi FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT i, CASE WHEN i = 199 THEN hi ELSE lo + i * ((hi - lo) / 199) END AS x, n, h
      FROM p, range(200) t(i))
SELECT g.i::INTEGER AS point_index, g.x,
       SUM(exp(-pow((g.x - v.v) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY g.i, g.x, g.n, g.h
"""

TEMPO_BOX_STATS_SQL = """
WITH v AS (SELECT track_genre AS g, tempo::DOUBLE AS v FROM tracks WHERE tempo IS NOT NULL),
q AS (SELECT g, QUANTILE_CONT(v, 0.25) AS q1, QUANTILE_CONT(v, 0.5) AS med,
             QUANTILE_CONT(v, 0.75) AS q3 FROM v GROUP BY g),
w AS (SELECT q.g, MIN(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lw,
             MAX(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS uw
      FROM v JOIN q ON v.g = q.g GROUP BY q.g)
SELECT q.g AS track_genre, q.q1, q.med AS median, q.q3, w.lw AS lower_whisker,
       w.uw AS upper_whisker,
       (SELECT COUNT(*) FROM v WHERE v.g = q.g AND (v.v < w.lw OR v.v > w.uw)) AS outliers
FROM q JOIN w ON q.g = w.g
"""


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, COUNT(*) FILTER (WHERE {both}) AS n, "
            f"CASE WHEN COUNT(*) FILTER (WHERE {both}) >= 2 "
            f"AND STDDEV_SAMP({a}) FILTER (WHERE {both}) > 0 "
            f"AND STDDEV_SAMP({b}) FILTER (WHERE {both}) > 0 "
            f"THEN CORR({a}, {b}) FILTER (WHERE {both}) END AS corr FROM tracks")


AUDIO_CORRELATION_SQL = " UNION ALL ".join(
    _corr_sql(a, b) for i, a in enumerate(sorted(AUDIO_MEASURES))
    for b in sorted(AUDIO_MEASURES)[i + 1:])


def _pair_sql() -> str:
    cols = sorted({c for p in PAIR_PLOT for c in p})
    stats = ", ".join(f"MIN({c}) AS lo_{c}, MAX({c}) AS hi_{c}" for c in cols)
    bins = ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 1 "
        f"ELSE LEAST(FLOOR(({c} - lo_{c}) * 10 / (hi_{c} - lo_{c})) + 1, 10) END::INTEGER AS {c}"
        for c in cols)
    parts = " UNION ALL ".join(
        f"SELECT '{a}' AS col_x, '{b}' AS col_y, {a} AS bin_x, {b} AS bin_y, COUNT(*) AS count "
        f"FROM b WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b}"
        for a, b in PAIR_PLOT)
    return (f"WITH s AS (SELECT {stats} FROM tracks), "
            f"b AS (SELECT {bins} FROM tracks, s) {parts}")


AUDIO_PAIR_DENSITY_SQL = _pair_sql()

TRACK_NAME_CHARACTERS_SQL = """
SELECT c AS character, COUNT(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(track_name, '(?s).')) AS c FROM tracks
      WHERE track_name IS NOT NULL) t
GROUP BY c
"""
