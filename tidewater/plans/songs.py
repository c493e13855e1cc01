"""Song search documents: mood labels, typed fields, facets, top energy, averages and BM25.

``index_songs`` builds one document per catalogue row; the search jobs read those documents.
``store_documents`` is the indexing sink: it creates the store with the declared field types
when absent and appends one JSON document per row.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.ordering import top_k
from tidewater.operators.profiling import field_average, terms_facet
from tidewater.operators.search import build_index, match_text
from tidewater.plans.listening import TRACK_COLUMNS
from tidewater.session import work_dir
from tidewater.sources.tables import read_table

# Mood thresholds on energy: above HAPPY is happy, below SAD is sad, anything else neutral.
HAPPY_ABOVE, SAD_BELOW = 0.8, 0.4
DOCUMENT_TYPES = {"energy": "float", "popularity": "int"}


def label_mood(energy: str = "energy"):
    e = F.col(energy)
    return (F.when(e > HAPPY_ABOVE, F.lit("happy")).when(e < SAD_BELOW, F.lit("sad"))
            .otherwise(F.lit("neutral")))


def index_songs(tracks: DataFrame) -> DataFrame:
    """One typed search document per catalogue row, with its mood."""
    cols = [F.col(c).cast(DOCUMENT_TYPES[c]).alias(c) if c in DOCUMENT_TYPES else F.col(c)
            for c in TRACK_COLUMNS]
    return tracks.select(*cols, label_mood("energy").alias("mood"))


def store_documents(spark: SparkSession, docs: DataFrame, path: str) -> None:
    """Create the document store with the declared field types if absent, then append.

    The field types are kept beside the documents (``mapping``), written only when the store
    is created.  Documents with other fields or types than the store's are an error, and none
    of them is stored."""
    mapping = spark.createDataFrame([(docs.schema.json(),)], "mapping string")
    mapping.write.mode("ignore").json(os.path.join(path, "mapping"))
    stored = {f.name: f.dataType for f in _declared(spark, path)}
    given = {f.name: f.dataType for f in docs.schema}
    if given != stored:
        wrong = sorted(k for k in given.keys() | stored.keys() if given.get(k) != stored.get(k))
        raise ValueError(f"fields that differ from the store's: {', '.join(wrong)}")
    docs.write.mode("append").json(os.path.join(path, "documents"))


def _declared(spark: SparkSession, path: str) -> T.StructType:
    text = spark.read.json(os.path.join(path, "mapping")).first()["mapping"]
    return T.StructType.fromJson(json.loads(text))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents, read with the store's declared field types."""
    return spark.read.schema(_declared(spark, path)).json(os.path.join(path, "documents"))


def mood_facet(docs: DataFrame, size: int = 10) -> DataFrame:
    return terms_facet(docs, "mood", size, "doc_count")


def top_energy_songs(docs: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(docs, [F.col("energy").desc_nulls_last(), F.col("track_id").asc(),
                          F.col("track_genre").asc_nulls_last()], k)
    return ranked.select("rank", "track_id", "track_name", "track_genre", "energy", "mood")


def average_popularity(docs: DataFrame) -> DataFrame:
    return field_average(docs, "popularity", "average_popularity")


def first_artists(docs: DataFrame) -> str | None:
    """The artists text of the document with the smallest track id (non-null artists)."""
    first = docs.filter(F.col("artists").isNotNull()).agg(F.min(F.struct("track_id", "artists"))["artists"])
    return first.first()[0]


def match_artists(spark: SparkSession, index: str, query: str | None, k: int = 10) -> DataFrame:
    """The best matches of the query among the indexed artists."""
    hits = match_text(spark, index, query, k, tiebreak=["track_id", "track_genre"])
    return hits.select("rank", "track_id", "track_name", "artists", "track_genre", "score")


# ---------------------------------------------------------------- jobs on a table folder

def _docs(spark, base):
    return index_songs(read_table(spark, base, "tracks"))


def index_songs_job(spark: SparkSession, base: str) -> DataFrame:
    """Stores the documents of the whole catalogue and returns what the store then holds."""
    path = work_dir(spark, "songs")
    store_documents(spark, _docs(spark, base), path)
    return read_documents(spark, path)


def mood_facet_job(spark, base):
    return mood_facet(_docs(spark, base))


def top_energy_songs_job(spark, base):
    return top_energy_songs(_docs(spark, base))


def average_popularity_job(spark, base):
    return average_popularity(_docs(spark, base))


def match_artists_job(spark, base):
    """Indexes the artists of all documents and searches for those of the first one."""
    docs, index = _docs(spark, base), work_dir(spark, "artists-index") + "/index"
    build_index(docs, "artists", index)
    return match_artists(spark, index, first_artists(docs))


# ---------------------------------------------------------------- the same results in SQL

_MOOD = "CASE WHEN energy > 0.8 THEN 'happy' WHEN energy < 0.4 THEN 'sad' ELSE 'neutral' END"

INDEX_SONGS_SQL = f"""
SELECT track_id, track_name, artists, album_name, track_genre, popularity::INTEGER AS popularity,
       duration_ms, explicit, danceability, energy::FLOAT AS energy, loudness, speechiness,
       acousticness, instrumentalness, liveness, valence, tempo, {_MOOD} AS mood
FROM tracks
"""
MOOD_FACET_SQL = f"""
SELECT {_MOOD} AS mood, COUNT(*) AS doc_count FROM tracks GROUP BY 1
ORDER BY doc_count DESC, mood LIMIT 10
"""
TOP_ENERGY_SONGS_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY energy DESC NULLS LAST, track_id, track_genre)::INTEGER
         AS rank, track_id, track_name, track_genre, energy::FLOAT AS energy, {_MOOD} AS mood
FROM tracks ORDER BY energy DESC NULLS LAST, track_id, track_genre LIMIT 10
"""
AVERAGE_POPULARITY_SQL = """
SELECT AVG(popularity) AS average_popularity FROM tracks
"""
MATCH_ARTISTS_SQL = r"""
WITH d AS (SELECT ROW_NUMBER() OVER () AS rid, track_id, track_name, artists, track_genre,
                  regexp_extract_all(lower(artists), '[\p{L}\p{Nd}]+') AS tok FROM tracks),
dd AS (SELECT * FROM d WHERE len(tok) > 0),
st AS (SELECT COUNT(*) AS n_docs, AVG(len(tok)) AS avgdl FROM dd),
q AS (SELECT DISTINCT unnest(regexp_extract_all(lower(artists), '[\p{L}\p{Nd}]+')) AS t
      FROM (SELECT artists FROM tracks WHERE artists IS NOT NULL
            ORDER BY track_id, artists LIMIT 1) x),
tf AS (SELECT rid, t, COUNT(*) AS tf FROM (SELECT rid, unnest(tok) AS t FROM dd) x
       WHERE t IN (SELECT t FROM q) GROUP BY rid, t),
nt AS (SELECT t, COUNT(*) AS n FROM tf GROUP BY t),
sc AS (SELECT tf.rid,
              SUM(ln(1 + (st.n_docs - nt.n + 0.5) / (nt.n + 0.5)) * tf.tf * 2.2
                  / (tf.tf + 1.2 * (0.25 + 0.75 * len(dd.tok) / st.avgdl))) AS score
       FROM tf JOIN nt ON tf.t = nt.t JOIN dd ON tf.rid = dd.rid, st GROUP BY tf.rid)
SELECT ROW_NUMBER() OVER (ORDER BY score DESC, track_id, track_genre)::INTEGER AS rank,
       track_id, track_name, artists, track_genre, score
FROM sc JOIN dd ON sc.rid = dd.rid
ORDER BY score DESC, track_id, track_genre LIMIT 10
"""
