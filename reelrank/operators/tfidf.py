"""Hashed TF-IDF vectors of movie metadata and cosine similarity to seeds.

A movie's text (genres, director, actors) is tokenised, its tokens are
folded into ``num_features`` MurmurHash3 buckets by MLlib's ``HashingTF``,
weighted by inverse document frequency and scaled to unit length, so cosine
similarity is a plain dot product.

Vectors stay in *array form* -- one row per movie with parallel ``buckets``
and ``weights`` arrays -- until a long ``(movie_id, bucket, weight)`` table is
asked for.  The IDF table has at most ``num_features`` rows, so it is folded
into a map and applied with an array transform: weighting and normalising
need no join and no shuffle.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import metadata_text, whitespace_tokens
from reelrank.session import materialize

NUM_FEATURES = 1000


def movie_text(clean_movies: DataFrame) -> DataFrame:
    """One metadata string per movie: genres, director and actors joined by spaces."""
    return clean_movies.select("movie_id", metadata_text().alias("text"))


def movie_tokens(texts: DataFrame) -> DataFrame:
    """Lower-cased whitespace tokens of each movie's text."""
    return texts.select("movie_id", whitespace_tokens("text").alias("tokens"))


def hashed_vectors(tokens: DataFrame, num_features: int = NUM_FEATURES,
                   tokens_col: str = "tokens") -> DataFrame:
    """Term counts per hash bucket in array form: ``(movie_id, buckets, tf)``.

    ``HashingTF`` hashes each token's UTF-8 bytes with MurmurHash3 x86_32,
    seed 42, and takes the non-negative remainder by ``num_features``; repeated
    and colliding tokens add up.  Buckets come out sorted.
    """
    htf = HashingTF(inputCol=tokens_col, outputCol="_tf", numFeatures=num_features)
    raw = htf.transform(tokens.select("movie_id", tokens_col))
    return raw.select(
        "movie_id",
        F.unwrap_udt("_tf").getField("indices").alias("buckets"),
        F.unwrap_udt("_tf").getField("values").alias("tf"),
    )


def explode_vectors(vectors: DataFrame, values: str, name: str) -> DataFrame:
    """Long form ``(movie_id, bucket, <name>)`` of an array-form vector table."""
    return vectors.select(
        "movie_id",
        F.inline(F.arrays_zip(F.col("buckets").alias("bucket"), F.col(values).alias(name))),
    )


def hashed_term_counts(vectors: DataFrame) -> DataFrame:
    return explode_vectors(vectors, "tf", "tf")


def idf_weights(vectors: DataFrame, documents: DataFrame) -> DataFrame:
    """``(bucket, df, idf)`` with idf = ln((N + 1) / (df + 1)).

    N counts every document of ``documents`` (movies without any token
    included); it enters as a scalar subquery.  At most ``num_features`` rows.
    """
    n_docs = documents.select(F.count(F.lit(1))).scalar()
    df_counts = vectors.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("df")
    )
    return df_counts.select(
        "bucket",
        "df",
        F.ln((n_docs.cast("double") + 1.0) / (F.col("df").cast("double") + 1.0)).alias("idf"),
    )


def tfidf_vectors(vectors: DataFrame, idf: DataFrame) -> DataFrame:
    """Array-form TF-IDF: ``(movie_id, buckets, weights)``.

    The IDF table (bounded by the number of buckets) becomes one map value via
    a scalar subquery and is looked up per element.
    """
    idf_map = idf.select(F.map_from_entries(F.collect_list(F.struct("bucket", "idf")))).scalar()
    weights = F.transform(
        "buckets", lambda b, i: F.element_at(F.col("tf"), i + 1) * F.try_element_at(F.col("_idf"), b)
    )
    # The subquery is projected first: higher-order functions cannot hold one.
    return vectors.withColumn("_idf", idf_map).select("movie_id", "buckets", weights.alias("weights"))


def unit_vectors(tfidf: DataFrame) -> DataFrame:
    """Scale each TF-IDF vector to unit length; a zero vector stays zero."""
    norm = F.sqrt(F.aggregate("weights", F.lit(0.0), lambda acc, w: acc + w * w))
    scaled = F.transform("weights", lambda w: F.when(F.col("_norm") > 0, w / F.col("_norm")).otherwise(F.lit(0.0)))
    return tfidf.withColumn("_norm", norm).select("movie_id", "buckets", scaled.alias("weights"))


class ContentModel:
    """TF-IDF unit vectors of a clean catalogue, built once and reused.

    ``clean_movies`` is the current catalogue with null metadata as ''
    (``operators.cleaning.clean_movies``).  ``tokens`` may replace the default
    whitespace tokens with another token column of the same catalogue.
    """

    def __init__(self, clean_movies: DataFrame, num_features: int = NUM_FEATURES,
                 tokens: DataFrame | None = None):
        self.movies = clean_movies
        self.num_features = num_features
        self.texts = movie_text(clean_movies)
        self.tokens = tokens if tokens is not None else movie_tokens(self.texts)
        self.tf = hashed_vectors(self.tokens, num_features)
        self.idf = idf_weights(self.tf, clean_movies)
        self.tfidf = tfidf_vectors(self.tf, self.idf)
        self._unit: DataFrame | None = None

    @property
    def unit(self) -> DataFrame:
        """Unit vectors, computed once on first use (the catalogue is bounded) and then reused."""
        if self._unit is None:
            self._unit = materialize(unit_vectors(self.tfidf))
        return self._unit

    def unit_long(self) -> DataFrame:
        return explode_vectors(self.unit, "weights", "weight")

    def tfidf_long(self) -> DataFrame:
        return explode_vectors(self.tfidf, "weights", "weight")

    def seed_map(self, seed_id: int):
        """Scalar map bucket -> unit weight of the seed; null when the seed is unknown."""
        return (
            self.unit.where(F.col("movie_id") == F.lit(seed_id))
            .select(F.map_from_arrays("buckets", "weights"))
            .scalar()
        )

    def seed_terms(self, seed_id: int) -> DataFrame:
        """The seed's title and non-zero unit weights, one row per bucket."""
        title = self.movies.where(F.col("movie_id") == F.lit(seed_id)).select("movie_id", "title")
        terms = self.unit_long().where((F.col("movie_id") == F.lit(seed_id)) & (F.col("weight") != 0.0))
        return terms.join(title, "movie_id").select("movie_id", "title", "bucket", "weight")

    def seed_similarity(self, seed_id: int) -> DataFrame:
        """Cosine similarity of every catalogue movie to the seed, zeros included.

        The seed's vector (at most ``num_features`` entries) is a scalar map,
        so each movie's score is one array fold: no join, no shuffle.
        Unknown seed: no rows.
        """
        seed = self.seed_map(seed_id)
        products = F.zip_with(
            "buckets", "weights", lambda b, w: w * F.coalesce(F.try_element_at(F.col("_seed"), b), F.lit(0.0))
        )
        score = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        with_seed = self.unit.withColumn("_seed", seed).where(F.col("_seed").isNotNull())
        return with_seed.select("movie_id", score.alias("similarity"))


# ---------------------------------------------------------------------------
# DuckDB statements that state the same results over the raw ``movies`` view.
# They spell out MurmurHash3 x86_32 (seed 42) in SQL so the bucket of every
# token is computed independently of Spark.
# ---------------------------------------------------------------------------

_M32 = "4294967296"
# MurmurHash3 x86_32 constants: c1, c2, the block step addend, the two
# finalisation multipliers, and the seed used by the hashed term counts.
_C1, _C2, _STEP, _F1, _F2, _SEED = "3432918353", "461845907", "3864292196", "2246822507", "3266489909", "42"


def _mix_block(k: str) -> str:
    a = f"(({k})::HUGEINT * {_C1} % {_M32})::BIGINT"
    b = f"((({a}) << 15) | (({a}) >> 17)) & 4294967295"
    return f"((({b})::HUGEINT * {_C2}) % {_M32})::BIGINT"


def _byte(pos: str) -> str:
    return f"('0x' || substr(hx, {pos}, 2))::BIGINT"


_WS = r"[ \t\n\x0B\f\r]"

_TOKEN_BUCKETS_CTES = f"""
distinct_tokens AS (SELECT DISTINCT unnest(tokens) AS token FROM toks),
hexed AS (SELECT token, hex(encode(token)) AS hx, octet_length(encode(token)) AS n FROM distinct_tokens),
blocks AS (
  SELECT token, n,
    list_transform(range(n // 4), lambda i:
        {_byte('8*i+1')} | ({_byte('8*i+3')} << 8) | ({_byte('8*i+5')} << 16) | ({_byte('8*i+7')} << 24)) AS ks,
    list_reduce(list_prepend(0::BIGINT, list_transform(range(n % 4), lambda j:
        {_byte('8*(n//4)+2*j+1')} << (8*j))), lambda a, b: a | b) AS tail
  FROM hexed),
folded AS (
  SELECT token, n, tail,
    list_reduce(list_prepend({_SEED}::BIGINT, list_transform(ks, lambda k: {_mix_block('k')})),
      lambda h, k: ((((xor(h, k) << 13) | (xor(h, k) >> 19)) & 4294967295) * 5 + {_STEP}) % {_M32}) AS h
  FROM blocks),
finished AS (
  SELECT token,
    xor(CASE WHEN n % 4 > 0 THEN xor(h, {_mix_block('tail')}) ELSE h END, n) AS f0,
    xor(f0, f0 >> 16) AS f1,
    ((f1::HUGEINT * {_F1}) % {_M32})::BIGINT AS f2,
    xor(f2, f2 >> 13) AS f3,
    ((f3::HUGEINT * {_F2}) % {_M32})::BIGINT AS f4,
    xor(f4, f4 >> 16) AS f5
  FROM folded),
token_buckets AS (
  SELECT token, ((((CASE WHEN f5 >= 2147483648 THEN f5 - 4294967296 ELSE f5 END) % 1000) + 1000) % 1000)::INTEGER
         AS bucket
  FROM finished)
"""


def content_ctes(clean_sql: str, token_sql: str | None = None) -> str:
    """WITH-clause bodies defining clean, texts, toks, token_buckets, tf, idf, tfidf, unit."""
    if token_sql is None:
        token_sql = f"""
  SELECT movie_id,
    CASE WHEN lower(text) = '' THEN ['']
         WHEN regexp_replace(lower(text), '{_WS}+$', '') = '' THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(lower(text), '{_WS}+$', ''), '{_WS}') END AS tokens
  FROM texts"""
    return f"""
clean AS ({clean_sql}),
texts AS (SELECT movie_id, genres || ' ' || director || ' ' || actors AS text FROM clean),
toks AS ({token_sql}),
{_TOKEN_BUCKETS_CTES},
tf AS (
  SELECT t.movie_id, b.bucket, count(*)::DOUBLE AS tf
  FROM (SELECT movie_id, unnest(tokens) AS token FROM toks) t JOIN token_buckets b USING (token)
  GROUP BY t.movie_id, b.bucket),
ndocs AS (SELECT count(*) AS n FROM clean),
idf AS (
  SELECT bucket, count(*) AS df, ln((max(ndocs.n) + 1)::DOUBLE / (count(*) + 1)) AS idf
  FROM tf, ndocs GROUP BY bucket),
tfidf AS (SELECT movie_id, bucket, tf * idf AS weight FROM tf JOIN idf USING (bucket)),
unit AS (
  SELECT movie_id, bucket, CASE WHEN norm > 0 THEN weight / norm ELSE 0.0 END AS weight
  FROM (SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY movie_id)) AS norm FROM tfidf))
"""


def seed_similarity_ctes(seed_id: int = 1) -> str:
    """CTE ``sim`` (movie_id, similarity) over ``clean`` and ``unit``."""
    return f"""
seed AS (SELECT bucket, weight FROM unit WHERE movie_id = {seed_id}),
sim AS (
  SELECT c.movie_id, coalesce(sum(u.weight * s.weight), 0.0) AS similarity
  FROM clean c LEFT JOIN unit u ON u.movie_id = c.movie_id LEFT JOIN seed s ON s.bucket = u.bucket
  WHERE EXISTS (SELECT 1 FROM clean WHERE movie_id = {seed_id})
  GROUP BY c.movie_id)
"""


def _content_sql(select: str, token_sql: str | None = None, seed_id: int | None = None,
                 before: str = "", after: str = "") -> str:
    """A statement over the content CTEs; ``before``/``after`` add CTEs around them."""
    from reelrank.operators.cleaning import CLEAN_MOVIES_SQL

    ctes = content_ctes(CLEAN_MOVIES_SQL, token_sql)
    if seed_id is not None:
        ctes += "," + seed_similarity_ctes(seed_id)
    if before:
        ctes = before + "," + ctes
    if after:
        ctes = ctes + "," + after
    return f"WITH {ctes}\n{select}"


MOVIE_TEXT_SQL = _content_sql("SELECT movie_id, text FROM texts")
MOVIE_TOKENS_SQL = _content_sql("SELECT movie_id, tokens FROM toks")
HASHED_TERM_COUNTS_SQL = _content_sql("SELECT movie_id, bucket, tf FROM tf")
IDF_WEIGHTS_SQL = _content_sql("SELECT bucket, df, idf FROM idf")
TFIDF_WEIGHTS_SQL = _content_sql("SELECT movie_id, bucket, weight FROM tfidf")
UNIT_TFIDF_VECTORS_SQL = _content_sql("SELECT movie_id, bucket, weight FROM unit")
SEED_TERMS_SQL = _content_sql(
    "SELECT u.movie_id, c.title, u.bucket, u.weight FROM unit u JOIN clean c USING (movie_id) "
    "WHERE u.movie_id = 1 AND u.weight <> 0"
)
SEED_COSINE_SCORES_SQL = _content_sql("SELECT movie_id, similarity FROM sim", seed_id=1)
