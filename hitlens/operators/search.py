"""Full-text search over posts: a stored word index, and relevance scores from it.

The index is three tables: ``postings`` (how often each word occurs in each post), ``words`` (how
many posts hold it) and ``totals`` (posts, and words in them).  The first two are partitioned by a
hash of the word, so a search opens only its own words' folders; a word that a third of all
posts hold lies in many files there, which are scored in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import store
from .reports import top_k_rows

BUCKETS = 64
POST = ["user_id", "ts", "text_hash"]
POSTINGS_SCHEMA = "word string, user_id string, ts timestamp, text_hash long, length long, n long, bucket int"
WORDS_SCHEMA = "word string, posts long, bucket int"
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The longest runs of Unicode letters and numbers, each in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower)


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def word_counts(posts: DataFrame) -> DataFrame:
    """How often each word occurs in each distinct post.  Posts are dealt out whole, so their
    words are counted where they are cut, without another shuffle."""
    words = (posts.select("user_id", "ts", "text", F.xxhash64("text").alias("text_hash")).dropDuplicates(POST)
             .select(*POST, words_of(F.col("text")).alias("words")))
    return (words.select(*POST, F.size("words").cast("long").alias("length"), F.explode("words").alias("word"))
            .groupBy("word", *POST, "length").agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", _bucket(F.col("word"))))


def index_posts(posts: DataFrame, path: str) -> None:
    """Write the index of the distinct posts that hold a word, in place of an earlier one."""
    spark = posts.sparkSession
    store.write_table(word_counts(posts), f"{path}/postings", ["bucket"], ["word", "ts"])
    postings = spark.read.schema(POSTINGS_SCHEMA).parquet(f"{path}/postings")
    store.write_table(postings.groupBy("bucket", "word").agg(F.count(F.lit(1)).alias("posts")), f"{path}/words", ["bucket"], ["word"])
    lengths = (posts.select("user_id", "ts", F.xxhash64("text").alias("text_hash"), F.size(words_of(F.col("text"))).alias("length"))
               .where("length > 0").distinct())
    (lengths.agg(F.count(F.lit(1)).alias("posts"), F.coalesce(F.sum("length"), F.lit(0)).alias("words"))
     .write.mode("overwrite").parquet(f"{path}/totals"))


def search(posts: DataFrame, path: str, searches: list[str], k: int = 20) -> DataFrame:
    """The ``k`` most relevant posts of each search by the index at ``path``, with their texts
    from ``posts``: (search, position, user_id, ts, text, score).

    A post's score adds up, over the search's different words, ln(1 + (N-d+0.5)/(d+0.5)) *
    2.2 f / (f + 1.2 (0.25 + 0.75 L/A)): d of N posts hold the word, f times in this one of L
    words, A being the mean.  Equal scores come newest first, then by author and text.
    """
    spark = posts.sparkSession
    asked = (spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
             .select("search", F.explode(F.array_distinct(words_of(F.col("search")))).alias("word"))
             .withColumn("bucket", _bucket(F.col("word"))))
    held = store.of_partitions(spark.read.schema(WORDS_SCHEMA).parquet(f"{path}/words"), "bucket", asked)
    total = spark.read.schema(T.StructType([T.StructField("posts", T.LongType()), T.StructField("words", T.LongType())])) \
        .parquet(f"{path}/totals").first()
    count, mean = total.posts, total.words / max(total.posts, 1)
    asked = F.broadcast(asked.join(held, ["bucket", "word"]))  # as many rows as the searches have words
    postings = store.of_partitions(spark.read.schema(POSTINGS_SCHEMA).parquet(f"{path}/postings"), "bucket", asked)
    rarity = F.log(1 + (count - F.col("posts") + 0.5) / (F.col("posts") + 0.5))
    room = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / max(mean, 1e-9))
    scored = (postings.join(asked, ["bucket", "word"])
              .withColumn("part", rarity * (1 + SATURATION) * F.col("n") / (F.col("n") + room))
              .groupBy("search", *POST).agg(F.sum("part").alias("score")).withColumn("tied", F.round("score", 9)))
    # Posts that only their texts can tell apart share a rank until the texts are there.
    order = [F.col("tied").desc(), F.col("ts").desc(), F.col("user_id")]
    best = (scored.withColumn("position", F.rank().over(Window.partitionBy("search").orderBy(*order)))
            .where(F.col("position") <= k).drop("position"))
    texts = posts.select("user_id", "ts", "text").withColumn("text_hash", F.xxhash64("text"))
    found = texts.join(F.broadcast(best), POST).distinct()
    return top_k_rows(found, ["search"], [*order, F.col("text")], k).select("search", "position", "user_id", "ts", "text", "score")
