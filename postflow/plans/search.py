"""Searching the titles and descriptions of posts through a stored index of their words.

The index has one entry per word and post with the weight that the word gives the post
(BM25).  It lies in folders by word, sorted by word, so that a search reads the
entries of its own words only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.sinks.tables import VersionedTable

#: A run of letters and decimal digits of any script.
WORD = r"[\p{L}\p{Nd}]+"
#: How fast repeats of a word stop counting, and how much long posts are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Folders that the words of an index are dealt to.
SHARDS = 64
#: Words up to which a search names them to the scan of the index.
NAMED_WORDS = 1000


def words(text: Column | str) -> Column:
    """The words of a text in lower case, in order; none for a null."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0), F.lower)


def _shard(word: Column | str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SHARDS)).cast("int")


def index_posts(posts: DataFrame, index: VersionedTable) -> DataFrame:
    """Write ``word, site_index, weight`` of all posts as the index's next version; that version.

    ``posts`` has ``site_index``, ``title`` and ``description``.  A frequent word's entries
    are counted and weighed by many tasks; only its number of posts is brought together.
    """
    held = posts.select("site_index", F.concat(words("title"), words("description")).alias("words"))
    held = held.withColumn("length", F.size("words"))
    total, mean = held.agg(F.count("*"), F.avg("length")).first()
    entries = held.select("site_index", "length", F.explode("words").alias("word"))
    entries = entries.groupBy("site_index", "length", "word").agg(F.count("*").alias("f"))
    frequencies = entries.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean or 1.0))
    weight = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + held_back)
    weighed = entries.join(frequencies, "word").select("word", "site_index", weight.alias("weight"), _shard("word").alias("shard"))
    # Ranges of words and posts: a word that most posts hold is spread over several files.
    placed = weighed.repartitionByRange("shard", "word", "site_index").sortWithinPartitions("shard", "word", "site_index")
    return index.write(placed, partition_by=["shard"])


def search_posts(index: DataFrame, searches: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best posts of each search: ``search, rank, site_index, score``.

    ``searches`` has one text per row in ``search``.  A post's score is the sum of the weights
    of the distinct words it shares with the search, rounded to six decimals.  Equal scores are
    ranked by ``site_index``.  Searches without a match give no row, repeated ones count once.
    """
    wanted = searches.select("search").distinct().select("search", F.explode(F.array_distinct(words("search"))).alias("word"))
    named = [r[0] for r in wanted.select("word").distinct().limit(NAMED_WORDS + 1).collect()]
    if len(named) <= NAMED_WORDS:  # the scan then opens their folders only, and skips other words inside
        shards = searches.sparkSession.createDataFrame([(w,) for w in named], "word string").select(_shard("word")).distinct().collect()
        index = index.where(F.col("shard").isin([r[0] for r in shards]) & F.col("word").isin(named))
    scores = index.join(wanted, "word").groupBy("search", "site_index").agg(F.round(F.sum("weight"), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "site_index")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("search", "rank", "site_index", "score")
