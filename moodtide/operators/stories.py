"""Sentiment by story: copies of one post count as one voice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.labels import mean_4dp, share
from moodtide.operators.components import connected_components
from moodtide.operators.duplicates import near_copies
from moodtide.session import reliable_checkpoint


def find_stories(messages: DataFrame, min_words: int = 5, min_similarity: float = 0.9) -> DataFrame:
    """Every message (id, text_clean) with the story it belongs to.

    Messages whose sets of 3-word sequences are alike belong to one story, and so do
    copies of copies. A message under ``min_words`` words is a story of its own, whatever
    it repeats. Equal texts are compared once, so a text posted a million times costs no
    more than one posted twice.
    """
    marked = messages.withColumn("doc", F.md5(_long_text(min_words)))
    return _named(marked, _links(messages, min_words, min_similarity)).select(*messages.columns, "story")


def _long_text(min_words: int) -> Column:
    """The words of a text with single spaces; NULL if there are too few."""
    words = F.filter(F.split("text_clean", " "), lambda w: w != "")
    return F.when(F.size(words) >= min_words, F.array_join(words, " "))


def _links(messages: DataFrame, min_words: int, min_similarity: float) -> DataFrame:
    """Pairs (a, b) of texts, by their checksums, that are copies of each other."""
    texts = messages.select(_long_text(min_words).alias("text_clean")).where("text_clean is not null")
    return near_copies(texts.withColumn("doc", F.md5("text_clean")), min_similarity).select(F.col("da").alias("a"), F.col("db").alias("b"))


def _named(posts: DataFrame, links: DataFrame) -> DataFrame:
    """Add the story of every post (id, doc); one without a doc is its own story."""
    joined = posts.join(connected_components(links).withColumnsRenamed({"node": "doc"}), "doc", "left")
    return joined.withColumn("story", F.coalesce("component", "doc", F.concat(F.lit("id:"), "id")))


def story_sentiment(messages: DataFrame, sentiment: DataFrame, min_words: int = 5, min_similarity: float = 0.9) -> DataFrame:
    """Per day, the sentiment of the stories that began on it, each as its first post has it.

    ``posts`` counts all copies, whenever they were posted. Texts are compared before the
    scores are joined, so that the join carries only their checksums.
    """
    posts = messages.select("id", "created_at", F.md5(_long_text(min_words)).alias("doc"))
    scored = reliable_checkpoint(posts.join(sentiment.select("id", "compound", "label"), "id"))
    links = reliable_checkpoint(_links(messages, min_words, min_similarity))
    for end in ("a", "b"):  # a post without a score links no others
        links = links.join(scored.select(F.col("doc").alias(end)), end, "left_semi")
    stories = _named(scored, links)
    lead = F.min_by(F.struct("created_at", "compound", "label"), F.struct("created_at", "id"))
    leads = stories.groupBy("story").agg(lead.alias("lead"), F.count(F.lit(1)).alias("n")).select("lead.*", "n")
    return leads.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("stories"),
        F.sum("n").alias("posts"),
        mean_4dp("compound").alias("avg_compound"),
        share(F.col("label") == "positive").alias("pos_ratio"),
    )
