"""Studies over the stored tables that learn from them or search them: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators import gaps, influence, learned, metrics, replies, stories, terms, topics
from moodtide.session import ensure_utc, new_work_path, reliable_checkpoint
from moodtide.sources.tables import read_table


def _tables(spark: SparkSession, d: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_table(spark, d, name) for name in names]


def story_sentiment(spark: SparkSession, d: str) -> DataFrame:
    """Daily sentiment in which reposts, syndicated news and bot templates count as one voice."""
    return stories.story_sentiment(*_tables(spark, d, "messages", "sentiment"))


def author_influence(spark: SparkSession, d: str) -> DataFrame:
    """Authors by how often others answer them, weighed by how often those are answered."""
    return influence.author_influence(*_tables(spark, d, "raw_events"))


def learned_sentiment(spark: SparkSession, d: str, model_path: str | None = None) -> DataFrame:
    """Every message labelled by a classifier learned from the stored labels; the model is saved under ``model_path``."""
    labelled = learned.labelled_messages(*_tables(spark, d, "messages", "sentiment"))
    return learned.learned_sentiment(labelled, model_path or new_work_path(spark, "sentiment-model"))


def review_sample(spark: SparkSession, d: str) -> DataFrame:
    """Messages of each stored label for people to check."""
    return learned.review_sample(learned.labelled_messages(*_tables(spark, d, "messages", "sentiment")))


def message_topics(spark: SparkSession, d: str) -> DataFrame:
    """Ten topics by wording."""
    return topics.message_topics(*_tables(spark, d, "messages"))


def topic_tokens(spark: SparkSession, d: str) -> DataFrame:
    """The ten tokens that set each topic apart."""
    messages, = _tables(spark, d, "messages")
    return topics.typical_tokens(messages, reliable_checkpoint(topics.message_topics(messages)))


def reply_mood(spark: SparkSession, d: str) -> DataFrame:
    """Each reply's score against its author's last score before it."""
    return replies.reply_mood(*_tables(spark, d, "raw_events", "messages", "sentiment"))


def mood_by_parent(spark: SparkSession, d: str) -> DataFrame:
    """The mean change of authors' scores after positive, neutral and negative posts."""
    return replies.mood_by_parent(reply_mood(spark, d))


def word_associations(spark: SparkSession, d: str) -> DataFrame:
    """Neighbouring words that belong together."""
    return terms.word_associations(*_tables(spark, d, "messages"))


def term_change_points(spark: SparkSession, d: str) -> DataFrame:
    """The days on which the use of a term shifted."""
    return terms.term_change_points(*_tables(spark, d, "messages"))


def search_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Periods that no search covered, to be fetched again."""
    return gaps.search_gaps(*_tables(spark, d, "search_pages", "raw_events"))


def metric_revisions(spark: SparkSession, d: str) -> DataFrame:
    """How each day's figures changed while its scores came in."""
    return metrics.metric_revisions(*_tables(spark, d, "messages", "sentiment"))
