"""Analysis jobs over a plain-text corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import annotations
from lakeworks.functions.text import is_non_blank
from lakeworks.models.batch import ColumnModel
from lakeworks.models.patterns import located_candidate_phrases, pattern_entities
from lakeworks.models.sentiment import SentimentModel, document_prefix
from lakeworks.models.summaries import summarize_slices
from lakeworks.models.tagger import SpanTagger
from lakeworks.operators.chunking import explode_sentences, explode_slices
from lakeworks.operators.corpus_search import search_corpus
from lakeworks.operators.documents import summarize
from lakeworks.operators.known_entities import count_mentions, extract_entity_names
from lakeworks.sources.tables import read_table, repartition_small_scan
from lakeworks.sources.workspace import materialize


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        _read_corpus(spark, data_dir)
        .select("doc_id", "text")
        .filter("text IS NOT NULL")
    )


def _read_labelled_texts(spark: SparkSession, data_dir: str, labels: str) -> DataFrame:
    return repartition_small_scan(
        _read_corpus(spark, data_dir)
        .filter(F.col("split_name") == "train")
        .select("text", labels)
        .dropna()
    )


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into sentences with their offsets."""
    return explode_sentences(_read_texts(spark, data_dir))


def slice_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into slices of up to 1,024 characters."""
    return explode_slices(_read_corpus(spark, data_dir).select("doc_id", "text"))


def summarize_texts(
    spark: SparkSession, data_dir: str, summarizer: ColumnModel = summarize_slices
) -> DataFrame:
    """Summarize each document slice by slice."""
    return summarize(_read_texts(spark, data_dir), summarizer)


def search_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sentences similar to each corpus-wide question (one with a null ``file_id``)."""
    questions = read_table(spark, data_dir, "questions").filter(
        F.col("file_id").isNull()
    )
    return search_corpus(questions, _read_texts(spark, data_dir))


def find_pattern_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract email addresses, IP addresses and numbers."""
    mentions = _read_texts(spark, data_dir).select(
        "doc_id", F.inline(pattern_entities(F.col("text")))
    )
    return mentions.select("doc_id", "start_pos", "label", "text")


def find_candidate_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract candidate phrases: word sequences delimited by stop words and punctuation."""
    exploded_phrases = F.posexplode(located_candidate_phrases(F.col("text"))).alias(
        "phrase_no", "found"
    )
    phrase = F.col("found.text").alias("phrase")
    n_words = F.size(F.split("found.text", " ")).alias("n_words")
    phrases = _read_texts(spark, data_dir).select("doc_id", exploded_phrases)
    return phrases.select("doc_id", "phrase_no", "found.start_pos", phrase, n_words)


def count_known_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corpus-wide mentions of each person, organization and location labelled in any document."""
    return count_mentions(
        _read_texts(spark, data_dir),
        materialize(extract_entity_names(_read_corpus(spark, data_dir))),
    )


def entities_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each document's annotated entity mentions by label."""
    exploded_entities = F.explode(
        annotations.entities_by_label(F.col("mentions"))
    ).alias("label", "entities")
    return (
        _read_corpus(spark, data_dir)
        .select("doc_id", exploded_entities)
        .withColumn("n_mentions", F.size("entities"))
    )


def key_phrases_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract subject and object noun phrases from each parsed document."""
    phrases = annotations.key_phrases(F.col("noun_phrases"))["text"].alias(
        "key_phrases"
    )
    parsed = _read_corpus(spark, data_dir).filter("noun_phrases IS NOT NULL")
    return parsed.select("doc_id", phrases).withColumn(
        "n_phrases", F.size("key_phrases")
    )


def train_sentiment(spark: SparkSession, data_dir: str) -> SentimentModel:
    """Fit a sentiment model on the train split."""
    return SentimentModel.fit(
        _read_labelled_texts(spark, data_dir, "sentiment").filter(
            is_non_blank(F.col("text"))
        )
    )


def classify_sentiment(
    spark: SparkSession, data_dir: str, model: ColumnModel | None = None
) -> DataFrame:
    """Predict the sentiment of each non-blank document, with a confidence score."""
    classifier = model or train_sentiment(spark, data_dir)
    texts = _read_texts(spark, data_dir).filter(is_non_blank(F.col("text")))
    return texts.select(
        "doc_id", classifier(document_prefix(F.col("text"))).alias("sentiment")
    ).select("doc_id", "sentiment.*")


def train_entity_tagger(spark: SparkSession, data_dir: str) -> SpanTagger:
    """Fit a named entity tagger on the train split."""
    return SpanTagger.fit(_read_labelled_texts(spark, data_dir, "mentions"), "mentions")


def train_role_tagger(spark: SparkSession, data_dir: str) -> SpanTagger:
    """Fit a tagger on the train split to label noun phrases with their grammatical roles."""
    return SpanTagger.fit(
        _read_labelled_texts(spark, data_dir, "noun_phrases"), "noun_phrases", "role"
    )


def tag_entities(
    spark: SparkSession, data_dir: str, model: ColumnModel | None = None
) -> DataFrame:
    """Tag the entity mentions in each document."""
    tagger = model or train_entity_tagger(spark, data_dir)
    return _read_texts(spark, data_dir).select(
        "doc_id", tagger(F.col("text")).alias("found")
    )


def tag_key_phrases(
    spark: SparkSession, data_dir: str, model: ColumnModel | None = None
) -> DataFrame:
    """Extract each document's subject and object noun phrases using a grammatical role tagger."""
    tagger = model or train_role_tagger(spark, data_dir)
    phrases = annotations.key_phrases(tagger(F.col("text")), "label")
    spans = F.transform(phrases, lambda span: span.dropFields("label"))
    return _read_texts(spark, data_dir).select("doc_id", spans.alias("found"))
