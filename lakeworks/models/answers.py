"""The default extractive question answering model, which selects the sentence with the highest word overlap.

Tokenization and sentence selection are separate steps, so each document is tokenized once for all its questions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeworks.functions.arrays import let
from lakeworks.functions.text import located_sentences, split_words

ANSWER_TYPE = "struct<answer:string, confidence:double, start_pos:int, end_pos:int>"


def tokenize_sentences(text: Column) -> Column:
    """Split a document into sentences with their offsets and words."""
    return F.transform(
        located_sentences(text),
        lambda sentence: sentence.withField("words", split_words(sentence["text"])),
    )


def select_best_sentence(question: Column, candidates: Column) -> Column:
    """Return the sentence that shares the most words with the question, or null if there is no overlap.

    ``candidates`` is the output of ``tokenize_sentences``. Ties go to the earliest sentence. The confidence is the
    fraction of the question's distinct words that occur in the sentence.
    """

    def select_answer(question_words: Column) -> Column:
        def score_sentence(sentence: Column, position: Column) -> Column:
            overlap = F.size(F.array_intersect(sentence["words"], question_words))
            return F.struct(overlap.alias("shared"), (-position).alias("earliness"))

        def build_answer(best_score: Column) -> Column:
            sentence = F.get(candidates, -best_score["earliness"])
            text = sentence["text"]
            start = sentence["start_pos"]
            answer = F.struct(
                text,
                best_score["shared"] / F.size(question_words),
                start,
                start + F.length(text),
            )
            return F.when(best_score["shared"] > 0, answer.cast(ANSWER_TYPE))

        return let(F.array_max(F.transform(candidates, score_sentence)), build_answer)

    return let(F.array_distinct(split_words(question)), select_answer)
