"""Stub text generators for exercising LLM jobs. They are not a substitute for a real language model.

A generator takes a list of prompts and a token limit, and returns one completion per prompt.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.arrays import let
from lakeworks.functions.text import SENTENCE
from lakeworks.models.tokenizer import Tokenizer

GenerateFn = Callable[[list[str], int], Sequence[str]]
GeneratorLoader = Callable[[], GenerateFn]


@dataclass(frozen=True)
class ExtractiveGenerator:
    """Extracts the sentence before a prompt's ``Question:`` that has the highest word overlap with the question."""

    tokenizer: Tokenizer = field(default_factory=Tokenizer.from_file)

    def __call__(self) -> GenerateFn:
        """Load the generator inside a task."""
        processor = self.tokenizer.processor()

        def extract_words(text: str) -> set[str]:
            return set(re.findall(r"\w+", text.lower()))

        def extract_answer(prompt: str, max_tokens: int) -> str:
            context, _, question = prompt.removeprefix("Context:").rpartition(
                "Question:"
            )
            question_words = extract_words(question.partition("\n\n")[0])
            best_sentence = max(
                re.findall(SENTENCE, context),
                key=lambda sentence: len(question_words & extract_words(sentence)),
                default="",
            )
            tokens = processor.encode(best_sentence.strip())
            return (
                best_sentence.strip()
                if len(tokens) <= max_tokens
                else processor.decode(tokens[:max_tokens])
            )

        return lambda prompts, max_tokens: [
            extract_answer(prompt, max_tokens) for prompt in prompts
        ]


@dataclass(frozen=True)
class BigramGenerator:
    """Completes a prompt by greedy bigram decoding, stopping when there is no ``successor`` or a token would repeat."""

    tokenizer: Tokenizer
    successor: Callable[[int], int | None]

    @classmethod
    def fit(
        cls, documents: DataFrame, tokenizer: Tokenizer, column: str = "text"
    ) -> "BigramGenerator":
        """Count bigrams to find each token's most frequent successor. The model has at most one entry per token id."""
        bigrams = let(
            tokenizer.encode(F.col(column)),
            lambda ids: F.arrays_zip(ids, F.slice(ids, 2, F.size(ids))),
        )
        top_successors = (
            documents.dropna(subset=column)
            .select(F.inline(bigrams))
            .toDF("token", "successor")
            .dropna()
            .groupBy("token", "successor")
            .count()
            .groupBy("token")
            .agg(F.max_by("successor", F.struct("count", "successor")))
        )
        return cls(tokenizer, dict(top_successors.take(tokenizer.size)).get)

    def __call__(self) -> GenerateFn:
        """Load the generator inside a task."""
        processor = self.tokenizer.processor()
        get_successor = cache(self.successor)

        def complete(prompt: str, max_tokens: int) -> str:
            seed_tokens = (
                token
                for token in reversed(processor.encode(prompt))
                if get_successor(token) is not None
            )
            token, completion = next(seed_tokens, self.tokenizer.start_id), []
            while len(completion) < max_tokens and (
                token := get_successor(token)
            ) not in (None, *completion):
                completion.append(token)
            return processor.decode(completion) if completion else ""

        return lambda prompts, max_tokens: [
            complete(prompt, max_tokens) for prompt in prompts
        ]
