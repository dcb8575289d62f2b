"""Rule-based entity and phrase extraction, for use when no trained tagger is available."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeworks.functions.parsing import full_match
from lakeworks.functions.text import WORD_CHARACTER, find_all, split_with_offsets

# Anchor an email address to the start of a run of local-part characters, or to punctuation that ended the
# previous match. This keeps the scan linear on very long words.
_MAILBOX_START = r"(?:(?<![A-Za-z0-9._%+-])|(?=[._%+]))"

# Patterns are tried in this order at each position.
ENTITY_PATTERNS = {
    "EMAIL": _MAILBOX_START
    + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "IP": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "NUMBER": r"[0-9]+(?:\.[0-9]+)?",
}

# Skips text where no entity can start in a single match: everything up to the last word before a digit or an @,
# or the rest of a word that failed to match as an email address.
_NO_ENTITY = r"[^0-9@]*[^A-Za-z0-9._%+@-]|[A-Za-z._%+-]++|@"

# Words that delimit candidate phrases.
STOP_WORDS = tuple(
    "a an and at by each for from in is its of on our the this to with".split()
)


def pattern_entities(text: Column) -> Column:
    """Extract non-overlapping email addresses, IP addresses and numbers as ``struct<start_pos, text, label>``."""

    def add_label(span: Column) -> Column:
        labels = (
            F.when(full_match(span["text"], pattern), label)
            for label, pattern in ENTITY_PATTERNS.items()
        )
        return span.withField("label", F.coalesce(*labels))

    spans = split_with_offsets(text, "|".join([*ENTITY_PATTERNS.values(), _NO_ENTITY]))
    return F.filter(
        F.transform(spans, add_label), lambda span: span["label"].isNotNull()
    )


def _word_patterns(stop_words: Sequence[str]) -> tuple[str, str]:
    """Build one regex that matches a stop word and one that matches any other word."""
    alternation = "|".join(rf"\Q{word}\E" for word in stop_words)
    stop_word_pattern = f"(?i:{alternation})(?!{WORD_CHARACTER})"
    return stop_word_pattern, f"(?!{stop_word_pattern}){WORD_CHARACTER}++"


def candidate_phrases(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Extract word sequences delimited by stop words and punctuation, as in RAKE (Rose et al., 2010)."""
    _, word_pattern = _word_patterns(stop_words)
    return find_all(text, f"(?<!{WORD_CHARACTER}){word_pattern}(?: {word_pattern})*+")


def located_candidate_phrases(
    text: Column, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Extract candidate phrases with their offsets as ``struct<start_pos, text>``."""
    stop_word_pattern, word_pattern = _word_patterns(stop_words)
    spans = split_with_offsets(
        text,
        f"{word_pattern}(?: {word_pattern})*+|(?:[^{WORD_CHARACTER}]++|{stop_word_pattern})++",
    )
    return F.filter(spans, lambda span: span["text"].rlike(rf"\A{word_pattern}"))
