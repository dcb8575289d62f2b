"""Split text into words, sentences and slices. Offsets are zero-based; offsets and lengths are in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeworks.functions.arrays import let, prefix_sums

# Every character with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
WORD_CHARACTER = r"[\p{L}\p{Nd}]"
WORD = WORD_CHARACTER + "+"
SENTENCE = r"[^.!?\n]+[.!?]*"

SLICE_LENGTH = 1024


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_non_blank(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character. Return false for null."""
    return F.coalesce(text.rlike(r"(?U)\S"), F.lit(False))


def text_prefix(text: Column, length: int) -> Column:
    """Return the first ``length`` code points."""
    return F.substring(text, 1, length)


def find_all(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern``, left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_words(text: Column) -> Column:
    """Split into maximal runs of letters or digits, then lowercase. Lowercasing first could add combining marks."""
    return F.transform(find_all(text, WORD), lambda word: F.lower(word))


def split_with_offsets(text: Column, pattern: str) -> Column:
    """Split text into ``struct<start_pos, text>`` spans. The matches of ``pattern`` must cover the entire text.

    Each offset is the total length of the preceding segments, so no window or shuffle is needed.
    """

    def to_span(segment: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(segment)).alias("start_pos"), segment.alias("text")
        )

    def with_offsets(segments: Column) -> Column:
        return F.zip_with(
            segments,
            prefix_sums(F.transform(segments, lambda segment: F.length(segment))),
            to_span,
        )

    return let(find_all(text, pattern), with_offsets)


def split_sentences(text: Column) -> Column:
    """Split into stripped, non-empty sentences. Each ends at a newline or after a run of ``.``, ``!`` and ``?``."""
    return F.array_remove(
        F.transform(find_all(text, SENTENCE), lambda sentence: strip(sentence)), ""
    )


def located_sentences(text: Column) -> Column:
    """Return the same sentences as ``split_sentences``, as ``struct<start_pos, text>`` spans."""

    def strip_span(span: Column) -> Column:
        indent = F.length(span["text"]) - F.length(
            F.ltrim(span["text"], F.lit(WHITE_SPACE))
        )
        return F.struct(
            (span["start_pos"] + indent).alias("start_pos"),
            strip(span["text"]).alias("text"),
        )

    spans = split_with_offsets(text, rf"{SENTENCE}|[.!?\n]+")
    return F.transform(
        F.filter(spans, lambda span: span["text"].rlike(r"(?U)\A(?![.!?\n])\s*+\S")),
        strip_span,
    )


def split_fixed_length(text: Column, length: int = SLICE_LENGTH) -> Column:
    """Split into consecutive slices of ``length`` code points in one pass. Only the last slice may be shorter."""
    return find_all(text, f"(?s).{{1,{length}}}+")
