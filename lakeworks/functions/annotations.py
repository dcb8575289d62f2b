"""Transformations for tagger annotations, stored as arrays of structs with ``start_pos`` and ``text``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeworks.functions.arrays import let

# The grammatical roles that make a noun phrase a key phrase: subject, direct object, object of a preposition.
KEY_ROLES = ("nsubj", "dobj", "pobj")


def sort_spans_by_offset(spans: Column) -> Column:
    """Sort spans by offset, dropping those with a null offset or text. The sort is stable."""
    valid_spans = F.filter(
        spans, lambda span: span["start_pos"].isNotNull() & span["text"].isNotNull()
    )
    return F.array_sort(
        valid_spans,
        lambda a, b: F.signum(a["start_pos"].cast("long") - b["start_pos"]).cast("int"),
    )


def entities_by_label(mentions: Column) -> Column:
    """Map each label to its mention texts, preserving document order and duplicates."""

    def group_by_label(sorted_mentions: Column) -> Column:
        def build_entry(label: Column) -> Column:
            return F.struct(
                label,
                F.filter(sorted_mentions, lambda mention: mention["label"] == label)[
                    "text"
                ],
            )

        return F.map_from_entries(
            F.transform(
                F.array_distinct(F.array_compact(sorted_mentions["label"])), build_entry
            )
        )

    return let(sort_spans_by_offset(mentions), group_by_label)


def key_phrases(
    phrases: Column, role_field: str = "role", roles: Sequence[str] = KEY_ROLES
) -> Column:
    """Return the noun phrases whose role is in ``roles``, in document order and including duplicates."""
    return sort_spans_by_offset(
        F.filter(phrases, lambda phrase: phrase[role_field].isin(*roles))
    )
