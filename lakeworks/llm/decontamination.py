"""Detect benchmark contamination in training documents, including slightly reworded items."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakeworks.llm.edit_index import build_edit_index
from lakeworks.llm.words import map_texts, to_utf8
from lakeworks.sources.workspace import materialize

LEAKS_TYPE = "array<struct<edits int, item_id long, stop_word int>>"
# An item's keys use about as much index space as this many bytes of its text.
ITEM_OVERHEAD_BYTES = 256


def _match_benchmark_items(
    items: list[Row], max_edit_ratio: float, recall: float
) -> Column:
    index = build_edit_index(
        [bytes(item.text) for item in items], max_edit_ratio, recall
    )
    item_ids = [item.item_id for item in items]

    def search(texts: list[bytes]) -> list[list[tuple]]:
        return [
            [(edits, item_ids[idx], stop) for idx, edits, stop in matches]
            for matches in index.search(texts)
        ]

    return map_texts(search, LEAKS_TYPE, "text")


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = 0.2,
    recall: float = 0.99,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``leaks``: one ``(edits, item_id, stop_word)`` per benchmark item in the document, sorted by edit distance.

    An item matches if at most ``max_edit_ratio`` of its words have to be inserted, deleted or replaced; case and
    ASCII punctuation are ignored. Every reported leak is verified and exact matches are always found. Matches at
    the maximum edit distance are found with a probability of about ``recall``.

    The documents are never shuffled. The benchmark is indexed in blocks of about ``block_bytes``, each of which
    is sent to the executors for one pass. An index can be up to twenty times the size of its block.

    Documents and items with null text or no words never match. Texts are not truncated. Each document row is checked
    independently, regardless of its id. Items are deduplicated by text, keeping the smallest id.
    """
    if not (0 <= max_edit_ratio < 1 and 0 < recall < 1):
        raise ValueError("edit_share must lie in [0, 1) and recall in (0, 1)")
    items = benchmark.groupBy(to_utf8("text").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    num_blocks = (
        items.agg(F.sum(F.length("text") + ITEM_OVERHEAD_BYTES)).first()[0] or 0
    ) // block_bytes + 1

    def match_block(block: int) -> Column:
        return _match_benchmark_items(
            items.filter(
                F.pmod(F.xxhash64("text"), F.lit(num_blocks)) == block
            ).collect(),
            max_edit_ratio,
            recall,
        )

    with_leaks = docs.withColumn("leaks", match_block(0))
    for block in range(1, num_blocks):
        with_leaks = materialize(with_leaks).withColumn(
            "leaks", F.concat("leaks", match_block(block))
        )
    return with_leaks.withColumn("leaks", F.sort_array("leaks"))
