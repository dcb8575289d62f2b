"""Merkle trees over a text's paragraphs and sections, built from native Column expressions.

Each line is a paragraph. Sections use content-defined chunking: a section ends after a blank line, or after a
paragraph whose hash marks a boundary (one in eight on average). An edit therefore changes only its own branch.
Equal roots imply equal texts, and edits are located by traversing the branches that differ.

The tree schema is ``struct<root, sections: array<struct<hash, first_paragraph, leaves>>>``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.arrays import let, evaluate_once, shift_right

SECTION_END_DIGITS = ("0", "8")


def _hash_node(level: str, content: Column) -> Column:
    """Hash a node, prefixed with its level so that a paragraph cannot collide with an internal node."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a full text in linear time. Null is treated as empty text: one empty paragraph."""

    def build_sections(leaves: Column) -> Column:
        def get_section_stop(leaf: Column, index: Column) -> Column:
            is_boundary = F.substring(leaf, 1, 1).isin(*SECTION_END_DIGITS) | (
                leaf == _hash_node("paragraph", F.lit(""))
            )
            return F.when(is_boundary | (index + 1 == F.size(leaves)), index + 1)

        def build_section(start: Column, stop: Column) -> Column:
            section_leaves = F.slice(leaves, start + 1, stop - start)
            digest = _hash_node("section", F.array_join(section_leaves, ""))
            return F.struct(
                digest.alias("hash"),
                start.alias("first_paragraph"),
                section_leaves.alias("leaves"),
            )

        section_stops = F.array_compact(F.transform(leaves, get_section_stop))
        return let(
            section_stops,
            lambda stops: F.zip_with(
                shift_right(stops, 1, F.lit(0)), stops, build_section
            ),
        )

    def build_tree(sections: Column) -> Column:
        return F.struct(
            _hash_node("root", F.array_join(sections["hash"], "")).alias("root"),
            sections.alias("sections"),
        )

    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")
    return let(
        let(
            F.transform(
                paragraphs, lambda paragraph: _hash_node("paragraph", paragraph)
            ),
            build_sections,
        ),
        build_tree,
    )


def with_merkle_tree(
    docs_df: DataFrame, text_col: str = "text", output_col: str = "tree"
) -> DataFrame:
    """Add the Merkle tree of ``text_col`` as ``output_col``. It is computed per row, without a shuffle."""
    return docs_df.withColumn(output_col, evaluate_once(merkle_tree(F.col(text_col))))


def dice_similarity(left_tree: Column, right_tree: Column) -> Column:
    """Return the Dice coefficient (0 to 1) of two trees' distinct paragraphs, short-circuiting on equal roots."""
    left_leaves, right_leaves = (
        F.array_distinct(F.flatten(tree["sections"]["leaves"]))
        for tree in (left_tree, right_tree)
    )
    dice = (
        2
        * F.size(F.array_intersect(left_leaves, right_leaves))
        / (F.size(left_leaves) + F.size(right_leaves))
    )
    return F.when(left_tree["root"] == right_tree["root"], 1.0).otherwise(dice)


def first_difference(left_tree: Column, right_tree: Column) -> Column:
    """Return the zero-based index of the first paragraph at which two trees differ, or null if they are equal."""

    def find_first_mismatch(left_hashes: Column, right_hashes: Column) -> Column:
        return (
            F.array_position(
                F.zip_with(left_hashes, right_hashes, lambda a, b: a.eqNullSafe(b)),
                False,
            )
            - 1
        ).cast("int")

    def find_differing_paragraph(section_index: Column) -> Column:
        left_section, right_section = (
            F.get(tree["sections"], section_index) for tree in (left_tree, right_tree)
        )
        start = F.coalesce(
            left_section["first_paragraph"], right_section["first_paragraph"]
        )
        return start + F.coalesce(
            find_first_mismatch(left_section["leaves"], right_section["leaves"]),
            F.lit(0),
        )

    differing_section = find_first_mismatch(
        left_tree["sections"]["hash"], right_tree["sections"]["hash"]
    )
    return F.when(
        left_tree["root"] != right_tree["root"],
        let(differing_section, find_differing_paragraph),
    )


def locate_edits(
    versions_df: DataFrame, key_col: str, old_col: str, new_col: str
) -> DataFrame:
    """Return ``(key, change, paragraph)`` for each paragraph ``removed`` from ``old_col`` or ``added`` to ``new_col``.

    Both columns hold Merkle trees. Only sections under differing roots are compared, and only paragraphs under
    differing sections. A moved section does not count as an edit. Rows with the same key are compared separately,
    and duplicate rows are compared once.
    """
    trees = F.array(
        F.struct(
            F.lit("removed").alias("change"),
            F.col(old_col)["sections"].alias("sections"),
        ),
        F.struct(
            F.lit("added").alias("change"), F.col(new_col)["sections"].alias("sections")
        ),
    )
    version_pair = F.struct(
        F.col(key_col).alias("key"),
        F.col(old_col)["root"].alias("old"),
        F.col(new_col)["root"].alias("new"),
    )
    changed_df = versions_df.select(version_pair.alias("pair"), F.inline(trees)).filter(
        "pair.old != pair.new"
    )

    def find_unmatched_nodes(nodes_df: DataFrame) -> DataFrame:
        match_status_df = nodes_df.groupBy("pair", "hash").agg(
            (F.min("change") == F.max("change")).alias("one_sided")
        )
        return nodes_df.join(
            match_status_df.filter("one_sided"), ["pair", "hash"], "left_semi"
        )

    sections_df = find_unmatched_nodes(
        changed_df.dropDuplicates(["pair", "change"]).select(
            "pair", "change", F.inline("sections")
        )
    )
    leaves_df = sections_df.select(
        "pair",
        "change",
        "first_paragraph",
        F.posexplode("leaves").alias("place", "hash"),
    )
    paragraph_index = F.col("first_paragraph") + F.col("place")
    return find_unmatched_nodes(leaves_df).select(
        F.col("pair.key").alias(key_col), "change", paragraph_index.alias("paragraph")
    )
