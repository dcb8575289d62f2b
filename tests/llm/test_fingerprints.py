"""Tests for Merkle tree fingerprints against a pure-Python reference implementation."""

from hashlib import sha256

from pyspark.sql import functions as F

from lakeworks.llm.fingerprints import (
    first_difference,
    dice_similarity,
    locate_edits,
    with_merkle_tree,
)
from tests.llm.corpus import create_documents_df, build_edge_case_rows, generate_text
from tests.support import assert_rows

LINES = [generate_text(seed, 5) for seed in range(200)]


def compute_merkle_root(text):
    def hash_node(level, content):
        return sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += (leaf := hash_node("paragraph", paragraph))
        if leaf[0] in "08" or not paragraph:
            sections.append("")
    return hash_node(
        "root", "".join(hash_node("section", leaves) for leaves in sections if leaves)
    )


def build_version_trees(spark, edited_docs):
    rows = [
        (doc_id, "\n".join(LINES), "\n".join(lines)) for doc_id, lines in edited_docs
    ]
    df = create_documents_df(spark, rows, "doc_id long, before string, after string")
    return with_merkle_tree(with_merkle_tree(df, "before", "old"), "after", "new")


def test_merkle_roots_match_reference_on_edge_cases(spark):
    rows = [
        *build_edge_case_rows(),
        (11, "a\n\nb\n"),
        (12, "\n".join(map(str, range(100_000)))),
    ]
    trees_df = with_merkle_tree(create_documents_df(spark, rows))
    assert_rows(
        trees_df.select("doc_id", "tree.root"),
        [(doc_id, compute_merkle_root(text)) for doc_id, text in rows],
    )


def test_empty_table_has_no_edits(spark):
    assert (
        locate_edits(build_version_trees(spark, []), "doc_id", "old", "new").count()
        == 0
    )


def test_insertion_changes_at_most_one_section_hash(spark):
    trees_df = build_version_trees(spark, [(1, ["inserted", *LINES])])
    section_count, changed_count = trees_df.select(
        F.size("old.sections"),
        F.size(F.array_except("old.sections.hash", "new.sections.hash")),
    ).first()
    assert section_count > 10 and changed_count <= 1


def test_dice_similarity_and_first_difference(spark):
    versions = [
        LINES,
        LINES[:100],
        [*LINES[:150], "changed", *LINES[151:]],
        [*LINES, "more"],
        ["other"],
    ]
    old, new = F.col("old"), F.col("new")
    comparison_df = build_version_trees(spark, enumerate(versions)).select(
        "doc_id", dice_similarity(old, new), first_difference(old, new)
    )
    assert_rows(
        comparison_df,
        [
            (0, 1.0, None),
            (1, 2 / 3, 100),
            (2, 199 / 200, 150),
            (3, 400 / 401, 200),
            (4, 0.0, 0),
        ],
    )


def test_locates_added_and_removed_paragraphs(spark):
    edited_lines = [
        *LINES[:10],
        "inserted",
        *LINES[10:120],
        *LINES[121:190],
        "replaced",
        *LINES[191:],
    ]
    edits_df = locate_edits(
        build_version_trees(
            spark, [(1, LINES), (None, edited_lines), (None, edited_lines)]
        ),
        "doc_id",
        "old",
        "new",
    )
    assert_rows(
        edits_df,
        [
            (None, "added", 10),
            (None, "removed", 120),
            (None, "removed", 190),
            (None, "added", 190),
        ],
    )
