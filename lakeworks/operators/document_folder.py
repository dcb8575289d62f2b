"""Run text analysis, question answering, search and image extraction on a folder of documents."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.arrays import array_sum
from lakeworks.models.batch import ColumnModel
from lakeworks.models.paged_json import page_images, page_texts, trailing_text
from lakeworks.operators import document_questions, documents, images
from lakeworks.operators.joins import lookup_join
from lakeworks.session import run_concurrently
from lakeworks.sources.files import read_binary_files
from lakeworks.sources.filesystem import join_path
from lakeworks.sources.tables import write_json, write_parquet

STEPS = ("analyze", "ask", "search", "harvest")


@dataclass(frozen=True)
class DocumentModels:
    """Pluggable pipeline models. ``analysis`` is passed to ``documents.analyze`` and must include ``sentiment``."""

    analysis: Mapping[str, ColumnModel] = field(default_factory=dict)
    page_texts: ColumnModel = page_texts
    page_images: ColumnModel = page_images
    image_reader: ColumnModel = trailing_text
    answerer: ColumnModel | None = None
    sentence_vectors: ColumnModel | None = None


@dataclass(frozen=True)
class _StepRunner:
    """Run pipeline steps. Each writes its full output and returns overview columns keyed by file or question."""

    files: DataFrame
    loaded: DataFrame
    questions: DataFrame
    output_dir: str
    models: DocumentModels

    def analyze(self) -> DataFrame:
        analyses = documents.analyze(
            self.loaded.filter("has_text").select("file_id", "text"),
            **self.models.analysis,
        )
        entity_count = array_sum(
            F.transform(F.map_values("entities"), lambda mentions: F.size(mentions)),
            "int",
        )
        saved = write_json(analyses, join_path(self.output_dir, "analyses"))
        return saved.select(
            "file_id",
            entity_count.alias("n_entities"),
            F.size("key_phrases").alias("n_key_phrases"),
        )

    def ask(self) -> DataFrame:
        answers = document_questions.answer_questions(
            self.questions, self.loaded, self.models.answerer
        )
        return write_json(answers, join_path(self.output_dir, "answers")).drop(
            "file_id"
        )

    def search(self) -> DataFrame:
        hits = document_questions.search_documents(
            self.questions, self.loaded, embed=self.models.sentence_vectors
        )
        saved = write_json(hits, join_path(self.output_dir, "hits"))
        ranked_hits = F.sort_array(
            F.collect_list(F.when(F.isnotnull("rank"), F.struct("rank", "sentence_no")))
        )
        all_questions = saved.unionByName(
            self.questions.select("question_id"), allowMissingColumns=True
        )
        return all_questions.groupBy("question_id").agg(
            ranked_hits["sentence_no"].alias("hits")
        )

    def harvest(self) -> DataFrame:
        saved = images.export_images(
            self.files,
            self.output_dir,
            self.models.page_images,
            self.models.image_reader,
        )
        counts = {"n_images": F.count("*"), "n_image_texts": F.count("text")}
        return saved.groupBy("file_id").agg(
            *(count.cast("int").alias(name) for name, count in counts.items())
        )


def process_folder(
    folder: str,
    questions: DataFrame,
    output_dir: str,
    models: DocumentModels,
    pattern: str = "*.pdf",
    steps: Collection[str] = STEPS,
    file_id: Column | None = None,
) -> DataFrame:
    """Run the selected ``steps`` on the files that match ``pattern`` and return an overview of their output.

    The overview has one row per question ``(question_id, file_id, question)`` about a file, plus one per file with
    no questions. ``file_id`` is an expression over ``file_name`` and defaults to that column. Missing or unreadable
    files have ``loaded`` set to false; see the ``documents`` table in ``output_dir`` for load errors.
    """
    if unknown := set(steps) - set(STEPS):
        raise ValueError(f"unknown steps {sorted(unknown)}; choose from {STEPS}")
    spark = questions.sparkSession
    files = read_binary_files(spark, folder, pattern)
    files = files.withColumn(
        "file_id", F.col("file_name") if file_id is None else file_id
    )
    loaded = write_parquet(
        documents.load_documents(files, models.page_texts),
        join_path(output_dir, "documents"),
    )
    valid_questions = questions.select("question_id", "file_id", "question").dropna(
        subset="file_id"
    )
    runner = _StepRunner(files, loaded, valid_questions, output_dir, models)
    reports = run_concurrently(
        spark,
        lambda step: getattr(runner, step)(),
        [step for step in STEPS if step in steps],
    )

    def join_reports(df: DataFrame, join_key: str) -> DataFrame:
        matching_reports = (report for report in reports if join_key in report.columns)
        return reduce(
            lambda joined, report: joined.join(report, join_key, "left"),
            matching_reports,
            df,
        )

    per_question = join_reports(valid_questions.drop("question"), "question_id")
    unreferenced_files = loaded.select("file_id").join(
        valid_questions.select("file_id").distinct(), "file_id", "left_anti"
    )
    per_file = join_reports(loaded.select("file_id", "loaded", "n_pages"), "file_id")
    overview_rows = per_question.unionByName(
        unreferenced_files, allowMissingColumns=True
    )
    overview = lookup_join(
        overview_rows, per_file, ["file_id"], "left", identity=["question_id"]
    )
    leading_columns = ["file_id", "question_id", "loaded", "n_pages"]
    defaults = {
        "loaded": False,
        **{name: 0 for name in per_file.columns if name not in leading_columns},
    }
    return overview.fillna(defaults).select(
        *dict.fromkeys([*leading_columns, *overview.columns])
    )
