"""Batch language model inference over a DataFrame of prompts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.models.batch import BATCH_SIZE, fault_tolerant_model
from lakeworks.models.generation import GeneratorLoader

MAX_COMPLETION_TOKENS = 200


def generate(
    prompts: DataFrame,
    load_generator: GeneratorLoader,
    max_tokens: int = MAX_COMPLETION_TOKENS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add the model's ``response`` to each ``prompt``, or an ``error`` if the prompt is null or generation fails."""

    def load_model():
        model = load_generator()
        return lambda batch: model(batch, max_tokens)

    generated = prompts.withColumn(
        "generated",
        fault_tolerant_model(load_model, "string", batch_size)(F.col("prompt")),
    )
    error = F.when(F.col("prompt").isNull(), "there is no prompt").otherwise(
        F.col("generated.error")
    )
    return generated.withColumns(
        {"response": F.col("generated.value"), "error": error}
    ).drop("generated")
