"""Fixed-length sequences of token ids for causal language-model training."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

SEQUENCE_LENGTH = 512
# Label value ignored by the training loss.
IGNORED_LABEL = -100

PaddingSide = Literal["left", "right"]


def pad_truncate(
    ids: Column, pad_id: int, length: int = SEQUENCE_LENGTH, side: PaddingSide = "left"
) -> Column:
    """Truncate to the first ``length`` ids, or pad to ``length`` with ``pad_id`` on the given side."""
    if side not in ("left", "right"):
        raise ValueError(f"side must be 'left' or 'right', not {side!r}")
    truncated = F.slice(ids, 1, length)
    padding = F.array_repeat(F.lit(pad_id), F.greatest(length - F.size(ids), F.lit(0)))
    return (
        F.concat(padding, truncated) if side == "left" else F.concat(truncated, padding)
    )


def attention_mask(
    ids: Column, length: int = SEQUENCE_LENGTH, side: PaddingSide = "left"
) -> Column:
    """Build the attention mask from the unpadded ``ids``: 1 for real tokens and 0 for padding."""
    return pad_truncate(
        F.array_repeat(F.lit(1), F.least(F.size(ids), F.lit(length))), 0, length, side
    )


def causal_labels(input_ids: Column, pad_id: int, mask: Column | None = None) -> Column:
    """Return the unshifted ids as labels, with padding replaced by ``IGNORED_LABEL``.

    Padding is detected by ``pad_id``, which also masks real EOS tokens when the two share an id.
    Pass the attention ``mask`` to keep those tokens.
    """
    if mask is None:
        return F.transform(
            input_ids,
            lambda token: F.when(token == pad_id, IGNORED_LABEL).otherwise(token),
        )
    return F.zip_with(
        input_ids,
        mask,
        lambda token, mask_bit: F.when(mask_bit == 0, IGNORED_LABEL).otherwise(token),
    )
