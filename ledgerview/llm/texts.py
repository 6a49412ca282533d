"""Small helpers shared by the text operators: Arrow columns as bytes, and row keys."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf8_values(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's values as UTF-8 bytes; null reads as empty."""
    return [value or b"" for value in batch.column(column).cast(pa.large_binary()).to_pylist()]


#: A-Z in lower case; all that is neither a letter, a digit nor outside ASCII becomes a space.
NORMAL_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def normal_words(text: bytes) -> list[bytes]:
    """Words without case (A-Z) and ASCII punctuation."""
    return text.translate(NORMAL_BYTES).split()


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold: ``crc32`` of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def replace_text(documents: DataFrame, edited: DataFrame) -> DataFrame:
    """``edited`` with the columns of ``documents``, and ``n_chars`` (where there is one) counted anew."""
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        edited = edited.withColumn("n_chars", F.length("text").cast(kind))
    return edited.select(*documents.columns)
