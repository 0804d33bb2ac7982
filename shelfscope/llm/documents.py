"""Column expressions and join helpers shared by the document operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    struct,
    translate,
    when,
    xxhash64,
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 converted to the replacement character."""
    return make_valid_utf8(text_or_empty()).alias("text")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def row_key(*extra_cols: str) -> Column:
    """Build a key for joining results back to their rows, even with null or duplicate IDs.

    The key is never null. Rows share it only if their ID, text and ``extra_cols`` are equal.
    """
    hashes = (xxhash64(name) for name in ("text", *extra_cols))
    return concat_ws(":", "doc_id", *hashes).alias("row_key")


def wrap_documents(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Wrap each row in a ``document`` struct with its key to avoid name collisions in joins."""
    return documents.select(row_key(*extra_cols), struct("*").alias("document"))


def unwrap_documents(wrapped: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the original columns. Passing a new ``text`` also updates ``n_chars``, if present."""
    if text is None:
        return wrapped.select("document.*")
    edited = wrapped.select("document", text.alias("edited"))
    document = col("document").withField("text", col("edited"))
    schema = wrapped.schema["document"].dataType
    if "n_chars" in schema.names:
        length = F.length("edited").cast(schema["n_chars"].dataType)
        is_unchanged = col("edited").eqNullSafe(col("document.text"))
        n_chars = when(is_unchanged, col("document.n_chars")).otherwise(length)
        document = document.withField("n_chars", n_chars)
    return edited.select(document.alias("document")).select("document.*")
