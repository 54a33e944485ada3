"""Column expressions for documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with the empty string."""
    return make_valid_utf8(coalesce(col(column_name), lit("")))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD)).cast("long")


def document_key() -> Column:
    """Return a hash key that distinguishes rows with different text even if `doc_id` is null or duplicated."""
    return xxhash64("doc_id", "text")


def with_document_keys(documents: DataFrame, key: Column) -> DataFrame:
    """Pack each document into a `row` struct to avoid column name collisions, and add key columns.

    `doc_key` holds `key`. `identity` combines it with `doc_id` to form a null-safe join key.
    """
    packed = documents.select(struct("*").alias("row"), key.alias("doc_key"))
    return packed.withColumn("identity", struct("doc_key", "row.doc_id"))


def join_decisions(
    keyed_documents: DataFrame, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the output of `with_document_keys` to a narrow table keyed by `doc_id` and `doc_key`."""
    keyed_decisions = decisions.withColumn(
        "identity", struct("doc_key", "doc_id")
    ).drop("doc_key", "doc_id")
    # Use a shuffle hash join to avoid sorting the document text.
    return keyed_documents.join(keyed_decisions.hint("shuffle_hash"), "identity", how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]
