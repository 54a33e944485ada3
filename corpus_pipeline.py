"""Turn raw documents into token IDs: filter, deduplicate lines, drop near-duplicates, mix sources and tokenize."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length

from airtally.llm.common.columns import word_count
from airtally.llm.inputs import read_corpus, tokenizer_file
from airtally.llm.line_dedup import dedup_lines
from airtally.llm.mixing import mix_sources
from airtally.llm.ngram_join import drop_near_duplicates
from airtally.llm.quality_rules import MIN_WORDS, filter_quality
from airtally.llm.queries import MIX, N_BEST, PIECE_MODEL
from airtally.llm.sentence_pieces import encode_pieces
from airtally.sources.scratch import new_scratch_path, tidy_staging

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Texts are scored without truncation, and the quality threshold is inclusive. Duplicate rows get the same
    result, and nulls in other columns pass through. Extra columns are dropped; empty input gives empty output.
    """
    return filter_quality(docs.select(COLUMNS))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, dropping documents that lose lines and end up under `MIN_WORDS` words.

    Ties go to the first line in the document with the lowest ID, nulls last. Null and empty texts pass through,
    texts are processed without truncation, and duplicate rows get the same result. Extra columns are dropped;
    empty input gives empty output.
    """
    deduplicated = dedup_lines(docs.select(COLUMNS))
    should_keep = (col("n_removed_lines") == 0) | (word_count(col("text")) >= MIN_WORDS)
    return _recompute_n_chars(deduplicated.filter(should_keep))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Line deduplication reduces a near-duplicate to the lines that differ. A document that has lost over 20% of
    its original text in `sf_dir` no longer represents that text, so both versions are compared.

    The threshold is inclusive. Null and empty texts never match, texts are compared without truncation,
    duplicate rows are kept once, and null IDs sort last. Extra columns are dropped; empty input gives empty
    output.
    """
    current_lengths = docs.groupBy("doc_id").agg(
        F.max(length("text")).alias("chars_left")
    )
    joined = (
        read_corpus(spark, sf_dir)
        .select("doc_id", "text")
        .join(current_lengths.hint("shuffle_hash"), "doc_id")
    )
    originals = joined.filter(col("chars_left") < 0.8 * length("text"))
    return drop_near_duplicates(
        docs.select(COLUMNS), words=5, min_jaccard=0.8, earlier=originals
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of the words.

    A null source is a separate source, and null or empty text has zero words. Documents are ordered by a hash of
    ID and text, so the mix is deterministic even with ties and duplicate rows. Only the text that exhausts a
    source's budget is truncated, regardless of length. Extra columns are dropped; empty input gives empty output.
    """
    return _recompute_n_chars(mix_sources(docs.select(COLUMNS), **MIX))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute the n-best SentencePiece segmentations for each row of the mix, including duplicates.

    Null or empty text yields one empty segmentation, texts are encoded without truncation, and tied paths are
    ordered deterministically. Null IDs pass through. Extra columns are dropped; empty input gives empty output.
    """
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL), N_BEST)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("sentence_pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, with each stage reading the previous stage's Parquet output.

    Each stage writes to `<output>/<stage>`, which must not exist yet. `output` defaults to a new shared directory.
    """
    output_dir = output or new_scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        with tidy_staging():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    ).select(COLUMNS)
