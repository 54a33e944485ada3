"""Jobs that run the corpus operators on a directory containing `documents`, `pages` and `embeddings` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, sha2
from airtally.llm.bpe_coding import encode_bpe
from airtally.llm.embedding_dedup import embedding_duplicates
from airtally.llm.html_extraction import extract_main_text
from airtally.llm.inputs import read_corpus, tokenizer_file
from airtally.llm.line_dedup import dedup_lines
from airtally.llm.mixing import plan_mix
from airtally.llm.ngram_join import ngram_components
from airtally.llm.periodic_runs import collapse_runs
from airtally.llm.quality_classifier import train_quality_classifier
from airtally.llm.quality_rules import score_quality
from airtally.llm.sentence_pieces import encode_pieces
from airtally.llm.token_output import read_token_files, write_token_files
from airtally.llm.whitening import COMPONENTS, whiten
from airtally.sources.scratch import new_scratch_path

# Source weights cycle through 3, 1, 2. The total budget is 1.5x the corpus word count, capped at two epochs.
MIX = {"weights": (3, 1, 2), "total_share": 1.5, "max_epochs": 2}
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
N_BEST = 3


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, rule-based quality score and filter decision."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = score_quality(read_corpus(spark, data_dir))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in the training mix."""
    return plan_mix(read_corpus(spark, data_dir), **MIX).drop("doc_key")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus and return each document's remaining text."""
    return dedup_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's location and checksum."""
    output_dir = output or new_scratch_path(spark, "tokens")
    tokenizer = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(read_corpus(spark, data_dir), output_dir, tokenizer, END_ID)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is the group's representative."""
    return embedding_duplicates(
        read_corpus(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on weak labels and score each document."""
    documents = read_corpus(spark, data_dir)
    return train_quality_classifier(documents).score(documents)


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's n-best segmentations, their scores, and whether they decode to the original text."""
    return encode_pieces(
        read_corpus(spark, data_dir), tokenizer_file(PIECE_MODEL, tokenizer_dir), N_BEST
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 over four-word shingles."""
    return ngram_components(
        read_corpus(spark, data_dir), words=4, min_jaccard=0.85
    ).drop("doc_key")


def bpe_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as byte-level BPE token ids."""
    return encode_bpe(
        read_corpus(spark, data_dir), tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its ids and decoded text."""
    tokenizer = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    encoded = encode_bpe(read_corpus(spark, data_dir), tokenizer, with_decoded=True)
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("text", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def collapsed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's runs of repeated words and its text with every run collapsed to one period."""
    return collapse_runs(read_corpus(spark, data_dir))


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = COMPONENTS
) -> DataFrame:
    """Project each vector onto the top principal components, scaled to unit variance."""
    return whiten(read_corpus(spark, data_dir, "embeddings"), components).rows
