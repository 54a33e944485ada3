"""Text statistics used by the quality rules. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from airtally.llm.common import arrays

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a three-word window that occurs more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_plain_words": "words of letters, not all capitals, apart from punctuation at their ends",
    "n_letterless_words": "words without a letter",
    "n_upper_words": "words of several letters, all in upper case",
    "n_stop_words": "function words that are not all capitals",
    "n_sentences": "words that end with a single full stop, question mark or exclamation mark",
}

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = ".,;:!?¡¿\"'()[]«»“”„‘’…"
_SENTENCE_END = r"""[^.!?][.!?。]["')»”’]?$"""

# The most common stop words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on are as with be by at this have from or not
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par pas au sur avec
    el y los del se las por con no una su para es al lo
""".split()


def text_signals(text: Column) -> Column:
    """Compute all `SIGNALS` for a non-null text column and return them as a struct."""
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    # Mark the UDF nondeterministic to block predicate pushdown, which would evaluate it twice.
    return arrow_udf(_signals, schema).asNondeterministic()(text)


def repeated_words(words: arrays.TokenizedTexts) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    vocabulary_size = len(words.vocabulary)
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    ngram_ids = words.owners[starts] * vocabulary_size + words.ids[starts]
    for offset in (1, 2):
        ngram_ids = arrays.dense_ids(
            ngram_ids * vocabulary_size + words.ids[starts + offset]
        )
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[starts[:, None] + np.arange(3)] = True
    return is_repeated


def _signals(texts: pa.Array) -> pa.Array:
    counts = {name: np.zeros(len(texts), np.int64) for name in SIGNALS}
    for chunk in arrays.chunk_slices(texts):
        for name, values in (
            _word_signals(texts[chunk]) | _line_signals(texts[chunk])
        ).items():
            counts[name][chunk] = values
    return pa.StructArray.from_arrays(list(counts.values()), list(counts))


def _word_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = arrays.split_words(texts)
    text_word_keys, counts = np.unique(
        words.owners << 32 | words.ids, return_counts=True
    )
    text_indices = text_word_keys >> 32
    ids = text_word_keys & 0xFFFFFFFF
    max_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_counts, text_indices, counts)
    weights = {
        name: counts * np.asarray(signal)[ids]
        for name, signal in _vocabulary_signals(words.vocabulary).items()
    }
    weights |= {"n_words": counts, "n_distinct_words": None}
    return {
        **{
            name: np.bincount(text_indices, values, len(texts))
            for name, values in weights.items()
        },
        "n_top_word": max_counts,
        "n_repeat_words": np.bincount(
            words.owners[repeated_words(words)], minlength=len(texts)
        ),
    }


def _vocabulary_signals(vocabulary: pa.Array) -> dict[str, pa.Array | np.ndarray]:
    """Compute each vocabulary word's per-occurrence contribution to the signals."""
    data, offsets = arrays.string_bytes(vocabulary)
    trimmed = pc.utf8_trim(vocabulary, _PUNCTUATION)
    is_upper = pc.and_(
        pc.utf8_is_upper(trimmed), pc.greater(pc.utf8_length(trimmed), 1)
    )
    return {
        "word_chars": pc.utf8_length(vocabulary),
        "n_symbols": arrays.segment_sums(
            np.isin(np.arange(256), list(_SYMBOLS))[data], offsets
        ),
        "n_plain_words": pc.and_not(pc.utf8_is_alpha(trimmed), is_upper),
        "n_letterless_words": pc.invert(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_upper_words": is_upper,
        "n_stop_words": pc.and_not(
            pc.is_in(pc.utf8_lower(trimmed), pa.array(STOP_WORDS)), is_upper
        ),
        "n_sentences": pc.match_substring_regex(vocabulary, _SENTENCE_END),
    }


def _line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[has_word]
    distinct_keys = np.unique(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct_keys >> 32, minlength=len(texts)),
    }
