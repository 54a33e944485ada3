"""Small test corpora and pure-Python helpers. All texts are synthetic."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airtally.sources.inputs import small_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b c",
    "naïve 🙂 İß ﬁ 漢字\x00 é",
    "\n\nx\n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row doc_key id node root salt salts size taken lost lines line_no signals votes quality kept
    n_words component_id n_shingles spans start ids cluster copies _group _range a.b""".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_FUNCTION_WORDS = "the of and to a in is that it for".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_prose(count: int, seed: int) -> str:
    """Generate twelve-word sentences, three per line, in which every third word is a function word."""
    rng = random.Random(-seed - 1)
    words = make_words(count, seed)
    words[1::3] = rng.choices(_FUNCTION_WORDS, k=len(words[1::3]))
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_junk_text(kind: int, seed: int) -> str:
    """Generate symbol spam, a keyword list, all-caps text or a single repeated word, depending on `kind`."""
    words = split_words(make_prose(90, seed))
    return [
        " ".join(word + "#$%&*"[len(word) % 5] * 3 for word in words),
        " | ".join(make_words(60, seed)),
        " ".join(word.upper() + "!!" for word in words[:30] * 3),
        " ".join([words[0]] * 90),
    ][kind % 4]


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen space-separated words in `text`."""
    words = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), num_edits),
        make_words(num_edits, seed),
    ):
        words[index] = word + "x"
    return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return small_table(spark, records, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def connected_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left and right else 0.0


def sorted_rows(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return sorted(map(tuple, rows), key=repr)
