"""Weighted sampling of sources with exact word budgets.

Each document gets a deterministic pseudorandom key. Documents are range-sorted by source and key, a
distributed prefix sum computes each document's word offset within its source, and each source is
truncated at its budget. A budget larger than the source is filled with full epochs first. Sources are
never collected to the driver, so their cardinality can be very high (e.g. one per web host).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    regexp_extract_all,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from airtally.llm.common.columns import (
    SPACE,
    WORD,
    join_decisions,
    with_document_keys,
    text_or_empty,
    word_count,
)
from airtally.llm.common.prefix_sums import with_exclusive_prefix_sums
from airtally.llm.common.staging import stored
from airtally.operators.salting import join_salted, with_salt, collect_salts
from airtally.sources.inputs import small_table

# Weights keyed by source name, or a sequence assigned cyclically to sources in code-point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of words to sample from each document.

    The total budget, `total_share` times the corpus word count, is allocated to sources by weight. Each
    target is capped at `max_epochs` times the source's size; the excess is redistributed to the other
    sources by weight, or dropped if all are capped. Sources without a weight are not sampled.

    Returns one row per input row: `doc_id`, `size`, `source_size`, `target` (per source), `taken`
    (sampled words, including repeats), `source` and `doc_key`. Within a source, `taken` sums to the
    rounded target. A null source is treated as a separate source, null or empty texts have size 0, and
    texts are counted in full regardless of length. Null ids get no special handling, and duplicate rows
    count as separate documents. Other columns are ignored. Empty input produces empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_epochs) < 0:
        raise ValueError(
            "Weights must be given, and no weight, share or number of epochs be negative."
        )
    doc_sizes = documents.select(
        "doc_id",
        # Wrap the name in a struct to make the join key null-safe.
        struct(isnull("source").alias("unnamed"), col("source").alias("name")).alias(
            "source"
        ),
        _mix_key(seed).alias("doc_key"),
        word_count(text_or_empty()).alias("size"),
    )
    doc_sizes = stored(with_salt(doc_sizes, "doc_key"))
    sources = stored(
        doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), collect_salts()
        )
    )
    targets = _with_targets(
        stored(_with_weights(sources, weights)), total_share, max_epochs
    )

    doc_offsets = with_exclusive_prefix_sums(
        doc_sizes, col("source"), ["doc_key", "doc_id"], before=col("size")
    )
    budget = F.round("target").cast("long")
    last_epoch_budget = try_mod(budget, "source_size")
    full_epochs = try_divide(budget - last_epoch_budget, "source_size").cast("long")
    last_epoch_words = least(
        "size", greatest(last_epoch_budget - col("before"), lit(0))
    )
    sampled_words = zeroifnull(full_epochs * col("size") + last_epoch_words).alias(
        "taken"
    )
    return join_salted(doc_offsets, targets, "source").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        col("source.name").alias("source"),
        "doc_key",
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Apply `plan_mix`, returning one row per sampled document and epoch, with all input columns.

    `epoch` is zero-based and overwrites any existing column of that name. The document that exhausts a
    source's budget is truncated after its last sampled word. Documents without words are never sampled.
    """
    plan = plan_mix(documents, weights, total_share, max_epochs, seed)
    sampled_docs = stored(
        plan.filter("taken > 0").select("doc_id", "doc_key", "size", "taken")
    )
    rows = join_decisions(
        with_document_keys(documents, _mix_key(seed)).dropDuplicates(["identity"]),
        sampled_docs,
    )
    epochs = rows.withColumn(
        "epoch", explode(expr("sequence(0, (taken - 1) DIV size)"))
    )
    text = col("row.text")
    remaining_words = col("taken") - col("epoch") * col("size")
    truncated_text = when(
        remaining_words < col("size"), _first_words(text, remaining_words)
    ).otherwise(text)
    row = col("row").withField("text", truncated_text).withField("epoch", col("epoch"))
    return epochs.select(row.alias("row")).select("row.*")


def _mix_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", text_or_empty())


def _first_words(text: Column, count: Column) -> Column:
    spaced_words = regexp_extract_all(text, lit(rf"\G{SPACE}*+{WORD}"), 0)
    return array_join(F.slice(spaced_words, 1, count.cast("int")), "")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_lookup = small_table(
            sources.sparkSession, list(weights.items()), "name string, weight double"
        )
        return (
            sources.join(weight_lookup, expr("source.name <=> name"), "left")
            .drop("name")
            .fillna({"weight": 0})
        )
    ranked = with_exclusive_prefix_sums(sources, lit(0), ["source"], rank=lit(1))
    weight_cycle = lit([float(weight) for weight in weights])
    return ranked.withColumn("weight", weight_cycle[col("rank") % len(weights)]).drop(
        "rank"
    )


def _with_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: each source gets `level` words per unit of weight, up to its cap.

    Sources are sorted by the level at which they reach their cap. Each gives a candidate level, assuming
    all preceding sources are capped and the rest share the remaining budget. The final level is the
    maximum of these candidates.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    sources = sources.withColumn("cap", col("source_size") * float(max_epochs))
    weighted_sources = sources.filter("weight > 0").withColumn(
        "full_at", col("cap") / col("weight")
    )
    prefix_sums = with_exclusive_prefix_sums(
        weighted_sources,
        lit(0),
        ["full_at", "source"],
        full_words=col("cap"),
        full_weights=col("weight"),
    )
    remaining_words = total_share * (total_words or 0) - col("full_words")
    remaining_weight = greatest((total_weight or 0) - col("full_weights"), "weight")
    level = prefix_sums.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    target = least("cap", col("weight") * level).alias("target")
    return sources.select("source", "salts", "source_size", target)
