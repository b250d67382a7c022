"""Mix sources according to target weights, with exact word counts.

Each source gets a word budget. Its documents are ordered randomly by a hash, a running word count
is computed across range partitions, and documents are selected until the budget is reached. If the
budget exceeds the source's size, the source is first repeated for as many full *epochs* as fit.

Neither a source's documents nor the list of sources is ever collected on a single node.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    split,
    when,
    xxhash64,
)

from courtform.llm.layout import (
    DOC_KEY,
    key_columns,
    keyed_rows,
    deduplicate_by_key,
    materialise,
)
from courtform.operators.ordering import with_offsets
from courtform.operators.skew import skew_safe_join

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    Attributes:
        weights: Weights by source name, with 0 for unlisted sources; or a sequence of weights
            assigned round-robin to the sources in code point order, with the null source last.
        volume: The size of the mix, as a multiple of the total size of all sources.
        max_epochs: The maximum number of passes over a source. Any shortfall is redistributed by
            weight among the sources that still have capacity.
        seed: The seed for the random ordering.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs weights and a volume that are not negative, and an epoch"
            )


def plan_mix(docs: DataFrame, config: Recipe) -> DataFrame:
    """Compute how many words to sample from each row of ``doc_id``, ``source`` and ``text``.

    Returns ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``,
    and ``taken``, which includes repeats. A source's ``taken`` sums to its rounded target. Results
    are deterministic regardless of partitioning.

    Words are separated by ASCII whitespace; a null or empty text has none, and texts of any length
    are counted in full. Null sources and ids are treated as ordinary values. Duplicate rows are
    counted separately. Other columns are ignored, and empty input gives empty output.
    """
    return _plan(docs.select("doc_id", "source", "text"), config).drop(*DOC_KEY)


def mix(docs: DataFrame, config: Recipe) -> DataFrame:
    """Build the mix by emitting each row of ``docs``, with all its columns, as often as planned.

    The document that exhausts a source's budget is truncated after the last word that fits.
    Documents with no words are dropped. Rows with the same ``doc_id``, ``source`` and ``text`` are
    all represented by one of them.
    """
    plan = _plan(docs.select("doc_id", "source", "text"), config)
    selected = (
        plan.filter("taken > 0")
        .groupBy(*DOC_KEY, "size")
        .agg(F.sum("taken").alias("taken"))
    )
    sampled = deduplicate_by_key(
        keyed_rows(docs, "source", "text").join(selected, DOC_KEY)
    )
    sampled = sampled.withColumn(
        "left", explode(sequence("taken", lit(1), -col("size")))
    )
    truncated = array_join(
        F.slice(split("row.text", _WORD_END_PATTERN), 1, expr("int(left)")), ""
    )
    text = when(col("left") < col("size"), truncated).otherwise(col("row.text"))
    return sampled.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _plan(docs: DataFrame, config: Recipe) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    doc_sizes = materialise(
        docs.select(
            "doc_id",
            "source",
            *key_columns("source", "text"),
            _sort_key(col("source")).alias("source_key"),
            word_count.alias("size"),
        )
    )
    randomised = doc_sizes.withColumn("draw", xxhash64(lit(config.seed), *DOC_KEY))
    doc_offsets = with_offsets(
        randomised, ["source_key"], ["draw", *DOC_KEY], "earlier", col("size")
    )
    return skew_safe_join(
        doc_offsets, _compute_budgets(doc_sizes, config), ["source_key"]
    ).selectExpr(
        *DOC_KEY,
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "epochs * size + least(size, greatest(remainder - earlier, 0)) AS taken",
    )


def _sort_key(source: Column) -> Column:
    """Build a non-null join key for ``source`` that sorts the null source last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _compute_budgets(doc_sizes: DataFrame, config: Recipe) -> DataFrame:
    """Compute each source's ``target`` word count, split into full ``epochs`` and a ``remainder``."""
    sources = materialise(
        doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    )
    ceiling = col("source_size") * config.max_epochs
    sources = materialise(
        _with_weights(sources, config.weights).withColumn("ceiling", ceiling)
    )
    total_words = config.volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target = least(
        col("weight") * _words_per_weight(sources, total_words), col("ceiling")
    )
    budget = "bigint(round(target))"
    epoch_size = "greatest(source_size, 1)"
    return sources.withColumn("target", target).selectExpr(
        "source_key",
        "source_size",
        "target",
        f"{budget} div {epoch_size} AS epochs",
        f"{budget} % {epoch_size} AS remainder",
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = array(*(_sort_key(lit(name)) for name in weights))
        weight_map = map_from_arrays(
            source_keys, lit([float(value) for value in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(weight_map[col("source_key")], lit(0.0))
        )
    ranked = with_offsets(sources, [], ["source_key"], "place")
    weight_index = (col("place") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit([float(value) for value in weights])[weight_index]
    )


def _words_per_weight(sources: DataFrame, total_words: float) -> float:
    """Return the words per unit weight at which the capped source budgets sum to ``total_words``.

    Sources saturate in order of ``ceiling / weight``. Each source gives a candidate rate by assuming
    that all earlier sources are saturated and splitting the remaining words by weight. No candidate
    exceeds the true rate, and that of the first unsaturated source equals it, so taking the maximum
    avoids iterative redistribution.
    """
    weighted = sources.filter("weight > 0").withColumn(
        "full_at", expr("ceiling / weight")
    )
    order = ["full_at", "source_key"]
    cumulative = materialise(
        with_offsets(weighted, [], order, "full_words", col("ceiling"))
    )
    cumulative = with_offsets(
        cumulative, [], [desc(name) for name in order], "later", col("weight")
    )
    rate = (total_words - col("full_words")) / (col("weight") + col("later"))
    return cumulative.agg(F.max(rate)).first()[0] or 0.0
