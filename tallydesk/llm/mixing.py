"""Mix sources according to target weights, with exact word budgets.

Each source's documents are ordered by hash and read in that order for as many epochs as it takes to exhaust the
source's budget. Prefix sums of the word counts locate the cutoff in the last epoch. Only that cutoff, one row
per source, is joined back to the documents.

A null source is treated as a separate source, and a null text has no words. Duplicate rows are all counted. They
share a sort key, so if the cutoff falls on them, the remaining words are split evenly among them, rounded down.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.frames import (
    nest_columns,
    nulls_last_key,
    rows_per_range,
    unnest_columns,
    with_prefix_sum,
)
from tallydesk.llm.text import WORD_PATTERN, first_words, whole_text, word_count
from tallydesk.operators.materialize import (
    broadcast_if_small,
    checkpoint_to_storage,
    estimated_size_agg,
)
from tallydesk.operators.ordering import OrderedGroups


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` by repeating `cycle` over the sources in code point order, nulls last."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    numbered = (
        OrderedGroups.by_range(sources, [], ["source"]).with_row_number("place").rows
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        ((F.col("place") - 1) % len(cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


class SourceMix:
    """A mix of `share` times the corpus word count, allocated across sources by `weights` (`source`, `weight`).

    Each source is capped at `max_epochs` epochs, and any shortfall is redistributed to the others by weight.
    A source without a positive weight contributes nothing. The mix is deterministic for a given `seed`,
    regardless of partitioning. Empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        *,
        share: float = 1.0,
        max_epochs: float = 4.0,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        self._id_column = id_column
        self._text_column = text_column
        self._source_column = source_column
        origin = nulls_last_key(source_column)
        key = F.xxhash64(F.lit(seed), id_column, text_column)
        self._docs = nest_columns(docs, origin=origin, key=key)
        size = word_count(whole_text(text_column))
        self._sizes = checkpoint_to_storage(
            docs.select(id_column, origin, key, size).toDF(
                "id", "origin", "key", "size"
            )
        )

        source_weights = weights.groupBy(nulls_last_key("source").alias("origin")).agg(
            F.max("weight").alias("weight")
        )
        sources = checkpoint_to_storage(
            self._sizes.groupBy("origin")
            .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
            .join(source_weights, "origin", "left")
            .withColumn(
                "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
            )
            .withColumn("most", F.col("source_size") * float(max_epochs))
        )
        sum_exprs = [
            F.zeroifnull(F.sum(name)) for name in ("n_docs", "source_size", "weight")
        ]
        n_docs, n_words, total_weight, n_bytes = sources.agg(
            *sum_exprs, estimated_size_agg(sources)
        ).first()
        budgets = _with_word_budgets(
            sources, _solve_words_per_weight(sources, share * n_words, total_weight)
        )
        cutoffs = _find_epoch_cutoffs(
            self._sizes, broadcast_if_small(budgets, 2 * n_bytes), n_docs
        )
        self._sources = broadcast_if_small(budgets.join(cutoffs, "origin", "left"))

    def takings(self) -> DataFrame:
        """Return each row's id, source, `size` and words sampled (`taken`), with its `source_size` and `target`."""
        size = F.col("size")
        key = F.col("key")
        cutoff = F.col("cut_key")
        last_epoch_words = (
            F.when(key < cutoff, size)
            .when(key == cutoff, F.least(size, "cut_words"))
            .otherwise(0)
        )
        return self._sizes.join(self._sources, "origin").select(
            F.col("id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            (F.col("n_epochs") * size + last_epoch_words).alias("taken"),
            F.col("origin.value").alias(self._source_column),
        )

    def documents(self, epoch_column: str | None = "epoch") -> DataFrame:
        """Return one copy of each row per epoch that samples words from it, truncating the text at the cutoff.

        All columns are preserved, including ids. `epoch_column` is added or replaced with the zero-based epoch.
        """
        text = whole_text(F.col("row")[self._text_column])
        epoch = F.col("epoch")
        is_at_cutoff = (F.col("key") == F.col("cut_key")) & (F.col("cut_words") > 0)
        copies = (
            self._docs.filter(text.rlike(WORD_PATTERN))
            .join(self._sources, "origin")
            .withColumn(
                "n_whole",
                F.col("n_epochs") + _indicator(F.col("key") < F.col("cut_key")),
            )
            .withColumn("n_copies", F.col("n_whole") + _indicator(is_at_cutoff))
            .filter("n_copies > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1)))
        )
        sampled = F.when(epoch < F.col("n_whole"), text).otherwise(
            first_words(text, F.col("cut_words"))
        )
        return unnest_columns(
            copies,
            **{self._text_column: sampled},
            **({epoch_column: epoch} if epoch_column else {}),
        )


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _solve_words_per_weight(
    sources: DataFrame, n_words: float, total_weight: float
) -> float:
    """Solve for the water-filling level at which min(weight * level, `most`) sums to `n_words` across sources.

    Sources reach their cap in order of most / weight. Treating any prefix of that order as capped gives a lower
    bound on the level, and the correct prefix gives the exact level, so the solution is the maximum over prefixes.
    """
    active_sources = sources.filter("weight > 0").withColumn(
        "dry_at", F.col("most") / F.col("weight")
    )
    ordered = OrderedGroups.by_range(
        active_sources, [], ["dry_at", "origin"], is_pinned=True
    )
    totals = ordered.with_running_total("dry_words", F.col("most")).with_running_total(
        "dry_weight", F.col("weight")
    )
    remaining_words = n_words - (F.col("dry_words") - F.col("most"))
    remaining_weight = F.greatest(
        total_weight - F.col("dry_weight"), F.lit(0.0)
    ) + F.col("weight")
    return totals.rows.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0


def _with_word_budgets(sources: DataFrame, words_per_weight: float) -> DataFrame:
    """Add each source's `target` and integer word `budget`, split into full `n_epochs` and a `last_words` remainder."""
    return (
        sources.withColumn(
            "target", F.least(F.col("weight") * words_per_weight, "most")
        )
        .withColumn(
            "budget", F.least(F.round("target"), F.floor("most")).cast("bigint")
        )
        .withColumn("n_epochs", F.expr("budget div greatest(source_size, 1)"))
        .withColumn("last_words", F.expr("budget - n_epochs * source_size"))
    )


def _find_epoch_cutoffs(sizes: DataFrame, budgets: DataFrame, n_docs: int) -> DataFrame:
    """Find where each non-empty source's last epoch ends: after `cut_words` words of the row with key `cut_key`."""
    sizes_by_key = sizes.groupBy("origin", "key").agg(
        F.sum("size").alias("words"), F.count("*").alias("n_rows")
    )
    n_ranges = F.ceil(F.col("n_docs") / rows_per_range(sizes.sparkSession, n_docs))
    return (
        with_prefix_sum(
            sizes_by_key.join(budgets, "origin"),
            "before",
            F.col("words"),
            "origin",
            "key",
            n_ranges,
        )
        .filter("before <= last_words AND last_words < before + words")
        .selectExpr(
            "origin", "key AS cut_key", "(last_words - before) div n_rows AS cut_words"
        )
    )
