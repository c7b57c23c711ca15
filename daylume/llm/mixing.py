"""Mix data sources according to target weights using weighted fair queueing."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle
from math import ceil, log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
    zeroifnull,
)

from daylume.llm.corpus import join_full_rows, row_key, word_count
from daylume.llm.ordering import seeded_uniform, with_total_before
from daylume.llm.sources import Source, aggregate_by_source, join_source_values
from daylume.workspace import materialize

Weights = Mapping[Source, float]


@dataclass(frozen=True)
class Mix:
    """A mixed stream of documents.

    ``sized`` has one narrow metadata row per row of ``docs``. ``draws`` has one row each time a document is sampled,
    with its ``epoch``, its virtual ``finish`` time and its consecutive ``position`` in the stream.
    """

    docs: DataFrame
    sized: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, sampled size (``taken``) and source."""
        sampled_sizes = self.draws.groupBy("row_no").agg(F.sum("size").alias("taken"))
        return self.sized.join(sampled_sizes, "row_no", "left").select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def documents(self, *draw_cols: str) -> DataFrame:
        """Return the full ``docs`` row for each draw, followed by the ``draw_cols`` columns from ``draws``."""
        return join_full_rows(
            self.docs, self.draws, row_key("text", "source"), *draw_cols
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Sample and interleave documents so that every segment of the stream follows the sources' target proportions.

    ``budget`` defaults to the corpus size and is allocated by ``compute_source_targets``. Each source queues its
    documents in a seeded random order, reshuffled for every epoch needed to reach its target. A document's virtual
    finish time is its source's cumulative queued size, including that document, divided by the target. The queues are
    merged by finish time and truncated after the last whole document that fits the budget. Any shortfall against a
    source's target is therefore smaller than one of its documents.

    ``weights`` may be a callable, which receives the sources sorted by code point with null last. ``size`` defaults to
    the word count; pass another measure, such as a token count, to override it. Null is treated as a regular source.
    Sources without a weight and documents of null or zero size are never sampled. Duplicate rows are queued
    independently. Ties in finish time are broken by source. Empty input returns an empty mix.
    """
    size_col = word_count() if size is None else greatest(size.cast("long"), lit(0))
    projected = docs.select(
        row_key("text", "source"), col("source").cast("string"), size_col.alias("size")
    )
    doc_sizes = materialize(
        projected.withColumn("row_no", monotonically_increasing_id()), "sizes"
    )

    sizes = aggregate_by_source(doc_sizes, F.sum("size"))
    budget = sum(sizes.values()) if budget is None else budget
    targets = compute_source_targets(
        sizes,
        weights(list(sizes)) if callable(weights) else weights,
        budget,
        max_epochs,
    )
    stats = [
        (name, total, float(targets[name]), ceil(targets[name] / (total or 1)))
        for name, total in sizes.items()
    ]
    sized_docs = join_source_values(
        doc_sizes, stats, "source_size long, target double, epochs int"
    )
    max_finish = max(
        (epochs * total / target for _, total, target, epochs in stats if epochs),
        default=1.0,
    )
    return Mix(
        docs,
        sized_docs,
        _merge_queues(_build_source_queues(sized_docs, seed), budget, max_finish),
    )


def compute_source_targets(
    sizes: Mapping[Source, int], weights: Weights, budget: int, max_epochs: int
) -> dict:
    """Return each source's exact weighted share of ``budget``, capped at ``max_epochs`` times its size.

    Any excess over a cap is redistributed to the other sources by weight. If all sources are capped, the targets sum
    to less than the budget.
    """
    if budget < 0 or max_epochs < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "the budget and the weights must not be negative, and max_epochs must be at least 1"
        )
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    budget_left = Fraction(budget)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            Fraction(max_epochs * sizes[source]),
            budget_left * active_weights[source] / weight_left,
        )
        budget_left -= targets[source]
        weight_left -= active_weights[source]
    return targets


def cycle_weights(pattern: Sequence[float]) -> Callable[[list[Source]], Weights]:
    """Return a function that assigns weights to the sources in order by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def _build_source_queues(sized_docs: DataFrame, seed: int) -> DataFrame:
    """Return every queued document with its virtual finish time, which is 1 when its source reaches the target.

    ``surplus`` is the source's cumulative queued size before the document, minus its target.
    """
    shuffled = (
        sized_docs.filter((col("size") > 0) & (col("epochs") > 0))
        .withColumn("epoch", explode(sequence(lit(0), col("epochs") - 1)))
        .withColumn(
            "place",
            (col("epoch") + seeded_uniform(seed, "epoch", "row_key")) / col("epochs"),
        )
    )
    queued = with_total_before(
        shuffled, "place", ["epoch", "row_key", "row_no"], ["source"], ahead=col("size")
    )
    finish = ((col("ahead") + col("size")) / col("target")).alias("finish")
    surplus = (col("ahead") - F.ceil("target")).alias("surplus")
    return materialize(
        queued.select("row_no", "row_key", "source", "size", "epoch", finish, surplus),
        "queues",
    )


def _merge_queues(queues: DataFrame, budget: int, max_finish: float) -> DataFrame:
    """Merge the queues by finish time and return the prefix that fits the budget.

    Documents that finish by time 1 leave some slack in the budget, less than one document per source. Once a source's
    surplus alone exceeds that slack, the budget is exhausted, so the rest of its queue is pruned before sorting.
    """
    finish = col("finish")
    slack = (
        budget - queues.filter(finish <= 1).agg(zeroifnull(F.sum("size"))).first()[0]
    )
    # Finish times above 1 get half of the sort buckets, on a log scale, since targets differ by orders of magnitude.
    scaled_excess = F.log1p((finish - 1) * budget) / log1p(max_finish * (budget + 1))
    eligible = queues.filter(col("surplus") <= slack).drop("surplus")
    with_sort_key = eligible.withColumn(
        "place", when(finish <= 1, finish).otherwise(1 + scaled_excess) / 2
    )
    merged = with_total_before(
        with_sort_key, "place", ["finish", "source"], spent=col("size"), position=lit(1)
    )
    return merged.filter(col("spent") + col("size") <= budget).drop("place", "spent")
