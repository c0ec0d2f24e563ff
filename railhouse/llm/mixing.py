"""Mix sources to target weights using pivotal dependent rounding. Built-in Spark functions only.

A source's target divided by its size is the sampling rate of its documents. The integer part gives
the guaranteed number of copies. For the fractional part, pairs of documents randomly transfer mass
(expected word count) until one is rounded up or down (Deville and Tillé, 1998; Srinivasan, 2001).
Each step preserves the total and each document's expectation. The unresolved document moves up an
aggregation tree, so a large source is spread over many tasks, and each source ends with one
unresolved document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.llm.rows import (
    deduplicate_by_id,
    hint_no_broadcast,
    temp_column_name,
    workspace,
)
from railhouse.llm.words import word_count
from railhouse.operators.numbering import with_row_number
from railhouse.sources.scratch import Scratch, pin

MAX_COPIES = 3

# Approximate number of rounding candidates per node of the aggregation tree.
FAN_IN = 64

# Per-node state: the unresolved document (`held`) and the ids that were rounded up (`won`).
_CANDIDATE_TYPE = "struct<size: long, doc_id: long, mass: double, draw: double>"
_ROUNDING_STATE_TYPE = f"struct<held: {_CANDIDATE_TYPE}, won: array<long>>"


def round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    with Scratch(documents.sparkSession, "weights") as scratch:
        is_null_source = F.col("source").isNull().alias("unnamed")
        sources = scratch.pin(documents.select(is_null_source, "source").distinct())
        sort_columns = ["unnamed", "source"]
        numbered = with_row_number(
            sources.frame, sort_columns, "place", scratch, first=0, at_most=sources.rows
        )
        weight = F.get(
            F.lit([float(weight) for weight in weight_cycle]),
            F.col("place") % len(weight_cycle),
        )
        return pin(numbered.select("source", weight.alias("weight"))).frame


def mix(
    documents: DataFrame, weights: DataFrame, copy_column: str = "copy", **options
) -> DataFrame:
    """Resample ``documents`` according to ``plan_mix``, numbering copies from 0 in ``copy_column``."""
    documents = deduplicate_by_id(documents, "doc_id", "text", "source")
    count_column = temp_column_name("copies")
    plan = _build_mix_plan(documents, weights, **options).select(
        "doc_id", F.col("copies").alias(count_column)
    )
    sampled = documents.join(
        hint_no_broadcast(plan.filter(F.col(count_column) > 0)), "doc_id"
    )
    return sampled.withColumn(
        copy_column, F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))
    ).drop(count_column)


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each document the mix includes.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``, with sizes
    in words. The budget is ``fraction`` of the total word count, split across sources by ``weights``
    (source, weight). Each target is capped at ``max_copies`` times the source's size, and the excess
    is redistributed by weight. A source's sampled word count is within half a document of its
    target. The plan depends on the seed, but not on input order or partitioning.

    A null source is treated as a regular source. Sources without a positive weight are not sampled,
    and multiple weights for the same source are summed. For a text with no words, the sampling rate
    is rounded to the nearest integer. Null and duplicate ids are handled by ``deduplicate_by_id``.
    """
    documents = documents.select("doc_id", "text", "source")
    documents = deduplicate_by_id(documents, "doc_id", "text", "source")
    return _build_mix_plan(documents, weights, fraction, max_copies, seed, fan_in)


def _build_mix_plan(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    if fraction < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "needs a share from 0, at least one copy and a fan-in of two or more"
        )
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct("source").alias("origin")
    with workspace(documents.sparkSession, "mix") as scratch:
        doc_sizes = documents.select(
            F.col("doc_id").cast("long"), source_key, word_count("text").alias("size")
        )
        doc_sizes = scratch.pin(doc_sizes).frame
        sources = doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("*") / fan_in).alias("leaves"),
        )
        source_weights = (
            weights.filter("weight > 0")
            .groupBy(source_key)
            .agg(F.sum("weight").alias("weight"))
        )
        metrics = {"words": F.sum("source_size"), "leaves": F.max("leaves")}
        sources = scratch.pin(sources.join(source_weights, "origin", "left"), **metrics)
        budget = fraction * (sources.figures["words"] or 0)
        targets = _allocate_source_targets(sources.frame, budget, max_copies)
        # Materialize so the aggregation tree does not inherit this join's partitioning by source.
        docs_with_targets = scratch.pin(doc_sizes.join(targets, "origin")).frame

        rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        candidates = docs_with_targets.select(
            "origin",
            F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "leaves").alias("node"),
            "size",
            "doc_id",
            ((rate - F.floor(rate)) * F.col("size")).alias("mass"),
        ).filter("mass > 0")
        rounded_up_ids = _select_rounded_up_ids(
            candidates, sources.figures["leaves"] or 1, seed, fan_in, scratch
        )
        copies = F.when(F.col("size") == 0, F.round(rate)).otherwise(
            F.floor(rate) + F.coalesce("extra", F.lit(0))
        )
        plan = docs_with_targets.join(
            rounded_up_ids.withColumn("extra", F.lit(1)), "doc_id", "left"
        )
        output_columns = ["doc_id", "origin.source", "size", "source_size", "target"]
        return pin(
            plan.select(*output_columns, copies.cast("int").alias("copies"))
        ).frame


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing capped sources' excess (water-filling)."""
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        totals = F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        capped_words, uncapped_weight = sources.agg(*totals).first()
        if (
            not uncapped_weight
            or (updated := (budget - (capped_words or 0)) / uncapped_weight)
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = updated


def _select_rounded_up_ids(
    candidates: DataFrame, num_nodes: int, seed: int, fan_in: int, scratch: Scratch
) -> DataFrame:
    """Return each ``doc_id`` that rounds up. A source's final candidate rounds to nearest."""
    random_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(num_nodes), "doc_id"), 11)
        / 2**53
    )
    node_candidates = F.collect_list(
        F.struct("size", "doc_id", "mass", random_draw.alias("draw"))
    )
    grouped = candidates.groupBy("origin", "node").agg(
        F.sort_array(node_candidates, False).alias("entrants")
    )
    initial_state = F.struct(F.col("entrants")[0], F.array()).cast(_ROUNDING_STATE_TYPE)
    final_state = F.aggregate(
        F.slice("entrants", 2, F.size("entrants")),
        initial_state,
        _pivotal_rounding_step,
    )
    node_results = scratch.pin(
        grouped.select("origin", "node", final_state.alias("outcome"))
    ).frame

    unresolved = node_results.select(
        "origin", F.floor(F.col("node") / fan_in).alias("node"), "outcome.held.*"
    )
    if num_nodes == 1:
        rounded_up_ids = unresolved.filter(F.col("mass") * 2 >= F.col("size")).select(
            "doc_id"
        )
    else:
        rounded_up_ids = _select_rounded_up_ids(
            unresolved, -(-num_nodes // fan_in), seed, fan_in, scratch
        )
    return rounded_up_ids.union(node_results.select(F.explode("outcome.won")))


def _pivotal_rounding_step(state: Column, entrant: Column) -> Column:
    """Transfer as much mass as possible to one of two documents, preserving both expectations."""
    pivot = state["held"]
    rounded_up_ids = state["won"]
    total_mass = pivot["mass"] + entrant["mass"]
    gain = F.least(pivot["size"] - pivot["mass"], entrant["mass"])
    loss = F.least(pivot["mass"], entrant["size"] - entrant["mass"])

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        remainder = donor.withField("mass", total_mass - recipient["size"])
        round_up = F.struct(
            remainder.alias("held"),
            F.array_append(rounded_up_ids, recipient["doc_id"]).alias("won"),
        )
        round_down = F.struct(
            recipient.withField("mass", total_mass).alias("held"),
            rounded_up_ids.alias("won"),
        )
        return F.when(total_mass >= recipient["size"], round_up).otherwise(round_down)

    pivot_receives = entrant["draw"] * (gain + loss) < loss
    return F.when(pivot_receives, transfer_mass(pivot, entrant)).otherwise(
        transfer_mass(entrant, pivot)
    )
