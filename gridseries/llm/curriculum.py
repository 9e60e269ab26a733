"""Mix data sources according to target weights that vary over the course of training.

A schedule defines a source's weight at evenly spaced times from 0 to 1, with linear interpolation. Its integral is the
source's cumulative token demand. Each source's documents are put in a seeded random order that repeats every epoch, and
each is positioned at the time the demand reaches its middle token. Sorting by that position interleaves all sources.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridseries.llm.scratch import store, store_for_join
from gridseries.llm.tables import join_results
from gridseries.operators.ordered import number_rows
from gridseries.operators.skew import skew_join_aggregates

# Prefix sums are computed in chunks of about this many documents, so no single task has to process a whole source.
_CHUNK_DOCS = 64
_MAX_CHUNKS = 1 << 16


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize the ``doc_id``, ``source`` and ``size`` of every row. ``size`` defaults to the word count."""
    return store(docs.select(_document_key(size).alias("row")).select("row.*"))


def _document_key(size: Column | None) -> Column:
    size = word_count() if size is None else F.greatest(size, F.lit(0)).cast("long")
    return F.struct("doc_id", "source", size.alias("size"))


def assign_schedules_round_robin(
    sizes: DataFrame, weight_schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``weight_schedules`` round-robin to the sources, sorted by code point with nulls last."""
    sources = number_rows(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    schedules = F.array(
        *(
            F.array(*(F.lit(float(weight)) for weight in weights))
            for weights in weight_schedules
        )
    )
    return sources.select(
        "source",
        schedules[((F.col("position") - 1) % len(weight_schedules)).cast("int")].alias(
            "weights"
        ),
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add ``demand``, the cumulative integral of the weights at each unit-spaced knot, and the mean ``weight``."""
    weights = F.expr(
        "transform(if(size(weights) = 1, concat(weights, weights), weights), w -> greatest(w, 0D))"
    )
    demand_sql = """aggregate(sequence(1, size(weights) - 1), array(0D),
                          (sums, i) -> array_append(sums, sums[i - 1] + (weights[i - 1] + weights[i]) / 2))"""
    deduplicated = (
        schedules.filter("size(weights) > 0")
        .groupBy("source")
        .agg(F.max(weights).alias("weights"))
    )
    return deduplicated.withColumn("demand", F.expr(demand_sql)).withColumn(
        "weight", F.element_at("demand", -1) / (F.size("weights") - 1)
    )


def _with_token_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate ``budget`` times the corpus size by weight, redistributing any excess over a source's ``max_epochs``."""
    weight = F.coalesce("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * tokens_per_weight >= cap)
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_tokens_per_weight = (
            (budget * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight * (1 + 1e-14):
            return sources.withColumn(
                "target", F.least(weight * tokens_per_weight, cap)
            )
        tokens_per_weight = next_tokens_per_weight


def _with_queue_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``ahead``, the number of tokens preceding each document in its source's seeded random order."""
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "size")
    docs = docs.withColumns({"lot": sort_key, "chunk": F.pmod(sort_key, "chunks")})

    def sum_preceding_tokens(*partition_cols: str, order: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("tokens").over(window), F.lit(0))

    chunk_totals = docs.groupBy("source", "chunk").agg(F.sum("tokens").alias("tokens"))
    chunk_offsets = chunk_totals.select(
        "source",
        "chunk",
        sum_preceding_tokens("source", order=["chunk"]).alias("chunk_start"),
    )
    offset_in_chunk = sum_preceding_tokens(
        "source", "chunk", order=["lot", "doc_id", "size"]
    )
    return skew_join_aggregates(docs, chunk_offsets, ["source", "chunk"]).withColumn(
        "ahead", F.col("chunk_start") + offset_in_chunk
    )


def _time_at_share(share: Column) -> Column:
    """Return the time, from 0 to 1, at which a source's cumulative demand reaches ``share`` of its total."""
    weights = F.col("weights")
    demand = F.col("demand")
    target_demand = share * F.element_at(demand, -1)
    segment = F.greatest(
        F.size(F.filter(demand, lambda x: x < target_demand)) - 1, F.lit(0)
    )
    remaining = target_demand - demand[segment]
    intercept = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve intercept * t + slope * t^2 / 2 = remaining, using the form that is also valid for a zero slope.
    segment_offset = F.try_divide(
        2 * remaining,
        intercept
        + F.sqrt(F.greatest(intercept * intercept + 2 * slope * remaining, F.lit(0.0))),
    )
    return (segment + F.coalesce(segment_offset, F.lit(0.0))) / (F.size(weights) - 1)


def plan_mix(
    sizes: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, the source's token ``target`` and the row's training ``positions`` to ``sizes``.

    ``sizes`` is the output of ``compute_document_sizes``; ``schedules`` has ``source`` and ``weights`` columns.
    ``budget`` times the corpus size is allocated across sources by mean weight. Documents are never split, so a source
    deviates from its target by at most half a document.

    A null source is treated as a regular source. Sources without a schedule and documents of size 0 get no positions.
    Null or negative weights count as 0. Rows with the same id, source and size are scheduled as a single document.
    Empty input produces empty output, and the result is deterministic.
    """
    source_totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.least(F.ceil(F.count("*") / _CHUNK_DOCS), F.lit(_MAX_CHUNKS)).alias("chunks"),
    )
    row_bytes = F.expr(
        "160 + nvl(octet_length(source), 0) + 16 * nvl(array_size(weights), 0)"
    )
    sources = store_for_join(
        skew_join_aggregates(
            source_totals, _integrate_schedules(schedules), ["source"], "left"
        ),
        row_bytes,
    )
    sources = _with_token_targets(sources, budget, max_epochs)

    unique_docs = sizes.groupBy("doc_id", "source", "size").agg(
        F.count("*").alias("rows"), F.sum("size").alias("tokens")
    )
    doc_offsets = _with_queue_offsets(
        skew_join_aggregates(
            unique_docs, sources.select("source", "chunks"), ["source"]
        ),
        seed,
    )
    midpoint = F.col("ahead") + F.col("tokens") / 2
    num_epochs = F.when(
        F.col("tokens") > 0, F.ceil((F.col("target") - midpoint) / F.col("source_size"))
    ).otherwise(0)
    positions = F.transform(
        F.array_repeat(midpoint, num_epochs.cast("int")),
        lambda offset, epoch: _time_at_share(
            (offset + epoch * F.col("source_size")) / F.col("target")
        ),
    )
    scheduled = skew_join_aggregates(
        doc_offsets, sources.drop("chunks"), ["source"]
    ).withColumn("positions", positions)
    exploded = scheduled.withColumn("copy", F.explode(F.sequence(F.lit(1), "rows")))
    return exploded.select(
        "doc_id", "source", "size", "source_size", "target", "positions"
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Return one row per document and zero-based ``epoch``, range-partitioned and sorted by ``position``, then id."""
    exploded = plan.drop("epoch", "position").select(
        "*", F.posexplode("positions").alias("epoch", "position")
    )
    sort_cols = ["position", "doc_id", "source"]
    return (
        exploded.drop("positions")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )


def mix_documents(
    docs: DataFrame, plan: DataFrame, size: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs`` in training order. ``plan`` must have been built with the same ``size``."""
    join_key = F.struct("doc_id", "source", "size").alias("key")
    positions_by_key = (
        plan.filter("size(positions) > 0")
        .groupBy(join_key)
        .agg(F.max("positions").alias("positions"))
    )
    return build_training_order(
        join_results(
            docs,
            _document_key(size),
            store_for_join(positions_by_key, 160 + 8 * F.size("positions")),
            "inner",
        )
    )


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``shard`` and ``row`` so that the order of a written mix can be recovered after a shuffle.

    They hold the part file number and the row index within that file. For data not read from files, they hold the
    partition id and the row index within that partition.
    """
    try:
        file_metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumns(
            {
                "shard": F.spark_partition_id(),
                "row": F.monotonically_increasing_id() % 2**33,
            }
        )
    part_number = F.regexp_extract(
        file_metadata["file_name"], r"^part-(\d+)", 1
    ).try_cast("int")
    return df.withColumns(
        {"shard": F.coalesce(part_number, F.lit(0)), "row": file_metadata["row_index"]}
    )
