"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    xxhash64,
)

from emberline.llm.frames import (
    create_local_dataframe,
    nest_columns,
    row_key,
    staged,
    unnest_columns,
)

# Size limits for the mixing plan, which is computed on the driver and broadcast (one row per source and one per shard).
MAX_SOURCES = 1 << 20
_MAX_SHARDS = 1 << 16
_MIN_SHARD_TOKENS = 1 << 14


def apportion(votes: Sequence[int | Fraction], seats: int) -> list[int]:
    """Allocate ``seats`` in proportion to ``votes`` using the Sainte-Laguë method.

    Each seat goes to the party with the highest quotient ``votes / (2 * seats held + 1)``; the first party wins ties.
    All but the last few seats are allocated in bulk with a common divisor, so runtime is independent of ``seats``.
    """
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    bulk_seats = max(seats - len(votes), 0)
    allocated = [int((2 * vote * bulk_seats + total) // (2 * total)) for vote in votes]
    quotients = [
        (-Fraction(vote, 2 * count + 1), party)
        for party, (vote, count) in enumerate(zip(votes, allocated))
    ]
    heapq.heapify(quotients)
    for _ in range(seats - sum(allocated)):
        party = quotients[0][1]
        allocated[party] += 1
        heapq.heapreplace(
            quotients, (-Fraction(votes[party], 2 * allocated[party] + 1), party)
        )
    return allocated


def allocate_capped_shares(
    weights: Sequence[float], caps: Sequence[int], budget: int
) -> list[Fraction]:
    """Split ``budget`` by weight, redistributing any excess over a cap among the shares still below their caps."""
    shares = [Fraction(0)] * len(weights)
    positive_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for index in sorted(
        positive_weights, key=lambda index: caps[index] / positive_weights[index]
    ):
        shares[index] = min(
            Fraction(caps[index]),
            remaining_budget * positive_weights[index] / remaining_weight,
        )
        remaining_budget -= shares[index]
        remaining_weight -= positive_weights[index]
    return shares


def word_count(text_column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text_column, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(
    documents: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> dict[str | None, float]:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""
    sources = _collect_sources(
        documents.select(col(source_column).cast("string").alias("source")).distinct()
    )
    return {
        row.source: weights[index % len(weights)] for index, row in enumerate(sources)
    }


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float],
    *,
    size: Column | None = None,
    budget: int | None = None,
    max_epochs: int = 3,
    block_tokens: int = 32,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many tokens to sample from each document for a mix of ``budget`` tokens (default: the corpus size).

    The budget is split across sources by weight, with each source capped at ``max_epochs`` epochs. Token blocks are
    apportioned to sources and then to each source's shards, so a large source is spread over many tasks. Each shard
    orders its documents by a seeded hash and reads its quota of consecutive blocks from a seeded offset, wrapping
    around at the end. At most two documents per shard are therefore partially sampled, and the result doesn't depend
    on partitioning.

    Adds ``size`` (token count, defaulting to word count), ``source_size`` (the source's total tokens), ``target`` (the
    source's share of the budget) and ``taken`` (tokens sampled, including repeats). A null text or size counts as zero
    tokens. A null source is treated like any other, and sources without a weight are not sampled. Rows with a null or
    duplicate id are treated as separate documents.
    """
    if (
        block_tokens < 1
        or max_epochs < 1
        or any(weight < 0 for weight in weights.values())
    ):
        raise ValueError(
            "block_tokens and max_epochs must be positive, and no weight may be negative"
        )
    spark = documents.sparkSession
    token_count = greatest(
        (word_count(text_column) if size is None else size).cast("long"), lit(0)
    )
    row_hash = xxhash64(lit(seed), row_key(id_column, text_column))
    sized = staged(
        nest_columns(
            documents,
            source=col(source_column).cast("string"),
            size=token_count,
            lot=row_hash,
        )
    )

    sources = _collect_sources(
        sized.groupBy("source").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    budget = sum(source.size for source in sources) if budget is None else budget
    targets = allocate_capped_shares(
        [weights.get(source.source, 0) for source in sources],
        [max_epochs * source.size for source in sources],
        budget,
    )
    shard_size = max(
        _MIN_SHARD_TOKENS,
        sum(source.size + source.rows for source in sources) // _MAX_SHARDS,
    )
    plan = [
        (
            source.source,
            source_index,
            source.size,
            float(target),
            1 + (source.size + source.rows) // shard_size,
        )
        for source_index, (source, target) in enumerate(zip(sources, targets))
    ]
    plan_df = create_local_dataframe(
        spark,
        plan,
        "name string, party int, source_size long, target double, shards long",
    )
    sharded = sized.join(
        broadcast(plan_df), col("source").eqNullSafe(col("name"))
    ).withColumn("shard", pmod("lot", "shards"))

    source_blocks = apportion(targets, round(sum(targets) / block_tokens))
    quotas = _compute_shard_quotas(
        sharded, source_blocks, block_tokens, max_epochs, seed
    )
    shard_window = (
        Window.partitionBy("party", "shard")
        .orderBy("lot", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = sharded.join(broadcast(quotas), ["party", "shard"]).withColumn(
        "end", F.sum("size").over(shard_window)
    )
    taken = _tokens_consumed(col("first") + col("quota")) - _tokens_consumed(
        col("first")
    )
    return unnest_columns(
        with_offsets,
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        taken=taken,
    )


def explode_epochs(mix: DataFrame) -> DataFrame:
    """Return one row per sampled document and ``epoch``, rounding partially sampled documents to whole copies."""
    copies = coalesce(F.round(try_divide("taken", "size")).cast("int"), lit(0))
    return mix.where(copies > 0).withColumn(
        "epoch", explode(sequence(lit(0), copies - 1))
    )


def _collect_sources(sources: DataFrame) -> list[Row]:
    rows = sources.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"a mix may have at most {MAX_SOURCES} sources; group them first"
        )
    return sorted(rows, key=lambda row: (row.source is None, row.source))


def _compute_shard_quotas(
    sharded: DataFrame,
    source_blocks: Sequence[int],
    block_tokens: int,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Compute each shard's length (``ring``), starting offset (``first``) and ``quota``, all in tokens."""
    shard_sizes: dict[int, dict[int, int]] = defaultdict(dict)
    for source_index, shard, size in sorted(
        sharded.groupBy("party", "shard").agg(F.sum("size")).collect()
    ):
        shard_sizes[source_index][shard] = size
    rng, quotas = random.Random(seed), []
    for source_index, sizes in shard_sizes.items():
        for (shard, size), blocks in zip(
            sizes.items(), apportion(list(sizes.values()), source_blocks[source_index])
        ):
            start = block_tokens * int(rng.random() * (size // block_tokens))
            quotas.append(
                (
                    source_index,
                    shard,
                    max(size, 1),
                    start,
                    min(blocks * block_tokens, max_epochs * size),
                )
            )
    return create_local_dataframe(
        sharded.sparkSession,
        quotas,
        "party int, shard long, ring long, first long, quota long",
    )


def _tokens_consumed(offset: Column) -> Column:
    """Count a document's tokens among the first ``offset`` tokens read from its shard, wrapping around at the end."""
    epochs = call_function("div", offset, col("ring"))
    remainder = offset % col("ring")
    size = col("size")
    return epochs * size + least(
        greatest(remainder - (col("end") - size), lit(0)), size
    )
