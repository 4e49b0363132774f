"""Search for the events that satisfy an iterative condition.

A search appends matched events to a partial match's ``_taken`` array, scanning the step's candidates from rank
``_from_rank`` up to ``_deadline`` and the nullable ``_to_rank``. Only rows where ``_looking`` is true are searched.
Candidates are collected into pages and each partial match is joined to the page at its rank, which avoids producing
a row for every (partial match, candidate) pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    get,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from emberline.functions.numbers import floor_to
from emberline.operators.joins import left_join_aggregates
from emberline.patterns.definition import Step
from emberline.storage import materialize

PAGE_EVENTS = 16
MAX_PAGE_EVENTS = 8192
PAGE_GROWTH = 8
# Segment pruning takes several passes, so it only starts if scanning a page of this size did not finish the search.
MIN_EVENTS_TO_SKIP = 128
SEGMENTS_PER_PAGE = 64


def search_candidates(
    partials: DataFrame, candidates: DataFrame, step: Step, limit: int | None
) -> DataFrame:
    """Search until every partial match has exhausted its search range or reached the optional event ``limit``.

    Matches still pending after the first page need further passes. These prune increasingly large segments if the
    step defines ``favours``, and otherwise scan increasingly large pages.
    """
    finished_dfs = []
    page_size = PAGE_EVENTS
    partials = _scan_page(partials, candidates, step, limit, page_size).withColumn(
        "_stretch", _bigint_literal(page_size)
    )
    while True:
        partials = materialize(partials)
        finished_dfs.append(partials.where(~col("_looking")))
        segment_sizes = (
            partials.where("_looking").agg(collect_set("_stretch")).first()[0]
        )
        if not segment_sizes:
            return reduce(DataFrame.unionByName, finished_dfs).drop("_stretch")
        pending = materialize(partials.where("_looking").hint("rebalance"))
        if step.favours is None or page_size < MIN_EVENTS_TO_SKIP:
            page_size = min(page_size * PAGE_GROWTH, MAX_PAGE_EVENTS)
            repartitioned = pending.repartition(
                pending.sparkSession.sparkContext.defaultParallelism
            )
            partials = _scan_page(
                repartitioned, candidates, step, limit, page_size, few=True
            )
        else:
            advanced_dfs = (
                _advance_search(pending, candidates, step, limit, size)
                for size in segment_sizes
            )
            partials = reduce(DataFrame.unionByName, advanced_dfs)


def _advance_search(
    pending: DataFrame,
    candidates: DataFrame,
    step: Step,
    limit: int | None,
    segment_size: int,
) -> DataFrame:
    partials = pending.where(col("_stretch") == segment_size)
    if segment_size >= PAGE_EVENTS:
        return _prune_segments(partials, candidates, step, segment_size)
    scanned = _scan_page(partials, candidates, step, limit, PAGE_EVENTS, few=True)
    return scanned.withColumn("_stretch", _bigint_literal(PAGE_EVENTS))


def _bigint_literal(value: int) -> Column:
    return lit(value).cast("bigint")


def _in_search_range(rank: Column, time: Column) -> Column:
    return rank.between(col("_from_rank"), coalesce("_to_rank", rank)) & (
        time < col("_deadline")
    )


def _scan_page(
    partials: DataFrame,
    candidates: DataFrame,
    step: Step,
    limit: int | None,
    page_size: int,
    few: bool = False,
) -> DataFrame:
    """Scan one page event by event. If ``few`` is set, build only the pages that the partial matches need."""
    rank_field = f"rank_{step.name}"
    partials = partials.withColumn("_page", floor_to(col("_from_rank"), page_size))
    # Pages overlap by half, so a page covers at least ``page_size`` events from any starting rank.
    page_start = floor_to(col("_mark")[rank_field], page_size)
    paged = candidates.withColumn(
        "_page", explode(array(page_start - page_size, page_start))
    )
    if few:
        paged = paged.join(
            partials.select("_key", "_page").distinct(), ["_key", "_page"], "left_semi"
        )
    pages = paged.groupBy("_key", "_page").agg(
        sort_array(collect_list("_mark")).alias("_marks")
    )

    def is_below_limit(matched: Column) -> Column:
        return lit(limit is None or F.size(matched) < limit)

    def append_if_accepted(matched: Column, candidate: Column) -> Column:
        is_accepted = is_below_limit(matched) & _in_search_range(
            candidate[rank_field], candidate["stamp"]["time"]
        )
        is_accepted &= step.accepts(candidate["event"], matched["event"])
        return when(is_accepted, concat(matched, array(candidate))).otherwise(matched)

    should_scan = col("_looking") & col("_marks").isNotNull()
    next_rank = col("_page") + 2 * page_size
    last = element_at("_marks", -1)
    has_more = (last[rank_field] + 1 == next_rank) & _in_search_range(
        last[rank_field], last["stamp"]["time"]
    )
    return (
        left_join_aggregates(partials, pages, ["_key", "_page"])
        .withColumn(
            "_taken",
            when(
                should_scan, aggregate("_marks", "_taken", append_if_accepted)
            ).otherwise(col("_taken")),
        )
        .withColumns(
            {
                "_looking": should_scan & has_more & is_below_limit(col("_taken")),
                "_from_rank": next_rank,
            }
        )
        .drop("_page", "_marks")
    )


def _prune_segments(
    partials: DataFrame, candidates: DataFrame, step: Step, segment_size: int
) -> DataFrame:
    """Prune a page of rank segments by testing only the event with the highest ``step.favours`` value in each.

    The search continues with smaller segments inside the first one that could contain a matching event, or with larger
    segments after the page if there is none. The number of passes is therefore logarithmic in the distance covered.
    """
    page_size = segment_size * SEGMENTS_PER_PAGE
    candidate = col("_mark")
    pages = (
        candidates.groupBy(
            "_key", floor_to(candidate[f"rank_{step.name}"], segment_size).alias("rank")
        )
        .agg(
            F.min(candidate["stamp"]["time"]).alias("time"),
            max_by(candidate["event"], candidate["event"][step.favours]).alias("best"),
        )
        .groupBy("_key", floor_to(col("rank"), page_size).alias("_page"))
        .agg(
            sort_array(collect_list(struct("rank", "time", "best"))).alias("_stretches")
        )
    )

    def may_contain_match(segment: Column) -> Column:
        return _in_search_range(segment["rank"], segment["time"]) & step.accepts(
            segment["best"], col("_taken")["event"]
        )

    has_hit = col("_hit").isNotNull()
    last = element_at("_stretches", -1)
    has_more = (
        last["rank"] + segment_size == col("_page") + page_size
    ) & _in_search_range(last["rank"], last["time"])
    next_state = {
        "_looking": has_hit | coalesce(has_more, lit(False)),
        "_from_rank": coalesce("_hit", col("_page") + page_size),
        "_stretch": when(
            has_hit, _bigint_literal(segment_size // SEGMENTS_PER_PAGE)
        ).otherwise(_bigint_literal(page_size)),
    }
    return (
        left_join_aggregates(
            partials.withColumn("_page", floor_to(col("_from_rank"), page_size)),
            pages,
            ["_key", "_page"],
        )
        .withColumn("_hit", get(F.filter("_stretches", may_contain_match), 0)["rank"])
        .withColumns(next_state)
        .drop("_page", "_stretches", "_hit")
    )
