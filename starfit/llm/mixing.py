"""Mix sources to target weights according to a curriculum, using only DataFrame functions.

A source's schedule lists its weight at evenly spaced points from the start of training to the end,
with linear interpolation in between. The integral of the schedule is the source's overall weight,
which sets its target word count. The integral up to a given time is the cumulative demand by then.
Each source's documents are shuffled with a seed and repeated for further epochs if they run out.
Each document is scheduled at the time when cumulative demand reaches its midpoint. Documents are
never split, so a source misses its target by at most half a document.

Edge cases: a null source is treated as a separate source. A null or blank text has size 0 and is
never sampled. Every row counts, even if its `doc_id` is null or duplicated, and ties are broken by
content, so results are deterministic. A source with a missing or all-zero schedule contributes
nothing. Other columns do not affect the mix, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from starfit.llm.tables import deduplicate_by_key, pack_rows
from starfit.operators.lookup import Lookup, join_lookups
from starfit.operators.running import range_partition_and_sort, with_preceding_sum
from starfit.sources.scratch import checkpoint

# Overall weights of 3, 1 and 2: one increasing, one decreasing and one that peaks halfway.
DEFAULT_SCHEDULES = ((2.0, 4.0), (1.5, 0.5), (1.5, 2.5, 1.5))


@dataclass(frozen=True)
class Curriculum:
    """Configuration for mixing sources.

    `schedules` is a DataFrame of `(source, schedule)`, or a list of schedules assigned round-robin
    to the sources, in code point order with nulls last. The total target is `budget` times the size
    of all documents. Each source is capped at `max_epochs` times its own size; any excess is
    redistributed among the other sources by weight.
    """

    schedules: DataFrame | Sequence[Sequence[float]] = DEFAULT_SCHEDULES
    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def identity(self) -> Column:
        """Return a document's seeded sort key within its source. Only interchangeable rows share a key."""
        return struct(
            xxhash64(lit(self.seed), "doc_id", "source", "text").alias("ticket"),
            "doc_id",
            "source",
        )


def plan_mix(docs: DataFrame, curriculum: Curriculum = Curriculum()) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target` and `positions` for each input row.

    Sizes are counts of words delimited by ASCII whitespace. `positions` has one entry for each time
    the document is sampled: the number of words that precede it in training order.
    """
    return _build_mix_plan(docs, curriculum).select(
        "identity.doc_id", "source", "size", "source_size", "target", "positions"
    )


def mix(docs: DataFrame, curriculum: Curriculum = Curriculum()) -> DataFrame:
    """Return the rows of `docs` in training order, each repeated as many times as it is sampled."""
    plan, _ = checkpoint(
        _build_mix_plan(docs, curriculum).select("identity", "positions")
    )
    packed_rows = deduplicate_by_key(
        pack_rows(docs, identity=curriculum.identity()), ["identity"], like=plan
    )
    sampled = plan.select("identity", explode("positions").alias("position")).join(
        packed_rows, "identity"
    )
    return range_partition_and_sort(
        sampled.select("position", "row"), ["position"]
    ).select("row.*")


def _build_mix_plan(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )
    doc_sizes, _ = checkpoint(
        docs.select(
            curriculum.identity().alias("identity"), "source", word_count.alias("size")
        )
    )
    sources = _with_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), curriculum
    )
    value_cols = ["source_size", "target", "schedule", "due"]

    doc_offsets = with_preceding_sum(
        doc_sizes, "ahead", col("size"), ["identity"], key="source"
    )
    doc_offsets, _ = checkpoint(
        join_lookups(
            doc_offsets,
            Lookup(sources, ["source"], value_cols, match_nulls=True),
            like=doc_sizes,
        )
    )
    epoch_expr = "explode(sequence(0, ceil(target / source_size) - 1)) AS epoch"
    samples = doc_offsets.where("size > 0 AND target > 0").selectExpr("*", epoch_expr)
    samples = samples.withColumn(
        "share", expr("(epoch * source_size + ahead + size / 2) / target")
    ).where("share < 1")
    samples = _with_schedule_time(samples).select(
        "identity", "ahead", "epoch", "size", "moment"
    )

    positioned = with_preceding_sum(
        samples, "position", col("size"), ["moment", "identity", "epoch", "ahead"]
    )
    positions = positioned.groupBy("identity", "ahead").agg(
        expr("sort_array(collect_list(position)) AS positions")
    )
    plan = doc_offsets.drop("schedule", "due").join(
        positions, ["identity", "ahead"], "left"
    )
    return plan.withColumn("positions", coalesce("positions", array()))


def _with_schedule_time(samples: DataFrame) -> DataFrame:
    """Add `moment`, the time from 0 to 1 at which cumulative demand reaches `share` of a source's target.

    The weight is linear within a schedule segment (`leg`), so cumulative demand is quadratic. It is
    solved with the form of the quadratic formula that is also valid for a constant weight.
    """
    segments = samples.withColumn(
        "leg",
        expr("size(filter(due, by_then -> by_then < share * element_at(due, -1))) - 1"),
    )
    segments = segments.selectExpr(
        "*",
        "share * element_at(due, -1) - due[leg] AS area",
        "schedule[leg] AS height",
        "schedule[leg + 1] - schedule[leg] AS slope",
    )
    segment_offset = (
        "2 * area / (height + sqrt(greatest(height * height + 2 * slope * area, 0)))"
    )
    return segments.withColumn(
        "moment", expr(f"(leg + {segment_offset}) / (size(schedule) - 1)")
    )


def _with_targets(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add `schedule`, its cumulative integral at each point (`due`, with unit-width segments), and `target`."""
    sources = _with_schedules(sources, curriculum.schedules)
    trapezoid_step = "(due, n) -> array_append(due, due[n - 1] + (schedule[n - 1] + schedule[n]) / 2)"
    sources = sources.withColumn(
        "due",
        expr(
            f"aggregate(sequence(1, size(schedule) - 1), array(0D), {trapezoid_step})"
        ),
    )
    weight = expr("element_at(due, -1) / (size(schedule) - 1)")
    max_words = col("source_size") * float(curriculum.max_epochs)
    sources, metrics = checkpoint(sources, size="coalesce(sum(source_size), 0)")

    # Increase the words per unit of weight until no additional source reaches its cap.
    rate = 0.0
    while True:
        is_capped = rate * weight >= max_words
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_words)), F.sum(when(~is_capped, weight))
        ).first()
        next_rate = (
            (curriculum.budget * metrics["size"] - (capped_words or 0))
            / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.withColumn("target", least(rate * weight, max_words))
        rate = next_rate


def _with_schedules(
    sources: DataFrame, schedules: DataFrame | Sequence[Sequence[float]]
) -> DataFrame:
    if isinstance(schedules, DataFrame):
        source_schedules = schedules.groupBy("source").agg(
            F.max("schedule").cast("array<double>").alias("schedule")
        )
        sources = join_lookups(
            sources,
            Lookup(source_schedules, ["source"], ["schedule"], match_nulls=True),
            skewed=False,
        )
    else:
        schedule_array = array(
            *[lit([float(weight) for weight in schedule]) for schedule in schedules]
        )
        sources = with_preceding_sum(
            sources, "rank", lit(1), [asc_nulls_last("source")]
        )
        sources = sources.withColumn(
            "schedule", schedule_array[(col("rank") % len(schedules)).cast("int")]
        )
    validated_schedule = """CASE
        WHEN schedule IS NULL OR size(schedule) = 0 THEN array(0D, 0D)
        WHEN exists(schedule, weight -> weight IS NULL OR NOT (weight >= 0 AND weight < double('inf')))
            THEN raise_error('the weights of a schedule must be finite and not negative')
        WHEN size(schedule) = 1 THEN concat(schedule, schedule)
        ELSE schedule END"""
    return sources.withColumn("schedule", expr(validated_schedule))
