"""Curriculum-based source mixing, using only DataFrame operations.

A source's schedule gives its weight at evenly spaced points from the start of training to the end,
with linear interpolation between them. The full integral determines how many words the source
contributes, and the cumulative integral how many are due at each point. A document is placed where
that cumulative demand reaches its middle word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, add_columns, number
from segmentlab.llm.frames import constant, document_key, materialise, cast_to_key_type
from segmentlab.operators.ordering import with_exclusive_prefix_sum
from segmentlab.sources.storage import (
    Folder,
    create_scratch_folder,
    temporary_folder,
    generate_unique_name,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Cumulative integral of a schedule at each point, by the trapezoidal rule with unit spacing.
_SCHEDULE_INTEGRALS_SQL = """transform(schedule, (weight, i) ->
    aggregate(slice(schedule, 1, i + 1), 0D, (total, it) -> total + it) - (schedule[0] + weight) / 2
)"""


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. Both tables identify a document by ``key`` and include its ``doc_id``.

    ``documents`` has each document's ``source``, ``size``, ``source_size`` and the source's
    ``target``. ``draws`` has a row for each time a document is sampled, with its ``size``,
    ``epoch``, ``moment`` (training progress from 0 to 1) and ``position`` (word offset in the mix).
    """

    documents: DataFrame
    draws: DataFrame

    def summary(self) -> DataFrame:
        """Return ``documents`` with their sampled word count (``taken``) and ``positions``."""
        aggregations = {
            "taken": "sum(size)",
            "positions": "sort_array(collect_list(position))",
        }
        joined = self.documents.join(
            aggregate(self.draws, ["key"], **aggregations), "key", "left"
        )
        fill_exprs = {
            "taken": "coalesce(taken, 0)",
            "positions": "coalesce(positions, array())",
        }
        return add_columns(joined, **fill_exprs).drop("key")

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return one row of ``docs`` per draw, in training order and with the original columns."""
        key_col = generate_unique_name()
        position_col = generate_unique_name()
        deduplicated = docs.withColumn(
            key_col, cast_to_key_type(_document_source_key(), self.draws)
        ).dropDuplicates([key_col])
        sampled = deduplicated.join(
            self.draws.select("key", "position").toDF(key_col, position_col), key_col
        )
        return sampled.orderBy(position_col).drop(key_col, position_col)


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, from each ``source``'s ``schedule``.

    The budget is allocated by mean weight. Each source is capped at ``max_epochs`` times its size,
    and the excess is redistributed to the others. A source's documents are read in the same seeded
    order every epoch. They are never split, so a source ends within half a document of its target.

    A null source is treated as a separate source, and one without a schedule contributes nothing. A
    null or blank text has size 0 and is never sampled. Rows are deduplicated on id, text and source,
    even if the id is null. Ties on ``moment`` are broken by document. Other columns are ignored, and
    an empty table gives an empty mix.
    """
    spark = docs.sparkSession
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    with temporary_folder(spark) as work_dir:
        distinct_docs = docs.select(
            _document_source_key().alias("key"), word_count.alias("size")
        ).distinct()
        random_key_sql = f"xxhash64({seed}, key) / {1 << 64}D + 0.5D"
        doc_sizes = materialise(
            work_dir,
            add_columns(distinct_docs, origin="struct(key.source)", lot=random_key_sql),
        )
        sources = _compute_source_targets(
            doc_sizes, schedules, budget, max_epochs, work_dir
        )
        doc_offsets = _with_word_offset(
            doc_sizes, ["lot", "key"], "offset", by=["origin"]
        )
        planned_docs = materialise(work_dir, doc_offsets.join(sources, "origin"))
        draws = materialise(work_dir, _schedule_epochs(planned_docs, max_epochs))
        positioned_draws = _with_word_offset(
            draws, ["moment", "key", "epoch"], "position"
        )

        output_dir = create_scratch_folder(spark)
        common_cols = ["key", "key.document.doc_id", "key.source", "size"]
        return MixPlan(
            materialise(
                output_dir, planned_docs.select(*common_cols, "source_size", "target")
            ),
            materialise(
                output_dir,
                positioned_draws.select(*common_cols, "epoch", "moment", "position"),
            ),
        )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    order = F.asc_nulls_last("source")
    sources = docs.select("source").distinct().repartitionByRange(order)
    with_partition_ids = add_columns(sources, block="spark_partition_id()", one="1")
    materialised = materialise(
        create_scratch_folder(docs.sparkSession), with_partition_ids
    )
    schedule_index = (F.col("rank") % len(schedules)).cast("int")
    schedule = constant(schedules, "array<array<double>>")[schedule_index].alias(
        "schedule"
    )
    return with_exclusive_prefix_sum(
        materialised, "one", "block", [order], "rank"
    ).select("source", schedule)


def training_order_key() -> Column:
    """Return a sort key that restores training order when reading saved ``MixPlan.arrange`` output.

    The files are numbered in training order, but Spark does not necessarily read them that way.
    """

    def extract_file_number(pattern: str) -> Column:
        return F.regexp_extract(F.input_file_name(), f"{pattern}[^/]*$", 1).try_cast(
            "long"
        )

    return F.struct(
        extract_file_number(r"part-(\d+)").alias("part"),
        extract_file_number(r"-c(\d+)\.").alias("file"),
        F.input_file_block_start().alias("start"),
        F.monotonically_increasing_id().alias("serial"),
    )


def _document_source_key() -> Column:
    return F.struct(document_key().alias("document"), "source")


def _with_word_offset(
    df: DataFrame, order_cols: list[str], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the exclusive prefix sum of ``size``, using one block per shuffle partition.

    The first of ``order_cols`` must have values between 0 and 1.
    """
    num_blocks = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    with_blocks = add_columns(df, block=f"floor({order_cols[0]} * {num_blocks})")
    return with_exclusive_prefix_sum(
        with_blocks, "size", "block", order_cols, output_col, by
    )


def _compute_source_targets(
    doc_sizes: DataFrame,
    schedules: DataFrame,
    budget: float,
    max_epochs: int,
    work_dir: Folder,
) -> DataFrame:
    """Compute ``source_size``, ``schedule``, ``integrals`` and ``target`` for each ``origin``."""
    is_valid_sql = "size(first(schedule)) > 0 AND forall(first(schedule), it -> it BETWEEN 0 AND 1e12)"
    error_sql = (
        "raise_error('each source needs one schedule, of finite weights from 0 up')"
    )
    validated = aggregate(
        schedules.selectExpr(
            "struct(source) AS origin", "CAST(schedule AS array<double>)"
        ),
        ["origin"],
        schedule=f"if(count(*) = 1 AND {is_valid_sql}, first(schedule), {error_sql})",
    )
    sources = aggregate(doc_sizes, ["origin"], source_size="sum(size)").join(
        validated, "origin", "left"
    )
    constant_schedule_sql = "array_repeat(coalesce(schedule[0], 0D), 2)"
    sources = add_columns(
        sources, schedule=f"if(size(schedule) > 1, schedule, {constant_schedule_sql})"
    )
    sources = add_columns(
        sources, integrals=_SCHEDULE_INTEGRALS_SQL, supply=f"source_size * {max_epochs}"
    )
    sources = materialise(
        work_dir,
        add_columns(sources, weight="array_max(integrals) / (size(schedule) - 1)"),
    )
    target_sql = f"least(double(supply), weight * {number(_solve_words_per_weight(sources, budget))})"
    return add_columns(sources, target=target_sql).drop("supply", "weight")


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit of weight by water-filling, capping each source at its ``supply``."""
    words_per_weight = 0.0
    while True:
        is_capped_sql = f"supply <= weight * {number(words_per_weight)}"
        total_words, capped_words, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(if({is_capped_sql}, supply, 0))",
            f"sum(CAST(if({is_capped_sql}, 0, weight) AS decimal(38, 18)))",
        ).first()
        next_estimate = (
            (budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _schedule_epochs(planned_docs: DataFrame, max_epochs: int) -> DataFrame:
    """Return a row for each ``epoch`` in which a document is sampled, with its ``moment``."""
    doc_epochs = add_columns(
        planned_docs.filter("size > 0"), epoch=f"explode(sequence(0, {max_epochs - 1}))"
    )
    with_midpoint = add_columns(
        doc_epochs, middle="epoch * source_size + offset + size / 2"
    )
    with_demand = add_columns(
        with_midpoint.filter("middle < target"),
        due="middle / target * array_max(integrals)",
    )
    with_interval = add_columns(
        with_demand, i="size(filter(integrals, it -> it < due)) - 1"
    )
    with_coefficients = add_columns(
        with_interval,
        rest="due - integrals[i]",
        low="schedule[i]",
        high="schedule[i + 1]",
    )
    # The root of low * x + (high - low) * x^2 / 2 = rest, in a form that allows high = low.
    root_sql = (
        "2 * rest / (low + sqrt(greatest(low * low + 2 * (high - low) * rest, 0)))"
    )
    moment_sql = f"(i + {root_sql}) / (size(schedule) - 1) AS moment"
    return with_coefficients.selectExpr("key", "size", "epoch", moment_sql)
