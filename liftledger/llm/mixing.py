"""Mix data sources according to a time-varying curriculum, using only DataFrame operations.

Each source has a weight that changes over the training run. The integral of that weight determines the source's token
target, and the running integral (its cumulative demand) determines how many tokens are due at each point in training.
A source's documents are read in a seeded order that repeats every epoch. Each document is positioned where cumulative
demand reaches its midpoint token, and sorting all documents by that position gives the training order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftledger.llm.tables import columns_except, join_lookup, checkpoint_table
from liftledger.llm.text import document_text, shifted, word_count
from liftledger.session import get_shuffle_partitions

_SLICES_PER_PARTITION = 8
_BANDS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Curriculum:
    """A plan for sampling ``budget_share`` times the corpus's token count from its sources.

    ``schedules`` has one row per ``source``, with ``weights`` at equally spaced points from the start to the end of
    training, linearly interpolated. A single weight is constant. The budget is allocated in proportion to mean weight.
    Each source is capped at ``max_epochs`` passes, and any shortfall is redistributed to the others by weight.
    Token counts come from ``size_column``, or default to word counts.

    Documents are never split. A few shorter documents fill the gap after the last one that fits, so a source with
    varied lengths meets its target almost exactly, and no source misses it by more than half of one of its documents.
    A null source is treated like any other, and a source without a schedule contributes nothing. Null and empty texts
    have no tokens and are never sampled. Duplicate rows count as separate documents. The result depends on ``seed``
    but not on input partitioning or order, and empty input gives an empty result.
    """

    schedules: DataFrame
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    size_column: str | None = None

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "The budget must not be negative, and there must be at least one epoch"
            )

    def place(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``positions``.

        ``positions`` has one value from 0 to 1 for each time the document is sampled. Rows are range-sorted by their
        first position, with unsampled documents last. Other columns are not read.
        """
        columns = ["doc_id", "source", "size", "source_size", "target", "positions"]
        queued = checkpoint_table(self._queued(docs, F.struct("doc_id", "source")))
        positioned = self._placed(queued, queued).select("row.*", *columns[2:], "draw")
        return positioned.orderBy(
            F.get("positions", 0).asc_nulls_last(), "draw"
        ).select(*columns)

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the training stream, with one row each time a document is sampled, range-sorted by ``position``.

        Adds ``epoch`` (zero-based) and ``position`` to the input columns, replacing any with the same names.
        """
        queued = self._queued(
            docs, F.struct(*columns_except(docs, but=["epoch", "position"]))
        )
        positioned = self._placed(queued, checkpoint_table(queued.drop("row")))
        sampled = positioned.select(
            "row", "draw", F.posexplode("positions").alias("epoch", "position")
        )
        return sampled.orderBy("position", "draw").select("row.*", "epoch", "position")

    def _queued(self, docs: DataFrame, row: Column) -> DataFrame:
        size = (
            F.col(self.size_column) if self.size_column else word_count(document_text())
        )
        queued = docs.select(
            row.alias("row"),
            # Wrap the source in a struct to get a null-safe join key.
            F.struct("source").alias("origin"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            F.xxhash64(F.lit(self.seed), "doc_id", document_text()).alias("draw"),
        )
        # Split each source into contiguous slices by the hash's leading bits, so no task processes a whole source.
        slice_bits = (
            _SLICES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
        ).bit_length()
        return queued.withColumn("slice", F.shiftright("draw", 64 - slice_bits))

    def _placed(self, queued: DataFrame, sizes: DataFrame) -> DataFrame:
        """Add ``positions`` to the queued documents, planning from ``sizes``, a checkpointed copy without the text."""
        slices = checkpoint_table(
            sizes.groupBy("origin", "slice").agg(F.sum("size").alias("slice_size"))
        )
        targets = self._targets(
            slices.groupBy("origin").agg(F.sum("slice_size").alias("source_size"))
        )
        slices = slices.withColumn(
            "slice_start", _exclusive_running_sum("slice_size", ["origin"], ["slice"])
        )

        def add_start_offsets(df: DataFrame, sources: DataFrame) -> DataFrame:
            start = F.col("slice_start") + _exclusive_running_sum(
                "size", ["origin", "slice"], ["draw", "size"]
            )
            return df.join(
                join_lookup(slices, sources, ["origin"]), ["origin", "slice"]
            ).withColumn("start", start)

        start = F.col("start")
        size = F.col("size")
        source_size = F.col("source_size")
        full_epochs = F.floor(F.col("target") / F.greatest(source_size, F.lit(1)))
        remainder = F.col("target") - full_epochs * source_size
        fillers = _select_last_epoch_fillers(
            add_start_offsets(sizes, targets.select("origin", remainder.alias("rest")))
        )
        planned = add_start_offsets(
            queued, checkpoint_table(targets.join(fillers, "origin", "left"))
        )

        def get_midpoint(epoch: Column) -> Column:
            fits_in_epoch = (epoch < full_epochs) | (start + size <= remainder)
            midpoint = F.when(fits_in_epoch, start + size / 2).otherwise(
                F.col("fillers")[start]
            )
            return F.when(
                (size > 0) & (epoch <= full_epochs), epoch * source_size + midpoint
            )

        midpoints = F.array_compact(
            F.transform(F.sequence(F.lit(0), F.lit(self.max_epochs - 1)), get_midpoint)
        )
        return planned.withColumn(
            "positions",
            F.transform(
                midpoints,
                lambda midpoint: _time_at_demand_share(midpoint / F.col("target")),
            ),
        )

    def _targets(self, sizes: DataFrame) -> DataFrame:
        """Add each source's token ``target``: its mean weight times a shared scale factor, up to its epoch cap."""
        sources = checkpoint_table(
            sizes.join(self._integrated_schedules(), "origin", "left").fillna(
                {"mean_weight": 0.0}
            )
        )
        weight = F.col("mean_weight")
        cap = F.col("source_size") * float(self.max_epochs)
        scale, n_capped = 0.0, -1
        while True:
            is_capped = cap < weight * scale
            totals = sources.agg(
                F.count_if(is_capped).alias("n_capped"),
                F.sum(
                    self.budget_share * F.col("source_size")
                    - F.when(is_capped, cap).otherwise(0)
                ).alias("to_share"),
                F.sum(F.when(~is_capped, weight)).alias("open_weight"),
            ).first()
            if totals.n_capped <= n_capped or not totals.open_weight:
                return sources.withColumn("target", F.least(cap, weight * scale))
            scale = totals.to_share / totals.open_weight
            n_capped = totals.n_capped

    def _integrated_schedules(self) -> DataFrame:
        """Return each source's validated ``weights``, their cumulative integral ``demand``, and ``mean_weight``."""
        raw_weights = F.col("weights").cast("array<double>")
        weights = F.when(
            F.size(raw_weights) == 1, F.concat(raw_weights, raw_weights)
        ).otherwise(raw_weights)
        schedules = checkpoint_table(
            self.schedules.select(
                F.struct("source").alias("origin"), weights.alias("weights")
            )
        )

        weights = F.col("weights")
        is_valid = (F.size(weights) > 0) & F.forall(
            weights, lambda weight: (weight >= 0) & (weight < float("inf"))
        )
        n_rows, n_valid = schedules.agg(
            F.count("*"), F.count_distinct(F.when(is_valid, F.col("origin")))
        ).first()
        if n_rows != n_valid:
            raise ValueError(
                "Each source needs a single schedule, of one or more finite weights that are not negative"
            )

        areas = F.zip_with(*shifted(weights, 2), lambda left, right: (left + right) / 2)
        initial = F.array(F.lit(0.0))
        demand = F.aggregate(
            areas,
            initial,
            lambda acc, area: F.array_append(acc, F.element_at(acc, -1) + area),
        )
        integrated = schedules.withColumn("demand", demand)
        return integrated.withColumn(
            "mean_weight", F.element_at("demand", -1) / (F.size(weights) - 1)
        )


def _select_last_epoch_fillers(queued: DataFrame) -> DataFrame:
    """Select the documents that fill each source's last epoch of ``rest`` tokens, as a ``start``-to-midpoint map.

    Documents that overflow the epoch are bucketed by size, and the first in each bucket is a candidate, giving a few
    hundred at most. Candidates are added greedily, longest first, while they fit, unless the next queued document
    alone gets closer to the target.
    """
    start = F.col("start")
    size = F.col("size")
    remainder = F.col("rest")
    overflow = queued.where((size > 0) & (start + size > remainder))
    size_buckets = overflow.groupBy(
        "origin", "rest", F.floor(_BANDS_PER_DOUBLING * F.log2(size))
    )
    candidates = size_buckets.agg(
        F.min(start).alias("start"), F.min_by(size, start).alias("size")
    )
    sources = candidates.groupBy("origin", "rest").agg(
        F.sort_array(F.collect_list(F.struct(size, start)), asc=False).alias(
            "candidates"
        ),
        F.min(F.struct(start, size)).alias("next"),
    )

    def add_doc(acc: Column, doc: Column) -> Column:
        midpoints = F.map_concat(
            acc["middles"], F.create_map(doc["start"], acc["end"] + doc["size"] / 2)
        )
        return F.struct(
            (acc["end"] + doc["size"]).alias("end"), midpoints.alias("middles")
        )

    def add_doc_if_fits(acc: Column, doc: Column) -> Column:
        return F.when(
            acc["end"] + doc["size"] <= remainder, add_doc(acc, doc)
        ).otherwise(acc)

    initial = F.struct(
        F.col("next.start").alias("end"),
        F.create_map().cast("map<long, double>").alias("middles"),
    )
    undershoot = F.aggregate("candidates", initial, add_doc_if_fits)
    overshoot = add_doc(initial, F.col("next"))
    closest = F.when(
        overshoot["end"] - remainder < remainder - undershoot["end"], overshoot
    ).otherwise(undershoot)
    return sources.select("origin", closest["middles"].alias("fillers"))


def _exclusive_running_sum(
    column: str, partition_cols: list[str], order_cols: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(column).over(window))


def _time_at_demand_share(share: Column) -> Column:
    """Return the training position at which a source's cumulative demand reaches a positive ``share`` of its total.

    Demand is quadratic between schedule points. This form of the quadratic formula also holds for a constant weight.
    """
    weights = F.col("weights")
    demand = F.col("demand")
    target_demand = share * F.element_at(demand, -1)
    segment = F.size(F.filter(demand, lambda value: value < target_demand)) - 1
    weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    remainder = target_demand - demand[segment]
    segment_offset = (
        2
        * remainder
        / (
            weight
            + F.sqrt(F.greatest(weight * weight + 2 * slope * remainder, F.lit(0.0)))
        )
    )
    return (segment + segment_offset) / (F.size(weights) - 1)
