"""Mix sources to target weights using proportionate-fair (Pfair) scheduling of fixed-size blocks.

Each source's documents are shuffled, concatenated and split into blocks. Block j of a source with
weight w is released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot takes
the released block with the earliest deadline. After any number t of slots, every source's block
count differs from w * t by less than one (Baruah et al., 1996).

Weights are integers, so the schedule has a period equal to their sum, regardless of corpus size.
One period is computed, and each block's slot is derived from it arithmetically. The period is a
DataFrame with one row per slot, so it scales to any number of sources. Only Spark's built-in
expressions are used.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.functions import named_exprs, named
from vitalframe.llm.frames import (
    uniform_hash_expr,
    look_up,
    nest,
    get_shuffle_partitions,
    materialize,
    unnest,
)

# Maximum period for weights given as a mapping, which is broadcast. DataFrames have no such limit.
MAX_PERIOD = 20_000

# The weight that ``compute_tempered_weights`` assigns to a source of the mean size.
MEAN_PARTS = 100

Weights = Mapping[str | None, int] | DataFrame

_TEXT_LENGTH = "length(text)"
_RANGES_PER_PARTITION = 8
# Up to this many shuffle key cutoffs are inlined in a filter. More use a join, with the same result.
_MAX_INLINE_SHUFFLE_KEYS = 256
# An interval of up to 2 ** _LOCAL_LEVELS slots is scheduled within a single task.
_LOCAL_LEVELS = 14


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    block_size: int = 4096,
    size: str = _TEXT_LENGTH,
    seed: int = 0,
    total: float | None = None,
) -> DataFrame:
    """Schedule ``documents`` into a weighted mixture, with one row per document and block it spans.

    ``weights`` is either a mapping of integers, such as ``{"web": 7, "code": 2, None: 1}``, where
    ``None`` pools all null or unlisted sources, or a DataFrame with one row per ``source`` and its
    ``weight``, as from ``build_explicit_weights``. ``size`` is a SQL expression for a document's
    size, in the unit of ``block_size``. A null or empty document has size 1, and a long one
    produces multiple rows.

    Adds or replaces these columns: ``target_weight``; the source's ``block`` with its ``release``,
    ``deadline`` and ``slot``; the ``start`` and ``length`` of the document segment stored in that
    block at ``block_offset``; and ``selected``. The mixture is the selected segments ordered by
    slot and offset. It ends as soon as a source cannot fill a block, so every prefix matches the
    weights and nothing is repeated. If a ``total`` size is given, each source instead contributes
    its share of that total, rounded up to a block and capped at its available data.

    Weights of absent sources are redistributed proportionally. A document from an unweighted source
    has one row, gets no slot and is not selected. Deadline ties are broken by source order,
    duplicate rows are placed consecutively, and empty input returns an empty DataFrame.
    """
    parts = [] if isinstance(weights, DataFrame) else list(weights.values())
    if block_size < 1 or any(not isinstance(part, int) or part < 0 for part in parts):
        raise ValueError(
            "block_size must be positive, and weights whole numbers from 0"
        )
    rows = nest(
        documents,
        stream=_stream_key(weights),
        size=F.expr(_at_least_one(size)),
        lot=_shuffle_key(size, seed),
    )
    # Sum each source by shuffle key range, so that a large source never lands in a single task.
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(rows)
    rows = rows.withColumns(named_exprs(lots=f"int(lot * {num_ranges})"))
    totals = materialize(
        rows.groupBy("stream", "lots").agg(*named(total="sum(size)")), "source-sizes"
    )
    block_counts = totals.groupBy("stream").agg(
        *named(blocks=f"sum(total) DIV {block_size}")
    )
    if isinstance(weights, DataFrame):
        quota = named(quota="bigint(ceil(weight))")
        target_quotas = weights.filter("weight > 0").select(
            _stream_key(weights).alias("stream"), *quota
        )
        period = _earliest_deadline_first(
            target_quotas.join(block_counts, "stream", "semi")
        )
    else:
        present_streams = dict(block_counts.collect())
        parts = [
            part if stream in present_streams else 0
            for stream, part in enumerate(parts)
        ]
        period = build_period_schedule(documents.sparkSession, parts)
    period = materialize(period, "period")

    offset_expr = (
        "sum(total) OVER (PARTITION BY stream ORDER BY lots) - total AS before"
    )
    running_window = "OVER (PARTITION BY stream, lots ORDER BY lot, row.doc_id ROWS UNBOUNDED PRECEDING)"
    spanned_blocks = (
        f"sequence(begin DIV {block_size}, (begin + size - 1) DIV {block_size})"
    )
    quotas = period.filter("turn = 0").select("stream", "quota", "slots")
    range_offsets = totals.selectExpr("stream", "lots", offset_expr).join(
        quotas, "stream", "left"
    )
    segments = (
        rows.join(range_offsets, ["stream", "lots"])
        .withColumns(named_exprs(begin=f"before + sum(size) {running_window} - size"))
        .withColumns(
            named_exprs(block=f"explode_outer(IF(quota > 0, {spanned_blocks}, NULL))")
        )
        .withColumns(named_exprs(start=f"greatest(block * {block_size} - begin, 0)"))
        # Salt unweighted rows with join keys that never match. Null keys would skew into one task.
        .withColumns(named_exprs(turn="coalesce(block % quota, -1 - lots)"))
    )
    phases = period.select("stream", "turn", "phase")
    scheduled = look_up(
        segments, phases, ["stream", "turn"], "left", at_most=phases.count()
    )
    if total is None:
        selected_expr = f"slot < {_find_first_exhausted_slot(period, block_counts)}"
    else:
        selected_expr = f"block * {block_size} < round(quota / slots * {total}D)"
    return unnest(
        scheduled.withColumns(named_exprs(slot="block DIV quota * slots + phase")),
        target_weight="coalesce(quota / slots, 0D)",
        block="block",
        **_release_and_deadline("block"),
        slot="slot",
        block_offset=f"begin + start - block * {block_size}",
        start="start",
        length=f"least((block + 1) * {block_size} - begin, size) - start",
        selected=f"coalesce({selected_expr}, false)",
    )


def ordered_mixture(
    documents: DataFrame,
    weights: Weights | None = None,
    block_size: int = 4096,
    size: str = _TEXT_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Return whole documents that start in a selected block of ``mix_sources``, with its ``slot``.

    By default, dominant sources are downsampled according to ``compute_tempered_weights`` and all
    others are kept in full. The text is shuffled once. Edge cases are handled as in
    ``mix_sources``, and other columns are preserved.
    """
    weights, total = (
        (weights, None)
        if weights is not None
        else _compute_weights_and_total(documents, size)
    )
    rows = nest(
        documents, doc_id=F.col("doc_id"), source=F.col("source"), size=F.expr(size)
    )
    mixed = mix_sources(rows, weights, block_size, "size", seed, total)
    return unnest(mixed.filter("selected AND start = 0"), slot="slot")


def select_mixture(
    documents: DataFrame,
    weights: Weights | None = None,
    block_size: int = 4096,
    size: str = _TEXT_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Filter ``documents`` to the rows of ``ordered_mixture``, for callers that need no ordering.

    Each source contributes documents in shuffle key order, so the mixture is computed from sizes
    alone and the documents are just filtered by a cutoff key per downsampled source. The text is
    shuffled only if there are too many such sources to broadcast. Null, empty and unweighted rows
    are handled as in ``mix_sources``. Duplicate rows share a shuffle key, so all of them are kept
    if any one is selected.
    """
    doc_sizes = materialize(
        documents.selectExpr("doc_id", "source", f"{size} AS size"), "sizes"
    )
    weights, total = (
        (weights, None)
        if weights is not None
        else _compute_weights_and_total(doc_sizes, "size")
    )
    stream_key = _stream_key(weights)
    cutoffs = (
        mix_sources(doc_sizes, weights, block_size, "size", seed, total)
        .filter("start = 0")
        .select(
            stream_key.alias("stream"),
            _shuffle_key("size", seed).alias("lot"),
            "selected",
        )
        .groupBy("stream")
        .agg(*named(last_lot="max(IF(selected, lot, -1D))", whole="bool_and(selected)"))
    )
    cutoffs = materialize(cutoffs.filter("NOT whole").drop("whole"), "last-lots")
    num_downsampled = cutoffs.count()
    if not num_downsampled:
        return documents
    if num_downsampled <= _MAX_INLINE_SHUFFLE_KEYS:
        cutoff_map = F.create_map(
            *(F.lit(value) for row in cutoffs.collect() for value in row)
        )
        cutoff = F.coalesce(F.try_element_at(cutoff_map, stream_key), F.lit(1.0))
        return documents.filter(_shuffle_key(size, seed) <= cutoff)
    rows = nest(documents, stream=stream_key, lot=_shuffle_key(size, seed))
    rows = look_up(rows, cutoffs, ["stream"], "left", at_most=num_downsampled)
    return unnest(rows.filter("lot <= coalesce(last_lot, 1D)"))


def build_explicit_weights(
    documents: DataFrame, parts: Mapping[str, int], default: int = 1
) -> DataFrame:
    """Return a ``weight`` per ``source``, including null, from ``parts`` or else ``default``."""
    weight = F.lit(default)
    for source, part in parts.items():
        weight = F.when(F.col("source") == source, part).otherwise(weight)
    return documents.select("source").distinct().withColumn("weight", weight)


def compute_tempered_weights(
    documents: DataFrame, exponent: float = 0.5, size: str = _TEXT_LENGTH
) -> DataFrame:
    """Compute weights that downsample dominant sources and keep the rest proportional to size.

    Returns one row per ``source``, including null, with its ``size`` and ``weight``. A source that
    is r times the mean size gets r * ``MEAN_PARTS``, or r ** ``exponent`` * ``MEAN_PARTS`` if
    r > 1, rounded up. The sum of the weights therefore does not grow with the amount of text.
    """
    sizes = documents.groupBy("source").agg(*named(size=f"sum({_at_least_one(size)})"))
    sizes = materialize(sizes, "source-sizes")
    ratio = (
        f"size / {sizes.selectExpr('try_divide(sum(size), count(1))').first()[0] or 1}D"
    )
    weight_expr = f"ceil({MEAN_PARTS} * least({ratio}, pow({ratio}, {exponent}D)))"
    return sizes.withColumns(named_exprs(weight=weight_expr))


def _compute_weights_and_total(
    documents: DataFrame, size: str
) -> tuple[DataFrame, float]:
    """Return tempered weights and the total size that keeps sources up to the mean size in full."""
    weights = compute_tempered_weights(documents, size=size)
    total_expr = f"sum(weight) / {MEAN_PARTS} * try_divide(sum(size), count(1))"
    return weights, weights.selectExpr(total_expr).first()[0] or 0


def build_period_schedule(spark: SparkSession, parts: list[int]) -> DataFrame:
    """Build one period of an earliest-deadline-first schedule for streams weighted by ``parts``.

    Each row assigns slot ``phase`` (out of the period's ``slots``) to block ``turn`` (out of the
    per-period ``quota``) of a ``stream``. Deadline ties go to the stream that is listed first.
    """
    divisor = math.gcd(*parts) or 1
    quotas = [part // divisor for part in parts] or [0]
    num_slots = sum(quotas)
    if num_slots > MAX_PERIOD:
        raise ValueError(
            f"weights may add up to {MAX_PERIOD} in lowest terms, not {num_slots}"
        )
    quotas_expr = f"posexplode(array({', '.join(f'{quota}L' for quota in quotas)})) AS (stream, quota)"
    streams = spark.range(1, numPartitions=1).selectExpr(quotas_expr)
    return _earliest_deadline_first(streams.filter("quota > 0"))


def _earliest_deadline_first(quotas: DataFrame) -> DataFrame:
    """Compute the rows of ``build_period_schedule`` from each ``stream`` and its positive ``quota``.

    The result matches sequential scheduling, but is computed in parallel on a binary tree of
    intervals of 2 ** level slots (Dekel and Sahni, 1983). In the bottom-up pass, bit ``level`` of
    ``fits`` records whether a block would be scheduled in its release interval if no blocks carried
    over from earlier intervals. In the top-down pass, the first half of each interval takes the
    earliest-deadline blocks among those that fit in it or have carried over.
    """
    quotas = materialize(quotas, "quotas")
    num_slots = quotas.agg(F.sum("quota")).first()[0] or 0
    num_levels = max(num_slots - 1, 0).bit_length()
    task_slots = 2**_LOCAL_LEVELS
    num_partitions = get_shuffle_partitions(quotas)
    blocks = (
        quotas.withColumns(
            named_exprs(run=f"explode(sequence(0L, quota - 1, {task_slots}L))")
        )
        .repartition(num_partitions, "stream", "run")
        .withColumns(
            named_exprs(
                turn=f"explode(sequence(run, least(run + {task_slots}, quota) - 1))"
            )
        )
        .selectExpr(
            "stream",
            "turn",
            "quota",
            f"{num_slots}L AS slots",
            "0L AS fits",
            "0L AS phase",
        )
        .withColumns(named_exprs(**_release_and_deadline("turn")))
    )

    def repartition_by_slot(df: DataFrame, slot_col: str) -> DataFrame:
        return df.withColumns(
            named_exprs(task=f"{slot_col} DIV {task_slots}")
        ).repartition(num_partitions, "task")

    blocks = repartition_by_slot(blocks, "release")
    for level in range(num_levels):
        # Candidates for the second half are the blocks that fit in it or overflow the first half.
        fits_child = f"bit_get(fits, {level - 1})" if level else "0"
        seeks = f"{fits_child} = bit_get(release, {level - 1})" if level else "true"
        end = f"(release DIV {2**level} + 1) * {2**level}"
        fits = f"fits + {2**level}L * IF(seeks, int(served), {fits_child})"
        blocks = _schedule_half_interval(blocks, level, end, seeks).withColumns(
            named_exprs(fits=fits)
        )
    for level in range(num_levels, 0, -1):
        if level == _LOCAL_LEVELS < num_levels:
            blocks = repartition_by_slot(blocks, "phase")
        end = f"phase + {2 ** (level - 1)}"
        seeks = f"release < phase OR release < {end} AND bit_get(fits, {level - 1}) = 1"
        blocks = _schedule_half_interval(blocks, level, end, seeks)
        blocks = blocks.withColumns(named_exprs(phase="IF(served, phase, half_end)"))
    return blocks.select("phase", "stream", "turn", "quota", "slots")


def _schedule_half_interval(
    blocks: DataFrame, level: int, end: str, seeks: str
) -> DataFrame:
    """Mark as ``served`` the earliest-deadline candidates for the half interval before ``end``.

    ``seeks`` is a SQL predicate that identifies the candidate blocks.
    """
    capacity = 2 ** max(level - 1, 0)
    blocks = blocks.withColumns(named_exprs(half_end=end, seeks=seeks, served="false"))
    if level <= _LOCAL_LEVELS:
        rank = "row_number() OVER (PARTITION BY task, half_end, seeks ORDER BY deadline, stream)"
        return blocks.withColumns(named_exprs(served=f"seeks AND {rank} <= {capacity}"))
    # Deadlines are never missed, so only blocks due later need ranking: at most one per stream.
    blocks = materialize(blocks, "blocks")
    is_deferrable = F.expr("seeks AND deadline > half_end")
    resolved = blocks.filter(~is_deferrable).withColumns(named_exprs(served="seeks"))
    due_counts = (
        resolved.filter("served").groupBy("half_end").agg(*named(due="count(1)"))
    )
    rank = "coalesce(due, 0) + row_number() OVER (PARTITION BY half_end ORDER BY deadline, stream)"
    deferrable = blocks.filter(is_deferrable).join(due_counts, "half_end", "left")
    return resolved.unionByName(
        deferrable.withColumns(named_exprs(served=f"{rank} <= {capacity}")).drop("due")
    )


def _release_and_deadline(block: str) -> dict[str, str]:
    """Return SQL expressions for the release slot (inclusive) and deadline (exclusive) of ``block``."""
    slots = "CAST(slots AS DECIMAL(19))"
    return {
        "release": f"{block} * {slots} DIV quota",
        "deadline": f"(({block} + 1) * {slots} - 1) DIV quota + 1",
    }


def _at_least_one(size: str) -> str:
    return f"greatest(bigint({size}), 1)"


def _shuffle_key(size: str, seed: int) -> Column:
    """Return the pseudorandom sort key in [0, 1) that shuffles documents within a source."""
    return F.expr(uniform_hash_expr(str(seed), "doc_id", "source", _at_least_one(size)))


def _stream_key(weights: Weights) -> Column:
    """Return the non-null key under which a row's source is scheduled.

    For DataFrame weights, the key is derived from the source name. For a mapping, it is the
    source's index, falling back to the index of ``None`` and then to -1.
    """
    if isinstance(weights, DataFrame):
        return F.expr("coalesce(concat('=', string(source)), '')")
    names = list(weights)
    names_array = F.array(*(F.lit(name).cast("string") for name in [*names, None]))
    index = (
        F.array_position(names_array, F.col("source").cast("string")).cast("int") - 1
    )
    return F.when(index >= 0, index).otherwise(
        names.index(None) if None in names else -1
    )


def _find_first_exhausted_slot(period: DataFrame, block_counts: DataFrame) -> int:
    """Return the first slot at which a stream needs more ``blocks`` than it has available."""
    stream_ends = period.filter("turn = 0").join(block_counts, "stream")
    stream_ends = stream_ends.selectExpr("stream", "blocks", "blocks % quota AS turn")
    first_missing = period.join(stream_ends, ["stream", "turn"])
    return (
        first_missing.selectExpr("min(blocks DIV quota * slots + phase)").first()[0]
        or 0
    )
