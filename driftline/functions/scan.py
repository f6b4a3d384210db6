"""Skew-safe running aggregates over an ordered table.

A running value per key (a cumulative sum, a running maximum, the last
non-null value so far) is naturally a window ``partitionBy(key).orderBy(o)``.
That window sends every row of a key to one task, so a key holding a third of
the rows, or a global order with no key at all, would run in a single task.

:func:`running` computes the same values in two levels instead:

1. ``repartitionByRange(key, order)`` cuts the ordered rows into contiguous
   blocks of similar size; a hot key spans several blocks.
2. Inside each ``(key, block)`` a window gives the block-local running value.
3. Per ``(key, block)`` one total row is kept; a window over those totals
   (at most one row per key and block) gives the prefix of earlier blocks.
4. The prefix is joined back on ``(key, block)``; the big side is already
   partitioned that way, so only the small totals table moves.

Supported operations are associative: ``sum``, ``count``, ``max`` and
``last`` (last non-null value).  ``exclusive=True`` leaves the current row
out, for "strictly earlier rows" definitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_scan_block"


@dataclass(frozen=True)
class Run:
    """One running value: ``name`` is the output column."""

    name: str
    op: str
    value: Column | str | None = None
    exclusive: bool = False
    by: tuple[str, ...] = ()

    def column(self) -> Column:
        if self.value is None:
            return F.lit(1)
        return F.col(self.value) if isinstance(self.value, str) else self.value


def _local(run: Run, frame) -> Column:
    v = run.column()
    if run.op == "sum":
        return F.sum(v).over(frame)
    if run.op == "count":
        return F.count(v).over(frame)
    if run.op == "max":
        return F.max(v).over(frame)
    if run.op == "last":
        return F.last(v, ignorenulls=True).over(frame)
    raise ValueError(f"unknown running operation {run.op!r}")


def _prefix(run: Run, total: Column, frame) -> Column:
    if run.op in ("sum", "count"):
        return F.sum(total).over(frame)
    if run.op == "max":
        return F.max(total).over(frame)
    return F.last(total, ignorenulls=True).over(frame)


def _combine(run: Run, prefix: Column, local: Column) -> Column:
    if run.op in ("sum", "count"):
        return F.coalesce(prefix, F.lit(0)) + F.coalesce(local, F.lit(0))
    if run.op == "max":
        return F.greatest(prefix, local)
    return F.coalesce(local, prefix)


def _total(run: Run, order_struct: Column) -> Column:
    v = run.column()
    if run.op == "sum":
        return F.sum(v)
    if run.op == "count":
        return F.count(v)
    if run.op == "max":
        return F.max(v)
    return F.max_by(v, F.when(v.isNotNull(), order_struct))


_CACHED: list[DataFrame] = []


def keep(df: DataFrame) -> DataFrame:
    """Cache ``df`` for several consumers until :func:`release` is called."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    _CACHED.append(kept)
    return kept


def held() -> int:
    """How many scans hold cached blocks."""
    return len(_CACHED)


def release(but_first: int = 0) -> None:
    """Drop the cached blocks of every scan made so far (call once their
    results have been written), except those of the first ``but_first``."""
    while len(_CACHED) > but_first:
        _CACHED.pop().unpersist()


def running(df: DataFrame, order: list[str], runs: list[Run], keys: list[str] | tuple = (),
            blocks: int | None = None) -> DataFrame:
    """Add one column per :class:`Run`, computed over rows of the same
    ``keys`` (plus the run's own ``by`` columns) that come before (and,
    unless exclusive, at) each row in ``order``.

    ``order`` names columns sorted ascending with nulls first; it should be a
    total order (ties get an arbitrary order).  Key columns must not be null.

    The blocks are materialised once, when this is called: the input is
    cached while the range partitioner samples it and the blocks are
    written, then released, so the input is computed once.  Block totals
    and block-local values read the same cached blocks; a lost cached block
    is recomputed through the same partitioner, so block ids stay consistent.
    """
    keys = list(keys)
    spark = df.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(o) for o in order]
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (source.repartitionByRange(n, *[F.col(k) for k in keys], *order_cols)
              .withColumn(_BLOCK, F.spark_partition_id())
              .persist(StorageLevel.MEMORY_AND_DISK))
    ranged.count()
    source.unpersist()
    _CACHED.append(ranged)
    groups: dict[tuple[str, ...], list[Run]] = {}
    for r in runs:
        groups.setdefault(tuple(r.by), []).append(r)
    local_cols = []
    for extra, rs in groups.items():
        w = Window.partitionBy(*keys, _BLOCK, *extra).orderBy(*order_cols)
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        local_cols += [_local(r, before if r.exclusive else upto).alias(f"_loc_{r.name}") for r in rs]
    out = ranged.select("*", *local_cols)
    order_struct = F.struct(*order_cols)
    for extra, rs in groups.items():
        part = [*keys, _BLOCK, *extra]
        totals = ranged.groupBy(*part).agg(*[_total(r, order_struct).alias(f"_tot_{r.name}") for r in rs])
        grp = [*keys, *extra]
        wb = (Window.partitionBy(*grp) if grp else Window.partitionBy(F.lit(0))) \
            .orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        prefix = totals.select(*part, *[_prefix(r, F.col(f"_tot_{r.name}"), wb).alias(f"_pre_{r.name}") for r in rs])
        # Plain equality on the block columns keeps the join aligned with the
        # window's partitioning, so only the small prefix table is exchanged.
        out = out.join(prefix, on=part, how="left")
    return out.select(
        *df.columns,
        *[_combine(r, F.col(f"_pre_{r.name}"), F.col(f"_loc_{r.name}")).alias(r.name) for r in runs])
