"""Distributed recursive Jaccard join (after Silva and Reed, "Exploiting MapReduce-based similarity joins", 2012).

A region that fits in one task is joined locally. Larger regions are partitioned around pivots, one slice at a time, and
the partitions become the regions of the next pass. Pivots cannot shrink a region whose sets are roughly equidistant, so
the fallback depends on how many sets are *loose* (not linked to the pivot). With few, as in a cluster of
near-duplicates, a block nested-loop join is used: the region is covered by tiles, pairs of slices that each fit in a
task. With many, as in templated documents, the sets are bucketed by their rarest elements (prefix filtering).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from islario.llm.corpus import ddl_to_arrow_schema, map_batches
from islario.llm.ragged import Ragged, run_bounds
from islario.llm.voronoi import (
    NUM_PIVOTS,
    MAX_SPLIT_FRACTION,
    IntersectionCounter,
    RegionJoin,
    choose_pivots,
    meets_similarity_threshold,
    assign_regions,
)
from islario.operators.joins import join_aggregate
from islario.runtime.scratch import MaterializedTable, materialize
from islario.runtime.session import get_max_parallelism

TASK_LOAD = 1 << 20
_LEAST_LOAD = 1 << 17
# Tiling replicates every set twice per task's worth of loose sets. Above this many tasks, prefix filtering is cheaper.
_LOOSE_TASKS = 4
# Fixed per-set overhead, added to the element count when estimating task load.
_SET_LOAD = 100
_LINKS_AT_ONCE = 1 << 16
# `hub` is the region's pivot if the member is linked to it. `parent` is the total load of the parent region.
_MEMBER = "region long, node long, elements binary, shared long, load long, hub long, parent long"
_LOOSE = "sum(IF(hub IS NULL, load, 0)) AS loose"
_CELL_COLUMNS = "region long, node long, element long"
_JOINED = ["region", "node", "elements", "hub"]


def _assign_partitions(rows: pa.Table, threshold: Fraction, spanning: bool) -> list:
    """Assign a slice's members to pivot partitions, returning one row per member and assigned ``part``."""
    rows = rows.sort_by("node")
    is_candidate = rows["candidate"].to_numpy()
    candidates = np.flatnonzero(is_candidate)
    nodes = rows["node"].to_numpy()
    intersection, union = IntersectionCounter(
        Ragged.from_binary(rows["elements"], np.uint64)
    ).of(candidates)
    distances = 1 - intersection / union
    pivots = choose_pivots(distances[:, candidates], threshold)
    part_ids, row_indices = np.nonzero(
        assign_regions(distances[pivots], threshold) & ~is_candidate
    )
    is_linked = np.pad(
        meets_similarity_threshold(intersection[pivots], union[pivots], threshold)
        & spanning,
        ((0, 1), (0, 0)),
    )
    hubs = pa.array(
        np.append(nodes[candidates[pivots]], 0)[part_ids],
        mask=~is_linked[part_ids, row_indices],
    )
    assigned = rows.take(row_indices)
    return [
        *assigned.select(["region", "node", "elements", "shared", "load"]).columns,
        hubs,
        assigned["total"],
        part_ids,
    ]


def _explode_set_elements(batch: pa.RecordBatch) -> Iterator[list]:
    sets = Ragged.from_binary(batch["elements"], np.int64)
    yield [*batch.select(["region", "node"]).take(sets.owners()).columns, sets.values]


def _join_regions(
    batch: pa.RecordBatch, threshold: Fraction, spanning: bool
) -> Iterator[np.ndarray]:
    sets = Ragged.from_binary(batch["elements"], np.uint64)
    nodes = batch["node"].to_numpy()
    component_ids = np.array(batch["hub"].fill_null(batch["node"]))
    link_buffer = [np.empty((2, 0), np.int64)]
    buffer_size = 0
    for start, end in pairwise(run_bounds(batch["region"].to_numpy())):
        region_join = RegionJoin(
            sets.between(start, end),
            threshold,
            component_ids[start:end] if spanning else None,
        )
        for index, neighbors in region_join.links():
            link_buffer.append(
                [
                    np.full(len(neighbors), nodes[start + index]),
                    nodes[start + neighbors],
                ]
            )
            buffer_size += len(neighbors) + 1
            if buffer_size >= _LINKS_AT_ONCE:
                yield np.concatenate(link_buffer, axis=1)
                link_buffer, buffer_size = link_buffer[:1], 0
    yield np.concatenate(link_buffer, axis=1)


@dataclass(frozen=True)
class MetricJoin:
    """Finds links between sets whose Jaccard similarity is at least ``threshold``.

    With ``spanning``, only enough links are returned to preserve the connected components, which avoids quadratic cost
    on clusters of near-duplicates. A task holds sets totaling about ``task_load`` elements, or two larger sets.
    """

    threshold: Fraction
    spanning: bool
    task_load: int = TASK_LOAD

    def links(self, sets: DataFrame) -> DataFrame:
        """Return links (``a``, ``b``) within each region, given rows of ``region``, ``node`` and 64-bit ``elements``.

        The ``shared`` column is an upper bound on a set's intersection size with any other set. Links may be
        duplicated and may appear in either direction.
        """
        load_sql = f"bigint(octet_length(elements) DIV 8 + {_SET_LOAD}) AS load"
        null_cols = "bigint(NULL) AS hub", "bigint(NULL) AS parent"
        members = sets.selectExpr(
            "region", "node", "elements", "shared", load_sql, *null_cols
        )
        ready_dfs = []
        hub_links = []
        for depth in count():
            materialized = materialize(members, load=F.sum("load"))
            members = materialized.frame
            capacity = self._room(materialized)
            hub_links.append(members.filter("hub != node").select("node", "hub"))
            region_stats = members.groupBy("region").agg(
                F.expr("count(*) AS sets"),
                F.expr("sum(load) AS total"),
                F.expr("min(load) AS lightest"),
                F.expr(_LOOSE),
                F.expr(
                    f"coalesce(sum(load) > {MAX_SPLIT_FRACTION} * max(parent), false) AS stuck"
                ),
            )
            needs_bucketing = F.expr(f"stuck AND loose > {_LOOSE_TASKS * capacity}")
            metrics = {
                "stuck": F.count_if("stuck"),
                "scattered": F.count_if(needs_bucketing),
            }
            oversized = materialize(
                region_stats.filter(f"total > {capacity} AND sets > 2"), **metrics
            )
            ready_dfs.append(
                members.join(oversized.frame, "region", "left_anti").select(*_JOINED)
            )
            remaining = members.join(oversized.frame, "region").filter(
                self._hopeful("shared")
            )
            next_pass_dfs = []
            to_tile = remaining.filter("stuck")
            if oversized.metrics["scattered"]:
                buckets = self._rare_element_buckets(remaining.filter(needs_bucketing))
                to_tile = to_tile.join(
                    buckets.select("region").distinct(), "region", "left_anti"
                )
                updates = {"region": F.col("bucket"), "parent": F.col("total")}
                next_pass_dfs.append(
                    remaining.join(buckets, ["region", "node"])
                    .withColumns(updates)
                    .select(*members.columns)
                )
            if oversized.metrics["stuck"]:
                ready_dfs.append(self._tiles(to_tile, capacity))
            if oversized.rows > oversized.metrics["stuck"]:
                next_pass_dfs.append(
                    self._split(remaining.filter("NOT stuck"), depth, capacity)
                )
            if not next_pass_dfs:
                break
            members = reduce(DataFrame.unionByName, next_pass_dfs)

        regions = reduce(DataFrame.unionByName, ready_dfs)
        join_fn = partial(
            _join_regions, threshold=self.threshold, spanning=self.spanning
        )
        return reduce(
            DataFrame.union,
            hub_links,
            map_batches(regions, join_fn, "a long, b long", grouped_by="region"),
        )

    def _room(self, members: MaterializedTable) -> int:
        """Return the task capacity for this pass: an even share of the total load, capped at ``task_load``.

        The share is first raised to ``_LEAST_LOAD``, because splitting smaller regions is not worth another pass.
        """
        load_per_task = (members.metrics["load"] or 0) // get_max_parallelism(
            members.frame.sparkSession
        )
        return min(max(load_per_task, _LEAST_LOAD), self.task_load)

    def _hopeful(self, common: str) -> str:
        """Return a SQL predicate for whether an overlap of ``common`` could link a set to its region's smallest set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"{common} * {numerator + denominator} >= {numerator} * (load + lightest - {2 * _SET_LOAD})"

    def _rare_element_buckets(self, members: DataFrame) -> DataFrame:
        """Assign each ``node`` to ``bucket``s, in every ``region`` where this yields markedly fewer pairs than tiling.

        Elements that occur in exactly the same sets form one group, and groups are ordered rarest first within the
        region. For two linked sets, the first shared group and those after it must hold enough elements to meet the
        threshold, so a set is only assigned to groups that satisfy this bound (prefix filtering).
        """
        elements = map_batches(
            members.select("region", "node", "elements"),
            _explode_set_elements,
            _CELL_COLUMNS,
        )
        element_aggs = F.expr("bit_xor(xxhash64(region, node)) AS bucket"), F.expr(
            "count(*) AS holders"
        )
        groups = (
            elements.groupBy("region", "element")
            .agg(*element_aggs)
            .filter("holders > 1")
        )
        groups = groups.groupBy("region", "bucket", "holders")
        groups = groups.agg(
            F.min("element").alias("element"), F.count("*").alias("size")
        )
        node_groups = join_aggregate(elements, groups, ["region", "element"]).join(
            members.drop("elements"), ["region", "node"]
        )
        most_frequent_first = Window.partitionBy("region", "node").orderBy(
            F.desc("holders"), "bucket"
        )
        ranked = node_groups.withColumn(
            "onward", F.sum("size").over(most_frequent_first)
        )
        prefixes = materialize(ranked.filter(self._hopeful("onward"))).frame

        bucket_sizes = prefixes.groupBy(
            "region", "bucket", F.expr("double(loose) * total AS pairs")
        )
        bucket_sizes = materialize(
            bucket_sizes.agg(F.expr(_LOOSE), F.sum("load").alias("total")).filter(
                "loose > 0"
            )
        ).frame
        region_costs = bucket_sizes.groupBy("region", "pairs").agg(
            F.expr("sum(double(loose) * total) AS left")
        )
        selected_buckets = bucket_sizes.join(
            region_costs.filter(f"left <= {MAX_SPLIT_FRACTION} * pairs"),
            "region",
            "left_semi",
        )
        return prefixes.join(
            selected_buckets, ["region", "bucket"], "left_semi"
        ).select("region", "node", "bucket")

    def _split(self, members: DataFrame, depth: int, capacity: int) -> DataFrame:
        """Partition regions around pivots. Sampled candidates are replicated so all slices choose the same pivots."""
        num_slices_sql = f"least(sets, ceil(total / {capacity}))"
        sliced = members.withColumns(
            {
                "slice": F.expr(f"pmod(xxhash64(node), {num_slices_sql})"),
                "candidate": F.lit(False),
            }
        )
        sampled = members.filter(
            f"pmod(xxhash64({depth}, node), sets) < {NUM_PIVOTS}"
        ).withColumn("candidate", F.lit(True))
        candidates = sampled.withColumn(
            "slice", F.expr(f"explode(sequence(0L, {num_slices_sql} - 1))")
        )
        output_ddl = f"{_MEMBER}, part long"
        schema = ddl_to_arrow_schema(output_ddl)
        assign = partial(
            _assign_partitions, threshold=self.threshold, spanning=self.spanning
        )
        assigned = sliced.unionByName(candidates).groupBy("region", "slice")
        assigned = assigned.applyInArrow(
            lambda rows: pa.table(assign(rows), schema=schema), output_ddl
        )
        return assigned.withColumn("region", F.xxhash64("region", "part")).drop("part")

    def _tiles(self, members: DataFrame, capacity: int) -> DataFrame:
        """Pair each slice of loose members with every slice. Members with a hub need no comparison with each other."""
        slice_capacity = max(1, capacity // 2)
        slice_counts = {
            "loose": F.expr(f"least(sets, ceil(loose / {slice_capacity}))"),
            "settled": F.expr(f"least(sets, ceil((total - loose) / {slice_capacity}))"),
        }
        slice_id = F.expr(
            "IF(hub IS NULL, pmod(xxhash64(node), loose), loose + pmod(xxhash64(node), settled))"
        )
        other_slice_ids = F.expr(
            "CASE WHEN loose > 0 THEN sequence(0L, IF(hub IS NULL, loose + settled, loose) - 1) END"
        )
        paired = (
            members.withColumns(slice_counts)
            .withColumn("own", slice_id)
            .withColumn("other", F.explode(other_slice_ids))
        )
        tile_id = F.expr("xxhash64(region, least(own, other), greatest(own, other))")
        return paired.withColumn("region", tile_id).select(*_JOINED)
