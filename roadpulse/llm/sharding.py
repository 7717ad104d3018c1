"""Rows dealt to shards by a consistent-hash ring with virtual nodes and bounded loads.

A row's key hashes to a cell of the ring; the next virtual node clockwise names its shard. A shard that
is full passes the rest of a cell on to the next shard clockwise that has room. Capacities add up to the
number of rows, so shard sizes differ by one row at most.

Only the ring's per-cell row counts reach the driver: their number is fixed by ``ring_cells``. Ranks are
counted inside a cell, so no task sorts more than a cell's rows.
"""

import hashlib
import json
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RING_CELLS = 8192
VIRTUAL_NODES = 128


def ring_owners(shards: int, cells: int = RING_CELLS, virtual_nodes: int = VIRTUAL_NODES) -> list[int]:
    """The shard of each ring cell: the owner of the first virtual node at or after it."""
    nodes = sorted(
        (int.from_bytes(hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest(), "big") % cells, shard)
        for shard in range(shards) for replica in range(virtual_nodes))
    places = [place for place, _ in nodes]
    return [nodes[bisect_left(places, cell) % len(nodes)][1] for cell in range(cells)]


def deal_cells(counts: dict[int, int], owners: list[int], shards: int) -> list[dict]:
    """Cut every cell's rows into runs of ranks, each run going to one shard at known slots.

    Every cell first fills its own shard; what a full shard cannot take continues clockwise.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    runs, overflow = [], []

    def place(cell: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard] - used[shard])
        if taken:
            runs.append({"cell": cell, "first": first, "end": first + taken, "to": shard, "slot": used[shard]})
            used[shard] += taken
        return first + taken

    for cell in sorted(counts):
        first = place(cell, 0, counts[cell], owners[cell])
        if first < counts[cell]:
            overflow.append((cell, first))
    for cell, first in overflow:
        step = cell
        while first < counts[cell]:
            step = (step + 1) % len(owners)
            first = place(cell, first, counts[cell], owners[step])
    return runs


def ring_cell(key: Column, cells: int = RING_CELLS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(cells)).cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int = 8, ring_cells: int = RING_CELLS) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Columns of those names are replaced. Null and repeated keys are placed like any others: rows with one
    key share a cell and get slots of their own. An empty table stays empty.
    """
    spark = rows.sparkSession
    counts = {r["cell"]: r["count"]
              for r in rows.select(ring_cell(F.col(key), ring_cells).alias("cell")).groupBy("cell").count().collect()}
    runs = deal_cells(counts, ring_owners(shards, ring_cells), shards)
    schema = "array<struct<cell:int,first:long,end:long,to:int,slot:long>>"
    # At most ring_cells runs and one more for each time a shard fills up.
    dealt = F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(runs)), schema))).select(
        F.col("cell").alias("_run_cell"), F.col("first").alias("_run_first"), F.col("end").alias("_run_end"),
        F.col("to").alias("_run_shard"), F.col("slot").alias("_run_slot")))
    in_cell = Window.partitionBy("_cell").orderBy(F.xxhash64(F.col(key)), F.col(key))
    ranked = (rows.withColumn("_cell", ring_cell(F.col(key), ring_cells))
              .withColumn("_rank", F.row_number().over(in_cell) - F.lit(1)))
    placed = ranked.join(dealt, (F.col("_cell") == F.col("_run_cell")) & (F.col("_rank") >= F.col("_run_first"))
                         & (F.col("_rank") < F.col("_run_end")))
    return (placed.withColumns({"shard": F.col("_run_shard"),
                                "slot": F.col("_run_slot") + F.col("_rank") - F.col("_run_first")})
            .drop("_cell", "_rank", "_run_cell", "_run_first", "_run_end", "_run_shard", "_run_slot"))
