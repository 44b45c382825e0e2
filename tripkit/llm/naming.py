"""Integer names for byte strings: equal strings get one name, different strings never do.

Rows are range-partitioned by a hash of their key and by a tie-breaker, and
sorted within each partition by hash and key.  Each partition then numbers
its distinct keys in one pass over the sorted rows.  The tie-breaker lets a
key that holds a large share of all rows spread over many partitions; the
few keys that touch a partition's first or last hash are listed separately
and unified afterwards.  Names rest on the comparison of whole keys, so a
hash collision cannot merge two keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.sources.workspace import saved

#: A name packs level (6 bits), partition (21 bits) and rank within it (36 bits).
LEVEL_BITS, PARTITION_BITS = 57, 36


def name_keys(rows: DataFrame, level: int = 0) -> DataFrame:
    """``rows`` with the binary column ``key`` replaced by the long column ``name``.

    Names of different ``level`` never coincide.  Other columns are kept.
    """
    ids = [f for f in rows.schema.fields if f.name != "key"]
    spread = F.xxhash64(*[f.name for f in ids])
    ordered = (
        rows.withColumns({"key_hash": F.xxhash64("key"), "spread": spread})
        .repartitionByRange("key_hash", "spread")
        .sortWithinPartitions("key_hash", "key")
        .drop("spread")
    )
    fields = [T.StructField(f.name, f.dataType) for f in ids]
    schema = T.StructType(
        [*fields, T.StructField("name", T.LongType()), T.StructField("edge", T.BinaryType())]
    )
    numbered = saved(
        ordered.mapInArrow(_numbering([f.name for f in ids], level), schema), f"names-{level}"
    )
    edges = numbered.where("edge is not null").select("edge", F.col("name").alias("local"))
    unified = edges.join(edges.groupBy("edge").agg(F.min("local").alias("shared")), "edge")
    # A partition lists the keys of its first and last hash: a few rows for each partition.
    # Most keep their name; with all of them here, the plan is the same whether or not a key was split.
    renamed = F.broadcast(unified.select("local", "shared").distinct())
    named = numbered.where("edge is null").drop("edge")
    return named.join(renamed, named["name"] == renamed["local"], "left").select(
        *[named[f.name] for f in ids], F.coalesce("shared", "name").alias("name")
    )


def _numbering(ids: list[str], level: int):
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = (level << LEVEL_BITS) + (TaskContext.get().partitionId() << PARTITION_BITS)
        first = last = previous = None
        head: dict[bytes, int] = {}
        tail: dict[bytes, int] = {}
        fields = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key")
            hashes = batch.column("key_hash").to_numpy()
            fresh = np.ones(batch.num_rows, bool)
            fresh[0] = previous is None or keys[0].as_py() != previous
            fresh[1:] = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
            names = base + np.cumsum(fresh)
            base, previous = int(names[-1]), keys[-1].as_py()
            if first is None:
                first = hashes[0]
            for i in np.flatnonzero(fresh & (hashes == first)):
                head[keys[int(i)].as_py()] = int(names[i])
            if hashes[-1] != last:
                tail, last = {}, hashes[-1]
            for i in np.flatnonzero(fresh & (hashes == last)):
                tail[keys[int(i)].as_py()] = int(names[i])
            columns = [batch.column(c) for c in ids]
            fields = [(c, x.type) for c, x in zip(ids, columns, strict=True)]
            columns += [pa.array(names), pa.nulls(batch.num_rows, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*ids, "name", "edge"])
        if fields:
            edges = head | tail
            columns = [pa.nulls(len(edges), kind) for _, kind in fields]
            columns += [pa.array(edges.values(), pa.int64()), pa.array(edges, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*ids, "name", "edge"])

    return number
