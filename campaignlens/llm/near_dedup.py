"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

1. One pass over the texts computes every document's shingle set, its SuperMinHash
   signature and the signature's band keys. Documents with the same set form a class,
   which its smallest id represents from then on, so copies cost nothing further.
2. Representatives that share a band key are candidates. Each band key links its members
   to its smallest one (never all pairs), and connected components over those links give
   candidate clusters: no two documents of different clusters are similar, up to the
   banding's miss rate (below one in a million at 0.85).
3. Within a cluster, similarities are confirmed on the full shingle sets. A cluster is
   cut into parts of bounded size and each pair of parts is one task group, so a cluster
   of any size is spread over the executors. A group only reports links that join what
   it has not joined yet.
4. Connected components over the confirmed links give the duplicate groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.shingles import WordHashes, mix, shingle_set, superminhash
from campaignlens.llm.storage import materialize
from campaignlens.operators.components import connected_components

SIGNATURE, BANDS, ROWS = 128, 25, 5
PART_DOCUMENTS, PART_SHINGLES = 128, 400_000
TEXTS_AT_ONCE = 256


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batches with the shingle sets of their first column."""
    words = WordHashes()
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            yield part, [shingle_set(t or b"", words, width) for t in part.column(0).cast(pa.binary()).to_pylist()]


def _set_keys(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())


def _sketch(width: int):
    def run(batches):
        for part, sets in _sets(batches, width):
            full = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
            signatures = superminhash([sets[i] for i in full], SIGNATURE).astype(np.uint64)
            keys = np.zeros((len(full), BANDS), np.uint64)
            for row in range(ROWS):
                keys = mix(keys + signatures[:, row : BANDS * ROWS : ROWS])
            bands: list = [None] * len(sets)
            for i, own in zip(full, keys.view(np.int64)):
                bands[i] = own
            yield pa.record_batch(
                [
                    part.column(1),
                    part.column(2),
                    pa.array([len(s) for s in sets], pa.int64()),
                    _set_keys(sets),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "n_shingles", "set_key", "bands"],
            )

    return run


def _members(width: int):
    def run(batches):
        for part, sets in _sets(batches, width):
            signatures = superminhash(sets, SIGNATURE)
            columns = {name: part.column(name) for name in ("node", "cluster", "part", "parts")}
            columns["same_set"] = pc.equal(_set_keys(sets), part.column("set_key").cast(pa.binary()))
            columns["signature"] = pa.array([s.tobytes() for s in signatures], pa.binary())
            columns["shingles"] = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.record_batch(list(columns.values()), list(columns))

    return run


def _confirm(percent: int):
    """Links within one pair of parts, tried from the most similar estimate down."""
    # Five standard errors of the estimate below the threshold.
    likely = percent / 100 - 5 * (percent / 100 * (1 - percent / 100) / SIGNATURE) ** 0.5

    def run(key, table):
        low, high = key[1].as_py(), key[2].as_py()
        nodes, part = table.column("node").to_numpy(), table.column("part").to_numpy()
        signatures = np.stack([np.frombuffer(x, np.uint32) for x in table.column("signature").to_pylist()])
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        tries = []
        for i in range(len(nodes)):
            others = np.arange(i + 1, len(nodes)) if low == high else np.flatnonzero(part == high) if part[i] == low else []
            if len(others):
                alike = (signatures[others] == signatures[i]).mean(axis=1)
                smaller, larger = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
                keep = (alike >= likely) & (100 * smaller >= percent * larger)
                tries += [(-a, i, j) for a, j in zip(alike[keep].tolist(), others[keep].tolist())]
        root = list(range(len(nodes)))

        def find(x):
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        links = []
        for _, i, j in sorted(tries):
            if find(i) != find(j):
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    root[find(i)] = find(j)
                    links.append((nodes[i], nodes[j]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, width: int = 5
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Two documents belong to one group when a chain of such similarities joins them.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id of the group) and ``kept`` (the id is the group's
    smallest). Null, empty and white-space texts have no shingles and join nothing. Rows
    repeating an id and a text get the same result each, different texts under one id are
    judged apart; other columns are ignored. The banding is made for ``percent`` of 80 and
    above. Ids are whole numbers and not null.
    """
    return _decisions(docs, id_col, text_col, percent, width).drop("text_key")


def _decisions(docs: DataFrame, id_col: str, text_col: str, percent: int, width: int) -> DataFrame:
    """The groups with ``text_key``, which tells the texts of one id apart."""
    texts = docs.select(
        F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key")
    )
    sketches = materialize(
        texts.mapInArrow(_sketch(width), "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>"), "sketches"
    )
    classes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size"), F.any_value("bands").alias("bands")),
        "shingle-sets",
    )
    shared_ids = not classes.groupBy("first_id").agg(F.count("*").alias("sets")).where("sets > 1").isEmpty()
    if shared_ids:  # One id represents several sets: number the sets instead, in the order of their ids.
        classes = materialize(classes.orderBy("first_id", "set_key").withColumn("node", F.monotonically_increasing_id()), "numbered-sets")
    else:
        classes = classes.withColumn("node", F.col("first_id"))
    keyed = classes.select("node", F.posexplode("bands").alias("band", "key"))
    hubs = keyed.groupBy("band", "key").agg(F.min("node").alias("value"), F.max("node").alias("last"))
    hubs = materialize(hubs.where("value < last").drop("last"), "shared-bands")
    clusters = connected_components(None, keyed.join(hubs, ["band", "key"]).select("node", "value"))

    sized = clusters.join(classes.select("node", "size", "first_id", "set_key"), "node").withColumnRenamed("component", "cluster")
    parts = sized.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / PART_DOCUMENTS, F.sum("size") / PART_SHINGLES)).cast("long").alias("parts")
    )
    members = (
        sized.join(materialize(parts, "cluster-parts"), "cluster")
        .withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
        .select("node", "cluster", "part", "parts", "first_id", "set_key")
    )
    full = (
        texts.join(members, F.col("doc_id") == F.col("first_id"))
        .select("text", "node", "cluster", "part", "parts", "set_key")
        .mapInArrow(_members(width), "node long, cluster long, part long, parts long, same_set boolean, signature binary, shingles binary")
        .where("same_set")
        .drop("same_set")
    )
    links = (
        full.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .groupBy("cluster", "low", "high")
        .applyInArrow(_confirm(percent), "a long, b long")
    )
    links = materialize(links, "links")
    groups = connected_components(None, links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("value")))
    labelled = classes.select("set_key", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    if shared_ids:
        labelled = labelled.join(classes.select(F.col("node").alias("component"), F.col("first_id").alias("component_id")), "component")
    else:
        labelled = labelled.withColumn("component_id", F.col("component"))
    labelled = materialize(labelled.selectExpr("set_key", "component_id", "node = component as leads"), "groups")
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(labelled, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"),
        ((component == F.col("doc_id")) & F.coalesce("leads", F.lit(True))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """The documents with one left of each near-duplicate group, all columns unchanged."""
    dropped = _decisions(docs, id_col, text_col, percent, 5).where("not kept").select(F.col("doc_id").alias(id_col), F.col("text_key").alias("_text_key"))
    return docs.withColumn("_text_key", F.xxhash64(text_col)).join(dropped, [id_col, "_text_key"], "left_anti").select(docs.columns)
