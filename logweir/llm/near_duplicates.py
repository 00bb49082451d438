"""Near-duplicate detection with HyperMinHash.

Documents with identical shingle sets collapse into one node. Nodes that match on a band of registers share an LSH
bucket and become candidates. Candidates are filtered by estimated Jaccard similarity, then verified on the full sets.

The pairs in a bucket are never materialized. Each member is compared with a single pivot, which connects a cluster of
near-duplicates in linear time. To find the remaining edges between components, the members outside a bucket's largest
component are compared with all other members, in tiles of bounded size. Buckets therefore need no size cap, and the
components are the same as if every candidate pair had been compared.

A shingle set holds a document's distinct n-grams of ``shingle_words`` words. Words are split on ASCII whitespace, with
A to Z lowercased. A shorter text is a single shingle. A null or blank text has no shingles and matches nothing.
Texts are never truncated, the similarity threshold is inclusive, and empty input produces empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    floor,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from logweir.llm import arrays, hyperminhash
from logweir.llm.bloom import BloomFilter
from logweir.llm.columns import unique_column_name, sanitized_text, with_batch_columns
from logweir.llm.components import connected_components
from logweir.llm.groups import salted_join, allow_skew_join
from logweir.llm.scratch import ScratchDir, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TILE_SETS = 256
# A large set takes one extra tile slot for each multiple of this many shingles.
_SHINGLES_PER_TILE_SLOT = 8192


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` per row.

    Ids are only labels: sharing an id does not connect rows, duplicate rows get identical results, and null ids
    sort last. Other columns are ignored.
    """
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    assignments = _assign_components(docs, shingle_words, threshold, tile_sets)
    return assignments.select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Ties are broken arbitrarily.

    Only rows that may share a component with other rows are shuffled.
    """
    key_col, root_col, rank_col = (
        unique_column_name(docs, name) for name in ("row_key", "root", "place")
    )
    assignments = _assign_components(docs, shingle_words, threshold, tile_sets)
    roots = (
        assignments.filter(col("root").isNotNull())
        .select("row_key", "root")
        .distinct()
        .toDF(key_col, root_col)
    )
    bloom_filter = BloomFilter.of(roots, col(key_col))
    keyed_docs = docs.withColumn(key_col, _row_key())
    candidates = bloom_filter.hits(keyed_docs, col(key_col))
    row_number = F.row_number().over(
        Window.partitionBy(root_col).orderBy(asc_nulls_last("doc_id"), key_col)
    )
    deduplicated = (
        candidates.join(roots, key_col)
        .withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
    )
    return (
        bloom_filter.misses(keyed_docs, col(key_col))
        .drop(key_col)
        .union(candidates.join(roots, key_col, "left_anti").drop(key_col))
        .union(deduplicated.drop(key_col, root_col, rank_col))
    )


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: float, tile_sets: int
) -> DataFrame:
    """Assign each row to a connected component. ``root`` is null for single-row components."""
    if shingle_words < 1 or tile_sets < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles and tiles need a positive size, and the threshold lies above 0 and up to 1"
        )
    with ScratchDir(docs.sparkSession, "near-duplicates") as scratch:
        texts = docs.select("doc_id", "text")
        sketches = scratch.table(_compute_sketches(texts, shingle_words, threshold))
        non_empty = sketches.filter(col("n_shingles") > 0)
        sketch_aggs = [
            first(name).alias(name) for name in ("n_shingles", "registers", "band_keys")
        ]
        nodes = scratch.table(
            non_empty.groupBy("fingerprint")
            .agg(
                F.min("doc_id").alias("first_id"),
                count("*").alias("group_size"),
                *sketch_aggs,
            )
            .withColumn("node", monotonically_increasing_id())
        )
        roots = _SimilaritySearch(
            texts, nodes, scratch, shingle_words, threshold, tile_sets
        ).components()
        component_ids = scratch.table(_compute_component_ids(nodes, roots))
        columns = ["doc_id", "row_key", "n_shingles"]
        marked = salted_join(
            non_empty.select(*columns, "fingerprint"),
            component_ids,
            "fingerprint",
            col("doc_id"),
        )
        empty = sketches.filter(col("n_shingles") == 0).select(
            *columns, col("doc_id").alias("component_id")
        )
        return materialize(
            marked.select(*columns, "component_id", "root").unionByName(empty, True),
            "near-duplicates",
        )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    band_length = hyperminhash.registers_per_band(threshold)

    def sketch_batch(batch: pa.Array) -> list:
        shingles, sizes = hyperminhash.shingle_sets(batch, shingle_words)
        registers = hyperminhash.sketch(shingles, sizes)
        band_keys = hyperminhash.band_keys(registers, band_length)
        return [
            sizes,
            _fingerprints(shingles, sizes),
            arrays.pack(registers, np.full(len(batch), registers.shape[1])),
            arrays.to_list_array(
                band_keys.ravel(), np.full(len(batch), band_keys.shape[1])
            ),
        ]

    schema = "n_shingles bigint, fingerprint binary, registers binary, band_keys array<bigint>"
    return with_batch_columns(
        texts.withColumn("row_key", _row_key()),
        sanitized_text(),
        schema,
        lambda: sketch_batch,
    ).drop("text")


def _fingerprints(shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, np.cumsum(sizes)[:-1])
    ]


def _compute_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each distinct shingle set to the smallest document id in its component."""
    node_ids = nodes.select("node", "fingerprint", "first_id", "group_size")
    membership = roots.union(roots.select(col("root").alias("node"), "root").distinct())
    min_ids = (
        membership.join(node_ids, "node")
        .groupBy("root")
        .agg(F.min("first_id").alias("smallest_id"))
    )
    return node_ids.join(
        membership.join(allow_skew_join(min_ids), "root"), "node", "left"
    ).select(
        "fingerprint",
        "group_size",
        coalesce("smallest_id", "first_id").alias("component_id"),
        coalesce("root", when(col("group_size") > 1, col("node"))).alias("root"),
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Finds the edges between similar nodes.

    Comparisons are planned as tile assignments ("seats"): a ``node``, its current ``root``, a ``tile`` and an
    ``is_probe`` flag. Within a tile, each probe is compared with every non-probe that has a different root. If the
    tile has a ``band``, pairs that match on an earlier band are skipped, so no pair is compared in multiple buckets.
    """

    texts: DataFrame
    nodes: DataFrame
    scratch: ScratchDir
    shingle_words: int
    threshold: float
    tile_sets: int

    def components(self) -> DataFrame:
        members = self.scratch.table(self._members_of_shared_buckets())
        roots = connected_components(
            self._links(self._seats_around_pivots(members)), self.scratch
        )
        cross_component_edges = self._links(
            self._seats_across_components(members, roots)
        )
        return connected_components(roots.union(cross_component_edges), self.scratch)

    def _members_of_shared_buckets(self) -> DataFrame:
        n_slots = 1 + floor(col("n_shingles") / _SHINGLES_PER_TILE_SLOT)
        members = self.nodes.select(
            "node",
            n_slots.alias("room"),
            posexplode("band_keys").alias("band", "bucket"),
        )
        buckets = members.groupBy("bucket").agg(
            F.min("node").alias("pivot"),
            count("*").alias("group_size"),
            F.sum("room").alias("bucket_room"),
        )
        shared_buckets = self.scratch.table(buckets.filter(col("group_size") > 1))
        candidates = BloomFilter.of(shared_buckets, col("bucket")).hits(
            members, col("bucket")
        )
        return salted_join(candidates, shared_buckets, "bucket", col("node"))

    def _seats_around_pivots(self, members: DataFrame) -> DataFrame:
        non_pivots = members.filter(col("node") != col("pivot"))
        pairs = non_pivots.groupBy("pivot", "node").agg(
            self._n_parts(F.max("bucket_room")).alias("n_parts")
        )
        tiled = pairs.withColumn(
            "tile", concat_ws(" ", "pivot", pmod(xxhash64("node"), "n_parts"))
        )
        probes = tiled.select(
            "tile", col("pivot").alias("node"), lit(True).alias("is_probe")
        ).distinct()
        assignments = probes.union(tiled.select("tile", "node", lit(False)))
        return assignments.withColumns({"root": col("node"), "band": lit(0)})

    def _seats_across_components(
        self, members: DataFrame, roots: DataFrame
    ) -> DataFrame:
        non_pivots = members.filter(
            (col("node") != col("pivot")) & (col("group_size") > 2)
        )
        root = coalesce("root", "node").alias("root")
        nodes = self.scratch.table(
            non_pivots.join(roots, "node", "left").select(
                "bucket", "band", "node", "room", root
            )
        )
        component_sizes = nodes.groupBy("bucket", "root").agg(
            F.sum("room").alias("room")
        )
        buckets = component_sizes.groupBy("bucket").agg(
            max_by("root", "room").alias("main_root"),
            F.sum("room").alias("group_size"),
            (F.sum("room") - F.max("room")).alias("outside_room"),
        )
        multi_component_buckets = self.scratch.table(
            buckets.filter(col("outside_room") > 0)
        )
        candidates = salted_join(nodes, multi_component_buckets, "bucket", col("node"))

        # A bucket's tiles form a grid. Each probe is replicated across one row, and each member across one column.
        is_probe = col("is_probe")
        probe_flags = when(col("root") == col("main_root"), lit([False])).otherwise(
            lit([False, True])
        )
        n_rows = self._n_parts(col("outside_room"))
        n_columns = self._n_parts(col("group_size"))
        shard = pmod(xxhash64("node"), when(is_probe, n_rows).otherwise(n_columns))
        replica_indices = sequence(
            lit(0), when(is_probe, n_columns).otherwise(n_rows) - 1
        )
        grid_cell = when(is_probe, concat_ws(" ", shard, "along")).otherwise(
            concat_ws(" ", "along", shard)
        )
        return (
            candidates.withColumn("is_probe", explode(probe_flags))
            .withColumn("along", explode(replica_indices))
            .select(
                concat_ws(" ", "bucket", grid_cell).alias("tile"),
                "node",
                "is_probe",
                "root",
                "band",
            )
        )

    def _n_parts(self, n_slots: Column) -> Column:
        return ceil(n_slots / self.tile_sets)

    def _links(self, assignments: DataFrame) -> DataFrame:
        """Return verified edges between roots.

        Full shingle sets are built and shuffled only for assignments that pass the similarity estimate.
        """
        threshold = self.threshold
        sketches = assignments.join(self.nodes.drop("group_size"), "node")
        first_id_ddl = (
            f"first_id {self.nodes.schema['first_id'].dataType.simpleString()}"
        )
        schema = f"tile string, node bigint, root bigint, {first_id_ddl}, fingerprint binary, partners array<bigint>"
        candidates = self.scratch.table(
            sketches.groupBy("tile").applyInArrow(
                lambda tile: _find_candidate_pairs(tile, threshold), schema
            )
        )
        tiles = (
            candidates.drop("first_id")
            .join(self._full_sets(candidates), "fingerprint")
            .groupBy("tile")
        )
        return tiles.applyInArrow(
            lambda tile: _verify_candidate_pairs(tile, threshold),
            "node bigint, root bigint",
        )

    def _full_sets(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates' distinct shingle sets. The result may include extra sets."""
        shingle_words = self.shingle_words

        def shingle_batch(batch: pa.Array) -> list:
            shingles, sizes = hyperminhash.shingle_sets(batch, shingle_words)
            return [_fingerprints(shingles, sizes), arrays.pack(shingles, sizes)]

        texts = BloomFilter.of(candidates, col("first_id")).hits(
            self.texts, col("doc_id")
        )
        sets = with_batch_columns(
            texts,
            sanitized_text(),
            "fingerprint binary, shingles binary",
            lambda: shingle_batch,
        )
        return sets.select("fingerprint", "shingles").dropDuplicates(["fingerprint"])


def _find_candidate_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the rows of pairs whose sketches may reach the threshold, listing each probe's matches in ``partners``."""
    nodes, roots, sizes, is_probe = (
        tile[name].to_numpy() for name in ("node", "root", "n_shingles", "is_probe")
    )
    registers = arrays.unpack(tile["registers"], np.uint16)[0].reshape(len(tile), -1)
    band_keys = (
        tile["band_keys"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    earlier_keys = band_keys[:, : tile["band"][0].as_py()]
    partners = [[]] * len(tile)
    keep_mask = np.zeros(len(tile), bool)
    for probe in np.flatnonzero(is_probe):
        rows = np.flatnonzero(
            ~is_probe
            & (roots != roots[probe])
            & (earlier_keys != earlier_keys[probe]).all(axis=1)
        )
        if len(rows):
            probe_sketch = (registers[probe], sizes[probe])
            candidate_sketches = (registers[rows], sizes[rows])
            rows = rows[
                hyperminhash.may_reach_threshold(
                    threshold, *probe_sketch, *candidate_sketches
                )
            ]
            partners[probe] = nodes[rows].tolist()
            keep_mask[rows] = keep_mask[probe] = len(rows) > 0
    rows = tile.select(["tile", "node", "root", "first_id", "fingerprint"])
    return rows.append_column(
        "partners", pa.array(partners, pa.list_(pa.int64()))
    ).filter(keep_mask)


def _verify_candidate_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify pairs by exact Jaccard similarity and return a spanning forest, skipping already connected pairs."""
    shingles, sizes = arrays.unpack(tile["shingles"], np.uint64)
    shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
    row_by_node = {node: row for row, node in enumerate(tile["node"].to_pylist())}
    roots, edges = tile["root"].to_numpy().copy(), []
    for probe, partners in enumerate(tile["partners"].to_pylist()):
        for row in map(row_by_node.get, partners):
            if roots[row] != roots[probe]:
                n_shared = len(
                    np.intersect1d(
                        shingle_sets[probe], shingle_sets[row], assume_unique=True
                    )
                )
                if n_shared / (sizes[probe] + sizes[row] - n_shared) >= threshold:
                    edges.append((roots[row], roots[probe]))
                    roots[roots == roots[row]] = roots[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"])
