"""Near-duplicate detection using SimHash fingerprints (Charikar 2002; Manku et al. 2007) and bit-sliced comparison.

The search is exact. Fingerprints within Hamming distance r differ in at most r bit blocks, so each combination of
matching blocks defines a hash table, and the tables' buckets cover all candidate pairs. Only distinct fingerprints are
searched, skewed buckets are split into cells of bounded size, and each cell emits a spanning forest instead of all pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.llm.batches import to_utf8_bytes, map_texts, rebatch_by_key
from callsift.llm.bit_planes import BITS, find_pairs_within_radius, unpack_bits
from callsift.llm.corpus import deduplicate_by_doc_id
from callsift.operators.graphs import connected_components
from callsift.operators.skew import skew_join
from callsift.workspace import materialize, materialize_with_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
MAX_ROWS_PER_CELL = 4096

_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long.

    ASCII letters are lowercased, and each shingle of `shingle_words` space-joined words is hashed with XXH64. A bit is set
    if it is set in more than half of the hashes. Shorter texts form one shingle; null or blank texts have fingerprint 0.
    """
    return map_texts(
        to_utf8_bytes(text),
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "BIGINT",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = MAX_ROWS_PER_CELL,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and blank texts have fingerprint 0
    and are matched normally. Duplicate and null ids are handled as in `deduplicate_by_doc_id`; other columns are ignored.
    """
    return _group_by_fingerprint(
        deduplicate_by_doc_id(docs.select("doc_id", "text")),
        shingle_words,
        max_distance,
        cell_rows,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per `find_near_duplicate_groups` group: the document with the minimum id, with all its columns."""
    docs = deduplicate_by_doc_id(docs)
    groups = _group_by_fingerprint(docs, shingle_words, max_distance, MAX_ROWS_PER_CELL)
    duplicates = materialize(
        groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def find_hamming_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = MAX_ROWS_PER_CELL,
) -> DataFrame:
    """Add `component_id` to rows with a unique `doc_id` and a `fingerprint`. `cell_rows` only affects performance."""
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, not {max_distance}"
        )
    fingerprints, n_docs = materialize_with_count(fingerprints)
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    cells = _assign_cells(
        nodes, _build_key_masks(n_docs, max_distance, cell_rows), cell_rows
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell")
    edges = sorted_cells.mapInArrow(
        partial(_find_spanning_edges, radius=max_distance), "one BIGINT, other BIGINT"
    )
    groups = nodes.join(connected_components(edges), "node", "left")
    groups = groups.select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return skew_join(fingerprints, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_rows: int
) -> DataFrame:
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return find_hamming_components(fingerprints, max_distance, cell_rows)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    fingerprint_bits = np.zeros((len(texts), BITS), bool)
    for bits, text in zip(fingerprint_bits, texts.to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            np.uint64,
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bit_counts += unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
                axis=0, dtype=np.uint16
            )
        bits[:] = 2 * bit_counts > len(hashes)
    return np.packbits(fingerprint_bits, bitorder="little").view("<i8")


def _build_key_masks(n_fingerprints: int, radius: int, cell_rows: int) -> list[int]:
    """Build one signed key bitmask per hash table. Larger inputs get more and longer keys to keep buckets small."""
    min_key_bits = min((4 * n_fingerprints // cell_rows).bit_length(), BITS // 2)
    n_blocks = next(
        (
            n
            for n in range(radius + 1, BITS)
            if BITS * (n - radius) // n >= min_key_bits
        ),
        BITS,
    )
    blocks = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_cells(nodes: DataFrame, masks: list[int], cell_rows: int) -> DataFrame:
    """Assign nodes to cells so that any two nodes in the same bucket share a cell.

    An oversized bucket is hash-partitioned into tiles of half the cell size, and each pair of tiles forms a cell.
    """
    keys = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))
            for mask in masks
        )
    )
    entries = nodes.withColumn("bucket", F.explode(keys))
    tile_counts = entries.groupBy("bucket").agg(
        F.ceil(2 * F.count("*") / cell_rows).alias("n_tiles")
    )
    entries = entries.join(
        materialize(tile_counts.where(F.col("n_tiles") > 2)), "bucket", "left"
    ).fillna({"n_tiles": 2})
    tile = F.pmod(F.xxhash64("fingerprint"), "n_tiles")
    other_tiles = F.array_remove(F.sequence(F.lit(0), F.col("n_tiles") - 1), tile)
    cell = F.xxhash64("bucket", F.least(tile, "partner"), F.greatest(tile, "partner"))
    return entries.withColumn("partner", F.explode(other_tiles)).select(
        cell.alias("cell"), "fingerprint", "node"
    )


def _find_spanning_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges linking each node to the minimum node of its connected component within the cell."""
    for batch in rebatch_by_key(batches, "cell"):
        batch = batch.sort_by([("cell", "ascending"), ("node", "ascending")])
        cells, fingerprints, nodes = (
            batch[name].to_numpy() for name in ("cell", "fingerprint", "node")
        )
        roots = np.arange(len(batch))
        for pairs in find_pairs_within_radius(
            fingerprints.view(np.uint64), np.searchsorted(cells, cells, "right"), radius
        ):
            _union_sets(roots, *pairs)
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"one": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every index points directly at its set's minimum index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
