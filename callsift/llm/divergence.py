"""Audit the sources of a corpus: measure how their vocabularies diverge and find the terms each one overuses.

A group is a source within a language. The divergence is the chi-square distance between smoothed term shares, in
integer parts per billion, so results are exact and independent of summation order.

Each language's terms are hash-partitioned into blocks of bounded size. One task builds the trees of all groups for a
block (see `count_trees`), and Spark sums the per-block results. No task has to hold a whole language or source, and
the cross product of group pairs and terms is never materialized.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.llm.batches import to_valid_utf8, slice_by_bytes
from callsift.llm.corpus import releasing_shuffles
from callsift.llm.count_trees import CountTrees
from callsift.operators.ordering import top_n_per_group
from callsift.operators.skew import skew_join
from callsift.workspace import materialize

SCALE = 10**9
MIN_DOCUMENTS = 3
TOP_TERMS = 200
COUNTS_PER_BLOCK = 1 << 18

_GROUP_KEYS = ["lang", "source"]
_SLICE_BYTES = 4 << 20
_NODE_PAIRS_PER_BATCH = 1 << 20
# Lowercases ASCII letters, maps all other ASCII characters to spaces, and leaves non-ASCII bytes unchanged.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F else byte | 0x20 if chr(byte).isalpha() else 0x20
    for byte in range(256)
)


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    counts_per_block: int = COUNTS_PER_BLOCK,
) -> DataFrame:
    """For each `lang` and `source`, rank the other sources by divergence and rank the terms the source overuses.

    Terms are runs of lowercased ASCII letters and non-ASCII characters. A language's vocabulary holds the terms found
    in at least `min_documents` of its documents. A term's share is 1 + floor(10^9 (count + 1) / (total + vocabulary
    size)), and the cost of a share p against a share q is floor((p - q)^2 / q).

    Returns `lang`, `source`, `part`, `item`, `value` and `rank`. Where `part` is 'pair', `item` is another source and
    `value` is the cost against it, summed over the vocabulary. Where `part` is 'term', `item` is a term that occurs in
    the group with a greater share than in its language, limited to ranks up to `top_terms`. Ties are broken by the byte
    order of `item`.

    A null `text`, `lang` or `source` is treated as empty, and groups with no terms are still compared. Rows are not
    deduplicated, texts are not truncated, other columns are ignored, and empty input yields empty output.
    `counts_per_block` bounds task memory and does not affect the result.
    """
    texts = docs.select(
        *(to_valid_utf8(name).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    with releasing_shuffles(docs.sparkSession):
        counts = materialize(_count_frequent_terms(texts, min_documents))
        groups = materialize(_compute_group_sizes(texts, counts, counts_per_block))
    counts = skew_join(counts, groups, _GROUP_KEYS, "inner")
    order = [F.desc("value"), "item"]
    rank = F.row_number().over(Window.partitionBy(_GROUP_KEYS).orderBy(order))
    pairs = _compute_pairwise_divergence(counts, groups).withColumn("rank", rank)
    terms = top_n_per_group(
        _score_overused_terms(counts), _GROUP_KEYS, order, top_terms, "rank"
    )
    report = pairs.withColumn("part", F.lit("pair")).unionByName(
        terms.withColumn("part", F.lit("term"))
    )
    return report.select(*_GROUP_KEYS, "part", "item", "value", "rank")


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Count each vocabulary term per group as `n`. `stands_for_term` flags exactly one row per term and language."""
    partial_counts = texts.mapInArrow(
        _count_terms, "lang STRING, source STRING, term STRING, n BIGINT, n_docs BIGINT"
    )
    counts = partial_counts.groupBy(*_GROUP_KEYS, "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")
    )
    # After aggregation, each window partition has at most one row per source.
    term_window = Window.partitionBy("term", "lang")
    totals = {
        "n_docs": F.sum("n_docs").over(term_window),
        "n_in_lang": F.sum("n").over(term_window),
        "stands_for_term": F.col("source") == F.min("source").over(term_window),
    }
    return (
        counts.withColumns(totals)
        .where(F.col("n_docs") >= min_documents)
        .drop("n_docs")
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], _SLICE_BYTES)
    ):
        normalized = [
            text.translate(_TERM_TRANSLATION_TABLE)
            for text in chunk["text"].cast(pa.binary()).to_pylist()
        ]
        words = pc.ascii_split_whitespace(
            pa.array(normalized, pa.binary()).view(pa.string())
        )
        (
            encoded,
            rows,
        ) = words.flatten().dictionary_encode(), words.value_parent_indices().cast(
            pa.int32()
        )
        langs, sources = (
            chunk[name].dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in _GROUP_KEYS
        )
        _, first_rows, groups = np.unique(
            langs * len(chunk) + sources, return_index=True, return_inverse=True
        )
        occurrences = pa.table(
            {
                "group": pa.array(groups, pa.int32()).take(rows),
                "term": encoded.indices,
                "row": rows,
            }
        )
        by_term = occurrences.group_by(["group", "term"], use_threads=False)
        sums = by_term.aggregate([("row", "count"), ("row", "count_distinct")])
        keys = chunk.select(_GROUP_KEYS).take(first_rows).take(sums["group"].to_numpy())
        terms = encoded.dictionary
        columns = [
            *keys.columns,
            terms.take(sums["term"]),
            sums["row_count"],
            sums["row_count_distinct"],
        ]
        counts = pa.table(columns, [*_GROUP_KEYS, "term", "n", "n_docs"])
        yield from counts.filter(pc.not_equal(counts["term"], "")).to_batches()


def _compute_group_sizes(
    texts: DataFrame, counts: DataFrame, counts_per_block: int
) -> DataFrame:
    """For each group, compute the share denominators of the group and its language, and the language's `n_blocks`."""
    sums = counts.groupBy(_GROUP_KEYS).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_counts"),
        F.count_if("stands_for_term").alias("n_terms"),
    )
    lang_window = Window.partitionBy("lang")
    n_terms = F.sum("n_terms").over(lang_window)
    return (
        texts.select(_GROUP_KEYS)
        .distinct()
        .join(sums, _GROUP_KEYS, "left")
        .fillna(0)
        .select(
            *_GROUP_KEYS,
            F.greatest(F.col("n") + n_terms, F.lit(1)).alias("size"),
            (F.sum("n").over(lang_window) + n_terms).alias("lang_size"),
            (F.floor(F.sum("n_counts").over(lang_window) / counts_per_block) + 1).alias(
                "n_blocks"
            ),
        )
    )


def _score_overused_terms(counts: DataFrame) -> DataFrame:
    def compute_share(count: str, size: str) -> Column:
        return 1 + F.call_function(
            "div", (F.col(count) + 1).cast("decimal(19, 0)") * SCALE, F.col(size)
        )

    shares = counts.withColumns(
        {"p": compute_share("n", "size"), "q": compute_share("n_in_lang", "lang_size")}
    )
    return shares.where("p > q").selectExpr(
        *_GROUP_KEYS, "term AS item", "(p - q) * (p - q) div q AS value"
    )


def _compute_pairwise_divergence(counts: DataFrame, groups: DataFrame) -> DataFrame:
    # Each block needs every group of its language, so add sentinel rows with a null term and the group's size as `n`.
    group_rows = groups.select(
        *_GROUP_KEYS,
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)),
        F.lit(None),
        "size",
    )
    block_rows = counts.select(
        *_GROUP_KEYS, F.pmod(F.xxhash64("term"), "n_blocks").alias("block"), "term", "n"
    ).union(group_rows)
    partial_sums = block_rows.groupBy("lang", "block").applyInArrow(
        _compute_block_divergence,
        "lang STRING, source STRING, item STRING, value BIGINT",
    )
    return partial_sums.groupBy(*_GROUP_KEYS, "item").agg(F.sum("value").alias("value"))


def _compute_block_divergence(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one block's contribution to the divergence of every ordered pair of groups."""
    block = pa.concat_batches(list(batches))
    group_rows = block.filter(block["term"].is_null())
    counts = block.filter(block["term"].is_valid())
    groups = pc.index_in(counts["source"], group_rows["source"]).to_numpy()
    n = counts["n"].to_numpy()
    terms = _assign_term_ids(
        counts["term"].dictionary_encode().indices.to_numpy(), groups, n
    )
    n_terms = int(terms.max(initial=-1)) + 1
    trees = CountTrees(groups, terms, n, len(group_rows), n_terms)
    sizes, kinds = np.unique(group_rows["n"].to_numpy(), return_inverse=True)
    batch_size = _NODE_PAIRS_PER_BATCH // (n_terms + 1) + 1
    for group in range(len(group_rows)):
        for start in range(group + 1, len(group_rows), batch_size):
            other_groups = np.arange(start, min(start + batch_size, len(group_rows)))
            sums = trees.pair_sums(
                group,
                other_groups,
                kinds[other_groups],
                partial(_compute_divergence_costs, sizes[kinds[group]], sizes),
            )
            repeated_group = np.full(len(other_groups), group)
            rows = group_rows.select(_GROUP_KEYS).take(
                np.append(repeated_group, other_groups)
            )
            rows = rows.append_column(
                "item",
                group_rows["source"].take(np.append(other_groups, repeated_group)),
            )
            yield rows.append_column("value", pa.array(sums.T.ravel()))


def _assign_term_ids(
    terms: np.ndarray, groups: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Assign term ids by frequency, then by group usage, so similar terms are adjacent and subtrees can be shared."""
    order = np.lexsort(
        (np.bincount(terms, groups * counts), np.bincount(terms, counts))
    )
    return np.argsort(order)[terms]


def _compute_divergence_costs(
    size: int,
    sizes: np.ndarray,
    ours: np.ndarray,
    theirs: np.ndarray,
    kinds: np.ndarray,
) -> np.ndarray:
    """Compute the chi-square cost of the shares in both directions: `ours` against `theirs`, then the reverse."""
    p = compute_smoothed_shares(ours, np.array(size))
    q = compute_smoothed_shares(theirs, sizes[kinds])
    return np.column_stack([(p - q) ** 2 // q, (p - q) ** 2 // p])


def compute_smoothed_shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute smoothed shares in parts per billion.

    Uses Python integers because the product overflows int64 from about nine billion occurrences.
    """
    return (1 + SCALE * (counts.astype(object) + 1) // sizes.astype(object)).astype(
        np.int64
    )
