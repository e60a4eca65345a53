import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from callsift.llm import bit_planes, queries, simhash
from tests.llm import brute
from tests.llm.support import collect_by_id, documents, generate_text


def clustered_fingerprints(seed, count):
    """Generate fingerprints by random walks of a few bit flips per step.

    This puts many Hamming distances just above and just below any small radius.
    """
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        base = rng.choice(fingerprints) if rng.random() < 0.9 else rng.getrandbits(64)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20, 63])
def test_bit_sliced_counters_find_exactly_the_pairs_within_radius(radius, monkeypatch):
    monkeypatch.setattr(bit_planes, "COMPARISONS_AT_ONCE", 100)
    values = clustered_fingerprints(radius, 300)
    ends = np.repeat([1, 64, 65, 200, 300], [1, 63, 1, 135, 100])
    batches = bit_planes.find_pairs_within_radius(
        np.array(values, np.uint64), ends, radius
    )
    expected = [
        (i, j)
        for i in range(300)
        for j in range(i + 1, ends[i])
        if (values[i] ^ values[j]).bit_count() <= radius
    ]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


@pytest.mark.parametrize("n_prints", [0, 10**6, 10**8, 10**11])
def test_four_bit_flips_leave_at_least_one_key_unchanged(n_prints):
    masks = simhash._build_key_masks(n_prints, 4, simhash.MAX_ROWS_PER_CELL)
    rng = random.Random(1)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_components_are_exact_when_skewed_buckets_are_tiled(spark):
    fingerprints = dict(enumerate(clustered_fingerprints(2, 400), -100))
    rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    result_df = simhash.find_hamming_components(
        spark.createDataFrame(rows, "doc_id LONG, fingerprint LONG"), cell_rows=8
    )
    assert {
        row.doc_id: row.component_id for row in result_df.collect()
    } == brute.hamming_components(fingerprints, 4)


def test_near_duplicates_match_brute_force(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    fingerprints = {row.doc_id: brute.fingerprint(row.text) for row in rows}
    components = brute.hamming_components(fingerprints, 4)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(queries.near_duplicates(spark, small_dir).collect()) == expected
    assert len(set(components.values())) < len(components)


def test_fingerprints_match_brute_force_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "a B c",
        "É é\xa0x\x1c y z w",
        "a a a a a b",
        generate_text(1, 70_000),
    ]
    actual = (
        documents(spark, enumerate(texts)).select(simhash.simhash("text")).collect()
    )
    assert [value % 2**64 for (value,) in actual] == list(map(brute.fingerprint, texts))


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    long_text = generate_text(2, 3000)
    rows = [
        (5, long_text),
        (5, long_text),
        (6, long_text.upper()),
        (7, f"{long_text} more"),
        (8, generate_text(3, 50)),
        (None, "x"),
        (2, None),
        (3, ""),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"component_id": F.lit("mine"), "count": F.lit(1), "row": F.lit(2)}
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_by_id(
        deduplicated_df
    ).keys() == {2, 5, 8}


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
