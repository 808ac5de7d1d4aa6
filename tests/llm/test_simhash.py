import re
from collections import Counter
from random import Random

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm.components import connected_components
from holdfast.llm.queries import near_duplicates
from holdfast.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_components,
)
from tests.llm import corpus
from tests.support import create_dataframe
from tests.test_lost_executors import run_with_executor_loss


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) & 2**64 - 1).bit_count()


def get_component_min_nodes(nodes, edges):
    min_nodes = {node: node for node in nodes}
    while any(min_nodes[a] != min_nodes[b] for a, b in edges):
        for a, b in edges:
            min_nodes[a] = min_nodes[b] = min(min_nodes[a], min_nodes[b])
    return min_nodes


@given(st.sets(st.integers(0, 63), max_size=4), st.integers(-(2**63), 2**63 - 1))
def test_at_least_one_mask_excludes_any_four_bits(bits, fixed_bits):
    diff_bits = sum(1 << bit for bit in bits) & ~fixed_bits
    assert any(not mask & diff_bits for mask in covering_masks(4, fixed_bits))


def test_every_mask_keeps_at_least_half_of_the_bits():
    assert len(covering_masks(4)) == 31
    assert min(distance(mask, 0) for mask in covering_masks(4)) >= 32


def test_components_match_brute_force_despite_executor_loss(spark, tmp_path):
    rng, texts = Random(2), list(corpus.EDGE_CASE_TEXTS)
    for cluster in range(6):
        words = corpus.words(cluster, 400)
        for _ in range(20):
            words[rng.randrange(400)] = "Edited"
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
    rng.shuffle(texts)
    fingerprints = [fingerprint(text) for text in texts]
    ids = range(len(texts))
    similar_pairs = [
        (a, b)
        for a in ids
        for b in range(a)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    expected = get_component_min_nodes(ids, similar_pairs)
    assert any(distance(fingerprints[n], fingerprints[expected[n]]) > 4 for n in ids)

    source = corpus.write_corpus(tmp_path, documents=enumerate(texts))
    result_df = run_with_executor_loss(spark, near_duplicates, source)
    component_sizes = Counter(expected.values())
    assert sorted(result_df.collect()) == [
        (n, f"{fingerprints[n]:016x}", expected[n], component_sizes[expected[n]])
        for n in ids
    ]


def test_splitting_oversized_buckets_preserves_connectivity(spark, without_broadcasts):
    rng = Random(3)
    bit_flips = (rng.sample(range(18), rng.randint(0, 9)) for _ in range(150))
    fingerprints = sorted(
        {
            -0x1234_5678_9ABC_DEF0 ^ sum(1 << 3 * bit for bit in bits)
            for bits in bit_flips
        }
    )
    fingerprints_df = create_dataframe(
        spark, zip(fingerprints), {"fingerprint": "bigint"}
    )
    edges = link_fingerprints(fingerprints_df, bucket_limit=16)
    assert "Union" in corpus.get_physical_plan(edges)

    edges = edges.collect()
    similar_pairs = [
        (a, b) for a in fingerprints for b in fingerprints if distance(a, b) <= 4
    ]
    assert get_component_min_nodes(fingerprints, edges) == get_component_min_nodes(
        fingerprints, similar_pairs
    )


def test_connected_components_of_long_chain_and_star_graphs(spark):
    edges = [
        *((n, n + 1) for n in range(100)),
        *((500, n) for n in range(501, 700)),
        (900, 900),
    ]
    edges = create_dataframe(spark, edges, {"a": "bigint", "b": "bigint"})
    labels = dict(connected_components(edges).collect())
    assert sorted(Counter(labels.values()).values()) == [101, 200]
    assert all((node < 500) == (label < 500) for node, label in labels.items())


def test_keeps_exactly_one_row_per_component(spark):
    a, b, c, d = (corpus.generate_text(seed, 30) for seed in "abcd")
    rows = [(3, a), (2, a), (2, a), (None, a), (2, b), (None, c), (None, c), (9, d)]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [*rows, (7, None), (8, "")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(2, a), (2, b), (None, c), (9, d), (7, None)]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)
    component_sizes = Counter(
        row.component_id for row in find_near_duplicate_components(docs).collect()
    )
    assert component_sizes == {2: 5, None: 2, 9: 1, 7: 2}


def test_empty_table_has_no_components(spark):
    assert find_near_duplicate_components(corpus.documents(spark, [])).count() == 0


def test_rejects_bucket_limit_below_minimum(spark):
    with pytest.raises(ValueError, match="buckets"):
        find_near_duplicate_components(corpus.documents(spark, []), bucket_limit=8)
