"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

A covering family (Pagh, "Locality-sensitive hashing without false negatives", 2016) assigns each
bit position a non-zero code of ``radius + 1`` bits. Each non-zero vector of that length defines a
mask: the positions whose code has an odd dot product with the vector. Any ``radius`` codes are all
orthogonal to some vector, whose mask excludes their positions. Two fingerprints within the Hamming
radius therefore always share a bucket, while each mask still retains about half of the bits.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, cycle, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    Columns,
    iter_blocks,
    limit_arrow_batch_size,
    with_computed_columns,
)
from holdfast.llm.components import connected_components
from holdfast.llm.documents import DOC_KEY, join_results, key_columns, unpack_document
from holdfast.llm.text_blocks import places
from holdfast.operators.joins import lookup_join, union_by_name
from holdfast.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
MAX_BUCKET_SIZE = 1024

_N_BITS = 64
_MAX_RADIUS = 8


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Append ``fingerprint``, the 64-bit SimHash of the full text, as a signed integer.

    Text is ASCII-lowercased and split on ASCII whitespace, and every shingle is hashed with XXH64,
    including duplicates. A bit is set if it is set in more than half of the hashes, so ties give 0.
    Text with too few words forms a single shingle; null text or text without words gives zero.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(docs, compute, {"fingerprint": "bigint"})


def find_near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. A component's id is
    its smallest ``doc_id``. Null and empty texts have fingerprint zero and are matched like any
    other. Rows with a null id are included but never supply the component id, which is null only
    if no member has an id. Duplicate rows are preserved, empty input returns no rows, and other
    columns are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance, bucket_limit)
    return members.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Deduplicate to one row per component, keeping the smallest id and preserving all columns.

    Null ids sort last. Ties are broken by text hash, then by the remaining columns.
    """
    duplicates = materialize(
        _assign_components(docs, shingle_words, max_distance, bucket_limit)
        .filter("component_size > 1")
        .groupBy(*DOC_KEY, "is_head")
        .count()
        .filter("NOT is_head OR count > 1")
        .drop("count"),
        "duplicates",
    )
    flagged = join_results(docs, duplicates)
    deduped = flagged.filter("is_head IS NULL").select("document")
    if not duplicates.filter("is_head").isEmpty():
        min_doc = F.expr("min_by(document, string(document)) AS document")
        deduped = deduped.union(
            flagged.filter("is_head").groupBy(*DOC_KEY).agg(min_doc).select("document")
        )
    return unpack_document(deduped)


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int = MAX_DISTANCE,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``.

    Buckets with more than ``bucket_limit`` fingerprints are never collected. Their members agree on
    the masked bits, so a covering family over the remaining bits splits them without losing a close
    pair. Each split halves the unmasked bits, so no bucket is oversized after three splits.
    """
    if not 0 <= radius <= _MAX_RADIUS or bucket_limit < 2**radius:
        raise ValueError(
            f"Needs a radius of 0 to {_MAX_RADIUS} and buckets of 2^radius or more."
        )
    # Repartition: fingerprints are so compact that one input split is too much work for one task.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct = materialize(fingerprints.select("fingerprint").distinct(), "distinct")
    entries = distinct.repartition(n_partitions, "fingerprint").select(
        "fingerprint",
        F.explode(F.lit(covering_masks(radius)).cast("array<bigint>")).alias("mask"),
    )
    is_oversized = F.zeroifnull("count") > bucket_limit
    edges = []

    def join_oversized(
        entries: DataFrame, counts: DataFrame, on: list[str], *_
    ) -> DataFrame:
        # Filtering out singleton buckets with a shuffle join would cost more than collecting them.
        return lookup_join(
            entries, counts.filter(is_oversized), on, "fingerprint", "left"
        )

    while True:
        entries = entries.withColumn("bucket", F.expr("fingerprint & mask"))
        counts = materialize(
            entries.groupBy("mask", "bucket").count().filter("count > 1"), "shared"
        )
        entries = lookup_join(
            entries,
            counts,
            ["mask", "bucket"],
            "fingerprint",
            shuffled_join=join_oversized,
        )
        edges.append(_links_within_buckets(entries.filter(~is_oversized), radius))
        if counts.filter(is_oversized).isEmpty():
            return union_by_name(edges)
        refined_masks = _refine_masks(
            counts.filter(is_oversized).select("mask").distinct(), radius
        )
        oversized = lookup_join(
            entries.filter(is_oversized), refined_masks, ["mask"], "fingerprint"
        )
        entries = oversized.selectExpr(
            "fingerprint", "explode(finer) AS mask"
        ).distinct()
        entries = materialize(entries, "crowded")


def covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Return signed masks that all include the ``fixed`` bits and form a covering family.

    For any ``radius`` other bits, at least one mask excludes them all. Odd-weight codes are
    assigned first because they alone already give every mask half of the positions.
    """
    vectors = range(1, 2 ** (radius + 1))
    codes = sorted(
        vectors, key=lambda code: (code.bit_count() % 2 == 0, code.bit_count())
    )
    bit_codes = list(
        zip((bit for bit in range(_N_BITS) if not fixed >> bit & 1), cycle(codes))
    )
    masks = {
        sum(1 << bit for bit, code in bit_codes if (code & vector).bit_count() % 2)
        for vector in vectors
    }
    return (np.array(sorted(masks), np.uint64).view(np.int64) | fixed).tolist()


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, bucket_limit: int
) -> DataFrame:
    """Return each row's key and component. Each distinct fingerprint is searched only once."""
    keyed = docs.select(F.col("doc_id").cast("bigint"), "text", *key_columns())
    df = materialize(
        with_fingerprint(keyed, shingle_words).drop("text"), "fingerprints"
    )
    labels = connected_components(link_fingerprints(df, radius, bucket_limit))
    df = lookup_join(
        df, labels.toDF("fingerprint", "label"), ["fingerprint"], "id_key", "left"
    )
    df = df.withColumn("label", F.coalesce("label", "fingerprint"))
    canonical = (
        df.groupBy("label")
        .agg(
            F.min(F.struct(*DOC_KEY, "doc_id")).alias("head"),
            F.count("*").alias("size"),
        )
        .filter("size > 1")
        .selectExpr(
            "label", "size", "head.doc_id AS head_id", "head.text_key AS head_text"
        )
    )
    return lookup_join(
        df, materialize(canonical, "heads"), ["label"], "id_key", "left"
    ).selectExpr(
        "doc_id",
        *DOC_KEY,
        "fingerprint",
        "ifnull(head_id, doc_id) AS component_id",
        "ifnull(size, 1) AS component_size",
        "size IS NULL OR (doc_id <=> head_id AND text_key = head_text) AS is_head",
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    majority_bits = np.zeros((len(texts), _N_BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = (text or b"").lower().split()
        shifted_words = [
            words[offset:] for offset in range(min(shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
            -1, _N_BITS
        )
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return {"fingerprint": np.packbits(majority_bits, bitorder="little").view("<i8")}


def _refine_masks(masks: DataFrame, radius: int) -> DataFrame:
    refine_udf = F.udf(
        lambda mask: covering_masks(radius, mask), "array<bigint>", useArrow=True
    )
    return materialize(masks.withColumn("finer", refine_udf("mask")), "masks")


def _links_within_buckets(entries: DataFrame, radius: int) -> DataFrame:
    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (buckets,) in iter_blocks(batch["members"]):
                yield _spanning_links(buckets, radius)

    grouped = entries.groupBy("mask", "bucket").agg(
        F.collect_list("fingerprint").alias("members")
    )
    buckets = grouped.select("members").filter("size(members) > 1")
    return limit_arrow_batch_size(buckets).mapInArrow(
        generate_edges, "a bigint, b bigint"
    )


def _spanning_links(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Run union-find on each bucket's close pairs and link every non-root node to its root."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    fingerprints, nodes = np.unique(members, return_inverse=True)
    parents = np.arange(len(fingerprints))
    n_following = np.repeat(sizes, sizes) - places(sizes) - 1
    left_idx = np.arange(len(members))
    for offset in count(1):
        left_idx = left_idx[n_following[left_idx] >= offset]
        if not len(left_idx):
            break
        differing_bits = (members[left_idx] ^ members[left_idx + offset]).view(
            np.uint64
        )
        match_idx = left_idx[np.bitwise_count(differing_bits) <= radius]
        _union_sets(parents, nodes[match_idx], nodes[match_idx + offset])
    non_roots = np.flatnonzero(parents != np.arange(len(parents)))
    return pa.record_batch(
        {
            "a": fingerprints[_find_roots(parents, non_roots)],
            "b": fingerprints[non_roots],
        }
    )


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parents[parents[nodes]], parents[nodes]):
        parents[nodes] = grandparents
    return grandparents
