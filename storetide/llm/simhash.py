"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetide.llm.batches import sliced_udf
from storetide.llm.columns import document_key, sanitize_text
from storetide.llm.hamming import FINGERPRINT_BITS, find_close_pairs
from storetide.operators.graphs import connected_components
from storetide.operators.skew import join_aggregate
from storetide.session import materialize, working_space

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLES_PER_STEP = 50_000


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    hashes = map(
        xxhash.xxh64_digest,
        map(b" ".join, zip(*shifted_words)),
        itertools.repeat(HASH_SEED),
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for batch in itertools.batched(hashes, SHINGLES_PER_STEP):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A-Z are lowercased,
    and every occurrence of a shingle counts. A text shorter than ``shingle_words`` is a single
    shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return sliced_udf(compute_fingerprints, "long")(sanitize_text(text))


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (its group's canonical key)."""
    with working_space(documents.sparkSession) as keep:
        fingerprint = simhash("text", shingle_words).alias("fingerprint")
        fingerprints = materialize(
            documents.select(document_key().alias("key"), fingerprint)
        )
        # Deduplicate fingerprints so that exact copies enter the pair search only once.
        rank = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
        distinct_fingerprints = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
        )

        pairs = find_close_pairs(
            distinct_fingerprints.select("fingerprint"), max_distance
        )
        edges = pairs.select(F.col("a").cast("string"), F.col("b").cast("string"))
        components = connected_components(edges)
        with_components = distinct_fingerprints.join(
            components.select(
                F.col("node").cast("long").alias("fingerprint"), "component"
            ),
            "fingerprint",
            "left",
        )
        singleton_id = F.col("fingerprint").cast("string")
        members = materialize(
            with_components.withColumn(
                "component", F.coalesce("component", singleton_id)
            )
        )
        canonical_keys = members.groupBy("component").agg(
            F.min("rank")["key"].alias("leader")
        )
        assignments = join_aggregate(members, canonical_keys, ["component"]).select(
            "fingerprint", "leader"
        )
        return keep(fingerprints.join(assignments, "fingerprint"))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its smallest ``doc_id``. Texts without words share fingerprint 0, which is
    linked like any other. Rows with a null id can connect other rows but never supply the component
    id, which is null if all ids in the component are null. Duplicate rows are preserved, and other
    columns are ignored.
    """
    groups = _assign_duplicate_groups(documents, shingle_words, max_distance)
    return groups.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by text hash, then by whole-row hash.
    """
    groups = _assign_duplicate_groups(documents, shingle_words, max_distance)
    canonical_keys = groups.filter(F.col("key") == F.col("leader")).select("key")
    keyed_rows = documents.select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
        "row"
    )
    return (
        keyed_rows.join(canonical_keys, "key", "left_semi")
        .groupBy("key")
        .agg(canonical_row)
        .select("row.*")
    )
