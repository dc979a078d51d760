"""Near-duplicate clustering with SimHash fingerprints (Charikar, STOC 2002)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    lit,
    reverse,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from pacegate.llm.expressions import ascii_lower, let, map_windows, extract_words
from pacegate.llm.pigeonhole import find_hamming_neighbours
from pacegate.llm.rows import select_texts
from pacegate.operators.components import connected_components
from pacegate.operators.joins import broadcast_or_salted_lookup
from pacegate.storage.tables import stored

# Each sum packs two counters: bit i in its lower half and bit i + 32 in its upper half.
_HALF_BITS = 32
_LANE_MASK = (1 << _HALF_BITS) + 1


def _hash_shingles(words: Column, size: int) -> Column:
    shingle_hashes = map_windows(words, size, lambda shingle, _: xxhash64(shingle))
    full_text_hash = array(xxhash64(concat_ws(" ", words)))
    return when(F.size(words).between(1, size - 1), full_text_hash).otherwise(
        shingle_hashes
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (doc_id, fingerprint), taking the bitwise majority of the XXH64 shingle hashes.

    Shingles are ASCII-lowercased word n-grams, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = extract_words(ascii_lower(col("text")))
    hashes = let(words, lambda words_col: _hash_shingles(words_col, shingle_words))
    shingles = select_texts(docs).select("doc_id", explode_outer(hashes).alias("hash"))
    shingle_hash = coalesce("hash", lit(0).cast("long"))
    sums = [
        F.sum(shiftright(shingle_hash, bit).bitwiseAND(_LANE_MASK))
        for bit in range(_HALF_BITS)
    ]
    bit_counts = shingles.groupBy("doc_id").agg(
        F.count("*").alias("n"), array(*sums).alias("sums")
    )

    def majority_bit(count: Column) -> Column:
        return (2 * count > col("n")).cast("long")

    def append_bits(acc: Column, counts: Column) -> Column:
        lower = counts % (1 << _HALF_BITS)
        upper = shiftright(counts, _HALF_BITS)
        return shiftleft(acc, 1).bitwiseOR(
            majority_bit(lower) + shiftleft(majority_bit(upper), _HALF_BITS)
        )

    fingerprint = aggregate(reverse("sums"), lit(0).cast("long"), append_bits)
    return bit_counts.select("doc_id", fingerprint.alias("fingerprint"))


def near_copy_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id`` (its cluster's minimum doc_id).

    Clusters are the connected components of fingerprints within Hamming distance ``max_distance``.
    Identical fingerprints are collapsed into one node first, so exact duplicates generate no pairs.

    Null and empty texts have fingerprint 0 and are clustered normally. Long texts are not
    truncated, ids are handled by ``deduplicate_by_id``, other columns are ignored, and empty
    input produces no rows.
    """
    fingerprints = stored(compute_fingerprints(docs, shingle_words))
    node_aggs = [F.min("doc_id").alias("first_id"), F.count("*").alias("n_docs")]
    nodes = stored(fingerprints.groupBy("fingerprint").agg(*node_aggs))
    labels = connected_components(find_hamming_neighbours(nodes, max_distance))

    labelled = nodes.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered_nodes = stored(
        labelled.filter(col("component").isNotNull() | (col("n_docs") > 1)).withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    component_aggs = [
        F.min("first_id").alias("component_id"),
        F.count("*").alias("n_nodes"),
    ]
    components = stored(clustered_nodes.groupBy("component").agg(*component_aggs))
    with_component_ids = broadcast_or_salted_lookup(
        clustered_nodes, components, ["component"], fact_count="n_nodes"
    )
    members = stored(with_component_ids.select("fingerprint", "n_docs", "component_id"))
    return broadcast_or_salted_lookup(
        fingerprints, members, ["fingerprint"], fact_count="n_docs"
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )
