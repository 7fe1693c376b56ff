"""Near-duplicate detection using b-bit MinHash, with exact verification on full shingle sets.

Documents with identical shingle sets are collapsed first, so exact duplicates add no further cost.
Sets that share an LSH band become candidate pairs. The Hamming distance between their packed
signatures filters out most false positives, and full sets are joined and intersected only for the
remaining pairs. See :mod:`meterlake.llm.buckets` for how large buckets are handled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm import buckets, minhash
from meterlake.llm.components import (
    compose_labels,
    connected_components,
    with_component_labels,
)
from meterlake.llm.frames import (
    document_key,
    wrap_row_in_struct,
    checkpoint_and_release,
)
from meterlake.llm.minhash import MinHashSettings, estimated_similarities

# Fixed weight added to each set's shingle count, which caps the number of small sets per tile.
_SET_OVERHEAD = 250


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is marked
    ``kept``. Text that is null or has no words never matches. Null ids sort last. Rows with the
    same id and text get the same result, and other columns are ignored.
    """
    return _with_canonical_docs(docs, settings).select(
        "doc.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("doc") == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one full row per near-duplicate group, even when rows share both id and text."""
    canonical_keys = (
        _with_canonical_docs(docs, settings)
        .filter(F.col("doc") == F.col("keeper"))
        .select("doc")
    )
    rows = wrap_row_in_struct(docs, doc=document_key()).dropDuplicates(["doc"])
    return rows.join(checkpoint_and_release(canonical_keys), "doc", "semi").select(
        "row.*"
    )


def _with_canonical_docs(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each row's ``doc`` key, n_shingles and canonical document key (``keeper``)."""
    texts = docs.select(document_key().alias("doc"), "text")
    signature = minhash.signature("text", settings).alias("signature")
    signatures = checkpoint_and_release(
        texts.select("doc", signature).select("doc", "signature.*")
    )
    signature_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "bands", "bits")
    ]
    distinct_sets = checkpoint_and_release(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc").alias("doc"), *signature_aggs)
        .withColumn("id", F.monotonically_increasing_id())
    )
    clustered = checkpoint_and_release(
        with_component_labels(
            distinct_sets.select("id", "digest", "doc"),
            _cluster_shingle_sets(distinct_sets, texts, settings),
        )
    )
    canonical_docs = checkpoint_and_release(
        clustered.groupBy("component").agg(F.min("doc").alias("keeper"))
    )
    canonical_by_digest = clustered.join(canonical_docs, "component").select(
        "digest", "keeper"
    )
    return signatures.join(canonical_by_digest, "digest", "left").select(
        "doc", "n_shingles", F.coalesce("keeper", "doc").alias("keeper")
    )


def _cluster_shingle_sets(
    distinct_sets: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compute connected component labels for the distinct shingle sets."""
    members = buckets.with_pivots(
        distinct_sets.select("id", F.explode("bands").alias("bucket"))
    )
    candidate_ids = members.select(
        F.explode(F.array("id", "pivot")).alias("id")
    ).distinct()
    shingle_sets = checkpoint_and_release(
        texts.join(
            distinct_sets.select("id", "doc", "n_shingles", "bits").join(
                candidate_ids, "id"
            ),
            "doc",
        )
        .dropDuplicates(["doc"])
        .select(
            "id",
            "n_shingles",
            "bits",
            minhash.shingle_set("text", settings).alias("shingles"),
        )
    )
    labels = connected_components(
        _verify_candidate_pairs(
            buckets.build_pivot_pairs(members), shingle_sets, settings
        )
    )

    unresolved = _prune_candidates(
        buckets.find_unresolved_members(members, labels).drop("buckets"),
        shingle_sets,
        settings,
    )
    weight = F.col("n_shingles") + _SET_OVERHEAD
    probes, candidates = buckets.assign_tiles(
        unresolved, weight, settings.tile_shingles
    )

    def find_tile_edges(left: pa.Table, right: pa.Table) -> pa.Table:
        return _find_spanning_edges(left, right, settings)

    tile_edges = (
        probes.groupBy(buckets.TILE)
        .cogroup(candidates.groupBy(buckets.TILE))
        .applyInArrow(find_tile_edges, "id bigint, other bigint")
    )
    return compose_labels(labels, connected_components(tile_edges))


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Filter candidate pairs by estimated similarity, then by exact Jaccard similarity."""
    estimate = minhash.estimated_similarity(F.col("a.bits"), F.col("b.bits"), settings)
    likely_pairs = buckets.join_pair_attributes(
        pairs, shingle_sets.select("id", "bits")
    ).filter(estimate >= settings.least_estimate)
    intersection_size = F.size(F.array_intersect("a.shingles", "b.shingles")).cast(
        "bigint"
    )
    return buckets.join_pair_attributes(
        likely_pairs.select("id", "other"), shingle_sets.drop("bits")
    ).filter(
        settings.is_link(
            intersection_size, F.col("a.n_shingles") + F.col("b.n_shingles")
        )
    )


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Drop members that share too few shingles with other components; join the rest to their sets.

    Pruning is exact, runs in linear time, and empties the buckets caused by common boilerplate.
    """
    shingles = (
        members.select("id", "component")
        .distinct()
        .join(shingle_sets, "id")
        .select("id", "component", "n_shingles", F.explode("shingles").alias("shingle"))
    )
    spans_components = (F.min("component") != F.max("component")).alias("spread")
    shared_shingles = checkpoint_and_release(
        shingles.groupBy("shingle").agg(spans_components).filter("spread")
    )
    eligible = (
        shingles.join(shared_shingles, "shingle", "semi")
        .groupBy("id", "n_shingles")
        .count()
        .filter(settings.is_link(F.col("count"), F.col("count") + F.col("n_shingles")))
    )
    return checkpoint_and_release(
        members.join(eligible, "id", "semi").join(shingle_sets, "id")
    )


def _find_spanning_edges(
    probes: pa.Table, candidates: pa.Table, settings: MinHashSettings
) -> pa.Table:
    """Return the edges of a spanning forest over the matching components in a tile."""
    candidate_labels = candidates["component"].to_numpy()
    probe_labels = probes["component"].to_numpy()
    initial_labels = np.concatenate([candidate_labels, probe_labels])
    labels = initial_labels.copy()
    if len(candidate_labels) and len(probe_labels):
        bits = np.stack(candidates["bits"].to_numpy())
        shingle_sets = candidates["shingles"].to_numpy()
        sizes = candidates["n_shingles"].to_numpy()
        probe_rows = zip(
            probes["bits"].to_numpy(), probes["shingles"].to_numpy(), strict=True
        )
        for probe_idx, (signature, shingles) in enumerate(
            probe_rows, start=len(candidate_labels)
        ):
            estimates = estimated_similarities(signature, bits, settings)
            in_other_component = labels[: len(candidate_labels)] != labels[probe_idx]
            likely_idx = np.flatnonzero(
                in_other_component & (estimates >= settings.least_estimate)
            )
            if not len(likely_idx):
                continue
            candidate_shingles = np.concatenate(shingle_sets[likely_idx])
            probe_shingles = np.sort(shingles)
            is_shared = (
                probe_shingles.take(
                    np.searchsorted(probe_shingles, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            offsets = np.cumsum(sizes[likely_idx]) - sizes[likely_idx]
            intersection_sizes = np.add.reduceat(is_shared, offsets, dtype=np.int64)
            match_idx = likely_idx[
                settings.is_link(
                    intersection_sizes, sizes[likely_idx] + len(probe_shingles)
                )
            ]
            if len(match_idx):
                labels[np.isin(labels, labels[[probe_idx, *match_idx]])] = labels[
                    match_idx[0]
                ]
    edges = np.unique(
        np.stack([initial_labels, labels], axis=1)[initial_labels != labels], axis=0
    )
    return pa.table({"id": edges[:, 0], "other": edges[:, 1]})
