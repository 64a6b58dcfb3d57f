"""Near-duplicate detection with SuperMinHash, LSH banding, exact verification and union-find.

1. Deduplicate documents with identical shingle sets, keeping the smallest ID as representative.
2. Split signatures into bands. Documents that match in a band share an LSH bucket.
3. Choose one member of each bucket as its hub, and verify the others against it using the full
   shingle sets. This takes one comparison per member, regardless of bucket size.
4. Merge verified pairs into connected components.
5. Buckets that still span multiple components may contain matches between non-hub members. Run an
   exact prefix filter on their members, then verify and merge the resulting candidate pairs.

Buckets are never capped or expanded into all pairs. Skewed hubs and frequent shingles are salted
to distribute their comparisons across tasks.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from bricktape.llm.batches import list_array, replace_column
from bricktape.llm.components import connected_components
from bricktape.llm.corpus import (
    Corpus,
    join_lookup,
    quoted_columns,
    build_lookup,
    hash_partition_id,
)
from bricktape.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from bricktape.storage.scratch import Workspace

# Target documents per salt value. Hubs and shingles with more documents than this are salted.
DOCUMENTS_PER_PART = 2_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    LSH misses a pair with Jaccard similarity s with a probability of about
    (1 - s ** rows_per_band) ** bands. With the defaults that is 5e-8 at the threshold and 2e-15 at
    0.9. A lower threshold needs more bands or fewer rows per band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 4

    def largest_total(self, overlap: Column) -> Column:
        """Return the exact maximum sum of two set sizes that meets the threshold for ``overlap``."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        scaled_overlap = overlap.cast("long") * (ratio.numerator + ratio.denominator)
        return F.call_function("div", scaled_overlap, F.lit(ratio.numerator))


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents match if the Jaccard similarity of their shingle sets meets the threshold. Each
    connected component is identified by its smallest ID, and that document is marked as kept. Text
    with fewer words than the shingle size has one shingle. Text that is null or has no words has no
    shingles and matches nothing. See ``Corpus`` for ID handling. Other columns are ignored.
    """
    return _cluster_documents(Corpus.of(docs), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, preserving all columns."""
    corpus = Corpus.of(docs)
    duplicate_ids = (
        _cluster_documents(corpus, similarity).filter(~F.col("kept")).select("doc_id")
    )
    return corpus.rows.join(duplicate_ids, "doc_id", "left_anti").select(
        *quoted_columns(docs)
    )


def _cluster_documents(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    with Workspace(corpus.rows.sparkSession) as workspace:
        signatures = workspace.store(_add_signatures(corpus.texts, similarity))
        with_representatives = _with_representative(signatures)
        representatives = with_representatives.filter(
            F.col("doc_id") == F.col("representative")
        )
        members = workspace.store(_find_shared_bucket_members(representatives))
        shingle_sets = workspace.store(
            _recompute_shingle_sets(
                members.select("doc_id").distinct(), corpus.texts, similarity
            )
        )

        hub_edges = _verify_pairs(
            workspace.store(_pair_with_hubs(members)), shingle_sets, similarity
        )
        components = workspace.store(connected_components(hub_edges, workspace))
        unresolved_docs = _find_unresolved_bucket_members(members, components).join(
            shingle_sets, "doc_id"
        )
        candidates = workspace.store(
            _find_prefix_candidates(unresolved_docs, similarity, workspace)
        )
        prefix_edges = _verify_pairs(candidates, shingle_sets, similarity)
        components = connected_components(
            components.toDF("a", "b").union(prefix_edges), workspace
        )

        documents = with_representatives.select(
            "doc_id", "n_shingles", F.col("representative").alias("node")
        )
        component_id = F.coalesce("root", "node")
        return workspace.result(
            join_lookup(documents, components, "node", how="left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == F.col("doc_id")).alias("kept"),
            )
        )


def _add_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(batch: pa.Array) -> list[pa.Array]:
        shingles, offsets = compute_shingle_sets(batch, similarity.shingle_words)
        digests = [
            xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        signatures = compute_signatures(
            shingles, offsets, similarity.bands * similarity.rows_per_band
        )
        band_keys = (
            compute_band_keys(signatures, similarity.bands).view(np.int64).reshape(-1)
        )
        buckets = list_array(band_keys, np.arange(len(batch) + 1) * similarity.bands)
        return [pa.array(np.diff(offsets)), pa.array(digests, pa.binary()), buckets]

    output_schema = "n_shingles long, digest binary, buckets array<long>"
    return replace_column(texts, "text", compute_batch_signatures, output_schema)


def _with_representative(signatures: DataFrame) -> DataFrame:
    """Add a ``representative`` column: the smallest ID with the same non-empty shingle set."""
    by_digest = signatures.filter(F.col("n_shingles") > 0).groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    joined = join_lookup(
        signatures, digest_stats.filter(F.col("copies") > 1), "digest", how="left"
    )
    return joined.withColumn("representative", F.coalesce("first_id", "doc_id"))


def _find_shared_bucket_members(signatures: DataFrame) -> DataFrame:
    non_empty_docs = signatures.filter(F.col("n_shingles") > 0)
    entries = non_empty_docs.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return join_lookup(entries, shared_buckets, "bucket")


def _recompute_shingle_sets(
    ids: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute the full shingle sets for only the candidate documents in ``ids``."""

    def compute_batch_shingles(batch: pa.Array) -> list[pa.Array]:
        shingles, offsets = compute_shingle_sets(batch, similarity.shingle_words)
        return [list_array(shingles.view(np.int64), offsets)]

    candidate_texts = join_lookup(texts, ids, "doc_id")
    return replace_column(
        candidate_texts, "text", compute_batch_shingles, "shingles array<long>"
    )


def _pair_with_hubs(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's hub, the member with the largest sum of bucket sizes.

    The hub is the most central document in a group of duplicates, so it matches most of them. It is
    also the hub in many bands, which keeps the number of distinct pairs small.
    """
    total_bucket_size = F.sum("members").over(Window.partitionBy("doc_id"))
    ranked = members.select(
        "bucket", F.struct(total_bucket_size, "doc_id").alias("standing")
    )
    hubs = ranked.groupBy("bucket").agg(F.max("standing")["doc_id"].alias("b"))
    pairs = join_lookup(members, hubs, "bucket").select(F.col("doc_id").alias("a"), "b")
    return pairs.filter(F.col("a") != F.col("b")).distinct()


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs ``a, b`` whose exact Jaccard similarity meets the threshold.

    ``b`` may be a heavily skewed hub, so the join is salted and its set is replicated per salt.
    """
    salt_counts = pairs.groupBy("b").agg(
        F.ceil(F.count("*") / DOCUMENTS_PER_PART).alias("parts")
    )
    skewed_keys = build_lookup(salt_counts.filter(F.col("parts") > 1), "b")
    num_salts = F.coalesce("parts", F.lit(1))
    salted_pairs = skewed_keys.attach_to(pairs, "left").select(
        "a", "b", hash_partition_id(num_salts, "a").alias("part")
    )
    replicated_sets = skewed_keys.attach_to(
        shingle_sets.toDF("b", "set_b"), "left"
    ).select("b", "set_b", _explode_salts(num_salts))
    pairs_with_sets = salted_pairs.join(shingle_sets.toDF("a", "set_a"), "a").join(
        replicated_sets, ["b", "part"]
    )
    overlap = F.size(F.array_intersect("set_a", "set_b"))
    meets_threshold = F.size("set_a") + F.size("set_b") <= similarity.largest_total(
        overlap
    )
    return pairs_with_sets.filter(meets_threshold).select("a", "b")


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("part")


def _find_unresolved_bucket_members(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``group`` for members of buckets with untested cross-component pairs."""
    labeled_members = (
        members.filter(F.col("members") > 2)
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("group"))
    )
    buckets = labeled_members.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("is_split")
    )
    return (
        join_lookup(labeled_members, buckets.filter("is_split"), "bucket")
        .select("doc_id", "group")
        .distinct()
    )


def _find_prefix_candidates(
    docs: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Generate cross-group candidate pairs ``a, b`` by prefix filtering, with no false negatives.

    For each indexed shingle, documents outside its largest group are paired with those in all other
    groups. This avoids pairing the duplicates within a large group with each other.
    """
    prefix_index = workspace.store(
        _build_prefix_index(workspace.store(docs), similarity)
    )
    group_stats = prefix_index.groupBy("shingle", "group").agg(
        F.count("*").alias("docs"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = group_stats.groupBy("shingle").agg(
        F.count("*").alias("groups"),
        F.max_by("group", "docs").alias("main_group"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.ceil(F.sum("docs") / DOCUMENTS_PER_PART).alias("parts"),
    )
    cross_group_entries = join_lookup(
        prefix_index, shingle_stats.filter(F.col("groups") > 1), "shingle"
    )
    within_size_bounds = (F.col("size") <= F.col("most_reach")) & (
        F.col("least_size") <= F.col("reach")
    )
    in_largest_group = F.col("group") == F.col("main_group")
    entry = F.struct(
        "doc_id", "group", "size", "reach", in_largest_group.alias("is_main")
    )
    eligible_entries = cross_group_entries.filter(within_size_bounds)

    a = F.col("a")
    b = F.col("b")
    num_salts = F.col("parts")
    salted_entries = eligible_entries.select(
        "shingle",
        hash_partition_id(num_salts, "doc_id").alias("part"),
        entry.alias("a"),
    )
    replicated_entries = eligible_entries.filter(~in_largest_group).select(
        "shingle", _explode_salts(num_salts), entry.alias("b")
    )
    pairs = salted_entries.join(replicated_entries, ["shingle", "part"])
    is_canonical_pair = a.is_main | ((a.group != b.group) & (a.doc_id < b.doc_id))
    sizes_compatible = (a["size"] <= b.reach) & (b["size"] <= a.reach)
    return (
        pairs.filter(is_canonical_pair & sizes_compatible)
        .select(a.doc_id.alias("a"), b.doc_id.alias("b"))
        .distinct()
    )


def _build_prefix_index(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each shingle that could be the rarest one a document shares with a near duplicate.

    With shingles sorted by ascending document frequency, the overlap of two sets is bounded by the
    number of shingles either has from the first shared one onward. This gives ``reach``, the
    maximum size of a matching set. A document that shares only boilerplate has a prefix made up
    entirely of rare, unshared shingles, so it gets no index entries.
    """
    size = F.size("shingles").alias("size")
    shingles = docs.select(
        "doc_id", "group", size, F.explode("shingles").alias("shingle")
    )
    doc_frequencies = shingles.groupBy("shingle").agg(F.count("*").alias("holders"))
    shared_shingles = join_lookup(
        shingles, doc_frequencies.filter(F.col("holders") > 1), "shingle"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), "shingle"
    )
    ranked = shared_shingles.withColumn(
        "remaining", F.row_number().over(frequency_window)
    )
    max_match_size = (
        similarity.largest_total(F.col("remaining")) - F.col("size")
    ).alias("reach")
    entries = ranked.select(
        "shingle", "doc_id", "group", "size", max_match_size, "remaining"
    )
    return entries.filter(F.col("reach") >= F.col("remaining")).drop("remaining")
