"""Queries that run the corpus operators on the full tables in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bricktape.llm import bpe
from bricktape.llm.backoff import compute_backoff_scores
from bricktape.llm.digests import ids_crc32
from bricktape.llm.html_text import extract_text
from bricktape.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from bricktape.llm.packing import pack_documents
from bricktape.llm.repeated_passages import remove_repeated_bytes
from bricktape.llm.token_files import read_token_files, write_token_files
from bricktape.llm.top_k import quantize, top_k_inner_products
from bricktape.llm.toxicity import Lexicon, with_toxicity
from bricktape.llm.toxicity_training import fit_lexicon
from bricktape.storage import files
from bricktape.storage.scratch import create_temp_dir

# DuckDB reference query for ``nearest_vectors``. Not designed to scale.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 10
"""


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(
        _read_texts(spark, folder), SimilarityConfig(shingle_words=4, threshold=0.8)
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write ORC token files and read back each document's offset, token count and checksum."""
    path = create_temp_dir(spark, "tokens")
    write_token_files(_read_texts(spark, folder), path, end_id=0)
    checksum = ids_crc32("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings found in an earlier document."""
    removed_bytes = F.col("n_bytes") - F.length("kept")
    return remove_repeated_bytes(_read_texts(spark, folder), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with a third of the labels held out."""
    scored = with_toxicity(
        _read_texts(spark, folder), train_toxicity_lexicon(spark, folder)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return bpe.encode_and_decode(_read_texts(spark, folder)).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th vector by integer-quantized inner product."""
    vectors = quantize(read_table(spark, folder, "embeddings"), scale=1024)
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text of each web page."""
    pages = extract_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram backoff model."""
    return compute_backoff_scores(_read_texts(spark, folder), order=3, alpha=0.4)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    return pack_documents(
        _read_texts(spark, folder), end_id=1, window=2048, with_ids=False
    )


def train_toxicity_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Train a toxicity lexicon on the folder's labels, excluding the holdout set."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return fit_lexicon(_read_texts(spark, folder), train_labels)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
