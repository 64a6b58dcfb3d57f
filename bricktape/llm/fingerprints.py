"""Weighted MinHash fingerprints by consistent weighted sampling, using only DataFrame functions.

A document is a bag of lowercased words, each weighted by its term frequency. Sample k draws
r and c from Gamma(2, 1) and b from Uniform(0, 1) for every term, seeded by the term and k, and
selects the term that minimizes

    a = c / exp(r * (t - b + 1)),  where  t = floor(ln(weight) / r + b)

(Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching"). Two documents select the
same term and t with a probability equal to their weighted Jaccard similarity: the sum of the
per-term minimum weights over the sum of the maximums. Since a depends only on k, the term and t,
the minimum a itself identifies the sample, so a plain ``min`` aggregate is enough.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bricktape.functions.columns import ColumnOrName, as_column
from bricktape.llm.corpus import text_or_empty

# Each sample is a column of one aggregate, and whole-stage codegen is limited to 100 columns.
NUM_SAMPLES = 64

_HEX_DIGITS = 8
_UNIFORM_BITS = 16
# The minimum a is exponentially distributed with the document's total weight as its rate. It exceeds
# _TAIL / total weight with probability e^-24, which is rarer than a collision of its 32-bit hash.
_TAIL = 24.0


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), *, samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return the ``keys`` columns and the ``fingerprint`` of ``text``, eight hex digits per sample.

    There is one row for each distinct combination of keys and text, including null keys. All texts
    that are null or have no words share one fingerprint. Other columns are ignored.

    Terms are counted within their row and sampled by map-side aggregation, so at most one row per
    document is shuffled, and none if ``docs`` is already partitioned by one of the keys.
    """
    terms = _compute_term_weights(docs, keys)
    min_exprs = [
        F.min(_log_a(sample)).alias(f"_least_{sample}") for sample in range(samples)
    ]
    sampled = terms.groupBy(*keys, "_text_hash").agg(*min_exprs)
    hashes = (
        f"lpad(hex(xxhash64(_least_{sample})), 16, '0')" for sample in range(samples)
    )
    digits = (F.expr(f"right({hash_sql}, {_HEX_DIGITS})") for hash_sql in hashes)
    return sampled.select(*keys, F.lower(F.concat(*digits)).alias("fingerprint"))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of equal samples in two same-size fingerprints; null if either is null."""
    left, right = as_column(left).cast("binary"), as_column(right).cast("binary")
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_HEX_DIGITS))

    def count_matches(acc: Column, start: Column) -> Column:
        is_match = F.substring(left, start, _HEX_DIGITS) == F.substring(
            right, start, _HEX_DIGITS
        )
        return acc + is_match.cast("int")

    return F.aggregate(starts, F.lit(0), count_matches) / F.size(starts)


def _compute_term_weights(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per document and distinct term by run-length encoding sorted word hashes.

    A text without words gets one placeholder row that is never sampled.
    """
    text = text_or_empty("text")
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0)
    terms = F.col("_terms")
    hashed = docs.select(
        *keys,
        F.xxhash64(text).alias("_text_hash"),
        F.sort_array(F.transform(words, lambda word: F.xxhash64(word))).alias("_terms"),
    )
    run_ends = F.filter(
        F.sequence(F.lit(0), F.size(terms)),
        lambda end: (end > 0) & ~F.get(terms, end - 1).eqNullSafe(F.get(terms, end)),
    )
    runs = hashed.withColumn("_ends", run_ends).select(
        "*", F.posexplode_outer("_ends").alias("_run", "_end")
    )
    weight = F.col("_end") - F.coalesce(F.get("_ends", F.col("_run") - 1), F.lit(0))
    return runs.select(
        *keys,
        "_text_hash",
        F.coalesce(F.get(terms, F.col("_end") - 1), F.lit(0)).alias("_term"),
        F.coalesce(F.ln(weight), F.lit(0.0)).alias("_log_weight"),
        F.coalesce(F.try_divide(weight * _TAIL, F.size(terms)), F.lit(0.0)).alias(
            "_reach"
        ),
    )


def _log_a(sample: int) -> Column:
    """Return ln(a) for a term in one sample, or null if a is too large to be the minimum.

    With r = -ln(u1 u2) and c = -ln(u3 u4), a is at least (1 - u3 u4) u1 u2 / weight. This bound
    needs no logarithm and prunes most terms of a long text.
    """
    hash_sql = f"xxhash64({sample}, _term)"
    u1, u2, u3, u4 = (_uniform_sql(hash_sql, field) for field in range(4))
    r = f"(-ln({u1} * {u2}))"
    c = f"(-ln({u3} * {u4}))"
    b = _uniform_sql(f"xxhash64({hash_sql})", 0)
    t = f"floor(_log_weight / {r} + {b})"
    bound = f"(1 - {u3} * {u4}) * ({u1} * {u2})"
    return F.expr(
        f"CASE WHEN {bound} < _reach THEN ln({c}) - {r} * ({t} - {b} + 1) END"
    )


def _uniform_sql(hash_sql: str, field: int) -> str:
    """Build SQL that maps one bit field of a hash to a uniform value strictly between 0 and 1."""
    num_levels = 1 << _UNIFORM_BITS
    level = (
        f"shiftrightunsigned({hash_sql}, {field * _UNIFORM_BITS}) & {num_levels - 1}"
    )
    return f"((({level}) + 0.5D) * {1 / num_levels}D)"
