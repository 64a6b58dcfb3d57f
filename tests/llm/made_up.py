"""Synthetic documents for tests."""

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    "block bytes facts ids kept length place score shard spans start a.b".split()
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocab_size)) for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = _make_word(rng.randrange(10**6, 10**7))
    return " ".join(words)


def _make_word(word_id: int) -> str:
    return "".join(
        "ba ke li mo nu ré st th wö z".split()[int(digit)] for digit in str(word_id)
    )


EDGE_CASE_TEXTS = {
    -5: "A negative id comes first, and this text is long enough to be found again later on.",
    0: None,
    1: "",
    2: " \t\r\n ",
    3: "one",
    4: "ONE",
    5: "Ünïcödé 日本語のテキスト 🙂🙂 no\u00a0break\u3000 wide\u2028 \x00\x1f it's  <|endoftext|> end ",
    6: generate_text(1, 30_000),
    7: "x" * 20_000,
    8: "A negative id comes first, and this text is long enough to be found again later on.",
    9: None,
    2**62: generate_text(2, 40),
}


def make_documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_TEXTS`` plus a duplicate row, duplicate id, null id and extra columns."""
    extra_rows = [(8, EDGE_CASE_TEXTS[8]), (3, "a lesser text"), (None, "no id")]
    df = spark.createDataFrame(
        [*EDGE_CASE_TEXTS.items(), *extra_rows], "doc_id long, text string"
    )
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
