"""Synthetic text generation and helpers for the corpus tests."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": ("the", "ing", "on", "er", "sh", "ly", "an", "st"),
    "bb": ("sch", "ung", "ein", "ü", "keit", "ge", "ß", "en"),
    "cc": ("ción", "ña", "que", "do", "ar", "lle", "os", "en"),
    "dd": ("ро", "ст", "ни", "ка", "по", "ль", "ва", "ен"),
}
# Column names the operators use internally, which may collide with a caller's input columns.
INTERNAL_COLUMN_NAMES = (
    "fields found score lang_pred row_key ROOT fingerprint hash content count words item_id start "
    "schedule use weight epoch position tokens block document digest payload refers_to "
    "toxic toxic_score insult labels terms licenses text known n_tokens a.b held spans "
    "sanitized term whitened query rank segment cell mask salt salts key span size kind_1_score"
).split()


def generate_text(rng, num_words, language="aa"):
    """Generate ``num_words`` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def read_table_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def compute_partition_skew(df):
    """Return the ratio of the largest partition's row count to the mean per shuffle partition."""
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(counts) * num_partitions / sum(counts)
