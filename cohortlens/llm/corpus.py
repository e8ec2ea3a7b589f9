"""Corpus table readers, with deterministic fold assignment and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

from cohortlens.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}

_HASH_RANGE = 2**48


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the corpus table ``name`` from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_texts(docs: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` distinct ``text`` values by content hash, or all of them if there are at most ``size`` rows."""
    fraction = size / max(docs.count(), 1)
    is_sampled = pmod(xxhash64("text"), lit(_HASH_RANGE)) < fraction * _HASH_RANGE
    return docs.select("text").filter(col("text").isNotNull() & is_sampled).distinct()
