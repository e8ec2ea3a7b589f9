"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the corpus
table directory. Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from cohortlens.llm.corpus import read_corpus_table
from cohortlens.llm.decontamination import drop_contaminated
from cohortlens.llm.language_id import filter_by_language, fit_language_profiles
from cohortlens.llm.near_duplicates import drop_near_duplicates
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.pseudonyms import pseudonymize_column, get_session_key
from cohortlens.llm.secret_scan import mask_secrets
from cohortlens.llm.tokenizer import load_tokenizer
from cohortlens.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null or letterless text, or with no dominant language among the corpus's ``lang`` labels.

    A document's own ``lang`` may be null or wrong, so it is classified by text alone. If no document is labeled,
    all documents containing a letter are kept.
    """
    return filter_by_language(docs, fit_language_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, using the lowest id. Rows with no id or no words are not clustered."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a copy or paraphrase of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII, mask credentials, and recompute ``n_chars``.

    No rows are dropped, and null texts remain null.
    """
    masked_df = docs.withColumn(
        "text", mask_secrets(pseudonymize_column(col("text"), get_session_key(spark)))
    )
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into power-of-two-length sequences. Null or empty text yields only the end token."""
    return pack_documents(docs, load_tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences. Empty input gives empty output.

    Documents are materialized as Parquet in the cluster's shared directory between stages, so executor loss
    recomputes at most part of one stage. Texts are processed in full, and extra columns are passed through.
    """
    docs = read_corpus_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir), name, compression="zstd")
    return final_stage(spark, docs, sf_dir)
