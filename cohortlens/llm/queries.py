"""Predefined corpus queries. Each takes ``(spark, data_dir)``, runs one operator on all documents and summarizes it.

The ``definitions`` module has the equivalent DuckDB SQL for the columns that do not depend on a trained model.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    map_keys,
    sha2,
    size,
    sort_array,
    transform,
)

from cohortlens.llm.corpus import is_in_fold, read_corpus_table
from cohortlens.llm.decontamination import flag_contaminated
from cohortlens.llm.language_id import identify_languages, fit_language_profiles
from cohortlens.llm.language_model import score_texts
from cohortlens.llm.license_rules import PHRASE_RULES, DEFAULT_RULES
from cohortlens.llm.licenses import scan_licenses
from cohortlens.llm.near_duplicates import find_near_duplicates
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.pseudonyms import pseudonymize, get_session_key
from cohortlens.llm.quality import apply_quality_rules
from cohortlens.llm.repeated_passages import remove_repeated_passages
from cohortlens.llm.secret_scan import (
    SECRET_PATTERNS,
    generate_training_samples,
    fit_randomness_model,
    scan_secrets,
)
from cohortlens.llm.tokenizer import load_tokenizer
from cohortlens.llm.toxicity import train_toxicity_model, score_toxicity


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of four out of five folds."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = is_in_fold(0, 5)
    return score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license ``labels`` and phrase-rule (``base``) match positions, even if suppressed."""
    phrase_rule_ids = [DEFAULT_RULES.index(rule) for rule in PHRASE_RULES]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(phrase_rule_ids)
    )
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).cast("long").alias("first_word"),
        array_max(base_detections["first_word"]).cast("long").alias("last_word"),
        _listed(base_detections["label"]).alias("base_labels"),
        _listed(concat(base_detections["label"], "licenses")).alias("labels"),
        col("license_score").alias("score"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the number of replacements and the kinds of PII replaced."""
    return pseudonymize(
        read_corpus_table(spark, data_dir), get_session_key(spark)
    ).select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_pseudonyms"),
        _listed(col("pseudonyms.kind")).alias("kinds"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality counts and ``kept`` flag. ``base_failed`` flags short or repetitive text."""
    base_failed = (col("n_words") < 20) | (
        100 * col("n_repeat_words") > 30 * col("n_words")
    )
    return apply_quality_rules(read_corpus_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on six out of seven folds."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", is_in_fold(2, 7))
    return score_texts(docs, ~col("held_out"), keep=("doc_id", "held_out")).select(
        *("doc_id", "held_out", "n_tokens", "n_known", "train_tokens"),
        col("unigram_log10").alias("base_score"),
        col("log10_probability").alias("score"),
        "perplexity",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and all its ``languages``, training on three out of four folds."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", is_in_fold(2, 4))
    return identify_languages(
        docs, fit_language_profiles(docs.filter(~col("held_out")))
    ).select(
        *("doc_id", "held_out", "lang_pred"),
        col("lang_score").alias("score"),
        _listed(map_keys("lang_shares")).alias("languages"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and token ID checksum of each document chunk. Each chunk occupies its own sequence."""
    return pack_documents(read_corpus_table(spark, data_dir), load_tokenizer()).select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id"),
        lit(0).cast("long").alias("offset"),
        "batch_id",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return find_near_duplicates(read_corpus_table(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a hash of the fixed-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_corpus_table(spark, data_dir)
    return scan_secrets(
        docs, fit_randomness_model(generate_training_samples(docs))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a copy or paraphrase of a benchmark item, and list the matching items."""
    return flag_contaminated(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicated 200-byte windows, and hash the remaining bytes."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _listed(names: Column) -> Column:
    return array_join(sort_array(array_distinct(names)), ",")
