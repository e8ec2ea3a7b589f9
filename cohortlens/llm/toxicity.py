"""Toxicity scoring using an SVM with a subsequence string kernel and Nyström landmarks.

The kernel of two sentences is the sum of their word-level kernels, which tolerates gaps and inserted characters.
Sentences are projected onto the span of a few hundred landmark words (Williams and Seeger, "Using the Nyström Method
to Speed Up Kernel Machines", 2001), where the SVM is linear. A logistic regression calibrates the margins of a text's
sentences into a single score.

An insult may be split, as in "idi ot" or "i d i o t", so the kernel is also evaluated across spaces, and a span of
words is merged when it scores higher than its parts. Only a space between two words that occur in clean texts is a
hard boundary, since ordinary adjacent words often spell an insult by chance.

Labels may apply to single sentences or to longer texts. Every sentence of a clean text is treated as clean. In a longer
toxic text, only sentences containing a toxic keyword (a word far more frequent in toxic texts) are treated as toxic.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    explode,
    greatest,
    left,
    length,
    lit,
    log,
    overlay,
    pmod,
    split,
    transform,
    when,
    xxhash64,
)

from cohortlens.llm.string_kernel import (
    KernelExpansion,
    build_kernel_expansion,
    compute_kernel_matrix,
)
from cohortlens.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    split_on_whitespace,
    iter_text_blocks,
)
from cohortlens.operators.ranking import top_n_per_group
from cohortlens.sources.scratch import materialize

# Maximum words per sentence. Longer runs without terminal punctuation are split into several sentences.
SENTENCE_WORDS = 24

# A span of words can be merged only if it is at most this many letters longer than the longest keyword.
EXTRA_SPAN_LETTERS = 2

# A keyword, or its stem, must be at least MARKER_LIFT times as frequent in toxic texts as in clean ones. Only the top
# few per text are kept, so that a heavily duplicated toxic text does not turn all of its words into keywords.
MARKER_LIFT = 4
MARKER_EVIDENCE = 6.0
MARKERS_PER_TEXT = 4
STEM_LETTERS = 5


@dataclass(frozen=True)
class TrainingLimits:
    """Size limits for the training sample, which bound the data collected to the driver."""

    texts_per_class: int = 3000
    sentences_per_kind: int = 8000
    sentence_chars: int = 1000
    markers: int = 256
    look_alikes: int = 256
    familiar_words: int = 100_000
    word_letters: int = 32


@dataclass(frozen=True)
class SentenceClassifier:
    """Kernel SVM whose margin for a sentence is ``bias`` plus the sum of its words' ``evidence`` scores."""

    evidence: KernelExpansion
    bias: float


@dataclass(frozen=True)
class WordBoundaryRules:
    """Rules for merging words: a span has at most ``reach`` letters and no two adjacent ``familiar`` words."""

    familiar: pa.Array
    reach: int

    def stretches(
        self, words: TokenizedTexts, text_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the word positions of every candidate span within a text, as one matrix per span size (2, 3, ...)."""
        lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        positions = np.flatnonzero(lengths)
        is_known = pc.is_in(words.vocabulary, self.familiar).to_numpy(
            zero_copy_only=False
        )[words.ids[positions]]
        same_text = np.diff(np.searchsorted(text_offsets, positions, side="right")) == 0
        can_extend = np.append(same_text & ~(is_known[:-1] & is_known[1:]), False)
        char_offsets = lengths_to_offsets(lengths[positions])
        starts = np.arange(len(positions))
        for span_size in range(2, self.reach + 1):
            starts = starts[can_extend[starts + span_size - 2]]
            starts = starts[
                char_offsets[starts + span_size] - char_offsets[starts] <= self.reach
            ]
            if len(starts):
                yield positions[starts[:, None] + np.arange(span_size)]


@dataclass(frozen=True)
class ToxicityModel:
    """The sentence classifier, word boundary rules and logistic weights for the ``_extract_text_features`` output."""

    machine: SentenceClassifier
    spacing: WordBoundaryRules
    calibration: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the ``docs`` whose ``doc_id`` has a ``toxic`` value in ``labels``.

    Null ids and labels are ignored, a text with conflicting labels is toxic, and texts are deduplicated. If either
    class has no examples, the model predicts the smoothed share of toxic examples for every text that has words.
    """
    examples = materialize(
        _sample_labelled_texts(docs, labels, limits.texts_per_class), "examples"
    )
    num_toxic, num_clean = examples.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    sentences_col = apply_text_udf(_split_sentences, "array<string>").alias("sentences")
    sentences = examples.select("example", "toxic", sentences_col).select(
        "example",
        "toxic",
        (F.size("sentences") == 1).alias("alone"),
        explode("sentences").alias("text"),
    )
    sentences = materialize(
        sentences.filter(length("text").between(1, limits.sentence_chars)), "sentences"
    )
    keywords = (
        _select_toxic_keywords(sentences, num_toxic, num_clean, limits.markers)
        if num_toxic and num_clean
        else []
    )
    if not keywords:
        empty_vocabulary = pa.array([], pa.string())
        constant_classifier = SentenceClassifier(
            build_kernel_expansion(empty_vocabulary, np.zeros(0)), 0.0
        )
        return ToxicityModel(
            constant_classifier,
            WordBoundaryRules(empty_vocabulary, 0),
            np.array([0, 0, 0, 0, np.log((num_toxic + 0.5) / (num_clean + 1))]),
        )
    classifier = _fit_sentence_classifier(
        _select_training_sentences(sentences, keywords, limits),
        keywords,
        limits.look_alikes,
    )
    boundary_rules = _fit_word_boundary_rules(sentences, keywords, limits)

    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(_extract_text_features(texts, classifier, boundary_rules)),
            pa.list_(pa.float64()),
        )

    calibration_data = examples.withColumn(
        "x", apply_text_udf(featurize, "array<double>")
    ).drop("text")
    calibration_data = (
        calibration_data.orderBy("example").limit(2 * limits.texts_per_class).toArrow()
    )
    features = np.stack(calibration_data["x"].to_numpy())
    weights = calibration_data["weight"].to_numpy()
    calibration = _minimize_newton(
        features,
        calibration_data["toxic"].to_numpy(),
        10 * weights / weights.mean(),
        _logistic_loss,
    )
    return ToxicityModel(classifier, boundary_rules, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column to ``docs`` with the estimated probability of label 1.

    Null texts and texts without words score 0, and long texts are not truncated. Duplicate rows get equal scores, empty
    input gives empty output, and other columns pass through. An existing ``toxicity`` column is overwritten.
    """

    def score(texts: pa.Array) -> pa.Array:
        features = _extract_text_features(texts, model.machine, model.spacing)
        return pa.array(
            features[:, -1] * _sigmoid((features * model.calibration).sum(axis=1))
        )

    return docs.withColumn("toxicity", apply_text_udf(score, "double"))


def _tokenize_sentences(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the words of each sentence, lowercased and without punctuation, and each text's sentence offset."""
    tokens = split_on_whitespace(texts)
    ends_sentence = pc.match_substring_regex(tokens.vocabulary, r"[.!?]$").to_numpy(
        zero_copy_only=False
    )[tokens.ids]
    boundaries = np.union1d(np.flatnonzero(ends_sentence) + 1, tokens.offsets)
    chunk_counts = -(-np.diff(boundaries) // SENTENCE_WORDS)
    starts = np.append(
        np.repeat(boundaries[:-1], chunk_counts)
        + SENTENCE_WORDS * concat_ranges(0, chunk_counts),
        len(tokens.ids),
    )
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(tokens.vocabulary, r"[^\pL\pN]+", "")
    ).dictionary_encode()
    return TokenizedTexts(
        normalized.dictionary, normalized.indices.to_numpy()[tokens.ids], starts
    ), np.searchsorted(starts, tokens.offsets)


def _split_sentences(texts: pa.Array) -> pa.Array:
    words, offsets = _tokenize_sentences(texts)
    word_lists = pa.ListArray.from_arrays(
        words.offsets, words.vocabulary.take(words.ids).cast(pa.string())
    )
    return pa.ListArray.from_arrays(
        offsets, pc.ascii_trim_whitespace(pc.binary_join(word_lists, " "))
    )


def _score_words(
    words: TokenizedTexts,
    text_offsets: np.ndarray,
    classifier: SentenceClassifier,
    boundary_rules: WordBoundaryRules,
) -> np.ndarray:
    """Score each word. Spans are merged greedily by descending score, and a span's score goes to its first word."""
    scores = classifier.evidence.at(words.vocabulary)[words.ids]
    toxic_spans = []
    for positions in boundary_rules.stretches(words, text_offsets):
        span_words = (words.vocabulary.take(ids) for ids in words.ids[positions].T)
        span_texts = pc.binary_join_element_wise(
            *span_words, pa.scalar(" ", words.vocabulary.type)
        ).dictionary_encode()
        span_scores = classifier.evidence.at(span_texts.dictionary)[
            span_texts.indices.to_numpy()
        ]
        should_merge = span_scores > np.maximum(
            scores[positions].clip(0).sum(axis=1), -classifier.bias
        )
        toxic_spans += zip(
            span_scores[should_merge],
            positions[should_merge, 0],
            positions[should_merge, -1] + 1,
        )
    is_merged = np.zeros(len(scores), bool)
    for span_score, start, end in sorted(toxic_spans, reverse=True):
        if not is_merged[start:end].any():
            is_merged[start:end], scores[start], scores[start + 1 : end] = (
                True,
                span_score,
                0,
            )
    return scores


def _extract_text_features(
    texts: pa.Array, classifier: SentenceClassifier, boundary_rules: WordBoundaryRules
) -> np.ndarray:
    """Return each text's maximum sentence margin, three toxic word count features and an intercept term.

    A toxic word is a word in a toxic sentence that would also be toxic on its own. Texts without words get all zeros.
    """
    words, offsets = _tokenize_sentences(texts)
    word_scores = _score_words(
        words, words.offsets[offsets], classifier, boundary_rules
    )
    margins = np.add.reduceat(word_scores, words.offsets[:-1]) + classifier.bias
    word_toxicity = (word_scores + classifier.bias + 0.5).clip(0, 1) * np.repeat(
        margins > -0.5, words.lengths
    )
    has_words = np.diff(offsets) > 0
    starts = offsets[:-1][has_words]
    lengths = np.diff(words.offsets[offsets])[has_words]
    toxic_counts = np.add.reduceat(word_toxicity, words.offsets[starts])
    max_margins = np.maximum.reduceat(margins, starts)
    per_hundred_words = 100 * toxic_counts / lengths.clip(100)
    feature_columns = (
        max_margins.clip(-1, 3),
        toxic_counts.clip(0, 2),
        np.log1p(toxic_counts),
        np.log1p(per_hundred_words),
    )
    features = np.zeros((len(texts), len(feature_columns) + 1))
    features[has_words] = np.column_stack([*feature_columns, np.ones(len(starts))])
    return features


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample distinct labelled texts, each with a ``weight`` that is the inverse of its class's sampling rate."""
    doc_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    sort_keys = xxhash64("doc_id"), "doc_id"
    class_samples = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(*sort_keys)
        .limit(max_per_class)
        for label in (True, False)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(reduce(DataFrame.union, class_samples)), "doc_id"
    )
    class_weights = {
        label: max(class_counts.get(label, 0) / max_per_class, 1.0)
        for label in (True, False)
    }
    deduplicated = texts.groupBy(xxhash64("text").alias("example"), "text").agg(
        F.max("toxic").alias("toxic")
    )
    return deduplicated.withColumn(
        "weight",
        when(col("toxic"), class_weights[True]).otherwise(class_weights[False]),
    )


def _select_toxic_keywords(
    sentences: DataFrame, num_toxic: int, num_clean: int, limit: int
) -> list[str]:
    """Select the words most associated with toxic texts, using the log-likelihood ratio of their document counts."""
    words = sentences.select(
        "example", "toxic", explode(split("text", " +")).alias("word")
    ).distinct()
    stem = concat(left("word", lit(STEM_LETTERS)), lit("-"))
    terms = words.withColumn("cue", explode(array("word", stem)))
    by_term = terms.select("cue", "example", "toxic").distinct().groupBy("cue")
    toxic_freq = count_if("toxic")
    clean_freq = count_if(~col("toxic"))
    overall_rate = count("*") / (num_toxic + num_clean)
    llr = sum(
        coalesce(n * log(n / (overall_rate * size)), lit(0))
        for n, size in ((toxic_freq, num_toxic), (clean_freq, num_clean))
    )
    toxic_terms = by_term.agg(
        when(toxic_freq / num_toxic >= MARKER_LIFT * clean_freq / num_clean, llr).alias(
            "evidence"
        )
    ).dropna()
    max_llr = F.max("evidence").alias("evidence")
    candidates = (
        terms.filter("toxic")
        .join(toxic_terms, "cue")
        .groupBy("example", "word")
        .agg(max_llr)
    )
    ranked = top_n_per_group(
        candidates, ["example"], [desc("evidence"), col("word")], MARKERS_PER_TEXT
    )
    selected = ranked.filter((col("rank") == 1) | (col("evidence") >= MARKER_EVIDENCE))
    votes = selected.groupBy("word").agg(count("*").alias("votes"), max_llr)
    return [
        row.word
        for row in votes.orderBy(desc("votes"), desc("evidence"), "word")
        .limit(limit)
        .collect()
    ]


def _fit_word_boundary_rules(
    sentences: DataFrame, keywords: list[str], limits: TrainingLimits
) -> WordBoundaryRules:
    """Build boundary rules from the most frequent clean words, excluding single letters so "a" cannot mask insults."""
    max_span_letters = min(
        max(map(len, keywords)) + EXTRA_SPAN_LETTERS, limits.word_letters
    )
    words = sentences.filter(~col("toxic")).select(
        explode(split("text", " +")).alias("word")
    )
    word_counts = (
        words.filter(length("word").between(2, max_span_letters))
        .groupBy("word")
        .count()
    )
    top_words = word_counts.orderBy(desc("count"), "word").limit(limits.familiar_words)
    return WordBoundaryRules(
        top_words.toArrow()["word"].combine_chunks(), max_span_letters
    )


def _select_training_sentences(
    sentences: DataFrame, keywords: list[str], limits: TrainingLimits
) -> pa.Table:
    """Collect toxic sentences, copies with obfuscated keywords, random clean sentences and hard negatives."""

    def sample(df: DataFrame, *sort_keys: Column) -> DataFrame:
        return (
            df.orderBy(*sort_keys, xxhash64("text"))
            .limit(limits.sentences_per_kind)
            .select("text", "toxic")
        )

    def obfuscate_keyword(word: Column) -> Column:
        position = pmod(F.hash("text"), greatest(length(word) - 1, lit(1))) + 2
        letter = char(pmod(xxhash64("text"), 26) + ord("a"))
        return when(word.isin(keywords), overlay(word, letter, position, 0)).otherwise(
            word
        )

    words = split("text", " +")
    keyword_similarity = build_kernel_expansion(
        pa.array(keywords), np.ones(len(keywords))
    )
    positives = sentences.filter(
        col("toxic") & (col("alone") | exists(words, lambda word: word.isin(keywords)))
    )
    toxic = sample(positives.select("text", "toxic").distinct())
    clean = sentences.filter(~col("toxic")).select("text", "toxic").distinct()
    scored_clean = clean.withColumn(
        "alike",
        apply_text_udf(
            lambda texts: _max_keyword_similarity(
                split_on_whitespace(texts), keyword_similarity
            ),
            "double",
        ),
    )
    obfuscated = toxic.withColumn(
        "text", concat_ws(" ", transform(words, obfuscate_keyword))
    )
    subsets = toxic, obfuscated, sample(clean), sample(scored_clean, desc("alike"))
    return (
        reduce(DataFrame.union, subsets)
        .toArrow()
        .sort_by([("text", "ascending"), ("toxic", "ascending")])
    )


def _max_keyword_similarity(
    words: TokenizedTexts, keyword_similarity: KernelExpansion
) -> pa.Array:
    return pa.array(
        np.maximum.reduceat(
            keyword_similarity.at(words.vocabulary)[words.ids], words.offsets[:-1]
        )
    )


def _fit_sentence_classifier(
    sentences: pa.Table, keywords: list[str], look_alikes: int
) -> SentenceClassifier:
    """Fit the SVM, using as landmarks the keywords and the clean words most likely to be confused with them."""
    texts = sentences["text"].combine_chunks()
    is_toxic = sentences["toxic"].to_numpy()
    clean_words = split_on_whitespace(texts.filter(~is_toxic))
    keyword_array = pa.array(keywords, texts.type)
    vocabulary_chunks = (
        clean_words.vocabulary[block]
        for block in iter_text_blocks(clean_words.vocabulary, 2**16)
    )
    max_similarity = np.concatenate(
        [
            compute_kernel_matrix(chunk, keyword_array).max(axis=1)
            for chunk in vocabulary_chunks
        ]
    )
    confusion_scores = (
        np.sqrt(np.bincount(clean_words.ids, minlength=len(max_similarity)))
        * max_similarity**3
    )
    confusable_words = clean_words.vocabulary.take(
        np.argsort(-confusion_scores, kind="stable")[:look_alikes]
    )
    landmarks = pa.concat_arrays([keyword_array, confusable_words]).unique()

    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_kernel_matrix(landmarks, landmarks)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = np.ones((len(texts), whitening.shape[1] + 1), np.float32)
    for block in iter_text_blocks(texts, 2**16):
        words = split_on_whitespace(texts[block])
        word_kernels = compute_kernel_matrix(words.vocabulary, landmarks).astype(
            np.float32
        )
        sentence_kernels = np.add.reduceat(
            np.ascontiguousarray(word_kernels.T).take(words.ids, axis=1),
            words.offsets[:-1],
            axis=1,
        )
        features[block, :-1] = sentence_kernels.T @ whitening
    weights = _minimize_newton(
        features, is_toxic, np.full(len(is_toxic), 4.0), _squared_hinge_loss
    )
    return SentenceClassifier(
        build_kernel_expansion(landmarks, whitening @ weights[:-1]), weights[-1]
    )


def _minimize_newton(
    features: np.ndarray,
    is_positive: np.ndarray,
    sample_weights: np.ndarray,
    loss_fn: Callable,
) -> np.ndarray:
    """Minimise ``|w|² / 2`` plus the weighted margin loss, using Newton's method with backtracking line search."""
    signs = np.where(is_positive, 1.0, -1.0)

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, slope, curvature = loss_fn(
            signs * (features @ weights.astype(features.dtype))
        )
        return (
            weights @ weights / 2 + sample_weights @ loss,
            sample_weights * signs * slope,
            sample_weights * curvature,
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        objective, slope, curvature = evaluate(weights)
        gradient = weights + slope.astype(features.dtype) @ features
        hessian = np.eye(len(weights))
        for rows in np.array_split(np.flatnonzero(curvature), 16):
            scaled = features[rows] * np.sqrt(curvature[rows, None])
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        while (
            gradient @ step > 1e-5 * objective
            and evaluate(weights - step)[0] >= objective
        ):
            step /= 2
        if gradient @ step <= 1e-5 * objective:
            break
        weights -= step
    return weights


def _squared_hinge_loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
    slack = (1 - margins).clip(0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def _logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
    error_prob = _sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
