"""Toxicity classification by compression distance: a text window is flagged if it compresses significantly better
with a Zstandard dictionary trained on toxic text than with one trained on non-toxic text.

Toxic text consists mostly of non-toxic words, so on raw text incidental matches dominate the signal. Each word and stem
is therefore encoded as a fixed-width hash code, which can only match in full, and each dictionary is trained on its
class's text with the shared vocabulary removed. The threshold on bytes saved per window, and the mapping from flagged
windows to a document score, are calibrated on out-of-fold documents.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainloom.llm.rows import batched_udf
from rainloom.llm.text import null_to_empty

WORD_PATTERN = re.compile(r"\w+")
STEM_LENGTHS = (4, 6)
CODE_BYTES = 12
CODE_DTYPE = f"S{CODE_BYTES}"
MAX_CACHED_WORDS = 300_000
MAX_CACHED_WORD_LENGTH = 64

WINDOW_BYTES = 32 * CODE_BYTES
DICTIONARY_BYTES = 1 << 16
COMPRESSION_LEVEL = 1

# Zstandard stores a window uncompressed unless it shrinks by several bytes. This prefix ensures that it always does.
PADDING_PREFIX = bytes(32)

# Minimum frequency ratio and log-likelihood ratio for a code to count as discriminative for a class.
MIN_ENRICHMENT = 8
MIN_EVIDENCE = 6.0

N_FOLDS = 4
MIN_SAVING_GRID = range(1, 13)
SHINGLE_SIZE = 6
SKETCH_SIZE = 16
L2_PENALTY = 0.05
NEWTON_STEPS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class dictionaries, the byte saving that flags a window, and logistic `weights` for `_compute_features`."""

    ordinary: bytes
    toxic: bytes
    min_saving: int
    weights: tuple[float, ...]

    def scorer(self) -> Callable[[str], float]:
        encoder = _WordEncoder()
        score_windows = _make_window_scorer(self.ordinary, self.toxic)

        def score(text: str) -> float:
            return float(
                _sigmoid(
                    np.dot(
                        _compute_features(
                            score_windows(encoder.of(text)), self.min_saving
                        ),
                        self.weights,
                    )
                )
            )

        return score


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 3000,
    chars_per_class: int = 8_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model from `labels`, which maps ids to 1 for toxic or 0 for non-toxic.

    Training uses full texts, sampled by id hash: at most `rows_per_class` per class, stopping once `chars_per_class`
    is reached. Near-duplicates count once. Scores are calibrated to the class prior of the full label set.
    Null ids and labels are ignored, and an id with conflicting labels counts as toxic. If either class is missing,
    every text gets the same score, which is below 0.5 if there are no labels.
    """
    texts_df = docs.select(
        F.col(id_column).alias("id"), null_to_empty(text_column).alias("text")
    )
    valid_labels_df = (
        labels.select(id_column, F.col(label_column).cast("int"))
        .toDF("id", "label")
        .filter("label in (0, 1)")
    )
    deduped_labels_df = (
        valid_labels_df.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts_df, "id", "semi")
    )
    class_counts = Counter(dict(deduped_labels_df.groupBy("label").count().collect()))
    prior_log_odds = math.log((class_counts[1] + 0.5) / (class_counts[0] + 1))
    if not (class_counts[0] and class_counts[1]):
        return ToxicityModel(b"", b"", 1, (prior_log_odds, 0.0, 0.0, 0.0))

    hash_order = F.xxhash64("id"), F.col("id")
    class_samples = [
        deduped_labels_df.filter(F.col("label") == label)
        .orderBy(*hash_order)
        .limit(rows_per_class)
        for label in (0, 1)
    ]
    labelled_df = texts_df.join(F.broadcast(DataFrame.union(*class_samples)), "id")
    labelled_df = labelled_df.groupBy("label", "id").agg(F.min("text").alias("text"))
    chars_before = F.sum(F.length("text")).over(
        Window.partitionBy("label").orderBy(*hash_order)
    ) - F.length("text")
    sample_df = labelled_df.withColumn("before", chars_before).filter(
        F.col("before") < chars_per_class
    )
    return _fit_model(
        [(row.text, row.label) for row in sorted(sample_df.collect())], prior_log_odds
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the `toxicity` column with the probability that each text is toxic.

    The score depends only on the text, which is not truncated. Null is scored as an empty text, which has no flagged
    windows. All rows are preserved, and an empty input returns no rows.
    """
    return docs.withColumn(
        "toxicity", batched_udf(model.scorer, "double")(null_to_empty(text_column))
    )


class _WordEncoder(dict):
    """Encode words and their stems as hash codes. Most words recur, so results are stored in a bounded cache."""

    def __missing__(self, word: str) -> bytes:
        tokens = [
            word,
            *(word[:length] + "-" for length in STEM_LENGTHS if length < len(word)),
        ]
        codes = b"".join(
            xxhash.xxh3_128_digest(token.encode())[:CODE_BYTES] for token in tokens
        )
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = codes
        return codes

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, WORD_PATTERN.findall(text.lower())))


def _make_compressor(dict_data: bytes) -> Callable[[bytes], bytes]:
    dictionary = zstandard.ZstdCompressionDict(dict_data or PADDING_PREFIX)
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_dict_id=False
    ).compress


def _make_window_scorer(
    nontoxic_dict: bytes, toxic_dict: bytes
) -> Callable[[bytes], np.ndarray]:
    """Build a function that returns the bytes saved by the toxic dictionary for each window of an encoded text."""
    compress_nontoxic = _make_compressor(nontoxic_dict)
    compress_toxic = _make_compressor(toxic_dict)

    def score_windows(codes: bytes) -> np.ndarray:
        windows = (
            PADDING_PREFIX + codes[start : start + WINDOW_BYTES]
            for start in range(0, len(codes), WINDOW_BYTES)
        )
        return np.array(
            [
                len(compress_nontoxic(window)) - len(compress_toxic(window))
                for window in windows
            ]
        )

    return score_windows


def _compute_features(savings: np.ndarray, min_saving: int) -> tuple[float, ...]:
    n_flagged = np.count_nonzero(savings >= min_saving)
    return (
        1.0,
        math.log1p(n_flagged),
        math.sqrt(n_flagged / max(len(savings), 1)),
        math.log1p(len(savings)),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_model(
    samples: Sequence[tuple[str, int]], prior_log_odds: float
) -> ToxicityModel:
    encoder = _WordEncoder()
    texts_by_class = [
        _deduplicate_texts(
            encoder.of(text) for text, label in samples if label == class_id
        )
        for class_id in (0, 1)
    ]
    codes, vocabularies = _build_vocabularies(texts_by_class)
    savings, labels = [], []
    for fold in range(N_FOLDS):
        train_vocabularies = [
            [code_ids for i, code_ids in enumerate(texts) if i % N_FOLDS != fold]
            for texts in vocabularies
        ]
        score_windows = _make_window_scorer(
            *_train_dictionaries(codes, train_vocabularies)
        )
        for class_id, texts in enumerate(texts_by_class):
            savings += map(score_windows, texts[fold::N_FOLDS])
            labels += [class_id] * len(texts[fold::N_FOLDS])
    features = {
        threshold: np.array(
            [_compute_features(doc_savings, threshold) for doc_savings in savings]
        )
        for threshold in MIN_SAVING_GRID
    }
    fits = {
        threshold: _fit_logistic_regression(features[threshold], np.array(labels))
        for threshold in MIN_SAVING_GRID
    }
    min_saving = min(fits, key=lambda threshold: fits[threshold][0])
    intercept, *coefficients = fits[min_saving][1].tolist()
    intercept += prior_log_odds - math.log(
        len(texts_by_class[1]) / len(texts_by_class[0])
    )
    return ToxicityModel(
        *_train_dictionaries(codes, vocabularies),
        min_saving,
        (intercept, *coefficients),
    )


def _deduplicate_texts(texts: Iterable[bytes]) -> list[bytes]:
    """Drop near-duplicates of earlier texts, since many copies would make any of their words look discriminative."""
    unique_texts, seen_hashes = [], set()
    for codes in texts:
        # Codes are already hashes, so the sum of consecutive codes serves as a shingle hash.
        prefix_sums = np.frombuffer(codes, np.uint32)[:: CODE_BYTES // 4].cumsum(
            dtype=np.uint32
        )
        sketch = np.unique(prefix_sums[SHINGLE_SIZE:] - prefix_sums[:-SHINGLE_SIZE])[
            :SKETCH_SIZE
        ].tolist()
        if 2 * len(seen_hashes.intersection(sketch)) <= len(sketch):
            unique_texts.append(codes)
            seen_hashes.update(sketch)
    return unique_texts


def _build_vocabularies(
    texts_by_class: list[list[bytes]],
) -> tuple[np.ndarray, list[list[np.ndarray]]]:
    """Return all distinct codes and, for each text in each class, the indices of the codes it contains."""
    codes_by_class = [
        [np.unique(np.frombuffer(text, CODE_DTYPE)) for text in texts]
        for texts in texts_by_class
    ]
    codes = np.unique(np.concatenate(codes_by_class[0] + codes_by_class[1]))
    return codes, [
        [codes.searchsorted(doc_codes) for doc_codes in texts]
        for texts in codes_by_class
    ]


def _train_dictionaries(
    codes: np.ndarray, vocabularies: list[list[np.ndarray]]
) -> list[bytes]:
    """Train one dictionary per class on its texts, filtered to that class's discriminative codes."""
    doc_freqs = [
        np.bincount(np.concatenate([np.empty(0, int), *texts]), minlength=len(codes))
        for texts in vocabularies
    ]
    if not all(map(np.any, doc_freqs)):
        return [b"", b""]
    llr_by_class = _log_likelihood_ratio(*doc_freqs), _log_likelihood_ratio(
        *reversed(doc_freqs)
    )
    # Use the same code limit for both dictionaries so that their size does not bias the comparison.
    top_k = max(np.count_nonzero(llr >= MIN_EVIDENCE) for llr in llr_by_class)
    dictionaries = []
    for texts, llr in zip(vocabularies, llr_by_class):
        is_selected = (llr > 0) & (np.argsort(np.argsort(-llr, kind="stable")) < top_k)
        samples = [
            codes[code_ids[is_selected[code_ids]]].tobytes() for code_ids in texts
        ]
        dictionaries.append(_train_zstd_dictionary(list(filter(None, samples))))
    return dictionaries


def _log_likelihood_ratio(
    class_freqs: np.ndarray, other_freqs: np.ndarray
) -> np.ndarray:
    """Return each code's log-likelihood ratio from document frequencies, or 0 if not enriched in `class_freqs`."""
    class_share = class_freqs.sum() / (class_freqs.sum() + other_freqs.sum())
    total_freqs = np.maximum(class_freqs + other_freqs, 1)
    expected_freqs = total_freqs * class_share, total_freqs * (1 - class_share)
    llr = sum(
        observed * np.log(np.maximum(observed, 1) / expected)
        for observed, expected in zip((class_freqs, other_freqs), expected_freqs)
    )
    return np.where(
        class_freqs / class_share >= MIN_ENRICHMENT * other_freqs / (1 - class_share),
        llr,
        0,
    )


def _train_zstd_dictionary(samples: list[bytes]) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES,
            samples,
            k=8 * CODE_BYTES,
            d=CODE_BYTES,
            level=COMPRESSION_LEVEL,
        )
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using them as a raw content dictionary.
        return b"".join(samples)[:DICTIONARY_BYTES]
    return dictionary.as_bytes()


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with a small L2 penalty using Newton's method, and return its log loss and weights."""
    weights = np.zeros(features.shape[1])
    penalty = L2_PENALTY * np.eye(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ weights
        )
    return np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum(), weights
