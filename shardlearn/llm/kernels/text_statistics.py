"""Language-agnostic text quality features and a logistic regression to fit on them."""

import string

import numpy as np
import pyarrow as pa

from shardlearn.llm.kernels.ragged import Ragged, utf8_bytes
from shardlearn.llm.kernels.words import GOLDEN, find_spans, hash_spans, is_whitespace

_LOWER, _UPPER, _DIGIT, _BLANK, _STOP, _PAUSE, _SYMBOL, _N_KINDS = range(8)
_CHAR_CLASS_BYTES = {
    _LOWER: string.ascii_lowercase.encode() + bytes(range(128, 256)),
    _UPPER: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _BLANK: string.whitespace.encode(),
    _STOP: b".?",
    _PAUSE: b",;:'\"()-",
}
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                char_class
                for char_class, members in _CHAR_CLASS_BYTES.items()
                if byte in members
            ),
            _SYMBOL,
        )
        for byte in range(256)
    ],
    np.uint8,
)

# Smooth ratios as if each text had this many extra ordinary words, so very short texts give only a weak signal.
_ORDINARY_WORDS = 3
_BYTES_PER_WORD = 6

N_STATISTICS = 15


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: log word count plus character, word, line and repetition ratios."""
    data = utf8_bytes(texts)
    char_classes = _BYTE_TO_CHAR_CLASS[data.values]
    class_counts = np.bincount(
        data.owners * _N_KINDS + char_classes, minlength=len(texts) * _N_KINDS
    ).reshape(-1, _N_KINDS)
    word_spans = find_spans(data, ~is_whitespace(data.values))
    line_spans = find_spans(data, data.values != 10)
    words = hash_spans(data, word_spans)
    lines = hash_spans(data, line_spans)
    prev_words = np.roll(words.values, 1)
    prev_words[words.bounds[:-1][words.sizes > 0]] = 0
    bigrams = Ragged(prev_words * GOLDEN + words.values, words.bounds)
    first_class = char_classes[word_spans.starts]
    last_class = char_classes[word_spans.stops - 1]

    def count_words(mask: np.ndarray) -> np.ndarray:
        return Ragged(mask, words.bounds).sums()

    char_counts = class_counts[:, [_UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL]].T
    word_counts = [
        count_words(first_class > _UPPER),
        count_words(last_class == _SYMBOL),
        count_words(
            (first_class <= _UPPER) & (word_spans.stops - word_spans.starts <= 3)
        ),
        count_words(word_spans.stops - word_spans.starts > 24),
        count_words(words.values == prev_words),
        words.sizes - words.distinct().sizes,
        words.sizes - bigrams.distinct().sizes,
    ]
    line_counts = [
        Ragged(char_classes[line_spans.stops - 1] != _STOP, lines.bounds).sums(),
        lines.sizes - lines.distinct().sizes,
    ]
    return np.column_stack(
        [
            np.log1p(words.sizes),
            *(
                count / (data.sizes + _ORDINARY_WORDS * _BYTES_PER_WORD)
                for count in char_counts
            ),
            *(count / (words.sizes + _ORDINARY_WORDS) for count in word_counts),
            *(count / (lines.sizes + 1) for count in line_counts),
        ]
    )


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression with Newton's method. Return (weights, intercept), all zero for empty input."""
    if not len(features):
        return np.zeros(features.shape[1]), 0.0
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.1)
    design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for _ in range(100):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T * (predicted * (1 - predicted))
        ) @ design + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (targets - predicted) - penalty * weights
        )
        weights += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-8:
            break
    coefficients = weights[:-1] / scale
    return coefficients, float(weights[-1] - coefficients @ mean)
