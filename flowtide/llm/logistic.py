"""Logistic regression on word features, for texts whose label depends on a few words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flowtide.llm import arrays

# Word prefixes of these lengths are also features, so inflections of a stem share evidence.
STEM_LENGTHS = (4, 5)

_TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class WordSets:
    """A flat array of each text's distinct 32-bit feature hashes, with offsets in ``borders``."""

    features: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "WordSets":
        """Extract word, stem, symbol-run and repetition features from full texts.

        Repetition is the fraction of words equal to the previous word, bucketed into quarters.
        """
        rows, words = _hash_tokens(texts, arrays.LETTERS, STEM_LENGTHS)
        symbol_rows, symbols = _hash_tokens(texts, arrays.SIGNS, ())
        repeats = rows[~arrays.is_run_start(words[0]) & ~arrays.is_run_start(rows)]
        repeat_rows, counts = np.unique(repeats, return_counts=True)
        repeat_buckets = 4 * counts // np.bincount(rows)[repeat_rows]
        repeat_hashes = arrays.mix64(repeat_buckets.astype(np.uint64))
        feature_groups = (
            (rows, words),
            (symbol_rows, symbols),
            (repeat_rows, repeat_hashes),
        )
        packed = [
            np.ravel(row_ids.astype(np.uint64) << 32 | hashes >> 32)
            for row_ids, hashes in feature_groups
        ]
        packed = arrays.distinct(np.concatenate(packed))
        offsets = np.searchsorted(
            packed, np.arange(len(texts) + 1, dtype=np.uint64) << 32
        )
        return cls(packed.astype(np.int32), offsets)

    def __len__(self) -> int:
        return len(self.borders) - 1

    def features_of(self, mask: np.ndarray) -> np.ndarray:
        """Return the features of the texts selected by ``mask``."""
        return self.features[np.repeat(mask, np.diff(self.borders))]

    def cells(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nonzero (row, column) indices of the feature matrix over ``vocabulary``."""
        prefilter = np.zeros(1 << 16, bool)
        prefilter[vocabulary.astype(np.uint16)] = True
        positions = np.flatnonzero(prefilter[self.features.astype(np.uint16)])
        found, columns = arrays.lookup_sorted(vocabulary, self.features[positions])
        return (
            np.searchsorted(self.borders, positions[found], side="right") - 1,
            columns,
        )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model, with weights ordered as ``vocabulary`` features, dense features, bias."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def probabilities(self, words: WordSets, dense_features: np.ndarray) -> np.ndarray:
        """Return positive-class probabilities, given one row of ``dense_features`` per text."""
        return _sigmoid(
            _margins(self.weights, *words.cells(self.vocabulary), dense_features)
        )


def fit_logistic(
    words: WordSets,
    dense_features: np.ndarray,
    labels: np.ndarray,
    min_g_statistic: float,
    l2_penalty: float,
) -> LogisticModel:
    """Fit a model on the rows labeled 0 or 1; NaN marks unlabeled rows.

    Only word features whose G statistic against the label reaches ``min_g_statistic`` are used.
    Each is scaled by its log-count ratio (Wang and Manning, 2012), so ``l2_penalty`` shrinks common
    words more than discriminative ones. If either class is missing, the model is constant: close
    to 1 if all labels are 1, and close to 0 otherwise.
    """
    positive, negative = labels == 1, labels == 0
    if not positive.any() or not negative.any():
        bias = 20.0 if positive.any() else -20.0
        return LogisticModel(
            np.zeros(0, np.int32), np.append(np.zeros(dense_features.shape[1]), bias)
        )

    vocabulary, ratios = _select_features(words, positive, negative, min_g_statistic)
    rows, columns = words.cells(vocabulary)
    scales = np.concatenate([ratios, np.ones(dense_features.shape[1]), [10.0]])
    is_labeled = positive | negative
    signs = np.where(positive, -1.0, 1.0)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = _margins(params * scales, rows, columns, dense_features)
        errors = (_sigmoid(margins) - positive) * is_labeled
        word_gradient = np.bincount(columns, errors[rows], len(vocabulary))
        gradient = (
            np.concatenate([word_gradient, errors @ dense_features, [errors.sum()]])
            * scales
        )
        loss = np.logaddexp(0, signs * margins)[is_labeled].sum()
        return loss + l2_penalty * (params @ params) / 2, gradient + l2_penalty * params

    return LogisticModel(
        vocabulary, _minimize_lbfgs(loss_and_gradient, len(scales)) * scales
    )


def _hash_tokens(
    texts: pa.Array, char_classes: str, stem_lengths: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's row index, and the hashes of the tokens and their stems."""
    code_points, offsets = arrays.flatten_code_points(texts, char_classes)
    starts, ends = arrays.find_true_runs(code_points != arrays.SPACE, offsets)
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    # A full token includes its trailing space to distinguish it from a stem.
    span_ends = [
        ends + 1,
        *(np.minimum(starts + length, ends + 1) for length in stem_lengths),
    ]
    data = code_points.view(np.uint8)
    return rows, np.array(
        [arrays.hash_spans(data, 4 * starts, 4 * span_end) for span_end in span_ends]
    )


def _select_features(
    words: WordSets, positive: np.ndarray, negative: np.ndarray, min_g_statistic: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that pass the G-test and their absolute log-count ratios."""
    features, totals = np.unique(
        words.features_of(positive | negative), return_counts=True
    )
    features = features[totals > 1]
    totals = totals[totals > 1]
    positive_features = words.features_of(positive)
    positive_counts = np.bincount(
        arrays.lookup_sorted(features, np.sort(positive_features))[1],
        minlength=len(features),
    )
    observed = np.array([positive_counts, totals - positive_counts])

    # Normalize by feature count, not text count, so longer texts in one class do not bias the test.
    class_sizes = (
        np.array([[len(positive_features)], [np.diff(words.borders)[negative].sum()]])
        + 1
    )
    expected = totals * class_sizes / class_sizes.sum()
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1e-9) / expected)).sum(
        axis=0
    )
    rates = (observed + class_sizes / class_sizes.sum()) / class_sizes
    is_selected = g_statistic >= min_g_statistic
    return features[is_selected], np.abs(np.log(rates[0] / rates[1]))[is_selected]


def _margins(
    weights: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    dense_features: np.ndarray,
) -> np.ndarray:
    word_scores = np.bincount(rows, weights[columns], len(dense_features))
    return (
        word_scores
        + dense_features @ weights[-1 - dense_features.shape[1] : -1]
        + weights[-1]
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _minimize_lbfgs(loss_and_gradient, n_params: int) -> np.ndarray:
    """Run L-BFGS on a strictly convex loss until the gradient norm is within tolerance."""
    params, history = np.zeros(n_params), []
    loss, gradient = loss_and_gradient(params)
    tolerance = _TOLERANCE * max(np.linalg.norm(gradient), 1)
    while np.linalg.norm(gradient) > tolerance:
        step = -_apply_inverse_hessian(gradient, history[-_LBFGS_HISTORY_SIZE:])
        while (trial := loss_and_gradient(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if trial[0] >= loss:
            break
        history = [*history[-_LBFGS_HISTORY_SIZE:], (step, trial[1] - gradient)]
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: list[tuple]) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over recent (step, gradient change) pairs."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
