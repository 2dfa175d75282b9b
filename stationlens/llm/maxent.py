"""NumPy implementation of a hashed maximum-entropy language model with a class-factored softmax.

Each token maps to one of 1,000 *symbols*. The end-of-text token and the most frequent words have dedicated symbols,
and other words are bucketed by suffix. A symbol's decimal digits give its class, subclass and index in the subclass,
so each token needs three 10-way softmaxes instead of one 1,000-way softmax. The logits are the log priors plus one
hashed row of weights for each context feature.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from stationlens.llm.words import Words, chain, mix64, sizes_to_offsets

_CHOICES, _LEVELS = 10, 3
N_SYMBOLS = _CHOICES**_LEVELS
N_COMMON_WORDS = N_SYMBOLS // 2 - 1
END_SYMBOL = 0

# Lookback distances for each feature: a bigram context, a trigram context and two skip-gram contexts.
_FEATURES = ((1,), (1, 2), (2,), (3,))
_CONTEXT_LENGTH = max(map(max, _FEATURES))
_SUFFIX_BYTES = 3
_TOKEN_BATCH_SIZE = 8192
_CLASS_STRIDE = 40503


class SymbolTable:
    """Maps words to symbol ids."""

    def __init__(self, common_words: Sequence[bytes]) -> None:
        hashes = Words(common_words).hashes()
        self._hashes = np.zeros(N_SYMBOLS, np.uint64)
        self._hashes[1 : len(hashes) + 1] = hashes
        self._guesses = np.zeros(1 << 18, np.int16)
        self._guesses[self._place(hashes)] = np.arange(1, len(hashes) + 1)

    def of(self, words: Words) -> np.ndarray:
        hashes = words.hashes()
        candidates = self._guesses[self._place(hashes)]
        suffix_lengths = np.minimum(words.lengths, _SUFFIX_BYTES)
        suffix_buckets = mix64(
            words.packed(words.starts + words.lengths - suffix_lengths, suffix_lengths)
        ) % np.uint64(N_SYMBOLS // 2)
        return np.where(
            self._hashes[candidates] == hashes,
            candidates,
            N_SYMBOLS // 2 + suffix_buckets.view(np.int64),
        )

    def _place(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._guesses) - 1


def init_weights(hash_bits: int) -> np.ndarray:
    """Return zeroed weights indexed by feature, output and hash bucket, plus a row of bucket counts per feature."""
    return np.zeros((len(_FEATURES), _CHOICES + 1, 1 << hash_bits), np.float32)


class MaxEnt:
    """Scores and trains on blocks of texts. ``masses`` holds the unnormalized prior of each symbol.

    Gathering and scattering weights dominates the runtime. Weights are therefore stored in pairs of outputs, and each
    pair is accessed as one complex number, which halves the memory accesses.
    """

    def __init__(
        self, symbol_table: SymbolTable, masses: np.ndarray, weights: np.ndarray
    ) -> None:
        self._symbols = symbol_table
        self._met = weights[:, _CHOICES]
        self._weights = [
            _view_as_complex(feature_weights[:_CHOICES].reshape(_CHOICES // 2, -1))
            for feature_weights in weights
        ]
        level_masses = [
            masses.reshape(_CHOICES**level, _CHOICES, -1).sum(2)
            for level in range(_LEVELS)
        ]
        priors = np.concatenate(
            [level / level.sum(1, keepdims=True) for level in level_masses]
        )
        self._priors = _view_as_complex(np.log(priors).astype(np.float32)).T.copy()
        subtree_sizes = _CHOICES ** np.arange(_LEVELS - 1, -1, -1)[:, None]
        self._choices = np.arange(N_SYMBOLS) // subtree_sizes % _CHOICES
        self._classes = (
            np.arange(N_SYMBOLS) // (subtree_sizes * _CHOICES)
            + sizes_to_offsets(list(map(len, level_masses)))[:-1, None]
        )
        self._log_masses = np.log(masses)

    def log_shares(self, words: Words) -> np.ndarray:
        """Return the sum of ``ln(P(symbol | history) / symbol mass)`` over the tokens of each text."""
        symbols, positions = self._tokens(words)
        log_ratios = (
            self.log_probabilities(symbols, positions)
            - self._log_masses[symbols[positions]]
        )
        return np.add.reduceat(log_ratios, sizes_to_offsets(words.counts + 1)[:-1])

    def log_probabilities(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return ``ln P(symbol | history)`` at the given positions of a symbol sequence."""
        level_probs = (
            exp_logits.take(target_idx) / normalizers
            for _, target_idx, exp_logits, normalizers in self._softmaxes(
                symbols, positions
            )
        )
        return np.concatenate(
            [
                np.log(probs.reshape(_LEVELS, -1).prod(0, dtype=float))
                for probs in level_probs
            ]
        )

    def learn(self, words: Words) -> int:
        """Take one gradient step per mini-batch of tokens and return the token count.

        A weight row's step size decreases with its count in the batch, to stay within the softmax's curvature bound,
        and with the square root of its cumulative count, as in AdaGrad.
        """
        symbols, positions = self._tokens(words)
        for feature_buckets, target_idx, exp_logits, normalizers in self._softmaxes(
            symbols, positions
        ):
            errors = np.multiply(
                exp_logits, np.repeat(-1 / normalizers, 2), out=exp_logits
            )
            errors.ravel()[target_idx] += 1
            for weights, cumulative_counts, buckets in zip(
                self._weights, self._met, feature_buckets
            ):
                batch_counts = np.zeros(len(cumulative_counts), np.float32)
                np.add.at(batch_counts, buckets, np.float32(1))
                cumulative_counts += batch_counts
                step_sizes = np.repeat(
                    1
                    / (
                        batch_counts.take(buckets)
                        + 2 * np.sqrt(cumulative_counts.take(buckets) + 64)
                    ),
                    2,
                )
                for pair_weights, pair_errors in zip(weights, errors):
                    np.add.at(
                        pair_weights,
                        buckets,
                        _view_as_complex(pair_errors * step_sizes),
                    )
        return len(positions)

    def _tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbols of all texts and the positions of their tokens.

        Texts are padded with ``END_SYMBOL`` so that context does not leak from one text into the next.
        """
        word_positions = np.arange(len(words.starts)) + _CONTEXT_LENGTH * (
            words.owners + 1
        )
        end_positions = words.bounds[1:] + _CONTEXT_LENGTH * np.arange(
            1, len(words.bounds)
        )
        symbols = np.full(end_positions[-1] + 1, END_SYMBOL)
        is_token = np.zeros(end_positions[-1] + 1, bool)
        symbols[word_positions] = self._symbols.of(words)
        is_token[word_positions] = is_token[end_positions] = True
        return symbols, np.flatnonzero(is_token)

    def _softmaxes(self, symbols: np.ndarray, positions: np.ndarray) -> Iterator[tuple]:
        """Yield the feature hash buckets, target indices, exponentiated logits and normalizers of each mini-batch."""
        for start in range(0, len(positions), _TOKEN_BATCH_SIZE):
            batch_positions = positions[start : start + _TOKEN_BATCH_SIZE]
            targets = symbols[batch_positions]
            classes = self._classes.take(targets, axis=1)
            class_offsets = classes * _CLASS_STRIDE
            feature_buckets = []
            for distances in _FEATURES:
                context_hash = np.ones(1, np.uint64)
                for distance in distances:
                    context_hash = chain(
                        context_hash,
                        symbols[batch_positions - distance].view(np.uint64),
                    )
                feature_buckets.append(
                    (
                        context_hash.view(np.int64) + class_offsets
                        & self._met.shape[1] - 1
                    ).ravel()
                )

            logits = np.empty((_CHOICES // 2, 2 * classes.size), np.float32)
            for pair, pair_logits in enumerate(_view_as_complex(logits)):
                self._priors[pair].take(classes.ravel(), out=pair_logits, mode="wrap")
                for weights, buckets in zip(self._weights, feature_buckets):
                    pair_logits += weights[pair].take(buckets, mode="wrap")
            exp_logits = np.exp(logits.clip(-40, 40, out=logits), out=logits)
            labels = self._choices.take(targets, axis=1).ravel()
            partial_sums = exp_logits.sum(0)
            target_idx = (
                (labels >> 1) * len(partial_sums)
                + np.arange(0, len(partial_sums), 2)
                + (labels & 1)
            )
            yield feature_buckets, target_idx, exp_logits, partial_sums[
                0::2
            ] + partial_sums[1::2]


def _view_as_complex(values: np.ndarray) -> np.ndarray:
    return values.view(np.complex64)
