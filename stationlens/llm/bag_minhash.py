"""BagMinHash signatures (Ertl, KDD 2018) and exact intersection sizes for bags (multisets) of word shingles.

The weighted Jaccard similarity of two bags is the sum of per-shingle minimum counts divided by the sum of maximum
counts. It equals the probability that their signatures match in any given component.
"""

from collections.abc import Sequence

import numpy as np

from stationlens.llm.words import (
    GOLDEN_GAMMA,
    Words,
    chain,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    reduce_sliding_windows,
)

# Arrival times are fixed-point integers, so cumulative sums do not depend on the other texts in the block.
_TICK_SCALE = 2.0**44
_MAX_TICK = np.iinfo(np.int64).max
_PATTERN_BATCH_SIZE = 1024


class ShingleBags:
    """Shingle multisets for a batch of texts.

    ``shingles``, ``counts`` and ``owners`` are parallel arrays of each text's distinct shingles, their frequencies and
    the text's index. ``sizes`` holds the total shingle count per text. A text that is empty or shorter than
    ``shingle_words`` produces a single shingle.
    """

    def __init__(self, texts: Sequence[bytes], shingle_words: int) -> None:
        words = Words(texts)
        self.sizes = np.maximum(words.counts - shingle_words + 1, 1)
        word_offsets = sizes_to_offsets(self.sizes + shingle_words - 1)
        padded_hashes = np.zeros(word_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(word_offsets[:-1], words.counts)] = words.hashes()
        shingles = reduce_sliding_windows(padded_hashes, shingle_words)[
            concat_ranges(word_offsets[:-1], self.sizes)
        ]

        shingle_offsets = sizes_to_offsets(self.sizes)
        for start, end in zip(shingle_offsets.tolist(), shingle_offsets[1:].tolist()):
            shingles[start:end].sort()
        is_run_start = run_start_mask(shingles)
        is_run_start[shingle_offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        self.shingles = shingles[run_starts]
        self.counts = np.diff(run_starts, append=len(shingles))
        self.owners = np.repeat(np.arange(len(texts)), self.sizes)[run_starts]

    def elements(self) -> np.ndarray:
        """Expand each bag into a set of (shingle, occurrence number) hashes, concatenated in text order."""
        occurrences = concat_ranges(np.ones_like(self.counts), self.counts)
        return chain(np.repeat(self.shingles, self.counts), occurrences.view(np.uint64))

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest per text as two 64-bit integers. Equal bags have equal digests."""
        elements = self.elements()
        return np.stack(
            [
                np.add.reduceat(values, sizes_to_offsets(self.sizes)[:-1])
                for values in (elements, mix64(elements))
            ],
            1,
        )

    def signatures(self, length: int) -> np.ndarray:
        """Return one BagMinHash signature of ``length`` components per text.

        Every shingle has a rate-1 Poisson process for each weight level 1, 2, 3, ..., and a bag uses the levels up to
        the shingle's count. Each point is assigned to a random component, which keeps the minimum arrival time.
        Levels are grouped into spans 1, 2, 3-4, 5-8, ..., each simulated as one process with the summed rate, and a
        point's random bits select its level within the span. A process stops once its time reaches the signature's
        maximum, so long texts sample little more than one point per shingle.
        """
        n_spans = np.frexp(self.counts - 1)[1].astype(np.int64) + 1
        shingle_idx = np.repeat(np.arange(len(n_spans)), n_spans)
        spans = concat_ranges(np.zeros_like(n_spans), n_spans)
        lower_bounds = (1 << spans) >> 1
        rates, levels_used = (
            np.maximum(lower_bounds, 1),
            self.counts[shingle_idx] - lower_bounds,
        )
        states, text_idx = (
            chain(self.shingles[shingle_idx], spans.view(np.uint64)),
            self.owners[shingle_idx],
        )
        times = np.zeros(len(states), np.int64)

        signatures = np.full((len(self.sizes), length), _MAX_TICK)
        while len(states):
            n_draws = 2 * length * rates // self.sizes[text_idx] + 1
            process_idx = np.repeat(np.arange(len(n_draws)), n_draws)
            offsets = sizes_to_offsets(n_draws)
            random_values = mix64(
                states[process_idx]
                + concat_ranges(np.ones_like(n_draws), n_draws).view(np.uint64)
                * GOLDEN_GAMMA
            )
            uniform = ((random_values >> np.uint64(11)).view(np.int64) + 0.5) * 2.0**-53
            elapsed = sizes_to_offsets(
                (np.log(uniform) * (-_TICK_SCALE / rates)[process_idx]).astype(np.int64)
            )
            arrival_times = elapsed[1:] + (times - elapsed[offsets[:-1]])[process_idx]

            random_bits = (mix64(random_values) >> np.uint64(1)).view(np.int64)
            is_accepted = (
                random_bits & (rates - 1)[process_idx] < levels_used[process_idx]
            )
            component_idx = (text_idx * length)[process_idx] + (
                (random_bits >> 32) * length >> 31
            )
            np.minimum.at(
                signatures.ravel(),
                component_idx,
                np.where(is_accepted, arrival_times, _MAX_TICK),
            )

            times, states = (
                arrival_times[offsets[1:] - 1],
                states + n_draws.view(np.uint64) * GOLDEN_GAMMA,
            )
            active_idx = np.flatnonzero(times < signatures.max(1)[text_idx])
            states, times, text_idx, rates, levels_used = (
                x[active_idx] for x in (states, times, text_idx, rates, levels_used)
            )
        return signatures

    def overlaps(self) -> np.ndarray:
        """Return the matrix of pairwise multiset intersection sizes."""
        elements = self.elements()
        order = np.argsort(elements)
        text_idx = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        run_starts = np.flatnonzero(run_start_mask(elements[order]))
        doc_freqs = np.diff(run_starts, append=len(order))
        # Collapse elements that occur in exactly the same texts into one weighted column.
        patterns = np.add.reduceat(mix64((text_idx + 1).view(np.uint64)), run_starts)
        _, unique_idx, weights = np.unique(
            patterns, return_index=True, return_counts=True
        )

        overlaps = np.zeros((len(self.sizes),) * 2)
        for start in range(0, len(unique_idx), _PATTERN_BATCH_SIZE):
            batch = unique_idx[start : start + _PATTERN_BATCH_SIZE]
            incidence = np.zeros((len(self.sizes), len(batch)))
            incidence[
                text_idx[concat_ranges(run_starts[batch], doc_freqs[batch])],
                np.repeat(np.arange(len(batch)), doc_freqs[batch]),
            ] = 1
            overlaps += (
                incidence * weights[start : start + _PATTERN_BATCH_SIZE] @ incidence.T
            )
        return overlaps
