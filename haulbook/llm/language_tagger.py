"""A conditional random field that tags each word with a language, based on its spelling and neighbouring words."""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from haulbook.llm.chain_crf import forward_backward
from haulbook.llm.texts import (
    GOLDEN_RATIO,
    Runs,
    SpanHasher,
    changes,
    concat_ranges,
    sum_segments,
)

GRAM_LENGTHS = (1, 2, 3)
AFFIX_LENGTHS = (2, 3, 4)

_FEATURE_BITS = 17
_COMBINING_MARK_BIT = 0x8000
_WORDS_PER_STEP = 8192
_LEARNING_RATE = 0.1
_TRANSITION_RATE = 0.5


def letter_codes() -> np.ndarray:
    """Build a lookup table from code points to case-insensitive 16-bit codes, with 0 for non-word characters.

    Combining marks count as word characters, and their codes have the top bit set.
    """
    codes = np.zeros(sys.maxunicode + 1, np.uint16)
    for code_point in range(len(codes)):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            codes[code_point] = (
                ord(chr(code_point).lower()[0]) % (_COMBINING_MARK_BIT - 1)
                + 1
                + (category == "M") * _COMBINING_MARK_BIT
            )
    return codes[: np.flatnonzero(codes)[-1] + 2]


class Words:
    """The `words` in a batch of texts and the `hashes` of the distinct ones. A word contains at least one letter."""

    def __init__(self, texts: Sequence[str], codes: np.ndarray):
        self.offsets = np.cumsum([0, *map(len, texts)])
        self.joined = "".join(texts)
        self.letters = codes.take(
            np.frombuffer(self.joined.encode("utf-32-le"), np.uint32), mode="clip"
        )
        self.words = _drop_mark_only_runs(
            Runs.where(self.letters > 0, self.offsets), self.letters, self.offsets
        )

        hashes = SpanHasher(self.letters.tobytes())(
            2 * self.words.starts, 2 * self.words.ends
        )
        self.spelling_of, self.hashes = pd.factorize(hashes)

    def passage(self, length: int, rng: np.random.Generator) -> str:
        """Sample up to `length` consecutive words. The text is chosen uniformly to avoid favouring long texts."""
        text_index = rng.choice(np.flatnonzero(self.words.per_text))
        first, end = self.words.first[text_index : text_index + 2]
        start = rng.integers(first, max(end - length, first) + 1)
        return self.joined[
            self.words.starts[start] : self.words.ends[min(start + length, end) - 1]
        ]


class WordFeatures(Words):
    """Words with hashed character n-gram, affix and whole-word features for each distinct word."""

    def __init__(self, texts: Sequence[str], codes: np.ndarray):
        super().__init__(texts, codes)
        word_indices = np.empty(len(self.hashes), np.int64)
        word_indices[self.spelling_of] = np.arange(len(self.words))
        lengths = self.words.ends[word_indices] - self.words.starts[word_indices]

        # Store each distinct word once, with a zero terminator that marks the end of the word in its n-grams.
        self.spaced_lengths = lengths + 1
        self.starts = np.cumsum(self.spaced_lengths) - self.spaced_lengths
        chars = np.zeros(self.spaced_lengths.sum(), np.uint16)
        chars[concat_ranges(self.starts, lengths)] = self.letters[
            concat_ranges(self.words.starts[word_indices], lengths)
        ]
        read = SpanHasher(chars.tobytes()).leading
        remaining = np.repeat(
            self.starts + self.spaced_lengths, self.spaced_lengths
        ) - np.arange(len(chars))

        ngrams = [
            read(slice(0, 2 * len(chars), 2), 2 * np.minimum(remaining, size))
            for size in GRAM_LENGTHS
        ]
        word_features = [self.hashes]
        for size in AFFIX_LENGTHS:
            affix_lengths = np.minimum(lengths, size)
            word_features += [
                read(2 * self.starts, 2 * affix_lengths),
                read(2 * (self.starts + lengths - affix_lengths), 2 * affix_lengths),
            ]
        slots = [
            _slots(values, feature_type)
            for feature_type, values in enumerate([*ngrams, *word_features])
        ]
        self.gram_slots = slots[: len(ngrams)]
        self.word_slots = slots[len(ngrams) :]


@dataclass(frozen=True)
class LanguageTagger:
    """A word-level language tagger.

    `lexicon` holds the sorted hashes of frequent words, and `listed` flags the languages in which each is frequent.
    """

    languages: tuple[str, ...]
    codes: np.ndarray
    lexicon: np.ndarray
    listed: np.ndarray
    feature_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def in_lexicon(self, features: WordFeatures) -> np.ndarray:
        indices = np.searchsorted(self.lexicon, features.hashes).clip(
            max=len(self.lexicon) - 1
        )
        return (
            self.listed[indices] * (self.lexicon[indices] == features.hashes)[:, None]
        )

    def scores(self, features: WordFeatures) -> np.ndarray:
        """Return the log-space emission score of each language for each distinct word."""
        ngram_scores = sum(
            self.feature_weights.take(slots, axis=0) for slots in features.gram_slots
        )
        scores = (
            np.add.reduceat(ngram_scores, features.starts, axis=0)
            + self.in_lexicon(features) @ self.lexicon_weights
        )
        return scores + sum(
            self.feature_weights.take(slots, axis=0) for slots in features.word_slots
        )

    def marginals(self, features: WordFeatures) -> np.ndarray:
        """Return the marginal probability of each language for each word, given all the words in its text."""
        scores = self.scores(features).take(features.spelling_of, axis=0)
        return forward_backward(
            scores, self.transitions, changes(features.words.owners)
        ).marginals()


def fit_tagger(
    texts: Sequence[str],
    labels: Sequence[str],
    lexicon_size: int,
    mean_run_length: int,
    steps: int,
    seed: int,
) -> LanguageTagger:
    """Fit a tagger by maximum likelihood with AdaGrad, on code-switched sequences built from monolingual `texts`."""
    languages, label_ids = np.unique(np.array(labels, object), return_inverse=True)
    codes = letter_codes()
    num_languages = len(languages)
    rng = np.random.default_rng(seed)
    weights = [
        np.zeros((rows, num_languages), np.float32)
        for rows in (1 << _FEATURE_BITS, num_languages, num_languages)
    ]
    by_language = [
        Words([texts[i] for i in np.flatnonzero(label_ids == lang_id)], codes)
        for lang_id in range(num_languages)
    ]
    model = LanguageTagger(
        tuple(languages), codes, *_build_lexicon(by_language, lexicon_size), *weights
    )

    grad_sq_sums = [np.full_like(weight, 1e-2) for weight in weights]
    nonempty_langs = [
        lang_id for lang_id, examples in enumerate(by_language) if len(examples.words)
    ]
    for _ in range(steps if len(nonempty_langs) > 1 else 0):
        run_langs = rng.choice(
            nonempty_langs, max(_WORDS_PER_STEP // mean_run_length, len(nonempty_langs))
        )
        features = WordFeatures(
            [
                by_language[lang_id].passage(rng.geometric(1 / mean_run_length), rng)
                for lang_id in run_langs
            ],
            codes,
        )
        gradients = _gradients(model, features, run_langs[features.words.owners])
        rates = (_LEARNING_RATE, _LEARNING_RATE, _TRANSITION_RATE)
        for weight, grad_sq_sum, gradient, rate in zip(
            weights, grad_sq_sums, gradients, rates, strict=True
        ):
            grad_sq_sum += gradient**2
            weight += rate * gradient / np.sqrt(grad_sq_sum)
    return model


def _drop_mark_only_runs(runs: Runs, letters: np.ndarray, offsets: np.ndarray) -> Runs:
    """Drop runs that contain only combining marks, such as the variation selector after an emoji."""
    candidates = np.flatnonzero(letters[runs.starts] >= _COMBINING_MARK_BIT)
    lengths = runs.ends[candidates] - runs.starts[candidates]
    letter_counts = sum_segments(
        letters[concat_ranges(runs.starts[candidates], lengths)] < _COMBINING_MARK_BIT,
        np.cumsum([0, *lengths]),
    )
    starts, ends = (
        np.delete(bounds, candidates[letter_counts == 0])
        for bounds in (runs.starts, runs.ends)
    )
    return Runs(starts, ends, np.searchsorted(starts, offsets))


def _slots(values: np.ndarray, feature_type: int) -> np.ndarray:
    hashes = (values * GOLDEN_RATIO + np.uint64(feature_type)) * GOLDEN_RATIO
    return (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)


def _build_lexicon(
    by_language: Sequence[Words], size: int
) -> tuple[np.ndarray, np.ndarray]:
    top_words = [
        words.hashes[np.argsort(-np.bincount(words.spelling_of), kind="stable")[:size]]
        for words in by_language
    ]
    lexicon = np.unique(np.concatenate([np.zeros(1, np.uint64), *top_words]))
    membership = np.array([np.isin(lexicon, words) for words in top_words], np.float32)
    return lexicon, membership.reshape(len(top_words), len(lexicon)).T


def _gradients(
    model: LanguageTagger, features: WordFeatures, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return observed minus expected counts for hashed features, lexicon features and transitions.

    All words are treated as a single sequence.
    """
    sequence = features.spelling_of
    posterior = forward_backward(
        model.scores(features)[sequence],
        model.transitions,
        np.arange(len(sequence)) == 0,
    )
    observed = np.eye(len(model.languages), dtype=np.float32)[labels]
    residuals = _sum_rows(
        observed - posterior.marginals(), sequence, len(features.hashes)
    )

    char_residuals = np.repeat(residuals, features.spaced_lengths, axis=0)
    rows = np.concatenate(
        [char_residuals] * len(features.gram_slots)
        + [residuals] * len(features.word_slots)
    )
    slots = np.concatenate(features.gram_slots + features.word_slots)
    return (
        _sum_rows(rows, slots, len(model.feature_weights)),
        model.in_lexicon(features).T @ residuals,
        observed[:-1].T @ observed[1:] - posterior.expected_transitions(),
    )


def _sum_rows(rows: np.ndarray, group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T],
        axis=1,
        dtype=np.float32,
    )
