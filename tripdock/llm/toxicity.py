"""Toxicity classification using a support vector machine with a subsequence string kernel.

A single insult makes a sentence or document toxic regardless of its length, so each text is treated
as a bag of words and scored by its two highest-scoring words. Labels apply to texts, not words, so
training alternates between attributing each toxic label to the text's top words and refitting
(MI-SVM, Andrews et al., 2002). The kernel is approximated using Nyström landmarks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripdock.llm.subsequences import NystromMap, SubsequenceKernel
from tripdock.llm.texts import (
    TextBatch,
    WordBatch,
    build_char_class_table,
    group_maxima,
    counts_to_offsets,
    offsets_to_group_ids,
    offsets_to_positions,
    sanitize_utf8,
)
from tripdock.llm.training import TrainingSample, minimise, sigmoid

_SPACE, _LETTER, _OTHER = range(3)
_CLASSES = build_char_class_table(
    lambda character, category: (
        _SPACE if character.isspace() else _LETTER if category[0] in "LMN" else _OTHER
    )
)
_WORD_MASK = 0xFFFFFFFF
_STEM_LETTERS = 5
# A word this many times more likely in toxic texts stays a candidate despite some label noise.
_CANDIDATE_RATIO = 20
_EXPLAINED_THRESHOLD = 0.4
_MAX_ATTRIBUTIONS_PER_TEXT = 5
_NEGATIVES_PER_PASS = 1500
# Scoring batch size. Each distinct word is scored once per batch.
_SHARED_BYTES = 16 << 20


class ToxicityModel(NamedTuple):
    """An SVM stored as per-subsequence weights and a bias, with logistic margin calibration."""

    kernel: SubsequenceKernel
    table: np.ndarray | None
    bias: float
    curve: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic, or 0 if it is null or has no words.

        Case and punctuation within a word are ignored, and spaced-out letters are merged into a
        word. Rows are scored independently, in a single pass with no shuffle.
        """

        @F.arrow_udf("double")
        def toxicity(strings: pa.Array) -> pa.Array:
            return pa.array(self.score_texts(TextBatch.of(strings)))

        return toxicity(sanitize_utf8(text))

    def score_texts(self, texts: TextBatch) -> np.ndarray:
        scores = np.zeros(len(texts))
        for rows, batch in texts.slices(_SHARED_BYTES):
            bags = _BagsOfWords.of(batch)
            features = bags.evidence(self.margins(bags.vocabulary))
            scores[rows][np.diff(bags.offsets) > 0] = sigmoid(features @ self.curve)
        return scores

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return the SVM margin of each lowercase word. A positive margin means toxic."""
        if self.table is None:
            return np.zeros(len(words))
        spellings, offsets = self.kernel.spell(words)
        scores = self.kernel.apply(self.table, spellings, self.kernel.norms(spellings))
        return group_maxima(scores, offsets) + self.bias


def fit_toxicity_model(
    sample: TrainingSample,
    *,
    landmarks: int = 768,
    decay: float = 0.6,
    penalty: float = 0.1,
    passes: int = 4,
) -> ToxicityModel:
    """Fit the SVM to sentences or longer texts labelled toxic (1) or clean (0).

    Each pass adds the previous pass's highest-scoring clean words as hard negatives. The landmarks
    are the words with the most attribution and the hardest negatives. If the sample lacks either
    label, every text with words is scored with the sample's smoothed fraction of toxic texts.
    """
    bags = _BagsOfWords.of(sample.texts)
    kernel = SubsequenceKernel(bags.vocabulary, decay)
    is_candidate, is_significant, initial_scores = _score_candidate_words(
        bags, sample.labels
    )
    if is_candidate.all() or not is_candidate.any():
        odds = (sample.labels.sum() + 1) / ((~sample.labels).sum() + 1)
        return ToxicityModel(kernel, None, 0.0, np.array([0, 0, np.log(odds)]))

    spellings, offsets = kernel.spell(bags.vocabulary)
    norms = kernel.norms(spellings)
    word_ids = offsets_to_group_ids(offsets)
    text_ids = offsets_to_group_ids(bags.offsets)
    candidates = np.flatnonzero(sample.labels[text_ids] & is_candidate[bags.words])
    clean_rows = np.flatnonzero(~is_candidate[word_ids])
    negatives = _top_k(
        clean_rows, np.bincount(bags.words)[word_ids], _NEGATIVES_PER_PASS
    )
    margins = initial_scores[word_ids]
    is_confident = is_significant[word_ids]
    for _ in range(passes):
        rows = _group_argmax(margins, offsets)[bags.words[candidates]]
        attribution = _attribute_toxicity(
            text_ids[candidates], rows, margins, is_confident
        )
        positives = np.flatnonzero(attribution)
        negatives = np.union1d(
            negatives, _top_k(clean_rows, margins, _NEGATIVES_PER_PASS)
        )
        selected = _top_k(positives, attribution, landmarks // 2)
        selected = np.union1d(
            selected, _top_k(negatives, margins, landmarks - len(selected))
        )
        nystrom = NystromMap(kernel, spellings.take(selected))
        weights, bias = _fit_svm(
            nystrom.coordinates(spellings.take(np.r_[positives, negatives])),
            np.r_[np.ones(len(positives)), -np.ones(len(negatives))],
            np.r_[
                np.minimum(attribution, np.sqrt(attribution))[positives],
                np.ones(len(negatives)),
            ],
            penalty,
        )
        weight_table = nystrom.as_table(weights)
        margins = kernel.apply(weight_table, spellings, norms) + bias
        is_confident = is_significant[word_ids] | (margins > 0)

    features = bags.evidence(group_maxima(margins, offsets))
    calibration = _fit_platt_scaling(features, sample.labels[np.diff(bags.offsets) > 0])
    return ToxicityModel(kernel, weight_table, bias, calibration)


class _BagsOfWords(NamedTuple):
    """The distinct words of each text, encoded as indices into a shared vocabulary."""

    words: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: TextBatch) -> _BagsOfWords:
        pairs = [np.zeros(0, np.int64)]
        vocabularies = [pa.array([], pa.large_string())]
        code_offset = 0
        for rows, batch in texts.slices():
            words = _tokenize(batch)
            codes, cased = words.dictionary()
            lowercased = pc.utf8_lower(cased).dictionary_encode()
            codes = lowercased.indices.to_numpy()[codes] + code_offset
            pairs.append(
                pd.unique(
                    (offsets_to_group_ids(words.offsets) + rows.start << 32) + codes
                )
            )
            vocabularies.append(lowercased.dictionary)
            code_offset += len(lowercased.dictionary)
        pairs = np.concatenate(pairs)
        merged = pa.concat_arrays(vocabularies).dictionary_encode()
        offsets = counts_to_offsets(np.bincount(pairs >> 32, minlength=len(texts)))
        return cls(
            merged.indices.to_numpy()[pairs & _WORD_MASK], offsets, merged.dictionary
        )

    def holders(
        self, labels: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the document frequency of each word's group in toxic and in clean texts."""
        pairs = np.sort((offsets_to_group_ids(self.offsets) << 32) + groups[self.words])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return tuple(
            np.bincount(pairs[mask[pairs >> 32]] & _WORD_MASK, minlength=len(groups))[
                groups
            ]
            for mask in (labels, ~labels)
        )

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibration features of each text that has words.

        They are the highest margin, the second highest clipped to [0, 1], and an intercept term.
        """
        margins = margins[self.words]
        top_indices = _group_argmax(margins, self.offsets)
        highest, margins[top_indices] = margins[top_indices], 0
        second_highest = group_maxima(margins, self.offsets)[
            np.diff(self.offsets) > 0
        ].clip(0, 1)
        return np.column_stack([highest, second_highest, np.ones(len(highest))])


def _tokenize(texts: TextBatch) -> WordBatch:
    """Split into words, stripping punctuation and merging runs of 3+ single-character words."""
    classes = texts.classes(_CLASSES)
    keep_mask = classes != _OTHER
    texts = texts.keeping(keep_mask)
    classes = classes[keep_mask]
    words = texts.words(classes)
    is_single = pc.utf8_length(words.strings).to_numpy() == 1
    triple_starts = np.flatnonzero(
        is_single[:-2] & is_single[1:-1] & is_single[2:] & (words.room()[:-2] > 2)
    )
    merge_indices = np.union1d(triple_starts, triple_starts + 1)
    tokens = TextBatch.of(words.strings)
    is_start = np.ones(len(tokens.offsets), bool)
    is_start[merge_indices + 1] = False
    return WordBatch(
        TextBatch(tokens.data, tokens.offsets[is_start]).to_arrow(),
        words.starts[is_start[:-1]],
        words.ends[is_start[1:]],
        words.offsets - np.searchsorted(merge_indices, words.offsets),
    )


def _score_candidate_words(
    bags: _BagsOfWords, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's candidate flag, significance flag and score from document frequencies.

    A word is significant if it or its stem is more concentrated in toxic texts than any word would
    be by chance, unless each of its texts is explained by a much higher-scoring word.
    """
    vocab_size = len(bags.vocabulary)
    stems = pc.utf8_slice_codeunits(
        bags.vocabulary, 0, _STEM_LETTERS
    ).dictionary_encode()
    base_rate = (np.diff(bags.offsets)[labels].sum() + 1) / (len(bags.words) + 2)
    scores = []
    for groups in (np.arange(vocab_size), stems.indices.to_numpy()):
        toxic, clean = bags.holders(labels, groups)
        is_candidate = toxic / base_rate > _CANDIDATE_RATIO * clean / (1 - base_rate)
        scores.append(
            is_candidate * toxic * np.log((toxic / (toxic + clean) / base_rate).clip(1))
        )
    best_scores = np.maximum(*scores)
    token_scores = scores[0][bags.words]
    text_maxima = group_maxima(token_scores, bags.offsets)[
        offsets_to_group_ids(bags.offsets)
    ]
    is_salient = (
        np.bincount(
            bags.words, token_scores >= _EXPLAINED_THRESHOLD * text_maxima, vocab_size
        )
        > 0
    )
    return (
        scores[0] > 0,
        is_salient & (best_scores > np.log1p(vocab_size)),
        scores[0] + np.log1p(scores[1]),
    )


def _attribute_toxicity(
    text_ids: np.ndarray, rows: np.ndarray, scores: np.ndarray, is_confident: np.ndarray
) -> np.ndarray:
    """Return each row's total attribution from the toxic texts in which it is a candidate.

    A text gives full weight to its top few high-confidence candidates. If it has none, it falls
    back to its top candidate, weighted by the inverse square of its number of candidates.
    """
    order = np.lexsort((-scores[rows], ~is_confident[rows], text_ids))
    candidate_counts = np.bincount(text_ids)
    rows = rows[order]
    ranks = offsets_to_positions(counts_to_offsets(candidate_counts))
    fallback_weights = (ranks == 0) / candidate_counts[text_ids] ** 2
    weights = np.where(
        is_confident[rows], ranks < _MAX_ATTRIBUTIONS_PER_TEXT, fallback_weights
    )
    return np.bincount(rows, weights, len(scores))


def _top_k(rows: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    return rows[np.argsort(-values[rows], kind="stable")[:k]]


def _group_argmax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index in ``values`` of the first maximum of each non-empty group."""
    group_ids = offsets_to_group_ids(offsets)
    max_indices = np.flatnonzero(values == group_maxima(values, offsets)[group_ids])
    return max_indices[np.diff(group_ids[max_indices], prepend=-1) > 0]


def _fit_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a soft-margin linear SVM with squared hinge loss and return its weights and bias."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        slack = (1 - labels * (features @ weights.astype(np.float32) + bias)).clip(0)
        residuals = (2 * sample_weights * slack * labels).astype(np.float32)
        gradient = np.append(penalty * weights - residuals @ features, -residuals.sum())
        return sample_weights @ slack**2 + penalty * (weights @ weights) / 2, gradient

    params = minimise(objective, features.shape[1] + 1)
    return params[:-1], params[-1]


def _fit_platt_scaling(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling coefficients with smoothed targets and balanced class weights.

    Training lowers the margins of the sample's own clean words, so in-sample data overstates the
    toxicity of negative margins. The intercept is therefore constrained to be non-positive, and
    the slopes to be non-negative.
    """
    num_toxic = labels.sum()
    num_clean = (~labels).sum()
    targets = np.where(labels, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    sample_weights = np.where(labels, num_clean / num_toxic, 1)

    def objective(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ (coefs * is_active)
        loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return loss, sample_weights * (sigmoid(logits) - targets) @ features * is_active

    signs = np.array([1, 1, -1])
    is_active = np.ones(3, bool)
    while len(
        violations := np.flatnonzero((coefs := minimise(objective, 3)) * signs < 0)
    ):
        is_active[violations[-1]] = False
    return coefs
