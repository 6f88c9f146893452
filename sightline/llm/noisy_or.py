"""A sentence classifier trained on document-level labels.

Each sentence gets a logistic score from its words or their stems, rescaled to 0 when it has no known terms. Scores are
combined with a noisy-OR (Maron and Lozano-Pérez, 1998): a document is positive unless all its sentences are negative.
Weights are sparse and non-negative, so harmless words can't cancel out an insult.

Known terms never explain all labels, so each document also has a small baseline probability, the leak (Henrion, 1989).
The document score is ``1 - (1 - leak) * prod(1 - sentence score)`` in both training and inference, at any length.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sightline.functions.text import split_words
from sightline.llm.arrays import build_string_array, unpack_strings

STEM_LENGTHS = (7, 6, 5, 4)
SENTENCE_TERMINATORS = b".!?"
# Baseline log-odds of a sentence, before its term weights are added.
BIAS = -6.0

# Initial values for gradient descent: the leak, and the weight of statistically significant terms.
INITIAL_LEAK = 0.02
TRUSTED_INITIAL_WEIGHT = 3.0
NUM_ITERATIONS = 200
LEARNING_RATE = 0.3


class Sentences(NamedTuple):
    """The sentences of a batch of texts, covering them without gaps, and the source text index of each sentence."""

    texts: pa.Array
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts into sentences at newlines and at whitespace following ``.``, ``!`` or ``?``."""
        data, text_offsets = unpack_strings(texts)
        spaces = np.flatnonzero(data[1:] <= ord(" ")) + 1
        ends = (
            spaces[
                (data[spaces] == ord("\n"))
                | np.isin(data[spaces - 1], list(SENTENCE_TERMINATORS))
            ]
            + 1
        )
        offsets = np.union1d(ends, text_offsets)
        return cls(
            build_string_array(data, offsets),
            np.searchsorted(text_offsets, offsets[:-1], "right") - 1,
        )


@dataclass(frozen=True)
class NoisyOrModel:
    """A fitted model: ``leak`` is the score of a document with no known terms; ``weights`` add to sentence log-odds.

    Stems end in ``*``. Terms are ordered by strength of evidence, and each word maps to the first term it matches.
    """

    leak: float
    weights: dict[str, float]

    def sentence_hazards(self, sentences: pa.Array) -> np.ndarray:
        """Return each sentence's hazard, ``-log(1 - score)``, which is additive under the noisy-OR."""
        words, sentence_indices = split_words(sentences)
        term_indices = _find_first_matches(
            words.dictionary, pa.array(list(self.weights), pa.string())
        )
        word_weights = np.array([*self.weights.values(), 0])[term_indices]
        return _hazards(
            np.bincount(
                sentence_indices, word_weights[words.indices.to_numpy()], len(sentences)
            )
        )

    def document_scores(
        self, hazards: np.ndarray, doc_indices: np.ndarray, num_docs: int
    ) -> np.ndarray:
        return 0.0 - np.expm1(
            np.log1p(-self.leak) - np.bincount(doc_indices, hazards, num_docs)
        )


def count_terms(texts: pa.Array, is_positive: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield each ``term``, its ``kind`` (0 for a word) and its document frequency in positive and negative texts."""
    words, rows = split_words(texts)
    word_docs, word_ids = _distinct_pairs(rows, words.indices.to_numpy())
    for kind, terms in enumerate(_iter_words_and_stems(words.dictionary)):
        encoded = terms.dictionary_encode(null_encoding="encode")
        term_docs, term_ids = _distinct_pairs(
            word_docs, encoded.indices.to_numpy()[word_ids]
        )
        label_masks = is_positive[term_docs], ~is_positive[term_docs]
        hits, misses = (
            np.bincount(term_ids[mask], minlength=len(encoded.dictionary))
            for mask in label_masks
        )
        counts = {
            "term": encoded.dictionary,
            "kind": np.full(len(hits), kind),
            "hits": hits,
            "misses": misses,
        }
        yield pa.record_batch(counts).drop_null()


def find_term_occurrences(texts: pa.Array, terms: pa.Array) -> dict[str, pa.Array]:
    """Return per-text lists of the sentence index (``sentences``) and term index (``terms``) of each term match."""
    sentences, doc_indices = Sentences.of(texts)
    words, rows = split_words(sentences)
    matches = _find_first_matches(words.dictionary, terms)[words.indices.to_numpy()]
    rows = rows[matches < len(terms)]
    matches = matches[matches < len(terms)]
    first_sentences = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    offsets = np.searchsorted(rows, first_sentences).astype(np.int32)
    return {
        "sentences": pa.ListArray.from_arrays(
            offsets, np.int32(rows - first_sentences[doc_indices[rows]])
        ),
        "terms": pa.ListArray.from_arrays(offsets, np.int32(matches)),
    }


def fit_noisy_or(
    examples: pa.Table, terms: pa.Array, penalty_factors: np.ndarray, penalty: float
) -> NoisyOrModel:
    """Minimise document log loss on ``find_term_occurrences`` output with ``positive`` and ``importance`` columns.

    Each weight's L1 penalty is ``penalty`` times its penalty factor, the term's uncertainty from 0 to 1. This stops
    spurious terms from displacing predictive ones, while an insult keeps its weight even if it always co-occurs with
    another.
    """
    is_positive, sample_weights = (
        examples[name].to_numpy() for name in ("positive", "importance")
    )
    entry_terms, entry_sentences = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "sentences")
    )
    entry_documents = np.repeat(
        np.arange(len(examples)), pc.list_value_length(examples["terms"]).to_numpy()
    )
    sentence_keys, entry_rows = np.unique(
        entry_documents << 32 | entry_sentences, return_inverse=True
    )
    doc_indices = sentence_keys >> 32

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        """Return the loss gradient with respect to each weight, followed by the leak's log-odds."""
        sums = np.bincount(entry_rows, params[entry_terms], len(doc_indices))
        doc_hazards = np.logaddexp(0, params[-1]) + np.bincount(
            doc_indices, _hazards(sums), len(examples)
        )
        doc_grad = sample_weights * np.where(
            is_positive, -1 / np.expm1(np.clip(doc_hazards, 1e-12, 50)), 1
        )
        weight_grad = np.bincount(
            entry_terms,
            (doc_grad[doc_indices] * _sigmoid(BIAS + sums))[entry_rows],
            len(terms),
        )
        return np.append(
            weight_grad + penalty * penalty_factors,
            doc_grad.sum() * _sigmoid(params[-1]),
        )

    trusted = (penalty_factors < 1) & (
        np.bincount(entry_terms, minlength=len(terms)) > 0
    )
    *weights, leak_logit = _run_adam(
        compute_gradient,
        np.append(TRUSTED_INITIAL_WEIGHT * trusted, np.log(INITIAL_LEAK)),
    ).tolist()
    term_weights = {
        term: weight
        for term, weight in zip(terms.to_pylist(), weights, strict=True)
        if weight
    }
    return NoisyOrModel(float(_sigmoid(leak_logit)), term_weights)


def _hazards(weight_sums: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, BIAS + weight_sums) - np.logaddexp(0, BIAS)


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _run_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], params: np.ndarray
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with learning rate decay, keeping all but the last parameter non-negative."""
    grad_avg = np.zeros_like(params)
    grad_sq_avg = np.zeros_like(params)
    for step in range(1, NUM_ITERATIONS + 1):
        grad = gradient_fn(params)
        grad_avg += (grad - grad_avg) / min(step, 5)
        grad_sq_avg += (grad**2 - grad_sq_avg) / min(step, 20)
        params = params - LEARNING_RATE * min(
            1, 2 - 2 * step / NUM_ITERATIONS
        ) * grad_avg / (np.sqrt(grad_sq_avg) + 1e-3)
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def _iter_words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems from longest to shortest. A stem is null if the word is too short."""
    yield words
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, length, 2**30, "*")
        yield pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _find_first_matches(words: pa.Array, vocab: pa.Array) -> np.ndarray:
    """Return the index of each word's first matching term in ``vocab``, or ``len(vocab)`` if there is none."""
    return np.minimum.reduce(
        [
            pc.index_in(terms, vocab).fill_null(len(vocab)).to_numpy()
            for terms in _iter_words_and_stems(words)
        ]
    )


def _distinct_pairs(
    doc_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(doc_indices << 32 | codes)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 2**32)
