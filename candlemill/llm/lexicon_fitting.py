"""Fit a toxicity lexicon to labelled documents in any language."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.sampling import SampleLimit, sample_by_label
from candlemill.llm.toxicity import Lexicon, LexiconMatcher

# The precision in flagging toxic documents that a term needs to be added to the lexicon.
MIN_PRECISION = 0.7

_STEM_LENGTHS = range(4, 10)

# How far a new term's log-likelihood ratio must exceed the multiple-testing threshold.
_EVIDENCE_MARGIN = 1.0


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    limit: SampleLimit = SampleLimit(texts=6_000, text_bytes=16 * 2**20),
) -> Lexicon:
    """Fit a lexicon on a sample of ``docs(doc_id, text)`` capped at ``limit``.

    In ``labels(doc_id, label)``, 1 is toxic and 0 is clean; other labels are ignored. Words and
    stems are added until they cover the toxic texts, each term is weighted by its precision, and
    the midpoint is chosen to minimize classification errors. Returns ``base_lexicon`` unchanged
    unless the sample contains both classes.
    """
    binary_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    sample = sample_by_label(docs, binary_labels, limit)
    if len(sample) < 2:
        return base_lexicon
    matcher = LexiconMatcher(base_lexicon)
    clean, toxic = (
        [matcher.fold(text) for text in sample[label].texts] for label in (0, 1)
    )
    clean_weight = sample[0].weight / sample[1].weight

    def estimate_precision(term: str, prior: float) -> float:
        pattern = matcher.pattern(term)
        term_matcher = LexiconMatcher(replace(base_lexicon, terms={term: 1.0}))
        true_pos, false_pos = (
            sum(pattern in text and term_matcher.density(text) > 0 for text in texts)
            for texts in (toxic, clean)
        )
        return (true_pos + prior) / (true_pos + clean_weight * false_pos + 1)

    unmatched = [text for text in toxic if not matcher.density(text)]
    priors = dict.fromkeys(_select_terms(unmatched, clean, clean_weight), 0.0) | dict(
        base_lexicon.terms
    )
    weighted = replace(
        base_lexicon,
        terms={term: estimate_precision(term, priors[term]) for term in priors},
    )
    return replace(
        weighted, midpoint=_fit_midpoint(weighted, toxic, clean, clean_weight)
    )


def _select_terms(
    toxic: list[str], clean: list[str], clean_weight: float
) -> Iterator[str]:
    """Greedily select terms by log-likelihood ratio on the toxic texts that are still unmatched.

    Matched texts are removed after each selection, so the other words of a heavily duplicated toxic
    text are not mistaken for toxic terms.
    """
    if not toxic:
        return
    term_to_id: dict[str, int] = {}
    doc_terms = [
        np.array(
            [term_to_id.setdefault(term, len(term_to_id)) for term in sorted(terms)],
            np.int32,
        )
        for terms in map(_extract_candidate_terms, toxic)
    ]
    false_pos = np.zeros(len(term_to_id))
    clean_term_count = 0
    for terms in map(_extract_candidate_terms, clean):
        false_pos[[term_to_id[term] for term in terms if term in term_to_id]] += 1
        clean_term_count += len(terms)

    vocabulary = list(term_to_id)
    terms = np.concatenate(doc_terms)
    doc_idx = np.repeat(
        np.arange(len(doc_terms), dtype=np.int32), list(map(len, doc_terms))
    )
    while len(terms):
        true_pos = np.bincount(terms, minlength=len(vocabulary))
        base_rate = len(terms) / (len(terms) + clean_term_count + 1)
        eligible = np.flatnonzero(
            true_pos > MIN_PRECISION * (true_pos + clean_weight * false_pos)
        )
        if not len(eligible):
            return
        scores = _log_likelihood_ratio(
            true_pos[eligible], false_pos[eligible], base_rate
        )
        best = eligible[scores.argmax()]
        num_comparisons = np.count_nonzero(
            true_pos + false_pos >= true_pos[best] + false_pos[best]
        )
        if scores.max() < np.log(num_comparisons) + _EVIDENCE_MARGIN:
            return
        yield vocabulary[best]
        is_unmatched = ~np.isin(doc_idx, doc_idx[terms == best])
        terms, doc_idx = terms[is_unmatched], doc_idx[is_unmatched]


def _extract_candidate_terms(folded: str) -> set[str]:
    words = set(folded.split())
    return words | {
        word[:n] + "*" for n in _STEM_LENGTHS for word in words if len(word) >= n
    }


def _log_likelihood_ratio(
    true_pos: np.ndarray, false_pos: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each term's observed toxic rate against ``base_rate``.

    Terms at or below the base rate score 0.
    """
    toxic_rate = true_pos / (true_pos + false_pos)
    clean_rate = np.maximum(1 - toxic_rate, 1e-12)
    ratio = true_pos * np.log(toxic_rate / base_rate) + false_pos * np.log(
        clean_rate / (1 - base_rate)
    )
    return np.where(toxic_rate > base_rate, ratio, 0.0)


def _fit_midpoint(
    lexicon: Lexicon, toxic: list[str], clean: list[str], clean_weight: float
) -> float:
    """Return the threshold between observed densities with the lowest weighted error count."""
    matcher = LexiconMatcher(lexicon)
    toxic_densities = np.sort([matcher.density(text) for text in toxic])
    clean_densities = np.sort([matcher.density(text) for text in clean])
    observed = np.unique(np.concatenate([[0.0], toxic_densities, clean_densities]))
    thresholds = (observed[:-1] + observed[1:]) / 2
    if not len(thresholds):
        return lexicon.midpoint
    false_neg = np.searchsorted(toxic_densities, thresholds)
    false_pos = len(clean) - np.searchsorted(clean_densities, thresholds)
    return float(thresholds[np.argmin(false_neg + clean_weight * false_pos)])
