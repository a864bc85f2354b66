"""Toxicity of texts by a weighted lexicon.

Texts are lower-cased, letters that look alike and digits that stand for letters are folded together, and an
Aho-Corasick automaton finds all terms of the lexicon in one pass. The weights found, less those inside exception
phrases, are normalised by length and turned into a probability. Terms, weights, exceptions and the last step are
learned from labelled texts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.llm.labels import held_out, labelled_sample
from safra.llm.tasks import map_batches

# Cyrillic and Greek letters that look like Latin ones, then digits and signs used for letters. i, l and 1 count as one.
LOOKALIKES = str.maketrans("авеѕіјкмнорстухѵԁαβεικνορτυχ013457@$|l", "abesijkmhopctyxvdabeiknoptyxoieastasii")
SHORTEST = 4
LONGEST = 10
# A term must occur in this share of the toxic texts, and in at least four; cross-validation chooses.
LEAST_TEXTS = (0.01, 0.02, 0.05)
# How much likelier a term must be in toxic texts, and an exception phrase in clean ones.
LIKELIER = 20
FOLDS = 3
# Labelled texts that terms and weights are learned from, at most.
SAMPLE = 6_000


def fold(text: str) -> str:
    return text.lower().translate(LOOKALIKES)


@dataclass
class Lexicon:
    """Weights of terms (beginnings of words), and the density at which a text is toxic with a chance of 0.7."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    limit: float = 0.5

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            within = sum(w for t, w in self.weights.items() if f" {t}" in f" {phrase}")
            found.add_word(phrase, (len(phrase), -within))
        found.make_automaton()
        return found


def density(text: str | None, automaton) -> float:
    """Weights of the terms that begin a word, summed and divided by the root of the number of words."""
    folded, total = fold(text or ""), 0.0
    if not automaton:
        return total
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if not start or not folded[start - 1].isalnum():
            total += weight
    return max(total, 0.0) / (folded.count(" ") + folded.count("\n") + 1) ** 0.5


def _terms(text: str | None) -> set[str]:
    words = {"".join(filter(str.isalnum, w)) for w in set(fold(text or "").split())}
    return {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def learn_terms(terms: list[set[str]], toxic: np.ndarray, least: float) -> dict[str, float]:
    """Beginnings of words that nearly only toxic texts have, weighted by how much likelier they are there."""
    bad = Counter(t for found, label in zip(terms, toxic, strict=True) if label for t in found)
    n_bad, n_clean = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    often = {t: n for t, n in bad.items() if n >= max(4, least * n_bad)}
    clean = Counter(t for found, label in zip(terms, toxic, strict=True) if not label for t in found & often.keys())
    chosen: dict[str, float] = {}
    for term in sorted(often, key=lambda t: (len(t), t)):  # a shorter term covers the longer ones that begin with it
        ratio = (often[term] + 0.5) / n_bad / ((clean[term] + 0.5) / n_clean)
        if ratio >= LIKELIER and not any(term[:n] in chosen for n in range(SHORTEST, len(term))):
            chosen[term] = log(ratio)
    return chosen


def learn_exceptions(texts: list[str | None], toxic: np.ndarray, weights: dict[str, float]) -> tuple[str, ...]:
    """Pairs of words with a term in them that nearly only clean ones of these texts have, in at least four of them."""
    uses = {True: Counter(), False: Counter()}
    for text, label in zip(texts, toxic, strict=True):
        words = fold(text or "").split()
        at = [n for n, w in enumerate(words) if any(w[:k] in weights for k in range(SHORTEST, min(len(w), LONGEST) + 1))]
        uses[bool(label)].update({f"{words[k]} {words[k + 1]}" for n in at for k in (n - 1, n) if 0 <= k < len(words) - 1})
    share = max(1, int(toxic.sum())) / max(1, int((~toxic).sum()))
    return tuple(p for p, n in sorted(uses[False].items()) if n >= 4 and (n + 0.5) * share >= LIKELIER * (uses[True][p] + 0.5))


def _limit(densities: np.ndarray, toxic: np.ndarray) -> float | None:
    """The density that tells the texts apart with the fewest errors, and of equal ones that with the widest gap around it."""
    order = np.argsort(densities)
    levels, labels = np.concatenate([[0.0], densities[order]]), toxic[order]
    errors = np.concatenate([[0], np.cumsum(labels)]) + np.concatenate([np.cumsum(~labels[::-1])[::-1], [0]])
    gaps = np.diff(levels, append=levels[-1])
    if labels.all() or not labels.any() or gaps.max() <= 0:
        return None
    best = max(np.flatnonzero(gaps > 0), key=lambda n: (-errors[n], gaps[n]))  # errors[n]: the n lowest texts count as clean
    return levels[best] + gaps[best] / 2


def learn(texts: list[str | None], toxic: list[int]) -> Lexicon:
    """A lexicon from labelled texts. What share of toxic texts a term must occur in is chosen by cross-validation.

    Without labels of both kinds there are no terms.
    """
    labels, uses = np.array(toxic, bool), Counter()
    for text in (t for t, label in zip(texts, toxic, strict=True) if label):
        uses.update(_terms(text))
    possible = {t for t, n in uses.items() if n >= 4}
    terms = [_terms(t) & possible for t in texts]
    lengths = np.array([len(t or "") for t in texts])
    fold_of = np.arange(len(texts)) % FOLDS

    def errors(least: float) -> int:
        wrong = 0
        for n in range(FOLDS):
            known = fold_of != n
            weights = learn_terms([t for t, k in zip(terms, known, strict=True) if k], labels[known], least)
            total = np.array([sum(map(weights.get, weights.keys() & t)) for t in terms]) / (lengths + 1) ** 0.5
            limit = _limit(total[known], labels[known]) or 0.5
            wrong += int(((total >= limit) != labels)[~known].sum())
        return wrong

    weights = learn_terms(terms, labels, min(LEAST_TEXTS, key=errors))
    some = [n for n, found in enumerate(terms) if not weights.keys().isdisjoint(found)]
    lexicon = Lexicon(weights, learn_exceptions([texts[n] for n in some], labels[some], weights))
    automaton, densities = lexicon.automaton(), np.zeros(len(texts))
    densities[some] = [density(texts[n], automaton) for n in some]
    lexicon.limit = _limit(densities, labels) or lexicon.limit
    return lexicon


def _scorer(lexicon: Lexicon):
    def score(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            found = np.array([density(t, automaton) for t in batch["text"].to_pylist()])
            scores = 1 / (1 + np.exp(-4 * (found / lexicon.limit - 1)) * 3 / 7)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return score


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The chance that each whole text is toxic: `doc_id, score`, a row for each row of `documents`.

    Null and empty texts get the lowest score. Columns other than `doc_id` and `text` are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), _scorer(lexicon), f"doc_id {kind}, score double")


def query_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all `documents` with a lexicon learned from the `toxic` labels that are not held out."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    lexicon = learn(*labelled_sample(documents, labels, "toxic", SAMPLE))
    return score_toxicity(documents, lexicon).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
