"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of the characters inside words. All models
share sorted arrays of n-gram hashes, with one column per language, so that one binary search
answers for every language. A text is given to the language with the lowest cross-entropy per
character. It is rejected if its words are clearly nearer to what the model gives to other languages
than to what it gives to its own. The worst word doesn't count and few words prove little, so that a
short text with a long password in it still passes.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.common import held_out, kept, mixed, table, with_findings

ORDER = 4
#: Languages are learnt from about this many texts each, none longer than this.
TEXTS_PER_LANGUAGE, LEARNT_CHARS = 600, 20_000
UNKNOWN = "und"

LETTERS = re.compile(r"[^\W\d_]+")
#: Without the pieces of passwords, keys and addresses that have digits in them.
WHOLE_WORDS = re.compile(r"(?<!\w)[^\W\d_]+(?!\w)")
START, END = 2, 3
#: Probability of a character that no model has seen.
UNIFORM = 1 / 65_536
#: Standard errors by which the words of a rejected text must cost more than the limit.
ERRORS = 1.5
#: How sharply the score falls as another language comes close, per nat and character.
SHARPNESS = 8.0


def words_of(text: str) -> list[str]:
    """The lower-cased words of a text, or none if it has no letter."""
    words = LETTERS.findall(text.lower())
    return words if any(c.isalpha() for w in words for c in w) else []


def gram_hashes(words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Hashes of the n-grams that end at each predicted character, and of their contexts.

    Both lists go by n - 1. The last array tells how many characters each word predicts: its own
    and its end.
    """
    pad = chr(START) * (ORDER - 1)
    codes = np.frombuffer("".join(f"{pad}{w}{chr(END)}" for w in words).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(w) + 1 for w in words])
    ends = np.cumsum(sizes + ORDER - 1)
    predicted = np.ones(len(codes), bool)
    for i in range(ORDER - 1):
        predicted[ends - sizes - 1 - i] = False
    grams = [mixed(codes.astype(np.uint64) + np.uint64(1 << 40))]
    for n in range(1, ORDER):
        longer = grams[-1].copy()
        longer[n:] = mixed(longer[n:] ^ (codes[:-n].astype(np.uint64) + np.uint64((n + 1) << 40)))
        grams.append(longer)
    at = np.flatnonzero(predicted)
    contexts = [np.zeros(len(at), np.uint64)] + [g[at - 1] for g in grams[:-1]]
    return [g[at] for g in grams], contexts, sizes


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted ``keys``, and which of them are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """One language's model: per order, sorted n-gram hashes with their discounted share, and
    sorted context hashes with the weight that they leave to the next shorter order."""

    def __init__(self, words: Counter):
        grams, contexts, sizes = gram_hashes(list(words))
        weight = np.repeat(np.array(list(words.values()), float), sizes)
        self.orders = []
        seen = np.arange(len(weight))
        for n in reversed(range(ORDER)):
            # Below the top order a count is the number of different longer n-grams it ends.
            keys, first, inverse = np.unique(grams[n][seen], return_index=True, return_inverse=True)
            counts = np.bincount(inverse, weight[seen] if n == ORDER - 1 else None)
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            seen = seen[first]
            heads, inverse = np.unique(contexts[n][seen], return_inverse=True)
            total = np.bincount(inverse, counts)
            share = np.maximum(counts - discount, 0) / total[inverse]
            left = np.bincount(inverse, np.minimum(counts, discount)) / total
            self.orders.insert(0, (keys, share, heads, left))

    def probabilities(self, grams: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
        p = np.full(len(grams[0]), UNIFORM)
        for (keys, share, heads, left), gram, context in zip(self.orders, grams, contexts, strict=True):
            at, known = _find(heads, context)
            p = np.where(known, left[at] * p, p)
            at, known = _find(keys, gram)
            p += np.where(known, share[at], 0)
        return p


@dataclass
class LanguageModel:
    languages: list[str]
    models: list[KneserNey]
    keys: np.ndarray  # hashes of the longest n-grams that any language has
    costs: np.ndarray  # a row for each, with its cost in nats in every language
    limits: np.ndarray  # cross-entropy halfway between texts of the language and others

    @classmethod
    def fit(cls, texts: list[tuple[str, str]]) -> LanguageModel:
        """``texts``: (language, text). Every fifth text of a language sets its limit only."""
        counts: dict[str, Counter] = {}
        checks: dict[str, list[list[str]]] = {}
        seen: Counter = Counter()
        for language, text in texts:
            words = words_of(text)
            if not words:
                continue
            seen[language] += 1
            if seen[language] % 5:
                counts.setdefault(language, Counter()).update(words)
            else:
                checks.setdefault(language, []).append(words)
        languages = sorted(counts)
        models = [KneserNey(counts[x]) for x in languages]
        model = cls(languages, models, np.zeros(1, np.uint64), np.zeros((1, len(languages))), np.array([]))
        if languages:
            every = gram_hashes(list(set().union(*counts.values())))
            model.keys, first = np.unique(every[0][-1], return_index=True)
            model.costs = model._costs([g[first] for g in every[0]], [c[first] for c in every[1]])
        entropy = {x: np.array([model.entropy(w) for w in checks.get(x, [])]) for x in languages}
        entropy = {x: e for x, e in entropy.items() if len(e)}
        own = {i: np.median(entropy[x][:, i]) for i, x in enumerate(languages) if x in entropy}
        usual = np.mean(list(own.values())) if own else 0
        foreign = [[e[:, i] for x, e in entropy.items() if x != language] for i, language in enumerate(languages)]
        model.limits = np.array(
            [(own.get(i, usual) + np.median(np.concatenate(f))) / 2 if f else -np.log(UNIFORM) for i, f in enumerate(foreign)]
        )
        return model

    def _costs(self, grams: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
        return -np.log(np.stack([m.probabilities(grams, contexts) for m in self.models], axis=1))

    def word_costs(self, words: list[str]) -> np.ndarray:
        """A row per word: its cost in each language, then the number of characters predicted."""
        grams, contexts, sizes = gram_hashes(words)
        at, known = _find(self.keys, grams[-1])
        costs = self.costs[at]
        rare = np.flatnonzero(~known)
        if len(rare):
            costs[rare] = self._costs([g[rare] for g in grams], [c[rare] for c in contexts])
        starts = np.cumsum(sizes) - sizes
        return np.column_stack([np.add.reduceat(costs, starts), sizes])

    def entropy(self, words: list[str]) -> np.ndarray:
        total = self.word_costs(words).sum(axis=0)
        return total[:-1] / total[-1]

    def foreign(self, costs: np.ndarray, language: int) -> bool:
        """Whether words with these costs are clearly no text of the language, even without the worst."""
        above = costs[:, language] - self.limits[language] * costs[:, -1]
        others = np.delete(above, above.argmax())
        return bool(others.sum() > ERRORS * np.sqrt((others**2).sum()))


class Identifier:
    """Applies a model to whole texts; the first ``max_cached`` words keep their costs."""

    def __init__(self, model: LanguageModel, max_cached: int = 150_000):
        self.model, self._max_cached = model, max_cached
        self._at: dict[str, int] = {}
        self._costs = np.zeros((0, len(model.languages) + 1))

    def __call__(self, texts: list[str | None]) -> list[list]:
        """Per text: the language, a score from 0 to 1, the cross-entropy, and if it is rejected."""
        split = [words_of(t) if t else [] for t in texts]

        def costs_of(words: list[str]) -> np.ndarray:
            return costs[np.fromiter(map(at.__getitem__, words), np.int64, len(words))]

        at, kept = self._at, len(self._at)
        new = list(set().union(*split).difference(at))
        if new and self.model.languages:
            at.update(zip(new, range(kept, kept + len(new)), strict=True))
            costs = np.concatenate([self._costs, self.model.word_costs(new)])
        else:
            costs = self._costs
        out = []
        for text, words in zip(texts, split, strict=True):
            if not words or not self.model.languages:
                out.append((UNKNOWN, 0.0, None, True))
                continue
            total = costs_of(words).sum(axis=0)
            entropy = total[:-1] / total[-1]
            best = int(entropy.argmin())
            score = 1 / np.exp(SHARPNESS * (entropy[best] - entropy)).sum()
            rejected = entropy[best] > self.model.limits[best] and self.model.foreign(
                costs_of(WHOLE_WORDS.findall(text.lower()) or words), best
            )
            out.append((self.model.languages[best], score, entropy[best], bool(rejected)))
        if len(at) > self._max_cached:
            for word in new:
                at.pop(word, None)
        else:
            self._costs = costs
        return list(zip(*out, strict=True))


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Fit a model on a sample of texts with a known language, bounded by the constants above.

    Rows without text or language don't count. Without any rows left, every text is unknown.
    """
    usable = labelled.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).where(
        F.col("language").isNotNull() & F.length("text").between(1, LEARNT_CHARS)
    )
    totals = usable.groupBy("language").count()
    # The hash picks the same texts on every run.
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = usable.join(F.broadcast(totals), "language").where(chance < TEXTS_PER_LANGUAGE / F.col("count"))
    return LanguageModel.fit(sorted((r["language"], r["text"]) for r in sample.select("language", "text").collect()))


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``lang_pred``, ``score``, ``cross_entropy``
    and ``rejected``.

    Whole texts are scored. A text that is null or has no letter is ``und``, scores 0 and is
    rejected.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex
    fields = "lang_pred string, score double, cross_entropy double, rejected boolean"

    def prepare() -> Identifier:
        return kept("language", key, lambda: Identifier(shared.value))

    return with_findings(docs, text_column, prepare, fields)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, from models that never saw the held-out fifth."""
    docs = table(spark, source_dir, "documents")
    model = learn_languages(docs.where(~held_out("doc_id")))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected"
    )
