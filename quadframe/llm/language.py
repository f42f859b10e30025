"""Languages of texts, word by word, with a linear-chain conditional random field.

Each word has features: its letters, pairs and triples of letters, its first
and last letters, and its entry in a lexicon of frequent words. Learned
transitions tie the labels of neighbouring words together, so that stray words
follow their surroundings while real switches of language stand. The
forward-backward algorithm gives each word's probabilities, and a text's
language is the one with the highest mean.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadframe.llm.common import blocks
from quadframe.llm.fingerprints import mix

UNKNOWN = "und"
#: Characters of labelled texts that training reads of each language, on average,
#: and of all languages together.
CHARS_PER_LANGUAGE, CHARS_IN_ALL = 800_000, 16_000_000
LEXICON_WORDS = 4000
FEATURES = 1 << 16
EPOCHS = 4
#: Words of a training sequence, and of a stretch in one language there.
SEQUENCE, STRETCH = 128, 32
#: Words that forward and backward passes take in one step.
SEGMENT = 64
#: Languages up to which a segment's transfer matrix costs less than a walk through its words.
FEW_LANGUAGES = 16
#: Characters tagged at once; fewer with more languages, as each word has a number for each.
BLOCK_CHARS = 1 << 19


@dataclass
class Words:
    """The words of several texts as numbers: ``owner`` of each word, ``start``
    of its letters, and feature places by letter and by word."""

    owner: np.ndarray
    start: np.ndarray
    by_letter: np.ndarray
    by_word: np.ndarray
    key: np.ndarray


def read_words(texts: list[str]) -> Words:
    """The words, runs of letters, of ``texts``; case does not matter."""
    # Two spaces keep the features of neighbouring texts apart.
    joined = "  ".join(["", *(t.lower() for t in texts), ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = np.zeros(int(codes.max()) + 1, dtype=bool)
    letter[[c for c in np.flatnonzero(np.bincount(codes)) if chr(c).isalpha()]] = True
    inside = letter[codes]
    place = np.flatnonzero(inside)
    code = np.where(inside, codes, 0).astype(np.uint64)
    first = place[~inside[place - 1]]
    last = place[~inside[place + 1]]
    start = np.searchsorted(place, first)
    ends = np.cumsum([len(t.lower()) + 2 for t in texts]) + 1
    owner = np.searchsorted(ends, first, side="right")

    def feature(kind: int, *letters: np.ndarray) -> np.ndarray:
        h = np.full(len(letters[0]), kind, dtype=np.uint64)
        for part in letters:
            h = mix(h * np.uint64(0x9E3779B97F4A7C15) + part)
        return (h % np.uint64(FEATURES)).astype(np.int32)

    here, before, after = code[place], code[place - 1], code[place + 1]
    by_letter = np.stack([feature(1, here), feature(2, here, after), feature(3, before, here, after)])
    head = feature(4, code[first], code[first + 1], np.where(first < last, code[np.minimum(first + 2, len(code) - 1)], 0))
    tail = feature(5, code[last], code[last - 1], np.where(first < last, code[np.maximum(last - 2, 0)], 0))
    spread = mix(here * np.uint64(0xD6E8FEB86659FD93) + (np.arange(len(place)) - np.repeat(start, np.diff(np.append(start, len(place))))).astype(np.uint64))
    key = np.add.reduceat(spread, start) if len(start) else np.empty(0, dtype=np.uint64)
    return Words(owner, start, by_letter, np.stack([head, tail]), key)


@dataclass
class WordTagger:
    languages: list[str]
    weights: np.ndarray
    lexicon: np.ndarray
    word_weights: np.ndarray
    transitions: np.ndarray

    def _lexicon_places(self, key: np.ndarray) -> np.ndarray:
        """Places in ``word_weights``; the last is for other words."""
        at = np.searchsorted(self.lexicon, key)
        known = self.lexicon[np.minimum(at, len(self.lexicon) - 1)] == key
        return np.where(known, at, len(self.lexicon))

    def emissions(self, words: Words) -> np.ndarray:
        letters = sum(self.weights[f] for f in words.by_letter)
        by_word = sum(self.weights[f] for f in words.by_word) + self.word_weights[self._lexicon_places(words.key)]
        return np.add.reduceat(letters, words.start, axis=0) + by_word

    def marginals(self, emissions: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probabilities of each word's labels; ``counts`` words form a chain each.

        Chains are cut into segments. The first pass multiplies each segment's
        transfer matrices, the second carries states from segment to segment,
        and the third fills in the words, so long texts cost no long loop. With
        many languages the matrices are too large, and states are carried word
        by word instead."""
        n_labels = emissions.shape[1]
        segments = -(-counts // SEGMENT)
        first = np.cumsum(segments) - segments
        word = np.arange(len(emissions)) - np.repeat(np.cumsum(counts) - counts, counts)
        row, column = np.repeat(first, counts) + word // SEGMENT, word % SEGMENT
        lit = np.zeros((int(segments.sum()), SEGMENT, n_labels))
        lit[row, column] = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        used = np.zeros(lit.shape[:2], dtype=bool)
        used[row, column] = True
        move = np.exp(self.transitions - self.transitions.max())

        forward = np.full((len(lit), n_labels), 1.0 / n_labels)
        backward = np.full((len(lit), n_labels), 1.0 / n_labels)
        few = n_labels <= FEW_LANGUAGES
        if few:
            whole = np.tile(np.eye(n_labels), (len(lit), 1, 1))
            for t in range(SEGMENT):
                on = used[:, t]
                step = (whole[on] @ move) * lit[on, t, None, :]
                whole[on] = step / step.sum(axis=(1, 2), keepdims=True)
        for k in range(1, int(segments.max(initial=0))):
            before = first[segments > k] + k - 1
            after = (first + segments)[segments > k] - k
            if few:
                ahead_state = np.einsum("si,sij->sj", forward[before], whole[before])
                back_state = np.einsum("sij,sj->si", whole[after], backward[after])
            else:
                ahead_state, back_state = forward[before], backward[after]
                for t in range(SEGMENT):
                    ahead_state = (ahead_state @ move) * lit[before, t]
                    ahead_state /= ahead_state.sum(axis=1, keepdims=True)
                    back = SEGMENT - 1 - t
                    state = (lit[after, back] * back_state) @ move.T
                    back_state = np.where(used[after, back, None], state / np.maximum(state.sum(axis=1, keepdims=True), 1e-300), back_state)
            forward[before + 1] = ahead_state / ahead_state.sum(axis=1, keepdims=True)
            backward[after - 1] = back_state / back_state.sum(axis=1, keepdims=True)

        ahead = np.empty_like(lit)
        for t in range(SEGMENT):
            state = (forward @ move) * lit[:, t]
            forward = np.where(used[:, t, None], state / np.maximum(state.sum(axis=1, keepdims=True), 1e-300), forward)
            ahead[:, t] = forward
        out = np.empty_like(lit)
        for t in range(SEGMENT - 1, -1, -1):
            both = ahead[:, t] * backward
            out[:, t] = both / np.maximum(both.sum(axis=1, keepdims=True), 1e-300)
            state = (lit[:, t] * backward) @ move.T
            backward = np.where(used[:, t, None], state / np.maximum(state.sum(axis=1, keepdims=True), 1e-300), backward)
        return out[row, column]


def fit_word_tagger(texts: list[str], labels: list[str], seed: int = 0) -> WordTagger | None:
    """A tagger from texts in one language each, or None if there are no words.

    Training sequences splice stretches of different texts, so the transitions
    learn how often neighbouring words share a language."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    words = read_words(texts) if texts else None
    if words is None or not len(words.start):
        return None
    label = np.array([languages.index(x) for x in labels])[words.owner]
    frequent = []
    for i in range(len(languages)):
        keys, n = np.unique(words.key[label == i], return_counts=True)
        frequent.append(keys[np.argsort(-n, kind="stable")[: LEXICON_WORDS // len(languages) + 1]])
    lexicon = np.unique(np.concatenate(frequent))
    k = len(languages)
    tagger = WordTagger(languages, np.zeros((FEATURES, k)), lexicon, np.zeros((len(lexicon) + 1, k)), np.zeros((k, k)))

    n_letters = np.diff(np.append(words.start, words.by_letter.shape[1]))
    stretches = np.array_split(np.arange(len(label)), max(1, len(label) // STRETCH))
    squares = [np.full_like(x, 1e-2) for x in (tagger.weights, tagger.word_weights, tagger.transitions)]
    for _ in range(EPOCHS):
        order = np.concatenate([stretches[i] for i in rng.permutation(len(stretches))])
        for batch in np.array_split(order, max(1, len(order) // (SEQUENCE * 64))):
            at = np.repeat(words.start[batch], n_letters[batch]) + (
                np.arange(n_letters[batch].sum()) - np.repeat(np.cumsum(n_letters[batch]) - n_letters[batch], n_letters[batch]))
            part = Words(words.owner[batch], np.cumsum(n_letters[batch]) - n_letters[batch],
                         words.by_letter[:, at], words.by_word[:, batch], words.key[batch])
            counts = np.diff(np.append(np.arange(0, len(batch), SEQUENCE), len(batch)))
            chance = tagger.marginals(tagger.emissions(part), counts)
            error = np.eye(k)[label[batch]] - chance
            pairs = np.arange(1, len(batch))[np.arange(1, len(batch)) % SEQUENCE != 0]
            seen = np.zeros((k, k))
            np.add.at(seen, (label[batch][pairs - 1], label[batch][pairs]), 1)
            # Neighbours' joint chances, from the marginals and the present transitions.
            move, left, right = np.exp(tagger.transitions), chance[pairs - 1], chance[pairs]
            expected = move * ((left / ((left @ move) * right).sum(axis=1, keepdims=True)).T @ right)
            per_letter = np.repeat(error, n_letters[batch], axis=0)
            gradient = np.zeros_like(tagger.weights)
            for c in range(k):
                for f in part.by_letter:
                    gradient[:, c] += np.bincount(f, per_letter[:, c], FEATURES)
                for f in part.by_word:
                    gradient[:, c] += np.bincount(f, error[:, c], FEATURES)
            by_word = np.zeros_like(tagger.word_weights)
            np.add.at(by_word, tagger._lexicon_places(part.key), error)
            for value, step, square in zip((tagger.weights, tagger.word_weights, tagger.transitions),
                                           (gradient, by_word, seen - expected), squares):
                square += step * step
                value += 0.1 * step / np.sqrt(square)
    return tagger


def labelled_sample(docs: DataFrame) -> DataFrame:
    """Different whole texts of ``docs`` (``text``, ``lang``) in every language, picked
    by a hash of the text, with about ``CHARS_PER_LANGUAGE`` characters each."""
    good = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang", F.xxhash64("text").alias("print"))
    # The size of a language is that of its different texts, so copies count once.
    sizes = good.groupBy("lang").agg((F.avg(F.length("text")) * F.approx_count_distinct("print")).alias("chars"))
    share = F.lit(float(CHARS_IN_ALL)) / F.count(F.lit(1)).over(Window.partitionBy())
    rates = sizes.select("lang", (F.least(F.lit(float(CHARS_PER_LANGUAGE)), share) / F.col("chars")).alias("rate"))
    steps = 1 << 20
    # One short row for each language, so that texts are not shuffled by language.
    return good.join(F.broadcast(rates), "lang").where(F.pmod("print", F.lit(steps)) < F.col("rate") * steps).select("text", "lang").distinct()


def learn_tagger(docs: DataFrame) -> WordTagger | None:
    """A tagger for all languages of ``docs`` (``text``, ``lang``), trained in one
    task on a sample; only the tagger itself comes to the driver."""

    def train(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat([pd.DataFrame(columns=["text", "lang"]), *parts]).sort_values(["lang", "text"])
        yield pd.DataFrame({"tagger": [pickle.dumps(fit_word_tagger(list(sample["text"]), list(sample["lang"])))]})

    trained = labelled_sample(docs).repartition(1).mapInPandas(train, "tagger binary").first()
    return pickle.loads(trained["tagger"]) if trained else None


def predict_languages(docs: DataFrame, tagger: WordTagger | None, carried: Sequence[str] = ()) -> DataFrame:
    """The language of each whole text of ``docs`` (``doc_id``, ``text``).

    Returns one row per row: ``doc_id``; ``lang_pred``; ``score``, the mean
    probability of that language over all words; and ``lang_words``, the number
    of words in each language. A text without letters, a NULL, and every text
    if nothing was learned, gets ``und`` and score 0. Other columns are ignored,
    except those named in ``carried``, which the result has too.
    """

    block_chars = BLOCK_CHARS * FEW_LANGUAGES // max(FEW_LANGUAGES, len(tagger.languages) if tagger else 0)

    def predict(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = [t if isinstance(t, str) else "" for t in part["text"]]
            # A short text takes a whole segment too.
            for block in blocks([max(len(t), 4 * SEGMENT) for t in texts], block_chars):
                n = len(texts[block])
                found, score, words_in = [UNKNOWN] * n, np.zeros(n), [{} for _ in range(n)]
                words = read_words(texts[block])
                if tagger is not None and len(words.start):
                    counts = np.bincount(words.owner, minlength=n)
                    chance = tagger.marginals(tagger.emissions(words), counts[counts > 0])
                    owner, k = words.owner, len(tagger.languages)
                    mean = np.stack([np.bincount(owner, chance[:, c], n) for c in range(k)], axis=1) / np.maximum(counts, 1)[:, None]
                    tags = np.bincount(owner * k + chance.argmax(axis=1), minlength=n * k).reshape(n, k)
                    for i in np.flatnonzero(counts):
                        best = int(mean[i].argmax())
                        found[i], score[i] = tagger.languages[best], min(1.0, mean[i, best])
                        words_in[i] = {tagger.languages[c]: int(tags[i, c]) for c in np.flatnonzero(tags[i])}
                rows = part.iloc[block]
                yield pd.DataFrame({"doc_id": rows["doc_id"], **{c: rows[c] for c in carried},
                                    "lang_pred": found, "score": score, "lang_words": words_in})

    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", *carried))
    return docs.select(*dict.fromkeys(("doc_id", "text", *carried))).mapInPandas(
        predict, f"{types}, lang_pred string, score double, lang_words map<string,long>")
