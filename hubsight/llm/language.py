"""Language identification by unigram piece models, summed over segmentations.

All languages share one public vocabulary of text pieces; each has its own
piece probabilities.  A word's probability in a language is the sum over all
ways to cut it into pieces, which a forward pass adds up without listing
them.  The probabilities are fitted by expectation maximisation, whose
expected piece counts come from the same forward pass and its mirror image.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubsight.llm.columns import others

RESULT_COLUMNS = ["lang_pred", "score"]
#: What counts as a word: a run of letters and the marks on them.
LETTERS = regex.compile(r"[\p{L}\p{M}]+")
#: Documents of each language that the probabilities are fitted on.
TRAINING_DOCS = 200
ROUNDS = 3
#: Probability of a character that no piece covers, and weight of every piece before any was seen.
UNKNOWN, PRIOR = 1e-7, 0.01
#: Longer words say little about pieces and take no part in fitting; they count in predictions.
LONG = 64
#: Words whose probabilities a Python worker remembers before it starts afresh.
REMEMBERED = 200_000
#: Texts whose new words are scored together.
TEXTS = 250


def read_pieces(path: str) -> list[str]:
    """Text pieces of a SentencePiece model; control and byte pieces are left out."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]


class PieceModels(dict):
    """Piece probabilities by language; as a dictionary, the row of ``scores`` that a word has.

    A row holds the logarithms of the word's probabilities in all languages.
    """

    def __init__(self, langs: list[str], weights: dict[str, tuple[float, ...]]):
        super().__init__()
        self.langs, self.weights = langs, weights
        self.longest = max(map(len, weights), default=1)
        self.scores = np.zeros((0, len(langs)))
        #: Rows of ``table``, which starts with those of longer texts that are no piece and of unknown characters.
        self.places = {piece: i for i, piece in enumerate(weights, 2)}
        self.table = np.array([(0.0,) * len(langs), (UNKNOWN,) * len(langs), *weights.values()])

    def __reduce__(self):
        return PieceModels, (self.langs, self.weights)

    def remember(self, words: Iterable[str]) -> None:
        """Give every new word a row of scores; words of one length are scored together."""
        by_length: dict[int, list[str]] = {}
        for word in set(words).difference(self):
            by_length.setdefault(len(word), []).append(word)
        found = [self.scores]
        for length, new in by_length.items():
            self.update(zip(new, range(len(self), len(self) + len(new))))
            marked = ["▁" + word for word in new]
            found.append(self.log_probabilities(marked) if length <= LONG else np.array([*map(self.log_probability, marked)]))
        self.scores = np.concatenate(found)

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """``log_probability`` of words of one length, at most ``LONG`` characters and the mark before them."""
        size, find = len(words[0]), self.places.get
        sums, scale = np.ones((size + 1, len(words), len(self.langs))), 0.0
        for end in range(1, size + 1):
            total = sums[end - 1] * self.table[[find(word[end - 1], 1) for word in words]]
            for start in range(max(0, end - self.longest), end - 1):
                places = [find(word[start:end], 0) for word in words]
                if any(places):
                    total += sums[start] * self.table[places]
            sums[end] = total
            if end % 16 == 0:  # as for long words
                scale = scale + np.log(total)
                sums[max(0, end - self.longest):end + 1] /= total
        return np.log(sums[size]) + scale

    def log_probability(self, word: str) -> list[float]:
        """The forward pass: for each prefix, the summed probability of all its segmentations."""
        size, longest, unknown = len(word), self.longest, (UNKNOWN,) * len(self.langs)
        ending: list[list[tuple[int, tuple[float, ...]]]] = []
        for end in range(1, size + 1):
            ending.append([(end - 1, self.weights.get(word[end - 1], unknown))])
            for start in range(max(0, end - longest), end - 1):
                if weight := self.weights.get(word[start:end]):
                    ending[-1].append((start, weight))
        found = []
        for k in range(len(self.langs)):
            sums, scale = [1.0], 0.0
            for end, pieces in enumerate(ending, 1):
                total = 0.0
                for start, weight in pieces:
                    total += sums[start] * weight[k]
                sums.append(total)
                if end % 16 == 0:  # keeps long words within the range of a double
                    scale += math.log(total)
                    for i in range(max(0, end - longest), end + 1):
                        sums[i] /= total
            found.append(math.log(sums[size]) + scale)
        return found

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """The likeliest language of each text and its probability; ``und`` and 0 for a text without a letter."""
        if len(self) >= REMEMBERED:
            self.clear()
            self.scores = self.scores[:0]
        words = [LETTERS.findall(text.lower()) if text and self.langs else [] for text in texts]
        self.remember(chain.from_iterable(words))
        for text, found in zip(texts, words):
            if not text or not self.langs or not any(map(str.isalpha, text)):
                yield "und", 0.0
                continue
            total = self.scores[[*map(self.__getitem__, found)]].sum(axis=0)
            best = int(total.argmax())
            yield self.langs[best], float(1 / np.exp(total - total[best]).sum())


def fit(texts: dict[str, list[str]], pieces: list[str]) -> PieceModels:
    """Piece models from example texts by language."""
    langs = sorted(texts)
    words = {lang: Counter(w for t in texts[lang] for w in LETTERS.findall(t.lower())) for lang in langs}
    vocabulary, longest = set(pieces), max(map(len, pieces))
    # Pieces that no example holds keep the same small weight in every language and are not stored.
    seen: dict[str, np.ndarray] = {}
    for k, lang in enumerate(langs):
        for word, n in words[lang].items():
            word = "▁" + word
            for start in range(len(word)):
                for end in range(start + 1, min(len(word), start + longest) + 1):
                    if (piece := word[start:end]) in vocabulary:
                        seen.setdefault(piece, np.zeros(len(langs)))[k] += n
    counts = seen
    for turn in range(ROUNDS):
        totals = sum(counts.values(), np.zeros(len(langs))) + PRIOR * len(counts)
        models = PieceModels(langs, {p: tuple(((c + PRIOR) / totals).tolist()) for p, c in counts.items()})
        if turn == ROUNDS - 1:
            return models
        counts = {p: np.zeros(len(langs)) for p in counts}
        for k, lang in enumerate(langs):
            own = {p: w[k] for p, w in models.weights.items()}
            for word, n in words[lang].items():
                if len(word) <= LONG:
                    _expect("▁" + word, n, own, models.longest, counts, k)
    return models


def _expect(word: str, n: int, weights: dict[str, float], longest: int, counts: dict[str, np.ndarray], k: int) -> None:
    """Add a word's expected piece counts in one language."""
    size = len(word)
    spans = [(i, j, word[i:j]) for i in range(size) for j in range(i + 1, min(size, i + longest) + 1)]
    spans = [(i, j, p, weights.get(p, UNKNOWN if j == i + 1 else 0.0)) for i, j, p in spans if p in weights or j == i + 1]
    before, after = [1.0] + [0.0] * size, [0.0] * size + [1.0]
    for i, j, _, w in sorted(spans, key=lambda s: s[1]):
        before[j] += before[i] * w
    for i, j, _, w in sorted(spans, key=lambda s: -s[0]):
        after[i] += after[j] * w
    if before[size] > 0:
        for i, j, piece, w in spans:
            if piece in counts:
                counts[piece][k] += n * before[i] * w * after[j] / before[size]


def learn(docs: DataFrame, pieces: list[str], id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = TRAINING_DOCS) -> PieceModels:
    """Fit on ``per_language`` documents of each language, those first in a fixed random order of ids."""
    lang, order = F.col(f"`{lang_col}`"), F.xxhash64(f"`{id_col}`")
    usable = docs.filter(lang.isNotNull() & F.col(f"`{text_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").alias("id"), lang.alias("lang"), order.alias("order"))
    langs = [r["lang"] for r in usable.select("lang").distinct().collect()]
    picked = [r["id"] for name in langs
              for r in usable.filter(F.col("lang") == name).orderBy("order", "id").limit(per_language).select("id").collect()]
    texts: dict[str, list[str]] = {}
    for r in docs.filter(F.col(f"`{id_col}`").isin(picked) & lang.isNotNull()).select(
            lang.alias("lang"), F.col(f"`{text_col}`").alias("text")).limit(2 * len(picked)).collect():
        texts.setdefault(r["lang"], []).append(r["text"] or "")
    return fit(texts, pieces)


def identify(docs: DataFrame, models: PieceModels, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability among the learned languages.

    A null text, or one without a letter, is ``und`` with score 0.  Input
    columns named like a result give way to it.
    """
    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [f for some in batched(texts, TEXTS) for f in models.predict([t.as_py() for t in some])]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return (docs.select(F.struct(*others(docs, RESULT_COLUMNS)).alias("input"), predicted(f"`{text_col}`").alias("found"))
            .select("input.*", "found.*"))
