"""Toxicity scores by weak supervision.

Many voters mark texts as toxic or stay silent: one for each word of a lexicon and each pattern, and one for each word or
word stem that stands out in a bounded sample of labelled texts, for languages that the lexicon lacks. A generative label model finds
how often each voter fires on toxic and on other texts, and how far voters repeat each other, from their votes alone. A
linear classifier over the words and stems of a text then learns from the model's posterior labels, so it also knows words that no
voter names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.words import pieces, stem_hashes, word_hashes

# Insults and slurs in common use, in lower case; each is a voter of its own.
LEXICON = (
    "asshole bastard bitch clown coward crap creep cretin cunt damned degenerate dickhead disgusting dumb dumbass "
    "dumbo fool freak garbage hateful idiot idiotic imbecile jerk kys loser lowlife maggot moron moronic motherfucker "
    "pathetic pig prick psycho retard retarded scum scumbag shithead sicko slut stupid subhuman trash twat vermin vile "
    "whore wimp worthless wretch abruti connard crétin débile imbécile ordure salaud salope arschloch abschaum "
    "drecksau dummkopf hurensohn idiotisch schlampe trottel wichser basura cabrón estúpido gilipollas idiota imbécil "
    "maricón pendejo puta zorra"
).split()
# Turns of phrase that go with abuse.
PATTERNS = (
    r"\b(?:kill|hang|hurt) (?:yourself|urself)\b",
    r"\bgo (?:to hell|die)\b",
    r"\bshut (?:the \w+ )?up\b",
    r"\b(?:i|we) (?:all )?hate (?:you|them|those)\b",
    r"\byou(?:'re| are) (?:an? |so |such an? )?(?:nothing|useless|ugly|sick|dead)\b",
    r"\bf+u+c+k+\w*\b|\bf[*#@$]{2,3}k?\w*",
    r"\bnobody (?:likes|wants|loves) you\b",
)
SAMPLE = 8000
STEMS = (4, 5, 6)
FOUND_VOTERS = 300
WORDS_KEPT = 1000


def lexicon_hashes() -> np.ndarray:
    return word_hashes(pa.array(LEXICON), bare=True)[0]


def text_words(column: pa.Array) -> list[np.ndarray]:
    """The distinct hashes of each text's words and word stems."""
    hashes, firsts = stem_hashes(column, STEMS)
    return [np.unique(hashes[:, a:b]) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]


def pattern_votes(column: pa.Array) -> np.ndarray:
    patterns = [re.compile(p) for p in PATTERNS]
    texts = [(text or "").lower() for text in column.to_pylist()]
    return np.array([[bool(p.search(text)) for p in patterns] for text in texts], bool).reshape(-1, len(patterns))


class Vocabulary:
    """The hashes that occur in five texts or more, and where: owner (text) and place (hash) of each occurrence."""

    def __init__(self, words: list[np.ndarray]) -> None:
        joined = np.concatenate([*words, np.zeros(0, np.uint64)])
        every, back, counts = np.unique(joined, return_inverse=True, return_counts=True)
        common = counts >= 5
        kept = common[back]
        self.texts, self.hashes, self.counts = len(words), every[common], counts[common]
        self.owner = np.repeat(np.arange(len(words)), [len(w) for w in words])[kept]
        self.place = (np.cumsum(common) - 1)[back[kept]]

    def totals(self, of_text: np.ndarray) -> np.ndarray:
        return np.bincount(self.place, of_text[self.owner], len(self.hashes))

    def columns(self, chosen: np.ndarray) -> np.ndarray:
        """For each text whether it has each of the chosen hashes."""
        column = np.full(len(self.hashes), -1)
        column[chosen] = np.arange(len(chosen))
        hit = column[self.place] >= 0
        x = np.zeros((self.texts, len(chosen)), bool)
        x[self.owner[hit], column[self.place[hit]]] = True
        return x


def found_voters(vocabulary: Vocabulary, labels: np.ndarray) -> np.ndarray:
    """Places of the words and stems most of whose texts are labelled toxic, the most frequent ones first."""
    toxic = vocabulary.totals(labels)
    sure = np.flatnonzero((toxic - 1) / vocabulary.counts > 0.7)
    return sure[np.argsort(-toxic[sure], kind="stable")[:FOUND_VOTERS]]


def _sure(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def label_model(fired: np.ndarray, share: float, rounds: int = 30) -> np.ndarray:
    """Posterior probability of toxicity of each text, from the votes and the share of toxic texts.

    Expectation maximisation: a voter's accuracy is how toxic the texts it marks look to the voters unrelated to it. Voters
    that mostly fire together are related, and share the weight of one.
    """
    x = fired.astype(np.float64)
    centred = x - x.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    related = (centred.T @ centred / np.outer(spread, spread) > 0.8).astype(np.float64)
    np.fill_diagonal(related, 1)
    weight, accuracy = 1 / related.sum(axis=1), np.full(x.shape[1], 0.8)
    share = min(max(share, 1e-3), 0.5)
    prior = np.log(share / (1 - share))
    for _ in range(rounds):
        says = weight * (np.log(accuracy / (1 - accuracy)) - prior)
        odds = prior + x @ says
        others = _sure(odds[:, None] - (x * says) @ related)
        accuracy = np.clip(((x * others).sum(axis=0) + share) / (x.sum(axis=0) + 1), 1e-3, 0.99)
    return _sure(odds)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Weights of a logistic regression with a constant in the last place, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(25):
        sure = _sure(x @ w)
        slope = x.T @ (sure - y) + ridge * w
        bend = (x * (sure * (1 - sure))[:, None]).T @ x + np.diag(ridge)
        w = w - np.clip(np.linalg.solve(bend, slope), -3, 3)
    return w


def fit_classifier(vocabulary: Vocabulary, belief: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of words and stems and their weights, with the constant last, from posterior labels.

    Only those whose texts differ from the rest beyond chance get a weight, so that long texts of rare words stay neutral.
    """
    share, counts = belief.mean(), vocabulary.counts
    excess = (vocabulary.totals(belief) - counts * share) / np.sqrt(counts * max(share * (1 - share), 1e-6))
    chosen = np.flatnonzero(excess > 5)
    chosen = np.sort(chosen[np.argsort(-excess[chosen], kind="stable")[:WORDS_KEPT]])
    return vocabulary.hashes[chosen], _logistic(vocabulary.columns(chosen).astype(np.float64), belief, 0.1)


def fit(words: list[np.ndarray], patterns: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classifier from the words, pattern votes and labels of a sample of texts."""
    vocabulary = Vocabulary(words)
    lexicon = np.array([np.isin(lexicon_hashes(), own) for own in words])
    fired = np.hstack([lexicon, patterns, vocabulary.columns(found_voters(vocabulary, labels))])
    known, weights = fit_classifier(vocabulary, label_model(fired, labels.mean()))
    odds = np.array([weights[:-1][np.isin(known, own)].sum() + weights[-1] for own in words])
    scale = _logistic(odds[:, None] / 4, labels, 0.1)
    weights = weights * max(scale[0], 0) / 4
    weights[-1] += scale[1]
    return known, weights


def train(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The classifier: sorted word hashes, and their weights with the constant last.

    It learns from SAMPLE texts of ``labels`` (doc_id, label 0 or 1) at most, the first by a hash of their id. The labels
    serve to find voters and to scale the odds.
    """

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch.column(2)):
                part = batch.slice(rows.start, rows.stop - rows.start)
                fired, words = pattern_votes(part.column(2)), text_words(part.column(2))
                columns = [part.column(0), part.column(1), pa.array([f.tobytes() for f in fired]), pa.array([w.tobytes() for w in words])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "fired", "words"])

    chosen = labels.filter("label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", F.col("label").cast("long"), "text")
    rows = rows.mapInArrow(sampled, "doc_id long, label long, fired binary, words binary").collect()
    rows.sort(key=lambda row: (row.doc_id, row.words))
    if not rows:
        return np.zeros(0, np.uint64), np.array([-3.0])
    fired = np.array([np.frombuffer(row.fired, bool) for row in rows])
    words = [np.frombuffer(row.words, np.uint64) for row in rows]
    return fit(words, fired, np.array([row.label for row in rows], np.float64))


def score(documents: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``documents`` (text, any others) with the probability of toxicity as a last column, score.

    Null and empty texts have no words and score as any text without toxic words.
    """
    known, weights = model
    table = np.zeros(1 << 16, bool)
    table[(known >> np.uint64(48)).astype(np.int64)] = True

    def scores(column: pa.Array) -> Iterator[np.ndarray]:
        for rows in pieces(column):
            hashes, firsts = stem_hashes(column.slice(rows.start, rows.stop - rows.start), STEMS)
            odds = np.full(len(firsts) - 1, weights[-1])
            kind, near = np.nonzero(table[(hashes >> np.uint64(48)).astype(np.int64)])
            hit = np.isin(hashes[kind, near], known)
            kind, near = kind[hit], near[hit]
            if len(near):
                owner = np.searchsorted(firsts, near, "right") - 1
                once = np.unique(np.stack([owner, np.searchsorted(known, hashes[kind, near])]), axis=1)
                np.add.at(odds, once[0], weights[once[1]])
            yield _sure(odds)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([*scores(texts), np.zeros(0)]))

    return documents.withColumn("score", probability("text"))
