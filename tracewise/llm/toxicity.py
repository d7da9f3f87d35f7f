"""Toxic documents by a weighted grammar of clauses.

Words are read as symbols: an insult, a threat, a target (``you``, ``they``),
a negation, reported speech (``said``), the end of a clause.  Four small
transducers each follow one side of a clause: what it says (insult or
threat), whether it aims at someone, whether it is negated, whether it is
reported.  Their composition reads a text once and emits one *clause shape*
for each clause that insults or threatens.  The score is a logistic
function of how often each shape occurs, so a single word never decides by
itself, and an insult that is denied or quoted weighs differently from one
thrown at the reader.

Two things are learned from a bounded sample of labelled documents.  The
first half yields further insults: words that follow many different words
in toxic documents and next to none in others, so that copies of one
passage do not count as evidence.  The second half sets the weights of the
clause shapes, starting from the weights the grammar gives them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.llm.common import fresh, per_text, text_column, words
from tracewise.llm.learning import labelled_sample

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(7)

# Starting vocabulary; labels add further insults in any language.
VOCABULARY = {
    INSULT: "idiot idiots moron morons loser losers scum trash worthless pathetic disgusting stupid clown "
            "imbecile filthy vermin degenerate dumbass bastard bitch arschloch dummkopf abschaum connard "
            "salaud ordure imbécile gilipollas basura escoria",
    THREAT: "kill hurt beat destroy murder strangle stab shoot umbringen töten schlagen tuer frapper matar golpear",
    TARGET: "you your you're yours he she they them him her du dich euch ihr sie tu toi vous vosotros ustedes ellos",
    NEGATION: "not never no isn't aren't don't won't nicht kein keine nie pas jamais nunca jamás",
    REPORT: "said says called claimed wrote quoted reported sagte nannte schrieb dit écrit appelé dijo llamó escribió",
}
EDGES = b".,;:!?\"'()[]{}<>*#$%&|-"
CLAUSE_ENDS = b".!?;"

# Each transducer: (state, symbol) -> next state; pairs not listed keep the state.
# A clause says nothing yet, insults, threatens, does both, or piles up insults.
CONTENT = {(0, INSULT): 1, (0, THREAT): 2, (1, THREAT): 3, (2, INSULT): 3, (4, THREAT): 3, (1, INSULT): 4}
AIM = {(0, TARGET): 1}
DENIAL = {(0, NEGATION): 1}
QUOTE = {(0, REPORT): 1}
PARTS = (CONTENT, AIM, DENIAL, QUOTE)

# Starting weights: of what a clause says, and what the other sides add.
BIAS = -3.0
CONTENT_WEIGHTS = {1: 3.0, 2: 0.5, 3: 4.5, 4: 5.0}
SIDE_WEIGHTS = (1.0, -1.0, -0.7)

THRESHOLD = 0.7
# Labelled documents that a fit looks at, at most.
SAMPLE_ROWS = 12_000
# An insult is learned if it follows this many different words in toxic
# documents, one for each hundred of them at least, and that many times more
# often than in others.
LEAST_CONTEXTS = 4
LEAST_SHARE = 0.01
LEAST_RATIO = 20.0
MOST_LEARNED = 5_000
REMEMBERED_WORDS = 200_000


def compose(parts: tuple[dict, ...]) -> tuple[dict[tuple[int, int], int], list[tuple[int, ...]]]:
    """The transducers run side by side: transitions between joint states, and these."""
    start = (0,) * len(parts)
    shapes, table, at = [start], {}, 0
    while at < len(shapes):
        for symbol in range(END):
            after = tuple(part.get((state, symbol), state) for part, state in zip(parts, shapes[at]))
            if after not in shapes:
                shapes.append(after)
            table[at, symbol] = shapes.index(after)
        at += 1
    return table, shapes


TRANSITIONS, SHAPES = compose(PARTS)
PRIOR = np.array([CONTENT_WEIGHTS[s[0]] + float(np.dot(s[1:], SIDE_WEIGHTS)) if s[0] else 0.0 for s in SHAPES])


def bare(word: bytes) -> bytes:
    return word.strip(EDGES)


@dataclass
class Symbols(dict):
    """Symbol of a word, and whether a clause ends with it; remembered."""

    learned: frozenset[bytes] = frozenset()
    listed: dict[bytes, int] = field(default_factory=lambda: {
        w.encode(): symbol for symbol, line in VOCABULARY.items() for w in line.split()})

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        core = bare(word)
        symbol = INSULT if core in self.learned else self.listed.get(core, OTHER)
        found = self[word] = symbol + 8 * (word[-1] in CLAUSE_ENDS)
        return found


def clauses(text: bytes, symbols: Symbols) -> np.ndarray:
    """How often each clause shape occurs in a text."""
    counts = np.zeros(len(SHAPES))
    codes = bytes(map(symbols.__getitem__, words(text)))
    if not any(code in codes for code in (INSULT, THREAT, INSULT + 8, THREAT + 8)):
        return counts
    state = 0
    for code in codes.translate(None, b"\0") + b"\x08":
        state = TRANSITIONS[state, code & 7]
        if code & 8:
            counts[state] += SHAPES[state][0] > 0
            state = 0
    return counts


@dataclass
class Grammar:
    """Learned insults, and the weight of each clause shape."""

    insults: frozenset[bytes]
    weights: np.ndarray
    bias: float

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.log2(1 + counts) @ self.weights + self.bias, -30, 30)))


def learned_insults(sample: DataFrame) -> frozenset[bytes]:
    """Words that many different words precede in toxic documents only."""
    def pairs(texts: list[bytes]) -> list[list[bytes]]:
        found = []
        for text in texts:
            line = [bare(w) for w in words(text)]
            found.append(list({b"%b %b" % pair for pair in zip([b"", *line], line) if pair[1]}))
        return found

    split = per_text(pairs, "array<binary>", pa.list_(pa.binary()))
    contexts = (sample.select("target", F.explode(split(text_column(sample))).alias("pair")).distinct()
                .groupBy(F.substring_index(F.col("pair").cast("string"), " ", -1).alias("word"))
                .agg(F.sum("target").alias("toxic"), F.sum(1 - F.col("target")).alias("other")))
    # Both halves of the sample are weighed by their own number of contexts.
    totals = contexts.agg(F.sum("toxic"), F.sum("other")).first()
    ratio = (F.col("toxic") / (totals[0] or 1)) / ((F.col("other") + 0.1) / (totals[1] or 1))
    least = max(LEAST_CONTEXTS, LEAST_SHARE * sample.where("target = 1").count())
    chosen = (contexts.where((F.col("toxic") >= least) & (ratio >= LEAST_RATIO))
              .orderBy(F.col("toxic").desc(), "word").limit(MOST_LEARNED))
    return frozenset(row.word.encode() for row in chosen.collect())


def clause_counts(insults: frozenset[bytes]):
    """Arrow UDF: clause shapes of a text."""
    symbols = Symbols(insults)
    return per_text(lambda texts: [clauses(t, symbols) for t in texts], "array<double>", pa.list_(pa.float64()))


def fit_weights(counts: np.ndarray, target: np.ndarray, hold: float = 0.02, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression that stays near the starting weights where data are thin."""
    weights, bias, x = PRIOR.copy(), BIAS, np.log2(1 + counts)
    for _ in range(steps if len(target) else 0):
        error = 1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))) - target
        weights -= 2.0 * (x.T @ error / len(target) + hold * (weights - PRIOR) / 10)
        bias -= 2.0 * (error.mean() + hold * (bias - BIAS) / 10)
    return weights, bias


def learn_grammar(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> Grammar:
    """Learn from at most SAMPLE_ROWS documents with a ``toxic`` label.

    Without labels the starting vocabulary and weights stand.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", learn_from, SAMPLE_ROWS)
    first = F.xxhash64("doc_id", F.lit("half")) % 2 == 0
    insults = learned_insults(sample.where(first))
    rest = sample.where(~first)
    rows = rest.select("target", clause_counts(insults)(text_column(rest)).alias("counts")).toArrow()
    counts = np.array(rows["counts"].to_pylist(), dtype=float).reshape(-1, len(SHAPES))
    return Grammar(insults, *fit_weights(counts, rows["target"].to_numpy().astype(float)))


def scores(grammar: Grammar, docs: DataFrame) -> Column:
    """Column with the probability that a document of ``docs`` is toxic.

    A text without insulting or threatening clauses, the empty or NULL text
    among them, gets the lowest score there is.
    """
    symbols = Symbols(grammar.insults)
    return per_text(lambda texts: grammar.score(np.array([clauses(t, symbols) for t in texts])).tolist(),
                    "double", pa.float64())(text_column(docs))


def drop_toxic(docs: DataFrame, grammar: Grammar, threshold: float = THRESHOLD) -> DataFrame:
    """The documents scoring below ``threshold``, columns unchanged."""
    score = fresh(docs, "score")
    return docs.withColumn(score, scores(grammar, docs)).where(F.col(score) < threshold).drop(score)
