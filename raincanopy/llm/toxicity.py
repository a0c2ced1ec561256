"""Toxicity by a weighted grammar of insults, threats, targets, negation and reported speech."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincanopy.llm import wordhash
from raincanopy.llm.training import labelled_sample, logistic_fit

#: At most so many labelled documents of each class are used to learn the lexicon and the weights.
TRAINING_ROWS = 6000
#: Lengths of word stems, and how many different neighbours or words a learned entry needs.
STEM_BYTES = (4, 5, 6, 7, 8)
MIN_SUPPORT = 3
#: Least log-ratio between toxic and other texts for an entry.
MIN_RATIO = 5.5

INSULT, VIOLENCE, LATE_VIOLENCE, TARGET, INTENT, NEGATION, REPORT = range(1, 8)
HARM = (VIOLENCE, LATE_VIOLENCE)

#: Starting words of the lexicon, in English, German, French and Spanish.  Insults beyond them are learned.
WORDS = {
    INSULT: "idiot idiots moron morons stupid imbecile loser losers scum dumbass idioten dummkopf abschaum connard crétin idiota imbécil estúpido",
    VIOLENCE: "kill hurt destroy murder strangle stab shoot burn beat smash slaughter",
    # Verbs of languages that can put them after their target ("ich werde dich töten").
    LATE_VIOLENCE: (
        "töten umbringen vernichten schlagen erschießen verbrennen verletzen tuer détruire frapper étrangler brûler matar destruir golpear quemar"
    ),
    TARGET: "you your yours he him his she her they them their du dich dir dein deine ihr euch sie vous toi te ton ta votre ils elles tú ti usted ustedes ellos ellas",
    INTENT: "will ll gonna going shall must should deserve werde werden sollte vais va allons dois voy vamos debo",
    NEGATION: "not never no nobody isn aren don won nicht kein keine niemals pas jamais aucun nunca jamás nadie",
    REPORT: "said says called wrote quoted reported sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
#: Weight of a starting insult or of violence, as a log-ratio like those of learned entries.
STARTING_WEIGHT = 3.0

_CLAUSE_END = wordhash.byte_class((0x21, 0x21), (0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F), (0x0A, 0x0A))

#: Signs for the words without a role that stand between two others: 3 or more, 6 or more, and 12 or more.
GAPS = (3, 6, 12)
SHORT, MIDDLE, LONG = range(8, 11)
SIGNS = 11


@dataclass(frozen=True)
class Transducer:
    """A finite-state machine that reads the signs of a clause and writes what it has matched.

    ``edges`` lead from a state and a sign to the next state and the output;
    at any other sign the machine stays where it is and writes nothing.
    """

    edges: dict[tuple[str, int], tuple[str, str]]


def _transducer(start: str, forget: tuple[int, ...], *edges: tuple[str, int, str, str]) -> Transducer:
    """A machine that falls back to ``start`` at the ``forget`` signs."""
    table = {(state, gap): (start, "") for state in {start, *(edge[2] for edge in edges)} for gap in forget}
    return Transducer(table | {(state, sign): (to, output) for state, sign, to, output in edges})


#: An insult is written at once, and again as aimed if somebody is spoken to or about near it.
INSULTS = _transducer(
    "",
    (MIDDLE, LONG),
    ("", TARGET, "target", ""),
    ("", INSULT, "insult", "insult"),
    ("target", INSULT, "aimed", "insult aimed"),
    ("insult", INSULT, "insult", "insult"),
    ("insult", TARGET, "aimed", "aimed"),
    ("aimed", INSULT, "aimed", "insult aimed"),
)
#: Violence alone is no match ("kill the process").  With a target it is an attack, with an intent before it a threat.
THREATS = _transducer(
    "",
    (MIDDLE, LONG),
    ("", TARGET, "target", ""),
    ("", INTENT, "intent", ""),
    ("target", INTENT, "intent at", ""),
    ("intent", TARGET, "intent at", ""),
    ("intent at", VIOLENCE, "meant", ""),
    ("intent at", LATE_VIOLENCE, "intent at", "threat"),
    *((state, harm, to, "") for harm in HARM for state, to in (("", "violence"), ("target", "violence"), ("intent", "meant"))),
    ("violence", INTENT, "intent", ""),
    ("violence", TARGET, "target", "attack"),
    ("meant", TARGET, "intent at", "threat"),
)
NEGATED = _transducer("", (SHORT, MIDDLE, LONG), ("", NEGATION, "negated", ""))
REPORTED = _transducer("", (LONG,), ("", REPORT, "reported", ""))

#: What comes out: each kind of match, plain, negated and reported.
PATTERNS = [(kind, *marks) for kind in ("insult", "aimed", "attack", "threat") for marks in itertools.product((0, 1), repeat=2)]
#: Weight of a pattern before training: less if negated or reported.
KIND_WEIGHTS = {"insult": 1.5, "aimed": 1.5, "attack": 3.0, "threat": 6.0}
PRIOR = np.array([KIND_WEIGHTS[kind] * (0.2 if negated else 1) * (0.4 if reported else 1) for kind, negated, reported in PATTERNS])


def compose(matchers: tuple[Transducer, ...], markers: tuple[Transducer, ...]) -> list[list[tuple[int, tuple[int, ...]]]]:
    """One machine that does the work of all: for each state and sign the next state and the patterns it writes.

    Its states are those combinations of the single machines' states that can
    be reached.  A match of any of the ``matchers`` is written with the marks
    of all ``markers`` that have left their first state.
    """
    number = {("",) * len(matchers + markers): 0}
    table = []
    for states in (waiting := list(number)):
        row = []
        for sign in range(SIGNS):
            steps = [machine.edges.get((state, sign), (state, "")) for machine, state in zip(matchers + markers, states, strict=True)]
            to = tuple(state for state, _ in steps)
            if to not in number:
                number[to] = len(number)
                waiting.append(to)
            marks = tuple(int(state != "") for state in to[len(matchers) :])
            row.append((number[to], tuple(PATTERNS.index((kind, *marks)) for _, output in steps for kind in output.split())))
        table.append(row)
    return table


GRAMMAR = compose((INSULTS, THREATS), (NEGATED, REPORTED))


def read_clause(roles: list[int], places: list[int], weights: list[float]) -> np.ndarray:
    """Run the composed machine over one clause; the summed weight of each pattern comes out.

    ``places`` are the positions of the words with a role.  A match has the
    weight of the insult or violence that it was found by.
    """
    found = np.zeros(len(PATTERNS))
    state, held, last = 0, 0.0, places[0] if places else 0
    for role, place, weight in zip(roles, places, weights, strict=True):
        if gap := sum(place - last - 1 >= size for size in GAPS):
            state, _ = GRAMMAR[state][SHORT + gap - 1]
        if role in (INSULT, *HARM):
            held = weight
        state, written = GRAMMAR[state][role]
        for pattern in written:
            found[pattern] += held
        last = place
    return found


@dataclass
class ToxicityModel:
    """The lexicon (word and stem hashes with role and weight) and the weights of the patterns."""

    words: wordhash.HashSet
    roles: np.ndarray
    weights: np.ndarray
    stems: dict[int, tuple[wordhash.HashSet, np.ndarray]]
    pattern_weights: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """For each text the evidence for each pattern, summed over its clauses."""
        parts = [self._evidence(block) for block in wordhash.blocks(texts)]
        return np.concatenate(parts) if parts else np.zeros((0, len(PATTERNS)))

    def _evidence(self, texts: pa.Array) -> np.ndarray:
        words = wordhash.find_words(texts)
        text = words.text
        role, weight = np.zeros(len(text), np.int8), np.zeros(len(text))
        for size, (stems, ratios) in self.stems.items():
            at, entry = stems.find(words.hashes(size))
            longer = words.end[at] - words.start[at] > size
            at, entry = at[longer], entry[longer]
            role[at] = INSULT
            weight[at] = np.maximum(weight[at], ratios[entry])
        at, entry = self.words.find(words.hashes())
        role[at] = self.roles[entry]
        weight[at] = np.maximum(weight[at], self.weights[entry])
        found = np.zeros((len(texts), len(PATTERNS)))
        hit = np.zeros(len(texts), bool)
        strong = (role > 0) & (role <= LATE_VIOLENCE)
        hit[text[strong]] = True
        at = np.flatnonzero((role > 0) & hit[text])
        if len(at):
            ended = np.cumsum(_CLAUSE_END[words.data])
            clause = ended[words.start[at]]
            breaks = np.flatnonzero((np.diff(clause) != 0) | (np.diff(text[at]) != 0)) + 1
            for run in np.split(at, breaks):
                if strong[run].any():
                    found[text[run[0]]] += read_clause(role[run].tolist(), run.tolist(), weight[run].tolist())
        return found

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance (0 to 1) that each text is toxic."""
        signal = np.log1p(self.evidence(texts)) @ self.pattern_weights[:-1] + self.pattern_weights[-1]
        return 1 / (1 + np.exp(-np.clip(signal, -30, 30)))


def _support(texts: pa.Array, size: int, among: wordhash.HashSet | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """Words (``size`` 0) or stems of that many bytes, the number of different partners each has, and all words.

    A word's partner is the word before it.  A stem's is the whole word; if
    only the stems ``among`` a set are counted, it is the pair of both.  Pairs
    are reduced block by block, so they never add up to the texts' size.
    """
    pairs, entries, total = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], 0
    for block in wordhash.blocks(texts):
        words = wordhash.find_words(block)
        own = words.hashes()
        total += len(own)
        entry, partner = own, np.concatenate([own[:1], own[:-1]])
        if size:
            entry, partner = words.hashes(size), own if among is None else own + wordhash.mixed(partner)
        if among is not None:
            kept = among.find(entry)[0]
            entry, partner = entry[kept], partner[kept]
        found, first = np.unique(wordhash.mixed(entry * np.uint64(3) + partner), return_index=True)
        pairs.append(found)
        entries.append(entry[first])
    _, first = np.unique(np.concatenate(pairs), return_index=True)
    return *np.unique(np.concatenate(entries)[first], return_counts=True), total


def _learned(toxic: pa.Array, others: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Words (``size`` 0) or stems that mark toxic texts, each with its log-ratio.

    A word's support is the number of different words it follows, a stem's
    the number of different words that begin with it, so many copies of one
    text count no more than one.  Against a stem counts every different pair
    of such a word and the one before it in other texts.
    """
    entries, support, total = _support(toxic, size)
    entries, support = entries[support >= MIN_SUPPORT], support[support >= MIN_SUPPORT]
    found, count, other_total = _support(others, size, wordhash.HashSet(entries))
    against = np.zeros(len(entries))
    against[np.searchsorted(entries, found)] = count
    ratio = np.log((support + 0.1) / (total + 1)) - np.log((against + 0.1) / (other_total + 1))
    return entries[ratio >= MIN_RATIO], ratio[ratio >= MIN_RATIO]


def fit_toxicity(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Learn lexicon entries and pattern weights from texts with 0/1 labels.

    Without both labels the starting words and weights alone decide.
    """
    toxic, others = (texts.filter(pa.array(labels == value)) for value in (1, 0))
    words, ratios = _learned(toxic, others, 0)
    lexicon = {int(entry): (INSULT, float(ratio)) for entry, ratio in zip(words, ratios, strict=True)}
    for role, listed in WORDS.items():
        for word in listed.split():
            entry = wordhash.word_hash(word)
            known = lexicon.get(entry, (role, 0.0))[1]
            lexicon[entry] = (role, max(known, STARTING_WEIGHT) if role in (INSULT, *HARM) else 0.0)
    entries = wordhash.HashSet(np.array(list(lexicon), np.uint64))
    roles = np.array([lexicon[int(entry)][0] for entry in entries.sorted], np.int8)
    weights = np.array([lexicon[int(entry)][1] for entry in entries.sorted])
    stems = {size: _learned(toxic, others, size) for size in STEM_BYTES}
    stems = {size: (wordhash.HashSet(found), ratio) for size, (found, ratio) in stems.items()}
    model = ToxicityModel(entries, roles, weights, stems, np.append(PRIOR, -3.5))
    if len(np.unique(labels)) == 2:
        model.pattern_weights = logistic_fit(np.log1p(model.evidence(texts)), labels, model.pattern_weights)
    return model


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """The chance that a text column's texts are toxic; a null text counts as an empty one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.score(texts))

    return score(text)


def train_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", rows: int = TRAINING_ROWS, **columns: str) -> ToxicityModel:
    """Fit the model on at most ``rows`` labelled documents of each class; texts are its only input."""
    return fit_toxicity(*labelled_sample(docs, labels, label_col, rows, **columns))
