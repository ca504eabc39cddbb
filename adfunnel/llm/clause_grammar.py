"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon transducer turns words into weighted symbols: insults and threats,
whose stems and weights are learned from labelled documents, and targets,
negations and speech verbs, which are listed below. A clause transducer reads each
whole clause that holds an insult or threat and says how the clause uses it:
plainly, aimed at somebody, negated, or as reported speech. An aimed insult weighs
more than a plain one, a negated or reported one less. A logistic model turns how
much of a document such clauses make up into a score that never falls as they grow.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .text import in_turn, read_documents

#: Words that aim a clause at somebody, deny it, or report what somebody said (English, French, German, Spanish).
TARGETS = "you your they them he she him her people tu toi vous ils du dich euch ihr sie tú usted ustedes ellos"
NEGATIONS = "not no never isn't aren't don't wasn't pas jamais aucun nicht kein keine nie nunca jamás"
REPORTS = "said says called wrote quoted claimed dit appelé écrit sagte nannte schrieb dijo llamó escribió"
THREATS = "kill hurt destroy burn beat tuer frapper töten schlagen matar golpear"
#: What an insult or threat counts for, by how its clause uses it.
KINDS = {"plain": 1.0, "aimed": 1.5, "negated": 0.3, "reported": 0.4}
#: The clause transducer before an insult or threat: (state, symbol) -> state.
CLAUSE = {
    ("plain", "target"): "aimed", ("plain", "not"): "negated", ("plain", "report"): "reported",
    ("aimed", "not"): "negated", ("aimed", "report"): "reported", ("negated", "report"): "reported",
}
#: What symbols behind it still change: "idiot, you" is aimed, "idiot, he said" reported; a later "not" denies something else.
AFTERWARDS = {k: v for k, v in CLAUSE.items() if k[1] != "not"}
#: Labelled documents of each label that the grammar learns from, at most.
LEARN_FROM = 4000
#: Shortest and longest stem; documents that must hold a stem before its weight is trusted.
STEM = (4, 9)
SUPPORT = 6
THRESHOLD = 0.3
_EDGE = re.compile(r"^[\W_]+|[\W_]+$")
REMEMBERED_WORDS = 600_000


class Lexicon(dict):
    """Weight of each word as written; its longest trusted stem decides, and the whole word counts as the longest."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems

    def __missing__(self, written: str) -> float:
        word = _EDGE.sub("", written.lower())
        weight = next((self.stems[s] for s in stems_of(word) if s in self.stems), 0.0)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(written) <= 64:
            self[written] = weight
        return weight


def stems_of(word: str) -> list[str]:
    """The whole word, marked by an end sign, and its stems, longest first."""
    return [word + "$", *(word[:k] for k in range(min(len(word), STEM[1]), STEM[0] - 1, -1))]


def learn_stems(texts: list[str], toxic: list[int]) -> dict[str, float]:
    """Weights of stems: log-odds of a word with this stem in toxic against clean documents, 0 for stems of ordinary words."""
    total, seen, held = [1.0, 1.0], defaultdict(lambda: [0, 0]), Counter()
    for text, label in zip(texts, toxic):
        words = Counter(text.split())
        total[label] += sum(words.values())
        here = set()
        for written, n in words.items():
            for s in stems_of(_EDGE.sub("", written.lower())):
                seen[s][label] += min(n, 5)
                here.add(s)
        held.update(here)
    stems = {}
    for s, (clean, bad) in seen.items():
        if held[s] >= SUPPORT:
            odds = math.log((bad + 0.5) / total[1]) - math.log((clean + 0.5) / total[0])
            stems[s] = odds if odds > 1.5 and bad >= SUPPORT else 0.0
    marked = {s for s, w in stems.items() if w}
    # An ordinary stem matters only where a shorter one is marked.
    stems = {s: w for s, w in stems.items() if w or any(s[:k] in marked for k in range(STEM[0], len(s)))}
    return {f"{t}$": 2.0 for t in THREATS.split()} | stems


_SYMBOLS = {w: k for k, ws in (("target", TARGETS), ("not", NEGATIONS), ("report", REPORTS)) for w in ws.split()}


def clause_kinds(words: list[str], weights: list[float]) -> dict[str, float]:
    """Weight of the insults and threats among ``words``, by how their clauses use them."""
    sums, done = dict.fromkeys(KINDS, 0.0), 0
    for i in (i for i, w in enumerate(weights) if w):
        if i < done:
            continue
        start = i
        while start > done and words[start - 1][-1] not in ".;:!?":
            start -= 1
        state, here = "plain", {}
        for done in range(start, len(words)):
            word = words[done]
            if weights[done]:
                here[state] = here.get(state, 0.0) + weights[done]
            elif symbol := _SYMBOLS.get(_EDGE.sub("", word.lower())):
                state = CLAUSE.get((state, symbol), state)
                for kind in [k for k in here if (k, symbol) in AFTERWARDS]:
                    used = AFTERWARDS[kind, symbol]
                    here[used] = here.get(used, 0.0) + here.pop(kind)
            if word[-1] in ".;:!?":
                break
        done += 1
        for kind, weight in here.items():
            sums[kind] += weight
    return sums


def clause_features(text: str, lexicon: Lexicon) -> list[float]:
    """Weight of a whole text's toxic clauses, per word and in all."""
    words = text.split()
    kinds = clause_kinds(words, list(map(lexicon.__getitem__, words)))
    total = sum(KINDS[k] * w for k, w in kinds.items())
    # Thirty words are added to each text, so that one word in a short text proves little.
    return [1.0, math.sqrt(100 * total / (len(words) + 30)), math.log1p(total)]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.5) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
    return w


def fit_rising(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """A logistic regression in which no weight but the first is negative: columns that would get one are left out."""
    used = np.arange(x.shape[1])
    while True:
        w = fit_logistic(x[:, used], y)
        if (w[1:] >= 0).all():
            return np.bincount(used, w, minlength=x.shape[1])
        used = np.delete(used, 1 + np.argmin(w[1:]))


def learn_grammar(docs: DataFrame, labels: DataFrame, most: int = LEARN_FROM) -> tuple[dict[str, float], np.ndarray]:
    """Stems and model weights from at most ``most`` toxic and as many clean labelled documents, picked by a hash of their ids.

    Stems come from half of the documents and the model from the other half, so
    that the model sees how well stems do on new text. Without labels of both
    kinds nothing is learned, and every text scores 0.
    """
    spread = lambda label: labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    picked = F.broadcast(spread(1).union(spread(0)))  # at most 2 * most rows
    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("text", "toxic", F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(3)).alias("part")).collect()
    rows = [(r["text"] or "", int(r["toxic"]), r["part"]) for r in rows]
    first, second = [r for r in rows if r[2]], [r for r in rows if not r[2]]
    if not all(any(r[1] == label for r in half) for half in (first, second) for label in (0, 1)):
        return {}, np.array([-30.0, 0, 0])
    lexicon = Lexicon(learn_stems([r[0] for r in first], [r[1] for r in first]))
    x = np.array([clause_features(r[0], lexicon) for r in second])
    return lexicon.stems, fit_rising(x, np.array([r[1] for r in second], float))


def scored_rows(docs: DataFrame, grammar: tuple[dict[str, float], np.ndarray], text_col: str = "text") -> DataFrame:
    """(row, score): the rows of ``docs`` as structs, with the toxicity of each whole text."""
    stems, model = grammar
    model = [float(w) for w in model]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{text_col}`").alias("text"))

    def scored(batches):
        lexicon = Lexicon(stems)
        for batch in in_turn(batches):
            sums = (sum(a * b for a, b in zip(model, clause_features(t.as_py() or "", lexicon))) for t in batch.column(1))
            scores = [1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in sums]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["row", "score"])

    return rows.mapInArrow(scored, StructType([rows.schema["row"], StructField("score", DoubleType())]))


def toxicity(docs: DataFrame, grammar: tuple[dict[str, float], np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) of each whole text, in place of a column of that name.

    Null and empty texts score as texts without a match do. Equal texts score
    alike, each repeated row is scored, and an empty table gives an empty result.
    """
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "toxicity"]
    return scored_rows(docs, grammar, text_col).select(*kept, F.col("score").alias("toxicity"))


def held_out(id_col: str) -> Column:
    """Documents whose labels are kept for measuring."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score as toxic; all columns stay, whatever their names."""
    learned = learn_grammar(docs, labels.where(~held_out("doc_id")))
    return scored_rows(docs, learned).where(F.col("score") < THRESHOLD).select("row.*")


def run_clause_grammar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels that are not held out."""
    docs, labels = read_documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    learned = learn_grammar(docs, labels.where(~held_out("doc_id")))
    return toxicity(docs.select("doc_id", "text"), learned).select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )
