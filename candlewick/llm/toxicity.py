"""Toxicity scores from weak supervision: many rough voters, a model of how far to trust them, a linear classifier.

Each voter looks at a text and either objects or stays silent.  Lexicon voters object to a word from their list: some
lists are given below, others are mined from labelled texts.  Mined lists also hold stems; a stem counts where a text
uses several words that begin with it, as inflected insults do.  Pattern voters object to ways of writing.  A generative
model, fitted to the votes over all documents, estimates for toxic and clean texts how often each voter objects and
how its vote depends on that of the voter it is most correlated with (a tree of dependences).  Where a label exists, it
counts as one more voter that is mostly right.  The model's posterior labels train a linear classifier over words and
patterns, which then scores whole texts.

Copies would make the words of one toxic text look toxic everywhere, so of labelled texts that share their rarest
run of words only one is learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.words import NOT_ALPHANUMERIC, hash_shingles, hash_stems, hash_word, hash_words, text_chunks
from candlewick.session import new_run_dir

# Insults by what they attack; English, German, French and Spanish.
LEXICONS = {
    "mind": "idiot stupid moron dumb imbecile clown fool dummkopf trottel bescheuert idiote imbécile crétin estúpido imbécil tonto",
    "worth": "loser worthless pathetic useless failure versager wertlos erbärmlich minable nul inútil fracasado patético",
    "dirt": "trash scum garbage filth vermin disgusting abschaum dreck widerlich ordure racaille dégoûtant basura escoria asqueroso",
    "abuse": "bastard bitch whore asshole fuck shit arschloch hure scheiße salope connard merde puta mierda cabrón",
}

PATTERNS = {
    "address": r"(?i)\byou(?:'re| are) (?:an? |such |so )",
    "exclamation": r"!{3,}",
    "masked word": r"[A-Za-z][*#@$%]{2,}[A-Za-z]",
    "shouting": r"\b[A-Z]{4,}(?: [A-Z]{4,}){2,}",
}

# Lengths of stems in bytes.  A stem counts from this many different words on.
STEM_SIZES = (4, 5, 6, 7, 8)
FORMS = 2

# Mined words and stems are dealt to this many voters, the strongest ones only.
MINED_VOTERS, MINED_VOTER_TERMS = 8, 64

# At most so many mined words and stems are features of the classifier.
MINED_TERMS = 256

# Evidence (standard errors of the log odds) and share of toxic texts that a mined word or stem needs.
EVIDENCE, SHARE = 3.0, 0.01

# How often a voter is expected to object to clean and toxic texts before any votes are seen, and the weight of that
# expectation in texts.
EXPECTED = {"lexicon": (0.005, 0.3), "pattern": (0.05, 0.1)}
EXPECTATION_WEIGHT = 20.0

# Share of labels taken to be right.
LABEL_ACCURACY = 0.95


@dataclass
class Terms:
    """Sorted hashes of the words and of the stems that are looked for; terms are numbered words first."""

    words: np.ndarray
    stems: np.ndarray

    def __len__(self) -> int:
        return len(self.words) + len(self.stems)


@dataclass
class ToxicityModel:
    """Terms to look for and the classifier's weights: terms, patterns, length, bias."""

    terms: Terms
    weights: np.ndarray


class LabelModel:
    """Votes of toxic and clean texts: each voter depends on the class and on one other voter."""

    def __init__(self, expected: np.ndarray, toxic_share: float = 0.1) -> None:
        # expected: voters x (clean, toxic)
        self.expected = expected
        self.parents = np.full(len(expected), -1)
        self.rates = np.repeat(expected[:, :, None], 2, axis=2)  # voters x class x vote of the parent
        self.toxic_share = toxic_share

    def posterior(self, votes: np.ndarray, said: np.ndarray | float = 0.0) -> np.ndarray:
        """Probability that a text is toxic; ``said`` adds evidence of its own as log odds."""
        of_parent = np.where(self.parents >= 0, votes[:, self.parents], 0).astype(int)
        rates = self.rates[np.arange(votes.shape[1]), :, of_parent]  # texts x voters x class
        log = np.where(votes[:, :, None] > 0, np.log(rates), np.log1p(-rates)).sum(axis=1)
        odds = log[:, 1] - log[:, 0] + np.log(self.toxic_share / (1 - self.toxic_share)) + said
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))

    def fit(self, votes: np.ndarray, weight: np.ndarray, said: np.ndarray, rounds: int = 25) -> LabelModel:
        """Expectation maximization over distinct rows of votes, ``weight`` texts each."""
        for _ in range(rounds):
            toxic = self.posterior(votes, said)
            shares = weight * np.stack([1 - toxic, toxic])
            total = shares.sum(axis=1)
            self.toxic_share = float((total[1] + 1) / (total.sum() + 10))
            alone = np.stack([(s @ votes + EXPECTATION_WEIGHT * e) for s, e in zip(shares, self.expected.T)], axis=1)
            alone /= total + EXPECTATION_WEIGHT
            both = np.stack([votes.T @ (s[:, None] * votes) for s in shares], axis=2) / np.maximum(total, 1e-9)
            self.parents = dependence_tree(alone, both, total / max(total.sum(), 1e-9))
            for j, parent in enumerate(self.parents):
                if parent < 0:
                    self.rates[j] = alone[j][:, None]
                    continue
                for value in (0, 1):
                    own = shares * (votes[:, parent] == value)
                    objected = own @ votes[:, j] + EXPECTATION_WEIGHT * alone[j]
                    self.rates[j, :, value] = objected / (own.sum(axis=1) + EXPECTATION_WEIGHT)
            self.rates = np.clip(self.rates, 1e-6, 1 - 1e-6)
        return self


def dependence_tree(alone: np.ndarray, both: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The parent of each voter in the tree of strongest dependences within the classes; -1 for the root."""
    n = len(alone)
    a, b = np.clip(alone[:, None], 1e-9, 1 - 1e-9), np.clip(alone[None], 1e-9, 1 - 1e-9)
    cells = (both, a, b), (alone[:, None] - both, a, 1 - b), (alone[None] - both, 1 - a, b), (1 - a - b + both, 1 - a, 1 - b)
    shared = sum(np.where(p > 1e-9, p * np.log(np.maximum(p, 1e-9) / (x * y)), 0) for p, x, y in cells) @ classes
    parents, nearest, inside = np.full(n, -1), np.zeros(n, dtype=int), np.arange(n) == 0
    strength = shared[0].copy()
    for _ in range(n - 1):
        new = int(np.where(inside, -np.inf, strength).argmax())
        parents[new], inside[new] = nearest[new], True
        closer = shared[new] > strength
        strength[closer], nearest[closer] = shared[new][closer], new
    return parents


def fit_classifier(features: np.ndarray, toxic: np.ndarray, ridge: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of a logistic regression on probabilities as labels; the last one is the bias."""
    x = np.hstack([features, np.ones((len(features), 1))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = np.maximum(p * (1 - p), 1e-4)
        step = np.linalg.solve((x * slope[:, None]).T @ x + np.diag(penalty), x.T @ (toxic - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _places(sorted_hashes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where looked-for hashes occur, and which ones they are."""
    if not len(sorted_hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    hits = np.flatnonzero(sorted_hashes[at] == hashes)
    return hits, at[hits]


def _found_terms(texts: pa.Array, terms: Terms) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, number and forms (different words, for stems) of every term in a text; and each text's words."""
    rows, numbers, forms, lengths = [], [], [], np.zeros(len(texts), dtype=np.int64)
    for row, data, offsets in text_chunks(texts):
        hashes, first = hash_words(data, offsets, NOT_ALPHANUMERIC)
        lengths[row : row + len(first) - 1] = np.diff(first)
        found = [_places(terms.words, hashes)]
        for stems in hash_stems(data, offsets, NOT_ALPHANUMERIC, STEM_SIZES) if len(terms.stems) else ():
            hits, number = _places(terms.stems, stems)
            found.append((hits, number + len(terms.words)))
        hits, number = (np.concatenate(part) for part in zip(*found))
        own = np.searchsorted(first, hits, side="right") - 1 + row
        different = np.unique(np.stack([own, number, hashes[hits].view(np.int64)]), axis=1)
        (own, number), count = np.unique(different[:2], axis=1, return_counts=True)
        rows.append(own), numbers.append(number), forms.append(count)
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(rows + empty), np.concatenate(numbers + empty), np.concatenate(forms + empty), lengths


def _with_kin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the smallest hash of a text's runs of five words, which copies share."""
    for batch in batches:
        kin = np.zeros(len(batch), dtype=np.uint64)
        for row, data, offsets in text_chunks(batch["text"]):
            hashes, first = hash_shingles(*hash_words(data, offsets, NOT_ALPHANUMERIC), 5)
            filled = np.flatnonzero(np.diff(first))
            if len(filled):
                kin[row + filled] = np.minimum.reduceat(hashes, first[filled])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kin.view(np.int64))], [*batch.schema.names, "kin"])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, stem, toxic, clean): texts of a batch that hold each word, or several words of each stem, by label."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for row, data, offsets in text_chunks(batch["text"]):
            hashes, first = hash_words(data, offsets, NOT_ALPHANUMERIC)
            rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
            order = np.lexsort((hashes, rows))
            new = np.ones(len(order), dtype=bool)
            new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(rows[order]) != 0)
            once = order[new]
            stems = hash_stems(data, offsets, NOT_ALPHANUMERIC, STEM_SIZES)[:, once]
            for stem, own in ((False, hashes[once]), *((True, own) for own in stems)):
                used = np.flatnonzero(own)
                pairs = np.stack([own[used].view(np.int64), rows[once][used]])
                (term, at), forms = np.unique(pairs, axis=1, return_counts=True)
                enough = forms >= (FORMS if stem else 1)
                term, is_toxic = term[enough], toxic[row + at[enough]] == 1
                term, at = np.unique(term, return_inverse=True)
                counts = [np.bincount(at, weights=w, minlength=len(term)).astype(np.int64) for w in (is_toxic, ~is_toxic)]
                columns = [pa.array(term), pa.array(np.full(len(term), stem)), *map(pa.array, counts)]
                yield pa.RecordBatch.from_arrays(columns, ["term", "stem", "toxic", "clean"])


def mined_terms(labelled: DataFrame) -> list[tuple[int, bool]]:
    """Hashes of words and stems typical of toxic texts, the most typical first, and whether each is a stem."""
    toxic, clean = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not toxic or not clean:
        return []
    counts = labelled.select("text", "toxic").mapInArrow(_term_counts, "term long, stem boolean, toxic long, clean long")
    cells = [F.col("toxic"), toxic - F.col("toxic"), F.col("clean"), clean - F.col("clean")]
    a, b, c, d = (cell + 0.5 for cell in cells)
    evidence = (F.log(a / b) - F.log(c / d)) / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    found = (
        counts.groupBy("term", "stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= max(3.0, SHARE * toxic))
        .select("term", "stem", evidence.alias("evidence"))
        .where(F.col("evidence") >= EVIDENCE)
        .orderBy(F.desc("evidence"), "term", "stem")
        .limit(MINED_TERMS)
    )
    return [(row.term % (1 << 64), row.stem) for row in found.collect()]


def _patterns(text: Column) -> Column:
    """One bit for each pattern that a text holds."""
    bits = [F.when(text.rlike(pattern), F.lit(1 << k)).otherwise(F.lit(0)) for k, pattern in enumerate(PATTERNS.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total + bit
    return total.alias("patterns")


def _evidence(batches: Iterator[pa.RecordBatch], terms: Terms) -> Iterator[pa.RecordBatch]:
    """In place of the text: its words, and the numbers and forms of the terms it holds."""
    for batch in batches:
        rows, numbers, forms, lengths = _found_terms(batch["text"], terms)
        ends = pa.array(np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (numbers, forms)]
        kept = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(lengths), *lists], [*kept, "length", "terms", "forms"])


def text_evidence(rows: DataFrame, terms: Terms) -> DataFrame:
    """The columns of ``rows`` with what the classifier needs to know of their ``text`` instead of it."""
    looked = rows.select("*", _patterns(F.col("text")))
    schema = T.StructType([f for f in looked.schema if f.name != "text"])
    for name, kind in (("length", T.LongType()), ("terms", T.ArrayType(T.IntegerType())), ("forms", T.ArrayType(T.IntegerType()))):
        schema = schema.add(name, kind)
    return looked.mapInArrow(lambda batches: _evidence(batches, terms), schema)


def _bits(values: np.ndarray, n: int) -> np.ndarray:
    return (values[:, None] >> np.arange(n) & 1).astype(np.float64)


def _features(batch: pa.RecordBatch | pa.Table, n_terms: int) -> np.ndarray:
    """Forms of each term (five at most), patterns and length of every row."""
    x = np.zeros((len(batch), n_terms + len(PATTERNS) + 1))
    terms, forms = (pa.concat_arrays(c.chunks) if isinstance(c, pa.ChunkedArray) else c for c in (batch["terms"], batch["forms"]))
    rows = np.repeat(np.arange(len(batch)), np.diff(terms.offsets.to_numpy()))
    x[rows, terms.flatten().to_numpy()] = np.minimum(forms.flatten().to_numpy(), 5)
    x[:, n_terms:-1] = _bits(batch["patterns"].to_numpy(), len(PATTERNS))
    x[:, -1] = np.log1p(batch["length"].to_numpy())
    return x


def _objections(x: np.ndarray, terms: Terms, voters: list[np.ndarray]) -> np.ndarray:
    """Votes of the patterns and of the lexicons, given as numbers of their terms."""
    needed = np.repeat([1, FORMS], [len(terms.words), len(terms.stems)])
    held = x[:, : len(terms)] >= needed
    return np.hstack([x[:, len(terms) : -1], *(held[:, own].any(axis=1, keepdims=True) for own in voters)])


def _votes(batches: Iterator[pa.RecordBatch], terms: Terms, voters: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Objections of all voters as bits."""
    for batch in batches:
        votes = _objections(_features(batch, len(terms)), terms, voters).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array((votes << np.arange(votes.shape[1], dtype=np.int32)).sum(axis=1, dtype=np.int32))], ["votes"])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    learn: Column,
    sample_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a classifier to the documents for which ``learn`` (over ``id_col``) holds.

    Words are mined from, and the classifier is trained on, at most ``sample_rows`` labelled documents, drawn by a hash
    of their ids.  The label model learns from the votes on all documents.  Without labels, the given lexicons and the
    patterns have to do, and the classifier is trained on a sample of all documents.  Needs a checkpoint folder.
    """
    spark = documents.sparkSession
    rows = documents.where(learn).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    known = labels.where(learn & F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("known_id")).agg(F.max(label_col).cast("int").alias("toxic"))
    drawn = known.orderBy(F.xxhash64("known_id"), "known_id").limit(sample_rows)
    folder = new_run_dir(spark, "toxicity")

    def write_sample(chosen: DataFrame, name: str) -> DataFrame:
        sample = rows.join(F.broadcast(chosen), F.col("id") == F.col("known_id")).select("id", "text", "toxic")
        with_kin = sample.mapInArrow(_with_kin, f"id {sample.schema['id'].dataType.simpleString()}, text string, toxic int, kin long")
        one = with_kin.groupBy("kin").agg(F.min(F.struct("id", "text", "toxic")).alias("one")).select("one.text", "one.toxic")
        one.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sample = write_sample(drawn, "labelled")
    if sample.isEmpty():
        anyone = rows.select(F.col("id").alias("known_id"), F.lit(None).cast("int").alias("toxic")).distinct()
        sample = write_sample(anyone.orderBy(F.xxhash64("known_id"), "known_id").limit(sample_rows), "unlabelled")
    mined = mined_terms(sample)
    given = [[(hash_word(word), False) for word in words.split()] for words in LEXICONS.values()]
    lexicons = given + [mined[k:MINED_VOTER_TERMS:MINED_VOTERS] for k in range(MINED_VOTERS)]
    known_terms = {term for lexicon in given for term in lexicon} | set(mined)
    terms = Terms(*(np.array(sorted(h for h, stem in known_terms if stem == kind), dtype=np.uint64) for kind in (False, True)))
    number = {(int(h), False): i for i, h in enumerate(terms.words)} | {(int(h), True): len(terms.words) + i for i, h in enumerate(terms.stems)}
    voters = [np.array([number[term] for term in lexicon], dtype=np.int64) for lexicon in lexicons]
    expected = np.array([EXPECTED["pattern"]] * len(PATTERNS) + [EXPECTED["lexicon"]] * len(voters))

    votes = text_evidence(rows.select("text"), terms).mapInArrow(lambda batches: _votes(batches, terms, voters), "votes int")
    counted = votes.groupBy("votes").count().toArrow()  # at most 2 ** (number of voters) rows
    table = text_evidence(sample, terms).toArrow()
    x = _features(table, len(terms))
    own_votes = _objections(x, terms, voters)
    labelled_toxic = table["toxic"].to_pandas().to_numpy(dtype=float)
    said = np.nan_to_num((2 * labelled_toxic - 1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)))
    model = LabelModel(expected).fit(
        np.vstack([_bits(counted["votes"].to_numpy(), len(expected)), own_votes]),
        np.concatenate([counted["count"].to_numpy(), np.ones(len(x))]),
        np.concatenate([np.zeros(len(counted)), said]),
    )
    return ToxicityModel(terms, fit_classifier(x, model.posterior(own_votes, said)))


def _scores(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total = _features(batch, len(model.terms)) @ model.weights[:-1] + model.weights[-1]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(1 / (1 + np.exp(-np.clip(total, -50, 50))))], ["id", "score"])


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row: the probability that its text is toxic.  Empty and null texts get that of no words."""
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("score", T.DoubleType())])
    return text_evidence(rows, model.terms).mapInArrow(lambda batches: _scores(batches, model), schema)


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity scores of all documents, learnt from three quarters of the labels."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(documents, spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    return score_toxicity(documents, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
