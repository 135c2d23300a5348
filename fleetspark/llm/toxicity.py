"""Score texts for toxicity with a classifier that learns from many weak voters.

Terms that toxic examples have far more often than others become voters, beside general patterns such as shouting. A
label model estimates over all documents how reliable each voter is and which voters repeat each other, starting from
the examples. What it then believes of each document is what a linear classifier is trained on.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.tables import materialize, read_table

EXAMPLES = 20_000  # labelled rows that terms are looked for in, those with the least hash of their id
TERMS = 400  # voters at most
BEGINNINGS = range(3, 9)  # letters of a word's beginning that can be a term
DENSE = 150  # a beginning that one in so many different words has is a term of its own
NEWS = 1.1  # how many times the toxic examples of a related, clearer term another one must have
ROUNDS = 5
GROUPS_PER_TASK = 200_000  # sets of votes that a task sums up into one table of pairs
LINKED = 0.5  # correlation within a class from which voters count as repeating each other
WORD = re.compile(r"[^\W\d_]+")
PATTERNS = {
    "*shouting": re.compile(r"(?:\b[A-Z]{3,}\b\W+){4}"),
    "*outcry": re.compile(r"!{2,}"),
    "*masked": re.compile(r"\b\w+[*@#$]+\w+\b"),
    "*addressed": re.compile(r"\byou(?:'re| are)? (?:a|an|such|all)\b", re.IGNORECASE),
    "*stretched": re.compile(r"([a-z])\1{3,}"),
}
SILENT = "*silent"  # the voter that speaks when no term is found


def word_terms(word: str) -> list[str]:
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if n < len(word))]


def text_terms(text: str | None) -> set[str]:
    """The words of a text in lower case, their beginnings (``abc-``), and those that many of the words share (``abc-+``)."""
    words = set(WORD.findall((text or "").lower()))
    counts = Counter(term for word in words for term in word_terms(word))
    return counts.keys() | {term + "+" for term, n in counts.items() if n * DENSE >= len(words)}


def count_terms(examples: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """term and n, the examples (text, ...) that have it; only terms of ``among`` if given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                terms = text_terms(text.as_py())
                counts.update(terms if among is None else terms & among)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

    return examples.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def surprise(toxic: int, others: int, n_toxic: int, n_others: int) -> float:
    """The log-likelihood ratio of a term's counts against equal shares in both groups; 0 if toxic texts have it less often."""
    share = (toxic + others) / (n_toxic + n_others)
    if toxic * n_others <= others * n_toxic:
        return 0.0
    return 2 * sum(k * math.log(k / (n * p)) for k, n, p in (
        (toxic, n_toxic, share), (others, n_others, share), (n_toxic - toxic, n_toxic, 1 - share), (n_others - others, n_others, 1 - share)) if k)


def find_terms(examples: DataFrame) -> list[str]:
    """The terms that mark toxic examples (text, toxic), clearest first.

    A term must be clearer than chance would make the clearest of all terms, and not say the same as a clearer one
    that it begins with or that begins with it. What is collected is bounded by the number of examples.
    """
    size = dict(examples.groupBy("toxic").count().collect())
    toxic = {r["term"]: r["n"] for r in count_terms(examples.where("toxic = 1")).where("n > 2").collect()}
    others = {r["term"]: r["n"] for r in count_terms(examples.where("toxic = 0"), frozenset(toxic)).collect()}
    clear = {term: surprise(n, others.get(term, 0), size[1], size.get(0, 0)) for term, n in toxic.items()} if size.get(0) else {}
    limit, terms = 2 * math.log(len(clear) or 1) + 8, {}
    for term in sorted(clear, key=lambda t: (-clear[t], -len(t), t)):
        stem = term.rstrip("-+")
        related = terms.setdefault(stem[:BEGINNINGS[0]], [])
        if clear[term] > limit and all(toxic[term] > NEWS * toxic[t] for t, other in related if stem.startswith(other) or other.startswith(stem)):
            related.append((term, stem))
    return sorted((t for related in terms.values() for t, _ in related), key=lambda t: (-clear[t], t))[:TERMS]


def votes(terms: list[str]) -> Column:
    """The terms and patterns found in the column text, as an array; ``*silent`` if there is no term."""
    words, often, once = {t.rstrip("+") for t in terms}, [t for t in terms if t.endswith("+")], set(terms)
    starts = {t.rstrip("-")[:BEGINNINGS[0]] for t in words}

    @F.arrow_udf("array<string>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            body, counts = text.as_py() or "", Counter()
            distinct = set(WORD.findall(body.lower()))
            for word in distinct:
                if word[:BEGINNINGS[0]] in starts:
                    counts.update(t for t in word_terms(word) if t in words)
            found = once & counts.keys() | {t for t in often if counts[t[:-1]] * DENSE >= max(len(distinct), 1)} or {SILENT}
            rows.append(sorted(found | {name for name, pattern in PATTERNS.items() if pattern.search(body)}))
        return pa.array(rows, pa.list_(pa.string()))

    return find("text")


def believe(table: DataFrame, names: list[str]) -> DataFrame:
    """Add ``belief``, the label model's probability that a group of documents (votes, n, toxic, ...) is toxic.

    The model has two hidden classes. Each voter speaks at a rate of its own in either class. All rates are estimated
    in turn with the beliefs, over all documents; given labels stay. Voters that speak together more often than their
    class explains share their weight where they do. Rounds read one small row per different set of votes.
    """
    at = {name: i for i, name in enumerate(names)}
    k = len(names)
    tasks = table.count() // GROUPS_PER_TASK + 1

    def beliefs(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        sets = [np.array([at[v] for v in row.as_py()], int) for row in batch.column("votes")]
        odds = np.array([(weights[s] / linked[np.ix_(s, s)].sum(1)).sum() for s in sets]) + prior
        given = batch.column("toxic").to_numpy(zero_copy_only=False).astype(float)
        return np.where(np.isnan(given), 1 / (1 + np.exp(-np.clip(odds, -30, 30))), given), sets

    def tally(labelled: bool) -> tuple[np.ndarray, np.ndarray]:
        """For both classes, how many documents there are and how often each pair of voters speaks together."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, sizes = np.zeros((2, k, k)), np.zeros(2)
            for batch in batches:
                belief, sets = beliefs(batch)
                for p, n, s in zip(belief, batch.column("n").to_numpy(), sets):
                    for c, share in enumerate((n * (1 - p), n * p)):
                        pairs[c][np.ix_(s, s)] += share
                        sizes[c] += share
            values = np.concatenate([sizes, pairs.ravel()])
            some = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(values[some])], ["at", "value"])

        rows = table.where("toxic IS NOT NULL") if labelled else table
        sums = np.zeros(2 + 2 * k * k)
        for r in rows.select("votes", "n", "toxic").coalesce(tasks).mapInArrow(count, "at long, value double").groupBy("at").sum("value").collect():
            sums[r[0]] = r[1]
        return sums[:2], sums[2:].reshape(2, k, k)

    weights, linked, prior = np.zeros(k), np.eye(k), 0.0
    for turn in range(ROUNDS):
        sizes, pairs = tally(labelled=turn == 0)
        rates = (np.diagonal(pairs, axis1=1, axis2=2) + 0.5) / (sizes[:, None] + 1)
        together = pairs / np.maximum(sizes, 1)[:, None, None] - rates[:, :, None] * rates[:, None, :]
        spread = np.sqrt(rates * (1 - rates))
        linked = np.clip(together / (spread[:, :, None] * spread[:, None, :]), 0, 1).max(0)
        np.fill_diagonal(linked, 1)
        linked[linked < LINKED] = 0
        weights, prior = np.log(rates[1] / rates[0]), math.log((sizes[1] + 0.5) / (sizes[0] + 0.5))

    @F.arrow_udf("double")
    def belief(found: pa.Array, toxic: pa.Array) -> pa.Array:
        return pa.array(beliefs(pa.RecordBatch.from_arrays([found, toxic], ["votes", "toxic"]))[0])

    return table.withColumn("belief", belief("votes", "toxic"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score``, from 0 to 1, to documents (doc_id, text), of which ``labels`` (doc_id, toxic 0 or 1) covers some.

    Only texts go into a score. Rows that repeat an id are scored each by its text; of labels that contradict each other
    the lower one counts. NULL texts count as empty. Without toxic and other examples every score is 0.
    """
    known = materialize(labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.min("toxic").cast("int").alias("toxic")), "labels")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    examples = materialize(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"), "examples")
    terms = find_terms(examples)
    if not terms:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    found = materialize(docs.select("doc_id", votes(terms).alias("votes")), "votes")
    groups = materialize(found.join(known, "doc_id", "left").groupBy("votes", "toxic").agg(F.count("*").alias("n")), "vote-groups")
    names = [*terms, *PATTERNS, SILENT]
    vectors = CountVectorizerModel.from_vocabulary(names, "votes", "features")
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("belief").alias("weight")),
                             F.struct(F.lit(0.0).alias("label"), (1 - F.col("belief")).alias("weight"))))
    taught = materialize(believe(groups, names).select("votes", "n", both.alias("case")).select(
        "votes", "case.label", (F.col("n") * F.col("case.weight")).alias("weight")).where("weight > 0"), "beliefs")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(vectors.transform(taught))
    return model.transform(vectors.transform(found)).select("doc_id", vector_to_array("probability")[1].alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from a score of 0.5).

    A fifth of the documents, by a checksum of their id, is held out: their labels are not learnt from, so they show how
    good the scores are.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = score_toxicity(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
