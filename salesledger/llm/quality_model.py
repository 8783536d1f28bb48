"""Scores documents for quality with a factorisation machine over hashed words, structure statistics and length.

The machine learns a weight for every feature and a short vector whose products
weigh every pair of features.  Scoring a text takes time in proportion to its
words, because the sum over all pairs equals half of the squared sum minus the
sum of squares.  Spark's own ``FMClassifier`` does the fitting and scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.texts import staged, words


#: How many numbers describe a text's structure and length.
STATISTICS = 10


def _share(text: Column, pattern: str) -> Column:
    """How much of a text is characters that match a pattern."""
    return (F.size(F.split(text, pattern)) - 1) / F.greatest(F.length(text), F.lit(1))


def features(docs: DataFrame, buckets: int) -> DataFrame:
    """``row``, all columns of a document, and ``features``: hashed lower-case words (unit length) and structure
    statistics from 0 to about 1.

    Only the text and its recorded length, ``n_chars`` if there is one, are used.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    length = F.length(text)
    recorded = F.coalesce(F.col("n_chars").cast("long"), length) if "n_chars" in docs.columns else length
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), text.alias("text"), F.greatest(recorded, F.lit(0)).alias("chars"))
    rows = rows.withColumn("words", words(F.lower("text")))
    lines = F.split("text", "\n")
    n = F.greatest(F.size("words"), F.lit(1))
    statistics = [
        _share(F.col("text"), r"[A-Z]"),
        5 * _share(F.col("text"), r"[#*$%&|<>]"),
        5 * _share(F.col("text"), r"[!?|]"),
        5 * _share(F.col("text"), r"[0-9]"),
        _share(F.col("text"), r"[.,]"),
        F.size(F.array_distinct("words")) / n,
        F.size(F.array_distinct(lines)) / F.size(lines),
        F.least(F.length("text") / n / 20, F.lit(1.0)),
        F.log1p(n) / 12,
        F.log1p("chars") / 14,
    ]
    rows = rows.select("row", "words", array_to_vector(F.array(*[s.cast("double") for s in statistics])).alias("structure"))
    rows = HashingTF(inputCol="words", outputCol="counts", numFeatures=buckets).transform(rows)
    rows = Normalizer(inputCol="counts", outputCol="unit").transform(rows)
    rows = VectorSizeHint(inputCol="structure", size=STATISTICS, handleInvalid="optimistic").transform(rows)
    rows = VectorAssembler(inputCols=["unit", "structure"], outputCol="features").transform(rows)
    return rows.select("row", "features")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, buckets: int = 256, seed: int = 17
) -> FMClassificationModel | None:
    """Fit the machine on documents with a label (``doc_id``, ``quality`` 0 or 1).

    At most ``max_rows`` labelled documents are used, picked by a hash of their
    id.  Returns None where the labels do not hold both classes.
    """
    picked = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    picked = staged(picked.select(F.col("doc_id").alias("labelled"), F.col("quality").cast("double").alias("label")), "quality")
    known = docs.join(picked, F.col("doc_id") == F.col("labelled"))
    rows = features(known.select("label", *[docs[c] for c in ("text", "n_chars") if c in docs.columns]), buckets)
    rows = staged(rows.select("features", "row.label"), "quality").coalesce(8).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        machine = FMClassifier(factorSize=4, maxIter=40, stepSize=0.1, regParam=0.01, initStd=0.05, seed=seed)
        return machine.fit(rows)
    finally:
        rows.unpersist()


def score_quality(
    docs: DataFrame, model: FMClassificationModel | None, good_from: float = 0.3, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score every document: the columns to ``keep``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``good_from``).

    Null and empty texts are scored like others, on the statistics of an empty
    text.  Without a model (no labels of both classes) every score is 1, so
    that nothing is rejected on no evidence.  Repeated rows are scored each;
    an empty table gives no rows.
    """
    if model is None:
        scored = docs.select(*keep, F.lit(1.0).alias("score"))
    else:
        rows = model.transform(features(docs, model.numFeatures - STATISTICS))
        scored = rows.select(*[F.col("row")[c].alias(c) for c in keep], vector_to_array("probability")[1].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= good_from).cast("int"))
