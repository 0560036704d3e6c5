"""A linear toxicity classifier trained on the label model's probabilistic labels."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    udf,
    when,
    xxhash64,
)

from almoner.llm.batches import configure_arrow_batch_size, iter_text_chunks
from almoner.llm.documents import staged, text_or_empty
from almoner.llm.toxicity.label_model import LabelModel, logistic
from almoner.llm.toxicity.mining import mine_lexicons, select_discriminative_terms
from almoner.llm.toxicity.voters import LEXICONS, PATTERNS, Voters

MAX_LABELLED = 20_000
MAX_TERMS = 4_096
# The label model needs one count per vote combination, so this bounds the driver-side collect.
MAX_VOTERS = 20
# L2 regularization strength, expressed as an equivalent number of documents.
PRIOR_STRENGTH = 1.0
# Round weights to this many decimals to mask nondeterminism from task completion order.
WEIGHT_DECIMALS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the voters, their label model, and a weight for each voter and term."""

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text as a whole is toxic. Null text is scored as empty."""
        voters = self.voters
        weights = self.weights
        intercept = self.intercept

        @arrow_udf("double")
        def compute_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_chunks(batches):
                features = voters.features(texts)
                rows = pc.list_parent_indices(features).to_numpy()
                weight_sums = np.bincount(
                    rows, weights[features.flatten().to_numpy()], len(texts)
                )
                yield pa.array(logistic(intercept + weight_sums))

        return compute_scores(make_valid_utf8(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Collection[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_labelled: int = MAX_LABELLED,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text), given ``labels`` (doc_id, toxic) for a subset.

    Up to ``max_labelled`` labels, sampled by id hash, are used to mine additional lexicons, select
    up to ``max_terms`` terms and anchor the label model. Vote counting and classifier training use
    every document. Without labels, the model relies only on the supplied lexicons and patterns.

    Labels with a null id or value are ignored, and an id is toxic if any of its labels is toxic.
    Null text is treated as empty, duplicate rows each count, and other columns are ignored. If
    ``docs`` is empty, the model classifies every text as clean.
    """
    configure_arrow_batch_size(docs.sparkSession)
    sampled_labels = staged(
        labels.select("doc_id", col("toxic").cast("boolean").alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled)
    )
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    texts_with_labels = texts.join(broadcast(sampled_labels), "doc_id", "left")
    examples = staged(
        texts_with_labels.filter(col("toxic").isNotNull())
        .select("text", "toxic")
        .distinct()
    )
    terms = select_discriminative_terms(examples, max_terms)
    voters = Voters({**lexicons, **mine_lexicons(examples, terms)}, patterns, terms)
    if len(voters.names) > MAX_VOTERS:
        raise ValueError(
            f"at most {MAX_VOTERS} voters are allowed; merge some of {voters.names}"
        )

    @arrow_udf("array<int>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(voters.features, iter_text_chunks(batches))

    # Aggregate documents with identical features and label (most clean ones) into a single count.
    feature_counts = staged(
        texts_with_labels.select(extract_features("text").alias("features"), "toxic")
        .groupBy("features", "toxic")
        .agg(count("*").alias("documents"))
        .withColumn(
            "votes", F.filter("features", lambda feature: feature < len(voters.names))
        )
    )
    label_model, posteriors = _fit_label_model(feature_counts, len(voters.names))
    soft_labels_df = feature_counts.join(broadcast(posteriors), "votes").withColumn(
        "belief", coalesce(col("toxic").cast("double"), "posterior")
    )
    weights, intercept = _fit_weights(
        soft_labels_df, voters.feature_count, label_model.prior
    )
    return ToxicityModel(voters, label_model, weights, intercept)


def _fit_label_model(
    feature_counts: DataFrame, num_voters: int
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and (votes, posterior) for each observed vote combination."""
    vote_counts = (
        feature_counts.groupBy("votes", "toxic")
        .agg(F.sum("documents").alias("documents"))
        .collect()
    )
    vote_counts.sort(key=lambda row: (row.votes, str(row.toxic)))
    votes = np.zeros((len(vote_counts), num_voters), bool)
    for vote_vector, row in zip(votes, vote_counts):
        vote_vector[row.votes] = True
    counts = np.array([row.documents for row in vote_counts], float)
    model = LabelModel.fit(
        votes, counts, np.array([row.toxic for row in vote_counts], float)
    )
    posteriors = {
        tuple(row.votes): float(p)
        for row, p in zip(vote_counts, model.posterior(votes))
    }
    table = pa.table(
        {
            "votes": pa.array(posteriors.keys(), pa.list_(pa.int32())),
            "posterior": pa.array(posteriors.values(), pa.float64()),
        }
    )
    return model, feature_counts.sparkSession.createDataFrame(table)


def _fit_weights(
    soft_labels_df: DataFrame, num_features: int, prior: float
) -> tuple[np.ndarray, float]:
    """Fit logistic regression, counting each document in both classes weighted by probability."""
    toxic_prob = col("belief")
    doc_count = col("documents")
    total, expected_toxic = soft_labels_df.agg(
        F.sum(doc_count), F.sum(toxic_prob * doc_count)
    ).first()
    if not total or expected_toxic in (0, total):
        return np.zeros(num_features), math.log(prior / (1 - prior))

    @udf(VectorUDT(), useArrow=False)
    def to_sparse_vector(features: list[int]) -> SparseVector:
        return SparseVector(num_features, features, np.ones(len(features)))

    label = col("label")
    training_df = (
        soft_labels_df.withColumn("features", to_sparse_vector("features"))
        .withColumn("label", explode(lit([0.0, 1.0])))
        .withColumn(
            "weight", doc_count * when(label == 1, toxic_prob).otherwise(1 - toxic_prob)
        )
        .filter(col("weight") > 0)
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_STRENGTH / total,
        standardization=False,
        maxIter=60,
    ).fit(training_df)
    weights = model.coefficients.toArray().round(WEIGHT_DECIMALS)
    return weights, round(model.intercept, WEIGHT_DECIMALS)
