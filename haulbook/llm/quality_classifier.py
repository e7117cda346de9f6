"""Train a text quality classifier on labelled documents and use it to score and filter a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, xxhash64

from haulbook.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from haulbook.llm.quality_features import FEATURES, extract_features
from haulbook.llm.texts import Texts, make_text_udf
from haulbook.sources.scratch import materialize

QUALITY_THRESHOLD = 0.7


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train a model to predict `labels.quality` (0 or 1) from the text of `documents`, joined on `doc_id`.

    At most `max_examples` labelled documents are sampled, by the hash of their id. This also bounds
    the number of ids broadcast and the number of feature rows collected to the driver for fitting.

    Labels that are null, have a null id or match no document are ignored. A document with multiple
    labels counts once, with their mean as its target. If there are no labels, every score is 0.5.
    """
    id_hash = xxhash64("doc_id")
    targets = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    labelled = materialize(
        targets.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    # Pre-filter by hash to about twice `max_examples` rows, to bound the input of the single task that takes the top N.
    num_labelled = max(labelled.count(), 1)
    hash_cutoff = (2**64 - 1) * min(
        2 * max_examples + 100, num_labelled
    ) // num_labelled - 2**63
    sampled = (
        labelled.where(id_hash <= hash_cutoff).orderBy(id_hash).limit(max_examples)
    )
    features_udf = make_text_udf(_feature_lists, pa.list_(pa.float32()))
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .select("doc_id", "target", features_udf("text").alias("features"))
        .orderBy(id_hash, "features")
        .limit(max_examples)
        .toArrow()
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        feature_matrix, examples["target"].to_numpy().astype(np.float64), boosting
    )


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the predicted probability that a text is high quality.

    Texts are never truncated. Null is scored as an empty string, and identical texts get identical scores.
    """
    return make_text_udf(
        lambda texts: pa.array(model.probability(extract_features(texts))), pa.float64()
    )(text)


def filter_by_quality_score(
    documents: DataFrame, model: AdditiveModel, pass_mark: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `pass_mark`, preserving all input columns regardless of their names.

    The score depends only on the row's text, so duplicate rows and null ids have no effect. Empty input gives
    empty output. No shuffle is required.
    """
    return documents.where(quality_score(model) >= pass_mark)


def _feature_lists(texts: Texts) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        extract_features(texts).ravel(), len(FEATURES)
    )
