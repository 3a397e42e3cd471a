"""Train and apply a toxicity classifier: gradient-boosted trees with isotonic calibration.

Lexicon features are cross-fitted to prevent target leakage: each fold's features use only the
counts from the other folds. Otherwise the trees would overfit to the lexicon.
"""

import functools
import json
import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from sigsieve.defaults import SEED, VECTOR
from sigsieve.errors import MissingClassError
from sigsieve.llm.support.arrays import matrix_as_lists, reduce_rows
from sigsieve.llm.support.execution import (
    MEGABYTE,
    Batches,
    Columns,
    annotate,
    column,
    map_batches,
    text_column,
    text_slices,
    unique_column_name,
)
from sigsieve.llm.support.tables import (
    ScratchTables,
    broadcast_if_small,
    scratch_tables,
)
from sigsieve.llm.support.words import hash_strings, split_lowercase_words, ngram_hashes
from sigsieve.llm.toxicity.features import build_feature_matrix
from sigsieve.llm.toxicity.lexicon import Lexicon, learn_lexicon
from sigsieve.models.saving import save_model
from sigsieve.models.training import build_training_set
from sigsieve.operators.frames import first_row_per_group, create_small_dataframe
from sigsieve.sources import files

logger = logging.getLogger(__name__)

_N_FOLDS = 8
_N_CALIBRATION_FOLDS = 2
_SLICE_BYTES = 3 * MEGABYTE


def _with_tree_score(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    scored_df = trees.transform(df.withColumn("features", array_to_vector("features")))
    return scored_df.withColumn("tree_score", vector_to_array("probability")[1])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. If training lacked a class, it has no trees and scores every text 0."""

    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(
        self, docs: DataFrame, text: str = "text", output: str = "toxicity"
    ) -> DataFrame:
        """Add the toxicity probability, which depends only on the text.

        Null or empty texts are treated as having no words. Duplicate rows are scored independently.
        """
        if self.trees is None:
            return docs.withColumn(output, lit(0.0))
        lexicon = self.lexicon

        def extract_features(texts: pa.Array) -> Columns:
            return (matrix_as_lists(build_feature_matrix(texts, lexicon)),)

        df = docs.select(struct("*").alias("doc"), text_column(text).alias("text"))
        df = annotate(
            df, col("text"), extract_features, "features array<double>", _SLICE_BYTES
        )
        scored_df = self.calibration.transform(_with_tree_score(self.trees, df))
        input_cols = [
            col("doc")[name].alias(name) for name in docs.drop(output).columns
        ]
        return scored_df.select(*input_cols, col("calibrated").alias(output))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below the threshold, with their original columns."""
        score_col = unique_column_name(docs, "toxicity")
        return (
            self.score(docs, text, score_col)
            .where(col(score_col) < threshold)
            .drop(score_col)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to the folder, overwriting any existing one. Requires fitted trees."""
        if self.trees is None:
            raise MissingClassError(
                "A model that was fitted without both labels cannot be saved"
            )
        save_model(self.trees, files.join(folder, "trees"))
        save_model(self.calibration, files.join(folder, "calibration"))
        lexicon_data = self.lexicon.terms.to_pylist(), self.lexicon.n_texts.tolist()
        files.write_text(
            spark, files.join(folder, "lexicon.json"), json.dumps(lexicon_data)
        )


def load_toxicity(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load a model saved by ``ToxicityModel.save``."""
    terms, n_texts = json.loads(
        files.read_text(spark, files.join(folder, "lexicon.json"))
    )
    return ToxicityModel(
        Lexicon(pa.array(terms, pa.string()), np.array(n_texts, np.int32)),
        GBTClassificationModel.load(files.join(folder, "trees")),
        IsotonicRegressionModel.load(files.join(folder, "calibration")),
    )


def _compute_minhashes(texts: pa.Array) -> Columns:
    """Compute a word n-gram MinHash per text, shared by duplicates and most near-duplicates."""
    words = split_lowercase_words(texts)
    hashes, starts = ngram_hashes(words.hashes(), words.offsets, 8)
    minhashes = reduce_rows(
        np.minimum, hashes.view(np.int64), np.searchsorted(starts, words.offsets)
    )
    return (np.where(minhashes == 0, hash_strings(texts).view(np.int64), minhashes),)


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, scratch: ScratchTables
) -> DataFrame:
    """Sample and deduplicate labelled texts, adding ``fold``. An id with both labels is toxic."""
    labels = labels.where("label IN (0, 1)").join(docs.select("id"), "id", "semi")
    labels = labels.groupBy("id").agg(F.max("label").cast("int").alias("label"))
    sampled_labels = scratch.store(
        labels.orderBy(xxhash64("id"), "id").limit(max_rows), "labels"
    )
    texts = docs.join(broadcast_if_small(sampled_labels), "id")
    texts = annotate(texts, col("text"), _compute_minhashes, "family bigint")
    deduplicated_df = first_row_per_group(texts, ["family", "label"], "id, text")
    fold_expr = f"int(pmod(xxhash64(family), {_N_FOLDS})) AS fold"
    return scratch.store(
        deduplicated_df.selectExpr("text", "label", fold_expr), "sample"
    )


def _cross_fitted_features(lexicon: Lexicon, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for fold in pc.unique(batch["fold"]).to_pylist():
            for chunk in text_slices(
                [batch.filter(pc.equal(batch["fold"], fold))], _SLICE_BYTES
            ):
                features = build_feature_matrix(
                    chunk["text"], lexicon.without_fold(fold)
                )
                yield chunk["label"], chunk["fold"], matrix_as_lists(features)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = 40_000,
    max_terms: int = 100_000,
    n_trees: int = 20,
    max_depth: int = 3,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1; other labels are ignored.

    Training uses at most ``max_labelled_rows`` ids, sampled by hash. The lexicon considers the
    ``max_terms`` most frequent words and stems in toxic documents. A quarter of the sample is held
    out for calibration, unless that would leave the training set without both classes.
    """
    spark = docs.sparkSession
    texts = docs.select(column(key).alias("id"), text_column(text).alias("text"))
    labels = labels.select(
        column(key).alias("id"), column(label).cast("double").alias("label")
    )

    with scratch_tables(spark, "toxicity") as scratch:
        sample_df = _build_training_sample(texts, labels, max_labelled_rows, scratch)
        fold_counts = sample_df.groupBy("fold", "label").count().collect()
        if len({row.label for row in fold_counts}) < 2:
            logger.warning(
                "The labels lack toxic or clean documents, so every text will score 0"
            )
            return ToxicityModel()
        can_hold_out = (
            len({row.label for row in fold_counts if row.fold >= _N_CALIBRATION_FOLDS})
            == 2
        )
        is_holdout = col("fold") < (_N_CALIBRATION_FOLDS if can_hold_out else 0)

        lexicon = learn_lexicon(sample_df, _N_FOLDS, max_terms)
        schema = "label double, fold int, features array<double>"
        features_df = map_batches(
            sample_df, functools.partial(_cross_fitted_features, lexicon), schema
        )
        features_df = scratch.store(features_df, "features")

        training = build_training_set(
            features_df.where(~is_holdout).withColumnRenamed("features", VECTOR)
        )
        booster = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, maxBins=64, seed=SEED
        )
        trees = training.fit(booster)

        # Add both endpoints so the curve spans 0 to 1 even with few calibration rows.
        endpoints_df = create_small_dataframe(
            spark, [(0.0, 0.0), (1.0, 1.0)], "tree_score double, label double"
        )
        calibration_df = _with_tree_score(trees, features_df.where(is_holdout)).select(
            endpoints_df.columns
        )
        isotonic = IsotonicRegression(
            featuresCol="tree_score", predictionCol="calibrated"
        )
        return ToxicityModel(
            lexicon, trees, isotonic.fit(calibration_df.union(endpoints_df))
        )
