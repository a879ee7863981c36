"""Logistic regression trained on review labels, saved in a store and evaluated on later reviews."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillsweep.functions.nulls import all_not_null, total
from tillsweep.functions.times import truncate_to_date
from tillsweep.sources.files import unique_name
from tillsweep.sources.scratch import materialize
from tillsweep.sources.store import Store, Table

log = logging.getLogger(__name__)

DEFAULT_SCORE = 0.5


@dataclass(frozen=True)
class ReviewClassifier:
    """Binary classifier that trains on `confirmed_<finding>` and scores each `key`.

    Predictions go in `<finding>_score`. Each training run appends a row to `quality` with the
    model path, test row count, positive test row count and ROC AUC. The model path is null unless
    the training set has both classes, and the AUC is null unless the test set does.
    """

    finding: str
    key: str
    quality: Table

    @property
    def score_column(self) -> str:
        return f"{self.finding}_score"

    @property
    def _note(self) -> str:
        return f"{self.finding}_model"

    def score(self, store: Store, features: DataFrame) -> DataFrame:
        """Add the score column using the saved model, or `DEFAULT_SCORE` if there is none."""
        model_path = store.notes.get(self._note)
        if model_path is None:
            return features.withColumn(self.score_column, lit(DEFAULT_SCORE))
        scored = PipelineModel.load(f"{store.root}/{model_path}").transform(features)
        probability = vector_to_array("probability")[1]
        return scored.select(*features.columns, probability.alias(self.score_column))

    def train_and_score(
        self, store: Store, features: DataFrame, reviews: DataFrame, holdout_start: date
    ) -> DataFrame:
        """Train on reviews before `holdout_start`, save the model and score every key.

        Later reviews are used only for evaluation. Undecided and undated reviews are ignored.
        """
        label = col(f"confirmed_{self.finding}")
        review_set = when(
            truncate_to_date("reviewed_ts") < holdout_start, "train"
        ).otherwise("test")
        labels = reviews.where(label.isin(0, 1) & all_not_null("reviewed_ts")).select(
            self.key,
            label.cast("double").alias("label"),
            review_set.alias("review_set"),
        )
        dataset = materialize(
            features.join(labels, self.key, "left").fillna({"review_set": "none"})
        )

        train_df = dataset.where(col("review_set") == "train")
        store.notes[self._note] = self._train(
            store, train_df, features.drop(self.key).columns
        )
        scored = self.score(store, dataset)
        self._record_quality(store, scored.where(col("review_set") == "test"))
        store.commit()
        return scored.select(self.key, "review_set", self.score_column)

    def _train(
        self, store: Store, train_df: DataFrame, feature_names: list[str]
    ) -> str | None:
        """Fit and save a model. Return its path in the store, or None if a class is missing."""
        if not _has_both_classes(train_df):
            return None
        stages = [
            VectorAssembler(inputCols=feature_names, outputCol="features"),
            LogisticRegression(regParam=0.01, tol=1e-4),
        ]
        model_path = f"models/{unique_name(self.finding)}"
        Pipeline(stages=stages).fit(train_df).save(f"{store.root}/{model_path}")
        return model_path

    def _record_quality(self, store: Store, test_df: DataFrame) -> None:
        auc = None
        if _has_both_classes(test_df):
            auc = BinaryClassificationEvaluator(
                rawPredictionCol=self.score_column
            ).evaluate(test_df)
        log.info("area under the ROC curve of the %s model: %s", self.finding, auc)
        metrics = test_df.agg(
            lit(store.notes[self._note]), count("*"), total("label"), lit(auc)
        )
        store.append(self.quality, metrics.toDF(*self.quality.schema))


def _has_both_classes(df: DataFrame) -> bool:
    return bool(df.agg(F.min("label") < F.max("label")).first()[0])
