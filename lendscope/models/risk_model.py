"""A trained classifier bundled with its fitted preprocessing."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.arithmetic import cap_at, floor_at_zero
from lendscope.models.boosted_trees import BINS, BaggedTrees, BinnedTrees, BoostedTrees
from lendscope.models.examples import FEATURES
from lendscope.models.families import ModelFamily, get_family
from lendscope.models.preparation import VECTOR, Preprocessor
from lendscope.models.space import Hyperparameters
from lendscope.operators.design import Design
from lendscope.sources.filesystem import join_path, read_json, write_json
from lendscope.sources.schemas import CLIENT_ID
from lendscope.sources.store import Store

PROBABILITY = "probability"

_PREPROCESSING_FILE = "preprocessing.json"
_CLASSIFIER_FOLDER = "classifier"


@dataclass(frozen=True)
class RiskModel:
    """Predicts default probabilities. Rows are scored independently, in batch or streaming queries.

    ``recipe`` specifies how the model's input columns are derived, or is None if the model uses raw columns.
    """

    family: ModelFamily
    settings: Hyperparameters
    design: Design
    preparation: Preprocessor
    classifier: Model | BinnedTrees
    recipe: Mapping | None = None

    def score(self, applicants: DataFrame, *passthrough: str) -> DataFrame:
        """Score applicants from the model's input columns, returning ``passthrough``, ID and default probability."""
        missing_columns = sorted(
            {predictor.source for predictor in self.design.predictors}
            - set(applicants.columns)
        )
        if missing_columns:
            raise ValueError(
                f"The model needs the column(s) {', '.join(missing_columns)}, which the applicants lack."
            )
        return self.score_features(
            applicants.select(
                *passthrough, CLIENT_ID, self.design.features().alias(FEATURES)
            )
        )

    def score_features(self, df: DataFrame) -> DataFrame:
        """Score encoded rows, replacing ``features`` with the default probability."""
        if isinstance(self.classifier, BinnedTrees):
            return df.withColumn(
                PROBABILITY, self.classifier.probability(self.preparation)
            ).drop(FEATURES)
        return self.score_vectors(
            df.select("*", self.preparation.vector()).drop(FEATURES)
        )

    def score_bins(self, df: DataFrame) -> DataFrame:
        """Score binned rows, replacing ``bins`` with the default probability. The binning must match the model's."""
        return df.withColumn(PROBABILITY, self.classifier.probability_of_bins()).drop(
            BINS
        )

    def score_vectors(self, df: DataFrame) -> DataFrame:
        """Score preprocessed rows with an MLlib model, replacing ``vector`` with the default probability."""
        classifier = self.classifier
        output_col = "_output"
        if isinstance(classifier, ProbabilisticClassificationModel):
            columns = {
                "probabilityCol": output_col,
                "rawPredictionCol": "",
                "predictionCol": "",
            }
            probability = vector_to_array(F.col(output_col))[1]
        else:
            columns = {"predictionCol": output_col}
            probability = cap_at(floor_at_zero(F.col(output_col)), 1.0)
        params = {
            classifier.getParam(param): value
            for param, value in {"featuresCol": VECTOR, **columns}.items()
        }
        return (
            classifier.transform(df, params)
            .withColumn(PROBABILITY, probability)
            .drop(VECTOR, output_col)
        )

    def importances(self) -> list[float]:
        """Return a tree model's feature importances: each vector element's share of the total split gain."""
        if isinstance(self.classifier, BinnedTrees):
            return self.classifier.importances().tolist()
        return self.classifier.featureImportances.toArray().tolist()

    def save(self, store: Store, name: str = "model") -> None:
        """Save the classifier with its recipe, feature list, category levels and fitted statistics."""
        metadata = {
            "family": self.family.name,
            "settings": dict(self.settings),
            "recipe": self.recipe,
            "predictors": self.design.to_document(),
            "preparation": self.preparation.to_document(),
            "binned": isinstance(self.classifier, BinnedTrees),
        }
        with store.new_version(name) as version_dir:
            if metadata["binned"]:
                self.classifier.save(
                    store.spark, join_path(version_dir, _CLASSIFIER_FOLDER)
                )
            else:
                self.classifier.write().session(store.spark).save(
                    join_path(version_dir, _CLASSIFIER_FOLDER)
                )
            write_json(
                store.spark, join_path(version_dir, _PREPROCESSING_FILE), metadata
            )

    @classmethod
    def load(cls, store: Store, name: str = "model") -> RiskModel:
        """Load the latest version of a model written by ``save``."""
        version_dir = store.latest(name)
        metadata = read_json(store.spark, join_path(version_dir, _PREPROCESSING_FILE))
        family = get_family(metadata["family"])
        path = join_path(version_dir, _CLASSIFIER_FOLDER)
        if metadata.get("binned"):
            classifier = (BoostedTrees if family.is_boosted else BaggedTrees).load(
                store.spark, path
            )
        else:
            classifier = family.model_class.read().session(store.spark).load(path)
        return cls(
            family,
            metadata["settings"],
            Design.from_document(metadata["predictors"]),
            family.encoding.preparation.from_document(metadata["preparation"]),
            classifier,
            metadata["recipe"],
        )
