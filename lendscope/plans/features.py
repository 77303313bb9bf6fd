"""Build the feature table: one row per applicant, combining features from all seven source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.cleaning import Cleaner
from lendscope.operators.correlation import label_correlations
from lendscope.operators.design import Design
from lendscope.operators.summaries import NULL_SHARE_THRESHOLD
from lendscope.operators.vocabulary import Vocabulary
from lendscope.operators.wide import WideTable
from lendscope.plans.applications import APPLICATION_CLEANING, with_application_features
from lendscope.plans.bureau import build_bureau_features
from lendscope.plans.previous_loans import build_previous_features
from lendscope.runtime import run_concurrently
from lendscope.sources.schemas import BUREAU_TABLES, CLIENT_ID, LABEL, LOAN_TABLES
from lendscope.sources.store import Store
from lendscope.sources.tables import read_table, read_tables


@dataclass(frozen=True)
class FeatureSet:
    """The feature groups to include in addition to the raw application columns.

    Attributes:
        derive: Add features derived from the application columns.
        bureau: Join features of credits with other lenders.
        previous: Join features of previous applications and loans.
        clean: Replace sentinel values and implausible counts with null, and cap incomes.
        null_placeholder_years: Set ``employed_years`` to null for applicants without a job, whose sentinel
            value would otherwise convert to about -1000 years.
    """

    derive: bool = True
    bureau: bool = True
    previous: bool = True
    clean: bool = True
    null_placeholder_years: bool = False

    @classmethod
    def of(cls, spec: str | Mapping[str, bool]) -> FeatureSet:
        """Look up a preset in ``FEATURE_SETS`` by name, or build a feature set from a mapping of options."""
        if not isinstance(spec, str):
            return cls(**spec)
        if spec not in FEATURE_SETS:
            raise ValueError(
                f"There is no feature set {spec!r}; choose from {', '.join(FEATURE_SETS)}."
            )
        return FEATURE_SETS[spec]


FEATURE_SETS = {
    "raw": FeatureSet(derive=False, bureau=False, previous=False, clean=False),
    "bureau": FeatureSet(derive=False, previous=False, clean=False),
    "full": FeatureSet(),
}


@dataclass(frozen=True)
class FeatureRecipe:
    """A feature set and its fitted state, used to build the same features for new applicants."""

    feature_set: FeatureSet = FEATURE_SETS["raw"]
    cleaner: Cleaner = field(default_factory=Cleaner)
    history_levels: Mapping[str, Vocabulary] = field(default_factory=dict)

    @classmethod
    def from_document(cls, document: Mapping | None) -> FeatureRecipe:
        """Deserialise the output of ``to_document``. None gives a recipe for the raw application columns."""
        if document is None:
            return cls()
        vocabularies = {
            table: Vocabulary(levels)
            for table, levels in document["history_levels"].items()
        }
        return cls(
            FeatureSet(**document["options"]),
            Cleaner.from_document(document["cleaning_rules"]),
            vocabularies,
        )

    def to_document(self) -> dict:
        """Return the recipe as a JSON-serialisable dict."""
        return {
            "options": asdict(self.feature_set),
            "cleaning_rules": self.cleaner.to_document(),
            "history_levels": {
                table: vocabulary.levels
                for table, vocabulary in self.history_levels.items()
            },
        }

    def histories(self, spark: SparkSession, data_dir: str) -> list[WideTable]:
        """Aggregate the history tables in ``data_dir`` using the recipe's fitted vocabularies."""
        return build_history_features(
            spark, data_dir, self.feature_set, self.history_levels
        )

    def apply(
        self, applications: DataFrame, histories: Sequence[WideTable]
    ) -> WideTable:
        """Derive features, apply cleaning rules and join the history features. Derivation uses uncleaned values."""
        if self.feature_set.derive:
            applications = with_application_features(applications)
            if self.feature_set.null_placeholder_years:
                employed_years = F.when(
                    F.col("is_employed") == 1, F.col("employed_years")
                )
                applications = applications.withColumn("employed_years", employed_years)
        return WideTable(self.cleaner.apply(applications)).attach(
            histories, [CLIENT_ID]
        )


def build_history_features(
    spark: SparkSession,
    data_dir: str,
    feature_set: FeatureSet = FEATURE_SETS["full"],
    vocabs: Mapping[str, Vocabulary] | None = None,
) -> list[WideTable]:
    """Aggregate each credit history required by the feature set to one row per client."""
    builders = []
    if feature_set.bureau:
        builders.append(
            lambda: build_bureau_features(
                *read_tables(spark, data_dir, BUREAU_TABLES).values(), vocabs
            )
        )
    if feature_set.previous:
        builders.append(
            lambda: build_previous_features(
                *read_tables(spark, data_dir, LOAN_TABLES).values(), vocabs
            )
        )
    return run_concurrently(spark, *builders)


def fit_feature_recipe(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet
) -> tuple[FeatureRecipe, list[WideTable]]:
    """Fit a recipe, learning the income cap from the training set, and return it with the history features."""
    applications = read_table(spark, data_dir, "application_train")
    histories, cleaner = run_concurrently(
        spark,
        lambda: build_history_features(spark, data_dir, feature_set),
        lambda: (
            APPLICATION_CLEANING.fit(applications) if feature_set.clean else Cleaner()
        ),
    )
    vocabularies = {
        table: vocabulary
        for history in histories
        for table, vocabulary in history.vocabularies.items()
    }
    return FeatureRecipe(feature_set, cleaner, vocabularies), histories


def build_feature_table(
    spark: SparkSession, data_dir: str, **options: bool
) -> WideTable:
    """Build the training feature table. ``options`` configure ``FeatureSet``; all groups are included by default."""
    recipe, histories = fit_feature_recipe(spark, data_dir, FeatureSet(**options))
    return recipe.apply(read_table(spark, data_dir, "application_train"), histories)


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options: bool
) -> DataFrame:
    """Build and write one row of features per applicant from their application and credit history.

    ``options`` are passed to ``FeatureSet``. The stored table has one column per feature; the returned DataFrame
    packs the per-category features into the ``level_features`` map column.
    """
    store = Store.for_job(spark, "feature_table", output_dir)
    return (
        build_feature_table(spark, data_dir, **options)
        .write(store, "feature_table")
        .packed()
    )


def feature_table_sparsity(
    spark: SparkSession, data_dir: str, threshold: float = NULL_SHARE_THRESHOLD
) -> DataFrame:
    """Report the missing values per feature and flag the features that the sparse-column rule would drop."""
    table = build_feature_table(spark, data_dir).transform(
        lambda df: df.drop(CLIENT_ID, LABEL)
    )
    missing_share = F.try_divide("n_missing", "n_rows")
    return table.gaps().select(
        "feature",
        "n_missing",
        missing_share.alias("missing_share"),
        (missing_share > threshold).alias("is_sparse"),
        (F.col("n_missing") == F.col("n_rows")).alias("is_empty"),
    )


def history_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every credit history feature with the target."""
    labels_df = read_table(spark, data_dir, "application_train").select(
        CLIENT_ID, LABEL
    )
    table = WideTable(labels_df).attach(
        build_history_features(spark, data_dir), [CLIENT_ID]
    )
    design = Design.numeric(table, exclude=labels_df.columns)
    return label_correlations(table.frame, design.features(), design.names, LABEL)
