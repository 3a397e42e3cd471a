"""Model catalog backed by the ``saved_models`` and ``model_trees`` tables."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, getbit, lit, xxhash64

from sigsieve.errors import IncompleteModelError, TooLargeError
from sigsieve.functions.sql import string
from sigsieve.models.scoring import (
    LINEAR_FAMILIES,
    TREE_FAMILIES,
    Classifier,
    LinearModel,
    StoredTrees,
)
from sigsieve.models.trees import Tree
from sigsieve.operators.frames import collect_bounded
from sigsieve.operators.scaling import Scaling
from sigsieve.sources.tables import read_table

logger = logging.getLogger(__name__)

# Models that are loaded together are sent to every task. Five million nodes take about 200 MB.
MAX_MODELS = 1_000
MAX_NODES = 5_000_000

ALL_FAMILIES = (*LINEAR_FAMILIES, *TREE_FAMILIES)


@dataclass(frozen=True)
class SavedModel:
    """A classifier and the feature scaling saved with it, if any."""

    name: str
    classifier: Classifier
    scaling: Scaling | None

    def require_scaling(self) -> Scaling:
        if self.scaling is None:
            raise IncompleteModelError(
                f"Model {self.name!r} was saved without its scaling"
            )
        return self.scaling

    def score_records(self, records: DataFrame, features: Sequence[str]) -> DataFrame:
        """Scale and score raw records. The scores are null unless all features are finite."""
        return self.classifier.score(
            self.require_scaling().scale_records(records, features)
        )


def _family_filter_sql(families: Sequence[str]) -> str:
    return f"family IN ({', '.join(map(string, families))})"


@dataclass(frozen=True)
class Catalog:
    """The model and tree tables, with the schemas declared in ``sigsieve.sources.tables``."""

    models: DataFrame
    trees: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Catalog":
        return cls(
            read_table(spark, data_dir, "saved_models"),
            read_table(spark, data_dir, "model_trees"),
        )

    def load(self, name: str) -> SavedModel:
        """Load a model. Raises IncompleteModelError if it is missing or lacks weights or trees."""
        loaded, incomplete = self._load(
            self.models.where(f"model_name = {string(name)}")
        )
        if incomplete:
            raise IncompleteModelError(
                f"Model {name!r} was saved without its weights or trees"
            )
        if not loaded:
            raise IncompleteModelError(f"There is no saved model named {name!r}")
        return loaded[0]

    def classifiers(
        self, families: Sequence[str] = ALL_FAMILIES
    ) -> dict[str, Classifier]:
        """Return the families' classifiers by name, logging and skipping incomplete models."""
        loaded, incomplete = self._load(self.models.where(_family_filter_sql(families)))
        if incomplete:
            logger.warning(
                "Skipped saves without weights or trees: %s", ", ".join(incomplete)
            )
        return {model.name: model.classifier for model in loaded}

    def groups(
        self, families: Sequence[str] = ALL_FAMILIES
    ) -> Iterator[dict[str, Classifier]]:
        """Yield ``classifiers`` in groups small enough for a task, for a catalog of any size."""
        pending = [(self.models.where(_family_filter_sql(families)), 0)]
        while pending:
            models_df, bit = pending.pop()
            try:
                group = Catalog(models_df, self.trees).classifiers(families)
            except TooLargeError:
                if models_df.select("model_name").distinct().count() == 1:
                    raise
                hash_bit = getbit(xxhash64("model_name"), lit(bit))
                pending += [
                    (models_df.where(hash_bit == bucket), bit + 1) for bucket in (0, 1)
                ]
            else:
                yield group

    def _load(self, df: DataFrame) -> tuple[list[SavedModel], list[str]]:
        rows = collect_bounded(df.drop("metadata"), MAX_MODELS, "models").sort_by(
            "model_name"
        )
        rows = rows.to_pylist()
        trees = self._trees({row["model_name"]: row["family"] for row in rows})
        loaded, incomplete = [], []
        for row in rows:
            name, family = row["model_name"], row["family"]
            intercept = row["intercept"]
            coefficients = row["coefficients"]
            if name in trees:
                classifier = StoredTrees(family, tuple(trees[name]))
            elif family in LINEAR_FAMILIES and None not in (intercept, coefficients):
                classifier = LinearModel(family, intercept, tuple(coefficients))
            else:
                incomplete.append(name)
                continue
            means = row["feature_means"]
            stds = row["feature_stds"]
            scaling = Scaling(tuple(means), tuple(stds)) if means and stds else None
            loaded.append(SavedModel(name, classifier, scaling))
        return loaded, incomplete

    def _trees(self, families: dict[str, str]) -> dict[str, list[Tree]]:
        """Load each named model's trees in training order. Only GBT trees are weighted."""
        names = [name for name, family in families.items() if family in TREE_FAMILIES]
        if not names:
            return {}
        nodes = (
            self.trees.where(col("model_name").isin(names))
            .selectExpr(
                "model_name",
                "tree_no",
                "weight",
                "posexplode(nodes) AS (position, node)",
            )
            .select("model_name", "tree_no", "weight", "position", "node.*")
        )
        nodes_pdf = (
            collect_bounded(nodes, MAX_NODES, "tree nodes")
            .sort_by("position")
            .to_pandas()
        )
        trees = {}
        for (name, _), tree_pdf in nodes_pdf.groupby(["model_name", "tree_no"]):
            weight = tree_pdf["weight"].iloc[0] if families[name] == "gbt" else 1.0
            trees.setdefault(name, []).append(Tree.of(tree_pdf, weight))
        return trees

    def _with_settings(self) -> DataFrame:
        """Add the parsed metadata as ``settings``; null unless it is a single valid JSON object."""
        # Wrapping in brackets makes the parser read past the object and reject trailing text.
        parsed_sql = "try_parse_json('[' || metadata || ']')"
        documents_sql = f"try_cast({parsed_sql} AS ARRAY<MAP<STRING, VARIANT>>)"
        return self.models.selectExpr("*", f"{documents_sql} AS documents").selectExpr(
            "*", "if(size(documents) = 1, documents[0], NULL) AS settings"
        )

    def unreadable(self) -> DataFrame:
        """Return the ``model_name`` of each model whose metadata is not a valid JSON object."""
        return self._with_settings().where("settings IS NULL").select("model_name")

    def readable(self) -> DataFrame:
        """Return ``model_name``, ``family`` and ``metadata`` for models with valid metadata."""
        valid_df = self._with_settings().where("settings IS NOT NULL")
        return valid_df.select("model_name", "family", "metadata")

    def report_unreadable(self) -> None:
        """Log a warning for every model whose metadata cannot be parsed."""
        for row in self.unreadable().toLocalIterator():
            logger.warning("Cannot read the metadata of %s", row.model_name)

    def parameters(self) -> DataFrame:
        """Return the effective value of each ``param`` for every model with valid metadata.

        ``is_set`` distinguishes explicit values from defaults. Numbers go to ``number_value``,
        strings and booleans to ``text_value``. ``has_weights`` marks models that can be loaded.
        """
        has_trees_df = self.trees.selectExpr(
            "model_name", "true AS has_trees"
        ).distinct()
        models_df = (
            self._with_settings()
            .join(has_trees_df, "model_name", "left")
            .selectExpr(
                "model_name",
                "try_cast(settings['paramMap'] AS MAP<STRING, VARIANT>) AS chosen",
                "try_cast(settings['defaultParamMap'] AS MAP<STRING, VARIANT>) AS defaults",
                f"""if({_family_filter_sql(LINEAR_FAMILIES)},
                       intercept IS NOT NULL AND coefficients IS NOT NULL,
                       {_family_filter_sql(TREE_FAMILIES)} AND has_trees IS NOT NULL) AS has_weights""",
            )
        )
        explicit_keys, default_keys = (
            f"coalesce(map_keys({m}), array())" for m in ("chosen", "defaults")
        )
        params_df = models_df.selectExpr(
            "*", f"explode(array_union({explicit_keys}, {default_keys})) AS param"
        )
        typed_df = params_df.selectExpr(
            "*",
            f"array_contains({explicit_keys}, param) AS is_set",
            "if(is_set, chosen[param], defaults[param]) AS value",
            "schema_of_variant(value) AS type",
        )
        return typed_df.selectExpr(
            "model_name",
            "param",
            "is_set",
            "if(type RLIKE '^(BIGINT|DECIMAL|DOUBLE)', double(value), NULL) AS number_value",
            "if(type IN ('STRING', 'BOOLEAN'), string(value), NULL) AS text_value",
            "has_weights",
        )
