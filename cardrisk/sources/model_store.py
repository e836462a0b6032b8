"""Versioned model storage. Each version has its trees, an ordered feature list and a policy."""

import logging
import re
from dataclasses import asdict, fields
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardrisk.models.trees import Deployment, Tree, TreeModel
from cardrisk.runtime import create_small_dataframe
from cardrisk.schemas import MODEL_BUNDLES_SCHEMA, MODEL_TREES_SCHEMA, DataError
from cardrisk.sources import files
from cardrisk.sources.policies import (
    Policy,
    serialize_policy,
    read_policy,
    extract_threshold,
    read_threshold_or_default,
)
from cardrisk.sources.tables import Table, read_table, table_exists

_log = logging.getLogger(__name__)

DEFAULT_VERSION = "v1"

# The model is serialized with every scoring task, so its size is checked on load.
MAX_TREES = 20_000


class ModelStore:
    """The tables `model_bundles.parquet` and `model_trees.parquet` in one folder.

    A version's trees never change once saved, because logged decisions refer to it by name. Its policy may be retuned.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._bundle_table = Table(
            spark, f"{folder}/model_bundles.parquet", key=["model_version"]
        )
        self._tree_table = Table(
            spark, f"{folder}/model_trees.parquet", key=["model_version"]
        )

    def bundles(self) -> DataFrame:
        """Return each version's `feature_list` and stored `threshold`, which is null if the policy has none."""
        bundles_df = read_table(
            self.spark, self._bundle_table.path, MODEL_BUNDLES_SCHEMA
        )
        return bundles_df.select(
            "model_version",
            "feature_list",
            extract_threshold("policy_json").alias("threshold"),
        )

    @cached_property
    def _bundles(self) -> dict[str, Row]:
        bundle_rows = (
            self.bundles().collect()
            if table_exists(self.spark, self._bundle_table.path)
            else []
        )
        return {bundle.model_version: bundle for bundle in bundle_rows}

    def _bundle(self, version: str) -> Row:
        if version not in self:
            raise DataError(f"there is no model {version} in {self.folder}")
        return self._bundles[version]

    def _trees(self) -> DataFrame:
        return read_table(self.spark, self._tree_table.path, MODEL_TREES_SCHEMA)

    def __contains__(self, version: str) -> bool:
        return version in self._bundles

    def feature_lists(self) -> dict[str, list[str]]:
        """Return the feature names of every version, including retired ones."""
        return {
            version: bundle.feature_list for version, bundle in self._bundles.items()
        }

    def features(self, version: str = DEFAULT_VERSION) -> list[str]:
        """Return a version's feature names, in order."""
        return self._bundle(version).feature_list

    def versions_with_trees(self) -> list[str]:
        """Return the versions that have stored trees and can still be used for scoring."""
        version_rows = self._trees().select("model_version").distinct().collect()
        return sorted(
            row.model_version for row in version_rows if row.model_version in self
        )

    def model(self, version: str = DEFAULT_VERSION) -> TreeModel:
        """Load a version's trees and feature list."""
        features = self.features(version)
        trees_df = self._trees().filter(F.col("model_version") == version)
        rows = trees_df.orderBy("tree_no").limit(MAX_TREES + 1).collect()
        if not 0 < len(rows) <= MAX_TREES or rows[-1].tree_no != len(rows):
            raise DataError(
                f"model {version} must have 1 to {MAX_TREES} trees, numbered from 1"
            )
        if any(
            not 0 <= feature_index < len(features)
            for row in rows
            for feature_index in row.split_feature
        ):
            raise DataError(
                f"model {version} splits on an input that its feature list lacks"
            )
        return TreeModel(
            features,
            [Tree(*(row[field.name] for field in fields(Tree))) for row in rows],
        )

    def deployment(
        self,
        version: str = DEFAULT_VERSION,
        fallback_threshold: float | None = None,
        policy_path: str | None = None,
    ) -> Deployment:
        """Load a model with its feature list and policy. An unreadable policy raises unless a fallback is given.

        The policy is read from `policy_path` if given, and otherwise from the version's bundle.
        """
        if not policy_path:
            threshold = self._bundle(version).threshold
        elif fallback_threshold is None:
            threshold = read_policy(self.spark, policy_path)["best_threshold"]
        else:
            threshold = read_threshold_or_default(
                self.spark, policy_path, fallback_threshold
            )
        if threshold is None:
            if fallback_threshold is None:
                raise DataError(
                    f"the policy of model {version} has no readable threshold"
                )
            _log.warning(
                "the policy of model %s is unreadable; using the threshold %s",
                version,
                fallback_threshold,
            )
            threshold = fallback_threshold
        return Deployment(version, self.model(version), threshold)

    def deployments(self) -> list[Deployment]:
        """Load a deployment for every version that has trees."""
        return [self.deployment(version) for version in self.versions_with_trees()]

    def next_version(self, *other_stores: "ModelStore") -> str:
        """Return the `v<n>` name that follows the highest version in this store and `other_stores`."""
        names = [
            version
            for store in (self, *other_stores)
            for version in store.feature_lists()
        ]
        return f"v{max((int(name[1:]) for name in names if re.fullmatch('v[0-9]+', name)), default=0) + 1}"

    def save(
        self, version: str, model: TreeModel, policy: Policy | None = None
    ) -> None:
        """Save a new version. The bundle is written last, so a version becomes visible only once it is complete."""
        if version in self:
            raise DataError(f"model {version} already exists in {self.folder}")
        tree_rows = [
            {"model_version": version, "tree_no": tree_no, **asdict(tree)}
            for tree_no, tree in enumerate(model.trees, 1)
        ]
        self._tree_table.append(
            create_small_dataframe(self.spark, tree_rows, MODEL_TREES_SCHEMA)
        )
        self._save_bundle(version, model.features, policy)

    def set_policy(self, version: str, policy: Policy) -> None:
        """Replace a version's policy."""
        self._save_bundle(version, self.features(version), policy)

    def _save_bundle(
        self, version: str, features: list[str], policy: Policy | None
    ) -> None:
        policy_json = serialize_policy(policy) if policy else "{}"
        bundle = {
            "model_version": version,
            "feature_list": list(features),
            "policy_json": policy_json,
        }
        self._bundle_table.append(
            create_small_dataframe(self.spark, [bundle], MODEL_BUNDLES_SCHEMA)
        )
        del self._bundles

    def champion(self) -> str:
        """Return the version to serve: the most recently promoted one, or the default."""
        pointer_path = f"{self.folder}/champion.txt"
        return (
            files.read_text(self.spark, pointer_path)
            if files.exists(self.spark, pointer_path)
            else DEFAULT_VERSION
        )

    def promote(self, version: str) -> None:
        """Promote a stored version to champion."""
        files.publish_text(
            self.spark,
            f"{self.folder}/champion.txt",
            self._bundle(version).model_version,
        )

    def report(self, version: str, name: str) -> Table:
        """Return the named metrics table for a version."""
        return Table(self.spark, f"{self.folder}/model_reports/{version}/{name}")
