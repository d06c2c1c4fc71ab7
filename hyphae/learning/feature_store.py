"""Versioned storage for scaled features and per-experiment dataset splits."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from hyphae.learning.tracking import Lineage
from hyphae.operators import quality, scaling
from hyphae.operators.cleaning import Standardizer
from hyphae.operators.columns import encode_target, add_load_metadata
from hyphae.operators.parsing import RECORD_KEY
from hyphae.operators.splitting import THREE_WAY_FRACTIONS, split_exactly
from hyphae.schema import FEATURES
from hyphae.session import hint_sort_merge_join, spread
from hyphae.sources.outputs import Table, Workspace

log = logging.getLogger(__name__)

SCALED_FEATURES = (*FEATURES, "cap_to_stem_ratio", "stem_volume_proxy")

_FEATURES_SCHEMA = (
    f"id bigint, file_id bigint, line_no int, {' double, '.join(SCALED_FEATURES)} double, "
    "class_encoded int, created_at timestamp, data_version string"
)
_MEMBERS_SCHEMA = (
    "feature_id bigint, split_name string, created_at timestamp, experiment_id string, "
    "data_version string"
)


def _overwrite_and_count(table: Table, df: DataFrame) -> int:
    """Overwrite the table with `df` and return the row count, read from the file footers.

    Observing the write instead would break the caller's own Spark ML models; see
    `fit_serializable_model`.
    """
    return table.replace(df).read().count()


class FeatureStore:
    """Manages `features`, partitioned by data version, and `feature_members`, by experiment.

    Writes are idempotent: an existing version or split is skipped.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._features = workspace.table("features", schema=_FEATURES_SCHEMA)
        self._members = workspace.table("feature_members", schema=_MEMBERS_SCHEMA)

    def version(self, data_version: str) -> Table:
        """Return the feature partition for a data version."""
        return self._features.part("data_version", data_version)

    def members(self, experiment_id: str) -> Table:
        """Return the partition holding an experiment's split assignments."""
        return self._members.part("experiment_id", experiment_id)

    def add_version(
        self, df: DataFrame, source: str, data_version: str, lineage: Lineage
    ) -> None:
        """Standardise and store raw rows that have an `id`, saving fitted state under `state`."""
        version = self.version(data_version)
        state = self._workspace.within(f"state/{data_version}")
        if version.exists():
            return
        with lineage.step("transform", source, state.root) as step:
            standardizer = Standardizer.fit(df, FEATURES, state)
            scaled_df = standardizer.transform(encode_target(spread(df, "id")))
            step.input_records = step.output_records = standardizer.n_rows

        with lineage.step("load", state.root, self._features.path) as step:
            missing_key_cols = {
                name: lit(None) for name in RECORD_KEY if name not in df.columns
            }
            features_df = scaling.with_derived_features(scaled_df).withColumns(
                missing_key_cols
            )
            step.input_records = standardizer.n_rows
            step.output_records = _overwrite_and_count(
                version, add_load_metadata(features_df, data_version)
            )

        invalid_counts_df = quality.count_invalid_values(
            version.read(), SCALED_FEATURES
        )
        for name, n_null, n_nonfinite in invalid_counts_df.collect():
            log.warning(
                "%s has %d nulls and %d non-finite values", name, n_null, n_nonfinite
            )

    def add_split(
        self, data_version: str, experiment_id: str, lineage: Lineage
    ) -> None:
        """Split a data version into train, test and validation sets for an experiment."""
        members = self.members(experiment_id).part("data_version", data_version)
        if members.exists():
            return
        with lineage.step("split", self._features.path, self._members.path) as step:
            ids_df = self.version(data_version).read().select("id")
            split_df = split_exactly(ids_df, ["id"], THREE_WAY_FRACTIONS).toDF(
                "feature_id", "split_name"
            )
            members_df = split_df.withColumn("created_at", current_timestamp())
            step.input_records = step.output_records = _overwrite_and_count(
                members, members_df
            )

    def rows_of(self, experiment_id: str) -> DataFrame:
        """Return an experiment's feature rows joined with their `split` assignment."""
        members_df = self.members(experiment_id).read()
        split_df = members_df.selectExpr(
            "data_version", "feature_id AS id", "split_name AS split"
        )
        versions = [
            name for (name,) in split_df.select("data_version").distinct().collect()
        ]
        features_df = self._features.read().filter(col("data_version").isin(versions))
        return features_df.join(hint_sort_merge_join(split_df), ["data_version", "id"])
