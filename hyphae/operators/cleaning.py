"""Two preprocessing pipelines that are fitted once and then applied to any data without refitting.

`Cleaner` keeps categories as strings for one-hot encoding or tree models. `Standardizer` converts
every column to scaled numeric values. Both save their fitted state to a workspace for scoring.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct

from hyphae.functions.draws import SEED
from hyphae.functions.values import flag_value
from hyphae.operators import encoding, imputation, scaling
from hyphae.operators.columns import get_numeric_columns, get_string_columns
from hyphae.operators.scaling import Moments
from hyphae.schema import FLAGS, MEASUREMENTS, SPARSE_COLUMNS
from hyphae.session import run_concurrently
from hyphae.sources.outputs import Workspace

# Categorical columns to impute by sampling, and those whose rare categories are pooled.
SAMPLED_COLUMNS = ("cap_surface", "gill_attachment", "ring_type")
POOLED_COLUMNS = (
    "habitat",
    "stem_color",
    "gill_color",
    "cap_color",
    "cap_shape",
    "cap_surface",
    "ring_type",
)

ENCODED_FLAGS = tuple(f"{name}_encoded" for name in FLAGS)


@dataclass(frozen=True)
class CleaningRules:
    """Columns and thresholds for each cleaning step."""

    drop: Sequence[str] = SPARSE_COLUMNS
    flags: Sequence[str] = FLAGS
    sample: Sequence[str] = SAMPLED_COLUMNS
    pool: Sequence[str] = POOLED_COLUMNS
    outliers: Sequence[str] = MEASUREMENTS
    rare_below: int = encoding.RARE_COUNT_THRESHOLD
    z_limit: float = scaling.Z_SCORE_THRESHOLD
    keep_null_measurements: bool = True
    seed: int = SEED

    def among(self, columns: Sequence[str]) -> "CleaningRules":
        """Return the rules restricted to `columns`, excluding any that will be dropped."""
        available = set(columns) - set(self.drop)
        steps = ("flags", "sample", "pool", "outliers")
        step_columns = {
            step: [c for c in getattr(self, step) if c in available] for step in steps
        }
        return replace(self, **step_columns)


def _load_moments(serialized: dict[str, list]) -> dict[str, Moments]:
    return {name: Moments(*pair) for name, pair in serialized.items()}


@dataclass(frozen=True)
class Cleaner:
    """Drops sparse columns and outliers, encodes flags, imputes by sampling and pools rare values."""

    rules: CleaningRules
    flag_fills: dict[str, int]
    moments: dict[str, Moments]
    sampler: imputation.SamplingImputer
    rare_map: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: Sequence[str],
        workspace: Workspace,
        rules: CleaningRules = CleaningRules(),
    ) -> "Cleaner":
        """Fit on `df`, which must be unique on `key`, and save the fitted state to `workspace`."""
        rules = rules.among(df.columns)
        mode_exprs = [imputation.flag_mode(name).alias(name) for name in rules.flags]
        donors_df, stats = run_concurrently(
            lambda: workspace.save(
                "donors", imputation.fit_sampling_ranges(df, rules.sample)
            ),
            df.agg(
                F.count("*"), *mode_exprs, *scaling.moment_aggregates(rules.outliers)
            ).first,
        )
        flag_fills = {name: stats[name] for name in rules.flags}
        moments = {name: Moments.among(stats, name) for name in rules.outliers}
        imputer = imputation.SamplingImputer(donors_df)
        imputed_df = imputer.fill(
            df, [c for c in rules.sample if c in rules.pool], key, rules.seed
        )
        rare_map = workspace.save(
            "rare_map", encoding.fit_rare_map(imputed_df, rules.pool, rules.rare_below)
        )
        params = {"rules": asdict(rules), "flag_fills": flag_fills, "moments": moments}
        workspace.save_document("cleaner", params)
        return cls(rules, flag_fills, moments, imputer, rare_map)

    @classmethod
    def load(cls, workspace: Workspace) -> "Cleaner":
        """Load a fitted cleaner from `workspace`."""
        params = workspace.load_document("cleaner")
        return cls(
            CleaningRules(**params["rules"]),
            params["flag_fills"],
            _load_moments(params["moments"]),
            imputation.SamplingImputer(workspace.table("donors").read()),
            workspace.table("rare_map").read(),
        )

    def transform(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Apply the cleaning steps without dropping rows, as required for scoring."""
        rules = self.rules
        flag_exprs = {
            f"{name}_encoded": coalesce(flag_value(name), lit(fill_value))
            for name, fill_value in self.flag_fills.items()
        }
        encoded_df = df.withColumns(flag_exprs).drop(*rules.drop, *rules.flags)
        imputed_df = self.sampler.fill(encoded_df, rules.sample, key, rules.seed)
        return encoding.pool_rare_categories(imputed_df, rules.pool, self.rare_map)

    def training_rows(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Drop rows with outlier measurements, then apply the cleaning steps."""
        rules = self.rules
        inliers_df = scaling.drop_outliers(
            df, self.moments, rules.z_limit, rules.keep_null_measurements
        )
        return self.transform(inliers_df, key)


@dataclass(frozen=True)
class Standardizer:
    """Imputes with modes and medians, label-encodes strings, then centres and scales."""

    n_rows: int
    fills: imputation.FillValues
    coded: Sequence[str]
    moments: dict[str, Moments]
    codes: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        workspace: Workspace,
        scale_codes: bool = True,
    ) -> "Standardizer":
        """Fit on `columns`, save the state to `workspace` and return the reloaded standardizer."""
        string_cols = get_string_columns(df, columns)
        numeric_cols = get_numeric_columns(df, columns)
        codes_df, medians, n_rows = run_concurrently(
            lambda: workspace.save(
                "codes", encoding.fit_label_encoding(df, string_cols)
            ),
            lambda: imputation.fit_medians(df, numeric_cols),
            df.count,
        )
        modes, code_moments = _modes_and_code_moments(codes_df, string_cols, n_rows)
        moments = scaling.fit_moments(imputation.fill(df, medians), numeric_cols)
        params = {
            "n_rows": n_rows,
            "fills": modes | medians,
            "coded": string_cols,
            "moments": moments | code_moments if scale_codes else moments,
        }
        workspace.save_document("standardizer", params)
        return cls.load(workspace)

    @classmethod
    def load(cls, workspace: Workspace) -> "Standardizer":
        """Load a fitted standardizer from `workspace`."""
        params = workspace.load_document("standardizer")
        params["moments"] = _load_moments(params["moments"])
        return cls(**params, codes=workspace.table("codes").read())

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute, encode and scale every row using the fitted state, adding `n_unseen`."""
        encoded_df = encoding.apply_label_encoding(
            imputation.fill(df, self.fills), self.coded, self.codes
        )
        return scaling.standardize(encoded_df, self.moments)


def _modes_and_code_moments(
    codes_df: DataFrame, columns: Sequence[str], n_rows: int
) -> tuple[imputation.FillValues, dict[str, Moments]]:
    """Compute each string column's mode and the moments of its label codes after mode imputation.

    Both are derived from value counts using exact integer sums, so fitting does not require
    encoding the data.
    """
    count = col("n_rows").cast("decimal(18,0)")
    code = col("code").cast("bigint")
    stats_df = codes_df.groupBy("column_name").agg(
        min_by(struct("category", "code"), struct(-count, "code")).alias("mode"),
        F.sum("n_rows").alias("n_values"),
        F.sum(count * code).alias("code_sum"),
        F.sum(count * (code * code)).alias("square_sum"),
    )
    modes = dict.fromkeys(columns)
    moments = dict.fromkeys(columns, Moments(None, None))
    for name, mode, n_values, code_sum, square_sum in stats_df.collect():
        total = int(code_sum) + (n_rows - n_values) * mode.code
        total_squares = int(square_sum) + (n_rows - n_values) * mode.code**2
        modes[name] = mode.category
        moments[name] = Moments(
            total / n_rows, (n_rows * total_squares - total**2) ** 0.5 / n_rows
        )
    return modes, moments
