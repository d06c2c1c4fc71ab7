"""Feature engineering jobs that turn stored observations into model-ready features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, nullif, size

from hyphae.functions.draws import SEED
from hyphae.functions.statistics import zero_below
from hyphae.functions.values import count_true, is_missing
from hyphae.operators import encoding, imputation, membership, scaling
from hyphae.operators.cleaning import (
    ENCODED_FLAGS,
    POOLED_COLUMNS,
    SAMPLED_COLUMNS,
    Cleaner,
    CleaningRules,
    Standardizer,
)
from hyphae.operators.columns import (
    encode_target,
    get_numeric_columns,
    get_string_columns,
)
from hyphae.operators.joins import Lookup
from hyphae.operators.predictions import served
from hyphae.operators.scaling import Moments
from hyphae.schema import (
    FEATURES,
    MEASUREMENTS,
    SERVED_CATEGORIES,
    TEXT_COLUMNS,
    TEXT_FEATURES,
)
from hyphae.session import materialize, spread
from hyphae.sources.outputs import Workspace
from hyphae.sources.tables import read_table


def clean_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Run the full cleaning pipeline, or reuse `clean_features` if it already exists.

    The output table has a 0/1 column per dummy variable, named and ordered as in `feature_list`.
    Fitted state is saved to `state`. The returned rows list their active dummies in a single array
    column instead.
    """
    workspace = Workspace(spark, output_dir)

    def build_features() -> DataFrame:
        specimens = read_table(spark, data_dir, "specimens").select(
            "id", "class_label", *FEATURES
        )
        cleaner = Cleaner.fit(specimens, ["id"], workspace.within("state"), rules)
        cleaned_df = materialize(
            cleaner.training_rows(encode_target(spread(specimens, "id")), ["id"])
        )
        numeric_columns = get_numeric_columns(cleaned_df.drop("id", "class_encoded"))
        encoder = encoding.OneHot.fit(
            cleaned_df, numeric_columns, get_string_columns(cleaned_df), workspace
        )
        return encoder.with_columns(
            cleaned_df.withColumn("dummies", encoder.dummy_names())
        )

    features_df = workspace.reuse_or_save("clean_features", build_features)
    output_columns = dict.fromkeys(
        [*ENCODED_FLAGS, *MEASUREMENTS, *SERVED_CATEGORIES, *FEATURES]
    )
    available_columns = set(features_df.columns)
    return features_df.select(
        "id",
        "class_encoded",
        *(c for c in output_columns if c in available_columns),
        "dummies",
    )


def impute_by_sampling(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Impute missing categories by seeded sampling from each column's distribution.

    Mode imputation would inflate the most frequent value in columns that are 25% missing. Nulls and
    placeholders are imputed and flagged in `<column>_filled`. A column with no observed values is
    filled with `Unknown`.
    """
    specimens = read_table(spark, data_dir, "specimens").select("id", *SAMPLED_COLUMNS)
    flagged_df = specimens.withColumns(
        {f"{name}_filled": is_missing(name) for name in SAMPLED_COLUMNS}
    )
    sampling_ranges = materialize(
        imputation.fit_sampling_ranges(specimens, SAMPLED_COLUMNS)
    )
    return imputation.SamplingImputer(sampling_ranges).fill(
        flagged_df, SAMPLED_COLUMNS, ["id"], seed
    )


def impute_mode_median(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute nulls and `?` placeholders with modes and medians, which are saved as `fill_values`.

    A simpler alternative to sampling, for models that only need non-null inputs. `n_filled` counts
    the imputed values in each row. A column with no observed values stays null.
    """
    specimens = read_table(spark, data_dir, "specimens").select("id", *FEATURES)
    normalized_df = specimens.withColumns(
        {name: nullif(name, lit("?")) for name in TEXT_FEATURES}
    )
    fill_values = imputation.fit_modes_and_medians(normalized_df, FEATURES)
    Workspace(spark, output_dir).save_document("fill_values", fill_values)
    n_filled = count_true(
        isnull(name) for name, value in fill_values.items() if value is not None
    )
    return imputation.fill(normalized_df.withColumn("n_filled", n_filled), fill_values)


def mean_fill_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a feature matrix from mean-imputed measurements and five one-hot encoded columns.

    Rare categories are not grouped. Writes the matrix to `basic_matrix`, with one sparse vector per
    row for `encoding.read_vectors`, and the feature names to `feature_list`.
    """
    workspace = Workspace(spark, output_dir)
    categorical_columns = encoding.BASIC_CATEGORIES
    specimens = read_table(spark, data_dir, "specimens").select(
        "id", *MEASUREMENTS, *categorical_columns
    )
    imputed_df = imputation.fill(
        spread(specimens, "id"), imputation.fit_means(specimens, MEASUREMENTS)
    )
    encoder = encoding.OneHot.fit(
        specimens, MEASUREMENTS, categorical_columns, workspace
    )
    encoded_df = encoder.with_vector(
        imputed_df.withColumn("dummies", encoder.dummy_names())
    )
    matrix = workspace.save("basic_matrix", encoded_df.drop(*categorical_columns))
    return matrix.drop("features").withColumn("n_features", lit(encoder.n_features))


def rare_category_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rare_below: int = encoding.RARE_COUNT_THRESHOLD,
) -> DataFrame:
    """Build the mapping that groups rare categories and save it as `rare_map`.

    A model cannot learn from very few examples, so categories with fewer than `rare_below` rows are
    mapped to `Other`. Null counts as a category. The saved mapping can be reused for scoring.
    """
    specimens = read_table(spark, data_dir, "specimens")
    rare_map = encoding.fit_rare_map(specimens, POOLED_COLUMNS, rare_below)
    return Workspace(spark, output_dir).save(
        "rare_map", encoding.with_pooled_counts(rare_map)
    )


def outlier_filter_by_version(
    spark: SparkSession, data_dir: str, z_limit: float = scaling.Z_SCORE_THRESHOLD
) -> DataFrame:
    """Flag z-score outliers within each data version and list each specimen's outlier columns.

    Loads from different sites differ in scale, so each version uses its own mean and population
    standard deviation. Nulls and values in columns that are constant within the version are never
    outliers.
    """
    specimens = read_table(spark, data_dir, "specimens").select(
        "id", "data_version", *MEASUREMENTS
    )
    flagged_df = scaling.flag_outliers_by_group(
        specimens, ["data_version"], MEASUREMENTS, z_limit
    )
    return flagged_df.drop(*MEASUREMENTS).withColumn(
        "kept", size("outlying_columns") == 0
    )


def fit_label_encoders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a label encoding for each text column, save the result as `codes` and read it back.

    Each code is the value's zero-based index in sorted order. It is independent of frequency and
    row order, so it is consistent between training and scoring.
    """
    codes = encoding.fit_label_encoding(
        read_table(spark, data_dir, "specimens"), TEXT_COLUMNS
    )
    return Workspace(spark, output_dir).save("codes", codes).drop("n_rows")


def apply_fitted_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit imputation, encoding and scaling on the stored data and apply them to serving inputs.

    Fitted state is saved to `state`. Refitting on each serving batch would make a row's features
    depend on the rest of the batch. No rows are dropped: missing values get the stored mode or
    median, and unseen categories are encoded as 0 and counted in `n_unseen`.
    """
    columns = (*SERVED_CATEGORIES, *MEASUREMENTS)
    state_workspace = Workspace(spark, output_dir).within("state")
    specimens = read_table(spark, data_dir, "specimens")
    standardizer = Standardizer.fit(
        specimens, columns, state_workspace, scale_codes=False
    )
    inputs = served(read_table(spark, data_dir, "prediction_logs"), *columns)
    return standardizer.transform(inputs).fillna(0, list(SERVED_CATEGORIES))


def scale_per_experiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize each experiment's test set using its training statistics, saved as `scalers`.

    Means and standard deviations exclude test rows to prevent data leakage. A scaled measurement is
    null if the experiment has no training values for it.
    """
    group_keys = ["experiment_id"]
    specimens = read_table(spark, data_dir, "specimens").select("id", *MEASUREMENTS)
    members = read_table(spark, data_dir, "split_members")
    split_df = membership.train_and_test_sets(members, specimens)
    scalers = scaling.group_moments(
        split_df.filter(col("split") == "train"), group_keys, MEASUREMENTS
    )
    scalers = Workspace(spark, output_dir).save("scalers", scalers)
    scaled_columns = [
        zero_below(Moments.joined(name).standardize(col(name)), 1e-9).alias(name)
        for name in MEASUREMENTS
    ]
    test_df = Lookup(scalers).join(
        split_df.filter(col("split") == "test"), group_keys, "left"
    )
    return test_df.select(*group_keys, col("id").alias("feature_id"), *scaled_columns)
