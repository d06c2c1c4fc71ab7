"""Feature column groups and input table schemas."""

# The 20 features of an observation, in stored order.
FEATURES = (
    "cap_diameter",
    "cap_shape",
    "cap_surface",
    "cap_color",
    "does_bruise_or_bleed",
    "gill_attachment",
    "gill_spacing",
    "gill_color",
    "stem_height",
    "stem_width",
    "stem_root",
    "stem_surface",
    "stem_color",
    "veil_type",
    "veil_color",
    "has_ring",
    "ring_type",
    "spore_print_color",
    "habitat",
    "season",
)
MEASUREMENTS = ("cap_diameter", "stem_height", "stem_width")
FLAGS = ("does_bruise_or_bleed", "has_ring")

# Categorical features sent in scoring requests and recorded in the prediction log.
SERVED_CATEGORIES = (
    "cap_shape",
    "cap_color",
    "cap_surface",
    "gill_color",
    "gill_attachment",
    "stem_color",
    "ring_type",
    "habitat",
)

# Features with too many missing values to train on.
SPARSE_COLUMNS = (
    "gill_spacing",
    "stem_root",
    "stem_surface",
    "veil_type",
    "veil_color",
    "spore_print_color",
)

TEXT_FEATURES = tuple(name for name in FEATURES if name not in MEASUREMENTS)
TEXT_COLUMNS = (*TEXT_FEATURES, "class_label")
DENSE_FEATURES = tuple(name for name in FEATURES if name not in SPARSE_COLUMNS)
SERVED_FEATURES = (*SERVED_CATEGORIES, *MEASUREMENTS, *FLAGS)
SPLIT_NAMES = ("train", "test", "validation")

_STORED_FEATURES = ", ".join(
    f"{name} {'decimal(10,6)' if name in MEASUREMENTS else 'string'}"
    for name in FEATURES
)
LOGGED_FEATURES_SCHEMA = ", ".join(
    [f"{name} string" for name in SERVED_CATEGORIES]
    + [f"{name} double" for name in MEASUREMENTS]
    + [f"{name} boolean" for name in FLAGS]
)

TABLE_SCHEMAS = {
    "raw_files": "file_id bigint, file_name string, received_at timestamp, file_bytes binary",
    "specimens": (
        f"id bigint, {_STORED_FEATURES}, class_label string, data_version string, "
        "created_at timestamp"
    ),
    "split_members": (
        "id bigint, feature_id bigint, experiment_id string, split_name string, "
        "created_at timestamp"
    ),
    "prediction_logs": (
        "id bigint, prediction_label string, prediction_probability double, model_type string, "
        f"model_version string, {LOGGED_FEATURES_SCHEMA}, ground_truth int, "
        "created_at timestamp, logged_at timestamp"
    ),
    "predict_requests": "request_id bigint, route string, body string, received_at timestamp",
    "model_features": (
        "feature_name string, feature_no int, source_column string, feature_kind string, "
        "category string, fill_value double"
    ),
    "model_nodes": (
        "node_id bigint, model_stage string, tree_no int, node_no int, is_leaf boolean, "
        "feature_name string, threshold double, leaf_value double"
    ),
    "registry_events": (
        "event_id bigint, model_name string, model_version string, event_kind string, "
        "metrics string, event_at timestamp"
    ),
    "experiments": (
        "experiment_id string, experiment_name string, description string, status string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "experiment_updates": (
        "update_id bigint, experiment_id string, experiment_name string, description string, "
        "status string, submitted_at timestamp"
    ),
    "data_lineage": (
        "id bigint, experiment_id string, source_file string, processing_step string, "
        "input_records bigint, output_records bigint, processing_time decimal(10,4), "
        "status string, metadata string, created_at timestamp"
    ),
    "run_entries": (
        "entry_id bigint, run_id string, parent_run_id string, run_name string, "
        "experiment_id string, entry_kind string, entry_key string, entry_value string, "
        "logged_at timestamp"
    ),
}
