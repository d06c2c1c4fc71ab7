"""Generate a small version of every input table, populated with edge cases.

All data is synthetic, including the deliberately malformed files and requests.
"""

import json
from decimal import Decimal
from math import inf, nan
from random import Random

from hyphae.schema import (
    FEATURES,
    FLAGS,
    MEASUREMENTS,
    SERVED_CATEGORIES,
    TEXT_FEATURES,
)
from tests.support import make_timestamp

COMMON_TEXT = ["tan", "tan", "tan", "rust", "rust", "olive", None]
EDGE_CASE_TEXT = [
    *["", " ", "?", " ? ", "nan", "NaN", "null", "Other", "Tan", "tan ", "\ttan"],
    *["café", "café", "茶色", "￮", "\U0001f344", "﻿x"],
    *[
        "a,b",
        'say "x"',
        '""',
        "two\nlines",
        "cr\rlf\r\n",
        "back\\",
        "\\N",
        "#x",
        "`a.b`",
        "${x}'",
    ],
]
FLAG_TEXT = ["t", "f", "t", "f", "Yes", "N", "TRUE", "0", "1", " t", "maybe", "", None]
CLASS_TEXT = ["p", "e", "p", "e", "Poisonous", "POISON", "edible", "p ", "", None]
VERSIONS = ["v1", "v2", "v3", "V1", "v1 ", "é"]
EXPERIMENTS = ["big", "big", "big", "small", "Small", "unstored", None]


def _random_text(draw: Random) -> str | None:
    return draw.choice(EDGE_CASE_TEXT if draw.random() < 0.15 else COMMON_TEXT)


def _with_duplicates(draw: Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order, adding random duplicates and many copies of the first."""
    rows = rows + draw.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    draw.shuffle(rows)
    return rows


def _make_specimens(draw: Random) -> list[dict]:
    def make_measurement() -> Decimal | None:
        if draw.random() < 0.1:
            return draw.choice(
                [None, None, Decimal(0), Decimal(-3), Decimal("57.000001")]
            )
        return Decimal(draw.randrange(1, 90)) / 10

    rows = [
        {
            "id": 3 * i - 30,
            **{name: _random_text(draw) for name in TEXT_FEATURES},
            **{name: draw.choice(FLAG_TEXT) for name in FLAGS},
            **{name: make_measurement() for name in MEASUREMENTS},
            "veil_type": None,
            "veil_color": draw.choice(["?", None]),
            "gill_attachment": None,
            "class_label": draw.choice(CLASS_TEXT),
            "data_version": VERSIONS[i % 5],
            "created_at": make_timestamp(days=i % 5 + i % 2),
        }
        for i in range(240)
    ]
    for row in rows[1::5]:
        row.update(
            cap_diameter=Decimal("0.1"),
            stem_width=None,
            habitat="only here",
            season=None,
        )
    rows[-1]["data_version"] = VERSIONS[5]
    return rows


def _make_split_members(draw: Random) -> list[dict]:
    assignments = [
        (
            draw.choice(EXPERIMENTS),
            draw.choice(
                [None, 1, 0, *(3 * draw.randrange(240) - 30 for _ in range(9))]
            ),
            draw.choice(
                ["train", "train", "train", "test", "test", "validation", "Train"]
            ),
        )
        for _ in range(500)
    ]
    assignments += [
        ("train only", 3, "train"),
        ("test only", 3, "test"),
        ("orphans", 1, "train"),
    ]
    assignments += [
        ("constant", 15 * i + 3, split)
        for i, split in enumerate(["train"] * 3 + ["test"])
    ]
    return [
        dict(
            id=i,
            experiment_id=experiment_id,
            feature_id=feature_id,
            split_name=split,
            created_at=make_timestamp(),
        )
        for i, (experiment_id, feature_id, split) in enumerate(assignments)
    ]


def _make_prediction_logs(draw: Random) -> list[dict]:
    def make_measurement() -> float | None:
        if draw.random() < 0.15:
            return draw.choice([None, nan, inf, -inf, -0.0, -3.0, -3.5, 57.000001, 1e9])
        return draw.randrange(1, 120) / 10

    rows = []
    for i in range(700):
        event_minutes = draw.randrange(5 * 48) * 30 + draw.choice(
            [0, 0, 0, 1e-6 / 60, 7]
        )
        delay_minutes = draw.choice([0, 0, 0, 1, 30, 1440, 1441, 4000, -20])
        edge_case_probs = [
            0.0,
            0.1,
            0.2,
            0.3,
            0.1 + 0.2,
            0.5,
            0.7,
            0.8,
            1.0,
            None,
            nan,
            55.0,
            -0.1,
        ]
        rows.append(
            {
                "id": i,
                "prediction_label": draw.choice(
                    ["Poisonous", "Edible"] * 4 + ["poisonous"]
                ),
                "prediction_probability": draw.choice(
                    [draw.random(), draw.choice(edge_case_probs)]
                ),
                "model_type": draw.choice(["trees", "trees", "forest", 'a,"b"', ""]),
                "model_version": draw.choice([*VERSIONS, "v1", "v1", "unknown", None]),
                **{name: _random_text(draw) for name in SERVED_CATEGORIES},
                **{name: make_measurement() for name in MEASUREMENTS},
                **{name: draw.choice([True, False, None]) for name in FLAGS},
                "ground_truth": draw.choice([0, 1, 0, 1, 0, 1, None, 2, -1]),
                "created_at": make_timestamp(minutes=event_minutes),
                "logged_at": make_timestamp(minutes=event_minutes + delay_minutes),
            }
        )
    for row in rows[:4]:
        row.update(model_type="negatives", model_version="rare", ground_truth=0)
        row.update(prediction_label="Edible", prediction_probability=0.1, ring_type="7")
        row.update(
            created_at=make_timestamp(days=9),
            logged_at=make_timestamp(days=9),
            stem_width=nan,
            habitat=None,
        )
    return _with_duplicates(draw, rows)


def _make_raw_files(draw: Random) -> list[dict]:
    numbers = [
        "1.5",
        "7",
        " 2.25 ",
        "+3.",
        ".5",
        "-1",
        "0",
        "10000",
        "",
        "1e3",
        "inf",
        "4 cm",
        ".",
    ]
    words = [
        "tan",
        "rust",
        "olive",
        "",
        " ",
        "?",
        "café",
        '"a;b,c"',
        '"x""y"',
        "é" * 51,
    ]

    def make_field(name: str) -> str:
        pool = (
            numbers if name in MEASUREMENTS else FLAG_TEXT if name in FLAGS else words
        )
        return draw.choice(CLASS_TEXT if name == "class" else pool[:3] * 9 + pool) or ""

    def make_csv(delimiter: str, n_rows: int, line_ending: str = "\n") -> str:
        columns = draw.sample(["class", *FEATURES], 21)
        lines = [[name.replace("_", "-").title() for name in columns]]
        lines += [[make_field(name) for name in columns] for _ in range(n_rows)]
        return line_ending.join(delimiter.join(line) for line in lines)

    header = "class,cap-diameter,stem-height,stem-width"
    contents = [
        make_csv(";", 1100).encode(),
        make_csv(",", 101, "\r\n").encode("utf-8-sig") + b"\r\n",
        make_csv("\t", 100).encode("latin-1") + b"\n\n",
        b"\xef\xbb\xbf" + make_csv(";", 30).encode("latin-1"),
        b"",
        b"\xef\xbb\xbf",
        b"\nclass,season\np,tan",
        b"class|season\np|tan",
        header.encode(),
        b'"a;b"\n1;2',
        b'"a;b",Target, EDIBLE \n1;2,3,4\n,,\n"",,""',
        b"does-bruise-bleed;Does_Bruise_Bleed;does_bruise_or_bleed;class_encoded\nt;f;f;1",
        " Größe (cm) ;茶 色;__x__;;CLASS;class\n1;2.;x;;p;e\n-2;3;4;;e;p".encode(),
        f"{header}\np,1,2\np,1,2,3,4\n \ne,1,2,3\r\r\n,,,".encode(),
        f'{header}\n"p,1,2,3\np,1,2,"3\n"p"x,1",2,3'.encode(),
    ]
    return [
        dict(
            file_id=i,
            file_name=f"site_{i % 9}.csv",
            received_at=make_timestamp(),
            file_bytes=content,
        )
        for i, content in enumerate([*contents, contents[1]])
    ]


def _make_predict_requests(draw: Random) -> list[dict]:
    def make_observation(flag_values: list) -> dict:
        item = {name: _random_text(draw) for name in (*SERVED_CATEGORIES, "season")}
        item |= {
            name: draw.choice([1, 4.5, 7e0, " 2.50 ", "-.5", None])
            for name in MEASUREMENTS
        }
        item |= {name: draw.choice(flag_values) for name in FLAGS}
        return {name: value for name, value in item.items() if draw.random() < 0.9}

    def make_encoded_item() -> dict:
        names = draw.sample(
            [row["feature_name"] for row in _make_model_features(draw)], 5
        )
        features = {name: draw.choice([0, 1, 4.5, True, False, None]) for name in names}
        return {
            "features": features
            | draw.choice([{}, {"Cap_Diameter": "x", "note": None}])
        }

    bodies = [("single", make_observation([True, False, None])) for _ in range(30)]
    bodies += [
        ("raw_batch", {"items": [make_observation(FLAG_TEXT) for _ in range(n)]})
        for n in range(6)
    ]
    bodies += [
        ("encoded_batch", {"items": [make_encoded_item() for _ in range(n)]})
        for n in range(6)
    ]
    requests = [
        (route, json.dumps(body, indent=draw.choice([None, 1])))
        for route, body in bodies
    ]

    items = [
        *[
            "{}",
            "[]",
            "null",
            "7",
            '"{}"',
            '{"season": 7}',
            '{"CAP_SHAPE": 7, "x": [{"y": 1}]}',
        ],
        *[
            '{"cap_shape": 7}',
            '{"habitat": ["tan"]}',
            '{"has_ring": "t"}',
            '{"has_ring": true}',
        ],
        *[
            '{"has_ring": 1}',
            '{"stem_width": true}',
            '{"stem_width": "1e3"}',
            '{"stem_width": ""}',
        ],
        *[
            '{"stem_width": 1e2}',
            '{"stem_width": NaN}',
            '{"cap_\\u0073hape": "t\\u0061n"}',
        ],
        *[
            '{"cap_shape_tan": "1"}',
            "{'habitat': 'tan'}",
            '{"habitat": "tan",}',
            '{"habitat": "t',
        ],
    ]
    for item in items:
        requests.append(("single", item))
        requests.append(("raw_batch", f'{{"items": [{{}}, {item}]}}'))
        requests.append(("encoded_batch", f'{{"items": [{{"features": {item}}}]}}'))
    edge_case_bodies = [
        None,
        "",
        "{} x",
        "{}, {}",
        "{}]",
        '{"items": {}}',
        '{"items": null}',
        '{"items": [{}]}',
    ]
    requests += [
        (route, body)
        for route in ("single", "raw_batch", "encoded_batch", "Single")
        for body in edge_case_bodies
    ]
    rows = [
        dict(
            request_id=i,
            route=route,
            body=body,
            received_at=make_timestamp(hours=draw.randrange(96)),
        )
        for i, (route, body) in enumerate(requests)
    ]
    return _with_duplicates(draw, rows)


def _make_model_features(_: Random) -> list[dict]:
    features = [(name, name, "measure", "", 4.5) for name in MEASUREMENTS]
    features += [
        (f"{name}_encoded", name, "flag", "", float(i)) for i, name in enumerate(FLAGS)
    ]
    features += [
        (f"{name}_{value}", name, "dummy", value, 0.0)
        for name in ("cap_shape", "habitat", "season")
        for value in ("tan", "Tan", "café", "`a.b`", "${x}'")
    ]
    columns = (
        "feature_name",
        "source_column",
        "feature_kind",
        "category",
        "fill_value",
    )
    return [
        dict(zip(columns, values), feature_no=i) for i, values in enumerate(features)
    ]


def _make_model_nodes(draw: Random) -> list[dict]:
    features = _make_model_features(draw)
    rows = []

    def build_subtree(stage: str, tree_no: int, node_no: int) -> None:
        feature = draw.choice(features)
        is_leaf = tree_no == 0 or node_no >= 16 or draw.random() < 0.15
        threshold = draw.choice(
            [1.5, 4.5, 7.0] if feature["feature_kind"] == "measure" else [0.5, 1.0]
        )
        rows.append(
            {
                "node_id": len(rows),
                "model_stage": stage,
                "tree_no": tree_no,
                "node_no": node_no,
                "is_leaf": is_leaf,
                "feature_name": "" if is_leaf else feature["feature_name"],
                "threshold": 0.0 if is_leaf else threshold,
                "leaf_value": draw.uniform(-1, 1) if is_leaf else 0.0,
            }
        )
        for child in () if is_leaf else (2 * node_no, 2 * node_no + 1):
            build_subtree(stage, tree_no, child)

    for stage in ("production", "staging"):
        for tree_no in range(7):
            build_subtree(stage, tree_no, 1)
    return draw.sample(rows, len(rows))


def _make_registry_events(draw: Random) -> list[dict]:
    def make_metrics_json() -> str | None:
        names = draw.sample(["accuracy", "f1_score", "roc_auc", "a.b", 'q"', ""], 4)
        metrics = {
            name: draw.choice([0.9, 0.95, 0.5, 0, 12, "0.9", True, None])
            for name in names
        }
        invalid_metrics = [
            None,
            "",
            "[0.9]",
            '{"accuracy": 0.9',
            '{"accuracy": {"accuracy": 1}}',
        ]
        return (
            draw.choice(invalid_metrics) if draw.random() < 0.2 else json.dumps(metrics)
        )

    rows = [
        {
            "event_id": i,
            "model_name": draw.choice(["hot"] * 9 + [f"model {k}" for k in range(12)]),
            "model_version": draw.choice([*VERSIONS, "rare", None, None]),
            "event_kind": draw.choice(
                ["register", "staging", "production"] * 6 + ["delete"]
            ),
            "metrics": make_metrics_json(),
            "event_at": make_timestamp(hours=draw.randrange(100)),
        }
        for i in range(220)
    ]
    rows.append(
        dict(
            event_id=-1,
            model_name="bare",
            event_kind="production",
            event_at=make_timestamp(),
        )
    )
    release_events = [
        ("register", "old", '{"accuracy": 0.5, "loss": 0, "note": 1}'),
        ("register", "new", '{"accuracy": 0.1}'),
        ("production", "old", None),
        ("staging", "new", None),
        ("register", "new", '{"accuracy": 0.75, "loss": 0, "note": "1"}'),
    ]
    for i, event in enumerate(release_events, start=300):
        rows.append(dict(zip(("event_kind", "model_version", "metrics"), event)))
        rows[-1].update(event_id=i, model_name="released", event_at=make_timestamp())
    return _with_duplicates(draw, rows)


def _make_experiments(draw: Random) -> list[dict]:
    update_offset_hours = {
        "big": 2,
        "small": 4,
        "Small": 9,
        "idle": 0,
        "orphans": 1,
        "": 0,
    }
    return [
        {
            "experiment_id": experiment_id,
            "experiment_name": draw.choice([None, *EDGE_CASE_TEXT]),
            "description": _random_text(draw),
            "status": draw.choice(["running", "Failed", None]),
            "created_at": make_timestamp(),
            "updated_at": make_timestamp(hours=hours),
        }
        for experiment_id, hours in update_offset_hours.items()
    ]


def _make_experiment_updates(draw: Random) -> list[dict]:
    rows = [
        {
            "update_id": i,
            "experiment_id": draw.choice(
                [*EXPERIMENTS, f"new {i % 7}", f"new {i % 5}"]
            ),
            "experiment_name": _random_text(draw),
            "description": _random_text(draw),
            "status": draw.choice(["running", "completed", "FAILED", "", None]),
            "submitted_at": make_timestamp(hours=draw.randrange(5)),
        }
        for i in range(90)
    ]
    return _with_duplicates(draw, rows)


def _make_data_lineage(draw: Random) -> list[dict]:
    def make_metadata(output: object) -> str:
        return json.dumps({"output": output})

    steps = [
        (f"chain {i}", make_metadata(f"chain {i + 1}"), "success") for i in range(11)
    ]
    steps += [
        (f"ring {i}", make_metadata(f"ring {(i + 1) % 3}"), "success") for i in range(3)
    ]
    steps += [
        (f"chain {src}", make_metadata(f"chain {dst}"), "success")
        for src, dst in [(9, 2), (1, 4), (0, 0)]
    ]
    steps += [(f"in {i}", make_metadata("hub"), "success") for i in range(8)]
    steps += [("hub", make_metadata(f"out {i}"), "success") for i in range(8)]
    for _ in range(80):
        invalid_metadata = [
            None,
            "{",
            make_metadata(7),
            make_metadata(None),
            make_metadata(["x"]),
            '{"Output": "x"}',
        ]
        steps.append(
            (
                draw.choice([None, *(f"file {i}" for i in range(30))]),
                draw.choice(
                    [
                        *invalid_metadata,
                        *(make_metadata(f"file {i}") for i in range(8, 30)),
                    ]
                ),
                draw.choice(["success"] * 4 + ["failed", "Success", None]),
            )
        )
    return [
        {
            "id": i,
            "experiment_id": draw.choice(EXPERIMENTS),
            "source_file": source,
            "processing_step": draw.choice(["extract", "load", "train", None]),
            "input_records": draw.choice([None, 0, 10, 5_000_000_000]),
            "output_records": draw.choice([None, 0, 7]),
            "processing_time": draw.choice(
                [None, Decimal("0.0001"), Decimal("999999.9999")]
            ),
            "status": status,
            "metadata": metadata,
            "created_at": make_timestamp(hours=12 * draw.randrange(8)),
        }
        for i, (source, metadata, status) in enumerate(steps)
    ]


def _make_run_entries(draw: Random) -> list[dict]:
    parents = {f"deep {i}": f"deep {i - 1}" for i in range(11)}
    parents |= {
        "self": "self",
        "ping": "pong",
        "pong": "ping",
        "below": "ping",
        "top": None,
    }
    for i in range(20):
        parents[f"run {i}"] = draw.choice([None, *parents])
    keys = [
        "model_type",
        "max_depth",
        "accuracy",
        "accuracy",
        "train_accuracy",
        "auc",
        "Accuracy",
    ]
    values = [
        "0.8",
        "0.9",
        ".90",
        " 0.95 ",
        "1",
        "0.7",
        "0,93",
        "nan",
        "9e-1",
        "",
        None,
    ]
    rows = [
        {
            "entry_id": i,
            "run_id": run_id,
            "parent_run_id": (
                "top" if run_id.startswith("run") and i % 5 == 0 else parents[run_id]
            ),
            "run_name": _random_text(draw),
            "experiment_id": draw.choice(EXPERIMENTS),
            "entry_kind": draw.choice(["param", "metric", "metric"]),
            "entry_key": draw.choice(keys),
            "entry_value": draw.choice(values),
            "logged_at": make_timestamp(seconds=draw.randrange(4)),
        }
        for i, run_id in enumerate(list(parents) * 14)
    ]
    return _with_duplicates(draw, rows)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by name. Deterministic for a given seed."""
    builders = {
        "raw_files": _make_raw_files,
        "specimens": _make_specimens,
        "split_members": _make_split_members,
        "prediction_logs": _make_prediction_logs,
        "predict_requests": _make_predict_requests,
        "model_features": _make_model_features,
        "model_nodes": _make_model_nodes,
        "registry_events": _make_registry_events,
        "experiments": _make_experiments,
        "experiment_updates": _make_experiment_updates,
        "data_lineage": _make_data_lineage,
        "run_entries": _make_run_entries,
    }
    return {name: build(Random(f"{name} {seed}")) for name, build in builders.items()}
