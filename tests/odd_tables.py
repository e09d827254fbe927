"""Small warehouse tables with data quality issues and key skew: one hot key has about a third of each table's rows.

All data is synthetic, including the malformed lines and JSON strings.
"""

import json
from datetime import datetime, timedelta
from random import Random

from nutriq.schema import FEATURES, HEADER
from tests.support import INF, NAN, make_export_line, add_row_numbers

HOT_CODE, HOT_RUN = "0000", 2**40
EDGE_CASE_CODES = [
    "",
    " ",
    "ab",
    "AB",
    "ab ",
    "007",
    "7",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    'q"\\',
    "\U0001f34e" * 64,
]
CODES = [*EDGE_CASE_CODES, *(f"{n:08d}" for n in range(100))]
INVALID_CODES = [None, "x" * 65]
RUN_IDS = [HOT_RUN, *range(1, 180, 3)]
MODEL_NUMBERS = range(12)

_NUTRITION_PROFILES = [
    (50, 1, 0.5, 10, 8, 1, 0.1),
    (520, 32, 18, 55, 45, 6, 0.2),
    (240, 18, 7, 1, 0.5, 20, 2),
    (350, 2, 0, 70, 3, 12, 0),
]
# The night daylight saving time starts in the test time zone, skipping an hour.
_BASE_TIMESTAMP = datetime(2025, 3, 9, 1, 30)
_EDGE_CASE_PARAMS = [
    None,
    "{}",
    '[{"model_path": "m1"}]',
    '{"model_path": null}',
    '{"model_path": 3}',
    '{"inner": {"model_path": "m1"}}',
]
_INVALID_JSON = ["", "{", "5", '"text"', "{} x", "{}{}", "{'a': 1}", "[1],[2]", "null"]


def _random_code(rng):
    return HOT_CODE if rng.random() < 1 / 3 else rng.choice(CODES)


def _random_features(rng, edge_values=(), probability=0.3):
    values = {
        f: round(x * rng.uniform(0.6, 1.1), 2)
        for f, x in zip(FEATURES, rng.choice(_NUTRITION_PROFILES))
    }
    if edge_values and rng.random() < probability:
        values[rng.choice(FEATURES)] = rng.choice(edge_values)
    return values


def _random_timestamp(rng, day_offsets=(0, 0, 0, 1)):
    return _BASE_TIMESTAMP + timedelta(
        days=rng.choice(day_offsets), minutes=20 * rng.randrange(6)
    )


def _export_lines(rng):
    cells = [
        "",
        " ",
        "1,5",
        "traces",
        " 9 ",
        "2e-2",
        "1d",
        "nan",
        "-Inf",
        "Infinity",
        '"3"',
        '""',
        "0x1p2",
        "-1",
        "1.",
    ]
    lines = [("empty.csv", HEADER), ("a.csv", HEADER), ("a.csv", ""), ("a.csv", " \t ")]
    for _ in range(120):
        file_name = rng.choice(["a.csv", "b c/%.csv", "sound.csv"])
        values = _random_features(rng, () if file_name == "sound.csv" else cells)
        name = rng.choice(
            ["plain", '"tab\tinside"', '12" pizza', "plain", "plain", '"unclosed']
        )
        line = make_export_line(
            rng.choice([_random_code(rng)] * 9 + ["x" * 65]),
            *values.values(),
            name=name,
        )
        lines.append(
            (
                file_name,
                rng.choice([line] * 8 + [line + "\tmore", line.rpartition("\t")[0]]),
            )
        )
    return add_row_numbers(
        "line_id", [{"file_name": file_name, "line": line} for file_name, line in lines]
    )


def _staged_products(rng):
    rows = [{"code": code, **_random_features(rng)} for code in INVALID_CODES * 2]
    rows.append({"code": "nothing", **dict.fromkeys(FEATURES, 0.0)})
    rows += [
        {
            "code": _random_code(rng),
            **_random_features(rng, (None, NAN, INF, -INF, -1.0, 0.0, 100.0)),
        }
        for _ in range(300)
    ]
    rows = [
        row
        | {
            "modified_at": rng.choice(
                [None, _random_timestamp(rng), _random_timestamp(rng)]
            )
        }
        for row in rows
    ]
    return rng.sample(
        add_row_numbers("row_id", rows + rows[:30], start=2**33), len(rows) + 30
    )


def _product_features(rng):
    codes = [
        *CODES[:100],
        "never scored",
        "NEVER SCORED",
        *(_random_code(rng) for _ in range(20)),
        *[HOT_CODE] * 50,
    ]
    rows = [
        {"code": code, **_random_features(rng, (None, NAN, INF, 3000.0), 0.15)}
        for code in codes
    ]
    rows += [rows[0], rows[1] | {"code": "same values"}]
    rows += [
        {"code": f"per kg {x}", **dict.fromkeys(FEATURES, float(x))}
        for x in (*range(500, 515), 9000)
    ]
    return rng.sample(add_row_numbers("product_id", rows, start=2**33), len(rows))


def _feature_messages(rng):
    def make_body(rows, **overrides):
        data = {"rows": rows, "featureCols": FEATURES, "rowCount": len(rows)}
        return json.dumps({"data": data | overrides, "status": "ok"})

    def make_element():
        fields = {"code": rng.choice([*CODES[:20], None, 7])}
        fields |= _random_features(rng, (None, "1.5", "NaN", True, [1], {}, 4))
        fields = dict(rng.sample(list(fields.items()), len(fields)))
        uppercase_fields = {name.upper(): value for name, value in fields.items()}
        return rng.choice(
            [fields] * 12 + [uppercase_fields, json.dumps(fields), [fields], None, 5]
        )

    valid_body = make_body([make_element()])
    bodies = [
        make_body([make_element() for _ in range(rng.randrange(8))]) for _ in range(30)
    ]
    bodies += [
        None,
        *_INVALID_JSON,
        valid_body[:-1],
        valid_body + "}",
        f"[{valid_body}]",
        f"\n {valid_body} ",
        valid_body.replace("ok", "OK"),
    ]
    bodies += [make_body([1], rowCount=count) for count in ("1", 1.0, 2, None, True)]
    bodies += [
        make_body([{}], featureCols=names)
        for names in (FEATURES[::-1], None, "all", [*FEATURES[1:], None])
    ]
    bodies += [
        json.dumps({"status": "error", "error": error})
        for error in ("no table", 404, None, {"a": 1})
    ]
    invalid_payloads = (None, "x", [], {"rows": {"a": 1}}, {"rows": "[1]"})
    bodies += [json.dumps({"data": data, "status": "ok"}) for data in invalid_payloads]
    return add_row_numbers(
        "message_id",
        [{"received_at": _random_timestamp(rng), "body": text} for text in bodies],
    )


def _model_runs(rng):
    def make_sweep():
        k_values = [2, 3, 4, 5.0, 2.5, "6", None]
        scores = [0.1, 0.4, 0.4, -1, None, "0.9"]
        return [
            {"k": rng.choice(k_values), "silhouette": rng.choice(scores)}
            for _ in range(rng.randrange(6))
        ]

    def make_run(run_id):
        model_number = rng.choice([0] * 6 + [*MODEL_NUMBERS, 99])
        started_at = _random_timestamp(rng, (0, 0, 0, -1, -180, -200))
        params = json.dumps(
            {"model_path": f"m{model_number}", "silhouette_by_k": make_sweep()}
        )
        return {
            "run_id": run_id,
            "command": rng.choice(["train", "predict"]),
            "status": rng.choice(["SUCCESS"] * 4 + ["FAILED", "RUNNING"]),
            "started_at": started_at,
            "finished_at": rng.choice(
                [
                    None,
                    _random_timestamp(rng),
                    started_at + timedelta(hours=rng.uniform(-1, 3)),
                ]
            ),
            "rows_in": rng.choice([None, 1, 2, 3]),
            "best_k": rng.choice([None, 2, 3, 4]),
            "best_silhouette": rng.choice([None, NAN, INF, 0.2, 0.5]),
            "params": rng.choice([params] * 24 + _EDGE_CASE_PARAMS),
            "scaler_path": rng.choice([f"s{model_number}"] * 9 + ["gone"]),
        }

    latest = {
        "command": "train",
        "status": "SUCCESS",
        "params": '{"model_path": "m2"}',
        "scaler_path": "s2",
    }
    return [
        make_run(HOT_RUN) | latest | {"started_at": _BASE_TIMESTAMP},
        *map(make_run, RUN_IDS[1:]),
    ]


def _run_requests(rng):
    def make_request():
        return {
            "run_id": rng.choice([500] * 16 + [None, *RUN_IDS[:10], *range(501, 520)]),
            "kind": rng.choice(["start", "finish"] * 6 + ["Start"]),
            "sent_at": _random_timestamp(rng),
            "command": rng.choice(["train", "predict"] * 4 + [None, "TRAIN"]),
            "status": rng.choice(["SUCCESS", "FAILED"] * 4 + [None, "RUNNING"]),
            "rows_in": rng.choice([None, 5, 6]),
            "best_k": rng.choice([None, 2, 3]),
            "best_silhouette": rng.choice([None, NAN, 0.3]),
            "params": rng.choice(_EDGE_CASE_PARAMS * 5 + _INVALID_JSON),
            "scaler_path": rng.choice(
                [None, "", "s1", "s2", "s3", "é" * 500, "s" * 501]
            ),
            "error_message": rng.choice([None, "failed", "\U0001f34e" * 1001]),
        }

    requests = add_row_numbers("request_id", [make_request() for _ in range(160)])
    return requests + rng.sample(requests, 20)


def _stored_predictions(rng):
    codes_by_run = {
        run_id: [HOT_CODE, *rng.sample(CODES, rng.choice([0, 0, 1, 3, 12]))]
        for run_id in RUN_IDS[1:40]
    }
    codes_by_run[HOT_RUN] = [HOT_CODE, "same values", *CODES]
    return [
        {"run_id": run_id, "code": code, "cluster_id": rng.choice([0, 1, 2, 7])}
        for run_id, codes in codes_by_run.items()
        for code in codes
    ]


def _prediction_batches(rng):
    def make_batch():
        entries = [
            {"code": code, "cluster_id": rng.randrange(3)}
            for code in rng.sample(CODES[:20], 4)
        ]
        bad_entries = [
            None,
            entries[0],
            entries[1] | {"cluster_id": 9},
            entries[2] | {"cluster_id": None},
        ]
        corrupted = entries + [
            rng.choice(
                bad_entries
                + [{"code": code, "cluster_id": 1} for code in INVALID_CODES]
            )
        ]
        return {
            "run_id": rng.choice(
                [RUN_IDS[-1]] * 12 + [None, 9999, HOT_RUN, *RUN_IDS[30:50]]
            ),
            "received_at": _random_timestamp(rng),
            "entries": rng.choice(
                [
                    entries,
                    entries[:1],
                    entries[:2],
                    entries[:3],
                    corrupted,
                    corrupted,
                    [],
                    None,
                ]
            ),
        }

    return add_row_numbers("batch_id", [make_batch() for _ in range(100)])


def _model_centres(rng):
    rows = []
    for model_number in MODEL_NUMBERS:
        centres = [
            {f: value / 40 for f, value in _random_features(rng).items()}
            for _ in range(2 + model_number % 8)
        ]
        centres[-1] = centres[0] if model_number in (2, 8) else centres[-1]
        rows += [
            {"model_path": f"m{model_number}", "cluster_id": i, **centre}
            for i, centre in enumerate(centres)
        ]
    return rng.sample(rows, len(rows))


def _model_scalers(rng):
    def make_divisors():
        return {
            feature: rng.choice([0.0, *[rng.uniform(30, 50)] * 9])
            for feature in FEATURES
        }

    return [
        {"scaler_path": f"s{model_number}", **make_divisors()}
        for model_number in (*MODEL_NUMBERS, 50)
    ]


def _embeddings(rng):
    vectors = [[rng.gauss(n % 3, 1) for _ in range(64)] for n in range(60)]
    invalid_vectors = [
        None,
        [],
        vectors[0][:63],
        [*vectors[0], 1.0],
        *([value] + vectors[1][1:] for value in (None, NAN, INF)),
    ]
    rows = [
        {"embedding": v, "label": rng.choice([0, 1, -5, None])}
        for v in invalid_vectors + [vectors[0]] * 45 + vectors
    ]
    return add_row_numbers("vec_id", [*rows, {"embedding": vectors[2], "label": 8}])


def _corrupted_backup(rng, rows, *corruptions):
    """Add duplicates, mostly of the first row, then apply one of `corruptions` to about 20% of the rows."""
    with_duplicates = [*rows, *[rows[0]] * (len(rows) // 2), *rng.sample(rows, 20)]
    corrupted = [
        row | rng.choice(corruptions) if rng.random() < 0.2 else row
        for row in with_duplicates
    ]
    return add_row_numbers("row_id", rng.sample(corrupted, len(corrupted)), start=2**33)


def generate_edge_case_tables(seed=1):
    """Return the generated rows for each table, keyed by table name."""
    rng = Random(seed)
    tables = {
        "export_lines": _export_lines(rng),
        "staged_products": _staged_products(rng),
        "product_features": _product_features(rng),
        "feature_messages": _feature_messages(rng),
        "model_runs": _model_runs(rng),
        "run_requests": _run_requests(rng),
        "stored_predictions": _stored_predictions(rng),
        "prediction_batches": _prediction_batches(rng),
        "model_centres": _model_centres(rng),
        "model_scalers": _model_scalers(rng),
        "embeddings": _embeddings(rng),
    }
    bad_codes = [{"code": code} for code in INVALID_CODES]
    null_run_id = {"run_id": None}
    bad_runs = [
        {"status": "done"},
        {"command": None},
        {"params": "5"},
        {"error_message": "e" * 1001, "command": ""},
    ]
    return tables | {
        "restored_features": _corrupted_backup(
            rng, tables["product_features"], *bad_codes, {"product_id": None}
        ),
        "restored_runs": _corrupted_backup(
            rng, tables["model_runs"], *bad_runs, null_run_id
        ),
        "restored_predictions": _corrupted_backup(
            rng, tables["stored_predictions"], *bad_codes, null_run_id, {"run_id": 9999}
        ),
    }
