"""Query tests on small synthetic inputs with hand-computed results, covering ties and boundary values."""

import json
from datetime import datetime, timedelta
from hashlib import md5
from math import sqrt

import pytest

from nutriq.queries import catalogue
from nutriq.schema import FEATURES, HEADER
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    write_input_tables,
    make_export_line,
    add_row_numbers,
    product,
)

ENERGY, FAT = FEATURES[:2]
NOON = datetime(2025, 6, 1, 12)
ZERO_FEATURES = dict.fromkeys(FEATURES, 0.0)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on the given tables and collects `columns` (all by default)."""

    def run_query(query_name, *columns, **tables):
        write_input_tables(tmp_path, **tables)
        return (
            catalogue()[query_name](spark, str(tmp_path))
            .select(*columns or ["*"])
            .collect()
        )

    return run_query


def timestamp_at(seconds):
    return NOON + timedelta(seconds=seconds)


def staged(*rows):
    return add_row_numbers("row_id", rows)


def add_product_ids(*rows):
    return add_row_numbers("product_id", rows)


def make_products_with_energy(**energies):
    return add_product_ids(
        *(product(code, energy=float(energy)) for code, energy in energies.items())
    )


def run(run_id, model_path=None, command="train", status="SUCCESS", **overrides):
    params = model_path and json.dumps({"model_path": model_path})
    defaults = {"started_at": NOON, "params": params, "scaler_path": "s"}
    return (
        {"run_id": run_id, "command": command, "status": status} | defaults | overrides
    )


def centres(**energies_by_model):
    """Build cluster centre rows for each model, with every feature except energy set to 0."""
    return [
        ZERO_FEATURES
        | {"model_path": path, "cluster_id": cluster_id, ENERGY: float(energy)}
        for path, energies in energies_by_model.items()
        for cluster_id, energy in enumerate(energies)
    ]


def scalers(**divisors):
    """Build rows for scalers that divide energy by the given divisor and scale every other feature to 0."""
    return [
        ZERO_FEATURES | {"scaler_path": path, ENERGY: float(divisor)}
        for path, divisor in divisors.items()
    ]


def saved(run_id, **cluster_by_code):
    return [
        {"run_id": run_id, "code": code, "cluster_id": cluster_id}
        for code, cluster_id in cluster_by_code.items()
    ]


def batch(run_id, *entries):
    return {
        "run_id": run_id,
        "entries": [
            {"code": code, "cluster_id": cluster_id} for code, cluster_id in entries
        ],
    }


def filter_by_feature(rows, feature):
    return [row[1:] for row in rows if row.feature == feature]


# Energies below 100 kcal are in cluster 0, those above in cluster 1.
MODEL_TABLES = {
    "model_runs": [run(1, "m")],
    "model_centres": centres(m=[0, 20, 900]),
    "model_scalers": scalers(s=10),
}


def test_bad_cell_profile(ask):
    cells = ["", " ", "x", '"x"', "X", "X", "nan", "-Inf", " 1e1 "]
    lines = [HEADER, "", "short", *(make_export_line("a", fat=cell) for cell in cells)]
    profile = ask(
        "bad_cell_profile",
        export_lines=add_row_numbers("line_id", [{"line": line} for line in lines]),
    )
    assert filter_by_feature(profile, FAT) == [(2, 5, 2, 1, "X")]
    assert filter_by_feature(profile, ENERGY) == [(1, 0, 0, 9, None)]


def test_rule_overlap(ask):
    rows = staged(
        product("x" * 64, sugars=30.0, fat=62.0),
        product("x" * 65, sugars=30.5, fat=62.5),
        product(None, **ZERO_FEATURES),
        product("", sugars=NAN, fat=NAN, salt=-0.1),
        product("a", **ZERO_FEATURES | {FAT: None}),
        product("a", salt=0.0),
    )
    counts = ask("rule_overlap", staged_products=rows)
    flags = [
        "".join("01"[flag] for flag in row[:6]) + f" {row.row_count}" for row in counts
    ]
    assert sorted(flags) == ["000000 2", "010000 1", "011000 1", "100011 1", "100100 1"]


def test_dedup_products(ask):
    duplicates = [
        product("a", fat=fat, modified_at=timestamp_at(i))
        for i, fat in enumerate([None, NAN, None, NAN, 1.0])
    ]
    rows = staged(
        *duplicates, product("A"), product(""), product(None), product("x" * 65)
    )
    result = ask(
        "dedup_products",
        "code",
        "row_id",
        FAT,
        "copies",
        "version_count",
        staged_products=rows[::-1],
    )
    assert_same_rows(
        result, [("a", 1, None, 5, 3), ("A", 6, 10.0, 1, 1), ("", 7, 10.0, 1, 1)]
    )


def test_feature_quality_profile(ask):
    rows = staged(
        *(
            product(None, fat=fat, energy=None)
            for fat in [None, NAN, INF, -INF, -2.0, 0.0, 0.0, 8.0]
        )
    )
    profile = ask("feature_quality_profile", staged_products=rows)
    assert filter_by_feature(profile, FAT) == [(1, 1, 2, 4, 1, 2, -2.0, 8.0, 1.5)]
    assert filter_by_feature(profile, ENERGY) == [(8, 0, 0, 0, 0, 0, None, None, None)]


def test_frequent_codes(ask):
    codes = (
        ["five"] * 5
        + ["three"] * 3
        + [""] * 12
        + [None] * 500
        + [str(i) for i in range(980)]
    )
    assert_same_rows(
        ask("frequent_codes", staged_products=staged(*map(product, codes))),
        [("five", 5), ("", 12)],
    )


def test_energy_mismatches(ask):
    # Expected energy from the nutrients is 200 +/- 50 kcal for the first group and 40 +/- 20 kcal for the second.
    high_energy = [
        product(f"{kcal}", energy=kcal, fat=8.0, carbs=24.0)
        for kcal in (149.9, 150.0, 250.0, 250.1, 836.8, INF)
    ]
    low_energy = [
        product(f"{kcal}", energy=kcal, fat=0.0, carbs=10.0, proteins=0.0)
        for kcal in (60.0, 61.0, 84.0)
    ]
    rows = staged(
        *high_energy, *low_energy, product("not clean", energy=9000.0, salt=-1.0)
    )
    assert_same_rows(
        ask(
            "energy_mismatches",
            "code",
            "expected_kcal",
            "finding",
            staged_products=rows,
        ),
        [
            ("149.9", 200.0, "too_low"),
            ("250.1", 200.0, "too_high"),
            ("836.8", 200.0, "kilojoules"),
        ]
        + [
            ("inf", 200.0, "too_high"),
            ("61.0", 40.0, "too_high"),
            ("84.0", 40.0, "kilojoules"),
        ],
    )


def test_sample_bias(ask):
    codes = sorted(
        "abcdefghijk", key=lambda code: md5(f"42:{code}".encode()).hexdigest()
    )
    rows = staged(
        *(
            product(code, fat=float(i), energy=5.0 if i else INF)
            for i, code in enumerate(codes)
        )
    )
    bias = ask("sample_bias", staged_products=rows)
    assert_same_rows(
        filter_by_feature(bias, FAT), [(11, 5.0, sqrt(11), 2, 0.5, sqrt(0.5))]
    )
    assert_same_rows(filter_by_feature(bias, ENERGY), [(10, 5.0, 0.0, 1, 5.0, None)])


def test_best_saved_k(ask):
    result = ask(
        "best_saved_k",
        product_features=make_products_with_energy(a=0, b=20, c=100, d=120),
        model_runs=[
            run(1, "old"),
            run(2, "two"),
            run(3, "three"),
            run(4, "four"),
            run(5, "old", status="FAILED"),
        ],
        model_centres=centres(
            old=[0, 1], two=[1, 11], three=[0, 10, 99], four=[6, 97, 98, 99]
        ),
        model_scalers=scalers(s=10),
    )
    # The scaled points are 0, 2, 10 and 12. Mean squared distance is 4 within a cluster and 122 or 82 to the other one.
    silhouette = (118 / 122 + 78 / 82) / 2
    tied_rows = [(2, 2, 4.0, silhouette, True), (3, 3, 8.0, silhouette, False)]
    assert_same_rows(result, [*tied_rows, (4, 4, 104.0, None, False)])


def test_cluster_exemplars(ask):
    points = make_products_with_energy(
        tie=100, b=190, B=210, c=200, d=230, f=240, e=160
    )
    assert_same_rows(
        ask("cluster_exemplars", product_features=points, **MODEL_TABLES),
        [
            (0, 1, "tie", 10.0),
            (1, 1, "c", 0.0),
            (1, 2, "B", 1.0),
            (1, 3, "b", 1.0),
            (1, 4, "d", 3.0),
            (1, 5, "e", 4.0),
        ],
    )


def test_cluster_outliers(ask):
    # Fifteen distances of 0 and one of 8 give mean 0.5 and stddev 2. In a ten-point cluster, none can exceed the threshold.
    points = make_products_with_energy(
        **{f"a{i}": 0 for i in range(15)},
        far=80,
        **{f"b{i}": 200 for i in range(9)},
        near=280,
    )
    assert_same_rows(
        ask("cluster_outliers", product_features=points, **MODEL_TABLES),
        [("far", 0, 8.0, 6.5)],
    )


def test_stale_predictions(ask):
    rows = (
        saved(1, low=0, tie=1, high=1, broken=0)
        + saved(2, high=1)
        + saved(3, low=0)
        + saved(4, gone=0)
    )
    result = ask(
        "stale_predictions",
        product_features=make_products_with_energy(
            low=0, tie=100, high=300, broken=NAN
        ),
        model_runs=[
            run(1, "m"),
            run(2, "m", "predict", "FAILED", scaler_path="t"),
            run(3, "gone"),
            run(4, "m"),
        ],
        model_centres=centres(m=[0, 20]),
        model_scalers=scalers(s=10, t=0),
        stored_predictions=rows,
    )
    assert_same_rows(result, [(1, 3, 1), (2, 1, 1)])


def test_scaler_drift(ask):
    drift = ask(
        "scaler_drift",
        product_features=make_products_with_energy(a=0, b=30, c=60, broken=INF),
        **MODEL_TABLES,
    )
    assert filter_by_feature(drift, ENERGY) == [
        (10.0, 30.0, 3.0)
    ] and filter_by_feature(drift, FAT) == [(0.0, 0.0, None)]


def test_refresh_changed_products(ask):
    existing = [
        product("resent"),
        product("moved"),
        product("filled", fat=None),
        product("endless"),
        product("untouched"),
    ]
    incoming = [
        product("resent"),
        product("moved", energy=50.0),
        product("filled"),
        product("endless", energy=INF),
    ]
    result = ask(
        "refresh_changed_products",
        product_features=add_product_ids(*existing, product("resent", fat=1.0)),
        staged_products=staged(
            *incoming, product("unknown", energy=100.0), product("untouched", fat=-1.0)
        ),
        **MODEL_TABLES,
    )
    changes = [
        ("moved", "changed", 1, 0),
        ("filled", "new", None, 1),
        ("endless", "dropped", 1, None),
    ]
    assert_same_rows(
        result, [(*change, 1, 2) for change in [*changes, ("unknown", "new", None, 0)]]
    )


def test_match_model_centres(ask):
    result = ask(
        "match_model_centres",
        *("run_id", "cluster_id", ENERGY, "previous_run_id", "previous_cluster_id"),
        model_runs=[run(1, "m"), run(2, "gone"), run(5, "n", scaler_path="t")],
        model_centres=centres(m=[0, 20], n=[60, 50, 0]),
        model_scalers=scalers(s=10, t=2),
    )
    first_run_rows = [(1, 0, 0.0, None, None), (1, 1, 200.0, None, None)]
    assert_same_rows(
        result,
        [*first_run_rows, (5, 0, 120.0, 1, 1), (5, 1, 100.0, 1, 0), (5, 2, 0.0, 1, 0)],
    )


def test_cluster_share_drift(ask):
    runs = [
        run(1, "m"),
        run(2, "m"),
        run(3, "m", "predict"),
        run(4, "m", "predict"),
        run(5, "m", "predict", "FAILED"),
    ]
    rows = (
        saved(1, a=7)
        + saved(2, a=0, b=0, c=0, d=1)
        + saved(3, a=0, b=2)
        + saved(5, a=0)
    )
    assert_same_rows(
        ask("cluster_share_drift", model_runs=runs, stored_predictions=rows),
        [(3, 2, 0.5)],
    )


def test_latest_product_cluster(ask):
    runs = [
        run(1, finished_at=timestamp_at(99)),
        run(2, command="predict"),
        run(3, status="RUNNING"),
    ]
    rows = saved(1, a=0, A=4) + saved(2, a=1) + saved(3, a=2, b=2)
    result = ask("latest_product_cluster", model_runs=runs, stored_predictions=rows)
    assert_same_rows(result, [("a", 2, 1, None, 2), ("A", 1, 4, timestamp_at(99), 1)])


def test_encode_prediction_messages(ask):
    codes = [str(i) for i in range(2001)]
    rows = saved(7, **dict.fromkeys(codes, 3)) + saved(8, gone=0) + saved(9, **{"0": 1})
    features = add_product_ids(*map(product, codes), product("0", fat=NAN))
    pages = sorted(
        ask(
            "encode_prediction_messages",
            stored_predictions=rows,
            product_features=features[::-1],
        )
    )
    expected_metadata = [
        (7, 1, 1000, 1, 1000),
        (7, 2, 1000, 1001, 2000),
        (7, 3, 2, 2001, 2002),
        (9, 1, 2, 1, 2002),
    ]
    assert [page[:5] for page in pages] == expected_metadata
    expected_rows = [
        {"code": "0", "cluster_id": 1} | product("0", fat=fat) for fat in (10.0, None)
    ]
    data = {"runId": 9, "featureCols": FEATURES, "rowCount": 2, "rows": expected_rows}
    assert pages[-1].body == json.dumps(
        {"status": "ok", "data": data}, separators=(",", ":")
    )


def test_batch_duplicate_codes(ask):
    batch_with_duplicates = batch(
        None,
        ("a", 0),
        ("a", 1),
        ("a", None),
        ("b", None),
        ("b", None),
        (None, 0),
        (None, 0),
        ("c", 0),
    )
    batches = add_row_numbers(
        "batch_id",
        [batch_with_duplicates, batch(1, ("c", 0), ("C", 0)), batch(1), {"run_id": 1}],
    )
    result = ask("batch_duplicate_codes", prediction_batches=batches)
    assert_same_rows(result, [(1, "a", None, 3, 2), (1, "b", None, 2, 0)])


def test_prediction_constraint_report(ask):
    batches = [
        batch(1, ("a", 0), ("x" * 64, None)),
        batch(1, ("a", 1), ("A", 1), (None, 1), (None, 1)),
    ]
    batches += [batch(None, ("a", 0), ("a", 0)), batch(2, ("x" * 65, 0))]
    tables = {
        "prediction_batches": add_row_numbers("batch_id", batches),
        "stored_predictions": saved(1, a=5),
    }
    counts = {
        "null_run_id": 2,
        "null_code": 2,
        "null_cluster_id": 1,
        "long_code": 1,
        "unknown_run": 1,
    }
    counts |= {"repeated_key": 1, "stored_key": 2}
    report = ask("prediction_constraint_report", model_runs=[run(1)], **tables)
    assert_same_rows(report, [(name, count, 9) for name, count in counts.items()])
