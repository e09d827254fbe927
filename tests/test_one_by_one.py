"""Test aggregating operators against reference code that processes each request, batch or pair sequentially."""

from collections import defaultdict
from itertools import combinations

import pytest

from nutriq.operators import predictions
from tests.odd_tables import HOT_RUN, generate_edge_case_tables
from tests.support import assert_same_rows, make_dataframe, parse_strict_json

OUTCOME_COLUMNS = ("status", "rows_in", "best_k", "best_silhouette")


@pytest.fixture(params=[2, 3, 4])
def tables(request):
    return generate_edge_case_tables(request.param)


def apply_request(runs, request):
    run_id, params, path, error = (
        request[name] for name in ("run_id", "params", "scaler_path", "error_message")
    )
    has_valid_params = params is None or isinstance(
        parse_strict_json(params), dict | list
    )
    if run_id is None or not has_valid_params or len(path or "") > 500:
        return
    non_null_fields = {
        name: request[name]
        for name in ("run_id", "params", "scaler_path")
        if request[name] is not None
    }
    if (
        request["kind"] == "start"
        and request["command"] in ("train", "predict")
        and path is not None
    ):
        start_fields = {
            "command": request["command"],
            "status": "RUNNING",
            "started_at": request["sent_at"],
        }
        runs.setdefault(run_id, non_null_fields | start_fields)
    elif (
        request["kind"] == "finish"
        and request["status"] in ("SUCCESS", "FAILED")
        and run_id in runs
    ):
        finish_fields = {
            "finished_at": request["sent_at"],
            "error_message": error and error[:1000],
        }
        runs[run_id] = (
            runs[run_id]
            | non_null_fields
            | finish_fields
            | {name: request[name] for name in OUTCOME_COLUMNS}
        )


def verdict(batch, known_run_ids, saved_run_ids):
    def is_valid_entry(entry):
        return entry and None not in entry.values() and len(entry["code"]) <= 64

    run_id = batch["run_id"]
    entries = batch["entries"]
    if run_id is None or entries is None or not all(map(is_valid_entry, entries)):
        return "malformed"
    if not entries:
        return "empty"
    if len({entry["code"] for entry in entries}) < len(entries):
        return "repeated_code"
    return (
        "unknown_run"
        if run_id not in known_run_ids
        else "already_saved" if run_id in saved_run_ids else "saved"
    )


def test_rand_indices_match_pairwise_reference(spark, tables):
    labels_by_run = defaultdict(dict)
    for row in tables["stored_predictions"]:
        labels_by_run[row["run_id"]][row["code"]] = row["cluster_id"]
    baseline = labels_by_run.pop(HOT_RUN)
    expected = []
    for run_id, labels in labels_by_run.items():
        if pairs := [
            (labels[x] == labels[y], baseline[x] == baseline[y])
            for x, y in combinations(labels, 2)
        ]:
            run_pair_count, baseline_pair_count = map(sum, zip(*pairs))
            expected_index = run_pair_count * baseline_pair_count / len(pairs)
            max_index = (run_pair_count + baseline_pair_count) / 2
            adjusted_rand = (
                1.0
                if max_index == expected_index
                else (pairs.count((True, True)) - expected_index)
                / (max_index - expected_index)
            )
            expected.append(
                (
                    run_id,
                    HOT_RUN,
                    len(labels),
                    sum(a == b for a, b in pairs) / len(pairs),
                    adjusted_rand,
                )
            )
    predictions_df = make_dataframe(
        spark, "stored_predictions", tables["stored_predictions"]
    )
    assert_same_rows(
        predictions.compute_rand_indices(
            predictions_df, predictions.get_largest_run_id(predictions_df)
        ).collect(),
        expected,
    )
