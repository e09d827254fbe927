"""Tests for strict JSON message handling. The malformed payloads are synthetic."""

import gzip
import json
import re

import pytest
from pyspark.sql.functions import col

from nutriq.errors import NoRows, NotFoundError, PreconditionError
from nutriq.functions.json_values import is_object_or_array
from nutriq.functions.rules import finite_or_null
from nutriq.operators import messages, predictions, skew
from nutriq.operators.ordering import number_in_blocks
from nutriq.plans.messages import (
    validate_messages,
    write_feature_messages,
    serve_predictions,
)
from nutriq.plans.predictions import export
from nutriq.queries.caller_messages import (
    decode_feature_messages,
    encode_prediction_messages,
    predict_caller_rows,
)
from nutriq.schema import FEATURES
from tests.odd_tables import HOT_RUN, EDGE_CASE_CODES, generate_edge_case_tables
from tests.support import (
    INF,
    NAN,
    as_at_scale,
    assert_same_rows,
    column,
    write_input_tables,
    make_dataframe,
    add_row_numbers,
    get_physical_plan,
    product,
    recorded_plans,
    settings,
    parse_strict_json,
)


def received(spark, *bodies):
    return make_dataframe(
        spark,
        "feature_messages",
        add_row_numbers("message_id", [{"body": body} for body in bodies]),
    )


def test_json_validation_matches_strict_parser_on_mutated_input(spark):
    valid_json = '{"a": [1.5e3, -0, true, null, {}], "b\\u00e9\\n": {"c": "]}\\""}}'
    edits = ["", *"{}[],:\"'\\0.e- \t\n", "NaN", "/**/"]
    positions = range(len(valid_json) + 1)
    texts = {
        valid_json[:i] + edit + valid_json[i + skip :]
        for i in positions
        for skip in (0, 1, 99)
        for edit in edits
    }
    df = make_dataframe(spark, "text string", [{"text": text} for text in texts])
    actual = dict(df.select("text", is_object_or_array(col("text"))).collect())
    assert actual == {
        text: isinstance(parse_strict_json(text), dict | list) for text in texts
    }


def test_decode_isolates_invalid_fields_and_elements(spark):
    base_cases = {
        '{"fat_100g": "5", "salt_100g": 1, "code": " a "}': (" a ", None, 1.0),
        '{"fat_100g": {"salt_100g": 9}, "salt_100g": 2e0, "code": 7}': (
            None,
            None,
            2.0,
        ),
        '{"fat_100g": [1, {}], "SALT_100G": 3, "code": ""}': ("", None, None),
        '{"fat_100g": "NaN", "salt_100g": true, "code": ["a"]}': (None, None, None),
        '{"fat_100g": "", "salt_100g": 123456789012345678901234567890}': (
            None,
            None,
            1.2345678901234568e29,
        ),
        '{"note": 1, "note": 2, "code": "twice", "fat_100g": 0.1}': (
            "twice",
            0.1,
            None,
        ),
        '{"fat_100g": 1e999, "salt_100g": -1e999, "code": "Infinity"}': (
            "Infinity",
            INF,
            -INF,
        ),
        '{"fat_100g": "Infinity", "salt_100g": "-INF", "code": 1e999}': (
            None,
            None,
            None,
        ),
        '[{"code": "in a list"}]': (None, None, None),
        "null": (None, None, None),
    }
    escape_cases = {
        '{"code": "\\u00e9\\""}': ('é"', None, None),
        '"{\\"code\\": \\"in a string\\"}"': (None, None, None),
    }
    for cases in (base_cases, base_cases | escape_cases):
        body = '{"status": "ok", "data": {"rows": [' + ", ".join(cases) + "]}}"
        decoded_df = messages.decode(received(spark, body)).select(
            "row_no", "code", "fat_100g", "salt_100g"
        )
        assert_same_rows(
            decoded_df.collect(),
            [(i, *values) for i, values in enumerate(cases.values())],
        )


@pytest.mark.parametrize("scored", [False, True])
def test_encoded_messages_are_valid_and_round_trip(spark, scored):
    products = add_row_numbers(
        "product_id",
        [product(code, fat=1 / 3, salt=5e-324) for code in EDGE_CASE_CODES],
    )
    df = make_dataframe(spark, "product_features", products)
    if scored:
        df = df.selectExpr(
            "product_id", "code", "length(code) AS cluster_id", *FEATURES
        )
    encoded_df = messages.encode(df, rows_per_message=5)
    decoded_rows = sorted(messages.decode(encoded_df, scored).drop("run_id").collect())
    assert column(messages.validate_envelopes(encoded_df), "verdict") == ["ok"] * 3
    assert [row[2:] for row in decoded_rows] == [row[1:] for row in df.collect()]


def test_double_overflow_decodes_to_infinity_with_null_cluster(spark, tmp_path):
    rows_json = ", ".join(
        json.dumps(product("a", fat="?")).replace('"?"', fat)
        for fat in ("1e999", "-1e999", "1")
    )
    message_rows = [
        {
            "message_id": 1,
            "body": '{"status": "ok", "data": {"rows": [' + rows_json + "]}}",
        }
    ]
    write_input_tables(
        tmp_path, **generate_edge_case_tables() | {"feature_messages": message_rows}
    )
    assert column(decode_feature_messages(spark, str(tmp_path)), "fat_100g") == [
        -INF,
        1,
        INF,
    ]
    scored_df = predict_caller_rows(spark, str(tmp_path)).orderBy("row_no")
    assert [row.cluster_id is None for row in scored_df.collect()] == [
        True,
        True,
        False,
    ]


def test_envelope_parsing_matches_strict_parser_on_mutated_input(spark):
    valid_json = (
        '{"status": "ok", "data": {"rowCount": 1, "rows": [{"a": [1]}]}, "b": {}}'
    )
    edits = ["", *"{}[],:\"'0 ", "},{", '}],"list":[{},{']
    positions = range(len(valid_json) + 1)
    texts = {
        valid_json[:i] + edit + valid_json[i + skip :]
        for i in positions
        for skip in (0, 1, 99)
        for edit in edits
    }
    result_df = messages.validate_envelopes(received(spark, *texts)).selectExpr(
        "body", "verdict != 'unreadable'"
    )
    assert dict(result_df.collect()) == {
        text: isinstance(parse_strict_json(text), dict) for text in texts
    }


def test_single_run_messages_decode_to_exported_rows(spark, tmp_path):
    tables = [
        make_dataframe(spark, name, generate_edge_case_tables()[name])
        for name in ("stored_predictions", "product_features")
    ]
    serve_predictions(*tables, str(tmp_path / "messages"), HOT_RUN)
    messages_df = spark.read.text(str(tmp_path / "messages")).selectExpr(
        "1 AS message_id", "value AS body"
    )
    exported_df = export(*tables, str(tmp_path / "export"), HOT_RUN)
    assert_same_rows(
        messages.decode(messages_df, scored=True)
        .drop("message_id", "row_no")
        .collect(),
        exported_df.select(
            "run_id", "code", "cluster_id", *map(finite_or_null, FEATURES)
        ).collect(),
    )
    with pytest.raises(NotFoundError):
        serve_predictions(*tables, str(tmp_path / "none"), 9999)
    assert not (tmp_path / "none").exists()


def scored_rows(spark, ids_by_run):
    rows = [
        {"run_id": run_id, "product_id": pid}
        for run_id, ids in ids_by_run.items()
        for pid in reversed(ids)
    ]
    exprs = [
        "string(product_id) AS code",
        "0 AS cluster_id",
        *[f"product_id / 7 AS {name}" for name in FEATURES],
    ]
    return make_dataframe(spark, "run_id bigint, product_id bigint", rows).selectExpr(
        "*", *exprs
    )


def test_prediction_messages_are_compressed_unless_disabled(spark, tmp_path):
    tables = [
        make_dataframe(spark, name, generate_edge_case_tables()[name])
        for name in ("stored_predictions", "product_features")
    ]
    bodies = sorted(
        page.body.encode()
        for page in serve_predictions(*tables, str(tmp_path / "packed")).collect()
    )
    serve_predictions(*tables, str(tmp_path / "plain"), compression="none")
    compressed, uncompressed = (
        b"".join(f.read_bytes() for f in tmp_path.glob(f"{name}/part-*"))
        for name in ("packed", "plain")
    )
    assert (
        sorted(gzip.decompress(compressed).splitlines())
        == sorted(uncompressed.splitlines())
        == bodies
    )
    assert len(compressed) < len(uncompressed) / 4


@pytest.mark.parametrize("size", [1, 4])
def test_large_run_pagination_is_exact_and_shuffles_features_once(spark, size):
    ids_by_run = {
        1: [i**3 for i in range(-50, 151)],
        2: [None] * 9 + [i // 3 for i in range(150)],
        3: [5],
    }
    with as_at_scale(spark), recorded_plans(spark, "query") as plans:
        pages = messages.encode_by_run(
            scored_rows(spark, ids_by_run | {None: [1, 2]}), size
        ).collect()
    expected = []
    for run_id, product_ids in ids_by_run.items():
        for page_no, start in enumerate(range(0, len(product_ids), size), start=1):
            page_ids = product_ids[start : start + size]
            non_null_ids = [pid for pid in page_ids if pid is not None] or [None]
            codes = [None if pid is None else str(pid) for pid in page_ids]
            expected.append(
                (
                    run_id,
                    page_no,
                    len(page_ids),
                    non_null_ids[0],
                    non_null_ids[-1],
                    codes,
                )
            )
    assert (
        sorted(
            (*p[:5], [row["code"] for row in json.loads(p.body)["data"]["rows"]])
            for p in pages
        )
        == expected
    )
    feature_plans = "\n".join(
        plan
        for query_plans in plans.values()
        for plan in query_plans
        if "fat_100g" in plan
    )
    assert len(re.findall(r"\bExchange", feature_plans)) == 1


def test_large_run_is_split_into_equal_page_aligned_blocks(spark):
    with as_at_scale(spark):
        numbered_df = number_in_blocks(
            scored_rows(spark, {1: range(1000)}), "run_id", "product_id", 10
        )
        assert sorted(
            numbered_df.select("product_id", "position", "block").collect()
        ) == [(i, i, i - i % 10) for i in range(1000)]


def test_run_size_bounds_account_for_duplicate_join_keys(spark):
    prediction_rows = [
        {"run_id": run_id, "code": code}
        for run_id, code in [(1, "a"), (1, "b"), (2, "b"), (2, "gone")]
    ]
    features_df = make_dataframe(
        spark,
        "product_features",
        add_row_numbers("product_id", [product(code) for code in "aaab"]),
    )
    bounds_df = predictions.run_size_bounds(
        make_dataframe(spark, "stored_predictions", prediction_rows), features_df
    )
    assert_same_rows(bounds_df.collect(), [(1, 4), (2, 2)])


def test_pagination_counts_each_table_once_and_scans_only_large_runs_for_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 100)
    codes = [str(i) for i in range(3000)]
    prediction_rows = [
        {"run_id": 1 if i % 50 else i, "code": code, "cluster_id": 0}
        for i, code in enumerate(codes)
    ]
    write_input_tables(
        tmp_path,
        stored_predictions=prediction_rows,
        product_features=add_row_numbers("product_id", map(product, [*codes, "7"])),
    )
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "10k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, options), recorded_plans(spark, "query") as plans:
        encode_prediction_messages(spark, str(tmp_path))
    executed_plans = [plan for query_plans in plans.values() for plan in query_plans]
    # Three passes: count the rows, compute the large run's block boundaries, and build the pages.
    assert sum("stored_predictions.parquet" in plan for plan in executed_plans) == 3
    assert sum("product_features.parquet" in plan for plan in executed_plans) == 3
    assert sum("EqualTo(run_id,1)" in plan for plan in executed_plans) == 1


@pytest.mark.parametrize(
    ("twins", "salts"), [(1, {"_salt"}), (30, {"_salt", "_lookup_salt"})]
)
def test_join_stats_detect_hot_keys_on_both_sides_without_changing_results(
    spark, twins, salts
):
    pairs = [(run_id, "hot") for run_id in range(40)] + [
        (1, "a"),
        (1, "a"),
        (1, None),
        (None, "a"),
        (2, "gone"),
    ]
    predictions_df = make_dataframe(
        spark,
        "stored_predictions",
        [{"run_id": run_id, "code": code} for run_id, code in pairs],
    )
    features_df = make_dataframe(
        spark,
        "product_features",
        add_row_numbers("product_id", map(product, ["hot", None, *"a" * twins])),
    )
    with as_at_scale(spark):
        joined_df = predictions.with_features(
            predictions_df,
            features_df,
            predictions.compute_join_stats(predictions_df, features_df),
        )
        assert set(re.findall(r"\w*_salt", get_physical_plan(joined_df))) == salts
        assert_same_rows(
            joined_df.collect(),
            predictions_df.join(features_df, "code")
            .select(*joined_df.columns)
            .collect(),
        )


@pytest.mark.parametrize(
    ("run_ids", "codes"),
    [([], ["a"]), ([1], []), ([1], ["b"]), ([None] * 5, ["a", "a"])],
)
def test_encodes_no_messages_without_scored_rows(spark, tmp_path, run_ids, codes):
    prediction_rows = [
        {"run_id": run_id, "code": "a", "cluster_id": 0} for run_id in run_ids
    ]
    write_input_tables(
        tmp_path,
        stored_predictions=prediction_rows,
        product_features=add_row_numbers("product_id", map(product, codes)),
    )
    with as_at_scale(spark):
        assert encode_prediction_messages(spark, str(tmp_path)).isEmpty()


def test_serve_predictions_raises_on_round_trip_row_count_mismatch(spark, tmp_path):
    prediction_rows = [
        {"run_id": 1, "code": "a", "cluster_id": 0},
        {"run_id": 1, "code": "b", "cluster_id": None},
    ]
    features_df = make_dataframe(
        spark, "product_features", add_row_numbers("product_id", map(product, "aab"))
    )
    with pytest.raises(RuntimeError, match="give back 2 of 3 rows"):
        serve_predictions(
            make_dataframe(spark, "stored_predictions", prediction_rows),
            features_df,
            str(tmp_path),
        )


def test_invalid_envelopes_are_quarantined_with_their_bodies(spark, tmp_path):
    valid_body = json.dumps(
        {"status": "ok", "data": {"featureCols": FEATURES, "rowCount": 1, "rows": [{}]}}
    )
    error_body = '{"status": "error", "error": "busy"}'
    result_df = validate_messages(
        received(spark, valid_body, valid_body[:-1], error_body), str(tmp_path)
    )
    assert_same_rows(
        result_df.collect(),
        [(1, "ok", None), (2, "unreadable", None), (3, "error", "busy")],
    )
    assert column(spark.read.parquet(str(tmp_path)), "body") == [
        error_body,
        valid_body[:-1],
    ]


def test_write_feature_messages_writes_json_lines_and_manifest(spark, tmp_path):
    rows = add_row_numbers(
        "product_id",
        [product("a", fat=None), product("b", fat=NAN), product("c"), product("d")],
    )
    write_feature_messages(
        make_dataframe(spark, "product_features", rows), str(tmp_path), limit=2
    )
    records = [
        json.loads(line) for line in column(spark.read.text(str(tmp_path)), "value")
    ]
    assert records == [product("b", fat=None), product("c")]
    assert json.loads((tmp_path / "_manifest.json").read_text()) == {
        "featureCols": list(FEATURES),
        "rowCount": 2,
    }


def test_write_feature_messages_requires_complete_row_and_positive_limit(
    spark, tmp_path
):
    with pytest.raises(NoRows):
        write_feature_messages(
            make_dataframe(spark, "product_features", [product("a", fat=None)]),
            str(tmp_path / "records"),
        )
    with pytest.raises(PreconditionError, match="limit"):
        write_feature_messages(
            make_dataframe(spark, "product_features", [product("a")]),
            str(tmp_path / "records"),
            limit=0,
        )
    assert not (tmp_path / "records").exists()
