"""Queries on the JSON messages used to exchange feature rows with callers."""

import json

from pyspark.sql import DataFrame, SparkSession

from nutriq.operators import features, messages, predictions
from nutriq.plans import predict
from nutriq.plans.messages import validate_messages, serve_predictions
from nutriq.queries.guards import empty_on_missing_input
from nutriq.queries.sql_parts import (
    ALL_FINITE,
    LATEST_MODEL_CTE,
    format_per_feature,
    scored_sql,
)
from nutriq.schema import FEATURES
from nutriq.sources.warehouse import Warehouse

_IN_NUMERIC_TYPES = "IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
_DOCUMENTS_CTE = """documents AS (
    SELECT message_id, if(json_valid(body), if(json_type(body) = 'OBJECT', body, NULL), NULL) AS document
    FROM feature_messages),
opened AS (
    SELECT *, (document -> '$.status')::VARCHAR IS NOT DISTINCT FROM '"ok"' AS ok,
           if(json_type(document, '$.data.rows') = 'ARRAY', json_extract(document, '$.data.rows[*]'), []) AS elements
    FROM documents)"""
_DECODED_CTE = f"""{_DOCUMENTS_CTE},
listed AS (
    SELECT message_id, (generate_subscripts(elements, 1) - 1)::INT AS row_no, unnest(elements) AS element
    FROM opened WHERE ok),
decoded AS (
    SELECT message_id, row_no, if(json_type(element, '$.code') = 'VARCHAR', element ->> '$.code', NULL) AS code,
           {format_per_feature("if(json_type(element, '$.{0}') " + _IN_NUMERIC_TYPES + ", (element ->> '$.{0}')::DOUBLE, NULL) AS {0}")}
    FROM listed)"""


def decode_feature_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all parseable messages into rows with the declared schema."""
    return messages.decode(Warehouse(spark, data_dir).read("feature_messages"))


DECODE_FEATURE_MESSAGES_SQL = f"WITH {_DECODED_CTE} SELECT * FROM decoded"


def encode_feature_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all complete feature rows as messages of up to 1,000 rows each."""
    return messages.encode(
        features.complete_rows(Warehouse(spark, data_dir).read("product_features"))
    )


def encode_prediction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each run's predictions and current product features as messages of up to 1,000 rows each."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    tables = sandbox.read("stored_predictions"), sandbox.read("product_features")
    return serve_predictions(*tables, sandbox.path("prediction_messages"))


def serve_run_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each saved prediction and its product's current features as a JSON record."""
    warehouse = Warehouse(spark, data_dir)
    scored_df = predictions.with_features(
        warehouse.read("stored_predictions"), warehouse.read("product_features")
    )
    return messages.to_json_records(scored_df)


def check_feature_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message envelope and return the results. Messages that are not `ok` are quarantined."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    return validate_messages(
        sandbox.read("feature_messages"), sandbox.path("quarantined_messages")
    )


CHECK_FEATURE_MESSAGES_SQL = f"""
WITH {_DOCUMENTS_CTE}
SELECT message_id,
       CASE WHEN document IS NULL THEN 'unreadable' WHEN NOT ok THEN 'error' WHEN len(elements) = 0 THEN 'empty'
            WHEN (document -> '$.data.featureCols')::VARCHAR IS DISTINCT FROM json('{json.dumps(FEATURES)}')::VARCHAR
                THEN 'wrong_columns'
            WHEN json_type(document, '$.data.rowCount') {_IN_NUMERIC_TYPES}
                AND TRY_CAST(document ->> '$.data.rowCount' AS DOUBLE) = len(elements) THEN 'ok'
            ELSE 'miscounted' END AS verdict,
       if(verdict = 'error' AND json_type(document, '$.error') = 'VARCHAR', document ->> '$.error', NULL) AS error_text
FROM opened"""


@empty_on_missing_input("message_id bigint, row_no int, code string, cluster_id int")
def predict_caller_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every caller-supplied row with the latest model. `cluster_id` is null if a feature is missing."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    decoded_df = messages.decode(sandbox.read("feature_messages"))
    result = predict.score_rows(
        sandbox, decoded_df, sandbox.path("scored_rows"), sandbox.path("unscored_rows")
    )
    return result.rows.select("message_id", "row_no", "code", "cluster_id")


PREDICT_CALLER_ROWS_SQL = f"""
WITH {_DECODED_CTE}, {LATEST_MODEL_CTE},
finite AS (SELECT *, row(message_id, row_no) AS id FROM decoded WHERE {ALL_FINITE}), {scored_sql("finite", "id")}
SELECT message_id, row_no, decoded.code, cluster_id FROM decoded LEFT JOIN scored USING (message_id, row_no)
WHERE EXISTS (FROM latest JOIN model_centres USING (model_path) JOIN model_scalers USING (scaler_path))"""
