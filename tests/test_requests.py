"""Request parsing, validation, questions and search arguments on hand-made bodies."""

import json

from pyspark.sql import types as T

from labelgate.operators import requests as req

SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# Made-up request bodies for the test, including deliberately malformed ones.
BODIES = {
    1: json.dumps({"messages": [{"role": "user", "content": "Who approves travel?"}], "custom_inputs": {"filters": {"departments": "HR"}}}),
    2: json.dumps({"messages": [{"role": "user", "content": "q"}], "custom_inputs": {"filters": {"departments": ["HR", "Finance", "HR"]}}}),
    3: json.dumps({"messages": [{"role": "user", "content": "q"}]}),
    4: json.dumps({"messages": [{"role": "user", "content": "q"}], "custom_inputs": {"filters": {"departments": "*"}}}),
    5: json.dumps({"messages": [{"role": "user", "content": "q"}], "custom_inputs": {"filters": {"departments": ["x", "*"]}}}),
    6: '{"messages": [{"role": "user", "content": "q"}',
    7: None,
    8: json.dumps([1, 2]),
    9: json.dumps({"messages": []}),
    10: json.dumps({"messages": [{"role": "user", "content": None}]}),
    11: json.dumps({"messages": [{"role": "user", "content": "q"}], "custom_inputs": None}),
    12: json.dumps({"messages": [{"role": "user", "content": "q"}], "custom_inputs": {}}),
    13: json.dumps({"messages": [{"role": "user", "content": "q"}], "custom_inputs": {"filters": {"departments": 7}}}),
    14: json.dumps({"messages": [{"role": "user", "content": "q"}], "custom_inputs": {"filters": {"dept": "HR"}}}),
    15: json.dumps({"messages": [{"role": "user", "content": "q"}], "custom_inputs": {"filters": {"departments": []}}}),
    16: json.dumps({"messages": [{"role": "user", "content": "first"}, {"role": "assistant", "content": "  last {context} %s "}], "custom_inputs": {"filters": {}}}),
    17: json.dumps({"messages": [{"role": "user", "content": "q"}], "custom_inputs": {"filters": {"departments": ["HR", None]}}}),
    18: '{"messages": [{"role": "user", "content": "\\u00e9t\\u00e9"}], "custom_inputs": {"filters": {"departments": ["hr"], "path": "a/b.txt"}}}',
    19: json.dumps({"messages": "not a list"}),
    20: json.dumps({"messages": [{"role": "user", "content": "q"}], "custom_inputs": {"filters": None}}),
}

EXPECTED_ERRORS = {
    6: "bad_json",
    7: "bad_json",
    8: "bad_json",
    9: "no_messages",
    10: "bad_message",
    11: "null_custom_inputs",
    12: "no_filters",
    13: "bad_filter_value",
    14: "unknown_filter_key",
    17: "bad_filter_value",
    19: "no_messages",
    20: "no_filters",
}


def _raw(spark, replay=True):
    rows = [(k, None, v) for k, v in BODIES.items()]
    if replay:
        rows += rows[:3]
    return spark.createDataFrame(rows, SCHEMA)


def test_error_codes_and_one_row_per_request(spark):
    parsed = req.parse_requests(_raw(spark))
    rows = {r.request_id: r for r in parsed.collect()}
    assert sorted(rows) == sorted(BODIES)
    errors = {k: r.error for k, r in rows.items() if r.error is not None}
    assert errors == EXPECTED_ERRORS
    for k in EXPECTED_ERRORS:
        assert rows[k].messages is None and rows[k].filters is None


def test_filters_string_and_list_forms(spark):
    rows = {r.request_id: r for r in req.parse_requests(_raw(spark)).collect()}
    assert rows[1].filters == {"departments": ["HR"]}
    assert rows[2].filters == {"departments": ["HR", "Finance", "HR"]}
    assert rows[3].filters is None and rows[3].has_custom_inputs is False
    assert rows[16].filters == {}
    assert rows[18].filters == {"departments": ["hr"], "path": ["a/b.txt"]}
    assert rows[8].has_custom_inputs is None


def test_question_is_last_message_whatever_role(spark):
    q = {r.request_id: r for r in req.extract_question(req.parse_requests(_raw(spark))).collect()}
    assert q[16].question == "  last {context} %s "
    assert q[16].last_role == "assistant" and q[16].n_messages == 2
    assert q[18].question == "été"


def test_search_params_normalise_filters(spark):
    p = {r.request_id: r for r in req.resolve_search_params(req.parse_requests(_raw(spark))).collect()}
    assert p[1].departments == ["HR"]
    assert p[2].departments == ["Finance", "HR"]
    assert p[3].departments is None
    assert p[4].departments is None
    assert p[5].departments is None
    assert p[15].departments == []
    assert p[16].departments is None
    assert p[18].departments == ["hr"] and p[18].paths == ["a/b.txt"]
    assert all(r.k == 5 and r.query_type == "ann" for r in p.values())


def test_build_requests_round_trips_through_parsing(spark):
    # Made-up conversation turns for the test.
    conv = spark.createDataFrame(
        [(5, 1, "user", "hello"), (5, 2, "assistant", "hi"), (6, 1, "user", "x"), (7, 1, "user", "y"), (8, 1, "user", "z"), (9, 1, "user", "w")],
        "conv_id long, turn long, role string, text string",
    )
    built = req.build_requests(conv)
    rows = {r.request_id: r for r in built.collect()}
    assert rows[5].filters == {"departments": ["src1"]}
    assert rows[6].filters == {"departments": ["src1", "src2"]}
    assert rows[7].filters is None
    assert rows[8].filters == {"departments": ["*"]}
    assert rows[9].filters == {"departments": ["nobody"]}
    assert [m.content for m in rows[5].messages] == ["hello", "hi"]
    bodies = req.request_bodies(built).selectExpr("request_id", "cast(null as timestamp_ntz) as received_at", "body")
    back = {r.request_id: r for r in req.parse_requests(bodies).collect()}
    assert all(r.error is None for r in back.values())
    assert back[6].filters == {"departments": ["src1", "src2"]}
    assert back[7].has_custom_inputs is False
