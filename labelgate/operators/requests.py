"""Chat requests: parsing, validation, the question and the search arguments.

A request body is JSON ``{"messages": [{"role", "content"}, ...],
"custom_inputs": {"filters": {COLUMN: value}}}``.  Bodies are parsed as
VARIANT so that a string filter value, a list value, a missing key and a JSON
null stay distinguishable: a parse that folded bad input into NULL would read
as "no filter" and widen access.  Every bad row gets an error code and no
hits; the job never fails on a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Filter columns a request may constrain.
FILTER_COLUMNS = ("departments", "path")
# A filter value that leaves its column unconstrained.
WILDCARD = "*"
# Search settings that a request cannot change.
DEFAULT_K = 5
DEFAULT_QUERY_TYPE = "ann"

MESSAGE_TYPE = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("content", T.StringType())]))
FILTERS_TYPE = T.MapType(T.StringType(), T.ArrayType(T.StringType()))


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def _is_string_list(v: Column) -> Column:
    arr = _as_array(v)
    return arr.isNotNull() & F.forall(arr, lambda e: _is_string(e))


def _string_list(v: Column) -> Column:
    """A string value as a one-item list; a list of strings as it is."""
    return F.when(_is_string(v), F.array(F.variant_get(v, "$", "string"))).otherwise(
        F.transform(_as_array(v), lambda e: F.variant_get(e, "$", "string"))
    )


def parse_requests(raw: DataFrame) -> DataFrame:
    """Typed requests, one per request_id, with an error code instead of a failure.

    Output: request_id, received_at, messages, filters, has_custom_inputs, error.
    Rows sharing a request_id are replays of one request and count once.
    """
    once = raw.dropDuplicates(["request_id"])
    top = _as_object(F.try_parse_json(F.col("body")))
    parsed = once.select(
        "request_id",
        "received_at",
        top.alias("top"),
    )
    msgs = _as_array(F.col("top")["messages"])
    last = _as_object(F.try_element_at(msgs, F.lit(-1)))
    has_ci = F.map_contains_key(F.col("top"), F.lit("custom_inputs"))
    ci = _as_object(F.col("top")["custom_inputs"])
    filt = _as_object(ci["filters"])
    step = parsed.select(
        "request_id",
        "received_at",
        F.col("top").isNotNull().alias("is_object"),
        msgs.alias("msgs"),
        last.alias("last"),
        F.when(F.col("top").isNotNull(), has_ci).alias("has_custom_inputs"),
        ci.alias("ci"),
        filt.alias("filt"),
    )
    bad_value = F.exists(F.map_values(F.col("filt")), lambda x: ~(_is_string(x) | _is_string_list(x)))
    unknown_key = F.exists(F.map_keys(F.col("filt")), lambda k: ~k.isin(*FILTER_COLUMNS))
    error = (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.col("msgs").isNull() | (F.size(F.col("msgs")) == 0), F.lit("no_messages"))
        .when(F.col("last").isNull() | ~_is_string(F.col("last")["content"]), F.lit("bad_message"))
        .when(F.col("has_custom_inputs") & F.col("ci").isNull(), F.lit("null_custom_inputs"))
        .when(F.col("has_custom_inputs") & F.col("filt").isNull(), F.lit("no_filters"))
        .when(F.col("has_custom_inputs") & bad_value, F.lit("bad_filter_value"))
        .when(F.col("has_custom_inputs") & unknown_key, F.lit("unknown_filter_key"))
    )
    messages = F.transform(
        F.col("msgs"),
        lambda m: F.struct(
            F.try_variant_get(m, "$.role", "string").alias("role"),
            F.try_variant_get(m, "$.content", "string").alias("content"),
        ),
    )
    filters = F.transform_values(F.col("filt"), lambda k, v: _string_list(v))
    dept = F.col("filt")["departments"]
    form = F.when(dept.isNull(), F.lit(None)).when(_is_string(dept), F.lit("string")).otherwise(F.lit("list"))
    checked = step.withColumn("error", error)
    valid = F.col("error").isNull()
    return checked.select(
        "request_id",
        "received_at",
        F.when(valid, messages).cast(MESSAGE_TYPE).alias("messages"),
        F.when(valid & F.col("has_custom_inputs"), filters).cast(FILTERS_TYPE).alias("filters"),
        "has_custom_inputs",
        "error",
        F.when(valid & F.col("has_custom_inputs"), form).alias("departments_form"),
    )


REQUEST_COLUMNS = ["request_id", "received_at", "messages", "filters", "has_custom_inputs", "error"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per invalid request: request_id, error."""
    return requests.where(F.col("error").isNotNull()).select("request_id", "error")


def valid_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("error").isNull())


def extract_question(requests: DataFrame) -> DataFrame:
    """The content of the last message, whatever its role: request_id, question, last_role, n_messages."""
    last = F.try_element_at(F.col("messages"), F.lit(-1))
    return valid_requests(requests).select(
        "request_id",
        last["content"].alias("question"),
        last["role"].alias("last_role"),
        F.size("messages").alias("n_messages"),
    )


def normalised_filter(filters: Column, column: str) -> Column:
    """Allowed values of one filter column: null when unconstrained, else distinct values in code point order."""
    values = filters[column]
    unconstrained = filters.isNull() | values.isNull() | F.array_contains(values, WILDCARD)
    return F.when(~unconstrained, F.array_sort(F.array_distinct(values)))


def with_search_params(requests: DataFrame, k: int = DEFAULT_K, query_type: str = DEFAULT_QUERY_TYPE) -> DataFrame:
    """Valid requests with question, k, query_type, departments and paths added."""
    last = F.try_element_at(F.col("messages"), F.lit(-1))
    return valid_requests(requests).select(
        "request_id",
        "received_at",
        "filters",
        "has_custom_inputs",
        "departments_form",
        last["content"].alias("question"),
        F.lit(k).cast("int").alias("k"),
        F.lit(query_type).alias("query_type"),
        normalised_filter(F.col("filters"), "departments").alias("departments"),
        normalised_filter(F.col("filters"), "path").alias("paths"),
    )


def resolve_search_params(requests: DataFrame, k: int = DEFAULT_K, query_type: str = DEFAULT_QUERY_TYPE) -> DataFrame:
    """Per valid request: k, query_type and the normalised departments and paths filters."""
    return with_search_params(requests, k, query_type).select("request_id", "k", "query_type", "departments", "paths")


def unconstrained_reason(requests_with_params: DataFrame) -> Column:
    """Why a request leaves departments unconstrained: 'absent', 'no_key' or 'wildcard' (null if constrained)."""
    f = F.col("filters")
    return (
        F.when(~F.col("has_custom_inputs"), F.lit("absent"))
        .when(f["departments"].isNull(), F.lit("no_key"))
        .when(F.array_contains(f["departments"], WILDCARD), F.lit("wildcard"))
    )


def build_requests(conversations: DataFrame, n_sources: int = 20) -> DataFrame:
    """Wrap each conversation as a chat request with a departments filter.

    messages are (role, text) ordered by turn, then role, then text (nulls first).  The filter
    cycles by ``conv_id mod 5``: one source, two sources, no custom inputs, the
    wildcard, and a label nobody has.
    """
    grouped = conversations.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    d = F.pmod(F.expr("conv_id div 5"), F.lit(n_sources)).cast("bigint")
    m = F.pmod(F.col("conv_id"), F.lit(5))

    def src(x: Column) -> Column:
        return F.concat(F.lit("src"), x.cast("string"))

    dept = (
        F.when(m == 0, F.array(src(d)))
        .when(m == 1, F.array(src(d), src(F.pmod(d + 1, F.lit(n_sources)))))
        .when(m == 3, F.array(F.lit(WILDCARD)))
        .when(m == 4, F.array(F.lit("nobody")))
    )
    return grouped.select(
        F.col("conv_id").alias("request_id"),
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content"))).alias("messages"),
        F.when(m != 2, F.create_map(F.lit("departments"), dept)).cast(FILTERS_TYPE).alias("filters"),
    )


def request_bodies(requests: DataFrame) -> DataFrame:
    """Serialise built requests to the JSON body the endpoint accepts."""
    body = F.when(
        F.col("filters").isNull(), F.to_json(F.struct(F.col("messages").alias("messages")))
    ).otherwise(
        F.to_json(
            F.struct(
                F.col("messages").alias("messages"),
                F.struct(F.col("filters").alias("filters")).alias("custom_inputs"),
            )
        )
    )
    return requests.select("request_id", body.alias("body"))
