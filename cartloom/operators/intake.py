"""Validate API responses and fetched files, and parse them into typed records.

Files are rows of (file_name, body). Each body is parsed once, inside the JVM, and a malformed
file or value does not affect any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartloom.functions import file_names, json_values
from cartloom.functions.dates import format_timestamp
from cartloom.functions.json_values import (
    parse_json_array,
    parse_json_value,
    with_parsed_json,
)
from cartloom.operators.joins import union_by_name
from cartloom.operators.ranking import first_row_per_key
from cartloom.session import ScratchSpace
from cartloom.sources.inputs import JSON_SCHEMAS, RECORD_SCHEMAS
from cartloom.tables import ENTITIES

DATE_PARTITION_PREFIX = "dt="

_LEVELS_PER_PASS = 3


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's file name, record count and ``failure``, if any, and drop its body."""
    status = F.col("http_status")
    is_success = status.between(200, 399)
    parsed_df = with_parsed_json(
        responses, "records", F.when(is_success, parse_json_array(F.col("body")))
    )
    failure = (
        F.when(status.isNull(), "timeout")
        .when(~is_success, "error_status")
        .when(F.col("records").isNull(), "bad_body")
    )
    return parsed_df.select(
        *responses.drop("body").columns,
        response_file_name(),
        F.array_size("records").cast("bigint").alias("record_count"),
        failure.alias("failure"),
    )


def response_file_name() -> Column:
    """Build the ``file_name`` under which a response is saved."""
    parts = map(F.col, ("endpoint", "run_started_at", "page"))
    return file_names.pull_file_name(*parts).alias("file_name")


def get_latest_valid_responses(validated_df: DataFrame) -> DataFrame:
    """Return the latest valid response for each page of each pull."""
    successful_df = validated_df.filter(F.col("failure").isNull())
    metadata_df = successful_df.select(
        "file_name", "endpoint", "response_id", "record_count"
    )
    return first_row_per_key(metadata_df, ["file_name"], [F.desc("response_id")])


def page_outcomes(validated_df: DataFrame) -> DataFrame:
    """Count ``requests`` and ``failures`` per pull and page. A page is lost if they are equal."""
    run_started_at = F.to_timestamp_ntz(
        format_timestamp(F.col("run_started_at"))
    ).alias("run_started_at")
    valid_response_id = F.when(F.col("failure").isNull(), F.col("response_id"))
    return validated_df.groupBy("endpoint", run_started_at, "page").agg(
        F.count("*").alias("requests"),
        F.count("failure").alias("failures"),
        F.max_by("record_count", valid_response_id).alias("records"),
    )


def pull_completeness(validated_df: DataFrame) -> DataFrame:
    """Count failed requests, pages recovered by a retry and lost pages per endpoint and pull."""
    pages_df = page_outcomes(validated_df)
    requests = F.col("requests")
    failures = F.col("failures")
    return pages_df.groupBy("endpoint", "run_started_at").agg(
        F.count("*").alias("pages"),
        F.sum(failures).alias("failed_requests"),
        F.count_if((failures > 0) & (failures < requests)).alias("recovered_pages"),
        F.count_if(failures == requests).alias("lost_pages"),
    )


def route(files: DataFrame, partition_by_day: bool = False) -> DataFrame:
    """Derive each JSON file's entity and landing path from its name, without validating it.

    The input can be files with bodies or the output of ``list_files``.
    """
    folders = landing_folders(partition_by_day)
    size_bytes = F.octet_length("body").cast("bigint").alias("size_bytes")
    return files.filter(file_names.is_json(F.col("file_name"))).select(
        "file_name",
        folders[0].alias("entity"),
        F.concat_ws("/", F.lit("raw"), *folders, "file_name").alias("target_path"),
        *(
            [size_bytes, "body"]
            if "body" in files.columns
            else ["size_bytes", "uri", "path"]
        ),
    )


def landing_folders(partition_by_day: bool) -> list[Column]:
    """Return a file's entity folder and, with ``partition_by_day``, its pull day partition."""
    file_name = F.col("file_name")
    day = F.coalesce(file_names.pull_day(file_name).cast("string"), F.lit("unknown"))
    return [
        file_names.extract_entity(file_name),
        *([F.concat(F.lit(DATE_PARTITION_PREFIX), day)] if partition_by_day else []),
    ]


def parse_files(files: DataFrame, text: Column | None = None) -> DataFrame:
    """Add each file's ``status`` and its ``records``, which are null if the file is invalid.

    If given, ``text`` is parsed instead of the body.
    """
    body, records = F.col("_text"), F.col("records")
    files = files.withColumn("_text", F.col("body") if text is None else text)
    has_valid_name = file_names.is_entity_file(F.col("file_name"), ENTITIES)
    status = (
        F.when(~has_valid_name, "bad_name")
        .when(F.array_size(records) > 0, "ok")
        .when(records.isNotNull(), "empty")
        .when(parse_json_value(body).isNotNull(), "not_array")
        .otherwise("malformed")
    )
    parsed_df = with_parsed_json(
        files, "records", F.when(has_valid_name, parse_json_array(body))
    )
    return parsed_df.withColumn("status", status).drop("_text")


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's status and, for valid files, its record count and missing id count."""
    records_without_id = F.filter(
        "records", lambda record: json_values.extract_raw_text(record, "$.id").isNull()
    )
    counts = {
        "record_count": F.array_size("records").cast("bigint"),
        "records_without_id": F.array_size(records_without_id).cast("bigint"),
    }
    return parse_files(files).withColumns(counts).drop("records")


def split_records(files: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Explode files into (``record_index``, ``record``) rows, keeping one row per invalid file.

    Only rows for invalid files keep a ``body``, along with the rejection ``reason``.
    Given the record schema, values of string fields keep their original JSON text: numbers are
    quoted before parsing, and objects are recovered from the raw record text in ``written``.
    """
    body = F.col("body")
    is_invalid = F.col("records").isNull()
    text = json_values.quote_lossy_numbers(body, schema) if schema else body
    raw_records = (
        json_values.extract_order_sensitive_elements(body, schema)
        if schema
        else F.array()
    )
    parsed_df = parse_files(files, text).withColumns(
        {
            "body": F.when(is_invalid, body),
            "reason": F.when(is_invalid, F.col("status")),
            "both": F.arrays_zip(
                F.col("records").alias("record"), raw_records.alias("written")
            ),
        }
    )
    elements = F.posexplode_outer("both").alias("record_index", "element")
    exploded_df = parsed_df.select(*files.columns, "reason", elements).select(
        "*", "element.*"
    )
    has_record_or_error = (
        F.col("reason").isNotNull() | F.col("record_index").isNotNull()
    )
    return exploded_df.drop("element").filter(has_record_or_error)


def convert_files(files: DataFrame, entity: str) -> DataFrame:
    """Apply ``split_records`` to one entity's files and convert each record to its declared schema.

    Pass the result to ``typed_records``, ``get_unreadable_files`` or ``get_conversion_failures``.
    """
    schema = StructType.fromDDL(JSON_SCHEMAS[entity])
    entity_files_df = files.filter(
        file_names.is_entity_file(F.col("file_name"), [entity])
    )
    records_df = split_records(entity_files_df.select("file_name", "body"), schema)
    renamed_record = F.col("typed").cast(StructType.fromDDL(RECORD_SCHEMAS[entity]))
    conformed_df = json_values.conform_to_schema(
        records_df, "record", "written", schema
    )
    return conformed_df.withColumn("typed", renamed_record)


def typed_records(converted_df: DataFrame) -> DataFrame:
    """Return the records in the landed table schema, ready for staging."""
    records_df = converted_df.filter(F.col("reason").isNull())
    return records_df.select("typed.*", F.col("file_name").alias("source_file"))


def get_unreadable_files(records_df: DataFrame) -> DataFrame:
    """Return the rejected files with their bodies and rejection reasons."""
    return records_df.filter(F.col("reason").isNotNull()).select(
        "file_name", "reason", "body"
    )


def get_conversion_failures(converted_df: DataFrame) -> DataFrame:
    """Return the values that became null during type conversion, such as a price of "n/a"."""
    # With a plain inline, Catalyst would repeat the whole conversion in a filter below it.
    failures_df = converted_df.select(
        "file_name", "record_index", F.inline_outer("misfits")
    )
    return failures_df.dropna(subset="field")


def summarize_conversion_failures(files: DataFrame) -> DataFrame:
    """Count failures and affected files per entity and field, with the min value as an example."""
    failures_df = union_by_name(
        get_conversion_failures(convert_files(files, entity)).withColumn(
            "entity", F.lit(entity)
        )
        for entity in ENTITIES
    )
    return failures_df.groupBy("entity", "field").agg(
        F.count("*").alias("failures"),
        F.count_distinct("file_name").alias("files"),
        F.min("value").alias("example"),
    )


def record_id(record: Column) -> Column:
    """Extract the id from a record of any entity."""
    return json_values.whole_number_at(record, "$.id")


def profile_fields(files: DataFrame) -> DataFrame:
    """Profile every field path and JSON type in the files, per entity, without a declared schema.

    Each body is parsed once, and its variants are flattened level by level. One pass covers the
    depth of typical records. Deeper values are handled in further passes until none remain.
    """
    file_name = F.col("file_name")
    json_files_df = files.filter(
        file_name.contains("_") & file_names.is_json(file_name)
    )
    parsed_df = with_parsed_json(
        json_files_df, "records", parse_json_array(F.col("body"))
    )
    null_string = F.lit(None).cast("string")
    nodes_df = parsed_df.select(
        "file_name", F.explode("records").alias("unopened")
    ).withColumns({"path": null_string, "json_type": null_string, "n": F.lit(1)})
    scratch = ScratchSpace(files.sparkSession)
    pass_results = []
    while not pass_results or not nodes_df.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            nodes_df = _flatten_one_level(nodes_df)
        grouped = nodes_df.groupBy(
            "file_name", "path", "json_type", F.to_json("unopened").alias("rest")
        )
        counts_df = scratch.materialize(grouped.agg(F.sum("n").alias("n")))
        pass_results.append(counts_df.filter(F.col("rest").isNull()))
        nodes_df = counts_df.dropna(subset="rest").withColumn(
            "unopened", F.parse_json("rest")
        )

    fields_df = union_by_name(pass_results).dropna(subset="json_type")
    return fields_df.groupBy(
        file_names.extract_entity(file_name).alias("entity"), "path", "json_type"
    ).agg(
        F.sum("n").alias("occurrences"),
        F.count_distinct("file_name").alias("files"),
        F.min("file_name").alias("first_file"),
    )


def _flatten_one_level(nodes_df: DataFrame) -> DataFrame:
    """Add a row per field or array element of each ``unopened`` value. Elements get a null type."""
    path, value = F.col("path"), F.col("unopened")

    def build_node(
        node_path: Column, json_type: Column | None, nested_value: Column | None
    ) -> Column:
        return F.struct(
            node_path.alias("path"),
            F.lit(json_type).cast("string").alias("json_type"),
            F.lit(nested_value).cast("variant").alias("unopened"),
        )

    def build_field_node(entry: Column) -> Column:
        field_path = F.concat_ws(".", path, entry["key"])
        return build_node(
            field_path, json_values.json_type(entry["value"]), entry["value"]
        )

    fields = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    elements = F.when(path.isNotNull(), F.try_variant_get(value, "$", "array<variant>"))
    child_nodes = F.coalesce(
        F.transform(fields, build_field_node),
        F.transform(
            elements,
            lambda element: build_node(F.concat(path, F.lit("[]")), None, element),
        ),
        F.array(),
    )
    parent_node = F.array(build_node(path, F.col("json_type"), None))
    flattened_df = nodes_df.select(
        "file_name", "n", F.inline(F.concat(parent_node, child_nodes))
    )
    may_have_children = F.coalesce(
        F.col("json_type").isin("object", "array"), F.lit(True)
    )
    pruned_df = flattened_df.withColumn("unopened", F.when(may_have_children, value))
    return pruned_df.filter(F.col("json_type").isNotNull() | value.isNotNull())
