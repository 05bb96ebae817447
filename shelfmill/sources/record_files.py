"""Read and parse files that each contain one JSON array of product records.

Each file is accepted or rejected as a whole. A rejected file never blocks the others.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    forall,
    format_string,
    from_json,
    get,
    is_variant_null,
    lit,
    posexplode,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, VariantType

from shelfmill.functions.numbers import to_count, to_number
from shelfmill.operators.grouping import union_all
from shelfmill.operators.joins import Lookup
from shelfmill.operators.ordering import with_ids
from shelfmill.schemas import (
    LONG,
    RECORD_FIELDS,
    RECORD_FILE_SCHEMA,
    REQUIRED_FIELDS,
    TEXT,
    build_schema,
)
from shelfmill.sources.folders import HadoopFolder
from shelfmill.sources.inputs import create_literal_df

# The expected record fields. Variants preserve the JSON type, which distinguishes 5 from "5".
_RECORD_SCHEMA = build_schema(**dict.fromkeys(RECORD_FIELDS, VariantType()))
_ENVELOPE_SCHEMA = build_schema(
    bodies=ArrayType(ArrayType(_RECORD_SCHEMA)), seal=LONG, error=TEXT
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def read_record_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read files as a record_files table, numbered by modification time, then name."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    folder = HadoopFolder(spark, path)
    root_uri = folder.uri

    def to_relative_path(uri: Column) -> Column:
        decoded_uri = url_decode(replace(uri, lit("+"), lit("%2B")))
        normalized_uri = regexp_replace(decoded_uri, "^([a-z0-9]+):///", "$1:/")
        basename = substring_index(normalized_uri, "/", -1)
        return when(normalized_uri == root_uri, basename).otherwise(
            substr(normalized_uri, lit(len(root_uri) + 2))
        )

    contents_df = files_df.select(
        to_relative_path(col("_metadata.file_path")).alias("file_name"),
        col("modificationTime").alias("written_at"),
        col("content").cast("string").alias("body"),
    )
    # The scan skips empty files. Add back the non-hidden ones so they are reported as rejected.
    empty_uris_df = create_literal_df(
        spark, build_schema(uri=TEXT), [(uri,) for uri in folder.empty_files()]
    )
    skipped_df = empty_uris_df.select(to_relative_path(col("uri")).alias("file_name"))
    all_files_df = union_all(
        skipped_df.where(~col("file_name").rlike("(^|/)[._]")), contents_df
    )
    file_times_df = all_files_df.groupBy("file_name").agg(
        F.max("written_at").alias("written_at")
    )
    id_lookup = Lookup(
        with_ids(file_times_df, ["written_at", "file_name"], name="file_id"),
        ["file_name"],
    )
    empty_files_df = id_lookup.entries.where(col("written_at").isNull()).withColumn(
        "body", lit("")
    )
    return union_all(
        id_lookup.join(contents_df.drop("written_at")), empty_files_df
    ).select(*RECORD_FILE_SCHEMA.names)


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each file into one row with either its ``records`` or a rejection ``reason`` and body.

    Spark's parser stops after the first JSON value and accepts a single object as an array. To
    validate strictly, the body is wrapped in an envelope that ends with its checksum. The
    envelope only parses intact if the body is exactly one JSON value.
    """
    body, envelope = col("body"), col("envelope")
    checksum = xxhash64(body)
    envelope_json = concat(
        lit('{"bodies":['), body, format_string('],"seal":%d}', checksum)
    )
    parsed_df = files_df.withColumn(
        "envelope", from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )

    records = get(envelope["bodies"], 0)
    is_array_of_objects = (
        envelope["error"].isNull()
        & (envelope["seal"] == checksum)
        & (size(envelope["bodies"]) == 1)
        & forall(records, lambda record: record.isNotNull())
    )
    rejection_reason = (
        when(is_array_of_objects, None)
        .when(body.isNull() | body.rlike(r"\A\s*\z"), "empty")
        .when(body.rlike(r"\A\s*\["), "broken_array")
        .otherwise("not_an_array")
    )
    is_accepted = col("reason").isNull()
    return parsed_df.withColumn("reason", rejection_reason).select(
        "file_id",
        "file_name",
        "written_at",
        "reason",
        when(is_accepted, records).alias("records"),
        when(~is_accepted, body).alias("body"),
    )


def extract_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Explode accepted files into one row per record, using ``written_at`` as ``scraped_at``.

    Text fields accept only JSON strings. Numeric fields accept JSON numbers or numeric strings.
    """

    def cast_field(name: str) -> Column:
        value = col("record")[name]
        text = value.try_cast("string")
        if name == "review_count":
            return to_count(text)
        if name in ("price", "rating"):
            return to_number(text)
        return when(schema_of_variant(value) == "STRING", text)

    records_df = parsed_df.select("*", posexplode("records").alias("index", "record"))
    return records_df.select(
        "file_id",
        (col("index") + 1).alias("record_no"),
        *[cast_field(name).alias(name) for name in RECORD_FIELDS],
        col("written_at").alias("scraped_at"),
    )


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files, each with its rejection reason and body."""
    return parsed_df.where(col("reason").isNotNull()).drop("records")


def build_file_ledger(parsed_df: DataFrame) -> DataFrame:
    """Return each file's acceptance status and its total and complete record counts.

    A record is complete if its title, price and url are all present and non-null.
    """

    def is_complete(record: Column) -> Column:
        required_values = array(*[record[name] for name in REQUIRED_FIELDS])
        return forall(
            required_values, lambda value: value.isNotNull() & ~is_variant_null(value)
        )

    def count_records(records: Column) -> Column:
        return coalesce(array_size(records), lit(0)).cast("long")

    return parsed_df.select(
        "file_id",
        "file_name",
        col("reason").isNull().alias("accepted"),
        count_records(col("records")).alias("records"),
        count_records(F.filter("records", is_complete)).alias("complete"),
    )
