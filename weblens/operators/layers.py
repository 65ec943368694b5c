"""The raw, cleansed and curated detail layers.

raw       one row per log line: nine text fields, request scrubbed, referrer marked
cleansed  one row per distinct raw record: status and size typed, time reformatted,
          GET rewritten as PUT
curated   the cleansed rows without referrer, missing text filled with 'Na'

Step order changes results and is kept: records are de-duplicated after the
raw scrubbing and before any conversion, and never again afterwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.functions.fields import (
    bytes_to_kb,
    clean_time_token,
    mark_missing_referrer,
    parse_int32,
    referrer_present,
    remap_method,
    scrub_request,
    trim_to_null,
)
from weblens.functions.times import written_datetime
from weblens.functions.tokens import split_request_line
from weblens.schemas import (
    ACROSS_COLUMNS,
    CLEANSED_COLUMNS,
    PER_CLIENT_COLUMNS,
    RAW_COLUMNS,
    CURATED_COLUMNS,
    CURATED_TEXT_FIELDS,
    MISSING_TEXT,
    RECORD_FIELDS,
)


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique 64-bit id, computed per partition without a shuffle.

    Ids are unique but not consecutive, and may differ when a plan is
    recomputed; store a layer once when several sinks must agree on them.
    """
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def with_row_id_from(df: DataFrame, first: int, name: str = "row_id") -> DataFrame:
    """Replace ``name`` with unique ids from ``first`` on, computed without a shuffle.

    A run that starts above the largest id stored before it never repeats one,
    whatever its number of partitions.  All runs together can use 2^30
    partitions; beyond that the addition fails instead of repeating ids.
    """
    return df.withColumn(name, F.try_add(F.lit(first).cast("long"), F.monotonically_increasing_id())).withColumn(
        name, F.coalesce(name, F.raise_error(F.lit("row ids are used up")).cast("long"))
    )


def extract_fields(tokens: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The eight record fields picked from the ten positional tokens, not yet cleaned."""
    method, request = split_request_line(F.col("request_line"))
    return tokens.select(
        F.col("ip"),
        F.col("time_token").alias("datetime"),
        method.alias("method"),
        request.alias("request"),
        F.col("status_code"),
        F.col("size"),
        F.col("referrer"),
        F.col("user_agent"),
        *[F.col(c) for c in keep or []],
    )


def clean_raw_fields(fields: DataFrame, whole_value_referrer: bool = False) -> DataFrame:
    """Raw-layer cleaning: brackets off the time, scrubbed request, marked referrer."""
    return fields.withColumns(
        {
            "datetime": clean_time_token(F.col("datetime")),
            "request": scrub_request(F.col("request")),
            "referrer": mark_missing_referrer(F.col("referrer"), whole_value=whole_value_referrer),
        }
    )


def raw_layer(tokens: DataFrame, whole_value_referrer: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Raw layer from tokenized lines: field extraction and cleaning, one projection, no shuffle.

    ``whole_value_referrer`` marks only a lone '-' referrer as 'Null' and keeps
    hyphens inside real referrer URLs.  Columns named in ``keep`` (such as
    log_file) are carried after the raw columns.
    """
    fields = clean_raw_fields(extract_fields(tokens, keep), whole_value_referrer)
    return with_row_id(fields)


def handoff_values(raw: DataFrame, fields: list[str] = RECORD_FIELDS) -> DataFrame:
    """Record fields as a CSV hand-off gives them back: trimmed, empty text as NULL."""
    return raw.select(*[trim_to_null(F.col(c).cast("string")).alias(c) for c in fields])


def dedupe_requests(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the eight record fields, NULLs equal.

    The raw ``row_id`` is ignored.  Spark aggregates partially before the
    shuffle, so heavily repeated records (monitors, crawlers) collapse early.
    """
    return handoff_values(raw).distinct()


def record_hashes() -> dict[str, Column]:
    """Two hashes that together tell hand-off records apart, missing fields included."""
    filled = [F.coalesce(c, F.lit("")) for c in RECORD_FIELDS]
    return {"first_hash": F.xxhash64(*filled), "second_hash": F.xxhash64(F.lit("second"), *filled)}


def distinct_record_fields(raw: DataFrame, fields: list[str]) -> DataFrame:
    """``fields`` of every distinct record, as ``dedupe_requests`` tells records apart.

    Only these fields and the record's hashes are shuffled, not its long texts.
    The hashes, as ``record_hashes`` names them, may be among the fields.
    """
    hashed = handoff_values(raw).withColumns(record_hashes())
    return hashed.select(*dict.fromkeys(["first_hash", "second_hash", *fields])).distinct().select(*fields)


def cast_numeric_fields(df: DataFrame) -> DataFrame:
    """status_code and size as 32-bit integers; NULL unless a whole decimal number in range."""
    return df.withColumns({"status_code": parse_int32(F.col("status_code")), "size": parse_int32(F.col("size"))})


def convert_records(records: DataFrame, with_referrer_flag: bool = False, rewrite_method: bool = True) -> DataFrame:
    """Type and rewrite de-duplicated records into the cleansed columns.

    ``rewrite_method=False`` keeps the method as written instead of turning
    'GET' into 'PUT'.
    """
    method = remap_method(F.col("method")) if rewrite_method else F.col("method")
    extra = [referrer_present(F.col("referrer")).alias("referrer_present")] if with_referrer_flag else []
    return records.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col("ip"),
        written_datetime(F.col("datetime")).alias("datetime"),
        method.alias("method"),
        F.col("request"),
        parse_int32(F.col("status_code")).alias("status_code"),
        bytes_to_kb(parse_int32(F.col("size"))).alias("size"),
        F.col("referrer"),
        F.col("user_agent"),
        *extra,
    )


def cleansed_layer(raw: DataFrame, with_referrer_flag: bool = False, rewrite_method: bool = True) -> DataFrame:
    """Cleansed layer: hand-off values, de-duplication, then typing and rewriting.

    With ``with_referrer_flag`` the 'Y'/'N' referrer_present flag is appended.
    """
    out = convert_records(dedupe_requests(raw), with_referrer_flag=with_referrer_flag, rewrite_method=rewrite_method)
    cols = CLEANSED_COLUMNS + (["referrer_present"] if with_referrer_flag else [])
    return out.select(*cols)


def fill_missing(df: DataFrame, token: str = MISSING_TEXT, subset: list[str] | None = None) -> DataFrame:
    """Replace NULL in text columns with ``token``; numeric NULLs stay."""
    return df.fillna(token, subset=subset)


def curated_layer(cleansed: DataFrame) -> DataFrame:
    """Curated layer: cleansed rows without referrer, missing text as 'Na', row_id kept."""
    return fill_missing(cleansed.select(*CURATED_COLUMNS), subset=CURATED_TEXT_FIELDS)


LAYER_COLUMNS = {
    "raw": RAW_COLUMNS,
    "cleansed": CLEANSED_COLUMNS,
    "curated": CURATED_COLUMNS,
    "per_client": PER_CLIENT_COLUMNS,
    "across": ACROSS_COLUMNS,
}


def project_layer(df: DataFrame, layer: str) -> DataFrame:
    """Keep a layer's columns in their fixed order."""
    return df.select(*LAYER_COLUMNS[layer])


def curated_from_raw(raw: DataFrame, rewrite_method: bool = True) -> DataFrame:
    """The full chain raw -> cleansed -> curated."""
    return curated_layer(cleansed_layer(raw, rewrite_method=rewrite_method))
