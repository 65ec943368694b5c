"""Reading the CSV hand-off folders that the layer jobs exchange."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Hand-off readers: a header row, quoted values with backslash escapes, text
# kept as written (writers trim spaces before writing).
HANDOFF_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": "\\",
    "multiLine": "false",
    "lineSep": "\n",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV hand-off folder with its header, every column as text.

    Empty values read back as NULL.
    """
    return spark.read.options(**HANDOFF_READ_OPTIONS).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV hand-off folder with typed columns.

    With a schema no inference pass runs; without one Spark infers the types
    from the data, which costs an extra pass over the files.  Inference
    narrows small ids to 32 bits, so an inferred integer ``row_id`` is widened
    to the 64-bit type every layer uses.
    """
    reader = spark.read.options(**HANDOFF_READ_OPTIONS)
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", "true").csv(path)
    if "row_id" in df.columns and isinstance(df.schema["row_id"].dataType, T.IntegerType):
        df = df.withColumn("row_id", df["row_id"].cast("long"))
    return df
