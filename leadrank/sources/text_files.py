"""CSV and JSON Lines readers and writers that round-trip data losslessly."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Header row, quotes escaped by doubling, no trimming. Null is an empty field; an empty string is "".
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> bool:
    """Write CSV with headers to a new directory, and return whether any value has a line break.

    Writes one file per partition; Spark sizes the partitions by bytes.
    """
    text = F.concat_ws("", *(name for name, dtype in df.dtypes if dtype == "string"))
    observation = Observation()
    multiline_count = F.count_if(text.contains("\n") | text.contains("\r"))
    df.observe(observation, multiline_count.alias("n_breaks")).write.options(
        **CSV_DIALECT,
        lineSep="\n",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(path)
    return observation.get.get("n_breaks") != 0


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool
) -> DataFrame:
    """Read CSV files with headers, failing on a header mismatch or a malformed value.

    ``multi_line`` allows line breaks inside values, but limits parallelism to one task per file.
    """
    return spark.read.options(**CSV_DIALECT).csv(
        path,
        schema=schema,
        multiLine=multi_line,
        enforceSchema=False,
        mode="FAILFAST",
        # The default nullValue also reads "" as null, so use a sentinel that matches no real value.
        nullValue=uuid4().hex,
    )


def write_json_lines(predictions: DataFrame, path: str) -> None:
    """Write one prediction document per line to a new directory."""
    predictions.select("prediction").write.text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read prediction documents as raw text so that staging can track corrupt records."""
    return spark.read.text(path).withColumnRenamed("value", "prediction")
