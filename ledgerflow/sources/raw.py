"""Raw extracts: scanning, landing per source system, and lineage stamping."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.schemas import RAW_SCHEMAS
from ledgerflow.sources.store import CODEC


def read_entity(spark: SparkSession, raw_dir: str, entity: str) -> DataFrame:
    """One raw entity from ``<raw_dir>/<entity>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[entity]).parquet(f"{raw_dir.rstrip('/')}/{entity}.parquet")


def scan_sources(spark: SparkSession, paths: list[str], schema: StructType,
                 base_path: str | None = None) -> DataFrame:
    """An entity as the union of its source folders, read with an explicit schema.

    ``base_path`` keeps the partition column (``source_system``) when the folders are
    partitions of one landed table. A missing folder yields an empty frame, so that the
    audit reports an empty ingestion instead of the scan failing unaudited.
    """
    reader = spark.read.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    try:
        return reader.parquet(*paths)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def with_source_file(df: DataFrame) -> DataFrame:
    """Adds ``_source_file`` from the scan's file metadata (the row's file path)."""
    try:
        return df.withColumn("_source_file", F.col("_metadata.file_path"))
    except AnalysisException:
        return df.withColumn("_source_file", F.input_file_name())


def stamp_lineage(df: DataFrame, batch_id: str, run_id: str) -> DataFrame:
    """Adds the four lineage columns and changes nothing else.

    ``df`` must come straight from a file scan so that each row knows its file.
    """
    if "_source_file" not in df.columns:
        df = with_source_file(df)
    return df.withColumns({
        "_ingested_at": F.current_timestamp(),
        "_bronze_batch": F.lit(batch_id),
        "_abc_run_id": F.lit(run_id),
    }).select(*[c for c in df.columns if c != "_source_file"],
              "_ingested_at", "_bronze_batch", "_source_file", "_abc_run_id")


def write_by_source(df: DataFrame, root: str) -> str:
    """Writes one Parquet folder per ``source_system`` below ``root`` in a single job."""
    df.write.mode("errorifexists").partitionBy("source_system").parquet(root, compression=CODEC)
    return root


def read_landed(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Reads every source folder of a landed entity; ``source_system`` comes back as text."""
    schema = RAW_SCHEMAS[entity]
    # The partition column is typed from the declared schema, never inferred from folder names.
    fields = [f for f in schema.fields if f.name != "source_system"]
    landed_schema = StructType(fields + [StructField("source_system", StringType(), True)])
    df = scan_sources(spark, [root], landed_schema, base_path=root)
    return df.select(*schema.fieldNames(), *[c for c in df.columns if c not in schema.fieldNames()])
