"""Read and write the staged CSV files: one per company, plus a combined dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from candlemill.functions.series import repartition_by_series
from candlemill.schemas import CSV_LABELS, STAGED_SCHEMA, conform_to_schema, fields_of
from candlemill.sources import csv_files, delivery_folder, folders
from candlemill.sources.stored import empty_table

STAGED_WITH_COMPANY_SCHEMA = f"{STAGED_SCHEMA}, company string"

# Standard CSV with a header: embedded quotes are doubled and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Fail on a reordered header or a malformed line; by default Spark would swap or null the values.
_STRICT_READ_OPTIONS = {
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "multiLine": "true",
}

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_company_files(
    staged: DataFrame, folder: str, is_sorted: bool = False
) -> None:
    """Write one CSV file per company, sorted by date, as ``company=<name>/part-*.csv``.

    Only the files of companies in ``staged`` are overwritten. Each company's rows must be in a
    single partition, as they are after the rolling windows. If they are also contiguous and sorted
    by date, set ``is_sorted`` to skip the sort.
    """
    rows = conform_to_schema(staged, STAGED_WITH_COMPANY_SCHEMA)
    if not is_sorted:
        rows = rows.sortWithinPartitions("company", "trade_date")
    folders.create(staged.sparkSession, folder)
    csv_files.write_by_key(
        rows, folder, "company", ",".join(_to_csv_schema(STAGED_SCHEMA).names)
    )


def read_files_for_companies(
    companies: DataFrame, folder: str, estimated_rows: int
) -> DataFrame:
    """Read the given companies' files without listing the whole folder."""
    spark = companies.sparkSession
    if not folders.exists(spark, folder):
        return empty_table(spark, STAGED_WITH_COMPANY_SCHEMA)
    names = repartition_by_series(
        companies.select("company"), estimated_rows
    ).distinct()
    return _with_parsed_dates(
        csv_files.read_by_key(
            names, folder, _to_csv_schema(_to_string_date_schema(STAGED_SCHEMA))
        )
    )


def read_company_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files written by ``write_company_files``, including the ``company`` column."""
    if not folders.exists(spark, folder):
        return empty_table(spark, STAGED_WITH_COMPANY_SCHEMA)
    # Declare the partition column as a string to preserve leading zeros in numeric names.
    schema = _to_csv_schema(STAGED_SCHEMA).add("company", "string")
    return _restore_column_names(
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **_STRICT_READ_OPTIONS)
        .csv(folder)
    )


def write_combined_file(
    rows: DataFrame,
    folder: str,
    schema: str = STAGED_WITH_COMPANY_SCHEMA,
    gzip: bool = False,
) -> None:
    """Overwrite the combined CSV dataset of all companies, writing one part file per task."""
    csv_rows = conform_to_schema(rows, schema).withColumnsRenamed(CSV_LABELS)
    csv_rows.write.mode("overwrite").options(
        **_CSV_OPTIONS, **(_GZIP_OPTIONS if gzip else {})
    ).csv(folder)


def read_combined_file(
    spark: SparkSession, folder: str, schema: str = STAGED_WITH_COMPANY_SCHEMA
) -> DataFrame:
    """Read the dataset written by ``write_combined_file``."""
    reader = spark.read.schema(_to_csv_schema(schema)).options(
        **_CSV_OPTIONS, **_STRICT_READ_OPTIONS
    )
    return _restore_column_names(reader.csv(folder))


def read_combined_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Read the combined staged dataset with the faster parser used for per-company files."""
    _, file_count, _ = folders.get_change_fingerprint(spark, folder)
    part_files = delivery_folder.list_all_files(spark, folder).filter(
        "file_name RLIKE '^[^_.]'"
    )
    schema = _to_csv_schema(_to_string_date_schema(STAGED_WITH_COMPANY_SCHEMA))
    return _with_parsed_dates(
        csv_files.read_by_file_name(
            part_files.repartition(max(file_count, 1)), folder, schema
        )
    )


def _to_string_date_schema(schema: str) -> str:
    """Make ``trade_date`` a string for Spark to parse, as PyArrow only handles four-digit years."""
    return schema.replace("trade_date date", "trade_date string")


def _with_parsed_dates(csv_rows: DataFrame) -> DataFrame:
    raw_date = F.col("trade_date")
    parsed_date = F.coalesce(
        raw_date.try_cast("date"),
        F.raise_error(F.concat(F.lit("Not a date: "), raw_date)),
    )
    return _restore_column_names(csv_rows).withColumn(
        "trade_date", F.when(raw_date.isNotNull(), parsed_date)
    )


def _to_csv_schema(schema: str) -> StructType:
    return StructType(
        [StructField(CSV_LABELS[f.name], f.dataType) for f in fields_of(schema)]
    )


def _restore_column_names(rows: DataFrame) -> DataFrame:
    renamed = rows.withColumnsRenamed(
        {label: name for name, label in CSV_LABELS.items()}
    )
    # Spark reads an empty company name as null, from both CSV fields and partition paths.
    return renamed.withColumn("company", F.coalesce("company", F.lit("")))
