"""Read and write CSV files by path on the executors, using PyArrow.

Spark's writer commits partition directories serially on the driver, and its reader lists them
there. With one directory per company, that overhead quickly exceeds the time spent processing rows.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.session import limit_batches_by_row_count
from candlemill.sources.delivery_folder import BLOCK_BYTES, resolve_arrow_uri


def write_by_key(rows: DataFrame, folder: str, key: str, header: str) -> None:
    """Write the non-key columns to one file per ``key`` value, as ``<key>=<value>/part-*.csv``.

    Rows with the same key must be contiguous within one partition. Each file is written to a temp
    path and moved over any existing file, so an interruption leaves no partial or duplicate files.
    """
    uri = resolve_arrow_uri(rows.sparkSession, folder)
    get_partition_name = _make_partition_namer(key)
    format_lines = _make_csv_formatter()

    def iter_csv_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        for batch in batches:
            key_runs = pc.run_end_encode(batch[key])
            offsets = pa.array([0, *key_runs.run_ends.to_pylist()], pa.int32())
            grouped_lines = pa.ListArray.from_arrays(
                offsets, format_lines(batch.drop_columns(key))
            )
            for value, chunk in zip(
                key_runs.values, pc.binary_join(grouped_lines, "\n"), strict=True
            ):
                yield value.as_py(), chunk.as_buffer()

    def commit_file(
        filesystem: fs.FileSystem, temp_path: str, partition_dir: str
    ) -> None:
        filesystem.create_dir(partition_dir)
        file_names = sorted(
            file.base_name
            for file in filesystem.get_file_info(fs.FileSelector(partition_dir))
        )
        target_name, *extra_names = [
            name for name in file_names if name[0] not in "_."
        ] or ["part-00000.csv"]
        if extra_names:
            raise FileExistsError(
                f"{partition_dir} holds several files, but only one can be replaced"
            )
        if f".{target_name}.crc" in file_names:
            # Truncate the stale checksum file: Hadoop validates against it unless it is empty.
            filesystem.open_output_stream(f"{partition_dir}/.{target_name}.crc").close()
        filesystem.move(temp_path, f"{partition_dir}/{target_name}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        temp_dir = f"{root}/_pending-{uuid.uuid4().hex}"
        filesystem.create_dir(temp_dir)
        try:
            for value, chunks in groupby(iter_csv_chunks(batches), itemgetter(0)):
                with filesystem.open_output_stream(f"{temp_dir}/lines") as file:
                    file.write(f"{header}\n".encode())
                    for _, chunk in chunks:
                        file.write(chunk)
                        file.write(b"\n")
                commit_file(
                    filesystem,
                    f"{temp_dir}/lines",
                    f"{root}/{get_partition_name(value)}",
                )
        finally:
            filesystem.delete_dir(temp_dir)
        yield from ()

    write_df = rows.mapInArrow(write_partition, f"{key} string")
    with limit_batches_by_row_count(rows.sparkSession):
        write_df.write.format("noop").mode("append").save()


def read_by_key(keys_df: DataFrame, folder: str, schema: StructType) -> DataFrame:
    """Read the rows written by ``write_by_key`` for the given keys and append the key column.

    Parser startup takes longer than parsing a small file, so files are grouped into blocks.
    """
    (key,) = keys_df.columns
    uri = resolve_arrow_uri(keys_df.sparkSession, folder)
    get_partition_name = _make_partition_namer(key)
    parse_file = _make_file_parser(schema)
    parse_files = _make_multi_file_parser(schema)

    def read_block(
        filesystem: fs.FileSystem, block: list[tuple[pa.Scalar, fs.FileInfo]]
    ) -> Iterator[pa.RecordBatch]:
        if len(block) > 1 and (
            parsed := parse_files(filesystem, [file for _, file in block])
        ):
            table, row_counts = parsed
            key_arrays = [
                pa.repeat(value, n)
                for (value, _), n in zip(block, row_counts, strict=True)
            ]
            yield from table.append_column(
                key, pa.concat_arrays(key_arrays)
            ).to_batches()
            return
        for value, file in block:
            for batch in parse_file(filesystem, file):
                yield batch.append_column(key, pa.repeat(value, batch.num_rows))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        block, block_size = [], 0
        for value in (value for batch in batches for value in batch[key]):
            partition_dir = f"{root}/{get_partition_name(value.as_py())}"
            files = filesystem.get_file_info(
                fs.FileSelector(partition_dir, allow_not_found=True)
            )
            for file in (file for file in files if file.base_name[0] not in "_."):
                if block_size + (file.size or 0) > BLOCK_BYTES:
                    yield from read_block(filesystem, block)
                    block, block_size = [], 0
                block.append((value, file))
                block_size += file.size or 0
        yield from read_block(filesystem, block)

    return keys_df.mapInArrow(
        read_partition, StructType(list(schema)).add(key, "string")
    )


def read_by_file_name(
    files_df: DataFrame, folder: str, schema: StructType
) -> DataFrame:
    """Read the CSV files in ``folder`` that are listed in the ``file_name`` column."""
    uri = resolve_arrow_uri(files_df.sparkSession, folder)
    parse_file = _make_file_parser(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            yield from parse_file(
                filesystem, filesystem.get_file_info(f"{root}/{name}")
            )

    return files_df.mapInArrow(read_partition, schema)


def _build_convert_options(schema: StructType) -> csv.ConvertOptions:
    arrow_schema = to_arrow_schema(schema)
    return csv.ConvertOptions(
        column_types=arrow_schema, null_values=[""], strings_can_be_null=True
    )


# The next four factories return closures, so executors do not need this package installed.
def _make_partition_namer(key: str) -> Callable[[str], str]:
    """Return a function that names directories like ``partitionBy``, for partition discovery."""

    def get_partition_name(value: str) -> str:
        reserved_chars = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
        escaped = re.sub(reserved_chars, lambda match: f"%{ord(match[0]):02X}", value)
        return f"{key}={escaped or '__HIVE_DEFAULT_PARTITION__'}"

    return get_partition_name


def _make_csv_formatter() -> Callable[[pa.RecordBatch], pa.Array]:
    """Return a function that losslessly serializes strings, dates and numbers to CSV lines.

    Doubles are expensive to format and prices repeat, so each distinct double is formatted once.
    """

    def format_doubles(values: pa.Array) -> pa.Array:
        # Dictionary-encode the bit patterns to keep 0.0 and -0.0 distinct.
        encoded = values.view(pa.int64()).dictionary_encode()
        distinct_values = encoded.dictionary.view(pa.float64())
        strings = distinct_values.cast(pa.string())
        # Whole numbers keep their decimal point, and Spark's reader rejects "inf" and "nan".
        needs_reformat = pc.or_(
            pc.equal(distinct_values, pc.trunc(distinct_values)),
            pc.is_nan(distinct_values),
        )
        reformatted = strings.filter(needs_reformat)
        for pattern, replacement in (
            (r"^-?\d+$", r"\0.0"),
            ("inf", "Infinity"),
            ("nan", "NaN"),
        ):
            reformatted = pc.replace_substring_regex(reformatted, pattern, replacement)
        return pc.replace_with_mask(strings, needs_reformat, reformatted).take(
            encoded.indices
        )

    def format_extended_date(date: np.datetime64) -> str:
        year, month, day_of_month = map(int, str(date).rsplit("-", 2))
        sign = "-" if year < 0 else "+" if year > 9999 else ""
        return f"{sign}{abs(year):04}-{month:02}-{day_of_month:02}"

    def format_dates(values: pa.Array) -> pa.Array:
        dates = values.to_numpy(zero_copy_only=False)
        # PyArrow and Spark format dates identically only for four-digit years.
        if np.any(
            (dates < np.datetime64("1000-01-01"))
            | (dates > np.datetime64("9999-12-31"))
        ):
            return pa.array(
                [
                    None if np.isnat(date) else format_extended_date(date)
                    for date in dates
                ]
            )
        return values.cast(pa.string())

    def format_non_doubles(values: pa.Array) -> pa.Array:
        if pa.types.is_date(values.type):
            return format_dates(values)
        if pa.types.is_integer(values.type):
            return values.cast(pa.string())
        encoded = values.cast(pa.string()).dictionary_encode()
        strings = encoded.dictionary
        quoted = pc.binary_join_element_wise(
            '"', pc.replace_substring(strings, '"', '""'), '"', ""
        )
        needs_quotes = pc.match_substring_regex(strings, r'^$|[",\r\n]')
        return pc.if_else(needs_quotes, quoted, strings).take(encoded.indices)

    def format_lines(batch: pa.RecordBatch) -> pa.Array:
        double_indices = [
            i for i, field in enumerate(batch.schema) if field.type == pa.float64()
        ]
        all_doubles = pa.chunked_array(
            [batch[i] for i in double_indices], pa.float64()
        ).combine_chunks()
        formatted = format_doubles(all_doubles)
        num_rows = batch.num_rows
        fields = [
            (
                formatted.slice(double_indices.index(i) * num_rows, num_rows)
                if i in double_indices
                else format_non_doubles(column)
            )
            for i, column in enumerate(batch.columns)
        ]
        return pc.binary_join_element_wise(*fields, ",", null_handling="replace")

    return format_lines


def _make_file_parser(
    schema: StructType,
) -> Callable[[fs.FileSystem, fs.FileInfo], Iterator[pa.RecordBatch]]:
    """Return a streaming parser that skips hidden or empty files and raises on malformed input."""
    column_names = schema.names
    convert_options = _build_convert_options(schema)

    def parse_file(
        filesystem: fs.FileSystem, file: fs.FileInfo
    ) -> Iterator[pa.RecordBatch]:
        if file.base_name[0] in "_." or file.size == 0:
            return
        with filesystem.open_input_stream(file.path) as stream:
            reader = csv.open_csv(
                stream,
                csv.ReadOptions(use_threads=False, block_size=BLOCK_BYTES),
                csv.ParseOptions(newlines_in_values=True),
                convert_options,
            )
            if reader.schema.names != column_names:
                raise ValueError(
                    f"{file.path} has the header {','.join(reader.schema.names)}"
                )
            yield from reader

    return parse_file


def _make_multi_file_parser(
    schema: StructType,
) -> Callable[[fs.FileSystem, list[fs.FileInfo]], tuple[pa.Table, list[int]] | None]:
    """Return a parser that concatenates small files into one table, with per-file row counts.

    It returns None unless every file has the expected header and exactly one valid row per line.
    """
    column_names = schema.names
    convert_options = _build_convert_options(schema)
    header = f"{','.join(column_names)}\n".encode()

    def parse_files(
        filesystem: fs.FileSystem, files: list[fs.FileInfo]
    ) -> tuple[pa.Table, list[int]] | None:
        bodies = []
        for file in files:
            with filesystem.open_input_file(file.path) as stream:
                content = stream.read()
            if (
                not content.startswith(header)
                or not content.endswith(b"\n")
                or b"\r" in content
            ):
                return None
            bodies.append(content[len(header) :])
        read_options = csv.ReadOptions(
            use_threads=False, block_size=BLOCK_BYTES, column_names=column_names
        )
        try:
            table = csv.read_csv(
                pa.BufferReader(b"".join(bodies)), read_options, None, convert_options
            )
        except pa.ArrowInvalid:
            return None
        row_counts = [body.count(b"\n") for body in bodies]
        return (table, row_counts) if table.num_rows == sum(row_counts) else None

    return parse_files
