"""Parsers for raw text files: headerless whitespace-delimited records and CSV exports with a preamble.

The parsers take a DataFrame of lines (``file_name``, ``line_no``, ``raw_line``), either from a stored
table or from :func:`read_lines`. :class:`CsvFiles` reads files directly, to support exports with
multiline records or differing headers.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsmith.functions import sql, text
from oddsmith.operators.frames import create_local_df
from oddsmith.operators.joins import join_aggregates
from oddsmith.operators.ordering import row_numbers
from oddsmith.session import checkpoint, hadoop_path
from oddsmith.sources.columns import BAD_TARGET, GOOD_TARGET

NULL_MARKER = "NA"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files recursively, numbering each file's lines from 1 even if it spans several input splits.

    ``file_name`` is the file's path relative to the input directory.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        _relative_path_sql(spark, path),
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        "value AS raw_line",
    )
    numbered = row_numbers(
        lines, ["split_start", "place"], by=["file_name"], name="line_no"
    )
    return numbered.select("file_name", "line_no", "raw_line")


def _relative_path_sql(spark: SparkSession, path: str) -> str:
    """Build a SQL expression for each row's source file path, relative to the directory ``path``."""
    file_system, fs_path = hadoop_path(spark, path)
    root = file_system.makeQualified(
        fs_path if file_system.isDirectory(fs_path) else fs_path.getParent()
    )
    path_sql = f"substring(parse_url(_metadata.file_path, 'PATH'), {len(root.toUri().getRawPath().rstrip('/')) + 2})"
    return f"url_decode(replace({path_sql}, '+', '%2B')) AS file_name"


def parse_records(lines: DataFrame, feature_types: Mapping[str, str]) -> DataFrame:
    """Parse whitespace-delimited lines of positional features, followed by the target, into typed columns.

    Drops blank lines, keeps the input columns and adds ``problem``, the features and ``is_bad``.
    ``problem`` is 'field_count', 'number', 'target' or null; when it is set, all parsed columns are null.
    """
    split_df = _split_and_filter(lines, text.split_on_blanks, "size(_fields) > 0")
    raw_cols = {
        name: F.expr(f"nullif(get(_fields, {i}), '{NULL_MARKER}')")
        for i, name in enumerate(feature_types)
    }
    parsed_cols = {
        name: _parse_field(raw_cols[name], dtype)
        for name, dtype in feature_types.items()
    }
    target = F.expr(f"get(_fields, {len(feature_types)})")
    parsed_cols["is_bad"] = F.when(target == str(GOOD_TARGET), 0).when(
        target == str(BAD_TARGET), 1
    )

    numeric_names = [name for name, dtype in feature_types.items() if dtype != "string"]
    parse_failed = reduce(
        or_,
        (raw_cols[n].isNotNull() & F.isnull(sql.quote(n)) for n in numeric_names),
        F.lit(False),
    )
    error_code = (
        F.when(F.size("_fields") != len(feature_types) + 1, "field_count")
        .when(parse_failed, "number")
        .when(F.isnull("is_bad"), "target")
    )
    validated_df = split_df.withColumns(parsed_cols).withColumn("problem", error_code)
    output_exprs = [
        f"if(problem IS NULL, {name}, NULL) AS {name}"
        for name in map(sql.quote, parsed_cols)
    ]
    return validated_df.selectExpr(
        *map(sql.quote, lines.columns), "problem", *output_exprs
    )


def _split_and_filter(
    lines: DataFrame, split_fn: Callable[[Column], Column], condition: str
) -> DataFrame:
    """Split each line into ``_fields`` and keep the rows that satisfy a SQL condition.

    Filters by exploding an array of zero or one records. With a regular filter, here or downstream,
    Spark would re-evaluate the split for every field that the predicate references.
    """
    record = F.expr(f"explode(if({condition}, array(_fields), NULL))")
    return lines.withColumn("_fields", split_fn(F.col("raw_line"))).withColumn(
        "_fields", record
    )


def _parse_field(field: Column, dtype: str) -> Column:
    if dtype == "string":
        return field
    return (
        text.parse_decimal(field)
        if dtype == "double"
        else text.parse_integer(field, dtype)
    )


class CsvRecords:
    """Base class for CSV ``records``, whose ``_fields`` array holds the raw values of the columns in ``names``.

    The ``origin`` columns identify each record's source file and position.
    """

    names: list[str]
    records: DataFrame
    origin: tuple[str, str]

    def column_types(self) -> DataFrame:
        """Infer each column's narrowest type from all records and return it with the supporting counts.

        A column is 'bigint' if every record holds an integer, otherwise 'double' if every non-empty value
        is numeric, otherwise 'string'.
        """
        spark = self.records.sparkSession
        field_flags = self.records.selectExpr(
            "posexplode(_fields) AS (place, field)"
        ).selectExpr(
            "place + 1 AS column_no",
            "field != '' AS is_filled",
            f"is_filled AND field RLIKE {sql.literal(text.LONG_INTEGER_PATTERN)} AS is_integer",
            f"is_integer OR (is_filled AND field RLIKE {sql.literal(text.DECIMAL_PATTERN)}) AS is_number",
        )
        column_positions = create_local_df(
            spark, [(i + 1,) for i in range(len(self.names))], "column_no int"
        )
        counts = (
            field_flags.unionByName(column_positions, allowMissingColumns=True)
            .groupBy("column_no")
            .agg(
                F.count("is_filled").alias("records"),
                F.count_if("is_filled").alias("filled"),
                F.count_if("is_integer").alias("integers"),
                F.count_if("is_number").alias("numbers"),
            )
        )
        return counts.selectExpr(
            "column_no",
            f"element_at({sql.array(map(sql.literal, self.names))}, column_no) AS column_name",
            "filled",
            "integers",
            "numbers",
            "CASE WHEN integers = records THEN 'bigint' WHEN numbers = filled THEN 'double' "
            "ELSE 'string' END AS inferred_type",
        )

    def typed_records(self, column_types: DataFrame) -> DataFrame:
        """Cast the records to the given column types. Empty fields become null."""
        cast_exprs = [
            f"CAST(nullif(_fields[{row.column_no - 1}], '') AS {row.inferred_type}) AS {sql.quote(row.column_name)}"
            for row in sorted(column_types.collect(), key=lambda row: row.column_no)
        ]
        return self.records.selectExpr(*self.origin, *cast_exprs)


class CsvExport(CsvRecords):
    """Parser for CSV files that share the same header on line ``header_line``.

    Records are the subsequent lines whose field count matches the header, which excludes footers and truncated lines.
    """

    origin = "file_name", "line_no"

    def __init__(self, lines: DataFrame, header_line: int = 2):
        header = (
            lines.filter(F.col("line_no") == header_line)
            .select(text.split_on_commas(F.col("raw_line")))
            .first()
        )
        if header is None:
            raise ValueError(f"no file has a header on line {header_line}")
        self.names: list[str] = header[0]
        self._body = lines.filter(F.col("line_no") > header_line)
        self.records = _split_and_filter(
            self._body, text.split_on_commas, f"size(_fields) = {len(self.names)}"
        )

    def checked_records(self, dtypes: Mapping[str, str]) -> DataFrame:
        """Parse and validate the columns in ``dtypes`` for every non-empty line after the header.

        Adds ``problem``: 'field_count', 'number' if a non-empty numeric field fails to parse, or null.
        """
        raw_cols = {
            name: F.expr(f"nullif(get(_fields, {self.names.index(name)}), '')")
            for name in dtypes
        }
        parse_failed = reduce(
            or_,
            (raw_cols[n].isNotNull() & F.isnull(sql.quote(n)) for n in dtypes),
            F.lit(False),
        )
        error_code = F.when(F.size("_fields") != len(self.names), "field_count").when(
            parse_failed, "number"
        )
        split_df = _split_and_filter(self._body, text.split_on_commas, "raw_line != ''")
        parsed_df = split_df.withColumns(
            {
                name: _parse_field(raw_cols[name], dtype)
                for name, dtype in dtypes.items()
            }
        )
        return parsed_df.withColumn("problem", error_code).drop("_fields")


class CsvFiles(CsvRecords):
    """Recursive reader for a directory of CSV files, each with its own header on line ``header_line``.

    Columns are matched by name, and missing ones are filled with empty strings. Quoted fields may contain
    commas, doubled quotes and line breaks, so files aren't splittable; prefer many files to one huge file.
    Empty lines are always ignored, and ``record_no`` starts at 1 after the header. Footers and other
    records with the wrong field count go to ``rejected``.
    """

    origin = "file_name", "record_no"

    def __init__(self, spark: SparkSession, path: str, header_line: int = 2):
        files_by_header = _group_files_by_header(spark, path, header_line)
        self.names = list(
            dict.fromkeys(name for header in files_by_header for name in header)
        )
        path_sql = _relative_path_sql(spark, path)
        dfs = [
            self._parse(spark, header, files, path_sql)
            for header, files in files_by_header.items()
        ]
        # Checkpoint so that the files are parsed only once and the generated row IDs stay stable.
        parsed = checkpoint(reduce(DataFrame.union, dfs))
        joined = join_aggregates(
            parsed,
            parsed.groupBy("file_name").agg(F.min("place").alias("first")),
            ["file_name"],
        )
        body = joined.withColumn(
            "record_no", F.expr(f"place - first + 1 - {header_line}")
        ).filter("record_no > 0")
        self.records = body.filter("_malformed IS NULL").select(*self.origin, "_fields")
        self.rejected = body.filter("_malformed IS NOT NULL").selectExpr(
            *self.origin, "_malformed AS raw_record"
        )

    def _parse(
        self,
        spark: SparkSession,
        header: Sequence[str],
        files: list[str],
        path_sql: str,
    ) -> DataFrame:
        schema = ", ".join(
            f"{name} string"
            for name in (*(f"_{i}" for i in range(len(header))), "_malformed")
        )
        df = spark.read.csv(
            files,
            schema,
            escape='"',
            multiLine=True,
            columnNameOfCorruptRecord="_malformed",
        )
        fields = sql.array(
            f"coalesce(_{header.index(name)}, '')" if name in header else "''"
            for name in self.names
        )
        return df.selectExpr(
            path_sql,
            "monotonically_increasing_id() AS place",
            f"{fields} _fields",
            "_malformed",
        )


def _group_files_by_header(
    spark: SparkSession, path: str, header_line: int
) -> dict[tuple[str, ...], list[str]]:
    """Map each distinct header to its glob-escaped file paths, ordered by path."""
    lines = spark.read.text(path, recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0 AND value != ''"
    )
    indexed = lines.selectExpr(
        "_metadata.file_path", "monotonically_increasing_id() AS place", "value"
    )
    numbered = indexed.withColumn(
        "line_no", F.row_number().over(Window.partitionBy("file_path").orderBy("place"))
    )
    headers = numbered.filter(F.col("line_no") == header_line).select(
        "file_path", text.split_on_commas(F.col("value"))
    )
    grouped = (
        headers.toDF("file", "header")
        .groupBy("header")
        .agg(F.sort_array(F.collect_list("file")))
    )
    files_by_header = {}
    for header, files in sorted(grouped.collect(), key=lambda row: row[1]):
        if len({name.lower() for name in header}) < len(header):
            raise ValueError(f"the header of {unquote(files[0])} names a column twice")
        files_by_header[tuple(header)] = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in files
        ]
    if not files_by_header:
        raise ValueError(f"no file has a header on line {header_line}")
    return files_by_header
