"""Extract fuel records from CSV files with header rows.

Spark's CSV source applies one column order to all files and can't report the file and line number
of a malformed record. Senders use arbitrary column orders and need to be told what to fix, so lines
are split with string functions and joined to their own file's header.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.dedup import keep_first
from wakeline.operators.joins import lookup
from wakeline.schema import LABELS, MEASURES, SOURCE_FIELD_NAMES, SOURCE_COLUMNS
from wakeline.sources.scratch import materialize
from wakeline.sources.table import Table

log = logging.getLogger(__name__)

# Sort keys that define the arrival order of records.
FILE_ORDER = ("file_name", "line_no")

# Name of the quarantine table for invalid lines.
REJECTED_LINES = "refused_lines"

# Values parsed as null in any column, quoted or not.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_BYTE_ORDER_MARK = r"^\uFEFF"
# Possessive quantifiers prevent backtracking, so matching stays linear in the field length.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf'((?:{_OPEN_QUOTE}")?+[^,]*+),'
_ENDS_IN_OPEN_QUOTE = rf'^(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'
_DECIMAL_NUMBER = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


@dataclass(frozen=True)
class ExtractionResult:
    """Records from valid files, along with the rejected files and their invalid lines."""

    records: DataFrame
    faults: DataFrame
    refused_files: DataFrame

    def report_faults(self, quarantine_dir: str | None = None) -> int:
        """Log and return the number of rejected files, and write their invalid lines to ``quarantine_dir`` if set.

        The write is idempotent: reporting the same lines again appends nothing.
        """
        if quarantine_dir:
            Table(
                self.faults.sparkSession, f"{quarantine_dir}/{REJECTED_LINES}"
            ).append_once(self.faults)
        rejected_count, first_file = self.refused_files.agg(
            F.count("*"), F.min("file_name")
        ).first()
        if rejected_count:
            log.warning(
                "refused %d faulty CSV files, the first being %s",
                rejected_count,
                first_file,
            )
        return rejected_count


def extract(lines_df: DataFrame, check_quotes: bool = False) -> ExtractionResult:
    """Parse the lines once, rejecting an entire file if any of its lines is invalid."""
    parsed_df = parse_lines(lines_df, check_quotes)
    parsed_df = materialize(
        parsed_df.withColumn("line", F.when(F.isnotnull("fault"), F.col("line")))
    )
    invalid_df = materialize(get_invalid_lines(parsed_df))
    records_df = parsed_df.filter("is_record").select(*FILE_ORDER, *SOURCE_COLUMNS)
    rejected_df = materialize(invalid_df.select("file_name").distinct())
    return ExtractionResult(
        lookup(records_df, rejected_df, ["file_name"], "left_anti"),
        invalid_df,
        rejected_df,
    )


def parse_lines(lines_df: DataFrame, check_quotes: bool = False) -> DataFrame:
    """Parse each line, adding ``is_record``, the ten typed columns, ``fault`` and ``column_name``.

    ``fault`` is the first validation error that applies:

    * ``missing_column``: the header lacks a column. The file's other lines aren't validated.
    * ``open_quote``: a quoted field isn't closed on its line. Only checked with ``check_quotes``.
    * ``too_many_fields``: the record has more fields than the header. Shorter records are padded with nulls.
    * ``bad_number``: a measure is neither a null token nor a decimal number.
    """
    split_df = lookup(
        lines_df.withColumn("fields", _fields(F.col("line"))),
        _parse_headers(lines_df),
        ["file_name"],
    )
    extracted_df = split_df.withColumns(
        {
            "labels": _extract_values("label_places"),
            "measures": _extract_values("measure_places"),
        }
    )
    typed_cols = {name: F.col("labels")[i] for i, name in enumerate(LABELS)}
    typed_cols |= {
        name: F.col("measures")[i].try_cast("double") for i, name in enumerate(MEASURES)
    }

    line = F.col("line")
    is_header = F.col("line_no") == F.col("header_no")
    invalid_measure = _first_flagged_name(
        MEASURES, F.transform("measures", lambda text: ~text.rlike(_DECIMAL_NUMBER))
    )
    error_code = (
        F.when(F.isnotnull("missing"), F.when(is_header, "missing_column"))
        .when(is_header, None)
        .when(
            F.lit(check_quotes) & line.contains('"') & line.rlike(_ENDS_IN_OPEN_QUOTE),
            "open_quote",
        )
        .when(F.size("fields") > F.col("header_width"), "too_many_fields")
        .when(invalid_measure.isNotNull(), "bad_number")
    )
    error_column = F.when(F.col("fault") == "bad_number", invalid_measure).when(
        is_header, F.col("missing")
    )
    return extracted_df.withColumn("fault", error_code).select(
        *lines_df.columns,
        (~is_header & (line != "")).alias("is_record"),
        *[typed_cols[name].alias(name) for name in SOURCE_COLUMNS],
        "fault",
        error_column.alias("column_name"),
    )


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, each with its rejection reason."""
    return parsed_df.filter(F.isnotnull("fault")).select(
        *FILE_ORDER, "fault", "column_name", "line"
    )


def summarize_files(parsed_df: DataFrame) -> DataFrame:
    """Return the line count, record count, acceptance flag and extracted row count for each file."""
    counts_df = parsed_df.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if("is_record").alias("records"),
        (F.count("fault") == 0).alias("accepted"),
    )
    return counts_df.withColumn(
        "extracted_rows", F.when(F.col("accepted"), F.col("records")).otherwise(0)
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return the column indices, header field count and first missing column for each file."""
    # This is 1 unless an archive has gaps. As a literal, it lets predicate pushdown skip nearly all lines.
    max_header_no = (
        lines_df.groupBy("file_name")
        .agg(F.min("line_no").alias("start"))
        .agg(F.max("start"))
        .first()[0]
    )
    headers_df = keep_first(
        lines_df.filter(F.col("line_no") <= F.lit(max_header_no)),
        ["file_name"],
        ["line_no"],
    )

    def get_indices(columns: Sequence[str]) -> Column:
        source_names = F.lit([SOURCE_FIELD_NAMES[name] for name in columns])
        return F.transform(
            source_names, lambda name: (F.array_position("names", name) - 1).cast("int")
        )

    return headers_df.withColumn(
        "names", _fields(F.regexp_replace("line", _BYTE_ORDER_MARK, ""))
    ).select(
        "file_name",
        F.col("line_no").alias("header_no"),
        F.size("names").alias("header_width"),
        get_indices(LABELS).alias("label_places"),
        get_indices(MEASURES).alias("measure_places"),
        _first_flagged_name(
            SOURCE_COLUMNS,
            F.transform(get_indices(SOURCE_COLUMNS), lambda index: index < 0),
        ).alias("missing"),
    )


def _fields(line: Column) -> Column:
    """Split a line into unquoted fields. Most lines contain no quotes and skip the regex extraction."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _extract_values(indices_col: str) -> Column:
    fields = F.transform(indices_col, lambda index: F.get("fields", index))
    return F.transform(fields, lambda field: F.when(~field.isin(*NULL_TOKENS), field))


def _first_flagged_name(names: Sequence[str], flags: Column) -> Column:
    return F.get(F.lit(list(names)), (F.array_position(flags, True) - 1).cast("int"))
