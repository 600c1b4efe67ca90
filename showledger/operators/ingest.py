"""Parse, cast and validate delivered CSV files.

Each file has its own header, so columns are matched by name per file. A column name has the same
type in every table, so files for all tables can be parsed in one pass. Validation errors are
returned as data, never raised; the caller decides how an invalid file affects its export.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from showledger.functions import casts, csv_text, headers
from showledger.functions.constants import typed_literal, string_array
from showledger.model import DATE, ENTITIES, TEXT, YEAR_COLUMNS, Entity, column_types
from showledger.sources.landing import FILE_COLUMNS, CsvFiles
from showledger.toolkit.checkpoints import checkpointed
from showledger.toolkit.frames import filter_not_null, union_by_name

VERDICT_OK = "ok"

# Record error codes, in order of severity. A file takes the highest code among its records.
NO_DEFECT, BAD_NUMBER, LONG_RECORD, OPEN_QUOTE = range(4)

# Inferred value types, as bit flags so they can be aggregated per column with bit_or.
_BIGINT, _DOUBLE, _BOOLEAN, _STRING = 1, 2, 4, 8

_TYPES = column_types(ENTITIES)
DATE_COLUMNS = tuple(name for name, data_type in _TYPES.items() if data_type == DATE)


def is_entity_file(entities: Sequence[Entity] = ENTITIES) -> Column:
    return F.col("file_name").isin(*(entity.file_name for entity in entities))


def bronze_table_name() -> Column:
    """Return the target bronze table for a row's ``file_name``, or null if the name is unknown."""
    return _lookup_by_entity(lambda entity: entity.bronze_table, "string").alias(
        "table_name"
    )


def header_mapping(files: CsvFiles) -> DataFrame:
    """Map each header field of each known file to its column name, or null if it is ignored."""
    header = F.col("header")
    is_complete = (header != "") & ~csv_text.ends_inside_quotes(header)
    fields = F.posexplode(F.when(is_complete, headers.parse_header(header)))
    return (
        files.manifest.filter(is_entity_file())
        .select("file_id", fields.alias("column_index", "raw_name"))
        .withColumn(
            "column_name", headers.column_name(F.col("raw_name"), F.col("column_index"))
        )
    )


def typed_records(files: CsvFiles, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Parse the entities' files into typed records with ``FILE_COLUMNS`` and a ``defect`` code.

    Rows have the bronze columns of all the entities; columns missing from a file are null. For
    ``diagnose_files``, they also carry ``block_number`` and, if invalid, details in ``fault``.
    """
    return _parse_records(
        files, entities, lambda column: _parse_cell(column, files.date_format)
    )


def summarize_records(records: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return the record count and most severe ``defect`` code per ``file_id``."""
    return records.groupBy("file_id").agg(
        F.count("*").alias("record_count"), F.max("defect").alias("defect"), *agg_exprs
    )


def validate_files(
    manifest: DataFrame, record_stats: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Add each file's ``columns``, ``verdict`` and, if valid, ``record_count`` to the manifest.

    The verdict is the first failed check, or ``ok``. Files that match none of the entities are
    not read, and only their ``FILE_COLUMNS`` are populated.
    """
    validated = _with_verdict(
        manifest.filter(is_entity_file(entities)).join(record_stats, "file_id", "left")
    )
    return union_by_name(
        [validated, manifest.filter(~is_entity_file(entities)).select(*FILE_COLUMNS)]
    )


def diagnose_files(
    manifest: DataFrame, records: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return the ``validate_files`` result for ``typed_records``, plus each file's error location.

    ``record_number`` is the first record with that error (1-based, excluding the header),
    ``column_name`` is the first offending column in sort order, and ``bad_value`` is the value
    that failed numeric parsing.
    """
    block_stats = records.groupBy("file_id", "block_number", "defect").agg(
        F.count("*").alias("records"), F.min("fault").alias("fault")
    )
    block_window = Window.partitionBy("file_id").orderBy("block_number")
    block_offset = F.sum("records").over(
        block_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    record_number = F.coalesce(block_offset, F.lit(0)) + F.col("fault.position") + 1
    file_stats = (
        union_by_name([manifest.filter(is_entity_file(entities)), block_stats])
        .withColumn("fault", F.col("fault").withField("position", record_number))
        .groupBy("file_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in manifest.columns
                if name != "file_id"
            ),
            F.sum("records").alias("record_count"),
            F.max("defect").alias("defect"),
            F.min(
                F.when(F.isnotnull("fault"), F.struct(-F.col("defect"), "fault"))
            ).alias("worst"),
        )
    )
    diagnostics = (
        _with_verdict(file_stats).withColumns(_error_detail_columns()).drop("worst")
    )
    return union_by_name(
        [diagnostics, manifest.filter(~is_entity_file(entities)).select(*FILE_COLUMNS)]
    )


def dry_run_validation(files: CsvFiles, *agg_exprs: Column) -> DataFrame:
    """Validate all files without writing output. ``agg_exprs`` may aggregate the raw strings."""
    return validate_files(
        files.manifest,
        summarize_records(_parse_records(files, ENTITIES, F.col), *agg_exprs),
    )


def filter_valid_files(validated_files: DataFrame) -> DataFrame:
    return validated_files.filter(F.col("verdict") == VERDICT_OK)


def filter_invalid_files(validated_files: DataFrame) -> DataFrame:
    return validated_files.filter(F.col("verdict") != VERDICT_OK)


def infer_column_types(files: CsvFiles) -> DataFrame:
    """Infer the narrowest type for each column of each valid file, with value and null counts."""
    type_stats = F.array(
        *(
            F.struct(
                F.bit_or(_infer_cell_type(name)).alias("kinds"),
                F.count(name).alias("values"),
            )
            for name in _TYPES
        )
    )
    column_stats = F.col("seen")[F.col("column_name")]
    type_flags = column_stats["kinds"]
    value_count = F.coalesce(column_stats["values"], F.lit(0))
    inferred_type = (
        F.when(value_count == 0, "empty")
        .when(type_flags == _BIGINT, "bigint")
        .when(type_flags.isin(_DOUBLE, _DOUBLE | _BIGINT), "double")
        .when(type_flags == _BOOLEAN, "boolean")
        .otherwise("string")
    )
    return (
        filter_valid_files(
            dry_run_validation(
                files, F.map_from_arrays(string_array(_TYPES), type_stats).alias("seen")
            )
        )
        .withColumn("column_name", F.explode("columns"))
        .select(
            "file_id",
            "column_name",
            inferred_type.alias("inferred_type"),
            value_count.alias("value_count"),
            (F.col("record_count") - value_count).alias("null_count"),
        )
    )


def preview_parsed_values(
    files: CsvFiles, columns: Sequence[str], lost_only: bool = False
) -> DataFrame:
    """Return each ``raw_value`` in the given columns of valid files, with its parsed ``loads_as``.

    Null tokens are excluded. With ``lost_only``, only values that parse to null are returned.
    """
    parse_cell = partial(_parse_cell, date_format=files.date_format)

    def get_raw_value(column: str) -> Column:
        return (
            F.when(parse_cell(column).isNull(), F.col(column))
            if lost_only
            else F.col(column)
        )

    raw_records = _parse_records(files, ENTITIES, get_raw_value)
    # Validation and the preview both reuse this checkpoint, so the files are parsed only once.
    value_counts = checkpointed(
        raw_records.groupBy("file_id", "defect", *columns).count()
    )
    valid_files = filter_valid_files(
        validate_files(files.manifest, summarize_records(value_counts))
    )
    fields = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            parse_cell(name).cast("string").alias("loads_as"),
        )
        for name in columns
    ]
    return (
        filter_not_null(
            value_counts.select("file_id", "count", F.inline(F.array(*fields))),
            "raw_value",
        )
        .join(valid_files.select("file_id", bronze_table_name()), "file_id")
        .groupBy("table_name", "column_name", "raw_value", "loads_as")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )


def coerced_values(files: CsvFiles) -> DataFrame:
    """Count occurrences of each date or year string in valid files that is coerced to null."""
    return preview_parsed_values(
        files, DATE_COLUMNS + YEAR_COLUMNS, lost_only=True
    ).drop("loads_as")


def _lookup_by_entity(value_fn: Callable[[Entity], object], data_type: str) -> Column:
    by_file_name = {entity.file_name: value_fn(entity) for entity in ENTITIES}
    return typed_literal(by_file_name, f"map<string, {data_type}>")[F.col("file_name")]


def _with_verdict(file_stats: DataFrame) -> DataFrame:
    record_count = F.when(
        F.col("verdict") == VERDICT_OK, F.coalesce("record_count", F.lit(0))
    )
    return (
        file_stats.withColumn("columns", F.array_compact(_header_columns()))
        .withColumn("verdict", _file_verdict())
        .withColumn("record_count", record_count)
        .drop("header", "defect")
    )


def _parse_records(
    files: CsvFiles, entities: Sequence[Entity], value_fn: Callable[[str], Column]
) -> DataFrame:
    """Return one row per record, with its ``defect`` code and ``value_fn`` applied to each column.

    The header is resolved once per block, so each cell needs only one array lookup.
    """
    columns = tuple(column_types(entities))
    header_names = F.col("names")
    record = F.col("record")
    positions = F.transform(
        string_array(columns), lambda name: F.array_position(header_names, name) - 1
    )
    has_unclosed_quote = F.col("has_quotes") & csv_text.ends_inside_quotes(record)
    cell_exprs = [
        f"get(fields, positions[{i}]) AS `{name}`" for i, name in enumerate(columns)
    ]
    records = F.posexplode(csv_text.split_records(F.col("block")))
    metadata_columns = (*FILE_COLUMNS, "block_number")
    return (
        files.blocks.filter(is_entity_file(entities))
        .withColumn("names", _header_columns())
        .withColumns(
            {"width": F.size(header_names), "positions": positions.cast("array<int>")}
        )
        .select("*", records.alias("position", "record"))
        .withColumn("has_quotes", record.contains('"'))
        .withColumns({"fields": _parse_fields(), "is_open": has_unclosed_quote})
        .selectExpr(
            *metadata_columns,
            "position",
            "is_open",
            "size(fields) > width AS is_too_long",
            *cell_exprs,
        )
        .select(
            *metadata_columns,
            _record_error_code(columns).alias("defect"),
            _record_error_details(columns).alias("fault"),
            *(value_fn(name).alias(name) for name in columns),
        )
    )


# These expressions are cached because building them takes thousands of JVM calls.


@cache
def _header_columns() -> Column:
    return headers.column_names(F.col("header"))


@cache
def _parse_fields() -> Column:
    fields = csv_text.split_fields(F.col("record"), F.col("has_quotes"))
    return F.transform(fields, casts.null_if_token)


@cache
def _record_error_code(columns: tuple[str, ...]) -> Column:
    bad_number_checks = (
        _is_bad_number(c) for c in columns if isinstance(_TYPES[c], NumericType)
    )
    value_error = F.when(reduce(or_, bad_number_checks), BAD_NUMBER).otherwise(
        NO_DEFECT
    )
    structure_error = F.when(F.col("is_open"), OPEN_QUOTE).when(
        F.col("is_too_long"), LONG_RECORD
    )
    # A lambda keeps this projection out of whole-stage code generation, which would put the parsers
    # of all columns into one method that is too large for the JVM to compile.
    structure_error = F.transform(F.array(structure_error), lambda x: x)[0]
    return F.greatest(structure_error, value_error)


@cache
def _record_error_details(columns: tuple[str, ...]) -> Column:
    """Return an invalid record's position in its block and its first bad number by column name."""
    invalid_cells = [
        F.when(
            _is_bad_number(name),
            F.struct(F.lit(name).alias("name"), F.col(name).alias("text")),
        )
        for name in sorted(columns)
        if isinstance(_TYPES[name], NumericType)
    ]
    error_details = F.struct("position", F.coalesce(*invalid_cells).alias("cell"))
    return F.when(_record_error_code(columns) != NO_DEFECT, error_details)


@cache
def _invalid_header_names() -> dict[str, Column]:
    """Map each header validation error to the column names that cause it."""
    columns = F.col("columns")
    allowed = _lookup_by_entity(lambda entity: entity.columns, "array<string>")
    required = _lookup_by_entity(lambda entity: entity.lenient_columns, "array<string>")
    return {
        "repeated_column": F.filter(
            columns, lambda name, i: F.array_position(columns, name) <= i
        ),
        "unknown_column": F.array_except(columns, allowed),
        "missing_column": F.array_except(required, columns),
    }


@cache
def _file_verdict() -> Column:
    header = F.col("header")
    error_code = F.col("defect")
    verdict = (
        F.when(header.isNull(), "unreadable")
        .when(header == "", "empty")
        .when(
            csv_text.ends_inside_quotes(header) | (error_code == OPEN_QUOTE),
            "open_quote",
        )
        .when(error_code == LONG_RECORD, "long_record")
    )
    for reason, invalid_names in _invalid_header_names().items():
        verdict = verdict.when(F.size(invalid_names) > 0, reason)
    return verdict.when(error_code == BAD_NUMBER, "bad_number").otherwise(VERDICT_OK)


@cache
def _error_detail_columns() -> dict[str, Column]:
    verdict = F.col("verdict")
    error = F.col("worst.fault")
    column_name = F.when(verdict == "bad_number", error["cell"]["name"])
    for reason, invalid_names in _invalid_header_names().items():
        column_name = column_name.when(verdict == reason, F.array_min(invalid_names))
    return {
        "record_number": F.when(
            verdict.isin("long_record", "bad_number"), error["position"]
        ),
        "column_name": column_name,
        "bad_value": F.when(verdict == "bad_number", error["cell"]["text"]),
    }


@cache
def _parse_cell(column: str, date_format: str | None = None) -> Column:
    cell, data_type = F.col(column), _TYPES[column]
    if data_type == TEXT:
        return cell
    if data_type == DATE:
        return casts.parse_date(cell, date_format)
    return (
        casts.parse_year(cell)
        if column in YEAR_COLUMNS
        else casts.parse_number(cell, data_type)
    )


def _is_bad_number(column: str) -> Column:
    """Check whether a numeric cell fails to parse. Year columns tolerate non-numeric text."""
    must_parse = (
        casts.is_number(F.col(column))
        if column in YEAR_COLUMNS
        else F.isnotnull(column)
    )
    return must_parse & _parse_cell(column).isNull()


@cache
def _infer_cell_type(column: str) -> Column:
    cell = F.col(column)
    return (
        F.when(
            casts.is_number(cell),
            F.when(casts.is_bigint(cell), _BIGINT).otherwise(_DOUBLE),
        )
        .when(cell.rlike(r"\A(?i:true|false)\z"), _BOOLEAN)
        .when(cell.isNotNull(), _STRING)
    )
