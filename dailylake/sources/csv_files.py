"""Parse CSV files into typed rows: decode, check the header, split, validate and map columns by name.

A task holds a file, or a part of a large one, only to decode it and find its record boundaries.
The records are then shuffled in *blocks* that include their file's header, so field parsing is
distributed evenly across the cluster even when file sizes are skewed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.functions import csv
from dailylake.functions.encodings import (
    LEGACY_CHARSET_CONF,
    FALLBACK_ENCODING,
    decoded,
    detect_encoding,
    decode_code_page,
)
from dailylake.functions.sql import identifier, literal, format_literals
from dailylake.runtime import unless_set
from dailylake.schemas import DECLARED_SCHEMAS, required_columns
from dailylake.sources.inbox import read_file_contents

RECORDS_PER_BLOCK = 256

_NUMERIC_TYPES = ("bigint", "int", "double")

# A whole-record regex uses stack space for each field, so wider files are validated field by field.
_MAX_PATTERN_COLUMNS = 200

# Record validation status codes. A positive code is the 1-based position of the first invalid number.
_GOOD, _TOO_FEW, _TOO_MANY = 0, -1, -2


def _case_by_table(exprs_by_table: Mapping[str, str], otherwise: str) -> str:
    cases = " ".join(
        f"WHEN {literal(table)} THEN {expr}" for table, expr in exprs_by_table.items()
    )
    return f"CASE table_name {cases} ELSE {otherwise} END"


_EMPTY_ARRAY_EXPR = "cast(array() AS array<string>)"
_REQUIRED_COLUMNS_EXPR = _case_by_table(
    {t: f"array({format_literals(required_columns(t))})" for t in DECLARED_SCHEMAS},
    _EMPTY_ARRAY_EXPR,
)
_DECLARED_COLUMNS_EXPR = _case_by_table(
    {t: f"array({format_literals(DECLARED_SCHEMAS[t])})" for t in DECLARED_SCHEMAS},
    _EMPTY_ARRAY_EXPR,
)
_DECLARED_TYPES_EXPR = _case_by_table(
    {
        t: f"array({format_literals(DECLARED_SCHEMAS[t].values())})"
        for t in DECLARED_SCHEMAS
    },
    _EMPTY_ARRAY_EXPR,
)


def _with_columns_evaluated_once(df: DataFrame, **column_exprs: str) -> DataFrame:
    """Add expensive columns through a generator so that predicate pushdown cannot duplicate their evaluation."""
    struct_fields = ", ".join(
        f"{expr} AS {name}" for name, expr in column_exprs.items()
    )
    return df.selectExpr("*", f"inline(array(struct({struct_fields})))")


def with_encoding(files: DataFrame) -> DataFrame:
    """Read file contents and add the `encoding` detected from the bytes of the whole file."""
    return read_file_contents(files).selectExpr(
        "*", f"coalesce(file_encoding, {detect_encoding('file_bytes')}) AS encoding"
    )


def with_text(files: DataFrame) -> DataFrame:
    """Add `encoding` and each part's decoded `text`, including the header. `text` is null if decoding fails.

    A `code_page` overrides the ISO-8859-1 fallback. Each part is validated against it separately.
    """
    parts_df = with_encoding(files).selectExpr(
        "*", "if(part = 0, file_bytes, concat(lead, file_bytes)) AS content"
    )
    is_legacy = f"encoding = '{FALLBACK_ENCODING}'"
    text_expr = f"""CASE WHEN NOT decodes THEN NULL
                    WHEN NOT {is_legacy} THEN {decoded("content")}
                    WHEN code_page IS NULL THEN decode(content, '{FALLBACK_ENCODING}')
                    ELSE {decode_code_page("content", "code_page")} END"""
    with unless_set(files.sparkSession, LEGACY_CHARSET_CONF):
        decoded_df = _with_columns_evaluated_once(parts_df, text=text_expr).drop(
            "content"
        )
    return decoded_df.withColumn(
        "encoding", F.expr(f"if({is_legacy}, coalesce(code_page, encoding), encoding)")
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add `header`, `missing_columns`, `extra_columns` and `valid` to the output of `with_text`.

    A file is valid if it has a header that contains all required columns of its table.
    """
    header_df = _with_columns_evaluated_once(
        _with_columns_evaluated_once(files, header_line=csv.extract_header("text")),
        header=f"if(header_line <> '', {csv.parse_fields('header_line')}, {_EMPTY_ARRAY_EXPR})",
    )
    return (
        header_df.drop("header_line")
        .selectExpr(
            "*",
            f"sort_array(array_except({_REQUIRED_COLUMNS_EXPR}, header)) AS missing_columns",
            f"sort_array(array_except(header, {_DECLARED_COLUMNS_EXPR})) AS extra_columns",
        )
        .selectExpr("*", "size(header) > 0 AND size(missing_columns) = 0 AS valid")
    )


def decode_files(files: DataFrame) -> DataFrame:
    """Decode table files, then parse and validate their headers."""
    return with_header(with_text(files))


def split_into_blocks(files: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Split the output of `decode_files` into blocks of `records` and repartition them across the cluster.

    Every file produces at least one block. `first_record_no` is the number of a block's first record,
    counting from 1 after the header. The task count scales with the record count, even beyond the
    session's shuffle partitions, because a task that writes blocks by table sorts its entire input.
    """
    passthrough_columns = ["file_id", "part", "table_name", "header", *keep_columns]
    block_key = ["file_id", "part", "first_record_no"]
    block_starts = f"sequence(1, greatest(size(records) - 1, 1), {RECORDS_PER_BLOCK})"
    return (
        files.selectExpr(*passthrough_columns, f"{csv.records('text')} AS records")
        .selectExpr(
            *passthrough_columns,
            f"""inline(transform({block_starts}, start -> struct(
                    bigint(start) AS first_record_no,
                    slice(records, start + 1, {RECORDS_PER_BLOCK}) AS records)))""",
        )
        # With AQE, the repartition and the hint collapse into one shuffle; without it the hint is ignored.
        .repartition(*block_key)
        .hint("rebalance", *block_key)
    )


def validate_records(blocks_df: DataFrame) -> DataFrame:
    """Keep the valid `records` of each block and move the rest to `bad_records`.

    A record is invalid if it has more or fewer fields than the header, or if a declared numeric
    column contains a value that is neither missing nor a valid number of that type.
    """
    types_expr = f"transform(header, name -> get({_DECLARED_TYPES_EXPR}, int(array_position({_DECLARED_COLUMNS_EXPR}, name)) - 1))"
    status_expr = f"if(regexp_instr(record, plain_record) = 1, {_GOOD}, {_record_validation_expr('record')})"
    status_df = _with_columns_evaluated_once(
        _with_columns_evaluated_once(
            blocks_df, types=types_expr, plain_record=_fast_path_pattern(types_expr)
        ),
        verdicts=f"transform(records, record -> {status_expr})",
    )
    return status_df.selectExpr(
        *(name for name in blocks_df.columns if name != "records"),
        f"filter(records, (record, i) -> verdicts[i] = {_GOOD}) AS records",
        f"""array_compact(transform(records, (record, i) -> CASE WHEN verdicts[i] <> {_GOOD} THEN struct(
                first_record_no + i AS record_no,
                CASE verdicts[i] WHEN {_TOO_FEW} THEN 'too_few_fields' WHEN {_TOO_MANY} THEN 'too_many_fields'
                                 ELSE 'bad_number' END AS reason,
                get(header, verdicts[i] - 1) AS bad_column,
                get({csv.parse_fields("record")}, verdicts[i] - 1) AS bad_value,
                record AS record_text) END)) AS bad_records""",
    )


def read_validated_blocks(
    files: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Decode table files and split them into validated blocks. An invalid file produces an empty block.

    Duplicate header names are suffixed with their position so that no column is lost.
    """
    unique_names = """transform(header, (name, i) ->
                          if(array_position(header, name) = i + 1, name, concat(name, '_', i + 1)))"""
    column_exprs = {
        "header": unique_names,
        "text": "if(valid, text, '')",
        "decodes": "text IS NOT NULL",
    }
    decoded_df = decode_files(files).withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    return validate_records(
        split_into_blocks(decoded_df, ["inbox_id", "ingest_date", *keep_columns])
    )


def _fast_path_pattern(types_expr: str) -> str:
    """Build SQL for a per-header regex that validates most records without splitting them into fields."""
    numeric_cases = " ".join(
        f"WHEN '{data_type}' THEN {literal(csv.strict_cell_pattern(data_type))}"
        for data_type in _NUMERIC_TYPES
    )
    cell_patterns = f"transform({types_expr}, type -> CASE type {numeric_cases} ELSE {literal(csv.strict_cell_pattern('string'))} END)"
    return rf"CASE WHEN size(header) <= {_MAX_PATTERN_COLUMNS} THEN concat('^', array_join({cell_patterns}, ','), r'\z') END"


def _record_validation_expr(record: str) -> str:
    """Build a SQL expression that validates a record field by field and returns its status code."""
    numeric_checks = " ".join(
        f"WHEN '{data_type}' THEN {csv.is_number('field', data_type)}"
        for data_type in _NUMERIC_TYPES
    )
    return f"""
        CASE signum(size({csv.split_cells(record)}) - size(header))
             WHEN -1 THEN {_TOO_FEW}
             WHEN 1 THEN {_TOO_MANY}
             ELSE int(array_position(zip_with({csv.parse_fields(record)}, types, (field, type) ->
                      {csv.is_missing("field")} OR CASE type {numeric_checks} ELSE true END), false)) END"""


def bad_records(validated_df: DataFrame) -> DataFrame:
    """Return one row per bad record from `read_validated_blocks`, with its location, failure reason and text."""
    return validated_df.selectExpr(
        "file_id",
        "part",
        "inbox_id",
        "table_name",
        "ingest_date",
        "inline(bad_records)",
    )


def parse_records(
    validated_df: DataFrame,
    column_types: Mapping[str, str],
    keep_columns: Sequence[str] = (),
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each record into a typed row, matching `column_types` to the header by exact name.

    Missing values and columns absent from a file are null.
    """
    aliases = aliases or {}
    indexed_df = validated_df.selectExpr(
        *keep_columns,
        "records",
        f"transform(array({format_literals(column_types)}), name -> int(array_position(header, name)) - 1) AS places",
    )
    fields_df = (
        indexed_df.selectExpr(*keep_columns, "places", "explode(records) AS record")
        .selectExpr(*keep_columns, "places", f"{csv.split_cells('record')} AS cells")
        .selectExpr(
            *keep_columns,
            *(f"get(cells, places[{i}]) AS cell_{i}" for i in range(len(column_types))),
        )
        .selectExpr(
            *keep_columns,
            *(
                f"{csv.unquote_cell(f'cell_{i}')} AS field_{i}"
                for i in range(len(column_types))
            ),
        )
    )
    return fields_df.selectExpr(
        *keep_columns,
        *(
            f"{csv.cast_field(f'field_{i}', data_type)} AS {identifier(aliases.get(name, name))}"
            for i, (name, data_type) in enumerate(column_types.items())
        ),
    )


def compute_type_evidence(blocks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate type inference evidence from column values, grouped by `keys`.

    `keys` may include block columns, `position` (1-based) and `column_name`. Records whose
    field count differs from the header's are ignored. Columns with no records are still included.
    """
    passthrough_columns = [name for name in blocks_df.columns if name in keys]
    # Append an all-null record to every block so that each column appears at least once.
    cells_expr = f"if(record IS NULL, array_repeat(string(NULL), size(header)), {csv.split_cells('record')})"
    return (
        blocks_df.selectExpr(
            *passthrough_columns,
            "header",
            "explode(array_append(records, NULL)) AS record",
        )
        .selectExpr(*passthrough_columns, "header", f"{cells_expr} AS cells")
        .selectExpr(
            *passthrough_columns,
            "header",
            "posexplode(if(size(cells) = size(header), cells, NULL)) AS (place, cell)",
        )
        .selectExpr(
            "*",
            "place + 1 AS position",
            "header[place] AS column_name",
            f"{csv.unquote_cell('cell')} AS field",
        )
        .selectExpr(
            "*",
            f"CASE WHEN field IS NOT NULL THEN {csv.type_evidence('field')} END AS evidence",
        )
        .groupBy(*keys)
        .agg(
            F.expr("coalesce(bit_or(evidence), 0) AS evidence"),
            F.expr("count_if(evidence > 0) AS value_count"),
            F.expr("count_if(evidence = 0) AS missing_count"),
        )
    )
