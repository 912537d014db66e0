"""Read CSV files in parallel as line-numbered records, even when quoted fields contain newlines.

Spark's multiline CSV mode reads each file in a single task. This reader splits files like plain
text. The number of preceding quotes determines whether a line is inside a quoted field, and a
one-row summary per split is enough to propagate that state across splits. Single-line records stay
in their partition. An oversized record, such as the rest of a file after an unclosed quote, is
never assembled into one row and remains in numbered chunks.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lead,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
)

from starloom.concurrency import run_concurrently
from starloom.functions.cleansing import strip_prefix
from starloom.functions.csv_fields import (
    has_unbalanced_quotes,
    build_fast_path_pattern,
    detect_parse_error,
    split_fields,
)
from starloom.functions.predicates import any_of
from starloom.operators.joins import lookup
from starloom.operators.stacking import union_by_name, union_with_labels
from starloom.schemas import BRONZE, EXTRACTS, INPUTS, MAX_TEXT_LENGTH
from starloom.sources.filesystem import FileSystem
from starloom.sources.scratch import materialize

_FILE_KEY = ["target_table", "file_name"]
_SPLIT_KEY = [*_FILE_KEY, "split_start"]
_RECORD_KEY = [*_FILE_KEY, "line_no"]
_LINE_KEY = ["target_table", "position"]

# Exceeds the line count of any valid record, even one whose fields contain only newlines.
_LINES_PER_CHUNK = 2 + MAX_TEXT_LENGTH * max(map(len, BRONZE.values()))


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV files with headers to a new folder, in a format that round-trips exactly."""
    rows.write.csv(
        folder,
        header=True,
        escape='"',
        nullValue="",
        emptyValue='""',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
    )


def read_records(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each target table's file, folder or glob pattern as unparsed records.

    ``line_no`` is the line on which a record starts, and line 1 is the header. For a folder input,
    ``file_name`` is relative to that folder to keep rows small; otherwise it is the full path.

    Each record is one row with ``piece`` 0, unless it has too many lines to be valid. In that case
    it is split into chunks, which give its full text when joined with line feeds. ``reason`` is the
    record's rejection reason, repeated on every chunk, and is null for valid records and headers.
    """
    reject_reason = schema_violation_reason()

    def materialize_lines(table: str) -> DataFrame:
        return materialize(_read_lines(spark, table, paths[table], reject_reason))

    # Materialize tables separately, so loading one scans no others and is spread across all tasks.
    table_dfs = run_concurrently(
        spark, [partial(materialize_lines, table) for table in paths]
    )
    lines = union_with_labels("target_table", dict(zip(paths, table_dfs)))
    splits = materialize(_summarize_splits(lines))

    def add_line_numbers(df: DataFrame) -> DataFrame:
        joined = lookup(df, splits, _SPLIT_KEY, "inner")
        return joined.withColumn("line_no", col("position") + col("line_shift"))

    fragments = materialize(
        _find_multiline_fragments(add_line_numbers(lines.filter("toggles")), splits)
    )
    affected_tables = [
        row[0] for row in fragments.select("target_table").distinct().collect()
    ]
    is_affected = col("target_table").isin(affected_tables)
    candidates = lines.filter(is_affected)

    complete_lines = lookup(
        candidates, fragments.select(*_LINE_KEY), _LINE_KEY, "anti", few_match=True
    )
    single_line_records = add_line_numbers(
        union_by_name([lines.filter(~is_affected), complete_lines])
    ).select(
        *INPUTS[EXTRACTS],
        lit(0).alias("piece"),
        when(col("line_no") > 1, col("reason")).alias("reason"),
    )
    fragment_lines = add_line_numbers(
        lookup(candidates, fragments, _LINE_KEY, "inner", few_match=True)
    )
    chunks = _validate_oversized_records(
        materialize(_assemble_multiline_records(fragment_lines))
    )
    return union_by_name(
        [
            single_line_records,
            chunks.withColumn("reason", coalesce("reason", reject_reason)),
        ]
    )


def schema_violation_reason(tables: Sequence[str] = tuple(BRONZE)) -> Column:
    """Return the reason ``line_text`` violates the ``target_table`` schema, or null if it is valid.

    ``target_table`` must be one of ``tables``.
    """
    target = col("target_table")
    record = col("line_text")
    patterns = {
        t: build_fast_path_pattern(BRONZE[t].values(), MAX_TEXT_LENGTH) for t in tables
    }
    is_fast_path = any_of(
        (target == table) & record.rlike(patterns[table]) for table in tables
    )
    return when(
        ~is_fast_path,
        detect_parse_error(record, declared_column_types(tables), MAX_TEXT_LENGTH),
    )


def declared_column_types(tables: Iterable[str] = tuple(BRONZE)) -> Column:
    """Return the column types of a record's ``target_table``, or null if it is not in ``tables``."""
    type_arrays = {
        table: split(lit(",".join(BRONZE[table].values())), ",") for table in tables
    }
    return coalesce(
        *(when(col("target_table") == t, dtypes) for t, dtypes in type_arrays.items())
    )


def _read_lines(
    spark: SparkSession, table: str, path: str, reject_reason: Column
) -> DataFrame:
    """Read a table's lines, computing ``reason`` as if each line were a complete record."""
    folder = FileSystem(spark, path).qualify(path) + "/"
    lines = spark.read.text(path, lineSep="\n").select(
        lit(table).alias("target_table"),
        strip_prefix(col("_metadata.file_path"), folder).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
        has_unbalanced_quotes(col("value")).alias("toggles"),
    )
    return lines.withColumn("reason", reject_reason).drop("target_table")


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Compute the line number offset and initial quote state of each file split.

    A line *toggles* the state if it opens or closes a quote. The header is never parsed, so it does
    not count as a toggle.
    """
    header_toggles = (col("split_start") == 0) & min_by("toggles", "position")
    split_stats = lines.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("lines"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
        (count_if("toggles") - header_toggles.cast("int")).alias("toggle_count"),
        F.min(when(col("toggles"), col("position"))).alias("first_toggle"),
        F.max(when(col("toggles"), col("position"))).alias("last_toggle"),
    )
    preceding_window = (
        Window.partitionBy(*_FILE_KEY)
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = coalesce(F.sum("lines").over(preceding_window), lit(0))
    split_offsets = split_stats.withColumns(
        {
            "line_shift": lines_before + 1 - col("first_position"),
            "toggles_before": coalesce(
                F.sum("toggle_count").over(preceding_window), lit(0)
            ),
        }
    )
    return split_offsets.select(
        *_SPLIT_KEY,
        "first_position",
        "last_position",
        "line_shift",
        "first_toggle",
        "toggles_before",
        F.max(col("last_toggle") + col("line_shift"))
        .over(preceding_window)
        .alias("opened_before"),
    )


def _find_multiline_fragments(toggle_lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Return the ``position`` of each line in a multiline record, with the record's ``first_line``.

    Within a split, these lines form ranges. A range starts at a toggle that opens a quote, or at the
    start of a split that begins inside quotes. It ends at the next toggle or the end of the split.
    """
    window = Window.partitionBy(*_SPLIT_KEY).orderBy("position")
    toggle_ranges = toggle_lines.filter(col("line_no") > 1).select(
        "target_table",
        (col("toggles_before") + row_number().over(window)).alias("toggles_so_far"),
        col("line_no").alias("first_line"),
        col("position").alias("start"),
        coalesce(lead("position").over(window), "last_position").alias("stop"),
    )
    continuation_ranges = splits.select(
        "target_table",
        col("toggles_before").alias("toggles_so_far"),
        col("opened_before").alias("first_line"),
        col("first_position").alias("start"),
        coalesce("first_toggle", "last_position").alias("stop"),
    )
    quoted_ranges = union_by_name([toggle_ranges, continuation_ranges]).filter(
        col("toggles_so_far") % 2 == 1
    )
    # A range can span an entire split, so explode it in two steps to bound the array size.
    step = lit(_LINES_PER_CHUNK)
    subranges = quoted_ranges.withColumn(
        "start", explode(sequence("start", "stop", step))
    )
    positions = sequence("start", least(col("start") + step - 1, "stop"))
    return subranges.select(
        "target_table", explode(positions).alias("position"), "first_line"
    )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines with the same ``first_line`` into one row per chunk."""
    chunk_index = expr(f"(line_no - first_line) div {_LINES_PER_CHUNK}").alias("piece")
    first_line = col("first_line").alias("line_no")
    return lines.groupBy(*_FILE_KEY, first_line, chunk_index).agg(
        _concat_lines("line_no")
    )


def _concat_lines(order_col: str) -> Column:
    sorted_lines = sort_array(collect_list(struct(order_col, "line_text")))
    return array_join(sorted_lines["line_text"], "\n").alias("line_text")


def _validate_oversized_records(chunks: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` for each record that spans multiple chunks.

    Per-chunk counts detect an unclosed quote or a wrong field count. If neither applies, only a few
    chunks contain a field boundary. The others just extend a field that is already invalid, so the
    record is validated without them.
    """
    text = col("line_text")
    is_continuation = col("piece") > 0
    if chunks.filter(is_continuation).isEmpty():
        return chunks.withColumn("reason", lit(None).cast("string"))
    ends_in_quotes = has_unbalanced_quotes(text) != is_continuation
    balanced_text = concat_ws(
        "", when(is_continuation, '"'), text, when(ends_in_quotes, '"')
    )
    chunk_stats = lookup(
        chunks, chunks.filter("piece = 1").select(*_RECORD_KEY), _RECORD_KEY, "semi"
    ).select(
        "*",
        (~ends_in_quotes).alias("closes"),
        (size(split_fields(balanced_text)) - 1).alias("commas"),
    )
    field_count_mismatch = F.sum("commas") + 1 != size(declared_column_types())
    structural_error = when(~bool_or("closes"), "open_quote").when(
        field_count_mismatch, "field_count"
    )
    structural_results = materialize(
        chunk_stats.groupBy(*_RECORD_KEY).agg(structural_error.alias("reason"))
    )

    boundary_chunks = chunk_stats.filter(
        ~is_continuation | col("closes") | (col("commas") > 0)
    )
    chunks_to_parse = lookup(
        boundary_chunks,
        structural_results.filter(isnull("reason")),
        _RECORD_KEY,
        "semi",
    )
    parse_errors = (
        chunks_to_parse.groupBy(*_RECORD_KEY)
        .agg(_concat_lines("piece"))
        .select(
            *_RECORD_KEY,
            detect_parse_error(text, declared_column_types(), MAX_TEXT_LENGTH).alias(
                "reason"
            ),
        )
    )
    return lookup(
        chunks,
        materialize(structural_results.dropna().union(parse_errors)),
        _RECORD_KEY,
    )
