"""Split feed files that are too large for a single task.

Each file is scanned line by line in parallel and split at record boundaries into chunks, each a small
file in the original format. A chunk keeps its file's ID and stores its record offset in
``records_before``, so readers and imports number its records as if they had read the whole file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    get,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
)

from feedloom.execution import materialize, union_all
from feedloom.operators.joins import lookup
from feedloom.sources.files import list_files, with_file_ids

RECORDS_PER_CHUNK = 1000

_BLOCK_KEY = ("file_id", "block_start")

# Match a CSV line that ends inside a quoted field. Only a quote at the start of a field opens one.
_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_LEAVES_QUOTE_OPEN = rf'\A(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+,)*+"{_INSIDE_QUOTES}\z'


def _read_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the file listing for ``path`` and the files' lines, each with its block and order within that block."""
    scan = spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n")
    listing = list_files(scan)
    lines = with_file_ids(
        scan,
        listing,
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )
    return listing, lines.select(*_BLOCK_KEY, "serial", "line")


def _sum_preceding(window: WindowSpec, value: Column) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value


def _compose_preceding_transitions(window: WindowSpec, transition: Column) -> Column:
    """Compose the state transitions of all preceding rows in the window.

    A transition is an array that maps each input state, 0 or 1, to an output state. It can only flip,
    preserve or reset the state, so a sequence of transitions reduces to its last reset, if any, and
    the flips after it.
    """
    flips = _sum_preceding(window, (transition[0] > transition[1]).cast("int"))
    reset = last(
        when(transition[0] == transition[1], transition[0] + flips), ignorenulls=True
    )
    last_reset = reset.over(window.rowsBetween(Window.unboundedPreceding, -1))
    return array(
        *(
            ((coalesce(last_reset, lit(state)) + flips) % 2).cast("int")
            for state in (0, 1)
        )
    )


def _number_records(
    lines: DataFrame, can_start_record: Column, transition: Column
) -> DataFrame:
    """Add ``record``, the 1-based number of the record that each line belongs to.

    A line matching ``can_start_record`` starts a record unless it begins inside quotes (state 1 of
    ``transition``). A block's initial state is not known up front, so each block is evaluated for
    both states, and only the per-block results need to be composed in order.
    """
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("serial")
    file_window = Window.partitionBy("file_id").orderBy("block_start")
    entry_states = col("found")
    lines = materialize(lines.withColumn("step", transition)).withColumn(
        "found", _compose_preceding_transitions(block_window, col("step"))
    )
    blocks = (
        lines.groupBy(*_BLOCK_KEY)
        .agg(
            array(
                *(
                    max_by(get("step", entry_states[state]), "serial")
                    for state in (0, 1)
                )
            ).alias("step"),
            array(
                *(
                    count_if(can_start_record & (entry_states[state] == 0))
                    for state in (0, 1)
                )
            ).alias("starts"),
        )
        .withColumn(
            "block_state", _compose_preceding_transitions(file_window, col("step"))[0]
        )
        .withColumn(
            "earlier_records", _sum_preceding(file_window, get("starts", "block_state"))
        )
        .select(*_BLOCK_KEY, "block_state", "earlier_records")
    )
    record_in_block = count_if(
        can_start_record & (get(entry_states, "block_state") == 0)
    ).over(block_window)
    return lines.join(blocks, list(_BLOCK_KEY)).select(
        *_BLOCK_KEY,
        "serial",
        "line",
        (col("earlier_records") + record_in_block).alias("record"),
    )


def _is_non_empty_line() -> Column:
    return ~col("line").isin("", "\r")


def _assemble_chunks(lines: DataFrame, records_before: Column) -> DataFrame:
    """Group lines into chunks by file and ``records_before``, concatenating them in order as ``text``."""
    sorted_lines = sort_array(collect_list(struct("block_start", "serial", "line")))
    grouped_lines = lines.groupBy("file_id", records_before.alias("records_before"))
    return materialize(
        grouped_lines.agg(array_join(sorted_lines["line"], "\n").alias("text"))
    )


def _get_chunk_start(record_index: Column, records_per_piece: int) -> Column:
    return record_index - pmod(record_index, records_per_piece)


def _build_file_table(
    listing: DataFrame, chunks: DataFrame, file_text: Column
) -> DataFrame:
    """Build a file table with one row per chunk, plus one row for each file with no chunks."""
    enriched_chunks = lookup(chunks, listing, "file_id", row_id="records_before")
    files_without_chunks = listing.join(
        chunks.select("file_id").distinct(), "file_id", "left_anti"
    )
    return union_all([enriched_chunks, files_without_chunks]).select(
        "file_id",
        "file_name",
        coalesce("records_before", lit(0)).alias("records_before"),
        file_text.alias("file_text"),
    )


def split_csv_files(
    spark: SparkSession, path: str, records_per_piece: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Split survey CSV files of any size into a file table of chunks, each prefixed with its file's header.

    As in any survey file, quoted fields may span lines, and a quote in the middle of a field is literal.
    """
    listing, lines = _read_lines(spark, path)
    continuation_line = concat(lit('"'), "line")
    transition = array(
        *(
            text.rlike(_LEAVES_QUOTE_OPEN).cast("int")
            for text in (col("line"), continuation_line)
        )
    )
    records = _number_records(lines, _is_non_empty_line(), transition).filter(
        col("record") > 0
    )
    # The header is record 1, so it gets its own chunk with a negative offset.
    chunks = _assemble_chunks(
        records, _get_chunk_start(col("record") - 2, records_per_piece)
    )
    is_header = col("records_before") < 0
    headers = chunks.filter(is_header).select("file_id", col("text").alias("header"))
    file_text = concat_ws("\n", "header", "text", lit(""))
    return _build_file_table(
        listing.join(headers, "file_id", "left"), chunks.filter(~is_header), file_text
    )


def split_json_lines(
    spark: SparkSession,
    path: str,
    records_per_piece: int = RECORDS_PER_CHUNK,
    skip_empty_lines: bool = True,
) -> DataFrame:
    """Split JSON Lines files of any size into a web file table whose malformed lines are rejected individually."""
    listing, lines = _read_lines(spark, path)
    records = _number_records(
        lines.filter(_is_non_empty_line()) if skip_empty_lines else lines,
        lit(True),
        lit([0, 0]),
    )
    chunks = _assemble_chunks(
        records, _get_chunk_start(col("record") - 1, records_per_piece)
    )
    return _build_file_table(listing, chunks, concat("text", lit("\n"))).withColumn(
        "is_json_lines", lit(True)
    )
