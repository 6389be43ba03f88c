"""Parse CSV text into records and string cells, using the same grammar for every source.

Files are comma-separated with LF or CRLF line endings and may begin with a byte order mark. Quoted
cells may contain commas, line breaks and doubled quotes. Empty lines are skipped.

Spark's built-in CSV reader is not used because it cannot split a file with quoted line breaks, merges
records when line endings are mixed, and fails the whole job on a single very wide record.

Text is processed in *segments*: rows with a file key column, an ascending ``segment`` number, and a
``text`` column of complete records. The parsed records do not depend on how a file is segmented.
"""

from pyspark.sql import Column, DataFrame, Window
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
    explode,
    lag,
    last,
    left,
    length,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    stack,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from meterwash.operators.joins import broadcast_if_small
from meterwash.sources.scratch import materialize

TOO_MANY_CELLS = "too many cells"
OPEN_QUOTE = "a quote is never closed"

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
# A quote starts a quoted cell only as the cell's first character. Anywhere else it is a literal.
_OPEN_QUOTED_CELL_PATTERN = r'(?<![^,\n])"(?:[^"]++|"")*+'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|{_OPEN_QUOTED_CELL_PATTERN}"?|"|\r(?!\n|\z))++'
_CELL_AND_COMMA_PATTERN = rf'((?:{_OPEN_QUOTED_CELL_PATTERN}")?[^,]*+),'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:[^"]++|{_OPEN_QUOTED_CELL_PATTERN}"|(?<=[^,\n])")*+"'

# Files read line by line are split into chunks of 2^12 lines.
_CHUNK_BITS = 12


def build_segments_from_bodies(files: DataFrame, file_key: str) -> DataFrame:
    """Build one segment per file from the ``body`` column, which holds the file's full text."""
    text = regexp_replace("body", _BYTE_ORDER_MARK, "")
    return files.select(file_key, lit(0).alias("segment"), text.alias("text"))


def build_segments_from_lines(lines: DataFrame) -> DataFrame:
    """Build segments, keyed by ``file_path``, from files of any size that Spark's text reader splits on line feeds.

    A chunk of lines may start inside a quoted cell, so each chunk is scanned for both starting states
    and the actual quote state is propagated through the file. A chunk's *head*, the prefix that continues
    an earlier record, is then appended to the segment where that record starts.
    """
    text = col("text")
    chunk_key = ["file_path", "chunk"]
    numbered_lines = lines.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line_no"),
        "value",
    )
    chunk_id = struct(
        "file_block_start", shiftright("line_no", _CHUNK_BITS).alias("run")
    ).alias("chunk")
    chunks = numbered_lines.groupBy("file_path", chunk_id).agg(
        _concat_ordered_lines("line_no", "value").alias("text")
    )
    quote_prefixed_text = concat(lit('"'), text)
    head_chars = length(regexp_extract(quote_prefixed_text, _RECORD_PATTERN, 0)) - 1
    quote_state_cols = {
        "opens": text.rlike(_UNCLOSED_QUOTE_PATTERN),
        "stays_open": quote_prefixed_text.rlike(_UNCLOSED_QUOTE_PATTERN),
        "head_chars": head_chars,
        "is_all_head": head_chars == length(text),
    }
    chunks = materialize(chunks.withColumns(quote_state_cols))
    resolved_chunks = chunks.select(*chunk_key, text).join(
        broadcast_if_small(materialize(_resolve_chunk_boundaries(chunks.drop("text")))),
        chunk_key,
    )

    heads = resolved_chunks.filter("hands_back").withColumn(
        "head", left(text, "head_chars")
    )
    heads = materialize(
        heads.groupBy("file_path", "segment").agg(
            _concat_ordered_lines("chunk", "head").alias("heads")
        )
    )
    remainder = substr(text, col("head_chars") + 1)
    segments = resolved_chunks.filter("begins_segment").join(
        broadcast_if_small(heads), ["file_path", "segment"], "left"
    )
    return segments.select(
        "file_path", "segment", concat_ws("\n", remainder, "heads").alias("text")
    )


def parse_records(segments: DataFrame, width: int) -> DataFrame:
    """Return one row per record, including headers, with the segment key and a per-segment ``is_first`` flag.

    Valid records have at most ``width`` cells and get ``cells`` and ``place``, a zero-based index among the
    segment's valid records. Malformed records get a ``reason`` and ``record_text``. An unclosed quote would
    consume the rest of the file, so only the first line of that record is reported.
    """

    def validate_record(record: Column, index: Column) -> Column:
        has_quote = record.contains('"')
        without_quoted_cells = when(
            has_quote, regexp_replace(record, f'{_OPEN_QUOTED_CELL_PATTERN}"', "")
        ).otherwise(record)
        reason = when(has_quote & record.rlike(_UNCLOSED_QUOTE_PATTERN), OPEN_QUOTE)
        reason = reason.when(
            without_quoted_cells.rlike(rf"\A(?:[^,]*+,){{{width}}}"), TOO_MANY_CELLS
        )
        return struct(
            record.alias("text"), (index == 0).alias("is_first"), reason.alias("reason")
        )

    key_cols = segments.drop("text").columns
    text = col("record.text")
    reason = col("record.reason")
    records = transform(
        regexp_extract_all("text", lit(_RECORD_PATTERN), 0), validate_record
    )
    valid_records = F.filter("records", lambda record: record["reason"].isNull())
    malformed_records = F.filter("records", lambda record: record["reason"].isNotNull())
    rejected_text = when(reason == OPEN_QUOTE, substring_index(text, "\n", 1)).when(
        reason.isNotNull(), text
    )
    # Exploding a single-element array makes Spark evaluate the expression once, however often it is referenced.
    return (
        segments.select(*key_cols, explode(array(records)).alias("records"))
        .select(
            *key_cols,
            posexplode(concat(valid_records, malformed_records)).alias(
                "place", "record"
            ),
        )
        .select(
            "*",
            explode(array(when(reason.isNull(), _split_cells(text)))).alias("cells"),
        )
        .select(
            *key_cols,
            "place",
            "record.is_first",
            "cells",
            reason,
            rejected_text.alias("record_text"),
        )
    )


def parse_variable_width_records(segments: DataFrame) -> DataFrame:
    """Like :func:`parse_records`, but allow any number of ``cells`` and drop records with an unclosed quote."""
    key_cols = segments.drop("text").columns
    text = col("text")
    records = segments.select(
        *key_cols,
        posexplode(regexp_extract_all(text, lit(_RECORD_PATTERN), 0)).alias(
            "place", "text"
        ),
    )
    records = records.filter(~text.rlike(_UNCLOSED_QUOTE_PATTERN))
    return records.select(
        *key_cols,
        (col("place") == 0).alias("is_first"),
        _split_cells(text).alias("cells"),
    )


def extract_headers(segments: DataFrame, file_key: str) -> DataFrame:
    """Return the lowercased cells of each file's first record, if any, as ``header``, with its ``header_segment``."""
    first_records = segments.withColumn(
        "text", regexp_extract("text", _RECORD_PATTERN, 0)
    ).filter("text != ''")
    first_records = first_records.groupBy(file_key).agg(
        F.min(struct("segment", "text")).alias("first")
    )
    header = transform(_split_cells(col("first.text")), lambda cell: lower(cell))
    return first_records.select(
        file_key, header.alias("header"), col("first.segment").alias("header_segment")
    )


def _split_cells(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        return when(
            cell.startswith('"'), regexp_replace(cell, r'\A"|"("|\z)', "$1")
        ).otherwise(cell)

    raw_cells = regexp_extract_all(
        concat(record, lit(",")), lit(_CELL_AND_COMMA_PATTERN), 1
    )
    return when(record.contains('"'), transform(raw_cells, unquote)).otherwise(
        split(record, ",")
    )


def _resolve_chunk_boundaries(quote_states: DataFrame) -> DataFrame:
    """Resolve each chunk's ``head_chars`` and target segments from the quote states of the preceding chunks.

    Each chunk yields up to two rows: ``hands_back`` assigns its head to an earlier ``segment``, and
    ``begins_segment`` starts a new segment with the remainder.
    """
    file_window = Window.partitionBy("file_path")
    running_window = file_window.orderBy("chunk")
    opens, stays_open, flipped, starts_open = map(
        col, ("opens", "stays_open", "flipped", "starts_open")
    )
    # A chunk preserves the quote state, inverts it, or resets it by ending in the same state for either start.
    last_reset_state = last(
        when(opens == stays_open, opens != flipped), ignorenulls=True
    ).over(running_window)
    begins_segment = ~starts_open | ~col("is_all_head")
    boundaries = (
        quote_states.withColumn(
            "flipped", count_if(opens & ~stays_open).over(running_window) % 2 == 1
        )
        .withColumn("ends_open", coalesce(last_reset_state, lit(False)) != flipped)
        .withColumn("starts_open", lag("ends_open", 1, False).over(running_window))
        .withColumn("n_begun", count_if(begins_segment).over(running_window))
        .withColumn(
            "last", max_by(struct("n_begun", "ends_open"), "chunk").over(file_window)
        )
    )
    previous_segment = col("n_begun") - begins_segment.cast("int")
    is_unterminated = col("last.ends_open") & (previous_segment == col("last.n_begun"))
    assignments = stack(
        lit(2),
        previous_segment,
        starts_open & ~is_unterminated,
        lit(False),
        "n_begun",
        lit(False),
        begins_segment,
    )
    head_chars = when(starts_open, col("head_chars")).otherwise(0).alias("head_chars")
    boundaries = boundaries.select(
        "file_path",
        "chunk",
        head_chars,
        assignments.alias("segment", "hands_back", "begins_segment"),
    )
    return boundaries.filter("hands_back OR begins_segment")


def _concat_ordered_lines(order: str, line_col: str) -> Column:
    return array_join(sort_array(collect_list(struct(order, line_col)))[line_col], "\n")
