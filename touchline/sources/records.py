"""Parallel reader for files whose record separator can also appear inside quotes.

Spark divides a file into input splits, and each split into pieces at every separator. A task cannot know whether its
first piece starts inside quotes, so it speculatively parses each chunk of pieces for both initial states. A prefix scan
over per-chunk summaries then resolves each chunk's actual state and record offset (Ge, Li, Eilebrecht, Chandramouli and
Kossmann, "Speculative distributed CSV data parsing", 2019). The file is read once, and only records that span multiple
pieces are regrouped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.settings import MAX_RECORD_BYTES
from touchline.sources.scratch import materialize

_CHUNK_KEY = ["file_name", "split", "chunk"]
_FRAMING_CANDIDATE_TYPE = "struct<record: array<long>, is_whole: array<boolean>, begun: long, ends_quoted: int>"
_CHUNKS_SCHEMA = f"""file_name string, split long, chunk long, pieces array<string>, n_pieces long, n_bytes long,
    plain {_FRAMING_CANDIDATE_TYPE}, quoted {_FRAMING_CANDIDATE_TYPE}"""


@dataclass(frozen=True)
class RecordFraming:
    """Record boundary rule: `separator` ends a record unless its text so far matches the `left_open` regex."""

    separator: str
    left_open: str

    def ends_quoted(self, piece: Column, begins_quoted: bool) -> Column:
        prefixed_piece = F.concat(F.lit('"'), piece) if begins_quoted else piece
        return F.when(
            piece.contains('"'), prefixed_piece.rlike(self.left_open)
        ).otherwise(begins_quoted)


_CSV_OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
JSON_OPEN_QUOTE_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+'

# A quote only opens a quoted field at the start of that field, so a stray quote corrupts only its own record.
CSV_RECORD_FRAMING = RecordFraming(
    "\n",
    rf'\A(?:(?:{_CSV_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_CSV_OPEN_QUOTE_PATTERN}\z',
)
# For a JSON object whose values are flat objects, each member ends at a closing brace.
JSON_MEMBER_FRAMING = RecordFraming(
    "}",
    rf'(?s)\A(?:[^"]*+{JSON_OPEN_QUOTE_PATTERN}")*+[^"]*+{JSON_OPEN_QUOTE_PATTERN}\z',
)


def reassemble_records(text: DataFrame, framing: RecordFraming) -> DataFrame:
    """Reassemble records from a text scan whose `lineSep` is `framing.separator`, regardless of split boundaries.

    Each row has the `file_name`, a 0-based `record_no`, the 1-based `piece_no` of its first piece, and the `record`
    without its trailing separator. An unterminated quote consumes the rest of its file, and raises `ValueError` if
    that is significantly more than `MAX_RECORD_BYTES`.
    """
    piece = F.col("value")
    pieces = text.select(
        "_metadata.file_name",
        F.col("_metadata.file_block_start").alias("split"),
        piece.alias("piece"),
        framing.ends_quoted(piece, begins_quoted=False).alias("from_plain"),
        framing.ends_quoted(piece, begins_quoted=True).alias("from_quoted"),
    )
    chunks = materialize(pieces.mapInArrow(_frame_chunks, _CHUNKS_SCHEMA))
    resolved_chunks = chunks.join(_place_chunks(chunks), _CHUNK_KEY).withColumn(
        "guess", _select_framing_candidate()
    )
    numbered_pieces = resolved_chunks.select(
        "*", F.posexplode("pieces").alias("place", "record")
    ).select(
        "file_name",
        F.expr("records_before + guess.record[place] - 1 AS record_no"),
        F.expr("pieces_before + place + 1 AS piece_no"),
        "record",
        F.expr("guess.is_whole[place] AS is_whole"),
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("piece_no", "record")))[
        "record"
    ]
    grouped_pieces = numbered_pieces.filter("NOT is_whole").groupBy(
        "file_name", "record_no"
    )
    merged_records = grouped_pieces.agg(
        F.min("piece_no"), F.array_join(sorted_pieces, framing.separator)
    )
    return numbered_pieces.filter("is_whole").drop("is_whole").union(merged_records)


def _select_framing_candidate() -> Column:
    return F.when(F.col("begins_quoted"), F.col("quoted")).otherwise(F.col("plain"))


def _place_chunks(chunks: DataFrame) -> DataFrame:
    """Materialize each chunk's initial quote state and its record and piece offsets, without reading any text.

    A chunk either preserves the quote state, flips it, or resets it to a fixed value. The state at any point is
    therefore the value set by the last reset, toggled once for each flip since.
    """
    preceding = (
        Window.partitionBy("file_name")
        .orderBy("split", "chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    from_plain = F.col("plain.ends_quoted")
    from_quoted = F.col("quoted.ends_quoted")

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(preceding), F.lit(0))

    reset = F.last(
        F.when(from_plain == from_quoted, from_plain + F.col("flips")), ignorenulls=True
    ).over(preceding)
    records_started = F.when(F.col("begins_quoted"), F.col("quoted.begun")).otherwise(
        F.col("plain.begun")
    )
    chunk_offsets = materialize(
        chunks.withColumn(
            "flips", sum_preceding((from_plain > from_quoted).cast("int"))
        )
        .withColumn(
            "begins_quoted", (F.coalesce(reset, F.lit(0)) + F.col("flips")) % 2 == 1
        )
        .select(
            *_CHUNK_KEY,
            "begins_quoted",
            sum_preceding(records_started).alias("records_before"),
            sum_preceding(F.col("n_pieces")).alias("pieces_before"),
            F.when(records_started == 0, F.col("n_bytes")).alias("enclosed_bytes"),
        )
    )
    _check_unterminated_quotes(chunk_offsets)
    return chunk_offsets


def _check_unterminated_quotes(chunk_offsets: DataFrame) -> None:
    max_bytes = MAX_RECORD_BYTES.get(chunk_offsets.sparkSession)
    sizes = (
        chunk_offsets.dropna()
        .groupBy("file_name", "records_before")
        .agg(F.sum("enclosed_bytes").alias("n_bytes"))
    )
    oversized = sizes.filter(F.col("n_bytes") > max_bytes).first()
    if oversized:
        record_label = f"record {oversized.records_before - 1} of {oversized.file_name}"
        raise ValueError(
            f"{record_label} leaves a quote open for over {max_bytes} bytes; see {MAX_RECORD_BYTES.key}"
        )


def _frame_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk, a run of consecutive rows in a batch that come from the same input split."""
    chunk_ids = count()
    for batch in filter(len, batches):
        key_changes = (
            pc.not_equal(batch[key][1:], batch[key][:-1])
            for key in ("file_name", "split")
        )
        boundaries = pc.indices_nonzero(pc.or_(*key_changes)).to_numpy() + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            chunk = batch[start:end]
            end_states = [
                chunk[name].to_numpy(zero_copy_only=False)
                for name in ("from_plain", "from_quoted")
            ]
            yield pa.record_batch(
                {
                    "file_name": chunk["file_name"][:1],
                    "split": chunk["split"][:1],
                    "chunk": [next(chunk_ids)],
                    "pieces": _to_list_array(chunk["piece"]),
                    "n_pieces": [len(chunk)],
                    "n_bytes": [
                        pc.sum(pc.binary_length(chunk["piece"])).as_py() + len(chunk)
                    ],
                    "plain": _build_framing_candidate(False, *end_states),
                    "quoted": _build_framing_candidate(True, *end_states),
                }
            )


def _build_framing_candidate(
    begins_quoted: bool, from_plain: np.ndarray, from_quoted: np.ndarray
) -> pa.Array:
    """Find a chunk's record boundaries for one initial quote state, using the same scan as `_place_chunks`.

    For each piece, the result has the number of records started so far and whether the piece is a complete record.
    """
    flips = np.r_[0, np.cumsum(from_plain > from_quoted)]
    is_reset = np.r_[True, from_plain == from_quoted]
    last_reset = (np.r_[begins_quoted, from_plain] + flips)[is_reset][
        np.cumsum(is_reset) - 1
    ]
    is_unquoted = (last_reset + flips) % 2 == 0
    record_numbers = np.cumsum(is_unquoted[:-1])
    fields = {
        "record": _to_list_array(record_numbers),
        "is_whole": _to_list_array(is_unquoted[:-1] & is_unquoted[1:]),
        "begun": record_numbers[-1:],
        "ends_quoted": (~is_unquoted[-1:]).astype(np.int32),
    }
    return pa.record_batch(fields).to_struct_array()


def _to_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
