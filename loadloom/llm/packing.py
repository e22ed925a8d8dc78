"""Pack documents into training sequences, ordered along a Hilbert curve to keep similar documents adjacent."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.limits import shuffle_partitions
from loadloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    from_binary,
    mix64,
    concat_ranges,
    row_sums,
    bounds_to_row_indices,
    to_binary,
)
from loadloom.llm.blocks import map_blocks, with_results
from loadloom.llm.documents import doc_id, broadcast_if_small, text_or_empty
from loadloom.llm.hilbert import hilbert_keys
from loadloom.llm.vocabulary import broadcast_vocabulary
from loadloom.llm.workspace import Workspace

_TOKENISED_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, curve_key long, ids binary"
# The offsets of _RUN_ROWS consecutive rows are packed into one array. Eight offsets are about the size of one row.
_RUN_ROWS, _PLACES_PER_ROW = 256, 8


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    separator: int = 0,
    dimensions: int = 4,
) -> DataFrame:
    """Split documents into pieces that fill sequences of ``sequence_length`` tokens; only the last may be partial.

    Each document is encoded as its token ids followed by ``separator``. Its token count vector is projected by
    hashing to a direction in ``dimensions`` dimensions. Documents are sorted by the Hilbert key of that direction,
    with ties broken by ``doc_id``, then concatenated and split at sequence boundaries.

    Each piece has ``doc_id, start, length, doc_tokens, sequence_id, offset, curve_key, ids``. ``start`` is its token
    offset in the document, ``offset`` is its token offset in the sequence, and ``ids`` holds little-endian uint32s.
    All rows are packed, including duplicates and rows with a null id. A null or empty text yields only the separator.
    """
    if sequence_length < 1 or not 0 <= separator < 2**32 or not 2 <= dimensions <= 16:
        raise ValueError(
            "need a positive sequence length, an unsigned 32-bit separator and 2 to 16 dimensions"
        )
    get_vocabulary = broadcast_vocabulary(
        docs.sparkSession, tokenizer_path, in_bulk=True
    )

    def tokenise(block: pa.Table) -> pa.Table:
        ids, bounds = get_vocabulary().encode(*from_binary(block["text"]))
        keys = curve_keys(ids, bounds, dimensions)
        id_type = (
            np.uint16
            if max(get_vocabulary().size - 1, separator) < 2**16
            else np.uint32
        )
        ids = np.insert(ids.astype(id_type), bounds[1:], separator)
        bounds = bounds + np.arange(len(bounds))
        return with_results(
            block,
            curve_key=keys,
            doc_tokens=np.diff(bounds),
            ids=to_binary(ids, bounds),
        )

    with Workspace(docs.sparkSession, "packing") as workspace:
        tokenised = map_blocks(
            docs.select(doc_id(), text_or_empty()),
            tokenise,
            _TOKENISED_SCHEMA,
            shrink=4,
        )
        tokenised = workspace.store(
            tokenised.withColumn("row", F.monotonically_increasing_id())
        )
        run_offsets = workspace.keep(
            workspace.store(_pack_offsets_by_run(_places(tokenised, workspace)))
        )
        run_offsets = broadcast_if_small(
            run_offsets, F.ceil(F.size("places") / _PLACES_PER_ROW)
        )
        with_offsets = (
            workspace.keep(tokenised).withColumn("run", _run()).join(run_offsets, "run")
        )
        with_offsets = with_offsets.withColumn(
            "place", F.get("places", (F.col("row") % _RUN_ROWS).cast("int"))
        ).drop("places")
    return map_blocks(
        with_offsets,
        partial(_split_into_pieces, sequence_length=sequence_length),
        _PIECES_SCHEMA,
        column="ids",
    )


def curve_keys(ids: np.ndarray, bounds: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute each document's Hilbert key. Tokens add hashed integer weights to each axis, so the sums are exact."""
    tokens = np.arange(int(ids.max(initial=0)) + 1, dtype=np.uint64)
    ids, axes = ids.astype(np.intp), []
    for axis in range(dimensions):
        weights = mix64(
            (tokens * np.uint64(dimensions) + np.uint64(axis + 1)) * GOLDEN_GAMMA
        ).astype(np.int16)
        axes.append(row_sums(weights[ids], bounds))
    points = np.stack(axes, axis=1).astype(np.float64)
    directions = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
    bits = 62 // dimensions
    return hilbert_keys(np.rint((directions + 1) / 2 * (2**bits - 1)), bits)


def _places(tokenised: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each document's global token offset as ``row, place``. Only keys and lengths are sorted, not token ids.

    Range partitioning uses the full sort key, so duplicates of one text can spread across tasks instead of causing skew.
    """
    sort_cols = ["curve_key", "doc_id", "row"]
    partitioned = tokenised.select(*sort_cols, "doc_tokens").repartitionByRange(
        shuffle_partitions(tokenised.sparkSession), *sort_cols
    )
    partitioned = workspace.store(
        partitioned.withColumn("range", F.spark_partition_id())
    )
    partition_sizes = partitioned.groupBy("range").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    partition_offset = F.sum("tokens").over(Window.orderBy("range")) - F.col("tokens")
    local_offset = F.sum("doc_tokens").over(
        Window.partitionBy("range").orderBy(*sort_cols)
    ) - F.col("doc_tokens")
    # Safe to broadcast: there is only one row per partition.
    starts = F.broadcast(
        partition_sizes.select("range", partition_offset.alias("range_start"))
    )
    return partitioned.join(starts, "range").select(
        "row", (F.col("range_start") + local_offset).alias("place")
    )


def _run() -> Column:
    return F.expr(f"`row` div {_RUN_ROWS}")


def _pack_offsets_by_run(offsets: DataFrame) -> DataFrame:
    """Pack offsets into ``run, places`` at eight bytes per document, so the join can move them instead of token ids."""
    sorted_offsets = F.sort_array(F.collect_list(F.struct("row", "place")))
    return offsets.groupBy(_run().alias("run")).agg(
        sorted_offsets["place"].alias("places")
    )


def _split_into_pieces(block: pa.Table, sequence_length: int) -> pa.Table:
    doc_offsets = block["place"].to_numpy()
    sizes = block["doc_tokens"].to_numpy()
    first_sequence = doc_offsets // sequence_length
    piece_counts = (doc_offsets + sizes - 1) // sequence_length - first_sequence + 1
    doc_indices = bounds_to_row_indices(lengths_to_bounds(piece_counts))
    sequence_ids = concat_ranges(first_sequence, piece_counts)
    starts = np.maximum(sequence_ids * sequence_length, doc_offsets[doc_indices])
    lengths = (
        np.minimum(
            (sequence_ids + 1) * sequence_length, (doc_offsets + sizes)[doc_indices]
        )
        - starts
    )
    id_bytes, _ = from_binary(block["ids"])
    ids = id_bytes.view(f"u{len(id_bytes) // sizes.sum()}").astype("<u4")
    return pa.table(
        {
            "doc_id": block["doc_id"].take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": lengths,
            "doc_tokens": sizes[doc_indices],
            "sequence_id": sequence_ids,
            "offset": starts - sequence_ids * sequence_length,
            "curve_key": block["curve_key"].take(doc_indices),
            "ids": to_binary(ids, lengths_to_bounds(lengths)),
        }
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, padding: int = 0
) -> DataFrame:
    """Concatenate pieces into ``sequence_id, n_tokens, doc_ids, ids``, with ``ids`` padded to ``sequence_length``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, 4 * sequence_length, F.lit(padding.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        padded.alias("ids"),
    )
