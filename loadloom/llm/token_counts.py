"""Token counting with a tokenizer compiled to a finite-state transducer, without materialising the tokens."""

from collections.abc import Callable
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.arrays import lengths_to_bounds
from loadloom.llm.blocks import map_blocks, cache_per_worker, with_results
from loadloom.llm.documents import identity, broadcast_if_small, text_or_empty
from loadloom.llm.limits import SECTION_LENGTH
from loadloom.llm.state_maps import section_maps
from loadloom.llm.transducer import Transducer, compile_model
from loadloom.llm.workspace import Workspace
from loadloom.operators.grids import explode_steps

_CHUNK_LENGTH = 512
_STATE_MAPS_SCHEMA = (
    "identity struct<doc_id: long, text_hash: long>, n_bytes long, section int, behind int, is_last boolean, "
    "exits array<int>, emitted array<long>"
)


def count_tokens(docs: DataFrame, model_path: str, reach: int = 24) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` per row, exactly matching the SentencePiece BPE model at ``model_path``.

    Texts are split into sections and then chunks, regardless of token boundaries. Each chunk is processed
    independently into a state map. A task composes a section's chunk maps with a parallel prefix scan, and Spark
    composes the section maps, which for a long text are distributed across tasks.

    A map covers states with up to ``reach`` pending characters. The rare text that exceeds this at a boundary, such
    as a very long line of dashes, is retried with a larger limit, so ``reach`` affects only performance.

    No BOS or EOS token is added. A null or empty text has 0 tokens. Null and duplicate ids pass through.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    get_transducer = cache_per_worker(
        docs.sparkSession, compile_model, Path(model_path).read_bytes()
    )
    texts_df = pending_df = docs.select(identity(), text_or_empty())
    result_dfs = []
    with Workspace(docs.sparkSession, "token-counts") as workspace:
        while True:
            counts_df = workspace.keep(
                workspace.store(
                    _compose_state_maps(
                        _map_sections(
                            _split_into_sections(pending_df, reach),
                            get_transducer,
                            reach,
                        )
                    )
                )
            )
            result_dfs.append(counts_df.filter(F.col("n_tokens").isNotNull()))
            overflow_df = counts_df.filter(F.col("n_tokens").isNull()).select(
                "identity"
            )
            if overflow_df.isEmpty():
                break
            pending_df, reach = (
                texts_df.join(broadcast_if_small(overflow_df), "identity", "left_semi"),
                4 * reach,
            )
    exploded_df = explode_steps(
        reduce(DataFrame.union, result_dfs), F.col("copies"), "copy"
    )
    return exploded_df.select("identity.doc_id", "n_bytes", "n_tokens")


def _split_into_sections(texts_df: DataFrame, reach: int) -> DataFrame:
    """Prepend the model's leading space and split texts into sections, recording the overlap length in ``behind``."""
    section_length = SECTION_LENGTH.of(texts_df.sparkSession)
    prefixed_text = F.when(F.col("text") == "", "").otherwise(
        F.concat(F.lit(" "), "text")
    )
    texts_df = texts_df.select(
        "identity",
        F.octet_length("text").cast("long").alias("n_bytes"),
        prefixed_text.alias("text"),
    )
    short_df = texts_df.filter(F.col("n_bytes") < section_length)
    short_df = short_df.withColumns(
        {"section": F.lit(0), "behind": F.lit(0), "is_last": F.lit(True)}
    )

    def split_block(block: pa.Table) -> pa.Table:
        sections = [
            row
            | {
                "text": row["text"][max(start - reach, 0) : start + section_length],
                "section": start // section_length,
                "behind": min(start, reach),
                "is_last": start + section_length >= len(row["text"]),
            }
            for row in block.to_pylist()
            for start in range(0, len(row["text"]), section_length)
        ]
        section_fields = [
            ("section", pa.int32()),
            ("behind", pa.int32()),
            ("is_last", pa.bool_()),
        ]
        return pa.Table.from_pylist(
            sections, pa.schema([*block.schema, *section_fields])
        )

    long_df = map_blocks(
        texts_df.filter(F.col("n_bytes") >= section_length),
        split_block,
        short_df.schema.toDDL(),
    )
    sections_df = short_df.unionByName(long_df.repartition("identity", "section"))
    return sections_df.select(
        "identity", "n_bytes", "section", "behind", "is_last", "text"
    )


def _map_sections(
    sections_df: DataFrame, get_transducer: Callable[[], Transducer], reach: int
) -> DataFrame:
    def compute_state_maps(block: pa.Table) -> pa.Table:
        overlap = block["behind"].to_numpy()
        texts = block["text"].to_pylist()
        is_last = block["is_last"].to_numpy()
        exits, emitted = section_maps(
            get_transducer(), texts, overlap, is_last, reach, _CHUNK_LENGTH
        )
        entry_mask = np.arange(exits.shape[1]) <= overlap[:, None]
        bounds = pa.array(lengths_to_bounds(overlap + 1), pa.int32())
        return with_results(
            block,
            exits=pa.ListArray.from_arrays(bounds, exits[entry_mask].astype(np.int32)),
            emitted=pa.ListArray.from_arrays(bounds, emitted[entry_mask]),
        )

    return map_blocks(sections_df, compute_state_maps, _STATE_MAPS_SCHEMA)


def _compose_state_maps(maps_df: DataFrame) -> DataFrame:
    """Apply each text's state maps in order from the start state. The count is null if a state exceeds ``reach``."""

    def apply_state_map(acc: Column, section: Column) -> Column:
        return F.struct(
            F.get(section["exits"], acc["state"]).alias("state"),
            (acc["tokens"] + F.get(section["emitted"], acc["state"])).alias("tokens"),
        )

    initial = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("tokens"))
    sorted_maps = F.sort_array(F.collect_set(F.struct("section", "exits", "emitted")))
    n_tokens = F.aggregate(
        sorted_maps,
        initial,
        apply_state_map,
        lambda acc: F.when(acc["state"] == 0, acc["tokens"]),
    )
    n_copies = F.count_if(F.col("section") == 0)
    return maps_df.groupBy("identity", "n_bytes").agg(
        n_copies.alias("copies"), n_tokens.alias("n_tokens")
    )
