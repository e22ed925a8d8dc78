"""Size limits that bound per-task memory usage. They affect performance but never results."""

from loadloom.limits import Limit

# Bytes of text that a task processes at a time.
BLOCK_BYTES = Limit("spark.loadloom.llm.blockBytes", 4 * 2**20)

# Byte-level and character-level operators split texts longer than this into sections.
SECTION_LENGTH = Limit("spark.loadloom.llm.sectionLength", 2**16)

# Number of keys that a shard sorts at a time.
SHARD_KEYS = Limit("spark.loadloom.llm.shardKeys", 1_000_000)

# Number of inverted index entries per tile in a similarity join.
TILE_ENTRIES = Limit("spark.loadloom.llm.tileEntries", 250_000)
