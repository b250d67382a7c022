"""Size limits that keep every task bounded. They affect how work is split, never the results."""

# Bytes of text that a Python worker processes at a time. A longer text is never split.
SLICE_BYTES = 2 << 20

# Bytes of distinct words whose token ids a worker caches.
KNOWN_WORD_BYTES = 4 << 20

# Bytes or words per vectorised pass, sized to fit in the CPU cache.
STEP = 1 << 15

# Records in one packed block, and bytes of blocks that a task unpacks at a time.
BLOCK_RECORDS = 1 << 13
LOAD_BYTES = 16 << 20

# Bytes of text per chunk of documents that is recompressed together.
CHUNK_BYTES = 6 << 20

# Maximum partitions that one task sends packed blocks to. A larger fan-out uses multiple shuffles.
FAN_OUT = 1 << 13

# Bytes of text per shard of a suffix index.
SHARD_BYTES = 64 << 20

# Bytes of text per shard of an inverted index.
POSTING_SHARD_BYTES = 32 << 20

# Maximum distinct text spans around one suffix that a task compares. More are counted by window.
HEAD_STRETCHES = 50_000

# Maximum fingerprints or vectors compared pairwise at once. Larger buckets are split.
BUCKET_PRINTS = 2048
BUCKET_VECTORS = 512

# Maximum edges for finding connected components in one task. Larger graphs are contracted first.
TASK_LINKS = 1 << 19

# Maximum (passage, term) entries for training a classifier in one task. More need a job per step.
TASK_CELLS = 1 << 20
