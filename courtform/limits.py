"""Size limits that keep every task bounded.

Limits only select the execution strategy. Data over a limit uses a fallback that produces the
same rows. Some sizes are assumed to be small without a check, because the sport bounds them: the
seconds on a game's clock, the players in a game, and those on a team's roster in a season.
"""

# Input file bytes per partition of a heavy shuffle.
PARTITION_BYTES = 16 << 20

# Input bytes per partition for events grouped by player, which are replicated for every player in
# their game.
EVENT_BYTES = 4 << 20

# Input bytes per partition for resampling points, which costs a thousand times as much as fitting.
RESAMPLED_BYTES = 1 << 20

# Rows that one task holds in memory when the row count cannot be estimated from file sizes.
TASK_ROWS = 1 << 18

# Maximum rows of a game sorted in one task. Larger games are split into at least GAME_STRETCHES
# segments.
GAME_ROWS = 1 << 14
GAME_STRETCHES = 8

# Copies of one row that are numbered and written out at a time.
RUN_ROWS = 1 << 16

# Maximum points of a game or line collected into one array. Larger groups stay as rows and are
# fitted using aggregations.
LISTED_POINTS = 1 << 14

# Maximum games per player, and rows of those games, whose rest and play are pooled in one task.
CAREER_GAMES = 1 << 10
CAREER_ROWS = 1 << 20

# Maximum games per player whose rolling baselines are built in one task.
ROLLING_GAMES = 1 << 8

# Maximum uncompressed size of a broadcast lookup table. Larger tables are shuffled.
BROADCAST_BYTES = 64 << 20

# Maximum games, players or names selected by a pushed-down filter. Larger sets use a join, with
# the scan pruned to FILTER_RANGES id ranges.
FILTER_GAMES = 2_000
FILTER_RANGES = 32

# Number of consecutive incremental writes to a stored table that triggers their compaction.
FOLD_WRITES = 8
