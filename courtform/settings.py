"""Analysis settings. The defaults produce the standard consistency score."""

from dataclasses import asdict, dataclass
from typing import Literal


@dataclass(frozen=True)
class Weights:
    """Box plus/minus (BPM) added per unit of each box-score credit."""

    pts: float = 0.860
    three_made: float = 0.389
    ast: float = 0.807
    tov: float = -0.964
    orb: float = 0.397
    drb: float = 0.1485
    stl: float = 1.1885
    blk: float = 1.015
    pf: float = -0.367
    fga: float = -0.67
    fta: float = -0.2945

    def by_credit(self) -> dict[str, float]:
        """Return weights by credit. The log has no rebound type, so ``reb`` is ``orb + drb``."""
        weights = asdict(self)
        weights["reb"] = weights.pop("orb") + weights.pop("drb")
        return weights


@dataclass(frozen=True)
class Settings:
    """Configuration for event scoring, game selection and clustering.

    Attributes:
        weights: BPM weight of each box-score credit.
        scope: ``"pooled"`` aggregates rest and play time over all of a player's games up to the
            same game clock. ``"game"`` computes them independently for each game.
        net_free_throws: Subtract free throws from the scorer's running total to avoid
            double-counting them at the next made shot.
        baseline_games: Number of a player's earliest games used as the baseline.
        skip_games: Number of games skipped between the baseline and the compared games.
        compare_games: Number of games compared with the baseline.
        k: Number of cluster centres per game or baseline.
        seed: Random seed for k-means++ initialisation.
        repeatable: Use only farthest-first initialisation, which is reproducible across systems.
        tie_places: Decimal places used to compare distances in clustering. Within-game ratios
            often tie exactly, and floating-point error should not break those ties. Defaults to
            full precision.
    """

    weights: Weights = Weights()
    scope: Literal["pooled", "game"] = "pooled"
    net_free_throws: bool = False
    baseline_games: int = 30
    skip_games: int = 1
    compare_games: int = 30
    k: int = 3
    seed: int = 1
    repeatable: bool = False
    tie_places: int | None = None

    def __post_init__(self) -> None:
        if self.scope not in ("pooled", "game"):
            raise ValueError(f"scope must be 'pooled' or 'game', not {self.scope!r}")
        if self.baseline_games < 1 or self.skip_games < 0 or self.compare_games < 0:
            raise ValueError(
                "the baseline needs a game, and no game count may be negative"
            )
        if not 1 <= self.k <= 10:
            raise ValueError(
                "k must lie between 1 and 10: matching centres costs 2**k steps"
            )

    @property
    def compared_positions(self) -> range:
        """Zero-based positions of the games compared with the baseline."""
        start = self.baseline_games + self.skip_games
        return range(start, start + self.compare_games)


DEFAULT = Settings()
IN_GAME = Settings(scope="game")
REPEATABLE = Settings(repeatable=True)
