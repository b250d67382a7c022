"""Basketball play-by-play analytics on Spark for measuring game-to-game player consistency."""

from courtform.settings import Settings, Weights

__all__ = ["Settings", "Weights"]
