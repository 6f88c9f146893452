"""Shot distance and angle functions for the DataFrame API and Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Pitch:
    """Pitch geometry. Coordinates are percentages of the pitch, with the goal at x = 100. Dimensions are in metres."""

    length: float = 109
    width: float = 54
    goal_y: float = 45
    goal_width: float = 7.32

    def shot_distance(self, x: str, y: str) -> Column:
        """Return the distance in metres from the position in columns ``x`` and ``y`` to the centre of the goal."""
        return expr(self._distance(x, y))

    def shot_angle(self, x: str, y: str) -> Column:
        """Return the angle in degrees between the goal posts, as seen from the shot position."""
        return expr(self._angle(x, y))

    def register(self, spark: SparkSession) -> None:
        """Make ``shot_distance(x, y)`` and ``shot_angle(x, y)`` callable from SQL in this session."""
        for name, build_sql in {
            "shot_distance": self._distance,
            "shot_angle": self._angle,
        }.items():
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x DOUBLE, y DOUBLE) "
                f"RETURNS DOUBLE RETURN {build_sql('x', 'y')}"
            )

    def _distance(self, x: str, y: str) -> str:
        dx, dy = self._offsets(x, y)
        return f"sqrt({dx} * {dx} + {dy} * {dy})"

    def _angle(self, x: str, y: str) -> str:
        dx, dy = self._offsets(x, y)
        width = f"{self.goal_width}D"
        return f"degrees(atan2({width} * {dx}, {dx} * {dx} + {dy} * {dy} - pow({width} / 2, 2)))"

    def _offsets(self, x: str, y: str) -> tuple[str, str]:
        return (
            f"((100D - `{x}`) * {self.length}D / 100)",
            f"(({self.goal_y}D - `{y}`) * {self.width}D / 100)",
        )
