"""The four scoring systems and the rule that says when each has rated a film.

Every system is on a 0-100 scale in the catalogue, but they mark "not rated"
differently: the Metascore and the IMDb score are missing, while the two
Rotten Tomatoes scores hold a number even when nobody reviewed the film, so
their review count decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScoreSpec:
    column: str
    label: str
    support_column: str | None = None

    def rated(self) -> Column:
        """True where this system has rated the row."""
        if self.support_column is None:
            return F.col(self.column).isNotNull()
        return F.coalesce(F.col(self.support_column) > 0, F.lit(False))

    def rated_with_score(self) -> Column:
        """Rated and holding a score value."""
        return self.rated() & F.col(self.column).isNotNull()


METASCORE = ScoreSpec("Metascore", "Metascore")
IMDB = ScoreSpec("imdbRating", "IMDb Score")
TOMATOMETER = ScoreSpec("rtAllCriticsScore", "Tomatometer", "rtAllCriticsNumReviews")
RT_AUDIENCE = ScoreSpec("rtAudienceScore", "RT Audience", "rtAudienceNumRatings")

# The systems in report order.
SYSTEMS = [METASCORE, IMDB, TOMATOMETER, RT_AUDIENCE]
