"""Weather-station analytics on Apache Spark."""

from stationlens.rules import ClearSkyRule, SeasonRule

__all__ = ["ClearSkyRule", "SeasonRule"]
