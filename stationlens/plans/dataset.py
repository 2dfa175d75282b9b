"""Access to the input tables of the named queries."""

from pyspark.sql import DataFrame, SparkSession

from stationlens.operators import geography
from stationlens.operators.local_time import LocalClock
from stationlens.sources.files import Folder
from stationlens.sources.tables import read_table
from stationlens.sources.wide_files import WideFiles


class Dataset:
    """Reads the input tables in a folder and builds the derived inputs that most queries share."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)

    def table(self, name: str) -> DataFrame:
        """Read ``<name>.parquet``, falling back to the raw text files in the subfolder ``<name>``."""
        is_raw = self._folder.has(name) and not self._folder.has(f"{name}.parquet")
        return read_table(
            self._spark, name, self._folder / (name if is_raw else f"{name}.parquet")
        )

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def feed(self) -> DataFrame:
        return self.table("readings")

    def temperature_files(self) -> WideFiles:
        return WideFiles(self.table("temperature_lines"))

    def description_files(self) -> WideFiles:
        return WideFiles(self.table("description_lines"))

    def positions(self) -> DataFrame:
        return geography.positions(self.table("city_attributes"))

    def with_zone(self, cities_df: DataFrame) -> DataFrame:
        return geography.with_zone(cities_df, self.table("zone_anchors"))

    def with_nation(self, cities_df: DataFrame) -> DataFrame:
        return geography.with_nation(
            cities_df, *self.tables("known_nations", "gazetteer")
        )

    def nations(self) -> DataFrame:
        """Return the nation of every city that has coordinates."""
        return self.with_nation(self.positions()).select("city", "nation")

    def known_cities(self) -> DataFrame:
        """Return coordinates and nation for every city that has coordinates or a ``known_nations`` entry."""
        return self.with_nation(
            self.positions().join(
                self.table("known_nations").select("city"), "city", "full"
            )
        )

    def clock(self) -> LocalClock:
        """Build a local time converter for the cities that have coordinates."""
        return LocalClock(self.with_zone(self.positions()).select("city", "time_zone"))

    def national_clock(self) -> LocalClock:
        """Build a :meth:`clock` that also adds the nation to each reading."""
        return LocalClock(
            self.with_zone(self.with_nation(self.positions())).select(
                "city", "time_zone", "nation"
            )
        )
