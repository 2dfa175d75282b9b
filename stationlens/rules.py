"""Configurable rules for the clear-sky and seasonal analyses."""

from dataclasses import dataclass

# Plausible air temperature range in kelvin, inclusive.
VALID_KELVIN = (173.15, 373.15)
FREEZING_KELVIN = 273.15

# Compare means and distances at this precision so that floating-point summation order cannot affect a rank.
COMPARED_DECIMALS = 9


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _validate_months(field_name: str, months: tuple[int, ...]) -> None:
    _require(
        len(months) > 0 and len(set(months)) == len(months),
        f"{field_name} must list each month once",
    )
    _require(
        all(1 <= month <= 12 for month in months),
        f"{field_name} must lie between 1 and 12",
    )


@dataclass(frozen=True)
class ClearSkyRule:
    """Criteria for classifying a day, month and year as clear.

    A local day is clear if at least ``min_readings`` readings match ``condition`` exactly. A city qualifies for a
    year if it has at least ``min_days`` clear days in each of ``months``.
    """

    condition: str = "sky is clear"
    min_readings: int = 18
    min_days: int = 15
    months: tuple[int, ...] = (3, 4, 5)

    def __post_init__(self) -> None:
        _require(self.condition != "", "condition must not be empty")
        _require(self.min_readings >= 1, "min_readings must be at least 1")
        _require(1 <= self.min_days <= 31, "min_days must lie between 1 and 31")
        _validate_months("months", self.months)


@dataclass(frozen=True)
class SeasonRule:
    """Parameters for the summer-winter comparison and the ranking report.

    ``hours`` is the inclusive range of local midday hours, so (12, 15) ends at 15:59:59. The seasons are the same in
    both hemispheres, and a month listed in both seasons counts as winter. The report shows the ``top`` cities of
    ``year`` with their ranks in ``previous_year``.
    """

    hours: tuple[int, int] = (12, 15)
    summer_months: tuple[int, ...] = (6, 7, 8, 9)
    winter_months: tuple[int, ...] = (1, 2, 3, 4)
    valid_range: tuple[float, float] = VALID_KELVIN
    year: int = 2017
    previous_year: int = 2016
    top: int = 3

    def __post_init__(self) -> None:
        _require(
            0 <= self.hours[0] <= self.hours[1] <= 23,
            "hours must ascend within 0 to 23",
        )
        _validate_months("summer_months", self.summer_months)
        _validate_months("winter_months", self.winter_months)
        _require(self.valid_range[0] <= self.valid_range[1], "valid_range must ascend")
        _require(
            all(1 < year < 9999 for year in self.years),
            "years must lie between 2 and 9998",
        )
        _require(self.year != self.previous_year, "year and previous_year must differ")
        _require(self.top >= 1, "top must be at least 1")

    @property
    def months(self) -> tuple[int, ...]:
        return tuple(sorted({*self.summer_months, *self.winter_months}))

    @property
    def years(self) -> tuple[int, int]:
        return self.previous_year, self.year
