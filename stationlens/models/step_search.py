"""Executor-side break detection: fits step changes to each station's weekly differences from its neighbours."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from stationlens.functions.clock import DAYS_PER_YEAR

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STEP_TYPE = pa.struct(
    {
        "week": pa.int64(),
        "shift": pa.float64(),
        "score": pa.float64(),
        "n_neighbours": pa.int64(),
    }
)
RESULT_SCHEMA = pa.schema({"station_id": pa.int64(), "steps": pa.list_(_STEP_TYPE)})


@dataclass(frozen=True)
class StepSearch:
    """Step change detector with configurable significance thresholds.

    A step requires at least ``min_neighbours`` neighbours that overlap the station for ``min_weeks`` weeks on each side.
    Across them, the absolute median t statistic must reach ``min_score`` and the absolute median shift ``min_kelvin``.
    """

    min_neighbours: int = 3
    min_weeks: int = 8
    min_score: float = 5.0
    min_kelvin: float = 1.0

    def examine(self, weeks: pa.Table, stations: pa.Table) -> pa.Table:
        """Detect ``steps`` for the ``stations`` that have sufficient overlap with enough of their ``neighbours``."""
        series, results = _series_by_station(weeks), []
        for station, neighbours in zip(
            stations["station_id"].to_pylist(), stations["neighbours"].to_pylist()
        ):
            shared_weeks, differences = zip(
                *[
                    _weekly_differences(series[station], series[neighbour])
                    for neighbour in neighbours
                ]
            )
            lengths = np.array([len(pair_weeks) for pair_weeks in shared_weeks])
            if (lengths >= 2 * self.min_weeks).sum() >= max(self.min_neighbours, 1):
                pairs = {
                    "station_id": np.repeat(station, lengths.sum()),
                    "neighbour": np.repeat(neighbours, lengths),
                    "week": np.concatenate(shared_weeks),
                    "difference": np.concatenate(differences),
                }
                results.append(
                    {
                        "station_id": station,
                        "steps": self.find(pa.table(pairs)).to_pylist(),
                    }
                )
        return pa.Table.from_pylist(results, RESULT_SCHEMA)

    def find(self, station: pa.Table) -> pa.Table:
        """Find significant steps by greedy forward selection, then refit and retest each one given the others."""
        weeks, week_idx = np.unique(station["week"].to_numpy(), return_inverse=True)
        neighbours, neighbour_idx = np.unique(
            station["neighbour"].to_numpy(), return_inverse=True
        )
        differences = np.full((len(neighbours), len(weeks)), np.nan)
        differences[neighbour_idx, week_idx] = station["difference"].to_numpy()

        steps = []
        candidates = self._candidates(differences, weeks, steps)
        while (scores := candidates["score"].to_numpy()).max() >= self.min_score:
            steps.append(int(scores.argmax()))
            candidates = self._candidates(differences, weeks, steps)

        refitted = [
            self._candidates(differences, weeks, sorted({*steps} - {step})).slice(
                step, 1
            )
            for step in steps
        ]
        detected = pa.concat_tables([candidates.slice(0, 0), *refitted])
        detected = detected.filter(detected["score"].to_numpy() >= self.min_score)
        return detected.add_column(
            0, "station_id", station["station_id"].slice(0, len(detected))
        )

    def _candidates(
        self, differences: np.ndarray, weeks: np.ndarray, steps: list[int]
    ) -> pa.Table:
        """Score each week as the start of an additional step, using the median across neighbours."""
        pair_shifts, t_stats = self._fit_pairs(differences, weeks, steps)
        n_neighbours = np.isfinite(t_stats).sum(axis=0)
        shift = np.nanmedian(
            np.where(n_neighbours >= self.min_neighbours, pair_shifts, 0), axis=0
        )
        score = np.nanmedian(
            np.where(n_neighbours >= self.min_neighbours, t_stats, 0), axis=0
        )
        score = np.where(np.abs(shift) >= self.min_kelvin, np.abs(score), 0)
        return pa.table(
            {
                "week": weeks,
                "shift": shift,
                "score": score,
                "n_neighbours": n_neighbours,
            }
        )

    def _fit_pairs(
        self, differences: np.ndarray, weeks: np.ndarray, steps: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shift and t statistic of an additional step for each station-neighbour pair and week.

        Each pair is regressed once on an intercept, an annual harmonic and the known steps. By the Frisch-Waugh-Lovell
        theorem, cumulative sums of the residuals then give the fit of every candidate step.
        """
        is_observed = np.isfinite(differences)
        angle = 2 * np.pi * 7 * weeks / DAYS_PER_YEAR
        regressors = [
            np.ones(len(weeks)),
            np.cos(angle),
            np.sin(angle),
            *[weeks >= weeks[step] for step in steps],
        ]
        design = np.column_stack(regressors) * is_observed[..., None]
        values = np.nan_to_num(differences)[..., None]
        gram_inverse = np.linalg.pinv(
            design.swapaxes(1, 2) @ design, rcond=1e-10, hermitian=True
        )
        residuals = (
            values - design @ (gram_inverse @ (design.swapaxes(1, 2) @ values))
        )[..., 0]

        n_after = _reverse_cumsum(is_observed)
        cross_products = _reverse_cumsum(design)
        residual_sums = _reverse_cumsum(residuals)
        n = n_after[:, :1]
        shortest_segment = np.minimum.reduce(
            [
                n_after,
                n - n_after,
                *[np.abs(n_after - n_after[:, [step]]) for step in steps],
            ]
        )
        step_sum_squares = n_after - (
            (cross_products @ gram_inverse) * cross_products
        ).sum(axis=2)
        step_sum_squares = np.where(
            (shortest_segment >= self.min_weeks) & (step_sum_squares > 1e-6),
            step_sum_squares,
            np.nan,
        )

        residual_sum_squares = (residuals**2).sum(
            axis=1, keepdims=True
        ) - residual_sums**2 / step_sum_squares
        variance = np.maximum(
            residual_sum_squares / np.maximum(n - len(regressors) - 1, 1), 1e-6
        )
        return residual_sums / step_sum_squares, residual_sums / np.sqrt(
            step_sum_squares * variance
        )


def _series_by_station(weeks: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each station to its week numbers and seven daily values per week. Days without readings are NaN."""
    sorted_weeks = weeks.sort_by("station_id")
    stations, offsets = np.unique(
        sorted_weeks["station_id"].to_numpy(), return_index=True
    )
    days = (
        sorted_weeks["days"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, 7)
    )
    series = zip(
        np.split(sorted_weeks["week"].to_numpy(), offsets[1:]),
        np.split(days, offsets[1:]),
    )
    return dict(zip(stations.tolist(), series))


def _weekly_differences(
    station: tuple[np.ndarray, ...], neighbour: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weeks with days on which both stations reported, and the weekly mean difference over those days."""
    (station_weeks, station_days), (neighbour_weeks, neighbour_days) = (
        station,
        neighbour,
    )
    weeks, station_idx, neighbour_idx = np.intersect1d(
        station_weeks, neighbour_weeks, assume_unique=True, return_indices=True
    )
    daily_differences = station_days[station_idx] - neighbour_days[neighbour_idx]
    has_overlap = np.isfinite(daily_differences).any(axis=1)
    return weeks[has_overlap], np.nanmean(daily_differences[has_overlap], axis=1)


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[:, ::-1], axis=1)[:, ::-1]
