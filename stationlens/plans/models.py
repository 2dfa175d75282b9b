"""Queries that fit a model. Predictive queries also write and log error metrics against a baseline."""

from pyspark.sql import DataFrame, SparkSession

from stationlens.models import breaks, climate_types, forecasts, imputation, nations
from stationlens.models.training import report_scores
from stationlens.operators import geography, seasons
from stationlens.operators.local_time import LocalClock
from stationlens.plans.dataset import Dataset
from stationlens.rules import SeasonRule
from stationlens.session import compact_series
from stationlens.sources.outputs import Outputs
from stationlens.sources.scratch import checkpoint, new_scratch_path


def seasonal_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each city's annual temperature curve. Its amplitude is independent of hemisphere and choice of months."""
    return climate_types.fit_seasonal_curves(Dataset(spark, folder).feed())


def climate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cities into four climate types by their twelve monthly means."""
    return climate_types.cluster_climates(Dataset(spark, folder).feed())


def next_day_temperature_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Forecast 2017 midday temperatures one day ahead with a model trained on earlier years."""
    output = output or new_scratch_path(spark, "temperature-forecast")
    dataset = Dataset(spark, folder)
    clock = LocalClock(
        dataset.with_zone(dataset.positions()).select("city", "time_zone", "lat")
    )
    predictions_df = forecasts.forecast_midday_temperature(dataset.feed(), clock)
    report_scores(forecasts.evaluate_temperature_forecasts(predictions_df), output)
    return predictions_df


def clear_day_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the clear-day probability for each archive day in 2017 with a model trained on earlier years."""
    output = output or new_scratch_path(spark, "clear-day-forecast")
    dataset = Dataset(spark, folder)
    clock = dataset.clock()
    predictions_df = forecasts.forecast_clear_days(
        dataset.description_files().placed_by(clock.cities).descriptions(), clock
    )
    report_scores(forecasts.evaluate_clear_day_forecasts(predictions_df), output)
    return predictions_df.drop("base_rate")


def nation_from_coordinates_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train on the cities in the nation lookup, predict nations for the rest and validate against the gazetteer."""
    output = output or new_scratch_path(spark, "nation-model")
    dataset = Dataset(spark, folder)
    predictions_df = nations.predict_nations(
        dataset.positions(), dataset.table("known_nations")
    )
    geocoded_df = checkpoint(
        geography.with_nearest_place(predictions_df, dataset.table("gazetteer"))
    )
    report_scores(nations.compute_agreement_rate(geocoded_df), output)
    return geocoded_df.select("city", "predicted_nation", "geocoded_nation")


def impute_temperatures(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return estimated and measured temperatures for each station, and write the imputed series."""
    output = output or new_scratch_path(spark, "imputation")
    estimates_df = imputation.estimate_temperatures(Dataset(spark, folder).feed())
    with Outputs(spark, output) as outputs, compact_series(spark):
        outputs.replace("series", imputation.fill_missing_temperatures(estimates_df))
    report_scores(imputation.evaluate_estimates(estimates_df), output)
    return estimates_df.drop("previous")


def station_break_detection(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect level shifts relative to neighbouring stations. Also write the stations that could not be checked."""
    dataset = Dataset(spark, folder)
    result = breaks.detect_breaks(dataset.feed(), dataset.positions())
    with Outputs(spark, output or new_scratch_path(spark, "breaks")) as outputs:
        outputs.replace("breaks", result.breaks)
        outputs.replace("unexamined", result.unexamined)
    return outputs.read("breaks")


def homogenized_seasonal_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return each nation's top three feed cities by seasonal difference after correcting station level shifts."""
    dataset = Dataset(spark, folder)
    corrected_df = breaks.remove_breaks(
        dataset.feed(), breaks.detect_breaks(dataset.feed(), dataset.positions()).breaks
    )
    midday_df = seasons.filter_midday_readings(
        corrected_df, dataset.national_clock(), years=SeasonRule().years
    )
    return seasons.get_top_cities(seasons.seasonal_totals(midday_df))
