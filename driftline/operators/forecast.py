"""Forecast hourly traffic volumes from the habits of earlier days."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Every level knows the hour, which matters more than the sensor.
_LEVELS = {"hour_of_day": ["hour_of_day"], "sensor_hour": ["sensor_id", "hour_of_day"],
           "sensor_weekday_hour": ["sensor_id", "weekend", "hour_of_day"]}


def _with_calendar(hourly: DataFrame) -> DataFrame:
    day = F.substring("hour_key", 1, 10).try_cast("date")
    return hourly.withColumns({"hour_of_day": F.right("hour_key", F.lit(2)), "weekend": F.coalesce(F.weekday(day) >= 5, F.lit(False))})


@dataclass(frozen=True)
class VolumeModel:
    """Median volumes at several levels of detail, from all sensors at an hour
    of the day down to one sensor at that hour on weekends or other days.

    A prediction starts from the median at that hour of the day.  Each finer level
    moves it towards its own median, the more so the more hours that rests on:
    ``caution`` hours count as much as what was known before.  Unknown sensors and hours thus get the
    prediction of the levels that know them.
    """

    levels: dict[str, DataFrame]
    caution: float

    @classmethod
    def fit(cls, hourly: DataFrame, cautions: tuple[float, ...] = (4, 16, 64, 256, 1024)) -> VolumeModel:
        """Learn from rows with ``sensor_id, hour_key, hourly_avg_volume``.

        The caution is the one whose mean absolute error is least on the last
        fifth of the days when only the others are known."""
        days = F.substring("hour_key", 1, 10)
        cut = [r[0] for r in hourly.select(days.alias("day")).distinct().orderBy("day").collect()]
        cut = cut[len(cut) * 4 // 5] if cut else ""
        earlier = cls(cls._levels(hourly.where(days < cut)), 0)
        tried = earlier._guesses(hourly.where(days >= cut), cautions)
        errors = tried.agg(*(F.avg(F.abs(F.col(f"_guess{i}") - F.col("hourly_avg_volume"))) for i in range(len(cautions)))).first()
        best = min(range(len(cautions)), key=lambda i: (errors[i] is None, errors[i] or 0, -i))
        return cls(cls._levels(hourly), float(cautions[best]))

    @staticmethod
    def _levels(hourly: DataFrame) -> dict[str, DataFrame]:
        known = _with_calendar(hourly)
        sums = [F.median("hourly_avg_volume").alias("usual"), F.count("hourly_avg_volume").alias("hours")]
        return {"all": known.agg(*sums)} | {name: known.groupBy(*keys).agg(*sums) for name, keys in _LEVELS.items()}

    def save(self, path: str) -> None:
        for name, level in self.levels.items():
            level.withColumn("caution", F.lit(self.caution)).write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VolumeModel:
        levels = {name: spark.read.parquet(f"{path}/{name}") for name in ["all", *_LEVELS]}
        return cls({name: level.drop("caution") for name, level in levels.items()}, levels["all"].first()["caution"])

    def _guesses(self, hours: DataFrame, cautions: tuple[float, ...]) -> DataFrame:
        """One column ``_guess<i>`` for each caution."""
        overall = self.levels["all"].first()["usual"]
        rows = _with_calendar(hours)
        guesses = [F.lit(overall).cast("double") for _ in cautions]
        for name, keys in _LEVELS.items():
            rows = rows.join(self.levels[name].select(*keys, F.struct("usual", "hours").alias(f"_{name}")), keys, "left")
            own = F.col(f"_{name}")
            if name == "hour_of_day":
                guesses = [F.coalesce(own["usual"], g) for g in guesses]
            else:
                guesses = [F.coalesce((own["hours"] * own["usual"] + c * g) / (own["hours"] + c), g) for c, g in zip(cautions, guesses)]
        return rows.select(*hours.columns, *(g.alias(f"_guess{i}") for i, g in enumerate(guesses)))

    def predict(self, hours: DataFrame) -> DataFrame:
        """``predicted_volume`` for rows with ``sensor_id`` and ``hour_key``;
        null if the model has learned from no row."""
        return self._guesses(hours, (self.caution,)).withColumnRenamed("_guess0", "predicted_volume")
