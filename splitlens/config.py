"""Experiment configuration.

An experiment is one row of the ``experiments`` table: the user property
that carries the group, the two group values, an inclusive window of daily
event shards (also used for local order dates), the shop's time zone, the
designed control share and the significance level.

The table holds one row per test and does not grow with the data, so a
configuration is read to the driver once per job. Keeping the window as
literals lets Spark prune shards and push the date filter into the scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order statuses the cleaning rules look for, compared exactly.
RECEIVED_STATUS = "ПОЛУЧЕН"
CANCELLED_STATUS = "canceled"


@dataclass(frozen=True)
class Experiment:
    key: str
    property_key: str
    control_group: str
    treatment_group: str
    start_date: dt.date
    end_date: dt.date
    time_zone: str = "Europe/Kyiv"
    control_share: float = 0.5
    alpha: float = 0.05

    def with_window(self, start: dt.date, end: dt.date) -> "Experiment":
        return replace(self, start_date=start, end_date=end)

    @property
    def groups(self) -> tuple[str, str]:
        return (self.control_group, self.treatment_group)


def _from_row(row) -> Experiment:
    return Experiment(
        key=row["experiment_key"],
        property_key=row["property_key"],
        control_group=row["control_group"],
        treatment_group=row["treatment_group"],
        start_date=row["start_date"],
        end_date=row["end_date"],
        time_zone=row["time_zone"],
        control_share=float(row["control_share"]),
        alpha=float(row["alpha"]),
    )


_COLUMNS = [
    "experiment_key",
    "property_key",
    "control_group",
    "treatment_group",
    "start_date",
    "end_date",
    "time_zone",
    "control_share",
    "alpha",
]


def load_experiment(experiments: DataFrame, key: str) -> Experiment:
    """The configuration of experiment ``key``; fails if absent or repeated."""
    rows = (
        experiments.where(F.col("experiment_key") == F.lit(key))
        .select(*_COLUMNS)
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise KeyError(f"experiment {key!r} found {len(rows)} times")
    return _from_row(rows[0])


def load_all_experiments(experiments: DataFrame) -> list[Experiment]:
    """Every configured experiment, ordered by key, for jobs that write reports of each."""
    return [_from_row(r) for r in experiments.select(*_COLUMNS).orderBy("experiment_key").toLocalIterator()]
