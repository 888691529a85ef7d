"""Dataclasses for defining reports."""

from dataclasses import dataclass

from flowtide.functions.quartiles import OutlierRule
from flowtide.models.additive import AdditiveModel, Seasonality
from flowtide.operators.fits import FitRules
from flowtide.operators.series import Metric
from flowtide.settings import Settings


@dataclass(frozen=True)
class ReportMode:
    """Time granularity and forecast settings shared by a group of reports.

    Attributes:
        name: Prefix for the names of reports in this mode.
        step_ms: Time step in milliseconds: one hour, or one day for daily peak reports.
        horizon: Number of steps to forecast and number of points to hold out.
        length_gate: Number of points that a series must exceed to be eligible.
        seasons: Seasonalities fitted by the model.
        last_points: If set, require at least this many points and use only the latest this many.
        dated: If true, a rerun overwrites its date's scores and a forecast never overwrites a
            newer one. If false, scores are always appended and the forecast is always overwritten.
        exports_csv: Whether outputs are also written as CSV.
    """

    name: str
    step_ms: int
    horizon: int
    length_gate: int
    seasons: tuple[Seasonality, ...]
    last_points: int | None = None
    dated: bool = True
    exports_csv: bool = False


@dataclass(frozen=True)
class Report:
    """A report definition: its metric, series keys and forecast configuration.

    Attributes:
        mode: Mode that the report belongs to.
        code: Short identifier, ``p1`` to ``p10``, reused across modes.
        subject: Descriptive suffix of the report name.
        keys: Columns that identify a series.
        metric: Metric computed for each series and hour.
        outliers: Rule for excluding outliers from the training data.
        priors: Changepoint and seasonality prior scales.
        tracked_only: Whether to use only flows from tracked applications.
        listed_by: Keep only series that match the reference combinations on these keys.
        masks_forecast: If false, outliers are excluded only in the backtest.
        min_fit_points: Minimum number of remaining training points required to make predictions.
    """

    mode: ReportMode
    code: str
    subject: str
    keys: tuple[str, ...]
    metric: Metric
    outliers: OutlierRule = OutlierRule.NONE
    priors: tuple[float, float] = (0.2, 10.0)
    tracked_only: bool = False
    listed_by: tuple[str, ...] = ()
    masks_forecast: bool = True
    min_fit_points: int = 2

    @property
    def name(self) -> str:
        """The report's unique name, such as ``daily_users_per_app``."""
        return f"{self.mode.name}_{self.subject}"

    @property
    def model(self) -> AdditiveModel:
        """The model that forecasts the report's series."""
        return AdditiveModel(*self.priors, self.mode.seasons)

    def fit_rules(self, settings: Settings) -> FitRules:
        """Build the fit rules, with any horizon and length threshold overrides in ``settings``."""
        length_threshold = (
            self.mode.length_gate
            if settings.length_gate is None
            else settings.length_gate
        )
        return FitRules(
            step_ms=self.mode.step_ms,
            horizon=settings.horizon or self.mode.horizon,
            min_points=max(length_threshold + 1, self.mode.last_points or 0),
            last_points=self.mode.last_points,
            forecast_rule=self.outliers if self.masks_forecast else OutlierRule.NONE,
            valid_rule=self.outliers,
            min_fit_points=self.min_fit_points,
            divisor=self.metric.divisor,
        )
