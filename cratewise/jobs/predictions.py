"""Jobs that train, persist and apply the models. Each job records its error alongside that of a simple baseline."""

import datetime as dt
import logging

from pyspark.sql import DataFrame

from cratewise.operators import views
from cratewise.prediction import demand, shipments
from cratewise.prediction.linear import LinearModel
from cratewise.sources.files import Folder
from cratewise.sources.scratch import scratch_scope
from cratewise.sources.warehouse import Transaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

BREACH_MODEL = "breach_model"
BREACH_SCORES = "breach_scores"
DELAY_MODEL = "delay_model"
DELAY_SCORES = "delay_scores"
DEMAND_FORECAST_TABLE = "demand_forecast"

_MODEL_FILE = "model.json"


def read_model(snapshot: Snapshot, name: str) -> LinearModel:
    """Load a saved model from a snapshot."""
    return LinearModel.from_json(
        Folder(snapshot.spark, snapshot.folder(name)).read_text(_MODEL_FILE)
    )


def _save_and_reload_model(
    txn: Transaction, name: str, model: LinearModel
) -> LinearModel:
    """Save a model and return the reloaded copy, so that scoring exercises the persisted version."""
    Folder(txn.spark, txn.replace_folder(name)).create_text(
        _MODEL_FILE, model.to_json()
    )
    return read_model(txn, name)


def _report_metrics(
    txn: Transaction, table: str, metric_name: str, metrics_df: DataFrame
) -> None:
    report = {"measure": metric_name, **metrics_df.first().asDict()}
    txn.notes[f"error:{table}"] = report
    log.info(
        "%s: %s %s against a baseline of %s",
        table,
        metric_name,
        report["model_error"],
        report["baseline_error"],
    )


@scratch_scope()
def score_breach_risk(
    warehouse: Warehouse,
    cutoff: dt.datetime,
    max_trip_hours: float = shipments.MAX_TRIP_HOURS,
) -> Snapshot:
    """Train on shipments dispatched before the cutoff and publish breach risk scores for later ones."""
    txn = warehouse.draft()
    train_df, test_df = shipments.split(txn["deliveries"], cutoff, max_trip_hours)
    model = _save_and_reload_model(
        txn, BREACH_MODEL, shipments.fit_breach_model(train_df)
    )
    txn.replace(BREACH_SCORES, shipments.score_breaches(model, test_df))
    _report_metrics(
        txn,
        BREACH_SCORES,
        "mean log loss",
        shipments.compute_breach_log_loss(txn[BREACH_SCORES], train_df),
    )
    return txn.publish()


@scratch_scope()
def predict_delays(
    warehouse: Warehouse,
    cutoff: dt.datetime,
    max_trip_hours: float = shipments.MAX_TRIP_HOURS,
    max_delay_hours: float = shipments.MAX_DELAY_HOURS,
) -> Snapshot:
    """Train on shipments delivered before the cutoff and publish predicted delays for later ones."""
    txn = warehouse.draft()
    train_df, test_df = shipments.split(txn["deliveries"], cutoff, max_trip_hours)
    model = _save_and_reload_model(
        txn, DELAY_MODEL, shipments.fit_delay_model(train_df, max_delay_hours)
    )
    txn.replace(DELAY_SCORES, shipments.score_delays(model, test_df))
    _report_metrics(
        txn,
        DELAY_SCORES,
        "mean absolute error",
        shipments.compute_delay_mae(txn[DELAY_SCORES], train_df),
    )
    return txn.publish()


def forecast_demand(warehouse: Warehouse, start: dt.date, days: int = 28) -> Snapshot:
    """Publish a forecast of daily cartons per category, beginning at `start`."""
    txn = warehouse.draft()
    txn.replace(DEMAND_FORECAST_TABLE, demand.forecast(views.sales(txn), start, days))
    _report_metrics(
        txn,
        DEMAND_FORECAST_TABLE,
        "mean absolute error",
        demand.compute_forecast_mae(txn[DEMAND_FORECAST_TABLE]),
    )
    return txn.publish()
