"""Prediction errors and regression metrics. Errors are defined as prediction minus actual."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthmark.functions.columns import is_finite
from hearthmark.functions.statistics import varies
from hearthmark.schema import PRICE

PREDICTION = "prediction_log"


def is_scorable() -> Column:
    """Check that a row has the positive price and finite prediction needed to compute its error."""
    return F.coalesce(F.col(PRICE) > 0, F.lit(False)) & is_finite(PREDICTION)


def log_error(prediction_col: str = PREDICTION) -> Column:
    return F.col(prediction_col) - F.ln(PRICE)


def price_error() -> Column:
    return F.exp(PREDICTION) - F.col(PRICE)


def error_columns() -> dict[str, Column]:
    return {
        "prediction_price": F.exp(PREDICTION),
        "error_log": log_error(),
        "abs_error_log": F.abs(log_error()),
        "error_price": price_error(),
    }


def rmse(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def metric_columns() -> list[Column]:
    """Return aggregates for the row count and eight metrics; all but ``rmse_log`` use dollars."""
    price = F.col(PRICE).cast("double")
    abs_error = F.abs(price_error())
    mse = F.avg(abs_error * abs_error)
    return [
        F.count("*").alias("homes"),
        rmse(log_error()).alias("rmse_log"),
        F.avg(abs_error).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(varies(price), 1 - F.try_divide(mse, F.var_pop(price))).alias("r2"),
        (100 * F.avg(abs_error / price)).alias("mape_pct"),
        (100 * F.avg(2 * abs_error / (price + F.exp(PREDICTION)))).alias("smape_pct"),
        (100 * F.sum(abs_error) / F.sum(price)).alias("wape_pct"),
    ]
