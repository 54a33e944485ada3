"""Metrics collected during a DataFrame action to avoid a second scan."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed DataFrame and a function that gets its metrics after an action completes.

    Spark counts each task in an action's final stage once, regardless of retries, so counts are exact
    only if no shuffle follows. If Spark determines that there can be no rows, all metrics are None.
    """
    observation = Observation()

    def get_metrics() -> dict:
        return (
            observation.get
            if observation._jo.getRow().length()
            else dict.fromkeys(aggregates)
        )

    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        get_metrics,
    )


def measured(rows: DataFrame, **aggregates: Column) -> dict:
    """Compute global aggregates without the shuffle and second job that `agg` requires."""
    rows, get_metrics = observe_metrics(rows, **aggregates)
    rows.write.format("noop").mode("append").save()
    return get_metrics()
