"""Maximum likelihood fits to a count per distinct value, run inside a task.

Executors receive this module with the task, so it imports nothing from the rest of the library.
"""

import numpy as np
import pandas as pd

MIXTURE_ITERATIONS = 30
MIN_LOG_STDDEV = 0.1

# The duration in hours at which each component starts: two days, and thirty.
INITIAL_COMPONENT_HOURS = {"short": 48, "long": 720}

_SHAPE_RANGE = (1e-6, 1e9)
_BISECTION_ITERATIONS = 80


def weibull(counts: pd.DataFrame) -> pd.DataFrame:
    """Fit one ``year``'s numbers of ``completed`` and ``censored`` times, by length in ``days``.

    For a given shape the best scale has a closed form. The slope of the likelihood that remains
    falls steadily with the shape, so bisection finds its zero.
    """
    completed = counts["completed"].to_numpy(float)
    observed = completed + counts["censored"].to_numpy(float)
    longest = counts["days"].max()
    logs = np.log(counts["days"].to_numpy(float) / longest)

    shape = scale = None
    if np.count_nonzero(completed) >= 2:
        completed_mean = np.average(logs, weights=completed)
        low, high = _SHAPE_RANGE
        for _ in range(_BISECTION_ITERATIONS):
            shape = np.sqrt(low * high)
            exposure = observed * np.exp(shape * logs)
            slope = 1 / shape + completed_mean - np.average(logs, weights=exposure)
            low, high = (shape, high) if slope > 0 else (low, shape)
        scale = longest * (exposure.sum() / completed.sum()) ** (1 / shape)

    totals = counts.groupby("year", as_index=False)[["completed", "censored"]].sum()
    return totals.assign(shape=shape, scale_days=scale)


def lognormal_mixture(counts: pd.DataFrame) -> pd.DataFrame:
    """Fit two normal components to ``log_hours`` by expectation maximisation.

    Memberships stay logarithms, so a component far from every duration keeps a defined mean.
    """
    values = counts["log_hours"].to_numpy()[:, None]
    log_shares = np.log(counts["count"].to_numpy() / counts["count"].sum())[:, None]
    mean = np.log(list(INITIAL_COMPONENT_HOURS.values()))
    deviation = np.ones(2)
    log_weight = np.log([0.5, 0.5])

    for _ in range(MIXTURE_ITERATIONS):
        joint = log_weight - np.log(deviation) - ((values - mean) / deviation) ** 2 / 2
        membership = (
            joint - np.logaddexp.reduce(joint, axis=1, keepdims=True) + log_shares
        )
        log_weight = np.logaddexp.reduce(membership, axis=0)
        within = np.exp(membership - log_weight)
        mean = (within * values).sum(axis=0)
        variance = (within * (values - mean) ** 2).sum(axis=0)
        deviation = np.maximum(np.sqrt(variance), MIN_LOG_STDDEV)

    return pd.DataFrame(
        {
            "component": list(INITIAL_COMPONENT_HOURS),
            "weight": np.exp(log_weight),
            "log_mean": mean,
            "log_deviation": deviation,
        }
    )
