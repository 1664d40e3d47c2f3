"""NumPy kernels that run inside Spark tasks, where each fit is one model on one series.

The surrounding steps (joining series to candidates, scoring, ranking, stepwise search, averaging)
are Spark plans in :mod:`panelcast.models`. The kernels are vectorized over the rows of an Arrow
batch, so Python interpreter overhead is paid once per batch rather than once per fit.
"""
