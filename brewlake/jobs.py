"""Catalogue of the named jobs, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from brewlake.plans import daily, gold, history_reports, landing_reports, silver, snapshot_reports

_MODULES = (history_reports, snapshot_reports, landing_reports, silver, gold, daily)


def catalogue() -> dict:
    """Public job functions by name: every function of the plan modules whose
    first two parameters are ``spark`` and ``data_dir``."""
    import inspect

    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs
