"""Find a job function by name: ``<name>_job`` in one of the plan or streaming modules."""

from __future__ import annotations

import importlib

MODULES = (
    "ticketlake.plans.audits",
    "ticketlake.plans.backlog",
    "ticketlake.plans.deadlines",
    "ticketlake.plans.recurrence",
    "ticketlake.plans.durations",
    "ticketlake.plans.demand",
    "ticketlake.plans.lookups",
    "ticketlake.plans.feed",
    "ticketlake.plans.loads",
    "ticketlake.plans.pages",
    "ticketlake.streaming.jobs",
)


def job(name: str):
    for mod in MODULES:
        try:
            m = importlib.import_module(mod)
        except ModuleNotFoundError:
            continue
        fn = getattr(m, f"{name}_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)
