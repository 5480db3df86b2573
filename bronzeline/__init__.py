"""bronzeline: raw landing files of a telecom churn lake to clean, typed, date-partitioned tables.

The library is a set of DataFrame functions driven by table specs
(:mod:`bronzeline.specs`).  Column rules live in :mod:`bronzeline.functions`,
readers in :mod:`bronzeline.sources`, writers in :mod:`bronzeline.sinks`,
table transforms in :mod:`bronzeline.operators`, complete jobs over a landing
folder in :mod:`bronzeline.plans` and continuous ingestion in
:mod:`bronzeline.streaming`.
"""

__version__ = "0.1.0"
