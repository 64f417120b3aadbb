"""The named end-to-end jobs over the event, claims and renewals tables.

Each job is a function ``job(spark, data_dir[, seed])`` returning a DataFrame.
``jobs()`` lists them by name for the command line (``python -m tabulon``).
"""

from __future__ import annotations

from collections.abc import Callable
