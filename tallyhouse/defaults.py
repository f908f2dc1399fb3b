"""Default run date for entry points.

The library never reads the system clock, so every run is reproducible.
"""

from datetime import date

RUN_DATE = date(2025, 4, 1)
