"""Business constants and the two arithmetic profiles of the summaries.

``UNIFIED`` (the default) applies one set of rules to both layers so that the
merged report does not depend on where trips are split between batch and
stream.  ``COMPAT`` reproduces the legacy store's arithmetic: counts equal
all trips of a group and totals are truncated to whole units after summing.
"""

from dataclasses import dataclass

# Licence codes of the four high-volume carriers and their brand names.
LICENCE_CARRIERS = [
    ("HV0002", "Juno"),
    ("HV0003", "Uber"),
    ("HV0004", "Via"),
    ("HV0005", "Lyft"),
]

# Labels of the five report measures, in the order the result page lists them.
REPORT_LABELS = [
    ("Congestion Surcharge", "avg_congestion_surcharge"),
    ("Tolls", "avg_tolls"),
    ("Price", "avg_price"),
    ("Trip Time (minutes)", "avg_trip_time_min"),
    ("Wait Time (minutes)", "avg_wait_time_min"),
]

# Time layouts accepted in landed CSV pages (Spark datetime patterns).
ISO_MILLIS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"
US_12H_PATTERN = "MM/dd/yyyy hh:mm:ss a"
SQL_SECONDS_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Text written for a missing carrier or zone in the legacy store's row keys.
NULL_TEXT = "null"


@dataclass(frozen=True)
class Profile:
    """Arithmetic of a route summary.

    count_all_rows: every ``<m>_count`` counts all trips of the group,
        not only those with the measure present.
    truncate_totals: totals are summed exactly, then truncated toward zero
        to whole units and stored as bigint.
    """

    name: str
    count_all_rows: bool
    truncate_totals: bool


UNIFIED = Profile("unified", count_all_rows=False, truncate_totals=False)
COMPAT = Profile("compat", count_all_rows=True, truncate_totals=True)
