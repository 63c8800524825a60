"""Default timestamps for the named queries, which never read the system clock."""

from datetime import datetime

PERIOD_START = datetime(2024, 3, 1)
RUN_TIME = datetime(2024, 3, 15)
HISTORY_START = datetime(2024, 2, 1)
# Models are trained on data before this cutoff and applied to the rest.
TRAINING_CUTOFF = datetime(2024, 3, 11)
INTAKE_RUN_TIMES = (datetime(2024, 3, 1), datetime(2024, 3, 7), datetime(2024, 3, 14))
# Loads before this cutoff are moved from staging to the cold table.
RETENTION_CUTOFF = datetime(2024, 3, 8)
