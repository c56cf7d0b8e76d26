"""Default parameters of the jobs, fixed so that repeated runs give identical output."""

# Load time stamped on every loaded row.
AS_OF = "2026-08-01 00:00:00"
# Key range (lo, hi] for key-range scopes and slices.
KEY_LO = 100000000000100
KEY_HI = 100000000000600
# Closed receipt-time window for time-window scopes.
TIME_LO = "2026-03-01 00:00:00"
TIME_HI = "2026-03-31 23:59:59.999999"
# The tax-totals load is routine 7 of the run ledger.
ROUTINE = 7
# Execution modes: 1 incremental, 2 interval, 3 historical, 4 list; others are unknown.
KEY_RANGE_MODES = (1, 2, 3)
INCREMENTAL, INTERVAL, HISTORICAL = KEY_RANGE_MODES
LIST_MODE = 4
ALL_MODES = (0, 1, 2, 3, 4, 5)
