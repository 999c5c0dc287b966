"""Tank domain constants: signals, quality codes and phases."""

# Maps each signal to its column in the readings table, in fetch order.
SIGNAL_COLUMNS = {
    "temperature": "temperature",
    "level": "level_pct",
    "pump": "pump",
    "density": "density",
    "kilos": "kilos",
    "gcas": "gcas",
}

# Signals that must be numeric. Only some tanks measure their discharge pump's output.
NUMERIC_COLUMNS = {
    "level": "level_pct",
    "temperature": "temperature",
    "density": "density",
    "kilos": "kilos",
    "pump": "pump",
    "discharge": "discharge",
}

# Continuous measurements whose gaps can be interpolated.
MEASURES = ("level_pct", "temperature", "density", "kilos", "discharge")

# Historian quality codes; 1 and 2 mean uncertain.
GOOD_QUALITY = 3
BAD_QUALITY = 0

# Valid range of a level gauge, in percent.
EMPTY_LEVEL = 0
FULL_LEVEL = 100

# Tank phases: unloading a delivery into the tank while the unload pump runs, otherwise discharging.
UNLOADING = "Unloading"
DISCHARGE = "Discharge"

KG_PER_TONNE = 1000

# Tanks are sampled every two minutes.
READING_INTERVAL_MS = 120_000
