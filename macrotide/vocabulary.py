"""Key columns, labels and codes shared across the warehouse."""

# Key columns for each grain. Economies are independent of each other, so every key starts with the economy ID.
ECONOMY_KEYS = ("economy_id",)
SERIES_KEYS = (*ECONOMY_KEYS, "series_id")
BATCH_KEYS = (*SERIES_KEYS, "ingested_at")
OBSERVATION_KEYS = (*SERIES_KEYS, "observation_date")
TARGET_KEYS = (*ECONOMY_KEYS, "provider", "series_id")
PROVIDER_OBSERVATION_KEYS = (*TARGET_KEYS, "observation_date")

STATISTICS = "statistics"
EQUITIES = "equities"
SHARE_INDEX = "GSPC"

# Accepted configuration values. Cadences are ordered from most to least frequent,
# and catalog lists are in order of precedence.
CADENCES = ("daily", "weekly", "monthly")
CATALOG_LISTS = ("series", "derived", "context")
PILLARS = ("growth", "inflation", "financial", "credit", "dollar")
FREQUENCIES = ("D", "W", "M", "Q")

# The states of each cycle. Seasons and phases are listed in their expected transition order.
CYCLES = {
    "season": ("spring", "summer", "autumn", "winter"),
    "phase": ("riskon", "leverage", "riskoff", "repair"),
    "stance": ("normal", "nochase", "reduce", "restore"),
}

VULNERABILITY_FLAGS = ("S1", "S2", "S3", "S4")
BREAKDOWN_FLAGS = ("T1", "T2", "T3", "T4")
RECOVERY_FLAGS = ("H1", "H2", "H3")
FLAGS = (*VULNERABILITY_FLAGS, *BREAKDOWN_FLAGS, *RECOVERY_FLAGS)

# Regime mart columns shown in the monitor. The five core indicators are also scored.
CORE_INDICATORS = ("ff12", "spr", "y1012", "baa12", "usd12")
INDICATORS = (
    *CORE_INDICATORS,
    "y2ff",
    "ffgap",
    "sloos",
    "sahm",
    "claims",
    "spxgap",
    "baa",
)


def flag_column(flag: str) -> str:
    """Return the column name for a flag, e.g. ``f_s1`` for ``S1``."""
    return f"f_{flag.lower()}"
