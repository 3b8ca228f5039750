"""Fixed rules of the greenhouse-gas products.

Everything site-specific (inlet heights, offsets, enabled variables, averaging
thresholds) arrives as tables; this module only holds the rules that the
analyzers and the product format themselves define.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Gas:
    """One measured gas: its raw column, the species codes that make it valid,
    and the minimum number of valid samples a published minute needs."""

    name: str
    raw: str
    species: tuple[float, ...]
    min_count: int

    @property
    def avg(self) -> str:
        return f"{self.name}_Avg"

    @property
    def sd(self) -> str:
        return f"{self.name}_SD"


# Species codes that validate each gas, and the one-minute sample gates.
GASES: tuple[Gas, ...] = (
    Gas("CO2", "CO2_dry", (2.0, 3.0), 30),
    Gas("CH4", "CH4_dry", (3.0,), 15),
    Gas("CO", "CO", (1.0, 4.0), 30),
)

# Numeric raw fields carried into the readings table.
READING_FIELDS: tuple[str, ...] = ("species", "CO2_dry", "CH4_dry", "CO", "H2O", "MPVPosition")

# Raw fields aligned by name across files (text form).
RAW_TEXT_FIELDS: tuple[str, ...] = (
    "DATE", "TIME", "species", "CO2_dry", "CH4_dry", "CO", "H2O", "MPVPosition",
    "CO2", "CH4", "ALARM_STATUS", "CavityPressure",
)

# Published product columns, in product order.
PRODUCT_COLUMNS: tuple[str, ...] = (
    "CO2_Avg", "CO2_SD", "CH4_Avg", "CH4_SD", "CO_Avg", "CO_SD", "Height", "MPVPosition",
)

# Columns counted by the daily missing-data reports.
REPORT_COLUMNS: tuple[str, ...] = ("CO2_Avg", "CH4_Avg", "CO_Avg", "MPVPosition")

# Text markers that mean "no value" in raw logs.
NULL_MARKERS: tuple[str, ...] = ("NAN", "null", "NULL")

# Numeric sentinels that mean "no value" in raw logs, and the one in stored products.
NULL_SENTINELS: tuple[float, ...] = (-9999.0, -99999.0)
STORED_SENTINEL = -9999.0

# Minutes per day: the expected count of one-minute rows in a daily report.
MINUTES_PER_DAY = 1440

# L1 resolutions in minutes, and the folder each one is exported to.
L1_RESOLUTIONS: tuple[int, ...] = (1, 5, 10, 30, 60)
L1_FOLDERS: dict[int, str] = {1: "1min", 5: "5min", 10: "10min", 30: "30min", 60: "Hora"}

# A raw file is one landing of a path; a line is one line of such a file.
FILE_KEY: tuple[str, ...] = ("file_path", "received_at")
LINE_KEY: tuple[str, ...] = ("file_path", "received_at", "line_no")

# Product file banner defaults.
DEFAULT_NETWORK = "Example Observatory Network"
DEFAULT_KIND = "Greenhouse Gas"
TOPIC = "gei"


def resolution_label(minutes: int) -> str:
    """Threshold and partition label of an averaging resolution, e.g. '5min'."""
    return f"{minutes}min"
