"""Regular expressions that map English phrases in analyst questions to semantic model names.

Within each mapping the first match takes precedence, so more specific patterns come first.
"""

from wattshed.functions.energy import GRID_STATUSES
from wattshed.semantic.model import GRAINS

MEASURE_PATTERNS = {
    "renewable_share_pct": r"renewables? (?:energy )?(?:share|percentage)|(?:share|percentage) of renewables?",
    "generation_load_delta_mwh": r"generation minus load|(?:generation load )?(?:balance|delta)",
    "avg_wind_speed": r"wind speeds?",
    "avg_solar_radiation": r"(?:solar )?(?:radiation|irradiance)|sunshine",
    "avg_temperature": r"temperatures?",
    "wind_offshore_mwh": r"(?:from )?(?:offshore wind|wind offshore|offshore)",
    "wind_onshore_mwh": r"(?:from )?(?:onshore wind|wind onshore|onshore)",
    # "wind" alone is ambiguous: it could also mean wind speed.
    "wind_mwh": r"(?:from |(?<=mwh of ))wind|wind(?= (?:power|energy|output|production|generation|was generated))",
    "solar_mwh": r"(?:from )?(?:solar|photovoltaics?|pv)",
    "lignite_mwh": r"(?:from )?(?:lignite|brown coal)",
    "gas_mwh": r"(?:from )?(?:natural )?gas",
    "conventional_mwh": r"(?:from )?(?:conventional|non renewables?)",
    "renewable_mwh": r"(?:from )?(?:renewables?|green)",
    "total_load_mwh": r"load|demand|consumption|consumed",
}

# These mean total generation, unless a source is named as in "solar generation".
GENERATION_PATTERN = r"generation|generated|production|produced|output"

HOUR_COUNT_PATTERN = r"how many(?! mwh)|number of"
UNIT_PATTERN = r"(?:how many )?mwh"
STATUS_PATTERN = (
    rf"(?:when (?:the grid|it) (?:was|is) )?(?:{'|'.join(GRID_STATUSES).lower()})"
)

AGGREGATE_PATTERNS = {"avg": r"average|mean|avg|typical", "sum": r"total|sum|how much"}
EXTREME_PATTERNS = {
    "max": r"highest|maximum|max|peak|most|largest|strongest",
    "min": r"lowest|minimum|min|least|fewest|smallest|weakest",
}
# Min/max terms that refer to a single hour even in a ranking: "peak load" ranks days by hourly max, not total.
HOURLY_EXTREME_PATTERN = r"peak|maximum|max|minimum|min"

BREAKDOWN_PATTERNS = {
    **{grain: rf"(?:per|by|each|every) {grain}" for grain in GRAINS},
    "grid_status": r"(?:per|by|each|every) (?:grid )?status|status distribution",
}
TREND_PATTERN = r"trends?|over time"

# Context-dependent words: "hourly" is valid only with avg, min or max, and choice words only in a ranking.
HOURLY_PATTERN = r"hourly"
CHOICE_PATTERN = r"which|what(?= (?:hours?|sources?|(?:grid )?status)\b)"

# Stop words, which carry no meaning of their own in a question.
STOP_WORD_PATTERN = (
    "a|an|the|what|was|were|is|are|s|had|has|have|did|saw|show|give|tell|me|us|we|our|"
    "there|of|in|on|for|during|at|with|so far|ever|overall|hours?|grid|status|"
    "energy|power|electricity|sources?|across|all|please"
)
