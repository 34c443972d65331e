"""Domain constants and channel scoring configuration."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass


def slugify(text: str) -> str:
    """Convert text to lowercase ASCII words joined by underscores, for use in a column name."""
    return "_".join(re.findall(r"[a-z0-9]+", text.lower()))


@dataclass(frozen=True)
class Channel:
    """A sales channel, with its name in each data source and its tracked competitor brands."""

    key: str
    retail_name: str
    consumer_name: str
    label: str
    brands: tuple[str, ...]

    @property
    def impact_columns(self) -> dict[str, str]:
        """Mapping of panel column name to competitor brand."""
        return {f"impact_{self.key}_{slugify(brand)}": brand for brand in self.brands}


# The five channels in tie-break order. Fields: key, name in sales and competitor data, name in
# consumer data, published label, and the competitor brands included in the channel's score.
CHANNELS = (
    Channel(
        "e_commerce",
        "E Commerce",
        "E-commerce",
        "E-commerce_Channel",
        ("Amazon Solimo", "Minute Maid", "Real Fruit Juice"),
    ),
    Channel(
        "general_trade",
        "General Trade",
        "General Trade",
        "General_Trade",
        ("Minute Maid", "Paper Boat"),
    ),
    Channel(
        "horeca",
        "HoReCa",
        "HoReCa",
        "HoReCa",
        ("B Natural", "Minute Maid", "Paper Boat"),
    ),
    Channel(
        "modern_trade",
        "Modern Trade",
        "Modern Trade",
        "Modern_Trade",
        ("B Natural", "Minute Maid"),
    ),
    Channel(
        "q_commerce",
        "Q Commerce",
        "Q-commerce",
        "Q_Commerce",
        ("Minute Maid", "Tropicana"),
    ),
)

# Maps each panel column to its age group value in the consumer data.
AGE_GROUPS = {
    "age_18_25": "18-25",
    "age_26_35": "26-35",
    "age_36_45": "36-45",
    "age_46_55": "46-55",
    "age_55_plus": "55+",
}

# Maps each panel column to its income bracket, ordered from lowest to highest quartile.
INCOME_BRACKETS = {
    "income_low": "Low",
    "income_lower_middle": "Lower Middle",
    "income_upper_middle": "Upper Middle",
    "income_high": "High",
}

HIGH_PRICE_SENSITIVITY = "High"
UNKNOWN_TIER = "unknown"
MAIN_MODEL = "channel_picker"
LABEL = "optimal_channel"
CITY_WEEK = ("week_start", "city_id")


@dataclass(frozen=True)
class ScoreWeights:
    """Signal weights for each scoring step."""

    # Affinity: how strongly a city's consumers prefer a channel.
    customer_share: float = 0.3
    purchase_frequency: float = 0.7
    # Market score: weighs affinity against competitor sentiment in the channel.
    affinity: float = 0.6
    sentiment: float = 0.4
    # Combined score: determines the optimal channel.
    market: float = 0.4
    demographic: float = 0.3
    sales: float = 0.3
    # Demographic score: the lower-middle bracket is excluded, and the weights do not sum to 1.
    demographic_terms: tuple[tuple[str, float], ...] = (
        ("income_low", 0.1),
        ("income_upper_middle", 0.2),
        ("income_high", 0.3),
        ("age_18_25", 0.2),
        ("age_26_35", 0.2),
        ("age_36_45", 0.1),
        ("age_46_55", 0.1),
        ("age_55_plus", 0.1),
    )


@dataclass(frozen=True)
class ScoringRules:
    """Settings for scoring channels and publishing the results. Pass a modified copy to override the defaults."""

    channels: tuple[Channel, ...] = CHANNELS
    weights: ScoreWeights = ScoreWeights()
    # Sales on this Sunday fall in a week that none of the weekly inputs covers.
    excluded_dates: tuple[dt.date, ...] = (dt.date(2023, 1, 1),)
    # Fail on duplicate city or market-factor join keys instead of fanning out panel rows.
    unique_keys: bool = False
    # Publish the panel uncompressed regardless of size.
    plain_csv: bool = False

    @property
    def keys(self) -> list[str]:
        return [channel.key for channel in self.channels]

    @property
    def labels(self) -> list[str]:
        return [channel.label for channel in self.channels]

    @property
    def retail_names(self) -> list[str]:
        return [channel.retail_name for channel in self.channels]

    @property
    def consumer_names(self) -> list[str]:
        return [channel.consumer_name for channel in self.channels]

    @property
    def impact_columns(self) -> list[str]:
        return [
            column for channel in self.channels for column in channel.impact_columns
        ]

    def columns(self, prefix: str) -> list[str]:
        """Return one column name per channel, such as ``sales_horeca`` for the prefix ``sales``."""
        return [f"{prefix}_{key}" for key in self.keys]


DEFAULT_RULES = ScoringRules()
