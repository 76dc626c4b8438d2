"""Business constants. Every operator takes these as keyword parameters with these defaults."""

from __future__ import annotations

# Exchange rates, IDR per CNY: the costing rate and the rate used by the cost-variance report.
FX_IDR_PER_CNY = 2650.0
VARIANCE_FX_IDR_PER_CNY = 2450.0

# Daily-cap quota tokens and their GB per day, in rising order.
DAILY_TIERS_GB = {"500": 0.5, "800": 0.8, "1": 1.0, "15": 1.5, "2": 2.0, "3": 3.0, "5": 5.0}

# Fixed-size quota tokens offered in the product grid.
FIXED_QUOTAS = ["1GB", "2GB", "3GB", "5GB", "7GB", "8GB", "10GB", "15GB", "20GB", "30GB", "40GB", "50GB"]

# Every quota the price book covers: daily tiers, fixed sizes, then unlimited.
GRID_QUOTAS = list(DAILY_TIERS_GB) + FIXED_QUOTAS + ["UNL"]

# Extra quota token for premium destinations (codes ending in MAX).
PREMIUM_EXTRA_QUOTAS = ["10"]
GRID_DAYS = list(range(1, 31))

# Commission rate by (sales channel, product type); None matches any product type.
COMMISSIONS = [
    ("Shopee Store", "eSIM", 0.09),
    ("Shopee Store", "Simcard", 0.09),
    ("TikTok Tokopedia Store", "eSIM", 0.08),
    ("TikTok Tokopedia Store", "Simcard", 0.12),
    ("Shopify Store", "eSIM", 0.0),
    ("Shopify Store", "Simcard", 0.0),
]

# SKU prefix rewrites applied to order SKUs, in order.
ORDER_SKU_RULES = [
    (r"^TU-GK-", "GK-"),
    (r"^GM-GK-", "GK-"),
    (r"^MM-GK-", "GK-"),
]

# SKU rewrites applied to marketplace settlement SKUs, in order.
MARKETPLACE_SKU_RULES = ORDER_SKU_RULES + [
    (r"^GK-SEA4-", "GK-SEA5-"),
    (r"^GK-SEA6-", "GK-SEA5-"),
    (r"^GK-JPN-", "GK-JPNPLUS-"),
    (r"^WG-SAU-", "GK-SAU-"),
    (r"^WG-SGMY-", "GK-SGMY-"),
    (r"^WG-JPN-", "GK-JPNPLUS-"),
    (r"^WG-JPNM-", "GK-JPNPLUS-"),
    (r"^WG-SEA5-", "GK-SEA5-"),
    (r"^WG-DTAC-", "GK-THA-"),
    (r"^SM-USA-", "GK-USA-"),
    (r"^GM-", "GK-"),
]

# Orders are kept only for SIM ids with this prefix (89 is the telecom industry prefix of every SIM id).
SIM_ID_PREFIX = "89"

# Order SKUs are kept only with one of these prefixes.
VALID_ORDER_SKU_PREFIXES = ["GK-", "GM-GK-", "TU-GK", "MM-GK", "WG-", "SM-"]

# Usage-ratio caps by fact plan type.
RATIO_CAPS = {"fixed": 1.0, "daily": 2.0, "unlimited": 3.0}

# Low-use thresholds of the utilisation summary: fixed plans, every other type.
LOW_USE_FIXED = 0.9
LOW_USE_OTHER = 0.6

# Utilisation model.
SHRINK_SIMS = 25          # package sample size at which its own percentiles get full weight
MIN_SAMPLE_EXACT = 15     # SIMs needed before an exact SKU score is trusted
NEAREST_MAX_DAYS = 5      # largest duration gap for a nearest-duration score
CONFIDENCE = {"EXACT": 1.0, "REGION": 0.8, "GLOBAL": 0.6, "NEAREST": 0.4, "CURVE": 0.2}
DEFAULT_GB_PER_ACTIVE_DAY = 1.35
# Daily-plan prior base by tier token.
DAILY_PRIOR_BASE = {"500": 0.55, "800": 0.52, "1": 0.50, "15": 0.48, "2": 0.46, "3": 0.44, "5": 0.40}

# Pricing.
PRICE_STEP = 10000.0      # R(x) = x - (x mod PRICE_STEP) + PRICE_ENDING
PRICE_ENDING = 9000.0
DEVICE_CNY_SIM = 2.72
DEVICE_CNY_ESIM = 2.92
DEFAULT_SCORE = 0.4
DEFAULT_RATE = 3.0
PREMIUM_CODES_EXCLUDED_FROM_RATES = ["NRLMAX"]
UNLIMITED_COST_GB = 10.0
MARGIN_FLOOR_RATIO = 0.75
PREMIUM_MARKUP = 1.35
PREMIUM_EXCLUSIVE_MARKUP = 1.5
PREMIUM_MIN_MARKUP = 1.1

# Margin classes.
GOOD_MARGIN = 0.30
