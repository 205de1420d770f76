"""Column names for each feature set, and the model input lists."""

from collections.abc import Collection

from barloom.schema import HORIZONS, MEASURES, WEIGHT


def _expand_horizons(*patterns: str) -> tuple[str, ...]:
    return tuple(pattern.format(n) for pattern in patterns for n in HORIZONS)


# Rank column -> source column, which is ranked across assets within each minute.
WINDOW_RANK_SOURCES = {
    f"{name}_rank": name
    for name in ("close_div_ma_15", "volume_div_ma_15", *_expand_horizons("rsi_{}"))
}
MARKET_RANK_SOURCES = {"close_diff1_rank": "log_return_15"}
VOLATILITY_RANK_SOURCES = {f"rv_{n}_rank": f"realized_volatility_{n}" for n in HORIZONS}

MARKET_TERM_COLUMNS = (
    "w_log_return_15",
    "market_return_causal",
    "raw_market_return_causal",
    "market_return_causal_square",
    "beta_causal",
)

SHADOW_COLUMNS = ("upper_shadow", "lower_shadow")
RATIO_COLUMNS = ("high_low_div", "open_close_div", "hlco_ratio")
WINDOW_COLUMNS = (
    *_expand_horizons("moving_std_{}", "rsi_{}", "close_div_ma_{}", "volume_div_ma_{}"),
    *WINDOW_RANK_SOURCES,
)
TREND_COLUMNS = ("macd", "macd_signal", "macd_hist", "adx")
MARKET_COLUMNS = (
    *_expand_horizons("log_return_{}"),
    *MARKET_TERM_COLUMNS,
    *MARKET_RANK_SOURCES,
)
VOLATILITY_COLUMNS = (
    "log_return_1",
    *_expand_horizons("realized_volatility_{}"),
    *VOLATILITY_RANK_SOURCES,
)
MOVING_AVERAGE_COLUMNS = _expand_horizons(
    "moving_average_{}", "volume_moving_average_{}"
)
BASELINE_COLUMNS = ("vwap_return_5", "abs_vwap_return_1", *SHADOW_COLUMNS)

COLUMNS_BY_FEATURE_SET = {
    "shadow": SHADOW_COLUMNS,
    "ratio": RATIO_COLUMNS,
    "window": WINDOW_COLUMNS,
    "trend": TREND_COLUMNS,
    "market": MARKET_COLUMNS,
    "volatility": VOLATILITY_COLUMNS,
}

MODEL_INPUTS = (
    *MEASURES,
    WEIGHT,
    *SHADOW_COLUMNS,
    *RATIO_COLUMNS,
    *WINDOW_COLUMNS,
    *MARKET_COLUMNS,
    *VOLATILITY_COLUMNS,
    *MOVING_AVERAGE_COLUMNS,
)


def _exclude_columns(inputs: tuple[str, ...], *excluded: str) -> tuple[str, ...]:
    return tuple(name for name in inputs if name not in excluded)


# Reduced input lists for the per-asset models: one without market terms, one with single-asset features only.
RANKED_INPUTS = _exclude_columns(
    MODEL_INPUTS,
    WEIGHT,
    *MARKET_TERM_COLUMNS,
    *MARKET_RANK_SOURCES,
    *VOLATILITY_RANK_SOURCES,
)
SINGLE_ASSET_INPUTS = _exclude_columns(
    RANKED_INPUTS, *RATIO_COLUMNS, *WINDOW_RANK_SOURCES
)
INPUT_PRESETS = (SINGLE_ASSET_INPUTS, RANKED_INPUTS, MODEL_INPUTS)


def get_required_feature_sets(inputs: Collection[str]) -> list[str]:
    """Return the built-in feature sets, excluding the base set, that contain any of the input columns."""
    return [
        name
        for name, set_columns in COLUMNS_BY_FEATURE_SET.items()
        if not set(set_columns).isdisjoint(inputs)
    ]
