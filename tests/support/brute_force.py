"""In-memory, row-by-row reference implementations of the recursive indicators and linear models."""

import numpy as np
import pandas as pd

TEST_START = int(pd.Timestamp("2021-06-13", tz="UTC").timestamp())


def apply_per_asset(bars: pd.DataFrame, inputs: list[str], **functions) -> pd.DataFrame:
    """Compute one column per function over each asset's time-ordered inputs; bars with a null input get null."""
    bars = bars.sort_values("ts", ignore_index=True)
    result = bars[["asset_id", "ts"]].assign(**dict.fromkeys(functions, np.nan))
    for _, series in bars.dropna(subset=inputs).groupby("asset_id"):
        for name, function in functions.items():
            result.loc[series.index, name] = function(
                *(series[column].to_numpy() for column in inputs)
            )
    return result


def _apply_per_horizon(bars, prefix, function):
    return apply_per_asset(
        bars,
        ["close"],
        **{f"{prefix}_{n}": lambda x, n=n: function(x, n) for n in (5, 15, 60)},
    )


def _exponential_average(values, start, period, alpha=None):
    alpha = alpha or 2 / (period + 1)
    averages = np.full(len(values), np.nan)
    for i in range(start + period - 1, len(values)):
        if i == start + period - 1:
            seed = values[start : i + 1]
            averages[i] = seed[0] + (seed - seed[0]).mean()
        else:
            averages[i] = averages[i - 1] + alpha * (values[i] - averages[i - 1])
    return averages


def ema(bars):
    return apply_per_asset(
        bars, ["close"], ema_30=lambda x: _exponential_average(x, 0, 30)
    )


def ewm_mean(bars):
    return _apply_per_horizon(
        bars,
        "ewm_mean",
        lambda x, n: pd.Series(x).ewm(span=n, min_periods=n).mean().to_numpy(),
    )


def dema(bars):
    return _apply_per_horizon(
        bars,
        "dema",
        lambda x, n: 2 * _exponential_average(x, 0, n)
        - _exponential_average(_exponential_average(x, 0, n), n - 1, n),
    )


def kama(bars):
    def compute_kama(x, n):
        averages = np.full(len(x), np.nan)
        for i in range(n, len(x)):
            volatility = np.abs(np.diff(x[i - n : i + 1])).sum()
            efficiency_ratio = abs(x[i] - x[i - n]) / volatility if volatility else 1
            previous = x[n - 1] if i == n else averages[i - 1]
            averages[i] = previous + (
                efficiency_ratio * (2 / 3 - 2 / 31) + 2 / 31
            ) ** 2 * (x[i] - previous)
        return averages

    return _apply_per_horizon(bars, "kama", compute_kama)


def rsi_backfilled(bars):
    def compute_rsi(x):
        change = np.diff(x, prepend=x[0])
        gains = np.maximum(change, 0)
        losses = np.maximum(-change, 0)
        avg_gain = gains[1:7].sum() / 5
        avg_loss = losses[1:7].sum() / 5
        values = []
        for i in range(len(x)):
            if i >= 5:
                avg_gain = (avg_gain * 4 + gains[i]) / 5
                avg_loss = (avg_loss * 4 + losses[i]) / 5
            values.append(
                100 * avg_gain / (avg_gain + avg_loss)
                if avg_gain + avg_loss
                else np.nan
            )
        return values

    return apply_per_asset(bars, ["close"], rsi_5=compute_rsi)


def macd(bars):
    def compute_macd(x):
        return _exponential_average(x, 14, 12) - _exponential_average(x, 0, 26)

    result = apply_per_asset(
        bars,
        ["close"],
        macd=compute_macd,
        macd_signal=lambda x: _exponential_average(compute_macd(x), 25, 9),
    )
    result["macd"] = result.macd.where(result.macd_signal.notna())
    return result.assign(macd_hist=result.macd - result.macd_signal)


def adx(bars):
    def compute_adx(high, low, close):
        values = np.full(len(close), np.nan)
        sums = np.zeros(3)
        current_adx = 0.0
        for i in range(1, len(close)):
            up = high[i] - high[i - 1]
            down = low[i - 1] - low[i]
            true_range = max(
                high[i] - low[i],
                abs(high[i] - close[i - 1]),
                abs(low[i] - close[i - 1]),
            )
            increments = [
                up if up > max(down, 0) else 0,
                down if down > max(up, 0) else 0,
                true_range,
            ]
            sums = sums + increments if i < 14 else sums - sums / 14 + increments
            plus_dm, minus_dm, smoothed_true_range = sums
            if i >= 14 and smoothed_true_range and plus_dm + minus_dm:
                dx = 100 * abs(plus_dm - minus_dm) / (plus_dm + minus_dm)
                current_adx = (
                    current_adx + dx / 14 if i <= 27 else (current_adx * 13 + dx) / 14
                )
            if i >= 27:
                values[i] = current_adx
        return values

    return apply_per_asset(bars, ["high", "low", "close"], adx=compute_adx)


def weighted_correlation(x, y, weights=None) -> float:
    """Return the Pearson correlation over non-null rows with a positive weight, or NaN if x or y is constant."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    weights = np.ones(len(x)) if weights is None else np.asarray(weights, dtype=float)
    is_valid = ~np.isnan(x + y) & (weights > 0)
    if not is_valid.any() or not np.ptp(x[is_valid]) or not np.ptp(y[is_valid]):
        return np.nan
    (var_x, cov_xy), (_, var_y) = np.cov(
        x[is_valid], y[is_valid], aweights=weights[is_valid], ddof=0
    )
    return cov_xy / np.sqrt(var_x * var_y)


def with_score(df: pd.DataFrame, weighted: bool = True) -> pd.DataFrame:
    """Add a score column with the correlation between prediction and target."""
    return df.assign(
        score=weighted_correlation(
            df.prediction, df.target, df.weight if weighted else None
        )
    )


def _has_variance(values: pd.Series) -> bool:
    return values.std(ddof=0) > 1e-12 * abs(values.mean())


def instantaneous_trendline(prices) -> np.ndarray:
    """Compute the instantaneous trendline bar by bar in real arithmetic, assuming a constant prior price."""
    price_offsets = [price - prices[0] for price in prices]
    smooth = []
    detrender = []
    in_phase = []
    quadrature = []
    averages = []
    trendline = []
    i2 = q2 = real = imaginary = period = smooth_period = 0.0

    def lag(values, offset):
        return values[-1 - offset] if offset < len(values) else 0.0

    def weighted_average(values):
        return (
            4 * lag(values, 0)
            + 3 * lag(values, 1)
            + 2 * lag(values, 2)
            + lag(values, 3)
        ) / 10

    def hilbert_transform(values):
        filtered = 0.0962 * (lag(values, 0) - lag(values, 6)) + 0.5769 * (
            lag(values, 2) - lag(values, 4)
        )
        return filtered * (0.075 * period + 0.54)

    for i in range(len(price_offsets)):
        smooth.append(weighted_average(price_offsets[max(i - 3, 0) : i + 1]))
        detrender.append(hilbert_transform(smooth))
        quadrature.append(hilbert_transform(detrender))
        in_phase.append(lag(detrender, 3))
        prev_i2, prev_q2 = i2, q2
        i2 = 0.2 * (in_phase[-1] - hilbert_transform(quadrature)) + 0.8 * i2
        q2 = 0.2 * (quadrature[-1] + hilbert_transform(in_phase)) + 0.8 * q2
        real = 0.2 * (i2 * prev_i2 + q2 * prev_q2) + 0.8 * real
        imaginary = 0.2 * (i2 * prev_q2 - q2 * prev_i2) + 0.8 * imaginary
        measured_period = (
            2 * np.pi / np.arctan(imaginary / real) if real and imaginary else period
        )
        measured_period = min(
            max(min(max(measured_period, 0.67 * period), 1.5 * period), 6), 50
        )
        period = 0.2 * measured_period + 0.8 * period
        smooth_period = 0.33 * period + 0.67 * smooth_period
        window_size = min(max(int(smooth_period + 0.5), 1), i + 1)
        averages.append(sum(price_offsets[i + 1 - window_size : i + 1]) / window_size)
        trendline.append(prices[0] + weighted_average(averages) if i >= 63 else np.nan)
    return np.array(trendline)


def fit_predict_linear(
    train_df: pd.DataFrame, test_df: pd.DataFrame, inputs, penalty: float
) -> pd.DataFrame:
    """Fit ridge regression on the full mean-imputed, standardized design matrix and add predictions to test_df."""
    feature_cols = [
        name
        for name in inputs
        if _has_variance(train_df[name].fillna(train_df[name].mean()))
    ]
    means = train_df[feature_cols].mean()
    scales = train_df[feature_cols].fillna(means).std(ddof=0)
    design_matrix = np.vstack(
        [
            ((train_df[feature_cols] - means) / scales).fillna(0),
            np.sqrt(penalty) * np.eye(len(feature_cols)),
        ]
    )
    labels = np.concatenate(
        [train_df.target - train_df.target.mean(), np.zeros(len(feature_cols))]
    )
    coefficients = np.linalg.lstsq(design_matrix, labels)[0]
    return test_df.assign(
        prediction=train_df.target.mean()
        + ((test_df[feature_cols] - means) / scales * coefficients).sum(axis=1)
    )
