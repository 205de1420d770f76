"""A small synthetic market dataset with far more edge cases than real data.

The data is skewed: one asset has over a third of the bars, and one bar is duplicated hundreds of
times. Some assets have a constant price, no closes, a single bar, or months of missing closes.
Weights include null, NaN, zero, negative and tied values. The label is correlated with the bar's
return, so models can learn it.
"""

import math
import random
from datetime import datetime, timezone

from barloom.schema import DAY, MEASURES, MINUTE, TEST_START

HOT = 1
BLIND_SPELL = 2
CONSTANT = 3
NO_CLOSE = 4
ONE_BAR = 5
NEWCOMER = 6
UNLISTED = 7
NEVER_TRADED = 8
LOW_PRICE_ASSET = 2**40
WEIGHTS = {
    HOT: 4.0,
    BLIND_SPELL: 2.5,
    LOW_PRICE_ASSET: 2.5,
    CONSTANT: math.nan,
    NO_CLOSE: 0.0,
    ONE_BAR: -1.0,
    NEWCOMER: 1.0,
    NEVER_TRADED: None,
}

_FIRST_DAY = TEST_START - 290 * DAY
_NUM_DAYS = 335
_INCREMENTAL_START = _FIRST_DAY + (_NUM_DAYS - 2) * DAY
_INVALID_VALUES = (None, math.nan, math.inf, -math.inf, 0.0, -1.0)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every market table, in random order."""
    rng = random.Random(seed)
    bars = _make_historical_bars(rng)
    feed = _make_feed_rows(rng, bars)
    template_row_ids = {row["row_id"] for row in feed if rng.random() < 0.9} - {7} | {
        6,
        -5,
        10**12,
    }
    tables = {
        "asset_details": [
            {"asset_id": key, "weight": weight, "asset_name": f' "Coin", {key} '}
            for key, weight in WEIGHTS.items()
        ],
        "minute_bars": bars + rng.sample(bars, 40) + [bars[100]] * 300,
        "supplemental_bars": _make_incremental_batch(rng, bars),
        "live_feed": feed + rng.sample(feed, 30) + feed[6:8] * 150,
        "prediction_template": [
            {"row_id": row_id, "target": rng.choice([0.0, None, math.nan])}
            for row_id in sorted(template_row_ids)
        ],
        "forecasts": _make_forecasts(rng, bars),
        "bar_csv_lines": _make_csv_lines(),
        "trade_ticks": _make_ticks(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_asset_bars(rng, asset_id, timestamps, price):
    bars = []
    for ts in timestamps:
        log_return = (
            0.0 if asset_id == CONSTANT or rng.random() < 0.08 else rng.gauss(0, 0.01)
        )
        open_price = price
        price = round(price * math.exp(log_return), 6)
        bar = {
            "asset_id": asset_id,
            "ts": ts,
            "trades": float(rng.randrange(9)),
            "open": open_price,
            "high": max(open_price, price) * (1 + abs(log_return) * rng.random()),
            "low": min(open_price, price) * (1 - abs(log_return) * rng.random()),
            "close": None if asset_id == NO_CLOSE else price,
            "volume": rng.choice([0.0, rng.uniform(0, 1e5), rng.uniform(0, 10)]),
            "vwap": (open_price + price) / 2,
            "target": (
                rng.choice([None, math.nan])
                if rng.random() < 0.1
                else round(rng.gauss(-log_return / 2, 0.003), 4)
            ),
        }
        if asset_id not in (CONSTANT, NO_CLOSE) and rng.random() < 0.02:
            bar[rng.choice(MEASURES[1:])] = rng.choice(_INVALID_VALUES)
        bars.append(bar)
    return bars


def _make_historical_bars(rng):
    def sample_timestamps(days, fraction):
        # Short sessions span midnight; a few longer sessions cover the label horizon.
        session_lengths = {day: 70 if day % 111 in (0, 1) else 3 for day in days}
        timestamps = [
            _FIRST_DAY + day * DAY + k * MINUTE
            for day, n in session_lengths.items()
            for k in range(-1, n - 1)
        ]
        return [ts for ts in timestamps if rng.random() < fraction]

    bars_with_gaps = _make_asset_bars(
        rng, BLIND_SPELL, sample_timestamps(range(_NUM_DAYS), 0.6), 30_000.0
    )
    for bar in bars_with_gaps[:3] + bars_with_gaps[10:250] + bars_with_gaps[560:760]:
        bar["close"] = None
    return [
        *_make_asset_bars(rng, HOT, sample_timestamps(range(_NUM_DAYS), 0.99), 100.0),
        *bars_with_gaps,
        *_make_asset_bars(
            rng, LOW_PRICE_ASSET, sample_timestamps(range(100, _NUM_DAYS), 0.6), 0.05
        ),
        *_make_asset_bars(
            rng, CONSTANT, sample_timestamps(range(0, _NUM_DAYS, 3), 0.5), 0.1
        ),
        *_make_asset_bars(rng, NO_CLOSE, sample_timestamps(range(_NUM_DAYS), 0.1), 5.0),
        *_make_asset_bars(rng, ONE_BAR, [_FIRST_DAY + 7 * DAY + 600 * MINUTE], 9.0),
        *_make_asset_bars(
            rng, NEWCOMER, sample_timestamps(range(295, _NUM_DAYS), 0.7), 2.0
        ),
        *_make_asset_bars(
            rng, UNLISTED, sample_timestamps(range(200, _NUM_DAYS), 0.3), 70.0
        ),
    ]


def _make_incremental_batch(rng, bars):
    def sample_timestamps(offset, count):
        return [
            _INCREMENTAL_START + k * MINUTE
            for k in range(offset, offset + count)
            if rng.random() < 0.9
        ]

    redelivered = [
        bar
        for bar in bars
        if bar["ts"] >= _INCREMENTAL_START + 9 * MINUTE
        and bar["asset_id"] in (HOT, BLIND_SPELL)
    ]
    restated = [
        bar | {"close": rng.choice([None, 99.0])} if rng.random() < 0.1 else bar
        for bar in redelivered
    ]
    rows = [
        *restated,
        *_make_asset_bars(
            rng, HOT, sample_timestamps(1_600, 60) + sample_timestamps(7_000, 60), 100.0
        ),
        *_make_asset_bars(
            rng,
            BLIND_SPELL,
            sample_timestamps(1_610, 60) + sample_timestamps(6_990, 60),
            30_000.0,
        ),
        *_make_asset_bars(rng, CONSTANT, sample_timestamps(1_600, 20), 0.1),
        *_make_asset_bars(rng, LOW_PRICE_ASSET, sample_timestamps(3_000, 40), 0.05),
        *_make_asset_bars(rng, NEVER_TRADED, sample_timestamps(7_010, 30), 1.0),
        *_make_asset_bars(rng, UNLISTED, sample_timestamps(3_500, 70), 70.0),
    ]
    return rows + rng.sample(rows, 10)


def _make_feed_rows(rng, bars):
    live_bars = [
        bar for bar in bars if bar["ts"] >= TEST_START - 2 * DAY and rng.random() < 0.97
    ]
    timestamps = sorted({bar["ts"] for bar in live_bars})
    # The middle third of the timestamps arrives as one oversized batch.
    third = len(timestamps) // 3
    batch_no_by_ts = {
        ts: 10 * (third if third <= i < 2 * third else i)
        for i, ts in enumerate(timestamps)
    }
    return [
        bar
        | {
            "row_id": i - (i % 50 == 1),
            "batch_no": batch_no_by_ts[bar["ts"]]
            + (rng.randrange(1, 200) if rng.random() < 0.05 else 0),
            "trades": None if i % 31 == 0 else int(bar["trades"]),
        }
        for i, bar in enumerate(live_bars)
    ]


def _make_forecasts(rng, bars):
    test_bars = [bar for bar in bars if bar["ts"] >= TEST_START] + [
        {"asset_id": 99, "ts": TEST_START, "target": None}
    ]
    predictors = {
        ("Run é", 0): lambda label: rng.gauss(label, 0.005),
        ("Run é", 1): lambda label: rng.choice(
            [rng.gauss(label, 0.01), *_INVALID_VALUES[:3]]
        ),
        ("run é", 0): lambda label: 1_000 + rng.gauss(-label, 0.01),
        ("run é ", 3): lambda label: 0.1,
        ("", 0): lambda label: None,
    }
    rows = [
        {
            "run_name": name,
            "fold": fold,
            "asset_id": bar["asset_id"],
            "ts": bar["ts"],
            "prediction": predict(bar["target"] or 0),
        }
        for (name, fold), predict in predictors.items()
        for bar in test_bars
        if rng.random() < 0.8
    ]
    return rows + rng.sample(rows, 50)


def _make_csv_lines():
    # Synthetic CSV lines, deliberately malformed for the tests.
    numbers = [
        ".5",
        "42.",
        "1E+3",
        "+7",
        "-0",
        "",
        "NaN",
        "-INF",
        "1e999",
        " 3\t",
        "+inf",
        "-nan",
        "infinity",
        ".",
        "1e",
    ]
    numbers += ["12d", "0x1F", "１２", "n/a", "1 2", "4 ", "5 ", "9" * 20_000 + "x"]
    lines = [f"{60 * i},1,1,2,3,4,{number},6,7,8" for i, number in enumerate(numbers)]
    lines += [
        "timestamp,Asset_ID",
        " timestamp,x\r",
        "Timestamp,a,b,c,d,e,f,g,h,i",
        "timestamp",
        "",
        " \t\r",
        None,
        ",,,,,,,,,",
    ]
    lines += [
        "6000,2,1,2,3,4,5,6,7",
        "6000,2,1,2,3,4,5,6,7,8,",
        "6001,2,x,2,3,4,5,6,7,8",
        "60000000000,2,1,2,3,4,5,6,7,8",
    ]
    lines += [
        "6000,-2,1,2,3,4,5,6,7,8",
        f"6000,{'9' * 18},1,2,3,4,5,6,7,8",
        f"6000,{'9' * 19},1,2,3,4,5,6,7,8",
    ]
    lines += ["6000,2,1,2,3,4,5,6,7,8"] * 20 + [
        " 06000 ,002,9,,9,9,9,9,9,9\r",
        "6000,2,1,2,3,4,5,6,7,oops",
    ]
    return [
        {
            "line_id": 3 * i,
            "file_name": f"bars-{i // 25}.csv",
            "line_no": i % 25 + 1,
            "line_text": line,
        }
        for i, line in enumerate(lines)
    ]


def _make_ticks(rng):
    rows = []
    for trade_id in rng.sample(range(10_000), 600):
        trade_ts = (
            TEST_START
            + rng.choice([0, 40 * DAY])
            + rng.choice([rng.randrange(-4, 4) * 30, rng.uniform(-300, 300)])
        )
        rows.append(
            {
                "trade_id": trade_id,
                "asset_id": rng.choice([HOT, HOT, LOW_PRICE_ASSET]),
                "traded_at": datetime.fromtimestamp(trade_ts, timezone.utc),
                "received_at": datetime.fromtimestamp(
                    trade_ts + rng.choice([1, 1, 1, 900, 90 * DAY]), timezone.utc
                ),
                "price": (
                    rng.choice(_INVALID_VALUES)
                    if rng.random() < 0.1
                    else rng.uniform(90, 110)
                ),
                "quantity": (
                    rng.choice(_INVALID_VALUES)
                    if rng.random() < 0.1
                    else rng.uniform(0, 5)
                ),
            }
        )
    return rows + [rows[0]] * 200 + rng.sample(rows, 30)
