"""A small set of input tables covering edge cases that jobs tend to get wrong.

All of the data is synthetic, including the malformed files and payloads.
"""

import json
import math
from datetime import date, datetime, timedelta
from itertools import count

import numpy as np

from tests.helpers import make_bar

BENCHMARK = "MKTALL.QX"
TOO_LONG_TICKER = "L" * 21
MAX_LENGTH_MULTIBYTE_TICKER = "\U0001d538" * 20
LOOKALIKE_TICKERS = [
    "AAA",
    "AAA ",
    "aaa",
    "ÀAA",
    "ＡAA",
    MAX_LENGTH_MULTIBYTE_TICKER,
    "",
]
PEERS = [f"PEER{i}" for i in range(5)]

_DAYS = [date(2025, 3, 3) + timedelta(days=offset) for offset in range(485)]
WEEKDAYS = [day for day in _DAYS if day.weekday() < 5]
STORED_DAYS = [day for day in WEEKDAYS if day <= date(2026, 5, 29)]
RECENT_DAYS = WEEKDAYS[-45:]
JUNE = datetime(2026, 6, 1)


def awkward_tables():
    rng = np.random.default_rng(7)
    prices = _stock_prices(rng)
    return {
        "stock_prices": prices,
        "listings": _listings(),
        "trading_days": _trading_days(),
        "corporate_actions": _corporate_actions(),
        "ticker_changes": _ticker_changes(),
        "vendor_files": _vendor_files(rng, prices),
        "record_batches": _record_batches(rng),
        **_runs(rng),
    }


def _random_walk(rng, length, start=50.0):
    return np.round(start * np.cumprod(1 + rng.normal(0, 0.02, length)), 5).tolist()


def _stock_prices(rng):
    length = len(STORED_DAYS)
    market_returns, sector_returns = rng.normal(0, 0.01, (2, length))

    def simulate_closes(factor_returns, noise_std):
        return (
            80 * np.cumprod(1 + factor_returns + rng.normal(0, noise_std, length))
        ).tolist()

    closes = {
        BENCHMARK: simulate_closes(market_returns, 0.0),
        **{
            ticker: simulate_closes(market_returns, 0.015)
            for ticker in LOOKALIKE_TICKERS
        },
        **{
            ticker: simulate_closes(market_returns + sector_returns, 0.004)
            for ticker in PEERS
        },
        **{
            f"SHORT{row_count}": _random_walk(rng, row_count)
            for row_count in (1, 2, 3, 13, 14, 15)
        },
        "FLAT": [0.1] * length,
        "RISING": [float(price) for price in range(10, 150)],
        "WAKES": [7.0] * 70 + _random_walk(rng, 90, 7.0) + [6.5] * 70,
        "ZEROS": [10, 0, 0, 0, 0, 0, 5, 10, -3, -3, 4] * 4,
        "EXTREME": [0.0001, 99999999.9999, 5.0] + _random_walk(rng, 40),
        "NO_CLOSE": [None] * 5,
        "UNLISTED": _random_walk(rng, 100),
    }
    closes["PEER0"][200] *= 10
    closes["PEER1"][250:] = [close / 2 for close in closes["PEER1"][250:]]
    closes["PEER2"][-1] *= 1.2

    rows, ids = [], count(5, 3)
    for ticker, series in closes.items():
        for day, close in zip(STORED_DAYS[-len(series) :], series):
            row = make_bar(
                day, ticker, close, id=next(ids), ingested_at=datetime(2026, 5, 30)
            )
            if close:
                row.update(high=min(close * 1.01, 99999999.9999), low=close * 0.99)
            if ticker in LOOKALIKE_TICKERS and rng.random() < 0.08:
                continue
            if ticker in LOOKALIKE_TICKERS and rng.random() < 0.2:
                row.update(rng.choice(_STORED_ROW_DEFECTS))
            rows.append(row)
    return [
        *rows,
        make_bar(date(2026, 1, 3), "AAA", 70.0, id=1),
        make_bar(date(2024, 2, 29), "aaa", id=2),
    ]


_STORED_ROW_DEFECTS = [
    *({name: None} for name in ("open", "high", "low", "close", "adj_close", "volume")),
    {"ingested_at": None},
    {"ingested_at": datetime(2026, 6, 16)},
    {"ingested_at": datetime(2026, 6, 16, 0, 0, 0, 1)},
    {"volume": 2**63 - 1},
    {"volume": -5},
    {"volume": 0},
    {"high": 1.0, "low": 2.0},
    {"open": -1.0},
    {"adj_close": 0.0},
]


def _listings():
    stored_tickers = [
        BENCHMARK,
        *LOOKALIKE_TICKERS,
        "SHORT1",
        "SHORT13",
        "SHORT14",
        "ZEROS",
        "EXTREME",
        "NO_CLOSE",
    ]
    vendor_only_tickers = [
        *_MALFORMED_BODIES,
        "NEW",
        "NO_FILE",
        "FAILED",
        "QUOTED",
        TOO_LONG_TICKER,
    ]
    return [
        *(
            (ticker, "Ünïcode Ltd", "QX", "energy", 2**62)
            for ticker in stored_tickers + vendor_only_tickers
        ),
        *((ticker, None, "QY", "all", 1000 + i) for i, ticker in enumerate(PEERS)),
        ("FLAT", "Flat", None, None, None),
        ("RISING", "Rising", "NOWHERE", "unknown", 0),
        ("WAKES", "Wakes", "QX", "Energy", 5, None, date(2026, 6, 3)),
        ("SHORT15", "Gone", "QX", "energy", -5, None, date(2020, 1, 1)),
    ]


def _trading_days():
    open_days = [day for day in WEEKDAYS if day.day != 13]
    rows = [("QX", day) for day in open_days] + [
        ("QY", day) for day in WEEKDAYS[30:-40]
    ]
    return rows + rows[::9]


def _corporate_actions():
    saturday = date(2026, 1, 10)
    split_day = STORED_DAYS[250]
    actions = [
        ("PEER1", split_day, "split", 3.0),
        ("PEER1", split_day, "split", 2.0),
        ("PEER1", split_day, "split", math.nan),
        ("PEER1", split_day, "dividend", 0.5),
        ("PEER3", saturday, "split", 1.5),
        ("PEER3", saturday + timedelta(days=1), "split", 2.0),
        ("PEER3", saturday, "dividend", 0.25),
        ("PEER3", saturday + timedelta(days=2), "dividend", 0.5),
        ("PEER3", STORED_DAYS[0], "split", 2.0),
        ("PEER3", date(2020, 1, 1), "dividend", 2.0),
        ("PEER3", date(2027, 1, 1), "dividend", 2.0),
        ("PEER0", STORED_DAYS[200], "Split", 2.0),
        ("PEER0", STORED_DAYS[200], "split", math.inf),
        ("PEER0", STORED_DAYS[200], "split", 0.0),
        ("PEER0", None, "split", 2.0),
        ("NOBODY", saturday, "split", 2.0),
    ]
    rows = [(action_id, *action) for action_id, action in enumerate(actions)]
    return rows + rows[:5]


def _ticker_changes():
    changes = [
        *((f"OLD{i}", f"OLD{i + 1}") for i in range(19)),
        ("UNLISTED", "OLD7"),
        ("AAA", "NEVER"),
        ("AAA", "aaa"),
        ("AAA", None),
        ("SAME", "SAME"),
        *zip(["TAIL", "RING1", "RING2", "RING3"], ["RING1", "RING2", "RING3", "RING1"]),
    ]
    rows = [(change_id, *change) for change_id, change in enumerate(changes)]
    return rows + rows[:3]


# Invalid rows are dated 2024, outside the daily and backfill windows, so those runs still load.
_MALFORMED_BODIES = {
    "NULL_BODY": None,
    "BLANK": "\r\n\n",
    "HEADER_ONLY": "Date,Close\n",
    "HTML": "<html><body>Try again</body></html>",
    "REPEATS": "Date,Close\n2024-03-01,1\n2024-03-01,2\n",
    "NEGATIVE": "Date,Close,Volume\n2024-03-01,-1,-1\n",
    "SELLS": "Date,Close,Volume\n2024-03-01,1,-0.5\n2024-03-04,1,-0.4\n",
    "HUGE": "Date,Close,Open\n2024-03-01,1,-99999999.99996\n2024-05-01,1e20,1\n",
    "LAST": "Date,Last\n2024-03-01,1\n",
    "JUNK": (
        "Date,Open,High,Low,Close,Volume\n"
        '2024-03-01,n/a,"1,000",5d,inf,NaN\n'
        "2024-03-04,0x10,1e999,--1,1 2,9223372036854775808\n"
        "2024-03-05,.5,5.,+1E+2,1,9223372036854775807\n"
        "2024-03-06,1\n"
        '2024-03-07,1,2,3,"4.2'
    ),
}


def _vendor_files(rng, prices):
    def make_csv(header, row_template, days, closes):
        return "\n".join(
            [header, *(row_template.format(d=d, c=c) for d, c in zip(days, closes))]
        )

    def make_random_csv(header, row_template, days=RECENT_DAYS):
        return make_csv(header, row_template, days, _random_walk(rng, len(days)))

    restated_closes = [
        round(row["close"], 4) for row in prices if row["ticker"] == "PEER4"
    ]
    for index in (3, 4, 26, 50, 290):
        restated_closes[index] += 0.00005
    multiindex_header = "\"('Date', '')\",\"('Adj Close', 'AAA')\",\"('Close', 'AAA')\""
    uppercase_header = "TICKER,VOLUME,DATE, CLOSE ,close"
    files = [
        ("AAA", None, make_random_csv("Date,Close", "{d},{c}", WEEKDAYS[-90:])),
        ("AAA", None, make_random_csv(multiindex_header, "{d} 00:00:00+07:00,,{c}\r")),
        (
            "AAA ",
            None,
            make_random_csv(uppercase_header, "ZZZ,2.5, {d}T23:00-05, {c} ,1,2"),
        ),
        (
            MAX_LENGTH_MULTIBYTE_TICKER,
            None,
            make_random_csv("Date,Close", "\n{d},{c}", WEEKDAYS[::-1]),
        ),
        (
            "QUOTED",
            None,
            make_random_csv(
                '"Date",Remark,Close,Adj  Close', '"{d}","a, ""b"", c","{c}",1'
            ),
        ),
        ("SHORT13", None, make_random_csv("Date,Close", "{d},{c}", RECENT_DAYS[-3:])),
        ("SHORT14", None, make_random_csv("Date,Close", "{d},{c}", RECENT_DAYS[-2:])),
        (
            "NEW",
            None,
            make_csv("Date,Close", "{d},{c}", RECENT_DAYS, [1, 1.0001, 0, 2, 1.00005]),
        ),
        (
            "PEER4",
            None,
            make_csv("Date,Close", "{d},{c:.5f}", STORED_DAYS, restated_closes),
        ),
        ("FAILED", None, make_random_csv("Date,Close", "{d},{c}")),
        ("FAILED", "timed out", make_random_csv("Date,Close", "{d},{c}")),
        ("UNLISTED", None, "Date,Close\n2026-06-01,0.0001\n2026-06-02,50\n"),
        ("BAD_DATES", None, "Date,Close\njunk,1\n2026-02-30,1\n2026-6-1,1\n ,1\n"),
        (TOO_LONG_TICKER, None, "Date,Close\n2024-03-01,1\n"),
        *((ticker, None, text) for ticker, text in _MALFORMED_BODIES.items()),
    ]
    rows = [(ticker, JUNE, failure, text) for ticker, failure, text in files]
    for i, seconds in enumerate([0, 1800, 1800, 3600, 5400.000001, 5500, 90000]):
        timestamp = JUNE + timedelta(seconds=seconds)
        rows += [
            (f"DOWN{i % 2}", timestamp, failure, None) for failure in ("timed out", "")
        ]
    return [(file_id, *row) for file_id, row in enumerate(rows)][::-1]


def _record_batches(rng):
    def make_payload(ticker, closes, **overrides):
        rows = (
            make_bar(str(d), ticker, close, **overrides)
            for d, close in zip(RECENT_DAYS, closes)
        )
        return json.dumps(list(rows), indent=1)

    valid_payload = make_payload("AAA", _random_walk(rng, 20))
    payloads = [
        valid_payload,
        make_payload("AAA", _random_walk(rng, 5), volume=1200.5, note={"close": [1]}),
        make_payload("AAA", [0.00001, 50.0]),
        make_payload("AAA", [1.0, -1.0]),
        make_payload("AAA", [1.0, 2.0], date="2026-06-01"),
        make_payload(
            "ÀAA", _random_walk(rng, 16), open="12.5", high=True, low=[1], volume=1e19
        ),
        make_payload("EPOCH", [1.0], date=1780358399999, adj_close=None),
        make_payload("EPOCH", [1.0], date=-1),
        make_payload("EPOCH", [1.0], date=1780358399999.0),
        make_payload("EPOCH", [1.0], date="1780358399999"),
        make_payload("EPOCH", [1.0], date=2**62),
        make_payload(7, [1.0], date="2026-06-01 "),
        make_payload(TOO_LONG_TICKER, [1.0]),
        make_payload("AAA", [1e8]),
        valid_payload.replace('"low"', '"Low"'),
        valid_payload[:-9],
        valid_payload + " x",
        valid_payload + valid_payload,
        *(
            None,
            "",
            " ",
            "[]",
            " [ ] ",
            "[{}]",
            "null",
            "[null]",
            "[[]]",
            '[{"date": null}, 1]',
        ),
        '{"date": "2026-06-01"}',
        "[{'date': '2026-06-01'}]",
    ]
    rows = [(batch_id, JUNE, text) for batch_id, text in enumerate(payloads)]
    return rows[::-1] + rows[:2]


def _runs(rng):
    def make_series(ticker, days=RECENT_DAYS[:20]):
        return [
            make_bar(day, ticker, close)
            for day, close in zip(days, _random_walk(rng, len(days)))
        ]

    day1, day2 = RECENT_DAYS[-2:]
    base_bars = make_series("AAA")
    batches = [
        base_bars
        + make_series("AAA ")
        + make_series(MAX_LENGTH_MULTIBYTE_TICKER)
        + make_series("", RECENT_DAYS),
        base_bars
        + [make_bar(day1, "NEW", open=math.nan, high=math.inf, low=None, volume=None)],
        make_series("AAA", RECENT_DAYS[10:18]),
        base_bars + [make_bar(day1, "NEW", 0.0), make_bar(day2, "NEW", 99999999.99994)],
        [make_bar(day1, "NEW", -0.0), make_bar(date(2026, 7, 9), "PEER0")],
        [
            make_bar(day1, "JUMP", 0.00001),
            make_bar(day2, "JUMP", 50.0),
            *make_series("PEER1"),
        ],
        [make_bar(day1, "AAA", open=-99999999.99996), *make_series("PEER2")],
        [
            make_bar(day1, TOO_LONG_TICKER),
            make_bar(day1, "BIG", 1e12),
            *make_series("PEER3"),
        ],
        [
            make_bar(None, "AAA"),
            make_bar(None, "AAA"),
            make_bar(day1, None),
            make_bar(None, None, None, volume=-1),
        ],
        [make_bar(day1, None), *make_series("PEER4")],
        [make_bar(day1, "AAA", -math.inf), make_bar(day2, "AAA", math.nan)],
        [
            make_bar(day1, open=None),
            make_bar(day1, open=math.nan),
            make_bar(day1, close=11.0),
        ],
        [make_bar(day1), make_bar(day1, close=-1.0)],
        [make_bar(day1, close=-1.0, volume=-1)],
        [make_bar(day1, volume=-1)],
        [],
        [],
    ]
    date_bounds = [
        ("", ""),
        (None, None),
        ("2026-01-05", "2026-02-02"),
        ("2026-01-05", ""),
        (" ", "2026-02-02"),
        ("2026-02-02", "2026-01-05"),
        ("2026-1-5", "2026-02-30"),
        ("2026-01-05", "2026-02-02\n"),
    ]
    ticker_lists = [
        LOOKALIKE_TICKERS + [BENCHMARK, "FLAT", "WAKES"],
        [None, "AAA", "NEW", "AAA"],
        ["AAA", "NOBODY", None, "NOBODY"],
        *(
            [peer, previous_peer, BENCHMARK]
            for peer, previous_peer in zip(PEERS[:0:-1], PEERS[-2::-1])
        ),
        None,
        [],
    ]
    delays = [
        timedelta(seconds=s) for s in (0, 900, 900.000001, 5 * 86400, -0.000001, 30)
    ]

    requests, feed, bar_ids = [], [], count(1)
    for i, rows in enumerate(batches):
        run_id = 2**40 + i
        triggered_at = JUNE + timedelta(days=12 + i)
        run_date = "soon" if i == 8 else str(triggered_at.date())
        requests.append(
            (
                run_id,
                triggered_at,
                run_date,
                *date_bounds[i % 8],
                ticker_lists[i % len(ticker_lists)],
            )
        )
        run_metadata = {
            "run_id": run_id,
            "fetched_at": triggered_at + delays[i % len(delays)],
        }
        feed += [{**row, **run_metadata, "bar_id": next(bar_ids)} for row in rows]
    feed.append(make_bar(day1, "STRAY", run_id=-1, fetched_at=JUNE, bar_id=0))
    return {"run_requests": requests, "bar_feed": feed}
