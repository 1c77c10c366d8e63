"""Generate random input tables with ties, duplicates, nulls and malformed text.

All data is synthetic, and the malformed text is intentional. Values have low cardinality to force
collisions between rows. Amounts are multiples of 1/8, so summing them as doubles introduces no
rounding error.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Callable, Mapping
from datetime import date, timedelta
from random import Random

from lastro import schemas
from lastro.operators.exchanges import entries as ledger
from lastro.schemas import TableSpec
from lastro.sources import layouts
from tests.builders import LOAD_TIME

USERS = [1, 1, 1, 2, 3, -4]
TICKERS = ["AAA3", "AAA3", "BBB4", "aaa3", "AAA3 ", "ÇÃO11", "UNQUOTED"]
COINS = ["BTC", "BTC", "ETH", "USDT", "BRL", "brl", "LOOP", "UNQUOTED"]
EDGE_DAYS = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 7, 31),
    date(2025, 8, 1),
    date(2026, 3, 1),
]
BAD_NUMBERS = [
    None,
    "",
    " ",
    "1,5",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    "1\n",
    "١",
    "1.2.3",
    "-",
]
BAD_TIMES = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-01-05T10:00:00",
    "2024-01-05 24:00:00",
    "2024-1-5",
]
BAD_DATES = [
    None,
    "",
    "31/02/2024",
    "5/1/24",
    "2024-1-5",
    "2024-13-01",
    " 1/1/2024",
    "01/01/0000",
]
MONEY_STRINGS = [
    "R$ 1.234,50",
    "R$ 1,234.50",
    "12,5",
    "12.5",
    "(100)",
    "-R$ 5,00",
    "R$ -",
    "1.2.3",
    "8",
    None,
]
OPERATIONS = [
    *ledger.SWAP_OPERATIONS,
    *ledger.REWARD_OPERATIONS,
    *ledger.REVIEW_EXEMPT_OPERATIONS,
    *(
        ledger.CONVERT,
        ledger.AIRDROP,
        ledger.DEPOSIT,
        ledger.WITHDRAW,
        ledger.SUBSCRIPTION,
    ),
    *("transaction buy", "Cashback", "", None),
]
SOURCES = [
    ("awesome", "USD-BRL", "USD", "BRL"),
    ("binance", "BTCUSDT", "BTC", "USDT"),
    ("binance", "ethusdt", "ETH", "USDT"),
    ("binance", "ETHUSDT", "ETH", "USDT"),
    ("yfinance", "AAA3.SA", "AAA3", "BRL"),
    ("yfinance", "UNQUOTED.SA", "NEW", "BRL"),
    ("yfinance", "^BVSP", "IBOV", "BRL"),
    ("ipea", "BM12_TJCDI12", "CDI", "prc"),
    ("ipea", "OTHER", "OTHER", "prc"),
    ("scraper", "BBB4.SA", "BBB4", "BRL"),
]
PAIRS = [
    *((asset, "BRL") for asset in ("AAA3", "BBB4", "ÇÃO11", "USD", "IBOV", "ETH")),
    *((asset, "USDT") for asset in ("BTC", "ETH", "BRL", "USDT")),
    *(
        ("S&P500", "USD"),
        ("USDT", "USD"),
        ("FAR", "BTC"),
        ("FAR", "S&P500"),
        ("FARTHER", "FAR"),
    ),
    *(("LOOP", "POOL"), ("POOL", "LOOP"), ("CDI", "prc"), ("SELIC", "prc")),
]


class RandomValueGenerator(Random):
    def mostly(self, typical_value: object, edge_cases: list) -> object:
        return typical_value if self.random() < 0.9 else self.choice(edge_cases)

    def day(self) -> date:
        if self.random() < 0.3:
            return self.choice(EDGE_DAYS)
        return date(2023, 9, 1) + timedelta(days=self.randrange(0, 700, 9))

    def amount(self) -> float:
        return self.mostly(self.choice([0.125, 1.0, 2.5, 40.0]), [0.0, -1.0])

    def number(self, sign: int = 1) -> str | None:
        return self.mostly(
            self.choice(["{}", " {} ", "{:E}"]).format(sign * self.amount()),
            BAD_NUMBERS,
        )

    def time(self) -> str | None:
        time_of_day = self.choice(["00:00:00", "00:05:00", "00:10:00", "23:55:00"])
        return self.mostly(f"{self.day()} {time_of_day}", BAD_TIMES)

    def iso_day(self, suffix: str = "") -> str | None:
        return self.mostly(f"{self.day()}{suffix}", BAD_DATES)

    def day_first(self) -> str | None:
        value = self.day()
        formatted = self.choice(
            [f"{value:%d/%m/%Y}", f"{value.day}/{value.month}/{value.year}"]
        )
        return self.mostly(formatted, BAD_DATES)

    def name(self, names: list) -> str | None:
        return self.mostly(self.choice(names), [None, ""])


def generate_tables(seed: int) -> dict[TableSpec, list[tuple]]:
    rng = RandomValueGenerator(seed)

    def generate_rows(count: int, make_fields: Callable[[], tuple]) -> list[tuple]:
        return [
            (7 * n, rng.choice(USERS), *make_fields())
            for n in rng.sample(range(count), count)
        ]

    stored_trades = _deduplicate(
        generate_rows(400, lambda: _random_trade(rng))
        + [(-1, 9, date(2025, 9, 1), "AAA3", 1, 8, 0, None)],
        slice(1, 6),
    )
    return {
        schemas.LEDGER_ENTRIES: _ledger(rng),
        schemas.FILL_REPORTS: generate_rows(200, lambda: _random_fill(rng)),
        schemas.TRADE_SHEET: generate_rows(200, lambda: _random_trade_sheet_row(rng)),
        schemas.INCOME_SHEET: generate_rows(200, lambda: _random_income(rng)),
        schemas.EXPORT_FILES: generate_rows(150, lambda: _random_upload(rng)),
        schemas.QUOTE_PAYLOADS: [
            (n, *_random_payload(rng)) for n in rng.sample(range(200), 200)
        ],
        schemas.QUOTE_SERIES: [
            (n, *source, rng.choice([None, rng.day()]), int(source[0] == "binance"))
            for n, source in enumerate(SOURCES + SOURCES[:2])
        ],
        schemas.QUOTATIONS: _deduplicate(
            [_random_quotation(rng) for _ in range(1500)], slice(3)
        ),
        schemas.STOCK_TRADES: stored_trades,
        schemas.CRYPTO_SWAPS: _deduplicate(
            [_random_swap(rng) for _ in range(300)], slice(2)
        ),
        schemas.INSPECTED_KEYS: [
            (rng.choice(USERS), rng.time() or "?") for _ in range(150)
        ],
        schemas.ALLOCATIONS: _deduplicate(
            [_random_allocation(rng) for _ in range(200)], slice(3)
        ),
        schemas.ALLOCATION_SHEET: generate_rows(
            300, lambda: _random_allocation_sheet_row(rng)
        ),
    }


def _deduplicate(rows: list[tuple], key: slice) -> list[tuple]:
    return list({row[key]: row for row in rows}.values())


def _ledger(rng: RandomValueGenerator) -> list[tuple]:
    operation_groups = [
        [ledger.BUY, ledger.SPEND, ledger.FEE],
        [ledger.SOLD, ledger.REVENUE],
        [ledger.CONVERT] * 2,
        [ledger.WITHDRAW],
        [ledger.DEPOSIT],
    ]
    rows = []
    for _ in range(600):
        user_id, timestamp = rng.choice(USERS), rng.time()
        random_groups = [
            rng.choices(OPERATIONS, k=2),
            rng.choices(ledger.SWAP_OPERATIONS, k=3),
        ]
        for operation in rng.choice(operation_groups + random_groups * 2):
            account = rng.mostly("Spot", ["Earn", "Earn", "", None])
            remark = rng.mostly(None, ["", ' say "no",\r\nthen go '])
            entry = (
                account,
                operation,
                rng.name(COINS),
                rng.number(rng.choice([1, -1])),
                remark,
            )
            rows += [(user_id, timestamp, *entry)] * rng.mostly(1, [2, 3, 4])
    rng.shuffle(rows)
    return [
        (n, *row, rng.choice(["a.csv", "b.csv"]), LOAD_TIME)
        for n, row in enumerate(rows)
    ]


def _random_trade(rng: RandomValueGenerator) -> tuple:
    quantity = rng.choice([1, 2.5, 40, 40, -1, -2.5, -40, 0])
    price = rng.choice([8, 12.5, 100, 0])
    return (
        rng.day(),
        rng.choice(TICKERS),
        quantity,
        price,
        rng.choice([0, 0.5]),
        LOAD_TIME,
    )


def _random_trade_sheet_row(rng: RandomValueGenerator) -> tuple:
    quantity = rng.number(rng.choice([1, 1, -1]))
    return (
        rng.day_first(),
        rng.name(TICKERS),
        quantity,
        rng.choice(MONEY_STRINGS),
        rng.choice(MONEY_STRINGS),
    )


def _random_income(rng: RandomValueGenerator) -> tuple:
    income_type = rng.name(["dividendo", "juros"])
    source = rng.name(["é", "e\u0301"])
    return (
        rng.iso_day(),
        rng.name(TICKERS + ["NEVER"]),
        income_type,
        source,
        rng.number(),
    )


def _random_fill(rng: RandomValueGenerator) -> tuple:
    timestamp = rng.iso_day(rng.choice(["T23:00:00-03:00", " 00:00:00"]))
    instrument = rng.name(["DOGEBRL", "LINKBRL", "BTCBRL", "dogebrl", "BT"])
    side = rng.name(["Buy", "Buy", "Sell", "buy"])
    return timestamp, instrument, side, rng.number(), rng.number(), rng.number()


def _random_quotation(rng: RandomValueGenerator) -> tuple:
    value = rng.mostly(rng.choice([0.5, 4.0, 6.25, 16.0, 25.0]), [None, 0.0, -1.0])
    return rng.day(), *rng.choice(PAIRS), value, rng.choice([LOAD_TIME, None])


def _random_swap(rng: RandomValueGenerator) -> tuple:
    paid_amount, paid_currency = rng.mostly(
        (rng.amount(), rng.choice(COINS)), [(0.0, None), (1.0, None)]
    )
    amounts = (rng.amount(), rng.choice([0.0, 0.125]), paid_amount)
    currencies = (rng.choice(COINS), rng.name(COINS), paid_currency)
    swap_date = rng.mostly(rng.day(), [None])
    exchange = rng.name(["binance", "unknown"])
    event_key = rng.mostly(rng.time() or "?", [f"biscoint_{swap_date}"])
    return rng.choice(USERS), event_key, swap_date, *amounts, *currencies, exchange


def _random_allocation(rng: RandomValueGenerator) -> tuple:
    asset_class = rng.choice(["Stocks", "Crypto", "Treasury", "treasury", "Imóveis"])
    return (
        rng.choice(USERS),
        rng.day().replace(day=1),
        asset_class,
        rng.mostly(rng.amount(), [None]),
    )


def _random_allocation_sheet_row(rng: RandomValueGenerator) -> tuple:
    month = rng.choice([f"{rng.day():%Y-%m}", rng.iso_day(), rng.day_first()])
    asset_class = rng.name(["Stocks", "Treasury", "Treasury "])
    return (
        rng.mostly(month, ["2024-13", "2024-1", "2024"]),
        asset_class,
        rng.choice([*MONEY_STRINGS, ""]),
    )


def _random_payload(rng: RandomValueGenerator) -> tuple:
    provider, symbol, _, _ = rng.choice(SOURCES)

    def random_record() -> object:
        value = rng.choice([rng.amount(), rng.number()])
        seconds = (rng.day() - date(1970, 1, 1)).days * 86_400 + rng.choice([0, 86_399])
        ticks = seconds * (1000 if provider == "binance" else 1)
        epoch = rng.mostly(
            rng.choice([ticks, str(ticks)]), [-1, 0.5, 10**20, None, True]
        )
        iso_timestamp = rng.iso_day("T22:00:00-03:00")
        record = {
            "awesome": {"timestamp": epoch, "bid": value, "BID": 7},
            "binance": [epoch, "1", "2", "3", value, {}],
            "ipea": {"DATE": iso_timestamp, "VALUE ((% a.m.))": value},
        }.get(provider, {"Date": iso_timestamp, "Close": value})
        return rng.mostly(record, [None, 3, [], [epoch], {}, json.dumps(record)])

    body = json.dumps([random_record() for _ in range(rng.randrange(12))])
    malformed = [
        None,
        "",
        " ",
        "{}",
        "null",
        "<html>",
        body[:-1],
        body + "]",
        body * 2,
        f"{body},1",
    ]
    return (
        provider,
        symbol,
        LOAD_TIME,
        rng.mostly(rng.mostly(f" {body}\n", malformed), malformed),
    )


def _random_upload(rng: RandomValueGenerator) -> tuple:
    def random_decimal() -> str | None:
        return rng.mostly(str(rng.amount()).replace(".", ","), ["1.234,5", "", "n/d"])

    def make_swap_generators(
        date_generator: Callable, amount_generator: Callable
    ) -> dict[str, Callable]:
        sides = ("received", "paid_taxes", "paid")
        return {
            "date": date_generator,
            **{f"{side}_amount": amount_generator for side in sides},
            **{f"{side}_currency": random_coin for side in sides},
            "exchange_name": lambda: rng.name(["biscoint"]),
        }

    def one_of(*choices: str) -> Callable:
        return lambda: rng.name(list(choices))

    random_coin = one_of(*COINS)
    random_ticker = one_of(*TICKERS)
    random_money = one_of(
        "R$ 12,50", "R$ 3,5", "R$ 8", "R$ -", "R$ -1,5", "R$ 1.234,50"
    )
    generators_by_kind = {
        "ledger": {
            **{
                name: one_of('a, "b"', "Spot")
                for name in ("User_ID", "Account", "Remark")
            },
            **{
                "UTC_Time": rng.time,
                "Operation": random_coin,
                "Coin": random_coin,
                "Change": rng.number,
            },
        },
        "withdrawals": {
            "Date(UTC+0)": lambda: rng.mostly(
                (rng.time() or "")[2:], ["69-01-01 00:00:00"]
            ),
            **{
                "Coin": random_coin,
                "Amount": rng.number,
                "Fee": one_of("0", "0.125"),
                "Address": random_coin,
            },
        },
        "deposit_postings": {
            "PostingDatetime": lambda: rng.iso_day("T23:00Z"),
            "CR": rng.number,
        },
        "corrected_swaps": {
            "id": rng.time,
            **make_swap_generators(rng.day_first, random_decimal),
        },
        "reviewed_ids": {"id": rng.time},
        "hand_swaps": make_swap_generators(rng.iso_day, rng.number),
        "legacy_sheet": {
            **{name: one_of("x") for name in layouts.LEGACY_SHEET.unread},
            **{
                "Data": rng.day_first,
                "Papel": random_ticker,
                "Qtde": one_of("(1.200)", "5", "1,5"),
            },
            **{"Preço": random_money, "Taxas": random_money},
        },
        "legacy_trades": dict(
            enumerate(
                [
                    rng.day_first,
                    random_ticker,
                    random_decimal,
                    random_decimal,
                    random_decimal,
                ]
            )
        ),
    }
    kind = rng.choice(list(generators_by_kind))
    return (
        kind,
        "upload.csv",
        LOAD_TIME,
        rng.mostly(_random_csv(rng, kind, generators_by_kind[kind]), [None, ""]),
    )


def _random_csv(
    rng: RandomValueGenerator, kind: str, generators: Mapping[object, Callable]
) -> str:
    columns, rows = list(generators), []
    if kind != "legacy_trades":
        columns = rng.sample(columns, len(columns))[rng.mostly(0, [1]) :] + [
            rng.choice(columns)
        ]
        rows.append([*columns, "Extra"])
    for _ in range(rng.randrange(25)):
        row = [(generators[column]() or "").replace("\n", "?") for column in columns]
        rows += rng.mostly([row], [[row, row], [row[:2]], [row + ["x", "y"]], [[]]])
    buffer = io.StringIO()
    csv.writer(
        buffer,
        delimiter=(
            ";" if kind in ("withdrawals", "corrected_swaps", "reviewed_ids") else ","
        ),
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL]),
    ).writerows(rows)
    return rng.mostly("", ["\ufeff", "\n"]) + buffer.getvalue()
