"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lastro.plans import ledger, market, portfolio, quotes, swaps, tax, trades, wallet

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (trades, tax, ledger, swaps, quotes, market, wallet, portfolio)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
