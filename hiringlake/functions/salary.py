"""Salary cleansing: parse, convert VND to USD, repair mislabeled amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiringlake.config import DEFAULT_CONFIG, WarehouseConfig

_DECIMAL_TEXT = r"^[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*$"


def salary_amount(text: Column | str) -> Column:
    """A salary text read as a decimal number; 0 when NULL or unreadable ('1,500')."""
    c = F.col(text) if isinstance(text, str) else text
    value = F.trim(c).try_cast("double")
    return F.when(c.rlike(_DECIMAL_TEXT) & value.isNotNull() & ~F.isnan(value), value).otherwise(F.lit(0.0))


def is_vnd(currency: Column | str) -> Column:
    c = F.col(currency) if isinstance(currency, str) else currency
    return F.coalesce(F.upper(c) == "VND", F.lit(False))


def usd_salaries(max_text: Column, min_text: Column, currency: Column,
                 cfg: WarehouseConfig = DEFAULT_CONFIG) -> tuple[Column, Column, Column]:
    """(salary_max, salary_min, salary_currency) in USD.

    VND amounts are divided by the rate and labeled USD; other or NULL currencies stay.
    Then each bound strictly above the repair limit is divided by the rate once more,
    whatever the currency.
    """
    rate = F.lit(cfg.vnd_per_usd)
    vnd = is_vnd(currency)
    hi = F.when(vnd, salary_amount(max_text) / rate).otherwise(salary_amount(max_text))
    lo = F.when(vnd, salary_amount(min_text) / rate).otherwise(salary_amount(min_text))
    cur = F.when(vnd, F.lit("USD")).otherwise(currency)
    limit = F.lit(cfg.salary_repair_limit)
    hi = F.when(hi > limit, hi / rate).otherwise(hi)
    lo = F.when(lo > limit, lo / rate).otherwise(lo)
    return hi, lo, cur
