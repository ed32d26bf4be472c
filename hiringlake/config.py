"""Business constants of the warehouse, gathered in one frozen object.

Every job takes a ``WarehouseConfig``; the defaults are the production rules.
Tests and backfills over other periods pass their own calendar bounds and cutoff.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Seniority levels, checked in this order against the lower-cased title; the first
# level with a contained phrase wins, and a title matching none is "Staff".
SENIORITY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("C-Level", ("ceo", "chief executive officer", "giám đốc điều hành", "cfo",
                 "chief financial officer", "giám đốc tài chính", "cto",
                 "chief technology officer", "giám đốc công nghệ")),
    ("President", ("president", "chủ tịch")),
    ("Vice President", ("vice president", "phó chủ tịch")),
    ("Deputy Director", ("deputy director", "phó giám đốc")),
    ("Director", ("director", "giám đốc")),
    ("Deputy Manager", ("deputy manager", "phó phòng")),
    ("Manager", ("head of", "manager", "trưởng phòng", "quản lý", "trưởng ban")),
    ("Lead", ("lead", "leader", "trưởng nhóm", "supervisor", "giám sát")),
    ("Senior", ("senior", "cao cấp", "partner")),
    ("Specialist", ("specialist", "chuyên viên")),
    ("Executive", ("executive",)),
    ("Professional", ("architect", "kiến trúc sư", "engineer", "kỹ sư", "doctor", "bác sĩ",
                      "lawyer", "luật sư", "accountant", "kế toán")),
    ("Junior", ("junior", "mới ra trường")),
    ("Intern", ("intern", "thực tập", "trainee")),
)
DEFAULT_LEVEL = "Staff"

# All level names, in rule order, default last.
LEVEL_NAMES: tuple[str, ...] = tuple(name for name, _ in SENIORITY_RULES) + (DEFAULT_LEVEL,)


def whole_word_rules() -> tuple[tuple[str, tuple[str, ...]], ...]:
    """The optional rule set: same phrases, Vice President tried before President."""
    rules = dict(SENIORITY_RULES)
    order = [name for name, _ in SENIORITY_RULES]
    order.remove("Vice President")
    order.insert(order.index("President"), "Vice President")
    return tuple((name, rules[name]) for name in order)


@dataclass(frozen=True)
class WarehouseConfig:
    """Constants of cleansing, modelling and reporting."""

    # VND per USD used to convert salaries; also the divisor of the salary repair.
    vnd_per_usd: float = 25000.0
    # A salary bound strictly above this is divided by the rate once more.
    salary_repair_limit: float = 1_000_000.0
    # Fact salaries below this become NULL.
    salary_floor: float = 250.0
    # Fact lifespans above this many days become NULL.
    lifespan_cap_days: int = 90
    # Dated KPI marts keep posted dates with date_key >= cutoff.
    cutoff_date_key: int = 20250901
    # Calendar dimension: start included, end excluded.
    calendar_start: dt.date = dt.date(2025, 1, 1)
    calendar_end: dt.date = dt.date(2027, 12, 31)
    seniority_rules: tuple[tuple[str, tuple[str, ...]], ...] = field(default=SENIORITY_RULES)


DEFAULT_CONFIG = WarehouseConfig()
