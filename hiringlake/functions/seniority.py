"""Seniority level of a job title, from bilingual phrase rules."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiringlake.config import DEFAULT_LEVEL, SENIORITY_RULES


def job_level(title: Column | str, rules=SENIORITY_RULES, whole_words: bool = False) -> Column:
    """First level whose phrase occurs in the lower-cased title, else 'Staff'.

    With ``whole_words`` a phrase only matches where the characters around it are
    absent or not Unicode letters or digits, so 'director' no longer hides 'cto'.
    """
    t = F.lower(F.col(title) if isinstance(title, str) else title)
    expr = None
    for level, phrases in rules:
        if whole_words:
            alternatives = "|".join(re.escape(p) for p in phrases)
            cond = t.rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{alternatives})(?![\p{{L}}\p{{N}}])")
        else:
            cond = None
            for p in phrases:
                hit = t.contains(p)
                cond = hit if cond is None else (cond | hit)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit(DEFAULT_LEVEL))
