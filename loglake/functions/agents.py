"""User-agent features: product name and self-declared automation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words by which automated clients name themselves in their user agent.
BOT_WORDS = ("bot", "spider", "crawler", "probe")

# (?i) without the Unicode flag folds ASCII letters only.
BOT_PATTERN = "(?i)(" + "|".join(BOT_WORDS) + ")"


def agent_product(agent: Column) -> Column:
    """Text before the first ``/`` (the whole agent when it has none)."""
    return F.substring_index(agent, "/", 1)


def is_bot(agent: Column) -> Column:
    """True when the agent names itself a bot, spider, crawler or probe.

    A NULL agent is not a bot.
    """
    return F.coalesce(agent.rlike(BOT_PATTERN), F.lit(False))


# Browsers by the marks in their user agents; the first that applies counts, as later ones also name earlier ones.
BROWSER_MARKS = {"Edge": "(?i)edge?/", "Chrome": "(?i)chrome/", "Firefox": "(?i)firefox/", "Safari": "(?i)safari/"}


def browser(agent: Column) -> Column:
    """``Edge``, ``Chrome``, ``Firefox``, ``Safari`` or ``other`` for a whole user agent; NULL is ``other``."""
    names = [F.when(agent.rlike(mark), F.lit(name)) for name, mark in BROWSER_MARKS.items()]
    return F.coalesce(*names, F.lit("other"))
