"""Text rules that map free-text app labels to category buckets.

Each rule has a target bucket and a list of word beginnings.  A label matches
if any of its words begins with one of them, in either case, so ``game``
matches ``Casual games`` but not ``endgame``.

``categorize`` applies the ordered rules and returns the first target that
matches; unmatched text is kept unchanged and blank text becomes null.
``rule_flags`` applies every rule independently as a 0/1 column.
The rules are evaluated as one native expression, so they run inside
whole-stage code generation and are applied to the (small) label dictionary
before it is joined to the (large) fact tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text without any character that is not white space is blank.
VISIBLE = r"[^\s\p{Z}]"


@dataclass(frozen=True)
class Rule:
    name: str
    target: str
    words: tuple[str, ...]

    def regex(self) -> str:
        """Any of the rule's words at the beginning of a word."""
        return rf"(?i)\b(?:{'|'.join(self.words)})"

    def matches(self, text: Column) -> Column:
        return F.coalesce(text.rlike(self.regex()), F.lit(False))


# The 18 ordered bucket rules: the first that matches names the bucket.
RULES: tuple[Rule, ...] = (
    Rule("games", "Games", ("game", "gaming", "puzzle", "quiz", "chess", "poker", "lotter", "rpg", "mmo", "shoot", "fight", "pursuit", "simulat")),
    Rule("property", "Property", ("estate", "housing", "apartment", "rent", "lease", "mortgage")),
    Rule("family", "Family", ("famil", "mother", "father", "baby", "babies", "kids", "child", "parent", "pregnan", "relative", "marriage", "wedding", "love", "dating")),
    Rule("fun", "Fun", ("fun", "joke", "comic", "cartoon", "animat", "cool", "trend", "style", "passion", "blog", "hobb", "craft", "paint", "picture", "wallpaper", "entertain")),
    Rule("productivity", "Productivity", ("office", "calendar", "notes", "mail", "clock", "job", "recruit", "keyboard", "browser")),
    Rule("finance", "Finance", (
        "bank", "financ", "fund", "stock", "share", "broker", "loan", "insur", "tax$", "tax ", "wealth", "income", "profit", "liquid", "risk", "metals", "futures",
        "payment", "card", "exchange", "business", "cost", "p2p")),
    Rule("religion", "Religion", ("church", "temple", "prayer", "bible", "horoscope", "zodiac")),
    Rule("services", "Services", ("service", "deliver", "repair", "clean", "law$", "law ", "security")),
    Rule("travel", "Travel", (
        "travel", "touris", "trip", "journey", "flight", "airline", "airport", "air ", "air$", "aviation", "train", "bus$", "bus ", "taxi", "transport", "car$", "car ", "cars",
        "parking", "map", "navigat", "booking", "reserv", "accommodat", "weather")),
    Rule("custom", "Custom", ("custom", "launcher")),
    Rule("video", "Video", ("video", "film", "movie", "camera")),
    Rule("shopping", "Shopping", ("shop", "coupon", "deals", "voucher", "takeaway", "toys", "shoes", "bags", "fashion")),
    Rule("education", "Education", ("educat", "school", "exam", "book", "read", "scien", "language", "dictionar", "fiction", "art$", "art ")),
    Rule("vitality", "Vitality", ("health", "fitness", "yoga", "diet", "medic", "doctor", "hospital", "beauty")),
    Rule("sports", "Sports", ("sport", "football", "tennis", "ball", "running", "cycling")),
    Rule("music", "Music", ("music", "radio", "ringtone")),
    Rule("travel_2", "Travel", ("hotel", "hostel")),
    Rule("other", "Other", ("unknown", "tag$", "tag ", "industry tag", "tools", "forum", "social", "chat", "news", "pets", "garden", "cook")),
)

# Buckets counted per device (in output column order).
COUNT_BUCKETS = ("Games", "Property", "Family", "Fun", "Productivity", "Finance", "Services", "Travel",
                 "Video", "Shopping", "Education", "Sports", "Music")
# Buckets whose hour-of-day quartiles are profiled per device.
HOUR_BUCKETS = ("Games", "Video", "Shopping", "Education", "Finance", "Sports", "Music")


def blank_to_null(text: Column) -> Column:
    """Null for empty or all-white-space text, else the text unchanged."""
    return F.when(text.rlike(VISIBLE), text)


def categorize(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """First matching rule's target; unmatched text unchanged; blank → null."""
    t = blank_to_null(text)
    expr = None
    for rule in rules:
        cond = rule.matches(t)
        expr = F.when(cond, F.lit(rule.target)) if expr is None else expr.when(cond, F.lit(rule.target))
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(t))


def rule_flags(text: Column, rules: tuple[Rule, ...] = RULES) -> list[Column]:
    """One 0/1 int column per rule, named after the rule; blank text gives 0."""
    t = blank_to_null(text)
    return [F.when(rule.matches(t), 1).otherwise(0).alias(rule.name) for rule in rules]


def bucket_column_name(bucket: str) -> str:
    return bucket.lower()
