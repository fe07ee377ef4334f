"""Find credentials in texts: fixed patterns, plus strings whose characters look random.

Three patterns give the kinds ``assign`` (a value given to a password, secret, token or key),
``access`` (cloud access key ids) and ``hex`` (long runs of lower-case hex digits).

The kind ``random`` comes from entropy. Candidate strings of at least WINDOW key characters are read one
character at a time. A window of WINDOW characters keeps the sum of c * log2(c) over its character
counts; each step changes it by the counts of the character that enters and of the one that leaves. A
candidate is reported if a window's Shannon entropy reaches the limit of the candidate's character class
and nothing on the allow list explains it. Strings that overlap a pattern's span are not reported again.

Spans are ``kind:start:end`` in code points, end exclusive, by start and then by kind in the order
above. All work is column expressions, whose time grows with the length of the text and not with its
square. A missing text counts as empty and has no spans; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import whole_text

KINDS = ("assign", "access", "hex", "random")
ASSIGN = (
    r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
ASSIGNED_CHARACTERS = 12
WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Bits per character of a window from which a string of the class counts as random.
ENTROPY = {"^[0-9A-Fa-f]+$": 3.0, "^[A-Za-z0-9]+$": 3.6, "": 3.7}
#: Strings that are long and varied without being secret: no digit or no letter at all, paths and
#: compound names of plain words, UUIDs, and encoded images.
ALLOWED = (
    r"^[^0-9]*$",
    r"^[^A-Za-z]*$",
    r"^/?([A-Za-z]+|[0-9]{1,4})([/_=-]+([A-Za-z]+|[0-9]{1,4}))*+/?$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^(iVBORw0KGgo|/9j/|R0lGOD)",
)
#: Matches whose positions are added up together, so that no long list is copied at every match.
BLOCK = 128
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, pattern: str, kind: int, values: Column | None = None) -> Column:
    """Spans of a pattern's matches as (start, kind, end, match).

    The pieces between matches and the matches themselves add up to the text, which gives positions.
    """
    pieces, matches = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), 0)
    parts = F.arrays_zip(pieces.alias("gap"), matches.alias("match"), (matches if values is None else values).alias("value"))
    parts = F.transform(parts, lambda x: F.struct(
        F.char_length(x["gap"]).alias("gap"), F.coalesce(F.char_length(x["match"]), F.lit(0)).alias("length"), x["value"].alias("value")
    ))

    def place(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + x["length"]
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def place_block(state: Column, block: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
        return _once(F.aggregate(block, begin, place), lambda placed: F.struct(
            placed["at"].alias("at"), F.concat(state["blocks"], F.array(placed["spans"])).alias("blocks")
        ))

    blocks = _once(parts, lambda p: F.transform(
        F.sequence(F.lit(1), F.size(p), F.lit(BLOCK)), lambda i: F.slice(p, i, F.lit(BLOCK))
    ))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
    found = F.aggregate(blocks, start, place_block, lambda state: F.flatten(state["blocks"]))
    found = F.filter(found, lambda s: s["value"].isNotNull())
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(SPANS))


def _overlaps(spans: Column, other: Column) -> Column:
    """Whether a span shares characters with one of ``spans``, which are in order and apart from each other.

    A binary search counts the spans that begin before the other's end; the last of them reaches furthest.
    """
    steps = F.array(*[F.lit(2**i) for i in range(30, -1, -1)])
    before = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        (step <= F.size(spans) - n) & (F.get(spans, n + step - 1)["start"] < other["end"]), n + step
    ).otherwise(n))
    return F.when(F.size(spans) == 0, False).otherwise(F.coalesce(F.get(spans, before - 1)["end"] > other["start"], F.lit(False)))


def _count_term(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def window_entropy(value: Column, enough: Column | None = None) -> Column:
    """The highest Shannon entropy, in bits, of WINDOW neighbouring characters of a string.

    Reading stops to count once a window has ``enough``.
    """

    def step(state: Column, new: Column) -> Column:
        window = state["window"]
        full = F.char_length(window) == WINDOW
        old = F.when(full, F.substring(window, 1, 1)).otherwise("")
        count = lambda text, c: (F.char_length(text) - F.char_length(F.replace(text, c))).cast("double")
        leaving = F.when(full, count(window, old)).otherwise(0.0)
        rest = F.when(full, F.substring(window, 2, WINDOW)).otherwise(window)
        entering = count(rest, new)
        total = (
            state["total"] - _count_term(leaving) + _count_term(leaving - 1)
            - _count_term(entering) + _count_term(entering + 1)
        )
        entropy = F.when(F.char_length(rest) == WINDOW - 1, F.log2(F.lit(float(WINDOW))) - total / WINDOW).otherwise(0.0)
        moved = F.struct(
            F.concat(rest, new).alias("window"), total.alias("total"), F.greatest(state["most"], entropy).alias("most")
        )
        return moved if enough is None else F.when(state["most"] >= enough, state).otherwise(moved)

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), F.lit(0.0).alias("most"))
    return F.aggregate(F.split(value, ""), start, step, lambda state: state["most"])


def looks_random(value: Column) -> Column:
    """Whether a candidate string is random enough for its character class and not on the allow list."""
    limit = F.lit(None).cast("double")
    for characters, bits in reversed(ENTROPY.items()):
        limit = F.when(F.regexp_like(value, F.lit(characters)), bits).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | F.regexp_like(value, F.lit(pattern))
    return F.when(allowed, False).otherwise(_once(limit, lambda bits: window_entropy(value, bits) >= bits))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id and spans, an array of (start, kind, end) with kind a KINDS index."""
    text = F.col("whole")
    values = F.regexp_extract_all(text, F.lit(ASSIGN), 1)
    found = docs.select("doc_id", whole_text().alias("whole")).select(
        "doc_id",
        F.filter(_spans(text, ASSIGN, 0, values), lambda s: F.char_length(s["value"]) >= ASSIGNED_CHARACTERS).alias("assign"),
        _spans(text, ACCESS, 1).alias("access"),
        _spans(text, HEX, 2).alias("hex"),
        _spans(text, CANDIDATE, 3).alias("candidates"),
    )
    base = found.withColumn("base", F.concat("assign", "access", "hex"))
    # Key ids and hex digits consist of candidate characters, so they lie whole within a candidate.
    holds = lambda c: F.regexp_like(c["value"], F.lit(f"{ACCESS}|{HEX}"))
    fresh = F.filter("candidates", lambda c: F.when(holds(c) | _overlaps(F.col("assign"), c), False).otherwise(looks_random(c["value"])))
    plain = lambda spans: F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return base.select("doc_id", plain(F.col("base")).alias("base"), plain(F.concat("base", fresh)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
