"""Find secrets in texts: known key formats, and runs of characters too random to be words.

Everything is built from DataFrame functions. A span is (start, end) in code
points, end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known formats in the order in which they are listed at one start. The last
# letters of an assignment are its value.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex")

# Candidates for the entropy test: long runs of the characters that keys are written in. A string of a
# known format is a match of its own, so what stands before and after it is tested by itself.
CANDIDATE = rf"{ACCESS_KEY}|{HEX_STRING}|(?=[A-Za-z0-9+/_=-]{{20}})(?:(?!AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}})[A-Za-z0-9+/_=-]){{20,}}+"
WINDOW = 20
# What one more occurrence adds to the sum of n * log2(n) over the characters of a window, by the occurrences so far.
GROWTH = [(n + 1) * math.log2(n + 1) - (n * math.log2(n) if n else 0.0) for n in range(WINDOW)]
# Bits per character that a window must reach, by the characters of its candidate.
# A window of 20 has at most 4.32 bits; random hex digits have about 3.3, random letters of one case 3.7.
LEAST_BITS = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z+/_=-]+$", 3.2), (r"^[A-Za-z0-9]+$", 3.75), (r"", 3.85))
# Strings that look random but are no secrets: numbers, UUIDs, content digests,
# and strings already found by their format. Each pattern covers the whole string.
ALLOWED = (r"^[0-9+/_=-]+$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"^md5[-=_]([0-9a-fA-F]{32}|[A-Za-z0-9+/_-]{22}(==)?)$", r"^sha1[-=_]([0-9a-fA-F]{40}|[A-Za-z0-9+/_-]{27}=?)$",
           r"^sha256[-=_]([0-9a-fA-F]{64}|[A-Za-z0-9+/_-]{43}=?)$", r"^sha384[-=_]([0-9a-fA-F]{96}|[A-Za-z0-9+/_-]{64})$",
           r"^sha512[-=_]([0-9a-fA-F]{128}|[A-Za-z0-9+/_-]{86}(==)?)$", f"^({ACCESS_KEY}|{HEX_STRING})$")
# Pairs of letters that are common in words. They make up most pairs of a word
# in European languages, and about a quarter of those of random letters.
WORD_PAIRS = """th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra
    ce li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie wh ee wi em ad ol
    rt po we na ul ni ts mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl ig tu ev ld ry mp fe bl ab gh ty op wo sa ay ex ke fr oo av
    ag if ap gr od bo sp rd do uc bu ei ov rm ep tt oc fa ef cu sc gi da cr cl du ga qu ue ba ls va um up lu ht au ck br ru""".split()
BLOCK = 256


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running combination of an array of non-negative numbers, block by block so that long arrays stay cheap."""
    step = lambda done, v: F.concat(done, F.array(combine(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)), v)))
    scan = lambda array: F.aggregate(array, F.array().cast("array<int>"), step)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
                         lambda b: scan(F.slice(values, b * BLOCK + 1, F.lit(BLOCK))))
    before = F.concat(F.array(F.lit(0)), scan(F.transform(blocks, lambda b: F.element_at(b, -1))))
    summed = F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), lambda b, start: F.transform(b, lambda v: combine(v, start)))
    return F.when(F.size(values) > 0, F.flatten(summed)).otherwise(F.array().cast("array<int>"))


def with_matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Add for each pattern a column with its leftmost non-overlapping matches in ``text``: (end, word).

    Each step is a column of its own, so that none is worked out twice.
    """
    none = F.array().cast("array<int>")
    found = texts.withColumns({f"{n}_words": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for n, p in patterns.items()})
    # What lies between the matches gives their places.
    found = found.withColumns({f"{n}_lengths": F.when(F.size(f"{n}_words") > 0, F.zip_with(
        F.slice(F.split("text", p, -1), F.lit(1), F.size(f"{n}_words")), f"{n}_words",
        lambda between, word: F.length(between) + F.length(word))).otherwise(none) for n, p in patterns.items()})
    found = found.withColumns({f"{n}_ends": running(F.col(f"{n}_lengths"), lambda a, b: a + b) for n in patterns})
    return found.withColumns({n: F.arrays_zip(F.col(f"{n}_ends").alias("end"), F.col(f"{n}_words").alias("word")) for n in patterns}).drop(
        *[f"{n}_{part}" for n in patterns for part in ("words", "lengths", "ends")])


def random_part(word: Column) -> Column:
    """First and last end of the windows of ``word`` with enough entropy, 0 and 0 if there is none.

    A window slides over the word. The counts of its characters, and with them
    its entropy, are updated for the character that enters and the one that leaves.
    Without digits in ``word``, windows that read like words don't count: those
    in which at least half of the pairs of letters are common in words.
    """
    letters = F.split(word, "")
    digits = word.rlike("[0-9]")
    common = [p for pair in WORD_PAIRS for p in (pair, pair.title(), pair.upper())]
    # 1 for each character that makes an uncommon pair with the one before it, -1 for a common pair.
    strange = F.when(digits, F.array_repeat(F.lit(0), F.length(word))).otherwise(F.zip_with(
        F.slice(F.concat(F.array(F.lit("")), letters), F.lit(1), F.length(word)), letters,
        lambda before, c: F.when(F.concat(before, c).isin(common), -1).when(F.concat(before, c).rlike("^[A-Za-z]{2}$"), 1).otherwise(0)))
    growth = F.array(*[F.lit(g) for g in GROWTH])
    least = F.coalesce(*[F.when(word.rlike(p), F.lit(bits)) for p, bits in LEAST_BITS])
    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("sum"), F.lit(0).alias("strange"),
                     # Held in the state, so that they are worked out once for a word and not for each window.
                     digits.alias("digits"), least.alias("least"),
                     F.lit(0).alias("first"), F.lit(0).alias("last"))

    def judged(state: Column, end: Column) -> tuple[Column, Column]:
        """First and last end of random windows, the one of ``state`` included, which ends at ``end``."""
        random = ((end >= WINDOW) & (state["digits"] | (state["strange"] > 0))
                  & (F.log2(F.lit(float(WINDOW))) - state["sum"] / WINDOW >= state["least"]))
        return F.when(random & (state["first"] == 0), end).otherwise(state["first"]), F.when(random, end).otherwise(state["last"])

    def slide(state: Column, move: Column) -> Column:
        # Candidates are ASCII: a character is a byte.
        window, enters, leaves = state["window"], move["enters"], move["leaves"]
        count = lambda letter: F.octet_length(window) - F.octet_length(F.replace(window, letter, F.lit("")))
        change = F.when(enters == leaves, 0.0).otherwise(
            F.get(growth, count(enters)) - F.when(leaves == "", 0.0).otherwise(F.get(growth, count(leaves) - 1)))
        first, last = judged(state, move["before"])
        return F.struct(F.concat(F.when(leaves == "", window).otherwise(F.substr(window, F.lit(2))), enters).alias("window"),
                        (state["sum"] + change).alias("sum"), (state["strange"] + move["strange"] - move["no_longer"]).alias("strange"),
                        state["digits"].alias("digits"), state["least"].alias("least"), first.alias("first"), last.alias("last"))

    leaving = F.slice(F.concat(F.array_repeat(F.lit(""), WINDOW), letters), F.lit(1), F.length(word))
    # A window has one pair less than characters.
    no_longer = F.slice(F.concat(F.array_repeat(F.lit(0), WINDOW - 1), strange), F.lit(1), F.length(word))
    moves = F.transform(F.arrays_zip(letters.alias("enters"), leaving.alias("leaves"), strange.alias("strange"), no_longer.alias("no_longer")),
                        lambda m, i: F.struct(*[m[c].alias(c) for c in ("enters", "leaves", "strange", "no_longer")], i.alias("before")))
    return F.aggregate(moves, start, slide, lambda s: F.struct(*[c.alias(n) for c, n in zip(judged(s, F.length(word)), ("first", "last"))]))


def allowed(word: Column) -> Column:
    return F.coalesce(*[F.when(word.rlike(p), F.lit(True)) for p in ALLOWED], F.lit(False))


def with_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as ``row``, with ``formatted`` and ``random``: spans (start, rank, end) in order of start, then kind.

    ``rank`` is the place in ``KINDS``; random spans come after these. Null and
    empty texts have no spans.
    """
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = with_matches(texts, dict(zip(KINDS, (ASSIGNED, ACCESS_KEY, HEX_STRING))) | {"candidate": CANDIDATE})
    value_length = lambda m: F.length(F.regexp_extract(m["word"], ASSIGNED, 2))
    kept = {"assign": F.filter("assign", lambda m: value_length(m) >= 6), "access": F.col("access"), "hex": F.col("hex")}
    placed = lambda matches, rank: F.transform(matches, lambda m: F.struct(
        (m["end"] - F.length(m["word"])).alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end")))
    formatted = F.concat(*[placed(kept[kind], rank) for rank, kind in enumerate(KINDS)])
    parts = F.transform(F.filter("candidate", lambda m: ~allowed(m["word"])), lambda m: F.struct(
        (m["end"] - F.length(m["word"])).alias("start"), random_part(m["word"]).alias("part")))
    random = F.transform(F.filter(parts, lambda m: m["part"]["last"] > 0), lambda m: F.struct(
        (m["start"] + m["part"]["first"] - WINDOW).alias("start"), F.lit(len(KINDS)).alias("rank"),
        (m["start"] + m["part"]["last"]).alias("end")))
    return found.select("row", F.array_sort(formatted).alias("formatted"), random.alias("random"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in (*KINDS, "entropy")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; texts without secrets, nulls included, stay as they are."""
    text = F.col("row").getField(text_col)
    found = with_secrets(docs, text_col).select("row", F.array_sort(F.concat("formatted", "random")).alias("spans")).withColumn(
        "reached", F.concat(F.array(F.lit(0)), running(F.transform("spans", lambda s: s["end"]), F.greatest)))
    # Before each span stands the text since the furthest end so far; a span inside another adds nothing.
    kept = F.zip_with(F.transform("spans", lambda s: s["start"]), F.slice("reached", F.lit(1), F.size("spans")), lambda start, since: F.when(
        start >= since, F.concat(F.substr(text, since + 1, start - since), F.lit(mask))).otherwise(""))
    clean = F.when(F.size("spans") > 0, F.concat(F.array_join(kept, ""), F.substr(text, F.element_at("reached", -1) + 1))).otherwise(text)
    return found.select(*[clean.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns])
