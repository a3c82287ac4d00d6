"""Find secrets in text by linking the parts of multi-part credentials.

Assignments to secret-like names, cloud access keys and long hex strings count on
their own.  Weaker candidates (a login name, an opaque 40-character string, an
endpoint address) are common in harmless text, so they are reported only where
complementary parts lie in the same paragraph or close by: an interval join of
identifiers, secrets and endpoints inside each text.  Everything is built from Spark's own functions and
works row by row, so no row's size or number of copies affects another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds found on their own, in report order: pattern, the group that counts, its least length.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Kinds that need complementary parts near them.
WEAK = {
    "login": (r"""(?i)\b(user|username|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@-]{3,}""", 0, 0),
    "opaque": (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 0),
    "endpoint": (r"""\b(https?|jdbc:[a-z]+|postgres|mysql|redis|amqp|s3)://[^\s"'<>]{4,}""", 0, 0),
}
KINDS = [*STRONG, *WEAK]
IDENTIFIERS, SECRETS = ("access", "login"), ("assign", "hex", "opaque")
#: Parts belong to one scope if no blank line lies between them, however far apart they are,
#: or if they are at most this many characters apart.
BLANK_LINES, SCOPE_CHARS = r"\n\s*\n|\r[ \t]*\r", 200


def _spans(text: Column, kind: str) -> Column:
    """The matches of one kind as structs of start, rank, end, kind and paragraph; offsets in code points.

    The text between matches and the matches themselves, laid end to end, give
    each match's place.  No match holds a line break, so the blank lines between
    matches number the paragraphs alike for every kind.
    """
    pattern, group, least = (STRONG | WEAK)[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    gaps = F.transform(
        F.split(text, pattern, -1), lambda g: F.struct(F.length(g).alias("size"), (F.size(F.split(g, BLANK_LINES, -1)) - 1).alias("blanks"))
    )
    parts = F.arrays_zip(gaps.alias("gap"), F.transform(found, F.length).alias("size"), counted.alias("counted"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,paragraph:int>>")

    def place(done: Column, part: Column) -> Column:
        start, paragraph = done["at"] + part["gap"]["size"], done["paragraph"] + part["gap"]["blanks"]
        end = start + part["size"]
        rank = F.lit(KINDS.index(kind)).alias("rank")
        span = F.struct(start.alias("start"), rank, end.alias("end"), F.lit(kind).alias("kind"), paragraph.alias("paragraph"))
        kept = F.when(part["counted"] >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), paragraph.alias("paragraph"), kept.alias("spans"))

    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.lit(0).alias("paragraph"), none.alias("spans")), place, lambda d: d["spans"])
    return F.when(F.size(found) > 0, placed).otherwise(none)


def _near(spans: Column, kinds: tuple[str, ...], span: Column) -> Column:
    """Whether a span of these kinds lies within the scope of another span, apart from it."""

    def apart(other: Column) -> Column:
        gap = F.greatest(other["start"] - span["end"], span["start"] - other["end"])
        return other["kind"].isin(*kinds) & (gap >= 0) & ((gap <= SCOPE_CHARS) | (other["paragraph"] == span["paragraph"]))

    return F.exists(spans, apart)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: the reported spans of ``text``, by start and kind.

    Each is a struct of start, end (code points, end exclusive) and kind.  A weak
    identifier needs a secret near it, a weak secret an identifier, an endpoint
    both.  Missing and empty texts have none; repeated rows are judged alike; an
    input column named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    strong = F.concat(*[_spans(text, k) for k in STRONG])
    weak = F.concat(*[_spans(text, k) for k in WEAK])
    found = docs.withColumn("secrets", F.struct(strong.alias("strong"), weak.alias("weak")))

    parts = F.concat("secrets.strong", "secrets.weak")
    identified = lambda s: _near(parts, IDENTIFIERS, s)
    keyed = lambda s: _near(parts, SECRETS, s)
    linked = F.filter(
        "secrets.weak",
        lambda s: F.when(s["kind"] == "login", keyed(s)).when(s["kind"] == "opaque", identified(s)).otherwise(identified(s) & keyed(s)),
    )
    reported = F.array_sort(F.concat("secrets.strong", linked))
    return found.withColumn("secrets", F.transform(reported, lambda s: F.struct(s["start"], s["end"], s["kind"])))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Overwrite every reported secret in ``text`` with asterisks of the same length.

    Lengths and offsets stay as they were; a missing text stays missing.
    """

    def hide(text: Column, span: Column) -> Column:
        size = (span["end"] - span["start"]).cast("int")
        return F.overlay(text, F.repeat(F.lit("*"), size), span["start"] + 1, size)

    masked = find_secrets(docs.withColumn("__kept", F.struct(*[docs[f"`{c}`"] for c in docs.columns])))
    return masked.select("__kept.*", F.aggregate("secrets", F.col("text"), hide).alias("__masked")).select(
        *[F.col("__masked").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    )
