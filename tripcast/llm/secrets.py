"""Find credentials in texts, and link the parts of multipart credentials.

Strong patterns are reported wherever they occur.  Weak candidates (a user
name, a random-looking string, the address of a service) mean nothing alone:
they are reported only when the parts that complete a credential lie within
``scope`` characters.  The link is a range join of each document's parts on
their positions, done as one window per document, so no pairs are made.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Part(NamedTuple):
    kind: str
    pattern: str  # its one group holds the value
    least: int  # characters of the value
    role: str
    strong: bool


PARTS = [
    Part("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         12, "secret", True),
    Part("access", r"(AKIA[A-Z0-9]+)", 18, "identifier", True),
    Part("hex", r"([0-9a-f]{16,})", 16, "digits", True),
    Part("identifier", r"""(?i:user(?:_?name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@+-]+)""",
         3, "identifier", False),
    Part("random", r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Za-z+/_-]*+[0-9])(?=[A-Z0-9+/_-]*+[a-z])"
                   r"([A-Za-z0-9+/_-]{20,}=*)", 20, "secret", False),
    Part("endpoint", r"""((?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+)""", 8, "endpoint", False),
]
#: A weak part is reported if all of these roles occur in its scope.
COMPLETED_BY = {"secret": ["identifier"], "identifier": ["secret"], "endpoint": ["identifier", "secret"]}
STRONG = [p.kind for p in PARTS if p.strong]


def _spans(text: str, number: int) -> Column:
    """All matches of one pattern with their positions, which follow from the lengths of what lies between them."""
    part, hits = PARTS[number], F.col(f"_hits{number}")
    lengths = F.zip_with(F.split(text, part.pattern), hits, lambda gap, hit: F.struct(
        F.length(gap).alias("gap"), F.length(hit).alias("hit")))
    edges = F.aggregate(lengths, F.array(F.lit(0)), lambda at, n: F.concat(
        at, F.array(F.element_at(at, -1) + n["gap"], F.element_at(at, -1) + n["gap"] + n["hit"])))
    spans = F.zip_with(hits, F.sequence(F.lit(0), F.size(hits) - 1), lambda hit, i: F.struct(i.alias("i"), hit.alias("hit")))
    spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["hit"], part.pattern, 1)) >= part.least)
    spans = F.transform(F.array(F.struct(edges.alias("edges"), spans.alias("spans"))), lambda x: F.transform(
        x["spans"], lambda s: F.struct(F.get(x["edges"], 2 * s["i"] + 1).alias("start"), F.lit(number).alias("part"),
                                       F.get(x["edges"], 2 * s["i"] + 2).alias("end"))))
    return F.when(F.size(hits) > 0, F.get(spans, F.lit(0)))


def find_secrets(docs: DataFrame, text: str, keep: list[str] | None = None, scope: int = 300) -> DataFrame:
    """Add ``secrets``: an array of (start, end, kind) ordered by start and kind; positions count code points.

    ``keep`` names the columns to return, all by default; a column named secrets is replaced.  A null or empty text has
    an empty array.  Repeated rows are searched each on their own.  Matches of one pattern never overlap; those of
    different patterns may.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "secrets"]
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct(*keep).alias("row"), whole.alias("_text"), F.monotonically_increasing_id().alias("key"))
    rows = rows.select("*", *[F.regexp_extract_all("_text", F.lit(p.pattern), F.lit(0)).alias(f"_hits{i}")
                              for i, p in enumerate(PARTS)])
    none = F.array().cast("array<struct<start:int,part:int,end:int>>")
    spans = F.concat(*[F.coalesce(_spans("_text", i), none) for i in range(len(PARTS))])
    parts = rows.select("row", "key", F.posexplode_outer(spans).alias("n", "span")) \
                .select("key", F.when(F.coalesce("n", F.lit(0)) == 0, F.col("row")).alias("row"), "span.*")

    role = F.element_at(F.array(*[F.lit(p.role) for p in PARTS]), F.col("part") + 1)
    strong = F.element_at(F.array(*[F.lit(p.strong) for p in PARTS]), F.col("part") + 1)
    near = Window.partitionBy("key").orderBy("start").rangeBetween(-scope, scope)
    parts = parts.withColumn("role", role).withColumn("strong", strong)
    parts = parts.select("*", *[F.max(F.col("role") == r).over(near).alias(f"near_{r}") for r in ("identifier", "secret")])
    linked = F.lit(False)
    for own, others in COMPLETED_BY.items():
        complete = F.lit(True)
        for other in others:
            complete = complete & F.col(f"near_{other}")
        linked = linked | ((F.col("role") == own) & complete)
    reported = F.when(F.col("strong") | linked, F.struct("start", "part", "end"))
    kinds = F.array(*[F.lit(p.kind) for p in PARTS])
    found = parts.groupBy("key").agg(F.first("row", ignorenulls=True).alias("row"),
                                     F.sort_array(F.collect_list(reported)).alias("spans"))
    return found.select("row.*", F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.element_at(kinds, s["part"] + 1).alias("kind"))).alias("secrets"))


def redacted(text: str, secrets: str = "secrets", mark: str = "[REDACTED]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans give one mark.  Null stays null."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mark))).otherwise(done["out"])
        return F.struct(out.alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    rest = F.aggregate(secrets, start, cut, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, rest).otherwise(F.col(text))
