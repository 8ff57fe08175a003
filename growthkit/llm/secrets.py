"""Secret scanning and redaction with Spark's own column functions only.

Strong patterns (assignments of passwords and the like, access identifiers, long hex
strings) are reported wherever they stand. Weak candidates are reported only as
part of a credential: a bare 40-character secret near an access identifier, and a
service address near both an identifier and a secret. "Near" is an interval join
within each text: the surroundings of all identifiers are merged into scopes, and
candidates are matched to the scopes they touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK, CUT = "\ue000", "\ue001"
"""Private-use characters put around matches; a text's own ones are read as blanks of equal length."""

KINDS = ("assign", "access", "hex", "secret", "endpoint")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"()(AKIA[A-Z0-9]{16,})"
HEX = r"()([0-9a-f]{24,})"
BARE_SECRET = r"()((?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{0,39}[0-9])(?=[A-Za-z0-9+/]{0,39}[a-z])(?=[A-Za-z0-9+/]{0,39}[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/]))"
ENDPOINT = r"""()(https?://[^\s"'<>\x00-\x20]+)"""

LEAST_VALUE = 6
SCOPE = 400
"""How many characters apart the parts of one credential may stand."""
CHUNK = 256

_SPAN = "array<struct<start:int,rank:int,end:int,value:int,kind:string>>"


def _none() -> Column:
    return F.array().cast(_SPAN)


def _running(sizes: Column) -> Column:
    """Running totals before each element; in chunks, so that long arrays don't take quadratic time."""
    def totals(of: Column, base: Column) -> Column:
        grown = F.aggregate(of, F.array(base), lambda a, x: F.array_append(a, F.element_at(a, -1) + x))
        return F.slice(grown, F.lit(1), F.size(of))

    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / CHUNK).cast("int")), lambda c: F.slice(sizes, c * CHUNK + 1, F.lit(CHUNK)))
    bases = totals(F.transform(chunks, lambda c: F.aggregate(c, F.lit(0), lambda a, x: a + x)), F.lit(0))
    return F.flatten(F.zip_with(chunks, bases, totals))


def _with_spans(docs: DataFrame, text: str, name: str, pattern: str, kind: str, where: Column | None = None) -> DataFrame:
    """Add column ``name``: all leftmost, non-overlapping matches, ``value`` being where the second group starts."""
    marked = F.split(F.regexp_replace(F.col(text), F.lit(pattern), F.lit(f"{MARK}$1{CUT}$2{MARK}")), MARK, -1)
    docs = docs.withColumn("_pieces", marked if where is None else F.when(where, marked))
    sizes = F.transform("_pieces", lambda p, i: F.length(p) - i % 2)
    docs = docs.withColumn("_starts", F.when(F.size("_pieces") > 1, _running(sizes)))
    spans = F.transform(
        F.sequence(F.lit(1), F.size("_pieces") - 2, F.lit(2)),
        lambda i: F.struct(
            F.col("_starts")[i].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.col("_starts")[i + 1].alias("end"),
            (F.col("_starts")[i + 1] - F.length(F.substring_index(F.col("_pieces")[i], CUT, -1))).alias("value"), F.lit(kind).alias("kind")))
    return docs.withColumn(name, F.when(F.size("_pieces") > 1, spans).otherwise(_none()).cast(_SPAN)).drop("_pieces", "_starts")


def _scopes(spans: Column, reach: int) -> Column:
    """The surroundings of ordered spans, merged where they touch."""
    def add(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        new = F.struct((s.start - reach).alias("start"), (s.end + reach).alias("end"))
        joined = F.struct(last.start.alias("start"), F.greatest(last.end, new.end).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).end >= new.start),
                      F.array_append(F.slice(done, F.lit(1), F.size(done) - 1), joined)).otherwise(F.array_append(done, new))

    return F.aggregate(spans, F.array().cast("array<struct<start:int,end:int>>"), add)


def _touching(spans: str, scopes: str) -> Column:
    return F.filter(F.col(spans), lambda s: F.exists(F.col(scopes), lambda c: (s.start < c.end) & (s.end > c.start)))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``docs`` with ``secrets``: all findings in the whole ``text``, by start and then kind.

    A finding has ``start`` and ``end`` (code points, end exclusive), ``value`` (where
    the secret part starts) and ``kind``: ``assign``, ``access``, ``hex``, or, where its
    complements stand within ``scope`` characters, ``secret`` or ``endpoint``.
    Findings of different kinds may overlap. Null and empty texts have none. All other
    columns are kept as they are, but for an earlier ``secrets``, which is replaced.
    """
    own = [F.col(f"`{c}`") for c in docs.columns if c != "secrets"]
    held = docs.select(F.struct(*own).alias("_own"), F.translate(F.coalesce("text", F.lit("")), MARK + CUT, "\x02\x02").alias("_text"))
    for name, pattern in (("assign", ASSIGN), ("access", ACCESS), ("hex", HEX)):
        held = _with_spans(held, "_text", name, pattern, name)
    held = held.withColumn("assign", F.filter("assign", lambda s: s.end - s.value >= LEAST_VALUE))
    linked = F.size("access") > 0
    for name, pattern in (("secret", BARE_SECRET), ("endpoint", ENDPOINT)):
        held = _with_spans(held, "_text", name, pattern, name, where=linked)
    held = held.withColumn("_scopes", _scopes(F.col("access"), scope)).withColumn("secret", _touching("secret", "_scopes"))
    held = held.withColumn("endpoint", _touching("endpoint", "_scopes"))
    held = held.withColumn("_scopes", F.when(F.size("endpoint") > 0, _scopes(F.array_sort(F.concat("secret", "assign")), scope)))
    held = held.withColumn("endpoint", F.when(F.size("endpoint") > 0, _touching("endpoint", "_scopes")).otherwise(_none()))
    # Conditions on the findings stop at a generator. Otherwise the optimizer moves them down through all
    # steps and copies each step's expressions into them many times over.
    return held.select("_own", F.explode(F.array(F.array_sort(F.concat(*KINDS)))).alias("secrets")).select("_own.*", "secrets")


def span_list(secrets: Column) -> Column:
    """Findings as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """``docs`` with the secret part of every finding in ``text`` replaced; overlapping ones get one placeholder.

    Names of assigned variables and the text around stay. Texts without findings,
    null ones included, and all other columns are unchanged.
    """
    others = F.struct(F.lit(None).alias("text"), *(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    found = find_secrets(docs.select("text", others.alias("_others")))
    hidden = F.transform("secrets", lambda s: F.struct(s.value.alias("start"), s.end.alias("end")))
    found = found.withColumn("_hidden", F.when(F.size("secrets") > 0, _scopes(F.array_sort(hidden), 0)))
    kept = F.transform("_hidden", lambda s, i: F.substring(
        F.col("text"), F.when(i > 0, F.try_element_at(F.col("_hidden"), F.greatest(i, F.lit(1))).end).otherwise(0) + 1,
        s.start - F.when(i > 0, F.try_element_at(F.col("_hidden"), F.greatest(i, F.lit(1))).end).otherwise(0)))
    rest = F.substring(F.col("text"), F.element_at("_hidden", -1).end + 1, F.length("text"))
    clean = F.concat(F.array_join(kept, placeholder), F.lit(placeholder), rest)
    text = F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))
    return found.select(*((text if c == "text" else F.col("_others").getField(c)).alias(c) for c in docs.columns))
