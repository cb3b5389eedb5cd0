"""Secrets in texts, with weak candidates confirmed by what stands near them.

Long assigned values, access identifiers, long hexadecimal runs and URLs
with a login and password are reported wherever they stand. Other assigned
values, unnamed keys, logins and endpoints mean little alone: they are
reported where a complementary part of the credential stands near, that is
an identifier or an endpoint for a secret, and the other way round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: At most so many characters lie between the parts of one credential.
SCOPE_CHARS = 400

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
#: A value up to its closing quote, or up to white space.
_ANY_VALUE = r"""((?<=")[^"\n]+(?=")|(?<=')[^'\n]+(?=')|[^\s"']\S*)"""
_KEY_NAMES = r"secret[_-]?(?:access[_-]?)?key|(?:access|account|private|auth)[_-]?key|api-key|passphrase|passcode|pwd"
_URL_LOGIN = r"""[^\s/?#:@"'<>]*:([^\s/"'<>]+)@"""
_BASE64 = "[A-Za-z0-9+/]"
#: Pattern of each kind, the group whose length counts, and its least length. The kinds are in
#: the order in which spans that start together are listed.
PATTERNS = {
    "assign": (rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNED}([A-Za-z0-9+/_.=-]+)", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "login": (rf"(?i:user(?:name)?|login|account|client_?id|access_?key_?id){_ASSIGNED}([A-Za-z0-9@+/_.=-]+)", 1, 3),
    "endpoint": (rf"[a-z][a-z0-9+]{{1,15}}://(?!{_URL_LOGIN})[A-Za-z0-9][A-Za-z0-9._~:/?#@!&*+,;=%-]+", 0, 8),
    "short_secret": (rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNED}{_ANY_VALUE}", 1, 4),
    "secret_key": (rf"(?i:{_KEY_NAMES}){_ASSIGNED}{_ANY_VALUE}", 1, 4),
    # 40 characters with a capital, a small letter and a digit
    "unnamed_key": (
        rf"(?<!{_BASE64})(?={_BASE64}{{40}}(?!{_BASE64}))(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9]){_BASE64}{{40}}",
        0,
        40,
    ),
    "url_login": (rf"""[a-z][a-z0-9+]{{1,15}}://{_URL_LOGIN}[^\s"'<>]+""", 1, 1),
}
#: Texts without any of these, lower-cased, cannot match; looking for them is far cheaper.
HINTS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "login": ("user", "login", "account", "client", "access"),
    "endpoint": ("://",),
    "short_secret": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "secret_key": ("key", "passphrase", "passcode", "pwd"),
    "url_login": ("://",),
}
KINDS = tuple(PATTERNS)
BASE_KINDS = ("assign", "access", "hex")
#: Kinds that need no other part.
STRONG_KINDS = (*BASE_KINDS, "url_login")
#: Parts of a credential by role; a weak part needs one of the other role near it.
WEAK_SECRETS = ("short_secret", "secret_key", "unnamed_key")
SECRETS = ("assign", "url_login", *WEAK_SECRETS)
PLACES = ("access", "login", "endpoint", "url_login")


def _order() -> Column:
    return F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")


def _matches(kind: str) -> Column:
    """struct of kind and, for each match in order, the characters before it, its own and those that count."""
    pattern, group, _ = PATTERNS[kind]
    text = F.col("text")
    lengths = [
        F.transform(F.split(text, pattern, -1), F.length),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length),
    ]
    found = F.arrays_zip(*(x.alias(n) for x, n in zip(lengths, ("gap", "own", "counted"))))
    hinted = reduce(Column.__or__, [F.contains("lowered", F.lit(h)) for h in HINTS.get(kind, ("",))])
    return F.struct(F.lit(kind).alias("kind"), F.when(hinted, F.when(text.rlike(pattern), found)).alias("found"))


def credential_parts(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, kind, start, end) of all matches, weak ones included, once for equal rows.

    Positions are code points, end exclusive. Weak secrets inside another secret are left out.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.lower("text").alias("lowered"))
    rows = rows.select("doc_id", "text_hash", F.explode(F.array(*map(_matches, PATTERNS))).alias("k"))
    rows = rows.where("k.found is not null").select("doc_id", "text_hash", "k.kind", "k.found")
    rows = rows.dropDuplicates(["doc_id", "text_hash", "kind"])
    one_by_one = rows.select("doc_id", "text_hash", "kind", F.posexplode("found").alias("at", "m"))
    so_far = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("at")
    least = F.create_map(*[F.lit(x) for kind, (_, _, least) in PATTERNS.items() for x in (kind, least)])
    parts = (
        one_by_one.withColumn("end", F.sum(F.col("m.gap") + F.col("m.own")).over(so_far))
        .where(F.col("m.counted") >= least[F.col("kind")])  # not the text behind the last match
        .select("doc_id", "text_hash", "kind", (F.col("end") - F.col("m.own")).alias("start"), "end")
    )
    secrets = Window.partitionBy("doc_id", "text_hash", F.col("kind").isin(*SECRETS))
    earlier = secrets.orderBy("start", F.desc("end"), _order()).rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(earlier) >= F.col("end"), F.lit(False))
    return parts.withColumn("covered", covered).where(~(F.col("kind").isin(*WEAK_SECRETS) & F.col("covered"))).drop("covered")


def linked_parts(parts: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """parts without the weak ones that have no complementary part within scope_chars characters."""
    text = Window.partitionBy("doc_id", "text_hash")
    secret = F.col("kind").isin(*SECRETS)

    def near(kinds: tuple[str, ...]) -> Column:
        other = F.col("kind").isin(*kinds)
        last_end = F.max(F.when(other, F.col("end"))).over(text.orderBy("start"))
        next_start = F.min(F.when(other, F.col("start"))).over(text.orderBy(F.desc("start")))
        before, after = F.col("start") - last_end <= scope_chars, next_start - F.col("end") <= scope_chars
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    marked = parts.withColumns({"place_near": near(PLACES), "secret_near": near(SECRETS)})
    linked = F.when(secret, F.col("place_near")).otherwise(F.col("secret_near"))
    return marked.where(F.col("kind").isin(*STRONG_KINDS) | linked).select(parts.columns)


def credentials(docs: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """(doc_id, found) for every row of docs (doc_id, text).

    found lists struct(start, order, kind, end) by start and kind; it is
    empty for texts without a credential, null and empty ones included.
    """
    kept = linked_parts(credential_parts(docs), scope_chars)
    spans = F.sort_array(F.collect_list(F.struct("start", _order().alias("order"), "kind", "end"))).alias("found")
    found = kept.groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_text")).agg(spans)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_text"))
    none = F.array().cast(found.schema["found"].dataType)
    return rows.join(found, same, "left").select("doc_id", F.coalesce("found", none).alias("found"))


def span_text(found: Column) -> Column:
    """Comma-joined kind:start:end of a list of spans."""
    return F.concat_ws(",", F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
