r"""Find credentials in texts and tell live ones from widely copied examples.

Patterns find candidates: assignments such as ``token = "..."``, cloud access
keys, long hexadecimal strings, and prefixed or mixed-case keys that only look like
credentials. Whether a candidate of the last kind counts is settled by ownership over the whole
corpus: hashes of the candidate values are aggregated by distinct repositories
and owners. A value that few owners hold is theirs and probably live; one that
many hold is a copied example, such as a key from a tutorial.

Spans are found with SQL functions only. Splitting a text at a pattern gives the gaps between its
matches; matches become rows, and running sums of gap and match lengths over them are the positions. So
the time for a text grows with the number of its matches, however many there are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.session import written

#: Kind, pattern, and the group that must reach the least length. Kinds are in the order in which equal starts are listed.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: From the BEGIN line to the END line, whatever the line breaks and headers. A key cut off before its END line goes as far as
#: header lines and key characters do. Possessive groups keep Java's matcher from recursing on long keys.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*+(?:-{1,4}+[^-]++)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|(?:(?:\s|\\+[rn])*+[A-Za-z0-9-]++:[^\r\n\\]*+)*+[A-Za-z0-9+/=\s\\]{16,}+)"
)
#: Keys with a vendor's prefix, passwords in connection strings and private key blocks: counted only where few owners hold them.
OWNED_KINDS = (
    ("prefixed", r"\b(?:gh[pousr]_|xox[abpr]-|sk_live_|glpat-)[A-Za-z0-9_-]{16,}", 0, 20),
    ("url_login", r"://[^\s:/@]++:[^\s:/@]{6,}+@", 0, 12),
    ("private_key", PRIVATE_KEY, 0, 64),
)
#: Cheap tests that hold for every text with a match of the kind.
HINTS = {
    "assign": r"(?i:pass(?:word|wd)|secret|token|api_?key)", "access": "AKIA", "hex": r"[0-9a-f]{24}",
    "prefixed": r"(?:gh[pousr]_|xox[abpr]-|sk_live_|glpat-)", "url_login": r"://[^\s/@]+@", "private_key": "PRIVATE KEY-----",
}


MATCH = "struct<rank:int,kind:string,place:int,gap:int,hit:int,gap_bytes:int,hit_bytes:int,value:string>"


def _matches(text: Column, kind: str, rank: int, pattern: str, group: int) -> Column:
    """All matches of one kind, leftmost and non-overlapping: the value of each, its length and that of the gap before it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    core = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    pieces = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"), found.alias("hit"), core.alias("value"))

    def match(x: Column, i: Column) -> Column:
        sizes = [size(x[c]).alias(f"{c}{unit}") for unit, size in (("", F.length), ("_bytes", F.octet_length)) for c in ("gap", "hit")]
        return F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), i.alias("place"), *sizes, x["value"].alias("value"))

    return F.when(text.rlike(HINTS[kind]), F.transform(pieces, match).cast(f"array<{MATCH}>"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _placed(matches: DataFrame, keys: list[str]) -> DataFrame:
    """Matches, a row each, as spans with their positions in code points and bytes."""
    so_far = Window.partitionBy("row", "match.rank").orderBy("match.place")
    ends = {unit: F.sum(F.col(f"match.gap{unit}").cast("long") + F.col(f"match.hit{unit}")).over(so_far).cast("int") for unit in ("", "_bytes")}
    span = F.struct(
        (F.col("_end") - F.col("match.hit")).alias("start"), "match.rank", "match.kind", F.col("_end").alias("end"),
        (F.col("_end_bytes") - F.col("match.hit_bytes")).alias("from_byte"), F.col("_end_bytes").alias("to_byte"),
    )
    least = F.create_map(*[F.lit(x) for i, (*_, n) in enumerate(KINDS + OWNED_KINDS) for x in (i, n)])
    placed = matches.select("*", *[total.alias(f"_end{unit}") for unit, total in ends.items()])
    return placed.where(F.length("match.value") >= least[F.col("match.rank")]).select(*keys, span.alias("span"), F.sha2("match.value", 256).alias("hash"))


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "source", example_owners: int = 3) -> DataFrame:
    """Credentials of each document and how many owners hold them.

    ``docs`` needs ``doc_id``, ``text`` and the columns that name owner and repository. Returns
    one row per row of ``docs``: ``doc_id``, ``base_spans`` (pattern matches), ``spans`` (these and the
    owned kinds that fewer than ``example_owners`` owners hold), both arrays by start, then kind, of
    ``(start, rank, kind, end)`` and what :func:`mask_spans` needs, ``n_live`` and ``n_examples``: how many
    of the document's candidates are owner-specific and how many are widely copied.
    A NULL text has no spans; a NULL owner or repository counts as one more owner. Rows that repeat in
    full get a row each.
    """
    text = F.coalesce("text", F.lit(""))
    found = [F.coalesce(_matches(text, k, i, p, g), F.array().cast(f"array<{MATCH}>")) for i, (k, p, g, _) in enumerate(KINDS + OWNED_KINDS)]
    named = docs.select("doc_id", F.col(owner).alias("owner"), F.col(repository).alias("repository"), "text")
    narrow = written(named.select("doc_id", "owner", "repository", F.concat(*found).alias("matches"), F.monotonically_increasing_id().alias("row")), "secret-matches")
    keys = ["row", "owner", "repository"]
    each = written(_placed(narrow.select(*keys, F.explode("matches").alias("match")), keys), "secret-spans")
    # A value that one owner repeats thousands of times is one row from here on. Structs let NULL count as a name.
    holders = each.select("hash", "repository", "owner").distinct()
    spread = holders.groupBy("hash").agg(
        F.count_distinct(F.struct("owner")).alias("owners"), F.count_distinct(F.struct("repository")).alias("repositories")
    )
    example = (F.col("owners") >= example_owners) & (F.col("repositories") >= example_owners)
    judged = each.join(spread.select("hash", example.alias("example")), "hash")
    # How far the spans before a kept one reach, so that overlapping ones can be masked piece by piece.
    counts = (F.col("span.rank") < len(KINDS)) | ~F.col("example")
    before = Window.partitionBy("row").orderBy("span.start", "span.rank").rowsBetween(Window.unboundedPreceding, -1)
    covered = [F.coalesce(F.max(F.when(counts, F.col(c))).over(before), F.lit(0)).alias(name) for c, name in (("span.end", "covered"), ("span.to_byte", "covered_bytes"))]
    judged = judged.select("row", "example", counts.alias("counts"), F.struct("span.*", *covered).alias("span"))
    by_row = judged.groupBy("row").agg(
        F.count_if("example").alias("n_examples"),
        F.count_if(~F.col("example")).alias("n_live"),
        F.array_sort(F.collect_list(F.when(F.col("counts"), F.col("span")))).alias("spans"),
    )
    found = narrow.select("doc_id", "row").join(by_row, "row", "left")
    spans = F.coalesce("spans", F.array().cast(by_row.schema["spans"].dataType))
    return found.select(
        "doc_id", F.filter(spans, lambda s: s["rank"] < len(KINDS)).alias("base_spans"), spans.alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_examples", F.lit(0)).alias("n_examples"),
    )


def mask_spans(text: Column, spans: Column, filler: str = "*") -> Column:
    """``text`` with every code point of the ``spans`` of :func:`scan_secrets` replaced by ``filler``; lengths and positions stay."""

    def piece(raw: Column, s: Column) -> Column:
        """The text between the spans before and this one, and this one's mask."""
        plain = F.substring(raw, s["covered_bytes"] + 1, F.greatest(s["from_byte"] - s["covered_bytes"], F.lit(0)))
        return F.concat(plain.cast("string"), F.repeat(F.lit(filler), F.greatest(s["end"] - F.greatest(s["start"], s["covered"]), F.lit(0))))

    def rebuilt(raw: Column) -> Column:
        reached = F.array_max(F.transform(spans, lambda s: s["to_byte"]))
        return F.concat(F.array_join(F.transform(spans, lambda s: piece(raw, s)), ""), F.substring(raw, reached + 1, F.octet_length(raw)).cast("string"))

    # An array of the text alone hands it to all pieces as one value; a column would be copied for each.
    return F.when(F.size(spans) > 0, F.transform(F.array(text.cast("binary")), rebuilt)[0]).otherwise(text)
