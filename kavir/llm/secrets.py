"""Secret scanning with an incremental ledger of text blobs.

Every version of every document is addressed by the SHA-256 of its text. The ledger keeps
one row per scanned blob with the rule versions it was scanned under and the spans found,
so a later run scans only blob and rule-version pairs it has not seen. Findings are joined
back to all rows that hold the blob.

Null text counts as empty. Spans are code point offsets, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kavir.llm.key_filter import build_filter, maybe_in, slots_for
from kavir.llm.staging import read_corpus, staged
from kavir.session import work_dir
from kavir.sources.tables import read_if_stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: A private key from its BEGIN line through its END line. Where the END line is missing, the
#: key ends with its last base64 line; a long run of base64 counts wherever its line ends.
#: Repeated groups are possessive, which Java matches without recursion.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:(?:(?!-----)[\s\S])*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|(?:\s*+(?:Proc-Type|DEK-Info):\s*+\S++)*+"
    r"(?:\s*+(?:[A-Za-z0-9+/=\\]{30,}+|[A-Za-z0-9+/=\\]++(?=[ \t\r]*+(?:\n|\z))))*+)"
)

#: Rules in report order. The first three are the base kinds; lengths that a pattern can
#: state without changing where matches start are part of the pattern.
RULES = (
    Rule(
        "assign",
        1,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
    Rule("private_key", 2, _PRIVATE_KEY),
)
BASE_KINDS = ("assign", "access", "hex")
MASK = "[REDACTED]"
#: Matches whose places are added up in one go.
STRETCH = 200
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _pieces(text: Column, rule: Rule) -> tuple[Column, Column, Column]:
    """The texts between matches, the matches, and the values that must be long enough."""
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else hits
    return F.split(text, rule.pattern, -1), hits, values


def find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Leftmost non-overlapping spans of one rule.

    Matches carry no positions, so a span's start is the length of all text before it: the
    pieces between matches and the earlier matches, summed along the text.
    """
    before, hits, values = _pieces(text, rule)
    steps = F.zip_with(
        F.slice(before, 1, F.size(hits)),
        F.arrays_zip(hits.alias("hit"), values.alias("value")),
        lambda gap, m: F.struct(
            F.char_length(gap).alias("gap"),
            F.char_length(m["hit"]).alias("length"),
            (F.char_length(m["value"]) >= rule.least).alias("valid"),
        ),
    )

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + step["length"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        spans = F.when(step["valid"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.cast(SPANS).alias("spans"))

    empty = F.array().cast(SPANS)

    def add_stretch(state: Column, stretch: Column) -> Column:
        within = F.aggregate(stretch, F.struct(state["at"].alias("at"), empty.alias("spans")), add)
        joined = F.transform(  # a list of one, so that the stretch is walked once for both fields
            F.array(within),
            lambda s: F.struct(s["at"].alias("at"), F.concat(state["parts"], F.array(s["spans"])).cast(f"array<{SPANS}>").alias("parts")),
        )
        return joined[0]

    # A list grows by being copied. Stretches keep the lists short in a text with very many matches.
    def stretches(whole: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(STRETCH))
        return F.transform(firsts, lambda i: F.slice(whole, i, STRETCH))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("parts"))
    cut = F.transform(F.array(steps), stretches)[0]  # a list of one again: the text is searched once
    found = F.flatten(F.aggregate(cut, start, add_stretch, lambda state: state["parts"]))
    return F.when(text.rlike(rule.pattern), found).otherwise(empty)


def _mask(rule: Rule) -> Callable[[Column, Column], Column]:
    """Masks the value that ends a match; a value that is too short stays."""

    def mask(hit: Column, value: Column) -> Column:
        name = F.substr(hit, F.lit(1), F.char_length(hit) - F.char_length(value))
        return F.when(F.char_length(value) >= rule.least, F.concat(name, F.lit(MASK))).otherwise(hit)

    return mask


def redact(text: Column) -> Column:
    """The text with the value of every secret replaced by ``MASK``; other text is unchanged.

    Private keys go first: a mask inside a key's body would hide where the key ends.
    """
    for rule in sorted(RULES, key=lambda r: r.kind != "private_key"):
        between, hits, values = _pieces(text, rule)
        masked = F.zip_with(hits, values, _mask(rule))
        whole = F.zip_with(between, masked, lambda gap, hit: F.concat(gap, F.coalesce(hit, F.lit(""))))
        text = F.when(text.rlike(rule.pattern), F.array_join(whole, "")).otherwise(text)
    return text


def _unseen(versions: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """One row ``blob, text, seen`` for each blob that some rule version has not scanned.

    Blobs that surely occur once, and were surely never scanned, are taken where they are
    read; only the others are shuffled.
    """
    digests = staged(versions.select("blob"), "blob_digests")
    n_slots = slots_for(digests.count())
    repeated = staged(build_filter(digests, "blob", n_slots, at_least=2), "repeated_blobs")
    flagged = maybe_in(versions, F.col("blob"), repeated, n_slots, "again")
    first = flagged.filter("again").groupBy("blob").agg(F.first("text").alias("text"))
    blobs = flagged.filter(~F.col("again")).select("blob", "text").unionByName(first)
    none = F.array().cast("array<string>").alias("seen")
    if ledger is None:
        return blobs.select("blob", "text", none)
    seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    n_slots = slots_for(ledger.count())
    known = staged(build_filter(ledger.select("blob"), "blob", n_slots), "known_blobs")
    blobs = maybe_in(blobs, F.col("blob"), known, n_slots, "known")
    old = blobs.filter("known").join(seen, "blob", "left").select("blob", "text", F.coalesce("seen", none).alias("seen"))
    keys = F.array(*(F.lit(r.key) for r in RULES))
    old = old.filter(F.size(F.array_except(keys, "seen")) > 0)
    return blobs.filter(~F.col("known")).select("blob", "text", none).unionByName(old)


def scan(versions: DataFrame, ledger_path: str) -> DataFrame:
    """Bring the ledger at ``ledger_path`` up to date with the ``text`` of ``versions``.

    Returns the findings ``blob, spans`` of the current rule versions, blobs without any
    left out. Two runs must not append to one ledger at the same time.
    """
    spark = versions.sparkSession
    todo = _unseen(versions.select("blob", "text"), read_if_stored(spark, ledger_path))
    fresh = [F.when(F.array_contains("seen", r.key), F.array().cast(SPANS)).otherwise(find_spans(F.col("text"), r, i))
             for i, r in enumerate(RULES)]
    keys = F.array(*(F.lit(r.key) for r in RULES))
    todo.select(
        "blob", F.array_except(keys, "seen").alias("rules"), F.array_sort(F.concat(*fresh)).alias("spans")
    ).write.mode("append").parquet(ledger_path)
    # Spans of replaced rule versions stay in the ledger but are not reported.
    current = F.transform(F.array_intersect("rules", keys), lambda key: F.substring_index(key, "@", 1))
    return (
        spark.read.parquet(ledger_path)
        .filter(F.size("spans") > 0)
        .select("blob", F.filter("spans", lambda s: F.array_contains(current, s["kind"])).alias("spans"))
        .filter(F.size("spans") > 0)
        .groupBy("blob")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    )


def with_blob(docs: DataFrame) -> DataFrame:
    """``docs`` as ``doc`` rows with their ``text`` (null: empty) and its content address."""
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    return docs.select(F.struct("*").alias("doc")).select("doc", text.alias("text"), F.sha2(text, 256).alias("blob"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, ledger_path: str) -> DataFrame:
    """Per document the number of secrets of each base kind and where all secrets are.

    Columns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``; a document without
    secrets has zeros, the digest of an empty string and no spans.
    """
    versions = with_blob(docs)
    found = scan(versions, ledger_path)
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    found = found.select("blob", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
    found = staged(found, "blob_findings")  # read back, a blob with very many paths can be split in the join
    rows = versions.select(F.col("doc.doc_id").alias("doc_id"), "blob").join(found, "blob", "left")
    return rows.select(
        "doc_id",
        *(F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in BASE_KINDS),
        F.coalesce("base_sha256", F.sha2(F.lit(""), 256)).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )


def redact_secrets(docs: DataFrame, ledger_path: str) -> DataFrame:
    """``docs`` with secrets masked; rows without any, and all other columns, are unchanged.

    The blobs with findings become a filter, so clean rows pass without a shuffle. A false
    positive costs one more scan of a text and changes nothing. ``n_chars`` follows the text.
    """
    versions = with_blob(docs)
    found = staged(scan(versions, ledger_path).select("blob"), "blobs_with_secrets")
    n_slots = slots_for(found.count())
    dirty = staged(build_filter(found, "blob", n_slots), "secret_slots")
    text = F.when(F.col("dirty"), redact(F.col("text"))).otherwise(F.col("doc.text")).alias("text")
    rows = maybe_in(versions, F.col("blob"), dirty, n_slots, "dirty").select("doc", "dirty", text)
    columns = {c: F.col("doc")[c] for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("dirty"), F.char_length("text")).otherwise(F.col("doc.n_chars")).cast(
            docs.schema["n_chars"].dataType
        )
    return rows.select(*(c.alias(name) for name, c in columns.items()))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every text of ``documents``, scanned into a new ledger."""
    return secret_report(read_corpus(spark, base, "documents"), work_dir(spark, "llm/secret_ledger", fresh=True))
