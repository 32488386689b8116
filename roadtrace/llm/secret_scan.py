"""Find credentials in texts with a trigram index in front of the regular expressions.

The rules' trigrams are looked up once in every text, which gives postings
(trigram, text).  A rule's Boolean trigram query intersects them to the few
texts that its expression can match, and only those are searched.  A rule
without mandatory trigrams searches every text.  All steps are DataFrame
expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtrace.llm.constants import constant_rows
from roadtrace.llm.trigrams import trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its matches count if ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


#: Runs of hexadecimal digits and access keys are greedy single classes, so a minimum length inside the
#: expression finds the same matches as a length test afterwards.
BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               group=2, min_length=12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

#: A private key from its BEGIN line to its END line.  Where END is missing it reaches to the last base64 line, of which
#: all but the last are long.  Line breaks may have become spaces or be written as backslash and letter.
PEM_KEY = (r"-----BEGIN (?:RSA |EC |DSA |OPENSSH )?PRIVATE KEY-----"
           r"(?:[^-]*+(?:-(?!----)[^-]*+){0,20}+-----END [A-Z\x20]*PRIVATE KEY-----"
           r"|(?:(?:\s|\\[nr])*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
           r"(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)++(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]++)?+)?+")

#: Published token forms of code hosts and chat services, and PEM private keys.
MORE_RULES = (
    SecretRule("codehost", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("pem", PEM_KEY),
)

RULES = BASE_RULES + MORE_RULES

SPAN = "struct<start:bigint,kind_no:int,end:bigint,kind:string>"


def trigram_postings(texts: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """The inverted index of the given trigrams: one row (trigram, key) per text that holds it, in either case."""
    lowered = texts.select(key, F.lower(text).alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(F.explode(held).alias("trigram"), key)


def candidate_rules(texts: DataFrame, key: str, text: str, rules: tuple[SecretRule, ...]) -> DataFrame | None:
    """Per text that some indexed rule can match: (key, kinds).  None if no rule has mandatory trigrams."""
    wanted = [(rule.kind, number, trigram, len(alternative))
              for rule in rules for number, alternative in enumerate(trigram_query(rule.pattern) or ())
              for trigram in sorted(alternative)]
    if not wanted:
        return None
    queries = constant_rows(texts.sparkSession, ("kind", "alternative", "trigram", "needed"), wanted)
    postings = trigram_postings(texts, key, text, sorted({w[2] for w in wanted}))
    met = (postings.join(F.broadcast(queries), "trigram").groupBy(key, "kind", "alternative")
           .agg(F.countDistinct("trigram").alias("found"), F.max("needed").alias("needed")).where("found = needed"))
    return met.groupBy(key).agg(F.collect_set("kind").alias("kinds"))


def rule_spans(text: Column, rule: SecretRule, kind_no: int) -> Column:
    """Leftmost, non-overlapping matches as an array of spans in code points, ends exclusive."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    measured = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    between = F.split(text, rule.pattern, -1)
    parts = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(matches, F.length).alias("size"),
                         F.transform(measured, F.length).alias("measured"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.coalesce(part["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        keep = part["measured"] >= rule.min_length
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, start, step, lambda state: state["spans"])


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[SecretRule, ...] = RULES,
                 spans: str = "spans") -> DataFrame:
    """Add the column ``spans``: all secrets of the text, by start and then in the rules' order.

    Null and empty texts have no spans.  Rows keep their columns, repeated
    rows stay repeated, and an input column named like the new one is
    replaced.  Spans of different rules may overlap.
    """
    kept = [c for c in docs.columns if c != spans]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), whole.alias("whole"))
    # Only a superset of the matching texts is needed, so a clash of two hashes does no harm.
    ids = [F.col(f"row.`{c}`") for c, kind in docs.dtypes if c in kept and c != text and kind in ("bigint", "int", "string")]
    rows = rows.withColumn("text_key", F.xxhash64("whole", *ids))
    found = candidate_rules(rows, "text_key", "whole", rules)
    rows = rows.join(found, "text_key", "left") if found is not None else rows.withColumn("kinds", F.lit(None).cast("array<string>"))
    none = F.array().cast(f"array<{SPAN}>")
    each = []
    for number, rule in enumerate(rules):
        possible = F.rlike("whole", F.lit(rule.pattern))
        if trigram_query(rule.pattern) is not None:
            possible = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False)) & possible
        each.append(F.when(possible, rule_spans(F.col("whole"), rule, number)).otherwise(none))
    return rows.select("row.*", F.array_sort(F.concat(*each)).alias(spans))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]", rules: tuple[SecretRule, ...] = RULES
                 ) -> DataFrame:
    """Replace every secret in the text by ``mask``; overlapping secrets become one.  A null text stays null."""
    found = find_secrets(docs, text, rules, spans="secret_spans")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        fresh = F.concat(state["done"], F.substring(F.col(f"`{text}`"), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int")),
                         F.lit(mask))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when((span["start"] >= state["at"]) , fresh).otherwise(state["done"]).alias("done"))

    masked = F.aggregate(F.col("secret_spans"), start, step, lambda state: F.concat(
        state["done"], F.substring(F.col(f"`{text}`"), (state["at"] + 1).cast("int"), F.length(F.col(f"`{text}`")))))
    masked = F.when(F.size("secret_spans") > 0, masked).otherwise(F.col(f"`{text}`"))
    return found.withColumn(text, masked).select([F.col(f"`{c}`") for c in docs.columns])
