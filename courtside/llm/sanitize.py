"""Personal data in texts, and the words that would still give it away.

Patterns find the protected mentions themselves: addresses, numbers and keys.
Removing them is not enough where a neighbouring word says what stood there.  How
much a word discloses is read off the corpus: with P(kind) the share of all words
that stand next to a mention of a kind, and P(kind | word) that share among the
occurrences of one word, the word carries log(P(kind | word) / P(kind)) of the
-log P(kind) it would take to know the mention is there.  Words beyond a share of
that information are removed near mentions; mentions are generalised to their kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.storage import stored

# Kinds of spans in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "secret", "term")

_LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"(?<![0-9A-Za-z])(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{32,}(?![0-9A-Za-z])")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# The same words for Spark's split.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        # What precedes this sign cannot belong to a later address.
        done = at + 1
        if start < at and domain:
            done = domain.end()
            yield start, done
        at = text.find("@", done)


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]


def _luhn(digits: list[int]) -> bool:
    doubled = (2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def mentions(text: str) -> list[tuple[int, str, int]]:
    """Protected mentions as (start, kind, end), in order of start and kind.

    Within a kind they are the leftmost that do not overlap; a match that fails its
    test (parts of an ip, digits of a card or phone number) is passed over.
    """
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text)
              if m.end() - m.start() > 13 and 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 10 <= len(_digits(m[0])) <= 15]
    found += [(m.start(), 4, m.end()) for m in _SECRET.finditer(text)]
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


def neighbours(text: str, found: list[tuple[int, str, int]], reach: int = 3) -> list[tuple]:
    """Words within ``reach`` words of each mention and outside all mentions:
    (word, kind, start, end, context)."""
    taken, out = [(a, b) for a, _, b in found], []
    for start, kind, end in found:
        # Whole words on both sides; a stretch of text longer than that is no word's neighbour.
        left = text[max(0, start - 64 * reach):start]
        before = [(m.start() + start - len(left), m.end() + start - len(left), m[0])
                  for m in _WORD.finditer(left)][-reach:]
        after = [(m.start() + end, m.end() + end, m[0])
                 for m in _WORD.finditer(text[end:end + 64 * reach])][:reach]
        context = " ".join(w for _, _, w in before + after)
        out += [(word.lower(), kind, a, b, context) for a, b, word in before + after
                if not any(x < b and a < y for x, y in taken)]
    return out


def find_mentions(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
                  ) -> DataFrame:
    """Mentions and their neighbours, one row per input row: doc_id, found, near."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [mentions(text or "") for text in batch["text"]]
            near = [neighbours(text, spans) if spans else []
                    for text, spans in zip(batch["text"], found)]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "found": [[dict(zip(("start", "kind", "end"), s)) for s in x] for x in found],
                "near": [[dict(zip(("word", "kind", "start", "end", "context"), s)) for s in x]
                         for x in near]})

    id_type = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        find, f"doc_id {id_type}, found array<struct<start:int,kind:string,end:int>>, "
              "near array<struct<word:string,kind:string,start:int,end:int,context:string>>")


def disclosing_words(documents: DataFrame, near: DataFrame, text_col: str = "text",
                     least_contexts: int = 5, disclosed: float = 0.9) -> DataFrame:
    """Words that give a kind of mention away: (word, kind, disclosure).

    ``near`` holds the neighbours of all mentions.  A word counts if it stands near
    mentions in ``least_contexts`` different contexts, so that copies of one text
    prove nothing, and carries at least the share ``disclosed`` of the information.
    """
    beside = stored(near.groupBy("word", "kind")
                    .agg(F.count("*").alias("n_near"), F.countDistinct("context").alias("contexts"))
                    .where(F.col("contexts") >= least_contexts), "words-near-mentions")
    words = documents.select(F.explode(F.split(F.lower(text_col), _BETWEEN_WORDS)).alias("word"))
    totals = (words.join(beside.select("word").distinct(), "word", "left_semi")
              .groupBy("word").agg(F.count("*").alias("n")))
    sizes = near.groupBy("kind").agg(F.count("*").alias("kind_n"))
    spaces = F.length(text_col) - F.length(F.replace(F.col(text_col), F.lit(" "), F.lit("")))
    everything = documents.agg(F.sum(spaces + 1).alias("all_n"))
    prior = F.col("kind_n") / F.greatest("all_n", F.col("kind_n") + 1)
    share = F.least(F.lit(1.0), F.col("n_near") / F.col("n"))
    return (beside.join(totals, "word").join(F.broadcast(sizes), "kind")
            .join(F.broadcast(everything))
            .select("word", "kind", (F.log(share / prior) / -F.log(prior)).alias("disclosure"))
            .where(F.col("disclosure") >= disclosed))


def find_disclosures(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     **limits) -> DataFrame:
    """All spans to sanitise: doc_id, found (mentions) and terms (words that give them away).

    Offsets count characters; ends are exclusive.  One row per input row; a null or
    empty text has no spans.  Ids may be missing or repeated.
    """
    found = stored(find_mentions(documents, id_col, text_col)
                   .withColumn("row", F.monotonically_increasing_id()), "mentions")
    near = found.select("row", F.explode("near").alias("near")).select("row", "near.*")
    words = stored(disclosing_words(documents, near, text_col, **limits), "disclosing-words")
    terms = (near.join(words, ["word", "kind"]).groupBy("row")
             .agg(F.sort_array(F.collect_set(F.struct("start", F.lit("term").alias("kind"), "end")))
                  .alias("terms")))
    return found.join(terms, "row", "left").select(
        "doc_id", "found", F.coalesce("terms", F.expr(
            "cast(array() as array<struct<start:int,kind:string,end:int>>)")).alias("terms"))


def sanitised(text: str, spans: list[tuple[int, str, int]]) -> str:
    """The text with mentions generalised to their kind and disclosing words removed."""
    out, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            out += [text[done:start], "" if kind == "term" else f"<{kind}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def sanitise(documents: DataFrame, text_col: str = "text", **limits) -> DataFrame:
    """The documents with sanitised texts; other columns and null texts stay as they are."""
    # Spans belong to rows, whose ids may be missing or repeated.
    numbered = stored(documents.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    spans = (find_disclosures(numbered, "__row", text_col, **limits).where("size(found) > 0")
             .select(F.col("doc_id").alias("__id"), F.concat("found", "terms").alias("__spans")))

    @F.pandas_udf("string")
    def clean(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([text if found is None or text is None else sanitised(
            text, [(s["start"], s["kind"], s["end"]) for s in found])
            for text, found in zip(texts, spans)], dtype=object)

    joined = numbered.join(spans, F.col("__row") == F.col("__id"), "left")
    return joined.select(*(
        F.when(F.col("__spans").isNull(), F.col(text_col)).otherwise(
            clean(text_col, "__spans")).alias(c) if c == text_col else F.col(f"`{c}`")
        for c in documents.columns))
