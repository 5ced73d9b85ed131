"""Text jobs over the assistant's chat log (conv_id, turn, role, text).

The per-message helpers of a chat assistant (history context, error labels,
the read-only statement gate, entity tagging) run here as column expressions
and joins over the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.parse import strip_ws
from courtside.operators.running import with_last_rows

# Entries of the history context and the characters kept of each text.
CONTEXT_TURNS = 6
CONTEXT_CHARS = 200
# Turns of a conversation that one task sorts.
BLOCK_TURNS = 500


def any_phrase(*phrases: str, gap: str = " ") -> str:
    """Pattern for any of the phrases as whole words, with ``gap`` between words."""
    return "(?:" + "|".join(rf"\b{gap.join(p.split())}\b" for p in phrases) + ")"


_ABSENT = any_phrase("not found", "does not exist", "not exist")

# Error labels in rule order (first match wins); 'unknown' when none matches.
ERROR_RULES = (
    ("syntax_error", any_phrase("syntax error", "parser error", gap=r"\s+")),
    ("missing_column", f"{any_phrase('column')}.*{_ABSENT}"),
    ("missing_table", f"{any_phrase('table')}.*{_ABSENT}"),
    ("type_mismatch", any_phrase("type mismatch", "cannot be cast", "conversion failed",
                                 "invalid type")),
    ("permission", any_phrase("permission", "not authorized", "not allowed", "access denied")),
)
UNKNOWN_LABEL = "unknown"

# Statement words that make a text more than a read-only query.
DENY_WORDS = ("CREATE", "DROP", "ALTER", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REPLACE",
              "GRANT", "REVOKE", "EXEC", "EXECUTE", "LOAD", "IMPORT", "ATTACH", "DETACH")

# A word boundary that also treats accented letters as word characters.
_WORD = r"[\p{L}\p{N}_]"
_BEFORE = f"(?<!{_WORD})"
_AFTER = f"(?!{_WORD})"


def chat_history_context(conversations: DataFrame, turns: int = CONTEXT_TURNS,
                         chars: int = CONTEXT_CHARS) -> DataFrame:
    """For every turn, the last ``turns`` entries of its conversation up to it, oldest
    first, one per line: '[role: "first 200 characters"]'.

    A conversation is handled in blocks of turns, and each block is given the last
    entries before it, so even a very long one is spread over tasks.
    """
    rows = conversations.where(F.col("turn").isNotNull())
    entry = F.concat(F.lit("["), F.coalesce(F.col("role"), F.lit("unknown")), F.lit(': "'),
                     F.substring(F.coalesce(F.col("text"), F.lit("")), 1, chars), F.lit('"]'))
    rows = with_last_rows(rows.select("conv_id", "turn", "role", "text"), ["conv_id"], F.floor(F.col("turn") / BLOCK_TURNS),
                          ["turn", "role", "text"], entry, turns - 1, "before", nulls_first=True)
    return rows.select("conv_id", "turn", "role",
                       F.array_join(F.concat("before", F.array(entry)), "\n").alias("context"))


def error_label(text: Column) -> Column:
    t = F.lower(text)
    label = F.lit(UNKNOWN_LABEL)
    for name, pattern in reversed(ERROR_RULES):
        label = F.when(t.rlike(f"(?s){pattern}"), F.lit(name)).otherwise(label)
    return F.when(text.isNull() | (text == ""), F.lit(UNKNOWN_LABEL)).otherwise(label)


def chat_error_labels(conversations: DataFrame) -> DataFrame:
    """Messages per error label; all labels listed, zero counts included."""
    labelled = conversations.select(error_label(F.col("text")).alias("label"))
    names = [n for n, _ in ERROR_RULES] + [UNKNOWN_LABEL]
    agg = labelled.agg(*[F.count(F.when(F.col("label") == n, 1)).alias(n) for n in names])
    pairs = [F.struct(F.lit(n).alias("label"), F.col(n).alias("messages")) for n in names]
    return agg.select(F.inline(F.array(*pairs)))


def text_policy_scan(conversations: DataFrame) -> DataFrame:
    """Leading-word gate and deny-listed statement words for every chat text."""
    rows = conversations.where(F.col("text").isNotNull())
    pattern = "(?i)" + _BEFORE + "(" + "|".join(DENY_WORDS) + ")" + _AFTER
    words = F.array_distinct(F.transform(F.regexp_extract_all(F.col("text"), F.lit(pattern), 1),
                                         lambda w: F.upper(w)))
    hits = F.when(F.size(words) > 0, F.array_join(F.array_sort(words), ", "))
    starts = F.upper(strip_ws(F.col("text"))).startswith("SELECT")
    out = rows.select("conv_id", "turn", starts.alias("starts_select"), hits.alias("hits"))
    return out.withColumn("safe", F.col("starts_select") & F.col("hits").isNull())


# A text in parts: words, and every other character by itself.
_PARTS = rf"{_WORD}+|[^\p{{L}}\p{{N}}_]"


def _parts(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_PARTS), F.lit(0))


def _found_phrases(messages: DataFrame, phrases: DataFrame) -> DataFrame:
    """Phrases (entity_type, entity_id, entity, phrase) that the messages (conv_id, turn, text) hold.

    At every part of a text begins a sequence as long as the longest phrase.  It meets the
    phrases with the same first part, and those that equal its beginning are found.  A
    phrase that begins or ends with another character than a letter or digit needs one
    beside it, or the end of the text.
    """
    named = phrases.where(F.trim("phrase") != "").withColumn("parts", _parts(F.col("phrase"))).withColumn(
        "first", F.get("parts", F.lit(0)))
    longest = named.agg(F.max(F.size("parts"))).first()[0] or 0
    # Each sequence has the part before it in front, which is blank at the start of the text.
    texts = messages.select("conv_id", "turn", F.concat(F.array(F.lit(" ")), _parts(F.col("text"))).alias("all"))
    sequences = texts.where(F.size("all") > 1).select("conv_id", "turn", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("all") - 1), lambda i: F.slice("all", i, longest + 2))).alias("here"))
    size = F.size("parts")

    def is_word(part: Column) -> Column:
        return F.coalesce(part.rlike(_WORD), F.lit(False))

    return sequences.withColumn("first", F.get("here", F.lit(1))).join(named, "first").where(
        (F.slice("here", 2, size) == F.col("parts"))
        & ~(is_word(F.get("here", F.lit(0))) & ~is_word(F.col("first")))
        & ~(is_word(F.get("here", size + 1)) & ~is_word(F.get("parts", size - 1)))).select(
        "conv_id", "turn", "entity_type", "entity_id", "entity")


def message_entity_tags(conversations: DataFrame, players: DataFrame,
                        team_current: DataFrame) -> DataFrame:
    """Players, teams and seasons mentioned in chat messages.

    Names match whole words of a text in any case, abbreviations only in upper case.
    Seasons ('2024-25') are extracted with a pattern.
    """
    msgs = conversations.where(F.col("text").isNotNull()).select("conv_id", "turn", "text")

    player_names = players.select(
        F.col("person_id").alias("entity_id"),
        strip_ws(F.regexp_replace(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")),
                                  r"\s+", " ")).alias("entity")).where(F.col("entity").isNotNull())
    phrases = player_names.select(F.lit("player").alias("entity_type"), "entity_id", "entity",
                                  F.lower("entity").alias("phrase"))
    full = F.concat(F.col("team_city"), F.lit(" "), F.col("team_name"))
    teams = team_current.select(F.col("team_id").alias("entity_id"), full.alias("entity"),
                                "team_name", "team_abbrev")
    for variant in (F.col("team_name"), F.col("entity")):
        phrases = phrases.unionByName(teams.select(
            F.lit("team").alias("entity_type"), "entity_id", "entity",
            F.lower(variant).alias("phrase")))
    named = _found_phrases(msgs.withColumn("text", F.lower("text")), phrases)
    by_abbrev = _found_phrases(msgs, teams.select(
        F.lit("team").alias("entity_type"), "entity_id", "entity", strip_ws("team_abbrev").alias("phrase")))

    season_pattern = _BEFORE + r"\d{4}-\d{2}" + _AFTER
    seasons = msgs.select("conv_id", "turn", F.explode(F.regexp_extract_all(
        F.col("text"), F.lit(f"({season_pattern})"), 1)).alias("entity")).select(
        "conv_id", "turn", F.lit("season").alias("entity_type"),
        F.lit(None).cast("bigint").alias("entity_id"), "entity")

    return named.unionByName(by_abbrev).unionByName(seasons).distinct()
